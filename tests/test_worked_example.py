"""A hand-computed example: three files, bank lines and overrides (all values made up).

Expected answers follow from the job definitions, worked out by hand.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lines import cents, detail_line, statement_file
from settlekit.operators import fees as FE
from settlekit.operators import reconcile as R
from settlekit.operators import warehouse as W

D = Decimal
RUN_TS = datetime(2024, 3, 1, 12, 0)


def cv(nsu, inst, count, etype, entry, product, brand, kind, gross, fee, igross, ifee, seq):
    return detail_line(
        nsu=str(nsu).zfill(12), inst_no=str(inst).zfill(2), inst_count=str(count).zfill(2),
        inst_nsu=str(nsu * 10 + inst).zfill(12), entry_type=str(etype), entry_date=entry,
        product=str(product).zfill(3), brand=str(brand).zfill(3), product_kind=kind,
        sale_gross=cents(gross), sale_fee=cents(fee), sale_net=cents(gross - fee),
        inst_gross=cents(igross), inst_fee=cents(ifee), inst_net=cents(igross - ifee),
        record_seq=str(seq).zfill(6))


@pytest.fixture(scope="module")
def example(spark):
    # Product codes: 1 Visa Crédito, 2 Master Crédito, 3 Visa Débito, 5 Elo Crédito, 7 Outros.
    # Brand codes: 1 Master, 2 Visa, 7 Elo.
    f1 = [cv(1, 0, 0, 0, "20240111", 3, 2, "D", 100, 1, 0, 0, 2),
          cv(2, 1, 2, 0, "20240209", 2, 1, "C", 200, 4, 100, 2, 3),
          cv(2, 2, 2, 0, "20240311", 2, 1, "C", 200, 4, 100, 2, 4),
          cv(3, 1, 1, 0, "20240209", 1, 2, "C", 50, 1, 50, 1, 5)]
    f2 = [cv(1, 0, 0, 1, "20240111", 3, 2, "D", 100, 1, 0, 0, 2)]
    f3 = [cv(2, 1, 2, 1, "20240209", 2, 1, "C", 200, 4, 100, 2, 2),
          cv(3, 1, 1, 1, "20240209", 1, 2, "C", 50, 1, 50, 1, 3),
          cv(3, 1, 1, 1, "20240209", 1, 2, "C", 50, 1, 50, 1, 4),
          cv(4, 0, 0, 1, "20240210", 7, 7, "V", 80, 4, 0, 0, 5),
          cv(5, 0, 0, 2, "20240205", 5, 7, "C", 300, 9, 0, 0, 6)]
    rows = (statement_file("EXTRATO_ACME_100000001_20240110_00001", "20240110", f1)
            + statement_file("EXTRATO_ACME_100000001_20240112_00002", "20240112", f2)
            + statement_file("EXTRATO_ACME_100000001_20240211_00003", "20240211", f3))
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    bank = spark.createDataFrame([
        (1, "001 000123 12345", datetime(2024, 1, 11, 9), D("98.99"), "CRED Triangulo REPASSE 1"),
        (2, "001 000123 12345", datetime(2024, 2, 9, 9), D("100.00"), "CRED Triangulo REPASSE 2"),
        (3, "001 000123 12345", datetime(2024, 2, 9, 10), D("46.98"), "CRED Triangulo REPASSE 3"),
        (4, "001 000123 12345", datetime(2024, 2, 12, 9), D("10.00"), "CRED Triangulo REPASSE 4"),
        (5, "001 000123 12345", datetime(2024, 2, 10, 9), D("76.00"), "Triangulo Antecipação 5"),
    ], "line_id bigint, account string, posted_at timestamp_ntz, amount decimal(15,2), description string")
    overrides = spark.createDataFrame(
        [(2, 2, date(2024, 2, 15), D("95.00")), (2, 2, date(2024, 2, 20), D("96.00"))],
        "nsu bigint, inst_no int, advance_date date, advance_amount decimal(15,2)")
    fact = W.fact_entries(lines)
    return lines, fact, bank, overrides


def test_all_files_accepted(example):
    lines, fact, _, _ = example
    v = {r.file_name[-5:]: (r.status, r.rows) for r in W.statement_verdicts(lines).collect()}
    assert v == {"00001": ("SUCESSO", 4), "00002": ("SUCESSO", 1), "00003": ("SUCESSO", 5)}
    assert fact.count() == 10


def test_deposit_match(example):
    _, fact, bank, _ = example
    dm = R.deposit_match(R.expected_deposits(R.latest_entries(fact)), R.bank_deposits(bank), run_ts=RUN_TS)
    got = {r.settlement_date: (r.expected, r.n_entries, r.received, r.difference, r.match_status)
           for r in dm.collect()}
    assert got == {
        date(2024, 1, 11): (D("99.00"), 1, D("98.99"), D("0.01"), "ok"),
        date(2024, 2, 9): (D("147.00"), 2, D("146.98"), D("0.02"), "divergente"),
        date(2024, 2, 10): (D("76.00"), 1, None, None, "sem_extrato"),
    }


def test_master_and_counts(example):
    _, fact, bank, overrides = example
    deposits = R.deposit_match(R.expected_deposits(R.latest_entries(fact)), R.bank_deposits(bank), run_ts=RUN_TS)
    master = R.reconciliation_master(fact, overrides, deposits)
    got = {(r.nsu, r.inst_no): (r.net, r.status, r.forecast_date, r.deposit_date, r.remittance_date, r.advance_amount)
           for r in master.collect()}
    assert got == {
        (1, 0): (D("99.00"), "Liquidação Normal", date(2024, 1, 11), date(2024, 1, 11), date(2024, 1, 11), None),
        (2, 1): (D("98.00"), "Liquidação Normal", date(2024, 2, 9), date(2024, 2, 9), date(2024, 2, 9), None),
        (2, 2): (D("98.00"), "Antecipado", date(2024, 3, 11), None, date(2024, 2, 20), D("96.00")),
        (3, 1): (D("49.00"), "Liquidação Normal", date(2024, 2, 9), date(2024, 2, 9), date(2024, 2, 9), None),
        (4, 0): (D("76.00"), "Liquidação Normal", None, date(2024, 2, 10), date(2024, 2, 10), None),
        (5, 0): (D("291.00"), "Liquidação Antecipada", None, None, None, None),
    }
    # The step-by-step master gives the same rows as the one-pass master.
    stepwise = R.reconciliation_master(fact, overrides, deposits, latest=R.latest_entries(fact))
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, master.collect()))
    counts = R.reconcile_counts(deposits, master).first()
    assert tuple(counts) == (3, 2, 6, 1)
    settled = master.filter(F.col("acquirer_status") == "Liquidação Normal").agg(F.sum("net")).first()[0]
    assert settled == deposits.agg(F.sum("expected")).first()[0]


def test_fee_by_product(example):
    _, fact, _, _ = example
    got = {r.product: (r.n_sales, r.fee, round(r.fee_pct, 6)) for r in FE.fee_by_product(fact).collect()}
    assert got == {"Elo Crédito": (1, D("9.00"), 3.0), "Outros": (1, D("4.00"), 5.0),
                   "Master Crédito": (1, D("4.00"), 2.0), "Visa Crédito": (1, D("1.00"), 2.0),
                   "Visa Débito": (1, D("1.00"), 1.0)}


def test_product_repricing(spark, example):
    _, fact, _, _ = example
    # Example proposal, in percent; 'Outros' has no rate.
    rates = spark.createDataFrame([
        ("Visa Débito", "a_vista", D("0.95")), ("Master Débito", "a_vista", D("0.95")),
        ("Elo Débito", "a_vista", D("1.30")), ("Visa Crédito", "a_vista", D("1.74")),
        ("Master Crédito", "a_vista", D("1.74")), ("Visa Crédito", "parcelado", D("2.05")),
        ("Master Crédito", "parcelado", D("2.05")), ("Elo Crédito", "a_vista", D("2.04")),
        ("Elo Crédito", "parcelado", D("2.71")),
    ], "product string, plan string, rate_pct decimal(9,4)")
    impact = FE.reprice_impact(FE.reprice_by_product(FE.monthly_fee_mix(fact), rates))
    total = impact.filter("is_total").first()
    assert (total.actual_fee, total.proposed_fee, total.delta) == (D("19.00"), D("16.195"), D("-2.805"))
    empty = spark.createDataFrame([], "product string, plan string, rate_pct decimal(9,4)")
    deltas = FE.reprice_by_product(FE.monthly_fee_mix(fact), empty).agg(F.sum("delta")).first()[0]
    assert deltas == 0
    bad = spark.createDataFrame([("Visa Débito", "mensal", D("1"))], "product string, plan string, rate_pct decimal(9,4)")
    with pytest.raises(ValueError):
        FE.reprice_by_product(FE.monthly_fee_mix(fact), bad)


def test_band_repricing(spark, example):
    _, fact, _, _ = example
    trailing = FE.trailing_latest_entries(fact, date(2024, 8, 1))
    by_band = FE.fee_by_band(trailing)
    sums = by_band.agg(F.sum("volume"), F.sum("fee")).first()
    assert tuple(sums) == (D("780.00"), D("20.00"))
    card = FE.default_rate_card(by_band, spark.createDataFrame([], "brand string, band string, rate_pct decimal(9,4)"))
    assert card.count() == 3 * 4
    totals = FE.reprice_totals(FE.reprice_by_band(by_band, card)).first()
    assert (totals.total_actual, totals.total_simulated, totals.diff) == (D("20.00"), D("13.40"), D("-6.60"))
    assert round(totals.diff_pct) == -33


def test_monthly_reconciliation_matches_daily_rows(spark, example):
    _, fact, bank, _ = example
    daily = R.deposit_match(R.expected_deposits(R.latest_entries(fact)), R.bank_deposits(bank), run_ts=RUN_TS)
    got = {r.month: tuple(r)[1:] for r in R.reconciliation_monthly(daily, by=()).collect()}
    # January: one ok day; February: one divergent day and one without a bank credit.
    assert got == {date(2024, 1, 1): (1, D("99.00"), D("98.99"), D("0.01"), 1, 0, 0),
                   date(2024, 2, 1): (2, D("223.00"), D("146.98"), D("0.02"), 0, 1, 1)}
