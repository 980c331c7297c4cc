"""Payout reports worked out by hand, and a merchant taken on later (all values made up)."""

import os
from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from settlekit.operators import closing
from settlekit.operators import reconcile as R
from settlekit.operators import warehouse as W
from settlekit.plans import loading as LD
from settlekit.sources.tables import load

RUN_TS = datetime(2025, 8, 1, 12, 0)
FINANCIAL = "outlet string, summary_no string, record_type string, entry_date date, amount decimal(15,2), credit_debit string"
DAY, NEXT = date(2025, 3, 3), date(2025, 3, 4)


def test_payouts_of_both_families(spark):
    def entry(nsu, hour, kind, outlet, day, net):
        return nsu, 0, datetime(2025, 3, 1, hour), "f", nsu, kind, outlet, day, D(net), D(0), 0

    entries = spark.createDataFrame([
        entry(1, 1, "Liquidação Normal", "7", DAY, "10.00"),
        entry(1, 2, "Liquidação Normal", "7", DAY, "11.00"),      # corrected later
        entry(1, 3, "Previsão", "7", NEXT, "99.00"),              # sent again after the settlement
        entry(2, 1, "Liquidação Antecipada", "7", NEXT, "5.00"),
        entry(3, 1, "Previsão", "8", DAY, "3.00"),
    ], "nsu bigint, inst_no int, file_ts timestamp_ntz, file_name string, line_no int, entry_type string, "
       "selling_merchant string, entry_date date, sale_net decimal(15,2), inst_net decimal(15,2), inst_count int")
    financial = spark.createDataFrame([
        ("7", "s", "034", DAY, D("10.50"), "C"), ("7", "s", "035", DAY, D("4.00"), "C"),
        ("7", "s", "034", DAY, D("2.00"), "D"), ("07", "s", "036", NEXT, D("5.00"), "C")], FINANCIAL)
    got = {(r.outlet, r.pay_date): tuple(r)[2:] for r in closing.extract_statement_crosscheck(entries, financial).collect()}
    assert got == {("7", DAY): (D("11.00"), D("10.50"), 1, 1, D("0.50"), "both"),
                   ("7", NEXT): (D("5.00"), None, 1, 0, D("5.00"), "statement"),
                   ("07", NEXT): (None, D("5.00"), 0, 1, D("-5.00"), "extract")}


def test_settled_sales_summaries(spark):
    sales = spark.createDataFrame([("7", "a", NEXT, D("10.00")), ("7", "a", DAY, D("10.00")), ("7", None, DAY, None)],
                                  "outlet string, summary_no string, sale_date date, net decimal(15,2)")
    financial = spark.createDataFrame([
        ("7", "a", "034", DAY, D("12.00"), "C"), ("7", "a", "034", NEXT, D("2.00"), "D"), ("7", "a", "036", DAY, D("3.00"), "C"),
        ("7", "a", "035", date(2025, 4, 1), D("1.00"), "D"), ("7", "", "034", DAY, D("4.00"), None),
        ("9", "b", "035", DAY, D("6.00"), "C")], FINANCIAL)
    got = {(r.outlet, r.summary_no): tuple(r)[2:] for r in closing.sales_summary_settlement(sales, financial).collect()}
    zero = D("0.00")
    assert got == {("7", "a"): (2, DAY, D("20.00"), D("10.00"), D("3.00"), D("-1.00"), NEXT, D("7.00")),
                   ("7", ""): (1, DAY, zero, zero, zero, zero, DAY, zero),
                   ("9", "b"): (0, None, zero, zero, zero, D("6.00"), None, zero)}


def test_merchant_taken_on_later(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    lines, bank, overrides = (load(spark, data_dir, n) for n in ("statement_backfill", "bank_lines", "advance_overrides"))
    own = F.split_part("file_name", F.lit("_"), F.lit(3)) == "100000017"
    store = LD.new_store(spark, os.path.join(scratch, "wh"))
    LD.load_all(store, lines.where(~own), lines.limit(0), RUN_TS)
    LD.refresh_reconciliation(store, bank, overrides, RUN_TS)
    before = {r.settlement_date: (r.expected, r.n_entries) for r in store.latest_snapshot("deposits").collect()}
    changed = {r.settlement_date: (r.expected_after, r.n_after) for r in
               LD.onboard_files(store, lines.where(own), bank, overrides, RUN_TS).collect()}
    at_once = {r.settlement_date: (r.expected, r.n_entries) for r in
               R.expected_deposits(R.latest_entries(W.fact_entries(lines))).collect()}
    assert changed and {k: v for k, v in (before | changed).items() if v != (None, None)} == at_once
    assert LD.onboard_files(store, lines.where(own), bank, overrides, RUN_TS).count() == 0
