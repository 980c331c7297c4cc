"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from settlekit.operators import control, entries_reference as ER, extract_reference as XR, reconcile, statement, warehouse
from settlekit.plans import jobs
from settlekit.sources.tables import load

TABLES = ["statement_lines", "statement_backfill", "extract_lines", "landing_files", "load_ledger", "bank_lines",
          "advance_overrides", "product_rates", "band_rates"]

CASES = {
    "file_manifest": (jobs.file_manifest, control.FILE_MANIFEST_SQL),
    "file_worklist": (jobs.file_worklist, control.FILE_WORKLIST_SQL),
    "file_desync": (jobs.file_desync, control.FILE_DESYNC_SQL),
    "ledger_status": (jobs.ledger_status, control.LEDGER_STATUS_SQL),
    "bank_deposits": (jobs.bank_deposits, reconcile.BANK_DEPOSITS_SQL),
    "statement_envelope": (jobs.statement_envelope, statement.STATEMENT_ENVELOPE_SQL),
    "statement_details": (jobs.statement_details, ER.STATEMENT_DETAILS_SQL),
    "typed_entries": (jobs.typed_entries, ER.TYPED_ENTRIES_SQL),
    "statement_verdicts": (lambda spark, d: warehouse.statement_verdicts(load(spark, d, "statement_lines")),
                           ER.STATEMENT_VERDICTS_SQL),
    "fact_entries": (jobs.fact_entries, ER.FACT_ENTRIES_SQL),
    "latest_entries": (jobs.latest_entries, ER.LATEST_ENTRIES_SQL),
    "expected_deposits": (jobs.expected_deposits, ER.EXPECTED_DEPOSITS_SQL),
    "deposit_match": (jobs.deposit_match, ER.DEPOSIT_MATCH_SQL),
    "fee_by_product": (jobs.fee_by_product, ER.FEE_BY_PRODUCT_SQL),
    "unmatched_bank_credits": (jobs.unmatched_bank_credits, ER.UNMATCHED_BANK_CREDITS_SQL),
    "master_base": (jobs.master_base, ER.MASTER_BASE_SQL),
    "dim_date": (jobs.dim_date, ER.DIM_DATE_SQL),
    "dim_product": (jobs.dim_product, ER.DIM_PRODUCT_SQL),
    "dim_brand": (jobs.dim_brand, ER.DIM_BRAND_SQL),
    "monthly_fee_mix": (jobs.monthly_fee_mix, ER.MONTHLY_FEE_MIX_SQL),
    "store_daily_sales": (jobs.store_daily_sales, ER.STORE_DAILY_SALES_SQL),
    "fee_by_band": (jobs.fee_by_band, ER.FEE_BY_BAND_SQL),
    "extract_balances": (jobs.extract_balances, XR.EXTRACT_BALANCES_SQL),
    "extract_sales": (jobs.extract_sales, XR.EXTRACT_SALES_SQL),
    "extract_financial": (jobs.extract_financial, XR.EXTRACT_FINANCIAL_SQL),
    "extract_headers": (jobs.extract_headers, XR.EXTRACT_HEADERS_SQL),
    "daily_fee_anomalies": (jobs.daily_fee_anomalies, ER.DAILY_FEE_ANOMALIES_SQL),
    "receivables_rollforward": (jobs.receivables_rollforward, ER.RECEIVABLES_ROLLFORWARD_SQL),
}

# Jobs on the records of accepted files; most files of ``statement_backfill`` are accepted.
ON_ACCEPTED_FILES = ["fact_entries", "latest_entries", "deposit_match", "master_base", "fee_by_product", "monthly_fee_mix",
                     "store_daily_sales", "fee_by_band"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


@pytest.fixture(scope="module")
def accepted_dir(data_root, tmp_path_factory):
    """A data folder whose statement files are those of ``statement_backfill``."""
    source, folder = os.path.join(data_root, "sf0.1"), tmp_path_factory.mktemp("accepted")
    for t in TABLES:
        os.symlink(os.path.join(source, f"{'statement_backfill' if t == 'statement_lines' else t}.parquet"), folder / f"{t}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ON_ACCEPTED_FILES)
def test_matches_reference_sql_on_many_accepted_rows(spark, accepted_dir, name):
    assert compare(spark, accepted_dir, name) > (1000 if name in ("fact_entries", "latest_entries", "master_base") else 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    compare(spark, os.path.join(data_root, folder), name)


def test_reports_on_all_statement_files(spark, data_root):
    for name in ("daily_fee_anomalies", "receivables_rollforward"):
        assert compare(spark, os.path.join(data_root, "sf0.01"), name) > 0


def compare(spark, data_dir, name):
    """Assert that the job and its SQL return the same rows; their number."""
    fn, sql = CASES[name]
    df = fn(spark, data_dir)
    cols, expected = duck(data_dir, sql)
    got = [tuple(norm(v) for v in r) for r in df.select(*cols).collect()]
    assert Counter(got) == Counter(expected)
    return len(got)
