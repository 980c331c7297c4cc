"""Ready-to-run jobs over a data folder.

Each function takes ``(spark, data_dir)``, reads the landing tables of that
folder and returns the job's DataFrame.  Optional keyword arguments carry the job
parameters.  Jobs on accepted entries parse the lines once, when they are called,
and keep the records in the session's shared folder; all else is lazy.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions import layouts as L
from settlekit.operators import closing as CL
from settlekit.operators import control as C
from settlekit.operators import extract as X
from settlekit.operators import fees as FE
from settlekit.operators import quality as Q
from settlekit.operators import reconcile as R
from settlekit.operators import statement as S
from settlekit.operators import warehouse as W
from settlekit.session import new_work_dir
from settlekit.sources.tables import load, load_all_statements

c = F.col
DEFAULT_AS_OF = date(2025, 7, 1)
DEFAULT_RUN_TS = datetime(2025, 8, 1, 12, 0, 0)
DEFAULT_CUT = date(2025, 1, 1)


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "statement_lines")


def _xlines(spark: SparkSession, d: str) -> DataFrame:
    return load(spark, d, "extract_lines")


def _parsed_once(spark: SparkSession, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The parsed records of statement lines and the verdicts of their files, both stored."""
    work_dir = new_work_dir(spark, "parsed")
    W.checked_entries(lines).write.parquet(f"{work_dir}/records")
    records = spark.read.parquet(f"{work_dir}/records")
    W.statement_verdicts(lines, checked=records).write.parquet(f"{work_dir}/verdicts")
    return records, spark.read.parquet(f"{work_dir}/verdicts")


def _fact_of(spark: SparkSession, lines: DataFrame) -> DataFrame:
    records, verdicts = _parsed_once(spark, lines)
    return W.fact_entries(lines, verdicts=verdicts, checked=records)


def _fact(spark: SparkSession, d: str) -> DataFrame:
    return _fact_of(spark, _lines(spark, d))


# Statement parsing and validation ------------------------------------------------

def statement_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.statement_envelope(_lines(spark, data_dir))


def statement_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.statement_details(_lines(spark, data_dir))


def typed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.typed_entries(S.statement_details(_lines(spark, data_dir)))


def envelope_check(spark: SparkSession, data_dir: str, version: str = L.STATEMENT_LAYOUT_VERSION,
                   recipients=None) -> DataFrame:
    return Q.envelope_check(S.statement_envelope(_lines(spark, data_dir)), version, recipients)


def field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.field_violations(S.statement_details(_lines(spark, data_dir)))


def violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.violation_report(Q.field_violations(S.statement_details(_lines(spark, data_dir))))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = S.typed_entries(S.statement_details(_lines(spark, data_dir)))
    return Q.constraint_violations(typed, S.REQUIRED_TYPED)


def duplicate_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_details(S.detail_lines(_lines(spark, data_dir)))


# Warehouse -------------------------------------------------------------------------

def fact_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fact(spark, data_dir)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_date(_fact(spark, data_dir))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    records, verdicts = _parsed_once(spark, _lines(spark, data_dir))
    return W.dim_store(W.accepted_typed(records, verdicts, records))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_product(_fact(spark, data_dir))


def dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_brand(_fact(spark, data_dir))


def dim_insert_missing(spark: SparkSession, data_dir: str, cut: date = DEFAULT_CUT) -> DataFrame:
    """Store dimension of files before ``cut`` plus unseen stores of the later files."""
    records, verdicts = _parsed_once(spark, _lines(spark, data_dir))
    typed = W.accepted_typed(records, verdicts, records).join(verdicts.select("file_name", "generated_on"), "file_name")
    return W.dim_store_in_two_loads(typed, c("generated_on") >= F.lit(str(cut)).cast("date"))


# Reconciliation ----------------------------------------------------------------------

def latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_entries(_fact(spark, data_dir))


def expected_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.expected_deposits(R.latest_entries(_fact(spark, data_dir)))


def bank_deposits(spark: SparkSession, data_dir: str, include: str = "Triangulo",
                  exclude: str = "Antecipação") -> DataFrame:
    return R.bank_deposits(load(spark, data_dir, "bank_lines"), include, exclude)


def deposit_match(spark: SparkSession, data_dir: str, tolerance: str = "0.02",
                  run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Which days did the acquirer pay what it owed: expected against received per date."""
    expected = R.expected_deposits(R.latest_entries(_fact(spark, data_dir)))
    bank = R.bank_deposits(load(spark, data_dir, "bank_lines"))
    return R.deposit_match(expected, bank, tolerance, run_ts)


def unmatched_bank_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    expected = R.expected_deposits(R.latest_entries(_fact(spark, data_dir)))
    return R.unmatched_bank_credits(R.bank_deposits(load(spark, data_dir, "bank_lines")), expected)


def _deposits(spark: SparkSession, data_dir: str, fact: DataFrame, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    expected = R.expected_deposits(R.latest_entries(fact))
    return R.deposit_match(expected, R.bank_deposits(load(spark, data_dir, "bank_lines")), run_ts=run_ts)


def master_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.master_base(R.latest_entries(_fact(spark, data_dir)))


def master_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact(spark, data_dir)
    return R.master_forecast(R.latest_entries(fact), fact)


def master_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    base = R.master_base(R.latest_entries(_fact(spark, data_dir)))
    return R.master_overrides(base, load(spark, data_dir, "advance_overrides"))


def master_deposit_link(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact(spark, data_dir)
    return R.master_deposit_link(R.master_base(R.latest_entries(fact)), _deposits(spark, data_dir, fact))


def master_remittance(spark: SparkSession, data_dir: str) -> DataFrame:
    base = R.master_base(R.latest_entries(_fact(spark, data_dir)))
    applied = R.master_overrides(base, load(spark, data_dir, "advance_overrides"))
    return R.master_remittance(base, applied)


def reconciliation_master(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact(spark, data_dir)
    return R.reconciliation_master(fact, load(spark, data_dir, "advance_overrides"),
                                   _deposits(spark, data_dir, fact))


def receivables_ageing(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return R.receivables_ageing(reconciliation_master(spark, data_dir), as_of)


def settlement_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.settlement_delay(reconciliation_master(spark, data_dir))


def entry_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.entry_version_history(_fact(spark, data_dir))


def reconcile_by_merchant(spark: SparkSession, data_dir: str, tolerance: str = "0.02",
                          run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Deposit match per payee account and settlement date."""
    fact = _fact(spark, data_dir).withColumn("account", R.account_of())
    latest = R.latest_entries(fact, extra=["account"])
    expected = (latest.filter(c("entry_type") == L.SETTLED)
                .groupBy("account", c("entry_date").alias("settlement_date"))
                .agg(F.sum(R.net_amount()).cast("decimal(15,2)").alias("expected"),
                     F.count("*").alias("n_entries")))
    bank = R.bank_deposits(load(spark, data_dir, "bank_lines"), by=["account"])
    return R.deposit_match(expected, bank, tolerance, run_ts, by=["account"]).drop("matched_at")


def reconciliation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payee account and month: expected, received, gap and days per match status."""
    return R.reconciliation_monthly(reconcile_by_merchant(spark, data_dir))


def receivables_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end close: how each payee account's open receivables moved from opening to closing balance."""
    return CL.receivables_rollforward(_fact_of(spark, load_all_statements(spark, data_dir)))


# Fees ------------------------------------------------------------------------------

def fee_by_product(spark: SparkSession, data_dir: str, month: date | None = None) -> DataFrame:
    return FE.fee_by_product(_fact(spark, data_dir), month)


def monthly_fee_mix(spark: SparkSession, data_dir: str, min_instalments: int = 1) -> DataFrame:
    return FE.monthly_fee_mix(_fact(spark, data_dir), min_instalments)


def reprice_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.reprice_by_product(FE.monthly_fee_mix(_fact(spark, data_dir)), load(spark, data_dir, "product_rates"))


def reprice_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.reprice_impact(reprice_by_product(spark, data_dir))


def trailing_latest_entries(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return FE.trailing_latest_entries(_fact(spark, data_dir), as_of)


def fee_by_band(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return FE.fee_by_band(FE.trailing_latest_entries(_fact(spark, data_dir), as_of))


def default_rate_card(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return FE.default_rate_card(fee_by_band(spark, data_dir, as_of), load(spark, data_dir, "band_rates"))


def reprice_by_band(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                    monthly_fee: str = "0") -> DataFrame:
    by_band = fee_by_band(spark, data_dir, as_of)
    card = FE.default_rate_card(by_band, load(spark, data_dir, "band_rates"))
    return FE.reprice_by_band(by_band, card, monthly_fee)


def reprice_totals(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return FE.reprice_totals(reprice_by_band(spark, data_dir, as_of))


def fee_rate_audit(spark: SparkSession, data_dir: str, threshold: str = "0.10") -> DataFrame:
    return FE.fee_rate_audit(_fact(spark, data_dir), load(spark, data_dir, "product_rates"), threshold)


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.store_daily_sales(_fact(spark, data_dir))


def top_stores_by_fee(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return FE.top_stores_by_fee(FE.store_daily_sales(_fact(spark, data_dir)), k)


def daily_fee_anomalies(spark: SparkSession, data_dir: str, window: int = 30, min_days: int = 7,
                        threshold: float = 0.50) -> DataFrame:
    """Store days charged at a rate far from the store's own trailing median."""
    daily = FE.store_daily_sales(_fact_of(spark, load_all_statements(spark, data_dir)))
    return FE.daily_fee_anomalies(daily, window, min_days, threshold)


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.approx_distinct_cards(_fact(spark, data_dir))


def approx_fee_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.approx_fee_rate_quantiles(_fact(spark, data_dir))


# Extract files (family B) -----------------------------------------------------------

def extract_headers(spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_TS.date()) -> DataFrame:
    return X.extract_headers(_xlines(spark, data_dir), run_date)


def extract_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_sales(_xlines(spark, data_dir))


def extract_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_financial(_xlines(spark, data_dir))


def extract_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.extract_balances(_xlines(spark, data_dir))


def extract_daily_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    xl = _xlines(spark, data_dir)
    return X.extract_daily_credits(X.extract_financial(xl), X.extract_verdicts(xl))


def extract_open_balances(spark: SparkSession, data_dir: str,
                          run_date: date = DEFAULT_RUN_TS.date()) -> DataFrame:
    xl = _xlines(spark, data_dir)
    return X.extract_open_balances(X.extract_balances(xl), X.extract_verdicts(xl, run_date),
                                   X.extract_headers(xl, run_date))


def extract_statement_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payouts per outlet and day that only one of the two file families reports, or both differently."""
    xl = _xlines(spark, data_dir)
    records, verdicts = _parsed_once(spark, load_all_statements(spark, data_dir))
    return CL.extract_statement_crosscheck(W.accepted_typed(records, verdicts, records),
                                           X.accepted_only(X.extract_financial(xl), X.extract_verdicts(xl)))


def sales_summary_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales summary of the extract files: what was sold and paid, and what the acquirer still owes."""
    xl = _xlines(spark, data_dir)
    verdicts = X.extract_verdicts(xl)
    return CL.sales_summary_settlement(X.accepted_only(X.extract_sales(xl), verdicts),
                                       X.accepted_only(X.extract_financial(xl), verdicts))


# File control ------------------------------------------------------------------------

def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.file_manifest(load(spark, data_dir, "landing_files"))


def ledger_status(spark: SparkSession, data_dir: str, only_success: bool = False) -> DataFrame:
    return C.ledger_status(load(spark, data_dir, "load_ledger"), only_success)


def file_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.file_worklist(C.file_manifest(load(spark, data_dir, "landing_files")), load(spark, data_dir, "load_ledger"))


def file_desync(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.file_desync(C.file_manifest(load(spark, data_dir, "landing_files")), load(spark, data_dir, "load_ledger"))


def file_verdicts(spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_TS.date()) -> DataFrame:
    manifest = C.file_manifest(load(spark, data_dir, "landing_files"))
    verdicts = C.file_verdicts(manifest, _lines(spark, data_dir), _xlines(spark, data_dir), run_date)
    return verdicts.select("file_name", "family", "status", "rows", "error")


def late_files(spark: SparkSession, data_dir: str, threshold_days: int = 1) -> DataFrame:
    landing = load(spark, data_dir, "landing_files")
    return C.late_files(C.file_manifest(landing), landing, S.statement_envelope(_lines(spark, data_dir)),
                        X.extract_headers(_xlines(spark, data_dir), None), threshold_days)
