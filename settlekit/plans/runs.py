"""Ready-to-run loading jobs over a data folder, each in a fresh warehouse folder.

Every function takes ``(spark, data_dir)``, runs the load against a new folder
under the session's checkpoint root (``spark.checkpoint.dir``), and returns
the resulting table read back from storage.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import control as C
from settlekit.operators import reconcile as R
from settlekit.operators import warehouse as W
from settlekit.plans import incremental as IN
from settlekit.plans import loading as LD
from settlekit.session import new_work_dir
from settlekit.sources.store import TableStore
from settlekit.sources.tables import load, load_all_statements, read_table as read_any, table_path
from settlekit.streaming import streams as ST

c = F.col
RUN_TS = datetime(2025, 8, 1, 12, 0, 0)
CUT = date(2025, 1, 1)
T0 = datetime(2025, 1, 1, 0, 0, 0)


def _inputs(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {n: load(spark, d, n) for n in ["landing_files", "load_ledger", "statement_lines", "extract_lines",
                                            "bank_lines", "advance_overrides"]}


def _fresh(spark: SparkSession, purpose: str, ledger: DataFrame | None = None) -> TableStore:
    return LD.new_store(spark, new_work_dir(spark, purpose), ledger)


def _fact_view(store: TableStore) -> DataFrame:
    return store.visible("entries").select(*W.FACT_COLUMNS)


def daily_ingest(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The daily run from the landing listing and the ledger before the run."""
    t = _inputs(spark, data_dir)
    store = _fresh(spark, "daily-ingest", t["load_ledger"])
    return LD.daily_ingest(store, t["landing_files"], t["statement_lines"], t["extract_lines"],
                           t["bank_lines"], t["advance_overrides"], run_ts)


def run_summary(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return C.run_summary(daily_ingest(spark, data_dir, run_ts))


def ledger_record(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The ledger after one daily run: processed files replace their rows, others stay."""
    t = _inputs(spark, data_dir)
    store = _fresh(spark, "ledger-record", t["load_ledger"])
    LD.daily_ingest(store, t["landing_files"], t["statement_lines"], t["extract_lines"],
                    t["bank_lines"], t["advance_overrides"], run_ts)
    return store.current_ledger().select("file_name", "status", "error", "generated_on", "processed_at", "path")


def ingest_restart(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """A daily run stopped after writing data but before its ledger rows, then run again."""
    t = _inputs(spark, data_dir)
    store = _fresh(spark, "ingest-restart", t["load_ledger"])
    first_list = LD._stage(store, "first-worklist",
                           C.file_worklist(C.file_manifest(t["landing_files"]), store.current_ledger()))
    args = (store, t["landing_files"], t["statement_lines"], t["extract_lines"], t["bank_lines"],
            t["advance_overrides"], run_ts)
    try:
        LD.daily_ingest(*args, stop_at="after_data")
    except LD.IngestStopped:
        pass
    LD.daily_ingest(*args)
    ledger = store.current_ledger().select("file_name", "status")
    rows = LD.visible_rows_per_file(store)
    return (first_list.select("file_name").join(ledger, "file_name", "left").join(rows, "file_name", "left")
            .select("file_name", "status", F.coalesce(c("rows"), F.lit(0)).cast("bigint").alias("fact_rows")))


def statement_load(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return LD.statement_load(_fresh(spark, "statement-load"), load(spark, data_dir, "statement_lines"), run_ts)


def extract_load(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return LD.extract_load(_fresh(spark, "extract-load"), load(spark, data_dir, "extract_lines"), run_ts)


def append_load(spark: SparkSession, data_dir: str, cut: date = CUT, run_ts: datetime = RUN_TS) -> DataFrame:
    """Accepted statement files appended in two loads split at ``cut``; the fact read back."""
    lines = load(spark, data_dir, "statement_lines")
    none = load(spark, data_dir, "extract_lines").limit(0)
    early, late = LD.accepted_before(lines, cut)
    store = _fresh(spark, "append-load")
    LD.load_all(store, lines, none, run_ts, early)
    LD.load_all(store, lines, none, run_ts, late)
    return _fact_view(store)


def _retract_names(spark: SparkSession, lines: DataFrame, names: list[str] | None) -> DataFrame:
    """The named files; by default the statement files generated in the last month of the data."""
    if names is not None:
        return spark.createDataFrame([(name,) for name in names], "file_name string")
    v = W.file_dates(lines)
    last = v.agg(F.max("generated_on").alias("m")).first()["m"]
    if last is None:
        return v.select("file_name").limit(0)
    return v.filter(F.trunc("generated_on", "month") == F.trunc(F.lit(last), "month")).select("file_name")


def retract_files(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS, names: list[str] | None = None) -> DataFrame:
    """Load all files, retract ``names`` (default: the last month's statement files), return the remaining fact keys."""
    lines, xlines = load(spark, data_dir, "statement_lines"), load(spark, data_dir, "extract_lines")
    store = _fresh(spark, "retract")
    LD.load_all(store, lines, xlines, run_ts)
    store.retract(_retract_names(spark, lines, names), run_ts)
    store.remove_hidden(LD.LOADED_TABLES, run_ts)
    return store.visible("entries").select("file_name", "line_no", "nsu", "inst_no")


def reprocess_file(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS, names: list[str] | None = None) -> DataFrame:
    """Load all files, then load ``names`` again (default: the last month's statement files)."""
    lines, xlines = load(spark, data_dir, "statement_lines"), load(spark, data_dir, "extract_lines")
    store = _fresh(spark, "reprocess")
    LD.load_all(store, lines, xlines, run_ts)
    return LD.reload_files(store, lines, xlines, _retract_names(spark, lines, names), run_ts)


def onboard_merchant(spark: SparkSession, data_dir: str, merchant: str = "100000017",
                     run_ts: datetime = RUN_TS) -> DataFrame:
    """Load all other merchants, then take on ``merchant`` with its whole history; the deposit days that changed."""
    lines = load_all_statements(spark, data_dir)
    bank, overrides = load(spark, data_dir, "bank_lines"), load(spark, data_dir, "advance_overrides")
    own = F.split_part("file_name", F.lit("_"), F.lit(3)) == merchant
    store = _fresh(spark, "onboard")
    LD.load_all(store, lines.where(~own), lines.limit(0), run_ts)
    LD.refresh_reconciliation(store, bank, overrides, run_ts)
    return LD.onboard_files(store, lines.where(own), bank, overrides, run_ts)


def offboard_merchant(spark: SparkSession, data_dir: str, merchant: str = "100000017",
                      run_ts: datetime = RUN_TS) -> DataFrame:
    """Load and reconcile all files, then erase those of ``merchant``; each file's stored rows before and after."""
    bank, overrides = load(spark, data_dir, "bank_lines"), load(spark, data_dir, "advance_overrides")
    store = _fresh(spark, "offboard")
    LD.load_all(store, load_all_statements(spark, data_dir), load(spark, data_dir, "extract_lines"), run_ts)
    LD.refresh_reconciliation(store, bank, overrides, run_ts)
    place = F.when(C.family_of() == "A", F.lit(3)).otherwise(F.lit(2))
    own = store.current_ledger().where(F.split_part("file_name", F.lit("_"), place) == merchant).select("file_name")
    return LD.offboard_files(store, own, bank, overrides, run_ts)


def ingest_concurrent(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Two daily runs started together on one store: status and visible rows of each file of their work list."""
    t = _inputs(spark, data_dir)
    store = _fresh(spark, "ingest-concurrent", t["load_ledger"])
    names = LD._stage(store, "names", C.file_worklist(C.file_manifest(t["landing_files"]), store.current_ledger()).select("file_name"))
    LD.concurrent_ingests([store, TableStore(spark, store.root)], t["landing_files"], t["statement_lines"], t["extract_lines"],
                          t["bank_lines"], t["advance_overrides"], run_ts=run_ts)
    return (names.join(store.current_ledger().select("file_name", "status"), "file_name")
            .join(LD.visible_rows_per_file(store), "file_name", "left")
            .select("file_name", "status", F.coalesce("rows", F.lit(0)).cast("bigint").alias("n_rows")))


def reconcile_changes(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Files arrive in five loads; the instalments that each load after the first one changed."""
    lines = load_all_statements(spark, data_dir).withColumn("load_no", IN.load_number())
    bank, overrides = load(spark, data_dir, "bank_lines"), load(spark, data_dir, "advance_overrides")
    store, reports = _fresh(spark, "reconcile-changes"), []
    for load_no in range(5):
        LD.load_all(store, lines.where(c("load_no") == load_no).drop("load_no"), lines.drop("load_no").limit(0), run_ts)
        reports.append(IN.refresh_changes(store, bank, overrides, run_ts).select(F.lit(load_no).alias("load_no"), "*"))
    return reduce(DataFrame.unionByName, reports[1:])


def reconcile(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Full refresh from the accepted entries; deposits and master committed together, then counted."""
    fact = W.fact_entries(load(spark, data_dir, "statement_lines"))
    bank, overrides = load(spark, data_dir, "bank_lines"), load(spark, data_dir, "advance_overrides")
    store = TableStore(spark, new_work_dir(spark, "reconcile"))
    deposits = R.deposit_match(R.expected_deposits(R.latest_entries(fact)), R.bank_deposits(bank), run_ts=run_ts)
    path = store.path("stage/deposits")
    deposits.write.parquet(path)
    deposits = spark.read.parquet(path)
    master = R.reconciliation_master(fact, overrides, deposits)
    store.write_snapshot({"deposits": deposits, "master": master})
    return R.reconcile_counts(store.latest_snapshot("deposits"), store.latest_snapshot("master"))


def keyed_upsert(spark: SparkSession, data_dir: str, cut: date = CUT, t0: datetime = T0,
                 run_ts: datetime = RUN_TS) -> DataFrame:
    """Deposits of the files before ``cut`` upserted with the deposits of all files."""
    lines = load(spark, data_dir, "statement_lines")
    bank = R.bank_deposits(load(spark, data_dir, "bank_lines"))
    early, _ = LD.accepted_before(lines, cut)
    v = W.statement_verdicts(lines)

    def deposits(names: DataFrame | None) -> DataFrame:
        vv = v if names is None else v.join(names, "file_name", "left_semi")
        fact = W.fact_entries(lines, verdicts=vv)
        return R.deposit_match(R.expected_deposits(R.latest_entries(fact)), bank, run_ts=run_ts).drop("matched_at")

    t0c = F.lit(t0).cast("timestamp_ntz")
    target = deposits(early).withColumn("created_at", t0c).withColumn("updated_at", t0c)
    cols = ["expected", "n_entries", "bank_id", "received", "difference", "match_status"]
    merged = LD.keyed_upsert(target, deposits(None), ["settlement_date"], cols, run_ts)
    store = TableStore(spark, new_work_dir(spark, "upsert"))
    store.write_snapshot({"deposits": merged})
    return store.latest_snapshot("deposits")


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example read: acquirer payout lines of the bank statement, projected and filtered at the scan."""
    return read_any(spark, table_path(data_dir, "bank_lines"), ["line_id", "account", "posted_at", "amount"],
                    "amount > 0 AND description LIKE '%Triangulo%'")


def latest_entries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version per key maintained by streaming over the statement lines."""
    return ST.latest_entries_stream(spark, data_dir, new_work_dir(spark, "latest-stream"),
                                    glob="statement_lines.parquet")


def bank_deposits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily acquirer credits maintained by streaming over the bank lines."""
    return ST.bank_deposits_stream(spark, data_dir, new_work_dir(spark, "bank-stream"), glob="bank_lines.parquet")


def deposit_match_stream(spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Deposit match over streamed statement files and bank lines."""
    return ST.deposit_match_stream(spark, data_dir, data_dir, new_work_dir(spark, "deposit-stream"), run_ts=run_ts,
                                   statement_glob="statement_lines.parquet", bank_glob="bank_lines.parquet")
