"""Structured Streaming versions of the ingest and reconciliation jobs.

Sources are Parquet folders (or files) of rows that keep arriving: statement
and extract lines as whole files, bank statement lines one by one.  Every
query runs with a checkpoint, so a restart resumes exactly where the last
committed micro-batch ended, and with ``trigger(availableNow=True)`` when the
caller wants to process what has landed and stop.

Newness is always decided by a row's version, never by arrival, so the final
tables do not depend on the order of arrival or the micro-batch split.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import control as C
from settlekit.operators import reconcile as R
from settlekit.operators import warehouse as W
from settlekit.plans import loading as LD
from settlekit.sources.changes import ChangingTables
from settlekit.sources.store import TableStore
from settlekit.sources.tables import SCHEMAS

c = F.col
LINES_SCHEMA = SCHEMAS["statement_lines"]
BANK_SCHEMA = SCHEMAS["bank_lines"]
ARRIVAL_SCHEMA = "file_name string, line_no int, is_last boolean, line string"
STREAM_RUN = "ingest-stream"


def stream_reader(spark: SparkSession, schema: str, source: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of folder ``source`` (only names matching ``glob``, if given)."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def _run(writer, checkpoint: str, available_now: bool = True) -> None:
    q = writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    q.start().awaitTermination()


def bank_deposits_stream(spark: SparkSession, source: str, work_dir: str, include: str = "Triangulo",
                         exclude: str = "Antecipação", glob: str | None = None,
                         max_files_per_trigger: int | None = None, on_batch=None) -> DataFrame:
    """Running daily acquirer credits from a stream of bank lines.

    A line id delivered twice counts once (streaming de-duplication keeps the
    ids seen); there is no watermark, so a line for an old date still updates
    that date.  Each micro-batch adds the updated dates to the current table as a
    change set.
    """
    lines = stream_reader(spark, BANK_SCHEMA, source, glob, max_files_per_trigger)
    daily = R.bank_deposits(lines.dropDuplicates(["line_id"]), include, exclude)
    tables = _bank_tables(spark, work_dir)

    def emit(batch: DataFrame, batch_id: int) -> None:
        tables.commit({"daily": batch.withColumn("gone", F.lit(False))})
        if on_batch is not None:
            on_batch(batch.select(c("posted_date").alias("settlement_date")).distinct())

    _run(daily.writeStream.outputMode("update").foreachBatch(emit), f"{work_dir}/checkpoints/bank")
    return current_bank_deposits(spark, work_dir)


def _bank_tables(spark: SparkSession, work_dir: str) -> ChangingTables:
    return ChangingTables(spark, f"{work_dir}/bank_daily", {"daily": ["posted_date"]})


def current_bank_deposits(spark: SparkSession, work_dir: str) -> DataFrame:
    """Daily acquirer credits as of the last micro-batch."""
    return _bank_tables(spark, work_dir).current(
        "daily", "posted_date date, received decimal(15,2), bank_id bigint, n_lines bigint")


def _accepted_entries_sink(work_dir: str):
    """foreachBatch body: validate the batch's whole files, append the accepted fact rows."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        fact = W.fact_entries(batch.filter(C.family_of() == "A"))
        fact.write.mode("append").parquet(f"{work_dir}/accepted/batch={batch_id}/attempt={uuid.uuid4().hex[:8]}")
    return sink


def latest_entries_stream(spark: SparkSession, source: str, work_dir: str, glob: str | None = None,
                          max_files_per_trigger: int | None = None, on_batch=None) -> DataFrame:
    """Newest version per receivable key, kept current as statement files stream in.

    Two chained queries: the first validates each micro-batch's files and
    appends accepted fact rows; the second keeps, in the state store, the
    greatest ``(file_ts, file_name, line_no)`` row per key and adds the keys it
    updates to the current table as a change set.  A replayed batch only repeats
    rows, which cannot change a maximum.
    """
    lines = stream_reader(spark, LINES_SCHEMA, source, glob, max_files_per_trigger)
    accepted_schema = W.fact_entries(spark.createDataFrame([], LINES_SCHEMA)).schema
    if not _exists(spark, f"{work_dir}/accepted"):
        spark.createDataFrame([], accepted_schema).write.parquet(f"{work_dir}/accepted/batch=-1/attempt=start")
    _run(lines.writeStream.foreachBatch(_accepted_entries_sink(work_dir)), f"{work_dir}/checkpoints/accept")

    accepted = (spark.readStream.schema(accepted_schema).option("recursiveFileLookup", "true")
                .parquet(f"{work_dir}/accepted"))
    payload = [n for n in R.LATEST_COLUMNS if n not in R.KEY and n not in R.VERSION]
    newest = accepted.groupBy(*R.KEY).agg(F.max(F.struct(*R.VERSION, *payload)).alias("v"))
    tables = _latest_tables(spark, work_dir)

    def emit(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*R.KEY, "v.*").select(*R.LATEST_COLUMNS)
        if on_batch is not None and not _exists(spark, touched := f"{work_dir}/touched/batch={batch_id}"):
            # Dates of the changed keys before and after, written before the change: a batch that runs again finds them.
            before = current_latest_entries(spark, work_dir).join(changed.select(*R.KEY), R.KEY, "left_semi")
            (before.select("entry_date").union(changed.select("entry_date")).distinct()
             .withColumnRenamed("entry_date", "settlement_date").write.mode("overwrite").parquet(touched))
        tables.commit({"latest": changed.withColumn("gone", F.lit(False))})
        if on_batch is not None:
            on_batch(spark.read.parquet(touched))

    _run(newest.writeStream.outputMode("update").foreachBatch(emit), f"{work_dir}/checkpoints/latest")
    return current_latest_entries(spark, work_dir)


def _latest_tables(spark: SparkSession, work_dir: str) -> ChangingTables:
    return ChangingTables(spark, f"{work_dir}/latest", {"latest": R.KEY})


def current_latest_entries(spark: SparkSession, work_dir: str) -> DataFrame:
    """Newest version per key as of the last micro-batch."""
    return _latest_tables(spark, work_dir).current("latest", R.latest_schema())


def deposit_match_stream(spark: SparkSession, statement_source: str, bank_source: str, work_dir: str,
                         tolerance: str = "0.02", run_ts: datetime | None = None,
                         statement_glob: str | None = None, bank_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily deposit match kept current while statement files and bank lines stream in.

    After every micro-batch of either stream, the dates its changes touched
    (a key's old and new entry dates, a bank line's posting date) are matched
    again against the current state of both streams; a date left without
    expected deposits goes from the table.  Both streams checkpoint, so a restart
    resumes exactly.
    """
    entries_dir, bank_dir, tables = f"{work_dir}/entries", f"{work_dir}/bank", _deposit_tables(spark, work_dir)

    def rematch(dates: DataFrame) -> None:
        latest, bank = current_latest_entries(spark, entries_dir), current_bank_deposits(spark, bank_dir)
        wanted = dates.filter(c("settlement_date").isNotNull()).select(c("settlement_date").alias("entry_date"))
        expected = R.expected_deposits(latest.join(wanted, "entry_date", "left_semi"))
        matched = R.deposit_match(expected, bank, tolerance, run_ts).withColumn("gone", F.lit(False))
        gone = (wanted.select(c("entry_date").alias("settlement_date"))
                .join(expected.select("settlement_date"), "settlement_date", "left_anti")
                .select("settlement_date", *[F.lit(None).cast(t).alias(n) for n, t in DEPOSIT_FIELDS],
                        F.lit(True).alias("gone")))
        tables.commit({"matches": matched.unionByName(gone)})

    latest_entries_stream(spark, statement_source, entries_dir, statement_glob, max_files_per_trigger,
                          on_batch=rematch)
    bank_deposits_stream(spark, bank_source, bank_dir, glob=bank_glob, max_files_per_trigger=max_files_per_trigger,
                         on_batch=rematch)
    return current_deposit_match(spark, work_dir)


DEPOSIT_FIELDS = [("expected", "decimal(15,2)"), ("n_entries", "bigint"), ("bank_id", "bigint"),
                  ("received", "decimal(15,2)"), ("difference", "decimal(15,2)"), ("match_status", "string"),
                  ("matched_at", "timestamp_ntz")]


def _deposit_tables(spark: SparkSession, work_dir: str) -> ChangingTables:
    return ChangingTables(spark, f"{work_dir}/deposits", {"matches": ["settlement_date"]})


def current_deposit_match(spark: SparkSession, work_dir: str) -> DataFrame:
    """The deposit match as of the last micro-batch."""
    fields = ", ".join(f"{name} {kind}" for name, kind in [("settlement_date", "date"), *DEPOSIT_FIELDS])
    return _deposit_tables(spark, work_dir).current("matches", fields)


def ingest_stream(spark: SparkSession, source: str, landing: DataFrame, ledger: DataFrame, bank: DataFrame,
                  overrides: DataFrame, work_dir: str, run_ts: datetime, glob: str | None = None,
                  max_files_per_trigger: int | None = None, stop_at: str | None = None) -> DataFrame:
    """The daily ingest as a stream of file lines; returns one outcome per processed file.

    ``source`` holds lines of both families as they arrive (``ARRIVAL_SCHEMA``, as
    :func:`settlekit.sources.landing.landed_file_lines` reads them; a file without
    lines is one row with ``line_no`` 0).  A file's lines may come in any order,
    split over micro-batches and repeated.  What has come of a file waits in
    ``work_dir`` until its last line and all before it are there.  Then the file
    is loaded once, if the work list of ``landing`` and the starting ``ledger``
    names it, and reconciliation is refreshed.

    The ledger rows of the stream are its outcomes, and its progress: after a stop
    at any point a micro-batch runs again for the files that have no row yet.
    ``stop_at`` stops a load part way (see :func:`settlekit.plans.loading.load_files`).
    """
    store = TableStore(spark, f"{work_dir}/warehouse")
    if not _exists(spark, store.path("ledger")):
        store.seed_ledger(ledger)
    due = f"{work_dir}/due"
    if not _exists(spark, due):
        C.file_worklist(C.file_manifest(landing), ledger).write.mode("overwrite").parquet(due)

    def sink(batch: DataFrame, batch_id: int) -> None:
        waiting, arrived = f"{work_dir}/waiting", f"{work_dir}/arrived/batch={batch_id}"
        if _exists(spark, before := f"{waiting}/batch={batch_id - 1}"):
            batch = batch.unionByName(spark.read.parquet(before))
        pending = spark.read.parquet(due).join(_streamed(store).select("file_name"), "file_name", "left_anti")
        batch.join(pending.select("file_name"), "file_name", "left_semi").distinct().write.mode("overwrite").parquet(arrived)
        rows = spark.read.parquet(arrived)
        whole = rows.groupBy("file_name").agg(
            (F.count_if(c("line_no") > 0) >= F.max(F.when(c("is_last"), c("line_no")))).alias("whole")).where("whole")
        rows.join(whole, "file_name", "left_anti").write.mode("overwrite").parquet(f"{waiting}/batch={batch_id}")
        worklist = pending.join(whole, "file_name", "left_semi")
        if not worklist.isEmpty():
            lines = rows.where(c("line_no") > 0).select("file_name", "line_no", "line")
            LD.load_files(store, lines, lines, worklist, run_ts, stop_at, STREAM_RUN)
        if store.refresh_due():
            LD.refresh_reconciliation(store, bank, overrides, run_ts)

    arrivals = stream_reader(spark, ARRIVAL_SCHEMA, source, glob, max_files_per_trigger)
    _run(arrivals.writeStream.foreachBatch(sink), f"{work_dir}/checkpoints/ingest")
    return _streamed(store).select("file_name", C.family_of().alias("family"), "reason", "status", "error", "rows_loaded")


def _streamed(store: TableStore) -> DataFrame:
    """Ledger rows that the stream has written."""
    return store.ledger_log().where(c("run_id") == STREAM_RUN)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
