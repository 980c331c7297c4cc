"""Loading jobs: statement and extract loads, the daily run, restarts and retractions.

Each run validates every pending file in one distributed pass, appends the
accepted files' rows under a new load id, and only then appends the ledger
rows that make them visible (see :mod:`settlekit.sources.store`).  Small
per-file tables (work list, verdicts) are written to the run's folder and
read back, which cuts their lineage and keeps every later step from
recomputing the validation.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import control as C
from settlekit.operators import extract as X
from settlekit.operators import reconcile as R
from settlekit.operators import warehouse as W
from settlekit.sources.store import SUCCESS, TableStore, new_load_id

c = F.col
FAILURE = "ERRO"

EXTRACT_TABLES = {"extract_sales": X.extract_sales, "extract_financial": X.extract_financial,
                  "extract_balances": X.extract_balances}
LOADED_TABLES = ["entries", *EXTRACT_TABLES]
DIMENSIONS = {"dim_date": ["date"], "dim_store": ["store_id"], "dim_product": ["product"],
              "dim_brand": ["brand", "txn_type"]}


class IngestStopped(RuntimeError):
    """Raised by a run told to stop part way (used to exercise restarts)."""


def _run_all(tasks: list, workers: int = 4) -> None:
    """Run independent write jobs concurrently and re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()


def _stage(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Write a small per-file table to the run folder and read it back."""
    path = store.path(f"stage/{name}")
    df.write.mode("errorifexists").parquet(path)
    return store.spark.read.parquet(path)


def load_files(store: TableStore, statement_lines: DataFrame, extract_lines: DataFrame,
               worklist: DataFrame, run_ts: datetime, stop_at: str | None = None, run_id: str | None = None,
               on_start: Callable[[], None] | None = None) -> DataFrame:
    """Validate and load the work-list files; return one outcome row per work-list file.

    ``worklist`` has file_name, family, reason and folder.  Steps: stage the work
    list with the ledger versions it is based on, parse every line once into a
    staged table, judge the files by it, append accepted rows (entries,
    dimensions, family B tables), then append the ledger rows.  ``stop_at``
    ('after_parse', 'after_entries', 'after_data', 'after_ledger') raises
    :class:`IngestStopped` at that point, as a crash would; ``on_start`` is called
    once the work list is staged.
    """
    load_id = new_load_id(run_ts)

    def reached(point: str) -> None:
        if stop_at == point:
            raise IngestStopped(load_id)

    wl = _stage(store, f"worklist-{load_id}", worklist.select("file_name", "family", "reason", "folder")
                .join(store.versions(), "file_name", "left"))
    if on_start is not None:
        on_start()
    names_a = wl.filter(c("family") == "A").select("file_name")
    names_b = wl.filter(c("family") == "B").select("file_name")
    a_lines = statement_lines.join(names_a, "file_name", "left_semi")
    b_lines = extract_lines.join(names_b, "file_name", "left_semi")

    with ThreadPoolExecutor(max_workers=2) as pool:
        fa = pool.submit(_stage, store, f"parsed-{load_id}", W.checked_entries(a_lines))
        fb = pool.submit(_stage, store, f"verdicts-b-{load_id}", X.extract_verdicts(b_lines, run_ts.date()))
        parsed, vb = fa.result(), fb.result()
    va = _stage(store, f"verdicts-a-{load_id}", W.statement_verdicts(a_lines, checked=parsed))
    reached("after_parse")

    fact = W.fact_entries(a_lines, loaded_at=F.lit(run_ts), load_id=load_id, verdicts=va, checked=parsed).drop("load_id")
    store.append("entries", fact, load_id)
    reached("after_entries")
    accepted = W.accepted_typed(a_lines, va, parsed)
    # The dimension inserts and the family B appends are independent Spark jobs;
    # they run concurrently and all finish before any ledger row is written.
    writes = [
        lambda: store.insert_missing("dim_date", W.dim_date(accepted), DIMENSIONS["dim_date"]),
        lambda: store.insert_missing("dim_store", W.dim_store(accepted), DIMENSIONS["dim_store"]),
        lambda: store.insert_missing("dim_product", W.dim_product(accepted), DIMENSIONS["dim_product"]),
        lambda: store.insert_missing("dim_brand", W.dim_brand(accepted), DIMENSIONS["dim_brand"]),
    ]
    for table, parse in EXTRACT_TABLES.items():
        writes.append(lambda table=table, parse=parse: store.append(table, X.accepted_only(parse(b_lines), vb), load_id))
    _run_all(writes)
    reached("after_data")

    verdicts = (va.select("file_name", "status", "rows", "error", "generated_on")
                .unionByName(vb.select("file_name", "status", "rows", "error", c("issued_on").alias("generated_on"))))
    outcomes = _stage(store, f"outcomes-{load_id}", C.run_outcomes(wl, verdicts))
    run = F.lit(run_ts).cast("timestamp_ntz")
    store.record(outcomes.join(verdicts.select("file_name", "generated_on"), "file_name", "left")
                 .join(wl.select("file_name", "folder", "version"), "file_name")
                 .select("file_name", "status", "error",
                         F.coalesce(c("generated_on"), F.to_date(run)).alias("generated_on"),
                         run.alias("processed_at"),
                         F.concat_ws("/", c("folder"), c("file_name")).alias("path"),
                         F.when(c("status") == SUCCESS, F.lit(load_id)).alias("load_id"),
                         "version", F.lit(run_id).alias("run_id"), "reason", "rows_loaded"))
    reached("after_ledger")
    return outcomes


def refresh_reconciliation(store: TableStore, bank: DataFrame, overrides: DataFrame,
                           run_ts: datetime) -> str:
    """Recompute deposits and master from the visible fact; both are committed together."""
    covers = store.changes()
    fact = store.visible("entries")
    expected = R.expected_deposits(R.latest_entries(fact))
    deposits = R.deposit_match(expected, R.bank_deposits(bank), run_ts=run_ts)
    path = store.path(f"stage/deposits-{new_load_id(run_ts)}")
    deposits.write.parquet(path)
    deposits = store.spark.read.parquet(path)
    master = R.reconciliation_master(fact, overrides, deposits)
    return store.write_snapshot({"deposits": deposits, "master": master}, covers)


def daily_ingest(store: TableStore, landing: DataFrame, statement_lines: DataFrame, extract_lines: DataFrame,
                 bank: DataFrame, overrides: DataFrame, run_ts: datetime, stop_at: str | None = None,
                 on_start: Callable[[], None] | None = None) -> DataFrame:
    """The daily run against the store's ledger: work list, load, record, refresh.

    Returns one row per work-list file (file_name, family, reason, status,
    error, rows_loaded).  A second run with the updated ledger finds an empty
    work list and changes nothing.
    """
    manifest = C.file_manifest(landing)
    worklist = C.file_worklist(manifest, store.current_ledger())
    outcomes = load_files(store, statement_lines, extract_lines, worklist, run_ts, stop_at, on_start=on_start)
    if store.refresh_due():
        refresh_reconciliation(store, bank, overrides, run_ts)
    return outcomes.select("file_name", "family", "reason", "status", "error", "rows_loaded")


def new_store(spark: SparkSession, root: str, ledger: DataFrame | None = None) -> TableStore:
    store = TableStore(spark, root)
    if ledger is not None:
        store.seed_ledger(ledger)
    return store


def load_all(store: TableStore, statement_lines: DataFrame, extract_lines: DataFrame,
             run_ts: datetime, names: DataFrame | None = None) -> DataFrame:
    """Load every file of both line tables (or only ``names``) not already loaded successfully."""
    files = (statement_lines.select("file_name").distinct()
             .unionByName(extract_lines.select("file_name").distinct()).distinct())
    if names is not None:
        files = files.join(names.select("file_name"), "file_name", "left_semi")
    done = store.current_ledger().filter(c("status") == SUCCESS).select("file_name")
    pending = files.join(done, "file_name", "left_anti")
    worklist = pending.select("file_name", C.family_of().alias("family"), F.lit("new").alias("reason"),
                              F.lit("inbox").alias("folder"))
    return load_files(store, statement_lines, extract_lines, worklist, run_ts)


def statement_load(store: TableStore, statement_lines: DataFrame, run_ts: datetime) -> DataFrame:
    """Load every statement file; one row per file with its header date, status and rows."""
    empty = statement_lines.limit(0)
    out = load_all(store, statement_lines.filter(C.family_of() == "A"), empty, run_ts)
    dates = W.file_dates(statement_lines)
    return out.join(dates, "file_name", "left").select("file_name", "generated_on", "status", "rows_loaded")


def extract_load(store: TableStore, extract_lines: DataFrame, run_ts: datetime) -> DataFrame:
    """Load every extract file; one row per file with kind, status and rows per table."""
    empty = extract_lines.limit(0)
    out = load_all(store, empty, extract_lines.filter(C.family_of() == "B"), run_ts)
    counts = X.extract_verdicts(extract_lines, run_ts.date()).select(
        "file_name", "kind", "sales_rows", "financial_rows", "balance_rows")
    return out.join(counts, "file_name", "left").select("file_name", "kind", "status", "sales_rows",
                                                        "financial_rows", "balance_rows")


def visible_rows_per_file(store: TableStore) -> DataFrame:
    """Visible detail rows per file across the entries fact and the family B tables."""
    parts = [store.visible(t, "file_name string, line_no int, load_id string").select("file_name")
             for t in LOADED_TABLES]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("file_name").agg(F.count("*").alias("rows"))


def reload_files(store: TableStore, statement_lines: DataFrame, extract_lines: DataFrame,
                 names: DataFrame, run_ts: datetime) -> DataFrame:
    """Load the current lines of ``names`` again in place of what was loaded of them.

    The new ledger row of a file replaces the old one, so the file is never
    missing in between; then its old rows leave the disk.  A name without lines
    keeps what is loaded.
    """
    before = _stage(store, f"rows-before-{new_load_id(run_ts)}",
                    names.join(visible_rows_per_file(store), "file_name", "left"))
    family = C.family_of()
    present = (statement_lines.where(family == "A").select("file_name")
               .union(extract_lines.where(family == "B").select("file_name")).distinct())
    worklist = present.join(names.select("file_name"), "file_name", "left_semi").select(
        "file_name", family.alias("family"), F.lit("reload").alias("reason"), F.lit("inbox").alias("folder"))
    reloaded = load_files(store, statement_lines, extract_lines, worklist, run_ts)
    store.remove_hidden(LOADED_TABLES, run_ts)
    after = visible_rows_per_file(store)
    return (before.join(after.withColumnRenamed("rows", "rows_after"), "file_name", "left")
            .join(reloaded.select("file_name", "status"), "file_name", "left")
            .select("file_name", F.coalesce(c("rows"), F.lit(0)).cast("bigint").alias("rows_before"),
                    F.coalesce(c("rows_after"), F.lit(0)).cast("bigint").alias("rows_after"), "status"))


def stored_rows_per_file(store: TableStore) -> DataFrame:
    """Rows per file that lie in the loaded tables, hidden ones included."""
    tables = [store.read(t, "file_name string").select("file_name") for t in LOADED_TABLES]
    return reduce(DataFrame.unionByName, tables).groupBy("file_name").agg(F.count("*").alias("rows"))


def offboard_files(store: TableStore, names: DataFrame, bank: DataFrame, overrides: DataFrame, run_ts: datetime) -> DataFrame:
    """Erase ``names`` from the loaded tables, refresh reconciliation and count every loaded file's stored rows.

    One row per file loaded before: file_name, family, rows_before, rows_after.
    """
    loaded = store.current_ledger().where(c("status") == SUCCESS).select("file_name", C.family_of().alias("family"))
    before = _stage(store, f"rows-before-{new_load_id(run_ts)}", loaded.join(
        stored_rows_per_file(store).withColumnRenamed("rows", "rows_before"), "file_name", "left"))
    store.retract(names, run_ts)
    store.remove_hidden(LOADED_TABLES, run_ts)
    if store.refresh_due():
        refresh_reconciliation(store, bank, overrides, run_ts)
    return (before.join(stored_rows_per_file(store).withColumnRenamed("rows", "rows_after"), "file_name", "left")
            .fillna(0, ["rows_before", "rows_after"]))


def concurrent_ingests(stores: list[TableStore], *inputs, run_ts: datetime) -> None:
    """Run the daily ingest through several store objects at once, all from the same work list."""
    all_started = threading.Barrier(len(stores))
    _run_all([lambda store=store: daily_ingest(store, *inputs, run_ts, on_start=all_started.wait) for store in stores], len(stores))


def onboard_files(store: TableStore, lines: DataFrame, bank: DataFrame, overrides: DataFrame,
                  run_ts: datetime) -> DataFrame:
    """Load further statement files, refresh reconciliation and return the deposit days that changed.

    The store holds the merchants loaded and reconciled so far.  Receivable keys
    carry no merchant, so a day can also change because a new file holds a
    newer version of another merchant's receivable.
    """
    def deposits(moment: str) -> DataFrame:
        return store.latest_snapshot("deposits").select(
            "settlement_date", c("expected").alias(f"expected_{moment}"), c("n_entries").alias(f"n_{moment}"),
            c("match_status").alias(f"status_{moment}"))

    before = deposits("before")
    load_all(store, lines, lines.limit(0), run_ts)
    refresh_reconciliation(store, bank, overrides, run_ts)
    same = c("expected_before").eqNullSafe(c("expected_after")) & c("n_before").eqNullSafe(c("n_after"))
    return before.join(deposits("after"), "settlement_date", "full_outer").where(~same).select(
        "settlement_date", "expected_before", "expected_after", "n_before", "n_after", "status_before", "status_after")


def accepted_before(statement_lines: DataFrame, cut: date) -> tuple[DataFrame, DataFrame]:
    """Names of statement files whose header date is before / on or after ``cut``."""
    v = W.file_dates(statement_lines)
    cut_col = F.lit(str(cut)).cast("date")
    early = v.filter(c("generated_on") < cut_col).select("file_name")
    late = v.filter(~(c("generated_on") < cut_col) | c("generated_on").isNull()).select("file_name")
    return early, late


def keyed_upsert(target: DataFrame, updates: DataFrame, keys: list[str], columns: list[str],
                 run_ts: datetime) -> DataFrame:
    """Insert new keys, overwrite ``columns`` of existing keys, keep the rest, stamp ``updated_at``.

    A full outer join on the key with presence flags; the caller writes the
    result as a new snapshot, never over its input.
    """
    run = F.lit(run_ts).cast("timestamp_ntz")
    t = target.withColumn("_in_t", F.lit(True))
    u = updates.select(*keys, *[c(x).alias(f"_u_{x}") for x in columns]).withColumn("_in_u", F.lit(True))
    j = t.join(u, keys, "full_outer")
    in_u = F.coalesce(c("_in_u"), F.lit(False))
    in_t = F.coalesce(c("_in_t"), F.lit(False))
    out = [*[c(k) for k in keys]]
    out += [F.when(in_u, c(f"_u_{x}")).otherwise(c(x)).alias(x) for x in columns]
    out += [F.when(in_t, c("created_at")).otherwise(run).alias("created_at"),
            F.when(in_u, run).otherwise(c("updated_at")).alias("updated_at")]
    return j.select(*out)
