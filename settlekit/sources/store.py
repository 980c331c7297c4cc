"""Parquet folders for loaded tables, with file-level visibility through the ledger.

Layout under one root folder (a shared, cluster-visible path):

``<table>/load_id=<id>/``  rows appended by one load (entries, family B tables)
``dim_<name>/part=<id>/``  insert-only dimension rows
``ledger/part=<id>/``      ledger rows, appended after the data they describe
``refresh/id=<id>/...``    reconciliation snapshots; ``refresh_log`` commits them

A loaded file is visible only when the current ledger row for its name says
'SUCESSO' and names the load that wrote it, so a run that stops after writing
data but before its ledger row leaves nothing visible.

Several runs may write at once, each into folders of its own.  Every ledger row carries the version after the
one its run has seen, and of the rows of a file the highest version counts.  Two
runs that started from the same ledger write the same version; then a success
goes before a failure, and the load id decides between two successes.  So exactly
one load of a file counts, whichever run is faster and whatever their clocks say.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

c = F.col
SUCCESS = "SUCESSO"
RETRACTED = "RETIRADO"

LEDGER_FIELDS = {
    "file_name": "string", "status": "string", "error": "string", "generated_on": "date", "processed_at": "timestamp_ntz",
    "path": "string", "load_id": "string", "version": "bigint", "run_id": "string", "reason": "string", "rows_loaded": "bigint",
}
LEDGER_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in LEDGER_FIELDS.items())
REFRESH_SCHEMA = "refresh_id string, covers bigint, version bigint"


def new_load_id(run_ts: datetime | None = None) -> str:
    stamp = (run_ts or datetime.now()).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:10]}"


class TableStore:
    """Loaded tables of one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a stored table; an absent table is empty (with ``schema``)."""
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], schema)

    # Appends -------------------------------------------------------------------

    def append(self, table: str, df: DataFrame, load_id: str) -> None:
        """Write ``df`` as the new partition ``load_id`` of ``table``."""
        folder = f"{self.path(table)}/load_id={load_id}"
        df.write.parquet(folder)
        self.made.add(folder)

    def _append_part(self, table: str, df: DataFrame) -> None:
        """Add rows in a folder of their own: jobs that write to one folder would clear each other's unfinished files."""
        df.write.parquet(f"{self.path(table)}/part=p{uuid.uuid4().hex[:12]}")

    def insert_missing(self, table: str, batch: DataFrame, keys: list[str]) -> None:
        """Append the batch rows whose key is not stored yet (insert-only dimension)."""
        try:
            existing = self.spark.read.parquet(self.path(table)).select(*keys)
            new_rows = batch.join(existing, keys, "left_anti")
        except AnalysisException:
            new_rows = batch
        self._append_part(table, new_rows)

    def dimension(self, table: str, keys: list[str]) -> DataFrame:
        """One row per key, also where two runs inserted the same key at once."""
        rows = self.read(table)
        others = [name for name in rows.columns if name not in (*keys, "part")]
        one = rows.groupBy(*keys).agg(F.min_by(F.struct("part", *others), "part").alias("row"))
        return one.select(*keys, *[f"row.{name}" for name in others])

    def _append_ledger(self, rows: DataFrame) -> None:
        self._append_part("ledger", rows.select(*[(c(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)
                                                  for name, kind in LEDGER_FIELDS.items()]))

    def record(self, rows: DataFrame) -> None:
        """Append ledger rows; columns of the ledger that ``rows`` lacks stay null.

        ``version`` is the version that the run saw, null for none.  A file that
        another run has loaded since then keeps that run's row.
        """
        newer = self.current_ledger().filter(c("status") == SUCCESS).select("file_name", c("version").alias("_newer"))
        seen = F.coalesce(c("version"), F.lit(0)) if "version" in rows.columns else F.lit(0)
        self._append_ledger(rows.withColumn("version", seen + 1).join(newer, "file_name", "left")
                            .where(c("_newer").isNull() | (c("_newer") < c("version"))))

    def seed_ledger(self, ledger: DataFrame) -> None:
        """Start the ledger from an existing one (rows with no load in this store)."""
        self.record(ledger.select("file_name", "status", "error", "generated_on", "processed_at", "path"))

    # Reads ---------------------------------------------------------------------

    def ledger_log(self) -> DataFrame:
        return self.read("ledger", LEDGER_SCHEMA)

    def versions(self, log: DataFrame | None = None) -> DataFrame:
        """The highest version of every file that was ever in the ledger, retracted ones included."""
        return (self.ledger_log() if log is None else log).groupBy("file_name").agg(F.max("version").alias("version"))

    def current_ledger(self, log: DataFrame | None = None) -> DataFrame:
        """The row that counts for each file, retracted files left out; ``log`` may hold a part of the ledger's rows."""
        log = self.ledger_log() if log is None else log
        others = [name for name in LEDGER_FIELDS if name not in ("file_name", "version", "load_id")]
        newest = F.max(F.struct("version", (c("status") == SUCCESS).alias("loaded"), "load_id", F.struct(*others).alias("rest")))
        current = log.groupBy("file_name").agg(newest.alias("row"))
        return (current.select("file_name", *[f"row.{name}" if name in ("version", "load_id") else f"row.rest.{name}"
                                              for name in LEDGER_FIELDS if name != "file_name"])
                .filter(c("status") != RETRACTED))

    def visible(self, table: str, schema: str | None = None) -> DataFrame:
        """Rows of ``table`` whose file's current ledger row is a success naming their load."""
        ok = self.current_ledger().filter(c("status") == SUCCESS).select("file_name", "load_id")
        return self.read(table, schema).join(ok, ["file_name", "load_id"], "left_semi")

    # Removal -------------------------------------------------------------------

    def retract(self, names: DataFrame, run_ts: datetime) -> None:
        """Hide named files from every loaded table and the ledger (dimensions stay).

        Names that are not in the ledger change nothing.  :meth:`remove_hidden`
        then takes the rows off the disk.
        """
        self._append_ledger(self.current_ledger().join(names.select("file_name"), "file_name", "left_semi").select(
            "file_name", (c("version") + 1).alias("version"), F.lit(RETRACTED).alias("status"),
            F.lit(run_ts).alias("processed_at")))

    def remove_hidden(self, tables: list[str], run_ts: datetime) -> list[str]:
        """Take rows that no reader sees off the disk; return the replaced folders that are left.

        Only load folders with hidden rows are rewritten: their visible rows go
        to a new load, the ledger is switched to it, and then the old folders
        go.  A stop at any point loses nothing, and the next call goes on.
        Folders written by an earlier run are not deleted here but returned,
        for whoever looks after the storage.  Don't call this while a load runs:
        its rows are hidden until it ends.
        """
        left = []
        for table in tables:
            try:
                rows = self.spark.read.parquet(self.path(table))
            except AnalysisException:
                continue
            current = self.current_ledger().filter(c("status") == SUCCESS)
            stored = rows.select("file_name", "load_id").distinct()
            hidden = stored.join(current, ["file_name", "load_id"], "left_anti").select("load_id").distinct()
            affected = [r.load_id for r in hidden.collect()]
            if not affected:
                continue
            load_id = new_load_id(run_ts)
            kept = self.visible(table).where(c("load_id").isin(affected)).drop("load_id")
            self.append(table, kept, load_id)
            moved = self.read(table).where(c("load_id") == load_id).select("file_name").distinct()
            self._append_ledger(current.join(moved, "file_name", "left_semi")
                                .withColumn("load_id", F.lit(load_id)).withColumn("version", c("version") + 1))
            left += [folder for old in affected if not self._delete(folder := f"{self.path(table)}/load_id={old}")]
        return left

    def _delete(self, folder: str) -> bool:
        """Delete a load folder, if this store object wrote it."""
        if folder not in self.made:
            return False
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.made.remove(folder)
        return True

    # Snapshots -------------------------------------------------------------------

    def changes(self) -> int:
        """How many ledger rows so far loaded, moved or retracted a file; it only grows."""
        return self.ledger_log().where(c("load_id").isNotNull() | (c("status") == RETRACTED)).count()

    def _newest_refresh(self):
        return self.read("refresh_log", REFRESH_SCHEMA).orderBy(c("covers").desc(), c("version").desc(), "refresh_id").first()

    def write_snapshot(self, tables: dict[str, DataFrame], covers: int = 0) -> str:
        """Write several tables under one new refresh id, then commit them together.

        ``covers`` is what :meth:`changes` said before the tables were computed:
        of two refreshes the one that saw more of the ledger counts.
        """
        rid = uuid.uuid4().hex[:12]
        for name, df in tables.items():
            df.write.parquet(f"{self.path('refresh')}/id={rid}/{name}")
        before = self._newest_refresh()
        self._append_part("refresh_log", self.spark.createDataFrame(
            [(rid, covers, before.version + 1 if before else 1)], REFRESH_SCHEMA))
        return rid

    def refresh_due(self) -> bool:
        """Whether a file was loaded or retracted after the newest refresh, by this run or by one that stopped."""
        newest = self._newest_refresh()
        return self.changes() > (newest.covers if newest else 0)

    def latest_snapshot(self, name: str) -> DataFrame:
        """The named table of the newest committed refresh."""
        return self.spark.read.parquet(f"{self.path('refresh')}/id={self._newest_refresh().refresh_id}/{name}")
