"""Keyed tables that change a little at a time.

A table is a base and the change sets since then, each a folder of full rows with
a ``gone`` flag.  A row in the commit log makes the change sets of all tables
visible together.  Readers take the newest row per key.  When the change sets
have grown to a quarter of the base, they are merged into a new base, so reading
costs the same after many changes, and writing stays in proportion to them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators.reconcile import newest_per_key

COMMIT_SCHEMA = "change int, base int"
MERGE_SHARE = 0.25


class ChangingTables:
    """Tables under one folder, by name with their key columns; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, list[str]]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys

    def _last(self) -> tuple[int, int]:
        """The newest committed change and the one that holds its base; (0, 1) before the first."""
        try:
            last = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits").orderBy(F.col("change").desc()).first()
        except AnalysisException:
            last = None
        return (last.change, last.base) if last else (0, 1)

    def _rows(self, name: str) -> DataFrame:
        change, base = self._last()
        return self.spark.read.parquet(f"{self.root}/{name}").where(F.col("change").between(base, change))

    def current(self, name: str, schema: str | None = None) -> DataFrame:
        """The rows of a table as of the newest commit; without one, an empty table of ``schema``."""
        change, base = self._last()
        if not change:
            return self.spark.createDataFrame([], schema)
        rows = self._rows(name)
        if change > base:
            rows = newest_per_key(rows, self.keys[name], ["change"])
        return rows.where("NOT gone").drop("gone", "change")

    def commit(self, changes: dict[str, DataFrame]) -> None:
        """Add a change set (rows with ``gone``) to every table, visible together or not at all."""
        change, base = self._last()
        self._write(change + 1, base, changes)
        if any(self._grown(name, base) for name in self.keys):
            self._write(change + 2, change + 2, {name: self.current(name).withColumn("gone", F.lit(False)) for name in self.keys})

    def _grown(self, name: str, base: int) -> bool:
        rows = self._rows(name)
        return rows.where(F.col("change") > base).count() > MERGE_SHARE * rows.where(F.col("change") == base).count()

    def _write(self, change: int, base: int, tables: dict[str, DataFrame]) -> None:
        for name in self.keys:
            tables[name].write.mode("overwrite").parquet(f"{self.root}/{name}/change={change}")
        self.spark.createDataFrame([(change, base)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
