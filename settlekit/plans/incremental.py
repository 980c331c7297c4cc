"""Reconciliation that follows the loads: only what a load touches is computed again."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions import layouts as L
from settlekit.functions.columns import net_amount
from settlekit.operators import reconcile as R
from settlekit.sources.changes import ChangingTables
from settlekit.sources.store import SUCCESS, TableStore, new_load_id

c = F.col
KEYS = {"files": ["file_name"], "states": R.KEY, "deposits": ["settlement_date"], "master": R.KEY}
REPORTED = ["status", "net", "settlement_date", "forecast_date", "remittance_date"]
DEPOSITS_SCHEMA = ("settlement_date date, expected decimal(15,2), n_entries bigint, bank_id bigint, received decimal(15,2), "
                   "difference decimal(15,2), match_status string, matched_at timestamp_ntz")


def reconciled_tables(store: TableStore) -> ChangingTables:
    """The tables that :func:`refresh_changes` keeps: deposits, master, and what they were computed from."""
    return ChangingTables(store.spark, store.path("reconciled"), KEYS)


def _changed_states(store: TableStore, tables: ChangingTables, path: str) -> DataFrame:
    """(nsu, inst_no, before, after) of the receivables that files loaded or retracted since the last refresh touch.

    New files only add versions, so their rows are combined with the stored
    state of their keys.  Where a retracted or reloaded file gave a key its
    state, the key is computed anew from the fact.
    """
    spark, entries = store.spark, store.visible("entries")
    states_schema = R.receivable_states(entries).schema
    loaded = store.current_ledger().where((c("status") == SUCCESS) & c("load_id").isNotNull()).select("file_name", "load_id")
    known = tables.current("files", "file_name string, load_id string")
    removed = known.join(loaded, ["file_name", "load_id"], "left_anti")
    loaded.join(known, ["file_name", "load_id"], "left_anti").withColumn("gone", F.lit(False)).unionByName(
        removed.join(loaded, "file_name", "left_anti").withColumn("gone", F.lit(True))).write.parquet(f"{path}/files")
    added = spark.read.parquet(f"{path}/files").where("NOT gone")

    states = tables.current("states", states_schema)
    lost = removed.select(c("file_name").alias("_lost"))
    stale = (states.join(lost, c("newest.file_name") == c("_lost"), "left_semi").select(*R.KEY)
             .union(states.join(lost, c("forecast.file_name") == c("_lost"), "left_semi").select(*R.KEY)).distinct())
    stale.write.parquet(f"{path}/stale")
    stale = spark.read.parquet(f"{path}/stale")
    R.receivable_states(entries.join(added, ["file_name", "load_id"], "left_semi")).write.parquet(f"{path}/added")
    fresh = spark.read.parquet(f"{path}/added")

    before = states.join(fresh.select(*R.KEY).union(stale).distinct(), R.KEY, "left_semi")
    after = before.join(stale, R.KEY, "left_anti").unionByName(fresh)
    if not stale.isEmpty():
        after = after.unionByName(R.receivable_states(entries.join(stale, R.KEY, "left_semi")))
    sides = [side.select(*R.KEY, F.struct("newest", "forecast").alias(name)) for side, name in ((before, "before"), (R.combined_states(after), "after"))]
    sides[0].join(sides[1], R.KEY, "full_outer").where("NOT before <=> after").write.parquet(f"{path}/states")
    return spark.read.parquet(f"{path}/states")


def _side(changed: DataFrame, name: str) -> DataFrame:
    return R.latest_of_states(changed.where(c(name).isNotNull()).select(*R.KEY, f"{name}.*"))


def _changed_deposits(changed: DataFrame, deposits: DataFrame, bank: DataFrame, run_ts: datetime) -> DataFrame:
    """New deposit rows of the dates on which a changed receivable was or is settled."""
    def settled(name: str, sign: int) -> DataFrame:
        return _side(changed, name).where(c("entry_type") == L.SETTLED).select(
            c("entry_date").alias("settlement_date"), (net_amount() * sign).alias("net"), F.lit(sign).alias("n"))

    moves = settled("before", -1).union(settled("after", 1)).groupBy("settlement_date").agg(F.sum("net").alias("net"), F.sum("n").alias("n"))
    expected = moves.join(deposits.select("settlement_date", "expected", "n_entries"), "settlement_date", "left").select(
        "settlement_date", (F.coalesce("expected", F.lit(0)) + F.coalesce("net", F.lit(0))).cast("decimal(15,2)").alias("expected"),
        (F.coalesce("n_entries", F.lit(0)) + c("n")).alias("n_entries"))
    return R.deposit_match(expected, R.bank_deposits(bank), run_ts=run_ts).withColumn("gone", c("n_entries") == 0)


def refresh_changes(store: TableStore, bank: DataFrame, overrides: DataFrame, run_ts: datetime) -> DataFrame:
    """Bring deposits and master up to date with the loaded files; return the instalments that changed.

    One row per receivable that is new, gone or differs in status, net amount or
    a date, with its ``status_before`` and ``net_before``.  The result equals a
    full refresh, also when files were retracted or loaded again; without such
    files nothing happens.  ``bank`` and ``overrides`` are the same in every
    call: dates and keys that only they touch aren't looked at.
    """
    tables = reconciled_tables(store)
    path = store.path(f"stage/changes-{new_load_id(run_ts)}")
    changed = _changed_states(store, tables, path)
    _changed_deposits(changed, tables.current("deposits", DEPOSITS_SCHEMA), bank, run_ts).write.parquet(f"{path}/deposits")
    deposits = store.spark.read.parquet(f"{path}/deposits")

    now = R.complete_master(_side(changed, "after"), overrides, deposits.where("NOT gone"))
    vanished = changed.where("after IS NULL").select(*R.KEY)
    now.withColumn("gone", F.lit(False)).unionByName(vanished.withColumn("gone", F.lit(True)), allowMissingColumns=True).write.parquet(f"{path}/master")
    master = store.spark.read.parquet(f"{path}/master")
    before = R.complete_master(_side(changed, "before"), overrides, deposits.where("NOT gone")).select(
        *R.KEY, F.struct(*REPORTED).alias("before"))
    report = master.join(before, R.KEY, "left").where(~F.struct(*REPORTED).eqNullSafe(c("before"))).select(
        *R.KEY, c("before.status").alias("status_before"), c("before.net").alias("net_before"), *REPORTED)
    report.write.parquet(f"{path}/report")

    new_states = changed.select(*R.KEY, "after.newest", "after.forecast", c("after").isNull().alias("gone"))
    tables.commit({"files": store.spark.read.parquet(f"{path}/files"), "states": new_states, "deposits": deposits, "master": master})
    return store.spark.read.parquet(f"{path}/report")


def load_number(name: str = "file_name") -> Column:
    """In which of five loads a file comes: the last character of its name modulo 5, 0 where that is no digit."""
    return F.coalesce(F.right(c(name), F.lit(1)).try_cast("int") % 5, F.lit(0))
