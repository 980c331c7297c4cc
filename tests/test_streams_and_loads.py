"""Stream results equal batch results; loads obey their rerun, restart and retraction laws."""

import os
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from settlekit.operators import reconcile as R
from settlekit.operators import warehouse as W
from settlekit.plans import loading as LD
from settlekit.plans import runs
from settlekit.sources.store import TableStore
from settlekit.sources.tables import load
from settlekit.streaming import streams as ST

RUN_TS = datetime(2025, 8, 1, 12, 0)


def rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_bank_stream_equals_batch_with_split_late_and_repeated_lines(spark, small_dir, scratch):
    bank = load(spark, small_dir, "bank_lines")
    src = os.path.join(scratch, "bank_src")
    # Newest lines arrive first, and one chunk arrives twice.
    chunks = bank.withColumn("k", F.col("line_id") % 4)
    for k in [3, 2, 1, 0, 2]:
        chunks.filter(F.col("k") == k).drop("k").coalesce(1).write.mode("append").parquet(src)
    got = ST.bank_deposits_stream(spark, src, os.path.join(scratch, "w"), max_files_per_trigger=1)
    assert rows(got) == rows(R.bank_deposits(bank), ["posted_date", "received", "bank_id", "n_lines"])


def test_bank_stream_restart_resumes(spark, small_dir, scratch):
    bank = load(spark, small_dir, "bank_lines")
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "w")
    bank.filter(F.col("line_id") % 2 == 0).coalesce(1).write.parquet(src)
    ST.bank_deposits_stream(spark, src, work)
    bank.filter(F.col("line_id") % 2 == 1).coalesce(1).write.mode("append").parquet(src)
    got = ST.bank_deposits_stream(spark, src, work)
    assert rows(got) == rows(R.bank_deposits(bank), ["posted_date", "received", "bank_id", "n_lines"])


def test_latest_entries_stream_equals_batch_in_any_order(spark, small_dir, scratch):
    lines = load(spark, small_dir, "statement_lines")
    src = os.path.join(scratch, "lines")
    # Whole files per chunk; later files arrive first.
    month = F.substring(F.element_at(F.split("file_name", "_"), 4), 1, 6)
    for m in sorted({r[0] for r in lines.select(month).distinct().collect()}, reverse=True):
        lines.filter(month == m).coalesce(1).write.mode("append").parquet(src)
    got = ST.latest_entries_stream(spark, src, os.path.join(scratch, "w"), max_files_per_trigger=3)
    assert rows(got) == rows(R.latest_entries(W.fact_entries(lines)))


def test_daily_ingest_rerun_changes_nothing(spark, small_dir, scratch):
    t = {n: load(spark, small_dir, n) for n in ["landing_files", "load_ledger", "statement_lines",
                                                 "extract_lines", "bank_lines", "advance_overrides"]}
    store = LD.new_store(spark, os.path.join(scratch, "wh"), t["load_ledger"])
    args = (store, t["landing_files"], t["statement_lines"], t["extract_lines"], t["bank_lines"],
            t["advance_overrides"], RUN_TS)
    first = LD.daily_ingest(*args)
    assert first.count() > 0
    before = rows(store.visible("entries").drop("loaded_at", "load_id"))
    second = LD.daily_ingest(*args)
    # Only failed files come back, as retries, and they fail again.
    assert {(r.reason, r.status) for r in second.collect()} <= {("retry", "ERRO")}
    assert second.count() == first.filter(F.col("status") == "ERRO").count()
    assert rows(store.visible("entries").drop("loaded_at", "load_id")) == before
    # A file has visible rows only when its ledger row is a success.
    vis = LD.visible_rows_per_file(store).join(store.current_ledger(), "file_name")
    assert vis.filter(F.col("status") != "SUCESSO").count() == 0


def test_restart_equals_uninterrupted_run(spark, small_dir):
    restarted = {r.file_name: (r.status, r.fact_rows) for r in runs.ingest_restart(spark, small_dir).collect()}
    plain = {r.file_name: (r.status, r.rows_loaded) for r in runs.daily_ingest(spark, small_dir).collect()}
    assert restarted == plain


def test_retract_then_reload_restores(spark, small_dir, scratch):
    lines, xlines = load(spark, small_dir, "statement_lines"), load(spark, small_dir, "extract_lines")
    store = TableStore(spark, os.path.join(scratch, "wh"))
    LD.load_all(store, lines, xlines, RUN_TS)
    before = rows(store.visible("entries").drop("loaded_at", "load_id"))
    names = store.visible("entries").select("file_name").distinct().limit(2)
    names = spark.createDataFrame(names.collect(), "file_name string")
    store.retract(names, RUN_TS)
    remaining = store.visible("entries").join(names, "file_name", "left_semi").count()
    assert remaining == 0
    out = LD.reload_files(store, lines, xlines, names, RUN_TS)
    assert rows(store.visible("entries").drop("loaded_at", "load_id")) == before
    assert {r.status for r in out.collect()} <= {"SUCESSO", None}


def test_deposit_stream_equals_batch_with_late_files(spark, small_dir, scratch):
    lines = load(spark, small_dir, "statement_lines")
    bank = load(spark, small_dir, "bank_lines")
    s_src, b_src = os.path.join(scratch, "s"), os.path.join(scratch, "b")
    month = F.substring(F.element_at(F.split("file_name", "_"), 4), 1, 6)
    # Statement files arrive newest month first; bank lines in two halves.
    for m in sorted({r[0] for r in lines.select(month).distinct().collect()}, reverse=True):
        lines.filter(month == m).coalesce(1).write.mode("append").parquet(s_src)
    for k in [1, 0]:
        bank.filter(F.col("line_id") % 2 == k).coalesce(1).write.mode("append").parquet(b_src)
    got = ST.deposit_match_stream(spark, s_src, b_src, os.path.join(scratch, "w"), max_files_per_trigger=4)
    fact = W.fact_entries(lines)
    want = R.deposit_match(R.expected_deposits(R.latest_entries(fact)), R.bank_deposits(bank))
    cols = ["settlement_date", "expected", "n_entries", "bank_id", "received", "difference", "match_status"]
    assert rows(got, cols) == rows(want, cols)
