"""However a file's lines arrive, and wherever the stream is stopped, it ends where the daily ingest ends."""

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from settlekit.plans import loading as LD
from settlekit.sources.store import TableStore
from settlekit.sources.tables import load
from settlekit.streaming import streams as ST

RUN_TS = datetime(2025, 8, 1, 12, 0)


def rows(df):
    return Counter(tuple(r) for r in df.drop("loaded_at", "load_id").collect())


def test_split_repeated_and_interrupted_arrivals_equal_the_daily_ingest(spark, small_dir, scratch):
    landing, ledger, bank, overrides = (load(spark, small_dir, name) for name in
                                        ("landing_files", "load_ledger", "bank_lines", "advance_overrides"))
    statements, extracts = load(spark, small_dir, "statement_lines"), load(spark, small_dir, "extract_lines")
    daily = LD.new_store(spark, os.path.join(scratch, "daily"), ledger)
    expected = rows(LD.daily_ingest(daily, landing, statements, extracts, bank, overrides, RUN_TS))

    lines = statements.unionByName(extracts)
    flagged = lines.join(lines.groupBy("file_name").agg(F.max("line_no").alias("end")), "file_name").select(
        "file_name", "line_no", (F.col("line_no") == F.col("end")).alias("is_last"), "line")
    without = landing.select("file_name").distinct().join(lines, "file_name", "left_anti").select(
        "file_name", F.lit(0).alias("line_no"), F.lit(True).alias("is_last"), F.lit(None).cast("string").alias("line"))
    source, work = os.path.join(scratch, "lines"), os.path.join(scratch, "work")
    args = (spark, source, landing, ledger, bank, overrides, work, RUN_TS)
    # Even lines first, most files in halves; then the odd ones, some lines again, and files without lines.
    flagged.where("line_no % 2 = 0").coalesce(1).write.parquet(source)
    ST.ingest_stream(*args)
    flagged.where("line_no % 2 = 1 OR line_no = 2").unionByName(without).coalesce(1).write.mode("append").parquet(source)
    for point in ("after_parse", "after_entries", "after_data", "after_ledger"):
        with pytest.raises(StreamingQueryException):
            ST.ingest_stream(*args, stop_at=point)
    assert rows(ST.ingest_stream(*args)) == expected
    flagged.limit(50).coalesce(1).write.mode("append").parquet(source)
    assert rows(ST.ingest_stream(*args)) == expected

    streamed = TableStore(spark, f"{work}/warehouse")
    for table in LD.LOADED_TABLES:
        assert rows(streamed.visible(table)) == rows(daily.visible(table))
    for table, keys in LD.DIMENSIONS.items():
        assert rows(streamed.dimension(table, keys)) == rows(daily.dimension(table, keys))
    assert rows(streamed.latest_snapshot("master")) == rows(daily.latest_snapshot("master"))
