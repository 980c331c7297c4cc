"""Restarted jobs end where an uninterrupted run ends; rate cards of any size are checked."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from settlekit.operators import fees
from settlekit.operators import reconcile as R
from settlekit.operators import warehouse as W
from settlekit.plans import loading as LD
from settlekit.sources.tables import load
from settlekit.streaming import streams as ST

RUN_TS = datetime(2025, 8, 1, 12, 0)


def test_latest_entries_stream_restarts(spark, small_dir, scratch):
    lines = load(spark, small_dir, "statement_lines")
    source, work = os.path.join(scratch, "lines"), os.path.join(scratch, "w")
    half = F.pmod(F.xxhash64("file_name"), F.lit(2))
    lines.where(half == 0).coalesce(1).write.parquet(source)
    ST.latest_entries_stream(spark, source, work)
    lines.where(half == 1).coalesce(1).write.mode("append").parquet(source)
    got = ST.latest_entries_stream(spark, source, work)
    assert sorted(map(tuple, got.select("nsu", "inst_no", "file_name").collect())) == sorted(
        map(tuple, R.latest_entries(W.fact_entries(lines)).select("nsu", "inst_no", "file_name").collect()))


def test_ingest_stopped_after_the_ledger_still_refreshes(spark, small_dir, scratch):
    tables = [load(spark, small_dir, name) for name in
              ("landing_files", "statement_lines", "extract_lines", "bank_lines", "advance_overrides")]
    store = LD.new_store(spark, os.path.join(scratch, "wh"), load(spark, small_dir, "load_ledger"))
    with pytest.raises(LD.IngestStopped):
        LD.daily_ingest(store, *tables, RUN_TS, stop_at="after_ledger")
    assert store.refresh_due()
    LD.daily_ingest(store, *tables, RUN_TS)
    assert not store.refresh_due()
    expected = R.expected_deposits(R.latest_entries(store.visible("entries"))).count()
    assert store.latest_snapshot("deposits").count() == expected


def test_rate_card_of_any_size(spark):
    card = spark.range(20_000).select(F.concat(F.lit("product "), "id").alias("product"), F.lit("a_vista").alias("plan"),
                                      F.lit(2).cast("decimal(9,4)").alias("rate_pct"))
    assert fees.checked_product_rates(card).count() == 20_000
    for bad in (card.unionAll(card.limit(1)), card.withColumn("plan", F.lit("other")), card.withColumn("rate_pct", -F.col("rate_pct"))):
        with pytest.raises(ValueError):
            fees.checked_product_rates(bad)


def test_distinct_cards_of_small_groups_are_exact(spark):
    fact = spark.range(6_000).select(
        (F.col("id") % 1500).cast("string").alias("store_id"), F.lit("2025-01-05").cast("date").alias("sale_date"),
        F.concat(F.lit("card"), (F.col("id") % 4500)).alias("card_number"))
    exact = fact.groupBy("store_id").agg(F.countDistinct("card_number").alias("n"))
    assert fees.approx_distinct_cards(fact).join(exact, "store_id").where("n_cards <> n").count() == 0
