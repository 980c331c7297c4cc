"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.session import new_work_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours of each node onto its smallest one: the larger neighbours, or the smaller and the node itself."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if large else both.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    hung = around.join(least, "a")
    moved = (hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if large else
             hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternating stars: each round writes its edges to the shared folder, and the
    rounds end when every node hangs directly on the smallest of its component.
    """
    spark = edges.sparkSession
    work_dir = new_work_dir(spark, "components")
    edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().write.parquet(f"{work_dir}/0")
    turn, before = 0, None
    while True:
        edges = spark.read.parquet(f"{work_dir}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        turn, before = turn + 1, state
        _star(_star(edges, large=True), large=False).write.parquet(f"{work_dir}/{turn}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
