"""Prefix trie of conversations: which openings are shared, and what sharing saves.

A node stands for the first turns that some conversations have in common.  Totals
of subtrees are passed upwards by time-forward processing: nodes are sorted with
the deepest level first, and each sends its totals through a priority queue to its
parent, which comes later in the order.

The trie is cut into shards, subtrees whose nodes have conversations of the same
order of magnitude.  So no level of a shard has more than ``SPREAD`` nodes and no
shard more than ``SPREAD * BAND``, whatever opening or conversation is frequent or
long.  Spark sorts the nodes and spills where needed; the queue holds two levels
of one shard at most.  Shards of the same kind run side by side, those with many
conversations after those with few, and take up what the roots below them sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.session import new_work_dir

BLOCK = 4096
SPREAD = 1000
BAND = 50_000
KEY = ["depth", "p1", "p2"]
PARENT_KEY = ["depth - 1 AS depth", "q1 AS p1", "q2 AS p2"]
TOTALS_SCHEMA = ("depth long, p1 long, p2 long, q1 long, q2 long, conv_id long, n_convs long, n_children long, "
                 "n_leaves long, saved_bytes long, is_root boolean")


def _before(column: Column, by: str) -> Column:
    """``column``, an aggregate, over the earlier blocks of a conversation."""
    return F.coalesce(column.over(Window.partitionBy("conv_id").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _numbered(turns: DataFrame) -> DataFrame:
    """Each turn with its place from 1 (null turn numbers first) and two hashes of place, role and text.

    A conversation is numbered in blocks of turn numbers, so a very long one
    is shared out among tasks.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    own = turns.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))).alias("block"),
        F.octet_length(text).cast("long").alias("size"), *[F.xxhash64(F.lit(n), role, text).alias(f"c{n}") for n in (1, 2)])
    blocks = own.groupBy("conv_id", "block").count()
    blocks = blocks.select("conv_id", "block", _before(F.sum("count"), "block").alias("earlier"),
                           F.sum("count").over(Window.partitionBy("conv_id")).alias("n_turns"))
    within = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "c1", "c2")
    placed = own.join(blocks, ["conv_id", "block"]).withColumn("depth", F.col("earlier") + F.row_number().over(within))
    return placed.select("conv_id", "block", "depth", "n_turns", "size",
                         *[F.xxhash64("depth", f"c{n}").alias(f"h{n}") for n in (1, 2)])


def _paths(turns: DataFrame, conversations: DataFrame, work_dir: str) -> DataFrame:
    """A row per conversation and node on its path: the node's key (depth, p1, p2) and its parent's (q1, q2).

    The key joins the hashes of all turns up to the node's depth.
    """
    spark = turns.sparkSession
    _numbered(turns).write.parquet(f"{work_dir}/turns")
    placed = spark.read.parquet(f"{work_dir}/turns")
    joined = placed.groupBy("conv_id", "block").agg(*[F.bit_xor(h).alias(h) for h in ("h1", "h2")])
    earlier = joined.select("conv_id", "block", *[_before(F.bit_xor(f"h{n}"), "block").alias(f"e{n}") for n in (1, 2)])
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = placed.join(earlier, ["conv_id", "block"]).select(
        "*", *[F.bit_xor(f"h{n}").over(so_far).bitwiseXOR(F.col(f"e{n}")).alias(f"p{n}") for n in (1, 2)])
    nodes = keyed.select("conv_id", *KEY, *[F.col(f"p{n}").bitwiseXOR(F.col(f"h{n}")).alias(f"q{n}") for n in (1, 2)],
                         "size", (F.col("depth") == F.col("n_turns")).alias("ends"))
    none = F.lit(0).cast("long")
    with_turns = placed.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    roots = (conversations.select(F.col("conv_id").cast("long")).distinct().join(with_turns, "conv_id", "left")
             .select("conv_id", *[none.alias(name) for name in (*KEY, "q1", "q2", "size")], F.coalesce("ends", F.lit(True)).alias("ends")))
    nodes.unionByName(roots).write.parquet(f"{work_dir}/paths")
    return spark.read.parquet(f"{work_dir}/paths")


def _sharded_nodes(paths: DataFrame) -> DataFrame:
    """One row per node: its smallest conversation, its counts, and the topmost node of its shard (top)."""
    nodes = paths.groupBy(*KEY).agg(F.min("conv_id").alias("first_id"), F.count("*").alias("n_convs"),
                                    F.count_if("ends").alias("n_ends"))
    same_shard = Window.partitionBy("conv_id", "band", "magnitude")
    return (paths.select("conv_id", *KEY, "q1", "q2", "size").join(nodes, KEY)
            .withColumn("band", F.floor(F.col("depth") / BAND))
            .withColumn("magnitude", F.floor(F.log(float(SPREAD), F.col("n_convs").cast("double"))))
            .withColumn("top", F.min(F.struct(*KEY)).over(same_shard))
            .where("conv_id = first_id").drop("first_id"))


def pass_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals of subtrees, for nodes that come shard by shard, the deepest level first and then by key."""
    waiting, shard = [], None
    for batch in batches:
        rows = []
        for n in batch.itertuples(index=False):
            key, top = (n.depth, n.p1, n.p2), (n.top_depth, n.top_p1, n.top_p2)
            if top != shard:
                waiting, shard = [], top
            children, leaves, saved = n.children, n.leaves + (n.n_ends == n.n_convs), n.saved + (n.n_convs - 1) * n.size
            while waiting and waiting[0][:3] == (-n.depth, n.p1, n.p2):
                *_, more_leaves, more_saved = heappop(waiting)
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            heappush(waiting, (1 - n.depth, n.q1, n.q2, leaves, saved))
            rows.append((*key, n.q1, n.q2, n.conv_id, n.n_convs, children, leaves, saved, key == top))
        yield pd.DataFrame(rows, columns=[part.split()[0] for part in TOTALS_SCHEMA.split(", ")])


def _subtree_totals(nodes: DataFrame, work_dir: str) -> DataFrame:
    """Children, leaves and saved bytes of every node's subtree, shard by shard from below."""
    spark = nodes.sparkSession
    nodes.write.parquet(f"{work_dir}/nodes")
    nodes = spark.read.parquet(f"{work_dir}/nodes")
    spark.createDataFrame([], TOTALS_SCHEMA).write.parquet(f"{work_dir}/totals")
    kinds = nodes.select("band", "magnitude").distinct().collect()
    for band, magnitude in sorted(kinds, key=lambda kind: (-kind.band, kind.magnitude)):
        sent = spark.read.parquet(f"{work_dir}/totals").where("is_root").selectExpr(*PARENT_KEY, "n_leaves", "saved_bytes")
        received = sent.groupBy(*KEY).agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"),
                                          F.sum("saved_bytes").alias("saved"))
        (nodes.where((F.col("band") == band) & (F.col("magnitude") == magnitude)).join(received, KEY, "left")
         .fillna(0, ["children", "leaves", "saved"])
         .select("*", *[F.col(f"top.{name}").alias(f"top_{name}") for name in KEY]).drop("top", "band", "magnitude")
         .repartition("top_depth", "top_p1", "top_p2")
         .sortWithinPartitions("top_depth", "top_p1", "top_p2", F.col("depth").desc(), "p1", "p2")
         .mapInPandas(pass_up, TOTALS_SCHEMA).write.mode("append").parquet(f"{work_dir}/totals"))
    return spark.read.parquet(f"{work_dir}/totals")


def _end_digests(paths: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    The ids are sorted and written out in parts by many tasks; a last pass only
    reads the parts of a node in order.
    """
    parts = (paths.where("ends").select(*KEY, "conv_id").repartitionByRange(*KEY, "conv_id")
             .withColumn("part", F.spark_partition_id()).groupBy(*KEY, "part")
             .agg(F.min("conv_id").alias("first_id"), F.array_sort(F.collect_list("conv_id")).alias("ids"))
             .select(*KEY, "first_id", F.concat_ws(",", F.col("ids").cast("array<string>")).alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            done = []
            for *key, _, ids in batch.itertuples(index=False):
                if key == node:
                    running.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=[*KEY, "ends_sha256"])

    return (parts.repartition(*KEY).sortWithinPartitions(*KEY, "first_id")
            .mapInPandas(digest, "depth long, p1 long, p2 long, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of ``turns`` (conv_id, turn, role, text), one row per node.

    A node is a distinct sequence of first turns; its members are the
    conversations that start with it.  Columns: ``conv_id``, the smallest
    member; ``depth``, the number of turns; ``parent_conv_id``; ``n_convs``,
    ``n_children`` and ``n_leaves``; ``saved_bytes``, what a cache of shared openings
    saves in the subtree: per node its last text for each member but one;
    ``ends_sha256`` of the ids of the members that have no further turn.

    Null roles and texts count as empty.  Turns are ordered by ``turn``, null
    first, and equal ones by a hash of their content; a repeated row is a further
    turn.  ``conversations`` (conv_id) may name conversations without turns,
    which end at the root.  Without conversations there are no rows; other
    columns are ignored.
    """
    work_dir = new_work_dir(turns.sparkSession, "conversation-trie")
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionAll(conversations.select("conv_id"))
    paths = _paths(turns, named, work_dir)
    totals = _subtree_totals(_sharded_nodes(paths), work_dir)
    parents = totals.selectExpr("depth + 1 AS depth", "p1 AS q1", "p2 AS q2", "conv_id AS parent_conv_id")
    return (totals.join(parents, ["depth", "q1", "q2"], "left").join(_end_digests(paths), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
