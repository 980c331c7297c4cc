"""Find near copies (85% of five-word shingles in common) with an LSH forest.

Every distinct set of shingles gets a MinHash signature of 64 values.  The forest
is a number of sorted orders of the signatures, each starting at other values.  In
an order, sets with a long common prefix are neighbours; where many sets share the
shortest prefix, only those nearest in the order meet, which share a longer one.
So the depth of a comparison adapts to how crowded the region is.

Neighbours whose signatures agree enough fall into one candidate group, and links
are confirmed on the full sets of each group.  A group too large for one task is
cut into blocks.  The sets that most others resemble go to every block and tie
nearly all of the group together; a set that stays apart then meets all blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.llm.components import connected
from settlekit.llm.similar_documents import bitmap, has_bit, shingles
from settlekit.llm.text import documents, mix
from settlekit.session import new_work_dir

PERCENT = 85
VALUES = 64
ORDERS = 12
DEPTH = 3
WINDOW = 256
LEAST_AGREEING = 42
BLOCK_SETS = 1024
HUBS = 32
MOST_ID_BITS = 27
FACTORS = np.random.default_rng(12).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(own: np.ndarray) -> bytes:
    """One byte for each of 64 MinHash values of a set."""
    least = np.full(VALUES, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(own), 4096):
        np.minimum(least, np.multiply.outer(own[at:at + 4096], FACTORS).min(axis=0), out=least)
    return mix(least).astype(np.uint8).tobytes()


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, signature) of every document; no set_id without words."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for doc_id, text in batch.iloc[at:at + 500].itertuples(index=False):
                    own = shingles(text)
                    found = (hashlib.blake2b(own, digest_size=16).digest(), signature(own)) if len(own) else (None, None)
                    rows.append((doc_id, len(own), *found))
                yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "signature"])

    return docs.select("doc_id", "text").mapInPandas(compute, "doc_id long, n_shingles long, set_id binary, signature binary")


def resembling(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tie signatures that agree enough, also by way of others, to the most typical one among them."""
    agreeing = (signatures[:, None] == signatures).sum(axis=2, dtype=np.uint8)
    near, group = agreeing >= LEAST_AGREEING, np.full(len(signatures), -1)
    for first in range(len(signatures)):
        if group[first] >= 0:
            continue
        members = near[first]
        while (grown := near[members].any(axis=0)).sum() > members.sum():
            members = grown
        places = np.flatnonzero(members)
        group[places] = places[agreeing[np.ix_(places, places)].sum(axis=1, dtype=np.int64).argmax()]
    tied = np.flatnonzero(group != np.arange(len(group)))
    return tied, group[tied]


def neighbours(sets: DataFrame) -> DataFrame:
    """Candidate links (a, b) of ``sets`` (doc_id, signature), from all orders of the forest.

    The orders are cut into tasks by range, inside crowded regions too.  A cut
    can part two neighbours in one order, but not in all of them.
    """
    step = VALUES // ORDERS
    turned = F.concat(F.expr(f"substring(signature, turn * {step} + 1)"), F.expr(f"substring(signature, 1, turn * {step})"))
    orders = sets.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("turn")).select(
        "turn", turned.alias("key"), "doc_id")

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            last = rows.iloc[-(WINDOW // 2):]
            keys, ids = np.frombuffer(b"".join(rows.key), dtype=np.uint8).reshape(-1, VALUES), rows.doc_id.to_numpy()
            turns = rows.turn.to_numpy()
            differs = (keys[1:, :DEPTH] != keys[:-1, :DEPTH]).any(axis=1) | (turns[1:] != turns[:-1])
            edges = np.concatenate(([0], np.flatnonzero(differs) + 1, [len(ids)]))
            found = [np.empty((0, 2), dtype=np.int64)]
            for start, stop in zip(edges[:-1][np.diff(edges) > 1], edges[1:][np.diff(edges) > 1]):
                for at in range(start, max(start + 1, stop - WINDOW // 2), WINDOW // 2):
                    own = slice(at, min(at + WINDOW, stop))
                    found.append(ids[own][np.stack(resembling(keys[own]), axis=1)])
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return (orders.repartitionByRange("turn", "key", "doc_id").sortWithinPartitions("turn", "key", "doc_id")
            .mapInPandas(meet, "a long, b long").distinct())


def linked(sets: list[np.ndarray], labels: np.ndarray) -> list[tuple[int, int]]:
    """Links between the sets of different labels that tie together all alike sets, by exact overlap."""
    every, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    sizes, labels = np.array([len(own) for own in sets]), labels.copy()
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    flags, found = np.zeros(len(every), dtype=bool), []
    for x in range(len(sets)):
        apart = labels != labels[x]
        if not apart.any():
            continue
        own = tokens[starts[x]:starts[x] + sizes[x]]
        flags[own] = True
        shared = np.add.reduceat(flags[tokens], starts, dtype=np.int64)
        flags[own] = False
        for y in np.flatnonzero(apart & (100 * shared >= PERCENT * (sizes + sizes[x] - shared))):
            if labels[y] != labels[x]:
                labels[labels == labels[y]] = labels[x]
                found.append((x, int(y)))
    return found


def _narrowed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in ``ids`` (doc_id) and of a few others, without moving texts.

    A bitmap of the hashed ids, of 16 MB at most, is tested where the texts are read.
    """
    bits = min(max(8 * ids.count(), 1 << 15).bit_length(), MOST_ID_BITS)
    found = docs.sparkSession.sparkContext.broadcast(bitmap(ids.select(F.xxhash64("doc_id").alias("key")), bits))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            yield batch.select(["doc_id", "text"]).filter(pa.array(has_bit(found.value, keys, bits)))

    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInArrow(test, "doc_id long, text string")


def _confirmed(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) within each block of ``members`` (node, component, block, label, ties), on the full sets."""

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ties", ascending=False)
        ids = rows.doc_id.to_numpy()
        links = linked([shingles(text) for text in rows.text], rows.label.to_numpy())
        return pd.DataFrame([(ids[x], ids[y]) for x, y in links], columns=["a", "b"], dtype="int64")

    texts = _narrowed(docs, members.select(F.col("node").alias("doc_id")))
    return (texts.join(members, texts.doc_id == members.node).drop("node")
            .groupBy("component", "block").applyInPandas(confirm, "a long, b long"))


def confirmed_links(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents which are alike and in the same group of ``candidates`` (a, b)."""
    spark, work_dir = docs.sparkSession, new_work_dir(docs.sparkSession, "near-links")
    ties = candidates.groupBy(F.col("b").alias("node")).agg(F.count("*").alias("ties"))
    groups = connected(candidates)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    (groups.join(sizes, "component").join(ties, "node", "left")
     .select("node", "component", "blocks", F.coalesce("ties", F.lit(0)).alias("ties"), F.col("node").alias("label"),
             F.pmod(F.xxhash64("node"), F.col("blocks").cast("long")).cast("int").alias("block"))
     .write.parquet(f"{work_dir}/members"))
    members = spark.read.parquet(f"{work_dir}/members")
    large = members.where("blocks > 1")
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    most_tied = Window.partitionBy("component").orderBy(F.col("ties").desc(), "node")
    hubs = large.withColumn("place", F.row_number().over(most_tied)).where(F.col("place") <= HUBS)
    columns = ["node", "component", "label", "ties"]
    _confirmed(docs, members.select(*columns, "block").union(hubs.select(*columns, everywhere)).distinct()).write.parquet(f"{work_dir}/links/0")
    links = spark.read.parquet(f"{work_dir}/links/0")
    if large.isEmpty():
        return links

    # Sets of large groups outside the largest part found so far meet every block.
    parts = large.drop("label").join(connected(links).withColumnRenamed("component", "label"), "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    largest = parts.groupBy("component", "label").count().groupBy("component").agg(F.max_by("label", "count").alias("main"))
    parts.join(largest, "component").write.parquet(f"{work_dir}/parts")
    parts = spark.read.parquet(f"{work_dir}/parts")
    strays = parts.where("label <> main").select(*columns, everywhere)
    _confirmed(docs, parts.select(*columns, "block").union(strays).distinct()).write.parquet(f"{work_dir}/links/1")
    return links.union(spark.read.parquet(f"{work_dir}/links/1"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text).

    Two documents link when their sets of shingles share 85 of 100 elements of
    their union; ``component_id`` is the smallest doc_id that links lead to, and
    that document is kept.  Null texts and texts without words have an empty set
    and link with nothing.  Equal sets count as one, so copies cost nothing more.
    A pair at the limit is missed about once in 50,000; where other links lead
    around it, the group stays whole.  An empty table gives no rows, a repeated
    row appears again, other columns are ignored.
    """
    spark, work_dir = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")
    fingerprints(docs).write.parquet(f"{work_dir}/fingerprints")
    prints = spark.read.parquet(f"{work_dir}/fingerprints")
    sets = prints.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"))
    neighbours(sets.select(F.col("first_id").alias("doc_id"), "signature")).write.parquet(f"{work_dir}/candidates")
    groups = connected(confirmed_links(docs, spark.read.parquet(f"{work_dir}/candidates")))
    placed = sets.join(groups, sets.first_id == groups.node, "left").select("set_id", F.coalesce("component", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return prints.join(placed, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and which document of it stays."""
    return near_duplicates(documents(spark, data_dir))
