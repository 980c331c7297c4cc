"""Join documents whose sets of five-word shingles are alike (Jaccard 0.75 or more).

Signature trees prune in two places.  For the corpus, the root signature is one
bitmap of the shingles that occur in several sets; a document whose overlap with
it is too small cannot have a partner and leaves the join.  What stays is grouped
by shared rare shingles, and each group gets a tree whose nodes hold OR-combined
bitmaps and size ranges.  Walking the tree against itself skips node pairs whose
largest possible overlap is too small, and pairs that are linked already.

All bounds are safe: no pair at or above the similarity is lost.  Bitmaps grow with
what they hold, up to 16 MB; beyond that they prune less but lose nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.components import connected
from settlekit.llm.text import documents, mix, word_hashes
from settlekit.session import new_work_dir

WORDS = 5
PERCENT = 75
MOST_BITS = 27
PLACES_PER_KEY = 16
CLASSES = (2, 4, 16, 64)
CHUNK_KEYS = 1_000_000
BLOCK_SETS = 1024
TASK_SETS = 2048
LEAF_SETS = 32
NODE_WORDS = 64


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the distinct five-word shingles of a text, ascending; a shorter text is one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(WORDS, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for at in range(width):
        total = total * np.uint64(0x94D049BB133111EB) + words[at:at + len(total)]
    return np.unique(mix(total))


def least_overlap(size):
    """Shingles that a set of this size shares with any partner, at least."""
    return -(-PERCENT * size // 100)


def extra(size):
    """By how much a set's prefix is longer than one shared shingle needs."""
    return size // 16


def bit(key: Column, bits: int) -> Column:
    return F.pmod(key, F.lit(1 << bits))


def bitmap(keys: DataFrame, bits: int) -> np.ndarray:
    """A fixed-size bitmap of the hashes in column ``key``."""
    place = bit(F.col("key"), bits) + 1
    parts = (keys.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toPandas())
    found = np.zeros(((1 << bits) // 32768 + 1, 4096), dtype=np.uint8)
    for bucket, own in zip(parts.bucket, parts.bits):
        found[bucket - 1] = np.frombuffer(own, np.uint8)
    return found.reshape(-1)


def fitted(keys: DataFrame) -> tuple[np.ndarray, int]:
    """A bitmap of column ``key`` that is sparse unless it reaches the largest size, and its number of address bits."""
    bits = min(max(PLACES_PER_KEY * keys.count(), 1 << 15).bit_length(), MOST_BITS)
    return bitmap(keys, bits), bits


def has_bit(found: np.ndarray, keys: np.ndarray, bits: int) -> np.ndarray:
    place = (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
    return (found[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


class SignatureTree:
    """A tree over sets in order of size; every node has a bitmap, a size range and its sets' lost bits."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = np.array(sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][0])))
        own = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in own])
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        every, self.tokens = np.unique(np.concatenate(own), return_inverse=True)
        self.flags = np.zeros(len(every), dtype=bool)
        maps = np.zeros((len(own), NODE_WORDS * 64), dtype=bool)
        maps[np.repeat(np.arange(len(own)), self.sizes), (every & np.uint64(NODE_WORDS * 64 - 1))[self.tokens].astype(np.int64)] = True
        packed = np.packbits(maps, axis=1).view(np.uint64)
        first = np.arange(0, len(own), LEAF_SETS)
        self.levels = [(np.minimum.reduceat(self.sizes, first), np.maximum.reduceat(self.sizes, first),
                        np.bitwise_or.reduceat(packed, first, axis=0),
                        np.maximum.reduceat(self.sizes - maps.sum(axis=1), first))]
        while len(self.levels[-1][0]) > 1:
            low, high, bits, lost = self.levels[-1]
            pair = np.arange(0, len(low), 2)
            self.levels.append((np.minimum.reduceat(low, pair), np.maximum.reduceat(high, pair),
                                np.bitwise_or.reduceat(bits, pair, axis=0), np.maximum.reduceat(lost, pair)))
        self.parent = np.arange(len(own))

    def can_link(self, level: int, a: int, b: int) -> bool:
        """Whether the largest possible overlap of two nodes' sets reaches the least one needed."""
        low, high, bits, lost = self.levels[level]
        needed = least_overlap(max(low[a], low[b]))
        if min(high[a], high[b]) < needed:
            return False
        return int(np.bitwise_count(bits[a] & bits[b]).sum()) + min(lost[a], lost[b]) >= needed

    def links(self) -> list[tuple[int, int]]:
        """Pairs of positions in ``sets`` that connect all alike sets, without the pairs that follow from others."""
        found, stack = [], [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            if not self.can_link(level, a, b):
                continue
            if level:
                last = len(self.levels[level - 1][0])
                stack += [(level - 1, x, y) for x in (2 * a, 2 * a + 1) for y in (2 * b, 2 * b + 1) if x <= y < last]
            else:
                found += self._compare(a * LEAF_SETS, b * LEAF_SETS)
        return [(int(self.order[x]), int(self.order[y])) for x, y in found]

    def _compare(self, first: int, second: int) -> list[tuple[int, int]]:
        """Link the sets of two leaves by their exact overlap."""
        found, end = [], min(second + LEAF_SETS, len(self.sizes))
        span = slice(self.starts[second], self.starts[end - 1] + self.sizes[end - 1])
        for x in range(first, min(first + LEAF_SETS, len(self.sizes))):
            if (self.parent[second:end] == self.parent[x]).all():
                continue
            own = self.tokens[self.starts[x]:self.starts[x] + self.sizes[x]]
            self.flags[own] = True
            shared = np.add.reduceat(self.flags[self.tokens[span]], self.starts[second:end] - span.start, dtype=np.int64)
            self.flags[own] = False
            union = self.sizes[x] + self.sizes[second:end] - shared
            for y in second + np.flatnonzero(100 * shared >= PERCENT * union):
                if self.parent[x] != self.parent[y]:
                    self.parent[self.parent == self.parent[y]] = self.parent[x]
                    found.append((x, int(y)))
        return found


def _prefixes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, prefix): the smallest shingle hashes, enough to meet every partner's."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.iloc[at:at + 500], []
                for doc_id, text in zip(part.doc_id, part.text):
                    own = shingles(text)
                    size = len(own)
                    place = np.arange(1, size + 1, dtype=np.uint64)
                    set_id = np.bitwise_xor.reduce(mix(own * (2 * place + np.uint64(1)))) if size else np.uint64(0)
                    rows.append((doc_id, size, set_id.view(np.int64),
                                 own[:size - least_overlap(size) + 1 + extra(size)].view(np.int64) if size else []))
                yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "prefix"])

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, n_shingles long, set_id long, prefix array<long>")


def _membership(ids: DataFrame) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A filter of batches with ``id_hash``: keeps the documents in ``ids`` (doc_id) and a few others."""
    found, bits = fitted(ids.select(F.xxhash64("doc_id").alias("key")))
    shared = ids.sparkSession.sparkContext.broadcast(found)
    return lambda batch: batch[has_bit(shared.value, batch.id_hash.to_numpy(np.int64).view(np.uint64), bits)]


def _repeated(sets: DataFrame, column: str, chosen: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """(key, count) of the hashes that several arrays in ``column`` of the ``chosen`` rows hold, written to the shared folder.

    A key is the lower bits of a hash, enough to tell the corpus's hashes apart.
    Each task counts its own hashes first and sends them packed, four bytes and a
    count each, so a very frequent one costs one entry per task.  Counts stop at
    255 per task.
    """
    spark = sets.sparkSession
    total = sets.agg(F.sum(F.size(column))).first()[0] or 0
    bucket_bits = max(8, (total // CHUNK_KEYS).bit_length())

    def packed(waiting: list[np.ndarray]) -> pd.DataFrame:
        own, counts = np.unique(np.concatenate(waiting) & np.int64((1 << (32 + bucket_bits)) - 1), return_counts=True)
        low, counts = own.astype(np.uint32), np.minimum(counts, 255).astype(np.uint8)
        buckets, starts = np.unique(own >> 32, return_index=True)
        cuts = list(zip(starts, np.append(starts[1:], len(own))))
        return pd.DataFrame({"bucket": buckets, "low": [low[x:y].tobytes() for x, y in cuts],
                             "counts": [counts[x:y].tobytes() for x, y in cuts]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = [], 0
        for batch in batches:
            for keys in chosen(batch)[column]:
                waiting.append(np.asarray(keys, np.int64))
                held += len(keys)
                if held >= CHUNK_KEYS:
                    yield packed(waiting)
                    waiting, held = [], 0
        if held:
            yield packed(waiting)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        low, place = np.unique(np.frombuffer(b"".join(rows.low), np.uint32), return_inverse=True)
        counts = np.bincount(place, np.frombuffer(b"".join(rows.counts), np.uint8)).astype(np.int64)
        several = counts > 1
        return pd.DataFrame({"key": (np.int64(rows.bucket.iloc[0]) << 32) | low[several].astype(np.int64), "count": counts[several]})

    path = f"{new_work_dir(spark, 'shingle-counts')}/counts"
    (sets.select(F.xxhash64("doc_id").alias("id_hash"), column).mapInPandas(pack, "bucket long, low binary, counts binary")
     .groupBy("bucket").applyInPandas(count, "key long, count long").write.parquet(path))
    return spark.read.parquet(path)


def _possible(prefixes: DataFrame) -> DataFrame:
    """Sets whose prefix meets the root signature often enough to have a partner: (doc_id).

    Of equal sets, the one of the smallest doc_id counts.
    """
    firsts = prefixes.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    distinct = _membership(firsts)
    found, bits = fitted(_repeated(prefixes.where("n_shingles > 0"), "prefix", distinct))
    root = prefixes.sparkSession.sparkContext.broadcast(found)

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in map(distinct, batches):
            keep = []
            for size, prefix in zip(batch.n_shingles, batch.prefix):
                met = np.count_nonzero(has_bit(root.value, np.asarray(prefix, np.int64).view(np.uint64), bits))
                keep.append(size > 0 and met >= extra(least_overlap(size)) + 1)
            yield batch.loc[np.array(keep, dtype=bool), ["doc_id"]]

    return (prefixes.select("doc_id", "n_shingles", "prefix", F.xxhash64("doc_id").alias("id_hash"))
            .mapInPandas(prune, "doc_id long").distinct())


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, tokens) of the documents in ``wanted`` (doc_id).

    The few others that come along can only add links that hold.
    """

    chosen = _membership(wanted)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in map(chosen, batches):
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"doc_id": part.doc_id, "tokens": [shingles(text).view(np.int64) for text in part.text]})

    return (docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id_hash"))
            .mapInPandas(read, "doc_id long, tokens array<long>").where(F.size("tokens") > 0))


def _candidates(sets: DataFrame) -> DataFrame:
    """Edges (a, b) that tie together all sets with a common shingle in their prefixes, rare shingles first."""
    spark = sets.sparkSession
    counts = _repeated(sets, "tokens", lambda batch: batch)
    frequent = spark.sparkContext.broadcast([fitted(counts.where(F.col("count") >= least).select("key")) for least in CLASSES])

    def rare_first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, tokens in zip(batch.doc_id, batch.tokens):
                own = np.asarray(tokens, np.int64).view(np.uint64)
                level = sum(has_bit(found, own, bits).astype(np.int8) for found, bits in frequent.value)
                order = np.lexsort((own, level))[:len(own) - least_overlap(len(own)) + 1]
                yield pd.DataFrame({"doc_id": doc_id, "key": own[order[level[order] > 0]].view(np.int64)})

    path = f"{new_work_dir(spark, 'shingle-postings')}/posted"
    sets.mapInPandas(rare_first, "doc_id long, key long").write.parquet(path)
    posted = spark.read.parquet(path)
    first = posted.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b <> last")
    return posted.join(first, "key").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def _links(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) between alike sets of the same group (node, component).

    Small groups share a task.  A group of more than ``BLOCK_SETS`` sets is cut
    into blocks, and every two blocks meet in a task of their own.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    tasks = max(1, groups.count() // TASK_SETS)
    small = F.concat_ws(":", F.lit("s"), F.pmod(F.xxhash64("component"), F.lit(tasks)))
    block = F.pmod(F.xxhash64("node"), F.col("blocks").cast("long")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.concat_ws(
        ":", "component", F.least(other, block), F.greatest(other, block)))
    # Tasks are given out before the sets join, so that only one join moves the sets.
    tasks_of = (groups.join(sizes, "component").withColumn("blocks", blocks)
                .select("node", "component", F.explode(F.when(F.col("blocks") == 1, F.array(small)).otherwise(meetings)).alias("task")))
    grouped = _membership(groups.select(F.col("node").alias("doc_id")))
    moved = sets.withColumn("id_hash", F.xxhash64("doc_id")).mapInPandas(
        lambda batches: (grouped(batch)[["doc_id", "tokens"]] for batch in batches), "doc_id long, tokens array<long>")
    placed = moved.join(tasks_of, moved.doc_id == tasks_of.node).select("doc_id", "component", "tokens", "task")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("component"):
            ids = group.doc_id.to_numpy()
            tree = SignatureTree([np.asarray(tokens, np.int64).view(np.uint64) for tokens in group.tokens])
            found += [(ids[x], ids[y]) for x, y in tree.links()]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return placed.groupBy("task").applyInPandas(join, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Two documents link when their sets of shingles share 75 of 100 elements of
    their union; ``component_id`` is the smallest doc_id that links lead to.
    Null texts and texts without words have an empty set and link with nothing.
    Equal sets link at once, so copies cost one set.  An empty table gives no
    rows, a repeated row appears again, other columns are ignored.
    """
    spark = docs.sparkSession
    work_dir = new_work_dir(spark, "similar")
    _prefixes(docs).write.parquet(f"{work_dir}/prefixes")
    prefixes = spark.read.parquet(f"{work_dir}/prefixes")

    _possible(prefixes).write.parquet(f"{work_dir}/wanted")
    _sets(docs, spark.read.parquet(f"{work_dir}/wanted")).write.parquet(f"{work_dir}/sets")
    sets = spark.read.parquet(f"{work_dir}/sets")
    linked = connected(_links(sets, connected(_candidates(sets))))

    copies = prefixes.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    first = copies.join(linked, copies.first_id == linked.node, "left").select(
        "set_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return prefixes.select("doc_id", "n_shingles", "set_id").join(first, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return similar_documents(documents(spark, data_dir))
