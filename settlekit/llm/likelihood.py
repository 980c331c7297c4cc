"""How likely texts are under a corpus: prediction by partial matching.

A trie of byte contexts, learnt from the whole corpus, gives each byte a
probability from the longest context in which it was seen.  Where a context has
not seen the byte, the text pays the context's escape probability and goes on
with the next shorter one, from which the bytes already ruled out are excluded.
The trie is a table that grows with the corpus: frequent grams are looked up in
place, all others by a join.  The same pass over the corpus counts its words, for a baseline by word frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.llm.text import documents, fold, mix, text_groups, word_hashes
from settlekit.session import new_work_dir

ORDER = 5
DISCOUNT = 0.6
HEAD_WORDS = 1 << 19
HEAD_GRAMS = 1 << 20
# These bytes are in no valid UTF-8: texts start after START and end with END.
START, END = 0xFF, 0xFE
END_TOKEN = np.uint64(0x5851F42D4C957F2D)
SYMBOLS = 257
UNIFORM = -float(np.log10(SYMBOLS))
CHUNK_BYTES = 1 << 22
SLICE = 1 << 17


def grams(text: str | None) -> np.ndarray:
    """Each byte of a text, and its end, with the ``ORDER`` bytes before it, as one number."""
    raw = np.frombuffer(bytes([START] * ORDER) + (text or "").encode("utf-8", "replace") + bytes([END]), np.uint8)
    found = np.zeros(len(raw) - ORDER, dtype=np.uint64)
    for back in range(ORDER, -1, -1):
        found = (found << np.uint64(8)) | raw[ORDER - back:len(raw) - back]
    return found


class Counter:
    """Counts of 64-bit keys, added in chunks."""

    def __init__(self):
        self.waiting, self.size = [], 0
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def add(self, keys: np.ndarray) -> None:
        self.waiting.append(keys)
        self.size += len(keys)
        if self.size >= CHUNK_BYTES:
            self.merge()

    def merge(self) -> None:
        if self.waiting:
            keys, counts = np.unique(np.concatenate(self.waiting), return_counts=True)
            both = np.concatenate((self.keys, keys))
            self.keys, place = np.unique(both, return_inverse=True)
            self.counts = np.bincount(place, np.concatenate((self.counts, counts)), len(self.keys)).astype(np.int64)
            self.waiting, self.size = [], 0


def token_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(kind, key, n) of the grams and words of batches of texts; a key may come in several parts."""
    kinds = {"gram": Counter(), "word": Counter()}

    def parts(kind: str) -> Iterator[pd.DataFrame]:
        counter, kinds[kind] = kinds[kind], Counter()
        counter.merge()
        for at in range(0, len(counter.keys), 500_000):
            yield pd.DataFrame({"kind": kind, "key": counter.keys[at:at + 500_000].view(np.int64),
                                "n": counter.counts[at:at + 500_000]})

    for batch in batches:
        for text in batch.text:
            kinds["gram"].add(grams(text))
            kinds["word"].add(np.append(word_hashes(text), END_TOKEN))
        for kind, counter in kinds.items():
            if len(counter.keys) > 2 * CHUNK_BYTES:
                yield from parts(kind)
    for kind in kinds:
        yield from parts(kind)


def corpus_counts(texts: DataFrame, path: str) -> None:
    """Write (kind, key, n): how often each gram and each word occurs in ``texts`` (text)."""
    (texts.select("text").mapInPandas(token_counts, "kind string, key long, n long")
     .groupBy("kind", "key").agg(F.sum("n").alias("n")).write.partitionBy("kind").parquet(path))


class Lookup:
    """Values by 64-bit key in slots chosen by hash; keys that find theirs taken go to the next table.

    The tables are laid out where they are first asked, so only keys and values travel.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values.astype(np.float32)

    @cached_property
    def tables(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        tables, keys, values = [], self.keys, self.values
        while len(keys):
            bits = max(4, int(len(keys)).bit_length() + 1)
            slot = self._slot(keys, len(tables), bits)
            own, held = np.full(1 << bits, np.uint64(2**64 - 1)), np.zeros(1 << bits, np.float32)
            own[slot], held[slot] = keys, values
            tables.append((bits, own, held))
            left = own[slot] != keys
            keys, values = keys[left], values[left]
        return tables

    @staticmethod
    def _slot(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        return (mix(keys + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values (0 where absent) and whether each key is present."""
        values, found = np.zeros(len(keys), np.float32), np.zeros(len(keys), bool)
        left = np.arange(len(keys))
        for level, (bits, own, held) in enumerate(self.tables):
            slot = self._slot(keys[left], level, bits)
            hit = own[slot] == keys[left]
            values[left[hit]], found[left[hit]] = held[slot[hit]], True
            left = left[~hit]
            if not len(left):
                break
        return values, found


def suffix(order: int) -> Column:
    """The byte and the ``order`` bytes before it, of a longer gram in column ``key``."""
    return F.col("key").bitwiseAND(F.lit(256 ** (order + 1) - 1))


def share_node(key: Column, order: int) -> Column:
    """Where the trie keeps the share of a gram of this order."""
    return key.bitwiseOR(F.lit(256 ** (order + 1)))


def escape_node(key: Column, order: int) -> Column:
    """Where the trie keeps the escape weight of the context of a gram of this order."""
    return F.shiftright(key, 8).bitwiseOR(F.lit(256**order | 1 << 62))


def write_trie(gram_counts: DataFrame, path: str) -> None:
    """Write the trie of the counts (key, n) of the longest grams, a folder for each order.

    A row has a gram's key, its count n and the log10 of its share in its
    context; the first gram of each context also has the context's log10 escape
    weight.  A shorter context counts a byte once for each longer context that it
    came in (update exclusion): it is asked only where those are of no help.
    """
    spark = gram_counts.sparkSession
    counts = {ORDER: gram_counts}
    for order in range(ORDER - 1, -1, -1):
        counts[order + 1].groupBy(suffix(order).alias("key")).agg(F.count("*").alias("n")).write.parquet(f"{path}/counts/{order}")
        counts[order] = spark.read.schema("key long, n long").parquet(f"{path}/counts/{order}")

    context = Window.partitionBy("context")
    escape = DISCOUNT * F.count("*").over(context) / F.sum("n").over(context)
    excluded = 1 - F.sum("shorter").over(context)
    for order in range(ORDER + 1):
        own = counts[order].withColumn("context", F.shiftright("key", 8))
        if order:
            shorter = trie_order(spark, path, order - 1).select(F.col("key").alias("suffix"), F.pow(F.lit(10.0), "share").alias("shorter"))
            own = own.join(shorter, suffix(order - 1) == F.col("suffix"))
        else:
            own = own.withColumn("shorter", F.lit(1 / SYMBOLS))
        own.select("key", "n", F.log10((F.col("n") - DISCOUNT) / F.sum("n").over(context)).alias("share"),
                   F.when(F.col("key") == F.min("key").over(context), F.log10(escape / F.greatest(excluded, escape))).alias("escape")
                   ).write.parquet(f"{path}/{order}")


def trie_order(spark: SparkSession, path: str, order: int) -> DataFrame:
    return spark.read.schema("key long, n long, share double, escape double").parquet(f"{path}/{order}")


def unseen_grams(keys: DataFrame, path: str) -> DataFrame:
    """(key, value): log10 probability of grams (key) that the corpus lacks, from their shorter contexts."""
    nodes = []
    for order in range(ORDER + 1):
        own = trie_order(keys.sparkSession, path, order)
        nodes.append(own.where("escape is not null").select(escape_node(F.col("key"), order).alias("node"), F.col("escape").alias("found")))
        if order < ORDER:
            nodes.append(own.select(share_node(F.col("key"), order).alias("node"), F.col("share").alias("found")))
    steps = F.array(*[node(suffix(order), order) for order in range(ORDER + 1) for node in (escape_node, share_node)])
    asked = keys.select("key", F.posexplode(steps).alias("step", "node")).where(F.col("step") <= 2 * ORDER)
    met = asked.join(reduce(DataFrame.unionAll, nodes), "node").groupBy("key").agg(
        *[F.max(F.when(F.col("step") == step, F.col("found"))).alias(f"step{step}") for step in range(2 * ORDER + 1)])
    value = F.lit(UNIFORM)
    for order in range(ORDER + 1):
        value = value + F.coalesce(f"step{2 * order}", F.lit(0.0))
        if order < ORDER:
            value = F.coalesce(F.col(f"step{2 * order + 1}"), value)
    return met.select("key", value.alias("value"))


def most_frequent(counts: DataFrame, value: Column, size: int) -> Lookup:
    """``value`` by key for the rows of ``counts`` (key, n) with the largest n, ``size`` at most.

    Rows of about the same n are taken together or not at all, so nothing is sorted.
    """
    level = F.floor(4 * F.log2("n"))
    least, taken = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        taken += row["count"]
        if taken > size:
            break
        least = row.level
    head = counts.where(level >= least if least is not None else F.lit(False)).select("key", value.alias("value")).toPandas()
    return Lookup(head.key.to_numpy(np.int64).view(np.uint64), head.value.to_numpy(np.float64))


def score_likelihood(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Log10 likelihood of every text of ``docs`` (doc_id, text), learnt from all texts of ``corpus`` (text).

    ``score`` is the context trie's value for the whole text and its end.
    ``base_score`` adds up log10((c + 1) / (N + V + 1)) over the words and the
    end token: c is a token's count in the corpus, N counts all tokens
    (``train_tokens``), V the different ones.  ``n_known`` counts tokens with c > 0.
    Null counts as an empty text, whose only token is its end.  Repeated rows
    are scored each; with an empty corpus every token is unknown; other
    columns are ignored.

    The most frequent words and grams are looked up in place; all others are
    joined with the corpus counts and the trie.
    """
    spark = docs.sparkSession
    work_dir = new_work_dir(spark, "likelihood")
    corpus_counts(corpus, f"{work_dir}/counts")
    counts = spark.read.schema("key long, n long, kind string").parquet(f"{work_dir}/counts")
    words = counts.where("kind = 'word'").select("key", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all"), F.count("*").alias("different")).first()
    write_trie(counts.where("kind = 'gram'").select("key", "n"), f"{work_dir}/trie")
    seen = trie_order(spark, f"{work_dir}/trie", ORDER)
    shared = spark.sparkContext.broadcast((most_frequent(seen, F.col("share"), HEAD_GRAMS),
                                           most_frequent(words, F.log10(F.col("n") + 1), HEAD_WORDS)))

    def looked_up(frequent: Lookup, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """For each part, how many keys were found, the sum of their values, and the other keys."""
        sizes = np.array([len(own) for own in parts])
        every, first = np.concatenate(parts), np.cumsum(sizes) - sizes
        pieces = [frequent.get(every[at:at + SLICE]) for at in range(0, len(every), SLICE)]
        values, found = (np.concatenate(column) for column in zip(*pieces))
        return (np.add.reduceat(found, first, dtype=np.int64), np.add.reduceat(values, first, dtype=np.float64),
                [every[a:a + n][~found[a:a + n]].view(np.int64) for a, n in zip(first, sizes)])

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, frequent = shared.value
        for batch in batches:
            for rows in text_groups(batch.text):
                texts = list(batch.text[rows])
                tokens = [np.append(word_hashes(text), END_TOKEN) for text in texts]
                n_frequent, values, rare = looked_up(frequent, tokens)
                _, score, rare_grams = looked_up(trie, [grams(text) for text in texts])
                yield pd.DataFrame({
                    "doc_id": batch.doc_id[rows], "n_tokens": [len(own) for own in tokens], "n_frequent": n_frequent,
                    "frequent": values, "score": score, "rare": rare, "rare_grams": rare_grams})

    (docs.select("doc_id", "text")
     .mapInPandas(scored, "doc_id long, n_tokens long, n_frequent long, frequent double, score double, "
                          "rare array<long>, rare_grams array<long>")
     .withColumn("row_id", F.monotonically_increasing_id()).write.parquet(f"{work_dir}/scored"))
    found = spark.read.parquet(f"{work_dir}/scored")
    rare = (found.select("row_id", F.explode("rare").alias("key")).join(words, "key").groupBy("row_id")
            .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum")))
    rare_grams = found.select("row_id", F.explode("rare_grams").alias("key")).groupBy("row_id", "key").agg(F.count("*").alias("times"))
    unseen = unseen_grams(rare_grams.select("key").distinct().join(seen, "key", "left_anti"), f"{work_dir}/trie")
    values = seen.select("key", F.col("share").alias("value")).unionAll(unseen)
    rest = (rare_grams.join(values, "key", "left").groupBy("row_id")
            .agg(F.sum(F.col("times") * F.coalesce("value", F.lit(UNIFORM))).alias("rest")))
    return found.drop("rare", "rare_grams").join(rare, "row_id", "left").join(rest, "row_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(size["all"]).cast("long").alias("train_tokens"),
        (F.col("frequent") + F.coalesce("rare_sum", F.lit(0.0))
         - F.col("n_tokens") * float(np.log10(size["all"] + size["different"] + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document; a seventh of the documents is held out from learning."""
    docs = documents(spark, data_dir)
    held_out = fold(F.col("doc_id"), 7) == 2
    return score_likelihood(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
