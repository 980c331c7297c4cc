"""Line up the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes, so a text is cut into groups wherever a token
of each ends.  The ends are found by a galloping intersection: the shorter list
of ends drives an exponential and then a binary search into the longer one.  The
places found give everything else: equal ends close a group, and the difference
between two neighbouring places is the range of tokens that one token overlaps.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.text import documents, text_groups
from settlekit.session import new_work_dir

STRIDE = 16
HEAD_LINKS = 500_000
ROWS = 500
B_BITS = 32
SPACE = "▁"
# How byte-level vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def search_up(ends: np.ndarray, longer: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each end the first place of ``longer`` that reaches it, at ``start`` or after.

    All searches advance together: steps double until the end is passed, then
    the last step is halved.  The last value of ``longer`` reaches every end.
    """
    below, reach, step = start - 1, start.copy(), 1
    going = np.arange(len(ends))
    while len(going := going[longer[reach[going]] < ends[going]]):
        below[going] = reach[going]
        reach[going] = np.minimum(reach[going] + step, len(longer) - 1)
        step *= 2
    while len(going := np.flatnonzero(reach - below > 1)):
        middle = (below[going] + reach[going]) >> 1
        short = longer[middle] < ends[going]
        below[going] = np.where(short, middle, below[going])
        reach[going] = np.where(short, reach[going], middle)
    return reach


def gallop(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For each value of ``shorter`` the first place of ``longer`` that reaches it.

    Every 16th value is searched from the front, the others from the place of the one before them.
    """
    marks = search_up(shorter[::STRIDE], longer, np.zeros(-(-len(shorter) // STRIDE), dtype=np.int64))
    return search_up(shorter, longer, np.repeat(marks, STRIDE)[:len(shorter)])


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and common ends of two lists of token ends over the same bytes.

    Returns the places of A and of B of every pair of overlapping tokens, and
    the places of A and of B at which both end.
    """
    swap = len(ends_a) > len(ends_b)
    shorter, longer = (ends_b, ends_a) if swap else (ends_a, ends_b)
    place = gallop(shorter, longer)
    common = longer[place] == shorter
    first = np.concatenate(([0], (place + common)[:-1]))
    counts = place - first + 1
    own = np.repeat(np.arange(len(shorter)), counts)
    other = np.arange(len(own)) + np.repeat(first - np.cumsum(counts) + counts, counts)
    cuts = np.flatnonzero(common), place[common]
    return (other, own, cuts[1], cuts[0]) if swap else (own, other, *cuts)


def _byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


class TokenPair:
    """Two tokenizers with the bytes of their tokens: A byte-level, B of pieces with a leading space."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        described = json.loads(byte_level_json)
        of = _byte_characters()
        special = {token["content"] for token in described["added_tokens"]}
        ranks = {bytes(map(of.__getitem__, entry)): rank
                 for entry, rank in described["model"]["vocab"].items() if entry not in special}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in described["model"]["merges"]]
        if merged != sorted(merged, key=described["model"]["vocab"].__getitem__):
            raise ValueError("the ids of the byte-level vocabulary must follow its merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_bytes = [bytes([int(self.b.id_to_piece(n)[3:-1], 16)]) if self.b.is_byte(n) else
                        self.b.id_to_piece(n).replace(SPACE, " ").encode() for n in range(self.b.get_piece_size())]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        names = [str(n) for n in range(max(len(self.a_sizes), len(self.b_sizes)))]
        self.names = [name + mark for mark in ",|;" for name in names]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids by A of a space and the text, and by B of the text; none where the bytes don't come out the same.

        A covers all bytes and alters none, so the tokens of B decide.
        """
        none = np.zeros(0, dtype=np.int64)
        ids_a, ids_b = [none] * len(texts), [none] * len(texts)
        for row, own in enumerate(self.b.encode([text or "" for text in texts], num_threads=1)):
            whole = f" {texts[row]}"
            if texts[row] and b"".join(map(self.b_bytes.__getitem__, own)) == whole.encode():
                ids_a[row], ids_b[row] = np.array(self.a.encode_ordinary(whole)), np.array(own)
        return ids_a, ids_b

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The columns of :func:`align_tokens` for some texts."""
        ids_a, ids_b = self.encode(texts)
        counts_a, counts_b = (np.array([len(ids) for ids in own], dtype=np.int64) for own in (ids_a, ids_b))
        a, b = (np.concatenate(own) for own in (ids_a, ids_b))
        starts_a, starts_b = (np.concatenate(([0], np.cumsum(counts))) for counts in (counts_a, counts_b))
        link_a, link_b, cut_a, cut_b = (overlaps(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])) if len(a)
                                        else (np.zeros(0, dtype=np.int64),) * 4)

        # Where each token stands when every group's tokens of A are followed by its tokens of B.
        closes_a, closes_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        closes_a[cut_a], closes_b[cut_b] = 1, 1
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        written = np.empty(len(a) + len(b), dtype=np.int64)
        marks = len(self.names) // 3
        written[np.arange(len(a)) + np.concatenate(([0], cut_b + 1))[group_a]] = a + marks * closes_a
        written[np.arange(len(b)) + (cut_a + 1)[group_b]] = b + 2 * marks * closes_b
        named, both = list(map(self.names.__getitem__, written.tolist())), (starts_a + starts_b).tolist()
        offsets = np.searchsorted(link_a, starts_a)
        return {
            "n_a": pa.array(counts_a), "n_b": pa.array(counts_b),
            "n_groups": pa.array(np.diff(np.searchsorted(cut_a, starts_a))),
            "groups": pa.array(["".join(named[start:stop])[:-1] for start, stop in zip(both, both[1:])], pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array((a[link_a] << B_BITS) | b[link_b])),
        }


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """The aligned tokens of every row of ``docs`` (doc_id, text).

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``; ``links`` holds every pair
    of overlapping tokens, as the id of A times 2^32 plus the id of B.  A null or
    empty text, and one that a tokenizer alters, has no tokens.  Repeated rows
    are aligned each, an empty table gives no rows, other columns are ignored.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenPair(*models.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for rows in text_groups(texts):
                found = pair.align(texts[rows])
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(rows.start, rows.stop - rows.start), **found})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>")


def link_counts(links: DataFrame) -> DataFrame:
    """(link, count, best) of the ids linked in ``links`` (links): how often, and whether no other A is linked to B as often."""
    counts = links.select(F.explode("links").alias("link")).groupBy("link").count()
    path = f"{new_work_dir(links.sparkSession, 'link-counts')}/counts"
    counts.withColumn("b", F.col("link").bitwiseAND(F.lit((1 << B_BITS) - 1))).write.parquet(path)
    counts = links.sparkSession.read.parquet(path)
    return counts.join(counts.groupBy("b").agg(F.max("count").alias("most")), "b").select(
        "link", "count", (F.col("count") == F.col("most")).alias("best"))


def _split_head(counts: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """The most frequent links, ``size`` at most, and the others."""
    doubling = F.floor(F.log2("count"))
    least, taken = 64, 0
    for level, rows in sorted(counts.groupBy(doubling).count().collect(), reverse=True):
        taken += rows
        if taken > size:
            break
        least = level
    return counts.where(doubling >= least), counts.where(doubling < least)


def score_links(aligned: DataFrame, counts: DataFrame, head_links: int = HEAD_LINKS) -> DataFrame:
    """(row_id, n_best, count_sum) of rows (row_id, links), by the corpus-wide counts of their links.

    The most frequent links, of bounded number, are looked up in memory; the
    rest of each row's links is joined with the counts.
    """
    spark = aligned.sparkSession
    head, rest = _split_head(counts, head_links)
    known = head.toArrow().sort_by("link")
    table = spark.sparkContext.broadcast(tuple(known.column(name).to_numpy() for name in ("link", "count", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, count, best = table.value
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            own = batch.column("links")
            flat, starts = own.flatten().to_numpy(), np.concatenate(([0], np.cumsum(own.value_lengths().to_numpy(zero_copy_only=False))))
            at = np.minimum(np.searchsorted(links, flat), max(len(links) - 1, 0))
            met = links[at] == flat if len(links) else np.zeros(len(flat), dtype=bool)
            sums = [np.concatenate(([0], np.cumsum(np.where(met, of[at], 0) if len(links) else met.astype(np.int64))))
                    for of in (best.astype(np.int64), count)]
            unmet = np.concatenate(([0], np.cumsum(~met)))[starts]
            yield pa.RecordBatch.from_pydict({
                "row_id": batch.column("row_id"), "n_best": pa.array(np.diff(sums[0][starts])),
                "count_sum": pa.array(np.diff(sums[1][starts])),
                "rest": pa.ListArray.from_arrays(pa.array(unmet, pa.int32()), pa.array(flat[~met]))})

    path = f"{new_work_dir(spark, 'link-scores')}/rows"
    aligned.select("row_id", "links").mapInArrow(look_up, "row_id long, n_best long, count_sum long, rest array<long>").write.parquet(path)
    found = spark.read.parquet(path)
    joined = found.select("row_id", F.explode("rest").alias("link")).join(rest, "link").select(
        "row_id", F.col("best").cast("long").alias("n_best"), F.col("count").alias("count_sum"))
    return found.select("row_id", "n_best", "count_sum").unionAll(joined).groupBy("row_id").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = f"{new_work_dir(spark, 'token-alignment')}/documents"
    (align_tokens(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
     .select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "n_a", "n_b", "n_groups",
             F.size("links").cast("long").alias("n_links"),
             F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links")
     .write.parquet(path))
    aligned = spark.read.parquet(path)
    return aligned.drop("links").join(score_links(aligned, link_counts(aligned)), "row_id").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
