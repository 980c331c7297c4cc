"""Pack tokenised documents into fixed-capacity training sequences.

Harmonic packing: lengths fall into classes of reciprocal capacity (a whole, a
half, a quarter ... of a sequence), and a sequence of class 1/k always takes
exactly k pieces.  A document is cut at the class sizes, largest first, so each
piece fills its place exactly.  Every worker fills its own sequences, so no row
is shuffled and no state grows beyond one open sequence per class.  What is left
open at the end is cut into sequences whose length is a power of two.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.text import documents, text_groups

CAPACITY = 2048
END_ID = 1
CACHED_WORDS = 1_000_000
GROUP_CHARS = 1_000_000
CASED = "<\\||\u0307"
WORD_END = "([A-Za-zÀ-ÖØ-öø-įı-ɏ])([.,;:!?*#&])"
PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


def plain_words(texts: pa.StringArray) -> pa.StringArray:
    """Texts with the same ids in fewer distinct words: in lower case, punctuation set apart.

    The case stays where it counts: special tokens (``<|...``) are found before
    lower-casing, and an I with a combining dot has a lower-case form of its own.
    """
    lowered = pc.if_else(pc.match_substring_regex(texts, CASED), texts, pc.ascii_lower(texts))
    return pc.replace_substring(pc.replace_substring_regex(lowered, WORD_END, r"\1 \2"), "\n", " ")


class WordTokens(dict):
    """Token ids (little-endian 32-bit) by blank-separated word.

    For tokenizers that lower-case texts, drop white space and never join
    characters across it, nor letters with punctuation: a text's ids are its
    words' ids in a row.  The cache is emptied when full.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(self, texts: list[str]) -> list[bytes]:
        words = pc.split_pattern(plain_words(pa.array(texts, pa.string())), " ")
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self) > CACHED_WORDS:
            self.clear()
        known = list(map(self.get, distinct))
        missing = [place for place, ids in enumerate(known) if ids is None]
        words_met = self.tokenizer.encode_batch_fast([distinct[place] for place in missing], add_special_tokens=False)
        for place, found in zip(missing, words_met):
            ids = found.ids
            known[place] = self[distinct[place]] = struct.pack(f"<{len(ids)}I", *ids)

        # Copy each word's run of ids to its places in the texts.
        table = np.frombuffer(b"".join(known), dtype="<u4")
        sizes = np.array([len(ids) // 4 for ids in known], dtype=np.int64)
        which = coded.indices.to_numpy()
        lengths = sizes[which]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = table[np.arange(ends[-1]) + np.repeat(shift, lengths)].tobytes()
        cuts = (4 * ends[words.offsets.to_numpy()]).tolist()
        return [ids[start:stop] for start, stop in zip(cuts, cuts[1:])]


class HarmonicPacker:
    """Fill sequences class by class; ``rows`` holds the pieces of finished ones."""

    def __init__(self, capacity: int, first_sequence: int):
        if capacity & (capacity - 1):
            raise ValueError("capacity must be a power of two")
        self.capacity, self.next_sequence, self.rows = capacity, first_sequence, []
        self.open: dict[int, list[tuple]] = {capacity >> k: [] for k in range(capacity.bit_length())}

    def add(self, doc_id: int, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while start < total:
            size = min(self.capacity, 1 << ((total - start).bit_length() - 1))
            pieces = self.open[size]
            pieces.append((doc_id, start, size, ids[4 * start:4 * (start + size)], total))
            start += size
            if len(pieces) * size == self.capacity:
                self._close(pieces)
                self.open[size] = []

    def _close(self, pieces: list[tuple]) -> None:
        self.rows += [(*piece, self.next_sequence, place * piece[2]) for place, piece in enumerate(pieces)]
        self.next_sequence += 1

    def finish(self) -> None:
        """Close the open classes with a power of two of pieces at a time, so none needs padding."""
        for pieces in self.open.values():
            while pieces:
                count = 1 << (len(pieces).bit_length() - 1)
                self._close(pieces[:count])
                del pieces[:count]


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their place in a sequence.

    Each token of a document, and the end id after it, lies in exactly one
    piece; ``ids`` holds them as little-endian 32-bit numbers.  A null text
    counts as empty and yields its end id alone; an empty table yields no
    rows; repeated rows are packed each; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordTokens(tokenizer.value)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 36)
        columns = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
        for batch in batches:
            for rows in text_groups(batch.text, GROUP_CHARS):
                for doc_id, ids in zip(batch.doc_id[rows], words.encode(list(batch.text[rows]))):
                    packer.add(doc_id, ids + end)
                yield pd.DataFrame(packer.rows, columns=columns)
                packer.rows = []
        packer.finish()
        yield pd.DataFrame(packer.rows, columns=columns)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(packed, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(documents(spark, data_dir), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
