"""Encode texts as vocabulary pieces and decode them again, without loss.

An Aho-Corasick automaton over all pieces reads a text once.  At each position
its output links name every piece that ends there, and each of them relaxes the
best score of the position (Viterbi).  Characters that no piece covers become
byte pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.text import documents

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_UNITS = 700_000


class PieceCodec:
    """Best-scoring segmentation of texts into the pieces of a SentencePiece model.

    A space is written as part of the piece after it, and one is put before the
    text.  Of equally good segmentations the one whose last piece is longest wins.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        self.automaton = ahocorasick.Automaton()
        self.single = set()
        lowest = 0.0
        for piece_id in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(piece_id)
            if vocabulary.is_byte(piece_id):
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif vocabulary.is_control(piece_id) or vocabulary.is_unknown(piece_id):
                self.bytes_of.append(b"")
            else:
                score = vocabulary.get_score(piece_id)
                lowest = min(lowest, score)
                self.automaton.add_word(piece.replace(SPACE, " "), (len(piece), piece_id, score))
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
                if len(piece) == 1:
                    self.single.add(piece.replace(SPACE, " "))
        self.automaton.make_automaton()
        self.unknown_score = lowest - UNKNOWN_PENALTY
        inner = any(" " in piece.lstrip(" ") or "\n" in piece for piece in self.automaton)
        self.unit = re.compile(r"(?s).+" if inner else r"\n| *[^ \n]+| +")
        self.cache: dict[str, bytes] = {}

    def segment(self, unit: str) -> list[int]:
        """Piece ids of the best path through ``unit``; byte pieces for uncovered characters."""
        best = [0.0] + [float("-inf")] * len(unit)
        step: list[tuple[int, int]] = [(0, -1)] * (len(unit) + 1)
        seen = 0

        def pass_unknown(until: int) -> None:
            for at in range(seen, until):
                if unit[at] not in self.single and best[at] + self.unknown_score > best[at + 1]:
                    best[at + 1], step[at + 1] = best[at] + self.unknown_score, (1, -1)

        for end, (length, piece_id, score) in self.automaton.iter(unit):
            if end >= seen:
                pass_unknown(end + 1)
                seen = end + 1
            total = best[end + 1 - length] + score
            if total > best[end + 1] or total == best[end + 1] and length > step[end + 1][0]:
                best[end + 1], step[end + 1] = total, (length, piece_id)
        pass_unknown(len(unit))
        ids, at = [], len(unit)
        while at:
            length, piece_id = step[at]
            ids += [piece_id] if piece_id >= 0 else [self.byte_ids[b] for b in reversed(unit[at - 1].encode("utf-8", "replace"))]
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        units = self.unit.findall(" " + text) if text else []
        if len(self.cache) > CACHED_UNITS:
            self.cache.clear()
        for unit in set(units).difference(self.cache):
            self.cache[unit] = np.asarray(self.segment(unit), dtype=np.int32).tobytes()
        return np.frombuffer(b"".join(map(self.cache.__getitem__, units)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_codec(model: bytes) -> PieceCodec:
    """The codec of this process, whose cache outlasts a task."""
    return PieceCodec(model)


def _model(spark: SparkSession, model_path: str):
    with open(model_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, piece_ids) of every row of ``docs`` (doc_id, text).

    A null text gives null, an empty one no ids; repeated rows are encoded
    each, an empty table gives no rows, and other columns are ignored.
    """
    model = _model(docs.sparkSession, model_path)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(model.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"doc_id": part.doc_id, "piece_ids": [
                    None if text is None else codec.encode(text) for text in part.text]})

    return docs.select("doc_id", "text").mapInPandas(encoded, "doc_id long, piece_ids array<int>")


def decode_pieces(tokens: DataFrame, model_path: str) -> DataFrame:
    """Add the ``text`` that ``piece_ids`` stand for; null ids give a null text."""
    model = _model(tokens.sparkSession, model_path)

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(model.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield part.assign(text=[None if ids is None else codec.decode(ids) for ids in part.piece_ids])

    return tokens.select("doc_id", "piece_ids").mapInPandas(decoded, "doc_id long, piece_ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of every document, and the checksum and length of the text that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_pieces(encode_pieces(documents(spark, data_dir), path), path).select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.length("text").alias("decoded_chars"),
        F.sha2("text", 256).alias("decoded_sha256"))
