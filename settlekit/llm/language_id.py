"""Language identification with a string kernel.

Blended-spectrum presence kernel: two texts are alike by the share of distinct
one-, two- and three-grams that they have in common.  Nystroem landmarks turn the
kernel into a short vector per text, and one kernel ridge regression per language
scores it, so a batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.text import LOWER, bounded_sample, documents, fold, slices, text_bytes

SYMBOLS = 64
GRAMS = SYMBOLS + SYMBOLS**2 + SYMBOLS**3
LANDMARKS = 256
KERNEL_CELLS = 1 << 24
TRAINING_ROWS = 6000
RIDGE = 1e-3
UNKNOWN = "und"

# Letters a to z are 1 to 26, bytes beyond ASCII share 27 to 63, all else is 0.
SYMBOL_OF = np.zeros(256, dtype=np.int32)
SYMBOL_OF[97:123] = np.arange(1, 27)
SYMBOL_OF[128:] = 27 + np.arange(128, 256) % 37
SYMBOL_OF = SYMBOL_OF[LOWER]


def mark_grams(text: str | None, present: np.ndarray) -> None:
    """Set the flags of the one-, two- and three-grams of a text."""
    for data in slices(text_bytes(text)):
        code = SYMBOL_OF[data]
        present[code] = True
        pairs = code[:-1] * SYMBOLS + code[1:]
        present[SYMBOLS + pairs] = True
        present[SYMBOLS + SYMBOLS**2 + pairs[:-1] * SYMBOLS + code[2:]] = True


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """grams: those of any landmark; landmarks: (gram, landmark) presence over the root of its size."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray | None = None

    def kernel(self, texts: list[str | None]) -> np.ndarray:
        """Kernel values of a batch of texts with all landmarks."""
        most = max(1, KERNEL_CELLS // max(len(self.grams), 1))
        if len(texts) > most:
            return np.concatenate([self.kernel(texts[at:at + most]) for at in range(0, len(texts), most)])
        rows = np.zeros((len(texts), len(self.grams)), dtype=np.float32)
        present = np.empty(GRAMS, dtype=bool)
        for row, text in enumerate(texts):
            present[:] = False
            mark_grams(text, present)
            rows[row] = present[self.grams]
            rows[row] /= max(np.count_nonzero(present), 1) ** 0.5
        return rows @ self.landmarks

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        scores = self.kernel(texts) @ self.weights
        best = scores.argmax(axis=1)
        known = np.array([has_letter(text) for text in texts], dtype=bool)
        certainty = np.clip((scores[np.arange(len(texts)), best] + 1) / 2, 0, 1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, certainty, 0.0)


def gram_flags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The gram flags of each text, as bits."""
    for batch in batches:
        for text in batch.text:
            present = np.zeros(GRAMS, dtype=bool)
            mark_grams(text, present)
            yield pd.DataFrame({"flags": [np.packbits(present).tobytes()]})


def landmark_model(flags: list[bytes], languages: list[str]) -> LanguageModel:
    present = np.stack([np.unpackbits(np.frombuffer(own, np.uint8), count=GRAMS).view(bool) for own in sorted(set(flags))])
    grams = np.flatnonzero(present.any(axis=0))
    landmarks = present[:, grams].astype(np.float32)
    landmarks /= np.sqrt(np.maximum(landmarks.sum(axis=1, keepdims=True), 1))
    return LanguageModel(languages, grams, np.ascontiguousarray(landmarks.T))


def train_languages(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), from about ``max_rows`` of its rows at most.

    Rows without text or language take no part.  Only the gram flags
    of landmark texts, of any length, and the kernel values of the sample reach the driver.
    """
    spark = labelled.sparkSession
    rows = bounded_sample(labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null"),
                          "doc_id", max_rows)
    written = rows.where(F.octet_length("text") > 0).withColumn("place", F.xxhash64("doc_id"))
    chosen = [row.place for row in written.select("place").distinct().orderBy("place").limit(LANDMARKS).collect()]
    if not chosen:
        return LanguageModel([], np.empty(0, np.int64), np.empty((0, 0), np.float32))
    flags = written.where(F.col("place").isin(chosen)).select("text").mapInPandas(gram_flags, "flags binary")
    model = landmark_model([bytes(row.flags) for row in flags.collect()], [])
    shared = spark.sparkContext.broadcast(model)

    def kernel_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                values = shared.value.kernel(list(part.text))
                yield pd.DataFrame({"lang": part.lang, "values": [row.tobytes() for row in values]})

    found = rows.mapInPandas(kernel_rows, "lang string, values binary").toPandas()
    values = np.frombuffer(b"".join(found["values"]), np.float32).reshape(len(found), -1).astype(np.float64)
    model.languages = sorted(set(found.lang))
    target = np.where(found.lang.to_numpy()[:, None] == np.array(model.languages, dtype=object)[None, :], 1.0, -1.0)
    between = model.landmarks.T.astype(np.float64) @ model.landmarks
    left = values.T @ values + RIDGE * len(values) * between + 1e-6 * np.eye(len(between))
    model.weights = np.linalg.solve(left, values.T @ target).astype(np.float32)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text), from its whole text.

    The answer is ``und`` with score 0 where the text is null or has no letter,
    or where the model has learnt no language.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                languages, scores = shared.value.predict(list(part.text))
                yield pd.DataFrame({"doc_id": part.doc_id, "lang_pred": languages, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(identified, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from learning."""
    docs = documents(spark, data_dir)
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
