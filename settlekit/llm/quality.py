"""Text quality by attention over passages.

Multiple-instance learning: only whole documents carry a label.  Each passage is
encoded by its make-up of characters, gated attention learns which passages
matter, and the attention-weighted sum of the passages is what gets the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.text import bounded_sample, documents, fold, slices, text_bytes, word_bounds

PASSAGE_WORDS = 64
TRAINING_ROWS = 4000
TRAINING_PASSAGES = 32
HIDDEN = 16
ROUNDS = 300
THRESHOLD = 0.3

# Each ASCII sign is a class of its own; lower case, upper case, digits,
# controls and bytes beyond ASCII are one class each.
CLASS_OF = np.zeros(256, dtype=np.int64)
_signs = [b for b in range(32, 127) if not chr(b).isalnum()]
CLASS_OF[_signs] = np.arange(5, 5 + len(_signs))
CLASS_OF[97:123], CLASS_OF[65:91], CLASS_OF[48:58], CLASS_OF[128:] = 1, 2, 3, 4
CLASSES = 5 + len(_signs)
FEATURES = CLASSES + 2


def passages(text: str | None) -> np.ndarray:
    """One row per passage of a text: square roots of class shares, word length, share of repeated bytes."""
    found = []
    for data in slices(text_bytes(text)):
        starts, ends = word_bounds(data)
        if not len(starts):
            continue
        first = np.append(starts[::PASSAGE_WORDS], len(data))
        first[0] = 0
        size = np.diff(first)
        passage = np.repeat(np.arange(len(size)), size)
        counts = np.bincount(passage * CLASSES + CLASS_OF[data], minlength=len(size) * CLASSES)
        rows = np.empty((len(size), FEATURES), dtype=np.float32)
        rows[:, :CLASSES] = np.sqrt(counts.reshape(-1, CLASSES) / size[:, None])
        words = np.diff(np.append(np.arange(0, len(starts), PASSAGE_WORDS), len(starts)))
        rows[:, CLASSES] = np.log(np.add.reduceat(ends - starts, np.arange(0, len(starts), PASSAGE_WORDS)) / words)
        repeated = np.append(data[1:] == data[:-1], False)
        rows[:, CLASSES + 1] = np.add.reduceat(repeated, first[:-1], dtype=np.float32) / size
        found.append(rows)
    return np.concatenate(found) if found else np.zeros((1, FEATURES), dtype=np.float32)


class AttentionModel:
    """Encoder, gated attention and a linear score over the weighted passages."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, prior: float):
        rng = np.random.default_rng(11)
        shape = {"encode": (FEATURES, HIDDEN), "shift": (HIDDEN,), "tanh": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
                 "attend": (HIDDEN,), "score": (HIDDEN,), "bias": (1,)}
        self.part = {name: rng.normal(0, size[0] ** -0.5, size) * (name not in ("shift", "bias")) for name, size in shape.items()}
        self.part["bias"][0] = np.log(prior / (1 - prior))
        self.mean, self.spread = mean, spread

    def forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Activations for documents whose passages start at the rows ``first``."""
        p = self.part
        x = np.clip((rows - self.mean) / self.spread, -8, 8)
        hidden = np.maximum(x @ p["encode"] + p["shift"], 0)
        bend, gate = np.tanh(hidden @ p["tanh"]), 1 / (1 + np.exp(-hidden @ p["gate"]))
        raw = np.exp(np.clip((bend * gate) @ p["attend"], -30, 30))
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))
        weight = raw / np.add.reduceat(raw, first)[bag]
        pooled = np.add.reduceat(hidden * weight[:, None], first)
        logit = np.clip(pooled @ p["score"] + p["bias"], -30, 30)
        return {"x": x, "hidden": hidden, "bend": bend, "gate": gate, "weight": weight, "bag": bag, "pooled": pooled,
                "score": 1 / (1 + np.exp(-logit))}

    def gradients(self, a: dict[str, np.ndarray], first: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        p, weight, hidden = self.part, a["weight"], a["hidden"]
        back = (error[:, None] * p["score"])[a["bag"]]
        gain = (back * hidden).sum(axis=1)
        raw = weight * (gain - np.add.reduceat(weight * gain, first)[a["bag"]])
        gated = raw[:, None] * p["attend"]
        bend = gated * a["gate"] * (1 - a["bend"] ** 2)
        gate = gated * a["bend"] * a["gate"] * (1 - a["gate"])
        inner = (back * weight[:, None] + bend @ p["tanh"].T + gate @ p["gate"].T) * (hidden > 0)
        return {"encode": a["x"].T @ inner, "shift": inner.sum(axis=0), "tanh": hidden.T @ bend, "gate": hidden.T @ gate,
                "attend": (a["bend"] * a["gate"]).T @ raw, "score": a["pooled"].T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> None:
        """Full-batch Adam on the cross-entropy with a light weight decay."""
        moment = {name: np.zeros_like(value) for name, value in self.part.items()}
        square = {name: np.zeros_like(value) for name, value in self.part.items()}
        for step in range(1, rounds + 1):
            state = self.forward(rows, first)
            slope = self.gradients(state, first, (state["score"] - labels) / len(labels))
            for name, value in self.part.items():
                g = slope[name] + 1e-4 * value
                moment[name] = 0.9 * moment[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                value -= 0.02 * (moment[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        first = np.cumsum([0] + [len(bag) for bag in bags[:-1]])
        return self.forward(np.concatenate(bags), first)["score"]


def train_quality(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> AttentionModel:
    """Learn from ``labelled`` (doc_id, text, label 0/1), from about ``max_rows`` rows at most.

    Of a long text, ``TRAINING_PASSAGES`` passages spread over the whole text
    are learnt from.  Rows without a label take no part.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for text in batch.text:
                bag = passages(text)
                kept.append(bag[np.unique(np.linspace(0, len(bag) - 1, TRAINING_PASSAGES).astype(int))].tobytes())
            yield pd.DataFrame({"label": batch.label, "bag": kept})

    rows = bounded_sample(labelled.select("doc_id", "text", F.col("label").cast("double").alias("label"))
                          .where("label is not null"), "doc_id", max_rows)
    found = rows.orderBy("doc_id").mapInPandas(encoded, "label double, bag binary").toPandas()
    if found.empty:
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), 0.5)
    bags = [np.frombuffer(bag, np.float32).reshape(-1, FEATURES) for bag in found.bag]
    every, first = np.concatenate(bags), np.cumsum([0] + [len(bag) for bag in bags[:-1]])
    labels = found.label.to_numpy()
    model = AttentionModel(every.mean(axis=0), every.std(axis=0) + 0.02, (labels.sum() + 1) / (len(labels) + 2))
    model.fit(every, first, labels)
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text), from all passages of its text.

    The score is the probability of label 1.  Null and empty texts are one
    empty passage; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                yield pd.DataFrame({"doc_id": part.doc_id, "score": shared.value.scores([passages(t) for t in part.text])})

    return docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the documents is held out from learning."""
    docs = documents(spark, data_dir)
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = train_quality(docs.select("doc_id", "text").where(~held_out).join(labels, "doc_id"))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
