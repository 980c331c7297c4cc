"""Toxicity by a subsequence string kernel.

Two words are alike by the letter triples that they share in order, gaps
allowed at a discount, so an insult with letters put in between still matches.
Signs inside a word are skipped and letters set apart by blanks are joined.  A
support vector machine on Nystroem landmarks separates insults from other words.
Because the kernel is a sum over triples, the trained machine folds into one
weight per triple, and a whole text is scored by table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.language_id import SYMBOL_OF, SYMBOLS
from settlekit.llm.text import IS_SPACE, bounded_sample, documents, fold, slices, text_bytes

TRIPLES = SYMBOLS**3
# Distances from the first letter to the second and third, and the discount for the letters skipped.
PATTERNS = ((1, 2, 1.0), (1, 3, 0.5), (2, 3, 0.5), (1, 4, 0.25), (2, 4, 0.25), (3, 4, 0.25))
TRAINING_ROWS = 8000
INSULT_WORDS = 600
PLAIN_WORDS = 3000
LANDMARKS = 400
SPACED_LETTERS = 4
FILLERS = "xeqoknzatjisuwlr"
INSULT_EVERY = 50
JOINED_TEXTS = (5, 20, 80)
THRESHOLD = 0.7

# Bytes that a word keeps: letters, and the trailing bytes of letters beyond ASCII.
KEPT = SYMBOL_OF > 0
KEPT[0xC0:] = False


def letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the words of a text, each word between two zeros, and the place of those zeros."""
    space = IS_SPACE[data]
    stays = KEPT[data] | space
    code = np.where(space, 0, SYMBOL_OF[data])[stays]
    code = np.concatenate(([0], code, [0])).astype(np.int32)
    doubled = np.append(False, (code[1:] == 0) & (code[:-1] == 0))
    code = code[~doubled]
    stops = np.flatnonzero(code == 0)
    if len(stops) < 2:
        return np.zeros(2, np.int32), np.array([0, 1])
    lone = np.diff(stops) == 2
    if lone.any():
        edge = np.flatnonzero(np.diff(np.concatenate(([False], lone, [False])).astype(np.int8)))
        joined = np.zeros(len(code), dtype=bool)
        for first, last in zip(edge[0::2], edge[1::2]):
            if last - first >= SPACED_LETTERS:
                joined[stops[first + 1:last]] = True
        if joined.any():
            code = code[~joined]
            stops = np.flatnonzero(code == 0)
    return code, stops


def word_sums(code: np.ndarray, stops: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per word, the discounted weights of its triples over the root of its number of triples."""
    size = len(code)
    end = np.repeat(stops[1:], np.diff(stops))
    total = np.zeros(len(end))
    first = code * SYMBOLS**2
    for second, third, discount in PATTERNS:
        n = min(len(end), size - third)
        if n <= 0:
            continue
        triple = first[:n] + code[second:second + n] * SYMBOLS + code[third:third + n]
        total[:n] += np.where(np.arange(third, third + n) <= end[:n], discount * weights[triple], 0)
    return np.add.reduceat(total, stops[:-1]) / np.sqrt(np.maximum(np.diff(stops) - 1, 1))


def triple_vector(word: str) -> dict[int, float]:
    """Discounted triples of one word over the root of their number: the kernel's feature map."""
    code, stops = letters(text_bytes(word))
    found: dict[int, float] = {}
    for second, third, discount in PATTERNS:
        for at in range(len(code) - third):
            triple = (int(code[at]) * SYMBOLS + int(code[at + second])) * SYMBOLS + int(code[at + third])
            found[triple] = found.get(triple, 0.0) + discount
    return {triple: value / max(stops[-1] - 1, 1) ** 0.5 for triple, value in found.items()}


def disguises(insults: list[str]) -> list[str]:
    """Each insult with one foreign letter put in, at every place inside it."""
    return [word[:at] + FILLERS[(row + 3 * at) % len(FILLERS)] + word[at:]
            for row, word in enumerate(insults) if len(word) >= 4 for at in range(1, len(word))]


def fit_machine(insults: list[str], plain: list[str]) -> np.ndarray:
    """Train on labelled words; return the weight of every triple, and the offset in the last place.

    Insults are also learnt in disguise.
    """
    marked = insults + disguises(insults)
    half = min(LANDMARKS // 2, len(insults))
    chosen = [triple_vector(word) for word in insults[:half] + plain[:LANDMARKS - half]]
    triples = sorted(set().union(*chosen))
    place = {triple: n for n, triple in enumerate(triples)}

    def dense(vector: dict[int, float]) -> np.ndarray:
        row = np.zeros(len(triples), dtype=np.float32)
        for triple in place.keys() & vector.keys():
            row[place[triple]] = vector[triple]
        return row

    landmarks = np.stack([dense(vector) for vector in chosen])
    values, basis = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = basis[:, kept] / np.sqrt(values[kept])
    alike = np.stack([landmarks @ dense(triple_vector(word)) for word in marked + plain])
    features = np.column_stack((alike @ root, np.ones(len(alike))))
    labels = np.array([1.0] * len(marked) + [-1.0] * len(plain))
    cost = np.where(labels > 0, len(labels) / (2 * len(marked)), len(labels) / (2 * len(plain)))
    machine = np.zeros(features.shape[1])
    penalty = 0.1 * np.eye(len(machine))
    penalty[-1, -1] = 1e-6
    for _ in range(20):  # squared hinge: solve again on the words inside the margin
        active = labels * (features @ machine) < 1
        inside = features[active] * cost[active, None]
        machine = np.linalg.solve(inside.T @ features[active] + penalty, inside.T @ labels[active])
    weights = np.zeros(TRIPLES + 1, dtype=np.float32)
    weights[triples] = landmarks.T @ (root @ machine[:-1])
    weights[-1] = machine[-1]
    return weights


def joined_texts(evidence: np.ndarray) -> np.ndarray:
    """Evidence of long texts made of several short ones: all of it adds up but the constant."""
    long = [evidence[:len(evidence) // n * n].reshape(-1, n, evidence.shape[1]).sum(axis=1) for n in JOINED_TEXTS]
    joined = np.concatenate(long)
    joined[:, 0] = 1.0
    return joined


@dataclass
class ToxicityModel:
    """weights: by triple, with the offset last; mix: how a document's evidence adds up."""

    weights: np.ndarray
    mix: np.ndarray

    def evidence(self, text: str | None) -> np.ndarray:
        """What speaks for or against toxicity: a constant, different insults, all insults, and length.

        A word counts in full from a machine score of 0.6 and not at all below 0.2.
        Equal words have equal scores, so different scores count different words.
        """
        strong, words = [], 0
        for data in slices(text_bytes(text)):
            code, stops = letters(data)
            scores = word_sums(code, stops, self.weights) + self.weights[-1]
            strong.append(scores[scores > 0.2])
            words += len(scores)
        found = np.concatenate(strong) if strong else np.empty(0)
        different = np.unique(found.round(5))
        amount = [float(np.clip((part - 0.2) / 0.4, 0, 1).sum()) for part in (different, found)]
        return np.array([1.0, *amount, words])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(weighed(self.evidence(text)) @ self.mix, -30, 30))))


def weighed(evidence: np.ndarray) -> np.ndarray:
    """Evidence as the last step takes it.

    Insults come at a rate: in a toxic text every few dozen words, in a clean one
    by chance.  So each speaks for toxicity and each stretch of text against it,
    and the first different ones count more.
    """
    one, different, insults, words = np.moveaxis(evidence, -1, 0)
    return np.stack([one, np.minimum(different, 4), np.clip(different - 1, 0, 1), insults, words / INSULT_EVERY], axis=-1)


def labelled_words(rows: DataFrame) -> tuple[list[str], list[str]]:
    """Words that set toxic documents apart, strongest first, and other words, from (text, label)."""
    total = rows.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = total["toxic"] or 0, total["all"] - (total["toxic"] or 0)
    if not toxic or not clean:
        return [], []
    words = (rows.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"))).alias("word"))
             .where(F.length("word").between(3, 40)).groupBy("word")
             .agg(F.sum("label").alias("in_toxic"), F.count("*").alias("in_all")))
    expected = F.col("in_all") * (toxic / (toxic + clean))
    surprise = (F.col("in_toxic") - expected) / F.sqrt(expected + 0.25)
    scored = words.withColumn("surprise", surprise)
    insults = (scored.where((F.col("in_toxic") >= 3) & (F.col("surprise") >= 4) & (F.col("in_toxic") >= 0.8 * F.col("in_all")))
               .orderBy(F.desc("surprise"), "word").limit(INSULT_WORDS))
    plain = scored.where(F.col("surprise") < 1).orderBy(F.desc(F.log("in_all") + F.pmod(F.xxhash64("word"), F.lit(1000)) / 250),
                                                        "word").limit(PLAIN_WORDS)
    return [row.word for row in insults.collect()], [row.word for row in plain.collect()]


def fit_mix(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, in which both labels weigh the same."""
    weight = np.where(y > 0, len(y) / (2 * max(y.sum(), 1)), len(y) / (2 * max((1 - y).sum(), 1)))
    mix = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ mix, -30, 30)))
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(mix))
        mix = mix + np.linalg.solve(bend, x.T @ (weight * (y - p)) - 0.1 * mix)
    return mix


def train_toxicity(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, text, label 0/1), from about ``max_rows`` rows at most.

    Where the rows name no insult, every text gets the same low score.
    """
    rows = bounded_sample(labelled.select("doc_id", "text", F.col("label").cast("double").alias("label"))
                          .where("label is not null and text is not null"), "doc_id", max_rows)
    insults, plain = labelled_words(rows)
    if not insults or not plain:
        return ToxicityModel(np.zeros(TRIPLES + 1, np.float32), np.array([-3.0, 0, 0, 0, 0]))
    model = ToxicityModel(fit_machine(insults, plain), np.zeros(5))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def evidence_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch.label, "evidence": [list(shared.value.evidence(t)) for t in batch.text]})

    found = rows.mapInPandas(evidence_rows, "label double, evidence array<double>").toPandas()
    evidence, y = np.stack(found.evidence), found.label.to_numpy()
    long = joined_texts(evidence[y == 0])
    x, y = weighed(np.concatenate((evidence, long))), np.concatenate((y, np.zeros(len(long))))
    model.mix = fit_mix(x, y)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text), from its whole text.

    The score is the probability of label 1; null and empty texts hold no
    insult.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": [shared.value.score(text) for text in batch.text]})

    return docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(text.as_py()) < threshold for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a third of the documents is held out from learning."""
    docs = documents(spark, data_dir)
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train_toxicity(docs.select("doc_id", "text").where(~held_out).join(toxicity_labels(spark, data_dir), "doc_id"))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
