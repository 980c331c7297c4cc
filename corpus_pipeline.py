"""Turn a table of documents into training sequences, stage by stage.

Toxic documents go, then all but one of each set of equal texts and of each group
of similar texts; secrets in what is left are masked, and the texts are tokenised
and packed.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.llm.exact_dedup import exact_duplicates
from settlekit.llm.packing import pack
from settlekit.llm.secrets import find_secrets, mask_secrets
from settlekit.llm.similar_documents import similar_documents
from settlekit.llm.text import documents
from settlekit.llm.toxicity import THRESHOLD, drop_toxic, toxicity_labels, train_toxicity
from settlekit.session import new_work_dir


def _keep_one(docs: DataFrame, find_groups: Callable[[DataFrame], DataFrame], group: str, choose: Callable[[Column], Column]) -> DataFrame:
    """Keep the row of each group whose (doc_id, row_id) is chosen; rows may share a doc_id."""
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'groups')}/rows"
    found = find_groups(docs.select(F.col("row_id").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_id"), F.col(group).alias("group"))
    found.join(docs.select("row_id", "doc_id"), "row_id").write.parquet(path)
    rows = spark.read.parquet(path)
    kept = rows.groupBy("group").agg(choose(F.struct("doc_id", "row_id")).alias("kept")).select("kept.row_id")
    dropped = rows.select("row_id").join(kept, "row_id", "left_anti")
    return docs.join(dropped, "row_id", "left_anti").select(*docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, trained on the labelled ones, doesn't reject.

    Each row gets a ``row_id`` of its own, by which later stages tell rows apart.
    """
    model = train_toxicity(docs.select("doc_id", "text").join(toxicity_labels(spark, sf_dir), "doc_id"))
    return drop_toxic(docs, model, THRESHOLD).withColumn("row_id", F.monotonically_increasing_id())


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each set of equal texts."""
    return _keep_one(docs, exact_duplicates, "keep_id", F.max)


def remove_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar texts."""
    return _keep_one(docs, similar_documents, "component_id", F.min)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its credentials masked."""
    masked = mask_secrets(docs, find_secrets(docs))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in pieces, each with its place in a training sequence."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("similar documents", remove_similar),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; return the packed pieces."""
    docs, work_dir = documents(spark, sf_dir), new_work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{work_dir}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
