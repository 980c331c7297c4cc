"""Exact top-k search by inner product over integer vectors.

Columnar branch and bound: a block of candidates is stored dimension by
dimension.  For each query the products are added up a few dimensions at a
time, strongest query dimensions first.  What the remaining dimensions can
still add is bounded by the remaining mass (Cauchy-Schwarz), and candidates
whose bound falls below the k-th best certain score are dropped from the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
STEP_DIMENSIONS = 16
SCALE = 1024
BLOCK_SCHEMA = "ids binary, width int, columns binary"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) of the rows whose vector is present and finite, scaled to whole numbers."""
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull()).where(finite).select(
        F.col(id_col).cast("long").alias("vec_id"), scaled.alias("vector"))


def column_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors, stored one dimension after the other."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows]
                width = max(map(len, part.vector))
                columns = np.zeros((width, len(part)), dtype=np.int64)
                for row, vector in enumerate(part.vector):
                    columns[:len(vector), row] = vector
                yield pd.DataFrame({"ids": [part.vec_id.to_numpy(np.int64).tobytes()], "width": [width],
                                    "columns": [columns.tobytes()]})

    return vectors.mapInPandas(blocks, BLOCK_SCHEMA)


def best_of_block(query: np.ndarray, query_id: int, ids: np.ndarray, columns: np.ndarray,
                  left: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's rows that can be among the query's k best.

    ``columns`` is the block by dimension, ``left`` the squared length of each of its rows.
    """
    alive = np.flatnonzero(ids != query_id)
    width = min(len(query), len(columns))
    order = np.argsort(-np.abs(query[:width]), kind="stable")
    scores = np.zeros(len(alive), dtype=np.int64)
    left = left[alive]
    query_left = float(np.square(query.astype(np.float64)).sum())
    for at in range(0, width, STEP_DIMENSIONS):
        dims = order[at:at + STEP_DIMENSIONS]
        part = columns[dims][:, alive]
        scores += query[dims] @ part
        query_left -= float(np.square(query[dims].astype(np.float64)).sum())
        left = left - np.square(part.astype(np.float64)).sum(axis=0)
        if len(alive) > k:
            room = np.sqrt(np.maximum(left, 0) * max(query_left, 0)) * (1 + 1e-9) + 1
            certain = np.partition(scores - room, len(alive) - k)[len(alive) - k]
            kept = scores + room >= certain
            alive, scores, left = alive[kept], scores[kept], left[kept]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][best], scores[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Components are scaled by 1024 and rounded down; scores are exact whole
    numbers, ties go to the smaller id, and a query never finds its own id.
    Vectors that are null or hold a null, NaN or infinite component take no
    part, dimensions that a shorter vector lacks count as zero, and a query
    with no other row finds nothing.  A block of queries meets each block of
    candidates once, and only k rows per query leave such a meeting.
    """
    candidates = column_blocks(usable(vectors, id_col, vector_col), BLOCK_ROWS)
    asked = column_blocks(usable(queries, id_col, vector_col), QUERY_ROWS).select(
        *[F.col(name).alias(f"query_{name}") for name in ("ids", "width", "columns")])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                ids = np.frombuffer(pair.ids, np.int64)
                columns = np.frombuffer(pair.columns, np.int64).reshape(pair.width, len(ids))
                query_ids = np.frombuffer(pair.query_ids, np.int64)
                wanted = np.frombuffer(pair.query_columns, np.int64).reshape(pair.query_width, len(query_ids))
                lengths = np.square(columns.astype(np.float64)).sum(axis=0)
                for place, query_id in enumerate(query_ids):
                    found, scores = best_of_block(wanted[:, place], query_id, ids, columns, lengths, k)
                    yield pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores})

    pairs = candidates.repartition(max(1, vectors.rdd.getNumPartitions())).join(asked, how="cross")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
  FROM v q JOIN v c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id),
r AS (SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score FROM s)
SELECT query_id, rank::INT AS rank, vec_id, score FROM r WHERE rank <= 10
"""
