"""Predecessor and position of each row within its key, without a per-key window.

A window partitioned by key puts all rows of a key in one task; a key with a
very large share of the rows would stall that task.  Here the rows are range
partitioned on ``(key, order)``, so a large key spreads over several
partitions, and each partition is scanned once in order (Arrow batches through
``mapInPandas``).  Only the first key group of each partition depends on the
partitions before it; a one-row-per-partition summary, bounded by the number
of partitions, carries the predecessor and the running position across
partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.session import checkpoint_root

c = F.col


def _same_key(pdf: pd.DataFrame, key: Sequence[str]) -> pd.Series:
    same = pd.Series(True, index=pdf.index)
    for k in key:
        same &= pdf[k].eq(pdf[k].shift(1))
    return same


def with_predecessor(df: DataFrame, key: Sequence[str], order: Sequence[str], carry: Sequence[str],
                     partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1-based within key, by ``order``) and ``prev_<c>`` for each ``carry`` column.

    ``prev_<c>`` is the value of ``c`` on the preceding row of the same key,
    null on the key's first row.  Rows tied on ``(key, order)`` keep an
    arbitrary but consistent order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key, order, carry = list(key), list(order), list(carry)
    ranged = (df.repartitionByRange(n, *[c(x) for x in key + order])
              .sortWithinPartitions(*key, *order)
              .withColumn("_part", F.spark_partition_id()))
    prev_fields = [T.StructField(f"prev_{x}", ranged.schema[x].dataType, True) for x in carry]
    schema = T.StructType(ranged.schema.fields + [T.StructField("position", T.LongType(), False),
                                                   T.StructField("_first_group", T.BooleanType(), False)]
                          + prev_fields)

    def scan(batches):
        last = None
        pos = 0
        first_key = None
        first_open = True
        for pdf in batches:
            if pdf.empty:
                continue
            same = _same_key(pdf, key)
            if last is not None:
                same.iloc[0] = all(pdf[k].iloc[0] == last[k] for k in key)
            new_group = (~same).cumsum()
            position = pdf.groupby(new_group).cumcount() + 1
            if last is not None and same.iloc[0]:
                position[new_group == 0] += pos
            out = pdf.copy()
            out["position"] = position.astype("int64")
            if first_key is None:
                first_key = tuple(pdf[k].iloc[0] for k in key)
            in_first = [first_open and kv == first_key for kv in zip(*[pdf[k] for k in key])]
            out["_first_group"] = in_first
            first_open = first_open and all(in_first)
            for x in carry:
                prev = pdf[x].shift(1).astype(object)
                if last is not None:
                    prev.iloc[0] = last[x]
                prev[~same] = None
                out[f"prev_{x}"] = prev
            last = {k: pdf[k].iloc[-1] for k in key + carry}
            pos = int(out["position"].iloc[-1])
            yield out

    scanned = ranged.mapInPandas(scan, schema).checkpoint()

    # One row per non-empty partition: its first key, last key and last row.
    summary = scanned.groupBy("_part").agg(
        F.min_by(F.struct(*key), F.struct(*key, *order)).alias("first"),
        F.max_by(F.struct(*key, *carry, "position"), F.struct(*key, *order)).alias("last"),
        F.count_if(~c("_first_group")).alias("others"),
    ).collect()
    fixes = []
    carry_key, carry_pos, carry_vals = None, 0, None
    for row in sorted(summary, key=lambda r: r["_part"]):
        first = tuple(row["first"])
        if first == carry_key:
            fixes.append((row["_part"], carry_pos, *carry_vals))
        last = row["last"]
        last_key = tuple(last[k] for k in key)
        spans_whole = row["others"] == 0 and first == carry_key
        carry_pos = (carry_pos + last["position"]) if spans_whole else last["position"]
        carry_key, carry_vals = last_key, [last[x] for x in carry]
    fix_schema = T.StructType([T.StructField("_part", T.IntegerType(), False),
                               T.StructField("_offset", T.LongType(), False)]
                              + [T.StructField(f"_carry_{x}", ranged.schema[x].dataType, True) for x in carry])
    fix_df = F.broadcast(spark.createDataFrame(fixes, fix_schema))
    j = scanned.join(fix_df, "_part", "left")
    fixing = c("_first_group") & c("_offset").isNotNull()
    out_cols = [c(x) for x in df.columns]
    out_cols.append(F.when(fixing, c("position") + c("_offset")).otherwise(c("position")).alias("position"))
    for x in carry:
        out_cols.append(F.when(fixing & (c("position") == 1), c(f"_carry_{x}"))
                        .otherwise(c(f"prev_{x}")).alias(f"prev_{x}"))
    return j.select(*out_cols)
