"""Readers for the landing and reference tables.

Every table is a Parquet dataset named after the table inside a data folder
(``<folder>/<table>.parquet``).  Readers declare the schema so a scan never
infers it, and callers' projections and filters are expressed on the
DataFrame so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Landing and reference tables and their columns.
SCHEMAS = {
    "statement_lines": "file_name string, line_no int, line string",
    "statement_backfill": "file_name string, line_no int, line string",
    "extract_lines": "file_name string, line_no int, line string",
    "landing_files": "file_name string, folder string, size_bytes bigint, modified_at timestamp_ntz",
    "load_ledger": ("file_name string, status string, error string, generated_on date, "
                    "processed_at timestamp_ntz, path string"),
    "bank_lines": "line_id bigint, account string, posted_at timestamp_ntz, amount decimal(15,2), description string",
    "advance_overrides": "nsu bigint, inst_no int, advance_date date, advance_amount decimal(15,2)",
    "product_rates": "product string, plan string, rate_pct decimal(9,4)",
    "band_rates": "brand string, band string, rate_pct decimal(9,4)",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder with its declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    if name in SCHEMAS:
        df = df.select(*[f.strip().split(" ", 1)[0] for f in SCHEMAS[name].split(", ")])
    return df


def load_all_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all statement files: those delivered in time and those delivered later."""
    return load(spark, data_dir, "statement_lines").unionByName(load(spark, data_dir, "statement_backfill"))


def read_table(spark: SparkSession, source: str, columns: Iterable[str] | None = None,
               where: Column | str | None = None, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read a stored table or external input with the caller's projection and filter.

    ``source`` is a path for file formats, or a table name for ``fmt="jdbc"``
    (``options`` then carry ``url`` and, for parallel reads,
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``).
    The filter and projection are applied lazily, so Parquet scans receive them
    as pushed filters and a pruned read schema, and JDBC sources as a WHERE
    clause and column list.
    """
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt == "jdbc":
        df = reader.option("dbtable", source).load()
    else:
        df = reader.load(source)
    if where is not None:
        df = df.filter(F.expr(where) if isinstance(where, str) else where)
    if columns is not None:
        df = df.select(*columns)
    return df
