"""Statement files (family A): envelope, detail records and typed entries.

Input is a lines DataFrame ``(file_name, line_no, line)`` holding any number of
files.  A file captured twice repeats every row; :func:`distinct_lines` keeps
one row per ``(file_name, line_no)``.  All per-file facts come from partial
aggregations grouped by file, so a very large file never lands in one task,
and the per-line work is one projection of built-in expressions.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions import layouts as L
from settlekit.functions.columns import (
    all_digits, cut, int_or_null, lookup, real_date, statement_amount, strip_ws, zero_pad,
)

SECTION_FIELDS = 7


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``; a file captured twice counts once.

    Rows equal in ``(file_name, line_no)`` are whole copies.  The lines are
    hash partitioned on that pair (a key no file can skew) and de-duplicated
    within each partition, so joins on the pair reuse the partitioning.
    """
    return lines.repartition("file_name", "line_no").distinct()


def last_line_numbers(lines: DataFrame) -> DataFrame:
    """Highest line number per file (reads only two narrow columns)."""
    return lines.groupBy("file_name").agg(F.max("line_no").alias("last_line_no"))


def file_bounds(lines: DataFrame) -> DataFrame:
    """Per file: its first line (line 1), its last line and the highest line number.

    A partial aggregation grouped by file: each task reduces its rows to one
    row per file before the shuffle, so the lines themselves never move, and
    copies of a row do not change the result.
    """
    return lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("first_line"),
        F.max_by("line", "line_no").alias("last_line"),
        F.max("line_no").alias("last_line_no"),
    )


def statement_envelope(lines: DataFrame) -> DataFrame:
    """Header (A0) fields of line 1 and trailer (A9) fields of the last line, per file."""
    b = file_bounds(lines)
    has_header = F.coalesce(F.col("first_line").startswith("A0"), F.lit(False))
    has_trailer = F.coalesce(F.col("last_line").startswith("A9"), F.lit(False))
    header = []
    for name, start, end in L.STATEMENT_HEADER:
        value = cut("first_line", start, end)
        if name == "acquirer_name":
            value = strip_ws(value)
        header.append(F.when(has_header, value).alias(name))
    trailer = [F.when(has_trailer, cut("last_line", s, e)).alias(n) for n, s, e in L.STATEMENT_TRAILER]
    return b.select(
        "file_name",
        has_header.alias("has_header"),
        *header,
        has_trailer.alias("has_trailer"),
        *trailer,
        F.col("last_line_no").cast("int").alias("last_line_no"),
    )


def file_timestamp(generated_on: Column, generated_time: Column) -> Column:
    """Header date plus its time when that is a valid HHmmss, else midnight."""
    day = real_date(generated_on, "yyyyMMdd")
    ok_time = all_digits(generated_time, 6) & (F.substring(generated_time, 1, 2) < "24") \
        & (F.substring(generated_time, 3, 2) < "60") & (F.substring(generated_time, 5, 2) < "60")
    seconds = (F.substring(generated_time, 1, 2).cast("int") * 3600
               + F.substring(generated_time, 3, 2).cast("int") * 60
               + F.substring(generated_time, 5, 2).cast("int"))
    midnight = day.cast("timestamp_ntz")
    return F.when(ok_time, F.timestamp_add("SECOND", seconds, midnight)).otherwise(midnight)


def detail_lines(lines: DataFrame) -> DataFrame:
    """Distinct ``CV`` lines that are neither line 1 nor their file's last line.

    The last lines are removed with an anti join on the unique pair
    ``(file_name, line_no)``, a key that cannot be skewed.
    """
    last = last_line_numbers(lines).select("file_name", F.col("last_line_no").alias("line_no"))
    cv = distinct_lines(lines).filter(F.col("line").startswith("CV") & (F.col("line_no") > 1))
    return cv.join(last, ["file_name", "line_no"], "left_anti")


def slice_details(cv: DataFrame) -> DataFrame:
    """The 49 layout fields of each detail line, trimmed and zero-padded.

    A character is found by counting from the start of its text, so a line is cut
    into sections of a few fields first, and the fields are cut from those.
    """
    sections, fields = detail_fields()
    return cv.select("file_name", "line_no", *sections).select("file_name", "line_no", *fields)


@lru_cache(maxsize=None)
def detail_fields() -> tuple[list[Column], list[Column]]:
    """Slicing expressions of the sections of a line and of the 49 detail fields in them, built once per process."""
    sections, fields = [], []
    for first in range(0, len(L.STATEMENT_DETAIL), SECTION_FIELDS):
        group = L.STATEMENT_DETAIL[first:first + SECTION_FIELDS]
        left, section = min(start for _, start, _ in group), f"_section_{first}"
        sections.append(cut("line", left, max(end for _, _, end in group)).alias(section))
        for name, start, end in group:
            value = strip_ws(cut(section, start - left, end - left))
            if name in L.STATEMENT_DETAIL_PADS:
                value = zero_pad(value, L.STATEMENT_DETAIL_PADS[name])
            fields.append(value.alias(name))
    return sections, fields


def statement_details(lines: DataFrame) -> DataFrame:
    """Every CV record of every statement file sliced into its 49 fields."""
    return slice_details(detail_lines(lines))


def _int_code(c: Column) -> Column:
    return F.when(all_digits(c), c.try_cast("int"))


@lru_cache(maxsize=None)
def typed_columns() -> list[Column]:
    """Typed and decoded projection of the detail strings, in fact-column order."""
    c = F.col
    out = [
        c("store_id"),
        F.when(all_digits(c("nsu"), 12), c("nsu").try_cast("bigint")).alias("nsu"),
        real_date(c("sale_date"), "yyyyMMdd").alias("sale_date"),
        c("sale_time"),
        lookup(L.ENTRY_TYPES, c("entry_type")).alias("entry_type"),
        real_date(c("entry_date"), "yyyyMMdd").alias("entry_date"),
        c("product_kind"),
        lookup(L.CAPTURE_METHODS, c("capture_method")).alias("capture_method"),
        statement_amount(c("sale_gross")).alias("sale_gross"),
        statement_amount(c("sale_fee")).alias("sale_fee"),
        statement_amount(c("sale_net")).alias("sale_net"),
        c("card_number"),
        int_or_null(c("inst_no")).alias("inst_no"),
        int_or_null(c("inst_count")).alias("inst_count"),
        F.when(all_digits(c("inst_nsu"), 12), c("inst_nsu").try_cast("bigint")).alias("inst_nsu"),
        statement_amount(c("inst_gross")).alias("inst_gross"),
        statement_amount(c("inst_fee")).alias("inst_fee"),
        statement_amount(c("inst_net")).alias("inst_net"),
        c("bank"), c("branch"), c("account"), c("auth_code"),
        lookup(L.BRANDS, _int_code(c("brand"))).alias("brand"),
        lookup(L.PRODUCTS, _int_code(c("product"))).alias("product"),
    ]
    for name in ["interchange_fee", "admin_fee", "inst_interchange_fee", "inst_admin_fee",
                 "cross_border_reducer", "advance_fee", "advance_net"]:
        out.append(statement_amount(c(name)).alias(name))
    out += [
        lookup(L.TXN_TYPES, c("txn_type")).alias("txn_type"),
        c("order_code"), c("country"),
        c("selling_merchant"), c("paying_merchant"), c("payee_tax_id"),
        real_date(c("original_due_date"), "yyyyMMdd").alias("original_due_date"),
        c("debit_balance_flag"), c("resend_flag"),
        zero_pad(c("origin_nsu"), 6).alias("origin_nsu"),
        c("receivable_op_no"), c("receivable_op_seq"), c("receivable_op_type"),
        statement_amount(c("receivable_op_amount")).alias("receivable_op_amount"),
    ]
    return out


TYPED_COLUMNS = [
    "store_id", "nsu", "sale_date", "sale_time", "entry_type", "entry_date", "product_kind",
    "capture_method", "sale_gross", "sale_fee", "sale_net", "card_number", "inst_no", "inst_count",
    "inst_nsu", "inst_gross", "inst_fee", "inst_net", "bank", "branch", "account", "auth_code",
    "brand", "product", "interchange_fee", "admin_fee", "inst_interchange_fee", "inst_admin_fee",
    "cross_border_reducer", "advance_fee", "advance_net", "txn_type", "order_code", "country",
    "selling_merchant", "paying_merchant", "payee_tax_id", "original_due_date",
    "debit_balance_flag", "resend_flag", "origin_nsu", "receivable_op_no", "receivable_op_seq",
    "receivable_op_type", "receivable_op_amount",
]

# Typed columns that must not be null in the fact: dates, numbers and decoded labels.
REQUIRED_TYPED = (
    "nsu", "sale_date", "entry_type", "entry_date", "capture_method",
    "sale_gross", "sale_fee", "sale_net", "inst_no", "inst_count", "inst_nsu",
    "inst_gross", "inst_fee", "inst_net", "brand", "product",
    "interchange_fee", "admin_fee", "inst_interchange_fee", "inst_admin_fee",
    "cross_border_reducer", "advance_fee", "advance_net", "txn_type",
    "original_due_date", "receivable_op_amount",
)


def typed_entries(details: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Detail records cast to types with codes decoded; unparsable values are null."""
    return details.select("file_name", "line_no", *typed_columns(), *(keep or []))



# Reference SQL (DuckDB) of the statement envelope: line 1 and the last line of each file.
STATEMENT_ENVELOPE_SQL = """
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM statement_lines),
b AS (
  SELECT file_name,
         max(line) FILTER (WHERE line_no = 1) AS first_line,
         arg_max(line, line_no) AS last_line,
         max(line_no) AS last_line_no
  FROM l GROUP BY file_name
),
f AS (
  SELECT *, coalesce(starts_with(first_line, 'A0'), false) AS h,
         coalesce(starts_with(last_line, 'A9'), false) AS t
  FROM b
)
SELECT file_name,
       h AS has_header,
       CASE WHEN h THEN substring(first_line, 3, 6) END AS layout_version,
       CASE WHEN h THEN substring(first_line, 9, 8) END AS generated_on,
       CASE WHEN h THEN substring(first_line, 17, 6) END AS generated_time,
       CASE WHEN h THEN substring(first_line, 23, 6) END AS movement_id,
       CASE WHEN h THEN trim(substring(first_line, 29, 30), ' ' || chr(9) || chr(13) || chr(10)) END AS acquirer_name,
       CASE WHEN h THEN substring(first_line, 59, 4) END AS sender,
       CASE WHEN h THEN substring(first_line, 63, 9) END AS recipient,
       CASE WHEN h THEN substring(first_line, 72, 1) END AS processing_type,
       CASE WHEN h THEN substring(first_line, 73, 6) END AS header_seq,
       t AS has_trailer,
       CASE WHEN t THEN substring(last_line, 3, 6) END AS declared_records,
       CASE WHEN t THEN substring(last_line, 9, 6) END AS trailer_seq,
       CAST(last_line_no AS INTEGER) AS last_line_no
FROM f
"""
