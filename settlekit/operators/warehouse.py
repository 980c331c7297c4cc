"""Statement verdicts, the entries fact and the four dimensions.

The fact holds one row per reported instalment version of an accepted file.
A row's version is ``(file_ts, file_name, line_no)``: the header's generation
time, then the name and position, so "newest" never depends on load order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions import layouts as L
from settlekit.functions.columns import file_id, real_date
from settlekit.operators import quality as Q
from settlekit.operators.statement import (
    REQUIRED_TYPED, TYPED_COLUMNS, statement_details, statement_envelope, file_timestamp, typed_columns,
)

c = F.col

FACT_BUSINESS_COLUMNS = [n for n in TYPED_COLUMNS if n not in ("selling_merchant", "paying_merchant", "payee_tax_id")]
FACT_COLUMNS = (["file_id", "file_name", "file_ts", "line_no"] + FACT_BUSINESS_COLUMNS + ["loaded_at", "load_id"])
VERSION = ["file_ts", "file_name", "line_no"]


def checked_entries(lines: DataFrame) -> DataFrame:
    """Typed detail records with ``_mask``, the bits of every field and table rule they break.

    Fields that parse into a typed value are checked by a null test on that
    value, so each field's text is parsed once.
    """
    details = statement_details(lines)
    typed = details.select("file_name", "line_no", *typed_columns(), "record_type", "record_seq",
                           c("origin_nsu").alias("origin_nsu_text"), Q.short_amount_mask().alias("short_amounts"))
    mask = Q.typed_field_mask().bitwiseOR(Q.constraint_mask(REQUIRED_TYPED))
    return typed.select(*[c(n) for n in ["file_name", "line_no"] + TYPED_COLUMNS], mask.alias("_mask"))


def statement_verdicts(lines: DataFrame, version: str = L.STATEMENT_LAYOUT_VERSION,
                       recipients: Iterable[str] | None = None, checked: DataFrame | None = None) -> DataFrame:
    """All-or-nothing verdict per statement file present in ``lines``.

    Columns: file_name, status, rows, error, generated_on (date), file_ts, file_id.
    """
    gates = Q.envelope_check(statement_envelope(lines), version, recipients,
                             keep=["generated_on", "generated_time"])
    checked = checked if checked is not None else checked_entries(lines)
    stats = checked.groupBy("file_name").agg(
        F.count("*").alias("n_cv"),
        F.count_if(c("_mask") != 0).alias("n_bad"),
        F.bit_or("_mask").alias("mask"),
    )
    v = gates.join(stats, "file_name", "left")
    ok = c("passed") & F.coalesce(c("n_cv") > 0, F.lit(False)) & (F.coalesce(c("n_bad"), F.lit(0)) == 0)
    error = F.concat_ws(
        "\n",
        F.when(~c("passed"), Q.envelope_messages()),
        F.when(F.coalesce(c("n_cv"), F.lit(0)) == 0, F.lit("no CV detail records")),
        F.when(F.coalesce(c("n_bad"), F.lit(0)) > 0,
               F.concat(c("n_bad").cast("string"), F.lit(" invalid records:\n"), Q.mask_messages(c("mask")))),
    )
    return v.select(
        "file_name",
        F.when(ok, F.lit("SUCESSO")).otherwise(F.lit("ERRO")).alias("status"),
        F.when(ok, c("n_cv")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.when(ok, F.lit(None).cast("string")).otherwise(error).alias("error"),
        real_date(c("generated_on"), "yyyyMMdd").alias("generated_on"),
        file_timestamp(c("generated_on"), c("generated_time")).alias("file_ts"),
        file_id(c("file_name")).alias("file_id"),
    )


def file_dates(lines: DataFrame) -> DataFrame:
    """(file_name, generated_on) of every statement file in ``lines``, from its header alone."""
    return statement_envelope(lines).select("file_name", real_date(c("generated_on"), "yyyyMMdd").alias("generated_on"))


def fact_entries(lines: DataFrame, loaded_at: Column | None = None, load_id: Column | str | None = None,
                 version: str = L.STATEMENT_LAYOUT_VERSION, recipients: Iterable[str] | None = None,
                 verdicts: DataFrame | None = None, checked: DataFrame | None = None) -> DataFrame:
    """Typed records of accepted statement files with file lineage (the entries fact).

    ``checked`` may hold the lines' :func:`checked_entries`, so that they aren't parsed again.

    The per-file verdict table joins the records on ``file_name``.  It has one
    row per file, so adaptive execution broadcasts it when its measured size
    allows; otherwise the join stays sort-merge and skewed files are split.
    """
    checked = checked if checked is not None else checked_entries(lines)
    v = verdicts if verdicts is not None else statement_verdicts(lines, version, recipients, checked)
    accepted = v.filter(c("status") == "SUCESSO").select("file_name", "file_id", "file_ts")
    loaded_at = loaded_at if loaded_at is not None else F.lit(None).cast("timestamp_ntz")
    load_id = F.lit(load_id) if isinstance(load_id, str) or load_id is None else load_id
    return checked.join(accepted, "file_name").select(
        "file_id", "file_name", "file_ts", "line_no", *FACT_BUSINESS_COLUMNS,
        loaded_at.cast("timestamp_ntz").alias("loaded_at"), load_id.cast("string").alias("load_id"))


def accepted_typed(lines: DataFrame, verdicts: DataFrame | None = None, checked: DataFrame | None = None) -> DataFrame:
    """Typed records (merchant columns included) of accepted files, with file_ts."""
    checked = checked if checked is not None else checked_entries(lines)
    v = verdicts if verdicts is not None else statement_verdicts(lines, checked=checked)
    accepted = v.filter(c("status") == "SUCESSO").select("file_name", "file_ts")
    return checked.join(accepted, "file_name").drop("_mask")


def dim_date(fact: DataFrame) -> DataFrame:
    """Each distinct sale date with English weekday name, month and year."""
    return (fact.select(c("sale_date").alias("date")).filter(c("date").isNotNull()).distinct()
            .select("date", F.date_format("date", "EEEE").alias("weekday"),
                    F.month("date").alias("month"), F.year("date").alias("year")))


def dim_store(typed_accepted: DataFrame) -> DataFrame:
    """Each store with the merchant attributes of its oldest reported version."""
    oldest = F.min_by(F.struct("selling_merchant", "paying_merchant", "payee_tax_id"),
                      F.struct(*VERSION))
    return (typed_accepted.groupBy("store_id").agg(oldest.alias("a"))
            .select("store_id", "a.selling_merchant", "a.paying_merchant", "a.payee_tax_id"))


def dim_store_in_two_loads(typed_accepted: DataFrame, is_later: Column) -> DataFrame:
    """The store dimension after a first load and one that only added stores not seen before.

    A store keeps the attributes of its oldest version in the first load that
    had it, so one aggregation gives what two loads would.
    """
    first_seen = F.min_by(F.struct("selling_merchant", "paying_merchant", "payee_tax_id"), F.struct(is_later, *VERSION))
    return typed_accepted.groupBy("store_id").agg(first_seen.alias("a")).select(
        "store_id", "a.selling_merchant", "a.paying_merchant", "a.payee_tax_id")


def dim_product(fact: DataFrame) -> DataFrame:
    """Each decoded product label, used as both code and description."""
    return (fact.select("product").filter(c("product").isNotNull()).distinct()
            .select("product", c("product").alias("description")))


def dim_brand(fact: DataFrame) -> DataFrame:
    """Each decoded (brand, transaction type) pair."""
    return (fact.select("brand", "txn_type")
            .filter(c("brand").isNotNull() & c("txn_type").isNotNull()).distinct())


def dim_insert_missing(existing: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Existing rows unchanged plus batch rows whose key is not present yet."""
    new_rows = batch.join(existing.select(*keys), keys, "left_anti")
    return existing.unionByName(new_rows)
