"""Validation of landed files: field rules, table constraints and file verdicts.

Every rule is a null-safe boolean column.  Rules never stop each other: each
record gets a bit mask of the rules it breaks, and a file's verdict comes from
a ``bit_or``/``count_if`` aggregation grouped by file, which combines map side
and stays a fixed-width hash aggregate however large a file is.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions import layouts as L
from settlekit.functions.columns import all_digits, real_date, statement_amount_ok

c = F.col


def _in(col: Column, values: Iterable[str]) -> Column:
    return F.coalesce(col.isin(list(values)), F.lit(False))


def _len_is(col: Column, n: int) -> Column:
    return F.coalesce(F.length(col) == n, F.lit(False))


@lru_cache(maxsize=None)
def field_rules() -> list[tuple[str, Column]]:
    """The 42 detail-field rules as ``(field, valid)`` pairs, on trimmed padded text."""
    rules: list[tuple[str, Column]] = [
        ("record_type", _len_is(c("record_type"), 2)),
        ("store_id", _len_is(c("store_id"), 15) & all_digits(F.substring(c("store_id"), 2, 14), 14)),
        ("nsu", all_digits(c("nsu"), 12)),
        ("sale_date", real_date(c("sale_date"), "yyyyMMdd").isNotNull()),
        ("sale_time", all_digits(c("sale_time"), 6)),
        ("entry_type", _in(c("entry_type"), L.ENTRY_TYPES)),
        ("entry_date", real_date(c("entry_date"), "yyyyMMdd").isNotNull()),
        ("product_kind", _in(c("product_kind"), L.PRODUCT_KINDS)),
        ("capture_method", _in(c("capture_method"), L.CAPTURE_METHODS)),
    ]
    for name in ["sale_gross", "sale_fee", "sale_net"]:
        rules.append((name, statement_amount_ok(c(name))))
    rules += [
        ("card_number", _len_is(c("card_number"), 19)),
        ("inst_no", all_digits(c("inst_no"))),
        ("inst_count", all_digits(c("inst_count"))),
        ("inst_nsu", all_digits(c("inst_nsu"), 12)),
    ]
    for name in ["inst_gross", "inst_fee", "inst_net"]:
        rules.append((name, statement_amount_ok(c(name))))
    rules += [
        ("bank", _len_is(c("bank"), 3)),
        ("branch", _len_is(c("branch"), 6)),
        ("account", F.coalesce(F.length(c("account")).between(1, 11), F.lit(False))),
        ("auth_code", _len_is(c("auth_code"), 12)),
        ("brand", F.coalesce(all_digits(c("brand")) & c("brand").try_cast("int").isin(list(L.BRANDS)),
                             F.lit(False))),
        ("product", F.coalesce(all_digits(c("product")) & c("product").try_cast("int").isin(list(L.PRODUCTS)),
                               F.lit(False))),
    ]
    for name in ["interchange_fee", "admin_fee", "inst_interchange_fee"]:
        rules.append((name, statement_amount_ok(c(name))))
    rules += [
        ("txn_type", _in(c("txn_type"), L.TXN_TYPES)),
        ("country", F.coalesce(c("country") == "BRA", F.lit(False))),
        ("selling_merchant", _len_is(c("selling_merchant"), 9)),
        ("paying_merchant", _len_is(c("paying_merchant"), 9)),
        ("payee_tax_id", _len_is(c("payee_tax_id"), 14)),
        ("original_due_date", real_date(c("original_due_date"), "yyyyMMdd").isNotNull()),
        ("debit_balance_flag", _in(c("debit_balance_flag"), ["D", ""])),
        ("resend_flag", _in(c("resend_flag"), ["R", ""])),
        ("origin_nsu", all_digits(c("origin_nsu"), min_n=1, max_n=6)),
        ("receivable_op_no", F.coalesce(F.length(c("receivable_op_no")) <= 20, F.lit(False))),
        ("receivable_op_seq", _len_is(c("receivable_op_seq"), 2)),
        ("receivable_op_type", _in(c("receivable_op_type"), L.RECEIVABLE_OP_TYPES)),
        ("receivable_op_amount", statement_amount_ok(c("receivable_op_amount"))),
        ("record_seq", _len_is(c("record_seq"), 6)),
    ]
    assert [n for n, _ in rules] == FIELD_RULE_NAMES
    return rules


# Fields with a rule, in the order of ``field_rules`` (bit i of a record's mask).
FIELD_RULE_NAMES = [
    "record_type", "store_id", "nsu", "sale_date", "sale_time", "entry_type", "entry_date",
    "product_kind", "capture_method", "sale_gross", "sale_fee", "sale_net", "card_number", "inst_no",
    "inst_count", "inst_nsu", "inst_gross", "inst_fee", "inst_net", "bank", "branch", "account",
    "auth_code", "brand", "product", "interchange_fee", "admin_fee", "inst_interchange_fee", "txn_type",
    "country", "selling_merchant", "paying_merchant", "payee_tax_id", "original_due_date",
    "debit_balance_flag", "resend_flag", "origin_nsu", "receivable_op_no", "receivable_op_seq",
    "receivable_op_type", "receivable_op_amount", "record_seq",
]

# Table-level rules checked on typed records, after the field rules.
CONSTRAINT_RULES = ["not_null", "negative_amount", "year_before_2000", "tax_id"]


@lru_cache(maxsize=None)
def constraint_rules(required: tuple[str, ...]) -> list[tuple[str, Column]]:
    """Table rules as ``(rule, broken)`` pairs on typed detail columns."""
    any_null = F.lit(False)
    for name in required:
        any_null = any_null | c(name).isNull()
    return [
        ("not_null", any_null),
        ("negative_amount", F.coalesce((c("sale_gross") < 0) | (c("sale_net") < 0), F.lit(False))),
        ("year_before_2000", F.coalesce(c("sale_date") < F.lit("2000-01-01").cast("date"), F.lit(False))),
        ("tax_id", ~all_digits(c("payee_tax_id"), 14)),
    ]


ALL_RULE_NAMES = FIELD_RULE_NAMES + CONSTRAINT_RULES


# Fields whose rule holds when their typed value parses, so on typed records the
# rule is a null test and the text is not parsed twice; amounts also need their digits.
PARSED_FIELDS = {
    "nsu", "sale_date", "entry_type", "entry_date", "capture_method", "sale_gross", "sale_fee",
    "sale_net", "inst_no", "inst_count", "inst_nsu", "inst_gross", "inst_fee", "inst_net", "brand",
    "product", "interchange_fee", "admin_fee", "inst_interchange_fee", "txn_type", "original_due_date",
    "receivable_op_amount",
}


def _any_bit(flags: Iterable[tuple[int, Column]]) -> Column:
    """The mask of the bits whose flag is true.

    The bits are combined by a function over an array: Spark then compiles the
    fields of a record in small methods.  As plain expressions they end up in one
    method, too large for the JVM to compile, which takes twice as long.
    """
    bits = [F.when(flag, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, flag in flags]
    return F.aggregate(F.array(*bits), F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit))


# Amounts with a rule, which asks for three digits where there is no dot.
AMOUNT_FIELDS = {
    "sale_gross", "sale_fee", "sale_net", "inst_gross", "inst_fee", "inst_net",
    "interchange_fee", "admin_fee", "inst_interchange_fee", "receivable_op_amount",
}


@lru_cache(maxsize=None)
def short_amount_mask() -> Column:
    """Rule bits of the amounts that have a value but too few digits, from the detail text."""
    return _any_bit((i, (F.length(c(name)) < 3) & (F.locate(".", c(name)) == 0))
                    for i, name in enumerate(FIELD_RULE_NAMES) if name in AMOUNT_FIELDS)


@lru_cache(maxsize=None)
def typed_field_mask() -> Column:
    """The field-rule mask computed on typed records (see ``PARSED_FIELDS``).

    Expects the typed columns plus the raw ``record_type``, ``record_seq`` and
    ``origin_nsu_text`` (trimmed, before padding), and ``short_amounts``, the
    bits of :func:`short_amount_mask`.  Equal to :func:`field_mask` on the
    detail text.
    """
    raw = {"origin_nsu": "origin_nsu_text"}
    broken = []
    for i, (name, ok) in enumerate(field_rules()):
        if name in PARSED_FIELDS:
            ok = c(name).isNotNull()
        elif name in raw:
            ok = all_digits(c(raw[name]), min_n=1, max_n=6)
        broken.append((i, ~ok))
    return c("short_amounts").bitwiseOR(_any_bit(broken))


@lru_cache(maxsize=None)
def field_mask() -> Column:
    """Bit mask of the broken field rules of one detail record (bit i = rule i)."""
    return _any_bit((i, ~ok) for i, (_, ok) in enumerate(field_rules()))


@lru_cache(maxsize=None)
def constraint_mask(required: tuple[str, ...]) -> Column:
    """Bit mask of the broken table rules, placed after the field-rule bits."""
    return _any_bit((len(FIELD_RULE_NAMES) + i, broken) for i, (_, broken) in enumerate(constraint_rules(required)))


def mask_messages(mask: Column, names: list[str] = ALL_RULE_NAMES) -> Column:
    """Readable failure text of a mask, one line per broken rule."""
    parts = [F.when((mask.bitwiseAND(F.lit(1 << i))) != 0, F.lit(f"invalid {n}")) for i, n in enumerate(names)]
    return F.concat_ws("\n", *parts)


def field_violations(details: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no, field)`` whose rule fails, with the value."""
    broken = F.array_compact(F.array(*[
        F.when(~ok, F.struct(F.lit(name).alias("field"), c(name).alias("value")))
        for name, ok in field_rules()
    ]))
    return (details.select("file_name", "line_no", F.explode(broken).alias("v"))
            .select("file_name", "line_no", "v.field", "v.value"))


def violation_report(violations: DataFrame) -> DataFrame:
    """Per file and field: failing record count, every distinct bad value and line number.

    The lists hold every value, as asked; they grow with the number of failing
    records of one file and field, which a rejected file bounds in practice.
    """
    return (violations.groupBy("file_name", "field")
            .agg(F.count("*").alias("n_lines"),
                 F.array_sort(F.collect_set("value")).alias("bad_values"),
                 F.array_sort(F.collect_list("line_no")).alias("line_nos")))


def constraint_violations(typed: DataFrame, required: Iterable[str]) -> DataFrame:
    """One row per ``(file_name, line_no, rule)`` of a broken table rule."""
    broken = F.array_compact(F.array(*[F.when(b, F.lit(name)) for name, b in constraint_rules(tuple(required))]))
    return typed.select("file_name", "line_no", F.explode(broken).alias("rule"))


def envelope_check(envelope: DataFrame, version: str = L.STATEMENT_LAYOUT_VERSION,
                   recipients: Iterable[str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Envelope gates per statement file; every check on a missing header is false.

    ``recipients`` is a set of accepted recipient codes; by default each file is
    checked against the merchant code in its own name (third ``_`` token).
    ``keep`` names envelope columns to carry along.
    """
    has_header = c("has_header")
    if recipients is None:
        own_code = F.try_element_at(F.split(c("file_name"), "_"), F.lit(3))
        recipient_ok = F.coalesce(c("recipient") == own_code, F.lit(False))
    else:
        recipient_ok = _in(c("recipient"), list(recipients))
    checks = envelope.select(
        "file_name",
        has_header.alias("header_ok"),
        (has_header & F.coalesce(c("layout_version") == version, F.lit(False))).alias("version_ok"),
        (has_header & recipient_ok).alias("recipient_ok"),
        (has_header & real_date(c("generated_on"), "yyyyMMdd").isNotNull()).alias("date_ok"),
        c("has_trailer").alias("trailer_ok"),
        *keep,
    )
    return checks.withColumn(
        "passed", c("header_ok") & c("version_ok") & c("recipient_ok") & c("date_ok") & c("trailer_ok"))


def envelope_messages() -> Column:
    """Failure text of the envelope gates of one file row."""
    return F.concat_ws(
        "\n",
        F.when(~c("header_ok"), F.lit("missing A0 header")),
        F.when(c("header_ok") & ~c("version_ok"), F.lit("unexpected layout version")),
        F.when(c("header_ok") & ~c("recipient_ok"), F.lit("unexpected recipient")),
        F.when(c("header_ok") & ~c("date_ok"), F.lit("invalid generation date")),
        F.when(~c("trailer_ok"), F.lit("missing A9 trailer")),
    )


def duplicate_details(cv_lines: DataFrame) -> DataFrame:
    """Groups of detail lines of one file that agree on everything but their sequence number.

    Records are grouped on ``(file_name, first 390 characters)``; the
    aggregation combines map side, and only groups of two or more survive.
    """
    body = F.substring(c("line"), 1, 390)
    g = cv_lines.groupBy("file_name", body.alias("_body")).agg(
        F.count("*").alias("n_copies"),
        F.min("line_no").alias("first_line_no"),
        F.array_sort(F.collect_list("line_no")).alias("line_nos"))
    return g.filter(c("n_copies") >= 2).select(
        "file_name", c("first_line_no").cast("int").alias("first_line_no"),
        F.btrim(F.substring(c("_body"), 18, 12), F.lit(" \t\r\n")).alias("nsu"),
        F.btrim(F.substring(c("_body"), 107, 2), F.lit(" \t\r\n")).alias("inst_no"),
        "n_copies", "line_nos")
