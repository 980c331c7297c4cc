"""Column expressions shared by the parsers and jobs.

Everything here returns a built-in Spark ``Column``: no Python UDF, so whole
stage code generation covers the parsing of every record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"
WHITESPACE = " \t\r\n"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut(line: Column | str, start: int, end: int) -> Column:
    """``line[start:end]`` with zero-based, end-exclusive offsets; '' past the end."""
    return F.substring(col_or(line), start + 1, end - start)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(col_or(c), F.lit(WHITESPACE))


def zero_pad(c: Column | str, width: int) -> Column:
    """Left-pad with '0' to ``width``; a longer value is kept whole."""
    c = col_or(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def drop_one_cr(c: Column | str) -> Column:
    """Remove a single trailing carriage return, if any."""
    return F.regexp_replace(col_or(c), "\r\\z", "")


def all_digits(c: Column | str, n: int | None = None, min_n: int = 1, max_n: int | None = None) -> Column:
    """True when ``c`` is only ASCII digits, with an exact or bounded count. Never null."""
    c = col_or(c)
    if n is not None:
        pattern = f"^[0-9]{{{n}}}\\z"
    else:
        pattern = f"^[0-9]{{{min_n},{'' if max_n is None else max_n}}}\\z"
    return F.coalesce(c.rlike(pattern), F.lit(False))


# Positions (1-based start) of year, month and day in the date formats used.
DATE_PARTS = {"yyyyMMdd": (1, 5, 7), "ddMMyyyy": (5, 3, 1)}


def real_date(c: Column | str, fmt: str) -> Column:
    """Parse 8 digits as a date in ``fmt``; null unless it is a real calendar date.

    The parts are checked arithmetically (month 1-12, day within the month,
    year from 1), which avoids a formatter parse per row.
    """
    c = col_or(c)
    yp, mp, dp = DATE_PARTS[fmt]
    y = F.substring(c, yp, 4).try_cast("int")
    m = F.substring(c, mp, 2).try_cast("int")
    d = F.substring(c, dp, 2).try_cast("int")
    ok = F.coalesce(all_digits(c, 8) & (y >= 1) & m.between(1, 12) & (d >= 1), F.lit(False))
    # Month start of a valid (year, month); a fixed date otherwise, so it never fails.
    first = F.make_date(F.when(ok, y).otherwise(F.lit(2000)), F.when(ok, m).otherwise(F.lit(1)), F.lit(1))
    return F.when(ok & (d <= F.dayofmonth(F.last_day(first))), F.date_add(first, d - 1))


def statement_amount_ok(c: Column | str) -> Column:
    """Amount text accepted by the statement rules: 3+ digits, or digits with one dot."""
    return F.coalesce(col_or(c).rlike("^([0-9]{3,}|[0-9]+\\.[0-9]*|\\.[0-9]+)\\z"), F.lit(False))


def statement_amount(c: Column | str) -> Column:
    """Decimal value of a statement amount: digits are cents, a dotted value is literal."""
    c = col_or(c)
    return F.when(c.rlike("^([0-9]+\\.?[0-9]*|\\.[0-9]+)\\z"), F.when(
        F.locate(".", c) == 0,
        (c.try_cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)")).try_cast(MONEY),
    ).otherwise(c.try_cast(MONEY)))


def extract_money(c: Column | str) -> Column:
    """Extract amount: optionally signed integer of cents, blanks around allowed; else 0."""
    c = strip_ws(c)
    value = F.when(
        c.rlike("^[+-]?[0-9]+\\z"),
        (c.try_cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)")).try_cast(MONEY),
    )
    return F.coalesce(value, F.lit(0).cast(MONEY))


def extract_date(c: Column | str) -> Column:
    """Extract date ``ddMMyyyy``; blank, zeros or an impossible date give null."""
    return real_date(strip_ws(c), "ddMMyyyy")


def int_or_null(c: Column | str) -> Column:
    """Integer value of an all-digit text, else null."""
    c = col_or(c)
    return F.when(all_digits(c), c.try_cast("int"))


def net_amount(inst_count: str = "inst_count", inst_net: str = "inst_net", sale_net: str = "sale_net") -> Column:
    """Net of one receivable: the instalment net for 2+ instalments, else the sale net."""
    return F.when(F.col(inst_count) >= 2, F.col(inst_net)).otherwise(F.col(sale_net))


def month_start(c: Column | str) -> Column:
    return F.trunc(col_or(c), "month")


def file_id(name: Column | str) -> Column:
    """Deterministic file key: lowercase hex SHA-256 of the UTF-8 name."""
    return F.sha2(col_or(name), 256)


def lookup(mapping: dict, key: Column) -> Column:
    """Decode ``key`` through a literal map; unknown keys give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)
