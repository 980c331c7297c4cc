"""Extract files (family B): headers, sales, financial and open-balance records.

A file's kind comes from its name, so every line knows its kind without a
join.  Records of all files are parsed in one projection per table, choosing
each field's offsets by record type with ``when``; per-file verdicts come from
an aggregation grouped by file that combines map side.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions import layouts as L
from settlekit.functions.columns import MONEY, cut, drop_one_cr, extract_date, extract_money, strip_ws
from settlekit.operators.statement import distinct_lines

c = F.col


def kind_of(name: Column | str = "file_name") -> Column:
    """'VENDA', 'FINANCEIRO' or 'SALDO': the first kind marker found in the name, else null."""
    name = c(name) if isinstance(name, str) else name
    expr = None
    for marker, kind in L.EXTRACT_KINDS:
        cond = name.contains(marker)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def _clean_lines(xlines: DataFrame) -> DataFrame:
    """Distinct lines with one trailing CR removed, record type and file kind."""
    return distinct_lines(xlines).select(
        "file_name", "line_no", drop_one_cr("line").alias("line"),
    ).withColumn("record_type", cut("line", 0, 3)).withColumn("kind", kind_of())


def _value(kind: str, line: Column, start: int, end: int) -> Column:
    raw = cut(line, start, end)
    if kind == "money":
        return extract_money(raw)
    if kind == "date":
        return extract_date(raw)
    if kind == "int":
        t = strip_ws(raw)
        return F.when(t.rlike("^[+-]?[0-9]+\\z"), t.try_cast("int"))
    return strip_ws(raw)


_NULL_TYPES = {"money": MONEY, "date": "date", "int": "int", "text": "string"}


def extract_headers(xlines: DataFrame, run_date: date | None) -> DataFrame:
    """Per extract file: kind, header type of line 1 and its kind-dependent fields.

    ``issued_on`` falls back to ``run_date`` when it does not parse (pass
    ``None`` to keep it null).
    """
    first = (xlines.groupBy("file_name")
             .agg(F.max(F.when(c("line_no") == 1, c("line"))).alias("_first"))
             .select("file_name", kind_of().alias("kind"), drop_one_cr("_first").alias("_first")))
    header_type = cut("_first", 0, 3)
    ok = F.lit(False)
    for kind, rtype in L.EXTRACT_HEADER_TYPES.items():
        ok = ok | ((c("kind") == kind) & (header_type == rtype))
    ok = F.coalesce(ok, F.lit(False))
    fields = []
    for name, spans in L.EXTRACT_HEADER.items():
        expr = None
        for kind, span in spans.items():
            if span is None:
                continue
            raw = cut("_first", *span)
            if name in L.EXTRACT_HEADER_TRIMMED:
                raw = strip_ws(raw)
            if name == "issued_on":
                raw = extract_date(raw)
                if run_date is not None:
                    raw = F.coalesce(raw, F.lit(str(run_date)).cast("date"))
            expr = F.when(c("kind") == kind, raw) if expr is None else expr.when(c("kind") == kind, raw)
        null_type = "date" if name == "issued_on" else "string"
        fields.append(F.when(ok, expr).cast(null_type).alias(name))
    return first.select("file_name", "kind", header_type.alias("header_type"), ok.alias("header_ok"), *fields)


def _records(lines: DataFrame, kind: str, layout: dict, types: list[str]) -> list[Column]:
    cols = []
    for name, (vkind, spans) in layout.items():
        expr = None
        for rtype in types:
            if rtype not in spans:
                continue
            start, end = spans[rtype]
            value = _value(vkind, c("line"), start, end)
            if kind == "FINANCEIRO" and rtype == "035" and name in L.EXTRACT_FINANCIAL_OPTIONAL_035:
                value = F.when(F.length("line") > end, value)
            cond = c("record_type") == rtype
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        cols.append((expr if expr is not None else F.lit(None)).cast(_NULL_TYPES[vkind]).alias(name))
    return cols


def _sales_inst_count() -> Column:
    t = strip_ws(cut("line", *L.EXTRACT_SALES_INST_COUNT))
    return (F.when(c("record_type") == "008", F.lit(1))
            .when(t == "", F.lit(1))
            .when(t.rlike("^[+-]?[0-9]+\\z"), t.try_cast("int")))


def extract_sales(xlines: DataFrame) -> DataFrame:
    """``008`` and ``012`` sale records of VENDA files in one typed table."""
    types = L.EXTRACT_RECORD_TYPES["VENDA"]
    recs = _clean_lines(xlines).filter((c("kind") == "VENDA") & c("record_type").isin(types))
    fields = _records(recs, "VENDA", L.EXTRACT_SALES, types)
    by_name = dict(zip(L.EXTRACT_SALES, fields))
    order = ["outlet", "summary_no", "sale_date", "nsu", "card_number", "gross", "tip", "fee", "net",
             "auth_code", "sale_time", "capture_type", "terminal", "country"]
    return recs.select("file_name", "line_no", "record_type", *[by_name[n] for n in order],
                       _sales_inst_count().alias("inst_count"), by_name["reference_no"])


def extract_financial(xlines: DataFrame) -> DataFrame:
    """``034`` credits, ``035`` adjustments and ``036`` advances of FINANCEIRO files."""
    types = L.EXTRACT_RECORD_TYPES["FINANCEIRO"]
    recs = _clean_lines(xlines).filter((c("kind") == "FINANCEIRO") & c("record_type").isin(types))
    fields = _records(recs, "FINANCEIRO", L.EXTRACT_FINANCIAL, types)
    return recs.select("file_name", "line_no", "record_type", *fields)


def extract_balances(xlines: DataFrame) -> DataFrame:
    """``062`` open-receivable records of SALDO files."""
    recs = _clean_lines(xlines).filter((c("kind") == "SALDO") & (c("record_type") == "062"))
    fields = [_value(k, c("line"), s, e).cast(_NULL_TYPES[k]).alias(n)
              for n, (k, (s, e)) in L.EXTRACT_BALANCES.items()]
    return recs.select("file_name", "line_no", "record_type", *fields)


def _required_date_missing() -> Column:
    """A detail record whose required date does not parse (per kind and record type)."""
    def missing(span: tuple[int, int]) -> Column:
        return extract_date(cut("line", *span)).isNull()
    k, rt = c("kind"), c("record_type")
    sales = (k == "VENDA") & rt.isin("008", "012") & missing(L.EXTRACT_SALES["sale_date"][1]["008"])
    fin = F.lit(False)
    for rtype, span in L.EXTRACT_FINANCIAL["entry_date"][1].items():
        fin = fin | ((k == "FINANCEIRO") & (rt == rtype) & missing(span))
    bal = (k == "SALDO") & (rt == "062") & missing(L.EXTRACT_BALANCES["due_date"][1])
    return sales | fin | bal


def extract_verdicts(xlines: DataFrame, run_date: date | None = None) -> DataFrame:
    """All-or-nothing verdict per extract file present in ``xlines``.

    Columns: file_name, kind, status, rows, error, issued_on, sales_rows,
    financial_rows, balance_rows.
    """
    lines = _clean_lines(xlines)
    is_rec = F.lit(False)
    for kind, types in L.EXTRACT_RECORD_TYPES.items():
        is_rec = is_rec | ((c("kind") == kind) & c("record_type").isin(types))
    bad_count = ((c("kind") == "VENDA") & (c("record_type") == "012") & _sales_inst_count().isNull())
    stats = lines.groupBy("file_name").agg(
        F.count_if(is_rec).alias("n_rec"),
        F.count_if(is_rec & _required_date_missing()).alias("n_bad_date"),
        F.count_if(bad_count).alias("n_bad_count"))
    h = extract_headers(xlines, run_date).join(stats, "file_name")
    ok = c("kind").isNotNull() & c("header_ok") & (c("n_bad_date") == 0) & (c("n_bad_count") == 0)
    error = F.concat_ws(
        "\n",
        F.when(c("kind").isNull(), F.lit("unknown extract kind")),
        F.when(c("kind").isNotNull() & ~c("header_ok"), F.lit("header record type does not match the kind")),
        F.when(c("n_bad_date") > 0, F.concat(c("n_bad_date").cast("string"), F.lit(" records without a valid required date"))),
        F.when(c("n_bad_count") > 0, F.concat(c("n_bad_count").cast("string"), F.lit(" sales with an invalid instalment count"))),
    )
    rows = F.when(ok, c("n_rec")).otherwise(F.lit(0)).cast("bigint")
    return h.select(
        "file_name", "kind",
        F.when(ok, F.lit("SUCESSO")).otherwise(F.lit("ERRO")).alias("status"),
        rows.alias("rows"),
        F.when(ok, F.lit(None).cast("string")).otherwise(error).alias("error"),
        "issued_on",
        F.when(c("kind") == "VENDA", rows).otherwise(F.lit(0)).cast("bigint").alias("sales_rows"),
        F.when(c("kind") == "FINANCEIRO", rows).otherwise(F.lit(0)).cast("bigint").alias("financial_rows"),
        F.when(c("kind") == "SALDO", rows).otherwise(F.lit(0)).cast("bigint").alias("balance_rows"),
    )


def accepted_only(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Records of files whose verdict is 'SUCESSO' (a semi join on the file name)."""
    return records.join(verdicts.filter(c("status") == "SUCESSO").select("file_name"), "file_name", "left_semi")


def extract_daily_credits(financial: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Credits, debits and net per outlet and entry date from accepted financial files."""
    f = accepted_only(financial, verdicts)
    credit = F.when(c("credit_debit") == "C", c("amount")).otherwise(F.lit(0))
    debit = F.when(c("credit_debit") == "D", c("amount")).otherwise(F.lit(0))
    g = f.groupBy("outlet", "entry_date").agg(
        F.sum(credit).cast("decimal(25,2)").alias("credits"),
        F.sum(debit).cast("decimal(25,2)").alias("debits"),
        F.count("*").alias("n_records"))
    return g.select("outlet", "entry_date", "credits", "debits",
                    (c("credits") - c("debits")).cast("decimal(25,2)").alias("net"), "n_records")


def extract_open_balances(balances: DataFrame, verdicts: DataFrame, headers: DataFrame) -> DataFrame:
    """Open receivables per outlet and balance-file date: count, gross, net and latest due date."""
    b = accepted_only(balances, verdicts).join(headers.select("file_name", "issued_on"), "file_name")
    return (b.groupBy("outlet", "issued_on")
            .agg(F.count("*").alias("n_open"),
                 F.sum("gross").cast("decimal(25,2)").alias("gross"),
                 F.sum("net").cast("decimal(25,2)").alias("net"),
                 F.max("due_date").alias("last_due")))
