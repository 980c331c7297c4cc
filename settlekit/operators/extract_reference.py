"""Reference SQL (DuckDB) for the extract (family B) record tables.

Written with the offsets spelled out, independently of the Spark parsers, so
tests can compare the jobs with it.  ``extract_lines`` is a view of the table.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _text(a: int, b: int) -> str:
    return f"trim(substring(line, {a + 1}, {b - a}), {_WS})"


def _money(a: int, b: int) -> str:
    t = _text(a, b)
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST(CAST({t} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(15,2)) END, CAST(0 AS DECIMAL(15,2)))")


def _date(a: int, b: int) -> str:
    t = _text(a, b)
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%d%m%Y') AS DATE) END"


def _int(a: int, b: int) -> str:
    t = _text(a, b)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


_LINES = f"""
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM extract_lines),
k AS (
  SELECT file_name, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS line,
         CASE WHEN contains(file_name, '_VENDA.') THEN 'VENDA'
              WHEN contains(file_name, '_FINANCEIRO.') THEN 'FINANCEIRO'
              WHEN contains(file_name, '_SALDO.') THEN 'SALDO' END AS kind
  FROM l
)
"""

EXTRACT_BALANCES_SQL = _LINES + f"""
SELECT file_name, line_no, substring(line, 1, 3) AS record_type,
       {_text(3, 18)} AS credit_order, {_text(18, 19)} AS txn_type, {_text(19, 22)} AS bank,
       {_text(22, 31)} AS branch, {_text(31, 42)} AS account, {_date(42, 50)} AS due_date,
       {_text(50, 59)} AS merchant, {_money(90, 105)} AS gross, {_money(105, 120)} AS fee,
       {_money(120, 135)} AS tip, {_money(135, 150)} AS net, {_text(150, 159)} AS outlet,
       {_int(159, 161)} AS inst_no
FROM k WHERE kind = 'SALDO' AND substring(line, 1, 3) = '062'
"""


def _by_type(spans: dict[str, tuple[int, int]], render) -> str:
    parts = " ".join(f"WHEN '{t}' THEN {render(a, b)}" for t, (a, b) in spans.items())
    return f"CASE substring(line, 1, 3) {parts} END"


_SALES_INST = _text(86, 88)

EXTRACT_SALES_SQL = _LINES + f"""
SELECT file_name, line_no, substring(line, 1, 3) AS record_type,
       {_text(3, 12)} AS outlet, {_text(12, 21)} AS summary_no, {_date(21, 29)} AS sale_date,
       {_by_type({"008": (86, 98), "012": (88, 100)}, _text)} AS nsu,
       {_text(67, 83)} AS card_number, {_money(37, 52)} AS gross, {_money(52, 67)} AS tip,
       {_by_type({"008": (111, 126), "012": (113, 128)}, _money)} AS fee,
       {_by_type({"008": (203, 218), "012": (205, 220)}, _money)} AS net,
       {_by_type({"008": (126, 132), "012": (128, 134)}, _text)} AS auth_code,
       {_by_type({"008": (132, 138), "012": (134, 140)}, _text)} AS sale_time,
       {_by_type({"008": (202, 203), "012": (204, 205)}, _text)} AS capture_type,
       {_by_type({"008": (218, 226), "012": (250, 258)}, _text)} AS terminal,
       {_by_type({"008": (226, 229), "012": (258, 261)}, _text)} AS country,
       CASE WHEN substring(line, 1, 3) = '008' THEN 1
            WHEN {_SALES_INST} = '' THEN 1
            WHEN regexp_full_match({_SALES_INST}, '[+-]?[0-9]+') THEN TRY_CAST({_SALES_INST} AS INTEGER) END
         AS inst_count,
       {_by_type({"008": (98, 111), "012": (100, 113)}, _text)} AS reference_no
FROM k WHERE kind = 'VENDA' AND substring(line, 1, 3) IN ('008', '012')
"""


def _opt035(expr_034_036: dict[str, tuple[int, int]], span_035: tuple[int, int] | None, render) -> str:
    """A financial field by record type; the '035' value exists only on lines longer than its end."""
    parts = [f"WHEN '{t}' THEN {render(a, b)}" for t, (a, b) in expr_034_036.items()]
    if span_035 is not None:
        a, b = span_035
        parts.append(f"WHEN '035' THEN CASE WHEN length(line) > {b} THEN {render(a, b)} END")
    return f"CASE substring(line, 1, 3) {' '.join(parts)} END"


EXTRACT_FINANCIAL_SQL = _LINES + f"""
SELECT file_name, line_no, substring(line, 1, 3) AS record_type,
       {_text(3, 12)} AS outlet,
       {_by_type({"034": (12, 23), "035": (12, 21), "036": (12, 23)}, _text)} AS document_no,
       {_by_type({"034": (23, 31), "035": (21, 29), "036": (23, 31)}, _date)} AS entry_date,
       {_by_type({"034": (31, 46), "035": (29, 44), "036": (31, 46)}, _money)} AS amount,
       {_by_type({"034": (46, 47), "035": (44, 45), "036": (46, 47)}, _text)} AS credit_debit,
       {_by_type({"034": (47, 50), "036": (47, 50)}, _text)} AS bank,
       {_by_type({"034": (50, 56), "036": (50, 56)}, _text)} AS branch,
       {_by_type({"034": (56, 67), "036": (56, 67)}, _text)} AS account,
       {_opt035({"034": (75, 84), "036": (67, 76)}, (99, 108), _text)} AS summary_no,
       {_opt035({"034": (84, 92), "036": (76, 84)}, (91, 99), _date)} AS original_txn_date,
       {_by_type({"034": (93, 94)}, _text)} AS txn_type,
       {_by_type({"034": (94, 109), "036": (112, 127)}, _money)} AS summary_gross,
       {_by_type({"034": (109, 124), "036": (127, 142)}, _money)} AS fee,
       {_by_type({"034": (124, 129), "036": (107, 112)}, _text)} AS inst_label,
       {_by_type({"034": (129, 131)}, _text)} AS credit_status,
       {_opt035({"034": (131, 140), "036": (142, 151)}, (137, 146), _text)} AS original_outlet,
       {_opt035({}, (47, 75), _text)} AS adjustment_reason,
       {_opt035({}, (75, 91), _text)} AS card_number,
       {_by_type({"036": (84, 99)}, _money)} AS original_credit,
       {_by_type({"036": (99, 107)}, _date)} AS original_due_date
FROM k WHERE kind = 'FINANCEIRO' AND substring(line, 1, 3) IN ('034', '035', '036')
"""


def _header_field(spans: dict[str, tuple[int, int] | None], trimmed: bool) -> str:
    parts = []
    for kind, span in spans.items():
        if span is None:
            continue
        a, b = span
        raw = f"substring(first_line, {a + 1}, {b - a})"
        parts.append(f"WHEN '{kind}' THEN {f'trim({raw}, {_WS})' if trimmed else raw}")
    return f"CASE WHEN header_ok THEN CASE kind {' '.join(parts)} END END"


_ISSUED = "trim(substring(first_line, 4, 8), " + _WS + ")"

# Run date used when the header's issue date does not parse.
EXTRACT_HEADERS_RUN_DATE = "2025-08-01"

EXTRACT_HEADERS_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM extract_lines),
f AS (
  SELECT file_name,
         max(CASE WHEN line_no = 1 THEN
               CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END
             END) AS first_line
  FROM l GROUP BY file_name
),
k AS (
  SELECT file_name, first_line, substring(first_line, 1, 3) AS header_type,
         CASE WHEN contains(file_name, '_VENDA.') THEN 'VENDA'
              WHEN contains(file_name, '_FINANCEIRO.') THEN 'FINANCEIRO'
              WHEN contains(file_name, '_SALDO.') THEN 'SALDO' END AS kind
  FROM f
),
h AS (
  SELECT *, coalesce((kind = 'VENDA' AND header_type = '002') OR (kind = 'FINANCEIRO' AND header_type = '030')
                     OR (kind = 'SALDO' AND header_type = '060'), false) AS header_ok
  FROM k
)
SELECT file_name, kind, header_type, header_ok,
       CASE WHEN header_ok THEN coalesce(
         CASE WHEN regexp_full_match({_ISSUED}, '[0-9]{{8}}') THEN CAST(try_strptime({_ISSUED}, '%d%m%Y') AS DATE) END,
         DATE '{EXTRACT_HEADERS_RUN_DATE}') END AS issued_on,
       {_header_field({"VENDA": (11, 19), "FINANCEIRO": (11, 19), "SALDO": (11, 19)}, True)} AS literal,
       {_header_field({"VENDA": (49, 71), "FINANCEIRO": (53, 75), "SALDO": (59, 81)}, True)} AS trade_name,
       {_header_field({"VENDA": (71, 77), "FINANCEIRO": (75, 81), "SALDO": (81, 87)}, False)} AS movement_seq,
       {_header_field({"VENDA": (77, 86), "FINANCEIRO": (81, 90), "SALDO": (87, 96)}, False)} AS outlet_group,
       {_header_field({"VENDA": (86, 101), "FINANCEIRO": (90, 105), "SALDO": (96, 111)}, True)} AS processing_type,
       {_header_field({"VENDA": (101, 121), "FINANCEIRO": (105, 125), "SALDO": None}, True)} AS version
FROM h
"""
