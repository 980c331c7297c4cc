"""Reference SQL (DuckDB) for the statement pipeline, from lines to the daily deposit match.

Written independently of the Spark code, with the layout offsets spelled out,
so tests can compare the jobs with it on real files.  Tables are views named
after the landing tables.  Each constant is a complete query; they share the
CTE chain below.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _f(start: int, end: int) -> str:
    """Trimmed slice ``line[start:end]``."""
    return f"trim(substring(line, {start + 1}, {end - start}), {_WS})"


def _pad(expr: str, width: int) -> str:
    return f"CASE WHEN length({expr}) >= {width} THEN {expr} ELSE lpad({expr}, {width}, '0') END"


_DETAIL_SELECT = ",\n       ".join([
    f"{_f(0, 2)} AS record_type",
    f"{_pad(_f(2, 17), 15)} AS store_id",
    f"{_f(17, 29)} AS nsu",
    f"{_f(29, 37)} AS sale_date",
    f"{_f(37, 43)} AS sale_time",
    f"{_f(43, 44)} AS entry_type",
    f"{_f(44, 52)} AS entry_date",
    f"{_f(52, 53)} AS product_kind",
    f"{_f(53, 54)} AS capture_method",
    f"{_f(54, 65)} AS sale_gross",
    f"{_f(65, 76)} AS sale_fee",
    f"{_f(76, 87)} AS sale_net",
    f"{_pad(_f(87, 106), 19)} AS card_number",
    f"{_pad(_f(106, 108), 2)} AS inst_no",
    f"{_pad(_f(108, 110), 2)} AS inst_count",
    f"{_pad(_f(110, 122), 12)} AS inst_nsu",
    f"{_f(122, 133)} AS inst_gross",
    f"{_f(133, 144)} AS inst_fee",
    f"{_f(144, 155)} AS inst_net",
    f"{_f(155, 158)} AS bank",
    f"{_f(158, 164)} AS branch",
    f"{_f(164, 175)} AS account",
    f"{_pad(_f(175, 187), 12)} AS auth_code",
    f"{_pad(_f(187, 190), 3)} AS brand",
    f"{_pad(_f(190, 193), 3)} AS product",
    f"{_f(193, 204)} AS interchange_fee",
    f"{_f(204, 215)} AS admin_fee",
    f"{_f(215, 226)} AS inst_interchange_fee",
    f"{_f(226, 237)} AS inst_admin_fee",
    f"{_f(237, 248)} AS cross_border_reducer",
    f"{_f(248, 259)} AS advance_fee",
    f"{_f(259, 270)} AS advance_net",
    f"{_f(270, 272)} AS txn_type",
    f"{_f(272, 302)} AS order_code",
    f"{_f(302, 305)} AS country",
    f"{_f(305, 356)} AS reserved",
    f"{_f(305, 314)} AS selling_merchant",
    f"{_f(314, 323)} AS paying_merchant",
    f"{_f(323, 337)} AS payee_tax_id",
    f"{_f(337, 345)} AS original_due_date",
    f"{_f(345, 346)} AS debit_balance_flag",
    f"{_f(346, 347)} AS resend_flag",
    f"{_f(347, 353)} AS origin_nsu",
    f"{_f(353, 356)} AS reserved_tail",
    f"{_f(356, 376)} AS receivable_op_no",
    f"{_f(376, 378)} AS receivable_op_seq",
    f"{_f(378, 379)} AS receivable_op_type",
    f"{_f(379, 390)} AS receivable_op_amount",
    f"{_f(390, 397)} AS record_seq",
])


def _amount(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN CAST(CAST({x} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(15,2)) "
            f"WHEN regexp_full_match({x}, '[0-9]+\\.[0-9]*|\\.[0-9]+') THEN TRY_CAST({x} AS DECIMAL(15,2)) END")


def _amount_ok(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[0-9]{{3,}}|[0-9]+\\.[0-9]*|\\.[0-9]+'), false)"


def _date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END"


def _digits(x: str, quant: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[0-9]{quant}'), false)"


_TYPED_SELECT = ",\n       ".join([
    "store_id",
    f"CASE WHEN {_digits('nsu', '{12}')} THEN CAST(nsu AS BIGINT) END AS nsu",
    f"{_date('sale_date')} AS sale_date",
    "sale_time",
    "CASE entry_type WHEN '0' THEN 'Previsão' WHEN '1' THEN 'Liquidação Normal' "
    "WHEN '2' THEN 'Liquidação Antecipada' END AS entry_type",
    f"{_date('entry_date')} AS entry_date",
    "product_kind",
    "CASE capture_method WHEN '1' THEN 'Manual' WHEN '2' THEN 'Pos' WHEN '3' THEN 'Pdv' WHEN '4' THEN 'Trn Off' "
    "WHEN '5' THEN 'Internet' WHEN '6' THEN 'URA' WHEN '8' THEN 'Indefinido' WHEN '9' THEN 'Outros' END AS capture_method",
    f"{_amount('sale_gross')} AS sale_gross",
    f"{_amount('sale_fee')} AS sale_fee",
    f"{_amount('sale_net')} AS sale_net",
    "card_number",
    f"CASE WHEN {_digits('inst_no', '+')} THEN CAST(inst_no AS INTEGER) END AS inst_no",
    f"CASE WHEN {_digits('inst_count', '+')} THEN CAST(inst_count AS INTEGER) END AS inst_count",
    f"CASE WHEN {_digits('inst_nsu', '{12}')} THEN CAST(inst_nsu AS BIGINT) END AS inst_nsu",
    f"{_amount('inst_gross')} AS inst_gross",
    f"{_amount('inst_fee')} AS inst_fee",
    f"{_amount('inst_net')} AS inst_net",
    "bank", "branch", "account", "auth_code",
    f"CASE WHEN {_digits('brand', '+')} THEN CASE CAST(brand AS INTEGER) WHEN 1 THEN 'Master' WHEN 2 THEN 'Visa' "
    "WHEN 7 THEN 'Elo' END END AS brand",
    f"CASE WHEN {_digits('product', '+')} THEN CASE CAST(product AS INTEGER) WHEN 1 THEN 'Visa Crédito' "
    "WHEN 2 THEN 'Master Crédito' WHEN 3 THEN 'Visa Débito' WHEN 4 THEN 'Master Débito' WHEN 5 THEN 'Elo Crédito' "
    "WHEN 6 THEN 'Elo Débito' ELSE CASE WHEN CAST(product AS INTEGER) BETWEEN 7 AND 13 THEN 'Outros' END END "
    "END AS product",
    f"{_amount('interchange_fee')} AS interchange_fee",
    f"{_amount('admin_fee')} AS admin_fee",
    f"{_amount('inst_interchange_fee')} AS inst_interchange_fee",
    f"{_amount('inst_admin_fee')} AS inst_admin_fee",
    f"{_amount('cross_border_reducer')} AS cross_border_reducer",
    f"{_amount('advance_fee')} AS advance_fee",
    f"{_amount('advance_net')} AS advance_net",
    "CASE WHEN txn_type = '00' THEN 'Normal' END AS txn_type",
    "order_code", "country", "selling_merchant", "paying_merchant", "payee_tax_id",
    f"{_date('original_due_date')} AS original_due_date",
    "debit_balance_flag", "resend_flag",
    "CASE WHEN length(origin_nsu) >= 6 THEN origin_nsu ELSE lpad(origin_nsu, 6, '0') END AS origin_nsu",
    "receivable_op_no", "receivable_op_seq", "receivable_op_type",
    f"{_amount('receivable_op_amount')} AS receivable_op_amount",
])

# Each field rule as a condition that holds when the field is valid.
_RULES = [
    "length(record_type) = 2",
    f"length(store_id) = 15 AND {_digits('substring(store_id, 2, 14)', '{14}')}",
    _digits("nsu", "{12}"),
    f"{_date('sale_date')} IS NOT NULL",
    _digits("sale_time", "{6}"),
    "entry_type IN ('0', '1', '2')",
    f"{_date('entry_date')} IS NOT NULL",
    "product_kind IN ('C', 'D', 'V')",
    "capture_method IN ('1', '2', '3', '4', '5', '6', '8', '9')",
    _amount_ok("sale_gross"), _amount_ok("sale_fee"), _amount_ok("sale_net"),
    "length(card_number) = 19",
    _digits("inst_no", "+"), _digits("inst_count", "+"), _digits("inst_nsu", "{12}"),
    _amount_ok("inst_gross"), _amount_ok("inst_fee"), _amount_ok("inst_net"),
    "length(bank) = 3", "length(branch) = 6", "length(account) BETWEEN 1 AND 11", "length(auth_code) = 12",
    f"{_digits('brand', '+')} AND CAST(brand AS INTEGER) IN (1, 2, 7)",
    f"{_digits('product', '+')} AND CAST(product AS INTEGER) BETWEEN 1 AND 13",
    _amount_ok("interchange_fee"), _amount_ok("admin_fee"), _amount_ok("inst_interchange_fee"),
    "txn_type = '00'", "country = 'BRA'",
    "length(selling_merchant) = 9", "length(paying_merchant) = 9", "length(payee_tax_id) = 14",
    f"{_date('original_due_date')} IS NOT NULL",
    "debit_balance_flag IN ('D', '')", "resend_flag IN ('R', '')",
    _digits("origin_nsu", "{1,6}"),
    "length(receivable_op_no) <= 20", "length(receivable_op_seq) = 2",
    "receivable_op_type IN ('C', 'G', 'P', 'R', 'A', 'F', 'E', 'U', '')",
    _amount_ok("receivable_op_amount"),
    "length(record_seq) = 6",
]
_FIELDS_OK = " AND ".join(f"coalesce({r}, false)" for r in _RULES)

_REQUIRED = ["nsu", "sale_date", "entry_type", "entry_date", "capture_method", "sale_gross", "sale_fee",
             "sale_net", "inst_no", "inst_count", "inst_nsu", "inst_gross", "inst_fee", "inst_net", "brand",
             "product", "interchange_fee", "admin_fee", "inst_interchange_fee", "inst_admin_fee",
             "cross_border_reducer", "advance_fee", "advance_net", "txn_type", "original_due_date",
             "receivable_op_amount"]
_CONSTRAINTS_OK = (" AND ".join(f"t.{n} IS NOT NULL" for n in _REQUIRED)
                   + " AND coalesce(t.sale_gross >= 0 AND t.sale_net >= 0, true)"
                   + " AND coalesce(t.sale_date >= DATE '2000-01-01', true)"
                   + f" AND {_digits('t.payee_tax_id', '{14}')}")

_CHAIN = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM statement_lines),
last AS (SELECT file_name, max(line_no) AS last_line_no FROM lines GROUP BY file_name),
cv AS (
  SELECT l.* FROM lines l JOIN last USING (file_name)
  WHERE starts_with(l.line, 'CV') AND l.line_no <> 1 AND l.line_no <> last.last_line_no
),
details AS (
  SELECT file_name, line_no,
       {_DETAIL_SELECT}
  FROM cv
),
typed AS (
  SELECT file_name, line_no,
       {_TYPED_SELECT}
  FROM details
),
fields_ok AS (
  SELECT file_name, line_no, ({_FIELDS_OK}) AS fields_ok FROM details
),
checked AS (
  SELECT t.*, d.fields_ok AND ({_CONSTRAINTS_OK}) AS row_ok
  FROM typed t JOIN fields_ok d USING (file_name, line_no)
),
env AS (
  SELECT b.file_name,
         coalesce(starts_with(f.line, 'A0'), false) AS has_header,
         substring(f.line, 3, 6) AS layout_version,
         substring(f.line, 9, 8) AS generated_on,
         substring(f.line, 17, 6) AS generated_time,
         substring(f.line, 63, 9) AS recipient,
         coalesce(starts_with(z.line, 'A9'), false) AS has_trailer
  FROM last b
  LEFT JOIN lines f ON f.file_name = b.file_name AND f.line_no = 1
  LEFT JOIN lines z ON z.file_name = b.file_name AND z.line_no = b.last_line_no
),
stats AS (
  SELECT file_name, count(*) AS n_cv, count(*) FILTER (WHERE NOT row_ok) AS n_bad FROM checked GROUP BY file_name
),
verdicts AS (
  SELECT e.file_name,
         e.has_header AND e.layout_version = '002.0a'
           AND e.recipient = split_part(e.file_name, '_', 3)
           AND {_date('e.generated_on')} IS NOT NULL
           AND e.has_trailer AND coalesce(s.n_cv, 0) > 0 AND coalesce(s.n_bad, 0) = 0 AS accepted,
         coalesce(s.n_cv, 0) AS n_cv,
         {_date('e.generated_on')} AS generated_on,
         CASE WHEN regexp_full_match(e.generated_time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
              THEN CAST({_date('e.generated_on')} AS TIMESTAMP)
                   + to_seconds(CAST(substring(e.generated_time, 1, 2) AS INTEGER) * 3600
                                + CAST(substring(e.generated_time, 3, 2) AS INTEGER) * 60
                                + CAST(substring(e.generated_time, 5, 2) AS INTEGER))
              ELSE CAST({_date('e.generated_on')} AS TIMESTAMP) END AS file_ts
  FROM env e LEFT JOIN stats s USING (file_name)
),
fact AS (
  SELECT c.*, v.file_ts FROM checked c JOIN verdicts v USING (file_name) WHERE v.accepted
),
latest AS (
  SELECT * FROM fact
  QUALIFY row_number() OVER (PARTITION BY nsu, inst_no ORDER BY file_ts DESC, file_name DESC, line_no DESC) = 1
),
expected AS (
  SELECT entry_date AS settlement_date,
         CAST(sum(CASE WHEN inst_count >= 2 THEN inst_net ELSE sale_net END) AS DECIMAL(15,2)) AS expected,
         count(*) AS n_entries
  FROM latest WHERE entry_type = 'Liquidação Normal' GROUP BY entry_date
),
bank AS (
  SELECT CAST(posted_at AS DATE) AS posted_date, CAST(sum(amount) AS DECIMAL(15,2)) AS received,
         min(line_id) AS bank_id, count(*) AS n_lines
  FROM bank_lines
  WHERE contains(description, 'Triangulo') AND NOT contains(description, 'Antecipação')
  GROUP BY 1
)
"""

STATEMENT_DETAILS_SQL = _CHAIN + "SELECT * FROM details"

TYPED_ENTRIES_SQL = _CHAIN + "SELECT * FROM typed"

STATEMENT_VERDICTS_SQL = _CHAIN + """
SELECT file_name, CASE WHEN accepted THEN 'SUCESSO' ELSE 'ERRO' END AS status,
       CASE WHEN accepted THEN n_cv ELSE 0 END AS rows
FROM verdicts
"""

FACT_ENTRIES_SQL = _CHAIN + """
SELECT sha256(file_name) AS file_id, file_name, file_ts, line_no,
       store_id, nsu, sale_date, sale_time, entry_type, entry_date, product_kind, capture_method,
       sale_gross, sale_fee, sale_net, card_number, inst_no, inst_count, inst_nsu, inst_gross, inst_fee,
       inst_net, bank, branch, account, auth_code, brand, product, interchange_fee, admin_fee,
       inst_interchange_fee, inst_admin_fee, cross_border_reducer, advance_fee, advance_net, txn_type,
       order_code, country, original_due_date, debit_balance_flag, resend_flag, origin_nsu,
       receivable_op_no, receivable_op_seq, receivable_op_type, receivable_op_amount,
       CAST(NULL AS TIMESTAMP) AS loaded_at, CAST(NULL AS VARCHAR) AS load_id
FROM fact
"""

LATEST_ENTRIES_SQL = _CHAIN + """
SELECT nsu, inst_no, file_name, line_no, file_ts, entry_type, entry_date, sale_date, sale_gross, sale_net,
       inst_net, inst_count, product, brand, product_kind
FROM latest
"""

EXPECTED_DEPOSITS_SQL = _CHAIN + "SELECT * FROM expected"

DEPOSIT_MATCH_SQL = _CHAIN + """
SELECT e.settlement_date, e.expected, e.n_entries, b.bank_id, b.received,
       CAST(e.expected - b.received AS DECIMAL(15,2)) AS difference,
       CASE WHEN b.bank_id IS NULL THEN 'sem_extrato'
            WHEN abs(e.expected - b.received) < 0.02 THEN 'ok' ELSE 'divergente' END AS match_status,
       CASE WHEN b.bank_id IS NOT NULL THEN TIMESTAMP '2025-08-01 12:00:00' END AS matched_at
FROM expected e LEFT JOIN bank b ON b.posted_date = e.settlement_date
"""

UNMATCHED_BANK_CREDITS_SQL = _CHAIN + """
SELECT b.* FROM bank b WHERE b.posted_date NOT IN (SELECT settlement_date FROM expected)
"""

MASTER_BASE_SQL = _CHAIN + """
SELECT nsu, inst_no, sale_date, sale_gross,
       CAST(CASE WHEN inst_count >= 2 THEN inst_net ELSE sale_net END AS DECIMAL(15,2)) AS net,
       inst_count, entry_type AS acquirer_status, file_ts AS acquirer_status_at,
       CASE WHEN entry_type = 'Liquidação Normal' THEN entry_date END AS settlement_date,
       entry_type AS status, false AS advanced, CAST(NULL AS DATE) AS advance_date,
       CAST(NULL AS DECIMAL(15,2)) AS advance_amount
FROM latest
"""

DIM_DATE_SQL = _CHAIN + """
SELECT DISTINCT sale_date AS date, dayname(sale_date) AS weekday, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(year(sale_date) AS INTEGER) AS year
FROM fact WHERE sale_date IS NOT NULL
"""

DIM_PRODUCT_SQL = _CHAIN + """
SELECT DISTINCT product, product AS description FROM fact WHERE product IS NOT NULL
"""

DIM_BRAND_SQL = _CHAIN + """
SELECT DISTINCT brand, txn_type FROM fact WHERE brand IS NOT NULL AND txn_type IS NOT NULL
"""

MONTHLY_FEE_MIX_SQL = _CHAIN + """
, sales AS (SELECT DISTINCT nsu, sale_date, sale_gross, sale_net, inst_count, product FROM fact
            WHERE product IS NOT NULL)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, product,
       CASE WHEN inst_count >= 1 THEN 'parcelado' ELSE 'a_vista' END AS plan,
       count(*) AS n_sales, CAST(sum(sale_gross) AS DECIMAL(25,2)) AS volume,
       CAST(sum(sale_gross - sale_net) AS DECIMAL(25,2)) AS actual_fee
FROM sales GROUP BY 1, 2, 3
"""

STORE_DAILY_SALES_SQL = _CHAIN + """
, newest AS (
  SELECT * FROM fact
  QUALIFY row_number() OVER (PARTITION BY nsu ORDER BY file_ts DESC, file_name DESC, line_no DESC) = 1
)
SELECT store_id, sale_date, count(DISTINCT nsu) AS n_sales, CAST(sum(sale_gross) AS DECIMAL(25,2)) AS gross,
       CAST(sum(sale_fee) AS DECIMAL(25,2)) AS fee
FROM newest GROUP BY store_id, sale_date
"""

FEE_BY_BAND_SQL = _CHAIN + """
, trailing_rows AS (
  SELECT * FROM fact WHERE sale_date >= DATE '2025-07-01' - INTERVAL 12 MONTH
  QUALIFY rank() OVER (PARTITION BY nsu, inst_no ORDER BY file_ts DESC, file_name DESC) = 1
)
SELECT strftime(sale_date, '%Y-%m') AS month, brand,
       CASE WHEN product_kind = 'D' THEN 'Debit'
            WHEN product_kind = 'C' AND (inst_count IS NULL OR inst_count <= 1) THEN 'Sight'
            WHEN product_kind = 'C' AND inst_count BETWEEN 2 AND 6 THEN '2-6x'
            WHEN product_kind = 'C' AND inst_count BETWEEN 7 AND 12 THEN '7-12x'
            ELSE 'Other' END AS band,
       CAST(sum(CASE WHEN inst_count <> 0 THEN inst_gross ELSE sale_gross END) AS DECIMAL(25,2)) AS volume,
       CAST(sum(CASE WHEN inst_count <> 0 THEN inst_fee ELSE sale_fee END) AS DECIMAL(25,2)) AS fee
FROM trailing_rows GROUP BY 1, 2, 3
"""

FEE_BY_PRODUCT_SQL = _CHAIN + """
, sales AS (SELECT DISTINCT nsu, sale_gross, sale_net, product FROM fact WHERE product IS NOT NULL)
SELECT product, count(*) AS n_sales, CAST(sum(sale_gross) AS DECIMAL(25,2)) AS gross,
       CAST(sum(sale_net) AS DECIMAL(25,2)) AS net,
       CAST(sum(sale_gross) - sum(sale_net) AS DECIMAL(25,2)) AS fee,
       CASE WHEN sum(sale_gross) <> 0
            THEN CAST(sum(sale_gross) - sum(sale_net) AS DOUBLE) / CAST(sum(sale_gross) AS DOUBLE) * 100 END AS fee_pct
FROM sales GROUP BY product
"""

# The same chain over the files delivered in time and those delivered later.
_HISTORY_CHAIN = _CHAIN.replace(
    "FROM statement_lines",
    "FROM (SELECT file_name, line_no, line FROM statement_lines UNION ALL SELECT file_name, line_no, line FROM statement_backfill)")

DAILY_FEE_ANOMALIES_SQL = _HISTORY_CHAIN + """
, newest AS (
  SELECT * FROM fact
  QUALIFY row_number() OVER (PARTITION BY nsu ORDER BY file_ts DESC, file_name DESC, line_no DESC) = 1
),
rated AS (
  SELECT store_id, sale_date, CAST(sum(sale_gross) AS DECIMAL(25,2)) AS gross, CAST(sum(sale_fee) AS DECIMAL(25,2)) AS fee,
         CAST(sum(sale_fee) AS DOUBLE) / CAST(sum(sale_gross) AS DOUBLE) * 100 AS fee_pct
  FROM newest GROUP BY store_id, sale_date HAVING sum(sale_gross) <> 0
),
judged AS (
  SELECT *, median(fee_pct) OVER earlier AS median_pct, count(*) OVER earlier AS n_days FROM rated
  WINDOW earlier AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT *, CAST(fee AS DOUBLE) - CAST(gross AS DOUBLE) * median_pct / 100 AS excess_fee
FROM judged WHERE n_days >= 7 AND abs(fee_pct - median_pct) > 0.5
"""

# Looks up every receivable's state at every month's end.
RECEIVABLES_ROLLFORWARD_SQL = _HISTORY_CHAIN + """
, months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(file_ts)), date_trunc('month', max(file_ts)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month FROM fact
),
state AS (
  SELECT m.month, f.nsu, f.inst_no, f.entry_type, concat_ws(' ', trim(f.bank), trim(f.branch), trim(f.account)) AS payee,
         CASE WHEN f.inst_count >= 2 THEN f.inst_net ELSE f.sale_net END AS net
  FROM months m JOIN fact f ON f.file_ts < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, f.nsu, f.inst_no
                             ORDER BY f.file_ts DESC, f.file_name DESC, f.line_no DESC) = 1
),
pair AS (
  SELECT n.*, p.entry_type AS old_type, p.net AS old_net, p.payee AS old_payee
  FROM state n LEFT JOIN state p ON p.nsu = n.nsu AND p.inst_no = n.inst_no AND p.month = n.month - INTERVAL 1 MONTH
),
sides AS (
  SELECT payee AS account, month, 0 AS opening, CASE WHEN old_type IS NULL THEN net ELSE 0 END AS added,
         0 AS settled, 0 AS advanced, net AS closing
  FROM pair WHERE entry_type = 'Previsão'
  UNION ALL
  SELECT old_payee, month, old_net, 0, CASE WHEN entry_type = 'Liquidação Normal' THEN old_net ELSE 0 END,
         CASE WHEN entry_type = 'Liquidação Antecipada' THEN old_net ELSE 0 END, 0
  FROM pair WHERE old_type = 'Previsão'
)
SELECT account, month, sum(opening) AS opening, sum(added) AS added, sum(settled) AS settled, sum(advanced) AS advanced,
       sum(closing) - sum(opening) - sum(added) + sum(settled) + sum(advanced) AS other, sum(closing) AS closing
FROM sides GROUP BY account, month
"""
