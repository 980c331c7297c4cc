"""File control: landing manifest, work list, ledger and run outcomes.

These tables have one row per file name, so their joins are on a unique key
and never skewed.  A file's family and kind come from its name alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.columns import real_date
from settlekit.operators.extract import extract_verdicts, kind_of
from settlekit.operators.warehouse import statement_verdicts

c = F.col
SUCCESS = "SUCESSO"
FAILURE = "ERRO"


def family_of(name: Column | str = "file_name") -> Column:
    """'B' for extract (TRICARD) names, else 'A'; TRICARD wins over EXTRATO."""
    name = c(name) if isinstance(name, str) else name
    return F.when(name.contains("TRICARD"), F.lit("B")).otherwise(F.lit("A"))


def base_name(path: Column | str = "file_name") -> Column:
    """Text after the last '/'."""
    path = c(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def file_manifest(landing: DataFrame) -> DataFrame:
    """Distinct landed names of either family, routed, archive copy preferred."""
    named = (landing.filter(c("folder").isin("inbox", "archive"))
             .select(base_name().alias("file_name"), "folder", "size_bytes")
             .filter(c("file_name").contains("EXTRATO") | c("file_name").contains("TRICARD")))
    g = named.groupBy("file_name").agg(
        F.bool_or(c("folder") == "inbox").alias("in_inbox"),
        F.bool_or(c("folder") == "archive").alias("in_archive"),
        F.max(F.when(c("folder") == "inbox", c("size_bytes"))).alias("_inbox_size"),
        F.max(F.when(c("folder") == "archive", c("size_bytes"))).alias("_archive_size"))
    fam = family_of()
    return g.select(
        "file_name", fam.alias("family"),
        F.when(fam == "B", kind_of()).alias("kind"),
        "in_inbox", "in_archive",
        F.when(c("in_archive"), F.lit("archive")).otherwise(F.lit("inbox")).alias("folder"),
        F.when(c("in_archive"), c("_archive_size")).otherwise(c("_inbox_size")).alias("size_bytes"))


def ledger_status(ledger: DataFrame, only_success: bool = False) -> DataFrame:
    """Status and error per ledger row, optionally only successful files."""
    out = ledger.select("file_name", "status", "error", "generated_on", "processed_at")
    return out.filter(c("status") == SUCCESS) if only_success else out


def file_worklist(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files a run must load, with the first matching reason."""
    j = manifest.join(ledger.select("file_name", c("status").alias("_status")), "file_name", "left")
    missing = c("_status").isNull()
    reason = (F.when(c("in_inbox") & ~c("in_archive") & missing, F.lit("new"))
              .when(c("in_archive") & missing, F.lit("unregistered"))
              .when(c("_status") == FAILURE, F.lit("retry"))
              .when(c("in_inbox") & (c("_status") != SUCCESS), F.lit("unfinished")))
    return (j.select("file_name", "family", "kind", "folder", reason.alias("reason"))
            .filter(c("reason").isNotNull()))


def file_desync(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inbox-only files recorded as loaded: flagged out of sync."""
    ok = ledger.filter(c("status") == SUCCESS).select("file_name")
    return (manifest.filter(c("in_inbox") & ~c("in_archive")).join(ok, "file_name", "left_semi")
            .select("file_name", F.lit("DESINCRONIZADO").alias("status")))


def file_verdicts(manifest: DataFrame, statement_lines: DataFrame, extract_lines: DataFrame,
                  run_date: date | None = None, recipients=None) -> DataFrame:
    """Verdict per landed file of either family, including listed files with no lines.

    Columns: file_name, family, status, rows, error, generated_on, sales_rows,
    financial_rows, balance_rows.
    """
    a = statement_verdicts(statement_lines, recipients=recipients)
    a = a.filter(family_of() == "A").select(
        "file_name", F.lit("A").alias("family"), "status", "rows", "error", "generated_on",
        F.lit(0).cast("bigint").alias("sales_rows"), F.lit(0).cast("bigint").alias("financial_rows"),
        F.lit(0).cast("bigint").alias("balance_rows"))
    b = extract_verdicts(extract_lines, run_date).filter(family_of() == "B").select(
        "file_name", F.lit("B").alias("family"), "status", "rows", "error",
        c("issued_on").alias("generated_on"), "sales_rows", "financial_rows", "balance_rows")
    seen = a.unionByName(b)
    # Listed names without lines of their own family; found from the names
    # alone, so the verdicts are not computed a second time.
    with_lines = (statement_lines.select("file_name").filter(family_of() == "A")
                  .unionByName(extract_lines.select("file_name").filter(family_of() == "B")).distinct())
    unseen = (manifest.select("file_name").join(with_lines, "file_name", "left_anti")
              .select("file_name", family_of().alias("family"), F.lit(FAILURE).alias("status"),
                      F.lit(0).cast("bigint").alias("rows"), F.lit("file has no lines").alias("error"),
                      F.lit(None).cast("date").alias("generated_on"),
                      *[F.lit(0).cast("bigint").alias(n) for n in ("sales_rows", "financial_rows", "balance_rows")]))
    return seen.unionByName(unseen)


def run_outcomes(worklist: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row per work-list file with its verdict (the daily run's report)."""
    j = worklist.join(verdicts.select("file_name", "status", "error", "rows"), "file_name", "left")
    failed = c("status").isNull()
    return j.select(
        "file_name", "family", "reason",
        F.when(failed, F.lit(FAILURE)).otherwise(c("status")).alias("status"),
        F.when(failed, F.lit("file has no lines")).otherwise(c("error")).alias("error"),
        F.coalesce(c("rows"), F.lit(0)).cast("bigint").alias("rows_loaded"))


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Processed, failed and total files of one run; the run is ok only without failures."""
    s = outcomes.agg(F.count_if(c("status") == SUCCESS).alias("processed"),
                     F.count_if(c("status") == FAILURE).alias("failed"),
                     F.count("*").alias("total"))
    return s.select("processed", "failed", "total", (c("failed") == 0).alias("run_ok"))


def late_files(manifest: DataFrame, landing: DataFrame, envelope: DataFrame, extract_headers: DataFrame,
               threshold_days: int = 1) -> DataFrame:
    """Files first seen more than ``threshold_days`` after their own header date."""
    gen = (envelope.select("file_name", real_date(c("generated_on"), "yyyyMMdd").alias("generated"))
           .filter(family_of() == "A")
           .unionByName(extract_headers.filter(family_of() == "B")
                        .select("file_name", c("issued_on").alias("generated"))))
    seen = landing.groupBy(base_name().alias("file_name")).agg(F.min("modified_at").alias("first_seen"))
    j = (manifest.select("file_name").join(gen.filter(c("generated").isNotNull()), "file_name")
         .join(seen, "file_name"))
    days = F.datediff(F.to_date("first_seen"), c("generated"))
    return (j.select("file_name", "generated", "first_seen", days.cast("int").alias("days_late"))
            .filter(c("days_late") > threshold_days))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# control jobs return; tests compare the jobs with it.
FILE_MANIFEST_SQL = """
WITH named AS (
  SELECT regexp_extract(file_name, '[^/]*$') AS file_name, folder, size_bytes
  FROM landing_files WHERE folder IN ('inbox', 'archive')
)
SELECT file_name,
       CASE WHEN contains(file_name, 'TRICARD') THEN 'B' ELSE 'A' END AS family,
       CASE WHEN NOT contains(file_name, 'TRICARD') THEN NULL
            WHEN contains(file_name, '_VENDA.') THEN 'VENDA'
            WHEN contains(file_name, '_FINANCEIRO.') THEN 'FINANCEIRO'
            WHEN contains(file_name, '_SALDO.') THEN 'SALDO' END AS kind,
       bool_or(folder = 'inbox') AS in_inbox,
       bool_or(folder = 'archive') AS in_archive,
       CASE WHEN bool_or(folder = 'archive') THEN 'archive' ELSE 'inbox' END AS folder,
       CASE WHEN bool_or(folder = 'archive') THEN max(size_bytes) FILTER (WHERE folder = 'archive')
            ELSE max(size_bytes) FILTER (WHERE folder = 'inbox') END AS size_bytes
FROM named
WHERE contains(file_name, 'EXTRATO') OR contains(file_name, 'TRICARD')
GROUP BY file_name
"""

FILE_WORKLIST_SQL = f"""
WITH manifest AS ({FILE_MANIFEST_SQL}),
j AS (SELECT m.*, l.status FROM manifest m LEFT JOIN load_ledger l USING (file_name)),
r AS (
  SELECT file_name, family, kind, folder,
         CASE WHEN in_inbox AND NOT in_archive AND status IS NULL THEN 'new'
              WHEN in_archive AND status IS NULL THEN 'unregistered'
              WHEN status = 'ERRO' THEN 'retry'
              WHEN in_inbox AND status <> 'SUCESSO' THEN 'unfinished' END AS reason
  FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

FILE_DESYNC_SQL = f"""
WITH manifest AS ({FILE_MANIFEST_SQL})
SELECT m.file_name, 'DESINCRONIZADO' AS status
FROM manifest m JOIN load_ledger l USING (file_name)
WHERE m.in_inbox AND NOT m.in_archive AND l.status = 'SUCESSO'
"""

LEDGER_STATUS_SQL = """
SELECT file_name, status, error, generated_on, processed_at FROM load_ledger
"""
