"""Reconciliation: newest version per receivable, daily deposits and the instalment master.

A receivable key is ``(nsu, inst_no)``.  The fact is shuffled once on the key
to pick each key's newest version; everything after that works on one row per
key, or on the per-date deposit table, which is bounded by the calendar and is
broadcast back to the keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions import layouts as L
from settlekit.functions.columns import net_amount

c = F.col
KEY = ["nsu", "inst_no"]
VERSION = ["file_ts", "file_name", "line_no"]

LATEST_COLUMNS = ["nsu", "inst_no", "file_name", "line_no", "file_ts", "entry_type", "entry_date",
                  "sale_date", "sale_gross", "sale_net", "inst_net", "inst_count", "product", "brand",
                  "product_kind"]


def latest_schema() -> str:
    """Column types of :func:`latest_entries` output."""
    return ("nsu bigint, inst_no int, file_name string, line_no int, file_ts timestamp_ntz, entry_type string, "
            "entry_date date, sale_date date, sale_gross decimal(15,2), sale_net decimal(15,2), "
            "inst_net decimal(15,2), inst_count int, product string, brand string, product_kind string")


def newest_per_key(df: DataFrame, key: Sequence[str] = KEY, version: Sequence[str] = VERSION) -> DataFrame:
    """Keep the row with the greatest version in each key.

    ``row_number() == 1`` over a key window is planned with a group limit that
    keeps one row per key in each map partition before the shuffle, so a hot
    key sends at most one row per partition across the network.
    """
    w = Window.partitionBy(*key).orderBy(*[c(v).desc() for v in version])
    return df.withColumn("_rn", F.row_number().over(w)).filter(c("_rn") == 1).drop("_rn")


def latest_entries(fact: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Exactly one newest version per ``(nsu, inst_no)``."""
    cols = LATEST_COLUMNS + [e for e in extra if e not in LATEST_COLUMNS]
    return newest_per_key(fact.select(*cols))


def expected_deposits(latest: DataFrame) -> DataFrame:
    """Net the acquirer owes per settlement date, from newest versions that are normal settlements."""
    return (latest.filter(c("entry_type") == L.SETTLED)
            .groupBy(c("entry_date").alias("settlement_date"))
            .agg(F.sum(net_amount()).cast("decimal(15,2)").alias("expected"),
                 F.count("*").alias("n_entries")))


def bank_credit_filter(include: str = "Triangulo", exclude: str = "Antecipação") -> Column:
    """Bank lines naming the acquirer and not an advance: exact, case-sensitive substrings."""
    d = c("description")
    return F.coalesce(d.contains(include) & ~d.contains(exclude), F.lit(False))


def bank_deposits(bank: DataFrame, include: str = "Triangulo", exclude: str = "Antecipação",
                  by: Sequence[str] = ()) -> DataFrame:
    """Acquirer credits per posting date (and optional extra keys): sum, lowest id and count."""
    return (bank.filter(bank_credit_filter(include, exclude))
            .groupBy(*by, F.to_date("posted_at").alias("posted_date"))
            .agg(F.sum("amount").cast("decimal(15,2)").alias("received"),
                 F.min("line_id").alias("bank_id"),
                 F.count("*").alias("n_lines")))


def match_status(tolerance: float | str = "0.02") -> Column:
    return (F.when(c("bank_id").isNull(), F.lit("sem_extrato"))
            .when(F.abs(c("difference")) < F.lit(str(tolerance)).cast("decimal(15,4)"), F.lit("ok"))
            .otherwise(F.lit("divergente")))


def deposit_match(expected: DataFrame, deposits: DataFrame, tolerance: float | str = "0.02",
                  run_ts: datetime | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Expected payout per date against bank credits: difference and status.

    Both sides have one row per date (and per ``by`` keys), so this is a join of
    two aggregates; bank-only dates are not reported.
    """
    bank = deposits.select(*by, c("posted_date").alias("settlement_date"), "bank_id", "received")
    run = F.lit(run_ts).cast("timestamp_ntz") if run_ts is not None else F.localtimestamp()
    m = expected.join(bank, [*by, "settlement_date"], "left")
    m = m.withColumn("difference", (c("expected") - c("received")).cast("decimal(15,2)"))
    return m.select(
        *by, "settlement_date", "expected", "n_entries", "bank_id", "received", "difference",
        match_status(tolerance).alias("match_status"),
        F.when(c("bank_id").isNotNull(), run).alias("matched_at"))


def master_base(latest: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Per key: newest acquirer status, amounts and normal settlement date; advance fields reset."""
    return latest.select(
        "nsu", "inst_no", "sale_date", "sale_gross",
        net_amount().cast("decimal(15,2)").alias("net"),
        "inst_count",
        c("entry_type").alias("acquirer_status"),
        c("file_ts").alias("acquirer_status_at"),
        F.when(c("entry_type") == L.SETTLED, c("entry_date")).alias("settlement_date"),
        c("entry_type").alias("status"),
        F.lit(False).alias("advanced"),
        F.lit(None).cast("date").alias("advance_date"),
        F.lit(None).cast("decimal(15,2)").alias("advance_amount"),
        *extra,
    )


def newest_forecasts(fact: DataFrame) -> DataFrame:
    """Entry date of the newest forecast row of each key (filter first, then pick)."""
    fc = fact.filter(c("entry_type") == L.FORECAST).select(*KEY, *VERSION, "entry_date")
    return newest_per_key(fc).select(*KEY, c("entry_date").alias("forecast_date"))


def master_forecast(latest: DataFrame, fact: DataFrame) -> DataFrame:
    """Forecast date per key of ``latest``; null when the key never had a forecast."""
    return latest.select(*KEY).join(newest_forecasts(fact), KEY, "left")


def chosen_overrides(overrides: DataFrame) -> DataFrame:
    """Per key the override with the latest advance date (null counts as latest), then the larger amount."""
    o = overrides.select(*KEY, "advance_date", "advance_amount")
    w = Window.partitionBy(*KEY).orderBy(c("advance_date").desc_nulls_first(),
                                         c("advance_amount").desc_nulls_last())
    return o.withColumn("_rn", F.row_number().over(w)).filter(c("_rn") == 1).drop("_rn")


def master_overrides(base: DataFrame, overrides: DataFrame) -> DataFrame:
    """Overrides applied to master keys; unknown keys are ignored."""
    return (base.select(*KEY, "acquirer_status").join(chosen_overrides(overrides), KEY)
            .select(*KEY, F.lit(True).alias("advanced"), "advance_date", "advance_amount",
                    F.lit(L.ADVANCED).alias("status"), "acquirer_status"))


def master_deposit_link(base: DataFrame, deposits_by_date: DataFrame) -> DataFrame:
    """Deposit date of normally settled keys whose settlement date has a deposit row.

    The deposit table has one row per calendar date, so it is bounded and broadcast.
    """
    dates = deposits_by_date.select(c("settlement_date").alias("_d")).distinct()
    j = base.join(dates, (c("acquirer_status") == L.SETTLED) & (c("settlement_date") == c("_d")), "left")
    return j.select(*KEY, c("_d").alias("deposit_date"))


def master_remittance(base: DataFrame, applied: DataFrame) -> DataFrame:
    """Advance date when overridden, else the normal settlement date, else null."""
    j = base.join(applied.select(*KEY, c("advanced").alias("_ov"), c("advance_date").alias("_ad")), KEY, "left")
    return j.select(*KEY, remittance_expr(c("_ov"), c("_ad")).alias("remittance_date"))


def remittance_expr(overridden: Column, advance_date: Column) -> Column:
    return (F.when(F.coalesce(overridden, F.lit(False)), advance_date)
            .when(c("acquirer_status") == L.SETTLED, c("settlement_date")))


MASTER_COLUMNS = ["nsu", "inst_no", "sale_date", "sale_gross", "net", "inst_count", "acquirer_status",
                  "acquirer_status_at", "settlement_date", "forecast_date", "status", "advanced",
                  "advance_date", "advance_amount", "deposit_date", "remittance_date"]


def receivable_states(fact: DataFrame) -> DataFrame:
    """Per key what later versions are measured against: ``newest`` and ``forecast``, each led by its version.

    Both are maxima, so states of parts of the fact combine to the state of the
    whole (:func:`combined_states`), and partial aggregation keeps a hot key
    from landing whole in one task.
    """
    payload = [n for n in LATEST_COLUMNS if n not in KEY and n not in VERSION]
    return fact.groupBy(*KEY).agg(
        F.max(F.struct(*VERSION, *payload)).alias("newest"),
        F.max(F.when(c("entry_type") == L.FORECAST, F.struct(*VERSION, "entry_date"))).alias("forecast"))


def combined_states(states: DataFrame) -> DataFrame:
    """One state per key from several."""
    return states.groupBy(*KEY).agg(F.max("newest").alias("newest"), F.max("forecast").alias("forecast"))


def latest_of_states(states: DataFrame) -> DataFrame:
    """The newest version of each key and its ``forecast_date``, from the key's state."""
    return states.select(*KEY, "newest.*", c("forecast.entry_date").alias("forecast_date"))


def complete_master(latest: DataFrame, overrides: DataFrame, deposits: DataFrame) -> DataFrame:
    """The instalment master of ``latest`` (newest versions with their ``forecast_date``)."""
    ov = chosen_overrides(overrides)
    dates = deposits.select(c("settlement_date").alias("_d")).distinct()
    m = master_base(latest, ["forecast_date"]).join(
        ov.select(*KEY, c("advance_date").alias("_ad"), c("advance_amount").alias("_aa"), F.lit(True).alias("_ov")), KEY, "left")
    m = m.join(dates, (c("acquirer_status") == L.SETTLED) & (c("settlement_date") == c("_d")), "left")
    overridden = F.coalesce(c("_ov"), F.lit(False))
    return m.select(
        "nsu", "inst_no", "sale_date", "sale_gross", "net", "inst_count", "acquirer_status",
        "acquirer_status_at", "settlement_date", "forecast_date",
        F.when(overridden, F.lit(L.ADVANCED)).otherwise(c("status")).alias("status"),
        overridden.alias("advanced"),
        F.when(overridden, c("_ad")).alias("advance_date"),
        F.when(overridden, c("_aa")).alias("advance_amount"),
        c("_d").alias("deposit_date"),
        remittance_expr(overridden, c("_ad")).alias("remittance_date"),
    )


def reconciliation_master(fact: DataFrame, overrides: DataFrame, deposits: DataFrame,
                          latest: DataFrame | None = None) -> DataFrame:
    """The complete instalment master, one row per key of ``latest`` (default: of ``fact``)."""
    newest = latest_of_states(receivable_states(fact)) if latest is None else latest.join(newest_forecasts(fact), KEY, "left")
    return complete_master(newest, overrides, deposits)


def reconcile_counts(deposits: DataFrame, master: DataFrame) -> DataFrame:
    """The four refresh counts in one row (one aggregation over both tables, no join)."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    d = deposits.select(one.alias("deposit_dates"),
                        F.when(c("match_status").isin("ok", "divergente"), one).otherwise(zero).alias("dates_with_bank"),
                        zero.alias("master_rows"), zero.alias("overrides_applied"))
    m = master.select(zero.alias("deposit_dates"), zero.alias("dates_with_bank"), one.alias("master_rows"),
                      F.when(c("advanced"), one).otherwise(zero).alias("overrides_applied"))
    both = d.unionByName(m)
    return both.agg(*[F.coalesce(F.sum(n), zero).alias(n)
                      for n in ["deposit_dates", "dates_with_bank", "master_rows", "overrides_applied"]])


def unmatched_bank_credits(deposits: DataFrame, expected: DataFrame) -> DataFrame:
    """Bank credit days with no expected deposit."""
    return deposits.join(expected.select(c("settlement_date").alias("posted_date")), "posted_date", "left_anti")


def account_of(bank: str = "bank", branch: str = "branch", account: str = "account") -> Column:
    """Payee account in bank statement form: bank, branch and account joined by spaces."""
    return F.concat_ws(" ", F.btrim(c(bank)), F.btrim(c(branch)), F.btrim(c(account)))


def receivables_ageing(master: DataFrame, as_of) -> DataFrame:
    """Open receivables as of a date, bucketed by days past their expected payment date."""
    as_of_col = F.lit(as_of).cast("date")
    open_ = (c("acquirer_status") != L.SETTLED_EARLY) & (c("remittance_date").isNull() | (c("remittance_date") > as_of_col))
    days = F.datediff(as_of_col, F.coalesce(c("forecast_date"), c("settlement_date")))
    bucket = (F.when(days.isNull(), "no_date").when(days <= 0, "not_due").when(days <= 30, "1-30")
              .when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("90+"))
    return (master.filter(F.coalesce(open_, F.lit(False))).groupBy(bucket.alias("bucket"))
            .agg(F.count("*").alias("n_keys"), F.sum("net").cast("decimal(25,2)").alias("net")))


def settlement_delay(master: DataFrame) -> DataFrame:
    """Days between forecast and normal settlement, per sale month."""
    m = master.filter((c("acquirer_status") == L.SETTLED) & c("forecast_date").isNotNull())
    delay = F.datediff(c("settlement_date"), c("forecast_date"))
    return (m.groupBy(F.trunc("sale_date", "month").alias("month"))
            .agg(F.count("*").alias("n_keys"), F.avg(delay).cast("double").alias("avg_delay"),
                 F.max(delay).cast("int").alias("max_delay"),
                 F.count_if(delay > 0).alias("n_late"), F.count_if(delay < 0).alias("n_early")))


def entry_version_history(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each version of each key with its predecessor and what changed.

    Positions and predecessors come from a range-partitioned ordered scan
    (:func:`settlekit.operators.sequence.with_predecessor`), so a key with very
    many versions is spread over several tasks instead of one window.
    """
    from settlekit.operators.sequence import with_predecessor

    f = fact.select("file_name", "line_no", "file_ts", "nsu", "inst_no", "entry_type", "entry_date",
                    net_amount().alias("net"))
    s = with_predecessor(f, KEY, VERSION, ["file_name", "entry_type", "entry_date", "net"], partitions)
    later = c("position") > 1
    return s.select(
        "file_name", "line_no", "nsu", "inst_no",
        c("position").cast("int").alias("version_no"),
        "prev_file_name", "prev_entry_type", "prev_entry_date",
        F.when(later, ~c("entry_type").eqNullSafe(c("prev_entry_type"))).alias("entry_type_changed"),
        F.when(later, ~c("net").eqNullSafe(c("prev_net"))).alias("net_changed"),
    )


def entry_version_history_by_window(fact: DataFrame) -> DataFrame:
    """The same result with a window per key; simple, but one key's rows share one task."""
    w = Window.partitionBy(*KEY).orderBy(*VERSION)
    f = fact.select("file_name", "line_no", "file_ts", "nsu", "inst_no", "entry_type", "entry_date",
                    net_amount().alias("_net"))

    def prev(col: str | Column) -> Column:
        return F.lag(col).over(w)

    first = F.row_number().over(w) == 1
    return f.select(
        "file_name", "line_no", "nsu", "inst_no",
        F.row_number().over(w).cast("int").alias("version_no"),
        prev("file_name").alias("prev_file_name"),
        prev("entry_type").alias("prev_entry_type"),
        prev("entry_date").alias("prev_entry_date"),
        F.when(~first, ~(c("entry_type").eqNullSafe(prev("entry_type")))).alias("entry_type_changed"),
        F.when(~first, ~(c("_net").eqNullSafe(prev("_net")))).alias("net_changed"),
    )


# Reference SQL (DuckDB) of the bank side of the daily match.
BANK_DEPOSITS_SQL = """
SELECT CAST(posted_at AS DATE) AS posted_date,
       CAST(sum(amount) AS DECIMAL(15,2)) AS received,
       min(line_id) AS bank_id,
       count(*) AS n_lines
FROM bank_lines
WHERE contains(description, 'Triangulo') AND NOT contains(description, 'Antecipação')
GROUP BY 1
"""


def reconciliation_monthly(matches: DataFrame, by: Sequence[str] = ("account",)) -> DataFrame:
    """Monthly summary of daily matches: expected, received and days per status.

    Input is a daily match (``deposit_match`` or its per-account form); one
    row per ``by`` keys and settlement month.  ``gap`` is expected minus
    received over the days with a bank row.
    """
    status = c("match_status")
    return (matches.groupBy(*by, F.trunc("settlement_date", "month").alias("month"))
            .agg(F.count("*").alias("days"),
                 F.sum("expected").cast("decimal(25,2)").alias("expected"),
                 F.coalesce(F.sum("received"), F.lit(0)).cast("decimal(25,2)").alias("received"),
                 F.coalesce(F.sum(F.when(c("bank_id").isNotNull(), c("difference"))), F.lit(0))
                 .cast("decimal(25,2)").alias("gap"),
                 F.count_if(status == "ok").alias("days_ok"),
                 F.count_if(status == "divergente").alias("days_divergent"),
                 F.count_if(status == "sem_extrato").alias("days_missing")))
