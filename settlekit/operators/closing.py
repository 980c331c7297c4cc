"""Month-end and payout reports: receivables roll-forward, payouts of both file families, settled sales summaries.

Every report is one aggregation of signed or flagged rows, so two sides are
never joined: their rows are put under each other and summed by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions import layouts as L
from settlekit.functions.columns import net_amount
from settlekit.operators.reconcile import KEY, VERSION, account_of, newest_per_key

c = F.col
SUM = "decimal(25,2)"


def _total(value: Column, when: Column | None = None) -> Column:
    """Sum of ``value`` over the rows where ``when`` holds; 0 without any."""
    return F.coalesce(F.sum(value if when is None else F.when(when, value)), F.lit(0)).cast(SUM)


def account_movements(fact: DataFrame) -> DataFrame:
    """What each month's new states changed in the open balance of each payee account.

    A receivable's state at a month's end is its newest row so far.  A new state
    takes the previous one's amount out of that one's account and, if it is open,
    brings its own amount into its own account.
    """
    states = fact.select(*KEY, *VERSION, "entry_type", net_amount().alias("net"), account_of().alias("account"),
                         F.trunc(c("file_ts").cast("date"), "month").alias("month"))
    in_order = Window.partitionBy(*KEY).orderBy("month")
    changes = newest_per_key(states, [*KEY, "month"]).withColumn(
        "previous", F.lag(F.struct("entry_type", "net", "account")).over(in_order))
    is_open, was_open = c("entry_type") == L.FORECAST, c("previous.entry_type") == L.FORECAST
    none = F.lit(None).cast("decimal(15,2)")

    def side(account: str, keys: Column, change: Column, added: Column = none, settled: Column = none,
             advanced: Column = none) -> Column:
        return F.struct(c(account).alias("account"), keys.alias("keys"), change.alias("change"), added.alias("added"),
                        settled.alias("settled"), advanced.alias("advanced"))

    entered = side("account", is_open.cast("int"), F.when(is_open, c("net")),
                   added=F.when(is_open & c("previous").isNull(), c("net")))
    left = F.when(was_open, side("previous.account", F.lit(-1), -c("previous.net"),
                                 settled=F.when(c("entry_type") == L.SETTLED, c("previous.net")),
                                 advanced=F.when(c("entry_type") == L.SETTLED_EARLY, c("previous.net"))))
    rows = changes.select("month", F.explode(F.array(entered, left)).alias("m")).where("m is not null").select("month", "m.*")
    return rows.groupBy("account", "month").agg(
        F.sum("keys").alias("keys"), *[_total(c(n)).alias(n) for n in ("change", "added", "settled", "advanced")])


def receivables_rollforward(fact: DataFrame) -> DataFrame:
    """Opening to closing balance of open receivables per payee account and month.

    Balances are running sums of monthly movements, so a receivable that stays
    open for years costs one row, not one a month.  Months without movement are
    filled in while the account has open receivables.
    """
    movements = account_movements(fact)
    last = movements.agg(F.max("month")).scalar()
    by_month = Window.partitionBy("account").orderBy("month")
    balances = movements.select(
        "*", F.sum("keys").over(by_month).alias("open_keys"), F.sum("change").over(by_month).cast(SUM).alias("closing"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("until"))
    months = balances.select("*", F.posexplode(F.expr("sequence(month, until, interval 1 month)")).alias("idle", "day"))
    moved = c("idle") == 0

    def this_month(name: str) -> Column:
        return F.when(moved, c(name)).otherwise(F.lit(0)).cast(SUM)

    rows = months.where((c("open_keys") > 0) | (moved & (c("open_keys") - c("keys") > 0))).select(
        "account", c("day").alias("month"), (c("closing") - this_month("change")).cast(SUM).alias("opening"),
        *[this_month(n).alias(n) for n in ("added", "settled", "advanced")], "closing")
    other = c("closing") - c("opening") - c("added") + c("settled") + c("advanced")
    return rows.select("account", "month", "opening", "added", "settled", "advanced", other.cast(SUM).alias("other"),
                       "closing")


def extract_statement_crosscheck(entries: DataFrame, financial: DataFrame) -> DataFrame:
    """Payouts per outlet and day as statement and extract files report them, and which of the two do.

    ``entries`` are typed records of accepted statement files, ``financial`` the
    financial records of accepted extract files.  A receivable counts with its
    newest settlement, so a forecast sent again later hides no payout.
    """
    settled = entries.where(c("entry_type").isin(L.SETTLED, L.SETTLED_EARLY)).select(
        *KEY, *VERSION, c("selling_merchant").alias("outlet"), c("entry_date").alias("pay_date"), net_amount().alias("net"))
    paid = financial.where(c("record_type").isin("034", "036") & (c("credit_debit") == "C"))
    both = newest_per_key(settled).select("outlet", "pay_date", c("net").alias("statement"), F.lit(1).alias("s"), F.lit(0).alias("x")) \
        .unionByName(paid.select("outlet", c("entry_date").alias("pay_date"), c("amount").alias("extract"),
                                 F.lit(0).alias("s"), F.lit(1).alias("x")), allowMissingColumns=True)
    days = both.groupBy("outlet", "pay_date").agg(
        F.sum("statement").cast(SUM).alias("statement_net"), F.sum("extract").cast(SUM).alias("extract_net"),
        F.sum("s").alias("n_statement"), F.sum("x").alias("n_extract"))
    zero = F.lit(0).cast(SUM)
    return days.select(
        "*", (F.coalesce("statement_net", zero) - F.coalesce("extract_net", zero)).cast(SUM).alias("difference"),
        F.when(c("n_extract") == 0, "statement").when(c("n_statement") == 0, "extract").otherwise("both").alias("reported_by"))


def sales_summary_settlement(sales: DataFrame, financial: DataFrame) -> DataFrame:
    """Per outlet and sales summary: sold, credited, advanced and adjusted amounts and what is still owed."""
    signed = F.when(c("credit_debit") == "C", c("amount")).when(c("credit_debit") == "D", -c("amount")).otherwise(F.lit(0))
    rows = sales.select("outlet", "summary_no", F.lit("sale").alias("what"), c("sale_date").alias("day"), c("net").alias("value")) \
        .unionByName(financial.select("outlet", "summary_no", c("record_type").alias("what"), c("entry_date").alias("day"),
                                      signed.alias("value")))
    sale, paid = c("what") == "sale", c("what").isin("034", "036")
    totals = rows.groupBy("outlet", F.coalesce("summary_no", F.lit("")).alias("summary_no")).agg(
        F.count_if(sale).alias("n_sales"), F.min(F.when(sale, c("day"))).alias("first_sale"),
        _total(c("value"), sale).alias("sold_net"), _total(c("value"), c("what") == "034").alias("credited"),
        _total(c("value"), c("what") == "036").alias("advanced"), _total(c("value"), c("what") == "035").alias("adjusted"),
        F.max(F.when(paid, c("day"))).alias("last_paid"))
    return totals.withColumn("outstanding", (c("sold_net") - c("credited") - c("advanced")).cast(SUM))
