"""Fee (merchant discount) analytics and repricing under proposed rate cards.

Rate cards (one row per product and plan, or per brand and band) are checked by
one aggregation and joined without a hint.  Sums are kept in exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.operators.reconcile import VERSION, newest_per_key

c = F.col
SUM = "decimal(25,2)"
EXACT = "decimal(38,6)"
PLANS = ("a_vista", "parcelado")
# Simulator bands and their starting rates, in percent.
DEFAULT_BAND_RATES = [("Debit", "1.2"), ("Sight", "1.8"), ("2-6x", "2.5"), ("7-12x", "3.5")]


def _month_filter(df: DataFrame, month: date | str | None) -> DataFrame:
    if month is None:
        return df
    start = F.lit(str(month)).cast("date")
    return df.filter((c("sale_date") >= start) & (c("sale_date") < F.add_months(start, 1)))


def fee_by_product(fact: DataFrame, month: date | str | None = None) -> DataFrame:
    """Fee per product over distinct (nsu, gross, net, product) sales, optionally for one month."""
    sales = (_month_filter(fact, month).filter(c("product").isNotNull())
             .select("nsu", "sale_gross", "sale_net", "product").distinct())
    agg = sales.groupBy("product").agg(
        F.count("*").alias("n_sales"),
        F.sum("sale_gross").cast(SUM).alias("gross"),
        F.sum("sale_net").cast(SUM).alias("net"))
    return agg.select(
        "product", "n_sales", "gross", "net", (c("gross") - c("net")).cast(SUM).alias("fee"),
        (F.try_divide((c("gross") - c("net")).cast("double"), c("gross").cast("double")) * 100).alias("fee_pct"),
    )


def monthly_fee_mix(fact: DataFrame, min_instalments: int = 1) -> DataFrame:
    """Count, volume and fee per sale month, product and plan over distinct sales."""
    sales = (fact.filter(c("product").isNotNull())
             .select("nsu", "sale_date", "sale_gross", "sale_net", "inst_count", "product").distinct())
    plan = F.when(c("inst_count") >= min_instalments, F.lit("parcelado")).otherwise(F.lit("a_vista"))
    return (sales.groupBy(F.trunc("sale_date", "month").alias("month"), "product", plan.alias("plan"))
            .agg(F.count("*").alias("n_sales"),
                 F.sum("sale_gross").cast(SUM).alias("volume"),
                 F.sum(c("sale_gross") - c("sale_net")).cast(SUM).alias("actual_fee")))


def checked_product_rates(rates: DataFrame) -> DataFrame:
    """``rates`` after one aggregation has found no malformed row and no repeated cell, else ``ValueError``."""
    card = rates.select("product", "plan", "rate_pct")
    bad = c("product").isNull() | ~F.coalesce(c("plan").isin(*PLANS), F.lit(False)) | ~F.coalesce(c("rate_pct") >= 0, F.lit(False))
    found = card.groupBy("product", "plan").agg(F.count("*").alias("n"), F.count_if(bad).alias("bad")).agg(
        F.sum("bad").alias("bad"), F.count_if(c("n") > 1).alias("repeated")).first()
    if found["bad"]:
        raise ValueError(f"rate card has {found['bad']} invalid rows")
    if found["repeated"]:
        raise ValueError(f"rate card has {found['repeated']} repeated cells")
    return card


def percent_of(amount: Column, rate_pct: Column) -> Column:
    """``amount * rate_pct / 100`` in exact decimals (6 places)."""
    return (amount.cast("decimal(20,2)") * (rate_pct.cast("decimal(9,4)") * F.lit("0.01").cast("decimal(3,2)")))


def reprice_by_product(mix: DataFrame, rates: DataFrame, validate: bool = True) -> DataFrame:
    """Proposed fee per month, product and plan; unmatched cells keep the actual fee."""
    card = checked_product_rates(rates) if validate else rates
    j = mix.join(card.select("product", "plan", "rate_pct"), ["product", "plan"], "left")
    proposed = F.when(c("rate_pct").isNull(), c("actual_fee")).otherwise(percent_of(c("volume"), c("rate_pct")))
    return j.select("month", "product", "plan", "n_sales", "volume", "actual_fee", "rate_pct",
                    proposed.cast(EXACT).alias("proposed_fee"),
                    (proposed - c("actual_fee")).cast(EXACT).alias("delta"))


def reprice_impact(repriced: DataFrame) -> DataFrame:
    """Per month and overall: volume, actual and proposed fee and their difference."""
    agg = repriced.rollup("month").agg(
        F.grouping("month").alias("_g"),
        F.sum("volume").cast(SUM).alias("volume"),
        F.sum("actual_fee").cast(SUM).alias("actual_fee"),
        F.sum("proposed_fee").cast(EXACT).alias("proposed_fee"))
    return agg.select("month", (c("_g") == 1).alias("is_total"), "volume", "actual_fee", "proposed_fee",
                      (c("proposed_fee") - c("actual_fee")).cast(EXACT).alias("delta"))


TRAILING_COLUMNS = ["file_name", "line_no", "nsu", "inst_no", "sale_date", "brand", "product_kind",
                    "inst_count", "sale_gross", "sale_fee", "inst_gross", "inst_fee"]


def trailing_latest_entries(fact: DataFrame, as_of: date | str) -> DataFrame:
    """Rows of the trailing twelve months in each key's newest file, ties kept.

    ``rank() == 1`` keeps every row of the newest file; the rank limit is
    applied per map partition before the shuffle as well.
    """
    start = F.add_months(F.lit(str(as_of)).cast("date"), -12)
    f = fact.filter(c("sale_date") >= start).select(*TRAILING_COLUMNS, "file_ts")
    w = Window.partitionBy("nsu", "inst_no").orderBy(c("file_ts").desc(), c("file_name").desc())
    return f.withColumn("_r", F.rank().over(w)).filter(c("_r") == 1).select(*TRAILING_COLUMNS)


def band_of() -> Column:
    k, n = c("product_kind"), c("inst_count")
    return (F.when(k == "D", "Debit")
            .when((k == "C") & (n.isNull() | (n <= 1)), "Sight")
            .when((k == "C") & n.between(2, 6), "2-6x")
            .when((k == "C") & n.between(7, 12), "7-12x")
            .otherwise("Other"))


def fee_by_band(trailing: DataFrame) -> DataFrame:
    """Volume and fee per month ('yyyy-MM'), brand and instalment band."""
    by_inst = F.coalesce(c("inst_count") != 0, F.lit(False))
    return (trailing.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"), "brand",
                             band_of().alias("band"))
            .agg(F.sum(F.when(by_inst, c("inst_gross")).otherwise(c("sale_gross"))).cast(SUM).alias("volume"),
                 F.sum(F.when(by_inst, c("inst_fee")).otherwise(c("sale_fee"))).cast(SUM).alias("fee")))


def default_rate_card(brands: DataFrame, band_rates: DataFrame) -> DataFrame:
    """Every brand seen times the four bands at default rates; card rows override cells.

    Each brand row is expanded into its four band rows by ``inline`` (no
    cross join); a repeated card cell keeps its largest rate.
    """
    defaults = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(r).cast("decimal(9,4)").alias("default_pct"))
                         for b, r in DEFAULT_BAND_RATES])
    grid = brands.select("brand").filter(c("brand").isNotNull()).distinct().select("brand", F.inline(defaults))
    card = band_rates.groupBy("brand", "band").agg(F.max("rate_pct").alias("card_pct"))
    j = grid.join(card, ["brand", "band"], "left")
    return j.select("brand", "band", F.coalesce(c("card_pct"), c("default_pct")).cast("decimal(9,4)").alias("rate_pct"),
                    c("card_pct").isNull().alias("is_default"))


def reprice_by_band(by_band: DataFrame, card: DataFrame, monthly_fee: float | str = 0) -> DataFrame:
    """Monthly actual fee against the simulated one (rate card plus a fixed monthly charge)."""
    # The card has one row per (brand, band); brands are labels of the fixed brand
    # code table and bands are four, so its size is bounded by construction.
    j = by_band.join(card.select("brand", "band", "rate_pct"), ["brand", "band"], "left")
    sim = percent_of(c("volume"), F.coalesce(c("rate_pct"), F.lit(0).cast("decimal(9,4)")))
    fixed = F.lit(str(monthly_fee)).cast("decimal(20,2)")
    return (j.groupBy("month")
            .agg(F.sum("volume").cast(SUM).alias("volume"),
                 F.round(F.sum("fee"), 2).cast(SUM).alias("actual_fee"),
                 F.round(F.sum(sim) + fixed, 2).cast(SUM).alias("simulated_fee")))


def reprice_totals(by_month: DataFrame) -> DataFrame:
    """Totals over all months, difference and difference as a percentage of actual."""
    t = by_month.agg(F.coalesce(F.sum("actual_fee"), F.lit(0)).cast(SUM).alias("total_actual"),
                     F.coalesce(F.sum("simulated_fee"), F.lit(0)).cast(SUM).alias("total_simulated"))
    diff = (c("total_simulated") - c("total_actual")).cast(SUM)
    return t.select("total_actual", "total_simulated", diff.alias("diff"),
                    (F.try_divide(diff.cast("double"), c("total_actual").cast("double")) * 100).alias("diff_pct"))


def newest_sales(fact: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each sale (nsu) described by its newest fact row by version."""
    return newest_per_key(fact.select("nsu", *VERSION, *[x for x in columns if x not in ("nsu", *VERSION)]),
                          key=["nsu"])


def fee_rate_audit(fact: DataFrame, rates: DataFrame, threshold: float | str = "0.10") -> DataFrame:
    """Sales whose effective fee rate departs from the product card by more than ``threshold`` points.

    The comparison ``|fee * 100 - rate * gross| > threshold * gross`` is exact
    decimal arithmetic (gross is positive), so rates at the edge are not
    decided by floating point noise.
    """
    s = newest_sales(fact, ["product", "inst_count", "sale_gross", "sale_fee"])
    plan = F.when(c("inst_count") >= 1, F.lit("parcelado")).otherwise(F.lit("a_vista"))
    card = rates.select("product", "plan", "rate_pct").dropDuplicates(["product", "plan"])
    j = s.withColumn("plan", plan).join(card, ["product", "plan"]).filter(c("sale_gross") != 0)
    t = F.lit(str(threshold)).cast("decimal(9,4)")
    gap = F.abs(c("sale_fee") * 100 - c("rate_pct") * c("sale_gross"))
    return j.filter(gap > t * c("sale_gross")).select(
        "nsu", "product", "plan", "sale_gross", "sale_fee",
        (c("sale_fee").cast("double") / c("sale_gross").cast("double") * 100).alias("effective_pct"),
        "rate_pct",
        (c("sale_fee") - percent_of(c("sale_gross"), c("rate_pct"))).cast(EXACT).alias("excess_fee"))


def store_daily_sales(fact: DataFrame) -> DataFrame:
    """Sales count, gross and fee per store and day, each sale once with its newest amounts."""
    s = newest_sales(fact, ["store_id", "sale_date", "sale_gross", "sale_fee"])
    return (s.groupBy("store_id", "sale_date")
            .agg(F.countDistinct("nsu").alias("n_sales"),
                 F.sum("sale_gross").cast(SUM).alias("gross"),
                 F.sum("sale_fee").cast(SUM).alias("fee")))


def daily_fee_anomalies(daily: DataFrame, window: int = 30, min_days: int = 7,
                        threshold: float = 0.50) -> DataFrame:
    """Store days whose fee rate is over ``threshold`` points away from the store's trailing median.

    ``daily`` is :func:`store_daily_sales`.  The median covers the store's latest
    ``window`` earlier days with sales, however far back they lie; days with
    fewer than ``min_days`` of those are left out, as are days without gross.
    """
    before = Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(-window, -1)
    rated = daily.where(c("gross") != 0).select(
        "store_id", "sale_date", "gross", "fee", (c("fee").cast("double") / c("gross").cast("double") * 100).alias("fee_pct"))
    judged = rated.select("*", F.percentile("fee_pct", 0.5).over(before).alias("median_pct"),
                          F.count("fee_pct").over(before).alias("n_days"))
    return judged.where((c("n_days") >= min_days) & (F.abs(c("fee_pct") - c("median_pct")) > threshold)).withColumn(
        "excess_fee", c("fee").cast("double") - c("gross").cast("double") * c("median_pct") / 100)


def top_stores_by_fee(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the largest fee per month (ties broken by store id).

    The row-number limit runs per map partition before the shuffle, so each
    month sends at most ``k`` rows per partition, however many stores it has.
    """
    m = (daily.groupBy(F.trunc("sale_date", "month").alias("month"), "store_id")
         .agg(F.sum("fee").cast(SUM).alias("fee"), F.sum("gross").cast(SUM).alias("gross")))
    w = Window.partitionBy("month").orderBy(c("fee").desc(), c("store_id").asc())
    return (m.withColumn("rank", F.row_number().over(w)).filter(c("rank") <= k)
            .select("month", c("rank").cast("int").alias("rank"), "store_id", "fee", "gross"))


def approx_distinct_cards(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct cards per store and sale month; sketches of small groups hold every card, so those are exact."""
    return (fact.groupBy("store_id", F.trunc("sale_date", "month").alias("month"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("card_number", lg_k)), F.lit(0)).alias("n_cards")))


def approx_fee_rate_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the effective fee rate per product and sale month."""
    s = newest_sales(fact, ["product", "sale_date", "sale_gross", "sale_fee"])
    s = s.filter((c("sale_gross") != 0) & c("product").isNotNull())
    eff = c("sale_fee").cast("double") / c("sale_gross").cast("double") * 100
    q = F.percentile_approx(eff, [0.5, 0.9, 0.99], accuracy)
    return (s.groupBy("product", F.trunc("sale_date", "month").alias("month"))
            .agg(F.count("*").alias("n_sales"), q.alias("_q"))
            .select("product", "month", "n_sales", c("_q")[0].alias("p50"), c("_q")[1].alias("p90"),
                    c("_q")[2].alias("p99")))
