"""Exploratory summaries of prepared order lines: the tables behind the charts.

Every function takes the output of :func:`ledgerline.operators.prep.prepare_orders`
(sales and profit already capped) and returns a small DataFrame. Each is a
single aggregation pass, map-side combined; the only unpartitioned windows
run over per-state or per-statistic tables whose size is fixed by the
business, not by the number of lines.
"""

from __future__ import annotations

from decimal import Decimal

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import round_ratio
from ledgerline.functions.quantiles import approx_quantiles, exact_quantiles
from ledgerline.functions.sizing import bounded_broadcast
from ledgerline.session import cut_lineage

MEASURES = ("sales", "profit", "quantity", "discount", "shipping_days", "profit_margin")
STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")
TIER_LABELS = ("Low", "Medium", "High")


def _long_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    parts = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in measures)
    return df.select(F.expr(f"stack({len(measures)}, {parts}) as (measure, value)"))


def describe_numeric(df: DataFrame, measures: Sequence[str] = MEASURES, exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per measure, to 2 places (half to even).

    One row per statistic, one column per measure. Quartiles are exact and
    interpolated, or approximate (rank error 1e-4·n) with ``exact=False``.
    """
    moments = df.agg(
        *[
            e
            for m in measures
            for e in (
                F.count(m).cast("double").alias(f"{m}|count"),
                F.avg(m).cast("double").alias(f"{m}|mean"),
                F.stddev_samp(m).alias(f"{m}|std"),
                F.min(m).cast("double").alias(f"{m}|min"),
                F.max(m).cast("double").alias(f"{m}|max"),
            )
        ]
    )
    parts = ", ".join(
        f"'{m}', '{s}', `{m}|{s}`" for m in measures for s in ("count", "mean", "std", "min", "max")
    )
    moment_rows = moments.select(
        F.expr(f"stack({len(measures) * 5}, {parts}) as (measure, statistic, value)")
    )
    long = _long_measures(df, measures)
    quant = (exact_quantiles if exact else approx_quantiles)(long, "value", ["0.25", "0.5", "0.75"] if exact else [0.25, 0.5, 0.75], ["measure"])
    quant_rows = quant.select(
        "measure",
        F.expr("stack(3, '25%', CAST(q0 AS DOUBLE), '50%', CAST(q1 AS DOUBLE), '75%', CAST(q2 AS DOUBLE)) as (statistic, value)"),
    )
    rows = moment_rows.unionByName(quant_rows)
    wide = rows.groupBy("statistic").pivot("measure", list(measures)).agg(F.first("value"))
    order = F.array_position(F.array(*[F.lit(s) for s in STATISTICS]), F.col("statistic"))
    return wide.select(
        "statistic", *[F.bround(F.col(m), 2).alias(m) for m in measures]
    ).orderBy(order)


def kpi_summary(
    df: DataFrame,
    sales: str = "sales",
    profit: str = "profit",
    order_id: str = "order_id",
    quantity: str = "quantity",
    duration: str = "shipping_days",
) -> DataFrame:
    """Six headline KPIs as formatted text (metric, value).

    Money as '$1,234.56', margin as '12.34%', counts with thousands
    separators and the mean shipping time as '3.9 Days'; rounding is half to
    even on the exact totals.
    """
    agg = df.agg(
        F.sum(sales).alias("s"),
        F.sum(profit).alias("p"),
        F.countDistinct(order_id).alias("o"),
        F.sum(quantity).alias("q"),
        F.sum(duration).alias("d"),
        F.count(duration).alias("dn"),
    )
    margin = round_ratio(F.col("p") * 100, F.col("s"), 2, "half_even")
    avg_days = round_ratio(F.col("d"), F.col("dn"), 1, "half_even")
    values = agg.select(
        F.concat(F.lit("$"), F.format_number("s", 2)).alias("Total Revenue"),
        F.concat(F.lit("$"), F.format_number("p", 2)).alias("Total Profit"),
        F.when(margin.isNotNull(), F.format_string("%.2f%%", margin)).alias("Overall Profit Margin"),
        F.format_number("o", 0).alias("Total Orders"),
        F.format_number("q", 0).alias("Units Sold"),
        F.when(avg_days.isNotNull(), F.format_string("%.1f Days", avg_days)).alias("Avg Shipping Time"),
    )
    names = ["Total Revenue", "Total Profit", "Overall Profit Margin", "Total Orders", "Units Sold", "Avg Shipping Time"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return values.select(F.expr(f"stack(6, {stack}) as (metric, value)"))


def correlation_matrix(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Pearson correlation of every pair over the rows where both are present.

    Built from regression sums (``regr_sxy``, ``regr_sxx``, ``regr_syy``),
    which skip rows with either value missing; a constant column or fewer
    than two rows gives null instead of an error. One aggregation pass.
    """
    d = df.select(*[F.col(m).cast("double").alias(m) for m in measures])
    aggs = []
    for i, a in enumerate(measures):
        for b in measures[i:]:
            r = F.try_divide(
                F.regr_sxy(F.col(a), F.col(b)),
                F.sqrt(F.regr_sxx(F.col(a), F.col(b)) * F.regr_syy(F.col(a), F.col(b))),
            )
            aggs.append(r.alias(f"{a}|{b}"))
    pairs = d.agg(*aggs)
    # One struct per output row, so that the single aggregate row is read once.
    rows = []
    for a in measures:
        cells = []
        for b in measures:
            key = f"{a}|{b}" if measures.index(a) <= measures.index(b) else f"{b}|{a}"
            cells.append(F.col(f"`{key}`").alias(b))
        rows.append(F.struct(F.lit(a).alias("measure"), *cells))
    return pairs.select(F.inline(F.array(*rows)))


def monthly_sales(df: DataFrame) -> DataFrame:
    """Capped sales per order month (first day of the month), ascending."""
    return (
        df.where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(F.sum("sales").alias("total_sales"))
        .orderBy("year_month")
    )


def category_sales_profit_long(df: DataFrame) -> DataFrame:
    """Sales and profit per category, melted to (category, variable, value)."""
    wide = (
        df.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("sales").alias("Sales"), F.sum("profit").alias("Profit"))
    )
    return wide.unpivot("category", ["Sales", "Profit"], "variable", "value")


def profit_box_stats(df: DataFrame, by: str = "segment", value: str = "profit", whisker: str = "1.5") -> DataFrame:
    """Box-plot numbers per group: quartiles, whiskers at the most extreme values
    within ``whisker`` × IQR of the box, and the count of points beyond them."""
    data = df.where(F.col(by).isNotNull() & F.col(value).isNotNull()).select(by, value)
    q = exact_quantiles(data, value, ["0.25", "0.5", "0.75"], [by])
    w = F.lit(Decimal(whisker))  # exact, since capped values lie right on a fence
    iqr = F.col("q2") - F.col("q0")
    fences = q.select(
        by,
        F.col("q0").cast("double").alias("q1"),
        F.col("q1").cast("double").alias("median"),
        F.col("q2").cast("double").alias("q3"),
        (F.col("q0") - w * iqr).alias("_lo"),
        (F.col("q2") + w * iqr).alias("_hi"),
    )
    fences = cut_lineage(fences, "box_fences")
    v = F.col(value).cast("double")
    joined = data.join(bounded_broadcast(fences), by)
    whiskers = joined.groupBy(by).agg(
        F.min(F.when(F.col(value) >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(F.col(value) <= F.col("_hi"), v)).alias("whisker_high"),
        F.count(F.lit(1)).alias("lines"),
    )
    whiskers = cut_lineage(whiskers, "box_whiskers")
    beyond = (
        data.join(bounded_broadcast(whiskers.select(by, "whisker_low", "whisker_high")), by)
        .groupBy(by)
        .agg(
            F.count_if(
                (F.col(value).cast("double") < F.col("whisker_low"))
                | (F.col(value).cast("double") > F.col("whisker_high"))
            ).alias("outliers")
        )
    )
    return (
        fences.join(whiskers, by)
        .join(beyond, by)
        .select(by, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers", "lines")
    )


def shipping_days_by_mode(df: DataFrame) -> DataFrame:
    """Mean shipping days per ship mode (exact text), negative durations included."""
    return (
        df.where(F.col("ship_mode").isNotNull())
        .groupBy("ship_mode")
        .agg(F.avg("shipping_days").alias("avg_shipping_days"))
    )


def sales_tier_counts(df: DataFrame, labels: Sequence[str] = TIER_LABELS) -> DataFrame:
    """Lines per sales tier in label order; a tier without lines shows 0."""
    counts = df.where(F.col("sales_tier").isNotNull()).groupBy("sales_tier").agg(F.count(F.lit(1)).alias("lines"))
    tiers = df.sparkSession.createDataFrame([(t, i) for i, t in enumerate(labels)], "sales_tier string, _pos int")
    return (
        F.broadcast(tiers)
        .join(counts, "sales_tier", "left")
        .select("sales_tier", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def profit_by_discount(df: DataFrame) -> DataFrame:
    """Mean capped profit per discount level, ascending."""
    return (
        df.where(F.col("discount").isNotNull())
        .groupBy("discount")
        .agg(F.avg(F.col("profit").cast("double")).alias("avg_profit"))
        .orderBy("discount")
    )


def _state_sales(df: DataFrame) -> DataFrame:
    return df.where(F.col("state").isNotNull()).groupBy("state").agg(F.sum("sales").alias("total_sales"))


def top_states(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with the largest capped sales; ties by state name."""
    return _state_sales(df).orderBy(F.desc("total_sales"), "state").limit(n)


def subcategory_profit(df: DataFrame) -> DataFrame:
    """Capped profit per sub-category (category not in the key), lowest first."""
    return (
        df.where(F.col("sub_category").isNotNull())
        .groupBy("sub_category")
        .agg(F.sum("profit").alias("total_profit"))
        .orderBy("total_profit", "sub_category")
    )


def region_mean_margin(df: DataFrame) -> DataFrame:
    """Per region, the unweighted mean of the lines' profit-margin ratios."""
    return (
        df.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.avg("profit_margin").alias("mean_profit_margin"))
    )


def discount_breakeven(df: DataFrame) -> DataFrame:
    """Per sub-category: the lowest discount whose mean capped profit is negative,
    that mean, the lines at or above it, and all lines."""
    data = df.where(F.col("discount").isNotNull() & F.col("profit").isNotNull() & F.col("sub_category").isNotNull())
    levels = data.groupBy("sub_category", "discount").agg(
        F.avg(F.col("profit").cast("double")).alias("_avg"), F.sum("profit").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    per_sub = Window.partitionBy("sub_category")
    first_neg = F.min(F.when(F.col("_sum") < 0, F.struct("discount", "_avg"))).over(per_sub)
    marked = levels.withColumn("_b", first_neg)
    return marked.groupBy("sub_category").agg(
        F.first("_b.discount").alias("breakeven_discount"),
        F.first("_b._avg").alias("avg_profit_at_breakeven"),
        F.coalesce(F.sum(F.when(F.col("discount") >= F.col("_b.discount"), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("lines_at_or_above"),
        F.sum("_n").cast("long").alias("lines"),
    )


def state_sales_share(df: DataFrame) -> DataFrame:
    """Capped sales per state, its share of all sales and its rank (ties share a rank)."""
    states = _state_sales(df)
    everything = Window.partitionBy(F.lit(0))
    ranked = Window.orderBy(F.desc("total_sales"))
    return states.select(
        "state",
        "total_sales",
        F.try_divide(
            F.col("total_sales").cast("double"), F.sum("total_sales").over(everything).cast("double")
        ).alias("share"),
        F.rank().over(ranked).alias("sales_rank"),
    )
