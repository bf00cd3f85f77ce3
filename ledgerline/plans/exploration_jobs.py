"""Exploration jobs over prepared order lines.

The prepared lines (one per row id, capped sales and profit, features) are
built once per session and folder and stored
(:func:`ledgerline.plans.context.prepared_lines`); every summary reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import explore, prep
from ledgerline.plans.context import prepared_lines, unique_lines
from ledgerline.session import work_path


def _prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepared_lines(spark, source_dir)


def _unique_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return unique_lines(spark, source_dir)


def order_prep(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared lines: no ids, postal code filled, sales and profit capped, features added."""
    return _prepared(spark, source_dir)


def iqr_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact IQR fences of sales and profit with the lines below and above them."""
    lines = _unique_lines(spark, source_dir)
    fences = prep.iqr_fences(lines, ["sales", "profit"])
    long = lines.select(F.expr("stack(2, 'sales', CAST(sales AS DECIMAL(18,7)), 'profit', CAST(profit AS DECIMAL(18,7))) as (column_name, value)"))
    counts = (
        long.join(F.broadcast(fences.select("column_name", "lower_fence", "upper_fence")), "column_name")
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("value") < F.col("lower_fence")).alias("below"),
            F.count_if(F.col("value") > F.col("upper_fence")).alias("above"),
        )
    )
    return fences.join(counts, "column_name", "left").fillna(0, ["below", "above"])


def approx_iqr_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """IQR fences of sales and profit from approximate quartiles (one sketch pass)."""
    fences = prep.iqr_fences(_unique_lines(spark, source_dir), ["sales", "profit"], exact=False)
    return fences.select("column_name", "q1", "q3", "lower_fence", "upper_fence")


def remove_outliers_iqr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines kept by the sales fences, then by the profit fences of the survivors."""
    return prep.remove_outliers_iqr(_unique_lines(spark, source_dir), ["sales", "profit"])


def narrow_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest numeric types of the prepared lines; writes the lines with those types."""
    plan, narrowed = prep.narrow_types(_prepared(spark, source_dir))
    narrowed.write.mode("overwrite").parquet(work_path(spark, "narrowed_lines"))
    return plan


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per measure, to 2 places (half to even)."""
    return explore.describe_numeric(_prepared(spark, source_dir))


def approx_describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per measure, to 2 places (half to even)."""
    return explore.describe_numeric(_prepared(spark, source_dir), exact=False)


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six headline KPIs as formatted text (metric, value)."""
    return explore.kpi_summary(_prepared(spark, source_dir))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of every pair over the rows where both are present."""
    return explore.correlation_matrix(_prepared(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capped sales per order month (first day of the month), ascending."""
    return explore.monthly_sales(_prepared(spark, source_dir))


def category_sales_profit_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and profit per category, melted to (category, variable, value)."""
    return explore.category_sales_profit_long(_prepared(spark, source_dir))


def profit_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers per group: quartiles, whiskers at the most extreme values within
    ``whisker`` × IQR of the box, and the count of points beyond them.
    """
    return explore.profit_box_stats(_prepared(spark, source_dir))


def shipping_days_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean shipping days per ship mode (exact text), negative durations included."""
    return explore.shipping_days_by_mode(_prepared(spark, source_dir))


def sales_tier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per sales tier in label order; a tier without lines shows 0."""
    return explore.sales_tier_counts(_prepared(spark, source_dir))


def profit_by_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean capped profit per discount level, ascending."""
    return explore.profit_by_discount(_prepared(spark, source_dir))


def top_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``n`` states with the largest capped sales; ties by state name."""
    return explore.top_states(_prepared(spark, source_dir))


def subcategory_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capped profit per sub-category (category not in the key), lowest first."""
    return explore.subcategory_profit(_prepared(spark, source_dir))


def region_mean_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, the unweighted mean of the lines' profit-margin ratios."""
    return explore.region_mean_margin(_prepared(spark, source_dir))


def discount_breakeven(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sub-category: the lowest discount whose mean capped profit is negative, that mean, the
    lines at or above it, and all lines.
    """
    return explore.discount_breakeven(_prepared(spark, source_dir))


def state_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capped sales per state, its share of all sales and its rank (ties share a rank)."""
    return explore.state_sales_share(_prepared(spark, source_dir))


EXPLORATION_REPORTS = {
    "describe_numeric": explore.describe_numeric,
    "kpi_summary": explore.kpi_summary,
    "correlation_matrix": explore.correlation_matrix,
    "monthly_sales": explore.monthly_sales,
    "category_sales_profit_long": explore.category_sales_profit_long,
    "profit_box_stats": explore.profit_box_stats,
    "shipping_days_by_mode": explore.shipping_days_by_mode,
    "sales_tier_counts": explore.sales_tier_counts,
    "profit_by_discount": explore.profit_by_discount,
    "top_states": explore.top_states,
    "subcategory_profit": explore.subcategory_profit,
    "region_mean_margin": explore.region_mean_margin,
}


def exploration_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare the lines, then write the summary statistics, the KPI table and the
    data behind the ten charted questions, one Parquet table each.

    Returns one row per written report with its row count and path.
    """
    prepared = _prepared(spark, source_dir)
    base = out_dir or work_path(spark, "exploration_report")
    rows = []
    for name, build in EXPLORATION_REPORTS.items():
        path = f"{base}/{name}"
        build(prepared).write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "report string, rows long, path string")
