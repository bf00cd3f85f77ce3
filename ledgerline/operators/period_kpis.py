"""KPIs of any period from stored days: exact distinct counts without reading the facts again.

Sums add up over days, distinct counts don't. So each day also keeps the sets
of its orders and customers, as bitmaps over their numbers. The bitmaps of a
period merge by a bitwise OR, and the bits left are its distinct orders and
customers. A period then costs its days, however many facts they hold.

Orders are numbered by the day they first appear on, so a day's orders lie side
by side and fill few bitmaps. One bitmap covers 32,768 numbers; no row holds
more than its 4 KB.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import key_to_date
from ledgerline.functions.numeric import percent, round_ratio
from ledgerline.operators.warehouse import Warehouse, assign_surrogate_keys
from ledgerline.session import cut_lineage


@dataclass(frozen=True)
class DailyKpis:
    """``sums``: day, lines, sales and profit. ``members``: day, kind ('order' or 'customer'), bucket and bitmap."""

    sums: DataFrame
    members: DataFrame


def write_daily_kpis(wh: Warehouse, location: str) -> DailyKpis:
    """Store the days of all facts under ``location``, replacing what it holds."""
    facts = wh.fact_sales.select(key_to_date("order_date_key").alias("day"), "order_id", "customer_key", "sales", "profit")
    first_days = facts.groupBy("order_id").agg(F.min("day").alias("first_day"))
    numbers = cut_lineage(assign_surrogate_keys(first_days, "number", ["first_day", "order_id"]), "order_numbers")
    orders = facts.select("day", "order_id").distinct().join(numbers.select("order_id", "number"), "order_id")
    members = orders.select("day", F.lit("order").alias("kind"), "number").unionAll(
        facts.select("day", F.lit("customer").alias("kind"), F.col("customer_key").alias("number"))
    )
    base = location.rstrip("/")
    facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    ).write.mode("overwrite").parquet(f"{base}/sums")
    members.groupBy("day", "kind", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")
    ).repartitionByRange("day").sortWithinPartitions("day").write.mode("overwrite").parquet(f"{base}/members")
    return read_daily_kpis(wh.fact_sales.sparkSession, location)


def read_daily_kpis(spark: SparkSession, location: str) -> DailyKpis:
    """The days stored under ``location``."""
    base = location.rstrip("/")
    return DailyKpis(spark.read.parquet(f"{base}/sums"), spark.read.parquet(f"{base}/members"))


def _merged(members: DataFrame, *period: str) -> DataFrame:
    """Distinct orders and customers per period (over all rows without one)."""
    sets = members.groupBy(*period, "kind", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n"))

    def distinct(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("long")

    return sets.groupBy(*period).agg(distinct("order").alias("total_orders"), distinct("customer").alias("total_customers"))


def _kpi_columns() -> list[Column]:
    return [
        F.col("total_orders"),
        F.col("total_customers"),
        F.col("total_sales"),
        F.col("total_profit"),
        percent("total_profit", "total_sales").alias("margin_pct"),
        round_ratio("total_sales", "total_orders", 2).alias("avg_order_value"),
    ]


def kpi_of_days(daily: DailyKpis, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One KPI row for the inclusive range of order dates [start, end].

    Equals :func:`ledgerline.operators.reports.kpi_by_date_range` on the same
    facts. An empty range gives zero counts and null amounts.
    """
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    inside = F.col("day").between(F.lit(s), F.lit(e))
    amounts = daily.sums.where(inside).agg(
        F.sum("sales").cast("decimal(20,4)").alias("total_sales"), F.sum("profit").cast("decimal(20,4)").alias("total_profit")
    )
    # Both sides are a single row.
    both = _merged(daily.members.where(inside)).join(amounts, F.lit(True))
    return both.select(F.lit(s).alias("period_start"), F.lit(e).alias("period_end"), *_kpi_columns())


def kpi_trailing_months(daily: DailyKpis, months: int = 12) -> DataFrame:
    """For each calendar month from the first order to the last: the KPIs of the ``months`` months that end with it.

    Days merge into months first, so a bitmap is sent once for each period
    that its month belongs to, not once for each day. Months without orders
    have a row too; the first periods hold only the months there are.
    """
    month = F.trunc("day", "month").alias("month")
    span = daily.sums.agg(F.min(month).alias("first"), F.max(month).alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("last_month"))
    periods = calendar.select(
        "last_month", F.explode(F.sequence(F.add_months("last_month", 1 - months), "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    sums = daily.sums.groupBy(month).agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    sets = daily.members.groupBy(month, "kind", "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    amounts = periods.join(sums, "month", "left").groupBy("last_month").agg(
        F.sum("sales").cast("decimal(20,4)").alias("total_sales"), F.sum("profit").cast("decimal(20,4)").alias("total_profit")
    )
    counts = _merged(periods.join(sets, "month"), "last_month")
    return (
        amounts.join(counts, "last_month", "left")
        .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("total_orders", "total_customers")})
        .select(
            F.add_months("last_month", 1 - months).alias("period_start"),
            F.last_day("last_month").alias("period_end"),
            *_kpi_columns(),
        )
    )
