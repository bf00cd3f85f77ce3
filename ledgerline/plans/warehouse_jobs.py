"""Warehouse jobs: build or load the star schema and run the reports on it.

Each job takes a session and a source folder holding ``order_lines.parquet``.
Reports share one warehouse per session and folder
(:func:`ledgerline.plans.context.loaded_warehouse`).
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import audit, reports
from ledgerline.operators.catalog import publish_warehouse
from ledgerline.operators.fact_clusters import file_ranges, write_clustered_facts
from ledgerline.operators.period_kpis import kpi_trailing_months, write_daily_kpis
from ledgerline.operators.warehouse import load_batches, star_view, write_fact_layout
from ledgerline.plans.context import loaded_warehouse
from ledgerline.session import work_path
from ledgerline.sources.tables import read_order_lines


def _wh(spark: SparkSession, source_dir: str):
    return loaded_warehouse(spark, source_dir)


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension: one row per id with its first loaded name and segment."""
    return _wh(spark, source_dir).dim_customer


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension: one row per distinct (id, name, category, sub-category)."""
    return _wh(spark, source_dir).dim_product


def location_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension: one row per distinct place tuple."""
    return _wh(spark, source_dir).dim_location


def ship_mode_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ship-mode dimension: one row per distinct ship-mode text."""
    return _wh(spark, source_dir).dim_ship_mode


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension: one row per order or ship date, with calendar parts."""
    return _wh(spark, source_dir).dim_date


def surrogate_key_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys numbered batch after batch, with the batch that introduced each."""
    return audit.customer_key_assignment(read_order_lines(spark, source_dir))


def orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts per foreign key whose dimension row is missing (all 0 after a correct load)."""
    return reports.orphan_facts(_wh(spark, source_dir))


def warehouse_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every batch, one run each in ascending order, into a fresh warehouse,
    and return the facts joined back to their natural attributes."""
    lines = read_order_lines(spark, source_dir)
    wh = load_batches(spark, work_path(spark, "incremental"), lines)
    return star_view(wh)


def warehouse_publish(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Publish the star schema of the order lines as a database for SQL users, and list what it holds.

    The tables lie in the session's SQL warehouse folder. Without a name the
    database is called after the source folder, so each source has its own.
    """
    source = source_dir.rstrip("/")
    if database is None:
        database = f"sales_{re.sub('[^a-z0-9]+', '_', source.rsplit('/', 1)[-1].lower())}_{zlib.crc32(source.encode()):08x}"
    location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}_tables"
    return publish_warehouse(spark, database, location, read_order_lines(spark, source_dir))


def fact_layout_write(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the facts partitioned by order year and sorted by date key; summarize
    each written partition from the table read back. The layout replaces what
    ``target`` holds; without a target it goes to a new work folder."""
    wh = _wh(spark, source_dir)
    path = target or work_path(spark, "fact_layout")
    write_fact_layout(wh.fact_sales, path)
    return reports.fact_partition_summary(spark.read.parquet(path))


def fact_clustered_write(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the facts so that filters on date, customer, product or place skip most files;
    list each written file with its range of every key. The layout replaces what
    ``target`` holds; without a target it goes to a new work folder."""
    path = target or work_path(spark, "fact_clusters")
    return file_ranges(write_clustered_facts(_wh(spark, source_dir).fact_sales, path))


def kpi_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category and order year: orders, units, sales, profit, margin % and mean discount."""
    return reports.kpi_category_year(_wh(spark, source_dir))


def kpi_by_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """One KPI row for the order dates of 2017, both ends included (the default range)."""
    return reports.kpi_by_date_range(_wh(spark, source_dir), "2017-01-01", "2017-12-31")


def kpi_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date-range KPI row of every calendar quarter from the first to the last order."""
    return reports.kpi_by_quarter(_wh(spark, source_dir))


def kpi_trailing_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every month of the order period, the KPI row of the twelve months that end with it."""
    daily = write_daily_kpis(_wh(spark, source_dir), work_path(spark, "daily_kpis"))
    return kpi_trailing_months(daily, 12)


def sales_by_region_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per region and product category, in no set order."""
    return reports.sales_by_region_category(_wh(spark, source_dir))


def sales_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact with its order date, customer, product, place and ship mode."""
    return reports.sales_detail(_wh(spark, source_dir))


def profit_by_region_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and profit per region and category, most profitable first."""
    return reports.profit_by_region_category(_wh(spark, source_dir))


def profit_tiers_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines per category and profit tier (tiers by profit amount)."""
    return reports.profit_tiers_by_category(_wh(spark, source_dir))


def above_average_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose sales exceed the mean sales of all facts, compared exactly."""
    return reports.above_average_lines(_wh(spark, source_dir))


def customers_above_segment_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose total profit is strictly above the mean customer total of their segment."""
    return reports.customers_above_segment_average(_wh(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``n`` product names with the largest revenue; ids sharing a name merge."""
    return reports.top_products(_wh(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``n`` product names with the largest revenue within each category."""
    return reports.top_products_per_category(_wh(spark, source_dir))


def customer_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dimension customer with its distinct order count (0 without facts), most first."""
    return reports.customer_order_counts(_wh(spark, source_dir))


def top_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months ranked by sales, keeping every month ranked ``n`` or better (ties included)."""
    return reports.top_months(_wh(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``n`` largest spenders (ties at the cut by customer id), then ranked."""
    return reports.top_customers(_wh(spark, source_dir))


def subcategory_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit, margin % and margin tier per category and sub-category, worst first."""
    return reports.subcategory_margins(_wh(spark, source_dir))


def discount_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count and mean discount of loss-making (profit < 0) versus profitable facts."""
    return reports.discount_by_outcome(_wh(spark, source_dir))


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers with facts ordered once, and how many more than once."""
    return reports.repeat_customers(_wh(spark, source_dir))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: customers with facts, distinct orders, sales and average order value."""
    return reports.segment_summary(_wh(spark, source_dir))


def yearly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and profit per order year, ascending."""
    return reports.yearly_trend(_wh(spark, source_dir))


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with the previous row's sales and month-over-month growth %."""
    return reports.monthly_growth(_wh(spark, source_dir))


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category and year: sales, the previous calendar year's sales and growth %."""
    return reports.category_yoy_growth(_wh(spark, source_dir))


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per dimension customer: orders, lines, sales, profit, first and last order date,
    one-time or repeat, and average order value.
    """
    return reports.customer_summary(_wh(spark, source_dir))


def loss_share_by_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category and sub-category: facts, loss-making facts, their share, and the mean discount
    of loss-making versus other facts (3 places).
    """
    return reports.loss_share_by_subcategory(_wh(spark, source_dir))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly cohorts of customers by first order, and how many of each order again in every later quarter."""
    return reports.customer_retention(_wh(spark, source_dir))


def discount_cap_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sub-category, sales and profit as loaded and as they were with discounts of at most 20 percent."""
    return reports.discount_cap_effect(_wh(spark, source_dir))


def subcategories_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of sub-categories that share orders, and how much more often than chance."""
    return reports.subcategories_bought_together(_wh(spark, source_dir))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers and orders per order month (HyperLogLog++)."""
    return reports.approx_distinct_customers_by_month(_wh(spark, source_dir))

