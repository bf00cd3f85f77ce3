"""Catalog registration of the warehouse tables and the staging refresh.

The warehouse lives in Parquet folders under one location (see
:func:`ledgerline.operators.warehouse.table_paths`). ``create_warehouse``
exposes them as catalog tables of a database, creating what is missing and
keeping existing data, so SQL users can query ``db.fact_sales`` directly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.columns import STAGING_SCHEMA
from ledgerline.operators.warehouse import DIMENSION_NAMES, load_batch, table_paths

_DDL = {
    "staging": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAGING_SCHEMA.fields)
    + ", batch_id string, received_at timestamp_ntz",
    "dim_customer": "customer_key bigint, customer_id string, customer_name string, segment string",
    "dim_product": "product_key bigint, product_id string, product_name string, category string, sub_category string",
    "dim_location": "location_key bigint, city string, state string, postal_code string, region string, country string",
    "dim_ship_mode": "ship_mode_key bigint, ship_mode string",
    "dim_date": (
        "date_key int, full_date date, day_num int, month_num int, month_name string, "
        "calendar_quarter int, calendar_year int"
    ),
    "fact_sales": (
        "sales_key bigint, order_id string, order_date_key int, ship_date_key int, customer_key bigint, "
        "product_key bigint, location_key bigint, ship_mode_key bigint, sales decimal(10,4), quantity int, "
        "discount decimal(4,2), profit decimal(10,4), order_year int"
    ),
}


def create_warehouse(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and its seven tables if missing; existing data stays.

    Returns the qualified table names. The fact table is partitioned by
    ``order_year``; all tables are Parquet at their folder under ``location``.
    """
    paths = table_paths(location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name in ("staging", *DIMENSION_NAMES, "fact_sales"):
        partition = " PARTITIONED BY (order_year)" if name == "fact_sales" else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_DDL[name]}) USING parquet"
            f"{partition} LOCATION '{paths[name]}'"
        )
        if name == "fact_sales":
            spark.catalog.recoverPartitions(f"{database}.{name}")
        names.append(f"{database}.{name}")
    return names


def refresh_staging(df: DataFrame, path: str) -> DataFrame:
    """Replace all staging rows with ``df`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_kpi_objects(spark: SparkSession, database: str) -> None:
    """Store the KPI view and the date-range KPI function in ``database``, replacing earlier ones.

    Every session of the catalog can then, after ``USE db``, run ``SELECT *
    FROM kpi_category_year`` and ``SELECT * FROM kpi_by_date_range(DATE
    '2017-01-01', DATE '2017-12-31')``, both over the tables that
    :func:`create_warehouse` registered.
    """
    spark.sql(f"""
        CREATE OR REPLACE VIEW `{database}`.kpi_category_year AS
        SELECT category, order_year AS calendar_year,
               count(DISTINCT order_id) AS total_orders, sum(quantity) AS total_units,
               sum(sales) AS total_sales, sum(profit) AS total_profit,
               CAST(round(try_divide(100 * sum(profit), sum(sales)), 2) AS DOUBLE) AS margin_pct,
               CAST(round(try_divide(sum(discount), count(1)), 3) AS DOUBLE) AS avg_discount
        FROM `{database}`.fact_sales JOIN `{database}`.dim_product USING (product_key)
        GROUP BY category, order_year
    """)
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION `{database}`.kpi_by_date_range(period_start DATE, period_end DATE)
        RETURNS TABLE (period_start DATE, period_end DATE, total_orders BIGINT, total_customers BIGINT, total_sales DECIMAL(20,4),
                       total_profit DECIMAL(20,4), margin_pct DOUBLE, avg_order_value DOUBLE)
        RETURN SELECT period_start, period_end, kpis.* FROM (
                 SELECT count(DISTINCT order_id), count(DISTINCT customer_key), sum(sales), sum(profit),
                        CAST(round(try_divide(100 * sum(profit), sum(sales)), 2) AS DOUBLE),
                        CAST(round(try_divide(sum(sales), count(DISTINCT order_id)), 2) AS DOUBLE)
                 FROM `{database}`.fact_sales
                 WHERE order_year BETWEEN year(period_start) AND year(period_end)
                   AND order_date_key BETWEEN CAST(date_format(period_start, 'yyyyMMdd') AS INT)
                                          AND CAST(date_format(period_end, 'yyyyMMdd') AS INT)
               ) AS kpis
    """)


def publish_warehouse(spark: SparkSession, database: str, location: str, lines: DataFrame) -> DataFrame:
    """Load order lines into the tables at ``location`` and publish them as ``database``, for every session of the catalog.

    Lines that are already loaded add nothing, so a second run changes nothing
    and a later one adds what has arrived since. Returns what another session
    finds: ``object_name``, ``object_type``, ``row_count`` and ``total_sales``
    of the six tables, the KPI view and the date-range function.
    """
    load_batch(spark, location, lines, "publish")
    create_warehouse(spark, database, location)
    create_kpi_objects(spark, database)
    for name in (*DIMENSION_NAMES, "fact_sales"):
        spark.catalog.refreshTable(f"{database}.{name}")
    return published_objects(spark.newSession(), database)


def published_objects(spark: SparkSession, database: str) -> DataFrame:
    """Rows and total sales of each object of a published warehouse; the function covers all order dates."""
    spark.sql(f"USE `{database}`")
    day = lambda edge: f"to_date(CAST({edge}(order_date_key) AS STRING), 'yyyyMMdd')"
    first, last = spark.sql(f"SELECT {day('min')}, {day('max')} FROM fact_sales").first()
    call = "kpi_by_date_range({}, {})".format(*(f"DATE '{d}'" if d else "CAST(NULL AS DATE)" for d in (first, last)))
    objects = [(name, "table", name, "NULL") for name in DIMENSION_NAMES]
    objects += [
        ("fact_sales", "table", "fact_sales", "sum(sales)"),
        ("kpi_category_year", "view", "kpi_category_year", "sum(total_sales)"),
        ("kpi_by_date_range", "function", call, "sum(total_sales)"),
    ]
    rows = [
        spark.sql(
            f"SELECT '{name}' AS object_name, '{kind}' AS object_type, count(1) AS row_count, "
            f"CAST({total} AS DECIMAL(20,4)) AS total_sales FROM {source}"
        )
        for name, kind, source, total in objects
    ]
    return reduce(DataFrame.unionAll, rows)
