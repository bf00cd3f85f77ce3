"""The order-line data model: column names, types and staging text limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 21 staging columns of an order line, in delivery (CSV) order.
BUSINESS_COLUMNS: tuple[str, ...] = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
)

# Delivery stamps carried by the typed order-line table.
DELIVERY_COLUMNS: tuple[str, ...] = ("batch_id", "received_at")

# Staging declarations: the largest number of characters each text column may hold.
TEXT_LIMITS: dict[str, int] = {
    "order_id": 20,
    "ship_mode": 30,
    "customer_id": 20,
    "customer_name": 100,
    "segment": 30,
    "country": 50,
    "city": 50,
    "state": 50,
    "postal_code": 10,
    "region": 20,
    "product_id": 30,
    "category": 30,
    "sub_category": 30,
    "product_name": 255,
}

SALES_TYPE = T.DecimalType(10, 4)
PROFIT_TYPE = T.DecimalType(10, 4)
DISCOUNT_TYPE = T.DecimalType(4, 2)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", SALES_TYPE),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", DISCOUNT_TYPE),
        T.StructField("profit", PROFIT_TYPE),
    ]
)

ORDER_LINE_SCHEMA = T.StructType(
    list(STAGING_SCHEMA.fields)
    + [
        T.StructField("batch_id", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Natural keys of the dimensions, as the warehouse compares them.
CUSTOMER_ATTRS = ("customer_id", "customer_name", "segment")
PRODUCT_KEY = ("product_id", "product_name", "category", "sub_category")
LOCATION_KEY = ("city", "state", "postal_code", "region", "country")
SHIP_MODE_KEY = ("ship_mode",)


def is_valid_line(columns: tuple[str, ...] = BUSINESS_COLUMNS) -> Column:
    """True when every business column is present and every text fits its limit.

    Length is counted in Unicode code points, spaces included, which is what
    Spark's ``char_length`` returns for strings.
    """
    present = [f"`{name}` IS NOT NULL" for name in columns]
    fits = [f"char_length(`{name}`) <= {TEXT_LIMITS[name]}" for name in columns if name in TEXT_LIMITS]
    return F.expr(" AND ".join(present + fits))


def invalid_reason() -> Column:
    """The first rule a line breaks, as text, or null for a valid line."""
    missing = [f"WHEN `{name}` IS NULL THEN 'not_null:{name}'" for name in BUSINESS_COLUMNS]
    too_long = [f"WHEN char_length(`{name}`) > {limit} THEN 'max_length:{name}'" for name, limit in TEXT_LIMITS.items()]
    return F.expr(f"CASE {' '.join(missing + too_long)} END")
