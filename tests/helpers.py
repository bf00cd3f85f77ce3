"""Small helpers for building order lines by hand and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.columns import ORDER_LINE_SCHEMA

BASE_LINE = {
    "row_id": 1,
    "order_id": "NR-2017-1",
    "order_date": dt.date(2017, 3, 1),
    "ship_date": dt.date(2017, 3, 4),
    "ship_mode": "Standard Class",
    "customer_id": "AA-10001",
    "customer_name": "Ana Able",
    "segment": "Consumer",
    "country": "Norland",
    "city": "Calburg",
    "state": "Forara",
    "postal_code": "01234",
    "region": "East",
    "product_id": "OFF-PA-10000001",
    "category": "Office Supplies",
    "sub_category": "Paper",
    "product_name": "Plain Paper",
    "sales": Decimal("100.0000"),
    "quantity": 2,
    "discount": Decimal("0.00"),
    "profit": Decimal("10.0000"),
    "batch_id": "B2017-03",
    "received_at": dt.datetime(2017, 3, 5, 12, 0, 0),
}


def line(**changes) -> dict:
    row = dict(BASE_LINE)
    for key, value in changes.items():
        if key in ("sales", "profit") and value is not None and not isinstance(value, Decimal):
            value = Decimal(str(value)).quantize(Decimal("0.0001"))
        if key == "discount" and value is not None and not isinstance(value, Decimal):
            value = Decimal(str(value)).quantize(Decimal("0.01"))
        row[key] = value
    return row


def lines_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in ORDER_LINE_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], ORDER_LINE_SCHEMA)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return str(v)
    return v


def normalized(records) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same_rows(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    ra, rb = normalized(a), normalized(b)
    if len(ra) != len(rb):
        return False
    for x, y in zip(ra, rb):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif u != v:
                return False
    return True
