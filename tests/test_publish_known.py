"""The published database, and sales as they were known after each delivery."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.operators.audit import sales_as_known
from ledgerline.operators.catalog import publish_warehouse
from ledgerline.operators.prep import iqr_fences
from ledgerline.session import work_path
from tests.helpers import line, lines_df


def test_published_warehouse_keeps_rows_and_grows(spark):
    location = work_path(spark, "published")
    rows = [
        line(row_id=1, sales=10, quantity=1),
        line(row_id=2, order_id="O2", sales=5, category="Furniture", order_date=dt.date(2018, 1, 2)),
        line(row_id=3, city=None),
    ]
    first = {r.object_name: tuple(r)[1:] for r in publish_warehouse(spark, "publish_test", location, lines_df(spark, rows)).collect()}
    total = Decimal("15.0000")
    assert first == {
        "dim_customer": ("table", 1, None), "dim_product": ("table", 2, None), "dim_location": ("table", 1, None),
        "dim_ship_mode": ("table", 1, None), "dim_date": ("table", 3, None), "fact_sales": ("table", 2, total),
        "kpi_category_year": ("view", 2, total), "kpi_by_date_range": ("function", 1, total),
    }
    again = {r.object_name: tuple(r)[1:] for r in publish_warehouse(spark, "publish_test", location, lines_df(spark, rows)).collect()}
    assert again == first
    rows.append(line(row_id=4, order_id="O4", sales=1, order_date=dt.date(2019, 5, 1), batch_id="B2019-05"))
    grown = {r.object_name: tuple(r)[1:] for r in publish_warehouse(spark, "publish_test", location, lines_df(spark, rows)).collect()}
    assert grown["fact_sales"] == ("table", 3, Decimal("16.0000")) and grown["kpi_by_date_range"][2] == Decimal("16.0000")


def test_nothing_to_publish_gives_empty_objects(spark):
    found = publish_warehouse(spark, "empty_test", work_path(spark, "nothing"), lines_df(spark, [])).collect()
    assert {(r.object_name, r.row_count, r.total_sales) for r in found if r.row_count} == {("kpi_by_date_range", 1, None)}
    assert len(found) == 8


def test_later_versions_change_what_was_known(spark):
    at = lambda day: dt.datetime(2017, 3, day)
    rows = [
        line(row_id=1, sales=10, batch_id="B1", received_at=at(1)),
        line(row_id=2, sales=5, batch_id="B1", received_at=at(1)),
        line(row_id=1, sales=99, city=None, batch_id="B2", received_at=at(2)),  # invalid: changes nothing
        line(row_id=2, sales=6, batch_id="B3", received_at=at(3)),
        line(row_id=2, sales=7, order_date=dt.date(2017, 4, 1), batch_id="B3", received_at=at(4)),
        line(row_id=1, sales=1, order_date=dt.date(2017, 4, 9), batch_id="B4", received_at=at(5)),
    ]
    found = sorted((r.batch_id, str(r.year_month), r.known_lines, float(r.known_sales)) for r in sales_as_known(lines_df(spark, rows)).collect())
    assert found == [
        ("B1", "2017-03-01", 2, 15.0), ("B2", "2017-03-01", 2, 15.0),
        ("B3", "2017-03-01", 1, 10.0), ("B3", "2017-04-01", 1, 7.0), ("B4", "2017-04-01", 2, 8.0),
    ]
    assert sales_as_known(lines_df(spark, [])).isEmpty()


def test_columns_without_values_have_null_fences(spark):
    lines = lines_df(spark, [line(sales=None), line(row_id=2, sales=None)])
    for exact in (True, False):
        found = {r.column_name: r.lower_fence for r in iqr_fences(lines, ["sales", "profit"], exact=exact).collect()}
        assert found == {"sales": None, "profit": 10}
