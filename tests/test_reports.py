"""Report boundaries, ties and zero divisors on hand-made facts."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import reports
from ledgerline.operators.warehouse import build_star
from tests.helpers import line, lines_df


def _wh(spark, rows):
    return build_star(lines_df(spark, rows))


def test_profit_tier_boundaries(spark):
    profits = [-0.0001, 0, 20, 20.0001]
    rows = [line(row_id=i, profit=p) for i, p in enumerate(profits)]
    got = {r.profit_tier: r.num_order_lines for r in reports.profit_tiers_by_category(_wh(spark, rows)).collect()}
    assert got == {"Loss": 1, "Low Margin": 2, "Healthy Margin": 1}


def test_above_average_is_strict(spark):
    rows = [line(row_id=i, sales=s) for i, s in enumerate([1, 2, 3])]
    assert [float(r.sales) for r in reports.above_average_lines(_wh(spark, rows)).collect()] == [3.0]


def test_segment_with_one_customer_has_no_row(spark):
    rows = [line(row_id=1), line(row_id=2, customer_id="BB-1", segment="Corporate")]
    assert reports.customers_above_segment_average(_wh(spark, rows)).count() == 0


def test_top_months_keeps_ties(spark):
    rows = [line(row_id=m, order_date=dt.date(2017, m, 1), sales=100 if m <= 6 else m) for m in range(1, 13)]
    assert reports.top_months(_wh(spark, rows)).count() == 6


def test_top_customers_cut_ties_by_id(spark):
    rows = [line(row_id=i, customer_id=f"C-{i:02d}", customer_name=f"N{i}") for i in range(12)]
    got = reports.top_customers(_wh(spark, rows)).collect()
    assert [r.customer_id for r in got] == [f"C-{i:02d}" for i in range(10)]
    assert {r.spend_rank for r in got} == {1}


def test_thin_margin_uses_unrounded_margin(spark):
    rows = [line(row_id=1, sales=1000, profit=99.99)]
    r = reports.subcategory_margins(_wh(spark, rows)).first()
    assert (r.margin_pct, r.margin_tier) == (10.0, "Thin Margin")


def test_monthly_growth_previous_row_and_zero(spark):
    data = [(1, 100), (3, 150), (4, 0), (5, 50)]
    rows = [line(row_id=m, order_date=dt.date(2017, m, 1), sales=s) for m, s in data]
    got = [r.mom_growth_pct for r in reports.monthly_growth(_wh(spark, rows)).collect()]
    assert got == [None, 50.0, -100.0, None]


def test_customer_without_facts(spark):
    wh = _wh(spark, [line(row_id=1)])
    extra = spark.createDataFrame([(2, "ZZ-1", "Zed", "Consumer")], wh.dim_customer.schema)
    wh = type(wh)(wh.dim_customer.unionByName(extra), wh.dim_product, wh.dim_location, wh.dim_ship_mode, wh.dim_date, wh.fact_sales)
    counts = {r.customer_id: r.order_count for r in reports.customer_order_counts(wh).collect()}
    assert counts == {"AA-10001": 1, "ZZ-1": 0}
    assert {r.customer_type: r.num_customers for r in reports.repeat_customers(wh).collect()} == {"One-Time Customer": 1}


def test_date_range_bounds_and_empty_range(spark):
    rows = [line(row_id=1, order_date=dt.date(2017, 1, 1)), line(row_id=2, order_id="O2", order_date=dt.date(2017, 12, 31))]
    wh = _wh(spark, rows)
    full = reports.kpi_by_date_range(wh, "2017-01-01", "2017-12-31").first()
    assert full.total_orders == 2 and float(full.total_sales) == 200.0
    empty = reports.kpi_by_date_range(wh, "2018-01-01", "2018-12-31").first()
    assert (empty.total_orders, empty.total_customers, empty.total_sales, empty.margin_pct) == (0, 0, None, None)


def test_zero_sales_margin_is_null(spark):
    rows = [line(row_id=1, sales=0, profit=-5)]
    r = reports.kpi_category_year(_wh(spark, rows), view_name=None).first()
    assert r.margin_pct is None


def test_rounding_half_away_from_zero(spark):
    # discounts 0.10, 0.10, 0.10 and 0.15 average 0.1125, which rounds to 0.113
    rows = [line(row_id=i, discount=d) for i, d in enumerate([0.10, 0.10, 0.10, 0.15])]
    r = reports.discount_by_outcome(_wh(spark, rows)).first()
    assert r.avg_discount == 0.113


def test_top_products_per_category_plan_limits_before_shuffle(spark, sf001):
    from ledgerline.plans.context import loaded_warehouse

    plan = reports.top_products_per_category(loaded_warehouse(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_date_range_prunes_year_partitions(spark, sf001):
    from ledgerline.plans.context import loaded_warehouse

    df = reports.kpi_by_date_range(loaded_warehouse(spark, sf001), "2017-01-01", "2017-03-31")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan and "(order_year#" in plan
    assert "PushedFilters: [IsNotNull(order_date_key), GreaterThanOrEqual(order_date_key,20170101)" in plan


def test_reports_run_without_python(spark, sf001):
    from ledgerline.plans.context import loaded_warehouse

    wh = loaded_warehouse(spark, sf001)
    for df in (reports.customer_summary(wh), reports.kpi_category_year(wh, None), reports.monthly_growth(wh)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "name, key, descending",
    [
        ("profit_by_region_category", lambda r: r.total_profit, True),
        ("customer_order_counts", lambda r: r.order_count, True),
        ("top_months", lambda r: r.sales_rank, False),
        ("segment_summary", lambda r: r.total_sales, True),
        ("yearly_trend", lambda r: r.calendar_year, False),
        ("monthly_growth", lambda r: (r.calendar_year, dt.datetime.strptime(r.month_name, "%B").month), False),
        ("profit_tiers_by_category", lambda r: (r.category, r.profit_tier), False),
        ("subcategory_margins", lambda r: r.margin_pct, False),
        ("monthly_sales", lambda r: r.year_month, False),
        ("profit_by_discount", lambda r: r.discount, False),
        ("subcategory_profit", lambda r: r.total_profit, False),
    ],
)
def test_reports_come_back_in_their_order(spark, sf001, name, key, descending):
    from ledgerline.plans.catalog import JOBS

    keys = [key(r) for r in JOBS[name](spark, sf001).collect()]
    assert keys == sorted(keys, reverse=descending)
