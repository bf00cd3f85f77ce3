"""Approximate jobs stay within their stated error at sf0.01."""

from __future__ import annotations

import duckdb
import pytest

from ledgerline.plans.catalog import JOBS
from ledgerline.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM '{sf001}/order_lines.parquet'")
    return con


def test_distinct_customers_and_orders_within_five_percent(spark, sf001, duck):
    star = reference_sql("sales_detail").split("\nSELECT sales_key, order_id, order_date")[0]
    exact = {
        str(r[0]): (r[1], r[2])
        for r in duck.execute(
            star + "\nSELECT date_trunc('month', order_date)::DATE, count(DISTINCT customer_id), "
            "count(DISTINCT order_id) FROM f GROUP BY 1"
        ).fetchall()
    }
    got = {str(r.year_month): (r.customers_approx, r.orders_approx) for r in JOBS["approx_distinct_customers_by_month"](spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, (c, o) in exact.items():
        assert abs(got[month][0] - c) <= 0.05 * c and abs(got[month][1] - o) <= 0.05 * o


def test_approximate_quartiles_rank_error(spark, sf001, duck):
    unique = (
        "WITH u AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        "(PARTITION BY row_id ORDER BY received_at) AS rn FROM order_lines) WHERE rn = 1) "
    )
    for r in JOBS["approx_iqr_fences"](spark, sf001).collect():
        col = r.column_name
        n, below_q1, upto_q1, below_q3, upto_q3 = duck.execute(
            unique + f"SELECT count({col}), count(*) FILTER (WHERE {col} < {r.q1}), count(*) FILTER (WHERE {col} <= {r.q1}), "
            f"count(*) FILTER (WHERE {col} < {r.q3}), count(*) FILTER (WHERE {col} <= {r.q3}) FROM u"
        ).fetchone()
        tol = 0.001 * n + 1
        assert below_q1 - tol <= 0.25 * n <= upto_q1 + tol
        assert below_q3 - tol <= 0.75 * n <= upto_q3 + tol
        assert r.lower_fence == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))


def test_approximate_describe_matches_exact_moments(spark, sf001):
    exact = {r.statistic: r for r in JOBS["describe_numeric"](spark, sf001).collect()}
    approx = {r.statistic: r for r in JOBS["approx_describe_numeric"](spark, sf001).collect()}
    for stat in ("count", "mean", "std", "min", "max"):
        assert exact[stat] == approx[stat]
    assert approx["50%"].quantity == exact["50%"].quantity
