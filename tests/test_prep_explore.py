"""Preparation and exploration operators against pandas expressions and hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerline.functions.quantiles import approx_quantiles, exact_quantiles
from ledgerline.operators import explore, prep


def _frame(spark, values, name="v", dtype="decimal(10,4)"):
    rows = [(None if v is None else Decimal(str(v)),) for v in values]
    return spark.createDataFrame(rows, f"{name} {dtype}")


def test_iqr_fences_example(spark):
    df = _frame(spark, [1, 2, 3, 4, 100, None])
    r = prep.iqr_fences(df, ["v"]).first()
    assert (float(r.lower_fence), float(r.upper_fence)) == (-1.0, 7.0)
    capped = prep.cap_outliers_iqr(df, ["v"]).collect()
    assert sorted((float(x.v) if x.v is not None else None) for x in capped if x.v is not None) == [1, 2, 3, 4, 7]
    assert sum(1 for x in capped if x.v is None) == 1


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_pandas(spark, seed):
    rng = np.random.default_rng(seed)
    groups = rng.integers(0, 4, 3000)
    values = np.round(rng.lognormal(3, 1, 3000), 4)
    values[rng.integers(0, 3000, 20)] = values[0]  # repeated values
    pdf = pd.DataFrame({"g": groups.astype(int), "v": values})
    df = spark.createDataFrame(pdf)
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, "v", ["0.25", "0.5", "0.75"], ["g"]).collect()}
    for g, part in pdf.groupby("g"):
        expected = part["v"].quantile([0.25, 0.5, 0.75]).tolist()
        assert np.allclose(got[g], expected, rtol=1e-12)


def test_exact_quantiles_with_tiny_accuracy_still_exact(spark):
    df = spark.range(0, 1001).select((F.col("id") * 3 % 1001).cast("decimal(10,4)").alias("v"))
    r = exact_quantiles(df, "v", ["0.33", "0.66"], accuracy=10).first()
    assert (float(r.q0), float(r.q1)) == (330.0, 660.0)


def test_remove_outliers_order_matters(spark):
    rows = [(1, 1), (2, 2), (3, 3), (4, 12), (100, 9)]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in rows], "a decimal(10,4), b decimal(10,4)")
    assert prep.remove_outliers_iqr(df, ["a", "b"]).count() == 3
    assert prep.remove_outliers_iqr(df, ["b", "a"]).count() == 4


def test_profit_margin_zero_cases(spark):
    df = spark.createDataFrame(
        [(Decimal(5), Decimal(0)), (Decimal(0), Decimal(0)), (None, Decimal(5))], "profit decimal(10,4), sales decimal(10,4)"
    )
    assert [r.profit_margin for r in prep.add_profit_margin(df).collect()] == [0.0, 0.0, 0.0]


def test_sales_tiers(spark):
    df = _frame(spark, list(range(101)), "sales")
    got = prep.add_quantile_tiers(df, "sales").groupBy("sales_tier").count().collect()
    assert {r.sales_tier: r["count"] for r in got} == {"Low": 34, "Medium": 33, "High": 34}


def test_sales_tiers_equal_edges_fail(spark):
    df = _frame(spark, [5] * 10, "sales")
    with pytest.raises(PySparkException):
        prep.add_quantile_tiers(df, "sales").collect()


def test_kpi_summary_formats(spark):
    df = spark.createDataFrame(
        [("O1", Decimal("1000.00"), Decimal("-1234.50"), 3, 2), ("O2", Decimal("234.567"), Decimal("0"), 1234, 5)],
        "order_id string, sales decimal(18,7), profit decimal(18,7), quantity int, shipping_days int",
    )
    got = dict(explore.kpi_summary(df).collect())
    assert got["Total Profit"] == "$-1,234.50"
    assert got["Total Revenue"] == "$1,234.57"
    assert got["Units Sold"] == "1,237"
    assert got["Total Orders"] == "2"
    assert got["Avg Shipping Time"] == "3.5 Days"
    assert got["Overall Profit Margin"] == "-99.99%"


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    m = {r.measure: r for r in explore.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert m["a"].c is None and m["c"].c is None
    assert m["a"].a == pytest.approx(1.0)
    assert m["a"].b == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1])


def test_region_mean_margin_is_mean_of_ratios(spark):
    df = spark.createDataFrame([("East", 0.1), ("East", 0.5)], "region string, profit_margin double")
    assert explore.region_mean_margin(df).first().mean_profit_margin == pytest.approx(0.3)


def test_describe_numeric_matches_pandas(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"x": rng.normal(10, 3, 500), "y": rng.integers(-5, 50, 500).astype(float)})
    pdf.loc[3, "x"] = np.nan
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    got = {r.statistic: (r.x, r.y) for r in explore.describe_numeric(df, ["x", "y"]).collect()}
    want = pdf.describe().round(2)
    for stat in ("count", "mean", "std", "min", "25%", "50%", "75%", "max"):
        assert got[stat] == pytest.approx((want.loc[stat, "x"], want.loc[stat, "y"]), abs=0.0100001)


def test_sales_tier_counts_show_empty_tiers(spark):
    df = spark.createDataFrame([("Low",), ("Low",), (None,)], "sales_tier string")
    assert [(r.sales_tier, r.lines) for r in explore.sales_tier_counts(df).collect()] == [("Low", 2), ("Medium", 0), ("High", 0)]


def test_approx_quantiles_rank_error(spark):
    df = spark.range(0, 20000).select(F.col("id").cast("double").alias("v"))
    r = approx_quantiles(df, "v", [0.25, 0.75]).first()
    assert abs(r.q0 - 0.25 * 20000) <= 20 and abs(r.q1 - 0.75 * 20000) <= 20


def test_narrow_types(spark):
    df = spark.createDataFrame([(1, 300, 2**40, 0.5), (2, -3, 1, 0.25)], "a int, b int, c bigint, d double")
    plan, narrowed = prep.narrow_types(df)
    assert {r.column_name: r.to_type for r in plan.collect()} == {"a": "tinyint", "b": "smallint", "c": "bigint", "d": "float"}
    assert [f.dataType.simpleString() for f in narrowed.schema.fields] == ["tinyint", "smallint", "bigint", "float"]


def test_date_features_keep_negative_durations(spark):
    df = spark.createDataFrame([(dt.date(2017, 3, 5), dt.date(2017, 3, 3))], "order_date date, ship_date date")
    r = prep.add_date_features(df).first()
    assert (r.shipping_days, r.order_month, r.order_year, r.year_month) == (-2, 3, 2017, dt.date(2017, 3, 1))


def test_exact_quantiles_with_narrow_slices(spark, monkeypatch):
    import ledgerline.functions.quantiles as q

    monkeypatch.setattr(q, "SLICE_ROWS", 50)
    rng = np.random.default_rng(11)
    values = np.round(rng.normal(0, 100, 20000), 4)
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    r = q.exact_quantiles(df, "v", ["0.1", "0.5", "0.9"]).first()
    assert np.allclose([r.q0, r.q1, r.q2], np.quantile(values, [0.1, 0.5, 0.9]), rtol=1e-12)


def test_exploration_report_writes_every_table(spark, sf001):
    from ledgerline.plans.exploration_jobs import EXPLORATION_REPORTS, exploration_report

    got = {r.report: r.rows for r in exploration_report(spark, sf001).collect()}
    assert set(got) == set(EXPLORATION_REPORTS)
    assert got["kpi_summary"] == 6 and got["describe_numeric"] == 8 and got["sales_tier_counts"] == 3
    assert all(n > 0 for n in got.values())
