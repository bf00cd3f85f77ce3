"""KPIs merged from stored days, and the fact layout for filters on several keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import reports
from ledgerline.operators.fact_clusters import CLUSTER_KEYS, file_ranges, write_clustered_facts, z_position
from ledgerline.operators.period_kpis import kpi_of_days, kpi_trailing_months, write_daily_kpis
from ledgerline.operators.warehouse import build_star
from ledgerline.plans.context import loaded_warehouse
from ledgerline.session import work_path
from tests.helpers import line, lines_df


@pytest.fixture(scope="module")
def days(spark, sf0001):
    return write_daily_kpis(loaded_warehouse(spark, sf0001), work_path(spark, "days"))


@pytest.mark.parametrize("period", [("2017-01-01", "2017-12-31"), ("2016-02-28", "2018-03-01"), ("2018-05-05", "2018-05-05"), ("1990-01-01", "1990-12-31")])
def test_merged_days_equal_the_scan_of_the_facts(spark, sf0001, days, period):
    scanned = reports.kpi_by_date_range(loaded_warehouse(spark, sf0001), *period)
    merged = kpi_of_days(days, *period)
    assert merged.columns == scanned.columns
    assert merged.collect() == scanned.collect()


def test_an_order_over_several_days_counts_once(spark):
    rows = [line(row_id=1), line(row_id=2, order_date=dt.date(2017, 3, 2)), line(row_id=3, order_id="O2", order_date=dt.date(2017, 6, 1))]
    daily = write_daily_kpis(build_star(lines_df(spark, rows)), work_path(spark, "days"))
    row = kpi_of_days(daily, "2017-03-01", "2017-03-31").first()
    assert (row.total_orders, row.total_customers, float(row.total_sales)) == (1, 1, 200)
    trailing = kpi_trailing_months(daily, 2).orderBy("period_end").collect()
    assert [(r.period_end.month, r.total_orders, r.total_customers) for r in trailing] == [(3, 1, 1), (4, 1, 1), (5, 0, 0), (6, 1, 1)]
    assert trailing[2].total_sales is None


def test_bits_of_the_ranges_interleave(spark):
    row = spark.range(1).select(z_position([F.lit(0b10), F.lit(0b11), F.lit(0b01)], 2).alias("z")).first()
    assert row.z == 0b110011


def test_a_value_of_any_key_lies_in_few_files(spark, sf001):
    facts = loaded_warehouse(spark, sf001).fact_sales
    stored = write_clustered_facts(facts, work_path(spark, "clusters"), rows_per_file=facts.count() // 128)
    assert stored.select(*facts.columns).exceptAll(facts).count() == 0
    assert stored.count() == facts.count()
    files = file_ranges(stored).collect()
    assert len(files) > 100
    for key in CLUSTER_KEYS:
        values = [r[0] for r in facts.select(key).distinct().orderBy(F.xxhash64(key)).limit(50).collect()]
        opened = sum(f[f"min_{key}"] <= v <= f[f"max_{key}"] for f in files for v in values)
        assert opened / len(files) / len(values) < 0.5, key


def test_equal_and_missing_keys_are_laid_out(spark):
    rows = [line(row_id=i) for i in range(20)]
    facts = build_star(lines_df(spark, rows)).fact_sales
    assert write_clustered_facts(facts, work_path(spark, "equal"), rows_per_file=5).count() == 20
    assert write_clustered_facts(facts.where("sales_key < 0"), work_path(spark, "none")).count() == 0
