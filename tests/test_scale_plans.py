"""Plan properties that matter at scale, checked on the smallest tables."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.functions.columns import is_valid_line
from ledgerline.operators import warehouse
from ledgerline.operators.prep import prepare_orders
from ledgerline.operators.quality import duplicate_keys
from ledgerline.operators.warehouse import first_seen_keys
from ledgerline.plans.catalog import JOBS
from ledgerline.session import cut_lineage
from ledgerline.sources.tables import first_received, read_order_lines
from tests.helpers import line, lines_df, same_rows

# The batch-by-batch load is many small jobs; its plans are the same operators as the others.
SKIP = {"warehouse_incremental_load", "exploration_report"}


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - SKIP))
def test_no_pairwise_joins(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_first_seen_keys_is_one_hash_aggregation(spark, sf0001):
    plan = _plan(first_seen_keys(read_order_lines(spark, sf0001).where(is_valid_line())))
    final = plan.split("== Initial Plan ==")[0]
    assert "Expand" in final
    assert "HashAggregate" in final and "SortAggregate" not in final


def _repeated_lines(spark):
    later = dt.datetime(2017, 4, 1)
    rows = [line(row_id=1, sales=5), line(row_id=1, sales=7, received_at=later), line(row_id=2), line(row_id=3)]
    rows += [line(row_id=None, order_id="A"), line(row_id=None, order_id="B", received_at=later)]
    return cut_lineage(lines_df(spark, rows))


def test_only_lines_of_repeated_ids_are_compared(spark):
    lines = _repeated_lines(spark)
    first = first_received(lines)
    assert "Union" in _plan(first)
    assert {(r.row_id, r.order_id, int(r.sales)) for r in first.collect()} == {
        (1, "NR-2017-1", 5), (2, "NR-2017-1", 100), (3, "NR-2017-1", 100), (None, "A", 100)
    }
    assert same_rows(first.collect(), first_received(lines, most_repeated=0).collect())


def test_stored_lines_are_prepared_without_another_copy(spark):
    lines = cut_lineage(lines_df(spark, [line(row_id=i, sales=i, profit=i) for i in range(1, 9)]))
    assert prepare_orders(lines, deduplicate=False).inputFiles() == lines.inputFiles()


def test_facts_are_not_sorted_to_look_up_keys(spark):
    lines = _repeated_lines(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        star = warehouse.build_star(lines)
        assert "SortMergeJoin" not in _plan(star.fact_sales)
        large = [warehouse.lookup_side(d, limit=0) for d in (star.dim_customer, star.dim_product, star.dim_location, star.dim_ship_mode)]
        facts = warehouse.resolve_fact(first_received(lines.where(is_valid_line())), *large)
        assert "SortMergeJoin" not in _plan(facts)
        assert same_rows(facts.collect(), star.fact_sales.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_customers_are_aggregated_once(spark, monkeypatch):
    numbered = {}
    assign = warehouse.assign_surrogate_keys

    def watched(rows, key_col, *args, **more):
        numbered[key_col] = rows._jdf.queryExecution().executedPlan().toString()
        return assign(rows, key_col, *args, **more)

    monkeypatch.setattr(warehouse, "assign_surrogate_keys", watched)
    warehouse.build_star(_repeated_lines(spark))
    assert "Aggregate" not in numbered["customer_key"]


def test_duplicate_keys_shuffles_only_repeated_rows(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = duplicate_keys(_repeated_lines(spark))
        assert "SortMergeJoin" not in _plan(found)
        assert {tuple(r) for r in found.collect()} == {(1, 2, 2, 1), (None, 2, 2, 1)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
