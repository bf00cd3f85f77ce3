"""Star-schema build and incremental load on hand-made batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import reports, warehouse
from ledgerline.operators.warehouse import (
    LoadError,
    assign_surrogate_keys,
    build_star,
    load_batch,
    load_batches,
    read_warehouse,
    star_view,
    write_warehouse,
)
from ledgerline.session import work_path
from tests.helpers import line, lines_df


def test_first_loaded_customer_name_kept(spark):
    rows = [
        line(row_id=1, batch_id="B2017-01"),
        line(row_id=2, batch_id="B2017-02", customer_name="Ana Changed", received_at=dt.datetime(2017, 4, 1)),
    ]
    wh = build_star(lines_df(spark, rows))
    dim = wh.dim_customer.collect()
    assert [(r.customer_key, r.customer_name) for r in dim] == [(1, "Ana Able")]


def test_new_customer_with_two_variants_fails(spark):
    rows = [line(row_id=1), line(row_id=2, segment="Corporate")]
    with pytest.raises(LoadError, match="AA-10001"):
        build_star(lines_df(spark, rows))


def test_product_with_two_names_has_two_rows_and_no_duplicate_facts(spark):
    rows = [line(row_id=1), line(row_id=2, product_name="Plain Paper, 2/Pack")]
    wh = build_star(lines_df(spark, rows))
    assert wh.dim_product.count() == 2
    assert wh.fact_sales.count() == 2
    assert star_view(wh).count() == 2


def test_date_keys_only_for_used_dates(spark):
    rows = [line(order_date=dt.date(2020, 12, 31), ship_date=dt.date(2021, 1, 2))]
    wh = build_star(lines_df(spark, rows))
    got = sorted((r.date_key, r.month_name, r.calendar_quarter) for r in wh.dim_date.collect())
    assert got == [(20201231, "December", 4), (20210102, "January", 1)]


def test_invalid_lines_are_not_loaded(spark):
    rows = [line(row_id=1), line(row_id=2, city=None), line(row_id=3, order_id="X" * 21)]
    wh = build_star(lines_df(spark, rows))
    assert [r.sales_key for r in wh.fact_sales.collect()] == [1]


def test_fact_is_earliest_received_valid_row(spark):
    rows = [
        line(row_id=7, sales=5, received_at=dt.datetime(2017, 3, 5), city=None),
        line(row_id=7, sales=6, received_at=dt.datetime(2017, 3, 6)),
        line(row_id=7, sales=9, received_at=dt.datetime(2017, 5, 6), batch_id="B2017-05"),
    ]
    wh = build_star(lines_df(spark, rows))
    assert [float(r.sales) for r in wh.fact_sales.collect()] == [6.0]


def test_distributed_numbering_equals_single_task_numbering(spark):
    df = spark.range(0, 5000).select(F.format_string("C-%05d", (F.col("id") * 7919) % 5000).alias("k"))
    single = {r.k: r.key for r in assign_surrogate_keys(df, "key", ["k"], 10).collect()}
    spread = {r.k: r.key for r in assign_surrogate_keys(df.repartition(13), "key", ["k"], 10, single_task_keys=0).collect()}
    assert single == spread
    assert sorted(single.values()) == list(range(11, 5011))
    assert [single[k] for k in sorted(single)] == list(range(11, 5011))


def test_incremental_load_is_idempotent_and_matches_one_shot(spark):
    rows = [
        line(row_id=1, batch_id="B2017-01", received_at=dt.datetime(2017, 1, 5)),
        line(row_id=2, batch_id="B2017-01", customer_id="BB-1", customer_name="Bo", received_at=dt.datetime(2017, 1, 6)),
        line(row_id=2, batch_id="B2017-02", sales=999, received_at=dt.datetime(2017, 2, 6)),
        line(row_id=3, batch_id="B2017-02", customer_id="AA-10001", customer_name="Renamed", ship_mode="same day",
             received_at=dt.datetime(2017, 2, 7)),
        line(row_id=4, batch_id="B2017-02", postal_code=None, received_at=dt.datetime(2017, 2, 8)),
    ]
    lines = lines_df(spark, rows)
    location = work_path(spark, "inc")
    load_batches(spark, location, lines)
    first = star_view(read_warehouse(spark, location)).collect()
    # Rerun every batch, ignoring the batch log: nothing is added.
    load_batches(spark, location, lines, skip_loaded=False)
    wh = read_warehouse(spark, location)
    assert star_view(wh).count() == len(first) == 3
    assert {r.sales_key: float(r.sales) for r in first}[2] == 100.0
    assert {r.customer_name for r in first} == {"Ana Able", "Bo"}
    assert spark.read.parquet(f"{location}/quarantine").count() == 1
    one_shot = write_warehouse(build_star(lines), work_path(spark, "one"))
    for name in ("dim_customer", "dim_product", "dim_location", "dim_ship_mode", "dim_date"):
        a = sorted(map(tuple, getattr(wh, name).collect()))
        b = sorted(map(tuple, getattr(one_shot, name).collect()))
        assert a == b, name


def test_restart_after_partial_batch_completes_without_doubling(spark):
    rows = [line(row_id=i, order_id=f"NR-2017-{i}", received_at=dt.datetime(2017, 3, 5, 0, i)) for i in range(1, 6)]
    lines = lines_df(spark, rows)
    location = work_path(spark, "restart")
    # A first run that stopped after the dimensions: simulate it by loading
    # a batch holding only part of the rows, then run the full batch.
    load_batch(spark, location, lines.where("row_id <= 2"), "B2017-03")
    load_batch(spark, location, lines, "B2017-03")
    load_batch(spark, location, lines, "B2017-03")
    wh = read_warehouse(spark, location)
    assert sorted(r.sales_key for r in wh.fact_sales.collect()) == [1, 2, 3, 4, 5]
    assert wh.dim_customer.count() == 1


def test_orphan_facts_counts_missing_parents(spark):
    rows = [line(row_id=1), line(row_id=2, ship_mode="First Class")]
    wh = build_star(lines_df(spark, rows))
    wh = write_warehouse(wh, work_path(spark, "orphans"))
    counts = {r.constraint_name: r.orphans for r in reports.orphan_facts(wh).collect()}
    assert set(counts.values()) == {0}
    missing = wh.dim_ship_mode.where("ship_mode = 'First Class'")
    broken = type(wh)(wh.dim_customer, wh.dim_product, wh.dim_location, wh.dim_ship_mode.subtract(missing), wh.dim_date, wh.fact_sales)
    counts = {r.constraint_name: r.orphans for r in reports.orphan_facts(broken).collect()}
    assert counts["fk_ship_mode"] == 1 and counts["fk_customer"] == 0


def test_create_warehouse_registers_tables_and_keeps_data(spark):
    from ledgerline.operators.catalog import create_warehouse

    location = work_path(spark, "catalog")
    write_warehouse(build_star(lines_df(spark, [line(row_id=1), line(row_id=2, order_id="O2")])), location)
    names = create_warehouse(spark, "retail_test", location)
    assert len(names) == 7
    assert spark.sql("SELECT count(*) AS n FROM retail_test.fact_sales").first().n == 2
    create_warehouse(spark, "retail_test", location)
    assert spark.table("retail_test.dim_customer").count() == 1


def test_load_into_bucketed_fact_table(spark):
    rows = [
        line(row_id=1, batch_id="B2017-01", received_at=dt.datetime(2017, 1, 5)),
        line(row_id=2, order_id="O2", batch_id="B2017-01", received_at=dt.datetime(2017, 1, 6)),
        line(row_id=2, order_id="O2", sales=5, batch_id="B2017-02", received_at=dt.datetime(2017, 2, 6)),
        line(row_id=3, order_id="O3", batch_id="B2017-02", received_at=dt.datetime(2017, 2, 7)),
    ]
    lines = lines_df(spark, rows)
    spark.sql("CREATE DATABASE IF NOT EXISTS bucket_test")
    location = work_path(spark, "bucketed")
    load_batches(spark, location, lines, fact_table="bucket_test.fact_sales")
    wh = load_batches(spark, location, lines, skip_loaded=False, fact_table="bucket_test.fact_sales")
    assert sorted((r.sales_key, float(r.sales)) for r in wh.fact_sales.collect()) == [(1, 100.0), (2, 100.0), (3, 100.0)]


def test_stored_key_check_does_not_shuffle_a_bucketed_table(spark):
    from ledgerline.functions.sizing import without_known_keys

    spark.sql("CREATE DATABASE IF NOT EXISTS bucket_plan")
    (
        spark.range(0, 1000).withColumnRenamed("id", "sales_key")
        .write.mode("overwrite").bucketBy(8, "sales_key").format("parquet").saveAsTable("bucket_plan.facts")
    )
    rows = spark.range(990, 1010).withColumnRenamed("id", "row_id")
    # Plan as for tables too large to broadcast.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        out = without_known_keys(rows, spark.table("bucket_plan.facts"), "row_id", "sales_key", limit=0)
        assert sorted(r.row_id for r in out.collect()) == list(range(1000, 1010))
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    final = plan.split("== Initial Plan ==")[0]
    assert "Bucketed: true" in final
    assert final.count("Exchange hashpartitioning") == 1


def test_fact_layout_sorted_by_date_key_within_year(spark, sf001):
    from pyspark.sql import Window

    from ledgerline.operators.warehouse import write_fact_layout
    from ledgerline.plans.context import loaded_warehouse

    path = work_path(spark, "layout")
    facts = loaded_warehouse(spark, sf001).fact_sales
    write_fact_layout(facts, path)
    back = spark.read.parquet(path)
    assert back.count() == facts.count()
    assert back.select("sales_key").distinct().count() == facts.count()
    # Within every written file the date keys ascend, and each file holds one year.
    per_file = back.withColumn("_file", F.input_file_name()).withColumn("_pos", F.monotonically_increasing_id())
    w = Window.partitionBy("_file").orderBy("_pos")
    steps = per_file.withColumn("_prev", F.lag("order_date_key").over(w))
    assert steps.where(F.col("_prev") > F.col("order_date_key")).count() == 0
    years = per_file.groupBy("_file").agg(F.countDistinct("order_year").alias("n"))
    assert years.where("n > 1").count() == 0
    assert all((r.order_date_key // 10000) == r.order_year for r in back.select("order_date_key", "order_year").distinct().collect())


def test_catalog_tables_show_a_year_loaded_later_and_sql_reads_the_kpis(spark):
    from ledgerline.operators.catalog import create_kpi_objects, create_warehouse

    rows = [
        line(row_id=1, batch_id="B2017-03"),
        line(row_id=2, order_id="O2", order_date=dt.date(2018, 1, 2), ship_date=dt.date(2018, 1, 3), batch_id="B2018-01"),
    ]
    lines = lines_df(spark, rows)
    location = work_path(spark, "growing")
    load_batches(spark, location, lines, ["B2017-03"])
    create_warehouse(spark, "growing_test", location)
    create_kpi_objects(spark, "growing_test")
    assert spark.table("growing_test.fact_sales").count() == 1
    wh = load_batches(spark, location, lines, database="growing_test")
    other = spark.newSession()
    assert other.table("growing_test.fact_sales").count() == 2
    view = other.table("growing_test.kpi_category_year")
    expected = reports.kpi_category_year(wh, view_name=None)
    assert sorted(map(tuple, view.collect())) == sorted(map(tuple, expected.select(*view.columns).collect()))
    other.sql("USE growing_test")
    called = other.sql("SELECT * FROM kpi_by_date_range(DATE '2017-01-01', DATE '2017-12-31')")
    assert tuple(called.first()) == tuple(reports.kpi_by_date_range(wh).select(*called.columns).first())


def test_reports_see_files_added_to_the_source(spark):
    from ledgerline.plans.warehouse_jobs import fact_layout_write, yearly_trend

    source = work_path(spark, "source")
    lines_df(spark, [line(row_id=1)]).write.parquet(f"{source}/order_lines.parquet")
    assert float(yearly_trend(spark, source).first().total_sales) == 100
    target = work_path(spark, "layout")
    fact_layout_write(spark, source, target).collect()
    lines_df(spark, [line(row_id=2, order_id="O2")]).write.mode("append").parquet(f"{source}/order_lines.parquet")
    assert float(yearly_trend(spark, source).first().total_sales) == 200
    fact_layout_write(spark, source, target).collect()
    assert sorted(r.sales_key for r in spark.read.parquet(target).collect()) == [1, 2]


def test_every_delivery_of_a_folder_loads_as_the_one_shot_build(spark, sf0001):
    from ledgerline.operators.warehouse import star_view
    from ledgerline.sources.tables import read_order_lines

    lines = read_order_lines(spark, sf0001)
    batches = [r.batch_id for r in lines.select("batch_id").distinct().orderBy("batch_id").limit(6).collect()]
    lines = lines.where(F.col("batch_id").isin(batches))
    loaded = star_view(load_batches(spark, work_path(spark, "all"), lines))
    built = star_view(write_warehouse(build_star(lines), work_path(spark, "built")))
    assert loaded.count() == built.count() > 0
    assert loaded.exceptAll(built).count() == 0


def test_deliveries_do_not_bring_stored_dimensions_to_the_driver(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "DELIVERY_BROADCAST_ROWS", 1)
    plans = []
    write = warehouse.write_fact_layout

    def watched(fact, *args, **more):
        plans.append(fact._jdf.queryExecution().optimizedPlan().toString())
        write(fact, *args, **more)

    monkeypatch.setattr(warehouse, "write_fact_layout", watched)
    later = dt.datetime(2017, 4, 5)
    first = [line(row_id=i, customer_id=f"C{i}", city=f"City {i}", product_id=f"P{i}") for i in (1, 2, 3)]
    second = [line(row_id=i, customer_id=f"C{i}", batch_id="B2017-04", received_at=later) for i in (3, 4, 4, 5)]
    wh = load_batches(spark, work_path(spark, "hashed"), lines_df(spark, first + second))
    assert "strategy=shuffle_hash" in plans[-1]
    loaded = {(r.sales_key, r.customer_id, r.city) for r in star_view(wh).collect()}
    assert loaded == {(1, "C1", "City 1"), (2, "C2", "City 2"), (3, "C3", "City 3"), (4, "C4", "Calburg"), (5, "C5", "Calburg")}
