"""Stream jobs on hand-made arrivals: earliest copy wins, restarts and replays add nothing twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from ledgerline.operators.warehouse import read_warehouse, star_view
from ledgerline.session import work_path
from ledgerline.streaming import lines as sl
from ledgerline.streaming.warehouse import start_warehouse_stream
from tests.helpers import line, lines_df


def _arrive(spark, landing, group, rows):
    lines_df(spark, rows).write.mode("overwrite").parquet(f"{landing}/arrival={group}")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_first_lines_and_monthly_partials_across_restarts(spark):
    base = work_path(spark, "stream_test")
    landing, rows_path, ckpt, partials = f"{base}/in", f"{base}/rows", f"{base}/ckpt", f"{base}/monthly"
    _arrive(spark, landing, 0, [
        line(row_id=1, sales=10, received_at=dt.datetime(2017, 3, 5, 9)),
        line(row_id=1, sales=11, received_at=dt.datetime(2017, 3, 5, 8)),
        line(row_id=2, sales=5, city=None, received_at=dt.datetime(2017, 3, 5, 10)),
    ])
    run = lambda: _run(sl.start_first_lines(sl.read_line_stream(spark, landing), rows_path, ckpt, valid_only=True,
                                            aggregators=[(sl.MONTHLY_SALES, partials)]))
    run()
    _arrive(spark, landing, 1, [
        line(row_id=1, sales=99, batch_id="B2017-06", received_at=dt.datetime(2017, 6, 1)),
        line(row_id=2, sales=6, batch_id="B2017-06", received_at=dt.datetime(2017, 6, 2)),
        line(row_id=3, sales=7, order_date=dt.date(2016, 1, 9), batch_id="B2017-06", received_at=dt.datetime(2017, 6, 3)),
    ])
    run()
    run()  # nothing new has arrived: no change
    got = {r.row_id: float(r.sales) for r in sl.stored_rows(spark, rows_path).collect()}
    assert got == {1: 11.0, 2: 6.0, 3: 7.0}
    monthly = {str(r.year_month): (float(r.total_sales), r.lines) for r in sl.monthly_sales_result(spark, partials).collect()}
    assert monthly == {"2017-03-01": (17.0, 2), "2016-01-01": (7.0, 1)}


def test_micro_batch_that_failed_is_replayed_once(spark):
    base = work_path(spark, "replay")
    landing, rows_path, ckpt = f"{base}/in", f"{base}/rows", f"{base}/ckpt"
    start = lambda *more: sl.start_first_lines(sl.read_line_stream(spark, landing), rows_path, ckpt, aggregators=more)
    _arrive(spark, landing, 0, [line(row_id=1), line(row_id=2, order_id="O2")])
    _run(start())
    _arrive(spark, landing, 1, [
        line(row_id=2, sales=50, received_at=dt.datetime(2017, 9, 1)),
        line(row_id=3, order_id="O3", received_at=dt.datetime(2017, 9, 2)),
    ])

    def fail(new):
        raise RuntimeError("made up for the test")

    with pytest.raises(StreamingQueryException):
        start((sl.Aggregator("failing", fail), f"{base}/none")).awaitTermination()
    for _ in range(2):
        _run(start())
        stored = sorted((r.row_id, float(r.sales)) for r in sl.stored_rows(spark, rows_path).collect())
        assert stored == [(1, 100.0), (2, 100.0), (3, 100.0)]


def test_micro_batch_reads_no_stored_rows(spark):
    base = work_path(spark, "own_rows")
    landing, rows_path, ckpt = f"{base}/in", f"{base}/rows", f"{base}/ckpt"
    for group in range(2):
        _arrive(spark, landing, group, [line(row_id=group)])
        query = sl.start_first_lines(sl.read_line_stream(spark, landing), rows_path, ckpt)
        _run(query)
    state = query.lastProgress.stateOperators[0]
    assert (state.numRowsTotal, state.numRowsUpdated) == (2, 1)
    assert query.lastProgress.numInputRows == 1


def test_stream_warehouse_keeps_earliest_customer_variant(spark):
    base = work_path(spark, "stream_wh")
    landing, location, ckpt = f"{base}/in", f"{base}/wh", f"{base}/ckpt"
    _arrive(spark, landing, 0, [
        line(row_id=1, customer_name="Late Name", received_at=dt.datetime(2017, 3, 6)),
        line(row_id=2, order_id="O2", customer_name="Early Name", received_at=dt.datetime(2017, 3, 5)),
    ])
    _run(start_warehouse_stream(sl.read_line_stream(spark, landing), location, ckpt))
    _arrive(spark, landing, 1, [line(row_id=3, order_id="O3", customer_name="Other", batch_id="B2017-04",
                                     received_at=dt.datetime(2017, 4, 1))])
    _run(start_warehouse_stream(sl.read_line_stream(spark, landing), location, ckpt))
    facts = star_view(read_warehouse(spark, location)).collect()
    assert sorted(r.sales_key for r in facts) == [1, 2, 3]
    assert {r.customer_name for r in facts} == {"Early Name"}
