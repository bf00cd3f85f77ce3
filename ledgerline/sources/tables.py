"""Reading the delivered tables.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import BUSINESS_COLUMNS, DELIVERY_COLUMNS
from ledgerline.functions.sizing import BROADCAST_KEYS, has_at_most, mark_repeated, repeated_keys


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One delivered table of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


def read_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed order-line deliveries: 21 business columns plus batch and arrival time."""
    return read_table(spark, source_dir, "order_lines").select(*BUSINESS_COLUMNS, *DELIVERY_COLUMNS)


def first_received(
    lines: DataFrame, most_repeated: int = BROADCAST_KEYS, repeated: DataFrame | None = None
) -> DataFrame:
    """One row per ``row_id``: its earliest-received copy, every column unchanged.

    A first pass over the ids finds the repeated ones; only their rows are
    shuffled and compared (:func:`earliest_copies`), all others stay in the
    task that reads them. With more than ``most_repeated`` repeated ids, too
    many to broadcast, all rows are compared. ``repeated`` gives the distinct ids
    that may be repeated when they are known, which saves that pass.
    """
    if repeated is None:
        repeated = repeated_keys(lines, "row_id")
    if not has_at_most(repeated, most_repeated):
        return earliest_copies(lines)
    marked = mark_repeated(lines, F.broadcast(repeated), "row_id", "_repeated")
    once = marked.where(~F.col("_repeated")).drop("_repeated")
    return once.unionByName(earliest_copies(marked.where("_repeated").drop("_repeated")))


def earliest_copies(lines: DataFrame) -> DataFrame:
    """One row per ``row_id``: its earliest-received copy, every column unchanged.

    An aggregation keeps the minimum of a struct led by ``received_at``: one
    shuffle on ``row_id`` with map-side partial aggregation (a sort-based
    aggregate, since the buffer is a struct), never a whole key group in one
    task. Copies with the same row id and arrival time are identical; the
    remaining struct fields break any tie deterministically.
    """
    cols = [c for c in lines.columns if c not in ("row_id", "received_at")]
    picked = lines.groupBy("row_id").agg(
        F.min(F.struct("received_at", *cols)).alias("_first")
    )
    return picked.select("row_id", *[F.col(f"_first.{c}").alias(c) for c in cols], "_first.received_at").select(
        *lines.columns
    )
