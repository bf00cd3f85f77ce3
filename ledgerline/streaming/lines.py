"""Streaming reduction of order lines to one row per ``row_id`` and running aggregates.

``start_first_lines`` keeps, for each ``row_id``, its earliest-received row
(optionally only valid rows) in a table partitioned by ``_epoch``. Spark's
state store remembers the row ids seen so far, so a micro-batch looks up its
own ids and never reads what earlier ones stored. Within a micro-batch the
earliest copy wins; later micro-batches skip the id, which is right because
the stream arrives in ``received_at`` order. Aggregators receive each epoch's new rows
and store partial results per epoch; readers combine the partials, so the
result is current after every micro-batch and late rows land in their own
order month.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import ORDER_LINE_SCHEMA, is_valid_line
from ledgerline.functions.numeric import percent, round_ratio
from ledgerline.session import cut_lineage

EPOCH = "_epoch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Order-line files arriving under ``path`` as a stream (typed, no inference)."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.option("recursiveFileLookup", True).parquet(path)


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Replace the partition of ``epoch`` (idempotent under replay)."""
    (
        df.withColumn(EPOCH, F.lit(epoch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


@dataclass(frozen=True)
class Aggregator:
    """Stores per-epoch partial results of the new rows of each micro-batch."""

    name: str
    partial: Callable[[DataFrame], DataFrame]


def first_copies(stream: DataFrame) -> DataFrame:
    """The earliest copy of each row id among all that arrived, and whether its first copies are in this micro-batch.

    Emits the ids that a micro-batch touches. Every copy carries the time of
    its micro-batch, which Spark logs and repeats on a replay: an id is new
    when the earliest and the latest of these times are the same.
    """
    others = [c for c in stream.columns if c not in ("row_id", "received_at")]
    seen = stream.withColumn("_at", F.current_timestamp()).groupBy("row_id").agg(
        F.min(F.struct("received_at", *others)).alias("_first"), F.min("_at").alias("_since"), F.max("_at").alias("_until")
    )
    return seen.select("row_id", "_first.*", (F.col("_since") == F.col("_until")).alias("_new")).select(*stream.columns, "_new")


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which isn't bounded by the executors' memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def start_first_lines(
    stream: DataFrame,
    rows_path: str,
    checkpoint_path: str,
    valid_only: bool = False,
    aggregators: Sequence[tuple[Aggregator, str]] = (),
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the stream that stores each row id's earliest row (and partial aggregates).

    ``aggregators`` pairs an :class:`Aggregator` with the folder of its
    partials. With ``available_now`` the query processes what has arrived
    and stops; run it again to continue from the checkpoint.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        new = cut_lineage(batch.where("_new").drop("_new"))
        for agg, path in aggregators:
            _write_epoch(agg.partial(new), path, epoch)
        _write_epoch(new, rows_path, epoch)

    lines = first_copies(stream.where(is_valid_line()) if valid_only else stream)
    writer = lines.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint_path)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _state_on_disk(stream.sparkSession):
        return writer.start()


def stored_rows(spark: SparkSession, rows_path: str) -> DataFrame:
    """The deduplicated rows stored so far, without the epoch column."""
    return spark.read.parquet(rows_path).drop(EPOCH)


# ------------------------------------------------------------------ aggregates

MONTHLY_SALES = Aggregator(
    "monthly_sales",
    lambda new: new.groupBy(F.trunc("order_date", "month").alias("year_month")).agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines")
    ),
)


def monthly_sales_result(spark: SparkSession, partials_path: str) -> DataFrame:
    """Current sales and line count per order month from the stored partials."""
    return (
        spark.read.parquet(partials_path)
        .groupBy("year_month")
        .agg(F.sum("sales").cast("decimal(20,4)").alias("total_sales"), F.sum("lines").alias("lines"))
        .where(F.col("lines") > 0)
    )


KPI_SUMS = Aggregator(
    "kpi_sums",
    lambda new: new.groupBy("category", F.year("order_date").alias("calendar_year")).agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.sum("discount").alias("discount"),
        F.count(F.lit(1)).alias("lines"),
    ),
)

# Distinct orders cannot be summed across epochs: keep the (group, order) pairs.
KPI_ORDERS = Aggregator(
    "kpi_orders",
    lambda new: new.select("category", F.year("order_date").alias("calendar_year"), "order_id").distinct(),
)


def kpi_category_year_result(spark: SparkSession, sums_path: str, orders_path: str) -> DataFrame:
    """Current category-by-year KPIs from the stored partials."""
    sums = (
        spark.read.parquet(sums_path)
        .groupBy("category", "calendar_year")
        .agg(
            F.sum("units").cast("long").alias("total_units"),
            F.sum("sales").cast("decimal(20,4)").alias("total_sales"),
            F.sum("profit").cast("decimal(20,4)").alias("total_profit"),
            F.sum("discount").alias("_disc"),
            F.sum("lines").alias("_n"),
        )
    )
    orders = (
        spark.read.parquet(orders_path)
        .groupBy("category", "calendar_year")
        .agg(F.countDistinct("order_id").alias("total_orders"))
    )
    return sums.join(orders, ["category", "calendar_year"]).select(
        "category",
        "calendar_year",
        "total_orders",
        "total_units",
        "total_sales",
        "total_profit",
        percent("total_profit", "total_sales").alias("margin_pct"),
        round_ratio("_disc", "_n", 3).alias("avg_discount"),
    )
