"""Built inputs shared by many jobs: the loaded warehouse and the prepared lines.

Building the star schema or the prepared exploration lines is the heavy
part of most jobs. Each is built once per application and state of the
source files (a new or changed file gives a new build), written to the session's shared checkpoint folder, and read back; later
jobs in the same application reuse the stored tables. Only DataFrame
handles are kept here, never data.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar, cast

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.prep import prepare_orders
from ledgerline.operators.warehouse import Warehouse, build_star, write_warehouse
from ledgerline.session import cut_lineage, work_path
from ledgerline.sources.tables import first_received, read_order_lines, table_path

T = TypeVar("T")
_BUILT: dict[tuple[str, ...], object] = {}


def source_version(spark: SparkSession, source_dir: str) -> str:
    """A digest of the names, sizes and times of the order-line files; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(source_dir, "order_lines"))
    each = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(F.count(F.lit(1)).alias("files"), F.bit_xor(each).alias("digest")).first()
    return f"{found.files}-{found.digest}"


def _memo(spark: SparkSession, source_dir: str, what: str, build: Callable[[], T]) -> T:
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), source_version(spark, source_dir), what)
    if key not in _BUILT:
        _BUILT[key] = build()
    return cast(T, _BUILT[key])


def loaded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The star schema loaded from every batch of the folder's order lines."""

    def build() -> Warehouse:
        lines = read_order_lines(spark, source_dir)
        return write_warehouse(build_star(lines), work_path(spark, "warehouse"))

    return _memo(spark, source_dir, "warehouse", build)


def unique_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One order line per row id (its earliest-received copy), stored once for reuse."""

    def build() -> DataFrame:
        return cut_lineage(first_received(read_order_lines(spark, source_dir)), "unique_lines")

    return _memo(spark, source_dir, "unique", build)


def prepared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exploration track's prepared order lines, stored once for reuse."""

    def build() -> DataFrame:
        prepared = prepare_orders(unique_lines(spark, source_dir), deduplicate=False)
        return cut_lineage(prepared, "prepared_lines")

    return _memo(spark, source_dir, "prepared", build)


def forget(spark: SparkSession) -> None:
    """Drop the handles built for this application (the stored files stay)."""
    app = spark.sparkContext.applicationId
    for key in [k for k in _BUILT if k[0] == app]:
        del _BUILT[key]
