"""A fact layout that serves filters on several keys: rows ordered along a Z-curve.

Sorting by date alone leaves every customer, product and place in every file.
Here each key is cut into ranges of about equally many rows, and the bits of
the range numbers are interleaved. Rows near each other on that curve are near
in every key, so each file covers a small box, and the minimum and maximum that
Parquet keeps per file and row group let a filter on any of the keys skip most
of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLUSTER_KEYS = ("order_date_key", "customer_key", "product_key", "location_key")


def z_position(ranges: Sequence[Column], bits: int) -> Column:
    """The range numbers (each below 2 ** ``bits``) with their bits interleaved, the first key's highest."""
    position = F.lit(0).cast("long")
    for bit in range(bits):
        for place, number in enumerate(reversed(ranges)):
            one = F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("long")
            position = position.bitwiseOR(F.shiftleft(one, bit * len(ranges) + place))
    return position


def _range_number(key: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` lie at or below the key."""
    return F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda cut: cut <= key))


def write_clustered_facts(
    facts: DataFrame, path: str, rows_per_file: int = 1_000_000, keys: Sequence[str] = CLUSTER_KEYS, bits: int = 6
) -> DataFrame:
    """Write ``facts`` in files that each cover a small box of ``keys``; return them read back.

    The 2 ** ``bits`` ranges of each key come from approximate quantiles, with
    one aggregation for all keys. A value that holds a third of the rows fills
    ranges of its own, where the other keys still spread its rows; rows at the
    same place of the curve are split by sales key. Keys are numbers; nulls
    fall in the first range. What ``path`` holds is replaced.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    found = facts.agg(F.count(F.lit(1)).alias("rows"), *[F.percentile_approx(k, shares).alias(k) for k in keys]).first()
    ranges = [_range_number(F.col(k), found[k] or [0]) for k in keys]
    placed = facts.withColumn("_z", z_position(ranges, bits))
    spread = placed.repartitionByRange(-(-found.rows // rows_per_file) or 1, "_z", "sales_key")
    spread.sortWithinPartitions("_z").drop("_z").write.mode("overwrite").parquet(path)
    return facts.sparkSession.read.parquet(path)


def file_ranges(facts: DataFrame, keys: Sequence[str] = CLUSTER_KEYS) -> DataFrame:
    """Per file of a stored fact table: its name, rows, and the smallest and largest of each key.

    A filter on a key opens only files whose range holds the value.
    """
    ends = [end(k).alias(f"{name}_{k}") for k in keys for name, end in (("min", F.min), ("max", F.max))]
    return facts.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"), *ends)
