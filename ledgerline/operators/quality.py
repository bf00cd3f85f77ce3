"""Data-quality checks on delivered order lines.

The staging declarations of the warehouse (non-null columns, text limits,
a unique row id) become checks that report violations instead of rejecting
a write. Each check is one aggregation pass over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import BUSINESS_COLUMNS, TEXT_LIMITS
from ledgerline.functions.sizing import BROADCAST_KEYS, bounded_broadcast, mark_repeated, repeated_keys


def column_rule_violations(
    df: DataFrame,
    columns: Sequence[str] = BUSINESS_COLUMNS,
    limits: dict[str, int] | None = None,
) -> DataFrame:
    """Rows breaking each column declaration: a ``not_null`` rule per column and a
    ``max_length`` rule per limited text column (characters are code points).

    One row per (column_name, rule), zero counts included.
    """
    limits = TEXT_LIMITS if limits is None else limits
    rules: list[tuple[str, str, int | None]] = [(c, "not_null", None) for c in columns]
    rules += [(c, "max_length", limits[c]) for c in columns if c in limits]
    aggs = []
    for i, (c, rule, limit) in enumerate(rules):
        bad = F.col(c).isNull() if rule == "not_null" else F.char_length(F.col(c)) > limit
        aggs.append(F.count_if(bad).alias(f"r{i}"))
    counts = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', '{rule}', CAST({'NULL' if limit is None else limit} AS INT), r{i}"
        for i, (c, rule, limit) in enumerate(rules)
    )
    return counts.select(
        F.expr(f"stack({len(rules)}, {parts}) as (column_name, rule, max_len, violations)")
    )


def duplicate_keys(
    df: DataFrame,
    key: str = "row_id",
    content: Sequence[str] = BUSINESS_COLUMNS,
    batch_col: str = "batch_id",
) -> DataFrame:
    """Keys carried by two or more rows: how many rows, distinct contents
    (nulls equal to each other) and distinct batches.

    Contents are compared as whole structs, so a null field matches a null
    field and text compares exactly. A first pass over the key column finds
    the repeated keys; only their rows are shuffled and compared.
    """
    repeated = bounded_broadcast(repeated_keys(df, key), BROADCAST_KEYS)
    return (
        mark_repeated(df, repeated, key, "_repeated")
        .where("_repeated")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.struct(*content)).alias("versions"),
            F.countDistinct(batch_col).alias("batches"),
        )
        .where("rows > 1")
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, type as read, and missing values
    (null, or NaN in floating-point columns), with the table's row and column counts."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        missing = F.col(f"`{f.name}`").isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(F.col(f"`{f.name}`"))
        aggs.append(F.count_if(missing).alias(f"m{i}"))
    counts = df.agg(*aggs)
    parts = ", ".join(
        f"CAST({i + 1} AS INT), '{f.name}', '{f.dataType.simpleString()}', m{i}" for i, f in enumerate(fields)
    )
    return counts.select(
        F.expr(f"stack({len(fields)}, {parts}) as (position, column_name, data_type, missing)"),
        F.col("_rows").alias("row_count"),
        F.lit(len(fields)).alias("column_count"),
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ("row_id", "received_at")) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)
