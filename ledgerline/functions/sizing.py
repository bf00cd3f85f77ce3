"""Size-checked broadcasting of small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

# Tables of at most this many rows may be broadcast to every task.
BROADCAST_ROWS = 1_000_000
# Tables of one 64-bit key take about 60 bytes a row when broadcast, so more of them fit.
BROADCAST_KEYS = 4_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``limit`` rows, else unchanged.

    The check counts at most ``limit + 1`` rows, so it stays cheap on a large
    table; pass a stored (or otherwise cheap) DataFrame, since the count runs it.
    """
    return F.broadcast(df) if has_at_most(df, limit) else df


def has_at_most(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` holds at most ``limit`` rows; counts no more than one row beyond."""
    return df.limit(limit + 1).count() <= limit


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """The non-null values of ``key`` that several rows carry, stored. Only the key column is read and shuffled."""
    return cut_lineage(rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key), "repeated_keys")


def mark_repeated(rows: DataFrame, repeated: DataFrame, key: str, mark: str) -> DataFrame:
    """``rows`` with the boolean ``mark``: true when ``key`` is among the ``repeated`` ones or null."""
    found = rows.join(repeated.withColumn(mark, F.lit(True)), key, "left")
    return found.select(*rows.columns, (F.col(mark).isNotNull() | F.col(key).isNull()).alias(mark))


def without_known_keys(
    rows: DataFrame,
    stored: DataFrame | None,
    key: str,
    stored_key: str | None = None,
    limit: int = BROADCAST_ROWS,
    suspects: DataFrame | None = None,
) -> DataFrame:
    """``rows`` whose ``key`` does not occur in ``stored``.

    A left anti join can only broadcast the stored side, so it would shuffle
    every stored key on each call. When the new rows carry at most ``limit``
    distinct keys, those keys are broadcast instead: a semi join scans the
    stored keys without shuffling them and returns only the few that are
    already there, and the anti join runs against that small set. Beyond the
    limit the plain shuffle anti join is used. ``suspects`` names the keys that
    may be stored, when the caller knows that all others are not.
    """
    if stored is None:
        return rows
    stored_keys = stored.select(F.col(stored_key or key).alias(key))
    new_keys = (rows if suspects is None else suspects).select(key).distinct()
    if new_keys.limit(limit + 1).count() > limit:
        return rows.join(stored_keys, key, "left_anti")
    known = stored_keys.join(F.broadcast(new_keys), key, "left_semi").distinct()
    return rows.join(F.broadcast(known), key, "left_anti")
