"""Embedding columns as whole numbers, whose inner products are exact on every machine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_integers(column: str, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down. Null, infinite and NaN components make the vector null."""
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("double")))
