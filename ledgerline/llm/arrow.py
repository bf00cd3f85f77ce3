"""Append columns that are computed from a text column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append_columns(
    df: DataFrame,
    text: str,
    new: str,
    compute: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """``df`` with the columns of the DDL string ``new``, which ``compute`` derives from the column ``text``.

    All other columns pass through unchanged. A column of ``df`` that has
    the name of a new one is replaced. There is no shuffle.
    """
    fields = T.StructType.fromDDL(new)
    names = {f.name.lower() for f in fields}
    if text.lower() in names:
        raise ValueError(f"the text column {text} has the name of a result column")
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in names])
    at = [c.lower() for c in kept.columns].index(text.lower())
    out_names = [*kept.columns, *fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch.column(at))], names=out_names)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *fields.fields]))
