"""The split of documents into those a model learns from and those held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept from training: by the CRC-32 of its id as text.

    A row without an id is held out, since it can't be assigned.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(True))
