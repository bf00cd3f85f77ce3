"""Prepare a document collection for training, stage by stage.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns; the last one returns the training mix.
``run`` writes every stage's result as a table in the shared checkpoint folder
before the next one starts, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import find_passages
from ledgerline.llm.language_id import UNDETERMINED, identify, train
from ledgerline.llm.line_dedup import drop_repeated_lines
from ledgerline.llm.mixing import copy_counts, repeat_documents
from ledgerline.llm.near_duplicates import group_near_duplicates
from ledgerline.session import cut_lineage

OTHERS = "_other_columns"


def _pack(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used``; all others travel in one column, so that no result can take their place."""
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in used]
    return docs.select(*used, F.struct(F.lit(0), *others).alias(OTHERS))


def _unpack(packed: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs``, in its order, out of what :func:`_pack` made of them."""
    return packed.select(*[F.col(f"`{c}`") if c.lower() in used else F.col(f"{OTHERS}.`{c}`") for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts without any letter, and name the language of those without a label.

    Null and empty texts go. Without any labelled text no language is known, and every text with a letter stays as it is.
    """
    found = identify(_pack(docs, "text", "lang"), train(docs))
    known = F.nullif("lang_pred", F.lit(UNDETERMINED))
    kept = found.where(known.isNotNull() | F.col("text").rlike(r"\p{L}")).withColumn("lang", F.coalesce("lang", known))
    return _unpack(kept, docs, "text", "lang")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 50 and more words that occurred earlier; texts that lose every word go, others keep their row.

    A column ``n_chars`` follows the text's new length. Null texts stay null.
    """
    used = ("doc_id", "text", *(c for c in ("n_chars",) if c in docs.columns))
    left = drop_repeated_lines(_pack(docs, *used), min_words=50).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in used:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return _unpack(left, docs, *used)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if its row repeats.

    Texts without words have no duplicates; each of their ids stays.
    """
    packed = _pack(docs, "doc_id", "text")
    kept = group_near_duplicates(packed).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return _unpack(packed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"]), docs, "doc_id", "text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ten words of a benchmark item. Null texts hold none."""
    items = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return _unpack(find_passages(_pack(docs, "text"), items, window=10).where("n_hit = 0"), docs, "text")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources weigh 3, 1 and 2, repeating, over 1.5 times all words.

    Documents without a source form one of their own. Texts without words take no share.
    """
    used = ("doc_id", "text", "source")
    return _unpack(repeat_documents(_pack(docs, *used), copy_counts(docs, weights=(3, 1, 2), share=1.5, most=2)), docs, *used)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; returns the training mix."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, source_dir), "documents")
    return docs
