"""The corpus operators as jobs over the tables of a source folder.

Every job reads whole tables, takes ``(spark, source_dir)`` and returns one
result row per document, conversation or query vector.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language_model, toxicity
from ledgerline.llm.decontaminate import find_passages
from ledgerline.llm.folds import held_out
from ledgerline.llm.language_id import identify, train
from ledgerline.llm.line_dedup import drop_repeated_lines
from ledgerline.llm.mixing import copy_counts
from ledgerline.llm.near_duplicates import group_near_duplicates
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.top_k import highest_products
from ledgerline.session import work_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those inside passages of benchmark items, and which items these are."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, _table(spark, source_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def repeated_lines_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages of 50 and more words that occur earlier in the corpus."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_words=50)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its predicted language, learned from two thirds of the labelled documents."""
    docs = _table(spark, source_dir, "documents")
    away = held_out("doc_id", 3, 1)
    model = train(docs.where(~away))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", away.alias("held_out"), "lang_pred", "score", "lang_spans")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    The sources weigh 3, 1 and 2, repeating, and share one and a half times
    all words; no document is taken more than twice.
    """
    counts = copy_counts(_table(spark, source_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return counts.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the group of near duplicates it belongs to, and whether it is the one to keep."""
    return group_near_duplicates(_table(spark, source_dir, "documents"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its bytes and tokens, and whether it exceeds a context of 512 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    counted = count_tokens(_table(spark, source_dir, "documents").select("doc_id", "text"), definition)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth embedding, among all others."""
    vectors = _table(spark, source_dir, "embeddings")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = vectors.where(finite).select("vec_id", scaled.alias("vector"))
    return highest_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic, learned from three quarters of the labelled documents."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    away = held_out("doc_id", 4, 2)
    labels = _table(spark, source_dir, "labels").where(~away)
    model = toxicity.train(toxicity.labelled_texts(docs, labels))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", away.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its log10 probability under a language model of six sevenths of all documents."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    away = held_out("doc_id", 7, 2)
    scored = language_model.score(docs, language_model.train(docs.where(~away)))
    return scored.select("doc_id", away.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_in_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, where its ids stand in the token files written for all documents, how many they are, and their checksum.

    The tokenizer is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names; id 2 ends each document.
    """
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    folder = work_path(spark, "token_files")
    write_token_files(_table(spark, source_dir, "documents"), definition, folder, end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
