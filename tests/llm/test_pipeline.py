"""Each stage of the corpus pipeline on small made-up tables with nulls, repeated rows and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from ledgerline.session import work_path
from tests.llm.rows import documents, words

#: Names that the operators give to their results.
TAKEN = ["score", "n_words", "spans", "n_hit", "item_ids", "n_lines", "n_removed", "lang_pred", "copies", "_id", "kept"]


@pytest.fixture(scope="module")
def folder(spark):
    path = work_path(spark, "pipeline_source")
    items = [("q1", "one two three four five six seven eight nine ten eleven"), (None, None), ("q2", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rows = documents(spark).drop("score", "n_words").withColumn("n_chars", F.length("text").cast("long"))
    leak = [(900, "so: One two three four five six seven eight nine ten. End", "en", "a", 57)]
    rows = rows.union(spark.createDataFrame(leak, rows.schema))
    return rows.withColumns({name: F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for name in TAKEN})


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES[:4]])
def test_stages_keep_every_column_and_handle_odd_rows(spark, folder, docs, stage):
    kept = stage(spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    rows = kept.collect()
    assert rows
    for r in rows:
        assert all(r[name] == f"{name} of {'none' if r.doc_id is None else r.doc_id}" for name in TAKEN)
    assert stage(spark, docs.limit(0), folder).isEmpty()


def test_decisions_of_each_stage(spark, folder, docs):
    ids = lambda frame: sorted(r.doc_id for r in frame.select("doc_id").where("doc_id IS NOT NULL").collect())
    all_rows = docs.collect()
    lettered = sorted(r.doc_id for r in all_rows if r.doc_id is not None and any(c.isalpha() for c in r.text or ""))
    assert ids(pipeline.keep_known_languages(spark, docs, folder)) == lettered
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert ids(pipeline.keep_known_languages(spark, unlabelled, folder)) == lettered
    clean = ids(pipeline.drop_benchmark_leaks(spark, docs, folder))
    assert clean == sorted(r.doc_id for r in all_rows if r.doc_id not in (None, 900))
    once = pipeline.keep_one_of_near_duplicates(spark, docs, folder).collect()
    texts = [" ".join(words(r.text)) for r in once if words(r.text)]
    assert len(texts) == len(set(texts))


def test_whole_pipeline_returns_a_mix(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    mixed = pipeline.run(spark, folder)
    assert set(docs.columns) <= set(mixed.columns) and not mixed.isEmpty()
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in docs.collect()}
