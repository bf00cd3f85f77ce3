"""Hard negatives against a plain look at every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives
from ledgerline.llm.vectors import as_integers


@pytest.mark.parametrize("small_parts", [False, True])
def test_negatives_are_exact(spark, monkeypatch, small_parts):
    if small_parts:
        for name, value in {"PART": 100, "SEARCHES": 5, "LEAF": 8, "SAMPLE": 40}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(8)
    centers = draw.normal(0, 30, (6, 10))
    vectors = np.floor(centers[draw.integers(0, 6, 500)] + draw.normal(0, 8, (500, 10)))
    vectors[100:200] = vectors[100]  # many copies of one row
    vectors[300] = 0
    labels = draw.integers(0, 4, 500)
    rows = [(i, int(label), [float(x) for x in v]) for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]
    odd = [(None, 1, [1.0]), (520, None, [1.0]), (540, 1, None), (560, 1, [1.0, None]), (580, 1, [float("nan")]), (600, 1, [float("inf")])]
    frame = spark.createDataFrame([*rows, *odd, rows[20]], "vec_id long, label long, vector array<double>").drop_duplicates()
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 20 == 0, positives=3, negatives=4)

    expected, ids = [], np.arange(500)
    for anchor in range(0, 500, 20):
        scores = (vectors @ vectors[anchor]).astype(int)
        order = [i for i in np.lexsort((ids, -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:3]:
            top = scores[positive]
            near = [i for i in order if labels[i] != labels[anchor] and 80 * top <= 100 * scores[i] <= 100 * top][:4]
            expected += [(anchor, positive, rank, i, top, scores[i]) for rank, i in enumerate(near, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_rows_give_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).isEmpty()


def test_components_become_whole_numbers(spark):
    frame = spark.createDataFrame([([0.5, -0.001],), ([None],), ([float("inf")],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in frame.select(as_integers("v")).collect()] == [[128.0, -1.0], None, None, None, []]
