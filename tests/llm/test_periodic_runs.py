"""Repeated stretches against a search of every period at every place."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm.periodic_runs import find_runs, summarize_runs


def _all_runs(words: list[str], min_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and period of each maximal stretch whose smallest period this is."""
    found, n = set(), len(words)
    for period in range(1, n // repeats + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            smaller = any(words[i : i + length - q] == words[i + q : i + length] for q in range(1, period))
            if length >= max(min_words, repeats * period) and not smaller:
                found.add((i, length, period))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("min_words", "repeats"), [(6, 4), (2, 2), (9, 3)])
def test_runs_are_all_found(spark, min_words, repeats):
    draw = random.Random(6)
    texts: list[str | None] = [None, "", " \n", "a", "a " * 3000, "a b " * 700 + "b", "A a " * 5 + "a A " * 5]
    for _ in range(300):
        words = draw.choices(["a", "b", "é.", "A"][: draw.randint(1, 4)], k=draw.randint(0, 50))
        texts.append(draw.choice(["", " "]) + draw.choice([" ", "\n\t"]).join(words))
    rows = [(t, "x") for t in texts] + [("b b b b b b c", "x")] * 2
    found = find_runs(spark.createDataFrame(rows, "text string, Runs string").coalesce(1), min_words, repeats)
    assert found.columns == ["text", "runs", "collapsed"]
    for r in found.collect():
        words = (r.text or "").split()
        expected = _all_runs(words, min_words, repeats)
        assert [tuple(x) for x in r.runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert find_runs(spark.createDataFrame([], "text string")).isEmpty()


def test_summary_names_the_most_repeated_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 7), (2, "plain"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in summarize_runs(docs).collect()}
    assert rows[1][1:6] == (2, 9, 7, 1, 7000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[3].collapsed_sha256 and rows[2].collapsed_sha256 != rows[3].collapsed_sha256
