"""Word-level operators against brute force on small made-up tables."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, language_model
from ledgerline.llm.decontaminate import find_passages
from ledgerline.llm.fm_index import FMIndex
from ledgerline.llm.language_id import best_path, identify
from ledgerline.llm.language_id import train as train_languages
from ledgerline.llm.language_model import score as score_words
from ledgerline.llm.language_model import train as train_words
from ledgerline.llm.line_dedup import _extended, _fingerprints, _lines_of_texts, drop_repeated_lines
from ledgerline.llm.near_duplicates import group_near_duplicates
from tests.llm.rows import SCHEMA, documents, words

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def key(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)


def test_index_finds_every_place():
    symbols = np.append(np.random.default_rng(3).integers(1, 5, 400), 0)
    index = FMIndex(symbols, 6)
    phrases = np.array([[1, 2], [3, 3], [4, 1], [5, 5]])
    for phrase, low, high in zip(phrases, *index.search(phrases), strict=True):
        places = [i for i in range(400) if (symbols[i : i + 2] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high))) == places


@pytest.mark.parametrize("item_bytes", [None, 40])
def test_passages_match_a_scan_of_all_windows(spark, monkeypatch, item_bytes):
    if item_bytes:  # the items are searched in several blocks
        monkeypatch.setattr(decontaminate, "ITEM_BYTES", item_bytes)
    docs = documents(spark, seed=5)
    texts = [r.text for r in docs.collect()]
    long = words(texts[12], LETTERS)
    items = [("b", " ".join(long[:14])), ("a", " ".join(long[2:13]).upper()), ("a", "ONE"), (None, "yes no yes"), ("c", None), ("d", "...")]
    windows = collections.defaultdict(set)
    for name, text in items:
        w = words(text, LETTERS)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(name)
    expected = []
    for text in texts:
        w, hit, names = words(text, LETTERS), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= owners
        expected.append((text, len(w), len(hit), sorted(n for n in names if n)))
    found = find_passages(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert found.columns == ["doc_id", "text", "lang", "source", "score", "n_words", "spans", "n_hit", "item_ids"]
    rows = found.collect()
    assert sorted((r.text or "", r.n_words, r.n_hit, r.item_ids) for r in rows) == sorted((e[0] or "", *e[1:]) for e in expected)
    for r in rows:
        inside = b" ".join((r.text or "").encode()[s.start : s.end] for s in r.spans).decode()
        assert len(words(inside, LETTERS)) == r.n_hit


def test_words_between_passages_stay_outside_the_spans(spark):
    one, two = "a b c d e f g h i j", "k l m n o p q r s t"
    items = spark.createDataFrame([("x", one), ("y", two)], "item_id string, text string")
    text = f"{one} words of no item {two} {one}"
    row = find_passages(spark.createDataFrame([(text,)], "text string"), items).first()
    assert [text[s.start : s.end] for s in row.spans] == [one, f"{two} {one}"]
    assert row.n_hit == 30


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    assert find_passages(documents(spark), none).where("n_hit > 0").isEmpty()
    assert find_passages(documents(spark).limit(0), none).isEmpty()


def test_repeated_lines_go_where_a_longer_run_occurred_earlier(spark):
    docs = documents(spark, seed=7)
    rows = sorted({(r.doc_id, r.text) for r in docs.collect()}, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    lines = [[tuple(words(x)) for x in (t or "").split("\n")] for _, t in rows]
    runs = [(sum(ls[b : e + 1], ()), n, b, e) for n, ls in enumerate(lines) for b in range(len(ls)) for e in range(b, len(ls)) if ls[b] and ls[e]]
    runs = [r for r in runs if len(r[0]) >= 20]
    first = {}
    for run, n, b, _ in sorted(runs, key=lambda r: r[1:]):
        first.setdefault(run, (n, b))
    gone = collections.defaultdict(set)
    for run, n, b, e in runs:
        if first[run] < (n, b):
            gone[n] |= set(range(b, e + 1))
    expected = {(i, t): None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[n]) for n, (i, t) in enumerate(rows)}
    assert any(gone.values())
    found = drop_repeated_lines(docs.withColumn("before", F.col("text")), min_words=20).collect()
    assert len(found) == docs.count()
    single = {i for i, n in collections.Counter(i for i, _ in rows).items() if n == 1}
    for r in found:
        if r.doc_id in single:
            assert r.text == expected[r.doc_id, r.before]


@pytest.mark.parametrize("seed", [2, 9])
def test_near_duplicates_match_all_pairs(spark, seed):
    docs = documents(spark, seed=seed, n=90)
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    ids = collections.defaultdict(list)
    for (i, _), g in zip(rows, group, strict=True):
        ids[g].append(i)
    expected = [(i, len(s), min((x for x in ids[g] if x is not None), default=None)) for (i, _), s, g in zip(rows, sets, group, strict=True)]
    found = group_near_duplicates(docs).collect()
    assert sorted((tuple(r)[:3] for r in found), key=key) == sorted(expected, key=key)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert group_near_duplicates(docs.limit(0)).isEmpty()


def test_labels_maximise_score_less_switches():
    draw = np.random.default_rng(0)
    for _ in range(50):
        offsets = np.concatenate([[0], np.cumsum(draw.integers(0, 12, 5))])
        scores = draw.normal(0, 4, (offsets[-1], 3))
        labels = best_path(scores, offsets, 2.0)
        for a, b in zip(offsets, offsets[1:], strict=False):
            if a < b:
                best = scores[a]
                for row in scores[a + 1 : b]:
                    best = row + np.maximum(best, best.max() - 2.0)
                own = scores[np.arange(a, b), labels[a:b]].sum() - 2.0 * (np.diff(labels[a:b]) != 0).sum()
                assert own == pytest.approx(best.max())


def test_languages_of_mixed_and_odd_texts(spark):
    english = "the house on the hill was old and the people who lived there were happy with what they had"
    german = "das alte haus auf dem berg und die leute die dort wohnten waren mit allem zufrieden was sie hatten"
    greek = "το παλιό σπίτι στον λόφο και οι άνθρωποι που ζούσαν εκεί"
    rows = [(i, t, lang) for i in range(20) for t, lang in ((english, "en"), (german, "de"), (greek, "el"))]
    model = train_languages(spark.createDataFrame([*rows, (1, None, "en"), (2, "x", None)], "doc_id int, text string, lang string"))
    odd = [(english + ". " + german, None), (greek, "x"), (None, "x"), ("", "x"), ("12 — 34!", "x"), (english, "x")]
    found = identify(spark.createDataFrame(odd, "text string, score string"), model).collect()
    assert [r.lang_pred for r in found] == ["de", "el", "und", "und", "und", "en"]
    assert [s.lang for s in found[0].lang_spans] == ["en", "de"]
    assert (english + ". " + german).encode()[found[0].lang_spans[1].start :].decode() == german
    assert {r.lang_pred for r in identify(documents(spark), train_languages(documents(spark).limit(0))).collect()} == {"und"}
    copies = spark.range(5000).selectExpr("cast(id as int) doc_id", "'often copied' text", "'en' lang")
    once = spark.createDataFrame([*rows, (3, "often copied", "en")], "doc_id int, text string, lang string")
    assert np.array_equal(train_languages(once.union(copies)).trigrams, train_languages(once).trigrams)
    figures = [(" ".join(map(str, range(25))),), ("— € " * 30,), (" ".join(map(str, range(25))) + " the house",)]
    found = identify(spark.createDataFrame(figures, "text string"), model).collect()
    assert [(r.lang_pred, r.score > 0, len(r.lang_spans) > 0) for r in found[:2]] == [("und", False, False)] * 2
    assert found[2].lang_pred != "und"


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"NUMBERED_WORDS": 0, "FREQUENT_PAIRS": 0},  # no word has a number, and all pairs are looked up in slices
        {"NUMBERED_WORDS": 6, "FREQUENT_PAIRS": 6, "SLICE_TOKENS": 40, "PACKET_TOKENS": 0},  # many slices; frequent words are in all of them
        {"NUMBERED_WORDS": 6, "FREQUENT_PAIRS": 6, "SLICE_TOKENS": 40, "PACKET_TOKENS": 0, "GROUP_TOKENS": 60},  # also many groups of texts
    ],
)
def test_word_probabilities(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(language_model, name, value)
    docs = documents(spark, seed=4)
    model = train_words(docs.where("doc_id % 3 > 0"))
    counts, pairs = collections.Counter(), collections.Counter()
    for r in docs.where("doc_id % 3 > 0").collect():
        tokens = [*words(r.text), None]
        counts.update(tokens)
        pairs.update(zip([None, *tokens], tokens))
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    factors = language_model.discounts(collections.Counter(pairs.values()))
    table = {}
    for v in counts:
        after = {w: factors[min(n, 6)] * n / counts[v] for (u, w), n in pairs.items() if u == v}
        most = counts[v] / (counts[v] + 1)
        scale = min(1, most / sum(after.values()))
        left = (1 - scale * sum(after.values())) / (1 - sum((counts[w] + 1) / 10**total for w in after))
        table[v] = {w: scale * after[w] if w in after else left * (counts[w] + 1) / 10**total for w in [*counts, "unknown word"]}
        assert sum(table[v].values()) == pytest.approx(1, abs=1e-9)

    found = score_words(docs, model).collect()
    assert len(found) == docs.count()
    for r in found:
        tokens = [*words(r.text), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert r.base_score == pytest.approx(sum(math.log10(counts[t] + 1) - total for t in tokens))
        chances = [table[v].get(w, table[v]["unknown word"]) if v in table else (counts[w] + 1) / 10**total for v, w in zip([None, *tokens], tokens)]
        assert r.score == pytest.approx(sum(map(math.log10, chances)))


def test_rare_words_keep_their_own_pairs(spark):
    common = "a b c d " * 50_000
    model = train_words(spark.createDataFrame([(common + "red fox blue whale",)], "text string"))
    found = {r.text: r.score for r in score_words(spark.createDataFrame([("red fox",), ("red blue",)], "text string"), model).collect()}
    # All four words are as rare, but only one of the two pairs occurs.
    assert found["red fox"] > found["red blue"] + 4


def test_slices_answer_for_many_texts_at_once(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SLICE_TOKENS", 100)
    monkeypatch.setattr(language_model, "PACKET_TOKENS", 0)
    monkeypatch.setattr(language_model, "FREQUENT_PAIRS", 0)
    rng = random.Random(8)
    texts = [(" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)),) for _ in range(300)]
    docs = spark.createDataFrame([*texts, *texts[:20]], "text string").coalesce(1)
    model = train_words(docs)
    slices = model.weights.numbering.slices
    assert slices > 150
    # All texts are one group, so each slice has one answer, not one for each text.
    assert language_model._answers(docs.selectExpr("text", "xxhash64(text) _row"), model).count() <= slices + 1
    found = score_words(docs, model).collect()
    assert len(found) == 320 and len({(r.text, r.score) for r in found}) == len(set(texts))


@pytest.mark.parametrize("tokens", [10**8, 10**10, 10**12])
def test_packets_grow_no_faster_than_the_corpus(tokens):
    none = np.zeros(0, np.int64)
    numbering = language_model.Numbering.of(none.view(np.uint64), none, tokens)
    assert numbering.slices * tokens / numbering.group_tokens <= 1.01 * tokens / language_model.PACKET_TOKENS


def test_untrained_model_still_scores(spark):
    rows = score_words(documents(spark), train_words(spark.createDataFrame([], SCHEMA))).collect()
    assert all(r.n_known == 0 and r.score <= 0 for r in rows)


def test_only_selected_lines_are_compared_and_matches_grow_from_them():
    rng = random.Random(5)
    # Made-up lines; both texts hold the same twelve in the middle.
    make = lambda n: [" ".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n)]
    shared = make(12)
    texts = pa.array(["\n".join([*make(20), *shared, "", *make(20)]), None, "\n".join([*make(7), *shared, *make(9)])])
    lines = _lines_of_texts(texts)[0]
    selected = _fingerprints(lines, 20)[0].to_pylist()
    assert 0 < sum(map(len, selected)) < 0.6 * sum(map(len, lines.to_pylist()))
    prints = [{f["fingerprint"] for f in s} for s in selected]
    common = prints[0] & prints[2]
    assert common
    at = [[f["line"] for f in s if f["fingerprint"] in common] for s in selected]
    grown = _extended(pa.StructArray.from_arrays([lines, pa.array(at, pa.list_(pa.int32()))], ["lines", "repeated"]), 20)[0].to_pylist()
    both = {w["window"] for w in grown[0]} & {w["window"] for w in grown[2]}
    assert {i for w in grown[0] if w["window"] in both for i in range(w["first"], w["last"] + 1)} == set(range(20, 32))
    assert {i for w in grown[2] if w["window"] in both for i in range(w["first"], w["last"] + 1)} == set(range(7, 19))
    # Without a shared fingerprint nothing grows.
    none = pa.array([[], [], []], pa.list_(pa.int32()))
    assert _extended(pa.StructArray.from_arrays([lines, none], ["lines", "repeated"]), 20)[0].to_pylist() == [[], [], []]
