"""Identify the languages of texts, word by word.

A model holds, per language, log probabilities of letter trigrams and the
scripts the language is written in. For every word, its script leaves the
languages that use it as candidates, and its trigrams score them. A Viterbi
pass with a penalty for switching then labels all words of a text at once, so
single odd words follow their surroundings while longer quotations get a
span of their own.

A word whose best language leads by more than two penalties keeps it on any
best path. Such words split a text into short pieces that are decoded side by
side, which gives the same labels as one pass over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import append_columns
from ledgerline.llm.words import LETTERS, Words, hash_words, text_blocks

UNDETERMINED = "und"
BUCKETS = 1 << 16

#: First code points of ranges with one script each; 0 stands for characters of no script.
SCRIPT_STARTS = [
    (0x0, 0), (0x41, 1), (0x5B, 0), (0x61, 1), (0x7B, 0), (0xC0, 1), (0x250, 0), (0x370, 2), (0x400, 3), (0x530, 4),
    (0x590, 5), (0x600, 6), (0x780, 0), (0x900, 7), (0x980, 8), (0xE00, 9), (0xE80, 0), (0x10A0, 10), (0x1100, 11),
    (0x1200, 0), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 12), (0x3100, 0), (0x3400, 13), (0xA000, 0),
    (0xAC00, 11), (0xD7B0, 0),
]
SCRIPTS = 14


@dataclass
class LanguageModel:
    """Languages by name, their trigram log probabilities, and which scripts each uses."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bucket of the trigram around each byte; what is no letter counts as a word's edge."""
    folded = np.frombuffer(data.tobytes().translate(LETTERS), np.uint8).astype(np.uint32)
    before, after = np.zeros_like(folded), np.zeros_like(folded)
    before[1:], after[:-1] = folded[:-1], folded[1:]
    inner = bounds[1:-1]
    before[inner[inner < len(data)]] = 0
    after[inner[inner > 0] - 1] = 0
    return (((before << 16 | folded << 8 | after) * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def _scripts(data: np.ndarray, words: Words) -> np.ndarray:
    """The script of each word: the highest numbered one among its characters."""
    wide = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    lead, a, b = wide[:-3], wide[1:-2] & 63, wide[2:-1] & 63
    points = np.where(lead < 0x80, lead, 0)
    two, three = (lead >= 0xC0) & (lead < 0xE0), (lead >= 0xE0) & (lead < 0xF0)
    points[two] = (lead[two] & 31) << 6 | a[two]
    points[three] = (lead[three] & 15) << 12 | a[three] << 6 | b[three]
    starts, scripts = np.array(SCRIPT_STARTS).T
    of_byte = np.append(scripts[np.searchsorted(starts, points, "right") - 1], 0)
    return np.maximum.reduceat(of_byte, np.stack([words.starts, words.ends], 1).ravel())[::2]


def train(docs: DataFrame, texts_per_language: int = 2000, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Learn a model from labelled texts, from about ``texts_per_language`` whole texts of each language.

    The texts are chosen by a hash of their content, and copies count once. Rows
    without a language or text are left out. Without any labelled text, the model has no language.
    """
    docs = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    sizes = dict(map(tuple, docs.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect()))
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros((0, SCRIPTS), bool))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / max(n, 1)))])
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).dropDuplicates(["lang", "text"])

    def count(table: pa.Table) -> pa.Table:
        trigrams, scripts = np.zeros(BUCKETS), np.zeros(SCRIPTS)
        for chunk in table["text"].chunks:
            for _, data, bounds in text_blocks(chunk):
                words = hash_words(data, bounds, LETTERS)
                if len(words.starts):
                    inside = np.frombuffer(data.tobytes().translate(LETTERS), np.uint8) != 0
                    trigrams += np.bincount(_trigrams(data, bounds)[inside], minlength=BUCKETS)
                    scripts += np.bincount(_scripts(data, words), minlength=SCRIPTS)
        row = {"lang": table["lang"][:1], "trigrams": [trigrams.tolist()], "scripts": [scripts.tolist()]}
        return pa.table(row, pa.schema([("lang", pa.string()), ("trigrams", pa.list_(pa.float64())), ("scripts", pa.list_(pa.float64()))]))

    rows = sample.groupBy("lang").applyInArrow(count, "lang string, trigrams array<double>, scripts array<double>").collect()
    rows.sort(key=lambda r: r["lang"])
    counts, scripts = np.array([r["trigrams"] for r in rows]) + 0.1, np.array([r["scripts"] for r in rows])
    # A script belongs to a language if a hundredth of its words are written in it.
    return LanguageModel(
        [r["lang"] for r in rows],
        np.log(counts / counts.sum(1, keepdims=True)),
        scripts >= 0.01 * np.maximum(scripts.sum(1, keepdims=True), 1),
    )


def best_path(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """The labels of all words that maximise the sum of scores less ``penalty`` for each switch inside a text.

    ``scores`` has a row per word and a column per label; the words of text i
    are ``offsets[i]:offsets[i + 1]``.
    """
    n, labels = len(scores), np.zeros(len(scores), np.int64)
    if not n or scores.shape[1] < 2:
        return labels
    top = np.partition(scores, -2, axis=1)
    sure = top[:, -1] - top[:, -2] > 2 * penalty
    scores = np.where(sure[:, None] & (scores < top[:, -1:]), -np.inf, scores)
    filled = np.flatnonzero(np.diff(offsets))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    edge = sure.copy()
    edge[offsets[filled]] = edge[offsets[filled + 1] - 1] = True
    points = np.flatnonzero(edge)
    same = text[points[:-1]] == text[points[1:]]
    alone = offsets[filled[np.diff(offsets)[filled] == 1]]
    begins = np.concatenate([points[:-1][same], alone])
    lengths = np.concatenate([(points[1:] - points[:-1])[same], np.zeros(len(alone), np.int64)]) + 1
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")  # pieces with a word at each step
    value = scores[begins]
    stay, best = np.zeros(scores.shape, bool), np.zeros(n, np.int64)
    final = begins + lengths - 1
    ends = np.zeros(len(begins), np.int64)
    for step in range(1, lengths[0] + 1):
        going = active[step] if step < lengths[0] else 0
        ends[going : len(value)] = value[going:].argmax(1)
        value = value[:going]
        if going:
            at = begins[:going] + step
            best[at] = value.argmax(1)
            switched = value.max(1, keepdims=True) - penalty
            stay[at] = value >= switched
            value = scores[at] + np.maximum(value, switched)
    labels[final] = ends
    for step in range(lengths[0] - 1, 0, -1):
        at = begins[: active[step]] + step
        label = labels[at]
        labels[at - 1] = np.where(stay[at, label], label, best[at])
    return labels


def _label(texts: pa.Array, model: LanguageModel, penalty: float) -> Iterator[tuple[int, np.ndarray, Words, np.ndarray]]:
    for first, data, bounds in text_blocks(texts):
        words = hash_words(data, bounds, LETTERS)
        if not len(words.starts) or not model.languages:
            yield first, bounds, words, np.zeros(len(words.starts), np.int64)
            continue
        trigrams = _trigrams(data, bounds)
        scores = np.empty((len(words.starts), len(model.languages)))
        sums = np.zeros(len(data) + 1)
        for k, table in enumerate(model.trigrams):
            np.cumsum(table[trigrams], out=sums[1:])
            scores[:, k] = sums[words.ends] - sums[words.starts]
        # Languages that don't use a word's script drop out, unless no language uses it.
        uses = model.scripts.T[_scripts(data, words)]
        scores[~uses & uses.any(1, keepdims=True)] -= 1e6
        yield first, bounds, words, best_path(scores, words.offsets, penalty)


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 8.0, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_spans``.

    ``lang_spans`` lists the stretches of one language as byte ranges of the
    UTF-8 text. ``lang_pred`` is the language of most bytes in words (the
    first by name on a tie) and ``score`` its share of them. Null texts and
    texts without a letter are ``und`` with score 0 and no spans, as is
    everything under a model without languages.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        n, width = len(texts), len(model.languages)
        names, scores, counts, spans = np.full(n, UNDETERMINED, object), np.zeros(n), np.zeros(n + 1, np.int64), []
        # Digits and signs alone are no language, however many.
        lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        for first, bounds, words, labels in _label(texts, model, penalty):
            rows, per_text = len(bounds) - 1, np.diff(words.offsets)
            if not width or not len(labels):
                continue
            text = np.repeat(np.arange(rows), per_text)
            letters = np.bincount(text * width + labels, words.ends - words.starts, rows * width).reshape(rows, width)
            some = (per_text > 0) & lettered[first : first + rows]
            names[first : first + rows][some] = np.array(model.languages, object)[letters.argmax(1)[some]]
            scores[first : first + rows][some] = letters.max(1)[some] / letters.sum(1)[some]
            begins = np.flatnonzero(np.concatenate([[True], (np.diff(labels) != 0) | (np.diff(text) != 0)]))
            lasts = np.append(begins[1:], len(labels)) - 1
            keep = some[text[begins]]
            begins, lasts = begins[keep], lasts[keep]
            counts[first + 1 : first + 1 + rows] = np.bincount(text[begins], minlength=rows)
            shift = bounds[text[begins]]
            spans.append((words.starts[begins] - shift, words.ends[lasts] - shift, labels[begins]))
        start, end, label = (np.concatenate([s[i] for s in spans] or [np.zeros(0, np.int64)]) for i in range(3))
        language = pa.DictionaryArray.from_arrays(label, pa.array(model.languages, pa.string())).cast(pa.string())
        items = pa.StructArray.from_arrays([pa.array(start), pa.array(end), language], ["start", "end", "lang"])
        return [
            pa.array(names, pa.string()),
            pa.array(scores),
            pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), items),
        ]

    return append_columns(docs, text, "lang_pred string, score double, lang_spans array<struct<start:long,end:long,lang:string>>", run)
