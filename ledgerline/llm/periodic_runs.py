"""Find stretches of words that repeat themselves, such as the loops of a stuck generator.

A run is a stretch of words with a period: words that many places apart are the
same, several times over, and no neighbouring word carries it on. Runs show in
the longest common prefixes of a text's suffixes. If the suffixes at i and j
share at least j - i words, then the text repeats with period j - i from i on.

Suffixes are sorted by doubling prefixes. Neighbours in that order are then
united by falling length of their common prefix. Each class keeps its places
in order. Whenever a union makes two places neighbours that are no further
apart than the common prefix, they seed a run; its period is the smallest one.
Only suffixes whose first words occur twice in the text get that far.

All steps but the unions are array operations over blocks of whole texts, so a
task holds one block, or one longer text.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import append_columns
from ledgerline.llm.words import EXACT, Words, hash_words, mix, powers, text_blocks

RUNS = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _sort_suffixes(words: np.ndarray, text: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in sorted order, and where one shares its first words with the one before it.

    ``shared``, a power of two, is the number of words that counts. Suffixes of
    different texts never count as alike.
    """
    n = len(words)
    keys = mix(words + mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    new = np.append(True, keys[order][1:] != keys[order][:-1])[:n]
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    stops = np.searchsorted(text, text, "right")
    alike, length = ~new, 1
    together = alike.copy() if shared == 1 else np.zeros(n, bool)
    while alike.any():
        places = np.flatnonzero(alike | np.append(alike[1:], False))
        suffix = order[places]
        after = suffix + length
        # A text's end comes before every word, and only one suffix of a class can have it.
        after = np.where(after < stops[suffix], rank[np.minimum(after, n - 1)], -1)
        by = np.lexsort((after, rank[suffix]))
        suffix, after = suffix[by], after[by]
        old = rank[suffix]
        new = np.append(True, (old[1:] != old[:-1]) | (after[1:] != after[:-1]))
        order[places], alike[places] = suffix, ~new
        rank[suffix] = places[np.flatnonzero(new)[np.cumsum(new) - 1]]
        length *= 2
        if length == shared:
            together = alike.copy()
    return order, together


def _common_prefixes(words: np.ndarray, text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share, each pair within one text."""
    sums = np.append(np.uint64(0), np.cumsum(words * powers(len(words))))
    a, b = np.minimum(a, b), np.maximum(a, b)
    room = np.searchsorted(text, text[b], "right") - b
    shift, length = powers(len(words) + 1)[b - a], np.zeros(len(a), np.int64)
    step = 1 << int(room.max(initial=0)).bit_length()
    while step:
        longer = np.minimum(length + step, room)
        same = (sums[a + longer] - sums[a]) * shift == sums[b + longer] - sums[b]
        length = np.where(same, longer, length)
        step >>= 1
    return length


def _seeds(order: np.ndarray, at: np.ndarray, common: np.ndarray, min_words: int, repeats: int) -> np.ndarray:
    """Start, length and period of stretches found while uniting neighbours, those with the longest common prefix first."""
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}
    found = []

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    by = np.argsort(-common, kind="stable")
    for x, y, shared in zip(order[at[by] - 1].tolist(), order[at[by]].tolist(), common[by].tolist(), strict=True):
        x, y = root(x), root(y)
        few, many = places.pop(x, None) or [x], places.pop(y, None) or [y]
        if len(few) > len(many):
            x, y, few, many = y, x, many, few
        parent[x], places[y] = y, many
        if len(few) < 16:
            for place in few:
                insort(many, place)
        else:
            many += few
            many.sort()
        own = set(few)
        for place in few:
            i = bisect_left(many, place)
            for first, second in ((i - 1, i), (i, i + 1)):
                if first < 0 or second == len(many) or (many[first] in own and many[second] in own):
                    continue
                period = many[second] - many[first]
                if shared + period >= max(min_words, repeats * period):
                    found.append((many[first], shared + period, period))
    return np.array(found, np.int64).reshape(-1, 3)


def _find(words: np.ndarray, text: np.ndarray, min_words: int, repeats: int) -> np.ndarray:
    """Start, length and period of all runs, by start and period."""
    least = min(max(min_words, repeats * q) - q for q in range(1, min_words + 1))
    shared = 1 << max(least, 1).bit_length() - 1
    order, together = _sort_suffixes(words, text, shared)
    at = np.flatnonzero(together)
    common = _common_prefixes(words, text, order[at - 1], order[at])
    long = common >= least
    runs = _seeds(order, at[long], common[long], min_words, repeats)
    # A run begins where the word before breaks the period; seeds further on are parts of it.
    start, before = runs[:, 0], np.maximum(runs[:, 0] - 1, 0)
    inside = (start > 0) & (text[before] == text[start]) & (words[before] == words[before + runs[:, 2]])
    return runs[~inside][np.lexsort((runs[~inside, 2], runs[~inside, 0]))]


def _collapse(data: np.ndarray, bounds: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    kept = np.flatnonzero(kept)
    text = np.searchsorted(words.offsets, kept, "right")
    last = np.append(text[1:] != text[:-1], True)[: len(kept)]
    joined, data = words.ends[kept] + ~last, data.copy()
    data[words.ends[kept[~last]]] = 0x20
    edges = np.bincount(words.starts[kept], minlength=len(data) + 1) - np.bincount(joined, minlength=len(data) + 1)
    taken = np.cumsum(edges)[:-1] > 0
    offsets = np.append(0, np.cumsum(taken))[bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data[taken])).cast(pa.string())


def find_runs(docs: DataFrame, min_words: int = 6, repeats: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    A run has at least ``min_words`` words and ``repeats`` (2 or more) times its
    smallest period. ``runs`` lists their start (a word's number, from 0), length
    and period in words, by start and period. ``collapsed`` is the text without
    the repeats: of each run only the first period stays, and words are joined
    by one space.

    Words are split at white space and compared exactly. Null and empty texts
    have no runs and an empty ``collapsed``. Repeated rows are treated alike.
    Columns named like the new ones are replaced.
    """
    if repeats < 2 or min_words < 2:
        raise ValueError("a run repeats at least twice and has two words")

    def run(texts: pa.Array) -> list[pa.Array]:
        sizes, found, collapsed = [np.zeros(1, np.int64)], [np.zeros((0, 3), np.int64)], []
        for _, data, bounds in text_blocks(texts):
            words = hash_words(data, bounds, EXACT)
            of = np.repeat(np.arange(len(bounds) - 1), np.diff(words.offsets))
            runs = _find(words.hashes, of, min_words, repeats)
            start, length, period = runs.T
            n = len(of) + 1
            repeated = np.cumsum(np.bincount(start + period, minlength=n) - np.bincount(start + length, minlength=n))[:-1] > 0
            collapsed.append(_collapse(data, bounds, words, ~repeated))
            sizes.append(np.bincount(of[start], minlength=len(bounds) - 1))
            found.append(runs - np.stack([words.offsets[of[start]], start * 0, start * 0], 1))
        fields = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], ["start", "length", "period"])
        offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        return [pa.ListArray.from_arrays(offsets, fields), pa.concat_arrays(collapsed or [pa.array([], pa.string())])]

    return append_columns(docs, text, RUNS, run)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (``doc_id``, ``text``): how many runs it has, the one repeated most often, and digests.

    ``exponent_milli`` is a thousand times the run's length over its period,
    rounded down. Equal ones go to the earliest, then the shortest period.
    ``runs_sha256`` covers a line ``start,length,period`` for each run,
    ``collapsed_sha256`` the text without its repeats.
    """
    found = find_runs(docs.select("doc_id", "text"))
    more = lambda best, run: F.coalesce(run["length"] * best["period"] > best["length"] * run["period"], F.lit(True))
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    best = F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), "runs", "collapsed").select(
        "doc_id",
        "n_runs",
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
