"""Find passages of benchmark items in training documents.

Every batch of documents is a shard with its own FM-index. The test phrases,
all windows of consecutive words of every item, are searched in it backwards,
and their places come from sampled suffix positions. Overlapping places merge
into the spans to remove.

Words that no item contains cannot be part of an occurrence, so they cut a
document into runs, and only runs at least as long as the shortest phrase
enter the index. Documents are neither shuffled nor shortened. The items
travel to every task, in blocks of bounded size that are searched one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import append_columns
from ledgerline.llm.fm_index import FMIndex
from ledgerline.llm.words import LETTERS, hash_words, range_hashes, text_blocks
from ledgerline.session import cut_lineage

#: Most text of items that is sent to every task at once, if no single item is longer.
ITEM_BYTES = 64 << 20
#: Symbols in one index; a longer run of one document gets an index of its own.
INDEX_SYMBOLS = 1 << 20

RESULT = "n_words long, spans array<struct<start:long,end:long>>, n_hit long, item_ids array<string>"


class Phrases:
    """The distinct windows of a block of items as symbol sequences, and the items that hold each."""

    def __init__(self, ids: list[str | None], texts: pa.Array, window: int) -> None:
        hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, data, bounds in text_blocks(texts):
            words = hash_words(data, bounds, LETTERS)
            hashes.append(words.hashes)
            rows.append(first + np.repeat(np.arange(len(bounds) - 1), np.diff(words.offsets)))
        words, rows = np.concatenate(hashes), np.concatenate(rows)
        self.ids = sorted({i for i in ids if i is not None})
        place = {name: k for k, name in enumerate(self.ids)}
        item = np.array([place.get(i, -1) for i in ids], np.int64)
        self.vocabulary = np.unique(words)
        symbols = np.searchsorted(self.vocabulary, words) + 2
        ends = np.searchsorted(rows, np.arange(len(ids)), "right")
        lengths = np.diff(ends, prepend=0)
        self.windows: list[np.ndarray] = []
        self.items: list[tuple[np.ndarray, np.ndarray]] = []
        for size in np.unique(np.minimum(lengths[lengths > 0], window)):
            # Windows of `size` words: of all longer items if it is the full size, else of the items that are as short.
            begins = np.flatnonzero(np.arange(len(words)) + size <= ends[rows]) if len(words) else rows
            begins = begins[(lengths[rows[begins]] == size) | (size == window)]
            keys = range_hashes(words, begins, begins + size)
            _, one, which = np.unique(keys, return_index=True, return_inverse=True)
            self.windows.append(symbols[begins[one][:, None] + np.arange(size)])
            pairs = np.unique(np.stack([which, item[rows[begins]]], 1), axis=0)
            pairs = pairs[pairs[:, 1] >= 0]
            self.items.append((np.searchsorted(pairs[:, 0], np.arange(len(one) + 1)), pairs[:, 1]))
        self.shortest = min((w.shape[1] for w in self.windows), default=0)


def _expand(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begins[i], begins[i] + 1, ... (counts[i] values) for every i, in one array."""
    return np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _runs(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, ...]:
    """Words per text, and of all runs of item words: symbols, row, byte range, and run lengths."""
    counts, parts = np.zeros(len(texts), np.int64), []
    for first, data, bounds in text_blocks(texts):
        words = hash_words(data, bounds, LETTERS)
        per_row = np.diff(words.offsets)
        counts[first : first + len(per_row)] = per_row
        if not phrases.shortest or not len(words.hashes):
            continue
        place = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
        known = np.flatnonzero(phrases.vocabulary[place] == words.hashes)
        if not len(known):
            continue
        row = np.repeat(np.arange(len(per_row)), per_row)[known]
        breaks = np.flatnonzero((np.diff(known) != 1) | (np.diff(row) != 0)) + 1
        begins = np.concatenate([[0], breaks])
        lengths = np.diff(np.concatenate([begins, [len(known)]]))
        long = lengths >= phrases.shortest
        begins, lengths = begins[long], lengths[long]
        at = _expand(begins, lengths)
        shift = bounds[row[at]]
        word = known[at]
        parts.append((place[word] + 2, first + row[at], words.starts[word] - shift, words.ends[word] - shift, lengths))
    if not parts:
        return counts, *(np.zeros(0, np.int64),) * 5
    return counts, *(np.concatenate(p) for p in zip(*parts, strict=True))


def _occurrences(symbols: np.ndarray, lengths: np.ndarray, phrases: Phrases):
    """Every place of every phrase: position in ``symbols``, its length, phrase group and phrase."""
    ends = np.cumsum(lengths)
    first = 0
    while first < len(lengths):
        base = ends[first] - lengths[first]
        last = max(first + 1, int(np.searchsorted(ends, base + INDEX_SYMBOLS, "right")))
        # Runs stand between symbols 1; a single 0 closes the sequence.
        text = np.insert(symbols[base : ends[last - 1]], ends[first:last] - lengths[first:last] - base, 1)
        index = FMIndex(np.concatenate([text, [1, 0]]), len(phrases.vocabulary) + 2)
        for group, windows in enumerate(phrases.windows):
            low, high = index.search(windows)
            found = np.flatnonzero(high > low)
            count = (high - low)[found]
            at = index.locate(_expand(low[found], count))
            run = np.searchsorted(ends[first:last] - base + np.arange(1, last - first + 1), at, "right")
            yield base + at - run - 1, windows.shape[1], group, np.repeat(found, count)
        first = last


def _search(texts: pa.Array, phrases: Phrases) -> list[pa.Array]:
    counts, symbols, row, start, end, lengths = _runs(texts, phrases)
    begins, stops, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
    for at, size, group, phrase in _occurrences(symbols, lengths, phrases):
        begins.append(at)
        stops.append(at + size)
        first, items = phrases.items[group]
        held = np.unique(np.stack([row[at], phrase], 1), axis=0)
        n = first[held[:, 1] + 1] - first[held[:, 1]]
        owners.append(np.stack([np.repeat(held[:, 0], n), items[_expand(first[held[:, 1]], n)]], 1))
    begins, stops = np.concatenate(begins), np.concatenate(stops)
    order = np.argsort(begins, kind="stable")
    begins, stops = begins[order], np.maximum.accumulate(stops[order]) if len(order) else stops
    # A span ends where the next place begins behind all earlier ends, or in another run: there are words between runs.
    new, run = np.ones(len(begins), bool), np.repeat(np.arange(len(lengths)), lengths)[begins]
    new[1:] = (begins[1:] > stops[:-1]) | (run[1:] != run[:-1])
    first = np.flatnonzero(new)
    last = stops[np.concatenate([first[1:], [len(begins)]]) - 1] if len(first) else first
    first = begins[first]
    spans = pa.StructArray.from_arrays([pa.array(start[first]), pa.array(end[last - 1])], ["start", "end"])
    hit = np.bincount(row[first], last - first, len(texts)).astype(np.int64)
    owners = np.unique(np.concatenate(owners), axis=0)
    rows = np.arange(len(texts) + 1)
    return [
        pa.array(counts),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(row[first], rows), pa.int32()), spans),
        pa.array(hit),
        pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owners[:, 0], rows), pa.int32()),
            pa.array([phrases.ids[i] for i in owners[:, 1]], pa.string()),
        ),
    ]


def _search_more(found: pa.StructArray, phrases: Phrases) -> list[pa.Array]:
    """The result for the texts in ``found`` after its spans and item ids have joined those of ``phrases``."""
    texts, spans, ids = found.flatten()
    counts, more, _, more_ids = _search(texts, phrases)
    row = np.concatenate([pc.list_parent_indices(s).to_numpy() for s in (spans, more)])
    start, end = (np.concatenate([s.flatten().field(k).to_numpy(zero_copy_only=False) for s in (spans, more)]) for k in (0, 1))
    hit, parts = np.zeros(len(texts), np.int64), [np.zeros((3, 0), np.int64)]
    for first, data, bounds in text_blocks(texts):
        words, n = hash_words(data, bounds, LETTERS), len(bounds) - 1
        own = (row >= first) & (row < first + n)
        shift, size = bounds[row[own] - first], len(words.starts) + 1
        opened = np.bincount(np.searchsorted(words.starts, start[own] + shift), minlength=size)
        closed = np.bincount(np.searchsorted(words.starts, end[own] + shift), minlength=size)
        inside = np.flatnonzero(np.cumsum(opened - closed) > 0)
        text = np.repeat(np.arange(n), np.diff(words.offsets))[inside]
        hit[first : first + n] = np.bincount(text, minlength=n)
        new = np.flatnonzero((np.diff(inside, prepend=-2) != 1) | (np.diff(text, prepend=-1) != 0))
        last = np.append(new[1:], len(inside))[: len(new)] - 1
        shift = bounds[text[new]]
        parts.append(np.stack([first + text[new], words.starts[inside[new]] - shift, words.ends[inside[last]] - shift]))
    row, start, end = np.concatenate(parts, axis=1)
    merged = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
    return [
        counts,
        pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), merged),
        pa.array(hit),
        pa.array([sorted({*a, *b}) for a, b in zip(ids.to_pylist(), more_ids.to_pylist(), strict=True)], pa.list_(pa.string())),
    ]


def _item_blocks(items: DataFrame, window: int) -> Iterator[Phrases]:
    """The phrases of all items, ``ITEM_BYTES`` of text at a time."""
    ids, texts, size = [], [], 0
    for r in items.toLocalIterator():
        more = len((r.text or "").encode())
        if ids and size + more > ITEM_BYTES:
            yield Phrases(ids, pa.array(texts, pa.string()), window)
            ids, texts, size = [], [], 0
        ids.append(r.id)
        texts.append(r.text)
        size += more
    yield Phrases(ids, pa.array(texts, pa.string()), window)


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with the passages they share with ``items``.

    A phrase is ``window`` consecutive words of an item, or the whole item if
    it is shorter. Adds ``n_words``; ``spans``, the merged places of all
    phrases as byte ranges of the UTF-8 text; ``n_hit``, the words inside
    them; and ``item_ids``, the items with at least one phrase in the text,
    sorted as strings.

    Null and empty texts have no words and no spans. Repeated documents are
    searched each for itself; repeated items count once. An item without an
    id still marks words, but is not listed. Without items nothing is found.
    Between two blocks of items, the documents and what was found are stored.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    blocks = _item_blocks(items, window)
    phrases = next(blocks)
    found = append_columns(docs, text, RESULT, lambda column, phrases=phrases: _search(column, phrases))
    for phrases in blocks:
        found = cut_lineage(found, "passages").withColumn("_found", F.struct(F.col(f"`{text}`"), "spans", "item_ids"))
        found = append_columns(found, "_found", RESULT, lambda column, phrases=phrases: _search_more(column, phrases)).drop("_found")
    return found
