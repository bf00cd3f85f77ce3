"""Remove runs of lines that already occurred earlier in the corpus.

Lines are hashed word by word (A-Z as a-z, any white space alike). A window is
the shortest stretch of whole lines from one line on, or up to it, that has at
least ``min_words`` words. Winnowing selects the line with the smallest hash of
every window as a fingerprint, so two texts that share a window are certain to
share a fingerprint, and only the selected lines are compared across texts.

Lines whose fingerprint occurs more than once are extended both ways, to the
windows that selected them. Each such window finds its first occurrence, and
all later ones are removed. Overlapping windows merge, so a repeated run goes as
a whole, however long it is.

No pairs of documents are formed, so a passage that a third of all documents
share costs no more than any other. Texts are read once; from then on a line is
one number, its words and its place.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import append_columns
from ledgerline.llm.words import NOT_SPACE, hash_words, mix, range_sums, text_blocks
from ledgerline.session import cut_lineage

LINES = "lines array<struct<number:int,words:int,sum:long>>"
FINGERPRINTS = "fingerprints array<struct<line:int,fingerprint:long>>"
WINDOWS = "windows array<struct<window:long,first:int,last:int>>"


def _lists(per_text: np.ndarray, **columns: np.ndarray) -> pa.Array:
    """One list of structs per text, ``per_text`` giving their lengths."""
    offsets = np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32)
    items = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(offsets), items)


def _lines_of_texts(texts: pa.Array) -> list[pa.Array]:
    """Per text its lines that have words: number, words and the sum of their hashes."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for row, data, bounds in text_blocks(texts):
        words = hash_words(data, bounds, NOT_SPACE)
        # Lines end at a line feed and at the end of each text.
        feeds = np.flatnonzero(data == 0x0A)
        text = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, feeds, "right") - 1])
        starts = np.concatenate([bounds[:-1], feeds + 1])
        order = np.lexsort((starts, text))
        text, starts = text[order], starts[order]
        begins = np.searchsorted(words.starts, starts)
        ends = np.append(begins[1:], len(words.hashes))
        number = np.arange(len(starts)) - np.searchsorted(text, text)
        full = ends > begins
        parts.append((row + text[full], number[full], (ends - begins)[full], range_sums(words.hashes, begins[full], ends[full])))
    text, number, n_words, sums = (np.concatenate(p) for p in zip(*parts, strict=True))
    per_text = np.bincount(text, minlength=len(texts))
    return [_lists(per_text, number=number.astype(np.int32), words=n_words.astype(np.int32), sum=sums.view(np.int64))]


class Windows(NamedTuple):
    """All windows of a batch of texts, by positions in the batch's list of lines."""

    first: np.ndarray
    last: np.ndarray
    #: The line that winnowing selects for each window.
    selected: np.ndarray
    hashes: np.ndarray
    #: Per line: its hash, and its text.
    line_hashes: np.ndarray
    text: np.ndarray


def _windows(lines: pa.ListArray, min_words: int) -> Windows:
    """The shortest stretches with ``min_words`` words that begin or end at each line, and their smallest lines."""
    flat = lines.flatten()
    text = np.repeat(np.arange(len(lines)), np.asarray(lines.value_lengths()))
    ends = np.cumsum(np.asarray(flat.field("words")), dtype=np.int64)
    begins = np.append(0, ends)
    begin_of_text = begins[np.searchsorted(text, text)]
    end_of_text = begins[np.searchsorted(text, text, "right")]
    forth = np.flatnonzero(begins[:-1] + min_words <= end_of_text)
    back = np.flatnonzero(ends - min_words >= begin_of_text)
    pairs = np.concatenate([
        np.stack([forth, np.searchsorted(ends, begins[forth] + min_words)], 1),
        np.stack([np.searchsorted(ends, ends[back] - min_words, "right"), back], 1),
    ])
    first, last = np.unique(pairs, axis=0).T
    sums = np.asarray(flat.field("sum")).view(np.uint64)
    hashes = mix(sums)
    # Ranks tell equal hashes apart by position, so the leftmost is selected.
    rank = np.empty(len(hashes) + 1, np.int64)
    order = np.argsort(hashes, kind="stable")
    rank[order] = np.arange(len(hashes))
    rank[-1] = len(hashes)
    smallest = np.minimum.reduceat(rank, np.stack([first, last + 1], 1).ravel())[::2] if len(first) else first
    places = np.append(begins[:-1] - begin_of_text, 0)
    return Windows(first, last, order[smallest], mix(range_sums(sums, first, last + 1, places)), hashes, text)


def _fingerprints(lines: pa.ListArray, min_words: int) -> list[pa.Array]:
    """Per text the lines that winnowing selects, by position among its lines with words."""
    found = _windows(lines, min_words)
    at = np.unique(found.selected)
    line = at - np.searchsorted(found.text, found.text[at])
    per_text = np.bincount(found.text[at], minlength=len(lines))
    return [_lists(per_text, line=line.astype(np.int32), fingerprint=found.line_hashes[at].view(np.int64))]


def _extended(found: pa.StructArray, min_words: int) -> list[pa.Array]:
    """Per text the windows around its lines in ``repeated``: hash, and number of the first and last line."""
    lines, repeated = found.field("lines"), found.field("repeated")
    windows = _windows(lines, min_words)
    text = np.repeat(np.arange(len(found)), np.asarray(repeated.value_lengths()))
    matched = np.zeros(len(windows.text), bool)
    matched[np.searchsorted(windows.text, text) + np.asarray(repeated.flatten())] = True
    kept = matched[windows.selected]
    first, last = windows.first[kept], windows.last[kept]
    number = np.asarray(lines.flatten().field("number"))
    per_text = np.bincount(windows.text[first], minlength=len(found))
    return [_lists(per_text, window=windows.hashes[kept].view(np.int64), first=number[first], last=number[last])]


def drop_repeated_lines(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines of passages that occur earlier, and with ``n_lines`` and ``n_removed``.

    The first occurrence is the one in the smallest document id (null ids
    last), then the earliest in the text; it stays. Repeats inside one text
    go as well. Other lines keep their order and wording.

    A null text stays null and has no lines; an empty text has one. Repeated
    rows (the same id and text) count as one document and are all treated
    alike. Columns named like the added ones are replaced.
    """
    key = [F.col(f"`{doc_id}`").alias("_id"), F.xxhash64(f"`{text}`").alias("_text_hash")]
    lines = append_columns(docs.select(*key, F.col(f"`{text}`").alias("_text")), "_text", LINES, _lines_of_texts)
    lines = cut_lineage(lines.select("_id", "_text_hash", "lines"), "lines")  # read three times below
    selected = append_columns(lines, "lines", FINGERPRINTS, lambda t: _fingerprints(t, min_words))
    selected = selected.select("_id", "_text_hash", F.inline("fingerprints"))
    shared = selected.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    repeated = selected.join(shared, "fingerprint", "left_semi").groupBy("_id", "_text_hash").agg(F.collect_set("line").alias("repeated"))
    repeated = repeated.withColumnsRenamed({"_id": "_r_id", "_text_hash": "_r_hash"})
    same_text = F.col("_id").eqNullSafe(F.col("_r_id")) & (F.col("_text_hash") == F.col("_r_hash"))
    found = lines.join(repeated, same_text).select("_id", "_text_hash", F.struct("lines", "repeated").alias("found"))
    windows = append_columns(found, "found", WINDOWS, lambda t: _extended(t, min_words))
    windows = cut_lineage(windows.select("_id", "_text_hash", F.inline("windows")), "windows")
    place = F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_text_hash", "first")
    sources = windows.groupBy("window").agg(F.min(place).alias("source"), F.max(place).alias("latest"))
    sources = sources.where("source < latest").select("window", "source")
    later = windows.join(sources, "window").where(place > F.col("source"))
    removed = later.groupBy("_id", "_text_hash").agg(F.collect_set(F.struct("first", "last")).alias("_runs"))

    docs = docs.drop("n_lines", "n_removed")
    joined = docs.select("*", *key).join(
        removed.withColumnsRenamed({"_id": "_r_id", "_text_hash": "_r_hash"}),
        same_text,
        "left",
    )
    lines = F.split(f"`{text}`", "\n", -1)
    gone = F.array_distinct(F.flatten(F.transform("_runs", lambda run: F.sequence(run["first"], run["last"]))))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    rest = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return joined.select(
        *[F.coalesce(rest, f"`{c}`").alias(c) if c.lower() == text.lower() else F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col(f"`{text}`").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(gone.isNull(), 0).otherwise(F.size(gone)).alias("n_removed"),
    )
