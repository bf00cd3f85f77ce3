"""Word positions and 64-bit word hashes of whole Arrow text columns.

The text operators compare words, not bytes. This module finds the words of
a column of UTF-8 texts and hashes each of them with a few numpy operations
over the column's byte buffer, so no Python object is made per word. Letters
A-Z count as a-z; other characters keep their case. A null text has no words.

Texts are handled in blocks of whole texts, so working memory follows the
block size (or the longest single text), not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20



def _folding(inside: set[int]) -> bytes:
    """A byte translation table: word bytes with A-Z as a-z, and 0 for all others."""
    lower = bytes(range(256)).lower()
    return bytes(lower[b] if b in inside else 0 for b in range(256))


_SPACE = {0x20, *range(0x09, 0x0E)}
_NOT_LETTERS = {*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}

#: Words are what white space separates. A NUL character belongs to a word and is hashed as 1.
NOT_SPACE = b"\x01" + _folding(set(range(256)) - _SPACE)[1:]

#: Like NOT_SPACE, but with A-Z as they are; a NUL character is hashed as a byte that no UTF-8 text has.
EXACT = b"\xff" + bytes(0 if b in _SPACE else b for b in range(1, 256))

#: Words are runs of digits, letters and non-ASCII characters.
LETTERS = _folding(set(range(256)) - _NOT_LETTERS)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a block of texts: byte range, hash, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        _powers[base] = have
    return have[:n]


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
    """Each range ``values[start:end]`` as one polynomial of its values, which depends on order, not on position.

    Such sums can be values themselves: with ``places``, how many plain values
    come before each, and one more for the end, a range of them gives the sum
    of all the plain values in it.
    """
    if places is None:
        places = np.arange(len(values) + 1)
    n = int(places.max(initial=0)) + 1
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(n)[places[:-1]], out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(n, _INVERSE)[places[starts]]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range ``values[start:end]`` that depends on order, not on position."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(values) + 1, _INVERSE)[starts])


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: first row, bytes, and byte offsets of the rows in them."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, bounds, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def hash_words(data: np.ndarray, rows: np.ndarray, table: bytes) -> Words:
    """Find and hash the words of a block; ``table`` (NOT_SPACE or LETTERS) says which bytes belong to words."""
    folded = np.frombuffer(data.tobytes().translate(table), np.uint8)
    flags = np.zeros(len(data) + 2, bool)
    np.not_equal(folded, 0, out=flags[1:-1])
    edges = flags[1:] != flags[:-1]
    cuts = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    cuts = np.unique(cuts[flags[cuts] & flags[cuts + 1]])  # a word never runs on into the next text
    edges = np.flatnonzero(edges)
    if len(cuts):
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
    starts, ends = edges[::2], edges[1::2]
    return Words(starts, ends, range_hashes(folded.astype(np.uint64), starts, ends), np.searchsorted(starts, rows))
