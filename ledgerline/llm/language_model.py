"""A Katz backoff language model over words, and the probability of texts under it.

The model predicts each word from the one before. Counts of word pairs get the
Good-Turing discount, and what that frees goes to the words not seen after a
history, in proportion to their own frequency, with weights that make all
probabilities of a history add up to one exactly.

Every word and every pair of the corpus keeps its own entry. Frequent words are
numbered, so that pairs of them take few bytes, and pairs are kept in slices of
similar size: all pairs of a history are in one slice, but those of a very
frequent word are spread over all slices, and only their sums are put together.
Texts are read in groups. A group sends each slice one packet of pairs to look up,
and the slice answers it with one packet of sums. Slices and groups both grow with
the square root of a large corpus, so that the number of packets grows no faster
than the corpus. Very frequent pairs are looked up where texts are read, since they
would crowd a slice. How many words and pairs count as frequent is bounded.

A text's tokens are its words and one end; the end is also what comes before
the first word. So each token is once a word and once a history.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import NOT_SPACE, hash_words, mix, text_blocks
from ledgerline.session import cut_lineage

END = np.uint64(0x656E64)
#: At most so many words, the most frequent, are numbered.
NUMBERED_WORDS = 1 << 19
#: At most so many pairs, the most frequent, are looked up where texts are read.
FREQUENT_PAIRS = 1 << 19
#: Tokens of the training texts per slice of pairs, at least. Words with over a quarter of that are spread over all slices.
SLICE_TOKENS = 1 << 20
#: Words are hashed in blocks of this size, which bounds the memory of a task.
BLOCK_BYTES = 1 << 20
#: Tokens of the texts that are handled together, at least, if a task has so many.
GROUP_TOKENS = 1 << 19
#: Slices and groups are made larger where a packet would be for fewer tokens than this on average.
PACKET_TOKENS = 256
#: Pair counts above this are taken as they are.
DISCOUNTED = 5
#: Slices answer in steps of 1 / STEPS, as integers: they take few bytes, and their sum doesn't depend on the order.
STEPS = float(1 << 32)

PACKED = "slice int, size int, packed binary"


def _groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Groups of whole texts, which are the first column: the other columns, all token hashes, and the text of each token.

    A group's last token is an end, so rolling its tokens by one gives what comes before each.
    """
    rows, tokens, lengths = [], [], []
    for batch in batches:
        others = batch.select(batch.schema.names[1:])
        for first, data, bounds in text_blocks(batch[0], BLOCK_BYTES):
            words = hash_words(data, bounds, NOT_SPACE)
            rows.append(others.slice(first, len(bounds) - 1))
            tokens.append(np.insert(words.hashes, words.offsets[1:], END))
            lengths.append(np.diff(words.offsets) + 1)
            if sum(map(len, tokens)) >= size:
                yield _group(rows, tokens, lengths)
                rows, tokens, lengths = [], [], []
    if tokens:
        yield _group(rows, tokens, lengths)


def _group(rows: list[pa.RecordBatch], tokens: list[np.ndarray], lengths: list[np.ndarray]) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    lengths = np.concatenate(lengths)
    return pa.Table.from_batches(rows), np.concatenate(tokens), np.repeat(np.arange(len(lengths)), lengths)


def _pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(mix(before) + after)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _count_words(batches):
    for _, tokens, _ in _groups(batches, GROUP_TOKENS):
        words, count = np.unique(tokens, return_counts=True)
        yield pa.RecordBatch.from_arrays([_longs(words), pa.array(count)], names=["word", "count"])


def _least_count(counts: DataFrame, most: int) -> int:
    """A count that at most ``most`` entries reach, from rows ``count`` and ``n``, how many have it.

    Counts are put together in steps of about a tenth, so few rows are collected.
    """
    steps = counts.groupBy(F.floor(F.log2("count") * 8).alias("step")).agg(F.min("count").alias("least"), F.sum("n").alias("n"))
    least = np.iinfo(np.int64).max
    for r in sorted(steps.collect(), reverse=True):
        most -= r.n
        if most < 0:
            break
        least = r.least
    return int(least)


@dataclass
class Numbering:
    """Numbers of the frequent words, by falling count, and how pairs are dealt to slices.

    In pairs, a word is its number, or its hash if it has none. A hash is as
    large as a number only once in 2**46 words.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    slices: int
    spread: int
    group_tokens: int

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, tokens: int) -> Numbering:
        by_count = np.lexsort((hashes, -counts))
        order = np.argsort(hashes[by_count])
        counts = counts[by_count]
        least = isqrt(PACKET_TOKENS * tokens)
        slice_tokens = max(SLICE_TOKENS, least)
        spread = int((counts * 4 > slice_tokens).sum())
        return cls(hashes[by_count][order], order.astype(np.uint64), counts, tokens // slice_tokens + 1, spread, max(GROUP_TOKENS, least))

    def words(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return tokens
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, self.numbers[at], tokens)

    def numbered(self, words: np.ndarray) -> np.ndarray:
        return words < np.uint64(len(self.hashes))

    def unpack(self, size: int, packed: bytes) -> np.ndarray:
        """The pairs of a slice: ``before``, ``after``, ``count``, ``after_count``."""
        pairs = _unpack(size, packed, 4)
        known = self.numbered(pairs[1])
        pairs[3, known] = self.counts[pairs[1, known].astype(np.int64)]
        return pairs

    def deal(self, before: np.ndarray, after: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The rows of ``columns``, packed per slice of their pair."""
        key = np.where(before < np.uint64(self.spread), _pair_keys(before, after), mix(before))
        slices, order = _in_order((key >> np.uint64(32)) % np.uint64(self.slices))
        slices, starts = np.unique(slices, return_index=True)
        if len(slices):
            bounds = np.append(starts, len(order))
            columns = [c[order] for c in columns]
            packed = [_pack(*[c[start:end] for c in columns]) for start, end in pairwise(bounds.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(slices.astype(np.int32)), pa.array(np.diff(bounds).astype(np.int32)), pa.array(packed, pa.binary())], names=["slice", "size", "packed"])


def _pack(first: np.ndarray, *others: np.ndarray) -> bytes:
    """64-bit columns as compressed bytes: the first, which has long runs, by its steps; all by the place of their bytes."""
    data = np.empty((8, 1 + len(others), len(first)), np.uint8)
    for i, column in enumerate((np.diff(first, prepend=np.uint64(0)), *others)):
        data[:, i] = column.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(pa.py_buffer(data), "zstd", asbytes=True)


def _unpack(size: int, packed: bytes, columns: int) -> np.ndarray:
    data = np.frombuffer(pa.decompress(packed, size * columns * 8, "zstd"), np.uint8)
    values = data.reshape(8, -1).T.copy().view("<u8").reshape(columns, size)
    np.cumsum(values[0], out=values[0])
    return values


def _in_order(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values below 2**32 in rising order, and their places, which rise among equal ones."""
    both = np.sort(values << np.uint64(32) | np.arange(len(values), dtype=np.uint64))
    return both >> np.uint64(32), (both & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _small(words: np.ndarray) -> np.ndarray:
    """Words as values below 2**32 in the same order: numbers stay, hashes become their ranks above all numbers."""
    least = np.uint64(1 << 31)
    large = words >= least
    small = words.copy()
    small[large] = np.unique(words[large], return_inverse=True)[1].astype(np.uint64) + least
    return small


def _merge(pairs: np.ndarray) -> np.ndarray:
    """Rows ``before``, ``after``, ``count``, ``after_count``, sorted, with the counts of equal pairs added up."""
    keys = _small(pairs[0])
    keys <<= np.uint64(32)
    keys |= _small(pairs[1])
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    merged = pairs[:, order[starts]]
    if len(starts):
        merged[2] = np.add.reduceat(pairs[2][order], starts)
    return merged


def _histories(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each history of sorted pairs starts, the history, and its sums.

    The sums are its count, the counts plus one of all words seen after it,
    and how many pairs have each count from 1 to DISCOUNTED + 1.
    """
    before, _, count, after_count = pairs
    starts = np.flatnonzero(np.append(True, before[1:] != before[:-1])[: len(before)])
    parts = [count, after_count + np.uint64(1), *[(count == r).astype(np.uint64) for r in range(1, DISCOUNTED + 2)]]
    sums = np.stack([np.add.reduceat(p, starts) if len(starts) else p for p in parts])
    return starts, before[starts], sums.astype(np.int64)


SUMS = [f"sum{i}" for i in range(DISCOUNTED + 3)]


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Katz's discount factors for counts 0 to DISCOUNTED + 1, the last for all above; 1 where too few pairs tell."""
    n = [counts_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    factors = np.ones(DISCOUNTED + 2)
    if n[1] and all(n[1:]):
        common = (DISCOUNTED + 1) * n[-1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if common < 1 else 1.0
            factors[r] = factor if 0 < factor <= 1 else 1.0
    return factors


@dataclass
class Weights:
    """What turns the counts of a slice into log10 probabilities."""

    numbering: Numbering
    #: Sums of the histories that are spread over all slices, one column for each.
    spread: np.ndarray
    factors: np.ndarray
    #: What word frequencies are divided by: all tokens, one more for each distinct word, and one for all others.
    everything: int

    def of(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Histories of a slice, their counts and log10 weights of backing off; and what each pair has over backing off."""
        starts, words, sums = _histories(pairs)
        whole = words < np.uint64(self.spread.shape[1])
        sums[:, whole] = self.spread[:, words[whole].astype(np.int64)]
        size, followers, n = sums[0], sums[1], sums[2:-1]
        r = np.arange(1, DISCOUNTED + 1)
        seen = (size - (r * (1 - self.factors[1:-1])) @ n) / size
        # A history whose counts leave nothing for new words gives up one part in its count plus one.
        kept = np.minimum(seen, size / (size + 1))
        backoff = np.log10((1 - kept) * self.everything / (self.everything - followers))
        _, _, count, after_count = pairs
        chance = np.log10(self.factors[np.minimum(count, DISCOUNTED + 1).astype(np.int64)] * count)
        single = np.log10((after_count + np.uint64(1)) / self.everything)
        of_history = np.log10(kept / seen / size) - backoff
        return words, size, backoff, chance - single + np.repeat(of_history, np.diff(np.append(starts, len(count))))


@dataclass
class KatzModel:
    """The tables of a trained model.

    ``slices`` holds all pairs with their counts. ``numbered`` has two rows for
    the numbered words: the log10 of the count plus one, and the log10 weight of
    words not seen after it. For all others, these follow from the slice that has
    their pairs. ``pairs`` has the keys of the very frequent pairs, and what their
    log10 probability has over that of backing off.
    """

    slices: DataFrame
    tokens: int
    distinct: int
    weights: Weights
    numbered: np.ndarray
    pairs: tuple[np.ndarray, np.ndarray]


def train(docs: DataFrame, text: str = "text") -> KatzModel:
    """Count the words and pairs of all texts of ``docs``; a null text counts as empty."""
    texts = docs.select(F.col(text).alias("text"))
    words = cut_lineage(texts.mapInArrow(_count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "word_counts")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("word")).first()
    frequent = F.col("count") >= _least_count(words.groupBy("count").agg(F.count("word").alias("n")), NUMBERED_WORDS)
    table = words.where(frequent).toArrow()
    numbering = Numbering.of(table["word"].to_numpy().view(np.uint64), table["count"].to_numpy(), total)

    def counted(batches, numbered: bool):
        """Pairs of each group of texts whose later word has a number, or has none."""
        for _, tokens, _ in _groups(batches, numbering.group_tokens):
            words = numbering.words(tokens)
            chosen = numbering.numbered(words) == numbered
            before, after = np.roll(words, 1)[chosen], words[chosen]
            yield _merge(np.stack([before, after, np.ones_like(before), np.zeros_like(before)]))

    def common(batches):
        for pairs in counted(batches, True):
            yield from numbering.deal(pairs[0], pairs[1], *pairs)

    def rare(batches):
        for pairs in counted(batches, False):
            yield pa.RecordBatch.from_arrays(list(map(_longs, pairs[:3])), names=["before", "after", "pairs"])

    def dealt(batches):
        for batch in batches:
            pairs = np.stack([np.asarray(batch[c]).view(np.uint64) for c in ("before", "after", "pairs", "count")])
            pairs = _merge(pairs)
            yield from numbering.deal(pairs[0], pairs[1], *pairs)

    def merged(slices: pa.Table) -> pa.Table:
        sizes = slices["size"].to_pylist()
        pairs, end = np.empty((4, sum(sizes)), np.uint64), 0
        for size, packed in zip(sizes, slices["packed"], strict=True):
            pairs[:, end : end + size] = _unpack(size, packed.as_py(), 4)
            end += size
        pairs = _merge(pairs)
        return pa.table({"slice": slices["slice"][:1], "size": pa.array([pairs.shape[1]], pa.int32()), "packed": pa.array([_pack(*pairs)], pa.binary())})

    # The count of a later word without a number comes from the table of words; no such word is frequent.
    others = texts.mapInArrow(rare, "before long, after long, pairs long").join(words.where(~frequent).withColumnRenamed("word", "after"), "after")
    others = others.select("before", "after", "pairs", "count").mapInArrow(dealt, PACKED)
    slices = texts.mapInArrow(common, PACKED).unionAll(others).groupBy("slice").applyInArrow(merged, PACKED)
    slices = cut_lineage(slices, "pair_counts")

    def unpacked(batches):
        for batch in batches:
            for r in batch.to_pylist():
                yield numbering.unpack(r["size"], r["packed"])

    def summed(batches):
        """The sums of each spread history, and at -1 those of all histories."""
        for pairs in unpacked(batches):
            _, histories, sums = _histories(pairs)
            some = histories < np.uint64(numbering.spread)
            sums = np.concatenate([sums.sum(axis=1, keepdims=True), sums[:, some]], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, histories[some].astype(np.int64))), *map(pa.array, sums)], names=["word", *SUMS])

    sums = slices.mapInArrow(summed, ", ".join(f"{c} long" for c in ["word", *SUMS]))
    found = {r[0]: r[1:] for r in sums.groupBy("word").agg(*[F.sum(c) for c in SUMS]).collect()}
    spread = np.array([found[i] for i in range(numbering.spread)], np.int64).reshape(-1, len(SUMS)).T
    factors = discounts(dict(enumerate(found.get(-1, [0] * len(SUMS))[2:], 1)))
    weights = Weights(numbering, spread, factors, total + distinct + 1)

    def numbered_words(batches):
        for pairs in unpacked(batches):
            words, size, backoff, _ = weights.of(pairs)
            chosen = numbering.numbered(words)
            yield pa.RecordBatch.from_arrays([_longs(words[chosen]), pa.array(np.log10(size[chosen] + 1)), pa.array(backoff[chosen])], names=["word", "base", "extra"])

    def pair_counts(batches):
        for pairs in unpacked(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in np.unique(pairs[2], return_counts=True)], names=["count", "n"])

    def frequent_pairs(batches):
        for pairs in unpacked(batches):
            chosen = (pairs[2] >= np.uint64(least)) & numbering.numbered(pairs[0])
            extra = weights.of(pairs)[3][chosen]
            yield pa.RecordBatch.from_arrays([_longs(_pair_keys(*pairs[:2, chosen])), pa.array(extra)], names=["pair", "extra"])

    table = slices.mapInArrow(numbered_words, "word long, base double, extra double").dropDuplicates(["word"]).toArrow()
    numbered = np.zeros((2, len(numbering.hashes)))
    numbered[:, table["word"].to_numpy()] = table["base"].to_numpy(), table["extra"].to_numpy()
    least = _least_count(slices.mapInArrow(pair_counts, "count long, n long"), FREQUENT_PAIRS)
    table = slices.mapInArrow(frequent_pairs, "pair long, extra double").toArrow()
    keys = table["pair"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return KatzModel(slices, total, distinct, weights, numbered, (keys[order], table["extra"].to_numpy()[order]))


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the table has, and the values of these."""
    if not len(table[0]):
        return np.zeros(len(keys), bool), table[1]
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    found = table[0][at] == keys
    return found, table[1][..., at[found]]


def _answers(texts: DataFrame, model: KatzModel) -> DataFrame:
    """For each group of texts, its own packet of sums and one from each slice that it asks.

    ``texts`` has the texts and ``_row``, which names them. There are as many rows
    as packets, not one for each text and slice.
    """
    weights, numbered, frequent_pairs = model.weights, model.numbered, model.pairs
    numbering = weights.numbering

    def asked(batches):
        """For each group of texts, a packet of pairs for each slice that has to look some up, and one of sums over the rest.

        The sums of each text are over its numbered words and frequent pairs.
        All other pairs are looked up, so also all whose history has no number.
        A group is named by its place and its rows: if a lost task is run again
        on rows in another order, its packets don't mix with those of before.
        """
        task = TaskContext.get().partitionId()
        for place, (rows, tokens, text_of) in enumerate(_groups(batches, numbering.group_tokens)):
            rows, n = rows["_row"].to_numpy().view(np.uint64), len(rows)
            group = blake2b(np.array([task, place]).tobytes() + rows.tobytes(), digest_size=8).digest()
            group = int.from_bytes(group, "little", signed=True)
            tokens = numbering.words(tokens)
            before = np.roll(tokens, 1)
            found, of_pairs = _find(frequent_pairs, _pair_keys(before, tokens))
            packets, names = 0, ["slice", "size", "packed", "group", "packets"]
            for batch in numbering.deal(before[~found], tokens[~found], text_of[~found].astype(np.uint64), before[~found], tokens[~found]):
                packets = len(batch)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([group] * packets), pa.nulls(packets, pa.int32())], names=names)
            known = numbering.numbered(tokens)
            base, extra = numbered[:, tokens[known].astype(np.int64)]
            known = text_of[known]
            extra = np.bincount(known, extra, n) + np.bincount(text_of[found], of_pairs, n)
            sums = [np.bincount(text_of, minlength=n), np.bincount(known, minlength=n), np.bincount(known, base, n), extra]
            packed = _pack(rows, *[c.view(np.uint64) for c in sums])
            own = [[group % numbering.slices], [n], [packed], [group], [packets]]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(own, (pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int32()), strict=True)], names=names)

    def look_up(slices: pa.Table) -> pa.Table:
        """The answer to each packet: for its texts, sums over their pairs in this slice.

        Each token is once a history. So a word without a number is looked up
        as the history of a pair: whether it is known, and its values.
        """
        asks = pc.and_(pc.is_valid(slices["group"]), pc.is_null(slices["packets"]))
        table, packets = slices.filter(pc.is_null(slices["group"])).to_pylist(), slices.filter(asks)
        words, pairs = (np.zeros(0, np.uint64), np.zeros((3, 0))), (np.zeros(0, np.uint64), np.zeros(0))
        if table:
            counts = numbering.unpack(table[0]["size"], table[0]["packed"])
            histories, size, backoff, extra = weights.of(counts)
            words = histories, np.stack([np.ones(len(size)), np.log10(size + 1), backoff])
            keys = _pair_keys(*counts[:2])
            order = np.argsort(keys)
            pairs = keys[order], extra[order]

        def answers(sizes: np.ndarray, packed: pa.ChunkedArray) -> Iterator[tuple[int, bytes]]:
            text_of, before, after = np.concatenate([_unpack(n, p.as_py(), 3) for n, p in zip(sizes.tolist(), packed, strict=True)], axis=1)
            sums = np.zeros((3, len(before)))
            alone = np.flatnonzero(~numbering.numbered(before))
            found, values = _find(words, before[alone])
            sums[:, alone[found]] = values
            found, extra = _find(pairs, _pair_keys(before, after))
            sums[2, found] += extra
            text_of |= np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << np.uint64(32)
            starts = np.flatnonzero(np.append(True, text_of[1:] != text_of[:-1]))
            sums = np.add.reduceat(sums, starts, axis=1)
            some = sums.any(axis=0)
            text_of, sums = text_of[starts[some]], np.rint(sums[:, some] * [[1], [STEPS], [STEPS]]).astype(np.int64).view(np.uint64)
            bounds = np.searchsorted(text_of >> np.uint64(32), np.arange(len(sizes) + 1, dtype=np.uint64))
            text_of &= np.uint64(0xFFFFFFFF)
            for start, end in pairwise(bounds.tolist()):
                yield end - start, _pack(text_of[start:end], *sums[:, start:end])

        sizes = packets["size"].to_numpy()
        # Packets are small if there are many slices, so some are looked up together.
        bounds = np.flatnonzero(np.diff(np.cumsum(sizes) // numbering.group_tokens, prepend=-1, append=-1))
        found = [a for start, end in pairwise(bounds.tolist()) for a in answers(sizes[start:end], packets["packed"][start:end])]
        answered = [packets["group"], packets["packets"], pa.array([n for n, _ in found], pa.int32()), pa.array([p for _, p in found], pa.binary())]
        names = ["group", "packets", "size", "packed"]
        return pa.concat_tables([pa.table(answered, names), slices.filter(pc.is_valid(slices["packets"])).select(names)])

    packets = texts.mapInArrow(asked, f"{PACKED}, group long, packets int")
    none = F.lit(None)
    slices = model.slices.select("slice", "size", "packed", none.cast("long").alias("group"), none.cast("int").alias("packets"))
    return packets.unionAll(slices).groupBy("slice").applyInArrow(look_up, "group long, packets int, size int, packed binary")


def _added(parts: pa.Table) -> pa.Table:
    """The sums of each text of a group, from its own packet and the answers of the slices."""
    own, answers = parts.filter(pc.is_valid(parts["packets"])).to_pylist(), parts.filter(pc.is_null(parts["packets"]))
    if len(own) != 1 or own[0]["packets"] != len(answers):
        raise RuntimeError("The texts came in another order when a lost task was run again; store them before scoring.")
    rows, tokens, known, base, extra = _unpack(own[0]["size"], own[0]["packed"], 5)
    sums = np.zeros((3, len(rows)), np.int64)
    for size, packed in zip(answers["size"].to_pylist(), answers["packed"], strict=True):
        text_of, *values = _unpack(size, packed.as_py(), 4)
        sums[:, text_of.astype(np.int64)] += np.stack(values).view(np.int64)
    columns = [tokens.view(np.int64), known.view(np.int64) + sums[0], base.view(np.float64) + sums[1] / STEPS, extra.view(np.float64) + sums[2] / STEPS]
    return pa.table([_longs(rows), *map(pa.array, columns)], ["_of", "_tokens", "_known", "_base", "_extra"])


def score(docs: DataFrame, model: KatzModel, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``n_known`` counts the tokens that occur in the training texts. ``score``
    is the log10 probability of the text under the model, ``base_score`` that
    under word frequencies alone, with one added to each count. A null text is
    scored as an empty one, which has only its end. Repeated rows score alike.
    Columns named like the new ones are replaced.
    """
    names = {"n_tokens", "n_known", "train_tokens", "base_score", "score"}
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in names])
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    sums = _answers(docs.select(F.col(text), row), model).groupBy("group").applyInArrow(_added, "_of long, _tokens long, _known long, _base double, _extra double")
    # Equal rows have equal sums.
    sums = sums.dropDuplicates(["_of"])
    base = F.col("_base") - F.col("_tokens") * float(np.log10(model.tokens + model.distinct + 1))
    return docs.select("*", row).join(sums, F.col("_row") == F.col("_of")).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.col("_tokens").alias("n_tokens"),
        F.col("_known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("_extra")).alias("score"),
    )
