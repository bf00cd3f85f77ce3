"""Write texts as flat files of token ids, and read documents back from them.

A folder of token files has two parts. ``ids`` holds unsigned 16-bit integers
(32-bit for vocabularies over 65,536), little-endian, with nothing between
them: the ids of all documents by ascending document id, each followed by the
end id. ``documents`` holds three signed 64-bit integers for each document: its
id, and the places in ``ids`` where it begins and ends. Files continue each
other in the order of their part numbers, so a file's first place is the sum of
the lengths of those before it.

Trainers memory-map the files (``TokenFiles``). Spark's own writer commits
them, so a lost or repeated task leaves no partial file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.words import EXACT, Words, hash_words, range_hashes, text_blocks
from ledgerline.session import cut_lineage

RECORD = np.dtype("<i8")
#: A missing document id, which sorts before all others.
NO_ID = -(1 << 63)
#: Texts whose ids a task holds at once when it reads, unless one text is longer.
READ_IDS = 1 << 22
#: Parts of texts whose ids a task remembers before it starts anew.
REMEMBERED = 1 << 21
EXACT_BYTES = np.frombuffer(EXACT, np.uint8) > 0


def words_stand_alone(definition: str) -> bool:
    """Whether a tokenizer drops white space before it merges, so that each word has its ids wherever it stands."""
    parts = json.loads(definition)
    normalizer, splitter = parts.get("normalizer") or {}, parts.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer] if normalizer else [])
    spaces = {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}
    first = (splitter.get("pretokenizers") or [splitter])[0]
    pattern = first.get("pattern", {}).get("Regex", "")
    alternatives = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d", "[\\p{L}]+", "[\\p{N}]", "[\\p{N}]+", "[^\\s\\p{L}\\p{N}]+"}
    return (
        all(n == spaces or n.get("type") in ("NFC", "Lowercase") for n in normalizers)
        and (first.get("type"), first.get("behavior"), first.get("invert")) == ("Split", "Removed", True)
        and set(pattern.split("|")) <= alternatives
        and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in parts.get("added_tokens", []))
    )


class WordEncoder:
    """Encodes texts; a tokenizer's ids of each distinct part of a text are worked out once while they are remembered.

    Parts are whole texts, unless words stand alone. Then they are words, cut further between ASCII letters or
    digits and ASCII signs, which such tokenizers never join. Signs of special strings and endings don't cut.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.alone = words_stand_alone(definition)
        joining = set("'" + "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values()))
        self.sides = np.array([0 if b > 127 or chr(b) in joining and not chr(b).isalnum() else 1 if chr(b).isalnum() else 2 for b in range(256)], np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known, self.sizes, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _parts(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        words = hash_words(data, bounds, EXACT)
        sides = self.sides[data]
        inside = np.flatnonzero(sides[1:] * sides[:-1] == 2) + 1
        inside = inside[EXACT_BYTES[data[inside]] & EXACT_BYTES[data[inside - 1]]]
        inside = np.setdiff1d(inside, words.starts, assume_unique=True)  # a text may begin where another ends
        starts, ends = np.sort(np.concatenate([words.starts, inside])), np.sort(np.concatenate([words.ends, inside]))
        return Words(starts, ends, range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends), np.searchsorted(starts, bounds))

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        if len(self.known) > REMEMBERED:
            self.forget()
        new = ~np.isin(hashes, self.known, assume_unique=True)
        strings = [data[a:b].tobytes().decode() for a, b in zip(starts[new], ends[new], strict=True)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        places = np.searchsorted(self.known, hashes[new])
        self.known = np.insert(self.known, places, hashes[new])
        self.starts = np.insert(self.starts, places, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, places, sizes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per block of texts, how many ids each text has, and all ids."""
        for _, data, bounds in text_blocks(texts):
            if not self.alone:
                strings = [data[a:b].tobytes().decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                found = [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
                sizes = np.fromiter(map(len, found), np.int64, len(found))
                yield sizes, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())
                continue
            parts = self._parts(data, bounds)
            distinct, one, part = np.unique(parts.hashes, return_index=True, return_inverse=True)
            self._learn(data, parts.starts[one], parts.ends[one], distinct)
            at = np.searchsorted(self.known, distinct)
            lengths = self.sizes[at][part]
            before = np.concatenate([[0], np.cumsum(lengths)])
            places = np.repeat(self.starts[at][part] - before[:-1], lengths) + np.arange(before[-1])
            yield np.diff(before[parts.offsets]), self.ids[places]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all whole texts of ``docs`` to ``folder``, which must not exist yet.

    ``definition`` is the JSON text of a tokenizer. It adds no special tokens;
    those inside a text count as it says. ``end_id`` follows each document.

    Null and empty texts have only the end id. Rows without an id come first
    and are read back without one. Repeated ids are kept as documents of their
    own. An empty table gives an empty folder. Other columns don't matter.
    """
    size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")

    def encode(batches):
        for batch in batches:
            row = 0
            for counts, ids in _encoder(definition).encode(batch["text"]):
                own = batch.slice(row, len(counts))
                row += len(counts)
                offsets = (np.concatenate([[0], np.cumsum(counts)]) * kind.itemsize).astype(np.int32)
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(kind))])
                yield pa.RecordBatch.from_arrays([own["doc_id"], own["place"], pa.array(counts + 1), packed], names=["doc_id", "place", "n", "ids"])

    own_id = F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(NO_ID)).alias("doc_id")
    docs = docs.select(own_id, F.monotonically_increasing_id().alias("place"), F.col(f"`{text}`").alias("text"))
    tokens = cut_lineage(docs.mapInArrow(encode, "doc_id long, place long, n long, ids binary"), "token_ids")
    order = ["doc_id", "place"]
    # The writer puts its line separator after every row: here, the end id.
    end = np.array([end_id], kind).tobytes().decode("latin-1")
    ids = tokens.repartitionByRange(*order).sortWithinPartitions(*order).select(F.col("ids").cast("string"))
    ids.write.options(encoding="ISO-8859-1", lineSep=end).text(f"{folder}/ids")

    sizes = tokens.select(*order, "n").repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    sizes = cut_lineage(sizes, "token_sizes")
    # One row for each part goes through a single task.
    bases = sizes.groupBy("part").agg(F.sum("n").alias("ids"))
    bases = bases.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("base"))
    last = F.col("base") + F.sum("n").over(Window.partitionBy("part").orderBy(*order))
    places = sizes.join(F.broadcast(bases), "part").select("doc_id", (last - F.col("n")).alias("start"), last.alias("stop"))

    def records(batches):
        for batch in batches:
            rows = np.stack([np.asarray(c) for c in batch.columns], 1).astype(RECORD)
            # The last byte of a place is 0; the writer adds it.
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()[:-1] for r in rows], pa.binary())], names=["record"])

    places = places.repartitionByRange("start").sortWithinPartitions("start").mapInArrow(records, "record binary")
    places.select(F.col("record").cast("string")).write.options(encoding="ISO-8859-1", lineSep="\0").text(f"{folder}/documents")
    spark = docs.sparkSession
    spark.createDataFrame([(kind.str, end_id)], "kind string, end_id long").write.json(f"{folder}/format")


def _map(uri: str, kind: np.dtype) -> np.ndarray:
    """The numbers of a file: memory-mapped if a mounted path leads to it, else read through its file system."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return np.memmap(unquote(parts.path), kind, "r")
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


class TokenFiles:
    """Random access to the documents of a folder of token files, by their place in the order of ids."""

    def __init__(self, ids: list[tuple[str, int]], documents: list[tuple[str, int]], kind: str) -> None:
        """Takes the files of both parts with their lengths in bytes, in order."""
        self.kind = np.dtype(kind)
        self.ids, self.documents = [f for f, _ in ids], [f for f, _ in documents]
        self.first_id = np.cumsum([0] + [n // self.kind.itemsize for _, n in ids])
        self.first_document = np.cumsum([0] + [n // (3 * RECORD.itemsize) for _, n in documents])
        self._open: dict[str, np.ndarray] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenFiles:
        """List the files of ``folder``; the result can be sent to tasks."""

        def files(part: str) -> list[tuple[str, int]]:
            rows = spark.read.format("binaryFile").load(f"{folder}/{part}").where("length > 0").select("path", "length").collect()
            return sorted(((r["path"], r["length"]) for r in rows), key=lambda f: int(f[0].rsplit("/", 1)[1].split("-")[1]))

        return cls(files("ids"), files("documents"), spark.read.json(f"{folder}/format").first()["kind"])

    def __len__(self) -> int:
        return int(self.first_document[-1])

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_open": {}}

    def _numbers(self, file: str, kind: np.dtype) -> np.ndarray:
        if file not in self._open:
            if len(self._open) >= 4:
                self._open.clear()
            self._open[file] = _map(file, kind)
        return self._open[file]

    def places(self, part: int) -> np.ndarray:
        """Document id, start and end of every document in one file of ``documents``."""
        return self._numbers(self.documents[part], RECORD).reshape(-1, 3)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from one place to another, which may lie in several files."""
        parts = []
        while start < stop:
            file = int(np.searchsorted(self.first_id, start, "right")) - 1
            last = min(stop, int(self.first_id[file + 1]))
            parts.append(self._numbers(self.ids[file], self.kind)[start - self.first_id[file] : last - self.first_id[file]])
            start = last
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, self.kind)])

    def __getitem__(self, number: int) -> np.ndarray:
        """The ids of one document, with its end id."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        part = int(np.searchsorted(self.first_document, number, "right")) - 1
        _, start, stop = self.places(part)[number - self.first_document[part]]
        return self.tokens(int(start), int(stop))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every document.

    Each task maps the files that hold its documents.
    """
    files = TokenFiles.open(spark, folder)

    def read(batches):
        for batch in batches:
            for part in batch["part"].to_pylist():
                places, row = files.places(part), 0
                while row < len(places):
                    end = max(row + 1, int(np.searchsorted(places[:, 2], places[row, 1] + READ_IDS, "right")))
                    own = places[row:end]
                    ids = files.tokens(int(own[0, 1]), int(own[-1, 2])).astype("<u4")
                    bounds = np.append(own[:, 1], own[-1, 2]) - own[0, 1]
                    packed = pa.BinaryArray.from_buffers(pa.binary(), len(own), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])
                    doc_id = pa.array(own[:, 0], mask=own[:, 0] == NO_ID)
                    yield pa.RecordBatch.from_arrays(
                        [doc_id, pa.array(own[:, 1]), pa.array(own[:, 2] - own[:, 1]), packed], names=["doc_id", "start", "n_tokens", "ids"]
                    )
                    row = end

    parts = spark.range(0, len(files.documents), numPartitions=max(1, len(files.documents))).select(F.col("id").alias("part"))
    return parts.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
