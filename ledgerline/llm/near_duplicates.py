"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from min-max hashing: every permutation of the shingle hashes
gives two signature values, the smallest and the largest, for one evaluation.
Bands of four values put similar documents into common buckets. Two documents
at the threshold of 0.75 miss each other in all 32 bands once in 200,000 pairs.

Candidates are confirmed on their full shingle sets, without forming all pairs
of a bucket. Documents with equal sets are one node. In each bucket, every node
first meets the bucket's leader, which links most of a group. Nodes that stay
apart from their leader then meet all others that share the leader with them,
in blocks of bounded size that return one link for each group found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import append_columns
from ledgerline.llm.components import connected_components
from ledgerline.llm.words import NOT_SPACE, hash_words, mix, range_hashes, text_blocks
from ledgerline.session import cut_lineage

SHINGLE_WORDS = 5
PERMUTATIONS = 64
BAND_VALUES = 4
#: Nodes on either side of one block of comparisons.
BLOCK = 500
#: Size of the filter that picks candidate documents, 8 MB.
FILTER_BITS = 1 << 26

_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _random.integers(1, 1 << 63, BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(texts: pa.Array):
    """Per block of texts: the first row, all distinct shingle hashes, sorted within each text, and how many each has."""
    for first, data, bounds in text_blocks(texts):
        words = hash_words(data, bounds, NOT_SPACE)
        ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
        begins = np.arange(len(words.hashes))
        # A text with fewer words than a shingle is one shingle.
        short = np.repeat(words.offsets[:-1], np.diff(words.offsets)) == begins
        begins = begins[(begins + SHINGLE_WORDS <= ends) | short]
        shingles = range_hashes(words.hashes, begins, np.minimum(begins + SHINGLE_WORDS, ends[begins]))
        at = np.searchsorted(begins, words.offsets)
        new = np.zeros(len(shingles), bool)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if a < b:
                part = shingles[a:b]
                part.sort()
                new[a] = True
                np.not_equal(part[1:], part[:-1], out=new[a + 1 : b])
        counts = np.diff(np.concatenate([[0], np.cumsum(new)])[at])
        yield first, shingles[new], counts


def _signatures(texts: pa.Array) -> list[pa.Array]:
    n, width = len(texts), 2 * PERMUTATIONS // BAND_VALUES
    sizes, content, bands, filled = np.zeros(n, np.int64), np.zeros(n, np.int64), [], np.zeros(n + 1, np.int64)
    for first, shingles, counts in _shingle_sets(texts):
        rows = np.flatnonzero(counts)
        sizes[first : first + len(counts)] = counts
        if not len(rows):
            continue
        at = np.concatenate([[0], np.cumsum(counts[rows])])[:-1]
        content[first + rows] = _content(shingles, counts[rows])
        values = np.empty((2 * PERMUTATIONS, len(rows)), np.uint64)
        for k, factor in enumerate(_FACTORS):
            order = shingles * factor
            values[k] = np.minimum.reduceat(order, at)
            values[PERMUTATIONS + k] = np.maximum.reduceat(order, at)
        keys = (values.reshape(width, BAND_VALUES, -1) * _BAND_FACTORS[:, None]).sum(1, dtype=np.uint64)
        bands.append(mix(keys + np.arange(width, dtype=np.uint64)[:, None]).T.ravel())
        filled[first + 1 + rows] = width
    return [
        pa.array(sizes),
        pa.array(content),
        pa.ListArray.from_arrays(pa.array(np.cumsum(filled), pa.int32()), pa.array(np.concatenate(bands or [np.zeros(0, np.uint64)]).view(np.int64))),
    ]


def _content(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash for each shingle set; ``counts`` has no zeros."""
    at = np.cumsum(counts) - counts
    return mix(np.add.reduceat(mix(shingles), at) + counts.astype(np.uint64)).view(np.int64)


def _full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of at least all ``nodes``, each once, without a shuffle of texts.

    A bitmap of fixed size, with a bit for the last digits of each node, goes
    to all tasks. It lets few other documents through while nodes are fewer
    than its bits; with more of them it filters less, but loses none.
    """
    slot = F.pmod("node", F.lit(FILTER_BITS)) + 1
    parts = nodes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["part"] - 1) * len(part) : row["part"] * len(part)] = part
    wanted = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        for batch in batches:
            for _, shingles, counts in _shingle_sets(batch["text"]):
                counts = counts[counts > 0]
                if not len(counts):
                    continue
                node = _content(shingles, counts)
                place = node % FILTER_BITS
                kept = wanted.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts[kept])]), pa.int32())
                sets = pa.ListArray.from_arrays(offsets, pa.array(shingles[np.repeat(kept, counts)].view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(node[kept]), sets], names=["node", "shingles"])

    return docs.select("text").mapInArrow(run, "node long, shingles array<long>").dropDuplicates(["node"])


def _compare(block: pa.Table, percent: int) -> pa.Table:
    """Links between the outliers of a block and its other nodes, one for each outlier and component."""
    outlier = block["outlier"].to_numpy()
    node, component = block["node"].to_numpy(), block["component"].to_numpy()
    sets = block["shingles"].combine_chunks()
    sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
    values, bounds = sets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
    sizes, owner = np.diff(bounds), np.repeat(np.arange(len(node)), np.diff(bounds))
    members = ~outlier[owner]
    order = np.argsort(values[members], kind="stable")
    known, of = values[members][order], owner[members][order]
    links = set()
    for x in np.flatnonzero(outlier):
        own = values[bounds[x] : bounds[x + 1]]
        low, high = np.searchsorted(known, own), np.searchsorted(known, own, "right")
        hits = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
        common = np.bincount(of[hits], minlength=len(node))
        linked = (100 * common >= percent * (sizes + sizes[x] - common)) & (component != component[x]) & ~outlier
        for group in np.unique(component[linked]):
            links.add((int(node[x]), int(node[linked & (component == group)][0])))
    return pa.table({"a": [a for a, _ in links], "b": [b for _, b in links]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def group_near_duplicates(docs: DataFrame, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for every row of ``docs``.

    Two documents are linked if their sets of five-word shingles have at least
    ``percent`` of their union in common. ``component_id`` is the smallest
    document id that links lead to; the document with this id is ``kept``.

    Words are split at white space, with A-Z as a-z. A text of one to four
    words is one shingle. Null, empty and blank texts have none and stay alone.
    Rows with equal texts are linked whatever their ids. A null id is only a
    component's id if the component has no other.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    signed = append_columns(hashed, "text", "n_shingles long, node long, bands array<long>", _signatures)
    signed = cut_lineage(signed.drop("text"), "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))
    buckets = cut_lineage(nodes.select("node", F.explode("bands").alias("band")), "bands")
    leaders = buckets.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    shared = buckets.join(leaders.select("band", "leader"), "band").select("leader", "node").distinct()
    shared = cut_lineage(shared, "candidates")

    sets = cut_lineage(_full_sets(docs, shared.select("node")), "sets")
    pairs = shared.where("leader <> node").select("leader", "node")
    pairs = pairs.join(sets, "node").join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("others")), "leader")
    common = F.size(F.array_intersect("shingles", "others"))
    links = pairs.where(100 * common >= percent * (F.size("shingles") + F.size("others") - common))
    links = cut_lineage(links.select(F.col("leader").alias("a"), F.col("node").alias("b")), "links")
    components = connected_components(links)

    apart = shared.select("leader", "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    of_leader = components.withColumnsRenamed({"node": "leader", "component": "leading"})
    apart = apart.join(of_leader, "leader", "left").withColumn("outlier", F.col("component") != F.coalesce("leading", "leader"))
    apart = cut_lineage(apart.drop("leading"), "apart")
    counts = apart.groupBy("leader").agg(F.count("*").alias("n"), F.count_if("outlier").alias("n_out")).where("n_out > 0")
    rows, columns = F.ceil(F.col("n_out") / BLOCK).cast("int"), F.ceil(F.col("n") / BLOCK).cast("int")
    apart = apart.join(counts, "leader")
    row, column = F.pmod(F.col("node"), rows), F.pmod(F.col("node"), columns)
    # Outliers meet every block of nodes, and all nodes meet every block of outliers.
    across = apart.where("outlier").select("leader", "node", "component", F.lit(True).alias("outlier"), row.alias("row"), F.explode(F.sequence(F.lit(0), columns - 1)).alias("column"))
    down = apart.select("leader", "node", "component", F.lit(False).alias("outlier"), F.explode(F.sequence(F.lit(0), rows - 1)).alias("row"), column.alias("column"))
    blocks = across.unionByName(down).join(sets, "node")
    more = blocks.groupBy("leader", "row", "column").applyInArrow(lambda block: _compare(block, percent), "a long, b long")
    components = connected_components(links.unionByName(cut_lineage(more, "more_links")))

    grouped = nodes.select("node", "doc_id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = grouped.join(smallest, "component").select("node", "component_id")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    found = signed.drop("bands").join(grouped, "node", "left").withColumn("component_id", alone)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash")
