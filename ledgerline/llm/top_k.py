"""Exact search for the highest inner products, with vectors grouped by length.

A first look at the longest vectors gives each query a score that its answers
must reach. Divided by the query's length it is the length a candidate needs,
so shorter groups never meet the query. Within a group, the same score over
both lengths is the cosine a candidate needs, the local threshold. If it is
high, few vectors can have a fitting value in the query's largest coordinate,
and the group is pruned by that; if it is low, the group is pruned by length.
Exact products of what is left decide.

Queries meet the groups in blocks, and each meeting returns at most ``k`` rows
for each query, so no task holds more than one block and one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

GROUP = 16_384
QUERIES = 1_024
#: The longest vectors, which every query is held against first.
LONGEST = 4_096
#: From this local cosine threshold on, a group is pruned by coordinate.
STEEP = 0.3


def _matrix(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows; missing places at their ends are 0."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(lists.value_lengths())
    matrix = np.zeros((len(lists), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(lists.flatten())
    return matrix


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point does where no sum can exceed 2**53."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * width
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _meet(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of one group for each query of one block."""
    found: list[tuple[np.ndarray, ...]] = []
    if len(queries) and len(vectors):
        ids, own = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        q, v = _matrix(queries["vector"]), _matrix(vectors["vector"])
        width = max(q.shape[1], v.shape[1], 1)
        q, v = np.pad(q, ((0, 0), (0, width - q.shape[1]))), np.pad(v, ((0, 0), (0, width - v.shape[1])))
        q_length, v_length = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1)
        least = queries["least"].to_numpy(zero_copy_only=False).astype(float)
        least = np.where(np.isnan(least), -np.inf, least)
        with np.errstate(divide="ignore", invalid="ignore"):
            threshold = np.nan_to_num(least / (q_length * v_length.max()), nan=-np.inf)
            unit = np.where(v_length[:, None] > 0, v / v_length[:, None], 0)
        for i in np.flatnonzero(threshold <= 1 + 1e-9):
            if threshold[i] >= STEEP:
                at = int(np.abs(q[i]).argmax())
                x, t = q[i, at] / q_length[i], min(threshold[i], 1)
                reach = np.sqrt((1 - t * t) * max(0.0, 1 - x * x)) + 1e-9
                # A unit vector within the cosine t of the query has this coordinate within reach; a closer one may exceed it up to x itself.
                near = np.abs(unit[:, at] - x * t) <= reach + abs(x) * (1 - t)
            elif least[i] > 0:
                near = v_length * q_length[i] >= least[i] * (1 - 1e-9)
            else:
                near = np.ones(len(v), bool)
            rows = np.flatnonzero(near & (ids != own[i]))
            scores = _products(q[i : i + 1], v[rows])[0]
            best = np.lexsort((ids[rows], -scores))[:k]
            found.append((np.full(len(best), i), ids[rows[best]], scores[best]))
    row, vec_id, score = (np.concatenate([f[j] for f in found] or [np.zeros(0, np.int64)]) for j in range(3))
    picked = queries.select(["query_id", "query_hash"]).take(pa.array(row, pa.int64()))
    return picked.append_column("vec_id", pa.array(vec_id, pa.int64())).append_column("score", pa.array(score, pa.int64()))


def highest_products(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best vectors for each query.

    ``vector`` holds whole numbers. The queries are the rows where ``is_query``
    holds; every row with another id is a candidate. Equal scores go to the
    smaller id. With fewer candidates than ``k``, all are returned.

    Rows without an id or vector, and vectors with a null, infinite or NaN
    component, take no part. A shorter vector counts as followed by zeros.
    Repeated candidates each take a rank; repeated queries are answered once.
    """
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("is_query")
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = cut_lineage(rows.withColumn("length", length), "vectors")
    longest = rows.select("vec_id", "vector").orderBy(F.desc("length"), "vec_id").limit(LONGEST).toArrow()
    long_ids, long_vectors = longest["vec_id"].to_numpy(), _matrix(longest["vector"])

    def bound(batches):
        for batch in batches:
            scores = _products(_matrix(batch["vector"]), long_vectors).astype(float)
            scores[batch["vec_id"].to_numpy()[:, None] == long_ids] = -np.inf
            least = np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], names=[*batch.schema.names, "least"])

    queries = rows.where("is_query").select(F.col("vec_id"), "vector", "length", F.xxhash64("vector").alias("query_hash"))
    queries = queries.dropDuplicates(["vec_id", "query_hash"])
    queries = queries.mapInArrow(bound, "vec_id long, vector array<double>, length double, query_hash long, least double")
    need = F.when((F.col("least") > 0) & (F.col("length") > 0), F.col("least") / F.col("length") * (1 - 1e-9)).otherwise(0.0)
    queries = cut_lineage(queries.withColumnRenamed("vec_id", "query_id").withColumn("need", need), "queries")

    n, n_queries = rows.count(), queries.count()
    steps = [i * GROUP / n for i in range(1, -(-n // GROUP))] if n else []
    edges = sorted(set(rows.approxQuantile("length", steps, 0.01))) if steps else []
    # Vectors of equal length all fall into one band of lengths, so bands are dealt out to groups of even size.
    band = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col("length"))) if edges else F.lit(0)
    rows = rows.withColumn("band", band)
    sizes = {r["band"]: r["count"] for r in rows.groupBy("band").count().collect()}
    parts = F.create_map(*[F.lit(x) for b, c in sizes.items() for x in (b, -(-c // GROUP))]) if sizes else F.create_map(F.lit(0), F.lit(1))
    blocks = -(-n_queries // QUERIES)
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(max(blocks, 1))))
    first = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col("need"))) if edges else F.lit(0)
    left = queries.withColumn("band", F.explode(F.sequence(first, F.lit(len(edges)))))
    left = left.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce(parts[F.col("band")], F.lit(1)) - 1)))
    right = rows.withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), parts[F.col("band")]).cast("int"))
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long"))))
    keys = ["block", "band", "part"]
    met = left.groupBy(*keys).cogroup(right.select("vec_id", "vector", *keys).groupBy(*keys))
    met = met.applyInArrow(lambda q, v: _meet(q, v, k), "query_id long, query_hash long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
