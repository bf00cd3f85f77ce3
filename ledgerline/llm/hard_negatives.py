"""Mine hard negatives: rows of other labels that score almost as high with an anchor as its own kind does.

Scores are inner products. Every vector gets one more component, which makes
all of them equally long; close to an anchor then means a high score. A cover
tree over the vectors gives each node a center and the distance that covers its
points, so a node's scores lie within that distance, times the anchor's length,
of its center's score.

The top level of the tree is spread over the cluster: centers from a bounded
sample, and every row in the group of its nearest center. A search only goes to
groups whose scores can reach its window. There it descends the group's own
tree, best node first, skips nodes outside the window or below what it has
found, and scores the rows of the leaves exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.top_k import _matrix, _products
from ledgerline.session import cut_lineage

#: Rows that the first centers and thresholds come from, and the most groups they make.
SAMPLE = 4_096
GROUPS = 256
#: Rows of one part of a group, which one task holds, and searches that meet it at once.
PART = 32_768
SEARCHES = 16_384
LEAF = 256
CHILDREN = 16
#: Score windows are open by default.
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def _augment(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with one more component that makes each of them ``length`` long."""
    rest = np.maximum(length * length - (vectors * vectors).sum(1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def _distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - center) ** 2).sum(1))


def _cover(points: np.ndarray, radius: float, most: int) -> np.ndarray:
    """Numbers of up to ``most`` points, over ``radius`` apart, that leave no point further away if that many can.

    Each is the first point not covered yet. The furthest one would often stand alone.
    """
    centers, nearest = [0], _distances(points, points[0])
    while len(centers) < most and nearest.max() > radius:
        centers.append(int((nearest > radius).argmax()))
        nearest = np.minimum(nearest, _distances(points, points[centers[-1]]))
    return np.array(centers)


class CoverTree:
    """Nodes level by level: center, covering radius and parent; leaves also have their points."""

    def __init__(self, points: np.ndarray) -> None:
        centers, radii, parents, leaves, level = [], [], [], {}, [(np.arange(len(points)), -1)]
        while level:
            below = []
            for own, parent in level:
                center = points[own[0]]
                distance = _distances(points[own], center)
                radius, node = distance.max(), len(centers)
                centers.append(center), radii.append(radius), parents.append(parent)
                if len(own) <= LEAF or not radius:
                    leaves[node] = own
                    continue
                chosen = own[_cover(points[own], radius / 2, CHILDREN)]
                nearest = np.stack([_distances(points[own], points[c]) for c in chosen]).argmin(0)
                # A child's center comes first among its points.
                below += [(np.append(c, own[(nearest == i) & (own != c)]), node) for i, c in enumerate(chosen)]
            level = below
        self.centers, self.radii, self.parents, self.leaves = np.array(centers), np.array(radii), np.array(parents), leaves

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that each vector can have with the points of each node."""
        middle = vectors @ self.centers[:, : vectors.shape[1]].T
        reach = np.sqrt((vectors * vectors).sum(1))[:, None] * self.radii + 1e-9 * np.abs(middle) + 1e-6
        return middle - reach, middle + reach


def _best(search: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each search, best first; equal scores go to the smaller id."""
    order = np.lexsort((vec_id, -score, search))
    rank = np.arange(len(order)) - np.searchsorted(search[order], search[order])
    return order[rank < k]


def _descend(searches: pa.Table, rows: pa.Table, k: int, same: bool) -> pa.Table:
    """The ``k`` best rows of one part of a group for each search, within its window."""
    q, v = _matrix(searches["vector"]), _matrix(rows["vector"])
    width = max(q.shape[1], v.shape[1], 1)
    q, v = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, v))
    ids, own_id = rows["vec_id"].to_numpy(), searches["anchor_id"].to_numpy()
    labels, own_label = rows["label"].to_numpy(), searches["label"].to_numpy()
    low, high = searches["low"].to_numpy().copy(), searches["high"].to_numpy()
    search, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(q) and len(v):
        tree = CoverTree(_augment(v, np.sqrt((v * v).sum(1).max())))
        least, most = tree.bounds(q)
        leaves = np.array(list(tree.leaves))
        # A leaf counts if all nodes above it do.
        open_ = np.ones_like(most, bool)
        for node, parent in enumerate(tree.parents):
            open_[:, node] = (most[:, node] >= low) & (least[:, node] <= high) & (parent < 0 or open_[:, parent])
        left = np.where(open_[:, leaves], most[:, leaves], -np.inf)
        order, visited = np.argsort(-left, axis=1), 0
        # Every search takes its best leaf, then its next best ones, more each time, as long as they can still add to it.
        while visited < len(leaves):
            batch, new = order[:, visited : 4 * visited + 1], []
            visited += batch.shape[1]
            score = np.take_along_axis(left, batch, 1)
            going, column = np.nonzero((score >= low[:, None]) & (score > -np.inf))
            if not len(going):
                break
            leaf = batch[going, column]
            by = np.argsort(leaf, kind="stable")
            for own in np.split(by, np.flatnonzero(np.diff(leaf[by])) + 1):
                points, own = tree.leaves[int(leaves[leaf[own[0]]])], going[own]
                products = _products(q[own], v[points])
                fits = (products >= low[own, None]) & (products <= high[own, None]) & (ids[points] != own_id[own, None])
                fits &= (labels[points] == own_label[own, None]) == same
                row, column = np.nonzero(fits)
                new.append((own[row], points[column], products[row, column]))
            search, found, scores = (np.concatenate([old, *more]) for old, more in zip((search, found, scores), zip(*new, strict=True), strict=True))
            best = _best(search, ids[found], scores, k)
            search, found, scores = search[best], found[best], scores[best]
            full = np.flatnonzero(search[k - 1 :] == search[: max(0, len(search) - k + 1)])
            low[search[full]] = np.maximum(low[search[full]], scores[full + k - 1])
    picked = searches.select(["search"]).take(pa.array(search))
    return picked.append_column("vec_id", pa.array(ids[found], pa.int64())).append_column("score", pa.array(scores, pa.int64()))


class _Groups:
    """The top level of the tree: which group each row is in, and which groups a search can need."""

    def __init__(self, rows: DataFrame) -> None:
        longest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()[0]
        self.length = float(np.sqrt(longest or 0))
        sample = rows.select("vec_id", "label", "vector").orderBy(F.xxhash64("vec_id", F.lit(7)), "vec_id").limit(SAMPLE).toArrow()
        self.ids, self.labels, self.vectors = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["vector"])
        points = _augment(self.vectors, self.length) if len(self.ids) else np.zeros((1, 1))
        n = rows.count()
        self.centers = points[_cover(points, 0, min(GROUPS, -(-n // PART) or 1))]
        grouped = rows.mapInArrow(self._assign, "vec_id long, label long, vector array<double>, is_anchor boolean, `group` int, distance double")
        grouped = cut_lineage(grouped, "groups")
        sizes = grouped.groupBy("group").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()
        self.radii = np.full(len(self.centers), -1.0)
        self.parts = [1] * len(self.centers)
        for r in sizes:
            self.radii[r["group"]], self.parts[r["group"]] = r["radius"], -(-r["n"] // PART)
        parts = F.element_at(F.array(*map(F.lit, self.parts)), F.col("group") + 1)
        self.rows = grouped.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "rows"}

    def _near(self, vectors: np.ndarray) -> np.ndarray:
        vectors = np.pad(vectors, ((0, 0), (0, max(0, self.centers.shape[1] - 1 - vectors.shape[1]))))
        return _augment(vectors, self.length)

    def _assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, centers = self._near(_matrix(batch["vector"])), self.centers
            centers = np.pad(centers[:, :-1], ((0, 0), (0, max(0, points.shape[1] - centers.shape[1]))))
            centers = np.column_stack([centers, self.centers[:, -1]])
            distances = np.stack([_distances(points, c) for c in centers])
            group = distances.argmin(0)
            arrays = [pa.array(group, pa.int32()), pa.array(distances[group, np.arange(len(group))])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, "group", "distance"])

    def reachable(self, k: int, same: bool):
        """Adds to each search the groups that its window can need; its lower end rises to what the sample already gives."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                q, label = _matrix(batch["vector"]), batch["label"].to_numpy()
                low, high = batch["low"].to_numpy().copy(), batch["high"].to_numpy()
                products = _products(q, self.vectors)
                fits = ((self.labels == label[:, None]) == same) & (self.ids != batch["anchor_id"].to_numpy()[:, None])
                fits &= (products >= low[:, None]) & (products <= high[:, None])
                if products.shape[1] >= k:
                    low = np.maximum(low, np.sort(np.where(fits, products, LOWEST), axis=1)[:, -k])
                width = self.centers.shape[1] - 1
                # Components beyond the sample's are 0 in every center.
                middle = np.pad(q, ((0, 0), (0, max(0, width - q.shape[1]))))[:, :width] @ self.centers[:, :-1].T
                reach = np.sqrt((q * q).sum(1))[:, None] * self.radii + 1e-9 * np.abs(middle) + 1e-6
                near = (middle + reach >= low[:, None]) & (middle - reach <= high[:, None]) & (self.radii >= 0)
                offsets = pa.array(np.append(0, np.cumsum(near.sum(1))), pa.int32())
                groups = pa.ListArray.from_arrays(offsets, pa.array(np.nonzero(near)[1], pa.int32()))
                home = pa.array(np.where(self.radii >= 0, middle, -np.inf).argmax(1), pa.int32())
                columns = [batch[c] for c in ("search", "anchor_id", "label", "vector")]
                names = ["search", "anchor_id", "label", "vector", "low", "high", "groups", "home"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(low), pa.array(high), groups, home], names=names)

        return run

    def search(self, searches: DataFrame, k: int, same: bool) -> DataFrame:
        """``search``, ``vec_id``, ``score`` and ``rank`` of the ``k`` best rows in each search's window."""
        schema = "search long, anchor_id long, label long, vector array<double>, low long, high long, groups array<int>, home int"
        searches = cut_lineage(searches.select("search", "anchor_id", "label", "vector", "low", "high").mapInArrow(self.reachable(k, same), schema), "searches")
        # Blocks of searches that start near the same center need the same groups.
        counts = {r["home"]: r["count"] for r in searches.groupBy("home").count().collect()}
        sizes = [counts.get(h, 0) for h in range(len(self.centers))]
        of_home = lambda values: F.element_at(F.array(*[F.lit(int(x)).cast("long") for x in values]), F.col("home") + 1)
        place = of_home(np.cumsum([0, *sizes])[:-1]) + F.pmod(F.xxhash64("search"), of_home(np.maximum(sizes, 1)))
        left = searches.withColumn("block", F.floor(place / SEARCHES)).withColumn("group", F.explode("groups"))
        parts = F.element_at(F.array(*map(F.lit, self.parts)), F.col("group") + 1)
        left = left.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("groups", "home")
        keys = ["group", "part", "block"]
        needed = left.select(F.col("group").alias("of"), F.col("part").alias("piece"), F.col("block").alias("by")).distinct()
        right = self.rows.select("vec_id", "label", "vector", "group", "part")
        right = right.join(needed, (F.col("group") == F.col("of")) & (F.col("part") == F.col("piece"))).drop("group", "part")
        met = left.groupBy(*keys).cogroup(right.groupBy("of", "piece", "by"))
        met = met.applyInArrow(lambda q, v: _descend(q, v, k, same), "search long, vec_id long, score long")
        best = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
        return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    vec_id: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vector`` holds whole numbers, ``label`` integers. The anchors are the rows
    where ``is_anchor`` holds. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores. For each of them come the
    ``negatives`` best rows of other labels that score at least ``percent`` of
    the positive's score and no more than it. Equal scores go to the smaller
    id. Fewer rows than asked for are all returned; a pair without any has none.

    Rows without an id, label or vector, and vectors with a null, infinite or
    NaN component, take no part. A shorter vector counts as followed by zeros.
    Repeated rows each take a rank; a repeated anchor is answered once.
    """
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    groups = _Groups(cut_lineage(rows.dropna(subset=["vec_id", "label"]), "vectors"))
    anchors = groups.rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector").distinct()
    anchors = anchors.withColumn("search", F.xxhash64("anchor_id", "label", "vector"))
    window = anchors.withColumns({"low": F.lit(LOWEST), "high": F.lit(HIGHEST)})
    found = groups.search(window, positives, same=True)
    found = found.select(F.col("search").alias("anchor"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place"))
    pairs = anchors.withColumnRenamed("search", "anchor").join(found, "anchor").where("positive_score >= 0")
    lowest = F.expr(f"({percent} * positive_score + 99) div 100")
    pairs = cut_lineage(pairs.withColumn("search", F.xxhash64("anchor", "place")).withColumns({"low": lowest, "high": F.col("positive_score")}), "pairs")
    mined = groups.search(pairs, negatives, same=False)
    mined = mined.select("search", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return pairs.join(mined, "search").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
