"""Mine hard negatives: close vectors of another label, but not as close as a known positive.

The vectors are kept in a tree. A node of the tree has several split points, each row goes to the
subtree of the nearest one, and every split point stores the range of its distances to the rows of each sibling's
subtree. A search looks for scores in a window, which are distances in a ring around the
query. Where the ring, seen from some split point, misses the range that this point stores for a subtree, the subtree
holds no answer. The leaves that remain are compared exactly, so the split points decide the cost
and never the result.

Scores are inner products, larger ones being closer. For distances to follow them, each row gets one more component that gives
all rows the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.frames import stored, with_workers

WAYS = 8                  # split points of a node
LEAF_ROWS = 512           # wanted size of a leaf
SAMPLE_ROWS = 20_000      # rows from which split points are chosen, at most
SAMPLE_LEAF = 16          # a leaf has at least about so many rows of the sample
PART_ROWS = 100_000       # rows that a task compares at once, at most
SLACK = 1e-6              # for rounding, as a share of the common length


def usable_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, v`` with whole numbers ``floor(scale * x)`` as components.

    Rows with a null id, label, vector or component and those with an infinite or undefined component are
    left out. Of rows that share an id, the one with the smallest label and vector stays.
    """
    double = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform(double, lambda x: F.floor(scale * x).cast("double")).alias("v"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("r")).select("vec_id", "r.label", "r.v"))


@dataclass
class Node:
    """Split points with a subtree each: a node or the number of a leaf. ``near`` and ``far`` bound the distance of point i to subtree j."""
    points: np.ndarray
    below: list
    near: np.ndarray = field(default=None)
    far: np.ndarray = field(default=None)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


class Tree:
    """The split points, and the common length of all rows."""

    def __init__(self, sample: np.ndarray, length: float, leaf_rows: float, ways: int = WAYS):
        self.length, self.width, self.nodes, self.leaves = length, sample.shape[1], [], 0
        self.root = self._split(self.lifted(sample), max(leaf_rows, SAMPLE_LEAF), ways)

    def lifted(self, v: np.ndarray) -> np.ndarray:
        """Rows with the component that makes them as long as the others."""
        rest = np.sqrt(np.maximum(self.length ** 2 - (v * v).sum(1), 0))
        return np.column_stack([v, rest])

    def _split(self, rows: np.ndarray, leaf_rows: float, ways: int):
        if len(rows) > leaf_rows:
            # Each point is the row farthest from those chosen before it.
            chosen, nearest = [0], _distances(rows, rows[:1])[:, 0]
            while len(chosen) < ways and nearest.max() > SLACK * self.length:
                chosen.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
            if len(chosen) > 1:
                points = rows[chosen]
                side = _distances(rows, points).argmin(1)
                node = Node(points, [])
                self.nodes.append(node)
                node.below = [self._split(rows[side == j], leaf_rows, ways) for j in range(len(points))]
                return node
        self.leaves += 1
        return self.leaves - 1

    def place(self, rows: np.ndarray, seen=None) -> np.ndarray:
        """The leaf of each lifted row. ``seen`` gets the distances at every node on the way."""
        leaf = np.zeros(len(rows), np.int64)
        open_nodes = [(self.root, np.arange(len(rows)))]
        while open_nodes:
            node, at = open_nodes.pop()
            if not isinstance(node, Node):
                leaf[at] = node
            elif len(at):
                far = _distances(rows[at], node.points)
                side = far.argmin(1)
                if seen is not None:
                    seen(node, far, side)
                open_nodes += [(below, at[side == j]) for j, below in enumerate(node.below)]
        return leaf

    def ranges(self, blocks: Iterator[np.ndarray]) -> Iterator[tuple]:
        """(node, point, subtree, nearest, farthest) over all rows."""
        number = {id(node): i for i, node in enumerate(self.nodes)}
        near = [np.full((len(n.points),) * 2, np.inf) for n in self.nodes]
        far = [np.full((len(n.points),) * 2, -np.inf) for n in self.nodes]

        def seen(node, distance, side):
            for j in np.unique(side):
                own, n = distance[side == j], number[id(node)]
                near[n][:, j] = np.minimum(near[n][:, j], own.min(0))
                far[n][:, j] = np.maximum(far[n][:, j], own.max(0))
        for v in blocks:
            self.place(self.lifted(v), seen)
        for n, (a, b) in enumerate(zip(near, far)):
            for i, j in zip(*np.nonzero(np.isfinite(a))):
                yield n, int(i), int(j), float(a[i, j]), float(b[i, j])

    def set_ranges(self, rows) -> None:
        """Take the ranges of all rows; a subtree without any gets an empty range."""
        for node in self.nodes:
            node.near = np.full((len(node.points),) * 2, np.inf)
            node.far = np.full((len(node.points),) * 2, -np.inf)
        for n, i, j, near, far in rows:
            self.nodes[n].near[i, j], self.nodes[n].far[i, j] = near, far

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold a score from ``low`` to ``high``, each with the places of the queries for which they may."""
        # A query has no further component, so its squared distance to a row is this minus twice the score.
        both = (queries * queries).sum(1) + self.length ** 2
        slack = SLACK * (self.length + np.sqrt(both))
        inner, outer = (np.sqrt(np.maximum(both - 2 * s, 0)) for s in (high, low))
        flat = np.column_stack([queries, np.zeros(len(queries))])
        open_nodes = [(self.root, np.flatnonzero((low <= high) & (both - 2 * low >= 0)))]
        while open_nodes:
            node, at = open_nodes.pop()
            if not len(at):
                continue
            if not isinstance(node, Node):
                yield node, at
                continue
            d = _distances(flat[at], node.points)
            nearest = np.maximum(d - outer[at, None], inner[at, None] - d) - slack[at, None]
            farthest = d + outer[at, None] + slack[at, None]
            for j, below in enumerate(node.below):
                meets = ((nearest <= node.far[:, j]) & (farthest >= node.near[:, j])).all(1)
                open_nodes.append((below, at[meets]))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths, values = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


@dataclass
class Index:
    """Rows with their ``leaf`` and ``part``, the tree, and the number of parts of each leaf."""
    rows: DataFrame
    tree: Tree
    parts: dict[int, int]


def build_index(vectors: DataFrame, leaf_rows: int = LEAF_ROWS, sample_rows: int = SAMPLE_ROWS, ways: int = WAYS) -> Index | None:
    """Index all rows of ``usable_vectors``; None if there are none.

    Split points come from at most ``sample_rows`` rows; every row is placed and counts in the ranges. A leaf larger than
    its share, such as one of equal vectors, is cut into parts, so no task holds it whole.
    """
    spark = with_workers(vectors).sparkSession
    rows = stored(vectors, "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    n, width, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(square)).first()
    if not n:
        return None
    width = max(width, 1)
    picked = rows.select("v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()["v"]
    tree = Tree(_matrix(picked, width), np.sqrt(longest), leaf_rows * min(sample_rows, n) / n, ways)
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaf = shared.value.place(shared.value.lifted(_matrix(b["v"], width)))
            yield pa.record_batch([*b.columns, pa.array(leaf)], [*b.schema.names, "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(shared.value.ranges(_matrix(b["v"], width) for b in batches))
        if found:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], ["node", "point", "subtree", "near", "far"])

    placed = stored(rows.mapInArrow(place, "vec_id long, label long, v array<double>, leaf long"), "placed-vectors")
    ranges = (rows.select("v").mapInArrow(measure, "node long, point long, subtree long, near double, far double")
              .groupBy("node", "point", "subtree").agg(F.min("near"), F.max("far")))
    tree.set_ranges(ranges.collect())
    size = min(max(leaf_rows, n // tree.leaves), PART_ROWS)
    parts = {leaf: -(-count // size) for leaf, count in placed.groupBy("leaf").count().collect()}
    part_of = F.create_map(*[F.lit(x) for item in parts.items() for x in item])
    part = F.pmod(F.xxhash64("vec_id"), part_of[F.col("leaf")]).cast("long")
    return Index(placed.withColumn("part", part), tree, parts)


QUERY = "anchor_id long, label long, v array<double>, keys array<long>, low array<double>, high array<double>"
SENT = f"leaf long, part long, is_query boolean, id long, {QUERY.partition(', ')[2]}"
FOUND = "anchor_id long, key long, id long, score long"


def _send(index: Index, home: bool):
    """Send each query to the parts of its own leaf, or of all others that may hold answers."""
    shared, parts = index.rows.sparkSession.sparkContext.broadcast(index.tree), index.parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        for b in batches:
            q = _matrix(b["v"], tree.width)
            own = tree.place(np.column_stack([q, np.zeros(len(q))]))
            to = [(leaf, np.flatnonzero(own == leaf)) for leaf in np.unique(own)]
            if not home:
                low, high = (np.array([f(x, default=e) for x in b[c].to_pylist()]) / 100
                             for c, f, e in (("low", min, np.inf), ("high", max, -np.inf)))
                to = [(leaf, at[own[at] != leaf]) for leaf, at in tree.reached(q, low, high)]
            for leaf, at in to:
                for part in range(parts.get(int(leaf), 0) if len(at) else 0):
                    sent = b.take(pa.array(at))
                    yield pa.record_batch([pa.array(np.full(len(at), leaf)), pa.array(np.full(len(at), part)),
                                           pa.array(np.ones(len(at), bool)), *sent.columns], SENT_NAMES)
    return run


SENT_NAMES = ["leaf", "part", "is_query", "id", "label", "v", "keys", "low", "high"]


def _best(q: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, v: np.ndarray, width: int, k: int, same: bool):
    """The first ``k`` rows for each query and window among rows in the order of their ids."""
    score = _matrix(q["v"], width) @ v.T
    fits = (q["label"].to_numpy()[:, None] == labels) == same
    fits &= q["id"].to_numpy()[:, None] != ids
    order = np.argsort(-score, axis=1, kind="stable")
    score, fits = np.take_along_axis(score, order, 1), np.take_along_axis(fits, order, 1)
    keys, low, high = (q[c].to_pylist() for c in ("keys", "low", "high"))
    anchors = q["id"].to_numpy()
    for w in range(max(map(len, keys), default=0)):
        has = np.array([len(x) > w for x in keys])
        lo, hi = (np.array([x[w] for x in c if len(x) > w])[:, None] for c in (low, high))
        hit = fits[has] & (100 * score[has] >= lo) & (100 * score[has] <= hi)
        i, j = np.nonzero(hit & (np.cumsum(hit, axis=1) <= k))
        yield pa.record_batch([pa.array(anchors[has][i]), pa.array(np.array([x[w] for x in keys if len(x) > w])[i], pa.int64()),
                               pa.array(ids[order[has][i, j]]), pa.array(score[has][i, j].astype(np.int64))],
                              ["anchor_id", "key", "id", "score"])


def _compare(width: int, k: int, same: bool, scores: int = 4_000_000):
    """Compare queries with the rows of their part; rows come first, and queries pass by in blocks of so many ``scores``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for b in batches:
            place = np.column_stack([b["leaf"].to_numpy(), b["part"].to_numpy(), b["is_query"].to_numpy(zero_copy_only=False)])
            edges = [0, *(np.flatnonzero((np.diff(place, axis=0) != 0).any(1)) + 1), len(place)]
            for a, z in zip(edges, edges[1:]):
                if a == z:
                    continue
                if part != tuple(place[a, :2]):
                    part, held = tuple(place[a, :2]), []
                if not place[a, 2]:
                    held.append((b["id"].to_numpy()[a:z], b["label"].to_numpy()[a:z], _matrix(b["v"].slice(a, z - a), width)))
                elif held:
                    held = [tuple(map(np.concatenate, zip(*held)))]
                    block = max(1, scores // len(held[0][0]))
                    for at in range(a, z, block):
                        yield from _best(b.slice(at, min(block, z - at)), *held[0], width, k, same)
    return run


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(index: Index, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows by score for each window of each query, ties by id: ``anchor_id, key, id, score, rank``.

    A query has ``anchor_id``, ``label``, ``v`` and windows: arrays of ``keys`` and of the least and greatest hundredfold score. Only rows
    of the same or only those of another label count, and never the row with the anchor's id. The leaf of a query
    is searched first. Its k-th best score narrows the window for all others.
    """
    def scan(asked: DataFrame, home: bool) -> DataFrame:
        rows = index.rows.select("leaf", "part", F.lit(False).alias("is_query"), F.col("vec_id").alias("id"), "label", "v",
                                 *[F.lit(None).cast(t).alias(c) for c, t in (("keys", "array<long>"), ("low", "array<double>"),
                                                                             ("high", "array<double>"))])
        sent = asked.select([c.split()[0] for c in QUERY.split(", ")]).mapInArrow(_send(index, home), SENT)
        return (rows.unionByName(sent).repartition("leaf", "part").sortWithinPartitions("leaf", "part", "is_query", "id")
                .mapInArrow(_compare(index.tree.width, k, same_label), FOUND))

    home = stored(_first(scan(queries, True), k), "close-vectors")
    bound = (home.where(F.col("rank") == k).groupBy("anchor_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("key", 100.0 * F.col("score")))).alias("bound")))
    narrowed = queries.join(bound, "anchor_id", "left").withColumn(
        "low", F.zip_with("keys", "low", lambda key, low: F.greatest(low, F.col("bound")[key])))
    return _first(home.drop("rank").unionByName(scan(narrowed, False)), k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``. ``anchors`` is a condition on ``vec_id``. An anchor's positives are the closest rows of its label, and
    each is matched with the closest rows of other labels that score from ``window[0]`` to ``window[1]`` percent of it. Positives with a negative
    score have no such rows. See ``usable_vectors`` for nulls and repeated ids; missing components of short vectors count as 0.
    Scores are exact up to 2 ** 53 / 100.
    """
    index = build_index(usable_vectors(vectors), leaf_rows)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                        "positive_score long, negative_score long")
    asked = index.rows.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "v")
    anything = [F.array(F.lit(x)).alias(c) for x, c in ((0, "keys"), (float("-inf"), "low"), (float("inf"), "high"))]
    found = stored(search(index, asked.select("*", F.array(F.lit(0).cast("long")).alias("keys"), *anything[1:]), positives, True),
                   "positives")

    def percent(share: int) -> Column:
        return F.transform("p", lambda p: (share * p["score"]).cast("double"))

    windows = (found.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("p"))
               .select("anchor_id", F.col("p.id").alias("keys"), percent(window[0]).alias("low"), percent(window[1]).alias("high")))
    mined = search(index, asked.join(windows, "anchor_id"), negatives, False)
    scores = found.select("anchor_id", F.col("id").alias("key"), F.col("score").alias("positive_score"))
    return (mined.join(scores, ["anchor_id", "key"])
            .select("anchor_id", F.col("key").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
                    F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


#: The same result by comparing every anchor, a ``vec_id`` divisible by 100, with every row of the table ``vectors``.
HARD_NEGATIVES_SQL = """
WITH whole AS (
  SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM vectors
  WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
  SELECT a.vec_id AS anchor_id, r.vec_id AS id, a.label = r.label AS same, list_inner_product(a.v, r.v)::BIGINT AS score
  FROM whole a JOIN whole r ON a.vec_id % 100 = 0 AND a.vec_id <> r.vec_id),
positives AS (
  SELECT * FROM scored WHERE same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5),
negatives AS (
  SELECT p.anchor_id, p.id AS positive_id, n.id AS negative_id, p.score AS positive_score, n.score AS negative_score,
         row_number() OVER (PARTITION BY p.anchor_id, p.id ORDER BY n.score DESC, n.id)::INT AS rank
  FROM positives p JOIN scored n USING (anchor_id)
  WHERE NOT n.same AND 30 * p.score <= 100 * n.score AND 100 * n.score <= 90 * p.score)
SELECT anchor_id, positive_id, rank, negative_id, positive_score, negative_score FROM negatives WHERE rank <= 10"""
