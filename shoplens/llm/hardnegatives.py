"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a true match.

All rows are searched exactly, through a tree whose nodes cut their rows by the nearest
of several split points. Each node stores, for every split point, how near and how far
the rows of each branch lie from it. A query wants scores within a window, which is a
ring around it, and a branch whose stored ranges cannot meet the ring is left out.

The root node is shared by the cluster: its branches are split over tasks, and each task
grows the rest of the tree over the rows it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.lineage import saved

SCALE = 256
SAMPLE = 4096
BRANCHES = 64
INNER_BRANCHES = 8
LEAF = 1024
HELD = 1 << 16
ASKED = 1024
EXACT = float(1 << 53)
Batches = Iterator[pa.RecordBatch]
ROW = "region int, block int, asks boolean, id long, positive long, label long, vector array<double>, low double, high double"


def scaled_vectors(items: DataFrame, vector: str = "embedding") -> DataFrame:
    """(id, label, vector) of the rows that can take part, each component x as floor(SCALE * x).

    Left out are rows with a null id, label or vector, with a null or non-finite component,
    or so long that their products are no exact doubles. Of rows with one id the least stays.
    Shorter vectors count as filled up with zeros.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(EXACT)))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = items.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
    rows = rows.where(square < EXACT).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return rows.select("id", "row.*")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column as rows of ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    found = np.zeros((len(column), width))
    found[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _spread(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different rows, each as far as can be from those before it."""
    chosen, away = [0], _distances(rows, rows[:1])[:, 0]
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


@dataclass
class Node:
    """Split points, and for each point and branch the least and greatest distance; ``square`` has those of squared lengths."""

    points: np.ndarray
    near: np.ndarray
    far: np.ndarray
    square: np.ndarray

    def kept(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each query and branch, whether the branch can hold a score from low to high."""
        away = _distances(vectors, self.points)
        least = np.zeros((len(vectors), self.near.shape[1]))
        most = np.full(least.shape, np.inf)
        for i in range(len(self.points)):
            d = away[:, i:i + 1]
            least = np.maximum(least, np.maximum(self.near[i] - d, d - self.far[i]))
            most = np.minimum(most, d + self.far[i])
        own = (vectors * vectors).sum(axis=1)[:, None]
        slack = 1 + 1e-9 * (own + self.square[1])
        best = (own + self.square[1] - least ** 2) / 2 + slack
        worst = (own + self.square[0] - most ** 2) / 2 - slack
        return (best >= low[:, None]) & (worst <= high[:, None]) & (self.square[1] >= 0)


def node_over(rows: np.ndarray, points: np.ndarray) -> tuple[Node, np.ndarray]:
    """The node that cuts ``rows`` by ``points``, and the branch of each row. An empty branch has a squared length of -1."""
    away = _distances(rows, points)
    branch = away.argmin(axis=1) if len(rows) else np.zeros(0, int)
    near, far = np.full((2, len(points), len(points)), np.inf)
    far, square = -far, np.stack((np.full(len(points), np.inf), np.full(len(points), -1.0)))
    lengths = (rows * rows).sum(axis=1)
    for b in np.unique(branch):
        own = branch == b
        near[:, b], far[:, b] = away[own].min(axis=0), away[own].max(axis=0)
        square[:, b] = lengths[own].min(), lengths[own].max()
    return Node(points, near, far, square), branch


class Queries:
    """A batch of queries with the best ``keep`` rows found so far, best first; equal scores go by the smaller id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 same: bool, keep: int) -> None:
        self.ids, self.labels, self.vectors, self.same, self.keep = ids, labels, vectors, same, keep
        self.low, self.high = low.copy(), high
        self.query, self.score, self.found = np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64)

    def scan(self, chosen: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the chosen queries with all the given rows."""
        for i in range(0, len(ids), LEAF):
            rows = slice(i, i + LEAF)
            score = self.vectors[chosen] @ vectors[rows].T
            fits = (score >= self.low[chosen, None]) & (score <= self.high[chosen, None])
            query, row = np.nonzero(fits)
            right = ((self.labels[chosen[query]] == labels[rows][row]) == self.same) & (self.ids[chosen[query]] != ids[rows][row])
            query, row = query[right], row[right]
            if len(query):
                self._add(chosen[query], score[query, row], ids[rows][row])

    def _add(self, query: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        query, score, found = (np.concatenate(p) for p in ((self.query, query), (self.score, score), (self.found, found)))
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        full = query[place == self.keep - 1]
        self.low[full] = np.maximum(self.low[full], score[place == self.keep - 1])
        best = place < self.keep
        self.query, self.score, self.found = query[best], score[best], found[best]


class Tree:
    """The part of the tree over one task's rows; leaves are compared row by row."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.rows, self.node, self.branches = (ids, labels, vectors), None, []
        if len(ids) > LEAF:
            step = -(-len(ids) // LEAF)
            node, branch = node_over(vectors, _spread(vectors[::step], INNER_BRANCHES))
            if branch.any():
                self.node = node
                self.branches = [Tree(*(part[branch == b] for part in self.rows)) for b in range(len(node.points))]
                self.rows = None

    def search(self, queries: Queries, chosen: np.ndarray) -> None:
        """Compare the chosen queries with every row that can still count for them."""
        if self.node is None:
            queries.scan(chosen, *self.rows)
            return
        for b, branch in enumerate(self.branches):
            if len(chosen):
                kept = self.node.kept(queries.vectors[chosen], queries.low[chosen], queries.high[chosen])[:, b]
                branch.search(queries, chosen[kept])


@dataclass
class Root:
    """The shared root: its node, and a bounded sample of rows that gives each query a first lower bound."""

    node: Node
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]
    width: int
    blocks: np.ndarray

    def bounds(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
               same: bool, keep: int) -> np.ndarray:
        first = Queries(ids, labels, vectors, low, high, same, keep)
        first.scan(np.arange(len(ids)), *self.sample)
        return first.low


def build_root(rows: DataFrame) -> tuple[Root, DataFrame] | None:
    """The root over (id, label, vector), and the rows with their ``region`` and ``block``; None without rows.

    Split points come from at most ``SAMPLE`` rows, chosen by a hash of the id. The ranges
    hold all rows. A region of more than ``HELD`` rows is dealt to several blocks.
    """
    some = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    if not len(some):
        return None
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    sample = (some["id"].to_numpy(), some["label"].to_numpy(), _matrix(some["vector"], width))
    points = _spread(sample[2], BRANCHES)

    def summarise(batches: Batches) -> Batches:
        for batch in batches:
            node, branch = node_over(_matrix(batch.column(0), width), points)
            count = np.bincount(branch, minlength=len(points))
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array(count[used])]
                + [pa.array(list(part[:, used].T), pa.list_(pa.float64())) for part in (node.near, -node.far, node.square * [[1], [-1]])],
                ["region", "n", "near", "far", "square"])

    parts = rows.select("vector").mapInArrow(
        summarise, "region int, n long, near array<double>, far array<double>, square array<double>")
    least = parts.select("region", "n", *[F.posexplode(F.concat("near", "far", "square")).alias("at", "least")])
    least = least.groupBy("region", "at").agg(F.min("least"), F.sum("n")).collect()
    table, counts = np.full((2 * len(points) + 2, len(points)), np.inf), np.zeros(len(points), int)
    for region, at, value, n in least:
        table[at, region], counts[region] = value, n
    near, far, square = np.split(table, [len(points), 2 * len(points)])
    square = np.where(counts, square * [[1], [-1]], -1)
    root = Root(Node(points, near, -far, square), sample, width, np.maximum(1, -(-counts // HELD)))

    @F.arrow_udf("int")
    def region(vectors: pa.Array) -> pa.Array:
        return pa.array(_distances(_matrix(vectors, width), points).argmin(axis=1), pa.int32())

    blocks = F.array(*[F.lit(int(b)) for b in root.blocks])
    placed = rows.withColumn("region", region("vector"))
    return root, saved(placed.withColumn("block", F.pmod(F.xxhash64("id"), F.get(blocks, F.col("region"))).cast("int")))


def search(root: Root, placed: DataFrame, queries: DataFrame, *, same: bool, keep: int) -> DataFrame:
    """The best ``keep`` rows of each query as (id, positive, found, score, place), place from 1.

    ``queries`` has id, positive, label, vector, low and high. Rows of the query's own label
    count if ``same``, all others if not; never the query's own row.
    """

    def route(batches: Batches) -> Batches:
        """Send each query to every block of the regions that can hold what it wants."""
        for whole in batches:
            for at in range(0, len(whole), ASKED):
                batch = whole.slice(at, ASKED)
                ids, label, low, high = (batch.column(n).to_numpy() for n in ("id", "label", "low", "high"))
                vectors = _matrix(batch.column("vector"), root.width)
                low = root.bounds(ids, label, vectors, low, high, same, keep)
                query, region = np.nonzero(root.node.kept(vectors, low, high))
                blocks = root.blocks[region]
                query, region = np.repeat(query, blocks), np.repeat(region, blocks)
                block = np.arange(len(query)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                for i in range(0, len(query), 4 * ASKED):
                    some = query[i:i + 4 * ASKED]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(region[i:i + len(some)], pa.int32()), pa.array(block[i:i + len(some)], pa.int32()),
                         pa.array(np.ones(len(some), bool)), *[batch.column(n).take(pa.array(some)) for n in ("id", "positive", "label", "vector")],
                         pa.array(low[some]), pa.array(high[some])],
                        ["region", "block", "asks", "id", "positive", "label", "vector", "low", "high"])

    def answer(batches: Batches) -> Batches:
        key, held, tree = None, [], None
        for batch in batches:
            regions, blocks, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            edges = np.flatnonzero((np.diff(regions) != 0) | (np.diff(blocks) != 0) | np.diff(asks)) + 1
            for a, b in zip([0, *edges], [*edges, len(asks)]):
                if a == b:
                    continue
                if key != (regions[a], blocks[a]):
                    key, held, tree = (regions[a], blocks[a]), [], None
                part = batch.slice(a, b - a)
                if not asks[a]:
                    held.append((part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"), root.width)))
                elif held:
                    if tree is None:
                        tree = Tree(*map(np.concatenate, zip(*held)))
                    for i in range(0, len(part), ASKED):
                        yield _answers(tree, part.slice(i, ASKED))

    def _answers(tree: Tree, part: pa.RecordBatch) -> pa.RecordBatch:
        ids, label, low, high = (part.column(n).to_numpy() for n in ("id", "label", "low", "high"))
        asked = Queries(ids, label, _matrix(part.column("vector"), root.width), low, high, same, keep)
        tree.search(asked, np.arange(len(ids)))
        return pa.RecordBatch.from_arrays(
            [part.column("id").take(pa.array(asked.query)), part.column("positive").take(pa.array(asked.query)),
             pa.array(asked.found), pa.array(asked.score.astype(np.int64))], ["id", "positive", "found", "score"])

    asks = queries.select("id", "positive", "label", "vector", "low", "high").mapInArrow(route, ROW)
    nothing = F.lit(None)
    rows = placed.select("region", "block", F.lit(False).alias("asks"), "id", nothing.cast("long").alias("positive"), "label", "vector",
                         nothing.cast("double").alias("low"), nothing.cast("double").alias("high"))
    # A set number of partitions, as Spark would else join the few but costly blocks in one task.
    dealt = rows.unionByName(asks).repartition(int(root.blocks.sum()), "region", "block").sortWithinPartitions("region", "block", "asks")
    answers = dealt.mapInArrow(answer, "id long, positive long, found long, score long")
    order = Window.partitionBy("id", "positive").orderBy(F.desc("score"), "found")
    return answers.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def hard_negatives(items: DataFrame, anchor: Column, *, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    ``items`` has vec_id, label and the vector; ``anchor`` is a condition on ``vec_id``. A score is the inner product of the
    scaled vectors; higher ones come first, then smaller ids. An anchor's positives are its first other rows of the same
    label. A positive's negatives are the first rows of other labels with ``low`` to ``high`` percent of its score.
    ``scaled_vectors`` says which rows take part. Without any the result is empty.
    """
    rows = saved(scaled_vectors(items, vector))
    built = build_root(rows)
    if built is None:
        return rows.select(F.col("id").alias("anchor_id"), F.col("id").alias("positive_id"), F.lit(1).alias("rank"), F.col("id").alias("negative_id"),
                           F.col("id").alias("positive_score"), F.col("id").alias("negative_score"))
    root, placed = built
    anchors = placed.withColumnRenamed("id", "vec_id").where(anchor).withColumnRenamed("vec_id", "id").select("id", "label", "vector")
    anything = [F.lit(None).cast("long").alias("positive"), F.lit(-float("inf")).alias("low"), F.lit(float("inf")).alias("high")]
    matches = saved(search(root, placed, anchors.select("*", *anything), same=True, keep=positives).select("id", "found", "score"))
    wanted = matches.withColumn("low", F.ceil(F.col("score") * low / 100).cast("double")).withColumn(
        "high", F.floor(F.col("score") * high / 100).cast("double")).where("low <= high")
    asked = wanted.join(anchors, "id").withColumnRenamed("found", "positive")
    found = search(root, placed, asked, same=False, keep=negatives)
    scores = matches.select(F.col("id"), F.col("found").alias("positive"), F.col("score").alias("positive_score"))
    return found.join(scores, ["id", "positive"]).select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("place").alias("rank"), F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
