"""Hard negatives of anchor vectors, found with bounds along a spanning tree of anchors.

Anchors are dealt into blocks.  A block's anchors and the zero vector, whose scores are all
0, form a minimum spanning tree.  An anchor's score with a candidate differs from its
parent's by at most the length of their edge times the candidate's norm, so a parent's scores
tell which candidates could fall into a child's score window; only those are scored again.
An anchor far from all others hangs on the zero vector and is scored in full.

Every block meets every candidate once per pass: the first pass finds the anchors' positives,
the second the negatives in the score window that each positive opens.  The work grows with
anchors times candidates, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.tables import by_batches, saved

BLOCK_ANCHORS = 2048
SLICE_ROWS = 1 << 17
STRIP_ROWS = 1024
PENDING = 1 << 20
#: Products of vectors shorter than this are exact in double precision.
LONGEST = 2.0 ** 26
TILE = ("size", "block", "slice")


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(parent, edge length, depth) of every point; parent -1 is the zero vector."""
    n = len(points)
    squares = np.einsum("ij,ij->i", points, points)
    near, parent = np.sqrt(squares), np.full(n, -1)
    edge, depth = np.zeros(n), np.ones(n, int)
    waiting = np.ones(n, bool)
    for _ in range(n):
        new = int(np.argmin(np.where(waiting, near, np.inf)))
        waiting[new], edge[new] = False, near[new]
        if parent[new] >= 0:
            depth[new] = depth[parent[new]] + 1
        away = np.sqrt(np.maximum(squares + squares[new] - 2 * (points @ points[new]), 0))
        closer = waiting & (away < near)
        near[closer], parent[closer] = away[closer], new
    return parent, edge, depth


class _Best:
    """The best scores found so far in every window of every anchor."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int):
        self.low, self.high, self.most = low.copy(), high, most  # anchors x windows
        self.kept = self.empty()
        self.new: list = []
        self.pending = 0

    @staticmethod
    def empty():
        return np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        windows = self.low.shape[1]
        for w in range(windows):
            ok = (score >= self.low[anchor, w]) & (score <= self.high[anchor, w])
            self.new.append((anchor[ok] * windows + w, score[ok], ids[ok]))
            self.pending += int(ok.sum())
        if self.pending > PENDING:
            self.settle()

    def settle(self) -> tuple:
        """(window, score, id) of the best, and no lower scores wanted from now on."""
        window, score, ids = (np.concatenate(c) for c in zip(self.kept, *self.new))
        order = np.lexsort((ids, -score, window))
        window, score, ids = window[order], score[order], ids[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        last = rank == self.most - 1
        self.low.flat[window[last]] = np.maximum(self.low.flat[window[last]], score[last])
        own = rank < self.most
        self.kept, self.new, self.pending = (window[own], score[own], ids[own]), [], 0
        return self.kept


class AnchorBlock:
    """The anchors of a block with their tree and score windows (anchors x windows)."""

    def __init__(self, ids, labels, points, parent, edge, depth, low, high, most, same_label):
        self.ids, self.labels, self.points = ids, labels, points
        self.parent, self.edge = parent, edge * (1 + 1e-9)
        self.levels = [np.flatnonzero(depth == d) for d in range(1, int(depth.max()) + 1)]
        self.longest = float(np.sqrt(np.einsum("ij,ij->i", points, points).max()))
        self.same_label = same_label
        self.best = _Best(low, high, most)
        self.rescored = 0

    def scores(self, candidates: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Scores of all anchors with the candidates; NaN where the bounds show that the
        score is outside low to high.  Scores are whole numbers."""
        norms = np.sqrt(np.einsum("ij,ij->i", candidates, candidates))
        single = self.longest * norms.max() < 2 ** 24  # then single precision is exact
        kind = np.float32 if single else np.float64
        points, candidates = self.points.astype(kind), candidates.astype(kind)
        found = np.empty((len(points), len(candidates)), kind)
        unsure: dict[int, np.ndarray] = {}  # how far a score taken from the parent may be off
        for level in self.levels:
            up = self.parent[level]
            top, bottom = np.zeros(len(level)), np.zeros(len(level))
            inner = up >= 0
            if inner.any():
                top[inner], bottom[inner] = found[up[inner]].max(axis=1), found[up[inner]].min(axis=1)
            least = self.edge[level] * norms.min()
            telling = (bottom + least < low[level] - 0.5) | (top - least > high[level] + 0.5)
            full = level[~telling]
            found[full] = points[full] @ candidates.T
            self.rescored += len(full) * len(candidates)
            for a in level[telling]:
                p = self.parent[a]
                about = found[p].astype(float) if p >= 0 else np.zeros(len(candidates))
                off = unsure.get(p, 0) + self.edge[a] * norms
                near = np.flatnonzero((about + off >= low[a] - 0.5) & (about - off <= high[a] + 0.5))
                found[a] = about
                found[a, near] = candidates[near] @ points[a]
                off[near] = 0
                unsure[a] = off
                self.rescored += len(near)
        for a, off in unsure.items():
            found[a, off > 0] = np.nan
        return found

    def meet(self, ids: np.ndarray, labels: np.ndarray, candidates: np.ndarray) -> None:
        for at in range(0, len(ids), STRIP_ROWS):
            strip = slice(at, at + STRIP_ROWS)
            low, high = self.best.low.min(axis=1), self.best.high.max(axis=1)
            found = self.scores(candidates[strip], low, high)
            wanted = (self.labels[:, None] == labels[strip]) == self.same_label
            wanted &= (found >= low[:, None]) & (found <= high[:, None])
            a, c = np.nonzero(wanted)
            other = self.ids[a] != ids[strip][c]
            a, c = a[other], c[other]
            self.best.add(a, found[a, c].astype(float), ids[strip][c])


def _points(column: pa.Array, rows: int, scale: float) -> np.ndarray:
    return np.floor(np.asarray(column.flatten(), float).reshape(rows, -1) * scale)


def _plant(scale: float):
    """Anchors sorted by size and block -> the same with their place in the block's tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def planted(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            parent, edge, depth = spanning_tree(_points(rows.column("embedding"), len(rows), scale))
            for name, values in (("place", np.arange(len(rows))), ("parent", parent),
                                 ("edge", edge), ("depth", depth)):
                rows = rows.append_column(name, pa.array(values))
            return rows

        for _, parts in _groups(batches, ("size", "block")):
            yield planted(list(parts))
    return run


def _groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]):
    """(key, its slices of the batches) of sorted batches; take each before the next."""
    def pieces():
        for batch in batches:
            if not len(batch):
                continue
            values = np.stack([np.asarray(batch.column(k), np.int64) for k in keys], axis=1)
            cuts = np.flatnonzero(np.any(np.diff(values, axis=0), axis=1)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(batch)]):
                yield tuple(values[begin].tolist()), batch.slice(begin, end - begin)

    source = pieces()
    ahead = next(source, None)

    def own(key):
        nonlocal ahead
        while ahead is not None and ahead[0] == key:
            piece, ahead = ahead[1], None
            yield piece
            ahead = next(source, None)

    while ahead is not None:
        key = ahead[0]
        yield key, own(key)


def _search(scale: float, most: int, low: int | None, high: int | None):
    """Tiles (anchors first) -> the best scores of each anchor's windows.

    Without `low` the window is open and takes candidates of the anchor's label; else each
    positive score p opens the window low*p <= 100*score <= high*p for other labels."""
    def block(parts: list[pa.RecordBatch]) -> AnchorBlock:
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        n = len(rows)
        if low is None:
            lows, highs = np.full((n, 1), -np.inf), np.full((n, 1), np.inf)
        else:
            own = rows.column("positives").to_pylist()
            width = max(map(len, own))
            lows, highs = np.full((n, width), np.inf), np.full((n, width), -np.inf)
            for i, scores in enumerate(own):
                for w, score in enumerate(scores):
                    lows[i, w], highs[i, w] = -(-low * score // 100), high * score // 100
        take = lambda name: np.asarray(rows.column(name))
        return AnchorBlock(take("vec_id"), take("label"),
                           _points(rows.column("embedding"), n, scale), take("parent"),
                           take("edge"), take("depth"), lows, highs, most, low is None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = None
        key = None

        def results() -> Iterator[pa.RecordBatch]:
            if anchors is not None:
                window, score, ids = anchors.best.settle()
                of, which = np.divmod(window, anchors.best.low.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.ids[of]), pa.array(which), pa.array(ids),
                     pa.array(score.astype(np.int64))],
                    names=["anchor_id", "window", "vec_id", "score"])

        for (*tile, candidates), parts in _groups(batches, (*TILE, "candidate")):
            if tile != key:
                yield from results()
                anchors, key = None, tile
            if not candidates:
                anchors = block(list(parts))
                continue
            for rows in parts:
                if anchors is not None:
                    anchors.meet(np.asarray(rows.column("vec_id")), np.asarray(rows.column("label")),
                                 _points(rows.column("embedding"), len(rows), scale))
        yield from results()
    return run


def _tiles(anchors: DataFrame, rows: DataFrame, blocks: int, slices: int) -> DataFrame:
    """Every block of anchors beside every slice of candidates, anchors first."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("slice", every(slices)).withColumn("candidate", F.lit(0))
    right = rows.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int"))
    right = right.withColumn("block", every(blocks)).withColumn("candidate", F.lit(1))
    tiles = blocks * slices
    return (
        left.unionByName(right, allowMissingColumns=True)
        .repartitionById(tiles, (F.col("block") * slices + F.col("slice")).cast("int"))
        .sortWithinPartitions(*TILE, "candidate", "place")
    )


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5,
                   negatives: int = 10, low: int = 30, high: int = 90, scale: float = 256,
                   block_anchors: int = BLOCK_ANCHORS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `vectors` has vec_id and label (integers) and embedding; `is_anchor` chooses the anchors
    by those columns.  Components become floor(scale * x), and a score is the inner product
    of two such vectors.  An anchor's positives are the rows of its label with the highest
    scores; for each, its negatives are the highest-scoring rows of other labels from `low`
    to `high` percent of the positive's score.  Ties go to the smaller vec_id.

    Rows without vec_id, label or vector and those with a null or non-finite component take
    no part; nor do vectors whose scaled norm reaches 2^26, as their products would not be
    exact.  Of rows that share a vec_id one takes part.  Vectors of other lengths than the
    anchor's aren't compared with it.  Anchors without positives, and positives without
    negatives, have no rows.  Other columns are left out; an empty table gives none."""
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(
        F.floor(x.cast("double") * scale).cast("double"), F.lit(2.0))))
    row = F.min(F.struct("label", "embedding"))
    rows = saved(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                      & (F.size("embedding") > 0) & finite)
        .where(norm < LONGEST)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row.alias("row"))
        .select("vec_id", F.col("row.label").cast("long").alias("label"), "row.embedding",
                F.size("row.embedding").alias("size")),
        "vectors")
    total, chosen = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    blocks = max(1, -(-chosen // block_anchors))
    slices = max(1, -(-total // slice_rows), min(
        spark.sparkContext.defaultParallelism, -(-total // (4 * STRIP_ROWS))))
    anchors = rows.where(is_anchor).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    anchors = saved(
        anchors.repartitionById(blocks, F.col("block")).sortWithinPartitions("size", "block", "vec_id")
        .transform(by_batches, _plant(scale), "vec_id long, label long, embedding "
                   f"{rows.schema['embedding'].dataType.simpleString()}, size int, block int, "
                   "place long, parent long, edge double, depth long"),
        "anchors")

    def best(found: DataFrame, most: int, *of: str) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    result = "anchor_id long, window long, vec_id long, score long"
    near = saved(best(
        _tiles(anchors, rows, blocks, slices).transform(
            by_batches, _search(scale, positives, None, None), result), positives, "anchor_id"),
        "positives")
    opened = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("own")).select(
        "vec_id", F.col("own.score").alias("positives"))  # at most `positives` a row
    tiles = _tiles(anchors.join(opened, "vec_id"), rows, blocks, slices)
    far = best(tiles.transform(by_batches, _search(scale, negatives, low, high), result),
               negatives, "anchor_id", "window")
    return far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"),
                    F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
