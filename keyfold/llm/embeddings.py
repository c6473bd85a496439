"""Near-duplicate embeddings by cosine, from int8 tile products with exact error bounds.

Vectors are dealt into blocks, and every pair of blocks is one tile.  A tile multiplies
the vectors' int8 codes.  The norm of what each vector loses by coding is known, so a
product tells which pairs could reach the threshold; only those are recomputed in double
precision.  Tiles report link counts and a spanning forest, never all pairs.

All pairs are compared, so the work grows with the square of the number of distinct
vectors, over ever more tiles of one fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.components import components, merge_roots
from keyfold.llm.tables import by_batches, saved, table

BLOCK_ROWS = 8192
STRIP_ROWS = 256
#: Components that are recomputed in double precision at a time.
EXACT_VALUES = 1 << 22


def rounding(size: int) -> float:
    """At least the error of a single-precision product of two coded unit vectors."""
    return (size + 8) * 2.0 ** -23


def quantised(unit: np.ndarray):
    """(int8 codes, scale, norm of the decoded vector, norm of the error) per row."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    decoded = codes * scale
    return codes, scale[:, 0], np.linalg.norm(decoded, axis=1), np.linalg.norm(
        unit - decoded, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple]:
    """(rows of left, rows of right) with cosine >= least, for unit vectors, piece by piece.

    With u', v' decoded and |u| = 1, |u.v - u'.v'| <= |u - u'| |v'| + |v - v'|.  These two
    terms are two more columns of the product, so each pair gets its own vectors' bound."""
    codes_r, scale_r, norm_r, lost_r = quantised(right)
    decoded_r = np.column_stack([codes_r * scale_r[:, None], norm_r, lost_r]).astype(np.float32).T
    enough = least - rounding(left.shape[1])
    rows = max(1, EXACT_VALUES // left.shape[1])
    for at in range(0, len(left), STRIP_ROWS):
        own = left[at:at + STRIP_ROWS]
        codes, scale, _, lost = quantised(own)
        coded = np.column_stack([codes * scale[:, None], lost, np.ones(len(own))])
        i, j = np.nonzero(coded.astype(np.float32) @ decoded_r >= enough)
        for k in range(0, len(i), rows):
            a, b = i[k:k + rows], j[k:k + rows]
            ok = np.einsum("ij,ij->i", own[a], right[b]) >= least
            yield a[ok] + at, b[ok]


def _tile(ids, weights, unit, second: int, least: float):
    """Links of one tile as (a, b, links): forest edges, then link counts.

    Rows from `second` on are the other block; 0 compares the rows with each other.  Pairs
    are counted and merged as they are found, so a tile of similar vectors needs no more
    memory than one of different ones."""
    n = len(ids)
    links = np.zeros(n, np.int64)
    root = np.arange(n)
    for a, b in close_pairs(unit[:second] if second else unit, unit[second:], least):
        b = b + second
        if not second:
            a, b = a[a < b], b[a < b]
        links += np.bincount(a, weights[b], n).astype(np.int64)
        links += np.bincount(b, weights[a], n).astype(np.int64)
        root = merge_roots(root, a, b)
    edge, some = np.flatnonzero(root != np.arange(n)), np.flatnonzero(links)
    return (np.concatenate([ids[edge], ids[some]]),
            np.concatenate([ids[root[edge]], ids[some]]),
            np.concatenate([np.zeros(len(edge), np.int64), links[some]]))


def _compare(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []

        def close() -> Iterator[pa.RecordBatch]:
            if not parts:
                return
            rows = pa.Table.from_batches(parts).combine_chunks()
            block = np.asarray(rows["block"])
            values = np.asarray(rows["embedding"].combine_chunks().flatten(), float)
            unit = values.reshape(len(block), -1)
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)  # no overflow in the norm
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            second = int(np.searchsorted(block, block[0], side="right")) % len(block)
            if current[1] != current[2] and not second:
                return  # the other block has no rows
            cols = _tile(np.asarray(rows["node"]), np.asarray(rows["copies"]), unit, second,
                         least)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cols],
                                             names=["a", "b", "links"])

        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([np.asarray(batch.column(c)) for c in ("size", "i", "j")], axis=1)
            cuts = np.flatnonzero(np.any(np.diff(keys, axis=0), axis=1)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(batch)]):
                key = tuple(keys[begin].tolist())
                if key != current:
                    yield from close()
                    current, parts = key, []
                parts.append(batch.slice(begin, end - begin))
        yield from close()
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of `vectors` (vec_id, embedding).

    Two vectors of one length link when their cosine is `least` or more.  component_id is
    the smallest vec_id reachable by links; the row that has it as its own is kept.  A
    vector that is null, empty or zero, holds null or non-finite numbers, or has no
    vec_id links with nothing and is its own component.  Equal vectors are compared once
    and count each other.  An empty table gives an empty result; other columns are left
    out."""
    usable = (
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    rows = vectors.select("vec_id", "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    nodes = saved(rows.where("usable").groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    blocks = max(1, -(-nodes.count() // block_rows))
    block = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), F.lit(blocks - 1)),
        lambda b: F.struct(F.least(b, "block").alias("i"), F.greatest(b, "block").alias("j")))
    found = saved(
        nodes.withColumn("block", block).withColumn("tile", F.explode(tiles))
        .select(F.size("embedding").alias("size"), "tile.i", "tile.j", "block", "node", "copies",
                "embedding")
        .repartitionById(blocks * (blocks + 1) // 2,
                         (F.col("j") * (F.col("j") + 1) / 2 + F.col("i")).cast("int"))
        .sortWithinPartitions("size", "i", "j", "block")
        .transform(by_batches, _compare(least), "a long, b long, links long"),
        "vector-links")
    linked = components(found.where("a <> b").select("a", "b"))
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links"))
    nodes = nodes.join(counts, "node", "left").join(
        linked.withColumnRenamed("id", "node"), "node", "left").select(
        "embedding", F.coalesce("component", "node").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    return (
        rows.where("usable").join(nodes, "embedding").select("vec_id", "n_links", "component_id")
        .unionByName(rows.where("not usable").select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
        .withColumn("kept", kept)
    )


def similar_embeddings(spark, data_dir: str) -> DataFrame:
    """Groups of embeddings that point the same way, and the one of each that stays."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))
