"""Connected components of a graph given as a table of edges.

Each pass replaces every node's neighbours by links to the smallest of them (once for
the larger neighbours, once for the smaller ones), until every node points at the
smallest id of its component.  The number of passes grows with the logarithm of the
longest path.  Every pass is a pair of grouped minima and joins; edges are never
gathered in one place, and each pass is written to the shared folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.tables import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour."""
    if larger:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m")
    )
    linked = near.join(least, "a")
    if larger:
        out = linked.where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node either has a single link to a smaller one or has none itself."""
    ends = links.select("a", F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("b").alias("a"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    nodes = ends.groupBy("a").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.agg(F.count_if(F.expr("down > 1 or (down = 1 and up = 1)"))).first()[0] == 0


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node that has an edge; component is its smallest id.

    `edges` has two long columns; direction, repeats and loops do not matter, and edges
    with a null end are left out.  No edge gives an empty table."""
    a, b = edges.columns
    links = saved(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
        .distinct(),
        "links",
    )
    while not _settled(links):
        links = saved(_stars(_stars(links, True), False), "links")
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root` (the smallest position that each position reaches) after links a-b are added."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        root = root.copy()
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(up := root[root], root):
            root = up


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each position reaches over the links."""
    return merge_roots(np.arange(n), a, b)
