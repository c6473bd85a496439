"""Hard negatives and the anchors' spanning tree against plain restatements."""

import numpy as np
import pytest

pytest.importorskip("keyfold.llm")

from pyspark.sql import functions as F

from keyfold.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, place string"


def mined(rows, anchor, positives=5, most=10):
    """The same search over all pairs, in plain Python."""
    usable = [(i, label, np.floor(np.array(v, float) * 256).astype(int)) for i, label, v in rows
              if i is not None and label is not None and v
              and all(x is not None and abs(x) < 1e5 for x in v)]
    out = []
    for i, label, v in usable:
        if not anchor(i):
            continue
        scored = sorted((-int(w @ v), j, other) for j, other, w in usable
                        if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            own = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:most]
            out += [(i, j, rank, k, -p, -s) for rank, (s, k, _) in enumerate(own, 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"block_anchors": 7, "slice_rows": 90}])
def test_negatives_match_all_pairs(spark, sizes):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))  # anchors of one centre lie close together
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=12) * 0.02).tolist())
            for i in range(300)]
    rows += [(300 + i, 1, rows[i][2]) for i in range(20)]  # ties
    odd = [None, [], [float("nan")] * 12, [1.0, None] * 6, [float("inf")] * 12, [0.0] * 12,
           [1.0, 2.0], [2.0, 1.0], [1e30] * 12]
    rows += [(400 + 5 * i, i % 2, v) for i, v in enumerate(odd)]
    rows += [(500, None, rows[0][2]), (None, 1, rows[0][2])]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found = negatives.hard_negatives(df, F.col("vec_id") % 5 == 0, **sizes)
    single = [(i, label, v and np.array(v, np.float32).tolist() if None not in (v or []) else v)
              for i, label, v in rows]
    want = mined(single, lambda i: i % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == want and len(want) > 500
    assert negatives.hard_negatives(df.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_bounds_rule_out_candidates_without_losing_any():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 16)) * 300
    points = np.floor(np.repeat(centres, 25, axis=0) + rng.normal(size=(100, 16)) * 3)
    parent, edge, depth = negatives.spanning_tree(points)
    assert (parent == -1).sum() <= 4 and depth.max() > 2
    inner = parent >= 0
    assert np.allclose(edge[inner], np.linalg.norm(points[inner] - points[parent[inner]], axis=1))
    candidates = np.floor(rng.normal(size=(500, 16)) * 300)
    true = points @ candidates.T
    low = np.quantile(true, 0.95, axis=1)
    block = negatives.AnchorBlock(np.arange(100), np.zeros(100), points, parent, edge, depth,
                                  low[:, None], np.full((100, 1), np.inf), 10, True)
    found = block.scores(candidates, low, np.full(100, np.inf))
    assert (found == true)[true >= low[:, None]].all()
    assert (np.isnan(found) | (found == true)).all()
    assert block.rescored < 0.5 * true.size
