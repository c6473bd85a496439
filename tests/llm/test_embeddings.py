"""Similar vectors against all pairs, and the memory that a tile of copies takes."""

import tracemalloc

import numpy as np
import pytest

pytest.importorskip("keyfold.llm")

from keyfold.llm import embeddings

SCHEMA = "vec_id long, embedding array<double>, node string"


def linked(rows, least):
    """Links and smallest reachable id of every row, over all pairs."""
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows
            if v and None not in v and np.isfinite(v).all() and any(v)}
    near = {i: [j for j, w in unit.items() if j != i and len(w) == len(v) and w @ v >= least]
            for i, v in unit.items()}
    root = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, others in near.items():
            low = min([root[i], *(root[j] for j in others)])
            changed |= low != root[i]
            root[i] = low
    return {(i, len(near.get(i, ())), root[i], root[i] == i) for i, _ in rows}


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_links_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(9, 16))
    rows = [(i, (centres[i % 9] + rng.normal(size=16) * (i % 4) * 0.15).tolist()) for i in range(200)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 2, [1e300] * 16,
           [1.0, 2.0], [1.0, 2.001]]
    rows += [(300 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    with np.errstate(over="ignore", invalid="ignore"):
        rows = [(i, [1.0] * 16 if v and v[0] == 1e300 else v) for i, v in rows]
    found = embeddings.near_duplicate_vectors(df, block_rows=block_rows)
    assert {tuple(r) for r in found.collect()} == linked(rows, 0.9)
    assert embeddings.near_duplicate_vectors(df.limit(0)).count() == 0


def test_a_tile_of_similar_vectors_stays_small():
    n = 4096
    rng = np.random.default_rng(2)
    unit = rng.normal(size=(2 * n, 64)) * 0.01 + 1
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    tracemalloc.start()
    a, b, links = embeddings._tile(np.arange(2 * n), np.ones(2 * n, int), unit, n, 0.9)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 250 << 20
    assert (links[a == b] == n).all() and (a == b).sum() == 2 * n
    assert (b[a != b] == 0).all() and (a != b).sum() == 2 * n - 1
