import math

import numpy as np

from starmart.llm import hard_negatives
from starmart.llm.hard_negatives import MultiIndex, mine_hard_negatives


def brute_force(rows, every, width=16):
    """Every anchor against every row, in whole numbers."""
    usable = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * float(np.float32(x))) for x in vector]
            usable[i] = min(usable.get(i, (label, whole)), (label, whole))
    ids = np.array(list(usable))
    labels = np.array([usable[i][0] for i in ids])
    vectors = np.array([usable[i][1] + [0] * (width - len(usable[i][1])) for i in ids])
    out = set()
    for anchor in (i for i in ids if i % every == 0):
        label, vector = usable[anchor]
        scores = vectors @ np.array(vector + [0] * (width - len(vector)))
        ranked = [k for k in np.lexsort((ids, -scores)) if ids[k] != anchor]
        for p in [k for k in ranked if labels[k] == label][:5]:
            fits = [k for k in ranked if labels[k] != label and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]]
            out |= {(anchor, ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:5], 1)}
    return out


def made_vectors(seed=3):
    """Clusters with mixed labels, many equal vectors, vectors that score below zero, and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 16)) / 3
    vectors = [(c + rng.normal(size=16) * s / 4).tolist() for c in centres for s in np.linspace(0, 1, 60)]
    vectors += [vectors[0]] * 300 + [[-x for x in vectors[0]]] * 3
    rows = [(i, v, int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows += [(20 * (n + i), v, 1) for i, v in enumerate(odd)]
    return rows + [(None, vectors[1], 1), (n + 1, vectors[2], None), (40, vectors[5], 9), (40, vectors[40], 0), rows[60]]


def test_negatives_equal_brute_force(spark, monkeypatch):
    rows = made_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as score", "2 as rank", "3 as `odd name`")
    expected = brute_force(rows, 20)
    assert len(expected) > 500
    found = mine_hard_negatives(table, every=20)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    # Many small cells, of which full ones are dealt over blocks.
    monkeypatch.setattr(hard_negatives, "PER_CELL", 10)
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    assert {tuple(r) for r in mine_hard_negatives(table, every=20).collect()} == expected
    assert mine_hard_negatives(table.where("false")).count() == 0
    assert mine_hard_negatives(table.where("vec_id = 20"), every=20).count() == 0


def test_cells_come_by_falling_bound_and_no_score_exceeds_it():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 10))
    index = MultiIndex([], 10)
    index.books = [hard_negatives.centres_of(half, 8) for half in index.halves(points)]
    (i, far_i), (j, far_j) = (hard_negatives.nearest_centres(h, b) for h, b in zip(index.halves(points), index.books))
    index.reach = [np.array([far[at == c].max() for c in range(8)]) for at, far in ((i, far_i), (j, far_j))]
    index.rows = {cell: 1 for cell in zip(i.tolist(), j.tolist())}
    for anchor in points[:20]:
        visited = list(index.cells_by_bound(anchor))
        bounds = [b for b, _ in visited]
        assert bounds == sorted(bounds, reverse=True) and {c for _, c in visited} == set(index.rows)
        best = dict((c, b) for b, c in visited)
        assert all(s <= best[c] for s, c in zip(points @ anchor, zip(i.tolist(), j.tolist())))
