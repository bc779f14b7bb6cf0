import numpy as np

from starmart.llm.embedding_dedup import near_duplicate_vectors, nearest_e8


def test_nearest_lattice_point():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8)) * 2
    near = nearest_e8(x)
    distance = ((x - near) ** 2).sum(axis=1)
    assert distance.max() <= 1 + 1e-9
    assert ((2 * near) % 1 == 0).all() and (near.sum(axis=1) % 2 == 0).all()
    other = nearest_e8(near + rng.normal(size=near.shape))
    assert (distance <= ((x - other) ** 2).sum(axis=1) + 1e-9).all()


def test_links_equal_brute_force(spark):
    """Clusters of many sizes around the threshold, equal vectors, and vectors that can't be compared."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 16))
    vectors = [c + rng.normal(size=16) * s for c in centres for s in np.linspace(0, 0.5, 15)]
    vectors += [vectors[0]] * 5 + [3 * vectors[0]]
    vectors = [v.astype(np.float32).tolist() for v in vectors]
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    x = np.array(vectors, np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    root = np.arange(len(x))
    while True:
        lower = np.where(near, root, len(x)).min(axis=1)
        if (lower == root).all():
            break
        root = lower
    expected = {i: (int(near[i].sum()) - 1, int(root[i]), root[i] == i) for i in range(len(x))}
    expected |= {len(x) + i: (0, len(x) + i, True) for i in range(len(odd))}
    found = near_duplicate_vectors(table)
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()} == expected
    assert near_duplicate_vectors(table.where("false")).count() == 0


def test_vectors_without_an_id_and_extra_columns(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.0]), (3, [1.0, 0.01]), (4, [1.0, 0.0]), (5, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as id", "2 as vector", "3 as kept", "4 as cell")
    found = sorted((tuple(r) for r in near_duplicate_vectors(table).collect()), key=repr)
    assert found == [(3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True), (None, 0, None, None), (None, 0, None, None)]
