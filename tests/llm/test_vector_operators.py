"""Vector operators on small made-up vectors, against all pairs."""

import numpy as np

from kpiloom.llm import near_vectors, top_k

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def made_up_vectors():
    """Invented vectors: groups of near copies, equal rows and unusable ones."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * 0.08).astype("float32").tolist(), i % 40 % 3) for i in range(400)]
    rows += [(400 + i, rows[5][1], rows[5][2]) for i in range(5)]
    nan, inf = float("nan"), float("inf")
    rows += [(500, None, 1), (501, [], 1), (502, [0.0] * 16, 1), (503, [nan] * 16, 1), (504, [1.0, None] * 8, 1), (505, [inf] * 16, 1), (506, rows[5][1], None), (507, [1.0, 2.0], 1)]
    return [(*r, "clash") for r in rows]


def _good(v):
    return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v)


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, SCHEMA)
    able = [_good(v) and any(v) and label is not None for _, v, label, _ in rows]
    n, root = np.zeros(len(rows), int), np.arange(len(rows))
    for i, (_, a, la, _) in enumerate(rows):
        for j, (_, b, lb, _) in enumerate(rows[:i]):
            if able[i] and able[j] and la == lb and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                n[[i, j]] += 1
                root[root == max(root[i], root[j])] = min(root[i], root[j])
    want = {r[0]: (int(k), rows[c][0]) for r, k, c in zip(rows, n, root)}
    for block in (1_000, 7):
        monkeypatch.setattr(near_vectors, "BLOCK", block)
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.similar_vectors(spark, df).collect()}
        assert got.keys() == want.keys()
        assert all(got[i][0] <= want[i][0] for i in want)
        assert sum(g[0] for g in got.values()) >= 0.97 * n.sum()
        assert sum(got[i][1] != want[i][1] for i in want) <= 4
    assert near_vectors.similar_vectors(spark, df.limit(0)).count() == 0


def test_links_within_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(9_000, 32))
    vectors[:3_000] = rng.normal(size=32) + vectors[:3_000] * 0.2  # a third of all, around one centre
    vectors = vectors.astype("float32")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum() - len(unit)
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>, label int")
    found = sum(r.n_links for r in near_vectors.similar_vectors(spark, df).collect())
    assert 0.99 * want <= found <= want


def test_top_inner_products_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CHUNK", 150)
    rng = np.random.default_rng(5)
    vectors = [(i, rng.integers(-3, 4, 8).astype(float).tolist()) for i in range(500)] + [(900, [1.0, 2.0])]
    df = spark.createDataFrame(vectors, "vec_id long, v array<double>")
    got = top_k.top_inner_products(spark, df, df.where("vec_id % 50 = 0"), k=7).collect()
    for q in range(0, 500, 50):
        scores = sorted((-int(np.dot(v, vectors[q][1])), i) for i, v in vectors[:500] if i != q)[:7]
        assert sorted((r.rank, -r.score, r.vec_id) for r in got if r.query_id == q) == [(k + 1, *s) for k, s in enumerate(scores)]
    assert not [r for r in got if r.query_id == 900]
    assert top_k.top_inner_products(spark, df.limit(0), df.limit(0)).count() == 0


def test_blocks_below_the_kth_score_are_not_scored():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 16)) * 3
    vectors = np.floor(1024 * (centres[np.arange(6_000) % 30] + rng.normal(size=(6_000, 16)) * 0.1))
    _, scored = top_k.search(np.arange(6_000), vectors, np.arange(20), vectors[:20], 10)
    assert scored < 0.5 * 20 * 6_000
