import numpy as np
from pyspark.sql import functions as F

from farebook.llm.nearest import find_nearest, fit_index, nearest_centroids, squared_distances

SCHEMA = "id long, vector array<float>, score string"


def expected(rows, k):
    """Compare each tenth vector with all others."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for query, vector in zip(ids, vectors, strict=True):
        if query % 10 == 0:
            apart = np.sqrt(((vectors - vector) ** 2).sum(1))
            out[int(query)] = [(int(ids[i]), apart[i]) for i in np.lexsort((ids, apart)) if ids[i] != query][:k]
    return out


def found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def invented_vectors(count, groups, seed=1):
    """Made-up vectors around a few centres; every ninth one is a copy."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(groups, 12))[rng.integers(groups, size=count)] + 0.5 * rng.normal(size=(count, 12))
    vectors[::9] = vectors[0]
    return [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]


def test_reading_all_lists_equals_a_full_comparison(spark):
    rows = invented_vectors(6000, 5)
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = found(find_nearest(vectors, F.col("id") % 10 == 0, k=7, reach=1e9))
    want = expected(rows, 7)
    assert got.keys() == want.keys()
    for query, near in want.items():
        assert [i for i, _ in got[query]] == [i for i, _ in near]
        assert np.allclose([s for _, s in got[query]], [s for _, s in near], rtol=1e-12)


def test_recall_with_pruned_lists(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(5000, 64)).astype(np.float32))]
    got = found(find_nearest(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("id") % 10 == 0))
    want = expected(rows, 10)
    hits = [len({i for i, _ in near} & {i for i, _ in got[query]}) for query, near in want.items()]
    assert sum(hits) >= 9 * len(want)


def test_walking_the_graph_finds_the_nearest_centroids():
    vectors = np.array([v for _, v in invented_vectors(20_000, 60)])
    index = fit_index(vectors, 64)
    centroid, apart = nearest_centroids(index, vectors[:500], 16)
    near = np.sort(squared_distances(vectors[:500], index.centroids), 1)[:, :16] ** 0.5
    assert (np.diff(apart, axis=1) >= 0).all() and all(len(set(row)) == 16 for row in centroid)
    assert np.isclose(apart, near).mean() > 0.95


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (None, [1.0, 2.0]), (7, [1.0]), (8, [1.0, 4.0]), (8, [1.0, 4.0]), (9, []), (10, None)]
    odd = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert found(find_nearest(odd, F.col("id") % 10 == 0)) == {0: [(7, 2.0), (8, 2.0)]}
    assert find_nearest(odd.limit(0), F.col("id") % 10 == 0).count() == 0
    assert find_nearest(odd.where("id = 0"), F.col("id") % 10 == 0).count() == 0
