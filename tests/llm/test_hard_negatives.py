import numpy as np
from pyspark.sql import functions as F

from farebook.llm.hard_negatives import SEGMENTS, exact_scores, mine_hard_negatives, score_bounds, summary

SCHEMA = "id long, label int, vector array<double>, positives string"


def expected(rows):
    """Score each tenth vector against all others."""
    whole = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, label, vector in rows}
    out = []
    for anchor, (label, vector) in whole.items():
        if anchor % 10 == 0:
            scored = sorted((-sum(map(int.__mul__, vector, v)), i, of) for i, (of, v) in whole.items() if i != anchor)
            for positive, i, _ in [s for s in scored if s[2] == label][:5]:
                fit = [(j, -s) for s, j, of in scored if of != label and 50 * -positive <= 100 * -s <= 95 * -positive]
                out += [(anchor, i, rank, j, -positive, s) for rank, (j, s) in enumerate(fit[:3], 1)]
    return sorted(out)


def test_equals_scoring_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    # made-up vectors; a third of them share a label, and some are copies of one another
    rows = [(i, int(max(0, rng.integers(-2, 6))), (centres[rng.integers(6)] + rng.normal(size=20)).tolist()) for i in range(900)]
    rows += [(i + 900, label, vector) for i, label, vector in rows[:60]]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = mine_hard_negatives(vectors, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    monkeypatch.setattr("farebook.llm.vectors.QUERIES", 7)
    monkeypatch.setattr("farebook.llm.vectors.ROWS", 40)
    rng = np.random.default_rng(5)
    rows = [(i, i % 3, rng.normal(size=5).tolist()) for i in range(300)]
    got = mine_hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_bounds_hold_at_every_level():
    a, b = np.floor(np.random.default_rng(6).normal(3, 100, size=(2, 50, 64)))
    scores, widths = exact_scores(a, b), []
    for segments in SEGMENTS:
        least, greatest = score_bounds(summary(a, segments), summary(b, segments))
        assert (least <= scores).all() and (scores <= greatest).all()
        widths.append((greatest - least).mean())
    assert widths == sorted(widths, reverse=True)
    large = np.full((1, 2), 2.0**30)
    assert exact_scores(large, large).item() == 2**61


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.9, 5.0]), (3, None, [0.9]), (4, 2, None), (5, 2, [float("nan"), 0.9]), (6, 2, [1e300, 1.0]), (None, 2, [0.9])]
    odd = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert [tuple(r) for r in mine_hard_negatives(odd, F.col("id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert mine_hard_negatives(odd.limit(0), F.col("id") == 0).count() == 0
