"""Segments and propensity models: coverage, determinism and held-out quality."""

import math

from pyspark.sql import functions as F

from farebook.operators import models as M
from farebook.sources.tables import read_table
from tests.conftest import data_dir


def _tables(spark, sf="sf0.01"):
    return read_table(spark, data_dir(sf), "tickets"), read_table(spark, data_dir(sf), "customer_profiles")


def test_segments_cover_every_buyer_once(spark):
    t, p = _tables(spark)
    seg = M.customer_segments(t, p, k=4, seed=7)
    buyers = t.where(F.col("customer_id").isNotNull() & (F.col("sale_status") == "SALE_APPROVED")).select("customer_id").distinct()
    assert seg.count() == buyers.count() == seg.select("customer_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    again = M.customer_segments(t, p, k=4, seed=7)
    assert sorted(map(repr, seg.collect())) == sorted(map(repr, again.collect()))


def _tickets(spark, *bookings):
    """Tickets of bookings given as SQL over a column `id`; all of them made up for the tests."""
    parts = [
        spark.range(n).selectExpr(
            "id AS sale_id", "id AS customer_id", f"{ref} AS booking_ref", f"{day} AS purchase_date", "'Rio' AS destination",
            "IF(id % 2 = 0, 'APP', 'WEB') AS purchase_type", f"'{status}' AS sale_status", f"CAST({day} AS timestamp) AS landed_at",
            "pmod(xxhash64(id), 100) AS draw",
        ).where(keep)
        for n, ref, day, status, keep in bookings
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.drop("draw")


FIRST_DAY = "date_add(DATE'2023-01-01', CAST(id % 200 AS int))"


def _losses(model, rows, base):
    predicted = model.transform(rows)
    found = [(r.label, r.probability) for r in predicted.select("label", M._probability(predicted)).collect()]
    return _log_loss(found), _log_loss([(y, base) for y, _ in found])


def test_cancellation_model_finds_a_channel_that_cancels(spark):
    lost = "draw < IF(id % 2 = 0, 80, 5)"
    t = _tickets(
        spark,
        (2000, "concat('A', id)", FIRST_DAY, "SALE_APPROVED", "true"),
        (2000, "concat('A', id)", f"date_add({FIRST_DAY}, 3)", "SALE_CANCELED", lost),
        (1, "'Z'", "DATE'2025-12-31'", "SALE_APPROVED", "true"),
    )
    train, new = M.cancellation_sets(t)
    fit_part, held_out = train.randomSplit([0.8, 0.2], seed=3)
    model = M._classifier(M.CANCEL_NUMERIC, M.CANCEL_CATEGORICAL).fit(fit_part)
    assert M.held_out_auc(model, held_out) >= 0.8
    loss, constant = _losses(model, held_out, fit_part.agg(F.avg("label")).first()[0])
    assert loss < 0.8 * constant
    assert new.count() == 1


def test_bookings_know_only_cancellations_that_had_arrived(spark):
    # Made up: booking A is cancelled in March, after B was made and before C.
    t = spark.sql("""
        SELECT 1L AS customer_id, ref AS booking_ref, DATE(day) AS purchase_date, 'Rio' AS destination,
               'WEB' AS purchase_type, status AS sale_status, CAST(landed AS timestamp) AS landed_at, 1L AS sale_id
        FROM VALUES ('A', '2024-01-01', 'SALE_APPROVED', '2024-01-01'), ('A', '2024-01-02', 'SALE_CANCELED', '2024-03-01'),
                    ('B', '2024-02-01', 'SALE_APPROVED', '2024-02-01'), ('C', '2024-04-01', 'SALE_APPROVED', '2024-04-01')
             AS v(ref, day, status, landed)""")
    got = M.booking_history(M._bookings(t)).collect()
    assert {r.booking_ref: (r.prior_bookings, r.prior_cancelled) for r in got} == {"A": (0, 0), "B": (1, 0), "C": (2, 1)}


def test_cancellation_scores_cover_the_newest_bookings(spark):
    t, _ = _tables(spark)
    train, new = M.cancellation_sets(t)
    fit_part, held_out = train.randomSplit([0.8, 0.2], seed=3)
    model = M._classifier(M.CANCEL_NUMERIC, M.CANCEL_CATEGORICAL).fit(fit_part)
    assert M.held_out_auc(model, held_out) > 0.5
    scores = M.cancellation_propensity(t)
    assert scores.count() == new.count()
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def _log_loss(rows):
    eps = 1e-9
    return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for y, p in rows) / len(rows)


def test_repurchase_model_no_worse_than_base_rate_on_held_out(spark):
    t, p = _tables(spark)
    firsts = M.first_purchases(t, p)
    train = M.repurchase_training_set(firsts, M._latest_date(t), 365)
    fit_part, held_out = train.randomSplit([0.8, 0.2], seed=3)
    model = M._classifier(M.REPURCHASE_NUMERIC, M.REPURCHASE_CATEGORICAL).fit(fit_part)
    base = fit_part.agg(F.avg("label")).first()[0]
    predicted = model.transform(held_out)
    scored = predicted.select("label", M._probability(predicted))
    rows = [(r.label, r.probability) for r in scored.collect()]
    assert _log_loss(rows) <= _log_loss([(y, base) for y, _ in rows]) + 0.02
    out = M.repurchase_propensity(t, p)
    assert out.count() == firsts.where(F.col("second_date").isNull()).count()


def test_repurchase_model_finds_a_channel_that_returns(spark):
    t = _tickets(
        spark,
        (2000, "concat('A', id)", FIRST_DAY, "SALE_APPROVED", "true"),
        (2000, "concat('B', id)", f"date_add({FIRST_DAY}, 40)", "SALE_APPROVED", "draw < IF(id % 2 = 0, 90, 10)"),
        (1, "'Z'", "DATE'2025-12-31'", "SALE_APPROVED", "true"),
    )
    _, profiles = _tables(spark, "sf0.001")
    train = M.repurchase_training_set(M.first_purchases(t, profiles), M._latest_date(t), 365)
    fit_part, held_out = train.randomSplit([0.8, 0.2], seed=3)
    model = M._classifier(M.REPURCHASE_NUMERIC, M.REPURCHASE_CATEGORICAL).fit(fit_part)
    loss, constant = _losses(model, held_out, fit_part.agg(F.avg("label")).first()[0])
    assert loss < 0.8 * constant
