"""Connected components against union-find, estimates against exact counts, sample bounds."""

import math

from pyspark.sql import functions as F

from farebook import jobs
from farebook.operators.accounts import shared_booking_accounts
from farebook.operators.customers import customer_dim
from farebook.operators.sampling import stratified_sample
from farebook.operators.tickets import fill_destination, leg_ticket_counts
from farebook.schema import TICKET_SCHEMA
from farebook.sources.tables import read_table
from tests.conftest import data_dir


def _tickets(spark, pairs):
    rows = [(i, c, b, None, None, None, "WEB", "SALE_APPROVED") for i, (c, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, TICKET_SCHEMA)


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_ref = {}
    for c, b in pairs:
        if c is None or b is None:
            continue
        find(c)
        by_ref.setdefault(b, []).append(c)
    for members in by_ref.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    groups = {}
    for c in parent:
        groups.setdefault(find(c), set()).add(c)
    out = set()
    for g in groups.values():
        if len(g) >= 2:
            for c in g:
                out.add((c, min(g), len(g)))
    return out


def test_components_match_union_find(spark):
    # Made-up bookings: a long chain, a star around one hot account, exact-text booking
    # variants that must not link, NULLs, and loners.
    pairs = [(i, f"R{i}") for i in range(1, 30)] + [(i + 1, f"R{i}") for i in range(1, 30)]
    pairs += [(1000, f"H{i}") for i in range(50)] + [(2000 + i, f"H{i}") for i in range(50)]
    pairs += [(5000, "X1"), (5001, "x1"), (5002, "X1 "), (None, "X1"), (5003, None), (6000, "L"), (6000, "L")]
    got = {tuple(r) for r in shared_booking_accounts(spark, _tickets(spark, pairs)).collect()}
    assert got == _union_find(pairs)


def test_distinct_buyer_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    t = read_table(spark, folder, "tickets")
    exact = {
        (r.destination, r.purchase_month): r.n
        for r in fill_destination(t).groupBy("destination", "purchase_month").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    for r in jobs.approx_distinct_buyers_by_destination_month(spark, folder).collect():
        n = exact[(r.destination, r.purchase_month)]
        assert abs(r.approx_buyers - n) <= 0.05 * n


def test_leg_quantiles_within_rank_bound(spark):
    folder = data_dir("sf0.01")
    t = read_table(spark, folder, "tickets")
    values = {}
    for r in leg_ticket_counts(t).where("approved_count > 0").collect():
        values.setdefault(r.purchase_type, []).append(r.approved_count)
    for r in jobs.approx_leg_size_quantiles(spark, folder).collect():
        v = sorted(values[r.purchase_type])
        n = len(v)
        assert r.legs == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_heavy_destinations(spark):
    folder = data_dir("sf0.01")
    t = fill_destination(read_table(spark, folder, "tickets"))
    total = t.count()
    exact = {r.destination: r["count"] for r in t.groupBy("destination").count().collect()}
    got = {r.destination: r.est_rows for r in jobs.approx_top_destinations(spark, folder).collect()}
    for d, n in exact.items():
        if n >= 0.01 * total:
            assert d in got and abs(got[d] - n) <= 0.02 * n
        if n < 0.009 * total:
            assert d not in got


def test_stratified_sample_is_reproducible_and_bounded(spark):
    dim = customer_dim(read_table(spark, data_dir("sf0.1"), "customer_profiles"))
    a = stratified_sample(dim, 0.01, 7)
    b = stratified_sample(dim, 0.01, 7)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    sizes = {r.age_band: r["count"] for r in dim.groupBy("age_band").count().collect()}
    kept = {r.age_band: r["count"] for r in a.groupBy("age_band").count().collect()}
    for band, n in sizes.items():
        assert abs(kept.get(band, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_long_chain_converges(spark):
    # Made-up chain of 400 accounts, each sharing one booking with the next.
    pairs = [(i, f"C{i}") for i in range(1, 401)] + [(i + 1, f"C{i}") for i in range(1, 400)]
    got = {tuple(r) for r in shared_booking_accounts(spark, _tickets(spark, pairs), max_rounds=40).collect()}
    assert got == _union_find(pairs)


def test_sample_does_not_depend_on_how_the_rows_are_split(spark):
    dim = customer_dim(read_table(spark, data_dir("sf0.01"), "customer_profiles"))
    samples = [
        sorted(map(tuple, stratified_sample(rows, 0.1, 7).collect()), key=repr)
        for rows in (dim, dim.repartition(13), dim.orderBy("signup_date").coalesce(1))
    ]
    assert samples[0] and samples[0] == samples[1] == samples[2]


def test_copies_of_a_row_are_drawn_one_by_one(spark):
    rows = spark.range(4000).selectExpr("1L AS customer_id", "CAST(NULL AS STRING) AS age_band")
    assert 300 < stratified_sample(rows, 0.1, 7).count() < 500
