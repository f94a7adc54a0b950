import datetime as dt

from farebook.plans.report import bands_on_days


def test_bands_follow_the_register_day_by_day(spark):
    day = lambda d: dt.date(2024, 1, d)
    at = lambda d, h=0: dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)
    profiles = spark.createDataFrame([(1, None, None, 20), (1, None, None, 35), (2, None, None, None)], "customer_id long, signup_date date, signup_month string, age int")
    # made-up changes, stored out of order; two share an instant, one is sent twice
    changes = [
        (9, 1, at(8), at(9), "DELETE", None),
        (3, 1, at(5, 23), at(6), "upsert", 45),
        (4, 1, at(5, 23), at(6), "UPSERT", 55),
        (4, 1, at(5, 23), at(7), "UPSERT", 55),
        (5, 1, at(5, 1), at(30), "UPSERT", 10),
        (6, 3, at(6), at(6), "UPSERT", None),
        (7, 1, at(1), at(2), "unknown", 70),
    ]
    rows = [(u, c, when, received, kind, None, None, age) for u, c, when, received, kind, age in changes]
    updates = spark.createDataFrame(rows, "update_id long, customer_id long, updated_at timestamp, received_at timestamp, change_kind string, signup_date date, signup_month string, age int").drop("received_at")
    asked = [(1, day(4)), (1, day(5)), (1, day(7)), (1, day(8)), (2, day(4)), (3, day(5)), (3, day(6)), (4, day(9))]
    got = bands_on_days(spark.createDataFrame(asked, "customer_id long, day date"), profiles, updates).collect()
    want = ["30-39", "50-60", "50-60", None, "Não Classificado", None, "Não Classificado", None]
    assert {(r.customer_id, r.day): r.age_band for r in got} == dict(zip(asked, want, strict=True))
