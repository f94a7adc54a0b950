"""Plan shape: pruned single scan, no Python evaluation, pushed date filter."""

from farebook.plans.purchases import build_purchases, purchase_groups, purchases
from farebook.plans.report import purchase_report
from farebook.operators.customers import customer_dim
from farebook.operators.destinations import cleaned_tickets
from farebook.operators.models import cancellation_sets
from farebook.operators.quality import orphan_tickets
from farebook.sources.tables import read_table
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_purchases_plan_scans_tickets_once_without_python(spark):
    t = read_table(spark, data_dir("sf0.001"), "tickets")
    grouping = _plan(purchase_groups(t))
    assert grouping.count("FileScan parquet") == 1
    assert "landed_at" not in grouping.split("ReadSchema:")[1].split("\n")[0]
    plan = _plan(purchases(t))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortAggregate" not in plan


def test_report_over_the_published_table_pushes_the_date_filter_to_the_scan(spark):
    folder = data_dir("sf0.001")
    facts = build_purchases(spark, read_table(spark, folder, "tickets"), "plan_test")
    rep = purchase_report(facts, customer_dim(read_table(spark, folder, "customer_profiles")), 2024)
    length = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(rep)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", length)
    assert "GreaterThanOrEqual(purchase_date,2024-01-01)" in plan
    assert "Cartesian" not in plan


def test_orphan_tickets_join_nothing(spark):
    folder = data_dir("sf0.001")
    plan = _plan(orphan_tickets(read_table(spark, folder, "tickets"), read_table(spark, folder, "customer_profiles")))
    assert "Join" not in plan


def test_clean_tickets_are_not_dealt_by_destination(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(cleaned_tickets(read_table(spark, data_dir("sf0.001"), "tickets")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_training_and_scoring_read_the_written_bookings(spark):
    for part in cancellation_sets(read_table(spark, data_dir("sf0.001"), "tickets")):
        assert "booking-history" in part.inputFiles()[0]
