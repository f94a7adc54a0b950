"""Rows of a large account are dealt over many tasks, and every join still finds them."""

from pyspark.sql import functions as F

from farebook.operators.large_accounts import join_customers, large_accounts
from farebook.plans.purchases import purchase_groups, purchases, with_bookings
from farebook.plans.report import purchase_report
from tests.replay import made_up_tickets, replayed_purchases, ticket_frame


def test_accounts_count_as_large_by_their_rows(spark):
    rows = spark.range(100).select(F.when(F.col("id") < 60, 7).when(F.col("id") < 90, F.col("id")).alias("customer_id"))
    assert large_accounts(rows, 50) == [7]
    assert large_accounts(rows, 101) == []


def test_joined_rows_of_a_large_account_spread_over_tasks(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 4 > 0, 7).alias("customer_id"), F.col("id").cast("string").alias("booking_ref"))
    customers = spark.createDataFrame([(7, "a"), (8, "b"), (None, "c")], "customer_id long, name string")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_customers(rows, customers, [7]).withColumn("task", F.spark_partition_id())
        assert {(r.customer_id, r.name): r["count"] for r in joined.groupBy("customer_id", "name").count().collect()} == {(7, "a"): 3000, (None, "c"): 1000}
        assert max(r["count"] for r in joined.groupBy("task").count().collect()) < 3000
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)


def test_purchase_rows_need_one_shuffle(spark):
    tickets = ticket_frame(spark, made_up_tickets(20, 1))
    plan = with_bookings(purchase_groups(tickets))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_purchases_with_large_accounts_equal_the_replayed_rules(spark, monkeypatch):
    monkeypatch.setattr("farebook.plans.purchases.large_accounts", lambda rows: [1, 3])
    tickets = made_up_tickets(150, 5, no_sale_id=0.2)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in purchases(ticket_frame(spark, tickets)).collect()}
    assert got == replayed_purchases(tickets)


def test_reported_rows_of_a_large_account_are_joined_in_several_tasks(spark, tmp_path):
    # made-up tickets, all of one account
    tickets = ticket_frame(spark, made_up_tickets(400, 8)).withColumn("customer_id", F.lit(7).cast("bigint"))
    purchases(tickets).write.parquet(str(tmp_path / "purchases"))
    facts = spark.read.parquet(str(tmp_path / "purchases"))
    dim = spark.createDataFrame([(7, "18-29"), (7, "30-39"), (None, "+60")], "customer_id long, age_band string")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = purchase_report(facts, dim, None, [7]).withColumn("task", F.spark_partition_id())
        counts = {r["task"]: r["count"] for r in report.groupBy("task").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert sum(counts.values()) == 2 * facts.count() and len(counts) > 1
