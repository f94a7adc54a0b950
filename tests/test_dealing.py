"""Tasks hold a bounded part of the rows, however many rows there are."""

from pyspark.sql import functions as F

from farebook.operators.models import first_purchases
from farebook.plans.purchases import purchase_groups, purchases, written_purchase_groups
from farebook.sources import tables
from tests.replay import made_up_tickets, ticket_frame


def _stored(spark, folder, rows):
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def test_larger_tables_are_shared_by_more_tasks(spark, tmp_path, monkeypatch):
    rows = _stored(spark, str(tmp_path / "a table"), spark.range(10_000))
    assert tables.tasks_for(rows) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "TASK_BYTES", 1000)
    few = tables.tasks_for(rows)
    assert few > spark.sparkContext.defaultParallelism
    more = _stored(spark, str(tmp_path / "more"), spark.range(40_000))
    assert tables.tasks_for(more) > 2 * few


def test_purchase_rows_are_grouped_in_as_many_tasks_as_the_tickets_need(spark, tmp_path, monkeypatch):
    tickets = _stored(spark, str(tmp_path / "tickets"), ticket_frame(spark, made_up_tickets(400, 3)))
    monkeypatch.setattr(tables, "TASK_BYTES", 500)
    groups = purchase_groups(tickets).withColumn("task", F.spark_partition_id())
    assert groups.select("task").distinct().count() > 10


def test_purchase_rows_are_joined_to_customers_in_as_many_tasks_as_they_need(spark, monkeypatch):
    many = ticket_frame(spark, made_up_tickets(400, 9)).withColumn("customer_id", F.col("sale_id") % 200)
    groups = written_purchase_groups(many)
    monkeypatch.setattr(tables, "TASK_BYTES", 100)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labelled = purchases(many, groups=groups).withColumn("task", F.spark_partition_id())
        counts = {r["task"]: r["count"] for r in labelled.groupBy("task").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert sum(counts.values()) == groups.count()
    assert len(counts) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def _most_in_a_file(rows):
    return max(r["count"] for r in rows.groupBy(F.input_file_name()).count().collect())


def test_first_and_second_purchase_are_found_without_a_join(spark):
    tickets = ticket_frame(spark, made_up_tickets(50, 7))
    profiles = spark.createDataFrame([], "customer_id long, signup_date date, signup_month string, age int")
    plan = first_purchases(tickets, profiles)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join") == 2
