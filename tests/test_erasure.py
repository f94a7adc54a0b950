"""Erasing customers removes every stored row of theirs and touches nothing else."""

import glob
import os

from pyspark.sql import functions as F

from farebook.operators.customers import customer_dim
from farebook.plans import erasure
from farebook.plans.erasure import SLICE, erase_customers, erase_deleted_customers, sliced_table
from farebook.plans.purchases import purchases
from farebook.schema import PURCHASES_TABLE_COLUMNS
from farebook.sources.tables import table_location

CHANGES = "update_id long, customer_id long, updated_at string, received_at string, change_kind string, signup_date date, signup_month string, age int"


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def files(spark, database, table):
    return set(glob.glob(os.path.join(table_location(spark, database, table).removeprefix("file:"), "*", "*.parquet")))


def changes(spark, rows):
    full = [(i, customer, at, "2025-01-01", kind, None, None, None) for i, (customer, at, kind) in enumerate(rows)]
    return spark.createDataFrame(full, CHANGES).withColumn("updated_at", F.col("updated_at").cast("timestamp"))


def test_erases_only_deleted_customers_from_both_tables(spark, golden_sales, golden_customers):
    # Made-up changes: 2 is deleted, 3 registered again later, 4 deleted late but with an older change after it,
    # 99 has neither a profile nor tickets.
    feed = [
        (2, "2024-05-01", "delete"), (3, "2024-05-01", "DELETE"), (3, "2024-06-01", "UPSERT"),
        (4, "2024-07-01", "DELETE"), (4, "2024-01-01", "UPSERT"), (99, "2024-05-01", "DELETE"), (None, "2024-05-01", "DELETE"),
        (7, "2024-05-01", "UPSERT"), (8, "2024-05-01", "ERASE"),
    ]
    run = lambda: erase_deleted_customers(spark, golden_sales, golden_customers, changes(spark, feed), "erasure_golden", slices=5)
    remaining = bag(run())
    assert remaining == [r for r in bag(purchases(golden_sales)) if r[0] not in (2, 4)]
    dim = bag(spark.table("erasure_golden.customer_dim").drop(SLICE))
    assert dim == [r for r in bag(customer_dim(golden_customers)) if r[0] not in (2, 4)]
    for table in ("purchases", "customer_dim"):
        stored = spark.read.parquet(*files(spark, "erasure_golden", table))
        assert stored.where("customer_id in (2, 4)").isEmpty()

    before = files(spark, "erasure_golden", "purchases")
    spark.sql("DROP TABLE erasure_golden.purchases")  # a later session knows only the files
    assert bag(run()) == remaining and files(spark, "erasure_golden", "purchases") == before


def test_untouched_slices_keep_their_files_and_emptied_ones_lose_them(spark, golden_sales, golden_customers):
    erase_deleted_customers(spark, golden_sales, golden_customers, changes(spark, []), "erasure_slices", slices=500)
    name = sliced_table(spark, "erasure_slices", "purchases", PURCHASES_TABLE_COLUMNS)
    slice_of = {r.customer_id: r[SLICE] for r in spark.table(name).collect()}
    before = files(spark, "erasure_slices", "purchases")
    gone = spark.createDataFrame([(5,), (77,)], "customer_id long")
    assert erase_customers(spark, "erasure_slices", "purchases", PURCHASES_TABLE_COLUMNS, gone) == [slice_of[5]]
    kept = {f for f in before if f"{SLICE}={slice_of[5]}{os.sep}" not in f}
    assert list(slice_of.values()).count(slice_of[5]) == 1
    assert files(spark, "erasure_slices", "purchases") == kept and len(kept) < len(before)
    assert erase_customers(spark, "erasure_slices", "purchases", PURCHASES_TABLE_COLUMNS, gone) == []


def test_remaining_rows_are_written_straight_from_the_table(spark, golden_sales, golden_customers, monkeypatch):
    erase_deleted_customers(spark, golden_sales, golden_customers, changes(spark, []), "erasure_straight", slices=3)
    replaced, replace = [], erasure._replace_slices
    monkeypatch.setattr(erasure, "_replace_slices", lambda rows, to: replaced.extend(rows.inputFiles()) or replace(rows, to))
    before = bag(spark.table("erasure_straight.purchases"))
    gone = spark.createDataFrame([(2,), (5,)], "customer_id long")
    erase_customers(spark, "erasure_straight", "purchases", PURCHASES_TABLE_COLUMNS, gone)
    assert replaced and all("erasure_straight.db/purchases/" in f for f in replaced)
    assert bag(spark.table("erasure_straight.purchases")) == [r for r in before if r[0] not in (2, 5)]
