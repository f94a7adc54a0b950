"""Erase customers from the published tables, as privacy law asks.

Rows to erase may lie anywhere in a table of any size. The tables are therefore stored in slices by
customer: each slice is a partition, so one customer's rows share a folder. An erasure looks up which
slices hold an erased customer, reading nothing but the ids, and writes only those anew. Spark puts the
new files of a slice in place of the old ones once they are all written, so a stopped run leaves each
slice either as it was or done, and its rerun finishes the rest.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.operators.customers import customer_dim
from farebook.plans.customers import valid_changes, winning_changes
from farebook.plans.purchases import purchases, written_purchase_groups
from farebook.schema import CUSTOMER_DIM_COLUMNS, PURCHASES_TABLE_COLUMNS
from farebook.sources.tables import drop_materialized, ensure_table, exists, materialize, table_location

SLICE = "customer_slice"


def deleted_customers(updates: DataFrame) -> DataFrame:
    """Ids of the customers whose latest change is a DELETE, in whatever order the changes arrived."""
    return winning_changes(valid_changes(updates)).where("change_kind = 'DELETE'").select("customer_id")


def _replace_slices(rows: DataFrame, location: str) -> None:
    """Put `rows` in place of the slices that they belong to, and leave all others.

    Written by path, as `insertInto` takes no overwrite mode of its own and would clear the whole table. The rows
    may come from the same slices: new files take their place only once all are written."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SLICE).parquet(location)


def sliced_table(spark: SparkSession, database: str, table: str, columns) -> str:
    """Declare a table stored in slices by customer, over the files that it may already have."""
    name = ensure_table(spark, database, table, (*columns, (SLICE, "INT")), partitioned_by=(SLICE,))
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return name


def publish_sliced(spark: SparkSession, rows: DataFrame, database: str, table: str, columns, slices: int) -> None:
    """Write `rows` as a table in `slices` slices, unless the table has been written before."""
    location = table_location(spark, database, table)
    if exists(spark, posixpath.join(location, "_SUCCESS")):
        return
    own = F.pmod(F.xxhash64("customer_id"), F.lit(slices)).cast("int").alias(SLICE)
    typed = [F.col(c).cast(t).alias(c) for c, t in columns]
    # A large slice is split over several files.
    _replace_slices(rows.select(*typed, own).hint("rebalance", F.col(SLICE)), location)


def _rewrite_slices(spark: SparkSession, remaining: DataFrame, location: str, slices: int) -> None:
    """Write what remains of stored slices in their place, without moving or sorting it.

    A task reads whole files or parts of them, each of one slice, so it only needs a file open for each of these."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, slices)
    try:
        _replace_slices(remaining, location)
    finally:
        spark.conf.set(setting, before)


def slices_holding(spark: SparkSession, name: str, customers: DataFrame) -> list[int]:
    """Numbers of the slices of a table that hold a row of one of `customers`."""
    found = spark.table(name).select("customer_id", SLICE).join(customers, "customer_id", "left_semi")
    return sorted(r[0] for r in found.select(SLICE).distinct().collect())


def erase_customers(spark: SparkSession, database: str, table: str, columns, customers: DataFrame) -> list[int]:
    """Remove all rows of `customers` (one column `customer_id`) from a sliced table.

    Returns the numbers of the slices written anew; the files of all others are untouched. Rows without
    a customer id always stay."""
    name = sliced_table(spark, database, table, columns)
    touched = slices_holding(spark, name, customers)
    if touched:
        stored = spark.table(name)
        held = stored.where(F.col(SLICE).isin(touched))
        remaining = held.join(customers, "customer_id", "left_anti").select(*stored.columns)
        _rewrite_slices(spark, remaining, table_location(spark, database, table), len(touched))
        spark.catalog.refreshTable(name)
        # A slice of which nothing remains got no new files, so its old ones are still there.
        nothing = spark.createDataFrame([], stored.drop(SLICE).schema)
        for emptied in slices_holding(spark, name, customers):
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({SLICE} = {emptied}) SELECT * FROM {{nothing}}", nothing=nothing)
        spark.catalog.refreshTable(name)
    return touched


def erase_deleted_customers(
    spark: SparkSession, tickets: DataFrame, profiles: DataFrame, updates: DataFrame, database: str, slices: int = 64
) -> DataFrame:
    """Erase the customers that the register has deleted from tables `purchases` and `customer_dim` of
    `database`; returns the purchases that remain.

    Tables not written yet start as the purchases of `tickets` and the dimension of `profiles`, in `slices`
    slices. All other rows stay exactly as they are, labels and counts included, also those of customers
    who share a booking with an erased one. A customer registered again by a later change is not erased.
    Erasing again changes nothing."""
    if not exists(spark, posixpath.join(table_location(spark, database, "purchases"), "_SUCCESS")):
        groups = written_purchase_groups(tickets)
        publish_sliced(spark, purchases(tickets, groups=groups), database, "purchases", PURCHASES_TABLE_COLUMNS, slices)
        drop_materialized(spark, groups)
    publish_sliced(spark, customer_dim(profiles), database, "customer_dim", CUSTOMER_DIM_COLUMNS, slices)
    gone = materialize(spark, deleted_customers(updates), "deleted-customers")
    for table, columns in (("purchases", PURCHASES_TABLE_COLUMNS), ("customer_dim", CUSTOMER_DIM_COLUMNS)):
        erase_customers(spark, database, table, columns, gone)
    drop_materialized(spark, gone)
    return spark.table(f"`{database}`.`purchases`").drop(SLICE)
