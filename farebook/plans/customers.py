"""Customer register changes: applying the change feed, and keeping its full history.

Both are order-independent: the winning change per customer is the one with the latest
`updated_at` (ties to the highest `update_id`), however late it arrived, so re-sent copies and
late arrivals never override newer changes, and rerunning over the same input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebook.operators.customers import customer_dim
from farebook.schema import CUSTOMER_DIM_COLUMNS, DEFAULT_DATABASE
from farebook.sources.tables import publish_table

CHANGE_KINDS = ("UPSERT", "DELETE")

HISTORY_COLUMNS = (
    ("customer_id", "BIGINT"),
    ("update_id", "BIGINT"),
    ("valid_from", "TIMESTAMP"),
    ("valid_to", "TIMESTAMP"),
    ("is_deleted", "BOOLEAN"),
    ("signup_date", "DATE"),
    ("signup_month", "STRING"),
    ("age", "INT"),
)


def valid_changes(updates: DataFrame) -> DataFrame:
    """Changes with a customer and a known kind (any case); re-sent copies collapse to one.

    Copies of an update id are equal in every column, so collapsing whole equal rows (a
    key-only hash aggregation) is the same as keeping one row per update id.
    """
    kind = F.upper(F.col("change_kind"))
    return (
        updates.where(F.col("customer_id").isNotNull() & kind.isin(*CHANGE_KINDS))
        .withColumn("change_kind", kind)
        .distinct()
    )


def _change_order() -> F.Column:
    """One fixed-width number ordering changes by (updated_at, update_id): microseconds of
    updated_at above 20 decimal digits holding the update id shifted to be non-negative."""
    dec = "decimal(38,0)"
    micros = F.unix_micros(F.col("updated_at")).cast(dec)
    shifted = F.col("update_id").cast(dec) + F.lit("9223372036854775808").cast(dec)
    return (micros * F.lit("100000000000000000000").cast(dec) + shifted).cast(dec)


def utc_day(at: str) -> F.Column:
    return F.to_date(F.to_utc_timestamp(at, F.current_timezone()))


def winning_changes(changes: DataFrame, per: tuple[str, ...] | list[str] = ("customer_id",)) -> DataFrame:
    """Per customer (or other columns that include it) the latest change by (updated_at, update_id).

    A hash aggregation finds each customer's greatest fixed-width order key, and the change is
    joined back on (customer, key); the key is unique per change, so a customer changed very
    often is spread over the join instead of sorted in one task.
    """
    keyed = changes.withColumn("_order", _change_order())
    latest = keyed.groupBy(*per).agg(F.max("_order").alias("_latest"))
    latest = latest.select(F.col("customer_id").alias("_l_customer_id"), "_latest")
    j = keyed.join(latest, (keyed["customer_id"] == latest["_l_customer_id"]) & (keyed["_order"] == latest["_latest"]))
    kept = ["customer_id", "updated_at", "update_id", "change_kind", "signup_date", "signup_month", "age"]
    return j.select(*kept, *[c for c in per if c not in kept]).distinct()


def base_customers(profiles: DataFrame) -> DataFrame:
    """One register row per customer id: the row with the greatest age (NULL lowest).

    A customer has one row or a few repeats, so the window partitions are tiny.
    """
    order = Window.partitionBy("customer_id").orderBy(
        F.col("age").desc_nulls_last(), F.col("signup_date").desc_nulls_last(), F.col("signup_month").desc_nulls_last()
    )
    return (
        profiles.where(F.col("customer_id").isNotNull())
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .select("customer_id", "signup_date", "signup_month", "age")
    )


def apply_changes(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Customers after their winning change: deletes remove, upserts replace or insert."""
    w = winners.select(
        F.col("customer_id").alias("_w_customer_id"),
        F.col("change_kind"),
        F.col("signup_date").alias("_w_signup_date"),
        F.col("signup_month").alias("_w_signup_month"),
        F.col("age").alias("_w_age"),
    )
    j = base.join(w, base["customer_id"] == w["_w_customer_id"], "full")
    changed = F.col("change_kind").isNotNull()
    return j.where(F.coalesce(F.col("change_kind"), F.lit("UPSERT")) != F.lit("DELETE")).select(
        F.coalesce(F.col("customer_id"), F.col("_w_customer_id")).alias("customer_id"),
        F.when(changed, F.col("_w_signup_date")).otherwise(F.col("signup_date")).alias("signup_date"),
        F.when(changed, F.col("_w_signup_month")).otherwise(F.col("signup_month")).alias("signup_month"),
        F.when(changed, F.col("_w_age")).otherwise(F.col("age")).alias("age"),
    )


def upserted_customer_dim(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """The customer dimension after applying the change feed, one row per customer."""
    return customer_dim(apply_changes(base_customers(profiles), winning_changes(valid_changes(updates))))


def customer_dim_upsert(
    spark: SparkSession,
    profiles: DataFrame,
    updates: DataFrame,
    database: str = DEFAULT_DATABASE,
    table: str = "customer_dim",
) -> DataFrame:
    """Apply the change feed and publish the resulting dimension; returns the table read back."""
    return publish_table(spark, upserted_customer_dim(profiles, updates), database, table, CUSTOMER_DIM_COLUMNS)


def change_history(updates: DataFrame) -> DataFrame:
    """One version per change with its validity interval [valid_from, valid_to).

    valid_to is the next change's updated_at for the same customer (ordered by updated_at, then
    update_id), NULL for the latest. A late change lands in its place and closes the interval
    before it, because the order comes from updated_at and never from arrival.

    Found in two levels so that a customer changed very often never sorts in one task: the next
    change within the same UTC day comes from a window over (customer, day); the last change of
    a day takes the first change of the customer's next day with changes, from a window over the
    small per-day table.
    """
    changes = valid_changes(updates).withColumn("_day", utc_day("updated_at"))
    within_day = Window.partitionBy("customer_id", "_day").orderBy("updated_at", "update_id")
    ordered = changes.withColumn("_next_same_day", F.lead("updated_at").over(within_day))
    days = changes.groupBy("customer_id", "_day").agg(F.min("updated_at").alias("_first_of_day"))
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    days = days.select(
        F.col("customer_id").alias("_d_customer_id"),
        F.col("_day").alias("_d_day"),
        F.lead("_first_of_day").over(by_day).alias("_next_day_first"),
    )
    j = ordered.join(
        days, (ordered["customer_id"] == days["_d_customer_id"]) & (ordered["_day"] == days["_d_day"]), "left"
    )
    return j.select(
        "customer_id",
        "update_id",
        F.col("updated_at").alias("valid_from"),
        F.coalesce(F.col("_next_same_day"), F.col("_next_day_first")).alias("valid_to"),
        (F.col("change_kind") == F.lit("DELETE")).alias("is_deleted"),
        "signup_date",
        "signup_month",
        "age",
    )


def customer_dim_history(
    spark: SparkSession, updates: DataFrame, database: str = DEFAULT_DATABASE, table: str = "customer_dim_history"
) -> DataFrame:
    """Publish the change history as validity intervals; returns the table read back."""
    return publish_table(spark, change_history(updates), database, table, HISTORY_COLUMNS)
