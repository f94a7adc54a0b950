"""Data-quality operators: missing values, fills, statuses, repeats, orphans and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.operators.tickets import fill_destination
from farebook.schema import FILL_VALUE, LEG_KEYS, STATUS_APPROVED, STATUS_CANCELED


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count of every column in one pass: (table_name, column_name, null_count)."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "null_count")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint"))


def filled_value_audit(tickets: DataFrame, customers: DataFrame, fill: str = FILL_VALUE) -> DataFrame:
    """Rows holding the fill value after cleaning: destinations of tickets and ages of customers.

    A stored destination already equal to the fill value is listed as well; a NULL age is the
    only way an age holds it, since ages are integers before the fill.
    """
    t = fill_destination(tickets, fill).where(F.col("destination") == F.lit(fill))
    c = customers.where(F.col("age").isNull())
    return t.select(
        F.lit("tickets").alias("source"), F.col("sale_id").alias("record_id"), F.lit("destination").alias("filled_column")
    ).unionByName(
        c.select(
            F.lit("customer_profiles").alias("source"),
            F.col("customer_id").alias("record_id"),
            F.lit("age").alias("filled_column"),
        )
    )


def ticket_status_audit(tickets: DataFrame, recognised=(STATUS_APPROVED, STATUS_CANCELED)) -> DataFrame:
    """Every stored status value (NULL as one), its row count and whether netting recognises it."""
    return tickets.groupBy("sale_status").agg(
        F.count(F.lit(1)).alias("row_count"),
    ).withColumn("recognised", F.coalesce(F.col("sale_status").isin(*recognised), F.lit(False)))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys present in two or more rows: copies, distinct versions (NULL equals NULL).

    Two partial aggregations: first over whole rows (which groups NULLs together, so equal rows
    collapse), then over the key.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def duplicate_ticket_rows(tickets: DataFrame) -> DataFrame:
    """Sale ids loaded more than once, with whether all their copies are equal in every column."""
    r = repeated_keys(tickets, "sale_id")
    return r.select("sale_id", F.col("copies").cast("bigint"), (F.col("versions") == 1).alias("identical"))


def duplicate_customer_records(customers: DataFrame) -> DataFrame:
    """Customers registered more than once, and whether their records conflict."""
    r = repeated_keys(customers.where(F.col("customer_id").isNotNull()), "customer_id")
    return r.select(
        "customer_id",
        F.col("copies").cast("bigint"),
        F.col("versions").cast("bigint"),
        (F.col("versions") > 1).alias("conflicting"),
    )


def utc_date(ts: str) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts), F.current_timezone()))


def late_ticket_audit(tickets: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Ticket rows that landed more than `max_lag_days` after their purchase date (UTC days)."""
    lag = F.datediff(utc_date("landed_at"), F.col("purchase_date")).cast("int")
    return (
        tickets.where(F.col("purchase_date").isNotNull())
        .select("sale_id", "customer_id", "purchase_date", "landed_at", lag.alias("lag_days"))
        .where(F.col("lag_days") > F.lit(max_lag_days))
    )


def orphan_tickets(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Buying customers with no record in the register: rows and first and last purchase dates."""
    bought = tickets.select("customer_id", "purchase_date", F.lit(1).alias("_ticket"))
    known = customers.select("customer_id", F.lit(None).cast("date").alias("purchase_date"), F.lit(0).alias("_ticket"))
    # One aggregation over both tables, so that a task holds each customer once and joins nothing.
    return (
        bought.unionByName(known)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_if(F.col("_ticket") == 1).alias("ticket_rows"),
            F.min("purchase_date").alias("first_purchase_date"),
            F.max("purchase_date").alias("last_purchase_date"),
            F.min("_ticket").alias("_unknown"),
        )
        .where("_unknown = 1")
        .drop("_unknown")
    )


def customers_without_tickets(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Registered customers absent from every ticket row, with their earliest signup date."""
    registered = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_date"))
    )
    buyers = tickets.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return registered.join(buyers, "customer_id", "left_anti")


def multi_date_legs(tickets: DataFrame, approved: str = STATUS_APPROVED) -> DataFrame:
    """Legs whose approved tickets fall on two or more dates (the netting leaves later dates at 0)."""
    t = fill_destination(tickets).where(
        F.col("customer_id").isNotNull()
        & F.col("booking_ref").isNotNull()
        & F.col("purchase_type").isNotNull()
        & (F.col("sale_status") == F.lit(approved))
        & F.col("purchase_date").isNotNull()
    )
    days = t.groupBy(*LEG_KEYS, "purchase_date").agg(F.count(F.lit(1)).alias("_n"))
    return (
        days.groupBy(*LEG_KEYS)
        .agg(
            F.count(F.lit(1)).alias("date_count"),
            F.min("purchase_date").alias("first_date"),
            F.max("purchase_date").alias("last_date"),
        )
        .where(F.col("date_count") >= 2)
    )


def recognised_counts(approved: str = STATUS_APPROVED, canceled: str = STATUS_CANCELED):
    """Aggregate expressions counting approved and cancelled rows."""
    return (
        F.count_if(F.col("sale_status") == F.lit(approved)),
        F.count_if(F.col("sale_status") == F.lit(canceled)),
    )
