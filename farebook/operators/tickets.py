"""Ticket-level operators: netting, first-purchase detection and purchase counts.

Every function takes and returns a DataFrame. None collects data or groups a whole customer into
one task: per-row results are produced by joining the rows to small per-leg, per-booking or
per-customer aggregates (partial aggregation absorbs hot accounts), and joins are left for
adaptive execution to broadcast or skew-split at run time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.columns import filled, is_approved, is_canceled, sale_order, ticket_order_key
from farebook.schema import BOOKING_KEYS, FILL_VALUE, LEG_KEYS, STATUS_APPROVED, STATUS_CANCELED


def fill_destination(sales: DataFrame, fill: str = FILL_VALUE) -> DataFrame:
    """Replace a NULL destination with the fill value; other values stay exactly as stored."""
    return sales.withColumn("destination", filled("destination", fill))


def leg_ticket_counts(
    sales: DataFrame, approved: str = STATUS_APPROVED, canceled: str = STATUS_CANCELED
) -> DataFrame:
    """Approved and cancelled ticket rows per leg (customer, booking, channel, destination).

    NULL keys group together; rows of other statuses keep their leg with zero counts.
    """
    return (
        fill_destination(sales)
        .groupBy(*LEG_KEYS)
        .agg(
            F.count_if(is_approved("sale_status", approved)).alias("approved_count"),
            F.count_if(is_canceled("sale_status", canceled)).alias("canceled_count"),
        )
    )


def allocate_ticket_counts(
    sales: DataFrame, approved: str = STATUS_APPROVED, canceled: str = STATUS_CANCELED
) -> DataFrame:
    """Keep every ticket row; the leg's lowest sale id (a missing one before all others) carries its
    counts, the others 0 and 0.

    The cancelled count is negated. A leg with a NULL customer, booking or channel gets NULL
    counts on its first row, as an unmatched lookup would. Of exact copies of the lowest sale id
    only one carries the counts.

    A leg with all its keys holds one party's tickets, so a window over it stays small. Legs with a
    NULL key gather unrelated rows and can grow; their lowest sale id comes from an aggregation and
    is joined back, and only copies of one sale id share a window.
    """
    t = fill_destination(sales)
    null_key = F.col("customer_id").isNull() | F.col("booking_ref").isNull() | F.col("purchase_type").isNull()
    ids = ["sale_id", *LEG_KEYS]
    zero = F.lit(0).cast("bigint")

    leg = Window.partitionBy(*LEG_KEYS)
    keyed = t.where(~null_key).select(
        *ids,
        (F.row_number().over(leg.orderBy(F.col("sale_id").asc_nulls_first())) == 1).alias("_first"),
        F.count_if(is_approved("sale_status", approved)).over(leg).alias("_approved"),
        F.count_if(is_canceled("sale_status", canceled)).over(leg).alias("_canceled"),
    )
    keyed = keyed.select(
        *ids,
        F.when(F.col("_first"), F.col("_approved")).otherwise(zero).alias("approved_tickets"),
        F.when(F.col("_first"), -F.col("_canceled")).otherwise(zero).alias("canceled_tickets"),
    )

    loose = t.where(null_key).select(*ids)
    least = loose.groupBy(*LEG_KEYS).agg(F.min(sale_order()).alias("_l_sale_id"))
    least = least.withColumnsRenamed({k: f"_l_{k}" for k in LEG_KEYS})
    copies = Window.partitionBy(*ids).orderBy("sale_id")
    numbered = loose.withColumn("_copy_no", F.row_number().over(copies))
    same_leg = reduce(and_, [numbered[c].eqNullSafe(least[f"_l_{c}"]) for c in LEG_KEYS])
    same_leg = same_leg & (sale_order(numbered["sale_id"]) == least["_l_sale_id"])
    unmatched = F.when(F.col("_l_destination").isNull() | (F.col("_copy_no") > 1), zero)
    loose = numbered.join(least, same_leg, "left").select(
        *ids, unmatched.alias("approved_tickets"), unmatched.alias("canceled_tickets")
    )
    return keyed.unionByName(loose).select(
        "sale_id", "customer_id", "booking_ref", "purchase_type", "destination", "approved_tickets", "canceled_tickets"
    )


def customer_ticket_totals(allocated: DataFrame) -> DataFrame:
    """Per customer (NULL as one group), SQL sums of the allocated approved and cancelled counts."""
    return allocated.groupBy("customer_id").agg(
        F.sum("approved_tickets").alias("approved_tickets"),
        F.sum("canceled_tickets").alias("canceled_tickets"),
    )


def customer_ticket_totals_from_legs(
    sales: DataFrame, approved: str = STATUS_APPROVED, canceled: str = STATUS_CANCELED
) -> DataFrame:
    """The same totals as `customer_ticket_totals(allocate_ticket_counts(sales))`, from leg
    counts alone: one scan and two partial aggregations, no per-row allocation or join.

    A leg with no NULL key contributes its counts; a leg with a NULL customer, booking or channel
    contributes NULL when it has a single row (its only row carries NULL) and 0 otherwise (its
    NULL sits beside zeros), and SQL sums skip NULLs.
    """
    legs = (
        fill_destination(sales)
        .groupBy(*LEG_KEYS)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(is_approved("sale_status", approved)).alias("_a"),
            F.count_if(is_canceled("sale_status", canceled)).alias("_c"),
        )
    )
    null_key = F.col("customer_id").isNull() | F.col("booking_ref").isNull() | F.col("purchase_type").isNull()
    lone = F.when(F.col("_rows") == 1, F.lit(None).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    a = F.when(null_key, lone).otherwise(F.col("_a"))
    c = F.when(null_key, lone).otherwise(-F.col("_c"))
    return legs.groupBy("customer_id").agg(
        F.sum(a).alias("approved_tickets"), F.sum(c).alias("canceled_tickets")
    )


def ticket_sequence(sales: DataFrame) -> DataFrame:
    """Number each customer's ticket rows from 1 by purchase date (NULL first), then sale id.

    Computed in two levels so that no task holds a whole customer: rows before each
    (customer, date) come from a running sum over the small per-day count table, and rows within
    one day are numbered by a window over that day only. Exact copies take consecutive numbers.
    """
    per_day = sales.groupBy("customer_id", "purchase_date").agg(F.count(F.lit(1)).alias("_day_rows"))
    before = Window.partitionBy("customer_id").orderBy(F.col("purchase_date").asc_nulls_first())
    per_day = per_day.withColumn(
        "_rows_before",
        F.coalesce(F.sum("_day_rows").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumnsRenamed({"customer_id": "_d_customer_id", "purchase_date": "_d_purchase_date"})
    j = sales.join(
        per_day,
        sales["customer_id"].eqNullSafe(per_day["_d_customer_id"])
        & sales["purchase_date"].eqNullSafe(per_day["_d_purchase_date"]),
        "inner",
    )
    within_day = Window.partitionBy("customer_id", "purchase_date").orderBy("sale_id")
    seq = (F.col("_rows_before") + F.row_number().over(within_day)).cast("int")
    return j.select(*sales.columns, seq.alias("ticket_seq"))


def first_tickets(sales: DataFrame, tied_by: str) -> DataFrame:
    """The earliest ticket row of each customer (NULL as one group): NULL date first, then by
    date, then lowest sale id (a missing one first), then the least `tied_by`, whatever the status.

    A hash aggregation finds each customer's least fixed-width order key; joining back on
    (customer, key) picks the row and spreads a hot account's rows evenly, as the key is unique.
    """
    keyed = sales.withColumn("_order", ticket_order_key("purchase_date", sale_order()))
    least = keyed.groupBy("customer_id").agg(F.min("_order").alias("_least"))
    least = least.select(F.col("customer_id").alias("_l_customer_id"), "_least")
    j = keyed.join(
        least, keyed["customer_id"].eqNullSafe(least["_l_customer_id"]) & (keyed["_order"] == least["_least"]), "inner"
    )
    tied = Window.partitionBy("customer_id", "_order").orderBy(tied_by)
    first = j.withColumn("_place", F.row_number().over(tied)).where("_place = 1")
    return first.drop("_order", "_l_customer_id", "_least", "_place")


def first_booking(sales: DataFrame) -> DataFrame:
    """Per customer (NULL as one group), the sale id, booking and date of the earliest ticket.

    Tickets are first reduced to one row for each booking and day, so only those are shuffled."""
    days = sales.groupBy("customer_id", "booking_ref", "purchase_date").agg(F.min(sale_order()).alias("_first"))
    sale_id = F.when(F.col("_first") != sale_order(F.lit(None)), F.col("_first")).alias("sale_id")
    return first_tickets(days.select("customer_id", sale_id, "booking_ref", "purchase_date"), tied_by="booking_ref")


def first_purchase_flag(customer: Column, booking: Column, first_booking_ref: Column) -> Column:
    """NULL for a NULL customer or booking; else whether the booking is the customer's first."""
    return F.when(customer.isNull() | booking.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(booking == first_booking_ref, F.lit(False))
    )


def flag_first_purchase(sales: DataFrame) -> DataFrame:
    """Flag every ticket row of the customer's first booking, on any date and of any status."""
    firsts = first_booking(sales).select(
        F.col("customer_id").alias("_f_customer_id"), F.col("booking_ref").alias("_first_booking_ref")
    )
    j = sales.join(firsts, sales["customer_id"] == firsts["_f_customer_id"], "left")
    flag = first_purchase_flag(F.col("customer_id"), F.col("booking_ref"), F.col("_first_booking_ref"))
    return j.select(*sales.columns, flag.alias("is_first_purchase"))


def first_purchase_timeline(flagged: DataFrame) -> DataFrame:
    """Customer, date and flag of each ticket, sorted by customer then date, NULLs first."""
    return flagged.select("customer_id", "purchase_date", "is_first_purchase").orderBy(
        F.col("customer_id").asc_nulls_first(), F.col("purchase_date").asc_nulls_first()
    )


def booking_validity(approved_count: Column, canceled_count: Column, booking: Column) -> Column:
    """1 for a valid booking: more approvals than cancellations, or any approval when the
    booking reference is NULL (its cancellations never net against it); else 0."""
    return F.when(booking.isNull(), (approved_count > 0).cast("int")).otherwise(
        (approved_count > canceled_count).cast("int")
    )


def booking_net_status(
    sales: DataFrame, approved: str = STATUS_APPROVED, canceled: str = STATUS_CANCELED
) -> DataFrame:
    """Per booking with recognised statuses: approved and cancelled counts and validity."""
    a, c = is_approved("sale_status", approved), is_canceled("sale_status", canceled)
    return (
        sales.where(F.col("sale_status").isin(approved, canceled))
        .groupBy(*BOOKING_KEYS)
        .agg(F.count_if(a).alias("approved_count"), F.count_if(c).alias("canceled_count"))
        .withColumn(
            "is_valid", booking_validity(F.col("approved_count"), F.col("canceled_count"), F.col("booking_ref"))
        )
    )


def customer_purchase_counts(bookings: DataFrame) -> DataFrame:
    """Per customer of `booking_net_status`: bookings and valid bookings over all history."""
    return bookings.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("booking_count"),
        F.sum("is_valid").cast("bigint").alias("total_purchases"),
    )


def attach_total_purchases(sales: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Put the customer's total of valid purchases on every ticket row.

    NULL for a NULL customer or one with only unrecognised statuses.
    """
    if counts is None:
        counts = customer_purchase_counts(booking_net_status(sales))
    totals = counts.select(F.col("customer_id").alias("_t_customer_id"), "total_purchases")
    j = sales.join(totals, sales["customer_id"] == totals["_t_customer_id"], "left")
    return j.select(*sales.columns, "total_purchases")


def distinct_customer_totals(sales: DataFrame) -> DataFrame:
    """Each customer of the tickets once with its total, NULL customer and NULL totals included.

    Equal to the distinct (customer, total) pairs of `attach_total_purchases`, computed from the
    distinct customers instead of every ticket row.
    """
    customers = sales.select("customer_id").distinct()
    totals = customer_purchase_counts(booking_net_status(sales)).select(
        F.col("customer_id").alias("_t_customer_id"), "total_purchases"
    )
    j = customers.join(totals, customers["customer_id"] == totals["_t_customer_id"], "left")
    return j.select("customer_id", "total_purchases")
