"""The purchases fact: net tickets, find first bookings, count valid purchases, label, publish.

Plan shape. The tickets are scanned once and dealt to tasks by booking. There they are grouped to the
purchase-row grain (customer, booking, date, destination, month and channel), and windows over the same
tasks' rows add what depends on a leg or a booking, with no further shuffle. The purchase rows are then written
once to the shared state folder. Customers are one partial aggregation of that table, joined back once.

No step puts a whole customer into one task: the rows of a large agency account are dealt to parts in that
join, so it costs partial aggregates and as many tasks as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebook.functions.columns import (
    is_approved,
    is_canceled,
    net_status,
    purchase_class,
    sale_order,
    ticket_order_key,
    without_sale_id,
)
from farebook.operators.large_accounts import join_customers, large_accounts
from farebook.operators.tickets import booking_validity, fill_destination, first_purchase_flag
from farebook.schema import (
    BOOKING_KEYS,
    DEFAULT_DATABASE,
    LEG_KEYS,
    PURCHASE_KEYS,
    PURCHASES_TABLE_COLUMNS,
    STATUS_APPROVED,
    STATUS_CANCELED,
)
from farebook.sources.tables import dealt_by, drop_materialized, materialize, publish_table, tasks_for


def purchase_group_stats(
    of: Column | None = None, approved: str = STATUS_APPROVED, canceled: str = STATUS_CANCELED
) -> dict[str, Column]:
    """The statistics that a purchase row keeps of its tickets, or of those for which `of` is true."""
    mine = F.lit(True) if of is None else of
    return {
        "_group_first_sale": F.min(F.when(mine, sale_order())),
        "_group_rows": F.count_if(mine),
        "_group_approved": F.count_if(mine & is_approved("sale_status", approved)),
        "_group_canceled": F.count_if(mine & is_canceled("sale_status", canceled)),
    }


def purchase_groups(sales: DataFrame, approved: str = STATUS_APPROVED, canceled: str = STATUS_CANCELED) -> DataFrame:
    """Ticket rows collapsed to purchase rows, destination filled, with per-group statistics."""
    return grouped_by_booking(sales, purchase_group_stats(None, approved, canceled))


def grouped_by_booking(sales: DataFrame, stats: dict[str, Column]) -> DataFrame:
    """Purchase rows with the given statistics, all those of a booking in one task."""
    booked = dealt_by(fill_destination(sales), *BOOKING_KEYS)
    return booked.groupBy(*PURCHASE_KEYS).agg(*[c.alias(name) for name, c in stats.items()])


def written_purchase_groups(sales: DataFrame, approved: str = STATUS_APPROVED, canceled: str = STATUS_CANCELED) -> DataFrame:
    """The purchase rows with their legs' and bookings' results, written once to the shared state folder and read back.

    The customers' totals and the rows that they are joined to both read it; written once, it is computed from
    one scan of the tickets. Jobs that publish their result drop the folder afterwards (`drop_materialized`).
    """
    groups = with_bookings(purchase_groups(sales, approved, canceled))
    return materialize(sales.sparkSession, groups, "purchase-groups")


def leg_place(state: str = "") -> Column:
    """Orders the purchase rows of a leg by their first tickets; NULL for one without any in the state.

    Date and month tell a leg's purchase rows apart. They only matter where sale ids are missing, as no
    other id stands in two purchase rows."""
    first = F.col(f"{state}_group_first_sale")
    return F.when(first.isNotNull(), F.struct(first, "purchase_date", "purchase_month"))


def with_bookings(groups: DataFrame, states: tuple[str, ...] = ("",)) -> DataFrame:
    """Purchase rows with the allocated ticket counts and what their booking adds to its customer.

    Within a leg only the group holding the lowest sale id receives the counts (the earliest of those
    with a missing id, if there are any); the others get 0 and 0. When the customer, booking or channel is NULL
    that group's sum is NULL if it holds a single row (a lone NULL) and 0 otherwise. `_booking_order` is the
    place of the booking's earliest ticket. One row of each booking says whether it is valid, in
    `_valid_booking`, if any of its statuses is recognised. Rows may carry their statistics in several
    states, told apart by a prefix; each state gets its own columns."""
    leg, booking = Window.partitionBy(*LEG_KEYS), Window.partitionBy(*BOOKING_KEYS)
    one_row = F.row_number().over(booking.orderBy(*LEG_KEYS[len(BOOKING_KEYS) :])) == 1
    null_key = F.col("customer_id").isNull() | F.col("booking_ref").isNull() | F.col("purchase_type").isNull()
    found = []
    for s in states:
        approved, canceled = F.col(f"{s}_group_approved"), F.col(f"{s}_group_canceled")
        carrier = leg_place(s) == F.min(leg_place(s)).over(leg)
        lone_null = F.when(F.col(f"{s}_group_rows") == 1, F.lit(None).cast("bigint")).otherwise(F.lit(0))

        def allocated(leg_count: Column) -> Column:
            return F.when(~carrier, F.lit(0)).when(null_key, lone_null).otherwise(leg_count).cast("bigint")

        a, c = F.sum(approved).over(booking), F.sum(canceled).over(booking)
        found += [
            F.col(f"{s}_group_rows"),
            allocated(F.sum(approved).over(leg)).alias(f"{s}_approved_tickets"),
            allocated(-F.sum(canceled).over(leg)).alias(f"{s}_canceled_tickets"),
            F.min(ticket_order_key("purchase_date", f"{s}_group_first_sale")).over(booking).alias(f"{s}_booking_order"),
            F.when(one_row & (a + c > 0), booking_validity(a, c, F.col("booking_ref"))).alias(f"{s}_valid_booking"),
        ]
    return groups.select(*PURCHASE_KEYS, *found)


def customer_outcomes(rows: DataFrame, states: tuple[str, ...] = ("",), also: dict[str, Column] | None = None) -> DataFrame:
    """Per customer: the place of the earliest ticket and the number of valid bookings, from `with_bookings`.

    _total_purchases is NULL when no booking of the customer has a recognised status. Only tickets without a
    sale id can share a place; of their bookings the least reference counts, which is then given too. `also` names
    further aggregates over a customer's rows."""
    known = rows.where(F.col("customer_id").isNotNull())
    found = known.groupBy("customer_id").agg(
        *[F.min(f"{s}_booking_order").alias(f"{s}_first_order") for s in states],
        *[F.sum(f"{s}_valid_booking").cast("bigint").alias(f"{s}_total_purchases") for s in states],
        *[c.alias(name) for name, c in (also or {}).items()],
    )
    for s in states:
        tied = Window.partitionBy("customer_id", f"{s}_first_order").orderBy("booking_ref")
        shared = known.where(without_sale_id(f"{s}_booking_order")).select(
            "customer_id", F.col(f"{s}_booking_order").alias(f"{s}_first_order"), "booking_ref"
        )
        least = shared.withColumn("_place", F.row_number().over(tied)).where("_place = 1")
        least = least.select("customer_id", f"{s}_first_order", F.struct("booking_ref").alias(f"{s}_of_tied"))
        found = found.join(least, ["customer_id", f"{s}_first_order"], "left")
    return found


def with_outcomes(rows: DataFrame, states: tuple[str, ...] = ("",), also: dict[str, Column] | None = None) -> DataFrame:
    """Rows of `with_bookings` with the first-purchase flag and the customer's total, for each state.

    `also` names further aggregates over a customer's rows, NULL where there is no customer. More rows are joined in more
    tasks; with the session's number of shuffle partitions, each would sort more of them the more there are."""
    customers = customer_outcomes(rows, states, also)
    joined = join_customers(rows, customers, large_accounts(rows), tasks=tasks_for(rows, parts=4))
    flags = {}
    for s in states:
        tied, first = F.col(f"{s}_of_tied"), F.col(f"{s}_booking_order") == F.col(f"{s}_first_order")
        first_ref = F.when(first & (tied.isNull() | F.col("booking_ref").eqNullSafe(tied["booking_ref"])), F.col("booking_ref"))
        flags[f"{s}_is_first_purchase"] = first_purchase_flag(F.col("customer_id"), F.col("booking_ref"), first_ref)
    return joined.withColumns(flags)


def purchase_rollup(
    sales: DataFrame,
    approved: str = STATUS_APPROVED,
    canceled: str = STATUS_CANCELED,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Purchase rows on eight keys with summed allocated ticket counts.

    The first-purchase flag and the customer total are functions of the customer and booking,
    so grouping on eight keys equals grouping on the six purchase keys.
    """
    if groups is None:
        groups = written_purchase_groups(sales, approved, canceled)
    found = ("is_first_purchase", "total_purchases", "approved_tickets", "canceled_tickets")
    return with_outcomes(groups).select(*PURCHASE_KEYS, *[F.col(f"_{c}").alias(c) for c in found])


def state_label(state: str) -> Column:
    """The purchase label of a row of `with_outcomes` in one state."""
    net = net_status(f"{state}_approved_tickets", f"{state}_canceled_tickets")
    return purchase_class(f"{state}_total_purchases", net, f"{state}_is_first_purchase")


def classify_purchases(rollup: DataFrame) -> DataFrame:
    """Add the purchase label and keep the nine columns of the purchases table."""
    s = net_status("approved_tickets", "canceled_tickets")
    return rollup.select(
        *[c for c, _ in PURCHASES_TABLE_COLUMNS[:-1]],
        purchase_class("total_purchases", s, "is_first_purchase").alias("purchase_class"),
    )


def purchases(
    sales: DataFrame,
    approved: str = STATUS_APPROVED,
    canceled: str = STATUS_CANCELED,
    groups: DataFrame | None = None,
) -> DataFrame:
    """The labelled purchases fact, unpublished: nine columns, one row per purchase row."""
    return classify_purchases(purchase_rollup(sales, approved, canceled, groups))


def build_purchases(
    spark: SparkSession,
    sales: DataFrame,
    database: str = DEFAULT_DATABASE,
    table: str = "purchases",
    fmt: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Compute the purchases fact, replace the published table's rows, and read it back."""
    groups = written_purchase_groups(sales)
    out = publish_table(spark, purchases(sales, groups=groups), database, table, PURCHASES_TABLE_COLUMNS, fmt, location)
    drop_materialized(spark, groups)
    return out
