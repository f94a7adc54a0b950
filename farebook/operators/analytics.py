"""Reports over tickets, purchases and the customer dimension.

Each report is a partial aggregation, often preceded by a smaller one, with at most a join
between per-customer tables. Totals used as denominators are scalar subqueries (one row, one
value), never a global window over data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.columns import sale_order
from farebook.operators.quality import recognised_counts
from farebook.operators.tickets import booking_validity, fill_destination, first_tickets
from farebook.schema import STATUS_APPROVED


def _share(part: str, whole: F.Column) -> F.Column:
    return F.when(whole > 0, F.col(part) / whole).cast("double")


def label_mix_by_month(purchases: DataFrame) -> DataFrame:
    """Purchase rows and ticket totals per purchase month and label."""
    return purchases.groupBy("purchase_month", "purchase_class").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.sum("approved_tickets").alias("approved_tickets"),
        F.sum("canceled_tickets").alias("canceled_tickets"),
    )


def label_mix_by_age_band(report: DataFrame) -> DataFrame:
    """Report rows and distinct buyers per age band and label."""
    return report.groupBy("age_band", "purchase_class").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.count_distinct("customer_id").alias("buyers"),
    )


def monthly_ticket_volume(tickets: DataFrame) -> DataFrame:
    """Approved, cancelled and other rows and distinct bookings per month and channel."""
    a, c = recognised_counts()
    return (
        tickets.groupBy("purchase_month", "purchase_type")
        .agg(
            a.alias("approved_rows"),
            c.alias("canceled_rows"),
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct("customer_id", "booking_ref").alias("bookings"),
        )
        .select(
            "purchase_month",
            "purchase_type",
            "approved_rows",
            "canceled_rows",
            (F.col("_rows") - F.col("approved_rows") - F.col("canceled_rows")).alias("other_rows"),
            "bookings",
        )
    )


def destination_cancellation_rate(tickets: DataFrame) -> DataFrame:
    """Approved and cancelled rows per destination and the share of cancellations."""
    a, c = recognised_counts()
    g = fill_destination(tickets).groupBy("destination").agg(a.alias("approved_rows"), c.alias("canceled_rows"))
    return g.withColumn(
        "cancel_share", _share("canceled_rows", F.col("approved_rows") + F.col("canceled_rows"))
    )


def _booking_facts(tickets: DataFrame) -> DataFrame:
    """Per booking of a known customer: first and last dates and rows by status, from one grouping."""
    a, c = recognised_counts()
    return (
        tickets.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "booking_ref")
        .agg(
            F.min("purchase_date").alias("first_date"),
            F.max("purchase_date").alias("last_date"),
            a.alias("approved_rows"),
            c.alias("canceled_rows"),
        )
    )


def customer_purchase_summary(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """One line per buying customer: first and last dates, valid purchases, rows, registration.

    total_purchases is NULL when none of the customer's tickets has a recognised status."""
    recognised = (F.col("approved_rows") + F.col("canceled_rows")) > 0
    valid = booking_validity(F.col("approved_rows"), F.col("canceled_rows"), F.col("booking_ref"))
    per_customer = (
        _booking_facts(tickets)
        .groupBy("customer_id")
        .agg(
            F.min("first_date").alias("first_purchase_date"),
            F.max("last_date").alias("last_purchase_date"),
            F.sum(F.when(recognised, valid)).cast("bigint").alias("total_purchases"),
            F.sum("approved_rows").alias("approved_rows"),
            F.sum("canceled_rows").alias("canceled_rows"),
        )
    )
    known = (
        customers.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    return (
        per_customer.join(known, "customer_id", "left")
        .select(
            "customer_id",
            "first_purchase_date",
            "last_purchase_date",
            "total_purchases",
            "approved_rows",
            "canceled_rows",
            F.coalesce(F.col("_known"), F.lit(False)).alias("in_register"),
        )
    )


def days_to_first_purchase(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Days from a customer's earliest signup to their earliest ticket (negative if before)."""
    signup = (
        customers.where(F.col("customer_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_date"))
    )
    first = (
        tickets.where(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("purchase_date").alias("first_purchase_date"))
    )
    return signup.join(first, "customer_id").select(
        "customer_id",
        "signup_date",
        "first_purchase_date",
        F.datediff("first_purchase_date", "signup_date").cast("int").alias("days"),
    )


def signup_cohort_repurchase(customers: DataFrame, counts: DataFrame) -> DataFrame:
    """Per signup month: customers, buyers (1+ valid purchases), repeaters (2+) and the rate.

    A customer's cohort is the month of its earliest-dated row (NULL dates last, then the least
    month, NULL last).
    """
    # A customer has one register row or a few repeats, so this window's partitions are tiny.
    order = Window.partitionBy("customer_id").orderBy(
        F.col("signup_date").asc_nulls_last(), F.col("signup_month").asc_nulls_last()
    )
    cohorts = (
        customers.where(F.col("customer_id").isNotNull())
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .select("customer_id", "signup_month")
    )
    totals = counts.select("customer_id", "total_purchases")
    j = cohorts.join(totals, "customer_id", "left").withColumn("_t", F.coalesce("total_purchases", F.lit(0)))
    g = j.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_t") >= 1).alias("buyers"),
        F.count_if(F.col("_t") >= 2).alias("repeaters"),
    )
    return g.withColumn("repeat_rate", _share("repeaters", F.col("buyers")))


def top_destinations_by_age_band(tickets: DataFrame, dim: DataFrame, top: int = 5, approved: str = STATUS_APPROVED) -> DataFrame:
    """Per age band, the destinations with the most approved tickets, ties at the cut included.

    Tickets are first reduced to (customer, destination) counts, so the join to the bands and
    the final ranking work on small tables.
    """
    per_customer = (
        fill_destination(tickets)
        .where(F.col("sale_status") == F.lit(approved))
        .groupBy("customer_id", "destination")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    bands = dim.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("_b_customer_id"), "age_band"
    ).distinct()
    j = per_customer.join(bands, per_customer["customer_id"] == bands["_b_customer_id"], "left")
    g = j.groupBy("age_band", "destination").agg(F.sum("_n").alias("approved_rows"))
    ranked = g.withColumn("rank", F.rank().over(Window.partitionBy("age_band").orderBy(F.col("approved_rows").desc())))
    return ranked.where(F.col("rank") <= top).select(
        "age_band", "destination", "approved_rows", F.col("rank").cast("int")
    )


def top_customers_by_purchases(counts: DataFrame, k: int = 100) -> DataFrame:
    """Customers whose rank (1 + customers with a strictly greater total) is at most k.

    The rank comes from the small table of distinct totals, so no task ever sorts all customers.
    """
    c = counts.where(F.col("customer_id").isNotNull())
    levels = c.groupBy("total_purchases").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col("total_purchases").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("rank", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int")).where(
        F.col("rank") <= k
    )
    return c.join(levels.select("total_purchases", "rank"), "total_purchases").select(
        "customer_id", "total_purchases", "booking_count", "rank"
    )


def booking_size_distribution(tickets: DataFrame, approved: str = STATUS_APPROVED) -> DataFrame:
    """How many bookings have each number of approved seats (0 included)."""
    per_booking = (
        tickets.where(F.col("customer_id").isNotNull() & F.col("booking_ref").isNotNull())
        .groupBy("customer_id", "booking_ref")
        .agg(F.count_if(F.col("sale_status") == F.lit(approved)).alias("approved_seats"))
    )
    return per_booking.groupBy("approved_seats").agg(F.count(F.lit(1)).alias("bookings"))


def channel_mix_by_year(purchases: DataFrame) -> DataFrame:
    """Per purchase year and channel: purchase rows, distinct buyers and the share of the year."""
    g = (
        purchases.where(F.col("purchase_date").isNotNull())
        .groupBy(F.year("purchase_date").alias("year"), "purchase_type")
        .agg(F.count(F.lit(1)).alias("purchase_rows"), F.count_distinct("customer_id").alias("buyers"))
    )
    year_rows = F.sum("purchase_rows").over(Window.partitionBy("year"))
    return g.withColumn("share", (F.col("purchase_rows") / year_rows).cast("double"))


def first_booking_destination_share(tickets: DataFrame) -> DataFrame:
    """Destinations of customers' first tickets, as customer counts and shares of all buyers.

    Tickets are first reduced to one row for each customer, day and destination."""
    t = fill_destination(tickets).where(F.col("customer_id").isNotNull())
    days = t.groupBy("customer_id", "purchase_date", "destination").agg(F.min(sale_order()).alias("sale_id"))
    firsts = first_tickets(days, tied_by="destination")
    g = firsts.groupBy("destination").agg(F.count(F.lit(1)).alias("customers"))
    buyers = t.select(F.count_distinct("customer_id")).scalar()
    return g.withColumn("share", (F.col("customers") / buyers).cast("double"))


def destination_year_over_year(tickets: DataFrame, approved: str = STATUS_APPROVED) -> DataFrame:
    """Approved rows per destination and year, against the same destination's previous year."""
    g = (
        fill_destination(tickets)
        .where((F.col("sale_status") == F.lit(approved)) & F.col("purchase_date").isNotNull())
        .groupBy("destination", F.year("purchase_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("approved_rows"))
    )
    prior = g.select(
        F.col("destination").alias("_p_destination"),
        (F.col("year") + 1).alias("_p_year"),
        F.col("approved_rows").alias("_prior"),
    )
    j = g.join(prior, (g["destination"] == prior["_p_destination"]) & (g["year"] == prior["_p_year"]), "left")
    prior_rows = F.coalesce(F.col("_prior"), F.lit(0)).cast("bigint")
    return j.select(
        "destination",
        F.col("year").cast("int"),
        "approved_rows",
        prior_rows.alias("prior_rows"),
        F.when(prior_rows > 0, (F.col("approved_rows") - prior_rows) / prior_rows).cast("double").alias("growth"),
    )


def age_profile_stats(customers_banded: DataFrame) -> DataFrame:
    """Per age band: rows, and min, max and mean of the integer age where it is known."""
    return customers_banded.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"),
        F.avg("age").cast("double").alias("mean_age"),
    )


def _dated_valid_bookings(tickets: DataFrame) -> DataFrame:
    """`customer_id` and `booking_date` (its first known one) of each valid booking with a reference."""
    return (
        _booking_facts(tickets)
        .where(F.col("booking_ref").isNotNull() & F.col("first_date").isNotNull())
        .where(F.col("approved_rows") > F.col("canceled_rows"))
        .select("customer_id", F.col("first_date").alias("booking_date"))
    )


def first_purchase_retention(tickets: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months since: the customers who bought then, and their share.

    A purchase is a valid booking with a known date. A customer counts once in each month, so all that is
    joined or counted has at most a row for each customer and month."""
    month = F.trunc("booking_date", "month")
    months = _dated_valid_bookings(tickets).select("customer_id", month.alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    after = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    buyers = months.join(cohorts, "customer_id").groupBy("cohort_month", after.alias("months_after")).agg(F.count(F.lit(1)).alias("buyers"))
    cohort = F.first("buyers").over(Window.partitionBy("cohort_month").orderBy("months_after"))
    return buyers.withColumn("cohort_customers", cohort).select(
        "cohort_month", "months_after", "cohort_customers", "buyers", (F.col("buyers") / F.col("cohort_customers")).alias("retention")
    )


def repurchase_interval(tickets: DataFrame) -> DataFrame:
    """Gaps in days between a customer's consecutive dated valid bookings: min, max and median.

    Bookings are first counted per (customer, date); same-day bookings contribute zero gaps
    and only the distinct dates need ordering, so the per-customer window holds at most one row
    per calendar day, however many bookings a hot account makes.
    """
    days = _dated_valid_bookings(tickets).groupBy("customer_id", "booking_date").agg(F.count(F.lit(1)).alias("_n"))
    by_date = Window.partitionBy("customer_id").orderBy("booking_date")
    whole = Window.partitionBy("customer_id")
    d = days.select(
        "customer_id",
        "_n",
        F.datediff("booking_date", F.lag("booking_date").over(by_date)).alias("_gap"),
        F.sum("_n").over(whole).alias("_bookings"),
        F.sum(F.col("_n") - 1).over(whole).alias("_zeros"),
    )
    gaps = d.where(F.col("_gap").isNotNull()).withColumn(
        "_pos", F.col("_zeros") + F.row_number().over(Window.partitionBy("customer_id").orderBy("_gap"))
    )
    # Gap positions are 1-based in the ascending multiset of zeros followed by the sorted gaps.
    n_gaps = F.col("_bookings") - 1
    lo = F.floor((n_gaps + 1) / 2)
    hi = F.floor(n_gaps / 2) + 1
    stats = d.groupBy("customer_id").agg(
        F.first("_bookings").alias("valid_bookings"),
        F.first("_zeros").alias("_zeros"),
        F.min("_gap").alias("_min_date_gap"),
        F.max("_gap").alias("_max_date_gap"),
    )
    picks = gaps.groupBy("customer_id").agg(
        F.max(F.when(F.col("_pos") == lo, F.col("_gap"))).alias("_lo_gap"),
        F.max(F.when(F.col("_pos") == hi, F.col("_gap"))).alias("_hi_gap"),
    )
    j = stats.where(F.col("valid_bookings") >= 2).join(picks, "customer_id", "left")
    n = F.col("valid_bookings") - 1
    lo_v = F.when(F.floor((n + 1) / 2) <= F.col("_zeros"), F.lit(0)).otherwise(F.col("_lo_gap"))
    hi_v = F.when(F.floor(n / 2) + 1 <= F.col("_zeros"), F.lit(0)).otherwise(F.col("_hi_gap"))
    has_zero = F.col("_zeros") > 0
    return j.select(
        "customer_id",
        F.col("valid_bookings").cast("bigint"),
        F.when(has_zero, F.lit(0)).otherwise(F.col("_min_date_gap")).cast("int").alias("min_gap"),
        F.coalesce(F.col("_max_date_gap"), F.lit(0)).cast("int").alias("max_gap"),
        ((lo_v + hi_v) / 2).cast("double").alias("median_gap"),
    )
