"""Approximate statistics with bounded error and bounded memory per group.

Each runs as one aggregation with map-side sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), so their cost does not depend on how many rows a
hot group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebook.operators.tickets import fill_destination, leg_ticket_counts


def approx_distinct_buyers(tickets: DataFrame, precision: int = 14) -> DataFrame:
    """Distinct non-NULL buyers per destination and purchase month, within 5% for every group.

    One sketch for each group, with 2**`precision` registers at most: small groups are counted
    almost exactly, large ones with a relative standard deviation of about 1%.
    """
    buyers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(precision)))
    return fill_destination(tickets).groupBy("destination", "purchase_month").agg(F.coalesce(buyers, F.lit(0)).cast("double").alias("approx_buyers"))


def approx_leg_size_quantiles(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of approved tickets per leg, per sales channel.

    Ranks are within n / accuracy of the exact ones; `legs` is exact.
    """
    legs = leg_ticket_counts(tickets).where(F.col("approved_count") > 0)
    q = F.percentile_approx("approved_count", [0.5, 0.9, 0.99], accuracy)
    return (
        legs.groupBy("purchase_type")
        .agg(F.count(F.lit(1)).alias("legs"), q.alias("_q"))
        .select(
            "purchase_type",
            "legs",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def heavy_destinations(tickets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Destinations holding at least `min_share` of all ticket rows, with their row counts.

    The per-destination counts come from one partially aggregated group-by, which is exact and
    as cheap as a frequency sketch because destinations are few; the total is a scalar subquery.
    """
    counts = fill_destination(tickets).groupBy("destination").agg(F.count(F.lit(1)).alias("_n"))
    total = tickets.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") >= F.lit(min_share) * total).select(
        "destination", F.col("_n").cast("double").alias("est_rows")
    )
