"""Customer accounts linked through shared bookings, found as connected components.

The graph is bipartite: customers on one side, booking references on the other, one edge per
distinct (customer, booking) pair. Labels start as the customer id and spread by alternating
two aggregations, each booking taking the least label of its customers and each customer the
least label of its bookings, and then jumps to the label of the customer its label names, until
no label changes. No pair of customers is ever formed, so a
booking shared by thousands of accounts costs thousands of edges, not millions of pairs, and a
hot account is just one key with partial aggregation in front of it. Each round's labels are
written to the shared state folder and read back, which keeps the plan short and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.sources.tables import drop_materialized, materialize


def booking_edges(tickets: DataFrame) -> DataFrame:
    return (
        tickets.where(F.col("customer_id").isNotNull() & F.col("booking_ref").isNotNull())
        .select("customer_id", "booking_ref")
        .distinct()
    )


def shared_booking_accounts(spark: SparkSession, tickets: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Customers in groups of two or more linked by shared bookings, with the group's least
    customer id and its size.

    Rounds continue until no label changes (labels only decrease, so this always ends). With
    `max_rounds` set, not converging by then raises instead of returning partial groups.
    """
    edges = materialize(spark, booking_edges(tickets), "booking-edges")
    labels = edges.select("customer_id").distinct().withColumn("component_id", F.col("customer_id"))
    previous, rounds_done = None, 0
    while True:
        if max_rounds is not None and rounds_done >= max_rounds:
            raise RuntimeError(f"components did not converge within {max_rounds} rounds")
        booking_label = (
            edges.join(labels, "customer_id").groupBy("booking_ref").agg(F.min("component_id").alias("_b"))
        )
        proposed = edges.join(booking_label, "booking_ref").groupBy("customer_id").agg(F.min("_b").alias("_p"))
        stepped = labels.join(proposed, "customer_id", "left").select(
            "customer_id",
            F.least(F.col("component_id"), F.coalesce(F.col("_p"), F.col("component_id"))).alias("component_id"),
            F.coalesce(F.col("_p") < F.col("component_id"), F.lit(False)).alias("_changed"),
        )
        # Pointer jumping: a customer adopts the label of the customer its label names, so a
        # long chain of accounts shortens by half each round instead of by one link. The
        # stepped labels feed both sides of that join, so they are written once.
        stepped = materialize(spark, stepped, "component-step")
        hop = stepped.select(F.col("customer_id").alias("_h_customer_id"), F.col("component_id").alias("_h_label"))
        updated = stepped.join(hop, stepped["component_id"] == hop["_h_customer_id"], "left").select(
            "customer_id",
            F.least(F.col("component_id"), F.coalesce(F.col("_h_label"), F.col("component_id"))).alias("component_id"),
            (F.col("_changed") | F.coalesce(F.col("_h_label") < F.col("component_id"), F.lit(False))).alias("_changed"),
        )
        updated = materialize(spark, updated, "component-labels")
        drop_materialized(spark, stepped)
        changed = updated.where(F.col("_changed")).limit(1).count()
        if rounds_done:
            drop_materialized(spark, previous)
        previous, rounds_done = updated, rounds_done + 1
        labels = updated.drop("_changed")
        if changed == 0:
            break
    drop_materialized(spark, edges)
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        labels.join(sizes, "component_id")
        .where(F.col("component_size") >= 2)
        .select("customer_id", "component_id", "component_size")
    )
