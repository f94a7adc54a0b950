"""Connected components of links between documents."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.sources.tables import state_root


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder, with no lineage left."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(state_root(df.sparkSession))
    return df.checkpoint()


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of data that nothing refers to any more.

    It does so when the driver collects its garbage, which a loop of small jobs may not cause for long."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def components(links: DataFrame) -> DataFrame:
    """The least id reachable from each linked id.

    Takes links as two id columns in any order. Returns `doc_id` and `component_id` for each id
    that is not itself the least of its component. Links are moved to ever smaller ids, first from
    the greater neighbours of each id and then from the smaller ones, until every component is a
    star around its least id. Only minima are taken over neighbours, so an id with any number of
    links costs no task more than the others."""
    a, b = (F.col(c) for c in links.columns)
    edges = checkpointed(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("high").alias("doc_id"), F.col("low").alias("component_id"))
        before = mark
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("low"), F.least("high", "least").alias("least"))
        edges = edges.join(least, "low").select("high", F.col("least").alias("low")).distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        moved = edges.join(least, "high").select(F.explode(F.array(F.struct(F.col("high"), F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e")).select("e.*")
        edges = checkpointed(moved.where("high != low").distinct())
        del both, least, moved
        release(edges.sparkSession)
