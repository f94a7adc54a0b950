"""Session construction for command-line runs and tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def get_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "farebook") -> SparkSession:
    """A session with adaptive execution and UTC time, or the already active one.

    Adaptive execution is what makes the plans skew-safe at run time: it coalesces small shuffle
    partitions, converts a join to a broadcast only once the measured side is small, and splits
    skewed join partitions.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    driver_memory = os.environ.get("FAREBOOK_DRIVER_MEMORY")
    if driver_memory:
        b = b.config("spark.driver.memory", driver_memory)
    return b.getOrCreate()
