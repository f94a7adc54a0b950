"""Reproducible samples of the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1_000_000_000


def stratified_sample(dim: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability `fraction`, so also within every age band.

    A hash of the row, the seed and the number of the copy among equal rows decides. So the same seed
    over the same rows gives the same sample, however they are split over files and tasks, and each
    band's kept count is binomial around fraction times its size.
    """
    copies = dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("_n"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    # A hash skips NULL columns, so which of them are NULL counts as well.
    nulls = [F.col(c).isNull() for c in dim.columns]
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *nulls, *dim.columns), F.lit(STEPS))
    return numbered.where(draw < F.lit(int(fraction * STEPS))).select(*dim.columns)
