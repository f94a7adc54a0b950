"""Joins by customer in which no task gets all rows of a large account.

An agency may hold a tenth of all rows. Joined by customer alone, they meet in one task, however many there
are. Here the rows of such accounts are dealt to parts by booking, and the few rows that they are joined with are
repeated for each part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows from which an account may count as large, and into how many parts those of a large one are dealt.
LARGE, PARTS = 100_000, 64


def large_accounts(rows: DataFrame, least: int = LARGE) -> list[int]:
    """Ids of the customers with at least `least` rows and a thousandth of all, so a thousand ids at most."""
    total = rows.count()
    if total < least:
        return []
    counts = rows.where("customer_id is not null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.where(F.col("n") >= max(least, total // 1000)).collect()]


def _dealt(large: list[int]) -> Column:
    """Whether a customer's rows are dealt to parts; those without a customer always are."""
    return F.col("customer_id").isNull() | F.col("customer_id").isin(large)


def join_customers(
    rows: DataFrame, customers: DataFrame, large: list[int], how: str = "left", tasks: int | None = None
) -> DataFrame:
    """Join `rows` (with `customer_id` and `booking_ref`) to `customers` by customer, NULL matching NULL.

    Other columns of `customers` need names of their own. `large` are the accounts whose rows are dealt to parts.
    `tasks` says how many tasks share the join. Rows of a few small columns need it: they take little room in a shuffle,
    so adaptive execution would leave far more of them to each task than it can sort in memory."""
    part = F.when(_dealt(large), F.pmod(F.xxhash64("booking_ref"), F.lit(PARTS))).otherwise(F.lit(0).cast("bigint"))
    parts = F.when(_dealt(large), F.sequence(F.lit(0).cast("bigint"), F.lit(PARTS - 1).cast("bigint")))
    parts = F.explode(F.coalesce(parts, F.array(F.lit(0).cast("bigint"))))
    # Rows without a customer have parts of their own, below zero, so that plain equality finds them too.
    own = lambda c, p: F.when(F.col(c).isNull(), -1 - F.col(p)).otherwise(F.col(p))
    key = lambda c: F.coalesce(F.col(c), F.lit(0))
    left = rows.withColumn("_part", part)
    left = left.withColumns({"_part": own("customer_id", "_part"), "_key": key("customer_id")})
    right = customers.withColumn("_of_part", parts)
    right = right.withColumns({"_of_part": own("customer_id", "_of_part"), "_of_key": key("customer_id")}).drop("customer_id")
    if tasks:
        left, right = left.repartition(tasks, "_key", "_part"), right.repartition(tasks, "_of_key", "_of_part")
    same = (F.col("_key") == F.col("_of_key")) & (F.col("_part") == F.col("_of_part"))
    return left.join(right, same, how).drop("_part", "_key", "_of_part", "_of_key")
