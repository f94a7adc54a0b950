"""One name for all spellings of a destination, tickets cleaned by it, and destinations that the same
customers travel to."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebook.functions.columns import is_approved
from farebook.operators.tickets import fill_destination
from farebook.schema import CLEAN_TICKETS_COLUMNS, DEFAULT_DATABASE, DESTINATION_DIM_COLUMNS, FILL_VALUE
from farebook.sources.tables import publish_table

# Characters with the Unicode property White_Space; Python's own strip() also takes some control characters.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

#: The most destinations of one customer that a task pairs with all the others of that customer.
PAIRED_AT_ONCE = 200


@F.pandas_udf(T.StringType())
def spelling_key(names: pd.Series) -> pd.Series:
    """Equal for spellings that differ in case, outer white space or the composition of accents only.

    Spark has no function that composes characters, so this runs in Python, once for each spelling."""
    return names.map(lambda name: unicodedata.normalize("NFC", name).lower().strip(WHITE_SPACE))


def destination_dim(tickets: DataFrame) -> DataFrame:
    """Every spelling of a destination with its `main_destination`, the most frequent spelling of the same name.

    Ties go to the least by code point. A missing destination counts as the fill value."""
    spellings = fill_destination(tickets).groupBy("destination").agg(F.count(F.lit(1)).alias("ticket_rows"))
    by_use = Window.partitionBy("_name").orderBy(F.desc("ticket_rows"), "destination")
    named = spellings.withColumn("_name", spelling_key("destination"))
    return named.select("destination", F.first("destination").over(by_use).alias("main_destination"), "ticket_rows")


def build_destination_dim(spark: SparkSession, tickets: DataFrame, database: str = DEFAULT_DATABASE, table: str = "destination_dim") -> DataFrame:
    """Publish the destinations and their main spellings; returns the table read back."""
    return publish_table(spark, destination_dim(tickets), database, table, DESTINATION_DIM_COLUMNS)


def cleaned_tickets(tickets: DataFrame) -> DataFrame:
    """Each ticket movement once, with repaired text.

    Booking, channel and status lose outer white space and are upper-cased; what is then empty is missing.
    Months written `YYYY-MM` become `MM/YYYY`, and destinations get their main spelling. Copies are found by
    all columns, so movements without a sale id stay apart unless they are equal."""

    def tidy(column: str) -> Column:
        return F.nullif(F.upper(F.btrim(column, F.lit(WHITE_SPACE))), F.lit("")).alias(column)

    month = F.col("purchase_month")
    turned = F.when(month.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"), F.concat(F.substring(month, 6, 2), F.lit("/"), F.substring(month, 1, 4)))
    # Few spellings differ from the main one. Sent to every task, they spare a join in which all tickets to a
    # popular destination meet in one task.
    renamed = destination_dim(tickets).where("destination != main_destination").select("destination", "main_destination")
    repaired = {c: tidy(c) for c in ("booking_ref", "purchase_type", "sale_status")}
    repaired |= {"purchase_month": F.coalesce(turned, month).alias("purchase_month"), "destination": F.coalesce("main_destination", "destination").alias("destination")}
    named = fill_destination(tickets).join(F.broadcast(renamed), "destination", "left")
    return named.select(*[repaired.get(c, F.col(c)) for c, _ in CLEAN_TICKETS_COLUMNS]).distinct()


def clean_tickets(spark: SparkSession, tickets: DataFrame, database: str = DEFAULT_DATABASE, table: str = "clean_tickets") -> DataFrame:
    """Publish the cleaned tickets; returns the table read back."""
    return publish_table(spark, cleaned_tickets(tickets), database, table, CLEAN_TICKETS_COLUMNS)


def destination_affinity(tickets: DataFrame) -> DataFrame:
    """Pairs of destinations that at least one customer has both of, with their lift.

    A customer has a destination with any approved ticket to it, under any spelling; missing destinations
    don't count. Lift is how many customers have both, against how many would by chance.

    An account that bought nearly everything has a pair for any two destinations. Its destinations are dealt
    to parts of bounded size, each paired with all of them in a task of its own."""
    dim = destination_dim(tickets)
    missing = F.max(F.when(F.col("destination") == FILL_VALUE, F.col("main_destination")))
    named = dim.select("destination", F.col("main_destination").alias("name"))
    bought = tickets.where(is_approved("sale_status") & F.col("customer_id").isNotNull() & F.col("destination").isNotNull())
    owned = bought.select("customer_id", "destination").distinct().join(named, "destination").select("customer_id", "name").distinct()
    if (none := dim.agg(missing).first()[0]) is not None:
        owned = owned.where(F.col("name") != none)
    buyers = owned.select(F.count_distinct("customer_id")).scalar()
    customers = owned.groupBy("name").agg(F.count(F.lit(1)).alias("customers"))

    parts = owned.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / PAIRED_AT_ONCE).cast("int").alias("parts"))
    dealt = owned.join(parts, "customer_id")
    part = F.pmod(F.xxhash64("name"), F.col("parts")).cast("int")
    left = dealt.select("customer_id", part.alias("part"), F.col("name").alias("destination_a"))
    right = dealt.select("customer_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("name").alias("destination_b"))
    pairs = left.join(right, ["customer_id", "part"]).where(F.col("destination_a") < F.col("destination_b"))
    both = pairs.groupBy("destination_a", "destination_b").agg(F.count(F.lit(1)).alias("customers_both"))
    for side in ("a", "b"):
        both = both.join(customers.select(F.col("name").alias(f"destination_{side}"), F.col("customers").alias(f"customers_{side}")), f"destination_{side}")
    lift = F.col("customers_both") * buyers / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return both.select("destination_a", "destination_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))
