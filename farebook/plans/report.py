"""The purchase report: labelled purchases from a year on, with the buyer's age band, as it is now or as
it was on the day of the purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.functions.columns import age_band
from farebook.operators.large_accounts import join_customers
from farebook.plans.customers import base_customers, utc_day, valid_changes, winning_changes
from farebook.schema import REPORT_COLUMNS
from farebook.sources.tables import materialize, tasks_for


def since_year(purchases: DataFrame, min_year: int) -> DataFrame:
    return purchases.where(F.col("purchase_date") >= F.make_date(F.lit(min_year), F.lit(1), F.lit(1)))


def purchase_report(
    purchases: DataFrame, customer_dim: DataFrame, min_year: int | None = 2024, large: list[int] | None = None
) -> DataFrame:
    """Purchases dated on or after 1 January of `min_year`, left-joined to the dimension.

    The year test compares dates, so over the published purchases table it reaches the Parquet scan as
    a pushed filter; labels were computed on all history before the filter. A customer present k times in the dimension gives
    k rows; no match or a NULL customer gives one row with a NULL band. With `min_year` None
    every purchase row is reported, undated ones included. `large` are the accounts whose rows are too many for
    one task (`large_accounts`).
    """
    facts = purchases if min_year is None else since_year(purchases, min_year)
    bands = customer_dim.where("customer_id is not null").select("customer_id", "age_band")
    j = join_customers(facts, bands, large or [], tasks=tasks_for(facts))
    return j.select(*REPORT_COLUMNS)


def bands_on_days(days: DataFrame, profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """The age band that the register held for each (`customer_id`, `day`) at the end of that day.

    The customer's last change up to then decides: its age gives the band, a deletion none. Before any
    change the band is that of the customer's register row. Only the last change of each day matters, so
    the window over a customer holds a row or two for each calendar day, however often the account changes
    or buys."""
    changes = valid_changes(updates).withColumn("day", utc_day("updated_at"))
    last = winning_changes(changes, ["customer_id", "day"])
    band = F.when(F.col("change_kind") != "DELETE", age_band("age"))
    asked = days.select("customer_id", "day", F.lit(None).cast("struct<band:string>").alias("held"), F.lit(True).alias("asked"))
    events = asked.unionByName(last.select("customer_id", "day", F.struct(band.alias("band")).alias("held"), F.lit(False).alias("asked")))
    so_far = Window.partitionBy("customer_id").orderBy("day", "asked")
    found = events.withColumn("held", F.last("held", ignorenulls=True).over(so_far)).where("asked")
    base = base_customers(profiles).select("customer_id", age_band("age").alias("first_band"))
    held = F.when(F.col("held").isNotNull(), F.col("held.band")).otherwise(F.col("first_band"))
    return found.join(base, "customer_id", "left").select("customer_id", "day", held.alias("age_band"))


def report_as_of_purchase(purchases: DataFrame, profiles: DataFrame, updates: DataFrame, min_year: int = 2024) -> DataFrame:
    """Purchases dated on or after 1 January of `min_year`, each with the band of its buyer on that day.

    Every purchase row appears once. Register changes after a purchase never alter its row, nor does it matter
    when a change arrived. A NULL or unknown customer has a NULL band."""
    facts = materialize(purchases.sparkSession, since_year(purchases, min_year), "reported-purchases")
    days = facts.where("customer_id is not null").select("customer_id", F.col("purchase_date").alias("day")).distinct()
    bands = bands_on_days(days, profiles, updates).withColumnsRenamed({"customer_id": "_b_customer_id", "day": "_b_day"})
    j = facts.join(bands, (facts["customer_id"] == bands["_b_customer_id"]) & (facts["purchase_date"] == bands["_b_day"]), "left")
    return j.select(*REPORT_COLUMNS)
