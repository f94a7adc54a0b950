"""Customer operators: age bands, the age fill and the customer dimension.

All are row-wise projections, so building the dimension needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.functions.columns import age_band as age_band_column
from farebook.functions.columns import filled
from farebook.schema import AGE_BANDS, CUSTOMER_DIM_COLUMNS, DEFAULT_DATABASE, FILL_VALUE, UNCLASSIFIED_BAND
from farebook.sources.tables import publish_table


def add_age_band(customers: DataFrame, bands=AGE_BANDS, unclassified: str = UNCLASSIFIED_BAND) -> DataFrame:
    """Add `age_band` from the integer age; a NULL age is unclassified."""
    return customers.withColumn("age_band", age_band_column("age", bands, unclassified))


def fill_age(customers: DataFrame, fill: str = FILL_VALUE) -> DataFrame:
    """Turn age into text (plain decimal integer) and replace NULL with the fill value."""
    return customers.withColumn("age", filled("age", fill))


def customer_dim(customers: DataFrame) -> DataFrame:
    """Band first, then fill (the fill turns age into text); five columns in table order."""
    return fill_age(add_age_band(customers)).select(*[c for c, _ in CUSTOMER_DIM_COLUMNS])


def build_customer_dim(
    spark: SparkSession,
    customers: DataFrame,
    database: str = DEFAULT_DATABASE,
    table: str = "customer_dim",
    fmt: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Publish the customer dimension, replacing earlier contents, and read it back."""
    return publish_table(spark, customer_dim(customers), database, table, CUSTOMER_DIM_COLUMNS, fmt, location)


def filled_rows(df: DataFrame, column: str, fill: str = FILL_VALUE) -> DataFrame:
    """Rows whose column holds the fill value exactly, to audit a fill."""
    return df.where(F.col(column) == F.lit(fill))
