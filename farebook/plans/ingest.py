"""Ingest jobs: landed CSV lines to typed tables plus a quarantine of bad lines."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebook.schema import DEFAULT_DATABASE
from farebook.sources.landed import (
    CUSTOMERS_TYPES,
    SALES_TYPES,
    bad_lines,
    good_rows,
    parse_customer_lines,
    parse_sales_lines,
    rejected_lines,
)
from farebook.sources.tables import drop_materialized, exists, materialize, publish_table

QUARANTINE_COLUMNS = (("file_path", "STRING"), ("line_number", "BIGINT"), ("line", "STRING"), ("reason", "STRING"))


def _columns(types: dict[str, str]):
    return tuple((c, t.upper()) for c, t in types.items()) + (("file_path", "STRING"), ("line_number", "BIGINT"))


SALES_ROW_COLUMNS = _columns(SALES_TYPES)
_SPARK_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "date": T.DateType(), "string": T.StringType()}
LANDED_SALES_SCHEMA = T.StructType(
    [T.StructField(c, _SPARK_TYPES[t]) for c, t in SALES_TYPES.items()]
    + [T.StructField("file_path", T.StringType()), T.StructField("line_number", T.LongType())]
)
CUSTOMER_ROW_COLUMNS = _columns(CUSTOMERS_TYPES)


def ingest_ticket_files(
    spark: SparkSession, lines: DataFrame, database: str = DEFAULT_DATABASE, table: str = "landed_tickets"
) -> DataFrame:
    """Parse the landed sales files, write the typed rows and the quarantine, return the rows.

    The schema is explicit (no inference) and columns are bound by each file's header. The
    lines are parsed once into the shared state folder and both tables are filtered from that
    result. Both writes replace the tables' contents, so a rerun gives the same tables.
    """
    parsed = materialize(spark, parse_sales_lines(lines), "parsed-sales")
    publish_table(spark, bad_lines(parsed), database, f"{table}_quarantine", QUARANTINE_COLUMNS)
    out = publish_table(spark, good_rows(parsed, SALES_TYPES), database, table, SALES_ROW_COLUMNS)
    drop_materialized(spark, parsed)
    return out


def ingest_customer_files(
    spark: SparkSession, lines: DataFrame, database: str = DEFAULT_DATABASE, table: str = "landed_customers"
) -> DataFrame:
    """Parse the landed customer files, write the typed rows and the quarantine, return the rows."""
    parsed = materialize(spark, parse_customer_lines(lines), "parsed-customers")
    publish_table(spark, bad_lines(parsed), database, f"{table}_quarantine", QUARANTINE_COLUMNS)
    out = publish_table(spark, good_rows(parsed, CUSTOMERS_TYPES), database, table, CUSTOMER_ROW_COLUMNS)
    drop_materialized(spark, parsed)
    return out


def rejected_landed_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Every landed line that the ingest of sales or customer files rejects, for the sender to correct.

    Returns `file_path`, `line_number`, `line` and `reason`: unclosed quote, field count, bad id, bad date
    or bad age, the first that applies. A file that landed twice has its lines listed under both paths."""
    parsed = [materialize(spark, parse(lines), "parsed-lines") for parse in (parse_sales_lines, parse_customer_lines)]
    return rejected_lines(*parsed)


def write_parsed_files(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Parse whole landed sales files and replace their partitions in the rows and quarantine
    tables (partitioned by a 64-bit hash of the path), so a file written twice is held once.

    The batch is parsed once and kept for the two writes; a lost cached block is recomputed from
    the batch's lines."""
    parsed = parse_sales_lines(lines).persist()
    try:
        for rows, name in ((good_rows(parsed, SALES_TYPES), "tickets"), (bad_lines(parsed), "quarantine")):
            rows.withColumn("file_id", F.xxhash64("file_path")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("file_id").parquet(posixpath.join(folder, name))
    finally:
        parsed.unpersist()


def read_parsed_files(spark: SparkSession, folder: str) -> DataFrame:
    path = posixpath.join(folder, "tickets")
    if not exists(spark, path):
        return spark.createDataFrame([], LANDED_SALES_SCHEMA)
    stored = T.StructType(list(LANDED_SALES_SCHEMA.fields) + [T.StructField("file_id", T.LongType())])
    return spark.read.schema(stored).parquet(path).drop("file_id")
