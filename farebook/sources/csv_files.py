"""Landed CSV files read from storage as numbered lines.

Files are read as text that Spark splits into blocks, so one of any size is shared out over many
tasks. Lines are numbered within their block, and each block starts after the lines of the blocks
before it, whose counts form a small table. This gives the `(file_path, line_number, line)` rows that
the landed-file parser takes. A trailing carriage return stays on its line, for the parser to strip;
a byte-order mark at the start of a file is not part of its first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebook.sources.tables import materialize

BLOCK = ("file_path", "_block")


def landed_lines_from_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """All files under `path` (recursively) whose names match `pattern`, one row per line.

    A final newline ends the last line rather than starting an empty one; an empty file has no lines.
    The lines are written once to the shared state folder, as their order within a block is only
    known while the block is read."""
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern)
    read = text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_read_order"),
        F.col("value").alias("line"),
    )
    lines = materialize(spark, read, "landed-lines")
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("_lines"))
    blocks = blocks.select(*BLOCK, F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_lines_before"))
    within = F.row_number().over(Window.partitionBy(*BLOCK).orderBy("_read_order"))
    return (
        lines.withColumn("_in_block", within)
        .join(blocks, list(BLOCK))
        .select("file_path", (F.col("_lines_before") + F.col("_in_block")).cast("bigint").alias("line_number"), "line")
    )
