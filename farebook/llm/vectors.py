"""Vectors in Arrow columns as numpy matrices, and comparisons of queries with rows in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most queries and rows that one comparison holds, but for the scatter of hashed ids.
QUERIES, ROWS = 512, 4096


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """One row of `width` doubles for each vector, and which of them are whole.

    Vectors with fewer components are filled up with zeros. A null vector and one with a null or
    non-finite component, or so long that its squared length is infinite, isn't whole."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), width))
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    with np.errstate(over="ignore", invalid="ignore"):
        whole = np.isfinite(np.einsum("ij,ij->i", out, out)) & column.is_valid().to_numpy(zero_copy_only=False)
    return out, whole


def widest(vectors: DataFrame, column: str = "vector") -> int:
    return max(vectors.select(F.max(F.size(column))).first()[0] or 0, 1)


def compare_in_blocks(
    queries: DataFrame, rows: DataFrame, key: str, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """The results of `compare` for every query and every row with the same `key`.

    Both sides have an `id`, and rows of one key with the same id count once. Each key's queries and rows are dealt to blocks by it, and each pair of
    blocks is one call, so that a call holds a bounded part of even the largest key."""
    number = lambda side, size: side.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))
    blocks = number(queries, QUERIES).withColumnRenamed("blocks", "of_queries").join(number(rows, ROWS).withColumnRenamed("blocks", "of_rows"), key)
    deal = lambda of: F.pmod(F.xxhash64("id"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    block = [key, "query_block", "row_block"]
    left = queries.join(blocks, key).select(*queries.columns, deal("of_queries").alias("query_block"), every("of_rows").alias("row_block"))
    right = rows.join(blocks, key).select(*rows.columns, deal("of_rows").alias("row_block"), every("of_queries").alias("query_block"))
    once = lambda side: side.take(pa.array(np.unique(side["id"].to_numpy(), return_index=True)[1]))
    return left.groupBy(*block).cogroup(right.groupBy(*block)).applyInArrow(lambda a, b: compare(once(a), once(b)), schema)
