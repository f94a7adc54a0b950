"""Bounded samples of labelled documents, for models that are fitted where the job starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text leaves `fold` when divided by `folds`; false for null."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, held_out: Column, rows: int) -> DataFrame:
    """`text` and `quality` of up to `rows` labelled documents outside the held-out fold.

    The sample is random but fixed: ids are taken in the order of their hash. It is small enough to
    be sent to every task, so the documents are only read, not shuffled."""
    chosen = labels.where(~held_out & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = chosen.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
