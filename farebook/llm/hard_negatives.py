"""Mine hard negatives: vectors with another label that score almost as high as an anchor's positives.

Scores are inner products of whole numbers, so they are exact and ties are real. Each vector is stored
with the mean and deviation of a few long segments. For two vectors, the product of a segment's means,
plus or minus that of its deviations, bounds what the segment adds to their score. Rows that the bounds
rule out for all anchors of a block are dropped, first by the stored segments, then by ever shorter ones.
Only the rest is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebook.llm.vectors import compare_in_blocks, matrix, widest

#: Segments of the stored summary, then of each finer one. Vectors are filled up with zeros to a multiple of the last.
SEGMENTS = (4, 16, 32)
#: Longer vectors could have scores beyond 64 bits.
LONGEST = 2.0**31
#: Whole numbers up to this are exact as doubles, and so is their sum in any order.
EXACT = 2.0**53


def summary(values: np.ndarray, segments: int) -> np.ndarray:
    """The mean of each segment times the root of its length, then each segment's deviation times the same.

    So both products of two summaries are what the bounds add up."""
    parts = values.reshape(len(values), segments, values.shape[1] // segments)
    mean = parts.mean(2)
    return np.concatenate([mean * np.sqrt(parts.shape[2]), np.sqrt(((parts - mean[:, :, None]) ** 2).sum(2))], 1)


def score_bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each pair of summarised vectors may have."""
    half = a.shape[1] // 2
    means, spread = a[:, :half] @ b[:, :half].T, a[:, half:] @ b[:, half:].T
    slack = 1e-6 * np.sqrt((a**2).sum(1)[:, None] * (b**2).sum(1)) + 1e-6
    return means - spread - slack, means + spread + slack


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, as 64-bit integers."""
    size = np.sqrt((a**2).sum(1).max(initial=0) * (b**2).sum(1).max(initial=0))
    return (a @ b.T).astype(np.int64) if size < EXACT else a.astype(np.int64) @ b.astype(np.int64).T


def surviving(
    anchors: pa.Table, rows: pa.Table, width: int, possible: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Which rows no bounds rule out for all anchors, and the exact scores of those.

    `possible` takes the least and greatest scores and tells which pairs may still count."""
    (wanted, _), (values, _) = matrix(anchors["vector"], width), matrix(rows["vector"], width)
    stored = [matrix(side["summary"], 2 * SEGMENTS[0])[0] for side in (anchors, rows)]
    left = np.flatnonzero(possible(*score_bounds(*stored)).any(0))
    for segments in SEGMENTS[1:]:
        bounds = score_bounds(summary(wanted, segments), summary(values[left], segments))
        left = left[possible(*bounds).any(0)]
    return left, exact_scores(wanted, values[left])


def best_of(score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Where the `most` highest scores stand, highest first, ties by the smaller id."""
    if len(score) > most:
        some = np.flatnonzero(score >= np.partition(score, -most)[-most])
        return some[np.lexsort((ids[some], -score[some]))[:most]]
    return np.lexsort((ids, -score))


def table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = np.array(found, np.int64).reshape(-1, len(names)).T
    return pa.table([pa.array(column) for column in columns], names)


def positives_in(anchors: pa.Table, rows: pa.Table, width: int, most: int) -> pa.Table:
    """Each anchor's highest scoring other rows of a block: `id`, `positive_id` and `positive_score`."""

    def possible(least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        # an anchor may be among the rows, so one more than wanted must be sure to score higher
        if least.shape[1] <= most + 1:
            return np.ones(least.shape, bool)
        return greatest >= np.partition(least, -most - 1, axis=1)[:, [-most - 1]]

    left, scores = surviving(anchors, rows, width, possible)
    ids, found = rows["id"].to_numpy()[left], []
    for anchor, score in zip(anchors["id"].to_numpy(), scores, strict=True):
        other = np.flatnonzero(ids != anchor)
        best = other[best_of(score[other], ids[other], most)]
        found += [(anchor, *pair) for pair in zip(ids[best], score[best], strict=True)]
    return table(found, ["id", "positive_id", "positive_score"])


def negatives_in(anchors: pa.Table, rows: pa.Table, width: int, most: int) -> pa.Table:
    """For each anchor and positive, the highest scoring rows of a block with another label and a score in
    the positive's range: `anchor_id`, `positive_id`, `negative_id`, `positive_score` and `negative_score`."""
    positives = anchors["positives"].to_pylist()
    low = np.array([min(p["low"] for p in each) for each in positives], np.float64)[:, None]
    high = np.array([max(p["high"] for p in each) for each in positives], np.float64)[:, None]
    left, scores = surviving(anchors, rows, width, lambda least, greatest: (greatest >= low) & (least <= high))
    ids, labels, found = rows["id"].to_numpy()[left], rows["label"].to_numpy()[left], []
    for anchor, label, each, score in zip(anchors["id"].to_numpy(), anchors["label"].to_numpy(), positives, scores, strict=True):
        for p in each:
            fits = np.flatnonzero((score >= p["low"]) & (score <= p["high"]) & (labels != label))
            best = fits[best_of(score[fits], ids[fits], most)]
            found += [(anchor, p["id"], ids[i], p["score"], score[i]) for i in best]
    return table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def summarised(vectors: DataFrame, width: int, scale: float) -> DataFrame:
    """`id`, `label`, `vector` (scaled and rounded down) and `summary` of all rows that take part."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, whole = matrix(batch["vector"], width)
            values = np.floor(values * scale)
            whole &= (np.abs(values) < LONGEST).all(1)
            values[~whole] = 0
            whole &= np.sqrt((values**2).sum(1)) < LONGEST
            rows, values = batch.filter(pa.array(whole)), values[whole]
            lists = lambda array, kind: pa.ListArray.from_arrays(np.arange(len(array) + 1, dtype=np.int32) * array.shape[1], pa.array(array.ravel().astype(kind)))
            columns = [rows["id"], rows["label"], lists(values, np.int32), lists(summary(values, SEGMENTS[0]), np.float32)]
            yield pa.record_batch(columns, ["id", "label", "vector", "summary"])

    rows = vectors.where("id is not null and label is not null").select("id", F.col("label").cast("long"), "vector")
    return rows.mapInArrow(summarise, "id long, label long, vector array<int>, summary array<float>")


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    scale: float = 256,
) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    `vectors` has `id`, `label` and `vector`; `anchors` tells which rows are anchors, each compared with all
    others. Components are multiplied by `scale` and rounded down; a score is the inner product of two such
    vectors. An anchor's positives are the `positives` highest scoring other rows with its label. Each gets the
    `negatives` highest scoring rows of other labels among those with `lowest` to `highest` per cent of
    its own score. Equal scores go by the smaller id.

    Rows without an id, label or vector, or with a null or non-finite component, take no part, nor do
    vectors of a scaled length of 2**31 or more, whose scores could pass 64 bits. Shorter vectors are
    filled up with zeros. Copies of a row count once; other rows must differ in their ids. An anchor without positives or fitting
    negatives has no rows."""
    width = -(-widest(vectors) // SEGMENTS[-1]) * SEGMENTS[-1]
    rows = summarised(vectors, width, scale)
    wanted = summarised(vectors.where(anchors), width, scale)
    found = compare_in_blocks(
        wanted, rows, "label", lambda left, right: positives_in(left, right, width, positives), "id long, positive_id long, positive_score long"
    )
    best = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    positive = F.struct(
        F.col("positive_id").alias("id"),
        F.col("positive_score").alias("score"),
        F.expr(f"({lowest} * positive_score + 99) div 100").alias("low"),
        F.expr(f"({highest} * positive_score) div 100").alias("high"),
    )
    ranges = (
        found.where("positive_score >= 0")
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= positives)
        .groupBy("id")
        .agg(F.collect_list(positive).alias("positives"))
    )
    everywhere = F.lit(0).alias("everywhere")
    found = compare_in_blocks(
        wanted.join(ranges, "id").select("*", everywhere),
        rows.select("*", everywhere),
        "everywhere",
        lambda left, right: negatives_in(left, right, width, negatives),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
