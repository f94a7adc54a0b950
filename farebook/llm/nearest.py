"""Find near vectors through balanced posting lists.

The index is a set of centroids, fitted on a bounded sample by splitting it into equal halves again and
again, so that each centroid stands for as many vectors as any other. Each vector is listed under its
nearest centroid, and one near a boundary under the next ones too. The nearest centroids are found by
walking a graph that links each to its neighbours. A query reads the lists whose centroid is not much
farther away than its nearest one, and is compared exactly with all that they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebook.llm.vectors import compare_in_blocks, matrix, widest
from farebook.sources.tables import read_table

NEIGHBOURS = 16
FEWEST = 256


class Index(NamedTuple):
    centroids: np.ndarray
    links: np.ndarray


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Up to rounding; exact enough to choose by, not to return."""
    return np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * a @ b.T


def _halves(vectors: np.ndarray, seeds: np.random.Generator, rounds: int = 8) -> list[np.ndarray]:
    """Two clusters of equal size: those nearer to one mean than to the other, compared with the rest."""
    one, other = vectors[seeds.choice(len(vectors), 2, replace=False)]
    for _ in range(rounds):
        order = np.argsort(vectors @ (other - one), kind="stable")
        parts = np.array_split(vectors[order], 2)
        one, other = parts[0].mean(0), parts[1].mean(0)
    return parts


def fit_index(sample: np.ndarray, lists: int) -> Index:
    """At most `lists` centroids (a power of two), each the mean of `FEWEST` vectors of the sample or more.

    Means of fewer would lie much nearer to those vectors than to others like them. Each is linked to its nearest ones, and to the next in order, so that all can be reached."""
    seeds = np.random.default_rng(17)
    groups = [sample]
    while 2 * len(groups) <= lists and min(map(len, groups)) >= 2 * FEWEST:
        groups = [half for group in groups for half in _halves(group, seeds)]
    centroids = np.stack([group.mean(0) for group in groups])
    number = np.arange(len(centroids))
    following = (number + 1) % len(centroids)
    apart = squared_distances(centroids, centroids)
    apart[number, number] = apart[number, following] = np.inf
    near = np.argsort(apart, axis=1, kind="stable")[:, : min(NEIGHBOURS, max(len(centroids) - 2, 0))]
    return Index(centroids, np.column_stack([near, following]))


def nearest_centroids(index: Index, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroids of each vector and their distances, nearest first.

    All vectors walk the graph at once. Each holds the `width` nearest centroids seen so far and goes on
    from the nearest whose links it hasn't followed, until there is none. Unused places are infinitely far."""
    count = len(vectors)
    beam = np.zeros((count, width), np.int64)
    apart = np.full((count, width), np.inf)
    apart[:, 0] = ((vectors - index.centroids[0]) ** 2).sum(1)
    followed = np.isinf(apart)
    active = np.arange(count)
    while len(active):
        at = np.where(followed[active], np.inf, apart[active]).argmin(1)
        followed[active, at] = True
        new = index.links[beam[active, at]]
        new_apart = ((index.centroids[new] - vectors[active, None]) ** 2).sum(2)
        known = ((new[:, :, None] == beam[active, None, :]) & np.isfinite(apart[active, None, :])).any(2)
        new_apart[known] = np.inf
        all_apart = np.concatenate([apart[active], new_apart], 1)
        best = np.argsort(all_apart, axis=1, kind="stable")[:, :width]
        beam[active] = np.take_along_axis(np.concatenate([beam[active], new], 1), best, 1)
        apart[active] = np.take_along_axis(all_apart, best, 1)
        followed[active] = np.take_along_axis(np.concatenate([followed[active], known], 1), best, 1) | np.isinf(apart[active])
        active = active[~followed[active].all(1)]
    return beam, np.sqrt(apart)


def listed(vectors: DataFrame, index: Index, most: int, ratio: float) -> DataFrame:
    """`id`, `vector` and `list` of each whole, non-zero vector, once for each of its lists: those of up to
    `most` nearest centroids that are at most `ratio` times as far away as the nearest."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                values, whole = matrix(part["vector"], index.centroids.shape[1])
                part, values = part.filter(pa.array(whole & values.any(1))), values[whole & values.any(1)]
                if len(part):
                    centroid, apart = nearest_centroids(index, values, most)
                    row, place = np.nonzero(np.isfinite(apart) & (apart <= ratio * apart[:, :1]))
                    offsets = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(centroid[row, place]))
                    yield pa.record_batch([part["id"], part["vector"], lists], ["id", "vector", "lists"])

    kind = vectors.schema["vector"].dataType.simpleString()
    found = vectors.select("id", "vector").mapInArrow(choose, f"id long, vector {kind}, lists array<long>")
    return found.select("id", "vector", F.explode("lists").alias("list"))


def nearest_in(queries: pa.Table, rows: pa.Table, width: int, k: int) -> pa.Table:
    """The `k` rows nearest to each query, all of a block: `query_id`, `vec_id` and `score`."""
    (wanted, _), (values, _) = matrix(queries["vector"], width), matrix(rows["vector"], width)
    ids = rows["id"].to_numpy()
    rough = squared_distances(wanted, values)
    unsure = 1e-9 * (np.einsum("ij,ij->i", wanted, wanted) + np.einsum("ij,ij->i", values, values).max(initial=0))
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query, vector, near, slack in zip(queries["id"].to_numpy(), wanted, rough, unsure, strict=True):
        near[ids == query] = np.inf
        limit = np.partition(near, k - 1)[k - 1] if len(near) > k else np.inf
        some = np.flatnonzero((near <= limit + slack) & (ids != query))
        score = np.sqrt(((values[some] - vector) ** 2).sum(1))
        best = np.lexsort((ids[some], score))[:k]
        found.append((np.full(len(best), query), ids[some][best], score[best]))
    return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["query_id", "vec_id", "score"])


def find_nearest(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    lists: int = 64,
    copies: int = 2,
    boundary: float = 1.05,
    reach: float = 1.12,
    sample: int = 20_000,
) -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score` (Euclidean distance) of the `k` nearest found for each query.

    `vectors` has `id` and `vector`; `queries` tells which rows are queries, each compared with all others.
    The index has up to `lists` lists and is fitted on `sample` vectors, taken in the order of their hashed
    ids. A vector stands in up to `copies` lists whose centroid is at most `boundary` times as far away as
    its nearest, and a query reads all lists within `reach` times. Lists may be of any length. Equal distances go by
    the smaller id.

    Vectors that are null, zero, or have a null or non-finite component take no part; shorter ones are
    filled up with zeros. Rows without an id take no part either. Copies of a row count once; other rows
    must differ in their ids. Without queries, or without any other vector, nothing is returned."""
    vectors = vectors.where("id is not null")
    width = widest(vectors)
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    values, whole = matrix(chosen["vector"], width)
    values = values[whole & values.any(1)]
    index = fit_index(values if len(values) else np.zeros((1, width)), lists)
    wanted = listed(vectors.where(queries), index, lists, reach)
    found = compare_in_blocks(
        wanted,
        listed(vectors, index, copies, boundary),
        "list",
        lambda left, right: nearest_in(left, right, width, k),
        "query_id long, vec_id long, score double",
    )
    found = found.distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest `embeddings` of every hundredth one."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return find_nearest(rows, F.col("id") % 100 == 0)
