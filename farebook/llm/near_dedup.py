"""Group near-copies by MinHash, with sequential Bayesian pruning and exact verification.

1. Documents with equal shingle sets are one class, which its least id stands for.
2. Signatures are cut into bands; documents that agree on a band are candidates.
3. Candidates are compared by their signatures, some hash functions at a time. After each batch a
   pair is given up once the chance that it is similar enough, given its matches so far, is under
   `miss`.
4. What survives joins documents to clusters, and inside a cluster the survivors are verified on
   their full shingle sets.

A pair whose documents are connected already needs no test, and a task reports only links that
connect something new. Large groups are cut into blocks that share a few pivots, through which most
near-copies are connected at once; only what stays apart is compared with the whole group. So the rows
sent for a group of near-copies grow in proportion to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.llm.anchored import NULL_ID, one_row_per_id, with_null_id
from farebook.llm.components import checkpointed, components
from farebook.llm.sequences import mixed, texts
from farebook.llm.shingles import set_name, shingle_set, signature
from farebook.sources.tables import read_table

BANDS, ROWS, BATCH = 32, 4, 32
SIZE = BANDS * ROWS
#: Rows of a large group that all its blocks share, on average.
PIVOTS = 32


@lru_cache
def fewest_matches(compared: int, threshold: float, miss: float) -> int:
    """The least number of matches out of `compared` that keeps a pair.

    With every similarity equally likely beforehand, that after m matches out of n follows a
    Beta(m + 1, n - m + 1) distribution; its mass above `threshold` must be at least `miss`."""
    total = compared + 1
    above = 0.0
    for matches in range(compared + 1):
        above += comb(total, matches) * threshold**matches * (1 - threshold) ** (total - matches)
        if above >= miss:
            return matches
    return compared


def roots(parent: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """What each row is connected to; equal for connected rows."""
    above = parent[rows]
    while (above != rows).any():
        rows, above = above, parent[above]
    return rows


def connecting_links(
    groups: np.ndarray,
    signatures: np.ndarray,
    threshold: float,
    miss: float,
    similar: Callable[[int, int], bool] | None = None,
    known: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Connect rows of one group that no batch of hash functions rules out and that pass `similar`.

    Returns the rows with new links and, for each, the first row that it is connected to: links that meet
    in one row need few rounds to find components. `groups` must be sorted; rows of a group with equal
    `known` are connected beforehand. Rows are compared at a distance of one row, then of two, and so on.
    Connected pairs are passed over, and so is a group once all its rows are connected."""
    parent, left, links = np.arange(len(groups)), np.arange(len(groups)), []
    if known is not None:
        order = np.lexsort((known, groups))
        new = (np.diff(groups[order], prepend=0) != 0) | (np.diff(known[order], prepend=0) != 0)
        new[:1] = True
        parent[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    for distance in range(1, len(groups)):
        left = left[left + distance < len(groups)]
        left = left[groups[left + distance] == groups[left]]
        if not distance & (distance - 1):
            found = roots(parent, np.arange(len(groups)))
            first = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
            whole = np.minimum.reduceat(found, first) == np.maximum.reduceat(found, first)
            left = left[~whole[np.searchsorted(first, left, "right") - 1]]
        if not len(left):
            break
        a = left[roots(parent, left) != roots(parent, left + distance)]
        matches = np.zeros(len(a), np.int64)
        for at in range(0, SIZE, BATCH):
            matches += (signatures[a, at : at + BATCH] == signatures[a + distance, at : at + BATCH]).sum(axis=1)
            keep = matches >= fewest_matches(at + BATCH, threshold, miss)
            a, matches = a[keep], matches[keep]
        for one in a.tolist():
            low, high = sorted(roots(parent, np.array([one, one + distance])).tolist())
            if low != high and (similar is None or similar(one, one + distance)):
                parent[high] = low
                links += [one, one + distance]
    rows = np.unique(np.array(links, np.int64))
    return rows, roots(parent, rows)


def _sketches(documents: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, signatures, bands = [], [], [], []
            for text in texts(batch["text"]):
                shingles = shingle_set(text)
                own = signature(shingles, SIZE)
                key = np.arange(BANDS, dtype=np.uint64)
                for column in own.reshape(BANDS, ROWS).T:
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
                counts.append(len(shingles))
                names.append(set_name(shingles))
                signatures.append(own.tobytes())
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(names, pa.int64()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_name", "signature", "bands"])

    return documents.mapInArrow(sketch, "doc_id long, n_shingles long, set_name long, signature binary, bands array<long>")


def _connected(members: DataFrame, key: str, block: int, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of the documents (`doc_id`) that `links` connects within the groups of equal `key`.

    `links` takes `doc_id` and `group`, and compares all rows of a group. Groups of up to `block` rows
    stay whole. Larger ones are first cut into blocks that share some pivots. Then the rows outside the
    group's largest component are compared with all its blocks; pairs inside it are connected already."""
    sizes = members.groupBy(key).agg(F.count(F.lit(1)).alias("size")).where("size > 1").persist()
    sized = members.join(sizes, key).withColumn("blocks", F.ceil(F.col("size") / block))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.ceil(F.col("size") / PIVOTS)) == 0)
    shared = F.transform(F.when(pivot, every).otherwise(F.array(own)), lambda at: F.xxhash64(F.col(key), at))
    linked = components(links(sized.select("doc_id", F.explode(shared).alias("group"))))

    if not sizes.where(F.col("size") > block).isEmpty():
        placed = sized.where("blocks > 1").join(linked, "doc_id", "left").withColumn("known", F.coalesce("component_id", "doc_id"))
        parts = placed.groupBy(key, "known").agg(F.count(F.lit(1)).alias("n")).groupBy(key)
        largest = parts.agg(F.max_by("known", F.struct("n", "known")).alias("largest"), (F.sum("n") - F.max("n")).alias("apart")).where("apart > 0")
        cuts = F.ceil(F.col("apart") / block)
        cut = F.pmod(F.xxhash64("doc_id", F.lit("cut")), cuts)
        met = F.transform(F.sequence(F.lit(0).cast("long"), cuts - 1), lambda at: F.xxhash64(F.col(key), at, own))
        meets = F.when(F.col("known") != F.col("largest"), F.transform(every, lambda at: F.xxhash64(F.col(key), cut, at)))
        again = placed.join(largest, key).select("doc_id", "known", F.explode(F.array_union(met, F.coalesce(meets, F.array().cast("array<long>")))).alias("group"))
        linked = components(linked.union(links(again)))
    sizes.unpersist()
    return linked


def _links_in_groups(members: DataFrame, threshold: float, miss: float, exact: bool) -> DataFrame:
    """Connecting links among the rows of each `group` (columns group, doc_id, signature, shingles where
    `exact`, and `known` where some are connected already). Many groups share a task call; none is spread
    over two."""
    calls = 16 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, SIZE)
        similar = None
        if exact:
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]

            def similar(a: int, b: int) -> bool:
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                return both >= threshold * (len(sets[a]) + len(sets[b]) - both)

        known = table["known"].to_numpy() if "known" in table.column_names else None
        a, b = connecting_links(table["group"].to_numpy(), signatures, threshold, miss, similar, known)
        return pa.table({"a": table["doc_id"].take(pa.array(a)), "b": table["doc_id"].take(pa.array(b))})

    return members.withColumn("call", F.pmod(F.xxhash64("group"), F.lit(calls))).groupBy("call").applyInArrow(link, "a long, b long")


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.75, miss: float = 1e-4, block: int = 2_000) -> DataFrame:
    """Connected groups of documents whose sets of five-word shingles are similar.

    Two documents are linked if the sizes of intersection and union have at least the ratio
    `threshold`. Returns one row per `doc_id` (see `anchored.one_row_per_id`): `n_shingles`,
    `component_id` (the least id in reach) and `kept`, true for that id itself. Texts of fewer than
    five words have one shingle; null, empty and blank ones have none and are linked with nothing,
    and so is the row of a null id. Candidates miss a pair at the threshold itself with a chance of
    about 5 in a million, and verification adds at most `miss` for each batch."""
    documents = one_row_per_id(documents)
    sketches = _sketches(documents).persist()
    names = checkpointed(sketches.select("doc_id", "n_shingles", "set_name"))
    usable = names.where(f"n_shingles > 0 and doc_id != {NULL_ID}")
    classes = usable.groupBy("set_name", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    members = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    def similar_signatures(rows: DataFrame) -> DataFrame:
        return _links_in_groups(rows.join(members.select("doc_id", "signature"), "doc_id"), threshold, miss, exact=False)

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingle_set(text).tobytes() for text in texts(batch["text"])], pa.binary())
            yield batch.drop_columns("text").append_column("shingles", sets)

    def similar_sets(rows: DataFrame) -> DataFrame:
        with_text = documents.select("doc_id", "text").join(rows.join(members.select("doc_id", "signature"), "doc_id"), "doc_id")
        kinds = ", ".join(f"{c} {t}" for c, t in with_text.dtypes if c != "text")
        return _links_in_groups(with_text.mapInArrow(with_sets, f"{kinds}, shingles binary"), threshold, miss, exact=True)

    # Signatures are short, so that their blocks may hold more rows than those of whole shingle sets.
    clusters = _connected(members.select("doc_id", F.explode("bands").alias("band")), "band", 4 * block, similar_signatures)
    clusters = clusters.unionByName(clusters.select(F.col("component_id").alias("doc_id"), "component_id").distinct())
    linked = _connected(clusters.withColumnRenamed("component_id", "cluster"), "cluster", block, similar_sets).withColumnRenamed("doc_id", "class_id")
    sketches.unpersist()

    grouped = (
        names.join(classes, ["set_name", "n_shingles"], "left")
        .join(linked, "class_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id") != NULL_ID, F.coalesce("component_id", "class_id", "doc_id")).alias("component_id"))
    )
    return with_null_id(grouped).withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy groups of `documents`, with the one document of each that is kept."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
