"""Find runs of windows that stand in several documents, without shuffling every window."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebook.llm.sequences import Runs, anchored_runs, mixed, texts

#: Bits that a run's number of windows and its lead take in `place`, which holds both and the start.
PLACE_BITS = 12
NULL_ID = -(2**63)


def one_row_per_id(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """`doc_id`, `text` and the columns `carry`, one row for each id.

    Rows that repeat an id count as one document, with the least of their texts. A null id is one
    like any other, the smallest of all; it is `NULL_ID` here, so that joins on `doc_id` find it and
    use the partitioning that the rows have after this step. `with_null_id` brings it back."""
    key = F.coalesce("doc_id", F.lit(NULL_ID)).alias("doc_id")
    rows = documents.select(key, F.struct("text", *carry).alias("row"))
    return rows.groupBy("doc_id").agg(F.min("row").alias("row")).select("doc_id", "row.*")


def with_null_id(documents: DataFrame) -> DataFrame:
    return documents.withColumn("doc_id", F.nullif("doc_id", F.lit(NULL_ID)))


def window_runs(documents: DataFrame, items: Callable[[np.ndarray], np.ndarray], width: int, gram: int, within: bool) -> DataFrame:
    """The anchored runs of all documents (see `sequences.anchored_runs`).

    There is a row for about every thirtieth item, so rows are kept small: `place` packs a run's
    start, windows and lead. A run whose whole span stands earlier in the same batch is settled at
    once and gets an anchor of its own, equal to its span. A passage that a large part of all documents share thus sends each batch's
    first copy to the shuffle, not every copy. `within`: whether an earlier start in the same
    document counts.
    """
    if width >= 1 << PLACE_BITS:
        raise ValueError(f"width must be under {1 << PLACE_BITS}")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = [], []
            for key, text in zip(batch["doc_id"].to_pylist(), texts(batch["text"]), strict=True):
                own = anchored_runs(items(text), width, gram)
                runs.append(own)
                ids.append(np.full(len(own.start), key, np.int64))
            if not ids:
                continue
            doc, all_runs = np.concatenate(ids), Runs(*map(np.concatenate, zip(*runs, strict=True)))
            order = np.lexsort((all_runs.start, doc, all_runs.span, all_runs.anchor))
            doc, all_runs = doc[order], Runs(*(column[order] for column in all_runs))
            new = np.ones(len(doc), bool)
            new[1:] = (all_runs.span[1:] != all_runs.span[:-1]) | (all_runs.anchor[1:] != all_runs.anchor[:-1])
            if len(doc):
                first = np.flatnonzero(new)[np.cumsum(new) - 1]
                settled = ~new if within else doc[first] < doc
                own = mixed(doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + all_runs.start.astype(np.uint64))
                anchor, span = (np.where(settled, own, column).view(np.int64) for column in (all_runs.anchor, all_runs.span))
                place = (all_runs.start << 2 * PLACE_BITS) | (all_runs.windows << PLACE_BITS) | all_runs.lead
                columns = [pa.array(doc), pa.array(place), pa.array(anchor), pa.array(span)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "place", "anchor", "span"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, place long, anchor long, span long")


def resolve_runs(runs: DataFrame, within: bool) -> DataFrame:
    """Each document's runs that are `repeated` or open, as an array `runs`.

    A run is repeated if its span stands earlier: in a document with a smaller id or, with
    `within`, also earlier in its own. A run that isn't, but whose anchor has other spans too, is
    open: some of its windows may stand in those. All others are free of repeats. `rivals` counts
    the runs of the same anchor."""
    by_anchor = Window.partitionBy("anchor").orderBy("span", "doc_id", "place")
    everything = by_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_span = Window.partitionBy("anchor", "span").orderBy("doc_id", "place")
    earlier = F.lag("place").over(by_span).isNotNull() if within else F.first("doc_id").over(by_span) < F.col("doc_id")
    mask = (1 << PLACE_BITS) - 1
    run = F.struct(
        F.shiftright("place", 2 * PLACE_BITS).cast("int").alias("start"),
        F.shiftright("place", PLACE_BITS).bitwiseAND(mask).cast("int").alias("windows"),
        F.col("place").bitwiseAND(mask).cast("int").alias("lead"),
        "anchor",
        F.col("rivals").cast("int").alias("rivals"),
        "repeated",
    )
    return (
        runs.withColumn("rivals", F.count(F.lit(1)).over(everything))
        .withColumn("alone", F.first("span").over(everything) == F.last("span").over(everything))
        .withColumn("repeated", (F.col("anchor") == F.col("span")) | earlier)
        .where("repeated or not alone")
        .groupBy("doc_id")
        .agg(F.collect_list(run).alias("runs"))
    )


def whole_spans(width: int) -> Column:
    """The (start, end) items of the repeated ones in `runs`."""
    spans = F.filter("runs", lambda run: run["repeated"])
    return F.transform(spans, lambda run: F.struct(run["start"].alias("start"), (run["start"] + run["windows"] + F.lit(width - 1)).alias("end")))
