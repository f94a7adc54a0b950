"""Remove passages of many words that already stand in an earlier document.

Repeats are found level by level. Windows of a quarter of the full length come first; only those
that stand in several places are extended to twice that length, and again, until the full length
is reached. A longer window is named by its two halves: the one that survived and the one it is
extended by.

The first level needs not all short windows, only one inside every full-length window, chosen by its
own words (`sequences.anchored_runs`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.llm.anchored import one_row_per_id, resolve_runs, whole_spans, window_runs, with_null_id
from farebook.llm.sequences import Names, covered, texts, word_bounds, word_items
from farebook.sources.tables import read_table


def _words(text: np.ndarray) -> np.ndarray:
    return word_items(text, *word_bounds(text))


def _halved_windows(documents: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Every window of the given runs, named by its first and its last `half` words.

    For an odd `width` the two halves share a word."""
    half = -(-width // 2)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, firsts, lasts = [], [], [], []
            for key, text, own in zip(batch["doc_id"].to_pylist(), texts(batch["text"]), batch["runs"].to_pylist(), strict=True):
                own = [run for run in own if not run["repeated"]]
                if not own:
                    continue
                names = Names(_words(text))
                at = np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in own])
                ids += [key] * len(at)
                places.append(at)
                firsts.append(names.of(at, at + half))
                lasts.append(names.of(at + width - half, at + width))
            if ids:
                first, last = (pa.array(np.concatenate(c).view(np.int64)) for c in (firsts, lasts))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate(places).astype(np.int32)), first, last], names=["doc_id", "at", "first", "last"])

    return (
        documents.join(runs, "doc_id")
        .select("doc_id", "text", "runs")
        .mapInArrow(name, "doc_id long, at int, first long, last long")
    )


def repeated_passages(documents: DataFrame, width: int = 50) -> DataFrame:
    """Where passages of `width` words stand that an earlier document (a smaller id) has too.

    Takes one row per `doc_id` with its `text`. Returns `doc_id` and `spans`, an array of (start,
    end) in words whose union is all that such passages cover. Documents with fewer words, and
    empty or null texts, have none."""
    quarter = -(-width // 4)
    runs = resolve_runs(window_runs(documents, _words, width, quarter, within=False), within=False)
    windows = _halved_windows(documents, runs, width)
    in_several = windows.groupBy("first").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("first")
    survivors = windows.join(in_several, "first", "left_semi")
    holders = survivors.groupBy("first", "last").agg(F.min("doc_id").alias("holder"))
    found = survivors.join(holders, ["first", "last"]).where("doc_id > holder").groupBy("doc_id")
    found = found.agg(F.collect_list(F.struct(F.col("at").alias("start"), (F.col("at") + width).alias("end"))).alias("others"))
    return runs.join(found, "doc_id", "left").select(
        "doc_id", F.concat(whole_spans(width), F.coalesce("others", F.array())).alias("spans")
    )


def remove_repeated_passages(documents: DataFrame, width: int = 50) -> DataFrame:
    """Each document without the words that passages of `width` words repeat from earlier ones.

    Returns one row per `doc_id` (see `anchored.one_row_per_id`): `doc_id`, `n_words` of the whole
    text, `n_removed` of them, and `text` with the words left, joined by single spaces. Null texts
    count as empty, and an empty table gives none."""
    documents = one_row_per_id(documents)
    spans = repeated_passages(documents, width)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, own in zip(texts(batch["text"]), batch["spans"].to_pylist(), strict=True):
                starts, ends = word_bounds(text)
                gone = covered([(s["start"], s["end"]) for s in own or ()], len(starts))
                raw = text.tobytes()
                counts.append(len(starts))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([raw[s:e] for s, e in zip(starts[~gone].tolist(), ends[~gone].tolist(), strict=True)]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    joined = documents.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return with_null_id(joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What `remove_repeated_passages` leaves of each of `documents`, as counts and a digest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
