"""Fingerprints of texts from anchors that depend on their own bytes alone.

A closed syncmer is a stretch of bytes whose least inner stretch lies at one of its edges. Whether a
stretch is one can be told without its surroundings, so an edit changes only the anchors that it
touches. A fingerprint keeps the anchors with the least names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.llm.anchored import NULL_ID
from farebook.llm.sequences import PART, Names, byte_items, mixed
from farebook.sources.tables import read_table

#: Bytes of an anchor and of its inner stretches, and anchors kept in a fingerprint.
LENGTH, INNER, KEPT = 16, 8, 64


def syncmers(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and names of all closed syncmers; a shorter text is one anchor as a whole."""
    if len(text) < LENGTH:
        found = Names(byte_items(text)).of(np.zeros(1, int), np.full(1, len(text)))
        return np.zeros(min(len(text), 1), int), found[: len(text)]
    starts, names = [], []
    for at in range(0, len(text) - LENGTH + 1, PART):
        part = Names(byte_items(text[at : at + PART + LENGTH - 1]))
        inner = part.windows(INNER)
        last = LENGTH - INNER
        least = np.lib.stride_tricks.sliding_window_view(inner, last + 1).min(axis=1)
        own = np.flatnonzero((inner[:-last] == least) | (inner[last:] == least))
        starts.append(own + at)
        names.append(part.of(own, own + LENGTH))
    return np.concatenate(starts), np.concatenate(names)


def fingerprint(text: str) -> tuple[str, list[int]]:
    """The least names of the text's anchors, eight hexadecimal digits each in ascending order, and
    where these anchors first stand (in bytes). An empty text has neither."""
    starts, names = syncmers(np.frombuffer(text.encode(), np.uint8))
    names, first = np.unique((mixed(names) >> np.uint64(32)).astype(">u4"), return_index=True)
    return names[:KEPT].tobytes().hex(), starts[first[:KEPT]].tolist()


def likeness(one: str, other: str) -> float:
    """The estimated share of anchors that two fingerprinted texts have in common."""
    if one == other:
        return 1.0
    a, b = ({x[i : i + 8] for i in range(0, len(x), 8)} for x in (one, other))
    least = sorted(a | b)[:KEPT]
    return sum(x in a and x in b for x in least) / len(least)


def followed(documents: DataFrame) -> DataFrame:
    """`stretch`, `borrowed`, `doc_id` and `text`: the documents in stretches of ascending ids.

    The first document of each stretch also stands, `borrowed`, at the end of the one before (that
    of the first stretch at the end of the last), so every document is followed by the next. Only
    the stretches' bounds pass through the driver."""
    spark = documents.sparkSession
    documents = documents.select(F.coalesce("doc_id", F.lit(NULL_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [k / count for k in range(1, count)] or [0.5]
    bounds = np.unique(np.array(documents.agg(F.percentile_approx("doc_id", cuts, 10 * count)).first()[0] or [], np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretch = np.searchsorted(bounds, batch["doc_id"].to_numpy(), "right")
            yield pa.RecordBatch.from_arrays([pa.array(stretch, pa.int64()), *batch.columns], names=["stretch", *batch.schema.names])

    placed = documents.mapInArrow(place, "stretch long, doc_id long, text string")
    firsts = sorted(documents.select("doc_id").mapInArrow(place, "stretch long, doc_id long").groupBy("stretch").agg(F.min("doc_id")).collect())
    before = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    borrowed = documents.join(F.broadcast(spark.createDataFrame(before, "doc_id long, stretch long")), "doc_id")
    both = placed.withColumn("borrowed", F.lit(False)).unionByName(borrowed.withColumn("borrowed", F.lit(True)))
    return both.repartition(count, "stretch").sortWithinPartitions("stretch", "borrowed", "doc_id", "text")


def fingerprint_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and of edited ones whose second half comes from the next document.

    The last floor(n / 2) of a text's n characters give way to the first as many (or all) of the
    next document by `doc_id`; the last is followed by the first. Returns `doc_id`, `n_chars`,
    `edited_sha256`, `fingerprint`, `edited_fingerprint`, `near_edited` and `near_next` (the likeness
    to the edited text and to the next document), and `anchor_starts`. Null texts are empty; a null id
    comes before all others, and rows with one id follow each other by text."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "anchor_starts"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.int64())]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for stretch, doc, text, borrowed in zip(*(batch[c].to_pylist() for c in ("stretch", "doc_id", "text", "borrowed")), strict=True):
                own = fingerprint(text)
                if held and held[0] == stretch:
                    _, before, start, (mark, starts) = held
                    half = len(start) // 2
                    edited = start[: len(start) - half] + text[:half]
                    changed = fingerprint(edited)[0]
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    rows.append((None if before == NULL_ID else before, len(start), digest, mark, changed, likeness(mark, changed), likeness(mark, own[0]), starts))
                held = None if borrowed else (stretch, doc, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, anchor_starts array<long>"
    return followed(documents).mapInArrow(compare, kinds)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprints of `documents` and how well they hold when half of a text changes."""
    return fingerprint_with_edits(read_table(spark, folder, "documents"))
