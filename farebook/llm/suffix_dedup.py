"""Remove byte strings that already stand earlier in the collection.

The suffixes of all texts are dealt into buckets and sorted bucket by bucket, each to the depth at
which repeats count. A cover sample keeps the sort short: the strings that start at every eighth
byte are ranked once, so two suffixes that agree in their first bytes are told apart by one rank
instead of by their next hundred bytes.

Only suffixes that can repeat get that far. Each window of `width` bytes belongs to an anchor that
its own bytes choose (`sequences.anchored_runs`). Runs of windows that stand elsewhere as a whole,
or whose anchor stands nowhere else, are decided from their names alone. The suffixes of the others
share buckets with those of the same anchor. They lie in the bucket with their anchors at multiples
of the cover's period, so equal suffixes meet the cover after equally many bytes. A common anchor is
dealt over many buckets, and what is left in each is compared once more over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebook.llm.anchored import one_row_per_id, resolve_runs, whole_spans, window_runs, with_null_id
from farebook.llm.sequences import byte_items, covered
from farebook.sources.tables import read_table

#: Bytes between two starts of the cover sample; a suffix is compared by so many bytes directly.
PERIOD = 8


def repeats_in_bucket(pieces: list[bytes], leads: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Mark the windows whose `width` bytes equal those of a window before them.

    Piece i holds `windows[i]` windows in a row; its anchor lies `leads[i]` bytes after its start.
    The mask has the windows of all pieces in their order. Sorting uses three numbers for each
    suffix: its first eight bytes, the rank of the string at its first cover position together with
    the distance to there, and the last eight of its `width` bytes.
    """
    pads = (-leads) % PERIOD
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    slots = -(-(pads + sizes) // PERIOD) * PERIOD
    text = np.frombuffer(b"".join(bytes(p) + piece + bytes(s - p - n) for piece, p, s, n in zip(pieces, pads, slots, sizes, strict=True)) + bytes(width + PERIOD), np.uint8)
    bases = np.cumsum(slots) - slots + pads
    starts = np.repeat(bases - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())

    depth = width - PERIOD + 1
    cover = np.lib.stride_tricks.sliding_window_view(text, depth)[::PERIOD]
    ranks = np.unique(np.ascontiguousarray(cover).view(f"V{depth}").ravel(), return_inverse=True)[1]
    eight = np.zeros(len(text) - 7, np.uint64)
    for k in range(8):
        eight = (eight << np.uint64(8)) | text[k : len(text) - 7 + k]

    keys = eight[starts], ranks[-(-starts // PERIOD)] * PERIOD + starts % PERIOD, eight[starts + width - 8]
    order = np.lexsort(keys[::-1])
    equal = np.ones(max(len(order) - 1, 0), bool)
    for key in keys:
        equal &= key[order[1:]] == key[order[:-1]]
    repeated = np.zeros(len(starts), bool)
    repeated[order[1:]] = equal
    return repeated


def _suffix_pieces(documents: DataFrame, runs: DataFrame, width: int, buckets: int, split_above: int) -> DataFrame:
    """The bytes under each open run, with its bucket.

    The runs of an anchor with over `split_above` rivals are `common`: they are dealt over so many
    buckets that about `split_above` of them share one, however large the collection is."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, value, own in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"].to_pylist(), strict=True):
                text = value.as_buffer().to_pybytes()
                for run in own:
                    if run["repeated"]:
                        continue
                    start, windows, shares = run["start"], run["windows"], -(-run["rivals"] // split_above)
                    bucket = hash((run["anchor"], hash((key, start)) % shares)) % buckets
                    rows.append((bucket, key, start, windows, run["lead"], shares > 1, text[start : start + windows + width - 1]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()), strict=True)], names=["bucket", "doc_id", "start", "windows", "lead", "common", "piece"])

    return (
        documents.join(runs, "doc_id")
        .select("doc_id", "text", "runs")
        .mapInArrow(cut, "bucket long, doc_id long, start int, windows int, lead int, common boolean, piece binary")
    )


def repeated_spans(documents: DataFrame, width: int = 100, gram: int = 32, split_above: int = 5_000) -> DataFrame:
    """Where strings of `width` bytes stand that also start earlier.

    Takes one row per `doc_id` with its `text`; earlier means in a document with a smaller id, or
    before in the same one. Returns `doc_id` and `spans`, an array of (start, end) in bytes whose
    union is all that such strings cover. Texts shorter than `width`, empty and null texts have
    none."""
    spark = documents.sparkSession
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = resolve_runs(window_runs(documents, byte_items, width, gram, within=True), within=True)

    def sort_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        windows, leads, starts = (table[c].to_numpy().astype(np.int64) for c in ("windows", "lead", "start"))
        pieces = table["piece"].to_pylist()
        repeated = repeats_in_bucket(pieces, leads, windows, width)
        row = np.repeat(np.arange(len(windows)), windows)
        at = np.repeat(starts - (np.cumsum(windows) - windows), windows) + np.arange(len(row))
        edge = np.ones(len(row) + 1, bool)
        edge[1:-1] = (row[1:] != row[:-1]) | (repeated[1:] != repeated[:-1])
        edges = np.flatnonzero(edge)
        first, last = edges[:-1], edges[1:] - 1
        first, last = first[repeated[first]], last[repeated[first]]
        unsettled = np.flatnonzero(~repeated & table["common"].to_numpy()[row])
        offsets = at[unsettled] - starts[row[unsettled]]
        copies = [pieces[i][k : k + width] for i, k in zip(row[unsettled].tolist(), offsets.tolist(), strict=True)]
        first, last = np.append(first, unsettled), np.append(last, unsettled)
        return pa.table({"doc_id": table["doc_id"].take(pa.array(row[first])), "start": pa.array(at[first].astype(np.int32)), "end": pa.array((at[last] + width).astype(np.int32)), "window": pa.array([None] * (len(first) - len(copies)) + copies, pa.binary())})

    pieces = _suffix_pieces(documents, runs, width, buckets, split_above)
    in_buckets = pieces.groupBy("bucket").applyInArrow(sort_bucket, "doc_id long, start int, end int, window binary")
    # Rows with a window are the first copies of their bucket; those without one are repeats already.
    settled = F.col("window").isNull()
    copies = Window.partitionBy("window", F.when(settled, F.col("doc_id"))).orderBy("doc_id", "start")
    in_buckets = in_buckets.withColumn("repeated", settled | (F.row_number().over(copies) > 1)).where("repeated")
    in_buckets = in_buckets.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("others"))
    return runs.join(in_buckets, "doc_id", "left").select(
        "doc_id", F.concat(whole_spans(width), F.coalesce("others", F.array())).alias("spans")
    )


def remove_repeated_spans(documents: DataFrame, width: int = 100, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each document without the bytes that strings of `width` bytes repeat from earlier ones.

    Returns one row per `doc_id` (see `anchored.one_row_per_id`): `doc_id`, `n_bytes` of the whole
    text, `kept` (the bytes left), `text` (the same without the rest of characters that were cut),
    `removed` (maximal removed runs as an array of start and end), and the columns `carry` as they are. Null texts
    count as empty, and an empty table gives none."""
    documents = one_row_per_id(documents, carry)
    spans = repeated_spans(documents, width)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, removed = [], [], []
            for value, own in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
                text = np.frombuffer(value.as_buffer() if value.is_valid and len(value.as_buffer()) else b"", np.uint8)
                gone = covered([(s["start"], s["end"]) for s in own or ()], len(text))
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                sizes.append(len(text))
                kept.append(text[~gone].tobytes())
                removed.append([{"start": s, "end": e} for s, e in edges.tolist()])
            left = pa.array([raw.decode(errors="ignore") for raw in kept], pa.string())
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), left, pa.array(removed, spans_type)]
            yield pa.RecordBatch.from_arrays(columns + [batch[c] for c in carry], names=["doc_id", "n_bytes", "kept", "text", "removed", *carry])

    joined = documents.join(spans, "doc_id", "left").select("doc_id", "text", "spans", *carry)
    carried = "".join(f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in carry)
    return with_null_id(joined.mapInArrow(remove, "doc_id long, n_bytes long, kept binary, text string, removed array<struct<start: long, end: long>>" + carried))


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What `remove_repeated_spans` leaves of each of `documents`, as counts and a digest."""
    cleaned = remove_repeated_spans(read_table(spark, folder, "documents"))
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, length: total + length).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
