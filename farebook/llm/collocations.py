"""Mine phrases that stand together more often than their parts would by chance.

Occurrences are kept as relations sorted by piece and position and written to the shared state folder:
one row for each document, its words in order, with a gap wherever a piece ends. Each round reads the
relation of the round before and joins every phrase with the word at the position after it. It counts
the joined phrases per language and keeps the occurrences of frequent ones as the next relation.

Frequent phrases reach the tasks as a filter of fixed size. It may let some rare phrases through, which
the exact count then drops, so it changes the work but never the result, however many phrases there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebook.sources.tables import drop_materialized, materialize, read_table

#: Stands between pieces; pieces are split there, so no word holds it.
GAP = "."
ENDS_PIECE = ".,;:!?\n\v\f\r"
#: The filter of frequent phrases has 2 to this power bits (8 MB).
FILTER_BITS = 26
#: Texts worked on together take up to this many bytes, or are a single one.
PART = 4 << 20
OCCURRENCES = "lang string, words array<string>"
COUNTS = "lang string, phrase string, n long"

_plain = np.arange(256, dtype=np.uint8)
_plain[ord("A") : ord("Z") + 1] += 32
_plain[[ord(c) for c in ENDS_PIECE]] = ord(GAP)


def _split(texts: pa.Array) -> pa.Array:
    """The words of each text, with A-Z as a-z and a gap (or an empty word) wherever a piece ends."""
    plain = _plain[np.frombuffer(texts.buffers()[2] or b"", np.uint8)]
    texts = pa.StringArray.from_buffers(len(texts), texts.buffers()[1], pa.py_buffer(plain), None, 0, texts.offset)
    ended = pc.binary_join_element_wise(texts, GAP, "")
    return pc.ascii_split_whitespace(pc.replace_substring(ended, GAP, f" {GAP} "))


def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.ListArray]]:
    """Words in order, one list for each document, language by language and in parts of bounded size.

    They are those of a stored relation, or else are split from `text`."""
    for batch in batches:
        stored = "words" in batch.schema.names
        sizes = 8 * pc.list_value_length(batch["words"]).to_numpy() if stored else pc.binary_length(batch["text"]).to_numpy()
        part = np.cumsum(sizes) // PART
        for lang in batch["lang"].unique().to_pylist():
            mine = pc.equal(batch["lang"], lang).to_numpy(zero_copy_only=False)
            for number in np.unique(part[mine]):
                rows = batch.filter(pa.array(mine & (part == number)))
                yield lang, rows["words"] if stored else _split(rows["text"])


def phrases(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Where a phrase of `length` words starts, its number, and the text of each number.

    A phrase one word longer joins the phrase at a position with the word that follows it. The last of
    `words` must be a gap."""
    coded = words.dictionary_encode()
    texts = coded.dictionary
    word = coded.indices.to_numpy().astype(np.int64)
    word[pc.is_in(texts, pa.array([GAP, ""])).to_numpy(zero_copy_only=False)[word]] = -1
    start = np.flatnonzero(word >= 0)
    number = word[start]
    for size in range(1, length):
        follows = word[start + size] >= 0
        start, number = start[follows], number[follows]
        number, joined = pd.factorize(number * len(coded.dictionary) + word[start + size])
        left, right = np.divmod(joined, len(coded.dictionary))
        texts = pc.binary_join_element_wise(texts.take(pa.array(left)), coded.dictionary.take(pa.array(right)), " ")
    return start, number, texts


def count_phrases(rows: DataFrame, length: int) -> DataFrame:
    """How often each phrase of `length` words occurs in each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in occurrences(batches):
            _, number, texts = phrases(words.flatten(), length)
            n = np.bincount(number, minlength=len(texts))
            found = pa.array(np.flatnonzero(n))
            yield pa.record_batch([pa.repeat(lang, len(found)), texts.take(found), pa.array(n[n > 0])], ["lang", "phrase", "n"])

    return rows.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _places(lang: str, texts: pa.Array) -> np.ndarray:
    """The bit that stands for each phrase in the filter."""
    names = pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)
    of_lang = pd.util.hash_array(np.array([lang], object))[0]
    return ((names ^ of_lang) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def phrase_filter(frequent: DataFrame) -> np.ndarray:
    """A bit for each frequent phrase, set in words of 64. Its size does not depend on their number."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                place = _places(lang, batch.filter(pc.equal(batch["lang"], lang))["phrase"])
                bit = (np.uint64(1) << (place & 63).astype(np.uint64)).view(np.int64)
                yield pa.record_batch([pa.array(place >> 6), pa.array(bit)], ["word", "bits"])

    found = frequent.select("lang", "phrase").mapInArrow(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table


def keep_frequent(spark: SparkSession, rows: DataFrame, length: int, frequent: DataFrame) -> DataFrame:
    """The occurrences without words that stand in no frequent phrase of `length` words.

    Where the phrases at two neighbouring positions are both frequent, their words stay in a row; a gap
    takes the place of anything else. So each longer phrase that may be frequent occurs as before."""
    table = spark.sparkContext.broadcast(phrase_filter(frequent))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, lists in occurrences(batches):
            words = lists.flatten()
            start, number, texts = phrases(words, length)
            place = _places(lang, texts)
            start = start[(table.value[place >> 6] >> (place & 63) & 1).astype(bool)[number]]
            if not len(start):
                continue
            last = np.diff(start, append=len(words) + 1) != 1
            taken = np.where(last, length + 1, 1)
            before = np.cumsum(taken) - taken
            place = np.repeat(start - before, taken) + np.arange(taken.sum())
            place[(before + taken - 1)[last]] = len(words) - 1
            row = np.searchsorted(np.cumsum(pc.list_value_length(lists).to_numpy()), start, "right")
            sizes = np.bincount(row, weights=taken).astype(np.int32)
            offsets = np.concatenate([[0], np.cumsum(sizes[sizes > 0])]).astype(np.int32)
            kept = pa.ListArray.from_arrays(pa.array(offsets), words.take(pa.array(place)))
            yield pa.record_batch([pa.repeat(lang, len(kept)), kept], ["lang", "words"])

    return rows.mapInArrow(keep, OCCURRENCES)


def best_cuts(found: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of several words with the cut that scores lowest: `a`, `l`, `r`, `n` and `score`."""
    whole = lambda column: F.col(column).cast("decimal(38,0)")
    cuts = (
        found.where("size > 1")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("rest", F.expr("substr(phrase, length(first) + 2)"))
        .withColumnRenamed("n", "a")
    )
    scored = (
        cuts.join(found.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(found.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
        .withColumn("product", F.lit(1000).cast("decimal(38,0)") * whole("a") * whole("n"))
        .withColumn("score", F.expr("product div (cast(l AS decimal(38,0)) * cast(r AS decimal(38,0)))"))
    )
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def mine_collocations(spark: SparkSession, documents: DataFrame, fewest: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Pieces end at `.,;:!?` and line ends, words at spaces and tabs; A-Z count as a-z. Phrases of 2 to
    `longest` words that occur `fewest` times or more are scored by how much more often they occur (`a`)
    than their two parts (`l`, `r`) would side by side among `n` words, in thousandths, at the cut where
    that is least. A phrase that always stands within one longer phrase is left out.

    Each row counts, also with a null or repeated id. A null text is empty, a null language `und`. Equal
    scores go by `a`, then by the phrase's bytes. Without rows, or with rare phrases only, nothing is
    returned."""
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = materialize(spark, count_phrases(rows, 1), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    levels = [counts.where(F.col("n") >= fewest).withColumn("size", F.lit(1))]
    for length in range(2, longest + 1):
        kept = materialize(spark, keep_frequent(spark, rows, length - 1, levels[-1]), "phrase-occurrences")
        if length > 2:
            drop_materialized(spark, rows)
        rows = kept
        frequent = count_phrases(rows, length).where(F.col("n") >= fewest).withColumn("size", F.lit(length))
        levels.append(materialize(spark, frequent, "frequent-phrases"))
    drop_materialized(spark, rows)

    found = reduce(DataFrame.unionByName, levels)
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substr(phrase, length(substring_index(phrase, ' ', 1)) + 2)"))
    within = found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("a")).distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        best_cuts(found, totals)
        .join(within, ["lang", "phrase", "a"], "left_anti")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of all `documents`."""
    return mine_collocations(spark, read_table(spark, folder, "documents"))
