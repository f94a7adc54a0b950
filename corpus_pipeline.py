"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all that the stages before it kept. `docs` has the
columns of `documents`, and so has every result but the last; `folder` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.llm.byte_pairs import tokenizer_definition
from farebook.llm.line_labels import label_lines, line_model
from farebook.llm.near_dedup import near_duplicate_groups
from farebook.llm.packing import pack_documents, piece_digests
from farebook.llm.quality_classifier import quality_rules, score_quality
from farebook.llm.suffix_dedup import remove_repeated_spans
from farebook.sources.tables import drop_materialized, materialize, read_table


def well_rated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    rules = quality_rules(docs, read_table(spark, folder, "labels"))
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return score_quality(rows, rules, carry=("document",)).where("predicted = 1").select("document.*")


def mostly_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the line labels and base rules.

    The line model learns from all labelled `documents`; among those still here, hardly any are
    badly rated."""
    model = line_model(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return label_lines(rows, model, carry=("document",)).where("kept").select("document.*")


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` with a `row_key` that no two rows share: the `doc_id`, if none is missing or repeated.

    Otherwise the rows are numbered and written once, so that the numbers stay."""
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("row_key", F.col("doc_id").cast("long"))
    return materialize(spark, docs.withColumn("row_key", F.monotonically_increasing_id()), "numbered-documents")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies, whether or not its id is missing or repeated."""
    rows = with_row_keys(spark, docs)
    groups = near_duplicate_groups(rows.select(F.col("row_key").alias("doc_id"), "text"))
    gone = groups.where("not kept").select(F.col("doc_id").alias("row_key"))
    return rows.join(gone, "row_key", "left_anti").select(docs.columns)


def without_repeated_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the byte strings that stand earlier, also where nothing is left of them.

    Every row stays, also with a missing or repeated id."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    rows = with_row_keys(spark, docs).select(F.col("row_key").alias("doc_id"), "text", others)
    cleaned = remove_repeated_spans(rows, carry=("others",)).select("text", "others.*")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences, one row for each piece."""
    return piece_digests(pack_documents(docs, tokenizer_definition()))


STAGES = [
    ("quality classifier", well_rated),
    ("quality rules", mostly_content),
    ("near duplicates", one_of_each_group),
    ("repeated spans", without_repeated_spans),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `documents`, each result written to shared storage and read again.

    The result of a stage is deleted once the next one is written. An empty table gives no pieces."""
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES):
        result = materialize(spark, stage(spark, docs, folder), name.replace(" ", "-"))
        if number:
            drop_materialized(spark, docs)
        docs = result
    return docs
