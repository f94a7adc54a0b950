from pyspark.sql import functions as F

import corpus_pipeline
from farebook.llm.labelled import in_fold
from farebook.sources.tables import read_table
from tests.conftest import data_dir


def test_stages_keep_columns_and_clean_documents(spark):
    folder = data_dir("sf0.01")
    docs = read_table(spark, folder, "documents")
    # a document without an id and one with a clashing column are made up for the test
    extra = spark.createDataFrame([(None, "word " * 9, None, None, None)], docs.schema)
    docs = docs.unionByName(extra).withColumn("statistics", docs["source"])
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).persist()
        assert after.columns == docs.columns
        assert before * 0.5 < after.count() <= before, name
        docs, before = after, after.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_line_labels_learn_from_documents_that_are_gone(spark):
    folder = data_dir("sf0.1")
    labels = read_table(spark, folder, "labels").where("quality = 0")
    docs = read_table(spark, folder, "documents")
    bad = docs.where(in_fold(F.col("doc_id"), 4, 2) & (F.size(F.split("text", r"\s+")) > 60)).join(labels, "doc_id", "left_semi")
    assert corpus_pipeline.mostly_content(spark, bad, folder).count() < 0.1 * bad.count()


def test_rows_with_missing_or_repeated_ids_are_deduplicated_like_others(spark):
    folder = data_dir("sf0.001")
    schema = read_table(spark, folder, "documents").schema
    # made-up texts: a copy under another, a missing and a repeated id, and a passage that repeats
    one, two = ("".join(f"{word} number {i}, " for i in range(60)) for word in ("first", "second"))
    rows = [(1, one), (None, one), (1, two), (2, two), (None, two + "".join(f"more {i} after it " for i in range(60))), (None, None), (3, "")]
    docs = spark.createDataFrame([(i, text, "en", None, len(text or "")) for i, text in rows], schema)
    left = corpus_pipeline.one_of_each_group(spark, docs, folder)
    assert sorted((r.text or "")[:6] for r in left.collect()) == ["", "", "first ", "second", "second"]
    cleaned = corpus_pipeline.without_repeated_spans(spark, left, folder).collect()
    assert len(cleaned) == 5 and sum((r.text or "").count("second number 7,") for r in cleaned) == 1
    assert all(r.n_chars == len(r.text) for r in cleaned)


def test_run_packs_what_the_stages_keep(spark):
    pieces = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert pieces.columns[:2] == ["doc_id", "start"] and pieces.count() > 0
