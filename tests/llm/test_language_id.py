from pyspark.sql import functions as F

from farebook.llm.language_id import document_languages, identify_languages, language_network
from farebook.sources.tables import read_table
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    judged = document_languages(spark, folder).where("held_out").join(read_table(spark, folder, "documents").where("lang is not null"), "doc_id")
    right = dict(judged.groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).collect())
    assert len(right) == 4 and min(right.values()) > 0.95, right


def test_odd_rows(spark):
    rows = [(1, "some text", None), (None, None, "en"), (2, "", "en"), (2, "12 !?", "en"), (3, "é", None), (4, "long text " * 50_000, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for known in (documents, documents.fillna("en", "lang")):
        network = language_network(known)
        got = identify_languages(documents, network).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        assert [r.lang_pred for r in got if r.doc_id in (None, 2)] == ["und"] * 3
    assert {r.lang_pred for r in got if r.doc_id in (1, 3, 4)} == {"en"}
    assert identify_languages(documents.limit(0), network).count() == 0
