from itertools import product

import numpy as np
from pyspark.sql import functions as F

from farebook.llm.line_labels import FEATURES, LineModel, document_line_quality, label_lines, line_model
from farebook.sources.tables import read_table
from tests.conftest import data_dir


def test_decoding_finds_the_best_labels():
    random = np.random.default_rng(4)
    for length in (0, 1, 2, 7):
        model = LineModel(np.zeros(FEATURES), np.ones(FEATURES), random.normal(size=FEATURES + 1), random.normal(size=(2, 2)))
        features = random.normal(size=(length, FEATURES))
        scores = model.scores(features)
        value = lambda labels: sum(s for s, y in zip(scores, labels, strict=True) if y) + sum(model.steps[a, b] for a, b in zip(labels, labels[1:], strict=False))
        assert tuple(model.decode(features)) == max(product((0, 1), repeat=length), key=value)


def test_keeps_well_rated_held_out_documents(spark):
    folder = data_dir("sf0.1")
    judged = document_line_quality(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    judged = judged.where((F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2) & ~F.col("base_failed"))
    kept = dict(judged.groupBy("quality").agg(F.avg(F.col("kept").cast("double"))).collect())
    assert kept[1] > 0.97 and kept.get(0, 0) < 0.1, kept


def test_odd_rows(spark):
    rows = [(1, None, "x"), (None, "", "x"), (2, "\n \n", "x"), (2, "word " * 60, "x"), (3, "\n".join(f"line {i} of {i} others" for i in range(30_000)), None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    model = line_model(documents, spark.createDataFrame([], "doc_id long, quality int"))
    got = label_lines(documents, model).collect()
    assert sorted((r.n_words, r.base_failed, r.kept, len(r.content)) for r in got) == [(0, True, False, 0)] * 3 + [(60, True, False, 1), (150_000, False, True, 30_000)]
    assert label_lines(documents.limit(0), model).count() == 0
