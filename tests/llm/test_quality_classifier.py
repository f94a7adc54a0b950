import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from farebook.llm.quality_classifier import document_quality, fit_rules, quality_rules, score_quality
from farebook.llm.statistics import counts
from farebook.sources.tables import read_table
from tests.conftest import data_dir

# made-up texts with repeats, symbols, scripts and odd white space
TEXTS = ["", " \n\n ", "one", "a b c a b c", "x x x x", "same line\nother\nsame line\n same line\n\n\nsame line", "é#é ** <b>\x0b的 的\r\n1 2", "A. B! C?\n" * 50]


def test_counts_equal_plain_ones():
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        got = counts(np.frombuffer(text.encode(), np.uint8))
        assert got[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (got.n_lines, got.n_distinct) == (len(lines), len(set(words)))


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    scored = document_quality(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
    right = scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).collect()
    assert len(right) == 2 and all(share > 0.95 for _, share in right), right


def test_odd_rows_and_labels(spark):
    rows = [(1, "a text", "x"), (1, "a text", "x"), (None, None, "x"), (2, "", "x"), (3, "w " * 100_000, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    for labels in ([], [(1, 1), (None, 0), (2, None)], [(1, 1), (2, 0), (2, 0)]):
        rules = quality_rules(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
        got = score_quality(documents, rules).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert score_quality(documents.limit(0), rules).count() == 0


def test_a_planted_rule_is_found(spark):
    rows = [([float(i % 10), float(i % 7), *[0.0] * 8], int(i % 10 > 4 and i % 7 > 2)) for i in range(700)]
    sample = spark.createDataFrame(rows, "statistics array<double>, quality int")
    scored = sample.select("quality", fit_rules(sample).score(F.col("statistics")).alias("score"))
    assert scored.where((F.col("score") > 0.5).cast("int") != F.col("quality")).count() == 0
