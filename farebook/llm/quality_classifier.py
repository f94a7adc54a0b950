"""Score the quality of texts with a sparse ensemble of rules.

Small trees are grown on statistics of labelled texts. Every path from a root to a node is a rule,
a conjunction of comparisons; a logistic regression with an absolute penalty gives most rules no
weight. What is left becomes one column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.llm.labelled import in_fold, labelled_sample
from farebook.llm.sequences import texts
from farebook.llm.statistics import counts
from farebook.sources.tables import read_table

STATISTICS = ["words", "word_length", "symbols", "dup_lines", "repeat_words", "line_length", "distinct", "digits", "capitals", "stops"]
#: One comparison: the statistic, its bound, and whether it must be at most the bound.
Comparison = tuple[int, float, bool]


def _statistics(text: np.ndarray) -> list[float]:
    c = counts(text)
    words, chars, lines = max(c.n_words, 1), max(c.word_chars, 1), max(c.n_lines, 1)
    # the share of different words falls with length, so it is taken relative to what is usual
    variety = c.n_distinct / words**0.8
    shares = (c.n_symbols / chars, c.n_dup_lines / lines, c.n_repeat_words / words, c.n_words / lines, variety, c.n_digits / chars, c.n_capitals / chars, c.n_stops / words)
    return [float(c.n_words), c.word_chars / words, *shares]


def with_statistics(documents: DataFrame, *columns: str) -> DataFrame:
    """The given columns and `statistics`, an array in the order of `STATISTICS`, of whole texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([_statistics(text) for text in texts(batch["text"])], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), found], names=[*columns, "statistics"])

    kinds = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in columns)
    return documents.select(*columns, "text").mapInArrow(measure, f"{kinds}, statistics array<double>")


@dataclass
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum and the intercept."""

    rules: list[tuple[tuple[Comparison, ...], float]]
    intercept: float

    def score(self, statistics: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, statistics), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Comparison, ...], statistics: Column) -> Column:
    return reduce(and_, ((statistics[at] <= bound) if below else (statistics[at] > bound) for at, bound, below in rule))


def tree_rules(node, above: tuple[Comparison, ...] = ()) -> Iterator[tuple[Comparison, ...]]:
    """The paths from a fitted tree's root to all of its other nodes."""
    if above:
        yield above
    if node.subtreeDepth():
        split = node.split()
        for child, below in ((node.leftChild(), True), (node.rightChild(), False)):
            yield from tree_rules(child, (*above, (split.featureIndex(), split.threshold(), below)))


def fit_rules(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit an ensemble to rows of `statistics` and `quality` (0 or 1).

    Where labels are of one kind or too few for a tree, every text scores the smoothed share of ones."""
    found = dict(sample.groupBy("quality").count().collect())
    ones, total = found.get(1, 0), sum(found.values())
    plain = RuleEnsemble([], float(np.log((ones + 1) / (total - ones + 1))))
    if len(found) < 2:
        return plain
    rows = sample.select(array_to_vector("statistics").alias("features"), "statistics", F.col("quality").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3, minInstancesPerNode=5).fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree._java_obj.rootNode())})
    if not rules:
        return plain
    fired = F.array(*(holds(rule, F.col("statistics")).cast("double") for rule in rules))
    weights = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False).fit(rows.select(array_to_vector(fired).alias("features"), "label"))
    return RuleEnsemble([(rule, float(w)) for rule, w in zip(rules, weights.coefficients, strict=True) if w], float(weights.intercept))


def quality_rules(documents: DataFrame, labels: DataFrame, rows: int = 10_000) -> RuleEnsemble:
    """An ensemble fitted to up to `rows` labelled documents, without those of the held-out fold."""
    sample = labelled_sample(documents, labels, in_fold(F.col("doc_id"), 4, 2), rows)
    return fit_rules(with_statistics(sample, "quality").persist())


def score_quality(documents: DataFrame, rules: RuleEnsemble, threshold: float = 0.7, carry: tuple[str, ...] = ()) -> DataFrame:
    """`doc_id`, `held_out`, `score` and `predicted` (1 from `threshold` on) for every row.

    Rows are scored one by one, also with repeated or null ids; null texts count as empty. Columns
    named in `carry` are handed through."""
    measured = with_statistics(documents, "doc_id", *carry)
    scored = measured.select("doc_id", *carry, in_fold(F.col("doc_id"), 4, 2).alias("held_out"), rules.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of `documents`, learnt from `labels`."""
    documents = read_table(spark, folder, "documents")
    return score_quality(documents, quality_rules(documents, read_table(spark, folder, "labels")))
