"""Mark each line of a text as content or boilerplate, and keep texts that are mostly content.

A linear-chain conditional random field scores a line by how it looks and by its neighbours' labels;
Viterbi decoding finds the best labels for all lines of a text at once. It is trained on sequences
spliced from stretches of lines of well and badly rated documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.llm.labelled import in_fold, labelled_sample
from farebook.llm.sequences import Names, texts, word_bounds, word_items
from farebook.llm.statistics import SYMBOLS, counts, line_bounds
from farebook.sources.tables import read_table

FEATURES = 8
#: Lines taken from each training text, and the length of a training sequence.
STRETCH, LENGTH = 12, 36


def line_features(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line that holds a word, and the lines' numbers of words."""
    starts, ends = line_bounds(text)
    first, last = word_bounds(text)
    words = word_items(text, first, last)
    before = np.searchsorted(first, starts), np.searchsorted(first, ends)
    n_words = before[1] - before[0]
    if not len(starts):
        return np.empty((0, FEATURES)), n_words

    def count(mask: np.ndarray, bounds: tuple[np.ndarray, np.ndarray] = (starts, ends)) -> np.ndarray:
        sums = np.append(0, np.cumsum(mask))
        return sums[bounds[1]] - sums[bounds[0]]

    twice = np.zeros(len(words), bool)
    if len(words) >= 3:
        _, which, times = np.unique(Names(words).windows(3), return_inverse=True, return_counts=True)
        for k in range(3):
            twice[k : len(which) + k] |= times[which] > 1
    _, at = np.unique(word_items(text, starts, ends), return_index=True)
    repeated = np.ones(len(starts))
    repeated[at] = 0
    size = np.maximum(ends - starts, 1)
    columns = [
        np.log1p(n_words),
        size / n_words / 10,
        np.sqrt(count(SYMBOLS[text]) / size),
        np.sqrt(count((text >= 0x30) & (text <= 0x39)) / size),
        np.sqrt(count((text >= 0x41) & (text <= 0x5A)) / size),
        np.isin(text[ends - 1], list(b".!?")),
        repeated,
        count(twice, before) / n_words,
    ]
    return np.column_stack(columns).astype(np.float64), n_words


@dataclass
class LineModel:
    """`weights` score a line as content against boilerplate, the last being the constant;
    `steps[a, b]` scores label b (1 for content) after label a."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.centre) / self.scale) @ self.weights[:-1] + self.weights[-1]

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best labels of one text's lines (Viterbi); content where both are as good."""
        (aa, ab), (ba, bb) = self.steps.tolist()
        junk, content, came = 0.0, 0.0, []
        for k, score in enumerate(self.scores(features).tolist()):
            if k:
                from_junk = junk + aa > content + ba, junk + ab > content + bb
                junk, content = max(junk + aa, content + ba), max(junk + ab, content + bb)
                came.append(from_junk)
            content += score
        labels = [content >= junk]
        for from_junk in reversed(came):
            labels.append(not from_junk[labels[-1]])
        return np.array(labels[::-1][: len(features)], bool)


def spliced_sequences(stretches: list[tuple[np.ndarray, int]], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of `LENGTH` lines with their labels, put together from labelled stretches."""
    order = np.random.default_rng(seed).permutation(np.repeat(np.arange(len(stretches)), 2))
    lines = np.concatenate([stretches[i][0] for i in order])
    labels = np.concatenate([np.full(len(stretches[i][0]), stretches[i][1]) for i in order])
    whole = max(len(lines) // LENGTH, 1)
    size = min(LENGTH, len(lines))
    return lines[: whole * size].reshape(whole, size, -1), labels[: whole * size].reshape(whole, size)


def fit_lines(stretches: list[tuple[np.ndarray, int]], rounds: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """Fit by gradient ascent on the likelihood of the labels. Without both labels, every line is
    taken for content."""
    stretches = [s for s in stretches if len(s[0])]
    model = LineModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES + 1), np.zeros((2, 2)))
    if len({label for _, label in stretches}) < 2:
        return model
    lines, labels = spliced_sequences(stretches)
    model.centre, model.scale = lines.mean(axis=(0, 1)), lines.std(axis=(0, 1)) + 1e-6
    x = np.concatenate([(lines - model.centre) / model.scale, np.ones((*labels.shape, 1))], axis=2)
    seen = np.array([[np.mean((labels[:, :-1] == a) & (labels[:, 1:] == b)) for b in (0, 1)] for a in (0, 1)])
    speed_w, speed_s = np.zeros(FEATURES + 1), np.zeros((2, 2))
    for _ in range(rounds):
        score = np.stack([np.zeros(labels.shape), x @ model.weights], axis=2)
        ahead, behind = score.copy(), np.zeros(score.shape)
        for k in range(1, labels.shape[1]):
            ahead[:, k] += np.logaddexp.reduce(ahead[:, k - 1, :, None] + model.steps, axis=1)
            back = labels.shape[1] - 1 - k
            behind[:, back] = np.logaddexp.reduce(model.steps + (score + behind)[:, back + 1, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        content = np.exp(ahead + behind - total[:, None, None])[..., 1]
        pairs = np.exp(ahead[:, :-1, :, None] + model.steps + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        speed_w = 0.8 * speed_w + np.einsum("nk,nkf->f", labels - content, x) / labels.size - penalty * model.weights
        speed_s = 0.8 * speed_s + seen - pairs.mean(axis=(0, 1)) - penalty * model.steps
        model.weights, model.steps = model.weights + rate * speed_w, model.steps + rate * speed_s
    return model


def line_model(documents: DataFrame, labels: DataFrame, rows: int = 4_000) -> LineModel:
    """A model fitted to a few lines of each of up to `rows` labelled documents, without the
    held-out fold."""

    def stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in texts(batch["text"]):
                features = line_features(text)[0]
                at = len(text) % max(1, len(features) - STRETCH)
                found.append(features[at : at + STRETCH].ravel())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch["quality"]], names=["lines", "quality"])

    kind = labels.schema["quality"].dataType.simpleString()
    sample = labelled_sample(documents, labels, in_fold(F.col("doc_id"), 4, 2), rows).mapInArrow(stretch, f"lines array<double>, quality {kind}")
    found = [(np.array(r["lines"]).reshape(-1, FEATURES), int(r["quality"])) for r in sample.collect()]
    return fit_lines(sorted(found, key=lambda s: (s[1], s[0].tobytes())))


def label_lines(documents: DataFrame, model: LineModel, least_content: float = 0.5, carry: tuple[str, ...] = ()) -> DataFrame:
    """Counts, line labels and the verdict for every row.

    Returns `doc_id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` (see
    `statistics.Counts`), `base_failed` (under 50 words, or over half of them repeated), `kept`,
    `content_share` (the share of words in content lines) and `content`, a label for each line that
    holds a word. A text is kept if it has at least `least_content` of content and passes the base
    rules. Null texts count as empty and fail; rows are judged one by one, whatever their ids. Columns named in `carry` are handed through."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share", "content"]
    passed = ["doc_id", *carry]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, shares, labels = [], [], []
            for text in texts(batch["text"]):
                base.append(counts(text)[:5])
                features, n_words = line_features(text)
                content = model.decode(features)
                labels.append(content)
                shares.append(float(n_words[content].sum() / max(n_words.sum(), 1)))
            columns = [pa.array(c, pa.int64()) for c in np.array(base, np.int64).reshape(-1, 5).T]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in passed), *columns, pa.array(shares, pa.float64()), pa.array(labels, pa.list_(pa.bool_()))], names=[*passed, *names])

    kinds = ", ".join([f"{c} {documents.schema[c].dataType.simpleString()}" for c in passed] + [f"{name} long" for name in names[:5]])
    labelled = documents.select(*passed, "text").mapInArrow(label, f"{kinds}, content_share double, content array<boolean>")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return labelled.select(*passed, *names[:5], failed.alias("base_failed"), (~failed & (F.col("content_share") >= least_content)).alias("kept"), *names[5:])


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which of `documents` the line labels keep, learnt from `labels`."""
    documents = read_table(spark, folder, "documents")
    return label_lines(documents, line_model(documents, read_table(spark, folder, "labels")))
