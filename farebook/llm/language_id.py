"""Tell the language of a text with a small convolutional network over its bytes.

Filters of several widths slide over windows of fixed length; each keeps its strongest response, and
a softmax over these gives the languages' probabilities. The whole text is cut into windows, and the
text's probabilities are their mean, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.llm.labelled import in_fold
from farebook.llm.sequences import texts
from farebook.sources.tables import read_table

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 12
#: Windows worked on at once; their responses then stay in the processor's cache.
AT_ONCE = 32
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def byte_windows(text: np.ndarray) -> np.ndarray:
    """The text in rows of `WINDOW` bytes, the last one filled up with zeros."""
    padded = np.zeros(max(1, -(-len(text) // WINDOW)) * WINDOW, np.uint8)
    padded[: len(text)] = text
    return padded.reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """`taps[w][k]` holds, for each byte, what it adds to the filters of width w at their place k."""

    languages: list[str]
    taps: list[np.ndarray]
    output: np.ndarray

    def respond(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's greatest response in each window (at least 0), and all responses by width."""
        found, responses = [], []
        for taps in self.taps:
            size = WINDOW - len(taps) + 1
            response = taps[0][windows[:, :size]]
            for k in range(1, len(taps)):
                response += taps[k][windows[:, k : size + k]]
            found.append(response.max(axis=1))
            responses.append(response)
        return np.maximum(np.concatenate(found, axis=1), 0), responses

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(with_one(self.respond(windows)[0]) @ self.output)

    def of_text(self, text: np.ndarray) -> np.ndarray:
        windows = byte_windows(text)
        weights = np.full(len(windows), float(WINDOW))
        weights[-1] = max(1, len(text) - WINDOW * (len(windows) - 1))
        total = np.zeros(len(self.languages))
        for at in range(0, len(windows), AT_ONCE):
            total += weights[at : at + AT_ONCE] @ self.probabilities(windows[at : at + AT_ONCE])
        return total / weights.sum()


def with_one(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values, np.ones((len(values), 1), values.dtype)], axis=1)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, languages: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit a network to windows and their languages by stochastic gradient descent (Adam)."""
    names, wanted = np.unique(languages, return_inverse=True)
    random = np.random.default_rng(seed)
    taps = [random.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    network = ByteNetwork(names.tolist(), taps, random.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(names))).astype(np.float32))
    parameters = [*taps, network.output]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            x, step = windows[chosen], step + 1
            hidden, responses = network.respond(x)
            wrong = softmax(with_one(hidden) @ network.output)
            wrong[np.arange(len(x)), wanted[chosen]] -= 1
            wrong /= len(x)
            back = (wrong @ network.output[:-1].T) * (hidden > 0)
            slopes = []
            for w, response in enumerate(responses):
                place, own = response.argmax(axis=1), back[:, w * FILTERS : (w + 1) * FILTERS]
                slope = np.zeros_like(taps[w])
                for k in range(WIDTHS[w]):
                    np.add.at(slope[k], (np.take_along_axis(x, place + k, axis=1), np.arange(FILTERS)), own)
                slopes.append(slope)
            slopes.append(with_one(hidden).T @ wrong)
            for p, slope, mean, square in zip(parameters, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def language_network(documents: DataFrame, rows: int = 6_000) -> ByteNetwork | None:
    """A network trained on one window from each of up to `rows` documents with a known language.

    The sample leaves out the held-out fold; both its documents and the windows' places follow from
    hashes of the ids. None if no document has a language."""
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    known = documents.where(F.col("lang").isNotNull() & ~in_fold(F.col("doc_id"), 5, 0))
    # Ids are taken in the order of their hash. Only a fourfold surplus is looked at, so that what all tasks
    # together send to the driver doesn't grow with the documents. The count reads no texts.
    share = 4 * rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.xxhash64("doc_id") < F.lit(int(share * 2**64) - 2**63))
    sample = known.where(F.length("text") > 0).select("doc_id", "lang", F.substring("text", place, F.lit(WINDOW)).alias("part")).orderBy(F.xxhash64("doc_id"), "lang", "part").limit(rows).collect()
    if not sample:
        return None
    windows = np.concatenate([byte_windows(np.frombuffer(r["part"].encode(), np.uint8))[:1] for r in sample])
    return train(windows, np.array([r["lang"] for r in sample]))


def identify_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """`doc_id`, `held_out`, `lang_pred` and `score` (its probability) for every row.

    Null texts and those without a letter are `und` with certainty; with no network all are, with a
    score of 0. Rows are judged one by one, whatever their ids."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for value, text in zip(batch["text"], texts(batch["text"]), strict=True):
                if not LETTER.search(value.as_py() or ""):
                    found.append(UNKNOWN)
                    scores.append(1.0)
                elif network is None:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    chances = network.of_text(text)
                    found.append(network.languages[int(chances.argmax())])
                    scores.append(min(1.0, float(chances.max())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    judged = documents.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")
    return judged.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of `documents`, learnt from those that name theirs."""
    documents = read_table(spark, folder, "documents")
    return identify_languages(documents, language_network(documents))
