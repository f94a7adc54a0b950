"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

A word is merged by its pair ranks: a segment tree over all adjacent pairs has the leftmost of the
lowest-ranked ones at its root, and each merge updates three leaves. So a word of n bytes takes
n log n steps, also where it is a megabyte of letters without a space. Words are remembered, since
most of a text consists of words that came before.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.sources.tables import read_table

#: The split into words that byte-level vocabularies of this kind are made for.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A place where a word surely starts, so that long texts can be cut there.
SAFE_CUT = regex.compile(r"(?<=\S)(?= \p{L})")
PART = 1 << 20
NONE = 1 << 62


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves, the others take the characters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class BytePairs(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, worked out when first asked for.

    `definition` is the JSON text of a byte-level BPE tokenizer."""

    def __init__(self, definition: str, remember: int = 300_000):
        parts = json.loads(definition)
        vocabulary = parts["model"]["vocab"]
        symbols = byte_symbols()
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"])
        self._ranks, self._results = {}, []
        for rank, (a, b) in enumerate(pairs):
            self._ranks[vocabulary[a], vocabulary[b]] = rank
            self._results.append(vocabulary[a + b])
        self._first = [vocabulary[symbols[b]] for b in range(256)]
        self._remember, self._older = remember, {}
        bytes_of = {c: b for b, c in symbols.items()}
        self._bytes = {i: bytes(bytes_of[c] for c in token) for token, i in vocabulary.items()}
        self.added = added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self._bytes |= {i: token.encode() for token, i in added.items()}
        self._added = {token: np.uint32(i).tobytes() for token, i in added.items()}
        self._added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word) or np.array(self.merged(word.encode()), "<u4").tobytes()
        if len(word) < 100:
            if len(self) >= self._remember:
                # words in use come back from the older ones, the rest is forgotten next time
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def ranks(self) -> dict[bytes, int]:
        """The ids of all tokens but the added ones, by their bytes."""
        added = set(self.added.values())
        return {token: i for i, token in self._bytes.items() if i not in added}

    def merged(self, word: bytes) -> list[int]:
        ids = [self._first[b] for b in word]
        pairs = len(ids) - 1
        if pairs < 1:
            return ids
        size = 1 << (pairs - 1).bit_length()
        # a leaf holds the pair's rank and place in one number, so the least is the leftmost lowest
        rank_of, results = self._ranks.get, self._results
        tree = [NONE] * (2 * size)
        for at in range(pairs):
            rank = rank_of((ids[at], ids[at + 1]))
            if rank is not None:
                tree[size + at] = rank * size + at
        for node in range(size - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, pairs + 2)), list(range(-1, pairs))

        def put(at: int, rank: int | None) -> None:
            node = size + at
            least = NONE if rank is None else rank * size + at
            while tree[node] != least:
                tree[node] = least
                other = tree[node ^ 1]
                if other < least:
                    least = other
                node >>= 1
                if not node:
                    break

        while tree[1] != NONE:
            rank, at = divmod(tree[1], size)
            gone = after[at]
            ids[at] = merged = results[rank]
            ids[gone] = -1
            after[at] = follows = after[gone]
            if gone < pairs:
                put(gone, None)
            if follows <= pairs:
                before[follows] = at
                put(at, rank_of((merged, ids[follows])))
            else:
                put(at, None)
            if before[at] >= 0:
                put(before[at], rank_of((ids[before[at]], merged)))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """The ids of a text; the tokenizer's added tokens are found in it as such."""
        ids = []
        for k, stretch in enumerate(self._added_pattern.split(text) if self._added_pattern else [text]):
            if k % 2:
                ids.append(self._added[stretch])
                continue
            at = 0
            while at < len(stretch):
                cut = SAFE_CUT.search(stretch, at + PART) if len(stretch) > at + PART else None
                end = cut.start() if cut else len(stretch)
                ids += map(self.__getitem__, WORDS.findall(stretch, at, end) if end == len(stretch) else WORDS.findall(stretch[at:end]))
                at = end
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def byte_pairs(definition: str) -> BytePairs:
    """One per vocabulary and Python process, so that later tasks know the words of earlier ones."""
    return BytePairs(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default `byte_bpe_50k.json` in `TOKENIZER_DIR`.

    It is read where the job starts and sent to the executors, which need no copy of the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """`doc_id` and `token_ids`, the whole text as little-endian unsigned 32-bit ids.

    Rows are encoded one by one: repeated ids and rows stay, null ids too; a null text is empty."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(shared.value)
        for batch in batches:
            ids = pa.array([encoder.encode(text.as_py() or "") for text in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], names=["doc_id", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, token_ids binary")


def decode_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """The rows of `encode_texts` with the `text` that their ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = byte_pairs(shared.value)
        for batch in batches:
            decoded = pa.array([decoder.decode(ids.as_py()) for ids in batch["token_ids"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["token_ids"], decoded], names=["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, token_ids binary, text string")


def encoded_and_decoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of `documents`, with digests of their ids and of the text decoded from them."""
    definition = tokenizer_definition()
    decoded = decode_texts(encode_texts(read_table(spark, folder, "documents"), definition), definition)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
