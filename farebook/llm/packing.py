"""Pack tokenized documents into training sequences of several lengths, without padding.

Context sizes are the powers of two up to the longest window. A document first fills whole windows
of the longest size. What remains is used to fill the gaps of longer windows that stand open; the
rest goes to a window of the smallest size that holds it, whose own gap then waits for the next
documents. What stands open at the end of a task is cut at powers of two, so no window is padded.

Every task packs its own part of the documents, so nothing is shuffled, and only a window for each
size is open at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.llm.byte_pairs import WORDS, byte_pairs, tokenizer_definition
from farebook.sources.tables import read_table

#: A piece of a document: its row, its first token there, and its number of tokens.
Piece = tuple[int, int, int]
#: Windows of the longest size whose tokens make up one step group.
GROUP = 8


@lru_cache(maxsize=2)
def compiled_encoder(definition: str) -> Callable[[str], bytes]:
    """Encodes as `byte_pairs` does, with a compiled library where that can.

    The library gives up on very long stretches of white space; `byte_pairs` encodes those texts.
    It needs token ids that ascend in the order of the merges, as they do in such vocabularies."""
    own = byte_pairs(definition)
    library = tiktoken.Encoding("documents", pat_str=WORDS.pattern, mergeable_ranks=own.ranks(), special_tokens=own.added)

    def encode(text: str) -> bytes:
        try:
            return library.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            return own.encode(text)

    return encode


class Packer:
    """Deals documents, given by their lengths, to windows. `longest` is a power of two."""

    def __init__(self, longest: int):
        if longest < 1 or longest & (longest - 1):
            raise ValueError("the longest window must be a power of two")
        self.longest = longest
        self.open: dict[int, list[Piece]] = {}
        self.room: dict[int, int] = {}

    def add(self, row: int, tokens: int) -> Iterator[tuple[int, list[Piece]]]:
        """Place one document; yields the windows that it completes, each with its size."""
        whole = tokens - tokens % self.longest
        for start in range(0, whole, self.longest):
            yield self.longest, [(row, start, self.longest)]
        start = whole
        while start < tokens:
            left = tokens - start
            own = 1 << (left - 1).bit_length()
            size = max((s for s in self.open if s >= own), default=own)
            if size not in self.open:
                self.open[size], self.room[size] = [], size
            length = min(left, self.room[size])
            self.open[size].append((row, start, length))
            self.room[size] -= length
            start += length
            if not self.room[size]:
                yield size, self.open.pop(size)

    def finish(self) -> Iterator[tuple[int, list[Piece]]]:
        """Cut what stands open at powers of two."""
        rest = [piece for size in sorted(self.open, reverse=True) for piece in self.open[size]]
        self.open = {}
        total = sum(length for _, _, length in rest)
        while total:
            size = min(self.longest, 1 << (total.bit_length() - 1))
            window, room = [], size
            while room:
                row, start, length = rest.pop(0)
                if length > room:
                    rest.insert(0, (row, start + room, length - room))
                    length = room
                window.append((row, start, length))
                room -= length
            total -= size
            yield size, window


def pack_documents(documents: DataFrame, definition: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the documents' tokens into pieces and lay these out in sequences.

    Each text is encoded whole and closed by `end_id`. Returns one row per piece: `doc_id`, `start`
    (its document's tokens before it), `token_ids` (little-endian unsigned 32-bit), `doc_tokens`,
    `sequence_id`, `offset` in the sequence, `context` (the sequence's length) and `step_group`.
    The sequences of a group have one length, and full groups have equally many tokens. Every row
    counts as a document of its own, also with a repeated or null id; null texts are empty and give
    the closing id alone."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    names = ["doc_id", "start", "token_ids", "doc_tokens", "sequence_id", "offset", "context", "step_group"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = compiled_encoder(shared.value)
        end = end_id.to_bytes(4, "little")
        first = TaskContext.get().partitionId() << 36
        packer, held, rows = Packer(longest), {}, []
        next_row, sequences, per_size = 0, 0, {}

        def lay_out(windows: Iterator[tuple[int, list[Piece]]]) -> None:
            nonlocal sequences
            for size, window in windows:
                count = per_size[size] = per_size.get(size, -1) + 1
                group = first + (count * size // (GROUP * longest) << 6) + size.bit_length()
                offset = 0
                for row, start, length in window:
                    key, ids = held[row]
                    rows.append((key, start, ids[4 * start : 4 * (start + length)], len(ids) // 4, first + sequences, offset, size, group))
                    offset += length
                sequences += 1

        def out() -> pa.RecordBatch:
            kinds = [batch["doc_id"].type, pa.int64(), pa.binary(), *[pa.int64()] * 5]
            done = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
            rows.clear()
            return done

        batch = None
        for batch in batches:
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py() or "") + end
                held[next_row] = key, ids
                lay_out(packer.add(next_row, len(ids) // 4))
                next_row += 1
                if len(rows) >= 5_000:
                    yield out()
                if len(held) > 1_000:
                    waiting = {row for window in packer.open.values() for row, _, _ in window}
                    held = {row: held[row] for row in waiting}
        lay_out(packer.finish())
        if rows:
            yield out()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, start long, token_ids binary, doc_tokens long, sequence_id long, offset long, context long, step_group long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of `documents` lies in sequences of up to 1024 tokens."""
    return piece_digests(pack_documents(read_table(spark, folder, "documents"), tokenizer_definition()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the length and CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "context", "step_group"),
    )
