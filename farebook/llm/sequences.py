"""Names for parts of texts: 64-bit numbers that are equal for equal bytes or words.

Everything here works on one text (or a part of it) as numpy arrays, so that the jobs built on
it stay vectorised inside a Spark task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts longer than this are worked through in parts, so memory does not follow their length.
PART = 1 << 20
BASE = 0x9E3779B97F4A7C15
POSITION_BITS = 22

_byte_values = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_is_space = np.zeros(256, bool)
_is_space[[0x20, *range(0x09, 0x0E)]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A") : ord("Z") + 1] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; different inputs stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0 to size - 1, and their inverses, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        column = np.full(size, base, np.uint64)
        column[0] = 1
        both.append(np.multiply.accumulate(column))
    return both[0], both[1]


class Names:
    """Names of any slices of one sequence of 64-bit items, each in constant time."""

    def __init__(self, items: np.ndarray):
        size = 1 << max(12, int(len(items)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * powers[: len(items)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The names of all slices of `width` items, by start."""
        count = len(self._sums) - width
        return mixed((self._sums[width:] - self._sums[:count]) * self._inverse[:count])


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of an Arrow string column; a null has none."""
    for value in column:
        raw = value.as_buffer() if value.is_valid else None
        yield np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)


def byte_items(text: np.ndarray) -> np.ndarray:
    return _byte_values[text]


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes that are not ASCII white space."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_is_space[text]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def word_items(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """One 64-bit item for each word; with `lower`, A-Z count as a-z."""
    items = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PART, "right")))
        at = starts[first]
        part = text[at : ends[last - 1]]
        names = Names(_byte_values[_lower[part] if lower else part])
        items[first:last] = names.of(starts[first:last] - at, ends[first:last] - at)
        first = last
    return items


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    `anchor` names the gram that anchors the run, `span` all items that its windows cover,
    together with the anchor's place in them; `start` is the first window, `windows` their
    number and `lead` the distance from `start` to the anchor.
    """

    anchor: np.ndarray
    span: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray


def anchored_runs(items: np.ndarray, width: int, gram: int) -> Runs:
    """Deal all windows of `width` items to anchors.

    The anchor of a window is its gram with the least name (the leftmost of equals). That depends
    on nothing outside the window, so equal windows have equal anchors at the same distance, while
    only about one gram in `(width - gram) / 2` is an anchor at all.
    """
    found = []
    total = len(items) - width + 1
    place = np.uint64((1 << POSITION_BITS) - 1)
    for first in range(0, max(total, 0), PART):
        count = min(PART, total - first)
        names = Names(items[first : first + count + width - 1])
        grams = names.windows(gram)
        ordered = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
        anchors = (_sliding_minimum(ordered, width - gram + 1) & place).astype(np.int64)
        start = np.flatnonzero(np.diff(anchors, prepend=-1))
        windows = np.diff(start, append=count)
        lead = anchors[start] - start
        span = mixed(names.of(start, start + windows + width - 1) ^ lead.astype(np.uint64))
        found.append(Runs(grams[anchors[start]], span, start + first, windows, lead))
    if not found:
        return Runs(*(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)))
    return Runs(*(np.concatenate(column) for column in zip(*found, strict=True)))


def covered(spans: list[tuple[int, int]], size: int) -> np.ndarray:
    """A mask over `size` items that marks those inside any of the (start, end) spans."""
    steps = np.zeros(size + 1, np.int64)
    if spans:
        starts, ends = np.array(spans, np.int64).T
        np.add.at(steps, np.minimum(starts, size), 1)
        np.add.at(steps, np.minimum(ends, size), -1)
    return np.cumsum(steps[:-1]) > 0
