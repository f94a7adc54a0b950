"""Sets of word shingles, their names and their MinHash signatures."""

from __future__ import annotations

import numpy as np

from farebook.llm.sequences import Names, mixed, word_bounds, word_items

_random = np.random.default_rng(11)
_factors = _random.integers(0, 2**64, 4096, dtype=np.uint64) | np.uint64(1)
_shifts = _random.integers(0, 2**64, 4096, dtype=np.uint64)
#: Shingles hashed at once for a signature.
BLOCK = 2048


def shingle_set(text: np.ndarray, width: int = 5) -> np.ndarray:
    """The sorted names of the distinct `width`-word shingles of a text, with A-Z as a-z.

    A text with fewer words has one shingle, the whole sequence; one without words has none."""
    items = word_items(text, *word_bounds(text), lower=True)
    if not len(items):
        return items
    return np.unique(Names(items).windows(min(width, len(items))))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` hash functions, the least value over the set (32 bits each)."""
    least = np.full(size, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), BLOCK):
        hashed = shingles[None, at : at + BLOCK] * _factors[:size, None] + _shifts[:size, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return (mixed(least) >> np.uint64(32)).astype(np.uint32)


def set_name(shingles: np.ndarray) -> int:
    """A number that is equal for equal sets."""
    return int(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64))
