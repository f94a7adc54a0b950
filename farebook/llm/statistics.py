"""Counts that describe one text, taken from its bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from farebook.llm.sequences import Names, byte_items, word_bounds, word_items

_codes = np.arange(256)
_spaces = np.isin(_codes, [0x20, *range(0x09, 0x0E)])
#: Bytes that begin a character; the others continue one.
_begins = (_codes & 0xC0) != 0x80
SYMBOLS = np.isin(_codes, list(b"#*$%&|<>"))
_digits = np.isin(_codes, list(b"0123456789"))
_capitals = (_codes >= ord("A")) & (_codes <= ord("Z"))
_stops = np.isin(_codes, list(b".!?"))


class Counts(NamedTuple):
    """`n_dup_lines`: lines with a word that equal an earlier line. `n_repeat_words`: words inside
    three-word windows that stand in the text more than once. `n_distinct`: different words."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_distinct: int
    n_digits: int
    n_capitals: int
    n_stops: int


def line_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the lines, split at line feeds, that hold a word."""
    breaks = np.flatnonzero(text == 0x0A)
    starts, ends = np.append(0, breaks + 1), np.append(breaks, len(text))
    filled = np.append(0, np.cumsum(~_spaces[text]))
    kept = filled[ends] > filled[starts]
    return starts[kept], ends[kept]


def counts(text: np.ndarray) -> Counts:
    histogram = np.bincount(text, minlength=256)
    of = lambda kind: int(histogram[kind].sum())
    starts, ends = word_bounds(text)
    words = word_items(text, starts, ends)
    lines = line_bounds(text)
    repeated = np.zeros(len(words), bool)
    if len(words) >= 3:
        _, which, times = np.unique(Names(words).windows(3), return_inverse=True, return_counts=True)
        twice = times[which] > 1
        for k in range(3):
            repeated[k : len(twice) + k] |= twice
    line_items = word_items(text, *lines)
    return Counts(
        n_words=len(words),
        word_chars=of(_begins & ~_spaces),
        n_symbols=of(SYMBOLS),
        n_dup_lines=len(line_items) - len(np.unique(line_items)),
        n_repeat_words=int(repeated.sum()),
        n_lines=len(line_items),
        n_distinct=len(np.unique(words)),
        n_digits=of(_digits),
        n_capitals=of(_capitals),
        n_stops=of(_stops),
    )
