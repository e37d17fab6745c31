"""Vectorised word splitting and hashing over Arrow string columns.

Texts stay in their Arrow buffer: words are found by a byte class (all
separators are ASCII, so this is safe in UTF-8) and hashed with a polynomial
over prefix sums, so no Python string is made per word.  A null text has no
words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text bytes and rows handled at once; a longer single text forms a piece of its
# own.  The rows are bounded for what is kept per text, however short.
PIECE_BYTES = 2 << 20
PIECE_ROWS = 512

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

# Bytes of words between white space, and of words of letters and digits.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` owns words ``first[i]:first[i + 1]``."""

    first: np.ndarray  # index of each text's first word, then the word count
    start: np.ndarray  # byte offset of each word in ``data``
    end: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one piece holds at most PIECE_ROWS rows and about
    PIECE_BYTES of ``column``."""
    for batch in batches:
        sizes = np.diff(_offsets(batch.column(column)))
        row = 0
        while row < batch.num_rows:
            taken = int(np.searchsorted(np.cumsum(sizes[row:row + PIECE_ROWS]), PIECE_BYTES)) + 1
            taken = min(taken, PIECE_ROWS)
            yield batch.slice(row, taken)
            row += taken


def _offsets(texts: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    raw = np.frombuffer(texts.buffers()[1], width) if len(texts) else np.zeros(1, width)
    return raw[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes and each text's offsets in them."""
    offsets = _offsets(texts)
    buffer = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[heads] = inside[heads]
    ends[tails] = inside[tails]
    start = np.flatnonzero(starts)
    return Words(np.searchsorted(start, offsets), start, np.flatnonzero(ends) + 1, data)


_POWERS = {}


def _powers(name: str, base: int, size: int) -> np.ndarray:
    have = _POWERS.get(name)
    if have is None or len(have) < size:
        powers = np.full(max(size, PIECE_BYTES * 2), base, dtype=np.uint64)
        powers[0] = 1
        have = _POWERS[name] = np.multiply.accumulate(powers)
    return have[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def word_hashes(words: Words) -> np.ndarray:
    """One 64-bit hash per word, the same in every text and batch."""
    size = len(words.data)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * _powers("up", _BASE, size), out=sums[1:])
    return mix((sums[words.end] - sums[words.start])
               * _powers("down", _BASE_INVERSE, size + 1)[words.start])


def joined_words(words: Words, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the marked ``texts`` with one space after each word, and
    the offsets of these texts in them."""
    counts = words.counts()
    of_text = np.repeat(texts, counts)
    start, size = words.start[of_text], (words.end - words.start)[of_text] + 1
    edges = np.append(0, np.cumsum(size))
    place = np.arange(edges[-1]) + np.repeat(start - edges[:-1], size)
    joined = words.data[np.minimum(place, len(words.data) - 1)]
    joined[edges[1:] - 1] = 0x20
    return joined, edges[np.append(0, np.cumsum(counts[texts]))]


def byte_window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive bytes."""
    return window_hashes(_BYTE_VALUES[data], length)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words (runs cross texts;
    ``whole_windows`` tells those that don't)."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total *= np.uint64(_BASE)
        total += hashes[i:i + n]
    return mix(total)


def run_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of all words of each text, in order."""
    size = len(hashes)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers("up", _BASE, size), out=sums[1:])
    return mix((sums[first[1:]] - sums[first[:-1]])
               * _powers("down", _BASE_INVERSE, size + 1)[first[:-1]])


def whole_windows(first: np.ndarray, length: int) -> np.ndarray:
    """Mark the windows that lie within one text."""
    n = max(0, int(first[-1]) - length + 1)
    room = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + length <= room


def covered(marks: np.ndarray, length: int, total: int) -> np.ndarray:
    """Words that lie in a marked window; ``marks`` holds window starts."""
    change = np.zeros(total + 1, dtype=np.int64)
    np.add.at(change, marks, 1)
    np.add.at(change, np.minimum(marks + length, total), -1)
    return np.cumsum(change[:-1]) > 0
