"""Words, lines and word windows of whole Arrow text columns, as numpy arrays.

Texts are handled as UTF-8 bytes: every separator used here is ASCII, so bytes of
multi-byte characters always belong to words.  Batches are cut into pieces of a few
megabytes, so memory follows the piece (or the longest single text), not the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20
_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    """base ** 0 to base ** _SEGMENT, modulo 2 ** 64."""
    factors = np.full(_SEGMENT + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS = _powers(_BASE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64))


def _byte_table(separators: list[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[separators] = False
    return table


#: Word bytes when only white space (blank, tab to carriage return) separates.
BLANK_SEPARATED = _byte_table([0x20, *range(0x09, 0x0E)])
#: Word bytes when every ASCII character but digits and letters separates.
ALPHANUMERIC = _byte_table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class Texts(NamedTuple):
    """Concatenated UTF-8 bytes; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one per byte) in each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.offsets])


class Words(NamedTuple):
    """Byte span, text number and count per text of every word, in order."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    per_text: np.ndarray


def pieces(column: pa.Array, lower: bool = False) -> Iterator[Texts]:
    """The column's texts (null: empty) in pieces of about :data:`PIECE_BYTES`."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        part = data[offsets[first] : offsets[last]]
        yield Texts(_LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


def find_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` within each text."""
    inside = word_bytes[texts.data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    first = texts.offsets[:-1][texts.offsets[:-1] < len(inside)]
    begins[first] = inside[first]
    last = texts.offsets[1:][texts.offsets[1:] > 0] - 1
    finishes[last] = inside[last]
    starts = np.flatnonzero(begins)
    per_text = np.diff(np.searchsorted(starts, texts.offsets))
    return Words(starts, np.flatnonzero(finishes) + 1, np.repeat(np.arange(len(per_text)), per_text), per_text)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; spans must be ascending and disjoint."""
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        low = starts[a]
        b = max(a + 1, int(np.searchsorted(ends, low + _SEGMENT, "right")))
        if ends[a] - low > _SEGMENT:
            digest = hashlib.blake2b(data[low : ends[a]].tobytes(), digest_size=8).digest()
            out[a] = int.from_bytes(digest, "little")
        else:
            part = data[low : ends[b - 1]].astype(np.uint64) + np.uint64(1)
            part *= _POWERS[: len(part)]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64)])
            out[a:b] = (sums[ends[a:b] - low] - sums[starts[a:b] - low]) * _INVERSE[starts[a:b] - low]
        a = b
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def hash_windows(hashes: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of every window of ``length`` words in one text."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    windows = np.zeros(n, np.uint64)
    for j in range(length):
        windows = windows * np.uint64(_BASE) + hashes[j : j + n]
    at = np.flatnonzero(text[:n] == text[length - 1 :])
    return at, mix(windows[at])
