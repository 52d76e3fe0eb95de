"""Words of whole Arrow text columns as numpy arrays of positions and hashes.

A word is a run of digits, ASCII letters (in either case) and non-ASCII characters, or
with another table of word bytes any run between white space.
The functions work on the UTF-8 bytes of many texts at once, in chunks, so the memory
they take is bounded by the chunk size or by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
HASH_BYTES = 1 << 18

# A byte in lower case if it belongs to a word, else 0.
WORD_BYTE = np.zeros(256, np.uint8)
for _low, _high, _shift in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    WORD_BYTE[_low:_high + 1] = np.arange(_low, _high + 1) + _shift

# Every byte but white space belongs to a word.  0xC0, which UTF-8 never uses, stands for a zero byte.
PRINTED = np.arange(256).astype(np.uint8)
PRINTED[0], PRINTED[0x20], PRINTED[0x09:0x0E] = 0xC0, 0, 0
PRINTED_LOWER = PRINTED.copy()
PRINTED_LOWER[0x41:0x5B] += 32

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
STEP = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Words:
    """Words of consecutive texts; first[i]:first[i + 1] are those of text i."""

    low: np.ndarray  # bytes of all texts in lower case, 0 between words
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offsets: np.ndarray  # byte position where each text begins, and the end

    def hashes(self) -> np.ndarray:
        return word_hashes(self.low, self.start, self.end)

    def text(self, i: int, k: int) -> bytes:
        """k words from word i on, joined by a zero byte."""
        part = self.low[self.start[i]:self.end[i + k - 1]].tobytes()
        return b"\0".join(x for x in part.split(b"\0") if x)


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of rows with about size bytes; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = WORD_BYTE) -> Words:
    """Words of texts; letters has for each byte the one that stands for it in a word, or 0."""
    low = letters[data]
    inside = np.zeros(len(low) + 1, bool)
    inside[1:] = low != 0
    edge = inside[1:] != inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(low)]  # a text never continues the word before it
    glued = np.unique(cuts[(cuts > 0)])
    glued = glued[inside[glued] & inside[glued + 1]] if len(glued) else glued
    marks = np.flatnonzero(edge)
    start, end = marks[0::2], marks[1::2]
    if len(end) < len(start):
        end = np.append(end, len(low))
    if len(glued):
        start, end = np.sort(np.concatenate([start, glued])), np.sort(np.concatenate([end, glued]))
    return Words(low, start, end, np.searchsorted(start, offsets), offsets)


def powers(base: int, n: int, kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    if base not in kept or len(kept[base]) < n:
        steps = np.full(max(n, HASH_BYTES), base, np.uint64)
        steps[0] = 1
        kept[base] = np.cumprod(steps)
    return kept[base]


def word_hashes(low: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its bytes, from prefix sums, then mixed."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + HASH_BYTES, "right")))
        at = start[i]
        part = low[at:end[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers(BASE, len(part))[:len(part)], out=sums[1:])
        a, b = start[i:j] - at, end[i:j] - at
        out[i:j] = (sums[b] - sums[a]) * powers(pow(BASE, -1, 1 << 64), len(part))[a]
        i = j
    return mixed(out)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * STEP
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each word on; the last k - 1 words begin no window."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, np.uint64)
    for t in range(k):
        out *= STEP
        out += words[t:n + t]
    return mixed(out)
