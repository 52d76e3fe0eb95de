"""Periodic runs: passages of a text that repeat themselves back to back.

A run is a stretch of consecutive words with a smallest period q (words q apart are equal)
that is at least SHORTEST words and two periods long and that no neighbouring word extends.
Pages caught in a loop, boilerplate pasted over and over and stuck generators all leave runs.

Search goes by block convolution.  At each scale the words are cut into blocks, twice as
long as at the scale before, and the sum of squared differences between a block and every
place in the window after it comes from one exact convolution: a number-theoretic transform
of word labels modulo a prime that the sum can't reach.  A sum of zero is an occurrence of
the block, and its distance is a period that is then extended word by word.  A run of period
q always holds a whole block of its scale that occurs again q words later, so none is missed.

Two kinds of block need no transform: those with a word that doesn't come back within the
window, and those whose window lies in a run already found, where all distances are multiples
of its period.

A null text and a text without words have no runs.  Repeated rows are searched each by
itself.  Texts of any length are searched whole; columns named runs or collapsed are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.shipping import send_package
from citypulse.llm.words import PRINTED, mixed, split_words, text_chunks

SHORTEST = 12
PRIME, GENERATOR = 11 * 2**21 + 1, 3  # products of two residues stay exact in a double
LARGEST_BLOCK = 1 << 18
TRANSFORM_CELLS = 1 << 18  # numbers transformed together
NEVER = np.iinfo(np.int64).max

RUN = "start bigint, length bigint, period bigint"


def reduced(x: np.ndarray) -> np.ndarray:
    """x modulo PRIME, up to one PRIME more or less."""
    return x - PRIME * np.floor(x * (1 / PRIME))


def root_powers(size: int, kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}) -> tuple[np.ndarray, np.ndarray]:
    """The first size / 2 powers of a size-th root of one, and of its inverse."""
    if size not in kept:
        root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
        both = []
        for base in (root, pow(root, -1, PRIME)):
            powers = np.ones(1)
            while len(powers) < size // 2:
                powers = np.concatenate([powers, np.mod(powers * pow(base, len(powers), PRIME), PRIME)])
            both.append(powers)
        kept[size] = both[0], both[1]
    return kept[size]


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    size = rows.shape[1]
    powers, half = root_powers(size)[0], size // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([reduced(a + b), reduced((a - b) * powers[::size // (2 * half)])], axis=2).reshape(len(rows), size)
        half //= 2
    return rows


def inverse(rows: np.ndarray) -> np.ndarray:
    """Undoes transform, times the rows' size."""
    size = rows.shape[1]
    powers, half = root_powers(size)[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], reduced(pairs[:, :, 1] * powers[::size // (2 * half)])
        rows = np.stack([reduced(a + b), reduced(a - b)], axis=2).reshape(len(rows), size)
        half *= 2
    return rows


def occurrences(labels: np.ndarray, blocks: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of labels occur again, low to high places on: the blocks' starts and the distances.

    The last label is in no block.
    """
    cells = 4 * size
    padded = np.concatenate([labels, np.full(high + size, labels[-1])])
    starts, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, len(blocks), max(1, TRANSFORM_CELLS // cells)):
        at = blocks[first:first + max(1, TRANSFORM_CELLS // cells), None]
        block, window = np.zeros((2, len(at), cells))
        block[:, :size] = padded[at + np.arange(size)[::-1]]
        window[:, :high - low + size] = padded[at + np.arange(low, high + size)]
        products = inverse(reduced(transform(block) * transform(window)))[:, size - 1:high - low + size]
        squares = np.cumsum(np.pad(window**2, ((0, 0), (1, 0))), axis=1)
        here = squares[:, size:high - low + size + 1] - squares[:, :high - low + 1]
        # The sum of squared differences, times the transform's size.
        sums = reduced(cells * (here + (block**2).sum(axis=1, keepdims=True))) - 2 * products
        row, distance = np.nonzero(np.mod(sums, PRIME) == 0)
        starts.append(at[row, 0])
        distances.append(distance + low)
    return np.concatenate(starts), np.concatenate(distances)


def matching(codes: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, width: int) -> np.ndarray:
    """How many places in a row, from each place on in steps of 1 or -1, equal the one a period later."""
    count, going, last = np.zeros(len(at), np.int64), np.arange(len(at)), len(codes) - 1
    while len(going):  # looks twice as far each time
        places = at[going, None] + step * (count[going, None] + np.arange(width))
        same = codes[np.clip(places, 0, last)] == codes[np.clip(places + period[going, None], 0, last)]
        same &= (places > 0) & (places < last)
        run = np.where(same.all(axis=1), width, same.argmin(axis=1))
        count[going] += run
        going = going[run == width]
        width *= 2
    return count


def reoccurring(codes: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
    """Which of the places are followed by size codes that occur again at the distance."""
    real, low, width = np.arange(len(at)), 0, 1
    while low < size:  # most of what fails does so early
        same = [np.zeros(0, bool)]
        for first in range(0, len(real), max(1, TRANSFORM_CELLS // width)):
            some = real[first:first + max(1, TRANSFORM_CELLS // width)]
            places = at[some, None] + np.arange(low, min(low + width, size))
            same.append((codes[places] == codes[np.minimum(places + distance[some, None], len(codes) - 1)]).all(axis=1))
        real = real[np.concatenate(same)]
        low, width = low + width, 2 * width
    return real


def scales(longest: int) -> Iterator[tuple[int, int, int]]:
    """Block sizes with the periods, from low to high, whose runs hold a whole block and its next occurrence."""
    size, low, high = 2, 1, 6
    while 2 * low <= longest:
        yield size, low, high
        size = min(2 * size, LARGEST_BLOCK)
        low, high = high + 1, high + 2 * size


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) with the smallest period of each stretch, by start, then period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of(codes: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, end, period) of codes, whose first and last are like no other.

    No text in codes is longer than longest; codes that occur once part the texts.
    """
    order = np.argsort(codes, kind="stable")
    back = np.full(len(codes), NEVER)  # how far on each code occurs again
    again = codes[order[1:]] == codes[order[:-1]]
    back[order[:-1][again]] = (order[1:] - order[:-1])[again]
    once = np.ones(len(codes), bool)
    once[order[:-1][again]] = once[order[1:][again]] = False
    names = mixed(codes.view(np.uint64))
    runs = np.zeros((0, 3), np.int64)
    for size, low, high in scales(longest):
        count = len(codes) // size
        blocks = np.flatnonzero(back[:count * size].reshape(count, size).max(axis=1) <= high)
        # The run of the smallest period no longer than a block that holds each block.
        end, period = np.zeros(count, np.int64), np.ones(count, np.int64)
        short = runs[runs[:, 2] <= size]
        for a, b, p in short[np.argsort(-short[:, 2])].tolist():
            end[-(-a // size):b // size], period[-(-a // size):b // size] = b, p
        blocks = blocks[end[blocks] < blocks * size + high + size]
        most = int(((PRIME - 1) / size)**0.5)  # so that no sum of squared differences reaches PRIME
        labels = np.where(once, most, names % np.uint64(most)).astype(np.float64)
        at, distance = occurrences(labels, blocks * size, size, low, high)
        known = (at + distance + size <= end[at // size]) & (distance % period[at // size] == 0)
        at, distance = at[~known], distance[~known]
        real = reoccurring(codes, at, distance, size)
        at, distance = at[real], distance[real]
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        head = np.ones(len(at), bool)  # of blocks in a row with one distance the first is enough
        head[1:] = (distance[1:] != distance[:-1]) | (at[1:] != at[:-1] + size)
        at, distance = at[head], distance[head]
        start = at - matching(codes, at - 1, distance, -1, size)
        stop = at + matching(codes, at, distance, 1, size) + distance
        enough = stop - start >= np.maximum(SHORTEST, 2 * distance)
        runs = smallest_periods(np.concatenate([runs, np.stack([start, stop, distance], axis=1)[enough]]))
    return runs


def runs_in_texts(column: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The runs of each text and the text without its repetitions, for some rows at a time."""
    for low, high, data, offsets in text_chunks(column):
        words = split_words(data, offsets, PRINTED)
        sizes = np.diff(words.first)
        text = np.repeat(np.arange(high - low), sizes)
        place = np.arange(len(text)) + text + 1  # one code of its own before each text and after the last
        codes = np.arange(len(text) + high - low + 1)
        _, kinds = np.unique(words.hashes(), return_inverse=True)
        codes[place] = kinds + len(codes)
        start, end, period = runs_of(codes, int(sizes.max(initial=0))).T
        owner = np.searchsorted(words.first + np.arange(high - low + 1), start, "right") - 1
        again = np.bincount(start + period, minlength=len(codes) + 1) - np.bincount(end, minlength=len(codes) + 1)
        kept = np.cumsum(again)[place] == 0
        inner = start - (words.first[owner] + owner + 1)
        runs = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owner, np.arange(high - low + 1)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(inner), pa.array(end - start), pa.array(period)], ["start", "length", "period"]))
        yield runs, joined(data, words.start[kept], words.end[kept], text[kept], high - low)


def joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray, count: int) -> pa.Array:
    """The words from start to end of each text, joined by one space."""
    follows = np.append(text[1:] == text[:-1], False)[:len(text)]
    inside = np.zeros(len(data) + 2, np.int8)  # 1 where a kept stretch starts, -1 where it ends
    inside[start] += 1
    inside[end + follows] -= 1
    letters = data.copy()
    letters[end[follows]] = 0x20
    size = np.bincount(text, end - start + follows, count).astype(np.int64)
    letters = letters[np.cumsum(inside[:len(data)], dtype=np.int8) > 0]
    return pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int64)),
                                                            pa.py_buffer(letters)]).cast(pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """docs without text, with runs, an array of (start, length, period) by start, then period,
    and collapsed: the text's words joined by one space, of each run only its first period.

    start counts words from 0.
    """
    send_package(docs.sparkSession)
    rest = docs.drop("text", "runs", "collapsed")
    names = [*rest.columns, "runs", "collapsed"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for runs, collapsed in runs_in_texts(batch.column(0)):
                rows = batch.slice(low, len(runs))
                low += len(runs)
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], runs, collapsed], names)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema),
                        f"runs array<struct<{RUN.replace(' ', ':').replace(',:', ',')}>>", "collapsed string"])
    return docs.select("text", *rest.columns).mapInArrow(search, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text): how many runs it has, the longest, and digests of all and of the rest.

    Of runs equally long the first counts, then that of the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[x].cast("string") for x in ("start", "length", "period"))), F.lit("\n")))
    found = find_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
