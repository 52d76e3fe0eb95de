"""Benchmark decontamination: find passages of test items in training documents.

The item texts are cut into windows of ten consecutive words (an item of fewer words
is one window).  Their hashes go to every task as one sorted array; each task slides
the same windows over its documents, looks the hashes up, and confirms every hit word
by word.  Documents are neither shuffled nor grouped, so a passage that a third of
them share costs no more than any other.

What is sent to the tasks is bounded by BLOCK_CHARS.  A larger benchmark is dealt into
blocks of that size by hash, and the documents are scanned once for each block.

A null or empty document has no words and no hits.  A null or wordless item matches
nothing; an item without an item_id marks words but is not listed.  Items that repeat
an item_id count once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.shipping import send_package
from citypulse.llm.storage import saved, table
from citypulse.llm.words import Words, split_words, text_chunks, window_hashes

WINDOW_WORDS = 10
BLOCK_CHARS = 16_000_000

FOUND = "n_words bigint, hits array<bigint>, items array<string>"


class ItemWindows:
    """The windows of a block of items, by length: hashes in order, each with its item and place."""

    def __init__(self, ids: list[str | None], texts: pa.Array, window: int):
        self.ids = ids
        data = pa.array(["" if x is None else x for x in texts.to_pylist()], pa.large_string())
        _, offsets, buffer = data.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(data) + 1]
        self.words = split_words(np.frombuffer(buffer, np.uint8)[:offsets[-1]]
                                 if offsets[-1] else np.zeros(0, np.uint8), offsets)
        count = np.diff(self.words.first)
        item = np.repeat(np.arange(len(ids)), count)
        hashes = self.words.hashes()
        self.by_length = {}
        for k in sorted(set(np.minimum(count[count > 0], window).tolist())):
            at = np.arange(len(hashes) - k + 1)
            at = at[(item[at] == item[at + k - 1]) & (np.minimum(count[item[at]], window) == k)]
            keys = window_hashes(hashes, k)[at]
            order = np.argsort(keys, kind="stable")
            keys, at = keys[order], at[order]
            bits = max(16, int(np.ceil(np.log2(len(keys) * 32 + 1))))
            seen = np.zeros(1 << bits, bool)
            seen[keys >> np.uint64(64 - bits)] = True
            self.by_length[k] = (keys, at, item[at], seen, np.uint64(64 - bits))


def hits_in(words: Words, items: ItemWindows) -> tuple[np.ndarray, dict[int, set[int]]]:
    """Whether each word lies in a window of an item, and the items found in each text."""
    hashes = words.hashes()
    depth = np.zeros(len(hashes) + 1, np.int32)
    found: dict[int, set[int]] = defaultdict(set)
    for k, (keys, places, item, seen, shift) in items.by_length.items():
        windows = window_hashes(hashes, k)
        at = np.flatnonzero(seen[windows >> shift])
        low, high = (np.searchsorted(keys, windows[at], side) for side in ("left", "right"))
        text = np.searchsorted(words.first, at, "right") - 1
        real = (low < high) & (at + k <= words.first[text + 1])
        for i, a, b, t in zip(at[real].tolist(), low[real].tolist(), high[real].tolist(),
                              text[real].tolist(), strict=True):
            same = words.text(i, k)
            matching = [item[j] for j in range(a, b) if items.words.text(places[j], k) == same]
            if matching:
                depth[i] += 1
                depth[i + k] -= 1
                found[t].update(matching)
    return np.cumsum(depth[:-1]) > 0, found


def scan(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
         block_chars: int = BLOCK_CHARS) -> DataFrame:
    """docs with n_words, hits (numbers of the words hit, from 0) and items (ids, distinct).

    docs needs a text column; columns of its own with the three names are replaced.
    """
    spark = docs.sparkSession
    send_package(spark)
    docs = docs.drop("n_words", "hits", "items")
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").filter("text is not null")
    size = items.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    rest = docs.columns
    out = docs.withColumns({"n_words": F.lit(0).cast("bigint"),
                            "hits": F.array().cast("array<bigint>"),
                            "items": F.array().cast("array<string>")})
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        part = part.toArrow()
        sent = spark.sparkContext.broadcast(
            ItemWindows(part["id"].to_pylist(), part["text"].combine_chunks(), window))
        if block:
            out = saved(out, "decontaminate")  # one block in memory at a time
        out = out.mapInArrow(lambda batches, sent=sent: scan_batches(batches, sent.value), out.schema)
    return out.select(*rest, "n_words", "hits", "items")


def scan_batches(batches: Iterator[pa.RecordBatch], items: ItemWindows) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        before = batch.column(batch.schema.get_field_index("hits"))
        listed = batch.column(batch.schema.get_field_index("items"))
        for low, high, data, offsets in text_chunks(batch.column(batch.schema.get_field_index("text"))):
            words = split_words(data, offsets)
            hit, found = hits_in(words, items)
            numbers, names = [], []
            at = np.flatnonzero(hit)
            cuts = np.searchsorted(at, words.first)
            for t in range(high - low):
                new = at[cuts[t]:cuts[t + 1]] - words.first[t]
                old = before[low + t].as_py()
                numbers.append(np.union1d(old, new).astype(np.int64) if old else new)
                ids = {items.ids[i] for i in found.get(t, ())} - {None}
                names.append(sorted(ids.union(listed[low + t].as_py())))
            new = {"n_words": pa.array(np.diff(words.first), pa.int64()),
                   "hits": pa.array(numbers, before.type), "items": pa.array(names, listed.type)}
            part = batch.slice(low, high - low)
            yield pa.RecordBatch.from_arrays(
                [new.get(f.name, part.column(i)) for i, f in enumerate(batch.schema)], schema=batch.schema)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, and the items found."""
    found = scan(table(spark, data_dir, "documents").select("doc_id", "text"),
                 table(spark, data_dir, "benchmark"))
    n_hit = F.size("hits").cast("bigint")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without the documents that hold a window of any benchmark item."""
    return scan(docs, benchmark).filter(F.size("hits") == 0).select(*docs.columns)
