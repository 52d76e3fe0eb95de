"""Near-duplicate documents from set sketches.

A text is the set of its runs of five words.  Its sketch has one byte for each of many
registers: the smallest of the set's exponential random numbers, as the power of BASE just
above it, cut off at both ends.  Sketches are mergeable, since the register of a union is the
larger one, and sets that are alike agree in many registers.

Sets that agree in all registers of some band are candidates.  Within a band's bucket they
are measured against a hub: how often each sketch's register is larger, smaller or equal has
a likelihood for every Jaccard similarity, given the sets' sizes, and a set is near the hub
if its likeliest similarity is high enough.  What is almost as close to the hub as a link
asks needs no other comparison; the rest of the bucket finds its own hub.  Buckets too large for
one task first meet their hubs one row at a time, and are then dealt into blocks.

Candidates tie sets into groups, within which exact intersections of the whole sets decide.
That work grows with the square of the number of different sets in one group.

Words are runs of anything but white space, with A to Z in lower case.  A text of fewer than
five words is one run; a null text or one without words is linked with nothing.  Texts of
equal sets are copies of each other and are compared once.  Rows with a null doc_id get a
null component and stay.  Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.components import components
from citypulse.llm.jaccard_join import by_key, compared_in_groups, in_block_pairs, shingle_sets
from citypulse.llm.shipping import send_package
from citypulse.llm.storage import saved, table
from citypulse.llm.words import PRINTED_LOWER, mixed

SIMILARITY = 0.85
BANDS, BAND_REGISTERS = 26, 5  # a pair at the similarity shares no band once in ten million times
REGISTERS = BANDS * BAND_REGISTERS
BASE, RATE = 1.12, 20.0
MARGIN = 0.16  # five standard deviations of an estimated similarity
BUCKET = 4096
HUB_ROUNDS = 4


def registers(least: np.ndarray) -> np.ndarray:
    """The registers of a set, from the smallest of its 64-bit hashes in each."""
    smallest = -np.log1p(-(least.astype(np.float64) + 0.5) / 2**64) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 255).astype(np.uint8)


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, digest and size of each text's set, its sketch and a hash for each band."""
    random = np.random.Generator(np.random.PCG64(13))
    masks, factors = random.integers(0, 1 << 63, (2, REGISTERS)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    weights = random.integers(0, 1 << 63, (BANDS, BAND_REGISTERS)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    salts = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        digests, sizes, sketches, bands = [], [], [], []
        for shingles in shingle_sets(batch.column(1), PRINTED_LOWER):
            sizes.append(len(shingles))
            if not len(shingles):
                for column in (digests, sketches, bands):
                    column.append(None)
                continue
            digests.append(np.array([mixed(shingles).sum(), mixed(shingles ^ masks[0]).sum()]).tobytes())
            least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
            for low in range(0, len(shingles), 512):
                np.minimum(least, ((shingles[low:low + 512, None] ^ masks) * factors).min(axis=0), out=least)
            sketch = registers(least)
            sketches.append(sketch.tobytes())
            bands.append(mixed((sketch.reshape(BANDS, -1) * weights).sum(axis=1) ^ salts).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "digest", "n", "sketch", "bands"])


def likely_at_least(similarity: float, more: np.ndarray, less: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of two sets is so high.

    more and less count the registers in which the first set's is larger or smaller.  The
    likelihood has one peak, so its slope at the similarity tells on which side the peak is.
    """
    share, step = sizes / (sizes + others), (BASE - 1) / BASE
    slope, unequal, falls = 0.0, 0.0, 0.0
    for count, mine, other in ((more, share, 1 - share), (less, 1 - share, share)):
        only = np.maximum(mine - other * similarity, 1e-12)  # the part of the union that is in this set alone
        chance = -np.log1p(-step * only) / np.log(BASE)  # of a larger register
        fall = other * step / (1 - step * only) / np.log(BASE)
        slope, unequal, falls = slope - count * fall / chance, unequal + chance, falls + fall
    return slope + (REGISTERS - more - less) * falls / (1 - unequal) >= 0


def near_and_far(hubs: np.ndarray, hub_sizes: np.ndarray, sketches: np.ndarray, sizes: np.ndarray,
                 similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Which sets belong to their hub's group, and which may be linked to a set that doesn't.

    By the triangle inequality of the Jaccard distance, a set linked to one that isn't near
    the hub is itself further from the hub than a link allows.
    """
    more, less = (sketches > hubs).sum(axis=1), (sketches < hubs).sum(axis=1)
    return (likely_at_least(2 * similarity - 1 - MARGIN, more, less, sizes, hub_sizes),
            ~likely_at_least(similarity, more, less, sizes, hub_sizes))


def sketch_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), REGISTERS)


def meet_hubs(similarity: float) -> Callable:
    """Links of single rows to their buckets' hubs (band null), and the rows that go on in their bucket (hub null)."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            band, ids, sizes, hub, hub_sizes = (batch.column(i).to_numpy() for i in range(5))
            near, far = near_and_far(sketch_rows(batch.column(6)), hub_sizes, sketch_rows(batch.column(5)), sizes, similarity)
            near, far = near & (ids != hub), far & (ids != hub)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*[None] * int(near.sum()), *band[far].tolist()], pa.int64()), pa.array(np.concatenate([ids[near], ids[far]])),
                 pa.array([*hub[near].tolist(), *[None] * int(far.sum())], pa.int64())], ["band", "id", "hub"])
    return meet


def link_buckets(similarity: float) -> Callable:
    """Links (a, b) that join the sets of each bucket into groups; b is the group's first, and each set has one at most."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in by_key(batches):
            ids, sizes, sketches = bucket["id"].to_numpy(), bucket["n"].to_numpy(), sketch_rows(bucket["sketch"].combine_chunks())
            left, group = np.arange(len(ids)), np.arange(len(ids))
            while len(left) > 1:
                hub, left = left[0], left[1:]
                near, far = near_and_far(sketches[hub], sizes[hub], sketches[left], sizes[left], similarity)
                joined = np.unique(group[np.append(left[near], hub)])
                if len(joined) > 1:  # a set near several hubs ties their groups together, and has one link
                    group[np.isin(group, joined)] = joined[0]
                left = left[far]
            new = group != np.arange(len(ids))
            if new.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(ids[group[new]])], ["a", "b"])
    return link


def candidate_links(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) that connect all sets (id, n, sketch, bands) which may reach the similarity."""
    sketches = sets.select("id", "n", "sketch")
    nodes, found = sets.select(F.explode("bands").alias("band"), "id"), []
    for rounds in range(HUB_ROUNDS + 1):
        buckets = saved(nodes.groupBy("band").agg(F.count("*").alias("size"), F.min("id").alias("hub")).filter("size > 1"), "buckets")
        large = F.col("size") > BUCKET if rounds < HUB_ROUNDS else F.lit(False)
        small = nodes.join(buckets.filter(~large), "band").join(sketches, "id").withColumn("blocks", F.ceil(F.col("size") / BUCKET))
        found.append(saved(in_block_pairs(small, "band", "blocks", "id").select("band", "id", "n", "sketch")
                           .repartition("band").sortWithinPartitions("band", "id")
                           .mapInArrow(link_buckets(similarity), "a bigint, b bigint").distinct(), "links"))
        hubs = buckets.filter(large)
        if hubs.isEmpty():
            break
        hubs = saved(hubs.select("band", "hub").join(sketches.toDF("hub", "hub_n", "hub_sketch"), "hub"), "hubs")
        met = saved(nodes.join(hubs, "band").join(sketches, "id").select("band", "id", "n", "hub", "hub_n", "sketch", "hub_sketch")
                    .mapInArrow(meet_hubs(similarity), "band bigint, id bigint, hub bigint"), "met")
        found.append(met.filter("hub is not null").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
        nodes = met.filter("band is not null").select("band", "id")
    out = found[0]
    for part in found[1:]:
        out = out.union(part)
    return out


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs (doc_id bigint, text).

    component_id is the smallest doc_id that links and copies lead to, and that row is kept.
    """
    send_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    marks = saved(docs.mapInArrow(sketch_batches, "doc_id bigint, digest binary, n bigint, sketch binary, bands array<bigint>"), "sketches")
    firsts = [F.first(c).alias(c) for c in ("n", "sketch", "bands")]
    texts = saved(marks.filter("digest is not null and doc_id is not null").groupBy("digest")
                  .agg(F.min("doc_id").alias("id"), *firsts), "texts")
    parts = compared_in_groups(docs, texts, candidate_links(texts, similarity), similarity, PRINTED_LOWER)
    roots = components(parts.filter("links > 0").select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = saved(texts.join(roots, texts["id"] == roots["node"], "left").select("digest", F.coalesce("root", "id").alias("root")), "roots")
    found = marks.select("doc_id", "digest", F.col("n").alias("n_shingles")).join(known, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one that stays of each."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))
