"""Near-duplicate texts: a similarity join on word shingles by chosen paths.

A text is the set of its runs of five consecutive words (a shorter text is one run).  Two
texts are linked when the Jaccard similarity of their sets is 0.8 or more.

Texts with equal sets are copies and are joined as one.  Each set is reduced to a sketch
of minimum hashes, and sets are split recursively: a path picks a few places of the
sketch at random, and sets that agree there go on together.  Buckets that are small
enough are compared pair by pair.  In a larger one every set is compared with the
bucket's hub first: those as close to it as a link asks need not go on, because what is
linked to them lies at most twice as far from the hub (the Jaccard distance obeys the
triangle inequality) and becomes its candidate too; the rest is split again, and what is still large after DEPTH levels is
compared in blocks.  The number of runs follows from the wanted recall.

Candidates link sets into groups, and within each group the exact similarities decide.
Large groups are compared in pairs of blocks, which give counts and a spanning forest
rather than all pairs.  That work grows with the square of the number of different texts
in one group; copies don't count.

A null text or one without words has no links and is a class of its own.  Rows with a null
doc_id get null results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm.components import components
from citypulse.llm.shipping import send_package
from citypulse.llm.storage import saved, table
from citypulse.llm.words import WORD_BYTE, mixed, split_words, text_chunks, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
PLACES = 128
CHILDREN = 2.0  # places that a path picks on average
DEPTH = 6
BUCKET = 2048
MARGIN = 0.17  # over four standard deviations of a sketch's estimate
BLOCK_SHINGLES = 500_000
LEAST_WEIGHT = 500  # shingles that a short text counts as, to bound the texts in a block


def runs_needed(recall: float, similarity: float) -> int:
    """Runs after which a pair of the similarity has met in a bucket with this probability."""
    meet = 1.0
    for _ in range(DEPTH):
        meet = 1 - math.exp(-CHILDREN * similarity * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def shingle_sets(column: pa.Array, letters: np.ndarray = WORD_BYTE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, offsets in text_chunks(column):
        words = split_words(data, offsets, letters)
        hashes = words.hashes()
        windows = window_hashes(hashes, SHINGLE_WORDS)
        for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if high - low >= SHINGLE_WORDS:
                yield np.unique(windows[low:high - SHINGLE_WORDS + 1])
            else:
                yield window_hashes(hashes[low:high], high - low) if high > low else hashes[:0]


def sketch_batches(batches: Iterator[pa.RecordBatch], runs: int) -> Iterator[pa.RecordBatch]:
    """doc_id, digest and size of each text's set, its sketch, and its first paths in all runs."""
    picked = [np.flatnonzero(picks(mixed(np.uint64([run])))[0]) for run in range(1, runs + 1)]
    starts = np.concatenate([mixed(mixed(np.uint64([run])) + places.astype(np.uint64))
                             for run, places in enumerate(picked, 1)])
    picked = np.concatenate(picked)
    random = np.random.Generator(np.random.PCG64(5))
    masks, factors = random.integers(0, 1 << 63, (2, PLACES)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        digests, sizes, sketches, paths = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None)
                sketches.append(None)
                paths.append(None)
                continue
            digests.append(np.array([mixed(shingles).sum(), mixed(shingles ^ masks[0]).sum()]).tobytes())
            least = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
            for low in range(0, len(shingles), 512):
                part = (shingles[low:low + 512, None] ^ masks) * factors
                np.minimum(least, part.min(axis=0), out=least)
            sketches.append(mixed(least).astype(np.uint16).tobytes())
            paths.append(mixed(starts ^ least[picked]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int32()),
             pa.array(sketches, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
            ["doc_id", "digest", "n", "sketch", "paths"])


def rows_of(column: pa.Array) -> np.ndarray:
    """Sketches as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), PLACES)


def picks(paths: np.ndarray) -> np.ndarray:
    """Whether each path picks each place of the sketch."""
    places = np.arange(1, PLACES + 1, dtype=np.uint64)
    return mixed(paths[:, None] ^ mixed(places)) < np.uint64(CHILDREN / PLACES * 2**64)


def split_paths(paths: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The paths that each set goes on along, and the number of its row."""
    row, place = np.nonzero(picks(paths))
    return mixed(mixed(paths[row] + place.astype(np.uint64)) ^ sketches[row, place]), row


def past_hubs(keep: float, leave: float) -> Callable:
    """Links to the hubs (path null), and the next paths of the sets that aren't close to theirs."""
    def go(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                path, ids, hub = (part.column(i).to_numpy() for i in (0, 1, 3))
                sketches = rows_of(part.column(2))
                alike = (sketches == rows_of(part.column(4))).mean(axis=1)
                near, far = (alike >= keep) & (ids != hub), alike < leave
                paths, row = split_paths(path[far].view(np.uint64), sketches[far])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*[None] * int(near.sum()), *paths.view(np.int64).tolist()], pa.int64()),
                     pa.array(np.concatenate([ids[near], ids[far][row]])),
                     pa.array([*hub[near].tolist(), *[None] * len(row)], pa.int64())], ["path", "id", "hub"])
    return go


def by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each key in turn; rows come sorted by the key, their first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(batch)]
        if held and held[0].column(0)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(low, high - low))
            if high < len(batch):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def first_of_cluster(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the smallest row that links lead to."""
    label = np.full(len(linked), -1)
    for i in range(len(linked)):
        if label[i] < 0:
            new = linked[i] & (label < 0)
            new[i] = True
            while new.any():
                label[new] = i
                new = linked[new].any(axis=0) & (label < 0)
    return label


def compare_buckets(keep: float) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in by_key(batches):
            ids, sketches = bucket["id"].to_numpy(), rows_of(bucket["sketch"].combine_chunks())
            if len(ids) == 2:
                alike = (sketches[:1] == sketches[1:]).mean() >= keep
                a, b = (ids[:1], ids[1:]) if alike else (ids[:0], ids[:0])
            else:
                linked = np.concatenate([(sketches[i:i + 64, None] == sketches).mean(axis=2, dtype=np.float32) >= keep
                                         for i in range(0, len(ids), 64)])
                label = first_of_cluster(linked)
                new = label != np.arange(len(ids))
                a, b = ids[new], ids[label[new]]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return compare


def in_block_pairs(rows: DataFrame, key: str, blocks: str, id_: str) -> DataFrame:
    """rows dealt to one of so many blocks, and repeated for each pair of blocks it is in.

    The column key becomes a hash of the pair, and inner tells the pair (i, i).
    """
    mine = F.pmod(F.xxhash64(id_, F.lit("block")), F.col(blocks)).cast("int")
    rows = rows.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
    low, high = F.least("mine", "other"), F.greatest("mine", "other")
    return (rows.withColumns({key: F.xxhash64(key, low, high), "inner": low == high}).drop("other", blocks))


def candidate_links(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) that connect all sets (id, sketch, paths) which may reach the similarity.

    Hubs and the ends of links are the smallest ids there are, so that the same links
    come out of many buckets and few different ones are left.
    """
    keep, near_hub = similarity - MARGIN, 2 * similarity - 1 - MARGIN
    sketches = sets.select("id", "sketch")
    nodes = sets.select(F.explode("paths").alias("path"), "id")
    found = []
    for level in range(DEPTH):
        last = level == DEPTH - 1
        sizes = saved(nodes.groupBy("path").agg(F.count("*").alias("size"), F.min("id").alias("hub"))
                      .filter("size > 1"), "path-sizes")
        live = nodes.join(sizes, "path").join(sketches, "id")
        small = live.filter(F.lit(last) | (F.col("size") <= BUCKET))
        small = in_block_pairs(small.withColumn("blocks", F.ceil(F.col("size") / BUCKET)), "path", "blocks", "id")
        found.append(saved(small.select("path", "id", "sketch").repartition("path").sortWithinPartitions("path", "id")
                           .mapInArrow(compare_buckets(keep), "a bigint, b bigint"), "links"))
        if last or not sizes.filter(F.col("size") > BUCKET).limit(1).count():
            break
        hubs = saved(sizes.filter(F.col("size") > BUCKET).select("path", "hub")
                     .join(sketches.select(F.col("id").alias("hub"), F.col("sketch").alias("hub_sketch")), "hub"), "hubs")
        on = saved(nodes.join(hubs, "path").join(sketches, "id").select("path", "id", "sketch", "hub", "hub_sketch")
                   .mapInArrow(past_hubs(near_hub, similarity), "path bigint, id bigint, hub bigint"), "paths")
        found.append(on.filter("path is null").select(F.col("id").alias("a"), F.col("hub").alias("b")))
        nodes = on.filter("path is not null").select("path", "id")
    out = found[0]
    for part in found[1:]:
        out = out.union(part)
    return out


def with_shingles(letters: np.ndarray) -> Callable:
    """Each row with its shingles in place of its text, which is the last column."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([x.tobytes() for x in shingle_sets(batch.column(batch.num_columns - 1), letters)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sets], [*batch.schema.names[:-1], "shingles"])
    return cut


def exact_links(similarity: float) -> Callable:
    """For each set in a pair of blocks: its links there, and the first set that they lead to."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches):
            ids, block, inner = group["id"].to_numpy(), group["mine"].to_numpy(), group["inner"][0].as_py()
            sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
            sizes = np.array([len(x) for x in sets])
            _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            row = np.repeat(np.arange(len(ids)), sizes)
            shared = count > 1
            place = np.cumsum(shared) - 1
            row, code = row[shared[code]], place[code[shared[code]]]
            common = np.zeros((len(ids), len(ids)), np.float32)
            for low in range(0, int(shared.sum()), 4096):
                mine = (code >= low) & (code < low + 4096)
                held = np.zeros((len(ids), 4096), np.float32)
                held[row[mine], code[mine] - low] = 1
                common += held @ held.T
            linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
            if not inner:
                linked &= block[:, None] != block
            np.fill_diagonal(linked, False)
            root = ids[first_of_cluster(linked)]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked.sum(axis=1), pa.int64()), pa.array(root)],
                                             ["id", "links", "root"])
    return compare


def compared_in_groups(docs: DataFrame, texts: DataFrame, candidates: DataFrame, similarity: float,
                       letters: np.ndarray = WORD_BYTE) -> DataFrame:
    """id, links and root of each set, once for each part of its group that it was compared with.

    texts are (id, n), a doc_id for each set and the set's size; candidates (a, b) tie them
    into groups.  links counts the set's links there, and root is a set that they lead to.
    """
    groups = components(candidates)
    members = groups.join(texts.select(F.col("id").alias("node"), "n"), "node")
    weight = F.greatest("n", F.lit(LEAST_WEIGHT))
    blocks = members.groupBy("root").agg(F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("blocks"))
    members = saved(members.join(blocks, "root").select(F.col("node").alias("id"), "root", "blocks"), "members")
    chosen = docs.join(members, docs["doc_id"] == members["id"]).select("root", "id", "blocks", "text")
    sets = saved(chosen.mapInArrow(with_shingles(letters), "root bigint, id bigint, blocks bigint, shingles binary")
                 .dropDuplicates(["id"]), "shingles")
    return saved(in_block_pairs(sets, "root", "blocks", "id").select("root", "id", "mine", "inner", "shingles")
                  .repartition("root").sortWithinPartitions("root", "id")
                  .mapInArrow(exact_links(similarity), "id bigint, links bigint, root bigint"), "exact-links")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id and n_links for every row of docs (doc_id bigint, text).

    class_id is the smallest doc_id that links and copies lead to.  n_links counts the
    other different texts that the document's text is linked to.
    """
    send_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    runs = runs_needed(recall, similarity)
    marks = saved(docs.mapInArrow(lambda batches: sketch_batches(batches, runs),
                                  "doc_id bigint, digest binary, n int, sketch binary, paths array<bigint>"), "sketches")
    texts = saved(marks.filter("digest is not null and doc_id is not null").groupBy("digest")
                  .agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.first("paths").alias("paths")), "texts")
    parts = compared_in_groups(docs, texts, candidate_links(texts, similarity), similarity)
    counts = parts.groupBy("id").agg(F.sum("links").alias("n_links")).filter("n_links > 0")
    classes = components(parts.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = saved(counts.join(classes, counts["id"] == classes["node"]).select("id", "root", "n_links"), "classes")
    known = saved(texts.select("digest", "id").join(linked, "id", "left").select(
        "digest", F.coalesce("root", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "classes")
    return marks.select("doc_id", "digest").join(known, "digest", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """docs without those that are near duplicates of one with a smaller doc_id."""
    gone = saved(near_duplicates(docs).filter("doc_id <> class_id").select("doc_id"), "near-copies")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
