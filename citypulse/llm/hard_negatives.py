"""Hard-negative mining: rows that look like an anchor's positives but have another label.

Contrastive training wants, for each anchor and each of its nearest rows of the same label
(its positives), rows of other labels whose score comes close to the positive's without
reaching it.  Scores are inner products of whole numbers and exact: vectors are scaled and
rounded down, and each block of scores is multiplied modulo several small primes in single
precision, where no sum exceeds 2^24, and put together by the Chinese remainder theorem.

Anchors and rows are dealt into blocks by a hash, and each task takes one block of either
side.  It keeps only the best rows of each anchor (or of each anchor and positive), which a
window function then ranks over all blocks.  So memory doesn't depend on the sizes of labels
or on how often a vector repeats.

Rows take no part if their id, label or vector is null, or if a component is null, not
finite or larger than LARGEST after scaling, beyond which a score might not fit a long.  Of
rows that repeat an id the smallest (label, vector) counts.  Shorter vectors are filled with
zeros.  Higher scores come first, then smaller ids.  An anchor without positives, and a
positive without negatives, have no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.shipping import send_package
from citypulse.llm.storage import saved

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
FROM_PERCENT, TO_PERCENT = 50, 95  # of the positive's score

# A residue is at most 125 from zero, so 1024 products add up to less than 2^24.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
EXACT_TERMS = 1024
LARGEST = 1 << 20
ANCHOR_BLOCK, ROW_BLOCK, TILE = 4096, 8192, 512


def centred(x: np.ndarray, prime: int) -> np.ndarray:
    """x modulo the prime, as the residue closest to zero."""
    half = prime // 2
    return (x + half) % prime - half


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left @ right.T of whole numbers, through residues in single precision."""
    def longest(x: np.ndarray) -> float:
        return float(np.sqrt((x.astype(np.float64)**2).sum(axis=1).max(initial=0)))

    limit, product, total = 2.01 * longest(left) * longest(right) + 2, 1, None
    for prime in PRIMES:
        if total is not None and product > limit:
            break
        a, b = centred(left, prime).astype(np.float32), centred(right, prime).astype(np.float32)
        residue = np.zeros((len(left), len(right)), np.int64)
        for low in range(0, left.shape[1], EXACT_TERMS):
            residue += (a[:, low:low + EXACT_TERMS] @ b[:, low:low + EXACT_TERMS].T).astype(np.int64)
        if total is None:
            total = centred(residue, prime)
        else:  # the next digit in mixed radix; digits close to zero keep the sign
            total += product * centred((residue - total) % prime * pow(product, -1, prime), prime)
        product *= prime
    return total


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector, filled with zeros up to the width."""
    vectors = vectors.combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = vectors.flatten()
    return out


class Best:
    """The k best candidates (score, id) of each row so far; ids are offered in rising order."""

    def __init__(self, rows: int, k: int):
        self.k = k
        self.row, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.floor = np.full(rows, np.iinfo(np.int64).min)  # what a new score has to exceed

    def offer(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        allowed = allowed & (scores > self.floor[:, None])
        crowded = np.flatnonzero(allowed.sum(axis=1) > self.k)
        if len(crowded):  # leave out what can't be among the best of these columns alone
            some = np.where(allowed[crowded], scores[crowded], np.iinfo(np.int64).min)
            at = some.shape[1] - self.k
            allowed[crowded] &= some >= np.partition(some, at, axis=1)[:, at, None]
        row, column = np.nonzero(allowed)
        row, score, new = (np.concatenate(x) for x in (
            (self.row, row), (self.score, scores[row, column]), (self.id, ids[column])))
        order = np.lexsort((new, -score, row))
        row, score, new = row[order], score[order], new[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        full = place == self.k - 1
        self.floor[row[full]] = score[full]
        self.row, self.score, self.id = (x[place < self.k] for x in (row, score, new))


def tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of all anchors with some rows at a time, the rows' ids and labels, by rising id."""
    rows = rows.sort_by("id")
    width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (anchors, rows))
    left, right = matrix(anchors["vector"], width), matrix(rows["vector"], width)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    for low in range(0, len(ids), TILE):
        part = slice(low, low + TILE)
        yield exact_products(left, right[part]), ids[part], labels[part]


def nearest_alike(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        best = Best(len(own), k)
        if len(own):
            for scores, ids, labels in tiles(anchors, rows):
                best.offer(scores, (label[:, None] == labels) & (own[:, None] != ids), ids)
        return pa.table({"anchor_id": own[best.row], "positive_id": best.id, "positive_score": best.score})
    return search


def nearest_different(k: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Of rows with another label, the best between low and high percent of each positive's score."""
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positives"].combine_chunks()
        size = np.diff(positives.offsets.to_numpy())
        inner = positives.flatten()
        chosen, goal = (inner.field(i).to_numpy() for i in (0, 1))
        first = np.cumsum(size) - size
        bests = [Best(int((size > place).sum()), k) for place in range(int(size.max(initial=0)))]
        if bests:
            for scores, ids, labels in tiles(anchors, rows):
                other = label[:, None] != labels
                for place, best in enumerate(bests):
                    having = size > place
                    aim, some = goal[first[having] + place, None], scores[having]
                    best.offer(some, other[having] & (low * aim <= 100 * some) & (100 * some <= high * aim), ids)
        none = np.zeros(0, np.int64)
        at = [np.flatnonzero(size > place)[best.row] for place, best in enumerate(bests)]
        which = np.concatenate([none, *(first[rows_] + place for place, rows_ in enumerate(at))])
        return pa.table({"anchor_id": own[np.concatenate([none, *at])], "positive_id": chosen[which], "positive_score": goal[which],
                         "negative_id": np.concatenate([none, *(b.id for b in bests)]),
                         "negative_score": np.concatenate([none, *(b.score for b in bests)])})
    return search


def in_pairs(side: DataFrame, own: int, others: int, anchors: bool) -> DataFrame:
    """side dealt into own blocks, each row once for every block of the other side."""
    mine, other = F.pmod(F.xxhash64("id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
    rows = side.withColumns({"mine": mine, "other": other})
    pair = F.col("mine") * others + F.col("other") if anchors else F.col("other") * own + F.col("mine")
    return rows.select(pair.cast("bigint").alias("pair"), *side.columns)


def ranked(rows: DataFrame, keys: list[str], score: str, id_: str, k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(score), id_)
    return rows.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = FROM_PERCENT, high: int = TO_PERCENT, scale: int = SCALE) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    vectors are (vec_id bigint, embedding array of numbers, label int); is_anchor is a condition on
    vec_id and label.  Negatives score from low to high percent of the positive's score.
    """
    send_package(vectors.sparkSession)
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * F.when(
        F.abs(x) <= LARGEST / scale, x.cast("double"))))
    rows = (vectors.select(F.col("vec_id").alias("id"), F.col("label").cast("int").alias("label"), whole.alias("vector"))
            .filter("id is not null and label is not null and vector is not null and forall(vector, x -> x is not null)")
            .withColumn("vector", F.col("vector").cast("array<int>"))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    rows = saved(rows, "vectors")
    anchors = rows.withColumn("vec_id", F.col("id")).filter(is_anchor).drop("vec_id")
    row_blocks = max(1, -(-rows.count() // ROW_BLOCK))
    anchor_blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    others = in_pairs(rows, row_blocks, anchor_blocks, False).groupBy("pair")

    alike = in_pairs(anchors, anchor_blocks, row_blocks, True).groupBy("pair").cogroup(others).applyInArrow(
        nearest_alike(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    chosen = ranked(alike, ["anchor_id"], "positive_score", "positive_id", positives)
    lists = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    with_positives = saved(anchors.join(lists, "id"), "anchors")
    different = in_pairs(with_positives, anchor_blocks, row_blocks, True).groupBy("pair").cogroup(others).applyInArrow(
        nearest_different(negatives, low, high),
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return ranked(different, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
