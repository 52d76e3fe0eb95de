"""Connected components of a large graph, by repeated star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.shipping import send_package
from citypulse.llm.storage import saved

# Edges of one node that are joined in one task, and how many nodes at most may have more.
PART_EDGES = 1000
MOST_HUBS = 100_000
# Edges that a task contracts at once.
FOREST_EDGES = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node that edges (a, b) connect with a smaller one, and the smallest of these."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    hung = root != np.arange(len(nodes))
    return nodes[hung], nodes[root[hung]]


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stars (u, v) that connect the same nodes as the edges, a part of them at a time."""
    def contracted() -> pa.RecordBatch:
        a, b = (np.concatenate([x.column(i).to_numpy() for x in held]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in stars(a, b)], ["u", "v"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= FOREST_EDGES:
            yield contracted()
            held = []
    if held:
        yield contracted()


def contracted(edges: DataFrame) -> DataFrame:
    return saved(edges.toDF("a", "b").filter("a <> b").mapInArrow(contract, "u bigint, v bigint"), "edges")


def beside_least(rows: DataFrame, least: DataFrame, edges: int) -> DataFrame:
    """rows (u, v) with m, the m of u in least (u, m, n).

    n counts the rows of u.  The rows of a node with many are dealt by v, and its one row of
    least is repeated for each part.  The list of such nodes is short whatever the number of edges.
    """
    part = max(PART_EDGES, 2 * edges // MOST_HUBS)
    parts = F.ceil(F.col("n") / part).cast("int")
    hubs = F.broadcast(least.filter(F.col("n") > part).select("u", parts.alias("parts")))
    dealt = rows.join(hubs, "u", "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("v"), "parts"), F.lit(0)).cast("int"))
    repeated = least.select("u", "m", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    return dealt.join(repeated, ["u", "part"]).select("u", "v", "m")


def components(edges: DataFrame) -> DataFrame:
    """node and root, its component's smallest node, for every node in edges (a, b), both bigint.

    Steps take turns to hang a node's larger neighbours on its smallest one, and its smaller
    neighbours and itself, until only stars remain.  Each task first contracts the edges it
    has.  A node's neighbours are reduced by partial aggregation and never gathered, so a
    centre may have any number of them.  Nulls and loops are ignored.
    """
    send_package(edges.sparkSession)
    edges, upward = contracted(edges.select("a", "b")), False
    while True:
        # Each node is beside itself where it has larger neighbours, so in a star all nodes have one v.
        least = saved(edges.union(edges.select("v", "v")).groupBy("u").agg(
            F.min("v").alias("m"), F.max("v").alias("most"), F.count("*").alias("n")), "least")
        if least.filter("m <> most").isEmpty():
            return least.select(F.col("u").alias("node"), F.col("m").alias("root"))
        rows = edges.select(F.col("v").alias("u"), F.col("u").alias("v")) if upward else edges
        hung = beside_least(rows, least, edges.count()).select("v", "m")
        edges, upward = contracted(hung if upward else hung.union(least.select("u", "m"))), not upward
