"""Density clusters of places, over a grid whose cells are small enough to belong together.

Two places are near when they are at most eps_m metres apart.  A place is busy when enough
visits lie near it, and busy places that chains of near ones connect form a cluster.

All places of one grid cell are near each other.  So a cell with enough visits is busy as a
whole, and only places of emptier cells are compared with those around them: a crowded spot
takes time in proportion to its places.  Cells are then linked where two of their busy places
are near.  Only a cell's outermost places can be the nearest to another cell, so only
those are compared.  Chains aren't followed across the 180th meridian or the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.geometry import EARTH_KM, great_circle_km
from citypulse.session import materialize


class Grid:
    """Cells with a diagonal just under eps_m metres, in rows of equal latitude."""

    def __init__(self, eps_m: float):
        self.eps_km = eps_m / 1000
        degrees = math.degrees(self.eps_km / EARTH_KM)  # of latitude
        self.reach, self.height = degrees * 1.001, degrees / math.sqrt(2) * 0.999

    def row(self, lat: Column) -> Column:
        return F.floor(lat / self.height)

    def column(self, lon: Column, row: Column) -> Column:
        """Cells are as wide as they are high where their row is widest, nearest to the equator."""
        widest = F.least(F.abs(row), F.abs(row + 1)) * self.height
        return F.floor(lon * F.cos(F.radians(widest)) / self.height)

    def around(self, lon: Column, lat: Column, above: bool = False) -> Column:
        """(cy, cx) of all cells that may hold a place near this one; if above, only in higher rows."""
        # A place near this one is at most so far away in longitude, at the latitude furthest from the equator.
        furthest = F.least(F.abs(lat) + self.reach, F.lit(89.9))
        across = self.reach / F.cos(F.radians(furthest))
        rows = F.sequence(self.row(lat) + 1 if above else self.row(lat - self.reach), self.row(lat + self.reach))
        return F.flatten(F.transform(rows, lambda y: F.transform(
            F.sequence(self.column(lon - across, y), self.column(lon + across, y)), lambda x: F.struct(y.alias("cy"), x.alias("cx")))))

    def near(self, a: str, b: str) -> Column:
        return great_circle_km(F.col(f"{a}lon"), F.col(f"{a}lat"), F.col(f"{b}lon"), F.col(f"{b}lat")) <= self.eps_km


def busy_places(places: DataFrame, grid: Grid, least: int) -> DataFrame:
    """The places (lon, lat, n visits) with at least `least` visits near them, with their cell (cy, cx)."""
    placed = places.withColumn("cy", grid.row(F.col("lat"))).withColumn("cx", grid.column(F.col("lon"), F.col("cy")))
    full = placed.groupBy("cy", "cx").agg(F.sum("n").alias("visits"))
    counted = placed.join(full, ["cy", "cx"])
    sparse = counted.where(F.col("visits") < least).select(
        F.struct("lon", "lat", "n", "cy", "cx").alias("place"), F.col("lon").alias("a_lon"), F.col("lat").alias("a_lat"),
        F.explode(grid.around(F.col("lon"), F.col("lat"))).alias("cell")).select("*", "cell.*").drop("cell")
    near = sparse.join(placed, ["cy", "cx"]).where(grid.near("a_", "")).groupBy("place").agg(F.sum("n").alias("visits"))
    return counted.where(F.col("visits") >= least).select("lon", "lat", "n", "cy", "cx").unionByName(
        near.where(F.col("visits") >= least).select("place.*"))


def linked_cells(busy: DataFrame, grid: Grid) -> DataFrame:
    """Pairs of cells (a, b), structs of cy and cx, with busy places near each other."""
    cell = F.struct("cy", "cx")

    def edge(along: str, across: str, outermost: Column) -> DataFrame:
        return busy.groupBy("cy", "cx", along).agg(outermost.alias(across)).select(cell.alias("cell"), "lon", "lat")

    def pairs(low: DataFrame, high: DataFrame, cells: Column) -> DataFrame:
        sent = low.select(F.col("cell").alias("a"), F.col("lon").alias("a_lon"), F.col("lat").alias("a_lat"), F.explode(cells).alias("b"))
        other = high.select(F.col("cell").alias("b"), "lon", "lat")
        return sent.where("a != b").join(other, "b").where(grid.near("a_", "")).select("a", "b").distinct()

    # To cells in higher rows from the top of each column of places, and to cells on the right in the same row.
    lon, lat = F.col("lon"), F.col("lat")
    upward = pairs(edge("lon", "lat", F.max("lat")), edge("lon", "lat", F.min("lat")), grid.around(lon, lat, above=True))
    rightward = F.filter(grid.around(lon, lat), lambda c: (c["cy"] == F.col("cell.cy")) & (c["cx"] > F.col("cell.cx")))
    return upward.unionByName(pairs(edge("lat", "lon", F.max("lon")), edge("lat", "lon", F.min("lon")), rightward))


def groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """node and root, the smallest node that links (a, b) connect it with.

    Each round offers the smallest root among a node's neighbours to the node and to its
    root, so that all nodes below that root follow.  Then each takes its new root's own.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")))
    roots = materialize(nodes.select("node", F.col("node").alias("root")))
    while True:
        offered = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("offer"))
        takers = F.explode(F.array("node", "root")).alias("node")
        best = offered.join(roots, "node").where("offer < root").select(takers, "offer").groupBy("node").agg(F.min("offer").alias("offer"))
        hung = materialize(roots.join(best, "node", "left").select("node", F.col("root").alias("old"), F.least("root", "offer").alias("via")))
        if hung.where("via != old").isEmpty():
            return roots
        roots = materialize(hung.select("node", "via").join(hung.select(F.col("node").alias("via"), F.col("via").alias("root")), "via").select("node", "root"))


def clusters(places: DataFrame, eps_m: float, least: int) -> DataFrame:
    """lon, lat and cluster of the busy ones among distinct places (lon, lat, n visits)."""
    grid = Grid(eps_m)
    busy = materialize(busy_places(places, grid, least))
    cell = F.struct("cy", "cx").alias("node")
    found = groups(busy.select(cell).distinct(), linked_cells(busy, grid))
    return busy.select("lon", "lat", cell).join(found, "node").select("lon", "lat", F.col("root").alias("cluster"))
