"""Shares of polygon areas, by cutting polygons into pieces that no outline crosses.

A zone is cut at the x of every corner and crossing of the outlines in its bounding box.
Between two such cuts the outlines don't cross, so they part the strip into trapezoids, and one
inner point tells where a whole trapezoid belongs.  Zones and districts thus follow the same
point lookups as everywhere else, for rings that cross themselves or overlap too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.geometry import point_in_edges, ring_edges
from citypulse.operators.spatial import CellIndex, cell_of, locate

# Shares below this are left out.
MIN_SHARE = 0.0001


def _slope(e: Column) -> Column:
    return (e["yj"] - e["yi"]) / (e["xj"] - e["xi"])


def _spans(e: Column, x: Column) -> Column:
    return (F.least(e["xi"], e["xj"]) <= x) & (x <= F.greatest(e["xi"], e["xj"])) & (e["xi"] != e["xj"])


def _crossing(a: Column, b: Column) -> Column:
    """The x at which two edges cross, else null."""
    upright = (a["xi"] == a["xj"]) | (b["xi"] == b["xj"])
    turn = F.when(~upright, F.nullif(_slope(a) - _slope(b), F.lit(0.0)))
    x = a["xi"] + (b["yi"] - a["yi"] + _slope(b) * (a["xi"] - b["xi"])) / turn
    return F.when(_spans(a, x) & _spans(b, x), x)


def _steps(values: Column) -> Column:
    """Pairs of neighbours in an ordered array."""
    n = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, 1, n), F.slice(values, 2, n), lambda low, high: F.struct(low.alias("low"), high.alias("high")))


def _in_cells(polygons: DataFrame, index: CellIndex, xs: Column, ys: Column) -> DataFrame:
    """Rows repeated for each cell of the index that the extent of xs and ys touches."""
    def cells(values: Column, low: float, high: float) -> Column:
        first, last = (F.least(F.greatest(cell_of(v, low, high, index.n), F.lit(0)), F.lit(index.n - 1))
                       for v in (F.array_min(values), F.array_max(values)))
        return F.explode(F.sequence(first, last))

    box = index.box
    return polygons.withColumn("cx", cells(xs, box.min_x, box.max_x)).withColumn("cy", cells(ys, box.min_y, box.max_y))


def district_shares(zones: DataFrame, districts: DataFrame, index: CellIndex) -> DataFrame:
    """ord, zone_id, district, share: how much of each zone's area lies in each district.

    index is that of the districts.  A zone without area has no row.
    """
    zone_cells = _in_cells(zones, index, F.col("ring.x"), F.col("ring.y")).select("ord", "cx", "cy")
    borders = districts.select(F.explode(ring_edges(F.col("ring"))).alias("edge"))
    border_cells = _in_cells(borders, index, F.array("edge.xi", "edge.xj"), F.array("edge.yi", "edge.yj"))
    near = zone_cells.join(border_cells, ["cx", "cy"]).groupBy("ord").agg(F.collect_set("edge").alias("near"))
    outlines = zones.select("ord", "zone_id", "ring", ring_edges(F.col("ring")).alias("edges")).join(near, "ord", "left").withColumn(
        "lines", F.when(F.col("near").isNull(), F.col("edges")).otherwise(F.concat("edges", "near")))

    lines, x, y = F.col("lines"), F.col("x"), F.col("y")
    crossings = F.flatten(F.transform(lines, lambda a: F.transform(lines, lambda b: _crossing(a, b))))
    inside = F.filter(F.concat(F.transform(lines, lambda e: e["xi"]), crossings),
                      lambda v: v.between(F.array_min("ring.x"), F.array_max("ring.x")))
    strips = outlines.withColumn("cuts", F.array_sort(F.array_distinct(inside))).select(
        "ord", "zone_id", "edges", "lines", F.explode(_steps(F.col("cuts"))).alias("strip")).select(
        "ord", "zone_id", "edges", "lines", ((F.col("strip.low") + F.col("strip.high")) / 2).alias("x"),
        (F.col("strip.high") - F.col("strip.low")).alias("width"))
    heights = F.array_sort(F.transform(F.filter(lines, lambda e: _spans(e, x)), lambda e: e["yi"] + _slope(e) * (x - e["xi"])))
    pieces = strips.select("ord", "zone_id", "edges", "x", "width", F.explode(_steps(heights)).alias("piece")).select(
        "ord", "zone_id", "edges", "x", ((F.col("piece.low") + F.col("piece.high")) / 2).alias("y"),
        (F.col("width") * (F.col("piece.high") - F.col("piece.low"))).alias("area"))
    owned = pieces.where((F.col("area") > 0) & point_in_edges(F.col("edges"), x, y)).drop("edges")
    areas = locate(owned, index, "district", "x", "y").groupBy("ord", "zone_id", "district").agg(F.sum("area").alias("area"))
    share = F.col("area") / F.sum("area").over(Window.partitionBy("ord"))
    return areas.select("ord", "zone_id", "district", share.alias("share")).where(F.col("share") >= MIN_SHARE)
