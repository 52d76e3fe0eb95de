"""Nearest station of each point, through a grid of candidate lists.

The stations' box is cut into cells.  By the triangle inequality a cell's points can only be
nearest to stations that lie at most a cell's diagonal further from its centre than the
centre's own nearest one, so each cell lists those few.  Points outside the box have all
stations as candidates.  The table of cells is bounded by the list of stations, and points
are compared with their cell's candidates only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.geometry import great_circle_km

CELLS = 64
MARGIN_DEGREES = 0.02  # that the grid reaches beyond the stations
SLACK_KM = 0.001  # for rounding


def _distances(stations: Column, lon: Column, lat: Column) -> Column:
    return F.transform(stations, lambda s: great_circle_km(lon, lat, s["lon"], s["lat"]))


class NearestStation:
    """Candidates of each cell for stations (station, lon, lat)."""

    def __init__(self, stations: DataFrame, cells: int = CELLS):
        ends = stations.agg(F.min("lon"), F.min("lat"), F.max("lon"), F.max("lat")).first()
        west, south, east, north = (x or 0.0 for x in ends)
        self.west, self.south, self.cells = west - MARGIN_DEGREES, south - MARGIN_DEGREES, cells
        self.width, self.height = ((b - a + 2 * MARGIN_DEGREES) / cells for a, b in ((west, east), (south, north)))
        every = stations.agg(F.sort_array(F.collect_list(F.struct("station", "lon", "lat"))).alias("all"))
        grid = every.select("all", F.explode(F.sequence(F.lit(0), F.lit(cells * cells - 1))).alias("id")).select(
            "all", (F.col("id") % cells).alias("cx"), F.floor(F.col("id") / cells).cast("int").alias("cy"))
        lon, lat = (F.col("cx") + 0.5) * self.width + self.west, (F.col("cy") + 0.5) * self.height + self.south
        # A corner is furthest from the centre where degrees of longitude are widest.
        reach = F.greatest(*(great_circle_km(lon, lat, lon + self.width / 2, lat + side * self.height / 2) for side in (-1, 1)))
        limits = grid.select("cx", "cy", "all", _distances(F.col("all"), lon, lat).alias("km"), reach.alias("reach"))
        limits = limits.withColumn("limit", F.array_min("km") + 2 * F.col("reach") + SLACK_KM)
        listed = limits.select("cx", "cy", F.filter("all", lambda s, i: F.get("km", i) <= F.col("limit")).alias("near"))
        self.candidates = listed.union(every.select(F.lit(-1), F.lit(-1), "all"))

    def add(self, points: DataFrame, name: str, lon: str, lat: str) -> DataFrame:
        """points with NAME_station and NAME_m, the nearest station and its distance in metres.

        Ties go to the smallest name.  Both are null without stations or without a position.
        """
        x, y = (F.floor((F.col(c) - low) / size).cast("int") for c, low, size in (
            (lon, self.west, self.width), (lat, self.south, self.height)))
        inside = x.between(0, self.cells - 1) & y.between(0, self.cells - 1)
        keyed = points.withColumns({"_cx": F.when(inside, x).otherwise(-1), "_cy": F.when(inside, y).otherwise(-1)})
        joined = keyed.join(self.candidates.toDF("_cx", "_cy", "_near"), ["_cx", "_cy"], "left")
        best = F.array_min(F.transform("_near", lambda s: F.struct(
            great_circle_km(F.col(lon), F.col(lat), s["lon"], s["lat"]).alias("km"), s["station"].alias("station"))))
        found = joined.withColumn("_best", F.when(F.col(lon).isNotNull() & F.col(lat).isNotNull(), best))
        return found.select(*points.columns, F.col("_best.station").alias(f"{name}_station"), (F.col("_best.km") * 1000).alias(f"{name}_m"))
