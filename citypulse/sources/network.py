"""Subway network side files: line stops and the station to district list.

Line stop lines: 0 line, 1 station, 2 romanised name, 3 other lines at the
station, 4 stated order.  The order of lines in the file is the stop order;
`line_no` carries it.  Station district lines: 0 name (subway stations end in
'地铁站', bus stops in '公交站'), 1 lon, 2 lat, 3 district, 4 kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.text import SUBWAY_SUFFIX, field, fields, is_decimal, strip_station_suffix, strip_subway_suffix


def line_stops(stop_lines: DataFrame) -> DataFrame:
    """line, pos (1-based rank of file position within the line), station, translate, transfer, stop_order."""
    f = fields("line")
    parsed = stop_lines.select(
        "line_no",
        field(f, 0).alias("line"),
        strip_station_suffix(field(f, 1)).alias("station"),
        field(f, 2).alias("translate"),
        field(f, 3).alias("transfer"),
        field(f, 4).alias("stop_order"),
    )
    w = Window.partitionBy("line").orderBy("line_no")
    return parsed.select(
        "line",
        F.row_number().over(w).alias("pos"),
        "station",
        "translate",
        "transfer",
        "stop_order",
    )


def station_positions(stops: DataFrame) -> DataFrame:
    """(line, station, pos) with a station's position = its first pos on the line."""
    return stops.groupBy("line", "station").agg(F.min("pos").alias("pos"))


def station_lines(stops: DataFrame) -> DataFrame:
    """Each station with its sorted distinct lines; transfer when more than one."""
    return (
        stops.groupBy("station")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
        .withColumn("transfer", F.size("lines") > 1)
    )


def _district_rows(district_lines: DataFrame) -> DataFrame:
    f = fields("line")
    return district_lines.select(field(f, 0).alias("name"), field(f, 3).alias("district"))


def station_districts(district_lines: DataFrame) -> DataFrame:
    """One row per normalised station: smallest district, and whether it is a subway station."""
    return (
        _district_rows(district_lines)
        .select(
            strip_subway_suffix(F.col("name")).alias("station"),
            "district",
            F.col("name").endswith(SUBWAY_SUFFIX).alias("subway"),
        )
        .groupBy("station")
        .agg(F.min("district").alias("district"), F.max("subway").alias("subway"))
    )


def subway_station_districts(district_lines: DataFrame) -> DataFrame:
    """Distinct (station, district) of rows naming a subway station ('地铁站').

    A station listed under two districts belongs to both; a row without the
    subway suffix never counts.  This is the membership used by district filters.
    """
    return (
        _district_rows(district_lines)
        .where(F.col("name").contains(SUBWAY_SUFFIX))
        .select(strip_subway_suffix(F.col("name")).alias("station"), "district")
        .distinct()
    )


def district_stations(district_lines: DataFrame, district: str) -> DataFrame:
    """Subway stations of one district."""
    return (
        subway_station_districts(district_lines)
        .where(F.col("district") == district)
        .select("station")
        .distinct()
    )


def station_points(district_lines: DataFrame, suffix: str = SUBWAY_SUFFIX) -> DataFrame:
    """station, lon, lat of the stations whose listed names end in suffix; the first listed position of a station counts.

    Rows with another name or with a position that isn't a pair of numbers are left out.
    """
    f = fields("line")
    rows = district_lines.select("line_no", field(f, 0).alias("name"), field(f, 1).alias("x"), field(f, 2).alias("y"))
    good = rows.where(F.col("name").endswith(suffix) & is_decimal(F.col("x")) & is_decimal(F.col("y")))
    return good.groupBy(F.col("name").substr(F.lit(1), F.length("name") - len(suffix)).alias("station")).agg(
        F.min_by(F.struct(F.col("x").cast("double").alias("lon"), F.col("y").cast("double").alias("lat")), "line_no").alias("at")
    ).select("station", "at.lon", "at.lat")
