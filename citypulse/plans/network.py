"""Subway line and station side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.functions.text import STATION_SUFFIX
from citypulse.plans import inputs
from citypulse.sources import network
from citypulse.plans import reference_ctes as _q

# District used when none is given.
DEFAULT_DISTRICT = "白石区"


def normalise_station(name: str) -> str:
    """Drop one trailing '站' from a station name given as a parameter."""
    return name[: -len(STATION_SUFFIX)] if name.endswith(STATION_SUFFIX) else name


def line_stops_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line stops with their 1-based position along the line from file order."""
    return inputs.line_stops(spark, data_dir)


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines serving each station; transfer stations have more than one."""
    return network.station_lines(inputs.line_stops(spark, data_dir))


def station_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station to district map on bare station names."""
    return network.station_districts(inputs.district_lines(spark, data_dir))


def district_stations(spark: SparkSession, data_dir: str, district: str = DEFAULT_DISTRICT) -> DataFrame:
    """Subway stations of one district."""
    return network.district_stations(inputs.district_lines(spark, data_dir), district)


# Reference SQL (DuckDB over the raw tables) stating what each table holds.
LINE_STOPS_LOAD_SQL = "WITH " + _q.LINE_STOPS + "SELECT line, pos, station, translate, transfer, stop_order FROM line_stops"
STATION_LINES_SQL = "WITH " + _q.LINE_STOPS + """
SELECT station, list_sort(list(DISTINCT line)) AS lines, count(DISTINCT line) > 1 AS transfer
FROM line_stops GROUP BY station"""
STATION_DISTRICTS_SQL = "WITH " + _q.STATION_ROWS + """
SELECT regexp_replace(name, '地铁站$', '') AS station, min(district) AS district, bool_or(name LIKE '%地铁站') AS subway
FROM station_rows GROUP BY 1"""
DISTRICT_STATIONS_SQL = "WITH " + _q.STATION_ROWS + f"""
SELECT DISTINCT station FROM subway_members WHERE district = '{DEFAULT_DISTRICT}'"""
