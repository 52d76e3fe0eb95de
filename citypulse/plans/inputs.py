"""Loading of the raw tables and the side indexes the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.operators.spatial import CellIndex, zone_and_district_indexes
from citypulse.sources import geo, network
from citypulse.sources.cards import subway_taps
from citypulse.sources.tables import read_table
from citypulse.operators.trips import subway_trips


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.zones(read_table(spark, data_dir, "geo_docs"))


def districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.districts(read_table(spark, data_dir, "geo_docs"))


def indexes(spark: SparkSession, data_dir: str) -> tuple[CellIndex, CellIndex]:
    """Zone and district cell indexes of the polygon documents."""
    return zone_and_district_indexes(zones(spark, data_dir), districts(spark, data_dir))


def line_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.line_stops(read_table(spark, data_dir, "line_stop_lines"))


def district_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_district_lines")


def trips(spark: SparkSession, data_dir: str, keep_same_station: bool = False) -> DataFrame:
    """Subway trips of the whole card feed."""
    taps = subway_taps(read_table(spark, data_dir, "card_taps"), keep_raw=True)
    return subway_trips(taps, keep_same_station)
