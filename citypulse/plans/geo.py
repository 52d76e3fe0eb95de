"""Polygon documents, the cell index and point to zone / district lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.areas import district_shares
from citypulse.operators.spatial import district_index, grid_listing, locate, zone_index
from citypulse.plans import inputs
from citypulse.sources import gps
from citypulse.plans import reference_ctes as _q


def zones_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zone in document order with ring and document box."""
    return inputs.zones(spark, data_dir)


def districts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per district in document order with its ring."""
    return inputs.districts(spark, data_dir)


def zone_grid_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 x 50 cell index: candidate zone ids per cell, in document order."""
    return grid_listing(zone_index(inputs.zones(spark, data_dir)))


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    taxi = gps.taxi_fixes(inputs.feed(spark, data_dir, "taxi_gps")).select("lon", "lat")
    car = gps.car_fixes(inputs.feed(spark, data_dir, "car_gps")).select("lon", "lat")
    return taxi.unionByName(car).distinct()


def point_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone of every distinct GPS position of the taxi and car feeds."""
    zidx, _ = inputs.indexes(spark, data_dir)
    return locate(_positions(spark, data_dir), zidx, "zone")


def point_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """District of every distinct GPS position of the taxi and car feeds."""
    _, didx = inputs.indexes(spark, data_dir)
    return locate(_positions(spark, data_dir), didx, "district")


def zone_district_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each zone's area per district, to spread zone figures over districts."""
    districts = inputs.districts(spark, data_dir)
    return district_shares(inputs.zones(spark, data_dir), districts, district_index(districts))


# Reference SQL (DuckDB over the raw tables) stating what each lookup returns.
_POSITIONS = "WITH " + _q.TAXI_FIXES + "," + _q.CAR_FIXES + """,
positions AS (SELECT lon, lat FROM taxi_fixes UNION SELECT lon, lat FROM car_fixes),
"""
POINT_ZONE_SQL = _POSITIONS + _q.polygon_edges("zone", "zone").strip() + "," + _q.locate_points(
    "positions", "zone", "zone", "-1", box=True) + "SELECT lon, lat, zone FROM zone_of"
POINT_DISTRICT_SQL = _POSITIONS + _q.polygon_edges("district", "dist").strip() + "," + _q.locate_points(
    "positions", "dist", "district", "None", box=False) + "SELECT lon, lat, district FROM district_of"
