"""Crowd-density reports from the cell-phone feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import density, stays
from citypulse.operators.spatial import locate
from citypulse.plans import inputs
from citypulse.sources import phones
from citypulse.plans import reference_ctes as _q

FEEDS = {"telecom": "phone_telecom", "unicom": "phone_unicom"}
# Hours of the day at which people are taken to be at home or at work.
HOME_HOURS = (21, 22, 23, 0, 1, 2, 3, 4, 5, 6)
WORK_HOURS = (9, 10, 11, 12, 13, 14, 15, 16, 17)


def _records(spark: SparkSession, data_dir: str, feed: str = "telecom", keep_file: bool = False) -> DataFrame:
    return phones.phone_records(inputs.feed(spark, data_dir, FEEDS[feed]), feed, keep_file=keep_file)


def _zone_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of both carriers with their zone."""
    zidx, _ = inputs.indexes(spark, data_dir)
    recs = _records(spark, data_dir).unionByName(_records(spark, data_dir, "unicom")).select(
        "user_id", "time", F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat"))
    return locate(recs, zidx, "zone")


def visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per user, 5-minute slot and exact position text."""
    return density.visit_counts(_records(spark, data_dir)).select("slot", "lon", "lat", "user_id", "visits")


def crowd_density_5min(spark: SparkSession, data_dir: str, feed: str = "telecom") -> DataFrame:
    """Distinct users per 5-minute slot of day and position, sorted by slot, lon, lat."""
    return density.density(_records(spark, data_dir, feed), ["slot"])


def unicom_crowd_density_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crowd density of the unicom feed, like that of the telecom feed."""
    return crowd_density_5min(spark, data_dir, feed="unicom")


def density_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per upload day folder, 5-minute slot and position."""
    recs = _records(spark, data_dir, keep_file=True).withColumn("date", phones.folder_date("file"))
    return density.density(recs, ["date", "slot"])


def density_5min_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per 5-minute slot and position."""
    return density.density_approx(_records(spark, data_dir))


def zone_hourly_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and records per traffic zone, day and hour."""
    zidx, _ = inputs.indexes(spark, data_dir)
    recs = _records(spark, data_dir).select(
        "user_id", "time", "date", F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat"))
    return density.zone_hourly(locate(recs, zidx, "zone")).select("date", "hour", "zone", "users", "records")


def phone_commute_matrix(spark: SparkSession, data_dir: str, home_hours: Sequence[int] = HOME_HOURS,
                         work_hours: Sequence[int] = WORK_HOURS) -> DataFrame:
    """Users per pair of home and work zone, from the records of both carriers.

    Home is where a user is seen most at night, work where they are seen most by day.
    """
    users = density.usual_zones(_zone_records(spark, data_dir), home_hours, work_hours)
    return users.groupBy("home_zone", "work_zone").agg(F.count(F.lit(1)).alias("users"))


def phone_trip_matrix(spark: SparkSession, data_dir: str, gap_s: int = stays.GAP_S, stay_s: int = stays.STAY_S) -> DataFrame:
    """Trips and users per pair of zones and departure hour, from the records of both carriers.

    A trip leads from one stay of a user to the next; records on the way, in no stay, are passed over.
    """
    trips = stays.moves(stays.stays(_zone_records(spark, data_dir), gap_s, stay_s), gap_s)
    return trips.groupBy("o", "d", F.hour("left").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("user_id").alias("users"))


def density_rounded_cells(spark: SparkSession, data_dir: str, digits: int = 3) -> DataFrame:
    """Distinct users per 5-minute slot on coordinate cells rounded to `digits` decimals."""
    return density.density_rounded(_records(spark, data_dir), digits)


# Reference SQL (DuckDB over the raw tables) stating what each report returns.
VISIT_COUNTS_SQL = "WITH " + _q.TELECOM + """
SELECT slot, lon, lat, user_id, count(*) AS visits FROM phone_recs GROUP BY 1, 2, 3, 4"""
CROWD_DENSITY_5MIN_SQL = "WITH " + _q.TELECOM + """
SELECT slot, CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat, users FROM (
  SELECT slot, lon, lat, count(DISTINCT user_id) AS users FROM phone_recs GROUP BY 1, 2, 3)
ORDER BY slot, 2, 3"""
DENSITY_BY_DATE_SQL = "WITH " + _q.TELECOM + """
SELECT date, slot, CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat, users FROM (
  SELECT CAST(regexp_extract(file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS date, slot, lon, lat,
         count(DISTINCT user_id) AS users
  FROM phone_recs GROUP BY 1, 2, 3, 4)
ORDER BY date, slot, 3, 4"""
DENSITY_ROUNDED_CELLS_SQL = "WITH " + _q.TELECOM + """
SELECT slot, CAST(round(CAST(lon AS DECIMAL(38, 18)), 3) AS DOUBLE) AS cell_lon,
       CAST(round(CAST(lat AS DECIMAL(38, 18)), 3) AS DOUBLE) AS cell_lat, count(DISTINCT user_id) AS users
FROM phone_recs GROUP BY 1, 2, 3"""
ZONE_HOURLY_DENSITY_SQL = "WITH " + _q.TELECOM + "," + _q.polygon_edges("zone", "zone") + """,
recs AS (SELECT user_id, time, date, CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat FROM phone_recs),
""" + _q.locate_points("recs", "zone", "zone", "-1", box=True).strip() + """
SELECT r.date, CAST(hour(r.time) AS INTEGER) AS hour, z.zone, count(DISTINCT r.user_id) AS users, count(*) AS records
FROM recs r JOIN zone_of z ON z.lon = r.lon AND z.lat = r.lat GROUP BY 1, 2, 3"""

_BOTH_CARRIERS = f"""
WITH both_carriers AS (
  SELECT user_id, time, lon, lat FROM (WITH {_q.TELECOM} SELECT * FROM phone_recs)
  UNION ALL
  SELECT user_id, time, lon, lat FROM (WITH {_q.UNICOM} SELECT * FROM phone_recs)),
""" + _q.polygon_edges("zone", "zone")
PHONE_COMMUTE_MATRIX_SQL = _BOTH_CARRIERS + """,
recs AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS date, hour(time) AS hour, CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat FROM both_carriers),
""" + _q.locate_points("recs", "zone", "zone", "-1", box=True).strip() + """,
seen AS (SELECT r.user_id, z.zone, CASE WHEN r.hour BETWEEN 9 AND 17 THEN 'work' ELSE 'home' END AS part, count(DISTINCT (r.date, r.hour)) AS n
         FROM recs r JOIN zone_of z ON z.lon = r.lon AND z.lat = r.lat WHERE r.hour BETWEEN 9 AND 17 OR r.hour >= 21 OR r.hour <= 6 GROUP BY ALL),
first_zone AS (SELECT user_id, part, zone FROM seen QUALIFY row_number() OVER (PARTITION BY user_id, part ORDER BY n DESC, zone) = 1)
SELECT h.zone AS home_zone, w.zone AS work_zone, count(*) AS users
FROM first_zone h JOIN first_zone w USING (user_id) WHERE h.part = 'home' AND w.part = 'work' GROUP BY 1, 2"""
PHONE_TRIP_MATRIX_SQL = _BOTH_CARRIERS + """,
recs AS (SELECT user_id, time, CAST(lon AS DOUBLE) AS lon, CAST(lat AS DOUBLE) AS lat FROM both_carriers),
""" + _q.locate_points("recs", "zone", "zone", "-1", box=True).strip() + f""",
seen AS (SELECT DISTINCT r.user_id, r.time, z.zone FROM recs r JOIN zone_of z ON z.lon = r.lon AND z.lat = r.lat),
opened AS (SELECT *, coalesce(lag(zone) OVER w <> zone OR date_diff('second', lag(time) OVER w, time) > {stays.GAP_S}, true) AS opens
           FROM seen WINDOW w AS (PARTITION BY user_id ORDER BY time, zone)),
runs AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY time, zone) AS run FROM opened),
stays AS (SELECT user_id, run, any_value(zone) AS zone, min(time) AS first, max(time) AS last
          FROM runs GROUP BY user_id, run HAVING date_diff('second', min(time), max(time)) >= {stays.STAY_S}),
moves AS (SELECT user_id, lag(zone) OVER w AS o, zone AS d, lag(last) OVER w AS start, first
          FROM stays WINDOW w AS (PARTITION BY user_id ORDER BY run))
SELECT o, d, CAST(hour(start) AS INTEGER) AS hour, count(*) AS trips, count(DISTINCT user_id) AS users
FROM moves WHERE o <> d AND date_diff('second', start, first) <= {stays.GAP_S} GROUP BY 1, 2, 3"""
