"""Reports on whole journeys by public transport: where bus riders get off, and rides linked together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.text import BUS_SUFFIX, SUBWAY_SUFFIX
from citypulse.operators import journeys
from citypulse.operators.trips import CHANGE_S
from citypulse.plans import inputs
from citypulse.plans import reference_ctes as _q
from citypulse.sources import cards, network


def bus_trips(spark: SparkSession, data_dir: str, max_s: int = journeys.RETURN_S) -> DataFrame:
    """Every bus boarding with the stop where the rider probably got off, from where they board next."""
    taps = cards.parse_taps(inputs.feed(spark, data_dir, "card_taps")).where(F.col("status").isin("subway", "bus"))
    listed = inputs.district_lines(spark, data_dir)
    places = [network.station_points(listed, suffix).select(F.lit(status).alias("status"), "*")
              for status, suffix in (("subway", SUBWAY_SUFFIX), ("bus", BUS_SUFFIX))]
    return journeys.bus_rides(taps, places[0].unionByName(places[1]), max_s)


def transit_journeys(spark: SparkSession, data_dir: str, max_s: int = CHANGE_S) -> DataFrame:
    """Subway and bus rides of each card linked into journeys, from the first origin to the last destination."""
    subway = inputs.trips(spark, data_dir).select(
        "card_id", F.lit("subway").alias("mode"), "start_time", F.col("end_time").alias("last_tap"), "o", "d")
    bus = bus_trips(spark, data_dir).select(
        "card_id", F.lit("bus").alias("mode"), "start_time", F.col("start_time").alias("last_tap"), "o", "d")
    return journeys.journeys(subway.unionByName(bus), max_s)


# Reference SQL (DuckDB over the raw tables) stating what each report returns.
_BUS_TRIPS = _q.TRIPS + f""",
place_rows AS (SELECT line_no, string_split(line, ',') AS f FROM station_district_lines),
places AS (
  SELECT f[1] AS name, CAST(arg_min(f[2], line_no) AS DOUBLE) AS lon, CAST(arg_min(f[3], line_no) AS DOUBLE) AS lat
  FROM place_rows WHERE {_q.DECIMAL.format(f='f[2]')} AND {_q.DECIMAL.format(f='f[3]')} GROUP BY f[1]),
boardings AS (
  SELECT DISTINCT card_id, time, train_id, raw, code = '31' AS bus, station, line,
         station || CASE WHEN code = '31' THEN '{BUS_SUFFIX}' ELSE '{SUBWAY_SUFFIX}' END AS name
  FROM taps_all WHERE n >= 15 AND code IN ('21', '31') AND time IS NOT NULL),
followed AS (SELECT *, lead(time) OVER w AS n_time, lead(name) OVER w AS n_name
             FROM boardings WINDOW w AS (PARTITION BY card_id ORDER BY time, train_id, raw)),
rides AS (SELECT row_number() OVER () AS id, * FROM followed WHERE bus),
stops AS (SELECT DISTINCT b.line, b.station, p.lon, p.lat FROM boardings b JOIN places p USING (name) WHERE b.bus),
ways AS (
  SELECT r.id, s.station AS d,
         12742000 * asin(sqrt(sin(radians(s.lat - p.lat) / 2) ** 2
                              + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - p.lon) / 2) ** 2)) AS walk_m
  FROM rides r JOIN places p ON p.name = r.n_name JOIN stops s ON s.line = r.line AND s.station <> r.station
  WHERE date_diff('second', r.time, r.n_time) <= {journeys.RETURN_S}),
bus_trips AS (
  SELECT r.card_id, r.line AS route, r.time AS start_time, r.station AS o, w.d, w.walk_m
  FROM rides r LEFT JOIN (SELECT * FROM ways QUALIFY row_number() OVER (PARTITION BY id ORDER BY walk_m, d) = 1) w USING (id))
"""
BUS_TRIPS_SQL = "WITH " + _BUS_TRIPS + "SELECT * FROM bus_trips"
TRANSIT_JOURNEYS_SQL = "WITH " + _BUS_TRIPS + f""",
all_rides AS (SELECT card_id, start_time, end_time AS last_tap, 'subway' AS mode, o, d FROM trips
              UNION ALL SELECT card_id, start_time, start_time, 'bus', o, d FROM bus_trips),
numbered AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY start_time, last_tap, mode, o, d NULLS FIRST) AS i FROM all_rides),
opened AS (SELECT *, coalesce(date_diff('second', lag(last_tap) OVER w, start_time) > {CHANGE_S}, true) AS opens
           FROM numbered WINDOW w AS (PARTITION BY card_id ORDER BY i)),
parts AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY card_id ORDER BY i) AS part FROM opened)
SELECT card_id, min(start_time) AS start_time, last(last_tap ORDER BY i) AS end_time, first(o ORDER BY i) AS o, last(d ORDER BY i) AS d,
       list(mode ORDER BY i) AS modes
FROM parts GROUP BY card_id, part"""
