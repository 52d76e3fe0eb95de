"""Walking-time reports around a target station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.operators import network as net
from citypulse.plans import inputs
from citypulse.plans.network import normalise_station
from citypulse.plans import reference_ctes as _q

# Target station used when none is given.
DEFAULT_TARGET = "康白"


def _t(target: str) -> str:
    return normalise_station(target)


def prev_stations(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Stations before the target on each line serving it."""
    return net.prev_stations(inputs.line_stops(spark, data_dir), _t(target))


def next_stations(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Stations after the target on each line serving it."""
    return net.next_stations(inputs.line_stops(spark, data_dir), _t(target))


def station_pairs(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """(previous, next) station pairs of each line through the target."""
    return net.station_pairs(inputs.line_stops(spark, data_dir), _t(target))


def to_target_from_prev(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Trips into the target from a station before it."""
    t = _t(target)
    return net.to_target_from(inputs.trips(spark, data_dir), net.prev_stations(inputs.line_stops(spark, data_dir), t), t)


def from_target_to_prev(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Trips out of the target toward a station before it."""
    t = _t(target)
    return net.from_target_to(inputs.trips(spark, data_dir), net.prev_stations(inputs.line_stops(spark, data_dir), t), t)


def from_target_to_next(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Trips out of the target toward a station after it."""
    t = _t(target)
    return net.from_target_to(inputs.trips(spark, data_dir), net.next_stations(inputs.line_stops(spark, data_dir), t), t)


def to_target_from_next(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Trips into the target from a station after it."""
    t = _t(target)
    return net.to_target_from(inputs.trips(spark, data_dir), net.next_stations(inputs.line_stops(spark, data_dir), t), t)


def through_target_same_line(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Trips passing through the target on one line, from before it to after it."""
    t = _t(target)
    return net.through_target(inputs.trips(spark, data_dir), net.station_pairs(inputs.line_stops(spark, data_dir), t))


def fastest_by_arrival_hour(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Fastest trip into the target per arrival hour and station pair."""
    return net.fastest_by_arrival_hour(to_target_from_prev(spark, data_dir, target))


def trip_common_lines(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Each fastest trip into the target once per line shared by its two stations."""
    fastest = fastest_by_arrival_hour(spark, data_dir, target)
    return net.common_lines(fastest, inputs.line_stops(spark, data_dir), _t(target))


def walking_time(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Transfer walking time at the target from fastest legs against the direct trip."""
    return net.walking_time(inputs.trips(spark, data_dir), inputs.line_stops(spark, data_dir), _t(target))


def walking_time_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer walking time at every station where lines meet."""
    return net.walking_time_all(inputs.trips(spark, data_dir), inputs.line_stops(spark, data_dir))


def walking_time_by_hour(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Transfer walking time at the target per hour of day."""
    return net.walking_time_by_hour(inputs.trips(spark, data_dir), inputs.line_stops(spark, data_dir), _t(target))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.
_T = DEFAULT_TARGET
_AROUND = "WITH " + _q.LINE_STOPS + "," + _q.around_target(_T)
_TRIPS_AROUND = "WITH " + _q.TRIPS + "," + _q.LINE_STOPS + "," + _q.around_target(_T)
PREV_STATIONS_SQL = _AROUND + "SELECT line, station, pos FROM prev_st"
NEXT_STATIONS_SQL = _AROUND + "SELECT line, station, pos FROM next_st"
STATION_PAIRS_SQL = _AROUND + "SELECT line, prev_station, next_station FROM pairs"
_COLS = "card_id, o, d, start_time, end_time, trip_s"
TO_TARGET_FROM_PREV_SQL = _TRIPS_AROUND + f"SELECT {_COLS} FROM trips WHERE d = '{_T}' AND o IN (SELECT station FROM prev_st)"
FROM_TARGET_TO_PREV_SQL = _TRIPS_AROUND + f"SELECT {_COLS} FROM trips WHERE o = '{_T}' AND d IN (SELECT station FROM prev_st)"
FROM_TARGET_TO_NEXT_SQL = _TRIPS_AROUND + f"SELECT {_COLS} FROM trips WHERE o = '{_T}' AND d IN (SELECT station FROM next_st)"
TO_TARGET_FROM_NEXT_SQL = _TRIPS_AROUND + f"SELECT {_COLS} FROM trips WHERE d = '{_T}' AND o IN (SELECT station FROM next_st)"
THROUGH_TARGET_SAME_LINE_SQL = _TRIPS_AROUND + f"""
SELECT {_COLS} FROM trips t WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.prev_station = t.o AND p.next_station = t.d)"""
_FASTEST = f""",
into_t AS (SELECT * FROM trips WHERE d = '{_T}' AND o IN (SELECT station FROM prev_st)),
ranked AS (
  SELECT *, CAST(hour(end_time) AS INTEGER) AS arr_hour,
         row_number() OVER (PARTITION BY hour(end_time), o, d ORDER BY trip_s, start_time, card_id, end_time) AS r
  FROM into_t
),
fastest AS (SELECT arr_hour, o, d, card_id, start_time, end_time, trip_s FROM ranked WHERE r = 1)
"""
FASTEST_BY_ARRIVAL_HOUR_SQL = _TRIPS_AROUND + _FASTEST + "SELECT * FROM fastest"
TRIP_COMMON_LINES_SQL = _TRIPS_AROUND + _FASTEST + f"""
SELECT DISTINCT a.line, '{_T}' AS target, f.arr_hour, f.o, f.d, f.trip_s
FROM fastest f JOIN line_stops a ON a.station = f.o JOIN line_stops b ON b.station = f.d AND b.line = a.line"""
_LEGS = """,
legs AS (
  SELECT line, 'forward' AS direction, prev_station AS from_station, next_station AS to_station FROM pairs
  UNION ALL
  SELECT line, 'reverse', next_station, prev_station FROM pairs
)
"""
WALKING_TIME_SQL = _TRIPS_AROUND + _LEGS + f"""
SELECT l.line, l.direction, l.from_station, l.to_station, m1.min_trip_s + m2.min_trip_s - m3.min_trip_s AS walk_s
FROM legs l
JOIN od_min m1 ON m1.o = l.from_station AND m1.d = '{_T}'
JOIN od_min m2 ON m2.o = '{_T}' AND m2.d = l.to_station
JOIN od_min m3 ON m3.o = l.from_station AND m3.d = l.to_station"""
WALKING_TIME_BY_HOUR_SQL = _TRIPS_AROUND + _LEGS + f""",
m1 AS (SELECT o, hour(end_time) AS h, min(trip_s) AS m FROM trips WHERE d = '{_T}' GROUP BY 1, 2),
m2 AS (SELECT d, hour(start_time) AS h, min(trip_s) AS m FROM trips WHERE o = '{_T}' GROUP BY 1, 2),
m3 AS (SELECT o, d, hour(start_time) AS h, min(trip_s) AS m FROM trips GROUP BY 1, 2, 3)
SELECT l.line, l.direction, l.from_station, l.to_station, CAST(m1.h AS INTEGER) AS hour, m1.m + m2.m - m3.m AS walk_s
FROM legs l
JOIN m1 ON m1.o = l.from_station
JOIN m2 ON m2.d = l.to_station AND m2.h = m1.h
JOIN m3 ON m3.o = l.from_station AND m3.d = l.to_station AND m3.h = m1.h"""
WALKING_TIME_ALL_STATIONS_SQL = "WITH " + _q.TRIPS + "," + _q.LINE_STOPS + """,
changes AS (SELECT station FROM station_pos GROUP BY station HAVING count(*) > 1),
legs AS (
  SELECT t.station AS target, t.line, d.direction, CASE d.direction WHEN 'forward' THEN p.station ELSE n.station END AS f,
         CASE d.direction WHEN 'forward' THEN n.station ELSE p.station END AS t
  FROM station_pos t JOIN changes USING (station)
  JOIN station_pos p ON p.line = t.line AND p.pos < t.pos
  JOIN station_pos n ON n.line = t.line AND n.pos > t.pos
  CROSS JOIN (VALUES ('forward'), ('reverse')) d(direction)
)
SELECT l.target, l.line, l.direction, l.f AS from_station, l.t AS to_station, a.min_trip_s + b.min_trip_s - c.min_trip_s AS walk_s
FROM legs l JOIN od_min a ON a.o = l.f AND a.d = l.target
JOIN od_min b ON b.o = l.target AND b.d = l.t JOIN od_min c ON c.o = l.f AND c.d = l.t"""
