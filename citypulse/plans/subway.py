"""Subway reports: trips, in-vehicle and waiting time, station and district views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.timeparse import second_of_day
from citypulse.operators import metrics
from citypulse.operators.network import section_load
from citypulse.operators.percentiles import add_days, percentiles, stored_summaries
from citypulse.operators.trips import CHANGE_S, mode_changes
from citypulse.operators.trips import subway_trips as pair_taps
from citypulse.plans import inputs
from citypulse.plans.network import DEFAULT_DISTRICT, normalise_station
from citypulse.session import checkpoint_root
from citypulse.sources import cards, geo, network
from citypulse.sources.tables import is_stored
from citypulse.plans import reference_ctes as _q

# Station pair used when none is given.
DEFAULT_ORIGIN = "康白"
DEFAULT_DESTINATION = "中港"


def subway_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-to-station trips: each tap-in paired with the tap-out right after it."""
    return inputs.trips(spark, data_dir)


def in_vehicle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest observed trip per ordered station pair (the in-vehicle time)."""
    return metrics.od_minimum(inputs.trips(spark, data_dir))


def od_mean_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip time per ordered station pair."""
    return metrics.od_mean(inputs.trips(spark, data_dir))


def od_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-time statistics per station pair and start hour."""
    return metrics.od_hour_matrix(inputs.trips(spark, data_dir))


def trip_waiting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its pair's in-vehicle time and its waiting time."""
    return metrics.waiting_rows(inputs.trips(spark, data_dir)).select(
        "card_id", "o", "d", "start_time", "trip_s", "in_vehicle_s", "waiting_s")


def city_waiting_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean waiting time per start second of the day over the whole city."""
    totals = metrics.late_totals(inputs.trips(spark, data_dir), metrics.second_slot())
    return metrics.mean_late(totals, "avg_waiting_s", "slot")


def waiting_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean waiting time per start hour of the day."""
    totals = metrics.late_totals(inputs.trips(spark, data_dir), metrics.hour_slot())
    return metrics.mean_late(totals, "avg_waiting_s", "slot")


def waiting_by_hour_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly waiting profile in minutes; same-station trips kept with their own minimum."""
    totals = metrics.late_totals(inputs.trips(spark, data_dir, keep_same_station=True), metrics.hour_slot())
    return metrics.mean_late(totals, "avg_waiting_min", "slot").withColumn("avg_waiting_min", F.col("avg_waiting_min") / 60)


def waiting_by_hour_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly profile in minutes as one JSON object {hour: mean}."""
    prof = waiting_by_hour_minutes(spark, data_dir)
    entries = F.sort_array(F.collect_list(F.struct(F.col("slot"), F.col("avg_waiting_min"))))
    as_map = F.map_from_entries(F.transform(entries, lambda e: F.struct(
        e["slot"].cast("string").alias("k"), e["avg_waiting_min"].alias("v"))))
    return prof.agg(F.to_json(as_map).alias("doc"))


def trips_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's trips as one ordered list, for export."""
    t = inputs.trips(spark, data_dir)
    lst = F.sort_array(F.collect_list(F.struct("start_time", "end_time", "o", "d", "trip_s")))
    return t.groupBy("card_id").agg(lst.alias("_l")).select(
        "card_id",
        F.transform("_l", lambda r: F.struct(
            r["o"].alias("o"), r["d"].alias("d"), r["start_time"].alias("start_time"),
            r["end_time"].alias("end_time"), r["trip_s"].alias("trip_s"))).alias("trips"),
        F.size("_l").alias("n_trips"),
    )


def waiting_station_pair(spark: SparkSession, data_dir: str, o: str = DEFAULT_ORIGIN,
                         d: str = DEFAULT_DESTINATION) -> DataFrame:
    """Waiting time of every trip between two stations, by start second."""
    rows = metrics.waiting_rows(inputs.trips(spark, data_dir))
    rows = rows.where((F.col("o") == normalise_station(o)) & (F.col("d") == normalise_station(d)))
    return rows.select(second_of_day(F.col("start_time")).alias("slot"), "waiting_s")


def waiting_from_station(spark: SparkSession, data_dir: str, o: str = DEFAULT_ORIGIN) -> DataFrame:
    """Waiting time of every trip leaving one station, by destination and start second."""
    rows = metrics.waiting_rows(inputs.trips(spark, data_dir))
    rows = rows.where(F.col("o") == normalise_station(o))
    return rows.select("d", second_of_day(F.col("start_time")).alias("slot"), "waiting_s")


def start_vs_travel(spark: SparkSession, data_dir: str, o: str | None = DEFAULT_ORIGIN,
                    d: str | None = DEFAULT_DESTINATION) -> DataFrame:
    """Start minute of the day against trip time, optionally for one start and / or end station."""
    t = inputs.trips(spark, data_dir)
    if o is not None:
        t = t.where(F.col("o") == normalise_station(o))
    if d is not None:
        t = t.where(F.col("d") == normalise_station(d))
    return t.select(F.floor(second_of_day(F.col("start_time")) / 60).cast("int").alias("start_min"), "trip_s")


def waiting_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean waiting per start second for trips starting in / ending in each district.

    One job: the totals of each station pair are counted at its start and its
    end station, joined to the station's districts and aggregated once.
    """
    totals = metrics.late_totals(inputs.trips(spark, data_dir), metrics.second_slot())
    names = geo.districts(inputs.feed(spark, data_dir, "geo_docs")).select("district")
    members = network.subway_station_districts(inputs.district_lines(spark, data_dir)).join(names, "district", "left_semi")
    sides = totals.select(
        F.explode(F.array(
            F.struct(F.lit("start").alias("side"), F.col("o").alias("station")),
            F.struct(F.lit("end").alias("side"), F.col("d").alias("station")),
        )).alias("s"),
        "slot", "late_s", "trips",
    ).select("s.side", "s.station", "slot", "late_s", "trips")
    return metrics.mean_late(sides.join(members, "station"), "avg_waiting_s", "side", "district", "slot")


def taps_in_district_trips(spark: SparkSession, data_dir: str, district: str = DEFAULT_DISTRICT) -> DataFrame:
    """Trips built only from taps at stations of one district (other taps dropped first)."""
    taps = cards.subway_taps(inputs.feed(spark, data_dir, "card_taps"), keep_raw=True)
    stations = network.district_stations(inputs.district_lines(spark, data_dir), district)
    kept = taps.join(stations, "station", "left_semi")
    return pair_taps(kept)


def trip_district_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the districts of its start and end stations (null when unlisted)."""
    t = inputs.trips(spark, data_dir)
    sd = network.station_districts(inputs.district_lines(spark, data_dir)).select("station", "district")
    return (
        t.join(sd.select(F.col("station").alias("o"), F.col("district").alias("o_district")), "o", "left")
        .join(sd.select(F.col("station").alias("d"), F.col("district").alias("d_district")), "d", "left")
        .select("card_id", "o", "d", "start_time", "end_time", "trip_s", "o_district", "d_district")
    )


def station_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tap-ins and tap-outs per station, day and hour."""
    taps = cards.subway_taps(inputs.feed(spark, data_dir, "card_taps"))
    return taps.groupBy("station", F.to_date("time").alias("day"), F.hour("time").alias("hour")).agg(
        F.count(F.when(F.col("tap_in"), 1)).alias("entries"),
        F.count(F.when(~F.col("tap_in"), 1)).alias("exits"),
    )


def bus_boardings_by_route_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus boardings and distinct cards per route, day and hour."""
    taps = cards.bus_taps(inputs.feed(spark, data_dir, "card_taps"))
    return taps.groupBy(F.col("line").alias("route"), F.to_date("time").alias("day"), F.hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("boardings"), F.count_distinct("card_id").alias("cards"))


def subway_section_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers on every section between neighbouring stations, per direction and start hour.

    Riders are taken to travel over the fewest sections, changing lines at no cost.  Trips
    with a station on no line, or between stations without a path, are left out.
    """
    return section_load(inputs.trips(spark, data_dir), inputs.line_stops(spark, data_dir))


def bus_subway_transfers(spark: SparkSession, data_dir: str, max_s: int = CHANGE_S) -> DataFrame:
    """Changes between each subway station and bus route, with the mean time between the taps."""
    taps = cards.parse_taps(inputs.feed(spark, data_dir, "card_taps")).where(F.col("status").isin("subway", "bus"))
    return mode_changes(taps, max_s).groupBy("direction", "station", "route").agg(
        F.count(F.lit(1)).alias("transfers"), F.avg("gap_s").alias("mean_gap_s"))


def od_time_percentiles(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """How reliable trip times are: percentiles per station pair for each day and for all days.

    summaries is the folder of the daily summaries.  Days not yet in it are added from the
    feed, which then needs only the taps of those days; days that it has aren't counted again.
    Without a folder, a new one in the shared checkpoint folder is taken.
    """
    folder = (summaries or f"{checkpoint_root(spark)}/citypulse/trip-times-{uuid.uuid4().hex}").rstrip("/")
    known = stored_summaries(spark, folder) if is_stored(spark, folder) else None
    add_days(inputs.trips(spark, data_dir), folder, known)
    return percentiles(stored_summaries(spark, folder))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.
SUBWAY_TRIPS_SQL = "WITH " + _q.TRIPS + "SELECT card_id, o, d, start_time, end_time, trip_s FROM trips"
IN_VEHICLE_TIME_SQL = "WITH " + _q.TRIPS + "SELECT o, d, min_trip_s, trips FROM od_min"
OD_MEAN_TIME_SQL = "WITH " + _q.TRIPS + "SELECT o, d, avg(trip_s) AS mean_trip_s, count(*) AS trips FROM trips GROUP BY o, d"
OD_HOUR_MATRIX_SQL = "WITH " + _q.TRIPS + """
SELECT o, d, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS trips, min(trip_s) AS min_trip_s,
       avg(trip_s) AS mean_trip_s, max(trip_s) AS max_trip_s
FROM trips GROUP BY o, d, hour(start_time)"""
OD_TIME_PERCENTILES_SQL = "WITH " + _q.TRIPS + """,
timed AS (SELECT o, d, CAST(start_time AS DATE) AS day, trip_s FROM trips UNION ALL SELECT o, d, NULL, trip_s FROM trips),
ranked AS (SELECT *, row_number() OVER (PARTITION BY o, d, day ORDER BY trip_s) AS place,
                  count(*) OVER (PARTITION BY o, d, day) AS trips FROM timed)
SELECT o, d, day, trips, CAST(min(trip_s) FILTER (WHERE place * 100 >= trips * 50) AS DOUBLE) AS p50_s,
       CAST(min(trip_s) FILTER (WHERE place * 100 >= trips * 90) AS DOUBLE) AS p90_s,
       CAST(min(trip_s) FILTER (WHERE place * 100 >= trips * 95) AS DOUBLE) AS p95_s
FROM ranked GROUP BY o, d, day, trips"""
TRIP_WAITING_ROWS_SQL = "WITH " + _q.TRIPS + "SELECT card_id, o, d, start_time, trip_s, in_vehicle_s, waiting_s FROM waiting"
SECOND_OF_DAY = "CAST(hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS INTEGER)"
CITY_WAITING_BY_SECOND_SQL = "WITH " + _q.TRIPS + f"""
SELECT {SECOND_OF_DAY} AS slot, avg(waiting_s) AS avg_waiting_s, count(*) AS trips FROM waiting GROUP BY 1"""
WAITING_BY_HOUR_SQL = "WITH " + _q.TRIPS + """
SELECT CAST(hour(start_time) AS INTEGER) AS slot, avg(waiting_s) AS avg_waiting_s, count(*) AS trips FROM waiting GROUP BY 1"""
WAITING_BY_HOUR_MINUTES_SQL = "WITH " + _q.TRIPS + """,
all_min AS (SELECT o, d, min(trip_s) AS m FROM trips_all GROUP BY o, d)
SELECT CAST(hour(t.start_time) AS INTEGER) AS slot, avg((t.trip_s - a.m) / 60.0) AS avg_waiting_min, count(*) AS trips
FROM trips_all t JOIN all_min a USING (o, d) GROUP BY 1"""
TRIPS_PER_USER_SQL = "WITH " + _q.TRIPS + """
SELECT card_id,
       list({'o': o, 'd': d, 'start_time': start_time, 'end_time': end_time, 'trip_s': trip_s}
            ORDER BY start_time, end_time, o, d) AS trips,
       CAST(count(*) AS INTEGER) AS n_trips
FROM trips GROUP BY card_id"""
WAITING_STATION_PAIR_SQL = "WITH " + _q.TRIPS + f"""
SELECT {SECOND_OF_DAY} AS slot, waiting_s FROM waiting WHERE o = '{DEFAULT_ORIGIN}' AND d = '{DEFAULT_DESTINATION}'"""
WAITING_FROM_STATION_SQL = "WITH " + _q.TRIPS + f"""
SELECT d, {SECOND_OF_DAY} AS slot, waiting_s FROM waiting WHERE o = '{DEFAULT_ORIGIN}'"""
START_VS_TRAVEL_SQL = "WITH " + _q.TRIPS + f"""
SELECT CAST({SECOND_OF_DAY} // 60 AS INTEGER) AS start_min, trip_s FROM trips
WHERE o = '{DEFAULT_ORIGIN}' AND d = '{DEFAULT_DESTINATION}'"""
WAITING_BY_DISTRICT_SQL = "WITH " + _q.TRIPS + "," + _q.DISTRICT_NAMES + "," + _q.STATION_ROWS + f""",
members AS (SELECT * FROM subway_members WHERE district IN (SELECT district FROM district_names)),
sides AS (
  SELECT 'start' AS side, m.district, w.* FROM waiting w JOIN members m ON m.station = w.o
  UNION ALL
  SELECT 'end' AS side, m.district, w.* FROM waiting w JOIN members m ON m.station = w.d
)
SELECT side, district, {SECOND_OF_DAY} AS slot, avg(waiting_s) AS avg_waiting_s, count(*) AS trips
FROM sides GROUP BY side, district, slot"""
TAPS_IN_DISTRICT_TRIPS_SQL = "WITH " + _q.TAPS + "," + _q.STATION_ROWS + f""",
kept AS (SELECT * FROM subway_taps WHERE station IN (SELECT station FROM subway_members WHERE district = '{DEFAULT_DISTRICT}')),
seq AS (
  SELECT card_id, station, tap_in, time, lag(tap_in) OVER w AS p_in, lag(station) OVER w AS p_station,
         lag(time) OVER w AS p_time
  FROM kept WINDOW w AS (PARTITION BY card_id ORDER BY time, train_id, raw)
)
SELECT card_id, p_station AS o, station AS d, p_time AS start_time, time AS end_time,
       CAST(date_diff('second', p_time, time) AS BIGINT) AS trip_s
FROM seq WHERE p_in AND NOT tap_in AND p_station <> station"""
TRIP_DISTRICT_TAGS_SQL = "WITH " + _q.TRIPS + "," + _q.STATION_ROWS + """,
sd AS (SELECT regexp_replace(name, '地铁站$', '') AS station, min(district) AS district FROM station_rows GROUP BY 1)
SELECT t.card_id, t.o, t.d, t.start_time, t.end_time, t.trip_s, a.district AS o_district, b.district AS d_district
FROM trips t LEFT JOIN sd a ON a.station = t.o LEFT JOIN sd b ON b.station = t.d"""
STATION_HOURLY_FLOWS_SQL = "WITH " + _q.TAPS + """
SELECT station, CAST(time AS DATE) AS day, CAST(hour(time) AS INTEGER) AS hour,
       count(*) FILTER (WHERE tap_in) AS entries, count(*) FILTER (WHERE NOT tap_in) AS exits
FROM subway_taps GROUP BY 1, 2, 3"""
BUS_BOARDINGS_BY_ROUTE_HOUR_SQL = "WITH " + _q.TAPS + """
SELECT line AS route, CAST(time AS DATE) AS day, CAST(hour(time) AS INTEGER) AS hour,
       count(*) AS boardings, count(DISTINCT card_id) AS cards
FROM bus_taps GROUP BY 1, 2, 3"""
BUS_SUBWAY_TRANSFERS_SQL = "WITH " + _q.TAPS + """,
all_taps AS (SELECT DISTINCT *, code = '31' AS bus FROM (SELECT * FROM subway_taps UNION ALL SELECT * FROM bus_taps)),
seq AS (
  SELECT *, lag(bus) OVER w AS p_bus, lag(tap_in) OVER w AS p_in, lag(station) OVER w AS p_station, lag(line) OVER w AS p_line,
         date_diff('second', lag(time) OVER w, time) AS gap_s
  FROM all_taps WINDOW w AS (PARTITION BY card_id ORDER BY time, train_id, raw)
)
SELECT CASE WHEN bus THEN 'subway_bus' ELSE 'bus_subway' END AS direction, CASE WHEN bus THEN p_station ELSE station END AS station,
       CASE WHEN bus THEN line ELSE p_line END AS route, count(*) AS transfers, avg(gap_s) AS mean_gap_s
FROM seq WHERE gap_s <= 1800 AND ((bus AND NOT p_bus AND NOT p_in) OR (NOT bus AND tap_in AND p_bus))
GROUP BY 1, 2, 3"""
