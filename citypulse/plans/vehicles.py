"""Taxi and private-car reports: trips, fastest zone-pair times and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators import metrics, trips
from citypulse.operators.clusters import clusters
from citypulse.operators.following import seen_before
from citypulse.operators.nearest import NearestStation
from citypulse.operators.spatial import NO_DISTRICT, CellIndex, locate
from citypulse.plans import inputs
from citypulse.plans.subway import trip_district_tags
from citypulse.session import materialize
from citypulse.sources import cards, gps, network
from citypulse.plans import reference_ctes as _q


def _taxi(spark: SparkSession, data_dir: str, with_route: bool = False,
          indexes: tuple[CellIndex, CellIndex] | None = None) -> DataFrame:
    zidx, didx = indexes or inputs.indexes(spark, data_dir)
    fixes = gps.taxi_fixes(inputs.feed(spark, data_dir, "taxi_gps"), keep_raw=True)
    return trips.taxi_trips(fixes, zidx, didx, with_route=with_route)


def _cars(spark: SparkSession, data_dir: str, gap_s: int = trips.CAR_GAP_S,
          indexes: tuple[CellIndex, CellIndex] | None = None) -> DataFrame:
    zidx, didx = indexes or inputs.indexes(spark, data_dir)
    fixes = gps.car_fixes(inputs.feed(spark, data_dir, "car_gps"), keep_raw=True)
    return trips.car_sessions(fixes, zidx, didx, gap_s=gap_s)


def taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-changing passenger trips of every taxi."""
    return _taxi(spark, data_dir)


def taxi_trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi trips with their whole ordered route of fixes."""
    return _taxi(spark, data_dir, with_route=True).select("plate", "start_time", "end_time", "o", "d", "route")


def taxi_od_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest taxi trip per zone pair."""
    return metrics.od_minimum(_taxi(spark, data_dir))


def taxi_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi delay over the fastest zone-pair time per start hour."""
    return metrics.mean_late(metrics.late_totals(_taxi(spark, data_dir), metrics.hour_slot()), "avg_delay_s", "slot")


def taxi_delay_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean taxi delay per start district and per district pair."""
    return metrics.delay_by_district(_taxi(spark, data_dir), inputs.districts(spark, data_dir))


def car_sessions(spark: SparkSession, data_dir: str, gap_s: int = trips.CAR_GAP_S) -> DataFrame:
    """Zone-changing drives of every private car, cut at gaps over gap_s seconds."""
    return _cars(spark, data_dir, gap_s)


def car_stop_split(spark: SparkSession, data_dir: str, gap_s: int = trips.CAR_GAP_S,
                   dwell_s: int = trips.CAR_DWELL_S) -> DataFrame:
    """Drives split at long stops, circular pieces dropped."""
    fixes = gps.car_fixes(inputs.feed(spark, data_dir, "car_gps"), keep_raw=True)
    return trips.car_stop_split(fixes, gap_s=gap_s, dwell_s=dwell_s)


def car_stop_split_od_min(spark: SparkSession, data_dir: str, gap_s: int = trips.CAR_GAP_S,
                          dwell_s: int = trips.CAR_DWELL_S) -> DataFrame:
    """Fastest private-car time per zone pair over drives split at long stops.

    The pieces of car_stop_split are tagged with the zones of their start and
    end positions (only piece ends are looked up); pieces that stay in one zone
    are left out, as for whole drives.  One row per ordered zone pair:
    min_trip_s and the number of pieces.
    """
    zidx, _ = inputs.indexes(spark, data_dir)
    pieces = car_stop_split(spark, data_dir, gap_s, dwell_s)
    tagged = locate(locate(pieces, zidx, "o", "start_lon", "start_lat"), zidx, "d", "end_lon", "end_lat")
    return metrics.od_minimum(tagged.where(F.col("o") != F.col("d")))


def car_od_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest private-car trip per zone pair."""
    return metrics.od_minimum(_cars(spark, data_dir))


def car_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean private-car delay over the fastest zone-pair time per start hour."""
    return metrics.mean_late(metrics.late_totals(_cars(spark, data_dir), metrics.hour_slot()), "avg_delay_s", "slot")


def car_delay_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean private-car delay per start district and per district pair."""
    return metrics.delay_by_district(_cars(spark, data_dir), inputs.districts(spark, data_dir))


def multimode_district_od_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and fastest trip time between districts for subway, taxi and private car."""
    sub = trip_district_tags(spark, data_dir).where(
        F.col("o_district").isNotNull() & F.col("d_district").isNotNull()
    ).select(F.lit("subway").alias("mode"), "o_district", "d_district", "trip_s")
    known = (F.col("o_district") != NO_DISTRICT) & (F.col("d_district") != NO_DISTRICT)
    idx = inputs.indexes(spark, data_dir)
    taxi = _taxi(spark, data_dir, indexes=idx).where(known).select(F.lit("taxi").alias("mode"), "o_district", "d_district", "trip_s")
    car = _cars(spark, data_dir, indexes=idx).where(known).select(F.lit("car").alias("mode"), "o_district", "d_district", "trip_s")
    return sub.unionByName(taxi).unionByName(car).groupBy("mode", "o_district", "d_district").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_s").alias("mean_trip_s"), F.min("trip_s").alias("min_trip_s"))


def taxi_subway_alternative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every taxi trip with the nearest subway station at both ends and the subway's mean time between them.

    Distances are in metres.  subway_s is null where no subway trip links the two stations.
    """
    nearest = NearestStation(network.station_points(inputs.district_lines(spark, data_dir)))
    rides = nearest.add(nearest.add(_taxi(spark, data_dir), "start", "start_lon", "start_lat"), "end", "end_lon", "end_lat")
    subway = metrics.od_mean(inputs.trips(spark, data_dir)).select(
        F.col("o").alias("start_station"), F.col("d").alias("end_station"), F.col("mean_trip_s").alias("subway_s"))
    return rides.join(subway, ["start_station", "end_station"], "left").select(
        "plate", "start_time", "trip_s", "start_station", "start_m", "end_station", "end_m", "subway_s")


def taxi_pickups_after_exits(spark: SparkSession, data_dir: str, near_m: int = 1000, window_s: int = 600) -> DataFrame:
    """How often taxi pick-ups within near_m metres of a station follow passengers leaving it, per station and hour.

    exits counts the cards that left the station in the window_s seconds before each pick-up,
    and mean_gap_s is the mean time since the latest of them.
    """
    nearest = NearestStation(network.station_points(inputs.district_lines(spark, data_dir)))
    pickups = nearest.add(_taxi(spark, data_dir).select("start_time", "start_lon", "start_lat"), "start", "start_lon", "start_lat")
    pickups = pickups.where(F.col("start_m") <= near_m).select(F.col("start_station").alias("station"), F.col("start_time").alias("time"))
    exits = cards.subway_taps(inputs.feed(spark, data_dir, "card_taps")).where(~F.col("tap_in"))
    followed = F.when(F.col("cards") > 0, F.col("n"))
    return seen_before(pickups, exits, window_s).groupBy("station", F.hour("time").alias("hour")).agg(
        F.sum("n").alias("pickups"), F.coalesce(F.sum(followed), F.lit(0)).alias("after_exit"), F.sum(F.col("n") * F.col("cards")).alias("exits"),
        (F.sum(followed * F.col("gap_s")) / F.sum(followed)).alias("mean_gap_s"))


def taxi_ranks(spark: SparkSession, data_dir: str, dwell_s: int = trips.STAND_S, eps_m: int = 100, min_stands: int = 3) -> DataFrame:
    """Places where free taxis wait: clusters of stands with at least min_stands stands within eps_m metres.

    lon and lat are the mean position of a rank's stands, first_lon and first_lat that of its most western one.
    """
    stands = trips.taxi_stands(gps.taxi_fixes(inputs.feed(spark, data_dir, "taxi_gps"), keep_raw=True), dwell_s)
    visits = materialize(stands.groupBy("lon", "lat", "plate").agg(F.count(F.lit(1)).alias("n")))
    found = clusters(visits.groupBy("lon", "lat").agg(F.sum("n").alias("n")), eps_m, min_stands)
    n = F.sum("n")
    return visits.join(found, ["lon", "lat"]).groupBy("cluster").agg(
        F.min(F.struct("lon", "lat")).alias("first"), (F.sum(F.col("lon") * F.col("n")) / n).alias("lon"),
        (F.sum(F.col("lat") * F.col("n")) / n).alias("lat"), n.alias("stands"), F.count_distinct("plate").alias("taxis"),
    ).select(F.col("first.lon").alias("first_lon"), F.col("first.lat").alias("first_lat"), "lon", "lat", "stands", "taxis")


def taxi_occupancy_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi supply and use per traffic zone, day and hour.

    From the typed taxi fixes (repeated lines counted as they come): fixes in
    the zone, fixes carrying a passenger, their share, and the distinct taxis
    seen there.  Zones come from the fix position by the zone lookup; fixes
    outside every zone count under '-1'.  One map-side-combined aggregation
    over the fixes, so a busy zone is reduced inside each task.
    """
    zidx, _ = inputs.indexes(spark, data_dir)
    fixes = gps.taxi_fixes(inputs.feed(spark, data_dir, "taxi_gps"))
    tagged = locate(fixes, zidx, "zone")
    out = tagged.groupBy("zone", F.to_date("time").alias("day"), F.hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count(F.when(F.col("occupied"), 1)).alias("occupied_fixes"),
        F.count_distinct("plate").alias("taxis"),
    )
    return out.select("zone", "day", "hour", "fixes", "occupied_fixes",
                      (F.col("occupied_fixes") / F.col("fixes")).alias("occupied_share"), "taxis")


def zone_speed_by_hour(spark: SparkSession, data_dir: str, taxi_gap_s: int = trips.TAXI_LEG_S,
                       car_gap_s: int = trips.CAR_GAP_S) -> DataFrame:
    """Road speed of taxis and private cars per traffic zone and hour of day."""
    taxis = gps.taxi_fixes(inputs.feed(spark, data_dir, "taxi_gps"), keep_raw=True)
    cars = gps.car_fixes(inputs.feed(spark, data_dir, "car_gps"), keep_raw=True)
    legs = trips.driven_legs(taxis, "plate", taxi_gap_s).withColumn("mode", F.lit("taxi")).unionByName(
        trips.driven_legs(cars, "car_id", car_gap_s).withColumn("mode", F.lit("car")))
    zidx, _ = inputs.indexes(spark, data_dir)
    return locate(legs, zidx, "zone").groupBy("mode", "zone", F.hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("legs"), F.sum("km").alias("distance_km"),
        (F.sum("km") * 3600 / F.sum("seconds")).alias("speed_kmh"))


# Reference SQL (DuckDB over the raw tables) stating what each report returns.
def _vehicle_sql(fixes_cte: str, fixes: str, entity: str, opens: str) -> str:
    return (
        "WITH " + fixes_cte + "," + _q.vehicle_trips(fixes, entity, opens) + """,
vends AS (SELECT start_lon AS lon, start_lat AS lat FROM vsegs UNION SELECT end_lon, end_lat FROM vsegs),
""" + _q.polygon_edges("zone", "zone").strip() + "," + _q.polygon_edges("district", "dist")
        + "," + _q.locate_points("vends", "zone", "zone", "-1", box=True)
        + "," + _q.locate_points("vends", "dist", "district", "None", box=False)
        + "," + _q.vehicle_trip_table(entity)
    )


_TAXI = _vehicle_sql(_q.TAXI_FIXES, "taxi_fixes", "plate", "NOT occupied") + """,
kept AS (SELECT * FROM vtrips WHERE o <> d AND trip_s > 30)
"""
_CAR = _vehicle_sql(_q.CAR_FIXES, "car_fixes", "car_id", "date_diff('second', p_time, time) > 30") + """,
kept AS (SELECT * FROM vtrips WHERE o <> d)
"""
_VCOLS = ("start_time, end_time, trip_s, o, d, o_district, d_district, start_lon, start_lat, end_lon, end_lat, "
          "n_points, start_slot, end_slot")
TAXI_TRIPS_SQL = _TAXI + f"SELECT plate, {_VCOLS} FROM kept"
CAR_SESSIONS_SQL = _CAR + f"SELECT car_id, {_VCOLS} FROM kept"
TAXI_OD_MIN_SQL = _TAXI + "SELECT o, d, min(trip_s) AS min_trip_s, count(*) AS trips FROM kept GROUP BY o, d"
CAR_OD_MIN_SQL = _CAR + "SELECT o, d, min(trip_s) AS min_trip_s, count(*) AS trips FROM kept GROUP BY o, d"
_DELAY = """,
m AS (SELECT o, d, min(trip_s) AS m FROM kept GROUP BY o, d),
delays AS (SELECT k.*, k.trip_s - m.m AS delay_s FROM kept k JOIN m USING (o, d))
"""
TAXI_DELAY_BY_HOUR_SQL = _TAXI + _DELAY + """
SELECT CAST(hour(start_time) AS INTEGER) AS slot, avg(delay_s) AS avg_delay_s, count(*) AS trips FROM delays GROUP BY 1"""
CAR_DELAY_BY_HOUR_SQL = _CAR + _DELAY + """
SELECT CAST(hour(start_time) AS INTEGER) AS slot, avg(delay_s) AS avg_delay_s, count(*) AS trips FROM delays GROUP BY 1"""
_BY_DISTRICT = "," + _q.DISTRICT_NAMES + """
SELECT 'start' AS scope, o_district, CAST(NULL AS VARCHAR) AS d_district, CAST(hour(start_time) AS INTEGER) AS slot,
       avg(delay_s) AS avg_delay_s, count(*) AS trips
FROM delays WHERE o_district IN (SELECT district FROM district_names) GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'start_end', o_district, d_district, CAST(hour(start_time) AS INTEGER), avg(delay_s), count(*)
FROM delays WHERE o_district IN (SELECT district FROM district_names) AND d_district IN (SELECT district FROM district_names)
GROUP BY 1, 2, 3, 4"""
TAXI_DELAY_BY_DISTRICT_SQL = _TAXI + _DELAY + _BY_DISTRICT
CAR_DELAY_BY_DISTRICT_SQL = _CAR + _DELAY + _BY_DISTRICT
TAXI_OCCUPANCY_BY_ZONE_HOUR_SQL = "WITH " + _q.TAXI_FIXES + "," + _q.polygon_edges("zone", "zone").strip() + "," + \
    _q.locate_points("taxi_fixes", "zone", "zone", "-1", box=True) + """
SELECT z.zone, CAST(f.time AS DATE) AS day, CAST(hour(f.time) AS INTEGER) AS hour, count(*) AS fixes,
       count(*) FILTER (WHERE f.occupied) AS occupied_fixes,
       (count(*) FILTER (WHERE f.occupied)) / count(*) AS occupied_share, count(DISTINCT f.plate) AS taxis
FROM taxi_fixes f JOIN zone_of z ON z.lon = f.lon AND z.lat = f.lat
GROUP BY 1, 2, 3"""
ZONE_SPEED_BY_HOUR_SQL = "WITH " + _q.TAXI_FIXES + "," + _q.CAR_FIXES + """,
fixes AS (SELECT DISTINCT 'taxi' AS mode, 60 AS gap, plate AS id, time, raw, lon, lat FROM taxi_fixes
          UNION ALL SELECT DISTINCT 'car', 30, car_id, time, raw, lon, lat FROM car_fixes),
seq AS (SELECT *, lead(time) OVER w AS n_time, lead(lon) OVER w AS n_lon, lead(lat) OVER w AS n_lat
        FROM fixes WINDOW w AS (PARTITION BY mode, id ORDER BY time, raw)),
legs AS (
  SELECT *, date_diff('second', time, n_time) AS s,
         12742 * asin(sqrt(sin(radians(n_lat - lat) / 2) ** 2
                           + cos(radians(lat)) * cos(radians(n_lat)) * sin(radians(n_lon - lon) / 2) ** 2)) AS km
  FROM seq WHERE date_diff('second', time, n_time) BETWEEN 1 AND gap
),""" + _q.polygon_edges("zone", "zone") + "," + _q.locate_points("legs", "zone", "zone", "-1", box=True) + """
SELECT mode, zone, CAST(hour(time) AS INTEGER) AS hour, count(*) AS legs, sum(km) AS distance_km, sum(km) * 3600 / sum(s) AS speed_kmh
FROM legs JOIN zone_of USING (lon, lat) GROUP BY 1, 2, 3"""
TAXI_RANKS_SQL = "WITH RECURSIVE " + _q.TAXI_FIXES + """,
fixes AS (SELECT DISTINCT plate, time, raw, lon, lat, occupied FROM taxi_fixes),
opened AS (SELECT *, occupied OR coalesce(lag(occupied) OVER w OR lag(lon) OVER w <> lon OR lag(lat) OVER w <> lat, true) AS opens
           FROM fixes WINDOW w AS (PARTITION BY plate ORDER BY time, raw)),
runs AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY plate ORDER BY time, raw) AS run FROM opened),
stands AS (SELECT row_number() OVER () AS id, plate, any_value(lon) AS lon, any_value(lat) AS lat FROM runs WHERE NOT occupied
           GROUP BY plate, run HAVING date_diff('second', min(time), max(time)) >= 20),
near AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM stands a JOIN stands b ON abs(a.lat - b.lat) < 0.001
     AND 12742000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
                              + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) <= 100),
busy AS MATERIALIZED (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 3),
linked AS MATERIALIZED (SELECT a, b FROM near WHERE a IN (SELECT id FROM busy) AND b IN (SELECT id FROM busy)),
reached AS (SELECT id AS a, id AS b FROM busy UNION SELECT r.a, l.b FROM reached r JOIN linked l ON l.a = r.b),
ranks AS (SELECT a AS id, min(b) AS rank FROM reached GROUP BY a)
SELECT min(lon) AS first_lon, arg_min(lat, (lon, lat)) AS first_lat, avg(lon) AS lon, avg(lat) AS lat, count(*) AS stands, count(DISTINCT plate) AS taxis
FROM stands JOIN ranks USING (id) GROUP BY rank"""
