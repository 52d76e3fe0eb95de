"""Station network filters around a target station, for walking-time estimates.

A station's position on a line is its first position there (a loop line lists
its first station again at the end).  Stations before the target on a line
that serves it are its 'previous' stations, those after it its 'next' ones.
All side tables here are bounded by the line file, never by the trip data, so the
planner can broadcast them to the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.operators.metrics import od_minimum
from citypulse.session import materialize
from citypulse.sources.network import station_positions

TRIP_COLUMNS = ["card_id", "o", "d", "start_time", "end_time", "trip_s"]


def _around(stops: DataFrame, target: str, before: bool) -> DataFrame:
    pos = station_positions(stops)
    t = pos.where(F.col("station") == target).select("line", F.col("pos").alias("_tpos"))
    cmp = F.col("pos") < F.col("_tpos") if before else F.col("pos") > F.col("_tpos")
    return pos.join(t, "line").where(cmp & (F.col("station") != target)).select("line", "station", "pos")


def prev_stations(stops: DataFrame, target: str) -> DataFrame:
    """line, station, pos of stations before the target on each line serving it."""
    return _around(stops, target, before=True)


def next_stations(stops: DataFrame, target: str) -> DataFrame:
    """line, station, pos of stations after the target on each line serving it."""
    return _around(stops, target, before=False)


def station_pairs(stops: DataFrame, target: str) -> DataFrame:
    """line, prev_station, next_station: every before/after combination on a line."""
    p = prev_stations(stops, target).select("line", F.col("station").alias("prev_station"))
    n = next_stations(stops, target).select("line", F.col("station").alias("next_station"))
    return p.join(n, "line")


def _station_set(stations: DataFrame, col: str) -> DataFrame:
    return stations.select(F.col("station").alias(col)).distinct()


def to_target_from(trips: DataFrame, stations: DataFrame, target: str) -> DataFrame:
    """Trips ending at the target whose start is one of `stations` (each trip once)."""
    return trips.where(F.col("d") == target).join(_station_set(stations, "o"), "o", "left_semi").select(*TRIP_COLUMNS)


def from_target_to(trips: DataFrame, stations: DataFrame, target: str) -> DataFrame:
    """Trips leaving the target whose end is one of `stations` (each trip once)."""
    return trips.where(F.col("o") == target).join(_station_set(stations, "d"), "d", "left_semi").select(*TRIP_COLUMNS)


def through_target(trips: DataFrame, pairs: DataFrame) -> DataFrame:
    """Trips from a previous to a next station of the same line (each trip once)."""
    keys = pairs.select(F.col("prev_station").alias("o"), F.col("next_station").alias("d")).distinct()
    return trips.join(keys, ["o", "d"], "left_semi").select(*TRIP_COLUMNS)


def fastest_by_arrival_hour(trips: DataFrame) -> DataFrame:
    """Per (arrival hour, o, d): the fastest trip; ties to earliest start, smallest card, earliest end."""
    best = F.min_by(
        F.struct("card_id", "start_time", "end_time", "trip_s"),
        F.struct("trip_s", "start_time", "card_id", "end_time"),
    )
    return (
        trips.groupBy(F.hour("end_time").alias("arr_hour"), "o", "d")
        .agg(best.alias("b"))
        .select("arr_hour", "o", "d", "b.card_id", "b.start_time", "b.end_time", "b.trip_s")
    )


def common_lines(fastest: DataFrame, stops: DataFrame, target: str) -> DataFrame:
    """One row per fastest trip and line containing both of its stations."""
    ls = stops.select("line", "station").distinct()
    with_o = fastest.join(ls.withColumnRenamed("station", "o"), "o")
    both = with_o.join(ls.withColumnRenamed("station", "d"), ["line", "d"], "left_semi")
    return both.select("line", F.lit(target).alias("target"), "arr_hour", "o", "d", "trip_s")


def _both_directions(pairs: DataFrame, *keep: str) -> DataFrame:
    fwd = pairs.select(*keep, "line", F.lit("forward").alias("direction"),
                       F.col("prev_station").alias("from_station"), F.col("next_station").alias("to_station"))
    rev = pairs.select(*keep, "line", F.lit("reverse").alias("direction"),
                       F.col("next_station").alias("from_station"), F.col("prev_station").alias("to_station"))
    return fwd.unionByName(rev)


def walking_time(trips: DataFrame, stops: DataFrame, target: str) -> DataFrame:
    """walk_s = m(from, T) + m(T, to) - m(from, to) with m the fastest time per pair.

    It estimates the exit plus entry walk (and one wait) at the target when a
    rider changes there instead of riding through.  Pairs lacking any of the
    three minima give no row.  The fastest times are saved once, as filters on
    them would otherwise build the trips anew for each leg.
    """
    m = materialize(od_minimum(trips).select("o", "d", "min_trip_s"))
    legs = _both_directions(station_pairs(stops, target))
    m1 = m.where(F.col("d") == target).select(F.col("o").alias("from_station"), F.col("min_trip_s").alias("m1"))
    m2 = m.where(F.col("o") == target).select(F.col("d").alias("to_station"), F.col("min_trip_s").alias("m2"))
    m3 = m.select(F.col("o").alias("from_station"), F.col("d").alias("to_station"), F.col("min_trip_s").alias("m3"))
    out = legs.join(m1, "from_station").join(m2, "to_station").join(m3, ["from_station", "to_station"])
    return out.select("line", "direction", "from_station", "to_station",
                      (F.col("m1") + F.col("m2") - F.col("m3")).alias("walk_s"))


def walking_time_all(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """walking_time of every station served by more than one line, with the station as target.

    The fastest times are grouped once from the trips, whatever the number of targets.
    """
    pos = station_positions(stops)
    changes = pos.groupBy("station").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    at = pos.join(changes, "station", "left_semi").select("line", F.col("station").alias("target"), F.col("pos").alias("at"))
    before = pos.select("line", F.col("station").alias("prev_station"), F.col("pos").alias("before"))
    after = pos.select("line", F.col("station").alias("next_station"), F.col("pos").alias("after"))
    pairs = at.join(before, "line").where("before < at").join(after, "line").where("after > at")
    m = od_minimum(trips)
    m1 = m.select(F.col("o").alias("from_station"), F.col("d").alias("target"), F.col("min_trip_s").alias("m1"))
    m2 = m.select(F.col("o").alias("target"), F.col("d").alias("to_station"), F.col("min_trip_s").alias("m2"))
    m3 = m.select(F.col("o").alias("from_station"), F.col("d").alias("to_station"), F.col("min_trip_s").alias("m3"))
    out = _both_directions(pairs, "target").join(m1, ["from_station", "target"]).join(
        m2, ["target", "to_station"]).join(m3, ["from_station", "to_station"])
    return out.select("target", "line", "direction", "from_station", "to_station",
                      (F.col("m1") + F.col("m2") - F.col("m3")).alias("walk_s"))


def walking_time_by_hour(trips: DataFrame, stops: DataFrame, target: str) -> DataFrame:
    """As walking_time per hour: leg one by arrival hour, leg two and the direct trip by start hour."""
    legs = _both_directions(station_pairs(stops, target))
    fastest = materialize(trips.groupBy("o", "d", F.hour("start_time").alias("start"), F.hour("end_time").alias("arrival")).agg(
        F.min("trip_s").alias("least_s")))
    into = fastest.where(F.col("d") == target).groupBy(F.col("o").alias("from_station"), F.col("arrival").alias("hour")).agg(
        F.min("least_s").alias("m1"))
    out_of = fastest.where(F.col("o") == target).groupBy(F.col("d").alias("to_station"), F.col("start").alias("hour")).agg(
        F.min("least_s").alias("m2"))
    direct = fastest.groupBy(F.col("o").alias("from_station"), F.col("d").alias("to_station"), F.col("start").alias("hour")).agg(
        F.min("least_s").alias("m3"))
    out = legs.join(into, "from_station").join(out_of, ["to_station", "hour"]).join(
        direct, ["from_station", "to_station", "hour"])
    return out.select("line", "direction", "from_station", "to_station", "hour",
                      (F.col("m1") + F.col("m2") - F.col("m3")).alias("walk_s"))


def sections(stops: DataFrame) -> DataFrame:
    """o, d: stations next to each other on some line, in both directions."""
    after = stops.select("line", (F.col("pos") - 1).alias("pos"), F.col("station").alias("next"))
    pairs = stops.join(after, ["line", "pos"]).where(F.col("station") != F.col("next"))
    ends = F.explode(F.array(F.struct(F.col("station").alias("o"), F.col("next").alias("d")),
                             F.struct(F.col("next").alias("o"), F.col("station").alias("d")))).alias("ends")
    return pairs.select(ends).select("ends.*").distinct()


def shortest_paths(stops: DataFrame) -> DataFrame:
    """o, d and path, the stations from o to d over the fewest sections, for every pair with a path.

    Among equals the path with the smallest list of stations counts.  The longest paths
    known double with each round: one of that length is followed by any known one.  The
    table is bounded by the square of the number of stations.
    """
    known = materialize(sections(stops).select("o", "d", F.lit(1).alias("hops"), F.array("o", "d").alias("path")))
    reach = 1
    while True:
        first = known.where(F.col("hops") == reach).select("o", F.col("d").alias("via"), F.col("path").alias("head"))
        second = known.select(F.col("o").alias("via"), "d", F.col("hops").alias("more"), F.col("path").alias("tail"))
        found = first.join(second, "via").where(F.col("o") != F.col("d")).join(known.select("o", "d"), ["o", "d"], "left_anti")
        path = F.concat("head", F.slice("tail", F.lit(2), F.col("more")))
        best = found.groupBy("o", "d").agg(F.min(F.struct((F.col("more") + reach).alias("hops"), path.alias("path"))).alias("best"))
        new = materialize(best.select("o", "d", "best.*"))
        if new.isEmpty():
            return known.select("o", "d", "path")
        known = materialize(known.unionByName(new))
        reach *= 2


def section_load(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """from_station, to_station, hour, passengers: trips over each section by their start hour.

    Trips are counted per station pair and hour before the pairs' paths are laid out, so
    that work grows with the pairs and not with the trips.
    """
    counts = trips.groupBy("o", "d", F.hour("start_time").alias("hour")).agg(F.count(F.lit(1)).alias("passengers"))
    steps = F.explode(F.arrays_zip(F.slice("path", F.lit(1), F.size("path") - 1).alias("a"), F.slice("path", F.lit(2), F.size("path")).alias("b")))
    ridden = counts.join(shortest_paths(stops), ["o", "d"]).select("hour", "passengers", steps.alias("step"))
    return ridden.groupBy(F.col("step.a").alias("from_station"), F.col("step.b").alias("to_station"), "hour").agg(
        F.sum("passengers").alias("passengers"))
