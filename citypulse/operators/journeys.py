"""Bus rides with an estimated end, and journeys made of several rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.geometry import great_circle_km
from citypulse.functions.timeparse import seconds_between
from citypulse.operators.sequences import fold_copies, with_next, with_previous, with_segment
from citypulse.operators.trips import CHANGE_S

# Longest time from a bus boarding to the card's next boarding that tells where the rider got off.
RETURN_S = 86400


def bus_rides(taps: DataFrame, places: DataFrame, max_s: int = RETURN_S) -> DataFrame:
    """One row per bus boarding with d, the stop where the rider probably got off.

    taps are subway and bus rows of sources.cards.parse_taps, places has status ('subway' or
    'bus'), station, lon and lat.  Riders are taken to leave the bus at the stop of its route
    nearest to where they board next, other than the one where they got on; walk_m is the
    distance between the two.  Ties go to the smallest name.  Both are null without a next
    boarding within max_s seconds, or where positions are missing.  Exact copies of a tap count once.
    """
    cols = ["time", "train_id", "raw", "status", "station", "line"]
    boardings = fold_copies(taps.where((F.col("status") == "bus") | F.col("tap_in")), ["card_id"], cols, count_col=None)
    bus_stops = places.where("status = 'bus'").drop("status")
    # From the feed once more: its few distinct stops are found before any shuffle.
    routes = taps.where(F.col("status") == "bus").select("line", "station").distinct().join(bus_stops, "station")
    routes = routes.groupBy("line").agg(F.collect_list(F.struct("station", "lon", "lat")).alias("stops"))
    rides = with_next(boardings, ["card_id"], cols, ["time", "status", "station"]).where("status = 'bus'")
    # Only a next boarding in time has a place.
    known = F.when(seconds_between(F.col("time"), F.col("next_time")) <= max_s, F.col("next_station"))
    placed = rides.withColumn("next_station", known).join(
        places.toDF("next_status", "next_station", "next_lon", "next_lat"), ["next_status", "next_station"], "left")
    others = F.filter("stops", lambda s: s["station"] != F.col("station"))
    nearest = F.array_min(F.transform(others, lambda s: F.struct(
        great_circle_km(F.col("next_lon"), F.col("next_lat"), s["lon"], s["lat"]).alias("km"), s["station"].alias("station"))))
    found = placed.join(routes, "line", "left").withColumn("_off", F.when(F.col("next_lon").isNotNull(), nearest))
    return found.select("card_id", F.col("line").alias("route"), F.col("time").alias("start_time"), F.col("station").alias("o"),
                        F.col("_off.station").alias("d"), (F.col("_off.km") * 1000).alias("walk_m"))


def journeys(rides: DataFrame, max_s: int = CHANGE_S) -> DataFrame:
    """Rides (card_id, mode, start_time, last_tap, o, d) linked into journeys.

    A ride that starts at most max_s seconds after the last tap of the card's ride before it
    continues that ride's journey.  modes lists the modes of a journey's rides in order.
    """
    cols = ["time", "last_tap", "mode", "o", "d"]
    seq = fold_copies(rides.withColumnRenamed("start_time", "time"), ["card_id"], cols)
    cols = [*cols, "m"]
    prev = with_previous(seq, ["card_id"], cols, ["last_tap"])
    opens = F.col("prev_last_tap").isNull() | (seconds_between(F.col("prev_last_tap"), F.col("time")) > max_s)
    linked = with_segment(prev, ["card_id"], cols, opens).groupBy("card_id", "seg").agg(
        F.sort_array(F.collect_list(F.struct(*cols))).alias("rides"))
    first, last = F.get("rides", F.lit(0)), F.element_at("rides", -1)
    modes = F.flatten(F.transform("rides", lambda r: F.array_repeat(r["mode"], r["m"].cast("int"))))
    return linked.select("card_id", first["time"].alias("start_time"), last["last_tap"].alias("end_time"),
                         first["o"].alias("o"), last["d"].alias("d"), modes.alias("modes"))
