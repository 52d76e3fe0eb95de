"""Trips cut from ordered records.

* Subway: a tap-in directly followed (in the card's time order) by a tap-out is
  one station-to-station trip.
* Taxi: every un-occupied fix opens a new segment (so does a plate's first fix);
  a trip runs from the first to the last fix of a segment.
* Private car: a new drive opens where the gap to the previous fix exceeds
  gap_s seconds; drives can further be split at long stops.

Exact repeats of a record are folded into one row with a multiplicity `m`
before ordering; every rule below keeps the answer of the unfolded sequence
(a tap pairs once whatever its copies, copies of a fix add to n_points).
Zones and districts are looked up only for trip end points, not for every fix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.geometry import great_circle_km
from citypulse.functions.timeparse import second_of_day, seconds_between
from citypulse.operators.sequences import fold_copies, with_previous, with_running, with_segment
from citypulse.operators.spatial import CellIndex, locate

TRIP_COLUMNS = ["card_id", "o", "d", "start_time", "end_time", "trip_s"]
# Width of the start and end slots of vehicle trips.
VEHICLE_SLOT_S = 300
# Shortest taxi trip kept, in seconds (strictly longer).
TAXI_MIN_S = 30
# Order of a vehicle's folded fixes: time, then raw line text.  After folding,
# (time, raw) is unique per vehicle; the other columns follow only so that
# every plan branch keeps every column (see operators.sequences).
TAXI_ORDER = ["time", "raw", "lon", "lat", "occupied", "m"]
CAR_ORDER = ["time", "raw", "lon", "lat", "m"]
# Private-car defaults: drive gap and stop dwell, in seconds.
CAR_GAP_S = 30
CAR_DWELL_S = 20
# Longest time between two taps of one change between subway and bus.
CHANGE_S = 1800
# Shortest stand of a free taxi.
STAND_S = 20
# Longest time between two taxi fixes that speed is taken from.
TAXI_LEG_S = 60


def subway_trips(taps: DataFrame, keep_same_station: bool = False) -> DataFrame:
    """Station-to-station trips from typed subway taps with their raw line.

    Per card, taps are ordered by time, then train_id, then raw line text.
    Every (tap-in, tap-out) pair of consecutive taps is a trip; trips that
    start and end at the same station are dropped unless keep_same_station.
    """
    # Exact copies of a tap would sort next to each other and pair to the same
    # trips as one tap, so they are folded away before the shuffle.
    cols = ["time", "train_id", "raw", "tap_in", "station"]
    seq = fold_copies(taps, ["card_id"], cols, count_col=None)
    paired = with_previous(seq, ["card_id"], cols, ["tap_in", "station", "time"])
    trips = paired.where(F.col("prev_tap_in") & ~F.col("tap_in")).select(
        "card_id",
        F.col("prev_station").alias("o"),
        F.col("station").alias("d"),
        F.col("prev_time").alias("start_time"),
        F.col("time").alias("end_time"),
        seconds_between(F.col("prev_time"), F.col("time")).alias("trip_s"),
    )
    if not keep_same_station:
        trips = trips.where(F.col("o") != F.col("d"))
    return trips


def mode_changes(taps: DataFrame, max_s: int = CHANGE_S) -> DataFrame:
    """Changes between subway and bus: direction, station, route and gap_s.

    taps are subway and bus rows of sources.cards.parse_taps.  A change is a tap-out
    directly followed by a bus boarding, or a boarding directly followed by a tap-in,
    at most max_s seconds later.
    """
    cols = ["time", "train_id", "raw", "status", "tap_in", "station", "line"]
    seq = fold_copies(taps, ["card_id"], cols, count_col=None)
    pairs = with_previous(seq, ["card_id"], cols, ["status", "tap_in", "station", "line", "time"])
    to_bus = (F.col("prev_status") == "subway") & ~F.col("prev_tap_in") & (F.col("status") == "bus")
    to_subway = (F.col("prev_status") == "bus") & (F.col("status") == "subway") & F.col("tap_in")
    return pairs.select(
        F.when(to_bus, "subway_bus").when(to_subway, "bus_subway").alias("direction"),
        F.when(to_bus, F.col("prev_station")).otherwise(F.col("station")).alias("station"),
        F.when(to_bus, F.col("line")).otherwise(F.col("prev_line")).alias("route"),
        seconds_between(F.col("prev_time"), F.col("time")).alias("gap_s"),
    ).where(F.col("direction").isNotNull() & (F.col("gap_s") <= max_s))


def _fold(fixes: DataFrame, entity: str, extra: list[str]) -> DataFrame:
    """Exact copies of a fix folded into one row with multiplicity m (see fold_copies)."""
    return fold_copies(fixes, [entity], ["time", "raw", "lon", "lat", *extra])


def _point(prefix: str) -> list[Column]:
    return [F.col(prefix + ".time"), F.col(prefix + ".lon"), F.col(prefix + ".lat")]


def _vehicle_trip_columns(entity: str, with_route: bool) -> list[Column]:
    cols = [
        F.col(entity),
        F.col("first.time").alias("start_time"),
        F.col("last.time").alias("end_time"),
        seconds_between(F.col("first.time"), F.col("last.time")).alias("trip_s"),
        F.col("o"),
        F.col("d"),
        F.col("o_district"),
        F.col("d_district"),
        F.col("first.lon").alias("start_lon"),
        F.col("first.lat").alias("start_lat"),
        F.col("last.lon").alias("end_lon"),
        F.col("last.lat").alias("end_lat"),
        F.col("n_points").cast("int").alias("n_points"),
        F.floor(second_of_day(F.col("first.time")) / VEHICLE_SLOT_S).cast("int").alias("start_slot"),
        F.floor(second_of_day(F.col("last.time")) / VEHICLE_SLOT_S).cast("int").alias("end_slot"),
    ]
    if with_route:
        cols.append(F.col("route"))
    return cols


def _tag_ends(segs: DataFrame, zidx: CellIndex, didx: CellIndex) -> DataFrame:
    segs = locate(segs, zidx, "o", "first.lon", "first.lat")
    segs = locate(segs, zidx, "d", "last.lon", "last.lat")
    segs = locate(segs, didx, "o_district", "first.lon", "first.lat")
    return locate(segs, didx, "d_district", "last.lon", "last.lat")


def taxi_segments(fixes: DataFrame, zidx: CellIndex, didx: CellIndex, with_route: bool = False) -> DataFrame:
    """All passenger segments of typed taxi fixes (with raw line), before the keep rule."""
    folded = _fold(fixes, "plate", ["occupied"])
    segd = with_segment(folded, ["plate"], TAXI_ORDER, ~F.col("occupied"))
    rec = F.struct("time", "raw", "lon", "lat", "occupied", "m")
    aggs = [F.min(rec).alias("first"), F.max(rec).alias("last"), F.sum("m").alias("_n")]
    if with_route:
        aggs.append(F.sort_array(F.collect_list(rec)).alias("_recs"))
    segs = segd.groupBy("plate", "seg").agg(*aggs)
    # An un-occupied opening fix with m copies opens m segments; only the last
    # copy's segment carries the following fixes.
    lone = ~F.col("first.occupied")
    segs = segs.withColumn("n_points", F.col("_n") - F.when(lone, F.col("first.m") - 1).otherwise(0))
    if with_route:
        def copies(r: Column) -> Column:
            is_first = (r["time"] == F.col("first.time")) & (r["raw"] == F.col("first.raw"))
            return F.when(is_first & lone, F.lit(1)).otherwise(r["m"]).cast("int")

        segs = segs.withColumn(
            "route",
            F.flatten(F.transform(
                "_recs",
                lambda r: F.array_repeat(F.struct(r["time"].alias("time"), r["lon"].alias("lon"), r["lat"].alias("lat")), copies(r)),
            )),
        )
    return _tag_ends(segs, zidx, didx).select(*_vehicle_trip_columns("plate", with_route))


def taxi_trips(fixes: DataFrame, zidx: CellIndex, didx: CellIndex, with_route: bool = False,
               min_s: int = TAXI_MIN_S) -> DataFrame:
    """Zone-changing taxi trips longer than min_s seconds."""
    segs = taxi_segments(fixes, zidx, didx, with_route)
    return segs.where((F.col("o") != F.col("d")) & (F.col("trip_s") > min_s))


def taxi_stands(fixes: DataFrame, dwell_s: int = STAND_S) -> DataFrame:
    """plate, lon, lat of every stand: a free taxi's unbroken run of fixes at one position, of at least dwell_s seconds."""
    prev = with_previous(_fold(fixes, "plate", ["occupied"]), ["plate"], TAXI_ORDER, ["lon", "lat", "occupied"])
    stays = ~F.col("occupied") & ~F.col("prev_occupied") & (F.col("lon") == F.col("prev_lon")) & (F.col("lat") == F.col("prev_lat"))
    runs = with_segment(prev, ["plate"], TAXI_ORDER, ~F.coalesce(stays, F.lit(False))).groupBy("plate", "seg").agg(F.max("time").alias("end"))
    return runs.where(~F.col("seg.occupied") & (seconds_between(F.col("seg.time"), F.col("end")) >= dwell_s)).select("plate", "seg.lon", "seg.lat")


def _car_gaps(fixes: DataFrame, gap_s: int) -> DataFrame:
    """Folded car fixes with the previous fix's time and position, and _opens
    where a drive starts (first fix, or a gap over gap_s seconds)."""
    folded = _fold(fixes, "car_id", [])
    prev = with_previous(folded, ["car_id"], CAR_ORDER, ["time", "lon", "lat"])
    gap = seconds_between(F.col("prev_time"), F.col("time"))
    return prev.withColumn("_opens", F.col("prev_time").isNull() | (gap > gap_s))


def _car_drives(fixes: DataFrame, gap_s: int) -> DataFrame:
    return with_segment(_car_gaps(fixes, gap_s), ["car_id"], CAR_ORDER, F.col("_opens"))


def drives(fixes: DataFrame, gap_s: int = CAR_GAP_S) -> DataFrame:
    """Drives cut at time gaps over gap_s: car_id, first and last fix, n_points."""
    rec = F.struct("time", "raw", "lon", "lat", "m")
    return _car_drives(fixes, gap_s).groupBy("car_id", "seg").agg(
        F.min(rec).alias("first"), F.max(rec).alias("last"), F.sum("m").alias("n_points")).drop("seg")


def merged_drives(parts: DataFrame, gap_s: int = CAR_GAP_S) -> DataFrame:
    """The drives of all fixes, from the drives of any parts that the fixes were split into.

    Within a drive no gap is over gap_s, so a drive that starts at most gap_s after
    the latest end among those before it belongs to the same one.
    """
    order = ["time", "first", "last", "n_points"]
    timed = parts.withColumns({"time": F.col("first.time"), "end": F.col("last.time")})
    seen = with_running(timed, ["car_id"], order, highs={"latest": "end"})
    opens = F.col("latest").isNull() | (seconds_between(F.col("latest"), F.col("time")) > gap_s)
    return with_segment(seen, ["car_id"], order, opens).groupBy("car_id", "seg").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_points").alias("n_points")).drop("seg")


def car_trips(found: DataFrame, zidx: CellIndex, didx: CellIndex) -> DataFrame:
    """Drives with the zones and districts of both ends."""
    return _tag_ends(found, zidx, didx).select(*_vehicle_trip_columns("car_id", False))


def car_sessions(fixes: DataFrame, zidx: CellIndex, didx: CellIndex, gap_s: int = CAR_GAP_S,
                 min_s: int | None = None, keep_all: bool = False) -> DataFrame:
    """Drives cut at time gaps over gap_s; kept when the zone changes.

    min_s (off by default) also drops drives not longer than min_s seconds.
    keep_all returns every drive before the zone rule.
    """
    out = car_trips(drives(fixes, gap_s), zidx, didx)
    if keep_all:
        return out
    out = out.where(F.col("o") != F.col("d"))
    if min_s is not None:
        out = out.where(F.col("trip_s") > min_s)
    return out


def car_stop_split(fixes: DataFrame, gap_s: int = CAR_GAP_S, dwell_s: int = CAR_DWELL_S) -> DataFrame:
    """Split drives at long stops and drop circular pieces.

    A stop run is a maximal run of at least two consecutive fixes of a drive at
    the same position.  A run that does not reach the drive's last fix and
    lasts at least dwell_s seconds is a cut: the piece before ends at the run's
    first fix and the next piece starts at its last fix.  Pieces that start and
    end at the same position are dropped.
    """
    gaps = _car_gaps(fixes, gap_s)
    same_pos = (F.col("lon") == F.col("prev_lon")) & (F.col("lat") == F.col("prev_lat"))
    runs_opened = F.col("_opens") | ~F.coalesce(same_pos, F.lit(False))
    # Drives, stop runs and fix positions in one pass over the ordered fixes.
    d = with_running(gaps, ["car_id"], CAR_ORDER, segments={"seg": F.col("_opens"), "run": runs_opened},
                     sums={"cum": "m"})
    # Fix positions in the unfolded sequence: first and last copy of a row.
    d = d.withColumn("p_first", F.col("cum") - F.col("m") + 1).withColumn("p_last", F.col("cum"))
    pt_first = F.struct("time", "raw", "lon", "lat", F.col("p_first").alias("pos"))
    pt_last = F.struct("time", "raw", "lon", "lat", F.col("p_last").alias("pos"))
    runs = d.groupBy("car_id", "seg", "run").agg(
        F.min(pt_first).alias("rfirst"), F.max(pt_last).alias("rlast"), F.sum("m").alias("rn")
    )
    # Every cut ends a piece, and so does the drive's last run.
    order = Window.partitionBy("car_id", "seg").orderBy("rfirst")
    dwell = seconds_between(F.col("rfirst.time"), F.col("rlast.time"))
    runs = runs.withColumn("ends", F.lead("rn").over(order).isNull())
    runs = runs.withColumn("cuts", (F.col("rn") >= 2) & (dwell >= dwell_s) & ~F.col("ends"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    last_cut = F.last(F.when(F.col("cuts"), F.col("rlast")), ignorenulls=True).over(before)
    drive_start = F.first("rfirst").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pieces = runs.withColumn("ps", F.coalesce(last_cut, drive_start)).where(F.col("cuts") | F.col("ends")).select(
        "car_id", "ps", F.when(F.col("cuts"), F.col("rfirst")).otherwise(F.col("rlast")).alias("pe"))
    circular = (F.col("ps.lon") == F.col("pe.lon")) & (F.col("ps.lat") == F.col("pe.lat"))
    return pieces.where(~circular).select(
        "car_id",
        F.col("ps.time").alias("start_time"),
        F.col("pe.time").alias("end_time"),
        seconds_between(F.col("ps.time"), F.col("pe.time")).alias("trip_s"),
        F.col("ps.lon").alias("start_lon"),
        F.col("ps.lat").alias("start_lat"),
        F.col("pe.lon").alias("end_lon"),
        F.col("pe.lat").alias("end_lat"),
        (F.col("pe.pos") - F.col("ps.pos") + 1).cast("int").alias("n_points"),
    )


def driven_legs(fixes: DataFrame, entity: str, gap_s: int) -> DataFrame:
    """Consecutive fixes of a vehicle at most gap_s seconds apart: time, lon and lat of the
    first, seconds and km to the second.  Fixes at the same second make no leg."""
    prev = with_previous(_fold(fixes, entity, []), [entity], CAR_ORDER, ["time", "lon", "lat"])
    return prev.select(
        F.col("prev_time").alias("time"), F.col("prev_lon").alias("lon"), F.col("prev_lat").alias("lat"),
        seconds_between(F.col("prev_time"), F.col("time")).alias("seconds"),
        great_circle_km(F.col("prev_lon"), F.col("prev_lat"), F.col("lon"), F.col("lat")).alias("km"),
    ).where((F.col("seconds") > 0) & (F.col("seconds") <= gap_s))
