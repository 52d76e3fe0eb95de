"""Travel-time metrics over trips: fastest and mean times per origin-destination
pair, waiting and delay against the fastest time, and averages per time slot.

The fastest time per pair is always taken over all trips, before any station
or district filter, so a filtered report measures delay against the same
reference as the whole city.

Averages never join trips to that time.  Trips are first summed per pair and
time slot, inside each task before the shuffle; the time beyond the fastest is
then the sum less count x fastest, over those few rows.  Only reports that
return single trips join the pair table back to them; the adaptive planner
broadcasts it when its measured size is under the broadcast threshold and keeps
a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.timeparse import second_of_day


def od_minimum(trips: DataFrame, o: str = "o", d: str = "d") -> DataFrame:
    """o, d, min_trip_s, trips."""
    return trips.groupBy(o, d).agg(
        F.min("trip_s").alias("min_trip_s"), F.count(F.lit(1)).alias("trips")
    )


def od_mean(trips: DataFrame) -> DataFrame:
    """o, d, mean_trip_s, trips."""
    return trips.groupBy("o", "d").agg(F.avg("trip_s").alias("mean_trip_s"), F.count(F.lit(1)).alias("trips"))


def od_hour_matrix(trips: DataFrame) -> DataFrame:
    """Per (o, d, start hour): trips, min, mean and max trip_s."""
    return trips.groupBy("o", "d", F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("trip_s").alias("min_trip_s"),
        F.avg("trip_s").alias("mean_trip_s"),
        F.max("trip_s").alias("max_trip_s"),
    )


def with_fastest(trips: DataFrame, fastest: DataFrame, out: str = "fastest_s") -> DataFrame:
    """Attach the pair's fastest time to every trip."""
    return trips.join(fastest.select("o", "d", F.col("min_trip_s").alias(out)), ["o", "d"])


def waiting_rows(trips: DataFrame) -> DataFrame:
    """Trips with in_vehicle_s (fastest time of the pair) and waiting_s = trip_s - in_vehicle_s."""
    w = with_fastest(trips, od_minimum(trips), "in_vehicle_s")
    return w.withColumn("waiting_s", F.col("trip_s") - F.col("in_vehicle_s"))


def late_totals(trips: DataFrame, slot: Column, *tags: str) -> DataFrame:
    """Per pair, slot and tags: late_s, the trips' seconds beyond the pair's fastest time, and trips."""
    cells = trips.groupBy("o", "d", *tags, slot.alias("slot")).agg(
        F.sum("trip_s").alias("total_s"), F.min("trip_s").alias("least_s"), F.count(F.lit(1)).alias("trips"))
    fastest = F.min("least_s").over(Window.partitionBy("o", "d"))
    return cells.select("o", "d", *tags, "slot", (F.col("total_s") - F.col("trips") * fastest).alias("late_s"), "trips")


def mean_late(totals: DataFrame, out: str, *keys: str | Column) -> DataFrame:
    """The keys, mean seconds beyond the fastest time as out, trips."""
    return totals.groupBy(*keys).agg((F.sum("late_s") / F.sum("trips")).alias(out), F.sum("trips").alias("trips"))


def second_slot(c: str = "start_time") -> Column:
    return second_of_day(F.col(c))


def hour_slot(c: str = "start_time") -> Column:
    return F.hour(F.col(c))


# Districts that count in district reports are those of the district document;
# the miss value of the district lookup is never one of them.
def delay_by_district(trips: DataFrame, district_names: DataFrame) -> DataFrame:
    """Hourly mean delay per start district ('start') and per district pair ('start_end').

    One pass: every total counts as 'start' when its start district is known
    and as 'start_end' when both are, then one aggregation.
    """
    start, end = (district_names.select(F.col("district").alias(c)) for c in ("o_district", "known"))
    t = (
        late_totals(trips, hour_slot(), "o_district", "d_district")
        .join(start, "o_district", "left_semi")
        .join(end, F.col("d_district") == F.col("known"), "left")
    )
    scopes = F.array(
        F.struct(F.lit("start").alias("scope"), F.lit(None).cast("string").alias("dd")),
        F.when(F.col("known").isNotNull(), F.struct(F.lit("start_end").alias("scope"), F.col("known").alias("dd"))),
    )
    counted = t.select("o_district", "slot", "late_s", "trips", F.explode(F.filter(scopes, lambda s: s.isNotNull())).alias("s"))
    return mean_late(counted, "avg_delay_s", F.col("s.scope").alias("scope"), "o_district",
                     F.col("s.dd").alias("d_district"), "slot")
