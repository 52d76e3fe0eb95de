"""Stays of people in a zone and trips between them, from their phones' records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.timeparse import seconds_between
from citypulse.operators.sequences import fold_copies, with_previous, with_segment

# Longest gap between two records of one stay, and between two stays of one trip.
GAP_S = 7200
# Shortest stay.
STAY_S = 600


def stays(recs: DataFrame, gap_s: int = GAP_S, stay_s: int = STAY_S) -> DataFrame:
    """user_id, zone, time and end of every stay, from records (user_id, time, zone).

    A stay is an unbroken run of a user's records in one zone, without gaps over gap_s seconds,
    that lasts at least stay_s seconds.  Records at the same second go by zone name.
    """
    cols = ["time", "zone"]
    prev = with_previous(fold_copies(recs, ["user_id"], cols, count_col=None), ["user_id"], cols, cols)
    gap = seconds_between(F.col("prev_time"), F.col("time"))
    opens = F.col("prev_time").isNull() | (F.col("prev_zone") != F.col("zone")) | (gap > gap_s)
    runs = with_segment(prev, ["user_id"], cols, opens).groupBy("user_id", "seg").agg(
        F.min("time").alias("time"), F.max("time").alias("end"))
    return runs.where(seconds_between(F.col("time"), F.col("end")) >= stay_s).select(
        "user_id", F.col("seg.zone").alias("zone"), "time", "end")


def moves(found: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """user_id, o, d and left (time) of trips: two successive stays in different zones, at most gap_s seconds apart."""
    prev = with_previous(found, ["user_id"], ["time", "zone", "end"], ["zone", "end"])
    near = seconds_between(F.col("prev_end"), F.col("time")) <= gap_s
    return prev.where((F.col("prev_zone") != F.col("zone")) & near).select(
        "user_id", F.col("prev_zone").alias("o"), F.col("zone").alias("d"), F.col("prev_end").alias("left"))
