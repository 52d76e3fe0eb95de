"""How many cards were seen shortly before each event at the same place, without pairing them up.

A card is present at a place from its record until the window ends or until its next record
there takes over.  Entering and leaving are changes of a running count, so an event reads
off its answer from the count at its time.  Work grows with the records and events, not with
their pairs, and a busy place is split by the hour (see operators.sequences).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.timeparse import seconds_between
from citypulse.operators.sequences import with_previous, with_running


def _later(time: str, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), F.col(time))


def seen_before(events: DataFrame, records: DataFrame, window_s: int) -> DataFrame:
    """station, time, n, cards and gap_s, one row for each station and time with events.

    events are (station, time) and records (station, card_id, time).  n counts the events,
    cards the distinct cards with a record from window_s seconds before up to the event's own
    second, and gap_s is the time since the latest of them, null without any.
    """
    seen = with_previous(records.select("station", "card_id", "time").distinct(), ["station", "card_id"], ["time"], ["time"])
    still = seconds_between(F.col("prev_time"), F.col("time")) <= window_s
    changes = F.array(
        F.struct(F.col("time"), F.lit(1).alias("change"), F.lit(True).alias("seen")),
        F.struct(_later("time", window_s + 1).alias("time"), F.lit(-1).alias("change"), F.lit(False).alias("seen")),
        # The card's record before is not counted twice: it leaves now and not when its own window ends.
        F.when(still, F.struct(F.col("time"), F.lit(-1).alias("change"), F.lit(False).alias("seen"))),
        F.when(still, F.struct(_later("prev_time", window_s + 1).alias("time"), F.lit(1).alias("change"), F.lit(False).alias("seen"))))
    counts = seen.select("station", F.explode(changes).alias("c")).where("c is not null").groupBy("station", "c.time").agg(
        F.sum("c.change").alias("change"), F.max("c.seen").alias("seen")).select("station", "time", F.lit(0).cast("bigint").alias("n"), "change", "seen")
    asked = events.groupBy("station", "time").agg(F.count(F.lit(1)).alias("n")).select(
        "station", "time", "n", F.lit(0).cast("bigint").alias("change"), F.lit(False).alias("seen"))
    # At one time changes, whose n is 0, come before events.
    run = with_running(counts.unionByName(asked), ["station"], ["time", "n", "change", "seen"],
                       segments={"latest": F.col("seen")}, sums={"cards": "change"})
    gap = F.when(F.col("cards") > 0, seconds_between(F.col("latest.time"), F.col("time")))
    return run.where("n > 0").select("station", "time", "n", "cards", gap.alias("gap_s"))
