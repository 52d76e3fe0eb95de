"""Smart-card feed: subway tap-in/tap-out and bus boarding taps in one feed.

Fields are split on a plain ',' (quotes are ordinary characters).  Field 4 is
the tap type, 8 the wall-clock time, 12 the line or bus route, 13 the station
or stop, 14 the gate or vehicle id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.text import field, fields_once, strip_station_suffix
from citypulse.functions.timeparse import parse_wall_time

# Tap type codes of the smart-card feed.
SUBWAY_IN = "21"
SUBWAY_OUT = "22"
BUS_BOARDING = "31"

# A tap record needs fields 0..14.
TAP_FIELDS = 15
# Fewer fields than this cannot even carry a tap type.
TYPE_FIELDS = 5

TAP_COLUMNS = ["card_id", "time", "tap_in", "station", "line", "train_id"]


def parse_taps(feed: DataFrame) -> DataFrame:
    """Every feed line with its parsed tap columns and a status.

    status is 'subway', 'bus', 'other' (another tap type: neither a tap nor a
    reject) or a reject reason ('short', 'bad_time').  The raw line stays in
    `raw` so later steps can break time ties on it, and its source file in `file`
    if the feed has one.
    """
    file = ["file"] if "file" in feed.columns else []
    df = feed.select(F.col("line").alias("raw"), fields_once("line").alias("_f"), *file)
    n = F.size("_f")
    code = field(F.col("_f"), 4)
    time = parse_wall_time(field(F.col("_f"), 8))
    is_tap = code.isin(SUBWAY_IN, SUBWAY_OUT, BUS_BOARDING)
    status = (
        F.when(n < TYPE_FIELDS, F.lit("short"))
        .when(~is_tap, F.lit("other"))
        .when(n < TAP_FIELDS, F.lit("short"))
        .when(time.isNull(), F.lit("bad_time"))
        .when(code == BUS_BOARDING, F.lit("bus"))
        .otherwise(F.lit("subway"))
    )
    return df.select(
        "raw",
        status.alias("status"),
        field(F.col("_f"), 1).alias("card_id"),
        time.alias("time"),
        (code == SUBWAY_IN).alias("tap_in"),
        strip_station_suffix(field(F.col("_f"), 13)).alias("station"),
        field(F.col("_f"), 12).alias("line"),
        field(F.col("_f"), 14).alias("train_id"),
        *file,
    )


def subway_taps(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed subway taps (type 21 in, 22 out) with a valid time; repeats kept."""
    cols = TAP_COLUMNS + (["raw"] if keep_raw else [])
    return parse_taps(feed).where(F.col("status") == "subway").select(*cols)


def bus_taps(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed bus boarding taps (type 31) with a valid time; tap_in is false."""
    cols = TAP_COLUMNS + ["mode"] + (["raw"] if keep_raw else [])
    return (
        parse_taps(feed)
        .where(F.col("status") == "bus")
        .withColumn("tap_in", F.lit(False))
        .withColumn("mode", F.lit("bus"))
        .select(*cols)
    )


def all_taps(feed: DataFrame) -> DataFrame:
    """Subway and bus taps of one feed in one pass, with mode 'subway' or 'bus'."""
    return (
        parse_taps(feed)
        .where(F.col("status").isin("subway", "bus"))
        .select(
            "card_id",
            "time",
            (F.col("tap_in") & (F.col("status") == "subway")).alias("tap_in"),
            "station",
            "line",
            "train_id",
            F.col("status").alias("mode"),
        )
    )


def tap_rejects(feed: DataFrame, feed_name: str = "card_taps") -> DataFrame:
    """Lines of the card feed refused by the tap ingests, with the reason."""
    return (
        parse_taps(feed)
        .where(F.col("status").isin("short", "bad_time"))
        .select(F.lit(feed_name).alias("feed"), F.col("raw").alias("line"), F.col("status").alias("reason"))
    )


def bus_lines_masked(feed: DataFrame) -> DataFrame:
    """Raw bus-tap lines with the card id (field 1) replaced by its masked form.

    Every other field, separator and character is unchanged.
    """
    from citypulse.functions.text import mask_id

    bus = parse_taps(feed).where(F.col("status") == "bus")
    head = F.substring_index("raw", ",", 1)
    rest = F.substr(F.col("raw"), F.length(head) + F.length("card_id") + 2)
    return bus.select(
        F.concat(head, F.lit(","), mask_id(F.col("card_id")), rest).alias("line")
    )
