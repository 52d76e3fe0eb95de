"""Taxi and private-car GPS feeds.

Taxi lines: 0 plate, 1 lon, 2 lat, 3 time (sometimes wrapped in '.'), the third
field from the end is '1' when the taxi carries a passenger.  Car lines: 0 car
id, 1 lon, 2 lat, 3 time.  Coordinates must be plain decimal numbers and the
time a real wall-clock time; other lines are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.text import field, fields_once, is_decimal
from citypulse.functions.timeparse import parse_wall_time

GPS_FIELDS = 4


def _parse_fix(feed: DataFrame, trim_dots: bool) -> DataFrame:
    file = ["file"] if "file" in feed.columns else []
    df = feed.select(F.col("line").alias("raw"), fields_once("line").alias("_f"), *file)
    f = F.col("_f")
    n = F.size(f)
    lon_t, lat_t, time_t = field(f, 1), field(f, 2), field(f, 3)
    if trim_dots:
        time_t = F.expr("trim(BOTH '.' FROM get(_f, 3))")
    time = parse_wall_time(time_t)
    status = (
        F.when(n < GPS_FIELDS, F.lit("short"))
        .when(~(is_decimal(lon_t) & is_decimal(lat_t)), F.lit("bad_number"))
        .when(time.isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )
    return df.select(
        "raw",
        status.alias("status"),
        field(f, 0).alias("id"),
        time.alias("time"),
        lon_t.try_cast("double").alias("lon"),
        lat_t.try_cast("double").alias("lat"),
        (field(f, n - 3) == "1").alias("occupied"),
        *file,
    )


def parse_taxi(feed: DataFrame) -> DataFrame:
    """Every taxi line with plate, time, lon, lat, occupied, raw and status."""
    return _parse_fix(feed, trim_dots=True).withColumnRenamed("id", "plate")


def parse_car(feed: DataFrame) -> DataFrame:
    """Every car line with car_id, time, lon, lat, raw and status."""
    return _parse_fix(feed, trim_dots=False).withColumnRenamed("id", "car_id").drop("occupied")


def taxi_fixes(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Accepted taxi fixes: plate, time, lon, lat, occupied (zones added later)."""
    cols = ["plate", "time", "lon", "lat", "occupied"] + (["raw"] if keep_raw else [])
    return parse_taxi(feed).where(F.col("status") == "ok").select(*cols)


def car_fixes(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Accepted private-car fixes: car_id, time, lon, lat (zones added later)."""
    cols = ["car_id", "time", "lon", "lat"] + (["raw"] if keep_raw else [])
    return parse_car(feed).where(F.col("status") == "ok").select(*cols)


def gps_rejects(parsed: DataFrame, feed_name: str) -> DataFrame:
    """Refused lines of a parsed GPS feed as (feed, line, reason)."""
    return parsed.where(F.col("status") != "ok").select(
        F.lit(feed_name).alias("feed"), F.col("raw").alias("line"), F.col("status").alias("reason")
    )
