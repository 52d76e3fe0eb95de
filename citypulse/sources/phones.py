"""Cell-phone location feeds (telecom and unicom).

Telecom lines: 0 user, 1 time 'yyyy-MM-ddTHH:mm:ss.000Z', 2 lon, 3 lat.  Unicom
lines carry the time and coordinates one field later.  The 'Z' is not a time
zone: the time is local wall clock.  Coordinates stay as their exact text, since
towers repeat the same text and density groups on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.text import field, fields_once, is_decimal
from citypulse.functions.timeparse import five_minute_slot, parse_iso_wall_time

# Where user, time, lon and lat sit in each feed, and the fields a line needs.
TELECOM_LAYOUT = {"user": 0, "time": 1, "lon": 2, "lat": 3, "min_fields": 4}
UNICOM_LAYOUT = {"user": 0, "time": 2, "lon": 3, "lat": 4, "min_fields": 5}
LAYOUTS = {"telecom": TELECOM_LAYOUT, "unicom": UNICOM_LAYOUT}

# Folder part of a feed file path naming the upload day.
DAY_FOLDER = r"/(\d{4}-\d{2}-\d{2})/"

PHONE_COLUMNS = ["user_id", "time", "slot", "lon", "lat", "date"]


def parse_phone(feed: DataFrame, layout: dict) -> DataFrame:
    """Every line with user_id, time, slot, lon/lat text, date, raw and status."""
    df = feed.select(F.col("line").alias("raw"), fields_once("line").alias("_f"), *(
        [F.col("file")] if "file" in feed.columns else []
    ))
    f = F.col("_f")
    lon_t, lat_t = field(f, layout["lon"]), field(f, layout["lat"])
    time = parse_iso_wall_time(field(f, layout["time"]))
    status = (
        F.when(F.size(f) < layout["min_fields"], F.lit("short"))
        .when(~(is_decimal(lon_t) & is_decimal(lat_t)), F.lit("bad_number"))
        .when(time.isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )
    out = df.select(
        "raw",
        status.alias("status"),
        field(f, layout["user"]).alias("user_id"),
        time.alias("time"),
        five_minute_slot(time).alias("slot"),
        lon_t.alias("lon"),
        lat_t.alias("lat"),
        F.to_date(time).alias("date"),
        *([F.col("file")] if "file" in feed.columns else []),
    )
    return out


def phone_records(feed: DataFrame, kind: str = "telecom", keep_file: bool = False) -> DataFrame:
    """Accepted phone records of one feed kind ('telecom' or 'unicom')."""
    cols = PHONE_COLUMNS + (["file"] if keep_file else [])
    return parse_phone(feed, LAYOUTS[kind]).where(F.col("status") == "ok").select(*cols)


def phone_rejects(feed: DataFrame, kind: str, feed_name: str) -> DataFrame:
    return (
        parse_phone(feed, LAYOUTS[kind])
        .where(F.col("status") != "ok")
        .select(F.lit(feed_name).alias("feed"), F.col("raw").alias("line"), F.col("status").alias("reason"))
    )


def folder_date(file_col: str = "file"):
    """The upload day named by the 'YYYY-MM-DD' folder of a feed file path; null without such a folder."""
    return F.try_to_date(F.regexp_extract(F.col(file_col), DAY_FOLDER, 1))
