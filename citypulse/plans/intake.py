"""One run over all raw feeds: typed tables, refused lines and the balance of both.

Each feed is read once and written once, to a folder of its own with a part for each
outcome: accepted rows with their typed columns, refused lines with the reason, and skipped
ones (taps of other types), of which only the upload day is kept.  The balance is counted
from what was written, so it always states what the tables hold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.operators.spatial import tag_zone_district
from citypulse.plans import inputs
from citypulse.session import checkpoint_root
from citypulse.sources import cards, gps, phones

# Typed columns of each feed's table.
COLUMNS = {
    "card_taps": [*cards.TAP_COLUMNS, "mode"],
    "taxi_gps": ["plate", "time", "lon", "lat", "occupied", "zone", "district"],
    "car_gps": ["car_id", "time", "lon", "lat", "zone", "district"],
    "phone_telecom": phones.PHONE_COLUMNS,
    "phone_unicom": phones.PHONE_COLUMNS,
}
REASONS = ("short", "bad_number", "bad_time")


def upload_day(file: str = "file") -> Column:
    """The first part of the path that is a real date written yyyy-MM-dd, else null."""
    days = F.transform(F.split(file, "/"), lambda part: F.when(part.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(part)))
    return F.get(F.filter(days, lambda day: day.isNotNull()), F.lit(0))


def parsed_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every line of each feed with its typed columns, status, raw line and file."""
    def feed(name: str) -> DataFrame:
        return inputs.feed(spark, data_dir, name)

    zidx, didx = inputs.indexes(spark, data_dir)
    bus = F.col("status") == "bus"
    return {
        "card_taps": cards.parse_taps(feed("card_taps")).withColumns({"tap_in": F.col("tap_in") & ~bus, "mode": F.col("status")}),
        "taxi_gps": tag_zone_district(gps.parse_taxi(feed("taxi_gps")), zidx, didx),
        "car_gps": tag_zone_district(gps.parse_car(feed("car_gps")), zidx, didx),
        "phone_telecom": phones.parse_phone(feed("phone_telecom"), phones.TELECOM_LAYOUT),
        "phone_unicom": phones.parse_phone(feed("phone_unicom"), phones.UNICOM_LAYOUT),
    }


def write_feed(parsed: DataFrame, columns: list[str], path: str) -> None:
    """The lines of a parsed feed as one table with a folder for each outcome."""
    refused, skipped = F.col("status").isin(*REASONS), F.col("status") == "other"
    outcome = F.when(refused, "refused").when(skipped, "skipped").otherwise("accepted")
    kept = [F.when(~refused & ~skipped, F.col(c)).alias(c) for c in columns]
    parsed.select(*kept, upload_day().alias("upload_day"), F.when(refused, F.col("status")).alias("reason"),
                  F.when(refused, F.col("raw")).alias("raw_line"), outcome.alias("outcome")).write.partitionBy("outcome").parquet(path)


def accepted(spark: SparkSession, out_dir: str, feed: str) -> DataFrame:
    """The typed table of a feed."""
    return spark.read.parquet(f"{out_dir}/{feed}").where("outcome = 'accepted'").select(*COLUMNS[feed])


def rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The refused lines of all feeds: feed, line, reason."""
    parts = [spark.read.parquet(f"{out_dir}/{feed}").where("outcome = 'refused'").select(
        F.lit(feed).alias("feed"), F.col("raw_line").alias("line"), "reason") for feed in COLUMNS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def balance(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines by feed and upload day, and what became of them; late ones are accepted but older than their upload day."""
    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    out = None
    for feed in COLUMNS:
        rows = spark.read.parquet(f"{out_dir}/{feed}").select("upload_day", "outcome", "reason", "time")
        counts = rows.groupBy(F.lit(feed).alias("feed"), "upload_day").agg(
            F.count(F.lit(1)).alias("lines"), count(F.col("outcome") == "accepted").alias("accepted"),
            count(F.col("outcome") == "skipped").alias("skipped"), *(count(F.col("reason") == r).alias(r) for r in REASONS),
            count((F.col("outcome") == "accepted") & (F.to_date("time") < F.col("upload_day"))).alias("late"))
        out = counts if out is None else out.unionByName(counts)
    return out


def ingest_all_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in all feeds, write them to out_dir and return the balance.

    out_dir must not exist; without one a new folder in the shared checkpoint folder is taken.
    """
    out_dir = (out_dir or f"{checkpoint_root(spark)}/citypulse/intake-{uuid.uuid4().hex}").rstrip("/")
    for feed, parsed in parsed_feeds(spark, data_dir).items():
        write_feed(parsed, COLUMNS[feed], f"{out_dir}/{feed}")
    return balance(spark, out_dir)
