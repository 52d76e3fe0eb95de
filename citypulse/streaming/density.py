"""Daily crowd density kept current as cell-phone files arrive.

The density stream keeps its work per micro-batch proportional to the batch:
accepted records become distinct visits (day folder, slot, place, user) with
`dropDuplicates`, and a streaming count per (day folder, slot, place) keeps the
number of distinct users in Spark's state store.  In update mode each batch
emits only the counts it changed; those rows are written under the batch id
(a replayed batch overwrites its own folder), and the current table is the
latest count of every key.  Late files for an old day simply update that day's
counts.  Rejected lines go to a second query over the same files, written with
the file sink, which is exactly once by itself.

State holds every distinct visit seen (no watermark: a file for an old day may
arrive at any time and must still count), so it grows with the distinct visits;
use the RocksDB state store provider on large feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citypulse.sources.phones import LAYOUTS, folder_date, parse_phone
from citypulse.streaming.common import BATCH_COLUMN, feed_stream, write_batch_folder

PLACE = ["date", "slot", "lon", "lat"]
UPDATES_SCHEMA = f"date DATE, slot INT, lon STRING, lat STRING, users BIGINT, {BATCH_COLUMN} BIGINT"
REJECTS_SCHEMA = "feed STRING, line STRING, reason STRING"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_density(spark: SparkSession, source: str, out_dir: str, checkpoint: str, kind: str = "telecom",
                  fmt: str = "parquet", available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream keeping the distinct-user counts under <out_dir>/updates."""
    parsed = parse_phone(feed_stream(spark, source, fmt, max_files_per_trigger), LAYOUTS[kind])
    visits = parsed.where(F.col("status") == "ok").select(
        folder_date("file").alias("date"), "slot", "lon", "lat", "user_id")
    counts = visits.dropDuplicates([*PLACE, "user_id"]).groupBy(*PLACE).agg(F.count(F.lit(1)).alias("users"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, f"{out_dir}/updates", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", f"{checkpoint}/density")
    return _trigger(writer, available_now).start()


def start_rejects(spark: SparkSession, source: str, out_dir: str, checkpoint: str, kind: str = "telecom",
                  feed_name: str = "phone_telecom", fmt: str = "parquet", available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream appending refused lines to <out_dir>/rejects."""
    parsed = parse_phone(feed_stream(spark, source, fmt, max_files_per_trigger), LAYOUTS[kind])
    rejects = parsed.where(F.col("status") != "ok").select(
        F.lit(feed_name).alias("feed"), F.col("raw").alias("line"), F.col("status").alias("reason"))
    writer = rejects.writeStream.format("parquet").option("path", f"{out_dir}/rejects").option(
        "checkpointLocation", f"{checkpoint}/rejects").outputMode("append")
    return _trigger(writer, available_now).start()


def read_density(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current density table: latest count per key, sorted by date, slot, lon, lat."""
    updates = spark.read.schema(UPDATES_SCHEMA).parquet(f"{out_dir}/updates")
    latest = updates.groupBy(*PLACE).agg(F.max_by("users", BATCH_COLUMN).alias("users"))
    return latest.select(
        "date", "slot", F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat"), "users"
    ).orderBy("date", "slot", "lon", "lat")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REJECTS_SCHEMA).parquet(f"{out_dir}/rejects")
