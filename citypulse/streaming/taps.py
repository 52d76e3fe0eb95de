"""Continuous ingest of the smart-card feed into typed taps and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citypulse.sources.cards import parse_taps
from citypulse.streaming.common import feed_stream, read_batches, write_batch_folder

TAPS_SCHEMA = ("card_id STRING, time TIMESTAMP_NTZ, tap_in BOOLEAN, station STRING, line STRING, "
               "train_id STRING, mode STRING")
REJECTS_SCHEMA = "feed STRING, line STRING, reason STRING"


def _ingest_batch(out_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_taps(batch).persist()
        taps = parsed.where(F.col("status").isin("subway", "bus")).select(
            "card_id", "time", (F.col("tap_in") & (F.col("status") == "subway")).alias("tap_in"),
            "station", "line", "train_id", F.col("status").alias("mode"))
        rejects = parsed.where(F.col("status").isin("short", "bad_time")).select(
            F.lit("card_taps").alias("feed"), F.col("raw").alias("line"), F.col("status").alias("reason"))
        write_batch_folder(taps, f"{out_dir}/taps", batch_id)
        write_batch_folder(rejects, f"{out_dir}/rejects", batch_id)
        parsed.unpersist()

    return run


def start_tap_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str, fmt: str = "parquet",
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream: new files of `source` become rows of <out_dir>/taps and <out_dir>/rejects."""
    writer = feed_stream(spark, source, fmt, max_files_per_trigger).writeStream.foreachBatch(
        _ingest_batch(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_taps(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/taps", TAPS_SCHEMA)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rejects", REJECTS_SCHEMA)
