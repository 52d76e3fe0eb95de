"""Private-car drives kept current as GPS files arrive in any order.

Each micro-batch turns its own fixes into drives and stores only those: their first and
last fix and the number of fixes.  Stored drives merge exactly, whatever batch their fixes
came in, so reading the table joins those at most gap_s seconds apart and only then
looks up zones.  A late file can thus lengthen a drive, link two, or make one appear or
disappear, and no earlier fix is read again.  Work per batch grows with the batch alone.
A replayed batch overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citypulse.operators import trips
from citypulse.operators.spatial import CellIndex
from citypulse.sources import gps
from citypulse.streaming.common import feed_stream, read_batches, write_batch_folder

FIX = "STRUCT<time: TIMESTAMP_NTZ, raw: STRING, lon: DOUBLE, lat: DOUBLE, m: BIGINT>"
DRIVES_SCHEMA = f"car_id STRING, first {FIX}, last {FIX}, n_points BIGINT"
REJECTS_SCHEMA = "feed STRING, line STRING, reason STRING"


def start_drives(spark: SparkSession, source: str, out_dir: str, checkpoint: str, fmt: str = "parquet",
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 gap_s: int = trips.CAR_GAP_S) -> StreamingQuery:
    """Start the stream: new files of `source` add to <out_dir>/drives and <out_dir>/rejects."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = gps.parse_car(batch).persist()
        write_batch_folder(trips.drives(parsed.where(F.col("status") == "ok"), gap_s), f"{out_dir}/drives", batch_id)
        write_batch_folder(gps.gps_rejects(parsed, "car_gps"), f"{out_dir}/rejects", batch_id)
        parsed.unpersist()

    writer = feed_stream(spark, source, fmt, max_files_per_trigger).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_drives(spark: SparkSession, out_dir: str, zidx: CellIndex, didx: CellIndex, gap_s: int = trips.CAR_GAP_S) -> DataFrame:
    """The drives that change zone, over all files taken so far.  gap_s is that of the stream."""
    found = trips.merged_drives(read_batches(spark, f"{out_dir}/drives", DRIVES_SCHEMA), gap_s)
    return trips.car_trips(found, zidx, didx).where(F.col("o") != F.col("d"))


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rejects", REJECTS_SCHEMA)
