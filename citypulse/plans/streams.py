"""Streaming jobs run to the end of the files present, then read back.

Progress and outputs live in a stable folder under the shared checkpoint
folder (one per job and source), so running a job again resumes from its saved
progress: files already counted are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.operators.trips import CAR_GAP_S
from citypulse.plans import inputs
from citypulse.sources.tables import is_stored
from citypulse.streaming import density as density_stream
from citypulse.streaming import drives as drive_stream
from citypulse.streaming import taps as tap_stream
from citypulse.streaming.common import run_until_caught_up, state_folder


def _source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Path and format of a feed: the stored table NAME.parquet, or else the text files in the folder NAME."""
    path = f"{data_dir.rstrip('/')}/{name}"
    return (path + ".parquet", "parquet") if is_stored(spark, path + ".parquet") else (path, "text")


def stream_ingest_taps(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed subway and bus taps of the card feed, ingested as a file stream."""
    src, fmt = _source(spark, data_dir, "card_taps")
    base = state_dir or state_folder(spark, "stream_ingest_taps", src)
    run_until_caught_up(tap_stream.start_tap_ingest(spark, src, f"{base}/out", f"{base}/checkpoint",
        fmt=fmt, max_files_per_trigger=max_files_per_trigger))
    return tap_stream.read_taps(spark, f"{base}/out")


def stream_tap_rejects(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rejected card lines of the tap stream (run stream_ingest_taps first)."""
    src, _ = _source(spark, data_dir, "card_taps")
    base = state_dir or state_folder(spark, "stream_ingest_taps", src)
    return tap_stream.read_rejects(spark, f"{base}/out")


def stream_crowd_density(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily crowd density per day folder, kept current by a stateful file stream.

    Runs the density stream and the rejects stream to the end of the files
    present, then returns the current table.
    """
    src, fmt = _source(spark, data_dir, "phone_telecom")
    base = state_dir or state_folder(spark, "stream_crowd_density/stateful", src)
    run_until_caught_up(density_stream.start_density(spark, src, f"{base}/out", f"{base}/checkpoint",
        fmt=fmt, max_files_per_trigger=max_files_per_trigger))
    run_until_caught_up(density_stream.start_rejects(spark, src, f"{base}/out", f"{base}/checkpoint",
        fmt=fmt, max_files_per_trigger=max_files_per_trigger))
    return density_stream.read_density(spark, f"{base}/out")


def stream_density_rejects(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rejected phone lines of the density stream (run stream_crowd_density first)."""
    src, _ = _source(spark, data_dir, "phone_telecom")
    base = state_dir or state_folder(spark, "stream_crowd_density/stateful", src)
    return density_stream.read_rejects(spark, f"{base}/out")


def stream_car_drives(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                      max_files_per_trigger: int | None = None, gap_s: int = CAR_GAP_S) -> DataFrame:
    """Zone-changing drives of every private car, kept current by a file stream.

    Files may arrive in any order; the rows are those of car_sessions over all of them.
    """
    src, fmt = _source(spark, data_dir, "car_gps")
    base = state_dir or state_folder(spark, f"stream_car_drives/gap-{gap_s}", src)
    run_until_caught_up(drive_stream.start_drives(spark, src, f"{base}/out", f"{base}/checkpoint",
        fmt=fmt, max_files_per_trigger=max_files_per_trigger, gap_s=gap_s))
    return drive_stream.read_drives(spark, f"{base}/out", *inputs.indexes(spark, data_dir), gap_s)


def stream_drive_rejects(spark: SparkSession, data_dir: str, state_dir: str | None = None, gap_s: int = CAR_GAP_S) -> DataFrame:
    """Refused lines of the drive stream (run stream_car_drives first)."""
    src, _ = _source(spark, data_dir, "car_gps")
    base = state_dir or state_folder(spark, f"stream_car_drives/gap-{gap_s}", src)
    return drive_stream.read_rejects(spark, f"{base}/out")
