"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citypulse.session import checkpoint_root

BATCH_COLUMN = "batch"


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder under the shared checkpoint folder for one job and source."""
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/citypulse/{job}/{key}"


def exact_glob(path: str) -> str:
    """A glob matching exactly `path`, so a single stored file can be a stream source.

    The file source treats a plain path as a folder; a glob path is listed
    instead, which works for one file and for a folder of files alike.
    """
    path = path.rstrip("/")
    return path if any(c in path for c in "*?[") else f"{path[:-1]}[{path[-1]}]"


def feed_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving feed files as a stream of (line, file) rows.

    fmt 'parquet' reads stored feed tables (line, file); 'text' reads raw text
    files and takes the file path from the source file.  A micro-batch takes all files
    that have arrived, or at most max_files_per_trigger.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.format("text").option("recursiveFileLookup", "true").load(exact_glob(source)).select(
            F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    return reader.schema("line STRING, file STRING").format("parquet").load(exact_glob(source))


def write_batch_folder(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to <folder>/batch=<id>, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written by write_batch_folder, without the batch column."""
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} BIGINT").parquet(folder).drop(BATCH_COLUMN)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an availableNow query to process every file present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
