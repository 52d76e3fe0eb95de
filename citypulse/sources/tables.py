"""Where feeds come from: stored tables of raw lines, or folders of text files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether path holds a stored table."""
    try:
        spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table `<data_dir>/<name>.parquet`, or else the text files in `<data_dir>/<name>`.

    Feed tables hold one raw record per row in `line` (and its source file in
    `file`); the reference tables hold the polygon documents and side lists.
    """
    path = f"{data_dir.rstrip('/')}/{name}"
    return spark.read.parquet(path + ".parquet") if is_stored(spark, path + ".parquet") else read_text_feed(spark, path)


def read_text_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines from a file, folder or glob, with the file each came from.

    Gives the same `line`, `file` columns as a stored feed table, so every
    ingest works on either.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file")
    )


def lines_from(spark: SparkSession, lines: list[str], file: str = "memory") -> DataFrame:
    """A small feed built from Python strings, for trials and examples."""
    return spark.createDataFrame([(line, file) for line in lines], "line string, file string")
