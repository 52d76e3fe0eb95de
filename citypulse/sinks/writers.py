"""Writers for the reports.

All writers take a DataFrame and a target folder and run one distributed
write; nothing is gathered on the driver.  Sorted reports keep their order:
Spark writes range-sorted partitions as numbered files in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: Sequence[str] | None = None) -> None:
    """A report or typed table as parquet (or csv / json), optionally one folder per key."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_per_group(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> None:
    """One output folder per value of `keys` (e.g. per side and district)."""
    write_table(df, path, mode=mode, partition_by=keys)


def write_text(df: DataFrame, path: str, column: str | None = None, mode: str = "overwrite") -> None:
    """A single string column as a folder of text files, one row per line."""
    col = column or df.columns[0]
    df.select(F.col(col).cast("string").alias("value")).write.mode(mode).text(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Rows as JSON lines (nested arrays and structs kept)."""
    df.write.mode(mode).json(path)


def write_json_document(df: DataFrame, path: str, column: str = "doc", mode: str = "overwrite") -> None:
    """A one-row DataFrame holding a JSON text, written as a single text file."""
    df.select(column).coalesce(1).write.mode(mode).text(path)
