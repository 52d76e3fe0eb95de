"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir.

    Where the setting is absent, the context's checkpoint folder is used, or in
    local mode a new temporary one.  On a cluster a missing setting is an error,
    since no other folder is known to be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = "file://" + tempfile.mkdtemp(prefix="citypulse-shared-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


_removals: list[list[Callable[[], object]]] = []


def on_end(remove: Callable[[], object]) -> None:
    """Has something removed at the end of the innermost intermediates(), if there is one."""
    if _removals:
        _removals[-1].append(remove)


@contextmanager
def intermediates() -> Iterator[None]:
    """Removes at its end all tables that were made within for intermediate results."""
    _removals.append([])
    try:
        yield
    finally:
        for remove in _removals.pop():
            remove()


def remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def saved(df: DataFrame, purpose: str, result: bool = False) -> DataFrame:
    """df written as Parquet to the shared folder and read back.

    Cuts the lineage, so a lost executor costs only the tasks it was running, and
    gives the planner the table's true size for its choice of join.  A result outlives
    intermediates().
    """
    path = new_folder(df.sparkSession, purpose)
    if not result:
        on_end(lambda: remove_folder(df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
