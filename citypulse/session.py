"""Session settings the jobs rely on, and the shared folder for lineage cuts.

The jobs never set cluster sizing themselves; they only turn on the adaptive
planner (runtime broadcast of small shuffle outputs, skew-join splitting,
partition coalescing) when a caller builds the session through `build_session`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes.  The broadcast threshold is the size check behind
# every runtime broadcast: above it the planner keeps a shuffle join instead.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "citypulse", master: str | None = None, **conf: str) -> SparkSession:
    """SparkSession with the adaptive settings above, plus any extra settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**ADAPTIVE_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Jobs cut lineage and keep streaming progress there, so it must be a folder
    every executor and the driver can reach (HDFS, S3, a shared mount).  When
    the setting is absent, a checkpoint folder already given to the Spark
    context (SparkContext.setCheckpointDir) is used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
    else:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder that "
            "all executors can reach"
        )
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write df to the shared checkpoint folder and read it back.

    Used where one result feeds several later stages, so an executor loss
    re-reads the saved rows instead of recomputing the whole lineage.  The
    planner sees the size of the saved rows.  A Spark checkpoint would keep the
    estimate made before, and in a loop of joins these multiply until the
    numbers alone fill the driver's memory.
    """
    path = f"{checkpoint_root(df.sparkSession)}/citypulse/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
