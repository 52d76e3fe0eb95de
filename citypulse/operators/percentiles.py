"""Trip-time percentiles per station pair from stored daily summaries.

A summary is the number of trips of a pair and day at each trip time.  Summaries add up,
so a period's percentiles come from its days' summaries, exactly and in any order, and a
pair's summary never has more rows than there are different times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARES = (50, 90, 95)
SUMMARY_SCHEMA = "o STRING, d STRING, trip_s BIGINT, trips BIGINT, day DATE"


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries of all days added to folder."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(folder)


def add_days(trips: DataFrame, folder: str, known: DataFrame | None = None) -> None:
    """Store the summaries of the days on which trips start, one folder for each day.

    Days among the summaries `known` are left as they are, so a run can be repeated.
    """
    counts = trips.groupBy("o", "d", F.col("trip_s").cast("bigint").alias("trip_s"), F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"))
    if known is not None:
        counts = counts.join(known.select("day").distinct(), "day", "left_anti")
    counts.repartition("day", F.pmod(F.hash("o", "d"), F.lit(16))).write.mode("append").partitionBy("day").parquet(folder)


def percentiles(summaries: DataFrame) -> DataFrame:
    """o, d, day, trips and the least time that each share of the trips doesn't exceed; day is null for all days."""
    total = summaries.groupBy("o", "d", "trip_s").agg(F.sum("trips").alias("trips")).withColumn("day", F.lit(None).cast("date"))
    pair = Window.partitionBy("o", "d", "day")
    counted = summaries.unionByName(total).withColumns({
        "upto": F.sum("trips").over(pair.orderBy("trip_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "all": F.sum("trips").over(pair)})
    return counted.groupBy("o", "d", "day").agg(F.sum("trips").alias("trips"), *(
        F.min(F.when(F.col("upto") * 100 >= F.col("all") * share, F.col("trip_s"))).cast("double").alias(f"p{share}_s") for share in SHARES))
