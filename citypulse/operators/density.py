"""Crowd density from cell-phone records: distinct users per time slot and place.

Places are the exact coordinate text of the record (towers repeat the same
text), optionally rounded cells or traffic zones.  Distinct counts run as
Spark's two-phase distinct aggregation: records are first reduced per
(group, user) with map-side combining, so a crowded place is spread over its
users before the final count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the approximate distinct count.
APPROX_RSD = 0.02


def visit_counts(recs: DataFrame) -> DataFrame:
    """slot, lon, lat, user_id, visits = records of the user at that slot and place."""
    return recs.groupBy("slot", "lon", "lat", "user_id").agg(F.count(F.lit(1)).alias("visits"))


def density(recs: DataFrame, keys: list[str]) -> DataFrame:
    """keys + lon, lat (as numbers) + users, grouped on the coordinate text, sorted."""
    out = recs.groupBy(*keys, "lon", "lat").agg(F.count_distinct("user_id").alias("users"))
    out = out.select(*keys, F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat"), "users")
    return out.orderBy(*keys, "lon", "lat")


def density_approx(recs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """slot, lon, lat, users_est: HyperLogLog++ distinct users per slot and place."""
    out = recs.groupBy("slot", "lon", "lat").agg(F.approx_count_distinct("user_id", rsd).alias("users_est"))
    return out.select("slot", F.col("lon").cast("double").alias("lon"), F.col("lat").cast("double").alias("lat"),
                      F.greatest(F.col("users_est"), F.lit(1)).alias("users_est"))


def rounded(text: Column, digits: int) -> Column:
    """Coordinate text rounded half away from zero to `digits` decimals, as a number."""
    return F.round(text.try_cast("decimal(38,18)"), digits).cast("double")


def density_rounded(recs: DataFrame, digits: int = 3) -> DataFrame:
    """slot, cell_lon, cell_lat, users over rounded coordinate cells."""
    return recs.groupBy(
        "slot", rounded(F.col("lon"), digits).alias("cell_lon"), rounded(F.col("lat"), digits).alias("cell_lat")
    ).agg(F.count_distinct("user_id").alias("users"))


def zone_hourly(recs_with_zone: DataFrame) -> DataFrame:
    """date, hour, zone, users (distinct), records."""
    return recs_with_zone.groupBy("date", F.hour("time").alias("hour"), "zone").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("records")
    )


def usual_zones(recs_with_zone: DataFrame, home_hours: Sequence[int], work_hours: Sequence[int]) -> DataFrame:
    """user_id, home_zone, work_zone of users seen in both windows.

    A user's zone of a window is the one with records in the most distinct hours of distinct
    days there; ties go to the smallest zone name.  Repeated records are folded before the first shuffle.
    """
    hour = F.hour("time")
    window = F.when(hour.isin(*home_hours), "home").when(hour.isin(*work_hours), "work")
    seen = recs_with_zone.select("user_id", "zone", window.alias("window"), F.to_date("time").alias("date"), hour.alias("hour"))
    hours = seen.where("window is not null").distinct().groupBy("user_id", "window", "zone").agg(F.count(F.lit(1)).alias("hours"))

    def usual(name: str) -> Column:
        return F.min(F.when(F.col("window") == name, F.struct(-F.col("hours"), F.col("zone"))))["zone"].alias(f"{name}_zone")

    return hours.groupBy("user_id").agg(usual("home"), usual("work")).where("home_zone is not null and work_zone is not null")
