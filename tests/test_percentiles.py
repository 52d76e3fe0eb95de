"""Daily summaries of trip times that add up to a period."""

from collections import Counter

from citypulse.operators.percentiles import add_days, percentiles, stored_summaries
from citypulse.plans import inputs, subway
from pyspark.sql import functions as F


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_days_added_in_any_order_give_the_same_percentiles(spark, sf001, tmp_path):
    trips = inputs.trips(spark, sf001).persist()
    days = [r.day for r in trips.select(F.to_date("start_time").alias("day")).distinct().collect()]
    assert len(days) > 1
    for name, order in (("up", sorted(days)), ("down", sorted(days, reverse=True))):
        for day in order:
            add_days(trips.where(F.to_date("start_time") == F.lit(day)), f"{tmp_path}/{name}")
    expected = rows(subway.od_time_percentiles(spark, sf001))
    assert expected == rows(percentiles(stored_summaries(spark, f"{tmp_path}/up"))) == rows(percentiles(stored_summaries(spark, f"{tmp_path}/down")))
    trips.unpersist()


def test_a_repeated_run_counts_no_day_twice(spark, sf001, tmp_path):
    first = rows(subway.od_time_percentiles(spark, sf001, f"{tmp_path}/days"))
    assert first and rows(subway.od_time_percentiles(spark, sf001, f"{tmp_path}/days")) == first


def test_shares_are_met_exactly(spark):
    summary = [("a", "b", s, n, None) for s, n in ((10, 50), (20, 39), (30, 1), (40, 5), (50, 5))]
    found = percentiles(spark.createDataFrame(summary, "o string, d string, trip_s bigint, trips bigint, day date").withColumn("day", F.lit("2025-03-04").cast("date")))
    assert {tuple(r)[3:] for r in found.collect()} == {(100, 10.0, 30.0, 40.0)}
