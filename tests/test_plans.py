"""Properties of the physical plans that matter on large inputs."""

import os
import re

import pytest
from pyspark.sql import functions as F

from citypulse import cli
from citypulse.operators.trips import subway_trips
from citypulse.plans import subway, vehicles
from citypulse.sources.cards import subway_taps
from citypulse.sources.tables import lines_from

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
BATCH_JOBS = sorted(name for name in cli.REPORTS if not name.startswith("stream_"))


def data(name: str = "odd") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def final_plan(df) -> str:
    """The adaptive plan as run (the frame's own execution, so reused exchanges show)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_pair_products_or_python_rows(spark, name):
    job = cli.REPORTS[name][0]
    plan = job(spark, data())._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


@pytest.mark.parametrize("job", [subway.waiting_by_hour, vehicles.taxi_delay_by_hour, vehicles.car_stop_split])
def test_feed_scanned_once(spark, job):
    plan = final_plan(job(spark, data("sf0.01")))
    feeds = [s for s in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if s.startswith("line")]
    assert len(feeds) == 1, feeds


def test_copies_are_counted_before_the_first_shuffle(spark):
    plan = final_plan(vehicles.taxi_trips(spark, data()))
    lines = plan.split("\n")
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet [line" in line)
    # Walking up from the taxi feed scan, a partial count comes before any exchange.
    above = lines[:scan][::-1]
    first_exchange = next(i for i, line in enumerate(above) if "Exchange" in line)
    assert any("partial_count" in line for line in above[:first_exchange])


def test_flood_of_copies_pairs_like_one_tap(spark):
    # Made-up card lines for the test: one tap-in repeated many times, then a tap-out.
    tap_in = "1,C1,0,200,21,0,0,0,2025-03-04 08:00:00,20250304,0,0,L1,A站,G1,"
    tap_out = "2,C1,0,200,22,0,0,0,2025-03-04 08:20:00,20250304,0,0,L1,B,G2,"
    feed = lines_from(spark, [tap_in] * 3000 + [tap_out])
    taps = subway_taps(feed, keep_raw=True).repartition(8)
    got = [(r.o, r.d, r.trip_s) for r in subway_trips(taps).collect()]
    assert got == [("A", "B", 1200)]
    flows = subway_taps(feed).groupBy("tap_in").count().where(F.col("tap_in")).first()
    assert flows["count"] == 3000


@pytest.mark.parametrize("job", [subway.waiting_by_hour, subway.city_waiting_by_second, vehicles.taxi_delay_by_hour])
def test_averages_never_join_trips_to_the_fastest_times(spark, job):
    # Without broadcasts, as on a large feed, a join by pair would shuffle every trip.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = final_plan(job(spark, data("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"Join \[o#\d+, d#\d+\]", plan), plan


def test_stop_split_reads_its_runs_once(spark):
    plan = final_plan(vehicles.car_stop_split(spark, data("sf0.01")))
    assert "Union" not in plan
    assert not re.search(r"Join \[car_id#\d+, seg#\d+\]", plan), plan
