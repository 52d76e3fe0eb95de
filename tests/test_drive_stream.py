"""Drives from arriving files against drives over the whole feed."""

import shutil
from collections import Counter

import pytest
from citypulse.plans import ingest, streams, vehicles
from pyspark.sql import functions as F


def rows(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_state_equals_the_drives_of_the_files_so_far(spark, tables, request, tmp_path):
    folder = request.getfixturevalue(tables)
    # Lines are dealt by hash, so every drive is spread over all files.
    dealt = spark.read.parquet(f"{folder}/car_gps.parquet").withColumn("part", F.abs(F.hash("line", "file")) % 4)
    dealt.write.partitionBy("part").parquet(f"{tmp_path}/parts")
    (tmp_path / "car_gps.parquet").mkdir()
    shutil.copy(f"{folder}/geo_docs.parquet", tmp_path)
    for arrivals in ([2], [0, 3], [], [1]):
        for part in arrivals:
            for file in (tmp_path / "parts" / f"part={part}").glob("*.parquet"):
                shutil.copy(file, tmp_path / "car_gps.parquet" / f"{part}-{file.name}")
        found = streams.stream_car_drives(spark, str(tmp_path), f"{tmp_path}/state", 1)
        assert rows(found) == rows(vehicles.car_sessions(spark, str(tmp_path)))
    assert found.count() and rows(found) == rows(vehicles.car_sessions(spark, folder))
    refused = ingest.ingest_rejects(spark, folder).where("feed = 'car_gps'").select("feed", "line", "reason")
    assert rows(streams.stream_drive_rejects(spark, str(tmp_path), f"{tmp_path}/state")) == rows(refused)


def test_streams_take_text_files(spark, sf001, tmp_path):
    shutil.copy(f"{sf001}/geo_docs.parquet", tmp_path)
    for i, day in enumerate(("2025-03-04", "2025-03-05")):
        lines = spark.read.parquet(f"{sf001}/car_gps.parquet").where(F.abs(F.hash("line")) % 2 == i).select("line")
        lines.coalesce(1).write.text(f"{tmp_path}/car_gps/{day}")
    found = streams.stream_car_drives(spark, str(tmp_path), f"{tmp_path}/state")
    assert found.count() and rows(found) == rows(vehicles.car_sessions(spark, str(tmp_path)))
