"""Reports written by the command line read back unchanged, and raw text
folders ingest the same way as stored feed tables."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import diff, spark_rows
from citypulse import cli
from citypulse.plans import density, ingest, subway, vehicles
from citypulse.sources import cards
from citypulse.sources.phones import folder_date
from citypulse.sources.tables import read_text_feed


def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_tables_and_group_folders_read_back(spark, tmp_path):
    out = str(tmp_path / "waiting_by_district")
    cli.run(spark, "waiting_by_district", odd(), out)
    folders = {p for p in os.listdir(out) if p.startswith("side=")}
    assert folders == {"side=start", "side=end"}
    back = spark.read.parquet(out).select("side", "district", "slot", "avg_waiting_s", "trips")
    want = spark_rows(subway.waiting_by_district(spark, odd()))
    got = spark_rows(back)
    assert got == want, diff(got, want)


def test_sorted_report_keeps_its_order(spark, tmp_path):
    out = str(tmp_path / "density")
    cli.run(spark, "crowd_density_5min", odd(), out)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    rows = []
    for f in files:
        t = pq.read_table(os.path.join(out, f))
        rows += list(zip(t.column("slot").to_pylist(), t.column("lon").to_pylist(), t.column("lat").to_pylist()))
    assert rows == sorted(rows)
    assert len(rows) == density.crowd_density_5min(spark, odd()).count()


def test_json_document_and_json_lines(spark, tmp_path):
    doc_dir = str(tmp_path / "profile")
    cli.run(spark, "waiting_by_hour_json", odd(), doc_dir)
    texts = [open(os.path.join(doc_dir, f), encoding="utf-8").read() for f in os.listdir(doc_dir)
             if f.startswith("part-")]
    docs = [json.loads(line) for t in texts for line in t.splitlines() if line.strip()]
    assert len(docs) == 1
    assert set(docs[0]) == {str(r.slot) for r in subway.waiting_by_hour_minutes(spark, odd()).collect()}

    routes_dir = str(tmp_path / "routes")
    cli.run(spark, "taxi_trip_routes", odd(), routes_dir)
    back = spark.read.schema(vehicles.taxi_trip_routes(spark, odd()).schema).json(routes_dir)
    got = spark_rows(back)
    want = spark_rows(vehicles.taxi_trip_routes(spark, odd()))
    assert got == want, diff(got, want)


def test_text_export_and_rejects_folder(spark, tmp_path):
    out, rej = str(tmp_path / "records"), str(tmp_path / "rejects")
    cli.run(spark, "records_json", odd(), out, rejects=rej)
    lines = spark.read.text(out)
    assert lines.count() == ingest.ingest_subway_taps(spark, odd()).count()
    assert {p for p in os.listdir(rej) if p.startswith("feed=")} <= {
        "feed=card_taps", "feed=taxi_gps", "feed=car_gps", "feed=phone_telecom", "feed=phone_unicom"}
    got = spark_rows(spark.read.parquet(rej).select("feed", "line", "reason"))
    want = spark_rows(ingest.ingest_rejects(spark, odd()))
    assert got == want, diff(got, want)


def test_parameters_from_the_command_line(spark, tmp_path):
    out = str(tmp_path / "pair")
    cli.run(spark, "start_vs_travel", odd(), out, {"o": "康白站", "d": ""})
    got = spark_rows(spark.read.parquet(out))
    want = spark_rows(subway.start_vs_travel(spark, odd(), o="康白", d=None))
    assert got == want, diff(got, want)


def test_text_folder_ingests_like_the_table(spark, tmp_path):
    table = spark.read.parquet(f"{odd()}/card_taps.parquet")
    folder = str(tmp_path / "card_feed")
    table.select("line").write.text(folder)
    from_text = cards.subway_taps(read_text_feed(spark, folder))
    from_table = cards.subway_taps(table)
    assert spark_rows(from_text) == spark_rows(from_table)
    files = read_text_feed(spark, folder).select(F.col("file")).distinct().collect()
    assert all(r.file.startswith("file:") and "card_feed" in r.file for r in files)


def test_folders_are_named_by_stations_and_district_pairs(spark, tmp_path):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = str(tmp_path / "pair")
    trip = subway.subway_trips(spark, sf001).select("o", "d").first()
    cli.run(spark, "waiting_station_pair", sf001, out, {"o": trip.o, "d": trip.d})
    back = spark.read.parquet(out)
    assert {(r.o, r.d) for r in back.select("o", "d").collect()} == {(trip.o, trip.d)}
    assert spark_rows(back.select("slot", "waiting_s")) == spark_rows(subway.waiting_station_pair(spark, sf001, trip.o, trip.d))

    out = str(tmp_path / "districts")
    cli.run(spark, "taxi_delay_by_district", sf001, out)
    starts = os.path.join(out, "scope=start_end")
    assert all(f.startswith("d_district=") for o in os.listdir(starts) for f in os.listdir(os.path.join(starts, o)))


def test_reports_read_text_folders(spark, tmp_path):
    day = tmp_path / "card_taps" / "2025-03-04"
    spark.read.parquet(f"{odd()}/card_taps.parquet").select("line").where("line is not null").write.text(str(day))
    out = str(tmp_path / "flows")
    cli.run(spark, "station_hourly_flows", str(tmp_path), out)
    assert spark_rows(spark.read.parquet(out)) == spark_rows(subway.station_hourly_flows(spark, odd()))


def test_a_path_without_a_day_has_no_date(spark):
    paths = spark.createDataFrame([("feed/2025-03-04/a.txt",), ("feed/a.txt",)], "file string")
    assert [str(r[0]) for r in paths.select(folder_date()).collect()] == ["2025-03-04", "None"]
