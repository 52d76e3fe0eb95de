"""Wall-clock times in any session zone, and streams over several arriving files."""

from collections import Counter

import pytest
from citypulse.plans import density, ingest, streams, subway, vehicles
from pyspark.sql import functions as F


def rows(df):
    return Counter(map(str, df.collect()))


@pytest.fixture
def night_feed(spark, tmp_path):
    """A made-up card: in before and out within the hour that New York's clocks skip."""
    tap = "1,1234567890123,0,200,{},0,0,0,2025-03-09 {},20250309,0,0,L1,{},g,"
    lines = [(tap.format(21, "01:50:00", "A站"), "feed/2025-03-09/a.txt"), (tap.format(22, "02:30:00", "B站"), "feed/2025-03-09/a.txt")]
    spark.createDataFrame(lines, "line string, file string").write.parquet(f"{tmp_path}/card_taps.parquet")
    return str(tmp_path)


def test_session_zone_changes_nothing(spark, sf001, night_feed):
    def results():
        return [rows(f(spark, d)) for f, d in ((vehicles.car_sessions, sf001), (subway.subway_trips, night_feed), (ingest.records_json, night_feed))]

    expected = results()
    assert '"time":"2025-03-09T02:30:00"' in str(expected[2])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert results() == expected
        trip = subway.subway_trips(spark, night_feed).first().asDict()
        assert 40 * 60 in trip.values()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_batch_takes_all_files_that_arrived(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/card_taps.parquet").limit(600)
    feed.repartition(6).write.parquet(f"{tmp_path}/card_taps.parquet")
    counts = {}
    for cap in (None, 2):
        state = f"{tmp_path}/state-{cap}"
        found = streams.stream_ingest_taps(spark, str(tmp_path), state, cap)
        assert found.count() == ingest.ingest_subway_taps(spark, str(tmp_path)).count() + ingest.ingest_bus_taps(spark, str(tmp_path)).count()
        counts[cap] = spark.read.parquet(f"{state}/out/taps").select("batch").distinct().count()
    assert counts == {None: 1, 2: 3}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_bus_export_and_its_rejects_make_up_the_bus_feed(spark, tables, request):
    folder = request.getfixturevalue(tables)
    bus = spark.read.parquet(f"{folder}/card_taps.parquet").filter(F.get(F.split("line", ","), F.lit(4)) == "31")
    refused = ingest.bus_masked_feed_rejects(spark, folder)
    assert bus.count() == refused.count() + ingest.bus_masked_feed(spark, folder).count()
    assert refused.count() > 0 and refused.join(bus, "line", "left_anti").count() == 0


def test_unicom_density_equals_a_plain_count(spark, sf001):
    taps = ingest.ingest_unicom(spark, sf001).select("slot", "lon", "lat", "user_id").collect()
    users = {(r.slot, r.lon, r.lat, r.user_id) for r in taps}
    expected = Counter((slot, float(lon), float(lat), n) for (slot, lon, lat), n in Counter(x[:3] for x in users).items())
    found = [tuple(r) for r in density.unicom_crowd_density_5min(spark, sf001).collect()]
    assert Counter(found) == expected and [x[:3] for x in found] == sorted(x[:3] for x in found)
