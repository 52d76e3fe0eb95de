"""Ingest jobs: typed tables of every feed, their rejects, and exports of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.text import field, fields, mask_id
from citypulse.operators.spatial import tag_zone_district
from citypulse.plans import inputs
from citypulse.sources import cards, gps, phones, points
from citypulse.plans import reference_ctes as _q


def ingest_subway_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subway tap-in / tap-out rows of the smart-card feed."""
    return cards.subway_taps(inputs.feed(spark, data_dir, "card_taps"))


def ingest_bus_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bus boarding rows of the smart-card feed."""
    return cards.bus_taps(inputs.feed(spark, data_dir, "card_taps"))


def ingest_taxi_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed taxi fixes tagged with zone and district."""
    zidx, didx = inputs.indexes(spark, data_dir)
    fixes = gps.taxi_fixes(inputs.feed(spark, data_dir, "taxi_gps"))
    return tag_zone_district(fixes, zidx, didx).select(
        "plate", "time", "lon", "lat", "occupied", "zone", "district")


def ingest_car_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed private-car fixes tagged with zone and district."""
    zidx, didx = inputs.indexes(spark, data_dir)
    fixes = gps.car_fixes(inputs.feed(spark, data_dir, "car_gps"))
    return tag_zone_district(fixes, zidx, didx).select("car_id", "time", "lon", "lat", "zone", "district")


def ingest_telecom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telecom phone records: user, time, 5-minute slot, coordinate text, date."""
    return phones.phone_records(inputs.feed(spark, data_dir, "phone_telecom"), "telecom")


def ingest_unicom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unicom phone records, same columns as the telecom ingest."""
    return phones.phone_records(inputs.feed(spark, data_dir, "phone_unicom"), "unicom")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refused line of the five feeds with feed name and reason."""
    def f(name: str) -> DataFrame:
        return inputs.feed(spark, data_dir, name)

    parts = [
        cards.tap_rejects(f("card_taps")),
        gps.gps_rejects(gps.parse_taxi(f("taxi_gps")), "taxi_gps"),
        gps.gps_rejects(gps.parse_car(f("car_gps")), "car_gps"),
        phones.phone_rejects(f("phone_telecom"), "telecom", "phone_telecom"),
        phones.phone_rejects(f("phone_unicom"), "unicom", "phone_unicom"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keyed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per point of the keyed point-list lines."""
    return points.keyed_points(inputs.feed(spark, data_dir, "point_lists"))


def mask_card_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct card id with its masked form."""
    lines = inputs.feed(spark, data_dir, "card_taps")
    f = fields("line")
    ids = lines.where(F.size(f) >= 2).select(field(f, 1).alias("card_id")).distinct()
    return ids.select("card_id", mask_id(F.col("card_id")).alias("masked"))


def bus_masked_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus tap lines with masked card ids, otherwise unchanged."""
    return cards.bus_lines_masked(inputs.feed(spark, data_dir, "card_taps"))


def bus_masked_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus lines that the masked feed leaves out, unchanged, with the reason."""
    taps = cards.parse_taps(inputs.feed(spark, data_dir, "card_taps"))
    kind = F.get(F.split("raw", ","), F.lit(4))
    return taps.where(F.col("status").isin("short", "bad_time") & (kind == "31")).select(
        F.col("raw").alias("line"), F.col("status").alias("reason"))


def records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subway tap as one JSON record text."""
    taps = cards.subway_taps(inputs.feed(spark, data_dir, "card_taps"))
    rec = F.struct(
        F.col("card_id").alias("user_id"),
        F.replace(F.col("time").cast("string"), F.lit(" "), F.lit("T")).alias("time"),
        F.col("tap_in").alias("in_station"),
        F.col("station").alias("station_id"),
        F.col("station").alias("station_name"),
        F.col("line").alias("route_name"),
        F.col("train_id"),
    )
    return taps.select(F.to_json(rec).alias("json"))


# Reference SQL (DuckDB over the raw tables) stating what each ingest returns.
INGEST_SUBWAY_TAPS_SQL = "WITH " + _q.TAPS + "SELECT card_id, time, tap_in, station, line, train_id FROM subway_taps"
INGEST_BUS_TAPS_SQL = "WITH " + _q.TAPS + """
SELECT card_id, time, false AS tap_in, station, line, train_id, 'bus' AS mode FROM bus_taps"""
INGEST_TELECOM_SQL = "WITH " + _q.TELECOM + "SELECT user_id, time, slot, lon, lat, date FROM phone_recs"
INGEST_UNICOM_SQL = "WITH " + _q.UNICOM + "SELECT user_id, time, slot, lon, lat, date FROM phone_recs"
KEYED_POINTS_SQL = """
SELECT split_part(line, ':', 1) AS key, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS point
FROM (SELECT line, string_split(substr(line, strpos(line, ':') + 1), '|') AS parts FROM point_lists
      WHERE strpos(line, ':') > 0),
     LATERAL (SELECT unnest(generate_series(1, len(parts))) AS i)"""
MASK_CARD_IDS_SQL = """
SELECT card_id, CASE WHEN length(card_id) >= 4 THEN right(card_id, 2) || substr(card_id, 3, length(card_id) - 4) || left(card_id, 2)
                     WHEN length(card_id) = 3 THEN right(card_id, 2) || left(card_id, 1)
                     ELSE card_id END AS masked
FROM (SELECT DISTINCT string_split(line, ',')[2] AS card_id FROM card_taps WHERE len(string_split(line, ',')) >= 2)"""
_REJECT_REASON = "CASE WHEN n < {m} THEN 'short' WHEN NOT ok_num THEN 'bad_number' ELSE 'bad_time' END"
INGEST_REJECTS_SQL = "WITH " + _q.TAPS + "," + _q.TAXI_FIXES + "," + _q.CAR_FIXES + """,
tel AS (SELECT string_split(line, ',') AS f, line FROM phone_telecom),
uni AS (SELECT string_split(line, ',') AS f, line FROM phone_unicom),
tel_p AS (SELECT line, len(f) AS n, """ + _q.DECIMAL.format(f="f[3]") + " AND " + _q.DECIMAL.format(f="f[4]") + """ AS ok_num,
                 """ + _q.ISO_TIME.format(f="f[2]") + """ AS time FROM tel),
uni_p AS (SELECT line, len(f) AS n, """ + _q.DECIMAL.format(f="f[4]") + " AND " + _q.DECIMAL.format(f="f[5]") + """ AS ok_num,
                 """ + _q.ISO_TIME.format(f="f[3]") + """ AS time FROM uni)
SELECT 'card_taps' AS feed, raw AS line, CASE WHEN n < 15 THEN 'short' ELSE 'bad_time' END AS reason
FROM taps_all WHERE n < 5 OR (code IN ('21', '22', '31') AND (n < 15 OR time IS NULL))
UNION ALL
SELECT 'taxi_gps', raw, CASE WHEN len(string_split(raw, ',')) < 4 THEN 'short' WHEN NOT ok_num THEN 'bad_number' ELSE 'bad_time' END
FROM taxi_ok WHERE NOT ok_num OR time IS NULL
UNION ALL
SELECT 'car_gps', raw, CASE WHEN len(string_split(raw, ',')) < 4 THEN 'short' WHEN NOT ok_num THEN 'bad_number' ELSE 'bad_time' END
FROM car_ok WHERE NOT ok_num OR time IS NULL
UNION ALL
SELECT 'phone_telecom', line, """ + _REJECT_REASON.format(m=4) + """ FROM tel_p WHERE n < 4 OR NOT ok_num OR time IS NULL
UNION ALL
SELECT 'phone_unicom', line, """ + _REJECT_REASON.format(m=5) + """ FROM uni_p WHERE n < 5 OR NOT ok_num OR time IS NULL"""
