"""Shared pieces of the reference SQL that states, in DuckDB, what the jobs return.

The reference queries are plain SQL over the raw tables registered under
their own names.  They restate each report the direct way (one window per
entity, brute-force point-in-polygon over all edges) and serve as an
independent check of the Spark jobs in the test suite.
"""

# Wall-clock time of a field, NULL unless 'yyyy-M-d H:m:s' names a real time.
WALL_TIME = (
    "CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
    "THEN try_strptime({f}, '%Y-%m-%d %H:%M:%S') END"
)
# A plain decimal number.
DECIMAL = "coalesce(regexp_full_match({f}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'), false)"
# Exactly 'yyyy-MM-ddTHH:mm:ss.000Z', read as wall clock.
ISO_TIME = (
    "CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.000Z') "
    "THEN try_strptime(substr({f}, 1, 19), '%Y-%m-%dT%H:%M:%S') END"
)

TAPS = f"""
tap_lines AS (SELECT line AS raw, string_split(line, ',') AS f FROM card_taps),
taps_all AS (
  SELECT raw, len(f) AS n, f[5] AS code, f[2] AS card_id, {WALL_TIME.format(f='f[9]')} AS time,
         f[5] = '21' AS tap_in, regexp_replace(f[14], '站$', '') AS station, f[13] AS line, f[15] AS train_id
  FROM tap_lines
),
subway_taps AS (SELECT * FROM taps_all WHERE n >= 15 AND code IN ('21', '22') AND time IS NOT NULL),
bus_taps AS (SELECT * FROM taps_all WHERE n >= 15 AND code = '31' AND time IS NOT NULL)
"""

TRIPS = TAPS + """,
tap_seq AS (
  SELECT card_id, station, tap_in, time,
         lag(tap_in) OVER w AS p_in, lag(station) OVER w AS p_station, lag(time) OVER w AS p_time
  FROM subway_taps WINDOW w AS (PARTITION BY card_id ORDER BY time, train_id, raw)
),
trips_all AS (
  SELECT card_id, p_station AS o, station AS d, p_time AS start_time, time AS end_time,
         CAST(date_diff('second', p_time, time) AS BIGINT) AS trip_s
  FROM tap_seq WHERE p_in AND NOT tap_in
),
trips AS (SELECT * FROM trips_all WHERE o <> d),
od_min AS (SELECT o, d, min(trip_s) AS min_trip_s, count(*) AS trips FROM trips GROUP BY o, d),
waiting AS (
  SELECT t.*, m.min_trip_s AS in_vehicle_s, t.trip_s - m.min_trip_s AS waiting_s
  FROM trips t JOIN od_min m USING (o, d)
)
"""

DISTRICT_NAMES = """
district_names AS (
  SELECT unnest(json_extract_string(doc, '$.out_edge[*].geo_id')) AS district FROM geo_docs WHERE kind = 'district'
)
"""

STATION_ROWS = """
station_rows AS (
  SELECT string_split(line, ',')[1] AS name, string_split(line, ',')[4] AS district FROM station_district_lines
),
subway_members AS (
  SELECT DISTINCT regexp_replace(name, '地铁站$', '') AS station, district FROM station_rows WHERE name LIKE '%地铁站%'
)
"""

LINE_STOPS = """
stop_rows AS (SELECT line_no, string_split(line, ',') AS f FROM line_stop_lines),
line_stops AS (
  SELECT f[1] AS line, CAST(row_number() OVER (PARTITION BY f[1] ORDER BY line_no) AS INTEGER) AS pos,
         regexp_replace(f[2], '站$', '') AS station, f[3] AS translate, f[4] AS transfer, f[5] AS stop_order
  FROM stop_rows
),
station_pos AS (SELECT line, station, min(pos) AS pos FROM line_stops GROUP BY line, station)
"""


def around_target(target: str) -> str:
    """prev_st, next_st and pairs CTEs for one target station."""
    return f"""
target_pos AS (SELECT line, pos AS tpos FROM station_pos WHERE station = '{target}'),
prev_st AS (SELECT s.line, s.station, s.pos FROM station_pos s JOIN target_pos t USING (line)
            WHERE s.pos < t.tpos AND s.station <> '{target}'),
next_st AS (SELECT s.line, s.station, s.pos FROM station_pos s JOIN target_pos t USING (line)
            WHERE s.pos > t.tpos AND s.station <> '{target}'),
pairs AS (SELECT p.line, p.station AS prev_station, n.station AS next_station FROM prev_st p JOIN next_st n USING (line))
"""


GEO_JSON = (
    '\'{"out_edge":[{"geo_id":"VARCHAR","geo_array":[["DOUBLE"]]}],'
    '"minmax":{"min_x":"DOUBLE","min_y":"DOUBLE","max_x":"DOUBLE","max_y":"DOUBLE"}}\''
)


def polygon_edges(kind: str, name: str) -> str:
    """<name>_poly (ord, id, ring, box) and <name>_edges (ord, id, xi, yi, xj, yj) CTEs."""
    return f"""
{name}_doc AS (SELECT from_json(doc, {GEO_JSON}) AS j FROM geo_docs WHERE kind = '{kind}'),
{name}_poly AS (
  SELECT i - 1 AS ord, j.out_edge[i].geo_id AS id, j.out_edge[i].geo_array AS ring,
         j.minmax.min_x AS min_x, j.minmax.min_y AS min_y, j.minmax.max_x AS max_x, j.minmax.max_y AS max_y
  FROM {name}_doc, LATERAL (SELECT unnest(generate_series(1, len(j.out_edge))) AS i)
),
{name}_edges AS (
  SELECT ord, id, ring[k][1] AS xi, ring[k][2] AS yi,
         ring[CASE WHEN k = 1 THEN len(ring) ELSE k - 1 END][1] AS xj,
         ring[CASE WHEN k = 1 THEN len(ring) ELSE k - 1 END][2] AS yj
  FROM {name}_poly, LATERAL (SELECT unnest(generate_series(1, len(ring))) AS k)
)
"""


def locate_points(points: str, name: str, out: str, default: str, box: bool) -> str:
    """<out>_of (lon, lat, <out>) for the distinct (lon, lat) of CTE `points`.

    Brute force: count the crossings of every edge of every polygon.
    """
    box_test = (
        f"AND p.lon BETWEEN (SELECT min(min_x) FROM {name}_poly) AND (SELECT min(max_x) FROM {name}_poly) "
        f"AND p.lat BETWEEN (SELECT min(min_y) FROM {name}_poly) AND (SELECT min(max_y) FROM {name}_poly)"
        if box else ""
    )
    return f"""
{out}_pts AS (SELECT DISTINCT lon, lat FROM {points}),
{out}_hits AS (
  SELECT p.lon, p.lat, e.ord, e.id FROM {out}_pts p JOIN {name}_edges e
    ON ((e.yi > p.lat) <> (e.yj > p.lat)) AND p.lon < (e.xj - e.xi) * (p.lat - e.yi) / (e.yj - e.yi) + e.xi
  WHERE true {box_test}
  GROUP BY p.lon, p.lat, e.ord, e.id HAVING count(*) % 2 = 1
),
{out}_of AS (
  SELECT p.lon, p.lat, coalesce(min_by(h.id, h.ord), '{default}') AS {out}
  FROM {out}_pts p LEFT JOIN {out}_hits h ON p.lon = h.lon AND p.lat = h.lat
  GROUP BY p.lon, p.lat
)
"""


TAXI_FIXES = f"""
taxi_lines AS (SELECT line AS raw, string_split(line, ',') AS f FROM taxi_gps),
taxi_ok AS (
  SELECT raw, f[1] AS plate, {WALL_TIME.format(f="trim(f[4], '.')")} AS time,
         TRY_CAST(f[2] AS DOUBLE) AS lon, TRY_CAST(f[3] AS DOUBLE) AS lat, f[len(f) - 2] = '1' AS occupied,
         len(f) >= 4 AND {DECIMAL.format(f='f[2]')} AND {DECIMAL.format(f='f[3]')} AS ok_num
  FROM taxi_lines
),
taxi_fixes AS (SELECT * FROM taxi_ok WHERE ok_num AND time IS NOT NULL)
"""

CAR_FIXES = f"""
car_lines AS (SELECT line AS raw, string_split(line, ',') AS f FROM car_gps),
car_ok AS (
  SELECT raw, f[1] AS car_id, {WALL_TIME.format(f='f[4]')} AS time,
         TRY_CAST(f[2] AS DOUBLE) AS lon, TRY_CAST(f[3] AS DOUBLE) AS lat,
         len(f) >= 4 AND {DECIMAL.format(f='f[2]')} AND {DECIMAL.format(f='f[3]')} AS ok_num
  FROM car_lines
),
car_fixes AS (SELECT * FROM car_ok WHERE ok_num AND time IS NOT NULL)
"""


def phone_records(table: str, t: int, lon: int, lat: int, min_fields: int) -> str:
    """phone_recs CTE for a phone table with 1-based field numbers."""
    return f"""
phone_lines AS (SELECT line AS raw, file, string_split(line, ',') AS f FROM {table}),
phone_parsed AS (
  SELECT raw, file, f[1] AS user_id, {ISO_TIME.format(f=f'f[{t}]')} AS time, f[{lon}] AS lon, f[{lat}] AS lat,
         len(f) AS n, {DECIMAL.format(f=f'f[{lon}]')} AND {DECIMAL.format(f=f'f[{lat}]')} AS ok_num
  FROM phone_lines
),
phone_recs AS (
  SELECT user_id, time, CAST(hour(time) * 12 + minute(time) // 5 AS INTEGER) AS slot, lon, lat,
         CAST(time AS DATE) AS date, file
  FROM phone_parsed WHERE n >= {min_fields} AND ok_num AND time IS NOT NULL
)
"""


TELECOM = phone_records("phone_telecom", 2, 3, 4, 4)
UNICOM = phone_records("phone_unicom", 3, 4, 5, 5)


def vehicle_trips(fixes: str, entity: str, opens: str) -> str:
    """vsegs CTE: segments of a fix CTE, opened where `opens` holds or at the first fix."""
    return f"""
vseq AS (
  SELECT *, row_number() OVER (PARTITION BY {entity} ORDER BY time, raw) AS rn,
         lag(time) OVER (PARTITION BY {entity} ORDER BY time, raw) AS p_time
  FROM {fixes}
),
vopen AS (
  SELECT *, sum(CASE WHEN rn = 1 OR ({opens}) THEN 1 ELSE 0 END)
            OVER (PARTITION BY {entity} ORDER BY time, raw ROWS UNBOUNDED PRECEDING) AS seg
  FROM vseq
),
vsegs AS (
  SELECT {entity}, seg, min(time) AS start_time, max(time) AS end_time,
         CAST(date_diff('second', min(time), max(time)) AS BIGINT) AS trip_s,
         arg_min(lon, rn) AS start_lon, arg_min(lat, rn) AS start_lat,
         arg_max(lon, rn) AS end_lon, arg_max(lat, rn) AS end_lat, CAST(count(*) AS INTEGER) AS n_points
  FROM vopen GROUP BY {entity}, seg
)
"""


def vehicle_trip_table(entity: str) -> str:
    """vtrips CTE: vsegs with zones and districts of both ends (needs zone/district lookups)."""
    return f"""
vtrips AS (
  SELECT s.{entity}, s.start_time, s.end_time, s.trip_s, zo.zone AS o, zd.zone AS d,
         do_.district AS o_district, dd.district AS d_district, s.start_lon, s.start_lat, s.end_lon, s.end_lat,
         s.n_points,
         CAST((hour(s.start_time) * 3600 + minute(s.start_time) * 60 + second(s.start_time)) // 300 AS INTEGER) AS start_slot,
         CAST((hour(s.end_time) * 3600 + minute(s.end_time) * 60 + second(s.end_time)) // 300 AS INTEGER) AS end_slot
  FROM vsegs s
  JOIN zone_of zo ON zo.lon = s.start_lon AND zo.lat = s.start_lat
  JOIN zone_of zd ON zd.lon = s.end_lon AND zd.lat = s.end_lat
  JOIN district_of do_ ON do_.lon = s.start_lon AND do_.lat = s.start_lat
  JOIN district_of dd ON dd.lon = s.end_lon AND dd.lat = s.end_lat
)
"""
