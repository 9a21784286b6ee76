"""Oracle SQL (DuckDB dialect) stating what the bike-share jobs return.

Each constant reads the raw tables by name (``bike_trips``, ``zones``) and is
written independently of the Spark code, so tests can compare the two. The
zone queries test containment by brute force over every station and zone.
"""

from __future__ import annotations

from vantage.plans.geo_sql import haversine_sql


def _ring(r: str, px: str, py: str) -> tuple[str, str]:
    """(inside by even-odd crossings, on an edge) for ring ``r`` as DuckDB SQL."""
    n = f"len({r})"
    x1, y1 = f"{r}[i][1]", f"{r}[i][2]"
    x2, y2 = f"{r}[(i % {n}) + 1][1]", f"{r}[(i % {n}) + 1][2]"
    crosses = (f"CASE WHEN ({y1} > {py}) != ({y2} > {py}) "
               f"THEN {px} < ({x2} - {x1}) * ({py} - {y1}) / ({y2} - {y1}) + {x1} ELSE false END")
    on_edge = (f"({x2} - {x1}) * ({py} - {y1}) - ({y2} - {y1}) * ({px} - {x1}) = 0 "
               f"AND {px} >= least({x1}, {x2}) AND {px} <= greatest({x1}, {x2}) "
               f"AND {py} >= least({y1}, {y2}) AND {py} <= greatest({y1}, {y2})")
    inside = f"len(list_filter(range(1, {n} + 1), lambda i: {crosses})) % 2 = 1"
    edge = f"len(list_filter(range(1, {n} + 1), lambda i: {on_edge})) > 0"
    return inside, edge


def _within(parts: str, px: str, py: str) -> str:
    o_in, o_edge = _ring("p[1]", px, py)
    h_in, h_edge = _ring("h", px, py)
    return (f"len(list_filter({parts}, lambda p: ({o_in}) AND NOT ({o_edge}) AND "
            f"len(list_filter(p[2:], lambda h: ({h_in}) OR ({h_edge}))) = 0)) > 0")


_STATIONS = """
departures AS (
  SELECT start_station_name AS station_name, start_lat AS lat, start_lon AS lon,
         count(*) AS start_count
  FROM bike_trips GROUP BY 1, 2, 3),
arrivals AS (
  SELECT end_station_name AS station_name, end_lat AS lat, end_lon AS lon, count(*) AS end_count
  FROM bike_trips GROUP BY 1, 2, 3),
stations AS (
  SELECT CASE WHEN d.start_count IS NOT NULL THEN d.station_name ELSE a.station_name END AS station_name,
         CASE WHEN d.start_count IS NOT NULL THEN d.lat ELSE a.lat END AS lat,
         CASE WHEN d.start_count IS NOT NULL THEN d.lon ELSE a.lon END AS lon,
         coalesce(d.start_count, 0)::BIGINT AS start_count,
         coalesce(a.end_count, 0)::BIGINT AS end_count,
         (coalesce(d.start_count, 0) + coalesce(a.end_count, 0))::BIGINT AS total
  FROM departures d FULL OUTER JOIN arrivals a
    ON d.station_name = a.station_name AND d.lat = a.lat AND d.lon = a.lon)"""

_ZONES = """
zone_shapes AS (
  SELECT objectid, zone, borough, geometry,
         CASE json_extract_string(geometry, '$.type')
           WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
         END AS parts
  FROM zones WHERE json_valid(geometry)),
assigned AS (
  SELECT s.*, z.objectid, z.zone, z.borough
  FROM stations s LEFT JOIN zone_shapes z
    ON s.lat IS NOT NULL AND s.lon IS NOT NULL AND z.parts IS NOT NULL
   AND """ + _within("z.parts", "s.lon", "s.lat") + """),
zone_totals AS (
  SELECT objectid, sum(start_count)::BIGINT AS start_count, sum(end_count)::BIGINT AS end_count,
         sum(total)::BIGINT AS total
  FROM assigned WHERE objectid IS NOT NULL GROUP BY objectid),
zone_activity AS (
  SELECT z.objectid, z.zone, z.borough, coalesce(t.start_count, 0)::BIGINT AS start_count,
         coalesce(t.end_count, 0)::BIGINT AS end_count, coalesce(t.total, 0)::BIGINT AS total
  FROM zones z LEFT JOIN zone_totals t ON z.objectid = t.objectid),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, objectid, zone NULLS LAST, borough NULLS LAST) AS INTEGER) AS rank,
         objectid, zone, borough, start_count, end_count, total
  FROM zone_activity WHERE total > 0)"""

LOAD_TRIPS_SQL = """
SELECT start_time, stop_time, start_station_name AS start_name, start_lat, start_lon,
       end_station_name AS end_name, end_lat, end_lon
FROM bike_trips"""

DEPARTURES_SQL = "WITH" + _STATIONS + "\nSELECT * FROM departures"

ARRIVALS_SQL = "WITH" + _STATIONS + "\nSELECT * FROM arrivals"

STATION_ACTIVITY_SQL = "WITH" + _STATIONS + "\nSELECT * FROM stations"

TOP_STATIONS_SQL = "WITH" + _STATIONS + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, station_name NULLS LAST, lat NULLS LAST,
                                        lon NULLS LAST, start_count DESC) AS INTEGER) AS rank,
       station_name, lat, lon, start_count, end_count, total
FROM stations
ORDER BY total DESC, station_name NULLS LAST, lat NULLS LAST, lon NULLS LAST, start_count DESC
LIMIT 10"""

STATION_FEATURES_SQL = "WITH" + _STATIONS + """
SELECT station_name, lat, lon, start_count, end_count, total,
       '{"type":"Feature","geometry":{"type":"Point","coordinates":[' || CAST(lon AS VARCHAR) || ','
       || CAST(lat AS VARCHAR) || ']},"properties":{"station_name":'
       || coalesce(to_json(station_name)::VARCHAR, 'null') || ',"start_count":' || start_count
       || ',"end_count":' || end_count || ',"total":' || total || '}}' AS feature
FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL"""

READ_ZONES_SQL = "WITH" + _ZONES.split("assigned AS")[0].rstrip().rstrip(",") + """
SELECT objectid, zone, borough, parts FROM zone_shapes WHERE parts IS NOT NULL"""

ASSIGN_ZONES_SQL = "WITH" + _STATIONS + "," + _ZONES + "\nSELECT * FROM assigned"

ZONE_TOTALS_SQL = "WITH" + _STATIONS + "," + _ZONES + "\nSELECT * FROM zone_totals"

ZONE_ACTIVITY_SQL = "WITH" + _STATIONS + "," + _ZONES + "\nSELECT * FROM zone_activity"

RANK_ZONES_SQL = "WITH" + _STATIONS + "," + _ZONES + "\nSELECT * FROM ranked"

BIKE_ZONE_REPORT_SQL = RANK_ZONES_SQL

ZONE_CLASSES_SQL = "WITH" + _STATIONS + "," + _ZONES + """,
bounds AS (SELECT min(total) AS lo, max(total) AS hi FROM zone_activity)
SELECT objectid, zone, total,
       CAST(CASE WHEN hi = lo THEN 3 ELSE least((total - lo) * 7 // (hi - lo), 6) END AS INTEGER)
         AS zone_class
FROM zone_activity, bounds"""

NETWORK_SUMMARY_SQL = "WITH" + _STATIONS + "," + _ZONES + """
SELECT (SELECT count(*) FROM ranked)::BIGINT AS active_zones,
       (SELECT count(*) FROM stations)::BIGINT AS station_rows,
       (SELECT coalesce(sum(total), 0) // 2 FROM stations)::BIGINT AS trips"""

ZONE_FLOWS_SQL = "WITH" + _ZONES.split("assigned AS")[0].rstrip().rstrip(",") + """,
points AS (
  SELECT DISTINCT lon, lat FROM (
    SELECT start_lon AS lon, start_lat AS lat FROM bike_trips
    UNION ALL SELECT end_lon, end_lat FROM bike_trips)
  WHERE lon IS NOT NULL AND lat IS NOT NULL),
located AS (
  SELECT p.lon, p.lat, z.objectid FROM points p JOIN zone_shapes z
    ON z.parts IS NOT NULL AND """ + _within("z.parts", "p.lon", "p.lat") + """)
SELECT s.objectid AS start_objectid, e.objectid AS end_objectid, count(*)::BIGINT AS trips
FROM bike_trips t
JOIN located s ON t.start_lon = s.lon AND t.start_lat = s.lat
JOIN located e ON t.end_lon = e.lon AND t.end_lat = e.lat
GROUP BY 1, 2"""

STATION_NET_FLOW_SQL = """
SELECT station_name, lat, lon, day, count(*) FILTER (WHERE s) AS departures,
       count(*) FILTER (WHERE NOT s) AS arrivals,
       count(*) FILTER (WHERE NOT s) - count(*) FILTER (WHERE s) AS net_flow
FROM (SELECT start_station_name AS station_name, start_lat AS lat, start_lon AS lon,
             CAST(timezone('UTC', start_time) AS DATE) AS day, true AS s FROM bike_trips
      UNION ALL
      SELECT end_station_name, end_lat, end_lon, CAST(timezone('UTC', stop_time) AS DATE), false
      FROM bike_trips)
GROUP BY station_name, lat, lon, day"""

ZONE_HOURLY_PROFILE_SQL = "WITH" + _ZONES.split("assigned AS")[0].rstrip().rstrip(",") + """
SELECT z.objectid, CAST(hour(timezone('UTC', t.start_time)) AS INTEGER) AS hour,
       lower(trim(t.user_type)) AS user_type, count(*)::BIGINT AS trips
FROM bike_trips t JOIN zone_shapes z
  ON t.start_lon IS NOT NULL AND t.start_lat IS NOT NULL AND z.parts IS NOT NULL
 AND """ + _within("z.parts", "t.start_lon", "t.start_lat") + """
GROUP BY 1, 2, 3"""

ZONE_FEATURES_SQL = "WITH" + _STATIONS + "," + _ZONES + """,
activity AS (
  SELECT z.objectid, z.zone, z.geometry, coalesce(t.start_count, 0)::BIGINT AS start_count,
         coalesce(t.end_count, 0)::BIGINT AS end_count, coalesce(t.total, 0)::BIGINT AS total
  FROM zones z LEFT JOIN zone_totals t ON z.objectid = t.objectid)
SELECT objectid, zone, start_count, end_count, total,
       '{"type":"Feature","geometry":'
       || CASE WHEN coalesce(json_valid(geometry), false) THEN geometry ELSE 'null' END
       || ',"properties":{"objectid":' || objectid || ',"zone":' || coalesce(to_json(zone)::VARCHAR, 'null')
       || ',"start_count":' || start_count || ',"end_count":' || end_count || ',"total":' || total
       || '}}' AS feature
FROM activity"""

BIKE_RELOCATIONS_SQL = """
WITH trips AS (
  SELECT DISTINCT bike_id, start_time, stop_time, start_station_id, end_station_id FROM bike_trips),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY start_time NULLS FIRST, stop_time NULLS FIRST,
                               start_station_id NULLS FIRST, end_station_id NULLS FIRST) AS n FROM trips)
SELECT a.bike_id, a.end_station_id AS from_station_id, a.stop_time AS left_at,
       b.start_station_id AS to_station_id, b.start_time AS found_at
FROM numbered a JOIN numbered b ON a.bike_id = b.bike_id AND b.n = a.n + 1
WHERE a.end_station_id != b.start_station_id AND b.start_time >= a.stop_time"""

NEAREST_OPEN_DOCK_SQL = f"""
WITH states AS (
  SELECT *, date_trunc('hour', reported_at) AS hour FROM dock_reports
  QUALIFY row_number() OVER (PARTITION BY station_id, hour ORDER BY reported_at DESC, report_id DESC) = 1),
pairs AS (
  SELECT a.station_id, a.hour, b.station_id AS nearest_id, {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km
  FROM states a JOIN states b ON a.hour = b.hour AND a.station_id != b.station_id
  WHERE b.free_docks > 0 AND a.lat + a.lon + b.lat + b.lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.station_id, a.hour ORDER BY distance_km, nearest_id) = 1)
SELECT station_id, hour, free_docks, nearest_id, distance_km
FROM states LEFT JOIN pairs USING (station_id, hour)"""
