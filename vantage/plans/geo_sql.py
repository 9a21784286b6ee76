"""Oracle SQL (DuckDB dialect) for the place registry jobs, over ``place_lines``.

The pair reports rank every pair by brute force, which is what the pruned
search must reproduce.
"""

from __future__ import annotations

from vantage.functions.text import BLANK_LINE, CSV_FIELD, FINITE_NUMBER, QUOTED_INNER, QUOTED_REST


def _unquote(raw: str) -> str:
    return (f"CASE WHEN starts_with({raw}, '\"') THEN "
            f"replace(regexp_extract({raw}, '{QUOTED_INNER}', 1), '\"\"', '\"') "
            f"|| regexp_extract({raw}, '{QUOTED_REST}', 1) ELSE {raw} END")


def _number(raw: str) -> str:
    core = f"regexp_extract({_unquote(raw)}, '{FINITE_NUMBER}', 1)"
    return (f"CASE WHEN {core} != '' AND isfinite(TRY_CAST({core} AS DOUBLE)) "
            f"THEN TRY_CAST({core} AS DOUBLE) END")


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    rad = "0.017453292519943295"
    a = (f"pow(sin(({lat2} * {rad} - {lat1} * {rad}) / 2), 2) + cos({lat1} * {rad}) * "
         f"cos({lat2} * {rad}) * pow(sin(({lon2} * {rad} - {lon1} * {rad}) / 2), 2)")
    capped = f"(CASE WHEN ({a}) > 1.0 THEN 1.0 ELSE ({a}) END)"
    return f"12742.0 * atan2(sqrt({capped}), sqrt(1.0 - {capped}))"


_PARSED = f"""
parsed AS (
  SELECT line_no, line, fields, len(fields) AS n,
         {_number('fields[13]')} AS lon, {_number('fields[14]')} AS lat,
         regexp_full_match(line, '{BLANK_LINE}') AS blank
  FROM (SELECT line_no, line, regexp_extract_all(',' || line, '{CSV_FIELD}', 1) AS fields FROM place_lines)),
places AS (
  SELECT line_no, {_unquote('fields[1]')} AS place_id, {_unquote('fields[2]')} AS name, lat, lon
  FROM parsed WHERE NOT blank AND n >= 14 AND lon IS NOT NULL AND lat IS NOT NULL)"""

_PAIRS = f""",
pairs AS (
  SELECT CASE WHEN a.place_id < b.place_id THEN a.line_no ELSE b.line_no END AS line_1,
         least(a.place_id, b.place_id) AS id_1,
         CASE WHEN a.place_id < b.place_id THEN a.name ELSE b.name END AS name_1,
         CASE WHEN a.place_id < b.place_id THEN b.line_no ELSE a.line_no END AS line_2,
         greatest(a.place_id, b.place_id) AS id_2,
         CASE WHEN a.place_id < b.place_id THEN b.name ELSE a.name END AS name_2,
         {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km
  FROM places a JOIN places b ON a.place_id < b.place_id)"""

READ_PLACES_SQL = "WITH" + _PARSED + "\nSELECT * FROM places"

REJECTED_PLACE_LINES_SQL = "WITH" + _PARSED + """
SELECT line_no, line, CASE WHEN blank THEN 'blank' WHEN n < 14 THEN 'too_few_fields'
                           ELSE 'bad_coordinate' END AS reason
FROM parsed WHERE blank OR n < 14 OR lon IS NULL OR lat IS NULL"""

DISTANCE_TO_POINT_SQL = "WITH" + _PARSED + f"""
SELECT line_no, place_id, name, {haversine_sql('55.751244', '37.618423', 'lat', 'lon')} AS distance_km
FROM places"""

NEAREST_PLACES_SQL = "WITH" + _PARSED + f""",
d AS (SELECT line_no, place_id, name, {haversine_sql('55.751244', '37.618423', 'lat', 'lon')} AS distance_km
      FROM places)
SELECT CAST(row_number() OVER (ORDER BY distance_km, place_id, line_no) AS INTEGER) AS rank,
       line_no, place_id, name, distance_km
FROM d ORDER BY distance_km, place_id, line_no LIMIT 10"""

PAIR_DISTANCES_SQL = "WITH" + _PARSED + _PAIRS + "\nSELECT * FROM pairs"

_RANK_COLS = "line_1, id_1, name_1, line_2, id_2, name_2, distance_km"

CLOSEST_PAIRS_SQL = "WITH" + _PARSED + _PAIRS + f"""
SELECT CAST(row_number() OVER (ORDER BY distance_km, id_1, id_2, line_1, line_2) AS INTEGER) AS rank,
       {_RANK_COLS}
FROM pairs ORDER BY distance_km, id_1, id_2, line_1, line_2 LIMIT 10"""

FARTHEST_PAIRS_SQL = "WITH" + _PARSED + _PAIRS + f"""
SELECT CAST(row_number() OVER (ORDER BY distance_km DESC, id_1, id_2, line_1, line_2) AS INTEGER) AS rank,
       {_RANK_COLS}
FROM pairs ORDER BY distance_km DESC, id_1, id_2, line_1, line_2 LIMIT 10"""

NEAREST_OTHER_PLACE_SQL = "WITH" + _PARSED + f""",
others AS (
  SELECT a.line_no, a.place_id, a.name, b.line_no AS nearest_line, b.place_id AS nearest_id, b.name AS nearest_name,
         {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km
  FROM places a JOIN places b ON a.place_id != b.place_id)
SELECT * FROM others
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY distance_km, nearest_id, nearest_line) = 1"""

PLACE_DEDUPLICATION_SQL = "WITH RECURSIVE" + _PARSED + f""",
named AS (SELECT *, lower(trim(name, ' ')) AS key FROM places),
links AS (
  SELECT a.line_no AS a, b.line_no AS b FROM named a JOIN named b ON a.key = b.key AND a.key != ''
  WHERE {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 0.05),
reached AS (
  SELECT line_no AS a, line_no AS b FROM places
  UNION
  SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a)
SELECT line_no, place_id, name, kept_line, group_size
FROM places JOIN (SELECT a AS line_no, min(b) AS kept_line, count(*) AS group_size FROM reached GROUP BY a) USING (line_no)"""

GEO_REPORT_SQL = f"""
WITH c AS ({CLOSEST_PAIRS_SQL}), f AS ({FARTHEST_PAIRS_SQL})
SELECT 'closest' AS report, rank, id_1, name_1, id_2, name_2, round_even(distance_km, 3) AS distance_km FROM c
UNION ALL
SELECT 'farthest', rank, id_1, name_1, id_2, name_2, round_even(distance_km, 3) FROM f"""
