"""Reference SQL (DuckDB dialect) for the city enrichment jobs."""

_VERSIONS = """
l AS (
  SELECT DISTINCT file_ts, line_no, regexp_replace(line, '\\r$', '') AS t FROM city_files),
p AS (
  SELECT file_ts, line_no, string_split(t, ':') AS parts FROM l),
v AS (
  SELECT file_ts, line_no,
         CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN TRY_CAST(parts[1] AS INTEGER) END AS city_id,
         parts[2] AS city_name
  FROM p WHERE len(parts) >= 2),
d AS (
  SELECT file_ts, city_id, arg_max(city_name, line_no) AS city_name
  FROM v WHERE city_id IS NOT NULL AND city_name <> '' GROUP BY file_ts, city_id)
"""

DIMENSION_VERSIONS_SQL = "WITH" + _VERSIONS + "SELECT file_ts, city_id, city_name FROM d"

_FACTS = """,
f AS (
  SELECT seq, arrival_ts,
         CASE WHEN regexp_full_match(city_ref, '[+-]?[0-9]+') THEN TRY_CAST(city_ref AS INTEGER) END AS city_id
  FROM city_lookups)
"""

CITY_LOOKUP_STATIC_SQL = "WITH" + _VERSIONS + _FACTS + """
SELECT f.seq, f.city_id, coalesce(d.city_name, 'Not found') AS city_name
FROM f LEFT JOIN d ON d.city_id = f.city_id AND d.file_ts = (SELECT min(file_ts) FROM city_files)
WHERE f.city_id IS NOT NULL
"""

CITY_LOOKUP_REFRESHING_SQL = "WITH" + _VERSIONS + _FACTS + """
SELECT f.seq, f.city_id, coalesce(arg_max(d.city_name, d.file_ts), 'Not found') AS city_name
FROM f LEFT JOIN d ON d.city_id = f.city_id AND d.file_ts <= f.arrival_ts
WHERE f.city_id IS NOT NULL
GROUP BY f.seq, f.city_id
"""

CITY_LOOKUP_STREAM_SQL = """
WITH u AS (
  SELECT seq, arrival_ts, string_split(line, ':') AS parts FROM city_updates),
uu AS (
  SELECT seq, arrival_ts, parts[1] AS k, parts[2] AS name FROM u WHERE len(parts) >= 2 AND parts[2] <> ''),
e AS (
  SELECT city_ref AS k, arrival_ts, 1 AS kind, seq, NULL::VARCHAR AS name FROM city_lookups
  UNION ALL
  SELECT k, arrival_ts, 0 AS kind, seq, name FROM uu),
s AS (
  SELECT *, last(name IGNORE NULLS) OVER (PARTITION BY k ORDER BY arrival_ts, kind, seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest
  FROM e)
SELECT seq, k AS city_ref, coalesce(latest, 'Not found!') AS city_name FROM s WHERE kind = 1
"""

CITY_NAME_HISTORY_SQL = """
WITH u AS (
  SELECT seq, arrival_ts, string_split(line, ':') AS parts FROM city_updates),
c AS (
  SELECT seq, arrival_ts, parts[1] AS city_key, parts[2] AS city_name FROM u WHERE len(parts) >= 2 AND parts[2] <> ''
  QUALIFY city_name IS DISTINCT FROM lag(city_name) OVER (PARTITION BY city_key ORDER BY arrival_ts, seq))
SELECT seq, city_key, city_name, arrival_ts AS valid_from, lead(arrival_ts) OVER (PARTITION BY city_key ORDER BY arrival_ts, seq) AS valid_to
FROM c
"""
