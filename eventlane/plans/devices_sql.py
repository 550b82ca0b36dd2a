"""Reference SQL (DuckDB dialect) for the device reading jobs."""

_ELEMENTS = """
m AS (SELECT msg_id, device, time, TRY_CAST(data AS JSON) AS j FROM device_messages),
v AS (SELECT * FROM m WHERE j IS NOT NULL AND json_type(j) = 'ARRAY'),
e AS (SELECT msg_id, device, time, j, unnest(range(0, CAST(json_array_length(j) AS BIGINT))) AS i FROM v),
x AS (SELECT msg_id, device, time, i, json_extract(j, '$[' || i || ']') AS el FROM e),
k AS (SELECT *, CASE WHEN json_type(el) = 'OBJECT' THEN json_keys(el) END AS ks FROM x)
"""


def _value(el: str, key: str) -> str:
    """Text of one member: strings unquoted, other scalars as JSON text, null as null."""
    path = f"json_extract({el}, '$.\"' || replace({key}, '\"', '\\\\\"') || '\"')"
    return (f"CASE WHEN json_type({path}) = 'NULL' THEN NULL "
            f"WHEN json_type({path}) = 'VARCHAR' THEN json_extract_string({path}, '$') "
            f"ELSE CAST({path} AS VARCHAR) END")


DEVICE_READINGS_FLATTEN_SQL = "WITH" + _ELEMENTS + f"""
SELECT msg_id, CAST(i + 1 AS INTEGER) AS position, device, time,
       CASE WHEN len(ks) > 0 THEN ks[-1] END AS type,
       CASE WHEN len(ks) > 0 THEN {_value('el', 'ks[-1]')} END AS value
FROM k
"""

DEVICE_READINGS_ALL_KEYS_SQL = "WITH" + _ELEMENTS + f""",
kk AS (SELECT msg_id, device, time, i, el, unnest(range(1, len(ks) + 1)) AS kp, unnest(ks) AS key
       FROM k WHERE len(ks) > 0)
SELECT msg_id, CAST(i + 1 AS INTEGER) AS position, CAST(kp AS INTEGER) AS key_position, device, time,
       key AS type, {_value('el', 'key')} AS value
FROM kk
"""

DEVICE_READING_STATS_SQL = "WITH" + _ELEMENTS + f""",
r AS (SELECT device, ks[-1] AS type, {_value('el', 'ks[-1]')} AS value FROM k WHERE len(ks) > 0)
SELECT device, type, count(*) AS n_readings,
       count(*) FILTER (WHERE regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?')) AS n_numeric,
       avg(TRY_CAST(value AS DOUBLE)) FILTER (WHERE regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?')) AS avg_value
FROM r GROUP BY device, type
"""

DEVICE_HOURLY_SERIES_SQL = f"""
WITH f AS ({DEVICE_READINGS_FLATTEN_SQL}),
h AS (SELECT f.device, f.type, epoch_us(m.arrival_ts) // 3600000000 AS hour, count(*) AS n, avg(CAST(f.value AS DOUBLE)) AS v
      FROM f JOIN device_messages m USING (msg_id)
      WHERE f.type IS NOT NULL AND regexp_full_match(f.value, '[+-]?[0-9]+(\\.[0-9]+)?') GROUP BY ALL),
s AS (SELECT device, type, unnest(range(min(hour), max(hour) + 1)) AS hour FROM h GROUP BY device, type)
SELECT device, type, to_timestamp(hour * 3600) AS hour_start, coalesce(n, 0) AS n_readings,
       last_value(v IGNORE NULLS) OVER (PARTITION BY device, type ORDER BY hour) AS avg_value
FROM s LEFT JOIN h USING (device, type, hour)
"""
