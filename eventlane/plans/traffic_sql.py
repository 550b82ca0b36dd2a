"""Reference SQL (DuckDB dialect) for the traffic jobs, stated directly over
the ``car_passages`` table.  Used by the test suite to check the Spark plans;
each constant is named for what it computes."""

# One row per message: redelivered copies are equal in every column.
_READINGS = "SELECT DISTINCT * FROM car_passages"

ACCELERATION_ALERTS_SQL = f"""
WITH r AS ({_READINGS}),
p AS (
  SELECT seq, car_id, arrival_ts, speed,
         lag(speed) OVER (PARTITION BY car_id ORDER BY arrival_ts, seq) AS previous_speed
  FROM r WHERE car_id IS NOT NULL AND speed IS NOT NULL),
a AS (
  SELECT *, coalesce(previous_speed IS NOT NULL AND previous_speed <> 0
                     AND speed - previous_speed > 30, false) AS alert FROM p)
SELECT seq, car_id, arrival_ts, speed, previous_speed, alert,
       CASE WHEN alert THEN 'over speed: CarInfo(' || car_id || ',' || CAST(speed AS VARCHAR) || ')'
            ELSE car_id END AS message
FROM a
"""

ALERT_COUNTS_PER_CHANNEL_HOUR_SQL = f"""
WITH r AS ({_READINGS}),
p AS (
  SELECT channel_id, car_id, arrival_ts, speed,
         lag(speed) OVER (PARTITION BY car_id ORDER BY arrival_ts, seq) AS prev
  FROM r WHERE car_id IS NOT NULL AND speed IS NOT NULL)
SELECT channel_id, to_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600) AS hour_start,
       count(*) AS n_alerts, count(DISTINCT car_id) AS n_cars
FROM p WHERE prev IS NOT NULL AND prev <> 0 AND speed - prev > 30
GROUP BY 1, 2
"""

RUNNING_SPEED_TOTAL_SQL = f"""
WITH r AS ({_READINGS})
SELECT seq, car_id, speed,
       CAST(sum(speed) OVER (PARTITION BY car_id ORDER BY arrival_ts, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_speed
FROM r WHERE car_id IS NOT NULL AND speed IS NOT NULL
"""

MEAN_SPEED_BY_CAR_SQL = f"""
WITH r AS ({_READINGS})
SELECT car_id, count(*) AS n_readings, avg(speed) AS avg_speed
FROM r WHERE car_id IS NOT NULL AND speed IS NOT NULL GROUP BY car_id
"""

SPEED_SUM_BY_CAR_SQL = f"""
WITH r AS ({_READINGS})
SELECT car_id, CAST(sum(speed) AS BIGINT) AS total_speed
FROM r WHERE car_id IS NOT NULL AND speed IS NOT NULL GROUP BY car_id
"""

_MEAN_CHANGES = f"""
WITH r AS ({_READINGS}),
s AS (
  SELECT seq, car_id, arrival_ts, speed,
         coalesce(sum(speed) OVER (PARTITION BY car_id ORDER BY arrival_ts, seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s_prev,
         count(*) OVER (PARTITION BY car_id ORDER BY arrival_ts, seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM r WHERE car_id IS NOT NULL AND speed IS NOT NULL),
c AS (SELECT * FROM s WHERE k = 1 OR speed * (k - 1) <> s_prev)
"""

MEAN_SPEED_CHANGELOG_SQL = _MEAN_CHANGES + """
SELECT seq, car_id, false AS is_add, CAST(s_prev AS DOUBLE) / (k - 1) AS avg_speed FROM c WHERE k > 1
UNION ALL
SELECT seq, car_id, true AS is_add, CAST(s_prev + speed AS DOUBLE) / k AS avg_speed FROM c
"""

MEAN_SPEED_UPSERTS_SQL = _MEAN_CHANGES + """
SELECT seq, car_id,
       row_number() OVER (PARTITION BY car_id ORDER BY arrival_ts, seq) AS version,
       CAST(s_prev + speed AS DOUBLE) / k AS avg_speed
FROM c
"""

OVER_RUNNING_SUM_MIN_SQL = f"""
WITH r AS ({_READINGS})
SELECT seq, car_id, event_ts, speed,
       CAST(sum(speed) OVER w AS BIGINT) AS sum_speed, min(speed) OVER w AS min_speed
FROM r WHERE car_id IS NOT NULL AND event_ts IS NOT NULL AND speed IS NOT NULL
WINDOW w AS (PARTITION BY car_id ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

OVER_LAST_THREE_ROWS_SQL = f"""
WITH r AS ({_READINGS})
SELECT seq, car_id, speed, CAST(sum(speed) OVER w AS BIGINT) AS sum_speed, min(speed) OVER w AS min_speed,
       CAST(count(*) OVER w AS INTEGER) AS n_rows
FROM r WHERE car_id IS NOT NULL AND speed IS NOT NULL
WINDOW w AS (PARTITION BY car_id ORDER BY arrival_ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

SLIDING_MEAN_SPEED_EVENT_SQL = f"""
WITH r AS ({_READINGS}),
x AS (
  SELECT car_id, speed, (epoch_us(event_ts) // 5000000) * 5 - k * 5 AS ws
  FROM r, (VALUES (0), (1)) AS t(k)
  WHERE car_id IS NOT NULL AND event_ts IS NOT NULL AND speed IS NOT NULL),
g AS (SELECT car_id, ws, sum(speed) AS s, count(*) AS n FROM x GROUP BY car_id, ws)
SELECT car_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       to_timestamp(ws + 10) - INTERVAL 1 MILLISECOND AS rowtime,
       CAST(CASE WHEN s < 0 THEN -((-s) // n) ELSE s // n END AS BIGINT) AS avg_speed
FROM g
"""

SLIDING_MEAN_SPEED_PROCESSING_SQL = f"""
WITH r AS ({_READINGS}),
x AS (
  SELECT car_id, speed, (epoch_us(arrival_ts) // 5000000) * 5 - k * 5 AS ws
  FROM r, range(0, 60) AS t(k)
  WHERE car_id IS NOT NULL AND speed IS NOT NULL)
SELECT car_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 300) AS window_end,
       count(*) AS n_readings, CAST(sum(speed) AS DOUBLE) / count(*) AS avg_speed,
       strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') || ' --- '
         || strftime(make_timestamp((ws + 300) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_label
FROM x GROUP BY car_id, ws
"""

WINDOW_SPEED_RANKING_SQL = f"""
WITH r AS ({_READINGS})
SELECT seq, to_timestamp((epoch_us(arrival_ts) // 10000000) * 10) AS window_start, car_id, speed,
       CAST(row_number() OVER (PARTITION BY epoch_us(arrival_ts) // 10000000
                               ORDER BY speed, arrival_ts, seq) AS INTEGER) AS speed_rank
FROM r WHERE speed IS NOT NULL
"""

WINDOW_SPEED_EXTREMES_SQL = f"""
WITH r AS ({_READINGS})
SELECT to_timestamp((epoch_us(arrival_ts) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(arrival_ts) // 10000000) * 10 + 10) AS window_end,
       count(*) AS n_readings,
       first(car_id ORDER BY speed, arrival_ts, seq) AS slowest_car, min(speed) AS slowest_speed,
       first(car_id ORDER BY speed DESC, arrival_ts DESC, seq DESC) AS fastest_car, max(speed) AS fastest_speed
FROM r WHERE speed IS NOT NULL GROUP BY 1, 2
"""

CHANNEL_TRAFFIC_SUMMARY_SQL = f"""
WITH r AS ({_READINGS})
SELECT channel_id, to_timestamp((epoch_us(event_ts) // 300000000) * 300) AS window_start,
       to_timestamp((epoch_us(event_ts) // 300000000) * 300 + 300) AS window_end,
       count(*) AS n_readings, count(DISTINCT car_id) AS n_cars, avg(speed) AS avg_speed, max(speed) AS max_speed
FROM r WHERE event_ts IS NOT NULL GROUP BY 1, 2, 3
"""

CAR_JOURNEY_SESSIONS_SQL = f"""
WITH r AS (SELECT * FROM ({_READINGS}) WHERE car_id IS NOT NULL AND event_ts IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                   OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 600000000 THEN 1 ELSE 0 END AS nw
  FROM r WINDOW w AS (PARTITION BY car_id ORDER BY event_ts, seq)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY car_id ORDER BY event_ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT car_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 10 MINUTE AS session_end,
       count(*) AS n_readings, count(DISTINCT channel_id) AS n_channels, avg(speed) AS avg_speed,
       max(speed) AS max_speed
FROM s GROUP BY car_id, sid
"""

CAR_TRAJECTORY_SQL = f"""
WITH r AS ({_READINGS})
SELECT car_id, string_agg(channel_id || chr(9), '' ORDER BY event_ts, arrival_ts, seq) AS path,
       count(*) AS n_readings, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM r WHERE car_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY car_id
"""

LOCAL_TIME_SHIFT_SQL = f"""
WITH r AS ({_READINGS})
SELECT seq, event_ts,
       strftime(timezone('UTC', event_ts), '%Y-%m-%d %H:%M:%S') AS utc_time,
       strftime(timezone('Asia/Shanghai', event_ts), '%Y-%m-%d %H:%M:%S') AS local_time
FROM r
"""

PASSAGE_MESSAGES_TEXT_SQL = f"""
WITH r AS ({_READINGS})
SELECT seq, coalesce(channel_id, '') || ',' || coalesce(car_id, '') || ','
            || coalesce(strftime(timezone('UTC', event_ts), '%Y-%m-%d %H:%M:%S'), '') || ','
            || coalesce(CAST(speed AS VARCHAR), '') AS value
FROM r
"""

LATE_PASSAGE_CLASSIFICATION_SQL = f"""
WITH r AS (SELECT * FROM ({_READINGS}) WHERE event_ts IS NOT NULL),
m AS (SELECT *, max(epoch_us(event_ts)) OVER (ORDER BY arrival_ts, seq
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
             (epoch_us(event_ts) // 10000000) * 10000000 AS ws FROM r)
SELECT seq, car_id, event_ts, to_timestamp(ws // 1000000) AS window_start,
       CASE WHEN mb IS NULL OR mb - 3001000 < ws + 10000000 - 1000 THEN 'on_time'
            WHEN mb - 3001000 < ws + 10000000 - 1000 + 3000000 THEN 'refire' ELSE 'side' END AS status
FROM m
"""

SLIDING_MEAN_SPEED_WATERMARKED_SQL = f"""
WITH r AS (SELECT * FROM ({_READINGS}) WHERE event_ts IS NOT NULL),
m AS (SELECT *, max(epoch_us(event_ts)) OVER (ORDER BY arrival_ts, seq
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM r),
x AS (SELECT car_id, speed, (epoch_us(event_ts) // 5000000) * 5000000 - k * 5000000 AS ws
      FROM m, (VALUES (0), (1)) AS t(k)
      WHERE car_id IS NOT NULL AND speed IS NOT NULL
        AND (mb IS NULL OR mb < (epoch_us(event_ts) // 5000000) * 5000000 - k * 5000000 + 10000000)),
g AS (SELECT car_id, ws, sum(speed) AS s, count(*) AS n FROM x GROUP BY car_id, ws)
SELECT car_id, to_timestamp(ws // 1000000) AS window_start, to_timestamp(ws // 1000000 + 10) AS window_end,
       to_timestamp(ws // 1000000 + 10) - INTERVAL 1 MILLISECOND AS rowtime,
       CAST(CASE WHEN s < 0 THEN -((-s) // n) ELSE s // n END AS BIGINT) AS avg_speed
FROM g
"""

CHANNEL_DATA_QUALITY_SQL = f"""
WITH m AS (
  SELECT channel_id, to_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600) AS hour_start,
         count(*) AS n_messages, count(*) - count(DISTINCT seq) AS n_copies
  FROM car_passages GROUP BY 1, 2),
q AS (
  SELECT channel_id, to_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600) AS hour_start,
         count(*) FILTER (WHERE car_id IS NULL) AS n_no_car,
         count(*) FILTER (WHERE event_ts IS NULL) AS n_no_event_time,
         count(*) FILTER (WHERE speed IS NULL) AS n_no_speed,
         count(*) FILTER (WHERE speed = -1) AS n_faults,
         count(*) FILTER (WHERE speed > 250) AS n_glitches,
         count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(event_ts) > 3000000) AS n_late
  FROM ({_READINGS}) GROUP BY 1, 2)
SELECT channel_id, hour_start, n_messages, n_copies, n_no_car, n_no_event_time, n_no_speed, n_faults,
       n_glitches, n_late
FROM m JOIN q USING (channel_id, hour_start)
"""

PLATE_CONFLICTS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY event_ts, arrival_ts, seq) AS k
           FROM ({_READINGS}) WHERE car_id IS NOT NULL AND event_ts IS NOT NULL),
p AS (SELECT a.seq, a.car_id, a.channel_id, a.event_ts, arg_max(b.seq, b.k) AS other_seq
      FROM r a JOIN r b ON a.car_id = b.car_id AND b.k < a.k AND b.channel_id <> a.channel_id
                       AND b.event_ts >= a.event_ts - INTERVAL 10 SECOND
      GROUP BY ALL)
SELECT p.*, o.channel_id AS other_channel, o.event_ts AS other_event_ts FROM p JOIN r o ON o.seq = p.other_seq
"""

CHANNEL_LINK_TRAVEL_TIMES_SQL = f"""
WITH r AS (SELECT car_id, channel_id AS to_channel, event_ts,
                  lag(channel_id) OVER w AS from_channel, lag(event_ts) OVER w AS left_at
           FROM ({_READINGS}) WHERE car_id IS NOT NULL AND event_ts IS NOT NULL
           WINDOW w AS (PARTITION BY car_id ORDER BY event_ts, arrival_ts, seq)),
t AS (SELECT *, (epoch_us(event_ts) - epoch_us(left_at)) / 1e6 AS seconds,
             to_timestamp((epoch_us(left_at) // 3600000000) * 3600) AS hour_start
      FROM r WHERE from_channel <> to_channel AND event_ts <= left_at + INTERVAL 10 MINUTE)
SELECT from_channel, to_channel, hour_start, count(*) AS n_trips, count(DISTINCT car_id) AS n_cars,
       avg(seconds) AS avg_seconds, quantile_disc(seconds, 0.5) AS median_seconds
FROM t GROUP BY from_channel, to_channel, hour_start
"""

TRAFFIC_JAMS_SQL = f"""
WITH w AS (SELECT channel_id, epoch_us(event_ts) // 300000000 AS k, count(*) AS n, sum(speed)::HUGEINT AS s, count(speed)::HUGEINT AS c
           FROM ({_READINGS}) WHERE event_ts IS NOT NULL GROUP BY ALL),
u AS (SELECT *, sum(s) OVER (PARTITION BY channel_id) AS all_s, sum(c) OVER (PARTITION BY channel_id) AS all_c FROM w),
r AS (SELECT *, k - row_number() OVER (PARTITION BY channel_id ORDER BY k) AS run FROM u WHERE 10 * s * all_c < 7 * all_s * c)
SELECT channel_id, to_timestamp(min(k) * 300) AS jam_start, to_timestamp(max(k) * 300 + 300) AS jam_end,
       CAST(sum(n) AS BIGINT) AS n_readings, sum(s) / sum(c) AS avg_speed, max(all_s / all_c) AS usual_speed
FROM r GROUP BY channel_id, run HAVING count(*) >= 2
"""
