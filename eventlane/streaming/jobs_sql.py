"""Reference SQL (DuckDB dialect) for the final content of the streaming jobs.

A stream that has read its whole table must hold exactly what these batch
statements compute; the test suite checks that, also across restarts.
"""

from eventlane.plans.traffic_sql import (ACCELERATION_ALERTS_SQL, CAR_TRAJECTORY_SQL,
                                         WINDOW_SPEED_EXTREMES_SQL)
from eventlane.plans.topics_sql import LABELLED_LINES_SQL, PASSAGE_FEED_SQL
from eventlane.plans.words_sql import GROUPED_WORD_COUNT_SQL, STOP_WORD_COUNT_SQL, WORD_COUNT_SQL

CHECKPOINTED_WORD_COUNT_SQL = STOP_WORD_COUNT_SQL
SQL_STREAM_WORD_COUNT_SQL = GROUPED_WORD_COUNT_SQL
WORD_COUNT_TABLE_SQL = WORD_COUNT_SQL

WORD_COUNT_KEY_VALUES_SQL = f"""
SELECT word AS key, CAST(count AS VARCHAR) AS value FROM ({WORD_COUNT_SQL})
"""

PASSAGE_REDELIVERY_DEDUP_SQL = "SELECT DISTINCT * FROM car_passages"

PASSAGE_FEED_INGEST_SQL = PASSAGE_FEED_SQL
TOPIC_LINES_PRINT_SQL = LABELLED_LINES_SQL

RUNNING_SPEED_TOTAL_STREAM_SQL = """
SELECT car_id, CAST(sum(speed) AS BIGINT) AS total_speed, count(*) AS n_readings
FROM (SELECT DISTINCT * FROM car_passages) WHERE car_id IS NOT NULL AND speed IS NOT NULL GROUP BY car_id
"""

CAR_LATEST_POSITION_SQL = """
WITH r AS (SELECT DISTINCT * FROM car_passages WHERE car_id IS NOT NULL AND event_ts IS NOT NULL),
b AS (SELECT car_id, arg_max(seq, (event_ts, arrival_ts, seq)) AS seq FROM r GROUP BY car_id)
SELECT r.car_id, r.seq, r.channel_id, r.event_ts, r.speed FROM r JOIN b USING (car_id, seq)
"""

ACCELERATION_ALERTS_STREAM_SQL = f"""
SELECT seq, car_id, speed, previous_speed, message FROM ({ACCELERATION_ALERTS_SQL}) WHERE alert
"""

CAR_TRAJECTORY_STREAM_SQL = f"SELECT car_id, path, n_readings FROM ({CAR_TRAJECTORY_SQL})"

WINDOW_SPEED_EXTREMES_STREAM_SQL = WINDOW_SPEED_EXTREMES_SQL

LINE_INDEX_DOCUMENTS_SQL = "SELECT CAST(line_id AS VARCHAR) AS doc_id, line AS message FROM text_lines"

WORD_INDEX_INSERT_SQL = """
SELECT line_id, CAST(position AS INTEGER) AS position, word FROM (
  SELECT line_id, unnest(range(1, len(toks) + 1)) AS position, unnest(toks) AS word FROM (
    SELECT line_id, CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines))
"""

CHANNEL_HOUR_REPORT_SQL = f"""
SELECT channel_id, to_timestamp((epoch_us(event_ts) // 3600000000) * 3600) AS hour_start, count(*) AS n_readings,
       count(DISTINCT car_id) AS n_cars, avg(speed) AS avg_speed, max(speed) AS max_speed, count(*) FILTER (alert) AS n_alerts
FROM (SELECT DISTINCT * FROM car_passages) LEFT JOIN (SELECT seq, alert FROM ({ACCELERATION_ALERTS_SQL})) USING (seq)
WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""
