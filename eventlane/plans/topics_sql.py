"""Reference SQL (DuckDB dialect) for the topic jobs."""

PASSAGE_FEED_SQL = """
WITH m AS (SELECT DISTINCT * FROM passage_messages),
f AS (SELECT *, string_split(value, ',') AS p FROM m),
t AS (
  SELECT msg_offset, log_partition, arrival_ts, p[1] AS channel_id, p[2] AS car_id,
         CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND CAST(substr(p[3], 12, 2) AS INTEGER) < 24 AND CAST(substr(p[3], 15, 2) AS INTEGER) < 60
                   AND CAST(substr(p[3], 18, 2) AS INTEGER) < 60
              THEN timezone('UTC', TRY_STRPTIME(p[3], '%Y-%m-%d %H:%M:%S')) END AS event_ts,
         CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS BIGINT) END AS speed,
         len(p) AS n
  FROM f)
SELECT msg_offset, log_partition, arrival_ts, channel_id, car_id, event_ts, speed
FROM t WHERE n >= 4 AND event_ts IS NOT NULL AND speed IS NOT NULL
"""

LABELLED_LINES_SQL = """
SELECT DISTINCT msg_offset, 'msg> ' || value AS line FROM passage_messages
"""

# Valid messages of the behavior topic, with quotes around a field removed.
# The tables quote a field only around text without commas or quotes.
BEHAVIOR_TOPIC_TABLE_SQL = """
SELECT msg_ts AS event_time, CAST(log_partition AS BIGINT) AS log_partition, log_offset, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
       f[3] AS behavior
FROM (SELECT *, list_transform(string_split(value, ','), lambda x: CASE WHEN starts_with(x, '"') THEN x[2:-2] ELSE x END) AS f
      FROM (SELECT DISTINCT * FROM behavior_messages))
WHERE len(f) = 3 AND regexp_full_match(f[1], '([+-]?[0-9]+)?') AND regexp_full_match(f[2], '([+-]?[0-9]+)?')
"""

_BEHAVIOR = f"SELECT * REPLACE (lower(trim(behavior, ' ')) AS behavior) FROM ({BEHAVIOR_TOPIC_TABLE_SQL})"

HOT_ITEMS_PER_WINDOW_SQL = f"""
WITH v AS (SELECT item_id, epoch_us(event_time) // 300000000 - k.i AS slide
           FROM ({_BEHAVIOR}), range(12) k(i) WHERE behavior = 'view' AND item_id IS NOT NULL),
c AS (SELECT slide, item_id, count(*) AS n_views FROM v GROUP BY ALL)
SELECT to_timestamp(slide * 300) AS window_start, to_timestamp(slide * 300 + 3600) AS window_end,
       CAST(row_number() OVER (PARTITION BY slide ORDER BY n_views DESC, item_id) AS INTEGER) AS item_rank, item_id, n_views
FROM c QUALIFY item_rank <= 10
"""

ITEM_PURCHASE_FUNNEL_SQL = f"""
WITH b AS (SELECT * FROM ({_BEHAVIOR}) WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
f AS (SELECT item_id, user_id, min((event_time, log_offset)) AS first_view FROM b WHERE behavior = 'view' GROUP BY ALL),
after AS (SELECT DISTINCT b.item_id, b.user_id, b.behavior FROM b JOIN f USING (item_id, user_id)
          WHERE (b.event_time, b.log_offset) > f.first_view)
SELECT item_id, count(*) AS n_viewers, count(c.user_id) AS n_carted, count(p.user_id) AS n_buyers,
       count(p.user_id) / count(*) AS buy_rate
FROM f LEFT JOIN (SELECT * FROM after WHERE behavior = 'cart') c USING (item_id, user_id)
       LEFT JOIN (SELECT * FROM after WHERE behavior = 'buy') p USING (item_id, user_id)
GROUP BY item_id
"""

NEXT_VIEWED_ITEMS_SQL = f"""
WITH v AS (SELECT user_id, item_id AS next_item_id, event_time, lag(item_id) OVER w AS item_id, lag(event_time) OVER w AS before
           FROM ({_BEHAVIOR}) WHERE behavior = 'view' AND user_id IS NOT NULL AND item_id IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY event_time, log_offset)),
u AS (SELECT item_id, next_item_id, count(DISTINCT user_id) AS n_users FROM v
      WHERE item_id <> next_item_id AND event_time <= before + INTERVAL 30 MINUTE GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY n_users DESC, next_item_id) AS INTEGER) AS item_rank,
       next_item_id, n_users
FROM u QUALIFY item_rank <= 10
"""

ABANDONED_CARTS_SQL = f"""
WITH s AS (SELECT log_offset, user_id, item_id, event_time, behavior, lead(event_time) OVER (PARTITION BY user_id, item_id ORDER BY event_time, log_offset) AS following
           FROM ({_BEHAVIOR}) WHERE behavior IN ('cart', 'buy') AND user_id IS NOT NULL AND item_id IS NOT NULL)
SELECT log_offset, user_id, item_id, event_time AS cart_time, event_time + INTERVAL 1 HOUR AS due_time
FROM s WHERE behavior = 'cart' AND (following IS NULL OR following > event_time + INTERVAL 1 HOUR)
"""
