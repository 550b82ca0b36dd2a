"""Reference SQL (DuckDB dialect) for the time-stamped line jobs over ``timed_lines``."""

# Parsed lines: ms (null when the head is not an integer) and the words after the head.
_PARSED = """
t AS (
  SELECT seq, arrival_ts, line,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks,
         CASE WHEN regexp_full_match(split_part(line, ' ', 1), '-?[0-9]+')
              THEN TRY_CAST(split_part(line, ' ', 1) AS BIGINT) END AS ms
  FROM timed_lines),
p AS (SELECT seq, arrival_ts, line, ms, list_slice(toks, 2, len(toks)) AS words FROM t)
"""

_TS = "(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds({us}))"


def _ts(us: str) -> str:
    return _TS.format(us=us)


EXPLODE_TIMED_WORDS_SQL = "WITH" + _PARSED + f"""
SELECT seq, CAST(position AS INTEGER) AS position, {_ts('ms * 1000')} AS ts, word
FROM (SELECT seq, ms, unnest(range(1, len(words) + 1)) AS position, unnest(words) AS word
      FROM p WHERE ms IS NOT NULL AND len(words) > 0)
"""

_VALID_WITH_MAX = _PARSED + """,
v AS (SELECT *, max(ms) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
      FROM p WHERE ms IS NOT NULL)
"""

EVENT_WINDOW_WORD_COUNT_SQL = "WITH" + _VALID_WITH_MAX + f""",
x AS (SELECT (ms // 3000) * 3000 AS ws, unnest(words) AS word FROM v
      WHERE len(words) > 0 AND (mb IS NULL OR mb < (ms // 3000) * 3000 + 3000))
SELECT word, {_ts('ws * 1000')} AS window_start, {_ts('(ws + 3000) * 1000')} AS window_end, count(*) AS n
FROM x GROUP BY word, ws
"""

CUSTOM_WATERMARK_WORD_COUNT_SQL = "WITH" + _VALID_WITH_MAX + f""",
x AS (SELECT (ms // 10000) * 10000 AS ws, unnest(words) AS word FROM v
      WHERE len(words) > 0 AND greatest(coalesce(mb, 0), 0) - 3000 < (ms // 10000) * 10000 + 10000 - 1)
SELECT word, {_ts('ws * 1000')} AS window_start, {_ts('(ws + 10000) * 1000')} AS window_end, count(*) AS n
FROM x GROUP BY word, ws
"""

_CLASSIFIED = "WITH" + _VALID_WITH_MAX + """,
x AS (SELECT seq, arrival_ts, ms, (ms // 10000) * 10000 AS ws, mb - 3001 AS wm,
             unnest(range(1, len(words) + 1)) AS position, unnest(words) AS word
      FROM v WHERE len(words) > 0),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 9999 THEN 'on_time'
                     WHEN wm < ws + 9999 + 3000 THEN 'refire' ELSE 'side' END AS status FROM x)
"""

LATE_REFIRE_WORD_COUNT_SQL = _CLASSIFIED + f""",
o AS (SELECT word, ws, count(*) AS n_on FROM c WHERE status = 'on_time' GROUP BY word, ws),
r AS (SELECT word, ws, row_number() OVER (PARTITION BY word, ws ORDER BY arrival_ts, seq, position) AS k
      FROM c WHERE status = 'refire')
SELECT word, {_ts('ws * 1000')} AS window_start, {_ts('(ws + 10000) * 1000')} AS window_end,
       0 AS emission, n_on AS count FROM o
UNION ALL
SELECT r.word, {_ts('r.ws * 1000')}, {_ts('(r.ws + 10000) * 1000')},
       CAST(r.k AS INTEGER), coalesce(o.n_on, 0) + r.k
FROM r LEFT JOIN o ON r.word = o.word AND r.ws = o.ws
"""

LATE_SIDE_OUTPUT_SQL = _CLASSIFIED + f"""
SELECT seq, CAST(position AS INTEGER) AS position, word, {_ts('ms * 1000')} AS ts,
       {_ts('ws * 1000')} AS window_start
FROM c WHERE status = 'side'
"""

_FIRST_WORDS = "WITH" + _PARSED + """,
f AS (SELECT seq, arrival_ts, ms, words[1] AS word FROM p WHERE ms IS NOT NULL AND len(words) > 0)
"""

TUMBLE_TABLE_WORD_SUM_SQL = _FIRST_WORDS + f"""
SELECT word, {_ts('(ms // 5000) * 5000 * 1000')} AS window_start,
       {_ts('((ms // 5000) * 5000 + 5000) * 1000')} AS window_end,
       {_ts('((ms // 5000) * 5000 + 4999) * 1000')} AS rowtime, count(*) AS total
FROM f GROUP BY word, ms // 5000
"""


def _session_sum(source: str, time_us: str) -> str:
    return source + f""",
g AS (SELECT word, {time_us} AS us,
             CASE WHEN lag({time_us}) OVER (PARTITION BY word ORDER BY {time_us}) IS NULL
                    OR {time_us} - lag({time_us}) OVER (PARTITION BY word ORDER BY {time_us}) > 10000000
                  THEN 1 ELSE 0 END AS nw
      FROM f),
s AS (SELECT *, sum(nw) OVER (PARTITION BY word ORDER BY us, nw DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT word, {_ts('min(us)')} AS session_start, {_ts('max(us) + 10000000')} AS session_end,
       {_ts('max(us) + 10000000 - 1000')} AS rowtime, count(*) AS total
FROM s GROUP BY word, sid
"""


SESSION_WORD_SUM_SQL = _session_sum(_FIRST_WORDS, "ms * 1000")

SESSION_WORD_SUM_PROCESSING_SQL = _session_sum("WITH" + _PARSED + """,
f AS (SELECT seq, arrival_ts, words[1] AS word FROM p WHERE len(words) > 0)
""", "epoch_us(arrival_ts)")


def _session_rows(source: str, time_us: str, extra: str) -> str:
    return source + f""",
g AS (SELECT *, {time_us} AS us,
             CASE WHEN lag({time_us}) OVER (PARTITION BY word ORDER BY {time_us}) IS NULL
                    OR {time_us} - lag({time_us}) OVER (PARTITION BY word ORDER BY {time_us}) > 10000000
                  THEN 1 ELSE 0 END AS nw
      FROM o),
s AS (SELECT *, sum(nw) OVER (PARTITION BY word ORDER BY us, nw DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g),
b AS (SELECT *, min(us) OVER (PARTITION BY word, sid) AS s0, max(us) OVER (PARTITION BY word, sid) AS s1 FROM s)
SELECT seq, CAST(position AS INTEGER) AS position, word{extra},
       {_ts('s0')} AS session_start, {_ts('s1 + 10000000')} AS session_end
FROM b
"""


SESSION_WORD_ROWS_PROCESSING_SQL = _session_rows("WITH" + _PARSED + """,
o AS (SELECT seq, arrival_ts, unnest(range(1, len(words) + 1)) AS position, unnest(words) AS word
      FROM p WHERE len(words) > 0)
""", "epoch_us(arrival_ts)", "")

SESSION_WORD_ROWS_EVENT_SQL = _session_rows("WITH" + _PARSED + """,
o AS (SELECT seq, ms, unnest(range(1, len(words) + 1)) AS position, unnest(words) AS word
      FROM p WHERE ms IS NOT NULL AND len(words) > 0)
""", "ms * 1000", f", {_ts('ms * 1000')} AS ts")

SESSION_GLOBAL_ROWS_SQL = f"""
WITH g AS (
  SELECT seq, line, epoch_us(arrival_ts) AS us,
         CASE WHEN lag(epoch_us(arrival_ts)) OVER (ORDER BY arrival_ts, seq) IS NULL
                OR epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (ORDER BY arrival_ts, seq) > 10000000
              THEN 1 ELSE 0 END AS nw
  FROM timed_lines),
s AS (SELECT *, sum(nw) OVER (ORDER BY us, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g),
b AS (SELECT *, min(us) OVER (PARTITION BY sid) AS s0, max(us) OVER (PARTITION BY sid) AS s1 FROM s)
SELECT seq, line, {_ts('s0')} AS session_start, {_ts('s1 + 10000000')} AS session_end FROM b
"""
