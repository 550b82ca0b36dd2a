"""Reference SQL (DuckDB dialect) for the word-count jobs over ``text_lines``."""

# Tokens by the JVM split(" ") rule: trailing empty pieces dropped, an empty
# line gives one empty token, a line of only spaces gives none.
_TOKENS = """
t AS (
  SELECT line_id, arrival_ts,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines),
w AS (
  SELECT line_id, arrival_ts, unnest(range(1, len(toks) + 1)) AS position, unnest(toks) AS word
  FROM t WHERE len(toks) > 0)
"""

TOKENIZE_LINES_SQL = "WITH" + _TOKENS + "SELECT line_id, CAST(position AS INTEGER) AS position, word FROM w"

RUNNING_WORD_COUNT_SQL = "WITH" + _TOKENS + """
SELECT line_id, CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY arrival_ts, line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count_so_far
FROM w
"""

STOP_WORD_COUNT_SQL = "WITH" + _TOKENS + """
SELECT word, count(*) AS count FROM w WHERE word <> 'asd' GROUP BY word
"""

WORD_COUNT_SQL = "WITH" + _TOKENS + "SELECT word, count(*) AS count FROM w GROUP BY word"

GROUPED_WORD_COUNT_SQL = "WITH" + _TOKENS + "SELECT word, count(*) AS c FROM w GROUP BY word"

TRIMMED_WORD_COUNT_SQL = """
WITH tr AS (SELECT regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS line FROM text_lines),
t AS (SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM tr)
SELECT word, count(*) AS c FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""

TUMBLING_PROCESSING_WORD_COUNT_SQL = "WITH" + _TOKENS + """
SELECT word, to_timestamp((epoch_us(arrival_ts) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(arrival_ts) // 10000000) * 10 + 10) AS window_end,
       count(*) AS n,
       strftime(make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000), '%Y-%m-%d %H:%M:%S') || ' --- '
         || strftime(make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000 + 10000000), '%Y-%m-%d %H:%M:%S')
         AS window_label
FROM w GROUP BY word, epoch_us(arrival_ts) // 10000000
"""

# String.hashCode over UTF-16 code units; a code point above U+FFFF is two units.
LINE_HASH_CODES_SQL = """
WITH c AS (
  SELECT line_id, line,
         flatten(list_transform(list_transform(string_split(line, ''), lambda ch: unicode(ch)),
           lambda cp: CASE WHEN cp >= 65536 THEN [55296 + ((cp - 65536) >> 10), 56320 + ((cp - 65536) & 1023)]
                      ELSE [cp] END)) AS units
  FROM text_lines),
h AS (SELECT line_id, line,
             list_reduce(list_filter(units, lambda u: u >= 0), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT) AS hu
      FROM c)
SELECT line_id, line AS words,
       CAST(CASE WHEN hu >= 2147483648 THEN hu - 4294967296 ELSE hu END AS VARCHAR) AS words_hashcode
FROM h
"""

TEXT_FILE_SCAN_SQL = "SELECT line AS value FROM text_lines"
