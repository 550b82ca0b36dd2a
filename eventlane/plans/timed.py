"""Word counts over time-stamped lines ``<epoch ms> word word ...``.

Input ``timed_lines`` (seq, log_partition, arrival_ts, line); arrival order is
arrival_ts, then seq.  The head (text before the first space) is the event
time of every word after it; a head that is not a base-10 integer makes the
line malformed.  Watermarks move after every line (see
``eventlane.operators.lateness``), so the results do not depend on batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlane.functions.text import MINUS_INT_PATTERN, split_spaces
from eventlane.functions.time import SECOND_US, from_micros, micros
from eventlane.operators.lateness import (REFIRE, SIDE, ON_TIME, ascending_keep, lateness_status,
                                          with_max_before)
from eventlane.operators.scan import Prefix, keyed_prefix
from eventlane.operators.sessions import session_totals, with_global_sessions, with_sessions
from eventlane.operators.windows import tumble_start
from eventlane.sources.tables import read_table

ARRIVAL = ["arrival_ts", "seq"]
# The most epoch milliseconds with which a timestamp in microseconds can also hold
# the bounds of a window or session around it, if they are at most a day away.
_MAX_MS = (2**63 - 1) // 1000 - 24 * 60 * 60 * 1000


def parse_timed_lines(lines: DataFrame) -> DataFrame:
    """Add ``ts`` (null when the head is malformed), ``words`` (the pieces after
    the head) and ``malformed``."""
    pieces = split_spaces("line")
    head = F.substring_index(F.col("line"), " ", 1)
    ms = F.when(head.rlike(MINUS_INT_PATTERN), head.try_cast("bigint"))
    ms = F.when(ms.between(-_MAX_MS, _MAX_MS), ms)
    words = F.when(F.size(pieces) > 1, F.slice(pieces, 2, F.size(pieces))).otherwise(F.array().cast("array<string>"))
    return lines.select("*", F.timestamp_millis(ms).alias("ts"), words.alias("words"),
                        ms.isNull().alias("malformed"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: lines whose head is not an integer or names no time that can be kept."""
    return parse_timed_lines(lines).where("malformed").select(
        "seq", "arrival_ts", "line", F.lit("head is not a time in milliseconds").alias("reason"))


def explode_timed_words(lines: DataFrame, counts: Observation | str | None = None) -> DataFrame:
    """One row per word of the valid lines.  ``counts`` observes the number of
    ``malformed`` lines as the result is computed."""
    p = parse_timed_lines(lines).select("seq", "ts", "words", "malformed")
    if counts is not None:
        p = p.observe(counts, F.count_if("malformed").alias("malformed"))
    p = p.where(~F.col("malformed"))
    return p.select("seq", F.posexplode("words").alias("_pos", "word"), "ts") \
            .select("seq", (F.col("_pos") + 1).cast("int").alias("position"), "ts", "word")


def _valid_with_max_before(lines: DataFrame) -> DataFrame:
    p = parse_timed_lines(lines).where(~F.col("malformed")).select("seq", "arrival_ts", "ts", "words")
    return with_max_before(p, ARRIVAL, "ts", "_m")


def _window_end(start: Column, size_us: int) -> Column:
    return from_micros(micros(start) + size_us)


def event_window_word_count(lines: DataFrame, size_us: int = 3 * SECOND_US) -> DataFrame:
    """Tumbling event-time counts under an ascending watermark: a line's words
    are dropped once an earlier line reached the end of their window."""
    p = _valid_with_max_before(lines)
    p = p.withColumn("window_start", tumble_start("ts", size_us)) \
         .withColumn("window_end", _window_end(F.col("window_start"), size_us))
    p = p.where(ascending_keep(F.col("_m"), F.col("window_end")))
    return (p.select("window_start", "window_end", F.explode("words").alias("word"))
             .groupBy("word", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n")))


def custom_watermark_word_count(lines: DataFrame, size_us: int = 10 * SECOND_US,
                                delay_ms: int = 3000) -> DataFrame:
    """Tumbling counts under a hand-written watermark ``max(0, largest ts) -
    delay`` that starts from zero; words whose window already fired are dropped."""
    p = _valid_with_max_before(lines)
    m_ms = F.greatest(F.coalesce(F.floor(micros("_m") / 1000), F.lit(0)), F.lit(0))
    wm_ms = m_ms - delay_ms
    p = p.withColumn("window_start", tumble_start("ts", size_us)) \
         .withColumn("window_end", _window_end(F.col("window_start"), size_us))
    p = p.where(wm_ms < F.floor(micros("window_end") / 1000) - 1)
    return (p.select("window_start", "window_end", F.explode("words").alias("word"))
             .groupBy("word", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n")))


def classified_words(lines: DataFrame, size_us: int = 10 * SECOND_US, delay_ms: int = 3000,
                     lateness_ms: int = 3000) -> DataFrame:
    """Every word of a valid line with its window and lateness status."""
    p = _valid_with_max_before(lines)
    p = p.withColumn("window_start", tumble_start("ts", size_us)) \
         .withColumn("window_end", _window_end(F.col("window_start"), size_us))
    p = p.withColumn("status", lateness_status(F.col("_m"), F.col("window_end"), delay_ms, lateness_ms))
    return p.select("seq", "arrival_ts", "ts", "window_start", "window_end", "status",
                    F.posexplode("words").alias("_pos", "word")) \
            .withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def late_refire_word_count(lines: DataFrame, bucket_us: int = 10 * SECOND_US, **window) -> DataFrame:
    """First firing (emission 0, on-time words) and one corrected count per
    refiring late word (emission k), per word and window."""
    c = classified_words(lines, **window)
    keys = ["word", "window_start", "window_end"]
    on_time = c.where(F.col("status") == ON_TIME).groupBy(*keys).agg(F.count(F.lit(1)).alias("_on"))
    refires = c.where(F.col("status") == REFIRE).select(*keys, "arrival_ts", "seq", "position")
    refires = keyed_prefix(refires, ["word", "window_start"], ["arrival_ts", "seq", "position"],
                           [Prefix("_k", "count", "seq")], bucket_us=bucket_us)
    first = on_time.select(*keys, F.lit(0).alias("emission"), F.col("_on").alias("count"))
    later = (refires.join(on_time, keys, "left")
                    .select(*keys, F.col("_k").cast("int").alias("emission"),
                            (F.coalesce(F.col("_on"), F.lit(0)) + F.col("_k")).alias("count")))
    return first.unionByName(later).select("word", "window_start", "window_end", "emission",
                                           F.col("count").cast("bigint").alias("count"))


def late_side_output(lines: DataFrame, **window) -> DataFrame:
    """Words too late even for the allowed lateness, as their own output."""
    c = classified_words(lines, **window)
    return c.where(F.col("status") == SIDE).select("seq", "position", "word", "ts", "window_start")


def first_words(lines: DataFrame, time_col: str = "ts", parsed_only: bool = True) -> DataFrame:
    p = parse_timed_lines(lines)
    if parsed_only:
        p = p.where(~F.col("malformed"))
    return p.where(F.size("words") > 0).select("seq", F.col(time_col).alias("t"), F.get("words", 0).alias("word"))


def tumble_table_word_sum(lines: DataFrame, size_us: int = 5 * SECOND_US) -> DataFrame:
    """Lines per first word in tumbling event-time windows, with row time."""
    f = first_words(lines).withColumn("window_start", tumble_start("t", size_us))
    g = f.groupBy("word", "window_start").agg(F.count(F.lit(1)).alias("total"))
    return g.select("word", "window_start", _window_end(F.col("window_start"), size_us).alias("window_end"),
                    from_micros(micros("window_start") + size_us - 1000).alias("rowtime"), "total")


def session_word_sum(lines: DataFrame, gap_us: int = 10 * SECOND_US, bucket_us: int = 60 * SECOND_US) -> DataFrame:
    """Lines per first word in event-time sessions (gap ``gap_us``)."""
    return session_totals(first_words(lines), ["word"], "t", gap_us, bucket_us)


def session_word_sum_processing(lines: DataFrame, gap_us: int = 10 * SECOND_US,
                                bucket_us: int = 60 * SECOND_US) -> DataFrame:
    """As ``session_word_sum`` on arrival time; malformed heads still count."""
    return session_totals(first_words(lines, "arrival_ts", parsed_only=False), ["word"], "t", gap_us, bucket_us)


def word_occurrences(lines: DataFrame) -> DataFrame:
    """Every word with its line's arrival time, whatever the head."""
    p = parse_timed_lines(lines).select("seq", "arrival_ts", F.posexplode("words").alias("_pos", "word"))
    return p.withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def session_word_rows_processing(lines: DataFrame, gap_us: int = 10 * SECOND_US,
                                 bucket_us: int = 60 * SECOND_US) -> DataFrame:
    """Every word occurrence with its per-word arrival-time session bounds."""
    s = with_sessions(word_occurrences(lines), ["word"], "arrival_ts", gap_us, bucket_us)
    return s.select("seq", "position", "word", "session_start", "session_end")


def session_word_rows_event(lines: DataFrame, gap_us: int = 10 * SECOND_US,
                            bucket_us: int = 60 * SECOND_US) -> DataFrame:
    """Every word occurrence of a valid line with its per-word event-time session."""
    w = explode_timed_words(lines)
    s = with_sessions(w, ["word"], "ts", gap_us, bucket_us)
    return s.select("seq", "position", "word", "ts", "session_start", "session_end")


def session_global_rows(lines: DataFrame, gap_us: int = 10 * SECOND_US,
                        bucket_us: int = SECOND_US) -> DataFrame:
    """Every line with the bounds of its global arrival-time session."""
    s = with_global_sessions(lines.select("seq", "line", "arrival_ts"), "arrival_ts", gap_us, bucket_us)
    return s.select("seq", "line", "session_start", "session_end")


# ---------------------------------------------------------------- jobs

def _lines(spark, folder):
    return read_table(spark, folder, "timed_lines")


def explode_timed_words_job(spark: SparkSession, folder: str,
                            counts: Observation | str = "explode_timed_words") -> DataFrame:
    return explode_timed_words(_lines(spark, folder), counts)


def event_window_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return event_window_word_count(_lines(spark, folder))


def custom_watermark_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return custom_watermark_word_count(_lines(spark, folder))


def late_refire_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_refire_word_count(_lines(spark, folder))


def late_side_output_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_side_output(_lines(spark, folder))


def tumble_table_word_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    return tumble_table_word_sum(_lines(spark, folder))


def session_word_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    return session_word_sum(_lines(spark, folder))


def session_word_sum_processing_job(spark: SparkSession, folder: str) -> DataFrame:
    return session_word_sum_processing(_lines(spark, folder))


def session_word_rows_processing_job(spark: SparkSession, folder: str) -> DataFrame:
    return session_word_rows_processing(_lines(spark, folder))


def session_word_rows_event_job(spark: SparkSession, folder: str) -> DataFrame:
    return session_word_rows_event(_lines(spark, folder))


def session_global_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return session_global_rows(_lines(spark, folder))
