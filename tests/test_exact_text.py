"""Line ends, long fields, late rows and far dates in made-up input."""

import datetime as dt

from pyspark.sql import functions as F

from eventlane.functions.text import parse_int, split_spaces
from eventlane.functions.time import format_in_zone
from eventlane.plans.timed import explode_timed_words
from eventlane.sources.tables import stream_table
from eventlane.sources.topics import csv_fields
from eventlane.streaming import jobs
from eventlane.streaming.runner import StreamPaths


def _one(spark, column, *values):
    return spark.createDataFrame([values], [f"c{k}" for k in range(len(values))]).select(column).first()[0]


def test_line_ends_are_ordinary_characters(spark):
    assert _one(spark, split_spaces("c0"), "foo \r") == ["foo", "\r"]
    assert _one(spark, parse_int("c0"), "60\r") is None
    assert _one(spark, parse_int("c0"), "60") == 60


def test_csv_fields(spark):
    assert _one(spark, csv_fields("c0"), ",2,view") == ["", "2", "view"]
    assert _one(spark, csv_fields("c0"), '1,"a ""b"", c",x') == ["1", 'a "b", c', "x"]
    assert _one(spark, csv_fields("c0"), '1,"a') is None
    assert [len(x) for x in _one(spark, csv_fields("c0"), '1,"' + "y," * 100_000 + '",x')] == [1, 200_000, 1]


def test_local_time_in_a_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        instant = int(dt.datetime(2024, 11, 3, 9, 30, tzinfo=dt.timezone.utc).timestamp())
        assert _one(spark, format_in_zone(F.timestamp_seconds("c0"), "Asia/Shanghai"), instant) == "2024-11-03 17:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_far_event_times_count(spark):
    lines = spark.createDataFrame([(1, "9000000000001 a")], "seq long, line string")
    assert [r.word for r in explode_timed_words(lines).collect()] == ["a"]


def test_stream_reads_folders_on_any_path_and_keeps_late_lines(spark, tmp_path):
    """The file with later lines is read first."""
    table = tmp_path / "text_lines.parquet"
    for line_id, hour in ((1, 10), (2, 8)):
        rows = spark.createDataFrame([(line_id, dt.datetime(2024, 3, 5, hour), "word")], "line_id long, arrival_ts timestamp, line string")
        rows.coalesce(1).write.mode("append").parquet(str(table))
        paths = StreamPaths(str(tmp_path / "job"))
        counts = jobs.checkpointed_word_count(spark, stream_table(spark, f"file://{tmp_path}", "text_lines"), paths)
    assert [tuple(r) for r in counts.collect()] == [("word", 2)]
