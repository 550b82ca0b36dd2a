"""Column helpers on small hand-made inputs, including odd rows (all made up for the tests)."""

from pyspark.sql import functions as F

from eventlane.functions.json_arrays import parse_array_text, parse_json_array
from eventlane.functions.text import java_string_hash, parse_int, split_spaces, trim_control
from eventlane.functions.time import format_in_zone, format_utc, parse_utc_datetime, window_label


def _java_hash(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_split_spaces_follows_jvm_rules(spark):
    df = spark.createDataFrame([("a  b  ",), ("",), ("  ",), (" a",), ("x\ty z",), (None,)], "l string")
    got = [r[0] for r in df.select(split_spaces("l")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], ["x\ty", "z"], None]


def test_trim_control_strips_low_code_points(spark):
    df = spark.createDataFrame([(" \t a b \x01",), ("\x00",)], "l string")
    assert [r[0] for r in df.select(trim_control("l")).collect()] == ["a b", ""]


def test_java_string_hash_matches_jvm(spark):
    words = ["hello", "", "北京", "\U0001F600", "polygenelubricants", "Aa", "BB", "abcd", "a" * 500]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(java_string_hash("w")).collect()]
    assert got == [_java_hash(w) for w in words]
    assert got[:7] == [99162322, 0, 679541, 1772899, -2147483648, 2112, 2112]


def test_parse_int_is_strict(spark):
    df = spark.createDataFrame([("12",), ("+7",), ("-0012",), (" 1",), ("1 ",), ("x1",), ("",), ("99999999999",)], "s string")
    assert [r[0] for r in df.select(parse_int("s")).collect()] == [12, 7, -12, None, None, None, None, None]


def test_parse_utc_datetime_rejects_impossible_times(spark):
    df = spark.createDataFrame([("2024-03-05 01:02:03",), ("2024-02-30 10:00:00",), ("2024-03-05 25:61:00",),
                                ("2024-03-05 01:02:60",), (" 2024-03-05 01:02:03",), ("2024-3-5 01:02:03",)], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_utc_datetime("s"))).collect()]
    assert got == [1709600523000000, None, None, None, None, None]


def test_formatting_ignores_session_zone(spark):
    df = spark.sql("SELECT timestamp_micros(1709596800000000) AS ts")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(format_utc("ts"), format_in_zone("ts", "Asia/Shanghai"),
                        window_label(F.col("ts"), F.col("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row[0] == "2024-03-05 00:00:00"
    assert row[1] == "2024-03-05 08:00:00"
    assert row[2] == "2024-03-05 00:00:00 --- 2024-03-05 00:00:00"


def test_parse_array_text_keeps_raw_values():
    ok, elements = parse_array_text('[{"b":"1","a":"2"},{},{"n":3},{"x":29.40},{"t":true},{"z":null},5]')
    assert ok
    assert elements == [
        [{"key": "b", "value": "1"}, {"key": "a", "value": "2"}], [], [{"key": "n", "value": "3"}],
        [{"key": "x", "value": "29.40"}], [{"key": "t", "value": "true"}], [{"key": "z", "value": None}], None]
    for bad in (None, "", "[{\"a\":1},", "{\"a\":\"1\"}", "[NaN]", "5"):
        assert parse_array_text(bad) == (False, None)
    assert parse_array_text("[]") == (True, [])


def test_parse_json_array_column(spark):
    df = spark.createDataFrame([('[{"a":"1"}, {"b":2.50}]',), ("[1",), (None,)], "d string")
    rows = df.select(parse_json_array("d").alias("p")).collect()
    assert rows[0].p.valid and [e[0].value for e in rows[0].p.elements] == ["1", "2.50"]
    assert not rows[1].p.valid and not rows[2].p.valid


def test_utc_text_matches_calendar_formatting(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 59_999_999, 86_399_000_000, 951_782_400_000_000,
                                               1_709_600_523_000_000, -1_000_000, 4_102_444_799_000_000)],
                               "us bigint").select(F.timestamp_micros("us").alias("ts"))
    got = df.select(format_utc("ts"), format_in_zone("ts", "UTC")).collect()
    assert all(a == b for a, b in got), got
