"""Small hand-made cases that pin the edge rules of each job.

All rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from eventlane.plans import cities, devices, timed, traffic, words

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 3, 5, tzinfo=UTC)
PASSAGE_SCHEMA = ("seq bigint, log_partition int, arrival_ts timestamp, channel_id string, car_id string, "
                  "event_ts timestamp, speed bigint")


def _at(ms):
    return DAY + dt.timedelta(milliseconds=ms)


def _epoch_ms(ms):
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)


def passages(spark, rows):
    """rows: (seq, car, speed, event_ms, channel); arrival follows seq."""
    data = [(s, 0, _at(1000 * s), ch, car, None if ev is None else _at(ev), sp) for s, car, sp, ev, ch in rows]
    return spark.createDataFrame(data, PASSAGE_SCHEMA)


def timed_lines(spark, lines):
    data = [(i, 0, _at(1000 * i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "seq bigint, log_partition int, arrival_ts timestamp, line string")


def _ms(ts):
    return int((ts - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds() * 1000) if ts.tzinfo else \
        int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_acceleration_alerts_only_after_a_nonzero_speed(spark):
    df = passages(spark, [(1, "A", 60, 0, "c"), (2, "A", 90, 0, "c"), (3, "A", 121, 0, "c"), (4, "A", 0, 0, "c"),
                          (5, "A", 80, 0, "c"), (6, "B", 200, 0, "c"), (3, "A", 121, 0, "c")])
    rows = {r.seq: r for r in traffic.acceleration_alerts(traffic.distinct_readings(df)).collect()}
    assert [s for s, r in sorted(rows.items()) if r.alert] == [3]
    assert rows[3].message == "over speed: CarInfo(A,121)"
    assert rows[1].previous_speed is None and rows[5].previous_speed == 0 and rows[5].message == "A"
    assert rows[6].alert is False


def test_acceleration_alerts_cross_scan_buckets(spark):
    # readings one bucket apart still see each other as previous
    df = passages(spark, [(1, "A", 10, 0, "c"), (40, "A", 50, 0, "c"), (90, "A", 100, 0, "c")])
    got = {r.seq: r.previous_speed for r in traffic.acceleration_alerts(df, bucket_us=5_000_000).collect()}
    assert got == {1: None, 40: 10, 90: 50}


def test_running_totals_and_udaf(spark):
    df = passages(spark, [(1, "A", 60, 0, "c"), (2, "B", 70, 0, "c"), (3, "A", 80, 0, "c")])
    got = sorted((r.seq, r.car_id, r.total_speed) for r in traffic.running_speed_total(df).collect())
    assert got == [(1, "A", 60), (2, "B", 70), (3, "A", 140)]
    assert sorted(map(tuple, traffic.udaf_speed_sum(df).collect())) == [("A", 140), ("B", 70)]


def test_mean_changelog_skips_unchanged_means(spark):
    df = passages(spark, [(1, "1", 80, 0, "c"), (2, "1", 90, 0, "c"), (3, "2", 70, 0, "c"), (4, "1", 85, 0, "c")])
    got = sorted((r.seq, r.is_add, r.avg_speed) for r in traffic.mean_speed_changelog(df).collect())
    assert got == [(1, True, 80.0), (2, False, 80.0), (2, True, 85.0), (3, True, 70.0)]
    ups = sorted((r.seq, r.version, r.avg_speed) for r in traffic.mean_speed_upserts(df).collect())
    assert ups == [(1, 1, 80.0), (2, 2, 85.0), (3, 1, 70.0)]


def test_over_windows(spark):
    df = passages(spark, [(1, "w", 5, 1000, "c"), (2, "w", 7, 2000, "c"), (3, "w", 3, 2000, "c"), (4, "w", 4, 3000, "c")])
    o1 = sorted((r.seq, r.sum_speed, r.min_speed) for r in traffic.over_running_sum_min(df).collect())
    assert o1 == [(1, 5, 5), (2, 15, 3), (3, 15, 3), (4, 19, 3)]
    o2 = sorted((r.seq, r.sum_speed, r.min_speed, r.n_rows) for r in traffic.over_last_three_rows(df).collect())
    assert o2 == [(1, 5, 5, 1), (2, 12, 5, 2), (3, 15, 3, 3), (4, 14, 3, 3)]


def test_over_last_three_rows_across_buckets(spark):
    # made-up readings spread over many small buckets, some buckets with one row
    speeds = [5, 9, 1, 7, 3, 8, 2]
    seqs = [1, 2, 30, 31, 70, 150, 151]
    df = passages(spark, [(s, "A", v, 0, "c") for s, v in zip(seqs, speeds)])
    got = sorted((r.seq, r.sum_speed, r.min_speed) for r in traffic.over_last_three_rows(df, bucket_us=10_000_000).collect())
    want = [(seqs[i], sum(speeds[max(0, i - 2):i + 1]), min(speeds[max(0, i - 2):i + 1])) for i in range(len(seqs))]
    assert got == want


def test_sliding_integer_mean(spark):
    df = passages(spark, [(1, "A", 60, 11000, "c"), (2, "A", 61, 13000, "c"), (3, "A", 70, 16000, "c")])
    got = sorted((_ms(r.window_start) - _ms(DAY), r.avg_speed, _ms(r.rowtime) - _ms(r.window_end))
                 for r in traffic.sliding_mean_speed_event(df).collect())
    assert got == [(5000, 60, -1), (10000, 63, -1), (15000, 70, -1)]


def test_speed_ranking_and_extremes_tie_rules(spark):
    df = passages(spark, [(1, "A", 60, 0, "c"), (2, "B", 90, 0, "c"), (3, "C", 60, 0, "c"), (4, "D", 90, 0, "c")])
    ranks = {r.car_id: r.speed_rank for r in traffic.window_speed_ranking(df).collect()}
    assert ranks == {"A": 1, "C": 2, "B": 3, "D": 4}
    ext = traffic.window_speed_extremes(df).collect()
    assert [(e.slowest_car, e.slowest_speed, e.fastest_car, e.fastest_speed, e.n_readings) for e in ext] == \
        [("A", 60, "D", 90, 4)]


def test_trajectory_orders_by_event_time_then_arrival(spark):
    df = passages(spark, [(1, "A", 1, 2000, "c2"), (2, "A", 1, 1000, "c1"), (3, "A", 1, 2000, "c3"),
                          (4, "A", 1, None, "cx")])
    row = traffic.car_trajectory(df).first()
    assert row.path == "c1\tc2\tc3\t" and row.n_readings == 3


def test_journey_sessions_split_after_gap(spark):
    ten_min = 600_000
    df = passages(spark, [(1, "A", 10, 0, "a"), (2, "A", 20, ten_min, "b"), (3, "A", 30, 2 * ten_min + 1, "a")])
    got = sorted((r.n_readings, r.n_channels, r.max_speed) for r in traffic.car_journey_sessions(df).collect())
    assert got == [(1, 1, 30), (2, 2, 20)]


def test_late_passage_status_fixture(spark):
    # one key, 10 s windows, 3 s delay, 3 s lateness; times as event ms
    times = [1000, 12999, 2000, 13000, 3000, 15999, 4000, 16000, 5000]
    df = passages(spark, [(i + 1, "A", 1, t, "c") for i, t in enumerate(times)])
    got = [r.status for r in traffic.late_passage_classification(df).orderBy("seq").collect()]
    assert got == ["on_time", "on_time", "on_time", "on_time", "refire", "on_time", "refire", "on_time", "side"]


def test_local_time_shift(spark):
    df = passages(spark, [(1, "A", 1, 0, "c"), (2, "A", 1, None, "c")])
    got = sorted((r.seq, r.utc_time, r.local_time) for r in traffic.local_time_shift(df).collect())
    assert got == [(1, "2024-03-05 00:00:00", "2024-03-05 08:00:00"), (2, None, None)]


def test_topic_message_text_keeps_three_commas(spark):
    df = passages(spark, [(1, None, None, 0, "CH-1")])
    assert traffic.passage_messages_text(df).first().value == "CH-1,,2024-03-05 00:00:00,"


def test_event_window_drops_words_of_fired_windows(spark):
    df = timed_lines(spark, ["10000 hello", "11000 hi", "12000 world", "11000 late", "x1 bad"])
    got = sorted((r.word, _ms(r.window_start), r.n) for r in timed.event_window_word_count(df).collect())
    assert got == [("hello", 9000, 1), ("hi", 9000, 1), ("world", 12000, 1)]


def test_custom_watermark_example(spark):
    df = timed_lines(spark, ["1000 a", "12999 a", "2000 a", "13000 a"])
    got = {(_ms(r.window_start), r.n) for r in timed.custom_watermark_word_count(df).collect()}
    assert (0, 1) in got


def test_late_refire_counts_and_side_output(spark):
    times = [1000, 12999, 2000, 13000, 3000, 15999, 4000, 16000, 5000]
    df = timed_lines(spark, [f"{t} w" for t in times])
    got = sorted((_ms(r.window_start), r.emission, r["count"]) for r in timed.late_refire_word_count(df).collect())
    assert [g for g in got if g[0] == 0] == [(0, 0, 2), (0, 1, 3), (0, 2, 4)]
    side = [(r.seq, _ms(r.ts)) for r in timed.late_side_output(df).collect()]
    assert side == [(8, 5000)]


def test_tumble_table_and_sessions(spark):
    df = timed_lines(spark, ["1000 a", "4999 a", "5000 a b"])
    got = sorted((_ms(r.window_start), _ms(r.rowtime), r.total) for r in timed.tumble_table_word_sum(df).collect())
    assert got == [(0, 4999, 2), (5000, 9999, 1)]
    s = timed_lines(spark, ["0 a", "10000 a", "20001 a"])
    got = sorted((_ms(r.session_start), _ms(r.session_end), r.total) for r in timed.session_word_sum(s).collect())
    assert got == [(0, 20000, 2), (20001, 30001, 1)]


def test_timed_word_parsing(spark):
    df = timed_lines(spark, ["1000 a  b ", "1000", "t1 x", "1.5 y", "-5 z", ""])
    got = sorted((r.seq, r.position, r.word) for r in timed.explode_timed_words(df).collect())
    assert got == [(0, 1, "a"), (0, 2, ""), (0, 3, "b"), (4, 1, "z")]
    assert timed.malformed_lines(df).count() == 3


def test_global_sessions_cross_bucket_borders(spark):
    # arrival every second: one session despite tiny buckets
    df = timed_lines(spark, [f"{i} w" for i in range(30)])
    got = timed.session_global_rows(df, bucket_us=2_000_000).select("session_start").distinct().count()
    assert got == 1


def test_tokenize_examples(spark):
    lines = spark.createDataFrame([(1, DAY, "a  b  "), (2, DAY, ""), (3, DAY, "  "), (4, DAY, " a")],
                                  "line_id bigint, arrival_ts timestamp, line string")
    got = sorted((r.line_id, r.position, r.word) for r in words.tokenize_lines(lines).collect())
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, ""), (4, 1, ""), (4, 2, "a")]


def test_table_function_agrees_with_native_route(spark, small):
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    native = words.trimmed_word_count(lines)
    udtf = words.udtf_word_count(spark, lines)
    assert native.exceptAll(udtf).count() == 0 and udtf.exceptAll(native).count() == 0


def test_dimension_file_line_endings_and_duplicates(spark):
    ts = DAY
    lines = ["1:北京\r", "2:上海\r", "x:bad", "3:", " 4:pad", "2:广州:extra", "# comment", "", "5:深圳"]
    files = spark.createDataFrame([(ts, i + 1, l) for i, l in enumerate(lines)], "file_ts timestamp, line_no int, line string")
    got = sorted((r.city_id, r.city_name) for r in cities.dimension_versions(files).collect())
    assert got == [(1, "北京"), (2, "广州"), (5, "深圳")]
    skipped = cities.dimension_skips(files).first()
    assert skipped.n_skipped == 5


def test_city_lookups_static_and_refreshing(spark):
    t0, t1 = DAY, DAY + dt.timedelta(minutes=10)
    files = spark.createDataFrame([(t0, 1, "1:a"), (t0, 2, "2:b"), (t1, 1, "1:c")],
                                  "file_ts timestamp, line_no int, line string")
    lookups = spark.createDataFrame(
        [(1, t0 + dt.timedelta(minutes=1), "1"), (2, t1 + dt.timedelta(minutes=1), "1"),
         (3, t1 + dt.timedelta(minutes=1), "2"), (4, t1 + dt.timedelta(minutes=1), "3"), (5, t1, " 1"),
         (6, t1, "city1"), (7, t1, "01")],
        "seq bigint, arrival_ts timestamp, city_ref string")
    static = sorted(map(tuple, cities.city_lookup_static(lookups, files).collect()))
    assert static == [(1, 1, "a"), (2, 1, "a"), (3, 2, "b"), (4, 3, "Not found"), (7, 1, "a")]
    refreshing = sorted(map(tuple, cities.city_lookup_refreshing(lookups, files).collect()))
    assert refreshing == [(1, 1, "a"), (2, 1, "c"), (3, 2, "b"), (4, 3, "Not found"), (7, 1, "c")]
    assert cities.malformed_lookups(lookups).count() == 2


def test_city_lookup_stream_example(spark):
    t = DAY
    lookups = spark.createDataFrame([(1, t, "1"), (3, t + dt.timedelta(seconds=2), "1"),
                                     (5, t + dt.timedelta(seconds=4), "1"), (6, t + dt.timedelta(seconds=4), "01")],
                                    "seq bigint, arrival_ts timestamp, city_ref string")
    updates = spark.createDataFrame([(2, t + dt.timedelta(seconds=1), "1:a"), (4, t + dt.timedelta(seconds=3), "1:b"),
                                     (7, t + dt.timedelta(seconds=4), "nocolon")],
                                    "seq bigint, arrival_ts timestamp, line string")
    got = [r.city_name for r in cities.city_lookup_stream(lookups, updates).orderBy("seq").collect()]
    assert got == ["Not found!", "a", "b", "Not found!"]


def test_device_readings(spark):
    msgs = spark.createDataFrame([(1, DAY, "d1", "t1", '[{"b":"1","a":"2"},{},{"n":3}, 7]'),
                                  (2, DAY, "d1", "t2", "[{\"a\":"), (3, DAY, "d1", "t3", None),
                                  (4, DAY, "d1", "t4", "[]"), (5, DAY, "d1", "t5", '{"a":"1"}')],
                                 "msg_id bigint, arrival_ts timestamp, device string, time string, data string")
    flat = sorted((r.msg_id, r.position, r.type, r.value) for r in devices.device_readings_flatten(msgs).collect())
    assert flat == [(1, 1, "a", "2"), (1, 2, None, None), (1, 3, "n", "3"), (1, 4, None, None)]
    keys = sorted((r.position, r.key_position, r.type) for r in devices.device_readings_all_keys(msgs).collect())
    assert keys == [(1, 1, "b"), (1, 2, "a"), (3, 1, "n")]
    assert devices.invalid_messages(msgs).count() == 3
    stats = {(r.type): (r.n_readings, r.n_numeric, r.avg_value)
             for r in devices.device_reading_stats(devices.device_readings_flatten(msgs)).collect()}
    assert stats == {"a": (1, 1, 2.0), "n": (1, 1, 3.0)}


def test_line_hash_codes_as_text(spark):
    lines = spark.createDataFrame([(1, DAY, "hello"), (2, DAY, "polygenelubricants")],
                                  "line_id bigint, arrival_ts timestamp, line string")
    got = sorted(map(tuple, words.line_hash_codes(lines).select("line_id", "words_hashcode").collect()))
    assert got == [(1, "99162322"), (2, "-2147483648")]


def test_behavior_table_and_windows(spark):
    from eventlane.plans import topics
    rows = [(1, 0, DAY, "1,2,view"), (1, 0, DAY, "1,2,view"), (2, 1, DAY, '"3","4"," VIEW "'),
            (3, 1, DAY, "x,2,buy"), (4, 2, DAY + dt.timedelta(minutes=1), "5,,cart"), (5, 2, DAY, "1,2")]
    msgs = spark.createDataFrame(rows, "log_offset bigint, log_partition int, msg_ts timestamp, value string")
    table = topics.behavior_table(spark, msgs, "made_up_behavior")
    assert sorted((r.log_offset, r.user_id, r.item_id, r.behavior) for r in table.collect()) == \
        [(1, 1, 2, "view"), (2, 3, 4, " VIEW "), (4, 5, None, "cart")]
    counts = sorted((r.behavior, r.n_messages, r.n_users) for r in topics.behavior_window_counts(table).collect())
    assert counts == [("cart", 1, 1), ("view", 2, 2)]
    assert topics.quarantined(topics.parsed_behavior(msgs), "log_offset").count() == 2


def test_scalar_function_route_matches_native_hash(spark, small):
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    native = words.line_hash_codes_native(lines)
    for other in (words.line_hash_codes(lines), words.line_hash_codes_udf(spark, lines)):
        assert native.exceptAll(other).count() == 0 and other.exceptAll(native).count() == 0


def test_table_function_route_matches_native_flatten(spark, small):
    msgs = spark.read.parquet(f"{small}/device_messages.parquet")
    native = devices.device_readings_flatten(msgs)
    udtf = devices.device_readings_udtf(spark, msgs)
    assert native.exceptAll(udtf).count() == 0 and udtf.exceptAll(native).count() == 0
