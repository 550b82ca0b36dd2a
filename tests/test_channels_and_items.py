"""Analyses of links between channels and of viewed items, on made-up rows with ties and copies."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlane.plans import devices, timed, topics, traffic
from eventlane.plans.timed import _MAX_MS

PASSAGES = "seq long, car_id string, channel_id string, event_s double, arrival_s double"


def _passages(spark, rows):
    at = {f"{c}_ts": F.timestamp_micros((F.col(f"{c}_s") * 1_000_000).cast("long")) for c in ("event", "arrival")}
    return spark.createDataFrame(rows, PASSAGES).withColumns(at).drop("event_s", "arrival_s")


def test_other_reading_is_the_last_at_another_channel(spark):
    rows = [(1, "x", "A", 0.0, 1.0), (2, "x", "A", 4.0, 5.0), (3, "x", "B", 9.0, 9.0), (4, "x", "B", 10.0, 10.0),
            (5, "x", "A", 20.0, 20.0), (6, "X", "C", 20.0, 20.0), (7, None, "C", 20.0, 20.0),
            # a bucket ends at 60 s; equal times follow arrival
            (8, "y", "A", 55.0, 55.0), (9, "y", "B", 65.0, 65.0), (10, "y", "C", 65.0, 65.0), (11, "y", "C", 75.000001, 76.0)]
    got = traffic.plate_conflicts(_passages(spark, [*rows, *rows[:4]])).orderBy("seq").select("seq", "other_seq", "other_channel")
    assert list(map(tuple, got.collect())) == [(3, 2, "A"), (4, 2, "A"), (5, 4, "B"), (9, 8, "A"), (10, 9, "B")]


@pytest.mark.parametrize("bucket_us", [1_000_000, 600_000_000])
def test_travel_times_by_link_and_hour(spark, bucket_us):
    rows = [(1, "x", "A", 0.0, 0.0), (2, "x", "B", 10.0, 10.0), (3, "x", "A", 3599.0, 3599.0), (4, "x", "B", 3601.5, 3601.0),
            (5, "y", "A", 100.0, 100.0), (6, "y", "B", 130.0, 130.0), (7, "y", "B", 131.0, 131.0), (8, "y", "A", 731.0, 731.0),
            (9, "y", "B", 1331.000001, 1332.0)]
    got = traffic.channel_link_travel_times(_passages(spark, rows + rows[:3]), bucket_us=bucket_us)
    assert sorted(map(tuple, got.drop("hour_start").collect())) == [("A", "B", 3, 2, 42.5 / 3, 10.0), ("B", "A", 1, 1, 600.0, 600.0)]


def test_travel_times_of_odd_readings(spark):
    """A car that repeats a trip counts once, also with equal times; a reading without a channel parts two others."""
    rows = [(1, "x", "A", 0.0, 0.0), (2, "x", "B", 10.0, 10.0), (3, "x", "A", 20.0, 20.0), (4, "x", "B", 30.0, 30.0),
            (5, "y", "A", 0.0, 0.0), (6, "y", "B", 20.0, 20.0), (7, "", "A", 0.0, 0.0), (8, "", "B", 20.0, 20.0),
            (9, None, "A", 0.0, 0.0), (10, None, "B", 1.0, 1.0), (11, "z", "A", None, 0.0), (12, "z", "B", 1.0, 1.0),
            (13, "v", "A", 0.0, 0.0), (14, "v", None, 1.0, 1.0), (15, "v", "B", 2.0, 2.0)]
    got = traffic.channel_link_travel_times(_passages(spark, rows * 2))
    assert sorted(map(tuple, got.drop("hour_start").collect())) == [("A", "B", 4, 3, 15.0, 10.0), ("B", "A", 1, 1, 10.0, 10.0)]
    assert traffic.channel_link_travel_times(_passages(spark, rows[8:])).count() == 0


def _behavior(spark, rows):
    values = [(n, 0, dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=m), v) for n, m, v in rows]
    messages = spark.createDataFrame(values, "log_offset long, log_partition int, msg_ts timestamp, value string")
    return topics.behavior_table(spark, messages)


def test_hot_items_rank_ties_by_id(spark):
    rows = [(1, 0, "1,7,view"), (1, 0, "1,7,view"), (2, 4, ",5, VIEW "), (3, 5, "1,5,view"), (4, 5, "1,9,view"), (5, 5, "2,9,buy"), (6, 5, "2,,view")]
    got = topics.hot_items_per_window(_behavior(spark, rows), n=2)
    assert dict(got.groupBy("window_start").count().groupBy("count").count().collect()) == {2: 13}
    first, last = (got.orderBy(o, "item_rank").select("item_rank", "item_id", "n_views").limit(2).collect() for o in ("window_start", F.desc("window_start")))
    assert list(map(tuple, first)) == [(1, 5, 1), (2, 7, 1)] and list(map(tuple, last)) == [(1, 5, 1), (2, 9, 1)]
    middle = got.where("n_views = 2").select("item_rank", "item_id").distinct().collect()
    assert list(map(tuple, middle)) == [(1, 5)]


def test_each_task_keeps_its_best_items(spark):
    ranked = topics.hot_items_per_window(_behavior(spark, [(1, 0, "1,7,view")]))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_funnel_counts_steps_after_the_first_view(spark):
    rows = [(1, 0, "1,7,buy"), (2, 1, "1,7,view"), (3, 2, "1,7,cart"), (4, 3, "1,7,view"),
            (5, 0, "2,7,view"), (6, 0, "2,7, Buy "), (6, 0, "2,7, Buy "), (7, 0, "3,7,cart"), (8, 0, "3,7,view"), (9, 0, "4,8,buy"), (10, 0, ",7,view")]
    assert list(map(tuple, topics.item_purchase_funnel(_behavior(spark, rows)).collect())) == [(7, 3, 1, 1, 1 / 3)]


def test_next_items_count_each_user_once(spark):
    rows = [(1, 0, "1,7,view"), (2, 10, "1,8,view"), (3, 11, "1,8,view"), (4, 12, "1,7,view"), (5, 13, "1,8,view"), (5, 13, "1,8,view"),
            (6, 0, "2,7,view"), (7, 30, "2,9,view"), (8, 61, "2,7,view")]
    got = topics.next_viewed_items(_behavior(spark, rows)).orderBy("item_id", "item_rank").collect()
    assert list(map(tuple, got)) == [(7, 1, 8, 1), (7, 2, 9, 1), (8, 1, 7, 1)]


def test_jams_are_runs_of_slow_windows(spark):
    """Speeds by window of 5 minutes; the usual speed is 100, and exactly 70 is not slow."""
    speeds = [[160], [60, 60], [50, None], [None], [60], [70], [69], [10], [131, 210], [220]]
    rows = [(10 * k + j, "x", "A", 300.0 * k, 0.0, v) for k, own in enumerate(speeds) for j, v in enumerate(own)]
    passages = _passages(spark, [r[:5] for r in rows]).join(spark.createDataFrame([(r[0], r[5]) for r in rows], "seq long, speed long"), "seq")
    known = [r[5] for r in rows if r[5] is not None]
    got = traffic.traffic_jams(passages).orderBy("jam_start").select(F.unix_seconds("jam_start"), F.unix_seconds("jam_end"), "n_readings", "avg_speed", "usual_speed")
    assert sum(known) / len(known) == 100
    assert list(map(tuple, got.collect())) == [(300, 900, 4, 170 / 3, 100.0), (1800, 2400, 2, 79 / 2, 100.0)]


def test_hours_without_readings_carry_the_last_value(spark):
    rows = [(1, 8.2, '[{"t": "1"}]'), (2, 8.9, '[{"t": "3"}, {"t": "x"}]'), (3, 11.0, '[{"t": 7}]'), (4, 9.5, '[{"u": true}]')]
    messages = spark.createDataFrame([(k, "d", "0", h, data) for k, h, data in rows], "msg_id long, device string, time string, h double, data string")
    messages = messages.withColumn("arrival_ts", F.timestamp_micros((F.col("h") * 3_600_000_000).cast("long"))).drop("h")
    got = devices.device_hourly_series(messages).orderBy("hour_start").select("type", F.unix_seconds("hour_start") / 3600, "n_readings", "avg_value")
    assert list(map(tuple, got.collect())) == [("t", 8, 2, 2.0), ("t", 9, 0, 2.0), ("t", 10, 0, 2.0), ("t", 11, 1, 7.0)]


TIMED = [timed.explode_timed_words, timed.event_window_word_count, timed.custom_watermark_word_count, timed.late_refire_word_count,
         timed.late_side_output, timed.tumble_table_word_sum, timed.session_word_sum, timed.session_word_rows_event]


@pytest.mark.parametrize("job", TIMED, ids=[j.__name__ for j in TIMED])
def test_no_head_ends_a_job(spark, job):
    """Heads that no timestamp can hold are malformed; the greatest that one can hold are not."""
    heads = [-(2**63), 2**63 - 1, 2**63, (2**63 - 1) // 1000, -(_MAX_MS + 1), -_MAX_MS, 1_709_600_000_000, _MAX_MS]
    lines = spark.createDataFrame([(n, f"{head} word") for n, head in enumerate(heads)], "seq long, line string")
    lines = lines.withColumn("arrival_ts", F.timestamp_seconds(F.lit(1_709_600_000) + F.col("seq")))
    assert timed.malformed_lines(lines).count() == 5
    words = job(lines)
    rows = words.select(*(F.unix_micros(c) if t == "timestamp" else F.col(c) for c, t in words.dtypes)).collect()
    late = {timed.late_side_output: 0, timed.custom_watermark_word_count: 2}  # the latter's clock starts at zero
    assert len(rows) == late.get(job, 3)
