"""Streams that stop and resume: results equal one batch run over all input.

Each test feeds a table to a stream in two runs that share one checkpoint;
the second run also redelivers copies of rows the first run already read.
"""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventlane.plans import traffic, words
from eventlane.streaming import jobs
from eventlane.streaming.runner import StreamPaths
from eventlane.streaming.sinks import UpsertTable
from eventlane.sources.tables import stream_table


def _same(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    got = Counter(map(tuple, a.collect()))
    want = Counter(map(tuple, b.select(*a.columns).collect()))
    assert got == want, (len(got), len(want), list((got - want).items())[:3], list((want - got).items())[:3])


def _split(spark, small, name, order):
    """Two runs: the earlier half, then the later half plus copies of the first
    ten rows of the earlier half (redelivered messages)."""
    table = pq.read_table(os.path.join(small, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    half = table.num_rows // 2
    first, rest = table.slice(0, half), table.slice(half)
    return first, pa.concat_tables([rest, first.slice(0, 10)])


def _feed(folder, name, table, part):
    """Write one part file; the file source takes files in modification-time
    order, so each part gets a later time than the one before."""
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    path = os.path.join(target, f"part-{part:05d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + 60 * part
    os.utime(path, (stamp, stamp))


def _two_runs(spark, small, run_dir, name, order, job):
    first, second = _split(spark, small, name, order)
    src = os.path.join(run_dir, "src")
    paths = StreamPaths(os.path.join(run_dir, "job"))
    _feed(src, name, first, 1)
    job(spark, stream_table(spark, src, name), paths)
    _feed(src, name, second, 2)
    out = job(spark, stream_table(spark, src, name), paths)
    return out, spark.read.parquet(os.path.join(src, f"{name}.parquet"))


def test_word_count_resumes_without_loss_or_recount(spark, small, run_dir):
    out, every = _two_runs(spark, small, run_dir, "text_lines", ["arrival_ts", "line_id"],
                           jobs.checkpointed_word_count)
    _same(out, words.word_count(every.dropDuplicates(["line_id"]), words.STOP_WORD))


def test_speed_totals_resume_and_ignore_copies(spark, small, run_dir):
    out, every = _two_runs(spark, small, run_dir, "car_passages", ["arrival_ts", "seq"],
                           jobs.running_speed_total_stream)
    want = traffic.distinct_readings(every).where("car_id IS NOT NULL AND speed IS NOT NULL") \
        .groupBy("car_id").agg(F.sum("speed").alias("total_speed"), F.count(F.lit(1)).alias("n_readings"))
    _same(out, want)


def test_alerts_keep_state_across_restart(spark, small, run_dir):
    out, every = _two_runs(spark, small, run_dir, "car_passages", ["arrival_ts", "seq"],
                           jobs.acceleration_alerts_stream)
    want = traffic.acceleration_alerts(traffic.distinct_readings(every)).where("alert") \
        .select("seq", "car_id", "speed", "previous_speed", "message")
    _same(out, want)


def test_dedup_keeps_seen_ids_across_restart(spark, small, run_dir):
    out, every = _two_runs(spark, small, run_dir, "car_passages", ["arrival_ts", "seq"],
                           jobs.passage_redelivery_dedup)
    _same(out, every.distinct())


def test_trajectory_state_resumes(spark, small, run_dir):
    out, every = _two_runs(spark, small, run_dir, "car_passages", ["arrival_ts", "seq"], jobs.car_trajectory_stream)
    _same(out, traffic.car_trajectory(traffic.distinct_readings(every)).select("car_id", "path", "n_readings"))


def test_latest_position_never_goes_back(spark, small, run_dir):
    out, every = _two_runs(spark, small, run_dir, "car_passages", ["arrival_ts", "seq"],
                           jobs.car_latest_position_upsert)
    r = every.where("car_id IS NOT NULL AND event_ts IS NOT NULL")
    want = r.groupBy("car_id").agg(F.max_by(F.struct("seq", "channel_id", "event_ts", "speed"),
                                            F.struct("event_ts", "arrival_ts", "seq")).alias("x")) \
            .select("car_id", "x.*")
    _same(out, want)


def test_upsert_table_replay_leaves_content_unchanged(spark, run_dir):
    table = UpsertTable(os.path.join(run_dir, "wc"), ["word"])
    first = spark.createDataFrame([("a", 1), ("b", 1)], "word string, count bigint")
    table.write(first, 0)
    batch = spark.createDataFrame([("a", 3), ("c", 1)], "word string, count bigint")
    table.write(batch, 1)
    before = sorted(map(tuple, table.read(spark, first.schema).collect()))
    table.write(batch, 1)
    after = sorted(map(tuple, table.read(spark, first.schema).collect()))
    assert before == after == [("a", 3), ("b", 1), ("c", 1)]


def _three_parts(spark, small, run_dir, name, order):
    table = pq.read_table(os.path.join(small, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    third = table.num_rows // 3
    src = os.path.join(run_dir, "src")
    parts = [table.slice(0, third), table.slice(third, third), table.slice(2 * third)]
    return src, parts


def test_refiring_counts_do_not_depend_on_batching(spark, small, run_dir):
    from eventlane.plans import timed
    from eventlane.streaming.watermarks import late_refire_stream
    src, parts = _three_parts(spark, small, run_dir, "timed_lines", ["arrival_ts", "seq"])
    paths = StreamPaths(os.path.join(run_dir, "job"))
    _feed(src, "timed_lines", parts[0], 1)
    _feed(src, "timed_lines", parts[1], 2)
    late_refire_stream(spark, stream_table(spark, src, "timed_lines", max_files_per_trigger=1), paths)
    _feed(src, "timed_lines", parts[2], 3)
    counts, side = late_refire_stream(spark, stream_table(spark, src, "timed_lines", max_files_per_trigger=1), paths)
    every = spark.read.parquet(os.path.join(src, "timed_lines.parquet"))
    _same(counts, timed.late_refire_word_count(every))
    _same(side, timed.late_side_output(every))


def test_watermarked_sliding_means_do_not_depend_on_batching(spark, small, run_dir):
    from eventlane.streaming.watermarks import sliding_mean_speed_stream
    src, parts = _three_parts(spark, small, run_dir, "car_passages", ["arrival_ts", "seq"])
    paths = StreamPaths(os.path.join(run_dir, "job"))
    for i, part in enumerate(parts[:2]):
        _feed(src, "car_passages", part, i + 1)
    sliding_mean_speed_stream(spark, stream_table(spark, src, "car_passages", max_files_per_trigger=1), paths)
    _feed(src, "car_passages", parts[2], 3)
    out = sliding_mean_speed_stream(spark, stream_table(spark, src, "car_passages", max_files_per_trigger=1), paths)
    every = spark.read.parquet(os.path.join(src, "car_passages.parquet"))
    _same(out, traffic.sliding_mean_speed_watermarked(traffic.distinct_readings(every)))


def test_closed_sliding_windows_leave_no_sums_behind(spark, small, run_dir):
    from eventlane.streaming.watermarks import CarriedMax, sliding_mean_speed_stream
    paths = StreamPaths(os.path.join(run_dir, "job"))
    sliding_mean_speed_stream(spark, stream_table(spark, small, "car_passages"), paths)
    latest = CarriedMax(paths.table("max_event")).before(spark)
    kept = spark.read.parquet(paths.table("partials"))
    assert kept.count() > 0 and kept.where(F.col("_ws") + 10_000_000 <= latest).count() == 0


def test_refreshing_lookup_stream_matches_as_of_rule(spark, small, run_dir):
    from eventlane.plans import cities
    src, parts = _three_parts(spark, small, run_dir, "city_lookups", ["arrival_ts", "seq"])
    paths = StreamPaths(os.path.join(run_dir, "job"))
    def files():
        return spark.read.parquet(os.path.join(small, "city_files.parquet"))

    for i, part in enumerate(parts):
        _feed(src, "city_lookups", part, i + 1)
    stream = stream_table(spark, src, "city_lookups", max_files_per_trigger=1)
    out = jobs.city_lookup_refreshing_stream(spark, stream, files, paths, reload_every_s=0.0)
    every = spark.read.parquet(os.path.join(src, "city_lookups.parquet"))
    _same(out, cities.city_lookup_refreshing(every, files()))


def test_speed_windows_close_once_and_take_readings_out_of_order(spark, small, run_dir):
    from eventlane.streaming.watermarks import window_speed_extremes_stream
    src, parts = _three_parts(spark, small, run_dir, "car_passages", ["arrival_ts", "seq"])
    paths = StreamPaths(os.path.join(run_dir, "job"))
    for i, part in enumerate([parts[0], parts[2], pa.concat_tables([parts[1], parts[0].slice(0, 10)])]):
        _feed(src, "car_passages", part, i + 1)
    out = window_speed_extremes_stream(spark, stream_table(spark, src, "car_passages", max_files_per_trigger=1), paths)
    every = spark.read.parquet(os.path.join(src, "car_passages.parquet"))
    _same(out, traffic.window_speed_extremes(traffic.distinct_readings(every)))
    written = spark.read.parquet(paths.table("windows")).where("batch_id < 2").groupBy("window_start").count()
    assert written.where("count > 1").count() == 0


def test_keyed_table_reads_snapshots_and_later_batches_only(spark, run_dir, monkeypatch):
    monkeypatch.setattr("eventlane.streaming.sinks.SNAPSHOT_EVERY", 2)
    table = UpsertTable(os.path.join(run_dir, "totals"), ["k"])
    batches = [spark.createDataFrame([(n % 3, n), (9, n)], "k int, v int") for n in range(5)]
    for n, batch in enumerate(batches):
        table.write(batch, n)
    table.write(batches[3], 3)
    content = table.read(spark, batches[0].schema)
    assert sorted(map(tuple, content.collect())) == [(0, 3), (1, 4), (2, 2), (9, 4)]
    assert {f.rsplit("/", 2)[1] for f in content.inputFiles() if "_snapshots" not in f} >= {"batch_id=4"}
    assert sorted(map(tuple, table.read(spark, batches[0].schema, before=2).collect())) == [(0, 0), (1, 1), (9, 1)]


def test_reading_after_a_later_one_is_kept_aside(spark, run_dir):
    """Made-up readings of one car; the second file holds an earlier arrival and a copy."""
    src, paths = os.path.join(run_dir, "src"), StreamPaths(os.path.join(run_dir, "job"))

    def feed(rows, part):
        columns = {"seq": pa.array([r[0] for r in rows]), "car_id": ["x"] * len(rows),
                   "arrival_ts": pa.array([1_700_000_000_000_000 + 1_000_000 * r[1] for r in rows], pa.timestamp("us", "UTC")), "speed": [r[2] for r in rows]}
        _feed(src, "car_passages", pa.table(columns), part)

    feed([(1, 0, 10), (3, 20, 50)], 1)
    feed([(2, 10, 90), (3, 20, 50), (4, 30, 85)], 2)
    out = jobs.acceleration_alerts_stream(spark, stream_table(spark, src, "car_passages", max_files_per_trigger=1), paths)
    assert sorted((r.seq, r.previous_speed) for r in out.collect()) == [(3, 10), (4, 50)]
    aside = spark.read.parquet(paths.table("out_of_order")).select("seq").collect()
    assert [r.seq for r in aside] == [2]


def test_lookup_sees_a_version_written_after_the_last_reload(spark, run_dir):
    """Made-up lookups of a city that is renamed between two batches of one run."""
    import datetime as dt

    src, paths, now = os.path.join(run_dir, "src"), StreamPaths(os.path.join(run_dir, "job")), dt.datetime.now(dt.timezone.utc)
    for part, late in enumerate((0, 3600)):
        at = pa.array([now + dt.timedelta(seconds=late)], pa.timestamp("us", "UTC"))
        _feed(src, "city_lookups", pa.table({"seq": [part], "arrival_ts": at, "city_ref": ["7"]}), part + 1)
    versions = [(now - dt.timedelta(days=1), 1, "7:Old"), (now + dt.timedelta(seconds=60), 1, "7:New")]
    reads = []

    def files():
        reads.append(len(reads))
        return spark.createDataFrame(versions[: len(reads)], "file_ts timestamp, line_no int, line string")

    out = jobs.city_lookup_refreshing_stream(spark, stream_table(spark, src, "city_lookups", max_files_per_trigger=1), files, paths, reload_every_s=1e9)
    assert sorted((r.seq, r.city_name) for r in out.collect()) == [(0, "Old"), (1, "New")]
