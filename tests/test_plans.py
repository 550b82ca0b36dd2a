"""Physical plans: pruning, pushdown, no Python on native routes, one row shuffle per scan."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlane.operators.lateness import with_max_before
from eventlane.operators.scan import Prefix, keyed_prefix
from eventlane.plans import timed, traffic, words


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, small):
    plan = _plan(traffic.acceleration_alerts_job(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<seq:bigint,arrival_ts:timestamp,car_id:string,speed:bigint>" in scan
    assert "IsNotNull(car_id)" in scan and "IsNotNull(speed)" in scan


def test_native_routes_stay_in_the_jvm(spark, small):
    python_nodes = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDTF")
    for job in (traffic.acceleration_alerts_job, traffic.sliding_mean_speed_event_job,
                traffic.channel_traffic_summary_job, traffic.car_trajectory_job,
                words.udtf_word_count_job, timed.late_refire_word_count_job,
                lambda s, f: words.line_hash_codes_native(s.read.parquet(f"{f}/text_lines.parquet"))):
        plan = _plan(job(spark, small))
        assert not any(node in plan for node in python_nodes), plan


def test_keyed_scan_shuffles_rows_once(spark, small):
    df = traffic.running_speed_total_job(spark, small)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1


def test_panes_are_not_added_up_in_every_window(spark, small):
    plan = _plan(traffic.sliding_mean_speed_processing_job(spark, small))
    assert 0 < plan.index("Generate explode(sequence(") < plan.index("HashAggregate")


def test_copies_are_removed_without_sorting_input_splits(spark, small):
    plan = _plan(traffic.distinct_readings(spark.read.parquet(f"{small}/car_passages.parquet")))
    assert "Exchange" in plan and "Sort" not in plan.split("Exchange")[-1]


def test_row_windows_are_split_by_time_bucket(spark, small):
    plan = _plan(traffic.late_passage_classification_job(spark, small))
    row_windows = [line for line in plan.splitlines() if "Window [" in line and "arrival_ts" in line
                   and "seq" in line]
    assert row_windows and all("windowspecdefinition(_scan_bucket" in line for line in row_windows)


def test_scan_without_a_key_spreads_one_second_over_tasks(spark):
    rows = spark.range(5000).selectExpr("id AS seq", "timestamp_micros(1700000000000000 + id * 200) AS arrival_ts",
                                        "timestamp_micros(1700000000000000 + id * 7919 % 10007) AS ts")
    scanned = with_max_before(rows, ["arrival_ts", "seq"], "ts", "m")
    before = Window.orderBy("arrival_ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select("seq", F.max("ts").over(before).alias("m"))
    assert scanned.select("seq", "m").exceptAll(want).count() == want.exceptAll(scanned.select("seq", "m")).count() == 0
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert scanned.select(F.spark_partition_id().alias("task")).distinct().count() > 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_scan_without_a_key_shuffles_rows_once(spark):
    """Its totals are added up first; times may be missing or equal, and a value may be null."""
    rows = spark.range(3000).selectExpr("id AS seq", "IF(id % 500 = 7, NULL, timestamp_millis(1700000000000 + id DIV 3 * 7)) AS t",
                                        "IF(id % 5 = 0, NULL, id * 7919 % 1009) AS v", "repeat('x', 10) AS other")
    kinds = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "last": lambda c: F.last(c, ignorenulls=True)}
    scanned = keyed_prefix(rows, [], ["t", "seq"], [Prefix(k, k, "v", inclusive=False) for k in kinds], bucket_us=1000)
    before = Window.orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select("*", *[f("v").over(before).alias(k) for k, f in kinds.items()])
    assert sorted(map(tuple, scanned.select(want.columns).collect()), key=lambda r: r[0]) == sorted(map(tuple, want.collect()), key=lambda r: r[0])
    assert _plan(scanned).split("== Initial Plan ==")[0].count("REPARTITION_BY_COL") == 1


def test_travel_times_find_trips_once(spark, small):
    """Trips, cars and medians come from one chain: readings are scanned for the trips and for what a car's earlier time brings."""
    plan = _plan(traffic.channel_link_travel_times_job(spark, small))
    assert plan.count("FileScan parquet") == 2 and plan.count("Join") == 1
