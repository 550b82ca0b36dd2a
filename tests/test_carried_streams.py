"""Streams that carry tables from batch to batch equal their batch form over three
batches and a restart, with copies of early messages in the last batch."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from eventlane.operators.scan import Prefix, keyed_prefix
from eventlane.sources.tables import stream_table
from eventlane.streaming.runner import StreamPaths

from .test_streaming import _feed


def _parts(small, name, order, cuts=(1 / 3, 2 / 3)):
    table = pq.read_table(os.path.join(small, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    first, second = (int(c * table.num_rows) for c in cuts)
    return table.slice(0, first), table.slice(first, second - first), table.slice(second)


def _three_batches(spark, small, run_dir, name, order, job, copies=20):
    """Two batches, a stop, and a third that repeats the first messages."""
    parts, src, paths = _parts(small, name, order), os.path.join(run_dir, "src"), StreamPaths(os.path.join(run_dir, "job"))
    _feed(src, name, parts[0], 1)
    _feed(src, name, parts[1], 2)
    job(spark, stream_table(spark, src, name, max_files_per_trigger=1), paths)
    _feed(src, name, pa.concat_tables([parts[2], parts[0].slice(0, copies)]), 3)
    return job(spark, stream_table(spark, src, name, max_files_per_trigger=1), paths)


@pytest.fixture
def passages(spark, small):
    return spark.read.parquet(os.path.join(small, "car_passages.parquet"))


def test_scan_goes_on_from_a_start_without_a_join_of_rows(spark):
    """The rows meet only the summary of their bucket, whatever the scan starts from."""
    rows = spark.range(40).selectExpr("id AS seq", "CAST(id % 2 AS string) AS car_id", "id AS speed", "timestamp_seconds(7 * id) AS arrival_ts")
    start = spark.createDataFrame([("1", 100, 5), ("2", 1, 1)], "car_id string, total long, k long")
    scan = keyed_prefix(rows, ["car_id"], ["arrival_ts", "seq"], [Prefix("total", "sum", "speed", inclusive=False), Prefix("k", "count", "speed")], start=start)
    got = {r.seq: (r.total, r.k) for r in scan.collect()}
    assert got == {n: ((100 if n % 2 else 0) + sum(range(n % 2, n, 2)) if n else None, (5 if n % 2 else 0) + n // 2 + 1) for n in range(40)}
    assert scan._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
