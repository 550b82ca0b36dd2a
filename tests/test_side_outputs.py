"""What jobs count or put aside, and sinks that see a micro-batch twice.

All messages are made up for the tests.
"""

import json

from pyspark.sql import Observation

from eventlane.functions.json_arrays import parse_array_text
from eventlane.plans import cities, devices, timed, topics
from eventlane.streaming.sinks import KeyValueClient, upsert_statement, write_key_values


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_lookups_and_skipped_dimension_lines_are_counted(spark, tmp_path):
    _table(spark, tmp_path, "city_files", [(1, 1, "7:Bo"), (1, 2, "# note"), (1, 3, "8:")], "file_ts int, line_no int, line string")
    _table(spark, tmp_path, "city_lookups", [(1, "7"), (2, "x7"), (3, None)], "seq long, city_ref string")
    seen = Observation()
    assert cities.city_lookup_static_job(spark, str(tmp_path), seen).collect() == [(1, 7, "Bo")]
    assert seen.get["malformed"] == 2
    cities.dimension_file_load_job(spark, str(tmp_path), f"{tmp_path}/skipped")
    assert spark.read.parquet(f"{tmp_path}/skipped").select("n_lines", "n_skipped").collect() == [(3, 2)]


def test_malformed_lines_and_messages_are_counted(spark, tmp_path):
    _table(spark, tmp_path, "timed_lines", [(1, "5 a b"), (2, "t5 a")], "seq long, line string")
    _table(spark, tmp_path, "device_messages", [(1, "d", "0", '[{"k": 1}]'), (2, "d", "0", "{}"), (3, "d", "0", None)],
           "msg_id long, device string, time string, data string")
    seen = Observation()
    assert len(timed.explode_timed_words_job(spark, str(tmp_path), seen).collect()) == 2
    assert seen.get["malformed"] == 1
    seen = Observation()
    assert len(devices.device_readings_flatten_job(spark, str(tmp_path), seen).collect()) == 1
    assert seen.get["invalid"] == 2


def test_malformed_behavior_is_put_aside(spark, tmp_path):
    rows = [(1, 0, "1,2,view"), (2, 0, "x,2,view"), (2, 0, "x,2,view"), (3, 0, "1,2")]
    _table(spark, tmp_path, "behavior_messages", rows, "log_offset long, log_partition int, value string")
    spark.read.parquet(f"{tmp_path}/behavior_messages.parquet").selectExpr("*", "timestamp'2024-03-05' AS msg_ts").write.parquet(f"{tmp_path}/all/behavior_messages.parquet")
    assert topics.behavior_topic_table_job(spark, f"{tmp_path}/all", f"{tmp_path}/bad").count() == 1
    assert sorted(r.log_offset for r in spark.read.parquet(f"{tmp_path}/bad").collect()) == [2, 3]


def test_lone_surrogates_and_deep_nesting():
    assert parse_array_text('[{"a\\ud800": "x\\udc00"}, {"b": "\\ud83d\\ude00"}]')[1] == [
        [{"key": "a\ufffd", "value": "x\ufffd"}], [{"key": "b", "value": "\U0001f600"}]]
    assert parse_array_text("[" * 200_000 + "]" * 200_000) == (False, None)
    assert parse_array_text(json.dumps([{"k": {"é": [1.5, None]}}]))[1] == [[{"key": "k", "value": '{"é":[1.5,null]}'}]]


class FolderStore(KeyValueClient):
    """A store for the test: one file per key."""

    def __init__(self, root):
        self.root = root

    def set_many(self, pairs):
        for key, value in pairs:
            (self.root / key).write_text(value)


def test_store_keeps_one_value_when_a_batch_is_replayed(spark, tmp_path):
    for keys, value in (("abcde", "1"), ("bcde", "2"), ("bcde", "2")):
        pairs = spark.createDataFrame([(key, value) for key in keys], "k string, v string").repartition(3)
        write_key_values(pairs, "k", "v", lambda: FolderStore(tmp_path), chunk=2)
    assert {f.name: f.read_text() for f in tmp_path.iterdir()} == {"a": "1", "b": "2", "c": "2", "d": "2", "e": "2"}


def test_upsert_speaks_the_language_of_the_database():
    def statement(url):
        return upsert_statement(url, "wc", "wc_new", ["word", "total"], ["word"])

    assert statement("jdbc:mysql://h/db").endswith("ON DUPLICATE KEY UPDATE total = s.total")
    assert statement("jdbc:postgresql://h/db").endswith("ON CONFLICT (word) DO UPDATE SET total = EXCLUDED.total")
    assert statement("jdbc:oracle:thin:@h").startswith("MERGE INTO wc t USING wc_new s ON (t.word = s.word)")
