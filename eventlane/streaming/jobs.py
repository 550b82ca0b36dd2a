"""Restartable streaming jobs.

Each job reads its table as a stream (``eventlane.sources.tables.stream_table``
or any streaming DataFrame with the same columns), keeps its state in the
checkpoint under ``paths``, and writes to sinks that tolerate a replayed
micro-batch.  Running a job again with the same ``paths`` after new input
arrived resumes where it stopped, without losing or repeating rows.  The
``*_job(spark, folder)`` entries run one pass over a folder of tables into a
fresh location below ``spark.checkpoint.dir`` and return the final content of
the job's output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlane.functions.time import MINUTE_US, SECOND_US, format_utc, micros
from eventlane.plans.topics import labelled, parse_passage_values, PASSAGE_COLUMNS
from eventlane.plans.traffic import ARRIVAL, with_alerts
from eventlane.plans.words import STOP_WORD, tokens
from eventlane.sources.tables import stream_table
from eventlane.streaming.runner import StreamPaths, run_available
from eventlane.streaming.seen import SeenKeys, add_to_totals, with_previous_speed
from eventlane.streaming.sinks import (BatchTable, NewestTable, UpsertTable, jdbc_upsert, stored_batches, write_documents,
                                      write_key_values)


def run_once_each(stream: DataFrame, paths: StreamPaths, key: str, write: Callable[[DataFrame, int], None]) -> None:
    """Run a stream whose messages may come again: ``write(batch, batch_id)`` gets
    one row per ``key``, and none that an earlier batch has brought.  Copies repeat
    the arrival time of the first message.  The rows are already persisted, and
    are still needed after ``write``, which must not unpersist them."""
    seen = SeenKeys(paths.table("seen"), [key], "arrival_ts")

    def write_new(batch: DataFrame, batch_id: int) -> None:
        new = seen.new(batch, batch_id).persist()
        try:
            write(new, batch_id)
            seen.save(new, batch_id)
        finally:
            new.unpersist()

    run_available(stream.writeStream.foreachBatch(write_new), paths.checkpoint)


# ---------------------------------------------------------------- word counts

def _word_totals(lines: DataFrame, stop_word: str | None) -> DataFrame:
    t = tokens(lines)
    if stop_word is not None:
        t = t.where(F.col("word") != stop_word)
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def checkpointed_word_count(spark: SparkSession, lines: DataFrame, paths: StreamPaths,
                            stop_word: str | None = STOP_WORD) -> DataFrame:
    """Per-word totals in a table keyed by word, to which every batch adds its own
    counts.  A line delivered again (same line_id) counts once.  Returns the
    table content."""
    table = UpsertTable(paths.table("word_counts"), ["word"])
    run_once_each(lines, paths, "line_id", lambda new, batch_id: add_to_totals(table, _word_totals(new, stop_word), ["count"], batch_id))
    return table.read(spark, WORD_COUNT_SCHEMA)


def sql_stream_word_count(spark: SparkSession, lines: DataFrame, paths: StreamPaths) -> DataFrame:
    """The grouped count written as SQL text over a temporary view of the
    token stream; updated counts are upserted as the stream advances."""
    view = f"line_tokens_{uuid.uuid4().hex[:8]}"
    tokens(lines).createOrReplaceTempView(view)
    counts = spark.sql(f"SELECT word, count(1) AS c FROM {view} GROUP BY word")
    table = UpsertTable(paths.table("word_counts"), ["word"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(table.write), paths.checkpoint)
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("c", T.LongType())])
    return table.read(spark, schema)


def word_count_to_database(spark: SparkSession, lines: DataFrame, paths: StreamPaths,
                           jdbc: dict | None = None) -> DataFrame:
    """Running totals upserted into table ``wc(word, count)``.

    With ``jdbc`` (url, table, staging, properties) each batch is merged into
    a relational table; without it the table is kept as files below
    ``paths``.  Totals, not deltas, are written, so replays change nothing.
    Returns the content of the table that was written.
    """
    table = UpsertTable(paths.table("wc"), ["word"])

    def write(batch: DataFrame, batch_id: int) -> None:
        if jdbc:
            jdbc_upsert(batch, jdbc["url"], jdbc["table"], ["word"], jdbc["staging"], jdbc.get("properties", {}))
        else:
            table.write(batch, batch_id)

    run_available(_word_totals(lines, None).writeStream.outputMode("update").foreachBatch(write),
                  paths.checkpoint)
    if jdbc:
        return spark.read.jdbc(jdbc["url"], jdbc["table"], properties=jdbc.get("properties", {}))
    return table.read(spark, WORD_COUNT_SCHEMA)


def word_count_to_key_value(spark: SparkSession, lines: DataFrame, paths: StreamPaths,
                            client_factory=None) -> DataFrame | None:
    """Running totals stored as decimal text under each word's key, and the
    same totals printed as ``(word,count)`` lines to a second sink.

    Totals go to the caller's key-value store, if ``client_factory`` makes
    clients for one; only the caller can read it, so nothing is returned then.
    Otherwise they go to a keyed table below ``paths``, whose content (key,
    value) is returned."""
    store, printed = UpsertTable(paths.table("key_value"), ["key"]), BatchTable(paths.table("printed"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            pairs = batch.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value"))
            if client_factory:
                write_key_values(pairs, "key", "value", client_factory)
            else:
                store.write(pairs, batch_id)
            printed.write(batch.select(F.concat(F.lit("("), F.col("word"), F.lit(","),
                                                F.col("count").cast("string"), F.lit(")")).alias("line")),
                          batch_id)
        finally:
            batch.unpersist()

    run_available(_word_totals(lines, None).writeStream.outputMode("update").foreachBatch(write),
                  paths.checkpoint)
    return None if client_factory else store.read(spark, "key string, value string")


def line_index_documents(spark: SparkSession, lines: DataFrame, paths: StreamPaths,
                         client_factory=None, bulk_size: int = 500) -> DataFrame | None:
    """Every line as a search document {message, ingest_ts} under the id
    ``line_id``; a replayed batch overwrites the same documents.

    Documents go to the caller's search index, if ``client_factory`` makes clients
    for one, and nothing is returned then; otherwise to a keyed table below
    ``paths``, which is returned."""
    index = UpsertTable(paths.table("index"), ["doc_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(F.col("line_id").cast("string").alias("doc_id"), F.col("line").alias("message"),
                            F.current_timestamp().alias("ingest_ts"))
        if client_factory:
            write_documents(docs, "doc_id", client_factory, bulk_size)
        else:
            index.write(docs, batch_id)

    run_available(lines.writeStream.foreachBatch(write), paths.checkpoint)
    return None if client_factory else index.read(spark, "doc_id string, message string, ingest_ts timestamp")


def word_index_insert(spark: SparkSession, lines: DataFrame, paths: StreamPaths) -> DataFrame:
    """Declare an index table (ts string, word string, plus line_id and
    position to identify rows) and insert one row per token by position.  A
    micro-batch fills its own partition, so a replay replaces its rows.  The
    rows stay below ``paths``; the catalog keeps the table only for the run."""
    name, table = f"word_index_{uuid.uuid4().hex[:8]}", BatchTable(paths.table("word_index"))
    spark.sql(f"CREATE TABLE {name} (ts STRING, word STRING, line_id BIGINT, position INT, batch_id BIGINT) "
              f"USING parquet PARTITIONED BY (batch_id) LOCATION '{table.path}'")
    rows = tokens(lines).select(format_utc(F.current_timestamp()).alias("ts"), "word", "line_id",
                                F.col("position").cast("int"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(f"{name}_rows")
        batch.sparkSession.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (batch_id = {batch_id}) "
                               f"SELECT * FROM {name}_rows")

    try:
        run_available(rows.writeStream.foreachBatch(write), paths.checkpoint)
    finally:
        spark.sql(f"DROP TABLE {name}")
    return table.read(spark, rows.schema).select("line_id", "position", "ts", "word")


# ---------------------------------------------------------------- message logs

def passage_redelivery_dedup(spark: SparkSession, passages: DataFrame, paths: StreamPaths) -> DataFrame:
    """One row per seq, appended to a clean table; copies that come after a
    restart are dropped too."""
    table = BatchTable(paths.table("clean"))
    run_once_each(passages, paths, "seq", table.write)
    return table.read(spark, passages.schema)


def passage_feed_ingest(spark: SparkSession, messages: DataFrame, paths: StreamPaths,
                        delimiter: str = ",") -> tuple[DataFrame, DataFrame]:
    """Parse the raw passage topic from its start: valid passages to a clean
    table, malformed messages (offset, raw value, reason) to a quarantine
    table.  Returns (clean, quarantine)."""
    clean, bad = BatchTable(paths.table("passages")), BatchTable(paths.table("quarantine"))
    parsed = parse_passage_values(messages, "value", delimiter)

    def write(new: DataFrame, batch_id: int) -> None:
        clean.write(new.where(F.col("reason").isNull()).select(*PASSAGE_COLUMNS), batch_id)
        bad.write(new.where(F.col("reason").isNotNull()).select("msg_offset", "value", "reason"), batch_id)

    run_once_each(parsed, paths, "msg_offset", write)
    schema = parsed.select(*PASSAGE_COLUMNS).schema
    bad_schema = parsed.select("msg_offset", "value", "reason").schema
    return clean.read(spark, schema), bad.read(spark, bad_schema)


def topic_lines_print(spark: SparkSession, messages: DataFrame, paths: StreamPaths,
                      label: str = "msg") -> DataFrame:
    """``label> value`` per message, written as text files by the executors
    (one folder per batch) and kept with its offset."""
    table = BatchTable(paths.table("lines"))
    text_root = paths.table("text")

    def write(new: DataFrame, batch_id: int) -> None:
        lines = labelled(new, label)
        lines.select("line").write.mode("overwrite").option("lineSep", "\n").text(f"{text_root}/batch_id={batch_id}")
        table.write(lines, batch_id)

    run_once_each(messages, paths, "msg_offset", write)
    return table.read(spark, labelled(messages, label).schema)


# ---------------------------------------------------------------- per-car state

def running_speed_total_stream(spark: SparkSession, passages: DataFrame, paths: StreamPaths) -> DataFrame:
    """Per-car total speed and reading count in a table keyed by car, to which
    every batch adds its own sums, so batching does not matter."""
    r = passages.where(F.col("car_id").isNotNull() & F.col("speed").isNotNull()).select("seq", "arrival_ts", "car_id", "speed")
    table = UpsertTable(paths.table("totals"), ["car_id"])

    def write(new: DataFrame, batch_id: int) -> None:
        sums = new.groupBy("car_id").agg(F.sum("speed").alias("total_speed"), F.count(F.lit(1)).alias("n_readings"))
        add_to_totals(table, sums, ["total_speed", "n_readings"], batch_id)

    run_once_each(r, paths, "seq", write)
    schema = T.StructType([T.StructField("car_id", T.StringType()), T.StructField("total_speed", T.LongType()),
                           T.StructField("n_readings", T.LongType())])
    return table.read(spark, schema)


def car_latest_position_upsert(spark: SparkSession, passages: DataFrame, paths: StreamPaths) -> DataFrame:
    """Per car the reading with the greatest (event_ts, arrival_ts, seq).

    Each batch's newest reading per car is merged into the target, which keeps
    the stored row unless the incoming one is newer; replaying a batch changes
    nothing and a late reading never replaces a newer one.
    """
    r = passages.where(F.col("car_id").isNotNull() & F.col("event_ts").isNotNull()) \
                .select("car_id", "seq", "channel_id", "event_ts", "speed", "arrival_ts")
    table = NewestTable(paths.table("latest"), ["car_id"], ["event_ts", "arrival_ts", "seq"])

    def write(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy("car_id").agg(F.max_by(F.struct(*batch.columns),
                                                    F.struct("event_ts", "arrival_ts", "seq")).alias("_r"))
        table.write(best.select("_r.*"), batch_id)

    run_available(r.writeStream.foreachBatch(write), paths.checkpoint)
    return table.read(spark, r.schema).select("car_id", "seq", "channel_id", "event_ts", "speed")


ALERTS = "seq bigint, car_id string, speed bigint, previous_speed bigint, message string"


def acceleration_alerts_stream(spark: SparkSession, passages: DataFrame, paths: StreamPaths,
                               threshold: int = 30) -> DataFrame:
    """Alerts against each car's previous reading, which may have come in an
    earlier batch or run.

    Each car's last reading is a row of a keyed table below ``paths``.  Inside
    a batch the bucketed scan finds the previous reading, so a busy car is
    spread over many tasks.  A reading that comes after a later one of its car
    can't be judged any more; it is kept in the table ``out_of_order``.
    """
    last = NewestTable(paths.table("last_readings"), ["car_id"], ARRIVAL)
    table, out_of_order = BatchTable(paths.table("alerts")), BatchTable(paths.table("out_of_order"))
    rows = passages.where(F.col("car_id").isNotNull() & F.col("speed").isNotNull()).select("car_id", *ARRIVAL, "speed")

    def write(new: DataFrame, batch_id: int) -> None:
        r = with_alerts(with_previous_speed(new, last, batch_id), threshold).where("alert OR out_of_order").persist()
        table.write(r.where("alert").select("seq", "car_id", "speed", "previous_speed", "message"), batch_id)
        out_of_order.write(r.where("out_of_order").select(*rows.columns), batch_id)
        r.unpersist()

    run_once_each(rows, paths, "seq", write)
    return table.read(spark, ALERTS)


def car_trajectory_stream(spark: SparkSession, passages: DataFrame, paths: StreamPaths,
                          bucket_us: int = 10 * MINUTE_US) -> DataFrame:
    """The path of each car, published to a table keyed by car when a run ends.

    Every batch appends one piece per car and ``bucket_us`` of event time, so
    no list grows with a car's history and nothing stored is written again;
    pieces are put in order when the paths are published.
    """
    r = passages.where(F.col("car_id").isNotNull() & F.col("event_ts").isNotNull()) \
                .select("seq", "arrival_ts", "channel_id", "car_id", "event_ts")
    pieces, published = BatchTable(paths.table("pieces")), UpsertTable(paths.table("paths"), ["car_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        bucket = F.floor(micros("event_ts") / F.lit(bucket_us)).cast("bigint").alias("bucket")
        pieces.write(batch.groupBy("car_id", bucket).agg(
            F.collect_list(F.struct("event_ts", "arrival_ts", "seq", "channel_id")).alias("readings")), batch_id)

    run_once_each(r, paths, "seq", write)
    stored = stored_batches(spark, pieces.path)
    latest = None if stored is None else stored.agg(F.max("batch_id")).first()[0]
    if latest is not None:
        published.write(published_paths(stored), latest)
    return published.read(spark, "car_id string, path string, n_readings bigint")


def published_paths(pieces: DataFrame) -> DataFrame:
    """The current path per car from its stored pieces, in time order."""
    parts = pieces.groupBy("car_id", "bucket").agg(F.array_sort(F.flatten(F.collect_list("readings"))).alias("_r")).select(
        "car_id", "bucket", F.size("_r").alias("_n"),
        F.array_join(F.transform("_r", lambda x: F.concat(x["channel_id"], F.lit("\t"))), "").alias("piece"))
    return parts.groupBy("car_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("bucket", "piece"))), lambda x: x["piece"]),
                     "").alias("path"),
        F.sum("_n").cast("bigint").alias("n_readings"))


# ---------------------------------------------------------------- one pass over a folder of tables

def _run(spark: SparkSession, folder: str, table: str, job: str):
    return stream_table(spark, folder, table), StreamPaths.fresh(spark, job)


def checkpointed_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    lines, paths = _run(spark, folder, "text_lines", "checkpointed_word_count")
    return checkpointed_word_count(spark, lines, paths)


def sql_stream_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    lines, paths = _run(spark, folder, "text_lines", "sql_stream_word_count")
    return sql_stream_word_count(spark, lines, paths)


def word_count_to_database_job(spark: SparkSession, folder: str) -> DataFrame:
    lines, paths = _run(spark, folder, "text_lines", "word_count_to_database")
    return word_count_to_database(spark, lines, paths)


def word_count_to_key_value_job(spark: SparkSession, folder: str) -> DataFrame:
    lines, paths = _run(spark, folder, "text_lines", "word_count_to_key_value")
    return word_count_to_key_value(spark, lines, paths)


def line_index_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    lines, paths = _run(spark, folder, "text_lines", "line_index_documents")
    return line_index_documents(spark, lines, paths)


def word_index_insert_job(spark: SparkSession, folder: str) -> DataFrame:
    lines, paths = _run(spark, folder, "text_lines", "word_index_insert")
    return word_index_insert(spark, lines, paths)


def passage_redelivery_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    passages, paths = _run(spark, folder, "car_passages", "passage_redelivery_dedup")
    return passage_redelivery_dedup(spark, passages, paths)


def passage_feed_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    messages, paths = _run(spark, folder, "passage_messages", "passage_feed_ingest")
    return passage_feed_ingest(spark, messages, paths)[0]


def topic_lines_print_job(spark: SparkSession, folder: str) -> DataFrame:
    messages, paths = _run(spark, folder, "passage_messages", "topic_lines_print")
    return topic_lines_print(spark, messages, paths)


def running_speed_total_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    passages, paths = _run(spark, folder, "car_passages", "running_speed_total_stream")
    return running_speed_total_stream(spark, passages, paths)


def car_latest_position_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    passages, paths = _run(spark, folder, "car_passages", "car_latest_position_upsert")
    return car_latest_position_upsert(spark, passages, paths)


def acceleration_alerts_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    passages, paths = _run(spark, folder, "car_passages", "acceleration_alerts_stream")
    return acceleration_alerts_stream(spark, passages, paths)


def car_trajectory_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    passages, paths = _run(spark, folder, "car_passages", "car_trajectory_stream")
    return car_trajectory_stream(spark, passages, paths)


def window_speed_extremes_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    from eventlane.streaming.watermarks import window_speed_extremes_stream

    passages, paths = _run(spark, folder, "car_passages", "window_speed_extremes_stream")
    return window_speed_extremes_stream(spark, passages, paths)


# ---------------------------------------------------------------- publishing to a topic

def passages_to_topic(spark: SparkSession, passages: DataFrame, topic: str,
                      bootstrap_servers: str | None = None, path: str | None = None, **kafka_options) -> DataFrame:
    """Publish one unkeyed text message ``channel,car,time,speed`` per passage.

    With ``bootstrap_servers`` the messages go to Kafka (the spark-sql-kafka
    package must be on the classpath); otherwise to a file-backed topic at
    ``path``, in Kafka's record layout.  Returns (seq, value) per message.
    """
    from eventlane.plans.traffic import passage_messages_text
    from eventlane.streaming.sinks import write_kafka

    messages = passage_messages_text(passages)
    if bootstrap_servers:
        write_kafka(messages.select(F.lit(None).cast("string").alias("key"), "value", "seq"),
                    bootstrap_servers, topic, **kafka_options)
        return messages
    if path is None:
        raise ValueError("either bootstrap_servers or path is required")
    (messages.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
                     F.lit(topic).alias("topic"), "seq")
             .write.mode("errorifexists").parquet(path))
    stored = spark.read.parquet(path)
    return stored.select("seq", F.decode("value", "UTF-8").alias("value"))


def passages_to_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    from eventlane.config import new_scratch_dir
    from eventlane.plans.traffic import readings

    return passages_to_topic(spark, readings(spark, folder), "passages",
                             path=new_scratch_dir(spark, "passages_to_topic"))


# ---------------------------------------------------------------- per-record watermarks on streams

def sliding_mean_speed_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    from eventlane.streaming.watermarks import sliding_mean_speed_stream

    passages, paths = _run(spark, folder, "car_passages", "sliding_mean_speed_stream")
    return sliding_mean_speed_stream(spark, passages, paths)


def late_refire_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    from eventlane.streaming.watermarks import late_refire_stream

    lines, paths = _run(spark, folder, "timed_lines", "late_refire_word_count")
    return late_refire_stream(spark, lines, paths)[0]


def late_side_output_job(spark: SparkSession, folder: str) -> DataFrame:
    from eventlane.streaming.watermarks import late_refire_stream

    lines, paths = _run(spark, folder, "timed_lines", "late_side_output")
    return late_refire_stream(spark, lines, paths)[1]


# ---------------------------------------------------------------- dimension reloaded while the stream runs

def city_lookup_refreshing_stream(spark: SparkSession, lookups: DataFrame, read_files, paths: StreamPaths,
                                  reload_every_s: float = 2.0) -> DataFrame:
    """Enrich the lookup stream against a dimension that is reloaded while it runs.

    ``read_files()`` returns the dimension file versions (file_ts, line_no,
    line) as they are now.  They are read again before a micro-batch when
    ``reload_every_s`` has passed since the last reload, and whenever the batch
    holds a lookup that arrived after it, so that no lookup misses a version
    written before its arrival.  They are merged into the stored ones: new
    versions and ids are added, names are overwritten by later versions, nothing
    is deleted.  Each lookup takes the name from the newest merged version
    written at or before its arrival.  Returns all enriched lookups so far.
    """
    import time

    from eventlane.plans.cities import MISSING, parsed_lookups
    from eventlane.operators.enrich import lookup_latest_version
    from eventlane.sources.dimension import load_dimension_versions

    merged = paths.table("dimension")
    out = BatchTable(paths.table("lookups"))
    loaded_at = None

    def stored_before(batch_id: int):
        rows = stored_batches(spark, merged)
        if rows is None:
            return None
        latest = rows.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        return None if latest is None else rows.where(F.col("batch_id") == latest).drop("batch_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal loaded_at
        versions, newest = stored_before(batch_id), batch.agg(F.max(micros("arrival_ts"))).first()[0]
        if (loaded_at is None or versions is None or time.time() - loaded_at >= reload_every_s
                or newest is not None and newest >= loaded_at * SECOND_US):
            loaded_at = time.time()
            fresh = load_dimension_versions(read_files())
            versions = fresh if versions is None else versions.unionByName(fresh).dropDuplicates(
                ["file_ts", "city_id"])
            versions.write.mode("overwrite").parquet(f"{merged}/batch_id={batch_id}")
            versions = spark.read.parquet(f"{merged}/batch_id={batch_id}")
        facts = parsed_lookups(batch).where(F.col("city_id").isNotNull())
        enriched = lookup_latest_version(facts, "city_id", "arrival_ts", versions, "city_id", "file_ts",
                                         "city_name", "city_name", MISSING)
        out.write(enriched.select("seq", "city_id", "city_name"), batch_id)

    run_available(lookups.writeStream.foreachBatch(write), paths.checkpoint)
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("city_id", T.IntegerType()),
                           T.StructField("city_name", T.StringType())])
    return out.read(spark, schema)


def city_lookup_refreshing_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    from eventlane.sources.tables import read_table

    lookups, paths = _run(spark, folder, "city_lookups", "city_lookup_refreshing")
    return city_lookup_refreshing_stream(spark, lookups, lambda: read_table(spark, folder, "city_files"), paths)
