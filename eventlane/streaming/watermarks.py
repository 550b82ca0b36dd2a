"""Per-record watermarks on a stream, carried across micro-batches.

Spark's own watermark advances once per micro-batch, so which rows count as
late depends on how the stream was cut.  These jobs keep the exact rule of a
watermark that moves after every record: inside a micro-batch the largest
earlier event time comes from the bucketed scan over arrival order, and the
largest event time of all earlier batches is carried in a small table with
one row per batch id (a replayed batch rewrites its own row).  Partial
results are appended per batch id and combined when a window closes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlane.functions.time import SECOND_US, from_micros, micros
from eventlane.operators.lateness import ON_TIME, REFIRE, SIDE, ascending_keep, lateness_status, with_max_before
from eventlane.operators.scan import Prefix, keyed_prefix
from eventlane.plans.timed import parse_timed_lines
from eventlane.streaming.runner import StreamPaths, run_available
from eventlane.streaming.sinks import BATCH, NEVER, BatchTable, UpsertTable, stored_batches

ARRIVAL = ["arrival_ts", "seq"]
_MAX_SCHEMA = T.StructType([T.StructField("max_us", T.LongType())])


@dataclass(frozen=True)
class CarriedMax:
    """Largest event time (epoch microseconds) seen after each micro-batch."""

    path: str

    def before(self, spark: SparkSession, batch_id: int = NEVER) -> int | None:
        """The carried maximum after all batches before ``batch_id`` (a scalar)."""
        rows = stored_batches(spark, self.path)
        return None if rows is None else rows.where(F.col(BATCH) < batch_id).agg(F.max("max_us")).first()[0]

    def save(self, spark: SparkSession, batch_id: int, value: int | None) -> None:
        spark.createDataFrame([(value,)], _MAX_SCHEMA).coalesce(1).write.mode("overwrite") \
             .parquet(f"{self.path}/{BATCH}={batch_id}")


def _read_batches(spark: SparkSession, table: BatchTable, schema: T.StructType) -> DataFrame:
    rows = stored_batches(spark, table.path)
    if rows is None:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(BATCH, T.IntegerType())]))
    return rows


def _with_carried_max(rows: DataFrame, ts: str, prev: int | None) -> DataFrame:
    rows = with_max_before(rows, ARRIVAL, ts, "_m")
    if prev is not None:
        rows = rows.withColumn("_m", F.greatest(F.col("_m"), from_micros(F.lit(prev))))
    return rows


def _new_max(rows: DataFrame, ts: str, prev: int | None) -> int | None:
    batch_max = rows.agg(F.max(micros(ts))).first()[0]
    values = [v for v in (prev, batch_max) if v is not None]
    return max(values) if values else None


# ---------------------------------------------------------------- sliding integer mean

_PARTIAL_MEANS = T.StructType([T.StructField("car_id", T.StringType()), T.StructField("_ws", T.LongType()),
                               T.StructField("_s", T.LongType()), T.StructField("_n", T.LongType())])


def _means(partials: DataFrame, size_us: int) -> DataFrame:
    g = partials.groupBy("car_id", "_ws").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    return g.select("car_id", from_micros(F.col("_ws")).alias("window_start"),
                    from_micros(F.col("_ws") + size_us).alias("window_end"),
                    from_micros(F.col("_ws") + size_us - 1000).alias("rowtime"),
                    F.expr("_s div _n").alias("avg_speed"))


def sliding_mean_speed_stream(spark: SparkSession, passages: DataFrame, paths: StreamPaths,
                              size_us: int = 10 * SECOND_US, slide_us: int = 5 * SECOND_US) -> DataFrame:
    """Sliding integer mean per car under an ascending event-time watermark.

    A reading counts in a window while no earlier-arriving reading has
    reached the window's end; a window is appended once, in the batch where
    the watermark passes its end.  Only sums of windows that stay open are kept
    for later batches.  Returns the closed windows plus those the
    watermark has not closed yet (all of them once the input has ended).
    """
    from eventlane.streaming.jobs import run_once_each

    carried = CarriedMax(paths.table("max_event"))
    partials = BatchTable(paths.table("partials"))
    closed = BatchTable(paths.table("windows"))
    per_window = size_us // slide_us

    def in_windows(rows: DataFrame) -> DataFrame:
        last_start = F.floor(micros("event_ts") / F.lit(slide_us)).cast("bigint") * slide_us
        starts = F.explode(F.sequence(last_start - (per_window - 1) * slide_us, last_start, F.lit(slide_us).cast("bigint")))
        return rows.where(F.col("car_id").isNotNull() & F.col("speed").isNotNull()).withColumn("_ws", starts)

    def write(batch: DataFrame, batch_id: int) -> None:
        prev = carried.before(spark, batch_id)
        timed = batch.where(F.col("event_ts").isNotNull())
        new = _new_max(timed, "event_ts", prev)
        if new is not None:
            closes = F.col("_ws") <= new - size_us
            # nothing has passed the end of a window that stays open, so each of its readings counts
            still_open = in_windows(timed.where(micros("event_ts") > new - size_us)).where(~closes)
            partials.write(still_open.groupBy("car_id", "_ws").agg(F.sum("speed").alias("_s"), F.count("speed").alias("_n")),
                           batch_id)
            counted = in_windows(_with_carried_max(timed, "event_ts", prev)).where(
                closes & ascending_keep(F.col("_m"), from_micros(F.col("_ws") + size_us)))
            done = counted.select("car_id", "_ws", F.col("speed").alias("_s"), F.lit(1).cast("bigint").alias("_n"))
            if prev is not None:
                # what earlier batches hold of windows that were open before this
                # one; the range on _ws is pushed into the Parquet scan
                earlier = _read_batches(spark, partials, _PARTIAL_MEANS).where(
                    (F.col(BATCH) < batch_id) & closes & (F.col("_ws") > prev - size_us))
                done = done.unionByName(earlier.drop(BATCH))
            closed.write(_means(done, size_us), batch_id)
        carried.save(spark, batch_id, new)

    run_once_each(passages.select("seq", "arrival_ts", "car_id", "event_ts", "speed"), paths, "seq", write)
    return current_sliding_means(spark, paths, size_us)


def current_sliding_means(spark: SparkSession, paths: StreamPaths, size_us: int = 10 * SECOND_US) -> DataFrame:
    """Closed windows as appended, plus the still-open windows' current means."""
    schema = _means(spark.createDataFrame([], _PARTIAL_MEANS), size_us).schema
    emitted = BatchTable(paths.table("windows")).read(spark, schema)
    partials = _read_batches(spark, BatchTable(paths.table("partials")), _PARTIAL_MEANS).drop(BATCH)
    latest = CarriedMax(paths.table("max_event")).before(spark)
    if latest is not None:
        partials = partials.where(F.col("_ws") > latest - size_us)
    return emitted.unionByName(_means(partials, size_us))


# ---------------------------------------------------------------- extremes on processing time

def _extremes(partials: DataFrame, size_us: int) -> DataFrame:
    g = partials.groupBy("_ws").agg(F.sum("_n").alias("n_readings"), F.min("_slow").alias("_slow"),
                                    F.max("_fast").alias("_fast"))
    return g.select(from_micros(F.col("_ws")).alias("window_start"), from_micros(F.col("_ws") + size_us).alias("window_end"),
                    "n_readings", F.col("_slow.car_id").alias("slowest_car"), F.col("_slow.speed").alias("slowest_speed"),
                    F.col("_fast.car_id").alias("fastest_car"), F.col("_fast.speed").alias("fastest_speed"))


def window_speed_extremes_stream(spark: SparkSession, passages: DataFrame, paths: StreamPaths,
                                 size_us: int = 10 * SECOND_US) -> DataFrame:
    """Slowest and fastest car per processing-time window.

    A window is written once, in the batch whose arrivals pass its end.  A
    reading that is read only after that (files out of order) isn't lost: its
    window is written again and replaces the first result.  Returns the closed
    windows and those that are open when the input ends.
    """
    from eventlane.streaming.jobs import run_once_each

    carried, partials = CarriedMax(paths.table("max_arrival")), BatchTable(paths.table("partials"))
    closed = UpsertTable(paths.table("windows"), ["window_start"])
    reading = F.struct("speed", "arrival_ts", "seq", "car_id")

    def per_window(rows: DataFrame) -> DataFrame:
        start = F.floor(micros("arrival_ts") / F.lit(size_us)).cast("bigint") * size_us
        return rows.where(F.col("speed").isNotNull()).groupBy(start.alias("_ws")).agg(
            F.count(F.lit(1)).alias("_n"), F.min(reading).alias("_slow"), F.max(reading).alias("_fast"),
            F.max(micros("arrival_ts")).alias("_us"))

    schema = per_window(passages).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        partials.write(per_window(batch), batch_id)
        stored = _read_batches(spark, partials, schema).where(F.col(BATCH) <= batch_id)
        own = stored.where(F.col(BATCH) == batch_id)
        first, latest = own.agg(F.min("_ws"), F.max("_us")).first()
        prev = carried.before(spark, batch_id)
        if latest is None:
            carried.save(spark, batch_id, prev)
            return
        now = latest if prev is None else max(prev, latest)
        carried.save(spark, batch_id, now)
        due = stored.where(F.col("_ws").between(first if prev is None else min(first, prev - size_us), now - size_us))
        if prev is not None and first + size_us <= prev:  # some closed windows have changed
            changed = own.where(F.col("_ws") + size_us <= prev).select("_ws")
            due = due.where(F.col("_ws") + size_us > prev).unionByName(due.join(changed, "_ws", "left_semi"))
        elif prev is not None:
            due = due.where(F.col("_ws") + size_us > prev)
        closed.write(_extremes(due, size_us), batch_id)

    run_once_each(passages.select("seq", "arrival_ts", "car_id", "speed"), paths, "seq", write)
    still_open, latest = _read_batches(spark, partials, schema), carried.before(spark)
    if latest is not None:
        still_open = still_open.where(F.col("_ws") + size_us > latest)
    still_open = _extremes(still_open, size_us)
    return closed.read(spark, still_open.schema).unionByName(still_open)


# ---------------------------------------------------------------- refiring word count

_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("_ws", T.LongType()),
                        T.StructField("_n", T.LongType())])
EMISSIONS = T.StructType([T.StructField("word", T.StringType()), T.StructField("window_start", T.TimestampType()),
                          T.StructField("window_end", T.TimestampType()), T.StructField("emission", T.IntegerType()),
                          T.StructField("count", T.LongType())])
SIDE_ROWS = T.StructType([T.StructField("seq", T.LongType()), T.StructField("position", T.IntegerType()),
                          T.StructField("word", T.StringType()), T.StructField("ts", T.TimestampType()),
                          T.StructField("window_start", T.TimestampType())])


def late_refire_stream(spark: SparkSession, lines: DataFrame, paths: StreamPaths, size_us: int = 10 * SECOND_US,
                       delay_ms: int = 3000, lateness_ms: int = 3000, label: str = "fired",
                       bucket_us: int = 10 * SECOND_US) -> tuple[DataFrame, DataFrame]:
    """Tumbling word counts with bounded disorder and allowed lateness.

    Per micro-batch: each word is on_time, refire or side by the per-record
    watermark; a window fires (emission 0, its on-time count) in the batch
    where the watermark passes its last millisecond; every refire word emits
    the corrected count (emission k); side words go to their own table.
    Fired counts are also printed as ``label> word,start,end,emission,count``
    text lines.  Returns (emissions including windows not fired yet, side rows).
    """
    carried = CarriedMax(paths.table("max_event"))
    on_time = BatchTable(paths.table("on_time"))
    refired = BatchTable(paths.table("refired"))
    emitted = BatchTable(paths.table("emissions"))
    side = BatchTable(paths.table("side"))
    printed = paths.table("printed")
    fire_after_us = (delay_ms + 1) * 1000 - 1000   # window fires when max >= end + delay

    def window_cols(ws: str):
        return (from_micros(F.col(ws)).alias("window_start"), from_micros(F.col(ws) + size_us).alias("window_end"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            prev = carried.before(spark, batch_id)
            p = parse_timed_lines(batch).where(~F.col("malformed")).select("seq", "arrival_ts", "ts", "words")
            p = _with_carried_max(p, "ts", prev)
            p = p.withColumn("_ws", F.floor(micros("ts") / F.lit(size_us)).cast("bigint") * size_us)
            p = p.withColumn("status", lateness_status(F.col("_m"), from_micros(F.col("_ws") + size_us),
                                                       delay_ms, lateness_ms))
            words = p.select("seq", "arrival_ts", "ts", "_ws", "status",
                             F.posexplode("words").alias("_pos", "word")) \
                     .withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos").persist()
            on_time.write(words.where(F.col("status") == ON_TIME).groupBy("word", "_ws")
                          .agg(F.count(F.lit(1)).alias("_n")), batch_id)
            side.write(words.where(F.col("status") == SIDE)
                       .select("seq", "position", "word", "ts", from_micros(F.col("_ws")).alias("window_start")),
                       batch_id)
            late = words.where(F.col("status") == REFIRE)
            # windows this batch can fire (their fire time lies after the
            # previous maximum) or refire (they hold a refire word): only
            # those are read back, through a range filter on _ws
            in_range = F.lit(True)   # first batch: any window may fire
            if prev is not None:
                lowest = prev - size_us - fire_after_us
                late_low = late.agg(F.min("_ws")).first()[0]
                if late_low is not None:
                    lowest = min(lowest, late_low)
                in_range = F.col("_ws") >= lowest
            totals = (_read_batches(spark, on_time, _COUNTS).where((F.col(BATCH) <= batch_id) & in_range)
                      .groupBy("word", "_ws").agg(F.sum("_n").alias("_on")))
            earlier = (_read_batches(spark, refired, _COUNTS).where((F.col(BATCH) < batch_id) & in_range)
                       .groupBy("word", "_ws").agg(F.sum("_n").alias("_before")))
            late = keyed_prefix(late, ["word", "_ws"], ["arrival_ts", "seq", "position"],
                                [Prefix("_k", "count", "seq")], bucket_us=bucket_us)
            late = late.join(earlier, ["word", "_ws"], "left").join(totals, ["word", "_ws"], "left")
            k = F.coalesce(F.col("_before"), F.lit(0)) + F.col("_k")
            refire_rows = late.select("word", *window_cols("_ws"), k.cast("int").alias("emission"),
                                      (F.coalesce(F.col("_on"), F.lit(0)) + k).cast("bigint").alias("count"))
            refired.write(late.groupBy("word", "_ws").agg(F.count(F.lit(1)).alias("_n")), batch_id)
            new = _new_max(p, "ts", prev)
            carried.save(spark, batch_id, new)
            fired = totals.where(F.lit(False))
            if new is not None:
                fires = F.col("_ws") + size_us + fire_after_us
                fired = totals.where((fires <= new) & ((fires > prev) if prev is not None else F.lit(True)))
            first = fired.select("word", *window_cols("_ws"), F.lit(0).alias("emission"),
                                 F.col("_on").cast("bigint").alias("count"))
            out = first.unionByName(refire_rows).persist()
            emitted.write(out, batch_id)
            out.select(F.concat(F.lit(label + "> "), F.concat_ws(",", "word", "window_start", "window_end",
                                                                 "emission", "count")).alias("line")) \
               .write.mode("overwrite").option("lineSep", "\n").text(f"{printed}/{BATCH}={batch_id}")
            out.unpersist()
            words.unpersist()
        finally:
            batch.unpersist()

    run_available(lines.writeStream.foreachBatch(write), paths.checkpoint)
    return current_refire_counts(spark, paths, size_us, fire_after_us), side.read(spark, SIDE_ROWS)


def current_refire_counts(spark: SparkSession, paths: StreamPaths, size_us: int, fire_after_us: int) -> DataFrame:
    """Emitted counts plus emission 0 of windows that have not fired yet."""
    emitted = BatchTable(paths.table("emissions")).read(spark, EMISSIONS)
    counts = _read_batches(spark, BatchTable(paths.table("on_time")), _COUNTS)
    latest = CarriedMax(paths.table("max_event")).before(spark)
    if latest is not None:
        counts = counts.where(F.col("_ws") > latest - size_us - fire_after_us)
    totals = counts.groupBy("word", "_ws").agg(F.sum("_n").alias("_on"))
    pending = totals.select("word", from_micros(F.col("_ws")).alias("window_start"),
                             from_micros(F.col("_ws") + size_us).alias("window_end"),
                             F.lit(0).alias("emission"), F.col("_on").cast("bigint").alias("count"))
    return emitted.unionByName(pending)
