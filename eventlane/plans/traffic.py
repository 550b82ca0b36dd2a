"""Road-traffic monitoring over car passages.

Input rows are sensor readings of a car passing a road channel: seq (message
id, arrival order with arrival_ts), log_partition, arrival_ts, channel_id,
car_id, event_ts and speed.  A redelivered message repeats its seq and is
counted once.  car_id is compared as exact text.

Every per-car scan (previous speed, running totals, moving minima) uses the
bucketed scan of ``eventlane.operators.scan``, so one car holding a large share
of the traffic is split over many tasks by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane.functions.time import (HOUR_US, MINUTE_US, SECOND_US, floor_time,
                                      format_in_zone, format_utc, from_micros, micros,
                                      utc_day, window_label)
from eventlane.functions.udaf import LONG_SUM, apply_aggregate
from eventlane.operators.dedup import one_row_per
from eventlane.operators.lateness import ascending_keep, lateness_status, with_max_before
from eventlane.operators.scan import Prefix, keyed_prefix, last_different, previous_two
from eventlane.operators.sessions import with_sessions
from eventlane.operators.windows import sliding_panes, tumble_start
from eventlane.sources.tables import read_table

ARRIVAL = ["arrival_ts", "seq"]
SCAN_BUCKET_US = 10 * SECOND_US


def distinct_readings(passages: DataFrame) -> DataFrame:
    """One row per seq: a redelivered message is an exact copy.

    Functions built on a per-car scan (alerts, running totals, the mean
    changelog, OVER windows) drop copies inside the scan's own shuffle and
    accept raw passages; the others expect input in this form."""
    return one_row_per(passages, "seq")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """car_passages of ``folder`` with redelivered copies removed."""
    return distinct_readings(read_table(spark, folder, "car_passages"))


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


# ---------------------------------------------------------------- alerts

def _alerts_with_channel(passages: DataFrame, threshold: int, bucket_us: int) -> DataFrame:
    r = _not_null(passages, "car_id", "speed").select("seq", "car_id", "arrival_ts", "speed", "channel_id")
    r = keyed_prefix(r, ["car_id"], ARRIVAL, [Prefix("previous_speed", "last", "speed", inclusive=False)],
                     bucket_us=bucket_us, distinct_on="seq")
    return with_alerts(r, threshold)


def with_alerts(r: DataFrame, threshold: int = 30) -> DataFrame:
    """Add ``alert`` and ``message`` to readings that carry their previous speed."""
    alert = (F.col("previous_speed").isNotNull() & (F.col("previous_speed") != 0)
             & (F.col("speed") - F.col("previous_speed") > threshold))
    message = F.when(alert, F.concat(F.lit("over speed: CarInfo("), F.col("car_id"), F.lit(","),
                                     F.col("speed").cast("string"), F.lit(")"))).otherwise(F.col("car_id"))
    return r.withColumn("alert", alert).withColumn("message", message)


def acceleration_alerts(passages: DataFrame, threshold: int = 30, bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """Per reading: previous speed of the same car (arrival order), whether the
    speed rose by more than ``threshold`` from a non-zero previous speed, and
    the rendered alert (``over speed: CarInfo(car,speed)``) or the car id."""
    return _alerts_with_channel(passages, threshold, bucket_us).select(
        "seq", "car_id", "arrival_ts", "speed", "previous_speed", "alert", "message")


def alert_counts_per_channel_hour(passages: DataFrame, threshold: int = 30,
                                  bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """Alerts per road channel and UTC hour of arrival, with distinct cars."""
    alerts = _alerts_with_channel(passages, threshold, bucket_us).where("alert")
    return (alerts.withColumn("hour_start", floor_time("arrival_ts", HOUR_US))
                  .groupBy("channel_id", "hour_start")
                  .agg(F.count(F.lit(1)).alias("n_alerts"), F.countDistinct("car_id").alias("n_cars")))


# ---------------------------------------------------------------- running state per car

def running_speed_total(passages: DataFrame, bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """Per reading, the car's sum of speeds so far in arrival order."""
    r = _not_null(passages, "car_id", "speed").select("seq", "car_id", "arrival_ts", "speed")
    r = keyed_prefix(r, ["car_id"], ARRIVAL, [Prefix("total_speed", "sum", "speed")], bucket_us=bucket_us,
                     distinct_on="seq")
    return r.select("seq", "car_id", "speed", "total_speed")


def mean_speed_by_car(passages: DataFrame) -> DataFrame:
    """Final per-car reading count and mean speed (double)."""
    r = _not_null(passages, "car_id", "speed")
    return r.groupBy("car_id").agg(F.count(F.lit(1)).alias("n_readings"),
                                   F.avg("speed").alias("avg_speed"))


def udaf_speed_sum(passages: DataFrame) -> DataFrame:
    """Per-car sum of speeds through the user-defined aggregate ``LONG_SUM``
    (create / accumulate / merge / result), combined map-side."""
    return apply_aggregate(passages, "car_id", "speed", LONG_SUM, "total_speed")


def _changes(passages: DataFrame, bucket_us: int) -> DataFrame:
    """mean_changes() of every reading."""
    r = _not_null(passages, "car_id", "speed").select("seq", "car_id", "arrival_ts", "speed")
    r = keyed_prefix(r, ["car_id"], ARRIVAL,
                     [Prefix("_s_prev", "sum", "speed", inclusive=False), Prefix("_k", "count", "speed")],
                     bucket_us=bucket_us, distinct_on="seq")
    return mean_changes(r)


def mean_changes(r: DataFrame) -> DataFrame:
    """Whether each reading changes its car's exact mean, and the means before
    and after; ``_s_prev`` is the sum of the car's earlier speeds and ``_k`` the
    number of its readings up to this one.

    The mean moves from S/(k-1) to (S+x)/k; it is unchanged exactly when
    x * (k-1) == S, which compares integers instead of rounded doubles.
    """
    s_prev = F.coalesce(F.col("_s_prev"), F.lit(0))
    k = F.col("_k")
    return r.select(
        "seq", "car_id", "arrival_ts",
        (k == 1).alias("_first"),
        ((k == 1) | (F.col("speed") * (k - 1) != s_prev)).alias("_changed"),
        F.when(k > 1, s_prev.cast("double") / (k - 1)).alias("_old_mean"),
        ((s_prev + F.col("speed")).cast("double") / k).alias("_new_mean"))


def mean_speed_changelog(passages: DataFrame, bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """Retract changelog of the per-car mean: a changed mean emits a retraction
    of the old row and an addition of the new one; an unchanged mean emits
    nothing; a car's first reading emits one addition."""
    return changelog_rows(_changes(passages, bucket_us))


def changelog_rows(changes: DataFrame) -> DataFrame:
    """Retractions and additions from mean_changes()."""
    rows = F.when(F.col("_first"), F.array(F.struct(F.lit(True).alias("is_add"), F.col("_new_mean").alias("avg_speed")))) \
            .otherwise(F.array(F.struct(F.lit(False).alias("is_add"), F.col("_old_mean").alias("avg_speed")),
                               F.struct(F.lit(True).alias("is_add"), F.col("_new_mean").alias("avg_speed"))))
    return changes.where("_changed").select("seq", "car_id", F.inline(rows))


def mean_speed_upserts(passages: DataFrame, bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """The additions of the changelog: each car's successive means, numbered."""
    adds = _changes(passages, bucket_us).where("_changed").select(
        "seq", "car_id", "arrival_ts", F.col("_new_mean").alias("avg_speed"))
    adds = keyed_prefix(adds, ["car_id"], ARRIVAL, [Prefix("version", "count", "seq")], bucket_us=bucket_us)
    return adds.select("seq", "car_id", F.col("version").cast("bigint").alias("version"), "avg_speed")


# ---------------------------------------------------------------- OVER windows

def over_running_sum_min(passages: DataFrame, bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """Sum and minimum of the car's speeds over readings with event time up to
    this one's (RANGE frame: equal times share a result)."""
    r = _not_null(passages, "car_id", "event_ts", "speed").select("seq", "car_id", "event_ts", "speed")
    r = keyed_prefix(r, ["car_id"], ["event_ts"],
                     [Prefix("sum_speed", "sum", "speed"), Prefix("min_speed", "min", "speed")],
                     bucket_us=bucket_us, ties="range", distinct_on="seq")
    return r.select("seq", "car_id", "event_ts", "speed", "sum_speed", "min_speed")


def over_last_three_rows(passages: DataFrame, bucket_us: int = SCAN_BUCKET_US) -> DataFrame:
    """Sum and minimum over this reading and up to two before it (arrival order)."""
    r = _not_null(passages, "car_id", "speed").select("seq", "car_id", "arrival_ts", "speed")
    r = previous_two(r, ["car_id"], ARRIVAL, "speed", "_p1", "_p2", bucket_us=bucket_us, distinct_on="seq")
    return r.select(
        "seq", "car_id", "speed",
        (F.col("speed") + F.coalesce(F.col("_p1"), F.lit(0)) + F.coalesce(F.col("_p2"), F.lit(0))).alias("sum_speed"),
        F.least("speed", "_p1", "_p2").alias("min_speed"),
        (F.lit(1) + F.col("_p1").isNotNull().cast("int") + F.col("_p2").isNotNull().cast("int")).alias("n_rows"))


# ---------------------------------------------------------------- time windows

def sliding_mean_speed_event(passages: DataFrame, size_us: int = 10 * SECOND_US,
                             slide_us: int = 5 * SECOND_US) -> DataFrame:
    """Integer (truncated) mean speed per car over sliding event-time windows."""
    r = _not_null(passages, "car_id", "event_ts", "speed")
    return _sliding_integer_mean(r, "event_ts", size_us, slide_us)


def _sliding_integer_mean(r: DataFrame, ts: str, size_us: int, slide_us: int) -> DataFrame:
    w = sliding_panes(r, ["car_id"], ts, size_us, slide_us, {"_s": F.sum("speed"), "_n": F.count("speed")})
    end = from_micros(micros("window_start") + size_us)
    return w.select("car_id", "window_start", end.alias("window_end"),
                    from_micros(micros("window_start") + size_us - 1000).alias("rowtime"),
                    F.expr("_s div _n").alias("avg_speed"))


def sliding_mean_speed_processing(passages: DataFrame, size_us: int = 5 * MINUTE_US,
                                  slide_us: int = 5 * SECOND_US) -> DataFrame:
    """Double mean speed per car over sliding arrival-time windows, labelled."""
    r = _not_null(passages, "car_id", "speed")
    w = sliding_panes(r, ["car_id"], "arrival_ts", size_us, slide_us, {"_s": F.sum("speed"), "_n": F.count("speed")})
    w = w.withColumn("_day", utc_day("window_start"))
    end = from_micros(micros("window_start") + size_us)
    return w.select("car_id", "window_start", end.alias("window_end"),
                    F.col("_n").alias("n_readings"),
                    (F.col("_s").cast("double") / F.col("_n")).alias("avg_speed"),
                    window_label(F.col("window_start"), end, F.col("_day")).alias("window_label"))


def window_speed_ranking(passages: DataFrame, size_us: int = 10 * SECOND_US,
                         bucket_us: int = SECOND_US) -> DataFrame:
    """1-based rank of each reading by speed within its arrival-time window,
    ties by arrival order.

    rank = (readings of the window with a lower speed) + (position among the
    window's readings of the same speed).  The first term comes from a
    per-window speed histogram, the second from a bucketed count scan, so a
    busy window is never sorted in one task.
    """
    r = _not_null(passages, "speed").select("seq", "car_id", "arrival_ts", "speed") \
        .withColumn("window_start", tumble_start("arrival_ts", size_us))
    hist = r.groupBy("window_start", "speed").agg(F.count(F.lit(1)).alias("_n"))
    below = hist.select("window_start", "speed", F.coalesce(
        F.sum("_n").over(Window.partitionBy("window_start").orderBy("speed")
                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_below"))
    r = keyed_prefix(r, ["window_start", "speed"], ARRIVAL, [Prefix("_pos", "count", "seq")], bucket_us=bucket_us)
    return r.join(below, ["window_start", "speed"]).select(
        "seq", "window_start", "car_id", "speed", (F.col("_below") + F.col("_pos")).cast("int").alias("speed_rank"))


def window_speed_extremes(passages: DataFrame, size_us: int = 10 * SECOND_US) -> DataFrame:
    """Slowest (earliest on ties) and fastest (latest on ties) car per window."""
    r = _not_null(passages, "speed")
    order = F.struct("speed", "arrival_ts", "seq")
    return (r.withColumn("window_start", tumble_start("arrival_ts", size_us))
             .groupBy("window_start")
             .agg(F.count(F.lit(1)).alias("n_readings"),
                  F.min_by("car_id", order).alias("slowest_car"), F.min("speed").alias("slowest_speed"),
                  F.max_by("car_id", order).alias("fastest_car"), F.max("speed").alias("fastest_speed"))
             .select("window_start", from_micros(micros("window_start") + size_us).alias("window_end"),
                     "n_readings", "slowest_car", "slowest_speed", "fastest_car", "fastest_speed"))


def channel_traffic_summary(passages: DataFrame, size_us: int = 5 * MINUTE_US) -> DataFrame:
    """Readings, distinct cars, mean and top speed per channel and event-time window."""
    r = _not_null(passages, "event_ts").withColumn("window_start", tumble_start("event_ts", size_us))
    return (r.groupBy("channel_id", "window_start")
             .agg(F.count(F.lit(1)).alias("n_readings"), F.countDistinct("car_id").alias("n_cars"),
                  F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"))
             .select("channel_id", "window_start",
                     from_micros(micros("window_start") + size_us).alias("window_end"),
                     "n_readings", "n_cars", "avg_speed", "max_speed"))


def distinct_cars_per_channel_approx(passages: DataFrame, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimate of distinct cars per channel and event-time hour,
    with the exact number of readings.

    ``rsd=0.015`` selects 2^13 registers (standard error about 1.15%), so a 5%
    error is over four standard errors away.  The sketch is a fixed-size partial
    aggregate, so a busy channel costs no more memory than a quiet one.
    """
    r = _not_null(passages, "event_ts", "car_id").withColumn("hour_start", floor_time("event_ts", HOUR_US))
    return r.groupBy("channel_id", "hour_start").agg(
        F.approx_count_distinct("car_id", rsd).alias("approx_cars"),
        F.count(F.lit(1)).alias("n_readings"))


def speed_quantiles_per_channel_approx(passages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile speed per channel (greenwald-khanna
    sketch, rank error at most n / accuracy); values are speeds that occur."""
    r = _not_null(passages, "speed")
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    return (r.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n_readings"), q.alias("_q"))
             .select("channel_id", "n_readings", F.col("_q")[0].alias("p50_speed"),
                     F.col("_q")[1].alias("p95_speed")))


def car_journey_sessions(passages: DataFrame, gap_us: int = 10 * MINUTE_US,
                         bucket_us: int = 10 * MINUTE_US) -> DataFrame:
    """Per car, event-time sessions split by gaps over ``gap_us``."""
    r = _not_null(passages, "car_id", "event_ts").select("car_id", "event_ts", "channel_id", "speed")
    s = with_sessions(r, ["car_id"], "event_ts", gap_us, bucket_us)
    return s.groupBy("car_id", "session_start").agg(
        F.max("session_end").alias("session_end"), F.count(F.lit(1)).alias("n_readings"),
        F.countDistinct("channel_id").alias("n_channels"), F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"))


# ---------------------------------------------------------------- from channel to channel

def plate_conflicts(passages: DataFrame, limit_us: int = 10 * SECOND_US) -> DataFrame:
    """Readings of a car at most ``limit_us`` after the same plate was read at
    another channel, with that other reading: plates that may be cloned."""
    r = _not_null(passages, "car_id", "event_ts").select("seq", "car_id", "channel_id", "event_ts", "arrival_ts")
    r = last_different(r, ["car_id"], ["event_ts", *ARRIVAL], "channel_id", limit_us, "_other", distinct_on="seq")
    return r.where(F.col("_other").isNotNull()).select(
        "seq", "car_id", "channel_id", "event_ts", F.col("_other.seq").alias("other_seq"),
        F.col("_other.channel_id").alias("other_channel"), F.col("_other.event_ts").alias("other_event_ts"))


def channel_link_travel_times(passages: DataFrame, gap_us: int = 10 * MINUTE_US,
                              bucket_us: int = 10 * MINUTE_US) -> DataFrame:
    """Trips, cars, mean and median travel time per hour for each pair of
    channels that a car passes one after the other within ``gap_us``.

    Each car's first trip of a link and hour is marked, so that trips and cars add up
    together by link and travel time.  The median is read from the running count over
    a link's few different times, so no link's trips are ever gathered or sorted.
    """
    r = _not_null(passages, "car_id", "event_ts").select(
        "seq", "car_id", "event_ts", "arrival_ts", F.struct("channel_id", "event_ts").alias("here"))
    r = keyed_prefix(r, ["car_id"], ["event_ts", *ARRIVAL], [Prefix("_from", "last", "here", inclusive=False)],
                     bucket_us=bucket_us, distinct_on="seq")
    link = ["from_channel", "to_channel", "hour_start"]
    trips = r.select("car_id", F.col("_from.channel_id").alias("from_channel"), F.col("here.channel_id").alias("to_channel"),
                     floor_time(F.col("_from.event_ts"), HOUR_US).alias("hour_start"),
                     (micros("event_ts") - micros(F.col("_from.event_ts"))).alias("_us"))
    trips = trips.where((F.col("from_channel") != F.col("to_channel")) & (F.col("_us") <= gap_us))
    own = Window.partitionBy(*link, "car_id").orderBy("car_id")
    trips = trips.withColumn("_first", F.lag(F.lit(True)).over(own).isNull())
    times = trips.groupBy(*link, "_us").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_first").alias("_cars"))
    by_time = Window.partitionBy(*link).orderBy("_us")
    times = times.withColumns({
        "_all": F.sum("_n").over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "_up_to": F.sum("_n").over(by_time.rowsBetween(Window.unboundedPreceding, 0))})
    return times.groupBy(*link).agg(
        F.sum("_n").alias("n_trips"), F.sum("_cars").alias("n_cars"),
        (F.sum(F.col("_us") * F.col("_n")) / F.sum("_n") / SECOND_US).alias("avg_seconds"),
        (F.min(F.when(2 * F.col("_up_to") >= F.col("_all"), F.col("_us"))) / SECOND_US).alias("median_seconds"))


def traffic_jams(passages: DataFrame, percent: int = 70, size_us: int = 5 * MINUTE_US) -> DataFrame:
    """Runs of two or more neighbouring windows in which a channel's mean speed
    lies below ``percent`` of its usual one.

    Readings shrink to one row per channel and window first.  Means are compared as
    fractions of whole numbers, so that rounding decides nothing.
    """
    r = _not_null(passages, "event_ts").withColumn("jam_start", tumble_start("event_ts", size_us))
    windows = r.groupBy("channel_id", "jam_start").agg(F.count(F.lit(1)).alias("n_readings"), F.sum("speed").alias("_s"), F.count("speed").alias("_n"))
    whole, exact = Window.partitionBy("channel_id"), lambda c: c.cast("decimal(19,0)")
    windows = windows.withColumns({"_all_s": F.sum("_s").over(whole), "_all_n": F.sum("_n").over(whole)})
    slow = windows.where(exact(F.col("_s") * 100) * exact(F.col("_all_n")) < exact(F.col("_all_s") * percent) * exact(F.col("_n")))
    number = (micros("jam_start") / size_us).cast("bigint")
    runs = slow.withColumn("_run", number - F.row_number().over(whole.orderBy("jam_start")))
    jams = runs.groupBy("channel_id", "_run").agg(
        F.min("jam_start").alias("jam_start"), from_micros(F.max(micros("jam_start")) + size_us).alias("jam_end"), F.sum("n_readings").alias("n_readings"),
        (F.sum("_s") / F.sum("_n")).alias("avg_speed"), F.max(F.col("_all_s") / F.col("_all_n")).alias("usual_speed"), F.count(F.lit(1)).alias("_windows"))
    return jams.where("_windows >= 2").drop("_run", "_windows")


# ---------------------------------------------------------------- trajectories

def car_trajectory(passages: DataFrame, bucket_us: int = 10 * MINUTE_US) -> DataFrame:
    """Each car's channels ordered by event time (ties by arrival), every one
    followed by a tab, with the reading count and first / last event time.

    Pieces of the path are built per (car, event-time bucket) and only those
    pieces are concatenated per car, so no task sorts a whole car's history.
    """
    r = _not_null(passages, "car_id", "event_ts").select("car_id", "event_ts", "arrival_ts", "seq", "channel_id")
    r = r.withColumn("_b", F.floor(micros("event_ts") / F.lit(bucket_us)).cast("bigint"))
    pieces = r.groupBy("car_id", "_b").agg(
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("event_ts", "arrival_ts", "seq", "channel_id"))),
            lambda x: F.concat(x["channel_id"], F.lit("\t"))), "").alias("_piece"),
        F.count(F.lit(1)).alias("_n"), F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"))
    whole = pieces.groupBy("car_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_b", "_piece"))),
                                 lambda x: x["_piece"]), "").alias("path"),
        F.sum("_n").alias("n_readings"), F.min("_first").alias("first_event_ts"),
        F.max("_last").alias("last_event_ts"))
    return whole


# ---------------------------------------------------------------- rendering

def local_time_shift(passages: DataFrame, zone: str = "Asia/Shanghai") -> DataFrame:
    """Event time as UTC text and as wall-clock text in ``zone``."""
    return passages.select("seq", "event_ts", format_utc("event_ts").alias("utc_time"),
                           format_in_zone("event_ts", zone).alias("local_time"))


def passage_messages_text(passages: DataFrame) -> DataFrame:
    """``channel,car,yyyy-MM-dd HH:mm:ss,speed`` per passage; a null field is
    written as empty text so every value has exactly three commas."""
    fields = [F.coalesce(F.col("channel_id"), F.lit("")), F.coalesce(F.col("car_id"), F.lit("")),
              F.coalesce(format_utc("event_ts"), F.lit("")), F.coalesce(F.col("speed").cast("string"), F.lit(""))]
    return passages.select("seq", F.concat_ws(",", *fields).alias("value"))


# ---------------------------------------------------------------- lateness

def late_passage_classification(passages: DataFrame, size_us: int = 10 * SECOND_US, delay_ms: int = 3000,
                                lateness_ms: int = 3000) -> DataFrame:
    """on_time / refire / side per reading for tumbling event-time windows,
    with a watermark that advances after every reading in arrival order."""
    r = _not_null(passages, "event_ts").select("seq", "car_id", "arrival_ts", "event_ts")
    r = with_max_before(r, ARRIVAL, "event_ts", "_m")
    r = r.withColumn("window_start", tumble_start("event_ts", size_us))
    end = from_micros(micros("window_start") + size_us)
    return r.select("seq", "car_id", "event_ts", "window_start",
                    lateness_status(F.col("_m"), end, delay_ms, lateness_ms).alias("status"))


def sliding_mean_speed_watermarked(passages: DataFrame, size_us: int = 10 * SECOND_US,
                                   slide_us: int = 5 * SECOND_US) -> DataFrame:
    """The sliding integer mean under an ascending watermark: a reading counts
    in a window only while no earlier-arriving reading (of any car) has
    reached that window's end.  This is the exact, batch-independent result of
    running the job on the passage stream."""
    timed = _not_null(passages, "event_ts").select("seq", "car_id", "arrival_ts", "event_ts", "speed")
    timed = with_max_before(timed, ARRIVAL, "event_ts", "_m")
    r = _not_null(timed, "car_id", "speed")
    per_window = size_us // slide_us
    last_start = F.floor(micros("event_ts") / F.lit(slide_us)).cast("bigint") * slide_us
    r = r.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(per_window - 1)))) \
         .withColumn("_ws", last_start - F.col("_k") * slide_us)
    r = r.where(ascending_keep(F.col("_m"), from_micros(F.col("_ws") + size_us)))
    g = r.groupBy("car_id", "_ws").agg(F.sum("speed").alias("_s"), F.count("speed").alias("_n"))
    return g.select("car_id", from_micros(F.col("_ws")).alias("window_start"),
                    from_micros(F.col("_ws") + size_us).alias("window_end"),
                    from_micros(F.col("_ws") + size_us - 1000).alias("rowtime"),
                    F.expr("_s div _n").alias("avg_speed"))


# ---------------------------------------------------------------- data quality

def channel_data_quality(raw_passages: DataFrame, glitch_kmh: int = 250, late_after_s: int = 3) -> DataFrame:
    """Per road channel and UTC hour of arrival, how clean the sensor feed is.

    n_messages counts rows as delivered, n_copies the redelivered ones (rows
    minus distinct seq; copies share channel and arrival, hence the group);
    then readings without car_id, event_ts or speed, sensor faults (speed -1),
    glitches (speed above ``glitch_kmh``) and readings whose event time lies
    more than ``late_after_s`` seconds before their arrival.  Counts other
    than n_messages and n_copies are over distinct readings.
    """
    hour = floor_time("arrival_ts", HOUR_US)
    # one shuffle of the rows: copies meet by seq inside their channel and hour
    r = raw_passages.groupBy("channel_id", hour.alias("hour_start"), "seq").agg(
        F.count(F.lit(1)).alias("_n"), *(F.first(c).alias(c) for c in ("car_id", "event_ts", "speed", "arrival_ts")))
    late = micros("arrival_ts") - micros("event_ts") > late_after_s * SECOND_US
    return r.groupBy("channel_id", "hour_start").agg(
        F.sum("_n").alias("n_messages"), (F.sum("_n") - F.count(F.lit(1))).alias("n_copies"),
        F.count(F.when(F.col("car_id").isNull(), 1)).alias("n_no_car"),
        F.count(F.when(F.col("event_ts").isNull(), 1)).alias("n_no_event_time"),
        F.count(F.when(F.col("speed").isNull(), 1)).alias("n_no_speed"),
        F.count(F.when(F.col("speed") == -1, 1)).alias("n_faults"),
        F.count(F.when(F.col("speed") > glitch_kmh, 1)).alias("n_glitches"),
        F.count(F.when(late, 1)).alias("n_late"))


# ---------------------------------------------------------------- redistribution

def rebalance_counts(passages: DataFrame, min_speed: int = 10, partitions: int = 12) -> DataFrame:
    """Readings faster than ``min_speed`` spread round-robin over
    ``partitions`` partitions after the filter, with the count per partition:
    a check that a filter which empties some input splits leaves no task
    idle downstream."""
    from eventlane.operators.rebalance import rebalance_counts as spread

    return spread(passages.where(F.col("speed") > min_speed), partitions)


# ---------------------------------------------------------------- jobs over the tables

def channel_data_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return channel_data_quality(read_table(spark, folder, "car_passages"))


def rebalance_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return rebalance_counts(readings(spark, folder))


def late_passage_classification_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_passage_classification(readings(spark, folder))


def sliding_mean_speed_watermarked_job(spark: SparkSession, folder: str) -> DataFrame:
    return sliding_mean_speed_watermarked(readings(spark, folder))


def passage_messages_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return passage_messages_text(readings(spark, folder))


def acceleration_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return acceleration_alerts(read_table(spark, folder, "car_passages"))


def alert_counts_per_channel_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    return alert_counts_per_channel_hour(read_table(spark, folder, "car_passages"))


def running_speed_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return running_speed_total(read_table(spark, folder, "car_passages"))


def mean_speed_by_car_job(spark: SparkSession, folder: str) -> DataFrame:
    return mean_speed_by_car(readings(spark, folder))


def udaf_speed_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    return udaf_speed_sum(readings(spark, folder))


def mean_speed_changelog_job(spark: SparkSession, folder: str) -> DataFrame:
    return mean_speed_changelog(read_table(spark, folder, "car_passages"))


def mean_speed_upserts_job(spark: SparkSession, folder: str) -> DataFrame:
    return mean_speed_upserts(read_table(spark, folder, "car_passages"))


def over_running_sum_min_job(spark: SparkSession, folder: str) -> DataFrame:
    return over_running_sum_min(read_table(spark, folder, "car_passages"))


def over_last_three_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return over_last_three_rows(read_table(spark, folder, "car_passages"))


def sliding_mean_speed_event_job(spark: SparkSession, folder: str) -> DataFrame:
    return sliding_mean_speed_event(readings(spark, folder))


def sliding_mean_speed_processing_job(spark: SparkSession, folder: str) -> DataFrame:
    return sliding_mean_speed_processing(readings(spark, folder))


def window_speed_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return window_speed_ranking(readings(spark, folder))


def window_speed_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    return window_speed_extremes(readings(spark, folder))


def channel_traffic_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return channel_traffic_summary(readings(spark, folder))


def distinct_cars_per_channel_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_cars_per_channel_approx(readings(spark, folder))


def speed_quantiles_per_channel_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return speed_quantiles_per_channel_approx(readings(spark, folder))


def car_journey_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return car_journey_sessions(readings(spark, folder))


def car_trajectory_job(spark: SparkSession, folder: str) -> DataFrame:
    return car_trajectory(readings(spark, folder))


def local_time_shift_job(spark: SparkSession, folder: str) -> DataFrame:
    return local_time_shift(readings(spark, folder))


def plate_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return plate_conflicts(read_table(spark, folder, "car_passages"))


def channel_link_travel_times_job(spark: SparkSession, folder: str) -> DataFrame:
    return channel_link_travel_times(read_table(spark, folder, "car_passages"))


def traffic_jams_job(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_jams(readings(spark, folder))
