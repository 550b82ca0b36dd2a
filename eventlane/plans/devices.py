"""Device readings: each message carries a JSON array of measurement objects.

``device_messages`` (msg_id, arrival_ts, device, time, data).  The array is
parsed once per message (see ``eventlane.functions.json_arrays``); exploding,
filtering and aggregating stay in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql import types as T
from pyspark.sql.functions import udtf

from eventlane.functions.json_arrays import parse_array_text, parse_json_array
from eventlane.functions.text import DECIMAL_PATTERN
from eventlane.functions.time import HOUR_US, floor_time
from eventlane.sources.tables import read_table


def _elements(messages: DataFrame, counts: Observation | str | None = None) -> DataFrame:
    p = messages.select("msg_id", "device", "time", parse_json_array("data").alias("_p"))
    if counts is not None:
        p = p.observe(counts, F.count_if(~F.col("_p.valid")).alias("invalid"))
    return p.where(F.col("_p.valid")).select(
        "msg_id", "device", "time", F.posexplode("_p.elements").alias("_pos", "_el"))


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Messages whose data is null, not JSON, or not a JSON array."""
    p = messages.select("msg_id", "data", parse_json_array("data").alias("_p"))
    return p.where(~F.col("_p.valid")).select("msg_id", "data")


def device_readings_flatten(messages: DataFrame, counts: Observation | str | None = None) -> DataFrame:
    """One row per array element: the object's last key (document order) and
    its value as text; empty objects and non-objects give nulls.  ``counts``
    observes the number of ``invalid`` messages as the result is computed."""
    e = _elements(messages, counts)
    last = F.when(F.size("_el") > 0, F.element_at("_el", -1))
    return e.select("msg_id", (F.col("_pos") + 1).cast("int").alias("position"), "device", "time",
                    last["key"].alias("type"), last["value"].alias("value"))


def device_readings_all_keys(messages: DataFrame) -> DataFrame:
    """One row per key of every object element, keys in document order."""
    e = _elements(messages)
    k = e.select("msg_id", "_pos", "device", "time", F.posexplode("_el").alias("_kpos", "_kv"))
    return k.select("msg_id", (F.col("_pos") + 1).cast("int").alias("position"),
                    (F.col("_kpos") + 1).cast("int").alias("key_position"), "device", "time",
                    F.col("_kv.key").alias("type"), F.col("_kv.value").alias("value"))


def device_reading_stats(readings: DataFrame) -> DataFrame:
    """Per device and type: readings, numeric readings and their mean."""
    r = readings.where(F.col("type").isNotNull())
    numeric = F.col("value").rlike(DECIMAL_PATTERN)
    return r.groupBy("device", "type").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(numeric, 1)).alias("n_numeric"),
        F.avg(F.when(numeric, F.col("value").cast("double"))).alias("avg_value"))


def device_hourly_series(messages: DataFrame) -> DataFrame:
    """Hourly means of every device's numeric measurements by hour of arrival,
    without gaps: an hour without readings carries the last mean forward.

    Readings shrink to one row per hour before gaps are looked for, and each such
    row fills the hours up to the next.
    """
    readings = device_readings_flatten(messages.withColumn("time", floor_time("arrival_ts", HOUR_US)))
    numeric = readings.where(F.col("type").isNotNull() & F.col("value").rlike(DECIMAL_PATTERN))
    hours = numeric.groupBy("device", "type", F.col("time").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col("value").cast("double")).alias("avg_value"))
    hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("_hour").over(Window.partitionBy("device", "type").orderBy("_hour"))
    filled = hours.withColumn("_last", F.coalesce(following - hour, F.col("_hour"))).withColumn(
        "hour_start", F.explode(F.sequence("_hour", "_last", hour)))
    n = F.when(F.col("hour_start") == F.col("_hour"), F.col("_n")).otherwise(F.lit(0))
    return filled.select("device", "type", "hour_start", n.cast("bigint").alias("n_readings"), "avg_value")


@udtf(returnType=T.StructType([T.StructField("position", T.IntegerType()), T.StructField("type", T.StringType()),
                               T.StructField("value", T.StringType())]))
class DeviceReadings:
    """Table function: one (position, type, value) row per element of a JSON
    array, as ``device_readings_flatten`` computes it natively."""

    def eval(self, data: str):
        valid, elements = parse_array_text(data)
        if not valid:
            return
        for i, pairs in enumerate(elements, start=1):
            last = pairs[-1] if pairs else None
            yield i, None if last is None else last["key"], None if last is None else last["value"]


def device_readings_udtf(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """The flattening through the registered table function and a LATERAL join."""
    spark.udtf.register("device_readings", DeviceReadings)
    messages.createOrReplaceTempView("device_messages_udtf")
    return spark.sql("SELECT m.msg_id, r.position, m.device, m.time, r.type, r.value "
                     "FROM device_messages_udtf m, LATERAL device_readings(m.data) r")


# ---------------------------------------------------------------- jobs

def device_readings_flatten_job(spark: SparkSession, folder: str,
                                counts: Observation | str = "device_readings_flatten") -> DataFrame:
    return device_readings_flatten(read_table(spark, folder, "device_messages"), counts)


def device_readings_all_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return device_readings_all_keys(read_table(spark, folder, "device_messages"))


def device_reading_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return device_reading_stats(device_readings_flatten(read_table(spark, folder, "device_messages")))


def device_hourly_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return device_hourly_series(read_table(spark, folder, "device_messages"))
