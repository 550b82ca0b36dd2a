"""Message topics: the raw passage feed, the user-behavior topic and
publishing passages as text messages.

``passage_messages`` (msg_offset, log_partition, arrival_ts, value) and
``behavior_messages`` (log_offset, log_partition, msg_ts, value) are message
logs; a redelivered message repeats its offset and is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane.config import new_scratch_dir
from eventlane.functions.time import HOUR_US, MINUTE_US, from_micros, micros
from eventlane.operators.dedup import one_row_per
from eventlane.operators.scan import Prefix, keyed_prefix, next_value
from eventlane.operators.windows import sliding_panes, tumble_start
from eventlane.sources.tables import read_table
from eventlane.sources.topics import parse_behavior_values, parse_passage_values

PASSAGE_COLUMNS = ["msg_offset", "log_partition", "arrival_ts", "channel_id", "car_id", "event_ts", "speed"]
BEHAVIOR_COLUMNS = ["event_time", "log_partition", "log_offset", "user_id", "item_id", "behavior"]


def parsed_passages(messages: DataFrame, delimiter: str = ",") -> DataFrame:
    """One row per message offset with the parsed fields and a ``reason``
    (null for a valid message)."""
    return parse_passage_values(one_row_per(messages, "msg_offset"), "value", delimiter)


def clean_passages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*PASSAGE_COLUMNS)


def quarantined(parsed: DataFrame, offset: str) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(offset, "value", "reason")


def passage_feed(messages: DataFrame, delimiter: str = ",") -> DataFrame:
    """Typed passages of the valid messages."""
    return clean_passages(parsed_passages(messages, delimiter))


def labelled(messages: DataFrame, label: str = "msg") -> DataFrame:
    """``label> value`` of every row, with its offset."""
    return messages.select("msg_offset", F.concat(F.lit(label + "> "), F.col("value")).alias("line"))


def labelled_lines(messages: DataFrame, label: str = "msg") -> DataFrame:
    """``label> value`` per message offset."""
    return labelled(one_row_per(messages, "msg_offset"), label)


def parsed_behavior(messages: DataFrame) -> DataFrame:
    return parse_behavior_values(one_row_per(messages, "log_offset"), "value")


def typed_behavior(parsed: DataFrame) -> DataFrame:
    """The valid messages among parsed ones, as typed rows."""
    return parsed.where(F.col("reason").isNull()).select(
        F.col("msg_ts").alias("event_time"), F.col("log_partition").cast("bigint").alias("log_partition"),
        F.col("log_offset").cast("bigint").alias("log_offset"), "user_id", "item_id", "behavior")


def behavior_table(spark: SparkSession, messages: DataFrame, view: str = "user_behavior") -> DataFrame:
    """Declare the behavior topic as a typed view and read it with SQL.

    The view holds the valid messages; malformed ones are kept out (see
    ``quarantined``).  Message time, partition and offset come from the log,
    user_id, item_id and behavior from the CSV value.
    """
    typed_behavior(parsed_behavior(messages)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT {', '.join(BEHAVIOR_COLUMNS)} FROM {view}")


def behavior_window_counts(table: DataFrame, size_us: int = MINUTE_US) -> DataFrame:
    """Messages and distinct users per normalised behavior and window."""
    t = _normalised(table).withColumn("window_start", tumble_start("event_time", size_us))
    g = t.groupBy("behavior", "window_start").agg(F.count(F.lit(1)).alias("n_messages"),
                                                  F.countDistinct("user_id").alias("n_users"))
    return g.select("behavior", "window_start", from_micros(micros("window_start") + size_us).alias("window_end"),
                    "n_messages", "n_users")


def _normalised(table: DataFrame) -> DataFrame:
    return table.withColumn("behavior", F.lower(F.trim("behavior")))


def hot_items_per_window(table: DataFrame, n: int = 10, size_us: int = HOUR_US, slide_us: int = 5 * MINUTE_US) -> DataFrame:
    """The ``n`` most viewed items of each sliding window, ties by item id.

    Views are counted per item and slide before anything is copied to the
    windows, and every task keeps the best ``n`` of a window before the ranking.
    """
    views = _normalised(table).where((F.col("behavior") == "view") & F.col("item_id").isNotNull())
    counts = sliding_panes(views, ["item_id"], "event_time", size_us, slide_us, {"n_views": F.count(F.lit(1))})
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("n_views"), "item_id"))
    return counts.withColumn("item_rank", rank).where(F.col("item_rank") <= n).select(
        "window_start", from_micros(micros("window_start") + size_us).alias("window_end"), "item_rank", "item_id", "n_views")


def item_purchase_funnel(table: DataFrame) -> DataFrame:
    """Per viewed item, the users who viewed it and those who put it in the
    cart or bought it after their first view.

    A user's first view and last other steps decide, so one aggregate per user and
    item is enough, and redelivered copies need not be removed first.
    """
    at = F.struct("event_time", "log_offset")
    steps = _normalised(table).where("user_id IS NOT NULL AND item_id IS NOT NULL AND behavior IN ('view', 'cart', 'buy')")
    steps = steps.groupBy("item_id", "user_id").agg(
        F.min(F.when(F.col("behavior") == "view", at)).alias("viewed"),
        *(F.max(F.when(F.col("behavior") == step, at)).alias(step) for step in ("cart", "buy")))
    funnel = steps.where(F.col("viewed").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_viewers"),
        F.count_if(F.col("cart") > F.col("viewed")).alias("n_carted"), F.count_if(F.col("buy") > F.col("viewed")).alias("n_buyers"))
    return funnel.withColumn("buy_rate", F.col("n_buyers") / F.col("n_viewers"))


def cart_steps(table: DataFrame) -> DataFrame:
    """Messages that put an item in a user's cart or buy it, with a flag ``in_cart`` for the former."""
    steps = _normalised(table).where("user_id IS NOT NULL AND item_id IS NOT NULL AND behavior IN ('cart', 'buy')")
    return steps.select("log_offset", "user_id", "item_id", "event_time", (F.col("behavior") == "cart").alias("in_cart"))


def abandoned_carts(steps: DataFrame, wait_us: int = HOUR_US, bucket_us: int = 10 * MINUTE_US) -> DataFrame:
    """The cart messages that neither a purchase nor another cart message of the
    same user and item follows within ``wait_us``, with the time when that is certain."""
    steps = next_value(steps, ["user_id", "item_id"], "event_time", "log_offset", "event_time", "_next", bucket_us, distinct_on="log_offset")
    due = from_micros(micros("event_time") + wait_us)
    return steps.where(F.col("in_cart") & (F.col("_next").isNull() | (F.col("_next") > due))).select(
        "log_offset", "user_id", "item_id", F.col("event_time").alias("cart_time"), due.alias("due_time"))


def next_viewed_items(table: DataFrame, n: int = 10, gap_us: int = 30 * MINUTE_US, bucket_us: int = 10 * MINUTE_US) -> DataFrame:
    """For each item, the ``n`` items that most users view next within ``gap_us``, ties by item id.

    Each view's predecessor comes from the bucketed scan, so a busy user is spread
    over many tasks, and redelivered copies are dropped in the same shuffle.
    """
    views = _normalised(table).where("behavior = 'view' AND user_id IS NOT NULL AND item_id IS NOT NULL").select(
        "user_id", "log_offset", "event_time", F.struct("item_id", "event_time").alias("here"))
    views = keyed_prefix(views, ["user_id"], ["event_time", "log_offset"], [Prefix("_from", "last", "here", inclusive=False)],
                         bucket_us=bucket_us, distinct_on="log_offset")
    steps = views.where((F.col("_from.item_id") != F.col("here.item_id")) & (micros("event_time") - micros(F.col("_from.event_time")) <= gap_us))
    pairs = steps.select(F.col("_from.item_id").alias("item_id"), F.col("here.item_id").alias("next_item_id"), "user_id").distinct()
    users = pairs.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("n_users"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("n_users"), "next_item_id"))
    return users.withColumn("item_rank", rank).where(F.col("item_rank") <= n).select("item_id", "item_rank", "next_item_id", "n_users")


# ---------------------------------------------------------------- jobs

def passage_feed_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return passage_feed(read_table(spark, folder, "passage_messages"))


def labelled_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_lines(read_table(spark, folder, "passage_messages"))


def behavior_topic_table_job(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """The typed topic.  Malformed messages (log_offset, value, reason) are
    written to the folder ``quarantine``, or to a new one of the job's own."""
    messages = read_table(spark, folder, "behavior_messages")
    bad = quarantined(parse_behavior_values(messages.select("log_offset", "value"), "value"), "log_offset")
    one_row_per(bad, "log_offset").write.parquet(quarantine or new_scratch_dir(spark, "behavior_quarantine"))
    return behavior_table(spark, messages)


def behavior_window_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return behavior_window_counts(behavior_table(spark, read_table(spark, folder, "behavior_messages")))


def hot_items_per_window_job(spark: SparkSession, folder: str) -> DataFrame:
    return hot_items_per_window(behavior_table(spark, read_table(spark, folder, "behavior_messages")))


def item_purchase_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_purchase_funnel(typed_behavior(parse_behavior_values(read_table(spark, folder, "behavior_messages"))))


def next_viewed_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return next_viewed_items(typed_behavior(parse_behavior_values(read_table(spark, folder, "behavior_messages"))))
