"""Message topics: parse raw text values into typed records, quarantining the rest.

A message whose value does not parse is never dropped silently: every parser
returns the rows with a ``reason`` column, null for good messages, so the
caller splits them into a clean table and a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.functions.text import SIGNED_INT_PATTERN, parse_int
from eventlane.functions.time import parse_utc_datetime


def _when_chain(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, reason in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def parse_passage_values(df: DataFrame, value: str = "value", delimiter: str = ",") -> DataFrame:
    """``channel,car,yyyy-MM-dd HH:mm:ss,speed`` -> channel_id, car_id, event_ts,
    speed plus ``reason``.  Fields are not trimmed; extra fields are ignored."""
    fields = F.split(F.col(value), _regex_literal(delimiter), -1)
    ts = parse_utc_datetime(F.get(fields, 2))
    speed = parse_int(F.get(fields, 3), SIGNED_INT_PATTERN, "bigint")
    reason = _when_chain([
        (F.size(fields) < 4, "too few fields"),
        (ts.isNull(), "bad event time"),
        (speed.isNull(), "bad speed"),
    ])
    return df.select("*",
                     F.get(fields, 0).alias("channel_id"),
                     F.get(fields, 1).alias("car_id"),
                     ts.alias("event_ts"),
                     speed.alias("speed"),
                     reason.alias("reason"))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in text)


# A field of a CSV value: a double-quoted text with doubled quotes inside, or
# plain text.  Nothing in it is tried twice, so long fields need no deep stack.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def csv_fields(value) -> Column:
    """Split a CSV line into unquoted fields; null when the quoting is broken."""
    value = F.col(value) if isinstance(value, str) else value
    line = F.concat(F.lit(","), value)  # every field then begins with a comma
    pieces = F.regexp_extract_all(line, F.lit(f",({_CSV_FIELD})"), 1)
    unquoted = F.transform(pieces, lambda p: F.when(
        p.startswith('"'), F.regexp_replace(F.substring(p, 2, F.length(p) - 2), '""', '"')).otherwise(p))
    return F.when(line.rlike(rf"\A(?:,{_CSV_FIELD})++\z"), unquoted)


def parse_behavior_values(df: DataFrame, value: str = "value") -> DataFrame:
    """CSV ``user_id,item_id,behavior`` -> typed columns plus ``reason``.

    Exactly three fields; user_id and item_id are base-10 integers or empty
    (empty gives null); behavior is kept as given after unquoting."""
    fields = csv_fields(value)
    user = F.get(fields, 0)
    item = F.get(fields, 1)
    user_id = parse_int(user, SIGNED_INT_PATTERN, "bigint")
    item_id = parse_int(item, SIGNED_INT_PATTERN, "bigint")
    reason = _when_chain([
        (fields.isNull(), "bad quoting"),
        (F.size(fields) != 3, "wrong field count"),
        ((user != "") & user_id.isNull(), "bad user_id"),
        ((item != "") & item_id.isNull(), "bad item_id"),
    ])
    return df.select("*",
                     user_id.alias("user_id"),
                     item_id.alias("item_id"),
                     F.get(fields, 2).alias("behavior"),
                     reason.alias("reason"))


def kafka_value_strings(df: DataFrame) -> DataFrame:
    """Kafka source rows (binary key/value plus metadata) with string key and value."""
    return df.withColumn("key", F.col("key").cast("string")).withColumn("value", F.col("value").cast("string"))


def read_kafka_stream(spark, bootstrap_servers: str, topic: str, starting_offsets: str = "latest", **options):
    """Subscribe to a Kafka topic as a stream (needs the spark-sql-kafka package)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_value_strings(reader.load())
