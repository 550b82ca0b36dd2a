"""City-name enrichment of a stream of city ids.

``city_files`` holds successive versions of the dimension file ``id:name``
(file_ts, line_no, line); ``city_lookups`` the ids to enrich (seq,
arrival_ts, city_ref); ``city_updates`` a stream of ``key:name`` updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlane.config import new_scratch_dir
from eventlane.functions.text import SIGNED_INT_PATTERN, parse_int
from eventlane.functions.time import SECOND_US
from eventlane.operators.enrich import asof_latest_update, lookup_latest_version, lookup_static
from eventlane.operators.scan import Prefix, keyed_prefix, next_value
from eventlane.sources.dimension import load_dimension_versions, skipped_line_counts
from eventlane.sources.tables import read_table

MISSING = "Not found"
MISSING_STREAMED = "Not found!"


def dimension_versions(files: DataFrame) -> DataFrame:
    """(file_ts, city_id, city_name), the last valid line of an id winning."""
    return load_dimension_versions(files)


def dimension_skips(files: DataFrame) -> DataFrame:
    """Lines skipped as invalid, per version."""
    return skipped_line_counts(files)


def earliest_dimension(files: DataFrame) -> DataFrame:
    """The version with the smallest file_ts, as (city_id, city_name)."""
    first = files.agg(F.min("file_ts").alias("file_ts"))
    return load_dimension_versions(files).join(F.broadcast(first), "file_ts").drop("file_ts")


def parsed_lookups(lookups: DataFrame) -> DataFrame:
    """Lookups with city_id parsed strictly (sign and leading zeros allowed,
    no spaces, 32-bit); malformed refs get a null id."""
    return lookups.withColumn("city_id", parse_int("city_ref", SIGNED_INT_PATTERN, "int"))


def malformed_lookups(lookups: DataFrame) -> DataFrame:
    return parsed_lookups(lookups).where(F.col("city_id").isNull()).select("seq", "arrival_ts", "city_ref")


def city_lookup_static(lookups: DataFrame, files: DataFrame, counts: Observation | str | None = None) -> DataFrame:
    """City names from the earliest dimension file.  ``counts`` observes the
    number of ``malformed`` lookups as the result is computed."""
    facts = parsed_lookups(lookups).select("seq", "city_id")
    if counts is not None:
        facts = facts.observe(counts, F.count_if(F.col("city_id").isNull()).alias("malformed"))
    facts = facts.where(F.col("city_id").isNotNull())
    out = lookup_static(facts, "city_id", earliest_dimension(files), "city_id", "city_name", "city_name", MISSING)
    return out.select("seq", "city_id", "city_name")


def city_lookup_refreshing(lookups: DataFrame, files: DataFrame) -> DataFrame:
    """Each lookup sees every version written at or before its arrival,
    merged in order without deletes."""
    facts = parsed_lookups(lookups).where(F.col("city_id").isNotNull())
    out = lookup_latest_version(facts, "city_id", "arrival_ts", load_dimension_versions(files),
                                "city_id", "file_ts", "city_name", "city_name", MISSING)
    return out.select("seq", "city_id", "city_name")


def parsed_updates(updates: DataFrame) -> DataFrame:
    """``key:name`` updates; keys are exact text, lines without a colon or
    with an empty name are ignored."""
    parts = F.split(F.col("line"), ":", -1)
    return (updates.select("seq", "arrival_ts", F.get(parts, 0).alias("city_ref"), F.get(parts, 1).alias("city_name"))
                   .where((F.size(parts) >= 2) & (F.length("city_name") > 0)))


def city_lookup_stream(lookups: DataFrame, updates: DataFrame, bucket_us: int = 10 * SECOND_US) -> DataFrame:
    """As-of enrichment on arrival order (updates before facts on equal
    arrival time, then seq): each fact gets the latest earlier update of its
    key."""
    out = asof_latest_update(lookups.select("seq", "arrival_ts", "city_ref"), parsed_updates(updates),
                             "city_ref", ["arrival_ts", "seq"], "city_name", "city_name", MISSING_STREAMED,
                             bucket_us=bucket_us)
    return out.select("seq", "city_ref", "city_name")


def name_periods(updates: DataFrame, bucket_us: int = 600 * SECOND_US) -> DataFrame:
    """When each key had which name: one row per change of name among parsed
    updates.  An update that repeats the current name starts no period."""
    named = keyed_prefix(updates, ["city_ref"], ["arrival_ts", "seq"], [Prefix("_before", "last", "city_name", inclusive=False)],
                         bucket_us=bucket_us, distinct_on="seq")
    changes = named.where(~F.col("city_name").eqNullSafe(F.col("_before")))
    return next_value(changes, ["city_ref"], "arrival_ts", "seq", "arrival_ts", "valid_to", bucket_us).select(
        "seq", F.col("city_ref").alias("city_key"), "city_name", F.col("arrival_ts").alias("valid_from"), "valid_to")


# ---------------------------------------------------------------- jobs

def dimension_file_load_job(spark: SparkSession, folder: str, skipped: str | None = None) -> DataFrame:
    """All versions of the dimension.  The number of lines skipped in each is
    written to the folder ``skipped``, or to a new one of the job's own."""
    files = read_table(spark, folder, "city_files")
    dimension_skips(files).write.parquet(skipped or new_scratch_dir(spark, "dimension_skips"))
    return dimension_versions(files)


def city_lookup_static_job(spark: SparkSession, folder: str,
                           counts: Observation | str = "city_lookup_static") -> DataFrame:
    return city_lookup_static(read_table(spark, folder, "city_lookups"), read_table(spark, folder, "city_files"), counts)


def city_lookup_refreshing_job(spark: SparkSession, folder: str) -> DataFrame:
    return city_lookup_refreshing(read_table(spark, folder, "city_lookups"), read_table(spark, folder, "city_files"))


def city_lookup_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return city_lookup_stream(read_table(spark, folder, "city_lookups"), read_table(spark, folder, "city_updates"))
