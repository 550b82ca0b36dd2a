"""The city dimension file: ``id:name`` lines, in successive versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.functions.text import SIGNED_INT_PATTERN, parse_int


def parse_dimension_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add city_id, city_name and ``valid`` to dimension-file lines.

    A trailing carriage return is removed first, so LF and CRLF files read
    alike.  The id is the text before the first colon (a signed base-10 32-bit
    integer, no spaces); the name runs to the second colon or the end and must
    not be empty.
    """
    text = F.regexp_replace(F.col(line), r"\r\z", "")
    parts = F.split(text, ":", -1)
    city_id = parse_int(F.get(parts, 0), SIGNED_INT_PATTERN, "int")
    name = F.get(parts, 1)
    valid = (F.size(parts) >= 2) & city_id.isNotNull() & (F.length(name) > 0)
    return lines.select("*", F.when(valid, city_id).alias("city_id"),
                        F.when(valid, name).alias("city_name"),
                        F.coalesce(valid, F.lit(False)).alias("valid"))


def load_dimension_versions(files: DataFrame) -> DataFrame:
    """One row per (file_ts, city_id): the name of the last valid line with
    that id in the version (largest line_no)."""
    parsed = parse_dimension_lines(files).where("valid")
    return (parsed.groupBy("file_ts", "city_id")
                  .agg(F.max_by("city_name", "line_no").alias("city_name")))


def skipped_line_counts(files: DataFrame) -> DataFrame:
    """Per version, how many distinct lines were skipped as invalid."""
    parsed = parse_dimension_lines(files.dropDuplicates(["file_ts", "line_no"]))
    return parsed.groupBy("file_ts").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).cast("bigint").alias("n_skipped"))


def read_dimension_file(spark, path: str) -> DataFrame:
    """Read one dimension file (LF or CRLF) into (city_id, city_name).

    Each file is read whole and split into numbered lines, so "the later line
    wins" follows the file's own line order.
    """
    raw = spark.read.text(path, wholetext=True)
    lines = raw.select(F.posexplode(F.split(F.col("value"), "\n", -1)).alias("line_no", "line"))
    lines = lines.withColumn("file_ts", F.lit(None).cast("timestamp"))
    return load_dimension_versions(lines).drop("file_ts")
