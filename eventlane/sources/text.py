"""Plain text: line streams from a folder of arriving files, batch scans of
text files, and exporting a column of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every line of every file that arrives in ``folder`` as a streaming
    ``value`` column.  Files are read in parallel and replayed from the
    checkpoint after a restart."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of text files, one ``value`` row per LF-terminated line."""
    return spark.read.option("lineSep", "\n").text(path)


def export_lines(lines: DataFrame, column: str, path: str) -> None:
    """Write one column as UTF-8 text files, one line per row."""
    lines.select(column).write.option("lineSep", "\n").mode("errorifexists").text(path)
