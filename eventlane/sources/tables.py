"""Named Parquet tables in a folder, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of ``<folder>/<name>.parquet``.  Filters and projections
    applied afterwards are pushed into the scan by the optimizer."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a replayable file stream.

    ``<folder>/<name>.parquet`` may be one file of that name or a folder of part files (the stream
    picks up every new part).  The schema comes from the batch reader, so no
    inference runs on the stream.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # as a pattern, the path may stand for a file or a folder on any file system
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")
