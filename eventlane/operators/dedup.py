"""Redelivered copies: rows that share a message id are one message."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_row_per(df: DataFrame, *ids: str) -> DataFrame:
    """Keep one row per message id.

    Copies are equal in every column, so which one survives does not matter.
    Rows meet by id before copies are looked for.  ``dropDuplicates`` would first
    sort every input split as a whole to remove the copies inside it, and a
    large file has large splits; copies are too few to make up for that.
    """
    same = Window.partitionBy(*ids).orderBy(*ids)
    return df.withColumn("_earlier_copy", F.lag(F.lit(True)).over(same)).where("_earlier_copy IS NULL").drop("_earlier_copy")
