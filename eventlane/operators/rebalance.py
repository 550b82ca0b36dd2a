"""Round-robin redistribution and the resulting partition sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance_counts(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over ``partitions`` partitions (``rebalance``)
    and count the rows that landed in each, as (partition, n)."""
    return (df.repartition(partitions)
              .groupBy(F.spark_partition_id().alias("partition"))
              .agg(F.count(F.lit(1)).alias("n")))
