"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.config import new_scratch_dir


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is
    named by its smallest node.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest node it knows, until only stars are left.  Only minima are
    gathered by node, never lists of neighbours; rounds are cut by written tables.
    """
    spark, folder, turn = edges.sparkSession, new_scratch_dir(edges.sparkSession, "components"), 0
    distinct = lambda e: e.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    distinct(edges).write.parquet(f"{folder}/0")
    before = None
    while True:
        now = spark.read.parquet(f"{folder}/{turn}")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = distinct(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a")
        distinct(small.select("b", "m").toDF("a", "b").unionByName(smallest.toDF("a", "b"))).write.parquet(f"{folder}/{turn + 1}")
        turn += 1
