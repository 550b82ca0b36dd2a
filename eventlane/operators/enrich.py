"""Dimension lookups: static, reloaded on a schedule, and streamed updates."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.operators.scan import Prefix, keyed_prefix

def lookup_static(facts: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, value: str,
                  out: str, default: str) -> DataFrame:
    """Left lookup of ``value`` by key in a dimension loaded once; ``default`` on
    a miss.  ``dim`` has one row per key.

    Spark measures the dimension in bytes as the job runs: below
    ``spark.sql.autoBroadcastJoinThreshold`` it is sent to every task, above it
    both sides are shuffled and busy keys split."""
    d = dim.select(F.col(dim_key).alias("_dim_key"), F.col(value).alias("_dim_value"))
    joined = facts.join(d, F.col(fact_key) == F.col("_dim_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_dim_value"), F.lit(default))).drop("_dim_key", "_dim_value")


def lookup_latest_version(facts: DataFrame, fact_key: str, fact_time: str,
                          versions: DataFrame, dim_key: str, version_time: str,
                          value: str, out: str, default: str) -> DataFrame:
    """Attach to each fact the value of the newest dimension version at or
    before its time that holds the key; ``default`` when none does.

    Versions are merged without deletes: a key missing from a later version
    keeps its earlier value.  The dimension is grouped to one row per key
    carrying its history as a sorted array, so a fact meets one row whatever the
    number of versions.  How the two are joined is decided as in lookup_static().
    """
    history = versions.groupBy(F.col(dim_key).alias("_dim_key")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(version_time).alias("t"), F.col(value).alias("v"))))
         .alias("_hist"))
    joined = facts.join(history, F.col(fact_key) == F.col("_dim_key"), "left")
    seen = F.filter(F.coalesce(F.col("_hist"), F.array().cast(history.schema["_hist"].dataType)),
                    lambda h: h["t"] <= F.col(fact_time))
    found = F.when(F.size(seen) > 0, F.element_at(seen, -1)["v"])
    return joined.withColumn(out, F.coalesce(found, F.lit(default))).drop("_hist", "_dim_key")


def asof_latest_update(facts: DataFrame, updates: DataFrame, key: str, order: Sequence[str],
                       value: str, out: str, default: str, bucket_us: int) -> DataFrame:
    """Streamed-dimension enrichment: for each fact, the value of the latest
    update with the same key that came before it in ``order``.

    Facts and updates are unioned, updates first on ties (``_kind`` 0 before
    1), and a bucketed "last non-null" scan per key carries the newest value
    forward.  Neither side is broadcast, since the update stream grows with
    the traffic, and a hot key is split by time bucket.
    """
    order = list(order)
    both = (updates.select(key, *order, F.lit(0).alias("_kind"), F.col(value).alias("_upd"))
            .unionByName(facts.select(key, *order, F.lit(1).alias("_kind"),
                                      F.lit(None).cast("string").alias("_upd"),
                                      *[c for c in facts.columns if c not in (key, *order)]),
                         allowMissingColumns=True))
    order_cols = [order[0], "_kind", *order[1:]]
    scanned = keyed_prefix(both, [key], order_cols, [Prefix("_latest", "last", "_upd", inclusive=True)],
                           bucket_us=bucket_us)
    return (scanned.where(F.col("_kind") == 1)
                   .withColumn(out, F.coalesce(F.col("_latest"), F.lit(default)))
                   .drop("_kind", "_upd", "_latest"))
