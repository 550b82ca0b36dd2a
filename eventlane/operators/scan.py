"""Ordered scans per key that stay distributed when one key is huge.

A running total, a previous value or a watermark is a scan over the rows of a
key in some order.  ``Window.partitionBy(key).orderBy(...)`` puts a whole key
into one task, so a car holding a tenth of the traffic, or a global scan with
no key at all, would run on a single core.  Here the order's leading time
column is cut into fixed-width buckets:

1. inside each (key, bucket) a window computes the scan of that bucket alone;
2. the last row of every bucket carries the bucket's total; those rows form a
   small table with one row per (key, bucket), and a window over it gives
   what all earlier buckets of the key contribute;
3. a join on (key, bucket) combines the two.  Both sides come from the same
   shuffled and sorted rows, so the rows cross the network once.

The largest task holds one bucket of one key (its rate times the width), and
the summary table grows with the time span, not with the data volume.  A scan
without a key has a single summary for all rows; it is itself scanned in groups
of buckets, so that its buckets can be narrow, and it is added up before the rows
are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlane.functions.time import from_micros, micros

BUCKET = "_scan_bucket"
DEFAULT_BUCKET_US = 10 * 1_000_000
# Buckets whose summaries are scanned together where there is no key.
BUCKETS_PER_GROUP = 1000
# No time falls in these buckets: what a scan starts from, and rows without a time.
START_BUCKET, NO_TIME_BUCKET = -2**63, 1 - 2**63


@dataclass(frozen=True)
class Prefix:
    """One scan output: ``kind`` of ``column`` over the earlier rows of the key.

    kind is one of sum, count, min, max or last (the latest non-null value in
    scan order).  ``inclusive`` also takes the current row.
    """

    out: str
    kind: str
    column: str
    inclusive: bool = True


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _window_agg(kind: str, col: Column, spec) -> Column:
    if kind == "sum":
        return F.sum(col).over(spec)
    if kind == "count":
        return F.count(col).over(spec)
    if kind == "min":
        return F.min(col).over(spec)
    if kind == "max":
        return F.max(col).over(spec)
    if kind == "last":
        return F.last(col, ignorenulls=True).over(spec)
    raise ValueError(kind)


def _combine(kind: str, earlier: Column, within: Column) -> Column:
    if kind in ("sum", "count"):
        both_null = earlier.isNull() & within.isNull()
        total = F.coalesce(earlier, F.lit(0)) + F.coalesce(within, F.lit(0))
        return F.when(both_null, F.lit(0) if kind == "count" else F.lit(None)).otherwise(total)
    if kind == "min":
        return F.least(earlier, within)
    if kind == "max":
        return F.greatest(earlier, within)
    if kind == "last":
        return F.coalesce(within, earlier)
    raise ValueError(kind)


def _bucket(time_col: str, bucket_us: int) -> Column:
    return F.floor(micros(time_col) / F.lit(bucket_us)).cast("bigint")


def _bucketed(df: DataFrame, keys: list[str], time_col: str, bucket_us: int,
              distinct_on: str | None, no_time: int | None = None) -> DataFrame:
    """Rows hash-partitioned by (keys, bucket), optionally one row per id.

    The explicit repartition is the only shuffle of the rows: the in-bucket
    window, the bucket summary and the removal of copies (which share key and
    time, hence bucket) all run on it, and both branches of the final join
    reuse the same exchange.  Rows without a time get the bucket ``no_time``.
    """
    bucket = _bucket(time_col, bucket_us)
    d = df.withColumn(BUCKET, bucket if no_time is None else F.coalesce(bucket, F.lit(no_time)))
    d = d.repartition(*keys, BUCKET)
    if distinct_on is not None:
        d = d.dropDuplicates([*keys, BUCKET, distinct_on])
    return d


def _earlier(p: Prefix, by: str, *keys: str) -> Column:
    """The scan over the totals ``_b_*`` of the key's earlier buckets or groups."""
    frame = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return _window_agg("sum" if p.kind == "count" else p.kind, F.col(f"_b_{p.out}"), frame)


def _before_buckets(totals: DataFrame, keys: list[str], prefixes: Sequence[Prefix]) -> DataFrame:
    """Per (key, bucket), what the key's earlier buckets contribute, as ``_pre_*``."""
    return totals.select(*keys, BUCKET, *[_earlier(p, BUCKET, *keys).alias(f"_pre_{p.out}") for p in prefixes])


def _total(p: Prefix, order: Sequence[str]) -> Column:
    """The scan over all rows of a bucket or group, as an aggregate."""
    column = F.col(p.column)
    if p.kind == "last":
        return F.max_by(column, F.when(column.isNotNull(), F.struct(*order)))
    return {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[p.kind](column)


def _before_buckets_of_all(rows: DataFrame, order: Sequence[str], prefixes: Sequence[Prefix]) -> DataFrame:
    """The same for a scan without a key, over ``rows`` before their shuffle.

    Few of their columns matter here, so the shuffle of whole rows could not be
    shared.  Instead rows are added up by bucket and by group of buckets first.
    """
    rows = rows.withColumn("_group", F.floor(F.col(BUCKET) / F.lit(BUCKETS_PER_GROUP)))
    totals = [_total(p, order).alias(f"_b_{p.out}") for p in prefixes]
    inside = _before_buckets(rows.groupBy("_group", BUCKET).agg(*totals), ["_group"], prefixes)
    groups = rows.groupBy("_group").agg(*totals).select(
        "_group", *[_earlier(p, "_group").alias(f"_groups_{p.out}") for p in prefixes])
    return inside.join(groups, "_group").select(
        BUCKET, *[_combine(p.kind, F.col(f"_groups_{p.out}"), F.col(f"_pre_{p.out}")).alias(f"_pre_{p.out}") for p in prefixes])


def keyed_prefix(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 prefixes: Sequence[Prefix], bucket_us: int = DEFAULT_BUCKET_US,
                 ties: str = "rows", distinct_on: str | None = None, start: DataFrame | None = None) -> DataFrame:
    """Add one column per ``Prefix``: the scan over the key's rows in ``order``.

    ``order[0]`` must be a timestamp column; the rows of a key are scanned by
    ``order``.  With ``ties="range"`` rows equal in ``order`` share one result
    (SQL ``RANGE`` frame; ``order`` must then be that single column).  Key
    columns must not be null.  ``distinct_on`` names an id whose repeated
    rows are exact copies; they are dropped inside the scan's own shuffle.

    ``start`` lets a scan with keys go on from earlier rows that ``df`` doesn't hold:
    at most one row per key, with a column per ``Prefix`` that has the scan over them.
    It meets the bucket summaries, so the rows need no join and no shuffle for it.
    """
    keys = list(keys)
    order = list(order)
    d = _bucketed(df, keys, order[0], bucket_us, distinct_on, None if start is None else NO_TIME_BUCKET)
    inner = Window.partitionBy(*_cols(keys), F.col(BUCKET)).orderBy(*_cols(order))
    # 1. the scan inside each bucket, plus each prefix over the whole bucket so
    #    far (inclusive), whose value on a bucket's last row is the bucket total
    for p in prefixes:
        if ties == "range":
            frame = inner.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        else:
            frame = inner.rowsBetween(Window.unboundedPreceding, 0 if p.inclusive else -1)
        d = d.withColumn(f"_in_{p.out}", _window_agg(p.kind, F.col(p.column), frame))
        whole = inner.rowsBetween(Window.unboundedPreceding, 0)
        d = d.withColumn(f"_b_{p.out}", _window_agg(p.kind, F.col(p.column), whole))
    d = d.withColumn("_last_in_bucket", F.lead(F.lit(1)).over(inner).isNull())
    # 2. one summary row per bucket (its last row, read from the same sorted
    #    partitions) and the exclusive scan over the key's earlier buckets
    totals = d.where("_last_in_bucket")
    if start is not None:
        first = start.select(*keys, F.lit(START_BUCKET).alias(BUCKET), *[F.col(p.out).alias(f"_b_{p.out}") for p in prefixes])
        totals = totals.select(first.columns).unionByName(first)
    if keys:
        summary = _before_buckets(totals, keys, prefixes)
    else:
        rows = df.withColumn(BUCKET, _bucket(order[0], bucket_us)) if distinct_on is None else d
        summary = _before_buckets_of_all(rows, order, prefixes)
    if start is not None:
        summary = summary.where(F.col(BUCKET) != START_BUCKET)
    # 3. combine
    out = d.join(summary, [*keys, BUCKET], "left")
    for p in prefixes:
        out = out.withColumn(p.out, _combine(p.kind, F.col(f"_pre_{p.out}"), F.col(f"_in_{p.out}")))
    return out.drop(BUCKET, "_last_in_bucket", *[f"_in_{p.out}" for p in prefixes],
                    *[f"_b_{p.out}" for p in prefixes], *[f"_pre_{p.out}" for p in prefixes])


def next_value(df: DataFrame, keys: Sequence[str], time: str, number: str, value: str, out: str,
               bucket_us: int = DEFAULT_BUCKET_US, distinct_on: str | None = None) -> DataFrame:
    """Add ``out``, the ``value`` of the key's next row by (time, number), null for the last.

    This is the scan of ``keyed_prefix`` over mirrored times; ``number`` is an integer
    and ``value`` is never null.
    """
    mirrored = df.withColumns({"_back": from_micros(-micros(time)), "_back_number": F.bitwise_not(number)})
    scanned = keyed_prefix(mirrored, keys, ["_back", "_back_number"], [Prefix(out, "last", value, inclusive=False)],
                           bucket_us=bucket_us, distinct_on=distinct_on)
    return scanned.drop("_back", "_back_number")


def previous_two(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 out1: str, out2: str, bucket_us: int = DEFAULT_BUCKET_US,
                 distinct_on: str | None = None) -> DataFrame:
    """The ``value`` of the one and two rows before each row of its key.

    Same bucketed plan as ``keyed_prefix``: inside a bucket ``lag`` answers,
    and for the first rows of a bucket the last two rows of earlier buckets do.
    Every non-empty bucket holds at least one row, so the last two rows before
    a bucket lie in at most its two preceding non-empty buckets.
    """
    keys = list(keys)
    order = list(order)
    d = _bucketed(df, keys, order[0], bucket_us, distinct_on)
    inner = Window.partitionBy(*_cols(keys), F.col(BUCKET)).orderBy(*_cols(order))
    d = (d.withColumn("_rn", F.row_number().over(inner))
          .withColumn("_lag1", F.lag(value, 1).over(inner))
          .withColumn("_lag2", F.lag(value, 2).over(inner))
          .withColumn("_last_in_bucket", F.lead(F.lit(1)).over(inner).isNull()))
    summary = d.where("_last_in_bucket").select(
        *keys, BUCKET, F.struct(F.col(value).alias("v"), F.col("_lag1").alias("l1"),
                                F.col("_rn").alias("rn")).alias("_last"))
    outer = Window.partitionBy(*_cols(keys)).orderBy(F.col(BUCKET))
    summary = summary.select(
        *keys, BUCKET,
        F.lag("_last.v", 1).over(outer).alias("_q1"),
        F.when(F.lag("_last.rn", 1).over(outer) >= 2, F.lag("_last.l1", 1).over(outer))
         .otherwise(F.lag("_last.v", 2).over(outer)).alias("_q2"))
    out = d.join(summary, [*keys, BUCKET], "left")
    out = (out.withColumn(out1, F.when(F.col("_rn") >= 2, F.col("_lag1")).otherwise(F.col("_q1")))
              .withColumn(out2, F.when(F.col("_rn") >= 3, F.col("_lag2"))
                                 .when(F.col("_rn") == 2, F.col("_q1"))
                                 .otherwise(F.col("_q2"))))
    return out.drop(BUCKET, "_rn", "_lag1", "_lag2", "_q1", "_q2", "_last_in_bucket")


def last_different(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, reach_us: int, out: str,
                   bucket_us: int = 6 * DEFAULT_BUCKET_US, distinct_on: str | None = None) -> DataFrame:
    """Add ``out``, the last earlier row of the key (a struct of all columns)
    whose ``value`` differs, or null if it lies more than ``reach_us`` back.

    No row looks back further than ``reach_us``, so each bucket also receives
    the rows of that time before it and answers alone: the rows are shuffled
    once, and no key is ever in one task as a whole.  ``value`` is never null.
    """
    keys, order, bucket_us = list(keys), list(order), max(bucket_us, reach_us)
    columns, us = df.columns, micros(order[0])
    own = F.floor(us / F.lit(bucket_us)).cast("bigint")
    later = F.floor((us + reach_us) / F.lit(bucket_us)).cast("bigint")
    d = df.withColumn("_own", own).withColumn(BUCKET, F.explode(F.array_distinct(F.array(own, later))))
    d = d.repartition(*keys, BUCKET)
    if distinct_on is not None:
        d = d.dropDuplicates([*keys, BUCKET, distinct_on])
    inner = Window.partitionBy(*_cols(keys), F.col(BUCKET)).orderBy(*_cols(order))
    # where the value changes, the row before is the answer for the whole run of equal values
    before, row = F.lag(value).over(inner), F.struct(*_cols(columns))
    d = d.withColumn(out, F.when(before != F.col(value), F.lag(row).over(inner)))
    d = d.withColumn(out, F.last(out, ignorenulls=True).over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    near = us - micros(F.col(out)[order[0]]) <= reach_us
    return d.where(F.col("_own") == F.col(BUCKET)).select(*columns, F.when(near, F.col(out)).alias(out))
