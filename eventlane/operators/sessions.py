"""Gap-based sessions per key, computed without putting a whole key in one task.

Rows of a key are cut into fixed-width time buckets.  Inside a bucket a window
finds the local runs (sub-sessions) of rows closer than the gap.  A table with
one row per sub-session, whose size is bounded by the time span over the gap,
then merges runs across bucket borders.  A join attaches each row to its
session.  A new session starts where the distance to the previous row is
greater than the gap, so rows exactly one gap apart stay together.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.functions.time import from_micros, micros

_B = "_sess_bucket"
_SUB = "_sess_sub"


def _local_runs(df: DataFrame, keys: list[str], ts: str, gap_us: int, bucket_us: int) -> DataFrame:
    d = df.withColumn("_sess_us", micros(ts)).withColumn(
        _B, F.floor(F.col("_sess_us") / F.lit(bucket_us)).cast("bigint"))
    inner = Window.partitionBy(*keys, _B).orderBy("_sess_us")
    starts = F.lag("_sess_us").over(inner)
    d = d.withColumn("_sess_new", F.when(starts.isNull() | (F.col("_sess_us") > starts + gap_us), 1).otherwise(0))
    return d.withColumn(_SUB, F.sum("_sess_new").over(inner.rowsBetween(Window.unboundedPreceding, 0)))


def _merge_runs(runs: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """Sub-session table -> (keys, bucket, sub, session_start_us, session_last_us)."""
    ordered = Window.partitionBy(*keys).orderBy("_first", _B, _SUB)
    prev_last = F.max("_last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    merged = runs.withColumn(
        "_new", F.when(prev_last.isNull() | (F.col("_first") > prev_last + gap_us), 1).otherwise(0))
    merged = merged.withColumn("_sess_no", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy(*keys, "_sess_no")
    return (merged.withColumn("_start_us", F.min("_first").over(whole))
                  .withColumn("_end_us", F.max("_last").over(whole)))


def session_summary(df: DataFrame, keys: Sequence[str], ts: str, gap_us: int,
                    bucket_us: int, extra_aggs=()) -> tuple[DataFrame, DataFrame]:
    """Return (rows with bucket/sub columns, sub-session table with session bounds).

    ``extra_aggs`` are aggregate columns computed per sub-session (for example
    a count) that callers can sum per session without touching the rows again.
    """
    keys = list(keys)
    rows = _local_runs(df, keys, ts, gap_us, bucket_us)
    runs = rows.groupBy(*keys, _B, _SUB).agg(
        F.min("_sess_us").alias("_first"), F.max("_sess_us").alias("_last"), *extra_aggs)
    return rows, _merge_runs(runs, keys, gap_us)


def with_sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_us: int,
                  bucket_us: int = 60 * 1_000_000) -> DataFrame:
    """Add ``session_start`` (first time of the session) and ``session_end``
    (last time plus the gap) to every row.  Rows with a null time are dropped."""
    keys = list(keys)
    rows, runs = session_summary(df.where(F.col(ts).isNotNull()), keys, ts, gap_us, bucket_us)
    # one row per (key, bucket) holding its sub-sessions' bounds in order, so
    # the join key is exactly the rows' own partitioning and only this small
    # side moves; sub-session numbers are 1, 2, ... within a bucket
    bounds = runs.groupBy(*keys, _B).agg(F.array_sort(F.collect_list(
        F.struct(F.col(_SUB).alias("sub"), F.col("_start_us").alias("s"), F.col("_end_us").alias("e"))))
        .alias("_bounds"))
    joined = rows.join(bounds, [*keys, _B], "inner")
    mine = F.element_at(F.col("_bounds"), F.col(_SUB).cast("int"))
    return (joined.withColumn("session_start", from_micros(mine["s"]))
                  .withColumn("session_end", from_micros(mine["e"] + gap_us))
                  .drop(_B, _SUB, "_sess_us", "_sess_new", "_bounds"))


def with_global_sessions(df: DataFrame, ts: str, gap_us: int, cell_us: int = 1_000_000) -> DataFrame:
    """``with_sessions`` for rows that have no key.

    Time is cut into cells no wider than the gap.  The rows of a cell then
    belong to one session, so its first and last time are all that matters:
    no task sorts rows, and the scan over cells grows with the time span only.
    """
    if cell_us > gap_us:
        raise ValueError("a cell must not be wider than the gap")
    rows = df.where(F.col(ts).isNotNull()).withColumn(_B, F.floor(micros(ts) / F.lit(cell_us)).cast("bigint"))
    cells = rows.groupBy(_B).agg(F.min(micros(ts)).alias("_first"), F.max(micros(ts)).alias("_last"))
    onwards, back = Window.orderBy(_B), Window.orderBy(F.col(_B).desc())
    joined_before = F.col("_first") - F.lag("_last").over(onwards) <= gap_us
    joined_after = F.lead("_first").over(onwards) - F.col("_last") <= gap_us
    cells = cells.select(_B, F.when(~F.coalesce(joined_before, F.lit(False)), F.col("_first")).alias("_start"),
                         F.when(~F.coalesce(joined_after, F.lit(False)), F.col("_last")).alias("_end"))
    cells = cells.select(_B, from_micros(F.last("_start", ignorenulls=True).over(onwards)).alias("session_start"),
                         from_micros(F.last("_end", ignorenulls=True).over(back) + gap_us).alias("session_end"))
    return rows.join(cells, _B).drop(_B)


def session_totals(df: DataFrame, keys: Sequence[str], ts: str, gap_us: int,
                   bucket_us: int = 60 * 1_000_000) -> DataFrame:
    """One row per key and session: session_start, session_end, rowtime
    (end minus 1 ms) and total, the number of rows.  Built from the
    sub-session table alone, so rows are never joined back."""
    keys = list(keys)
    _, runs = session_summary(df.where(F.col(ts).isNotNull()), keys, ts, gap_us, bucket_us,
                              extra_aggs=[F.count(F.lit(1)).alias("_n")])
    out = runs.groupBy(*keys, "_start_us").agg(F.max("_end_us").alias("_end_us"), F.sum("_n").alias("total"))
    return out.select(*keys,
                      from_micros(F.col("_start_us")).alias("session_start"),
                      from_micros(F.col("_end_us") + gap_us).alias("session_end"),
                      from_micros(F.col("_end_us") + gap_us - 1000).alias("rowtime"),
                      F.col("total").cast("bigint").alias("total"))
