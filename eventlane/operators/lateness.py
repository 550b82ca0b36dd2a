"""Watermarks advanced after every record, and the lateness status they imply.

A watermark that moves per record makes results independent of how a stream
was cut into batches.  ``max_before`` is the largest event time among rows
that arrived earlier (a scan over arrival order with no key, bucketed by
arrival time so it runs on every core), and the rules below turn it into a
status per row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.functions.time import micros
from eventlane.operators.scan import Prefix, keyed_prefix

ON_TIME = "on_time"
REFIRE = "refire"
SIDE = "side"

# One task sorts the rows of all keys that arrive in this time.
ARRIVAL_BUCKET_US = 100_000


def with_max_before(df: DataFrame, order: Sequence[str], ts: str, out: str) -> DataFrame:
    """Add ``out``: the largest non-null ``ts`` among rows strictly earlier in ``order``."""
    return keyed_prefix(df, [], order, [Prefix(out, "max", ts, inclusive=False)], bucket_us=ARRIVAL_BUCKET_US)


def lateness_status(max_before: Column, window_end: Column, delay_ms: int, lateness_ms: int) -> Column:
    """Status of a row for an event-time window ending at ``window_end``.

    The watermark before the row is ``max_before - delay - 1 ms`` (null before
    the first row).  A window fires when the watermark reaches ``end - 1 ms``
    and is dropped ``lateness_ms`` later: on_time while it has not fired,
    refire while it is still kept, side after that.
    """
    wm = micros(max_before) - (delay_ms + 1) * 1000
    last = micros(window_end) - 1000
    return (F.when(max_before.isNull() | (wm < last), F.lit(ON_TIME))
             .when(wm < last + lateness_ms * 1000, F.lit(REFIRE))
             .otherwise(F.lit(SIDE)))


def ascending_keep(max_before: Column, window_end: Column) -> Column:
    """Ascending-timestamp watermark: a row counts unless an earlier row
    already reached its window's end."""
    return max_before.isNull() | (max_before < window_end)
