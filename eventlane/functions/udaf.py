"""User-defined aggregates with create, accumulate, merge and result steps.

The steps of an aggregate are written in NumPy and work on the accumulators of
many keys at once, so that no Python call is made per key.  Every input
partition folds its rows into accumulators, a chunk of rows at a time; only these
are shuffled, and each partition merges them in the order of their keys.  A key
that holds a third of all rows sends one accumulator per chunk across the
network, and no task holds more than a chunk in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Rows that are folded together.
CHUNK_ROWS = 200_000


@dataclass(frozen=True)
class Aggregate:
    """Steps of a user-defined aggregate over one numeric column.

    create(n) -> accs, an array of ``n`` fresh accumulators;
    accumulate(accs, at, values) folds ``values[i]`` into ``accs[at[i]]``;
    merge(accs, at, parts) does so with accumulators ``parts[i]``;
    result(accs) -> one value per accumulator.  ``acc_type`` is the Spark SQL type
    accumulators are shipped as.
    """

    create: Callable[[int], np.ndarray]
    accumulate: Callable[[np.ndarray, np.ndarray, np.ndarray], None]
    merge: Callable[[np.ndarray, np.ndarray, np.ndarray], None]
    result: Callable[[np.ndarray], np.ndarray]
    acc_type: str
    result_type: str


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _folded(keys: pa.ChunkedArray, values: pa.ChunkedArray, agg: Aggregate, fold: Callable) -> tuple[pa.Array, np.ndarray]:
    """The distinct keys in order of appearance, and their accumulators."""
    numbered = keys.combine_chunks().dictionary_encode()
    accs = agg.create(len(numbered.dictionary))
    fold(accs, numbered.indices.to_numpy(), values.to_numpy())
    return numbered.dictionary, accs


def apply_aggregate(df: DataFrame, key: str, value: str, agg: Aggregate, out: str) -> DataFrame:
    """One row per non-null ``key``: ``agg`` over the non-null ``value`` rows."""
    key_type = df.schema[key].dataType.simpleString()
    src = df.select(key, value).where(f"`{key}` IS NOT NULL AND `{value}` IS NOT NULL")

    def partial(batches):
        for rows in _chunks(batches):
            keys, accs = _folded(rows[key], rows[value], agg, agg.accumulate)
            yield pa.RecordBatch.from_arrays([keys, pa.array(accs)], [key, "_acc"])

    partials = src.mapInArrow(partial, f"`{key}` {key_type}, _acc {agg.acc_type}")

    def final(batches):
        def results(keys, accs):
            return pa.RecordBatch.from_arrays([keys, pa.array(agg.result(accs))], [key, out])

        last = None  # the key that may go on in the next chunk
        for parts in _chunks(batches):
            if last is not None:
                parts = pa.concat_tables([last.cast(parts.schema), parts])
            keys, accs = _folded(parts[key], parts["_acc"], agg, agg.merge)
            yield results(keys[:-1], accs[:-1])
            last = pa.table({key: keys[-1:], "_acc": pa.array(accs[-1:])})
        if last is not None:
            yield results(last[key].combine_chunks(), last["_acc"].to_numpy())

    # all accumulators of a key meet in one partition, one after the other
    merged = partials.repartition(key).sortWithinPartitions(key)
    return merged.mapInArrow(final, f"`{key}` {key_type}, `{out}` {agg.result_type}")


# Sum of 64-bit integers: the accumulator is the running total.
LONG_SUM = Aggregate(
    create=lambda n: np.zeros(n, "int64"),
    accumulate=np.add.at,
    merge=np.add.at,
    result=lambda accs: accs,
    acc_type="bigint",
    result_type="bigint",
)
