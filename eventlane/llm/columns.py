"""Small helpers for rows that may carry any further columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from eventlane.llm.bytetext import PIECE_BYTES, Texts, pieces


def unused(docs: DataFrame, name: str) -> str:
    """A column name that the rows don't have yet, whatever the case of its letters."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def ddl(docs: DataFrame) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)


def with_text_columns(docs: DataFrame, compute: Callable[[Texts], list], added: str, limit: int = PIECE_BYTES) -> DataFrame:
    """Add columns computed from the column ``text``, piece by piece; ``added``
    is their DDL and ``compute`` returns one array for each.  A piece has at most
    ``limit`` bytes of text, or a single longer one."""
    names = [part.split()[0] for part in added.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches, limit=limit):
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(x) for x in compute(texts))], [*part.schema.names, *names])

    return docs.mapInArrow(run, f"{ddl(docs)}, {added}")
