"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

The 64 bits of a fingerprint are cut into PARTS blocks.  Two fingerprints with
at most DISTANCE different bits agree in at least PARTS - DISTANCE blocks, so
they meet in a join on one of the choices of so many blocks.  With six blocks
the join key has about 32 bits, and chance meetings stay rare into the billions.

Copies share a fingerprint and are compared once.  Where many fingerprints meet
under one key, they are dealt into tiles of about TILE, and every pair of tiles
is compared by itself.  A comparison returns no more links than it takes to
connect what is close.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventlane.config import new_scratch_dir
from eventlane.llm.components import components
from eventlane.sources.tables import read_table

SHINGLE = 3
DISTANCE = 3
PARTS = 6
TILE = 2048
BLOCK_BYTES = 1 << 20

_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_hash = partial(xxh64_intdigest, seed=42)


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + BLOCK_BYTES)
        stop = blank.start() if blank else len(text)
        yield text[start:stop].lower().split()  # bytes: lowers A-Z only, splits at ASCII white space only
        start = stop


def _votes(shingles: list[bytes]) -> np.ndarray:
    """How many of the shingles' hashes have each bit."""
    votes = np.zeros(64, np.int64)
    for k in range(0, len(shingles), 1 << 14):
        hashes = np.array([_hash(s) for s in shingles[k : k + (1 << 14)]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return votes


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of one whole text, as a signed 64-bit integer."""
    votes, n, held = np.zeros(64, np.int64), 0, []
    for words in _word_blocks(text or b""):
        held += words
        if len(held) >= SHINGLE:
            shingles = list(map(b" ".join, zip(*(held[k:] for k in range(SHINGLE)))))
            votes, n, held = votes + _votes(shingles), n + len(shingles), held[1 - SHINGLE :]
    if held and not n:
        votes, n = _votes([b" ".join(held)]), 1
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (signed) of every whole text; zero where there is no word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _masks() -> list[int]:
    """For each choice of blocks, a signed mask of their bits."""
    bounds = [round(64 * k / PARTS) for k in range(PARTS + 1)]
    blocks = [(1 << stop) - (1 << start) for start, stop in zip(bounds, bounds[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, PARTS - DISTANCE)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _connecting(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """A fingerprint and others close to it, so often that all are connected
    that a chain of close ones connects."""
    left = prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = np.bitwise_count(left ^ one) <= DISTANCE
            if near.any():
                yield one, left[near]
                queue.extend(left[near])
                left = left[~near]


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints with at most DISTANCE different bits.

    ``prints`` has distinct values in its column ``fingerprint``.
    """
    keys = prints.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _masks()))).alias("choice", "key"))
    shared = keys.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    dealt = keys.join(shared, ["choice", "key"]).select(
        "choice", "key", "fingerprint", F.pmod(F.xxhash64("fingerprint"), tiles).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    met = dealt.groupBy("choice", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(F.collect_list("fingerprint").alias("prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prints")
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            links = [link for start, stop in zip(ends, ends[1:]) for link in _connecting(values[start:stop])]
            if links:
                a = np.repeat([one for one, _ in links], [len(near) for _, near in links])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(np.concatenate([near for _, near in links]))], ["a", "b"])

    return met.select("prints").mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (signed) and component_id, the smallest doc_id that a
    chain of close fingerprints reaches.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows with a repeated or null doc_id are returned each; null never names a group.
    """
    spark, folder = docs.sparkSession, new_scratch_dir(docs.sparkSession, "simhash")
    fingerprints(docs).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    close_pairs(distinct).write.parquet(f"{folder}/pairs")
    groups = components(spark.read.parquet(f"{folder}/pairs")).toDF("fingerprint", "group")
    linked = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    named = linked.join(linked.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("fingerprint", "component_id")
    named.write.parquet(f"{folder}/named")
    return prints.join(spark.read.parquet(f"{folder}/named"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, as hexadecimal digits, and group of every document of ``documents``."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
