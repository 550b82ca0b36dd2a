"""Benchmark decontamination: a prefix-filtered join of item windows with documents.

An item is all its windows of WINDOW consecutive words.  A document contains a
window only if it contains the window's rarest word, so that one word is all
that has to be joined; its place in the window then says where the window must
begin in the document, and whether it fits between the document's ends.  Only
what is left is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.config import new_scratch_dir
from eventlane.llm.bytetext import U64, Texts, byte_class, pieces, prefix_hashes, span_hashes
from eventlane.llm.columns import ddl, unused
from eventlane.sources.tables import read_table

WINDOW = 10
#: Documents are joined with so many windows at a time.
BLOCK = 500_000
#: Bytes of text that a task searches at once; it needs about a hundred times as much memory.
SEARCHED_BYTES = 1 << 19
_WORDS = byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each lower-case word, and the place of each text's first word."""
    texts.data = _LOWER[texts.data]
    starts, ends, first = texts.words(_WORDS)
    return span_hashes(prefix_hashes(texts.data), starts, ends), first


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``wanted`` that occur in the sorted ``keys``, and where there."""
    at = np.searchsorted(keys, wanted)
    found = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == wanted) if len(keys) else np.zeros(0, np.int64)
    return found, at[found]


def item_windows(items: DataFrame) -> DataFrame:
    """(item_id, words): the word hashes of each distinct window of each item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches, limit=SEARCHED_BYTES):
            words, first = word_hashes(texts)
            ids, out = part.column("item_id").to_pylist(), []
            for k, item in enumerate(ids):
                own = words[first[k] : first[k + 1]].astype(np.int64).tolist()
                out += [(item, own[s : s + WINDOW]) for s in range(max(1, len(own) - WINDOW + 1)) if own]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.list_(pa.int64()))], ["item_id", "words"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(cut, "item_id string, words array<long>").distinct()


def word_frequencies(docs: DataFrame, words: np.ndarray) -> dict[int, int]:
    """How often each of the given word hashes (sorted) occurs in all texts."""
    held = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(held.value), np.int64)
        for _, texts in pieces(batches, limit=SEARCHED_BYTES):
            _, at = _find(held.value, word_hashes(texts)[0])
            total += np.bincount(at, minlength=len(total))
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    return dict(zip(words[rows.column(0).to_numpy()].tolist(), rows.column(1).to_numpy().tolist(), strict=True))


def _index(rows: pa.Table, docs: DataFrame) -> dict:
    """Windows sorted by their rarest word, with its offset, length, hash and item."""
    sizes = np.array([len(w) for w in rows.column("words").to_pylist()], np.int64)
    words = rows.column("words").combine_chunks().flatten().to_numpy().astype(U64)
    starts = np.cumsum(sizes) - sizes
    known = np.unique(words)
    often = word_frequencies(docs, known)
    rank = np.fromiter((often.get(w, 0) for w in words.tolist()), np.int64, len(words))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((np.arange(len(words)), words, rank, owner))  # within a window: rarest first, then by hash and place
    rarest = order[starts]
    sums = prefix_hashes(words)
    sort = np.argsort(words[rarest], kind="stable")
    return {"words": words[rarest][sort], "offset": (rarest - starts)[sort], "size": sizes[sort], "hash": span_hashes(sums, starts, starts + sizes)[sort],
            "item": np.array(rows.column("item_id").to_pylist(), object)[sort]}


def _matches(index: dict, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words where a window begins, and the windows."""
    heads, counts = np.unique(index["words"], return_counts=True)
    tails = np.cumsum(counts)
    places, found = _find(heads, words)
    where, which = [], []
    ends = first[1:][np.searchsorted(first[1:], places, side="right")] if len(places) else places
    begins = first[np.searchsorted(first, places, side="right") - 1] if len(places) else places
    sums = prefix_hashes(words)
    for low in range(0, len(places), 200_000):  # a frequent word with many windows makes many candidates
        part = slice(low, low + 200_000)
        for turn in range(int(counts[found[part]].max(initial=0))):
            own = np.flatnonzero(counts[found[part]] > turn) + low
            window = (tails - counts)[found[own]] + turn
            start = places[own] - index["offset"][window]
            end = start + index["size"][window]
            fits = (start >= begins[own]) & (end <= ends[own])
            start, end, window = start[fits], end[fits], window[fits]
            same = span_hashes(sums, start, end) == index["hash"][window]
            where.append(start[same])
            which.append(window[same])
    return np.concatenate([*where, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*which, np.zeros(0, np.int64)]).astype(np.int64)


def find_items(docs: DataFrame, items: DataFrame, name: str) -> DataFrame:
    """Add a struct ``name`` to documents (text): n_words, n_hit, the words that
    lie in an occurring window, and the sorted ids of the items they are from.

    Null texts have no words; an item of fewer than WINDOW words is one window.
    Items without an id count as one item, whose id is null and comes first.
    Windows are joined in blocks, so their number has no bound.
    """
    spark, folder = docs.sparkSession, new_scratch_dir(docs.sparkSession, "decontamination")
    item_windows(items).withColumn("block", F.xxhash64("words")).write.parquet(folder)
    windows = spark.read.parquet(folder)
    blocks = max(1, -(-windows.count() // BLOCK))
    texts_only, kind = docs.select("text"), "n_words:long,n_hit:long,items:array<string>,places:binary"
    docs = docs.withColumn(name, F.lit(None).cast(f"struct<{kind}>"))
    for block in range(blocks):
        rows = windows.filter(F.pmod("block", F.lit(blocks)) == block).select("item_id", "words").orderBy("item_id", "words").toArrow()
        held = spark.sparkContext.broadcast(_index(rows, texts_only))

        def join(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for part, texts in pieces(batches, limit=SEARCHED_BYTES):
                words, first = word_hashes(texts)
                start, window = _matches(held.value, words, first)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + held.value["size"][window], -1)
                hit = np.cumsum(change[:-1]) > 0
                owner = np.searchsorted(first, start, side="right") - 1
                before = part.column(part.num_columns - 1).to_pylist()
                found: dict[int, set] = {}
                for text, item in zip(owner.tolist(), held.value["item"][window], strict=True):
                    found.setdefault(text, set()).add(item)
                out = []
                for k, old in enumerate(before):
                    own = hit[first[k] : first[k + 1]]
                    if old and old["places"]:
                        own = own | np.unpackbits(np.frombuffer(old["places"], np.uint8), count=len(own)).astype(bool)
                    some = bool(own.any())
                    out.append({"n_words": len(own), "n_hit": int(own.sum()) if some else 0, "items": sorted(found.get(k, set()) | set(old["items"] if old else ()), key=lambda i: (i is not None, i)), "places": np.packbits(own).tobytes() if some else b""})
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("places", pa.binary())]))], part.schema.names)

        docs = docs.mapInArrow(join, ddl(docs))
    return docs


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any window of an item, with their own columns."""
    found = unused(docs, "found")
    return find_items(docs, items, found).filter(F.col(found)["n_hit"] == 0).drop(found)


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of each document of ``documents`` repeat items of ``benchmark``."""
    docs = find_items(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"), "found")
    return docs.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))
