"""Byte-level duplicates, found in the suffix order of a prefix-free parse.

Where a rolling hash of a few bytes hits a trigger, one phrase ends and the next
begins; both contain the trigger.  No phrase's suffix that reaches past a
trigger's length is then the beginning of another one, so the suffixes of the
different phrases, sorted once, and the sorted suffixes of the parse, a much
shorter text of phrase numbers, together give the order of all suffixes of the
texts.  Equal stretches are neighbours in it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.llm.bytetext import U64, Texts, prefix_hashes, span_hashes
from eventlane.llm.repeats import Windows, covered, mark_repeats
from eventlane.sources.tables import read_table

BYTES = Windows(size=50, anchor=20, words=False)
TRIGGER, EVERY = 6, 16  # bytes of a trigger, and mean bytes from one to the next


def _sequence_ranks(ranks: np.ndarray, left: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of a sequence's suffixes by ``depth`` elements at least, from the
    elements' ranks; ``left`` elements remain in each suffix's own text."""
    reach, ranks = 1, np.unique(ranks, return_inverse=True)[1]
    while reach < depth and len(ranks) > reach:
        after = np.zeros(len(ranks), np.int64)
        after[:-reach] = np.where(left[:-reach] > reach, ranks[reach:] + 1, 0)
        _, ranks = np.unique(ranks * (len(ranks) + 2) + after, return_inverse=True)
        if ranks.max() == len(ranks) - 1:
            break
        reach *= 2
    return ranks


def corpus_order(texts: Texts, windows: np.ndarray, size: int) -> np.ndarray:
    """Positions of ``windows`` (places in the texts' bytes) sorted by the bytes
    that follow, as far as ``size`` bytes tell them apart."""
    data, offsets = texts.data, texts.offsets
    sums = prefix_hashes(data)
    runs = np.arange(max(0, len(data) - TRIGGER + 1))
    hit = np.flatnonzero(span_hashes(sums, runs, runs + TRIGGER) % U64(EVERY) == 0)
    owner = np.searchsorted(offsets, hit, side="right") - 1
    hit = hit[hit + TRIGGER <= offsets[owner + 1]]
    heads = np.union1d(hit, offsets[:-1])
    owner = np.searchsorted(offsets, heads, side="right") - 1
    final = np.r_[owner[1:] != owner[:-1], True]  # the last phrase of its text
    tails = np.where(final, offsets[owner + 1], np.r_[heads[1:], 0] + TRIGGER)

    # dictionary: the different phrases' suffixes, sorted once; what is left of
    # a text behind a window is never shorter than the window
    _, first, phrase = np.unique(span_hashes(sums, heads, tails) + final.astype(U64), return_index=True, return_inverse=True)
    own = np.searchsorted(heads, windows, side="right") - 1
    longest = int((tails - heads).max(initial=0)) + 1
    _, where, suffix = np.unique(phrase[own] * longest + windows - heads[own], return_index=True, return_inverse=True)
    begins, ends = np.r_[heads[first], windows[where]], np.r_[tails[first], tails[own[where]]]
    letters = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(size, np.uint8)], size)[begins]
    letters[np.arange(size, dtype=np.int32) >= np.minimum(ends - begins, size).astype(np.int32)[:, None]] = 0
    _, rank = np.unique(letters.view(f"S{size}").ravel(), return_inverse=True)

    # parse: the texts as sequences of phrases, each at least one byte on
    until_end = np.searchsorted(heads, offsets[1:])[owner] - np.arange(len(heads))
    parse = _sequence_ranks(rank[: len(first)][phrase], until_end, size)
    following = np.where(final[own], 0, np.r_[parse[1:], 0][own] + 1)
    return np.argsort(rank[len(first) :][suffix] * (len(parse) + 2) + following)


def earliest_by_order(texts: pa.Array, counts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each 50-byte window of each text, the smallest doc_id among the texts that have it."""
    read = Texts(texts)
    windows = np.arange(counts.sum()) + np.repeat(read.offsets[:-1] - (np.cumsum(counts) - counts), counts)
    order = corpus_order(read, windows, BYTES.size)
    sums = prefix_hashes(read.data)
    hashes = span_hashes(sums, windows[order], windows[order] + BYTES.size)
    new = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    least = np.empty(len(windows), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(np.repeat(docs, counts)[order], new), np.diff(np.r_[new, len(order)]))
    return least


def _kept(texts: Texts, text: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Removed bytes and runs of each text, and the bytes that are left."""
    gone = covered(len(texts.data), texts.offsets, text, start, count, BYTES.size)
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    begins[filled] = gone[filled]
    per_text = lambda flags: np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][texts.offsets])
    removed = per_text(gone)
    ends = np.cumsum(np.diff(texts.offsets) - removed)
    left = texts.data[~gone].tobytes()
    return removed, per_text(begins), [left[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def _digests(texts: Texts, text: np.ndarray, start: np.ndarray, count: np.ndarray) -> list[pa.Array]:
    removed, runs, kept = _kept(texts, text, start, count)
    return [pa.array(np.diff(texts.offsets)), pa.array(removed), pa.array(runs), pa.array([hashlib.sha256(k).hexdigest() for k in kept])]


def _texts(texts: Texts, text: np.ndarray, start: np.ndarray, count: np.ndarray) -> list[pa.Array]:
    removed, _, kept = _kept(texts, text, start, count)
    return [pa.array(removed), pa.array([k.decode(errors="ignore") for k in kept])]


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """The documents without the stretches that an earlier one has.

    A byte goes if it lies in 50 bytes of its text that also begin in a
    document with a smaller doc_id.  A character that loses some of its bytes
    goes as a whole.  A document of which nothing is left goes too; empty texts
    stay, and null ones become empty.  n_chars, where there is one, is set anew.
    """
    rest = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).dropFields("text").alias("rest"))
    cut = mark_repeats(rest, BYTES, earliest_by_order, _texts, "n_removed long, left string").filter("n_removed = 0 OR left <> ''")
    new = {"text": F.col("left")} | ({"n_chars": F.length("left").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return cut.select(*(new.get(c, F.col("rest")[c]).alias(c) for c in docs.columns))


def suffix_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size, removed bytes and runs, and digest of the rest for every document of ``documents``."""
    return mark_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), BYTES, earliest_by_order, _digests, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
