"""Substring duplicates by word, found in a compressed FM-index for each shard.

The index keeps the last column of the sorted suffixes in a wavelet tree of
packed bits.  Backward search reads a window from its last word to its first
and holds the range of suffixes that begin with what has been read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlane.llm.bytetext import Texts, prefix_hashes, span_hashes
from eventlane.llm.repeats import Windows, covered, mark_repeats
from eventlane.sources.tables import read_table

WORDS = Windows(size=13, anchor=5, words=True)


class WaveletTree:
    """Counts of a symbol before a place, by one row of packed bits per level."""

    def __init__(self, symbols: np.ndarray, width: int):
        self.width, self.levels = width, []
        for level in reversed(range(width)):
            bit = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.r_[bit, np.zeros(64 - len(bit) % 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)].astype(np.int32)
            self.levels.append((level, packed, before, len(bit) - int(bit.sum())))
            symbols = np.r_[symbols[~bit], symbols[bit]]

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each place, counted from the
        beginning of that symbol's own block."""
        for level, packed, before, zeros in self.levels:
            word = place >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)))
            place = np.where(symbol >> level & 1, zeros + ones, place - ones)
        return place


class FMIndex:
    """Index over symbols from 1; 0 ends each text.  Suffixes are sorted by at
    least ``depth`` symbols, which is enough for patterns of that length."""

    def __init__(self, symbols: np.ndarray, depth: int):
        rank, reach = symbols.astype(np.int64), 1
        self.order = np.argsort(rank)
        while reach < depth:
            key = rank * (len(rank) + 1) + np.r_[rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64)]
            self.order = np.argsort(key)
            key = key[self.order]
            rank = np.empty(len(key), np.int64)
            rank[self.order] = np.cumsum(np.r_[0, key[1:] != key[:-1]])
            reach *= 2
        last = symbols[self.order - 1]
        width = max(1, int(symbols.max(initial=0)).bit_length())
        self.tree = WaveletTree(last, width)
        heads = np.arange(int(symbols.max(initial=0)) + 1)
        self.before = np.cumsum(np.r_[0, np.bincount(symbols)[:-1]])  # suffixes that begin with a smaller symbol
        self.block = self.tree.rank(heads, np.zeros(len(heads), np.int64))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the patterns that have one more symbol in front."""
        shift = self.before[symbol] - self.block[symbol]
        return self.tree.rank(symbol, low) + shift, self.tree.rank(symbol, high) + shift


def earliest_by_search(texts: pa.Array, counts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window of each text, the smallest doc_id among the texts that
    have it; a window that is found once is its own text's alone."""
    read = Texts(texts)
    starts, ends, first = read.words()
    _, words = np.unique(span_hashes(prefix_hashes(read.data), starts, ends), return_inverse=True)
    owner = np.repeat(np.arange(len(read)), np.diff(first))
    place = np.arange(len(words)) + owner  # one end mark after each text
    symbols, owners = np.zeros(len(words) + len(read), np.int64), np.zeros(len(words) + len(read), np.int64)
    symbols[place], owners[place] = words + 1, owner
    index = FMIndex(symbols, WORDS.size)
    windows = np.arange(counts.sum()) + np.repeat(place[first[:-1]] - (np.cumsum(counts) - counts), counts)
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(symbols), np.int64)
    left = np.arange(len(windows))
    for back in reversed(range(WORDS.size)):
        low[left], high[left] = index.extend(symbols[windows[left] + back], low[left], high[left])
        left = left[high[left] - low[left] > 1]
    least = np.repeat(docs, counts)
    if len(left):
        ranges, which = np.unique(low[left], return_index=True)
        ends_ = high[left][which]
        own = np.r_[docs[owners[index.order]], 0]
        smallest = np.minimum.reduceat(own, np.stack([ranges, ends_], 1).ravel())[::2]
        least[left] = smallest[np.searchsorted(ranges, low[left])]
    return least


def _without_words(texts: Texts, text: np.ndarray, start: np.ndarray, count: np.ndarray) -> list[pa.Array]:
    starts, ends, first = texts.words()
    gone = covered(len(starts), first, text, start, count, WORDS.size)
    data, hashes, removed = texts.data.tobytes(), [], np.diff(np.r_[0, np.cumsum(gone)][first])
    for k in range(len(texts)):
        own = slice(first[k], first[k + 1])
        if removed[k]:
            keep = ~gone[own]
            kept = b" ".join([data[a:b] for a, b in zip(starts[own][keep].tolist(), ends[own][keep].tolist(), strict=True)])
        else:
            kept = b" ".join(data[texts.offsets[k] : texts.offsets[k + 1]].split())
        hashes.append(kept)
    return [pa.array(np.diff(first)), pa.array(removed), pa.array(hashes, pa.binary())]


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for documents (doc_id, text).

    A word goes if it lies in 13 consecutive words that also begin in a
    document with a smaller doc_id; what is kept is joined by single spaces.
    A null text has no words; a null doc_id counts as the largest.
    """
    return mark_repeats(docs.select("doc_id", "text"), WORDS, earliest_by_search, _without_words, "n_words long, n_removed long, kept binary")


def _digests(texts: Texts, text: np.ndarray, start: np.ndarray, count: np.ndarray) -> list[pa.Array]:
    words, removed, kept = _without_words(texts, text, start, count)
    return [words, removed, pa.array([hashlib.sha256(k.as_buffer()).hexdigest() for k in kept])]


def substring_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size, removed words and digest of the rest for every document of ``documents``."""
    return mark_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), WORDS, earliest_by_search, _digests, "n_words long, n_removed long, kept_sha256 string")
