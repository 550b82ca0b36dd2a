"""Modified Kneser-Ney probabilities of words after the word before them.

Spark counts all words, then all pairs.  Words that make up at least COMMON of
the text have an index; all others are one word, "rare", which only its spelling
tells from others.  So the tables by word are bounded, while the pairs grow with
the text.  A pair is its own key: the first word's index, then the second's.
Pairs seen less than LEAST_PAIRS times, or with less than PAIR_SHARE of all, are
left to the single words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.config import new_scratch_dir
from eventlane.llm.bytetext import U64, Texts, parts, pieces, prefix_hashes, span_hashes
from eventlane.llm.hash_array import HashArray

COMMON = 1e-5
LEAST_PAIRS, PAIR_SHARE = 4, 1e-8
#: Indexes before those of common words: a text's start, and any rare word.
START, RARE, FIRST = 0, 1, 2
_BITS = 20
HELD = 4_000_000


def counted(docs: DataFrame, keys_of: Sequence[Callable[[Texts], np.ndarray]], limit: int) -> DataFrame:
    """(kind, key, n): how often the texts hold each key of each function in
    ``keys_of``, counted per task before the shuffle."""

    def merged(held):
        keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        return keys[first], np.add.reduceat(counts, first)

    def rows(kind: int, held: list) -> Iterator[pa.RecordBatch]:
        keys, counts = merged(held)
        for k in range(0, len(keys), 1 << 20):
            part = keys[k : k + (1 << 20)].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), kind, np.int32)), pa.array(part), pa.array(counts[k : k + (1 << 20)])], ["kind", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[] for _ in keys_of]
        for _, texts in pieces(batches, limit=limit):
            for part in parts(texts, limit):
                for function, own in zip(keys_of, held, strict=True):
                    if len(keys := function(part)):
                        own.append(np.unique(keys, return_counts=True))
            for kind, own in enumerate(held):
                if sum(len(k) for k, _ in own[1:]) > HELD:
                    own[:] = [merged(own)]
                    if len(own[0][0]) > HELD:  # too many different keys to wait for more of the same
                        yield from rows(kind, own)
                        own.clear()
        for kind, own in enumerate(held):
            if own:
                yield from rows(kind, own)

    return docs.select("text").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def word_hashes(texts: Texts) -> np.ndarray:
    return span_hashes(prefix_hashes(texts.data), *texts.words()[:2])


def discounts(seen: dict[int, int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more,
    from how many keys are counted one to four times."""
    n = [seen.get(k, 0) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
    return [min(max((k + 1) - (k + 2) * y * n[k + 1] / n[k], 0.1), k + 0.9) if n[k] and n[k + 1] else (k + 1) / 2 for k in range(3)]


def _less(n: np.ndarray, discount: list[float]) -> np.ndarray:
    return np.array([0.0, *discount])[np.minimum(n, 3)]


@dataclass
class Words:
    """What a task needs to score words: log probabilities by index, of single
    words and of what a word leaves to them, and one shard of the pairs."""

    common: np.ndarray
    single: np.ndarray
    rest: np.ndarray
    pairs: HashArray | None = None

    def split(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and index of every word, and the pair that ends with it."""
        starts, ends, first = texts.words()
        hashes = span_hashes(prefix_hashes(texts.data), starts, ends)
        index = np.full(len(starts), RARE, np.int64)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
            hit = self.common[at] == hashes
            index[hit] = at[hit] + FIRST
        before = np.r_[START, index][:-1]
        before[first[:-1][first[:-1] < len(index)]] = START
        return starts, ends, index, before << _BITS | index

    def scores(self, pairs: np.ndarray) -> np.ndarray:
        """Log probability of each pair's second word."""
        found = self.pairs.get(pairs.astype(U64)).astype(np.float64)
        unseen = np.isnan(found)
        found[unseen] = self.rest[pairs[unseen] >> _BITS] + self.single[pairs[unseen] & ((1 << _BITS) - 1)]
        return found


@dataclass
class WordPairs:
    """A trained model: tables by word, and a written table of pairs."""

    words: Words
    totals: np.ndarray
    discount: float
    table: DataFrame
    n_pairs: int

    @staticmethod
    def shard(key, shards: int):
        """The shard of a pair, as a column or an array: pairs are dealt by their second word."""
        return (key % (1 << _BITS)) % shards

    def load(self, shard: int, shards: int) -> Words:
        """The tables by word with one shard of the pairs."""
        rows = self.table.filter(self.shard(F.col("key"), shards) == shard).toArrow()
        key, n = (rows.column(c).to_numpy() for c in ("key", "n"))
        first, second = key >> _BITS, key & ((1 << _BITS) - 1)
        p = (n - self.discount) / self.totals[first] + np.exp(self.words.rest[first] + self.words.single[second])
        return Words(self.words.common, self.words.single, self.words.rest, HashArray.build(key.astype(U64), np.log(p)))


def train_pairs(docs: DataFrame, words: DataFrame, limit: int) -> WordPairs:
    """The model of all texts, from the counts (key, n) of all their words."""
    spark, folder = docs.sparkSession, new_scratch_dir(docs.sparkSession, "word_pairs")
    total = words.agg(F.sum("n")).first()[0] or 0
    common = np.sort(words.filter(F.col("n") >= max(2, total * COMMON)).select("key").toArrow().column("key").to_numpy().view(U64))
    held = spark.sparkContext.broadcast(common)
    counted(docs, [lambda texts: Words(held.value, None, None).split(texts)[3]], limit).drop("kind").write.parquet(f"{folder}/pairs")
    pairs, size = spark.read.parquet(f"{folder}/pairs"), len(common) + FIRST
    discount = discounts(dict(pairs.filter("n <= 4").groupBy("n").count().collect()))[2]  # that of counts from three on
    kept = F.col("n") >= max(LEAST_PAIRS, total * PAIR_SHARE)
    taken = F.when(kept, F.col("n") - discount).otherwise(0.0)

    def by_word(index, *values):
        rows = pairs.groupBy(index.alias("index")).agg(*values).toArrow()
        out = [np.zeros(size) for _ in values]
        for column, array in zip(rows.columns[1:], out, strict=True):
            array[rows.column("index").to_numpy()] = column.to_numpy()
        return out

    totals, seen = by_word(F.shiftright("key", _BITS), F.sum("n"), F.sum(taken))
    kinds, = by_word(F.col("key").bitwiseAND((1 << _BITS) - 1), F.count(F.lit(1)))  # different words before each
    kinds = kinds.astype(np.int64)
    less = _less(kinds, discounts({k: int((kinds == k).sum()) for k in (1, 2, 3, 4)}))
    everything = max(1, kinds.sum())
    single = np.log((kinds - less + max(less.sum(), 0.5) / size) / everything)
    rest = np.log(np.where(totals > 0, np.maximum(1 - seen / np.maximum(totals, 1), 1e-9), 1.0))
    table = pairs.filter(kept)
    return WordPairs(Words(common, single, rest), totals, discount, table, table.count())
