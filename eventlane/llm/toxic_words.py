"""Words that tell toxic texts from others, learned from labelled texts.

A word is telling if toxic texts hold it more often than chance explains, given
how common toxic texts are in the languages it occurs in.  Only such words
count: harmless words around an insult don't excuse it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.llm.bytetext import U64, Texts, parts, pieces
from eventlane.llm.decontamination import word_hashes

#: Likelihood ratio (G) from which a word is telling; of a million words without
#: any meaning, about one gets so far.
LEAST_RATIO = 24.0
COUNTED_BYTES = 1 << 19


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By word: texts that hold it, toxic ones, and those expected to be toxic."""
    for part, texts in pieces(batches, limit=COUNTED_BYTES):
        words, first = word_hashes(texts)
        if not len(words):
            continue
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        order = np.argsort(words, kind="stable")  # a word's texts stay in order
        words, owner = words[order], owner[order]
        new = np.r_[True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])]
        words, owner = words[new], owner[new]
        begin = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
        sums = [np.add.reduceat(part.column(c).to_numpy(zero_copy_only=False).astype(float)[owner], begin) for c in ("toxic", "rate")]
        yield pa.RecordBatch.from_arrays([pa.array(words[begin].view(np.int64)), pa.array(np.diff(np.r_[begin, len(words)]).astype(float)), *map(pa.array, sums)], ["word", "n", "toxic", "expected"])


def telling_words(labelled: DataFrame) -> DataFrame:
    """(word, weight) from texts (lang, text, toxic), where toxic is 0 or 1; a
    word is its hash, and its weight the log of how much it raises the odds."""
    rates = labelled.groupBy(F.col("lang").alias("rate_lang")).agg(F.avg("toxic").alias("rate"))
    rated = labelled.join(F.broadcast(rates), F.col("lang").eqNullSafe(F.col("rate_lang"))).select("text", "toxic", "rate")
    words = rated.mapInArrow(_count, "word long, n double, toxic double, expected double").groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "toxic", "expected")))
    others = F.col("n") - F.col("toxic")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / F.col("expected")) + F.when(others > 0, others * F.log(others / (F.col("n") - F.col("expected")))).otherwise(0.0))
    weight = F.log((F.col("toxic") + 0.5) / (others + 0.5)) - F.log(F.col("expected") / (F.col("n") - F.col("expected")))
    return words.filter((F.col("toxic") > F.col("expected") + 1e-6) & (ratio >= LEAST_RATIO)).select("word", weight.alias("weight"))


def evidence_by(words: DataFrame) -> Callable[[Texts], list[np.ndarray]]:
    """A function for tasks: the summed weights of the different telling words in each whole text."""
    found = words.toArrow()
    keys, weights = found.column("word").to_numpy().view(U64), found.column("weight").to_numpy()
    order = np.argsort(keys)
    held = words.sparkSession.sparkContext.broadcast((keys[order], weights[order]))

    def hits(texts: Texts, keys: np.ndarray) -> np.ndarray:
        """Text and telling word of each hit, as one number."""
        words, first = word_hashes(texts)
        at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
        hit = np.flatnonzero(keys[at] == words)
        return np.unique((np.searchsorted(first, hit, side="right") - 1) * len(keys) + at[hit])

    def evidence(texts: Texts) -> list[np.ndarray]:
        keys, weights = held.value
        if not len(keys):
            return [np.zeros(len(texts))]
        once = np.unique(np.concatenate([hits(part, keys) for part in parts(texts, COUNTED_BYTES)]))
        return [np.bincount(once // len(keys), weights[once % len(keys)], len(texts)).astype(float)]

    return evidence
