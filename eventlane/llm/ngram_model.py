"""Interpolated modified Kneser-Ney models of texts: pairs of words, and spelling.

Every byte is scored by the four bytes before it: Spark counts the byte 5-grams
of all given texts and derives every table of that model with grouped counts and
joins.  A 5-gram is its own 40-bit key, so no two collide.  A common word is
also scored by the word before it (see word_pairs), and its log probability is a
weighted mean of the two.  Both models are kept as arrays sorted by hash, in
shards of about SHARD_ENTRIES entries; texts are scored where they lie, one shard
at a time, and never move.  A very long text is scored in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.config import new_scratch_dir
from eventlane.llm.bytetext import U64, Texts, parts, pieces
from eventlane.llm.columns import ddl
from eventlane.llm.hash_array import HashArray
from eventlane.llm.word_pairs import RARE, WordPairs, Words, counted, discounts, train_pairs, word_hashes

ORDER = 5
SHARD_ENTRIES = 8_000_000
#: Bytes of text that a task works on at once; it needs about a hundred times as much memory.
SCORED_BYTES = 1 << 19
#: Part of word pairs in the score of a common word; its spelling has the rest.  With much
#: more, texts that have copies in the corpus stand out by being known too well.
WORD_WEIGHT = 0.2


def _grams(texts: Texts) -> np.ndarray:
    """The 5-gram that ends at each byte; zeros stand before a text's start."""
    data, codes = texts.data, texts.data.astype(U64)
    for back in range(1, ORDER):
        earlier = np.zeros(len(data), U64)
        earlier[back:] = data[:-back]
        for k in range(back):
            at = texts.offsets[:-1] + k
            earlier[at[at < len(data)]] = 0
        codes |= earlier << U64(8 * back)
    return codes


def estimate(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Rows (size, gram, log_p, log_rest) of the model: the log probability of
    each gram's last byte after the others, and for grams that precede
    something, the log weight left to shorter contexts."""
    folder = new_scratch_dir(spark, "ngram_model")
    counts.write.parquet(f"{folder}/5")
    for size in range(ORDER - 1, 0, -1):  # a shorter gram counts the different bytes seen before it
        longer = spark.read.parquet(f"{folder}/{size + 1}")
        longer.groupBy(F.col("gram").bitwiseAND((1 << 8 * size) - 1).alias("gram")).agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/{size}")
    level = {size: spark.read.schema("gram long, n long").parquet(f"{folder}/{size}") for size in range(1, ORDER + 1)}
    levels = reduce(DataFrame.unionAll, (t.withColumn("size", F.lit(k)) for k, t in level.items()))
    rare = levels.filter("n <= 4").groupBy("size", "n").count().collect()
    discount = {size: discounts({r.n: r["count"] for r in rare if r.size == size}) for size in level}
    lower, rests = None, []
    for size, table in level.items():
        one, two, more = discount[size]
        less = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        table = table.withColumn("context", F.shiftright("gram", 8))
        contexts = table.groupBy("context").agg(F.sum("n").alias("total"), F.sum(less).alias("taken")).select("context", "total", (F.col("taken") / F.col("total")).alias("rest"))
        rests.append(contexts.select(F.lit(size - 1).alias("size"), F.col("context").alias("gram"), F.log("rest").alias("log_rest")))
        table = table.join(contexts, "context").withColumn("short", F.col("gram").bitwiseAND((1 << 8 * (size - 1)) - 1))
        table = table.withColumn("below", F.lit(1 / 256)) if lower is None else table.join(lower, "short")
        table.select("gram", ((F.col("n") - less) / F.col("total") + F.col("rest") * F.col("below")).alias("p")).write.parquet(f"{folder}/p{size}")
        lower = spark.read.parquet(f"{folder}/p{size}").select(F.col("gram").alias("short"), F.col("p").alias("below"))
    seen = [spark.read.schema("gram long, p double").parquet(f"{folder}/p{k}").select(F.lit(k).alias("size"), "gram", F.log("p").alias("log_p"), F.lit(None).cast("double").alias("log_rest")) for k in level]
    after = [r.select("size", "gram", F.lit(None).cast("double").alias("log_p"), "log_rest") for r in rests]
    return reduce(DataFrame.unionAll, seen + after)


def _shard(contexts: np.ndarray, shards: int) -> np.ndarray:
    return (((contexts & U64(0xFFFFFF)) * U64(40503)) >> U64(8)) % U64(shards)


def _load(model: DataFrame, shard: int, shards: int) -> dict:
    """One shard as arrays: all grams of up to three bytes, and the longer ones
    whose last three context bytes fall into the shard."""
    last = F.when(F.col("log_p").isNotNull(), F.shiftright("gram", 8)).otherwise(F.col("gram")).bitwiseAND(0xFFFFFF)
    spread = F.shiftright(last * 40503, 8) % shards
    rows = model.filter((F.col("size") < F.when(F.col("log_p").isNotNull(), 4).otherwise(3)) | (spread == shard)).toArrow()
    size, gram, log_p, log_rest = (rows.column(k).to_numpy() for k in range(4))
    out = {}
    for k in range(ORDER + 1):
        for name, values in (("p", log_p), ("rest", log_rest)):
            own = (size == k) & ~np.isnan(values)
            out[name, k] = HashArray.build(gram[own].astype(np.uint64), values[own])
    return out


def _spelling(model: dict, texts: Texts, shard: int, shards: int) -> np.ndarray:
    """Log probability of each byte whose context is in the shard; zero for all others."""
    total, left, codes = np.zeros(len(texts.data)), np.arange(len(texts.data)), _grams(texts)
    if shards > 1:
        own = _shard(codes >> U64(8), shards) == U64(shard)
        left, codes = left[own], codes[own]
    for size in range(ORDER, 0, -1):
        found = model["p", size].get(codes)
        seen = ~np.isnan(found)
        total[left[seen]] += found[seen]
        left, codes = left[~seen], codes[~seen]
        if not len(left):
            break
        total[left] += np.nan_to_num(model["rest", size - 1].get(codes >> U64(8)))
        codes = codes & U64((1 << 8 * (size - 1)) - 1)
    total[left] += np.log(1 / 256)
    return total


def _log_likelihood(spelling: dict, words: Words, texts: Texts, shard: int, shards: int) -> np.ndarray:
    """Per text, the sum over those of its words and bytes that the shard scores."""
    starts, ends, index, pairs = words.split(texts)
    common, edges = index != RARE, np.zeros(len(texts.data) + 1, np.int8)
    edges[starts[common]] += 1
    edges[ends[common]] -= 1
    total = _spelling(spelling, texts, shard, shards)
    total[np.cumsum(edges[:-1], dtype=np.int8) > 0] *= 1 - WORD_WEIGHT
    own = slice(None) if shards == 1 else np.flatnonzero(WordPairs.shard(pairs, shards) == shard)
    total[starts[own]] += WORD_WEIGHT * words.scores(pairs[own])
    return np.diff(np.r_[0, np.cumsum(total)][texts.offsets])


@dataclass
class Model:
    """A trained model: the written table of spellings, and the word pairs."""

    spelling: DataFrame
    pairs: WordPairs


def with_log_perplexity(docs: DataFrame, model: Model, name: str = "log_perplexity", also: Callable[[Texts], list[np.ndarray]] | None = None,
                        also_ddl: str = "", keep_text: bool = True) -> DataFrame:
    """Add the mean negative log probability per byte of each whole text; null
    where there is no text.

    ``also`` computes further columns, named by ``also_ddl``, in the same step, as
    each step moves all texts to Python and back; ``keep_text=False`` saves the way
    back.  With more than one shard, the rows are written between the passes.
    """
    spark = docs.sparkSession
    shards = max(1, -(-max(model.spelling.count(), model.pairs.n_pairs) // SHARD_ENTRIES))
    further = dict(column.split() for column in also_ddl.split(", ")) if also else {}
    docs = docs.withColumn(name, F.lit(0.0)).withColumns({c: F.lit(0).cast(kind) for c, kind in further.items()})
    for shard in range(shards):
        held = spark.sparkContext.broadcast((_load(model.spelling, shard, shards), model.pairs.load(shard, shards)))
        last = shard == shards - 1
        kept = [k for k, c in enumerate(docs.columns) if c != "text" or keep_text or not last]

        def score(batches: Iterator[pa.RecordBatch], held=held, first=shard == 0, last=last, shard=shard, kept=kept) -> Iterator[pa.RecordBatch]:
            for part, texts in pieces(batches, limit=SCORED_BYTES):
                sums, sizes = sum(_log_likelihood(*held.value, p, shard, shards) for p in parts(texts, SCORED_BYTES)), np.diff(texts.offsets)
                at = part.num_columns - len(further) - 1
                values = part.column(at).to_numpy(zero_copy_only=False) - sums / np.maximum(sizes, 1)
                part = part.set_column(at, name, pa.array(values, mask=sizes == 0 if last else None))
                for k, values in enumerate(also(texts) if also and first else (), at + 1):
                    part = part.set_column(k, part.schema.names[k], pa.array(values))
                yield part.select(kept)

        docs = docs.mapInArrow(score, ddl(docs.select(*(docs[k] for k in kept))))
        if not last:
            folder = new_scratch_dir(spark, "ngram_scores")
            docs.write.parquet(folder)
            docs = spark.read.parquet(folder)
    return docs


def train(docs: DataFrame) -> Model:
    """The model of all given texts."""
    spark = docs.sparkSession
    folder = new_scratch_dir(spark, "ngram_tables")
    counted(docs, [_grams, word_hashes], SCORED_BYTES).write.parquet(f"{folder}/counts")
    grams, words = (spark.read.parquet(f"{folder}/counts").filter(F.col("kind") == kind).drop("kind") for kind in (0, 1))
    estimate(spark, grams.withColumnRenamed("key", "gram")).write.parquet(f"{folder}/model")
    return Model(spark.read.parquet(f"{folder}/model"), train_pairs(docs, words, SCORED_BYTES))
