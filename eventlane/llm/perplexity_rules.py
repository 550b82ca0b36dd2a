"""Quality rules: counts over each text, and bands of n-gram perplexity by language."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from eventlane.config import new_scratch_dir
from eventlane.llm.bytetext import SPACED_WORDS, U64, Texts, mix, parts, prefix_hashes, run_hashes, span_hashes
from eventlane.llm.columns import with_text_columns
from eventlane.llm.ngram_model import train, with_log_perplexity
from eventlane.sources.tables import read_table

MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
#: Bytes of text measured at once; more don't fit a core's cache, which doubles the time.
MEASURED_BYTES = 1 << 19
#: A text of more bytes is measured by itself, with little memory besides its words' hashes.
LONG_BYTES = 1 << 22
#: A text is judged by its distance from its language's median, in units of the
#: quartile distance of the texts that the model was trained on.
BAND_WIDTH = 6.0
#: A band is at least so wide to each side (natural log of perplexity per byte).
LEAST_WIDTH = 0.12
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOL = ~np.isin(np.arange(256), list(SYMBOLS), invert=True)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs twice or more, and whether it is not its first occurrence."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    later[order[1:][same]] = True
    return twice, later


def _in_repeated_windows(words: np.ndarray, word_text: np.ndarray) -> np.ndarray:
    """Which words lie in a window of three that occurs twice or more in their text."""
    covered = np.zeros(len(words), bool)
    if len(words) >= 3:
        inside = np.flatnonzero(word_text[2:] == word_text[:-2])
        twice, _ = _repeated(mix(run_hashes(words, 3)[inside] + mix(word_text[inside].astype(U64))))
        for k in range(3):
            covered[inside[twice] + k] = True
    return covered


def _long_measures(texts: Texts) -> list[np.ndarray]:
    """text_measures() of a single long text, part by part and line by line."""
    counts, words = np.zeros(2, np.int64), [np.zeros(0, U64)]
    for part in parts(texts, LONG_BYTES):
        words.append(span_hashes(prefix_hashes(part.data), *part.words()[:2]))
        counts += np.count_nonzero(SPACED_WORDS[part.data] & ((part.data & 0xC0) != 0x80)), np.count_nonzero(_SYMBOL[part.data])
    words = np.concatenate(words)
    data, seen, again, start = memoryview(texts.data), set(), 0, 0
    for stop in (*np.flatnonzero(texts.data == 10).tolist(), len(data)):
        if SPACED_WORDS[texts.data[start:stop]].any():
            line = xxh3_128_digest(data[start:stop])
            again += line in seen
            seen.add(line)
        start = stop + 1
    repeated = np.count_nonzero(_in_repeated_windows(words, np.zeros(len(words), np.int8)))
    return [np.array([x], np.int64) for x in (len(words), *counts, again, repeated)]


def text_measures(texts: Texts) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of each text."""
    if len(texts) == 1 and len(texts.data) > LONG_BYTES:
        return _long_measures(texts)
    data, offsets = texts.data, texts.offsets
    starts, ends, first = texts.words()
    per_text = lambda flags: np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])
    sums = prefix_hashes(data)

    breaks = np.flatnonzero(data == 10)
    line_starts, line_ends = np.sort(np.r_[offsets[:-1], breaks + 1]), np.sort(np.r_[offsets[1:], breaks])
    line_text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(breaks, offsets)) + 1)
    filled = np.flatnonzero(np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts))
    line_text = line_text[filled]
    keys = span_hashes(sums, line_starts[filled], line_ends[filled])
    _, again = _repeated(mix(keys + mix(line_text.astype(U64))))
    dup_lines = np.bincount(line_text[again], minlength=len(texts))

    words = span_hashes(sums, starts, ends)
    word_text = np.repeat(np.arange(len(texts)), np.diff(first))
    covered = _in_repeated_windows(words, word_text)
    return [np.diff(first).astype(np.int64), per_text(SPACED_WORDS[data] & ((data & 0xC0) != 0x80)), per_text(_SYMBOL[data]),
            dup_lines.astype(np.int64), np.bincount(word_text[covered], minlength=len(texts)).astype(np.int64)]


def judge(docs: DataFrame) -> DataFrame:
    """Judge documents (doc_id, lang, text) by counts and by perplexity.

    The model counts every text that passes the base rule and has few symbols
    and few repeated lines.  Each language's band lies around the median of the
    log perplexity of those texts; a text outside it is not kept.  A null text
    has no words and fails the base rule; a null language is a language of its
    own; a language without any such text has no band, so its texts are judged
    by the base rule alone.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "lang", "text")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    plain = ~base_failed & (50 * F.col("n_symbols") <= F.col("n_words")) & (20 * F.col("n_dup_lines") <= F.col("n_words"))
    model = train(with_text_columns(docs, text_measures, MEASURES, MEASURED_BYTES).filter(plain))
    folder = new_scratch_dir(spark, "perplexity_rules")
    with_log_perplexity(docs, model, also=text_measures, also_ddl=MEASURES, keep_text=False).write.parquet(folder)
    scores = spark.read.parquet(folder).withColumn("base_failed", base_failed)
    quarter = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000)
    bands = scores.filter(plain).groupBy("lang").agg(quarter.alias("q")).select(
        F.col("lang").alias("band_lang"), F.col("q")[1].alias("middle"),
        F.greatest(BAND_WIDTH * (F.col("q")[2] - F.col("q")[0]), F.lit(LEAST_WIDTH)).alias("width"))
    judged = scores.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    inside = F.coalesce(F.abs(F.col("log_perplexity") - F.col("middle")) <= F.col("width"), F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & inside).alias("kept"), F.exp("log_perplexity").alias("perplexity"),
                         F.exp(F.col("middle") - F.col("width")).alias("lower_bound"), F.exp(F.col("middle") + F.col("width")).alias("upper_bound"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict for every document of ``documents``."""
    return judge(read_table(spark, folder, "documents"))
