"""Language identification by cross-parsing entropy.

Each language is learned as the suffix automaton of a bounded sample of
labelled text.  A document is cut, once per language, into the longest phrases
that occur in that language's sample; the better the sample explains it, the
fewer phrases it takes.  The automata are flat tables, so many stretches of
text are parsed at once, one byte a step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.llm.bytetext import pieces
from eventlane.sources.tables import read_table

#: Bytes of labelled text that each language is learned from, at most.
SAMPLE_BYTES = 48_000
#: Characters that one text gives to the sample, at most.
SLICE = 2_000
#: Different bytes that a table tells apart; all rarer ones count as one.
SYMBOLS = 56
#: Documents are parsed in stretches of so many bytes.
STRETCH = 256


def suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    follow, length, link, last = [{}], [0], [-1], 0
    for symbol in symbols:
        new, state = len(follow), last
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        while state != -1 and symbol not in follow[state]:
            follow[state][symbol] = new
            state = link[state]
        if state != -1:
            target = follow[state][symbol]
            if length[target] != length[state] + 1:
                clone = len(follow)
                follow.append(dict(follow[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = clone
                while state != -1 and follow[state].get(symbol) == target:
                    follow[state][symbol] = clone
                    state = link[state]
                target = clone
            link[new] = target
        last = new
    return follow


def phrase_table(follow: list[dict[int, int]], width: int) -> np.ndarray:
    """[state * width + symbol] -> 2 * next state, plus 1 where a new phrase
    begins; the last symbol is padding and changes nothing."""
    start = np.array([follow[0].get(s, 0) for s in range(width)], np.int32)
    table = np.tile(start * 2 + 1, (len(follow), 1)).astype(np.int32)
    for state, nexts in enumerate(follow):
        if state and nexts:
            table[state, list(nexts)] = np.fromiter(nexts.values(), np.int32, len(nexts)) * 2
    table[:, width - 1] = np.arange(len(follow), dtype=np.int32) * 2
    return table.ravel()


def letters(text: str) -> Column:
    """A text's words in lower case, with everything else between them as one
    space: signs and figures say little about the language."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")


def learn(labelled: DataFrame) -> dict:
    """Tables by language from rows (lang, text).  Of each language, different
    texts are taken in the order of their hashes until SAMPLE_BYTES are full, the
    same on every run, and of a long text only SLICE characters: every language
    with a letter has a sample, and neither long texts nor copies fill it alone."""
    slices = labelled.select("lang", F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{SLICE - 1}}}", 0).alias("text")).filter("text <> ''")
    slices = slices.withColumn("draw", F.xxhash64("text").bitwiseAND((1 << 63) - 1)).withColumn("level", F.floor(F.log2(F.col("draw") + F.lit(1.0))))
    sizes = slices.groupBy("lang", "draw", "level").agg(F.max(F.octet_length(letters("text"))).alias("size"))
    filled, levels = Counter(), {}  # each level holds about as many texts as all below it
    for row in sizes.groupBy("lang", "level").agg(F.sum("size").alias("total")).orderBy("level").collect():
        if filled[row.lang] < SAMPLE_BYTES:
            filled[row.lang] += row.total
            levels[row.lang] = row.level
    samples, last = dict.fromkeys(levels, b""), F.lit(-1)
    for lang, level in levels.items():
        last = F.when(F.col("lang") == lang, level).otherwise(last)
    drawn = slices.filter(F.col("level") <= last).groupBy("lang", "draw").agg(F.min("text").alias("text"))
    for row in drawn.select("lang", "draw", letters("text").alias("text")).orderBy("draw", "lang").toLocalIterator():
        if len(samples[row.lang]) < SAMPLE_BYTES:
            samples[row.lang] += row.text.encode() + b" "
    if not samples:
        return {"codes": np.zeros(256, np.uint8), "width": 2, "tables": {}}
    samples = {lang: text[:SAMPLE_BYTES] for lang, text in samples.items()}
    common = [b for b, _ in Counter(b"".join(samples.values())).most_common(SYMBOLS)]
    codes = np.full(256, len(common), np.uint8)
    codes[common] = np.arange(len(common))
    width = len(common) + 2
    tables = {}
    for lang in sorted(samples):
        symbols = codes[np.frombuffer(samples[lang], np.uint8)].tobytes()
        tables[lang] = phrase_table(suffix_automaton(symbols), width), np.log(len(symbols) + 1)
    return {"codes": codes, "width": width, "tables": tables}


def _phrases(table: np.ndarray, steps: np.ndarray, width: int) -> np.ndarray:
    """Phrases of every stretch; ``steps`` holds one row for each step."""
    state, count = np.zeros(steps.shape[1], np.int32), np.zeros(steps.shape[1], np.int32)
    for symbols in steps:
        state = table[(state >> 1) * width + symbols]
        count += state & 1
    return count


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """(doc_id, lang_pred, score) from doc_id and whole text.  The score is the
    share of phrases that the best language saves against the second best.  A
    text that is null or has no letter is ``und`` with score 0."""
    langs, width = list(model["tables"]), model["width"]
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for part, texts in pieces(batches):
            sizes = np.diff(texts.offsets)
            each = -(-sizes // STRETCH)
            owner = np.repeat(np.arange(len(texts)), each)
            begin = texts.offsets[:-1][owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each))
            symbols = np.r_[model["codes"][texts.data], np.full(STRETCH, width - 1, np.uint8)]
            at = begin[None, :] + np.arange(STRETCH)[:, None]
            steps = np.where(at < texts.offsets[1:][owner][None, :], symbols[at], np.uint8(width - 1))
            cost = np.stack([np.bincount(owner, _phrases(table, steps, width), len(texts)) * weight for table, weight in model["tables"].values()])
            best = cost.argmin(0)
            ranked = np.sort(cost, 0)
            second = ranked[1] if len(langs) > 1 else np.full(len(texts), np.inf)
            score = np.clip(1 - ranked[0] / np.maximum(second, 1), 0, 1)
            told = part.column("letters").fill_null(False).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([langs[b] if t else "und" for b, t in zip(best, told, strict=True)]), pa.array(np.where(told, score, 0.0))], ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", letters("text").alias("text"), F.col("text").rlike(r"\p{L}").alias("letters"))
    if not langs:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out():
    """A quarter of the documents, told by their id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn(docs.filter(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text"))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
