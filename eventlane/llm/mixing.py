"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlane.config import new_scratch_dir
from eventlane.llm.columns import unused
from eventlane.sources.tables import read_table

WEIGHTS = (3, 1, 2)
#: The mix holds so many times the words of the input; a source gives at most
#: so many times its own words.
TOTAL, MOST = 1.5, 2.0


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources take the weights in turn, by code point, null last.  All share
    ``total`` times the sizes by weight; what a source can't take, because it
    would exceed ``most`` times its size, goes to the others by weight.  So
    there is one level to which every source is filled, its weight times that,
    unless it is full before.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    rows = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place - 1) % len(weights) + 1))
    rows = rows.withColumn("full", F.lit(most) * F.col("source_size")).withColumn("full_at", F.col("full") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.lit(total) * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    rows = rows.withColumn("level", level)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return rows.withColumn("target", F.least(F.col("full"), F.coalesce(F.col("weight") * level, F.col("full")))).select("source", "source_size", "n_docs", "target")


def mix(docs: DataFrame, size: Column, seed: int = 7) -> DataFrame:
    """All rows with their columns, and a struct ``mixed`` (size, source_size,
    target, copies): how often the mix takes each.

    Every row of a source expects target / source_size copies.  The rows stand
    in a fixed order; the running sum of their expected copies starts at the
    source's random offset, and each integer that a row's sum passes is a copy.
    The order deals rows by hash into groups of about the square root of the
    table and sorts each group by size, so that every size is drawn evenly and
    no task sorts more than one group.  Null is a source like any other; a
    source without words takes nothing.
    """
    spark, folder = docs.sparkSession, new_scratch_dir(docs.sparkSession, "mixing")
    names = {n: unused(docs, n) for n in ("mixed", "_size", "_key", "_group", "_start", "_about")}
    key, group, start, about = (names[n] for n in ("_key", "_group", "_start", "_about"))
    docs = docs.withColumn(names["_size"], size).withColumn(key, F.struct("source"))
    sources = docs.groupBy("source").agg(F.sum(names["_size"]).alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    chunk = F.ceil(F.sqrt(F.sum("n_docs").over(Window.partitionBy())))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\0"))), F.lit(1 << 20)) / (1 << 20)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    source_targets(sources).select(
        F.struct("source").alias(key), F.struct("source_size", "target", copies.alias("each"), offset.alias("offset"), F.ceil(F.col("n_docs") / chunk).alias("groups")).alias(about),
    ).write.parquet(f"{folder}/sources")
    by_source = spark.read.parquet(f"{folder}/sources")
    hashed = F.xxhash64(F.lit(seed), "doc_id")
    dealt = docs.join(by_source, key).withColumn(group, F.pmod(hashed, F.col(about)["groups"]))
    before = Window.partitionBy(key).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    dealt.groupBy(key, group).agg(F.count(F.lit(1)).alias("n")).select(key, group, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(start)).write.parquet(f"{folder}/groups")
    dealt = dealt.join(spark.read.parquet(f"{folder}/groups"), [key, group])
    place = F.col(start) + F.row_number().over(Window.partitionBy(key, group).orderBy(names["_size"], hashed))
    at = lambda n: F.floor(n * F.col(about)["each"] + F.col(about)["offset"])
    return dealt.withColumn(names["mixed"], F.struct(F.col(names["_size"]).alias("size"), F.col(about)["source_size"].alias("source_size"), F.col(about)["target"].alias("target"), (at(place) - at(place - 1)).alias("copies"))).drop(names["_size"], key, group, start, about)


def take(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, its own columns only."""
    mixed = unused(docs, "mixed")
    taken = mix(docs, word_count())
    return taken.withColumn(mixed, F.explode(F.array_repeat(F.lit(0), F.col(mixed)["copies"].cast("int")))).drop(mixed)


def source_mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of ``documents`` the mix takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix(docs, word_count()).select("doc_id", "mixed.size", "mixed.source_size", "mixed.target", (F.col("mixed.copies") * F.col("mixed.size")).alias("taken"))
