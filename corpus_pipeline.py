"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables
``labels`` and ``benchmark``, and returns documents with the same columns.
run() writes the result of every stage below the shared checkpoint folder and
reads it again, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlane.config import new_scratch_dir
from eventlane.llm import decontamination, mixing, near_duplicates, prefix_free, quality_model
from eventlane.sources.tables import read_table


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep what reads like the texts that people labelled as good, and not like toxic ones."""
    labels = read_table(spark, folder, "labels")
    return quality_model.keep_good(docs, quality_model.trusted_ids(labels), quality_model.toxic_ids(labels))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def new_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out what an earlier document says in the same words."""
    return prefix_free.remove_repeated_bytes(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every source as often as its weight asks for."""
    return mixing.take(docs)


STAGES = [
    ("quality", good_text),
    ("near_duplicates", one_of_each),
    ("repeated_text", new_text),
    ("decontamination", unseen_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    target = new_scratch_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
