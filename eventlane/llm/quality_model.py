"""Quality classifier: perplexity under an n-gram model of trusted text, and
words that tell toxic texts from trusted ones, both cut by language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.config import new_scratch_dir
from eventlane.llm.columns import unused
from eventlane.llm.ngram_model import Model, train, with_log_perplexity
from eventlane.llm.toxic_words import evidence_by, telling_words
from eventlane.sources.tables import read_table

#: A language's cuts are so high that this share of its trusted texts is kept.
QUANTILE = 0.99
#: A cut lies at least so far above the median (natural log of perplexity per byte).
LEAST_REACH = 0.05
#: A text's mean is taken as if so many bytes of median text stood beside it,
#: so that a handful of odd letters doesn't condemn a short text.
PRIOR_BYTES = 200
#: A text is never called toxic on less evidence (natural log of odds).
LEAST_EVIDENCE = 2.0


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents that people marked as good and not toxic."""
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id").distinct()


def toxic_ids(labels: DataFrame) -> DataFrame:
    """Documents that people marked as toxic."""
    return labels.filter("toxic = 1").select("doc_id").distinct()


def _excess(log_perplexity, middle, text):
    """Log perplexity above the language's median, shrunk for short texts."""
    size = F.octet_length(text) if text is not None else F.col("n_bytes")
    return (log_perplexity - middle) * size / (size + PRIOR_BYTES)


def fit(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None) -> tuple[Model, DataFrame, DataFrame, DataFrame]:
    """From documents (doc_id, lang, text) and the ids of trusted and of toxic
    ones, if any: the model, the telling words, the scores of all documents, and each
    language's median and cuts."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "lang", "text")
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0  # the model must not know the texts that the cuts come from
    folder = new_scratch_dir(spark, "quality_model")
    marks = trusted.filter(~apart).select("doc_id", F.lit(0).alias("toxic"))
    if toxic is not None:
        marks = marks.unionAll(toxic.select("doc_id", F.lit(1)))
    marks = marks.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    docs.join(marks.hint("merge"), "doc_id").drop("doc_id").write.parquet(f"{folder}/learned")  # ids are as many as documents: never broadcast
    learned = spark.read.parquet(f"{folder}/learned")
    model = train(learned.filter("toxic = 0"))
    telling_words(learned).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    sized = docs.withColumn("n_bytes", F.octet_length("text"))
    with_log_perplexity(sized, model, also=evidence_by(words), also_ddl="evidence double", keep_text=False).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    good = scores.join(trusted.filter(apart), "doc_id", "left_semi").filter("log_perplexity IS NOT NULL")
    middles = good.groupBy(F.col("lang").alias("cut_lang")).agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("middle"))
    excess = _excess(F.col("log_perplexity"), F.col("middle"), None)
    cuts = good.join(middles, F.col("lang").eqNullSafe(F.col("cut_lang"))).groupBy("cut_lang", "middle").agg(
        F.greatest(F.percentile_approx(excess, QUANTILE, 10_000), F.lit(LEAST_REACH)).alias("reach"),
        F.greatest(F.percentile_approx("evidence", QUANTILE, 10_000), F.lit(LEAST_EVIDENCE)).alias("most_evidence"))
    cuts.write.parquet(f"{folder}/cuts")
    return model, words, scores, spark.read.parquet(f"{folder}/cuts")


def _good(log_perplexity, evidence, middle, reach, most_evidence, text=None):
    """Whether a text with a score is kept; without cuts of its language, only
    LEAST_EVIDENCE speaks against it."""
    usual = F.coalesce(_excess(log_perplexity, middle, text) <= reach, F.lit(True))
    return log_perplexity.isNotNull() & usual & (evidence <= F.coalesce(most_evidence, F.lit(LEAST_EVIDENCE)))


def classify(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None) -> DataFrame:
    """doc_id, perplexity (per byte), median of its language and verdict ``kept``.

    A null or empty text is not kept.  A language without trusted text has no
    cut for perplexity; its texts are kept unless their words are toxic.
    """
    _, _, scores, cuts = fit(docs, trusted, toxic)
    judged = scores.join(cuts, F.col("lang").eqNullSafe(F.col("cut_lang")), "left")
    kept = _good(*(F.col(c) for c in ("log_perplexity", "evidence", "middle", "reach", "most_evidence")))
    return judged.select("doc_id", F.exp("log_perplexity").alias("perplexity"), F.exp("middle").alias("language_median"), kept.alias("kept"))


def keep_good(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None) -> DataFrame:
    """The documents that classify() keeps, with all their columns; texts are
    scored again in place, which is cheaper than to move them."""
    model, words, _, cuts = fit(docs, trusted, toxic)
    score, evidence = unused(docs, "log_perplexity"), unused(docs, "evidence")
    scored = with_log_perplexity(docs, model, score, evidence_by(words), f"{evidence} double")
    names = {c: unused(scored, c) for c in cuts.columns}
    cuts = cuts.select(*(F.col(c).alias(name) for c, name in names.items()))
    good = _good(*(F.col(c) for c in (score, evidence, names["middle"], names["reach"], names["most_evidence"])), F.col("text"))
    own = (F.col(f"`{c.replace('`', '``')}`") for c in docs.columns)
    return scored.join(cuts, F.col("lang").eqNullSafe(F.col(names["cut_lang"])), "left").filter(good).select(*own)


def quality_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every document of ``documents``, learned from ``labels``."""
    labels = read_table(spark, folder, "labels")
    return classify(read_table(spark, folder, "documents"), trusted_ids(labels), toxic_ids(labels))
