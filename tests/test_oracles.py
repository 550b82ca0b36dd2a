"""Every job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest
from eventlane.plans import traffic, words
from eventlane.streaming import jobs, jobs_sql

from .oracle import assert_same

PROJECTED = [
    (jobs.line_index_documents_job, jobs_sql.LINE_INDEX_DOCUMENTS_SQL, ["doc_id", "message"]),
    (jobs.word_index_insert_job, jobs_sql.WORD_INDEX_INSERT_SQL, ["line_id", "position", "word"]),
]


def _folders(data_dir):
    found = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        found.append(os.path.join(data_dir, "odd"))
    elif os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("job,sql,cols", PROJECTED, ids=[c[0].__name__ for c in PROJECTED])
def test_job_matches_reference_sql_on_stable_columns(spark, small, job, sql, cols):
    assert_same(job(spark, small).select(*cols), small, sql)


def test_approximate_distinct_cars_within_bounds(spark, small):
    approx = traffic.distinct_cars_per_channel_approx_job(spark, small)
    from pyspark.sql import functions as F
    r = traffic.readings(spark, small).where("event_ts IS NOT NULL AND car_id IS NOT NULL")
    exact = (r.withColumn("hour_start", F.timestamp_micros(F.floor(F.unix_micros("event_ts") / 3600000000) * 3600000000))
              .groupBy("channel_id", "hour_start").agg(F.countDistinct("car_id").alias("e"), F.count(F.lit(1)).alias("n")))
    joined = approx.join(exact, ["channel_id", "hour_start"], "full")
    assert joined.where("e IS NULL OR approx_cars IS NULL").count() == 0
    assert joined.where("n_readings != n").count() == 0
    bad = joined.where("(e >= 1000 AND abs(approx_cars - e) > 0.05 * e) OR "
                       "(e < 1000 AND abs(approx_cars - e) > greatest(0.1 * e, 3))")
    assert bad.count() == 0


def test_speed_quantiles_within_rank_bounds(spark, small):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    q = traffic.speed_quantiles_per_channel_approx_job(spark, small)
    r = traffic.readings(spark, small).where("speed IS NOT NULL")
    w = Window.partitionBy("channel_id").orderBy("speed")
    ranked = r.select("channel_id", "speed", F.row_number().over(w).alias("pos"),
                      F.count(F.lit(1)).over(Window.partitionBy("channel_id")).alias("n"))
    for col, p in (("p50_speed", 0.5), ("p95_speed", 0.95)):
        ok = (q.join(ranked, "channel_id").where(F.col("speed") == F.col(col))
               .where(F.abs(F.col("pos") - F.ceil(F.col("n") * p)) <= F.greatest(F.lit(1.0), F.col("n") * 0.01))
               .select("channel_id").distinct())
        assert ok.count() == q.count(), col
