"""User-defined aggregates fold many keys at once and merge across chunks and tasks."""

from dataclasses import replace

from pyspark.sql import functions as F

from eventlane.functions import udaf


def test_steps_run_once_for_many_keys(spark):
    calls = spark.sparkContext.accumulator(0)

    def accumulate(accs, at, values):
        calls.add(1)
        udaf.LONG_SUM.accumulate(accs, at, values)

    rows = spark.range(0, 20_000, 1, 2).select(F.format_string("car %05d", F.col("id") % 7000).alias("car"), F.col("id").alias("speed"))
    rows = rows.unionByName(rows.selectExpr("CAST(NULL AS STRING) AS car", "speed")).unionByName(rows.selectExpr("car", "NULL AS speed"))
    got = udaf.apply_aggregate(rows, "car", "speed", replace(udaf.LONG_SUM, accumulate=accumulate), "total").collect()
    assert len(got) == 7000 and calls.value < 10
    assert {r.car: r.total for r in got} == {f"car {k:05d}": sum(range(k, 20_000, 7000)) for k in range(7000)}


def test_a_key_may_span_chunks(spark):
    rows = spark.range(0, 500_000, 1, 3).select((F.col("id") % 2).alias("k"), F.lit(1).cast("bigint").alias("v"))
    ones = rows.select(F.monotonically_increasing_id().alias("k"), "v").unionByName(rows.withColumn("k", -1 - F.col("k")))
    got = udaf.apply_aggregate(ones.repartition(16), "k", "v", udaf.LONG_SUM, "n").where("n <> 1").collect()
    assert sorted((r.k, r.n) for r in got) == [(-2, 250_000), (-1, 250_000)]
