"""Single Spark calls that stand for simple stream-API steps (made-up input)."""

from pyspark.sql import functions as F

from eventlane.operators.rebalance import rebalance_counts


def test_sequence_filter_and_rebalance(spark):
    numbers = spark.range(0, 101)                       # both ends included
    kept = numbers.where(F.col("id") > 10)
    assert kept.count() == 90
    counts = sorted(r.n for r in rebalance_counts(kept, 3).collect())
    assert sum(counts) == 90 and counts[-1] - counts[0] <= kept.rdd.getNumPartitions()


def test_literal_tables_typed_values_and_literal_column(spark):
    values = spark.sql("SELECT * FROM VALUES (1), (2), (3), (4), (5) AS t(a)")
    assert [r.a for r in values.orderBy("a").collect()] == [1, 2, 3, 4, 5]
    students = spark.range(1).select(F.inline(F.array(
        F.struct(F.lit(1).cast("string").alias("id"), F.lit("ABC").alias("name")),
        F.struct(F.lit(2).cast("bigint").cast("string").alias("id"), F.lit("ABCDE").alias("name")))))
    with_address = students.withColumn("address", F.lit("wuxi"))
    assert sorted(map(tuple, with_address.collect())) == [("1", "ABC", "wuxi"), ("2", "ABCDE", "wuxi")]
    renamed = with_address.toDF("sid", "sname", "city")
    assert renamed.columns == ["sid", "sname", "city"]


def test_rebalanced_readings_keep_every_row(spark, small):
    from eventlane.plans import traffic
    counts = [r.n for r in traffic.rebalance_counts_job(spark, small).collect()]
    kept = traffic.readings(spark, small).where("speed > 10").count()
    assert sum(counts) == kept and len(counts) <= 12


def test_recommended_settings_fill_only_unset_options(spark):
    from eventlane.config import RECOMMENDED_CONF, apply_recommended
    explicit = dict(spark.sparkContext.getConf().getAll())
    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    try:
        apply_recommended(spark)
        for key, value in RECOMMENDED_CONF.items():
            want = explicit[key] if key in explicit else value
            assert spark.conf.get(key) == want, key
    finally:
        for key, value in before.items():
            if value is not None:
                spark.conf.set(key, value)
            else:
                spark.conf.unset(key)
