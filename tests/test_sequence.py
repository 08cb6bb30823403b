"""Consecutive numbering without a single-partition window."""

from pyspark.sql import functions as F

from benchlake.functions.sequence import number_by_key, number_rows


def test_number_rows_follows_order(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("v", (F.col("id") * 7919) % 1000)
    out = number_rows(df, "pos", order=[F.desc("v")]).collect()
    by_pos = sorted(out, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(1, 1001))
    assert [r.v for r in by_pos] == sorted((r.v for r in out), reverse=True)


def test_number_by_key_is_dense_and_repeatable(spark):
    df = spark.range(0, 500, 1, 5).withColumn("k", F.concat(F.lit("k"), F.col("id").cast("string")))
    first = {r.k: r.n for r in number_by_key(df, "n", ["k"], start=11).collect()}
    again = {r.k: r.n for r in number_by_key(df.repartition(3), "n", ["k"], start=11).collect()}
    assert sorted(first.values()) == list(range(11, 511))
    assert first == again
