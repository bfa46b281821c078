"""Distributed dense numbering equals a single-task row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.operators.keys import number_rows, number_within


def test_numbering_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(F.pmod(F.xxhash64("id"), F.lit(100000)).alias("k"), "id").repartition(7)
    got = {r["id"]: r["rn"] for r in number_rows(df, ["k", "id"]).collect()}
    want = {r["id"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(Window.orderBy("k", "id"))).collect()}
    assert got == want


def test_numbering_within_groups(spark):
    df = spark.createDataFrame([("a", "z"), ("b", "y"), ("a", "x"), ("b", "w"), ("a", "m")], "g string, v string")
    got = sorted((r["g"], r["v"], r["rn"]) for r in number_within(df, "g", ["v"]).collect())
    assert got == [("a", "m", 1), ("a", "x", 2), ("a", "z", 3), ("b", "w", 1), ("b", "y", 2)]
