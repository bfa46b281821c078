"""Groups of linked nodes: distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.keys import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, itself included, as `node` and `root`.

    `links` has columns `a` and `b` in any order and repetition; NULLs are left out.  Every round
    hands the larger neighbours of each node, and then the smaller ones, to the smallest, so a
    chain of n links needs about log n rounds and no node's neighbours are gathered in one place.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m"))

    ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    down = links.where("a != b").select(*ends).distinct().checkpoint()
    before = None
    while True:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = smallest(both).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = smallest(large)
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return down.select(F.col("a").alias("node"), F.col("b").alias("root")).union(down.select("b", "b").distinct())
