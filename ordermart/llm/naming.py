"""Integer names for equal values: sorted, numbered and free of collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_pair(text: Column, seed: int) -> Column:
    """128 bits of a text, as a struct of two longs."""
    return F.struct(F.xxhash64(F.lit(2 * seed), text).alias("a"), F.xxhash64(F.lit(2 * seed + 1), text).alias("b"))


def named_pairs(pairs: DataFrame) -> DataFrame:
    """Each distinct (`a`, `b`) of longs with a `name`: an integer that grows in the pairs' order."""
    ordered = pairs.select("a", "b").distinct().repartitionByRange("a", "b").sortWithinPartitions("a", "b")
    return ordered.withColumn("name", F.monotonically_increasing_id()).checkpoint()
