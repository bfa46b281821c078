"""Rare spellings of a value that are probably misspellings of a frequent one.

Two texts are at most k edits apart only if some k characters can be deleted from each so that both become
the same.  So every spelling is filed under all texts that deletions make of it, and only spellings that
share one are compared: the work follows the number of distinct values, not that of their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.dimensions import folded

DIMS = ["product_name", "region", "status"]


def deletions(text: Column, most: int) -> Column:
    """Hashes of the text and of what is left of it after deleting up to `most` characters, in an array."""

    def shorter(left: Column) -> Column:
        size = F.length(left["text"])
        places = F.when(left["at"] <= size, F.sequence(left["at"], size)).otherwise(F.array().cast("array<int>"))
        # only characters from the last deletion on are deleted, so that no choice of them comes up twice
        return F.transform(places, lambda at: F.struct(F.concat(F.substr(left["text"], F.lit(1), at - 1), F.substr(left["text"], at + 1)).alias("text"), at.alias("at")))

    level = F.array(F.struct(text.alias("text"), F.lit(1).alias("at")))
    found = [level]
    for _ in range(most):
        level = F.flatten(F.transform(level, shorter))
        found.append(level)
    return F.transform(F.concat(*found), lambda left: F.xxhash64(left["text"]))


def spellings(orders: DataFrame, dims: list[str] = DIMS) -> DataFrame:
    """Each `dim`'s spellings with their `orders`; case, outer white space and Unicode form don't count, nor do empty values."""
    values = F.explode(F.array(*[F.struct(F.lit(dim).alias("dim"), F.col(dim).alias("value")) for dim in dims])).alias("v")
    counts = orders.select(values).groupBy("v.dim", "v.value").agg(F.count("*").alias("orders"))
    return counts.groupBy("dim", folded(F.col("value")).alias("spelling")).agg(F.sum("orders").alias("orders")).where("spelling != ''")


def misspelt(orders: DataFrame, max_edits: int = 2, min_ratio: float = 20) -> DataFrame:
    """Spellings that lie at most `max_edits` edits from one with at least `min_ratio` times as many orders.

    The suggestion is the nearest such spelling, then the most frequent, then the lowest in code-point order.
    """
    found = spellings(orders).checkpoint()
    filed = found.withColumn("left", F.explode(F.array_distinct(deletions(F.col("spelling"), max_edits))))
    frequent = filed.where(F.col("orders") >= min_ratio).select("dim", "left", F.col("spelling").alias("suggestion"), F.col("orders").alias("suggestion_orders"))
    met = filed.join(frequent, ["dim", "left"]).where((F.col("spelling") != F.col("suggestion")) & (F.col("suggestion_orders") >= F.col("orders") * min_ratio))
    pairs = met.drop("left").distinct().withColumn("edits", F.levenshtein("spelling", "suggestion", max_edits)).where("edits >= 0")
    best = F.min_by(F.struct("suggestion", "suggestion_orders", "edits"), F.struct("edits", -F.col("suggestion_orders"), "suggestion"))
    return pairs.groupBy("dim", "spelling", "orders").agg(best.alias("best")).select("dim", "spelling", "orders", "best.*")
