"""Mixing of sources to target weights by whole documents.

A source's budget of words is filled in three steps: as many whole passes over the source as fit,
the same share of its documents of every length, and then the exact rest.  Documents of one length
are interchangeable, so a source is fitted from its table of lengths and counts: a bounded knapsack
over lengths hits the rest to the word wherever the lengths allow it.  Which documents of a length
are taken follows from a seeded hash of their ids.  A source of w words has at most sqrt(2 w)
lengths, so the table stays small where the source is not.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators.keys import ensure_checkpoint_dir, number_rows

WORD = r"[^\x20\x09-\x0D]+"
# Words left to the knapsack, at most, besides one document of the smallest length.
KNAPSACK = 1 << 16
# Parts into which the documents of one source and length are split for ranking.
RANK_BITS = 8


def targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """`source`, `no`, `source_size` and `target`: all words shared out by weight, none above its cap."""
    numbered = number_rows(sizes, [F.col("source").asc_nulls_last()], "no")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("no") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighted = numbered.select("source", "no", "source_size", weight.alias("weight")).checkpoint()
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    share, before = 0.0, -1.0
    while share != before:  # a word count for each unit of weight; it only grows
        before = share
        capped = F.col("source_size") * most <= F.lit(share) * F.col("weight")
        full, rest = weighted.agg(F.sum(F.when(capped, F.col("source_size") * most)), F.sum(F.when(~capped, F.col("weight")))).first()
        share = (total - (full or 0)) / rest if rest else share
    return weighted.select("source", "no", "source_size", F.least(F.col("source_size") * F.lit(float(most)), F.lit(share) * F.col("weight")).alias("target"))


def fit(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to the budget or just below."""
    total = max(int(sizes @ counts), 1)
    taken = np.array([n * budget // total for n in counts.tolist()], np.int64)  # the products can exceed 64 bits
    left = budget - int(sizes @ taken)
    order = np.argsort(-sizes)
    for i in order:
        if left <= KNAPSACK:
            break
        more = min(int(counts[i] - taken[i]), (left - KNAPSACK) // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    last = np.zeros(left + 1, np.int64)
    items: list[tuple[int, int]] = []
    for i in order[::-1]:
        if reached[left] or sizes[i] > left:
            break
        free, many = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while free > 0:
            many = min(many, free)
            width = many * int(sizes[i])
            if width <= left:
                new = np.zeros(left + 1, bool)
                new[width:] = reached[: left + 1 - width]
                new &= ~reached
                last[new] = len(items)
                reached |= new
                items.append((i, many))
            free -= many
            many *= 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, many = items[last[at]]
        taken[i] += many
        at -= many * int(sizes[i])
    return taken


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 42) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target.

    Reads `doc_id`, `source` and `text`; returns `doc_id`, `source`, `size` (words), `source_size`,
    `target` (words of its source in the mix), `copies` and `taken` (`copies` * `size`), with one row
    for each row of `docs`.  Sources take the weights in turn, by code point, a NULL source last.
    No document is taken more than `most` times: what a source's target exceeds that by goes to the
    others by weight.  NULL texts have size 0.  Documents that tie in the seeded hash are told apart
    by id and place, so reruns over the same rows agree.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), F.monotonically_increasing_id().alias("place")).checkpoint()
    aimed = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = aimed.withColumn("passes", whole.cast("long"))
    plan = plan.withColumn("rest", F.floor("target") - F.col("passes") * F.col("source_size")).withColumnRenamed("source", "of").checkpoint()
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = placed.withColumn("order", order).withColumn("part", F.shiftrightunsigned("order", 64 - RANK_BITS))

    def fitted(lengths: pd.DataFrame) -> pd.DataFrame:
        extra = fit(lengths["size"].to_numpy(), lengths["n"].to_numpy(), int(lengths["rest"].iloc[0]))
        return lengths[["no", "size"]].assign(extra=extra)

    parts = placed.where("size > 0").groupBy("no", "size", "part").agg(F.count("*").alias("n"), F.first("rest").alias("rest")).checkpoint()
    lengths = parts.groupBy("no", "size").agg(F.sum("n").alias("n"), F.first("rest").alias("rest"))
    extra = lengths.groupBy("no").applyInPandas(fitted, "no long, size long, extra long")
    before = F.sum("n").over(Window.partitionBy("no", "size").orderBy("part")) - F.col("n")
    allowed = parts.withColumn("before", before).join(extra, ["no", "size"]).select("no", "size", "part", (F.col("extra") - F.col("before")).alias("allowed"))
    rank = F.row_number().over(Window.partitionBy("no", "size", "part").orderBy("order", "doc_id", "place"))
    ranked = placed.withColumn("rank", rank).join(allowed, ["no", "size", "part"], "left")
    copies = F.col("passes") + F.coalesce((F.col("rank") <= F.col("allowed")).cast("long"), F.lit(0))
    return ranked.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 takes from each document."""
    mixed = mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken; rows that share an id are taken alike."""
    found = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed id")).agg(F.max("copies").alias("mixed copies"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("mixed id"))).where(F.col("mixed copies") > 0)
    return joined.withColumn("mixed copies", F.explode(F.sequence(F.lit(1), "mixed copies"))).select(*[docs[c] for c in docs.columns])
