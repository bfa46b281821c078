"""Estimates over valid orders: distinct counts, quantiles, heavy hitters and sampled shares.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna summary behind ``percentile_approx``; both merge partial sketches per task,
so a group's cost is a fixed-size sketch however many rows it holds.  Sampling is a seeded hash
of ``ingest_seq``, so the same seed picks the same rows on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import rules
from ordermart.functions.time import month_start
from ordermart.operators.cleanse import parsed_raw, valid_orders

# Relative standard deviation asked of HyperLogLog++ (the estimate is well within 5%).
DISTINCT_RSD = 0.01
# Size of the sketch for sizing loads: 2 ** 16 registers, a relative error of about 0.4%.
ORDER_ID_SKETCH_BITS = 16
# Accuracy of percentile_approx: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def unit_draw(seed: int, key, tag: str):
    """A uniform value in [0, 1) determined by (seed, key, tag) only."""
    h = F.xxhash64(F.lit(int(seed)), key, F.lit(tag))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def distinct_customers_by_month(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    v = valid_orders(raw)
    return v.groupBy(month_start(F.col("order_date")).alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers")
    )


def price_quantiles_by_category(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    v = valid_orders(raw)
    q = F.percentile_approx(F.col("price"), [0.5, 0.9, 0.99], accuracy)
    return v.groupBy("product_category").agg(q.alias("q")).select(
        "product_category",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def top_product_names(raw: DataFrame, share: float = 0.005) -> DataFrame:
    """Names carried by at least `share` of valid rows, with their row counts.

    Counting per name with map-side combining ships at most one partial count per name and
    task, which is the same order of traffic as merging per-task frequency sketches, and the
    counts come out exact.  The threshold needs the total row count first (one scalar).
    """
    v = valid_orders(raw).select("product_name")
    total = v.count()
    counts = v.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share * total)).select("product_name", F.col("n").cast("double").alias("est_rows"))


def distinct_order_ids(raw: DataFrame, sketch_bits: int = ORDER_ID_SKETCH_BITS) -> DataFrame:
    v = valid_orders(raw)
    return v.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", sketch_bits)).cast("double").alias("est_orders"),
        F.count(F.lit(1)).alias("valid_rows"),
    )


def sampled_reason_shares(raw: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Share of each reject reason (and ``valid``) in a Bernoulli sample of the raw rows."""
    spark = raw.sparkSession
    sample = raw.where(unit_draw(seed, F.col("ingest_seq"), "sample") < F.lit(float(fraction)))
    reasons = parsed_raw(sample).select(F.coalesce(F.col("reason"), F.lit("valid")).alias("reason"))
    counts = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    m = F.sum("n").over(Window.partitionBy())  # over the eight reason rows
    all_reasons = spark.createDataFrame([(r,) for r in rules.REASONS + ["valid"]], "reason string")
    joined = all_reasons.join(F.broadcast(counts), "reason", "left").fillna(0, ["n"])
    return joined.select(
        "reason",
        F.coalesce(m, F.lit(0)).cast("long").alias("sampled_rows"),
        F.when(m > 0, F.col("n") / m).otherwise(F.lit(0.0)).cast("double").alias("est_share"),
    )
