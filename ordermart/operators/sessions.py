"""Sessions of a customer's arriving orders, built piece by piece as batches come in.

Times are microseconds.  Rows of one customer within the same stretch of `gap` length always belong together,
so a batch is first summed to at most one piece for each customer and stretch; a customer with a large share of all
rows has few pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.rules import not_blank
from ordermart.operators.keys import ensure_checkpoint_dir


def with_lateness(rows: DataFrame, lateness: int, latest: int | None) -> DataFrame:
    """Raw rows with `time` and whether they are `late`: more than `lateness` behind a row that arrived before.

    `latest` is the latest time of all batches before.  The latest time so far is found within ordered
    partitions, each of which starts from that of the partitions before it.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    laid = rows.withColumn("time", F.unix_micros("loaded_at")).repartitionByRange("ingest_seq").sortWithinPartitions("ingest_seq").checkpoint()
    laid = laid.withColumn("part", F.spark_partition_id())
    earlier = lambda window: F.max("time").over(window.rowsBetween(Window.unboundedPreceding, -1))
    tops = laid.groupBy("part").agg(F.max("time").alias("time")).select("part", earlier(Window.orderBy("part")).alias("border"))  # a row for each partition
    before = F.greatest(earlier(Window.partitionBy("part").orderBy("ingest_seq")), F.col("border"), F.lit(latest).cast("long"))
    late = F.coalesce(before - F.col("time") > lateness, F.lit(False))
    return laid.join(F.broadcast(tops), "part").withColumn("late", late).drop("part", "border")


def pieces(rows: DataFrame, gap: int) -> DataFrame:
    """The rows of customers, summed to (`customer_id`, `start`, `end`, `row_count`) within each stretch of `gap`."""
    named = rows.where(not_blank(F.col("customer_id")))
    sums = [F.min("time").alias("start"), F.max("time").alias("end"), F.count("*").alias("row_count")]
    return named.groupBy("customer_id", F.floor(F.col("time") / gap).alias("stretch")).agg(*sums).drop("stretch")


def joined(parts: DataFrame, gap: int) -> DataFrame:
    """Pieces joined to sessions wherever the next begins at most `gap` after all before it have ended."""
    by_start = Window.partitionBy("customer_id").orderBy("start", "end")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") - reach > gap, F.lit(True)).cast("int")
    numbered = parts.withColumn("new", new).withColumn("session", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    sums = [F.min("start").alias("start"), F.max("end").alias("end"), F.sum("row_count").alias("row_count")]
    return numbered.groupBy("customer_id", "session").agg(*sums).drop("session")
