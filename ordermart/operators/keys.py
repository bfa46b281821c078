"""Dense, ordered surrogate numbers without a single-task window.

A global ``row_number()`` without ``partitionBy`` runs in one task, which is fine for five
new categories and wrong for millions of new product names.  `number_rows` instead

1. range-partitions the rows on the ordering columns and sorts within partitions,
2. checkpoints that layout (reliable checkpoint under ``spark.checkpoint.dir``) so the
   per-partition counts and the numbering see the same rows in the same places,
3. counts rows per partition (one tiny row per partition), turns the counts into offsets,
   and broadcasts them - their size is bounded by the partition count, not the data,
4. numbers each row as ``offset(partition) + position within partition + 1``.

The work is two narrow passes over the checkpoint plus one range shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id() = partition index << 33 | row position


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's ``spark.checkpoint.dir``; fall back to a folder in the warehouse."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        from ordermart.sources.tables import WAREHOUSE_CONF, default_warehouse_root

        if not sc.master.startswith("local") and not spark.conf.get(WAREHOUSE_CONF, None):
            raise ValueError(f"set spark.checkpoint.dir or {WAREHOUSE_CONF} to a folder that all executors share")

        configured = default_warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)


def number_rows(df: DataFrame, order: list[Column | str], name: str = "rn", partitions: int | None = None) -> DataFrame:
    """Add column `name` = 1, 2, ... following ascending `order` (ties in arbitrary order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    laid_out = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    placed = laid_out.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    numbered = placed.join(F.broadcast(offsets), "_part")
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    return numbered.withColumn(name, F.col("_offset") + position + 1).drop("_part", "_mid", "_offset")


# Most groups whose first numbers are shipped to every task rather than joined by a shuffle.
BROADCAST_MAX_GROUPS = 100_000


def number_within(df: DataFrame, group: str, order: list[Column | str], name: str = "rn") -> DataFrame:
    """Number rows 1, 2, ... within each `group`, following ascending `order`.

    Rows are numbered once over (group, order); a group's numbers are then shifted by its
    first number.  The (group, first) table has one row per group and is broadcast after its
    size is counted, so a few large groups never meet in a few shuffle tasks.
    """
    numbered = number_rows(df, [F.col(group)] + [F.col(c) if isinstance(c, str) else c for c in order], "_g_rn")
    first = numbered.groupBy(group).agg(F.min("_g_rn").alias("_g_first"))
    if first.count() <= BROADCAST_MAX_GROUPS:
        first = F.broadcast(first)
    return numbered.join(first, group).withColumn(name, F.col("_g_rn") - F.col("_g_first") + 1).drop("_g_rn", "_g_first")
