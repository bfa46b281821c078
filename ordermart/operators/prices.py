"""Each order's price beside that of the same product's order before it.

A product can hold a large share of all orders, so products are not handed to one task each.  All orders
are laid out over ordered partitions by product, date and id, each looks back within its partition, and the
first of a partition looks at the last row of the partition before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.keys import ensure_checkpoint_dir


def price_changes(orders: DataFrame) -> DataFrame:
    """Orders with the id and price of their product's previous one and the change; NULL for its first."""
    ensure_checkpoint_dir(orders.sparkSession)
    order = ["product_name", "order_date", "order_id"]
    laid = orders.select("order_id", "product_name", "order_date", "price").repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    laid = laid.withColumns({"part": F.spark_partition_id(), "row": F.struct("product_name", F.col("order_id").alias("previous_order_id"), F.col("price").alias("previous_price"))})
    ends = laid.groupBy("part").agg(F.max_by("row", F.struct(*order)).alias("end"))
    ends = ends.select("part", F.lag("end").over(Window.orderBy("part")).alias("end"))  # one row for each partition
    before = F.coalesce(F.lag("row").over(Window.partitionBy("part").orderBy(*order)), F.col("end"))
    found = laid.join(F.broadcast(ends), "part").withColumn("before", before)
    found = found.withColumn("before", F.when(F.col("before.product_name").eqNullSafe(F.col("product_name")), F.col("before")))
    change = (F.col("price") - F.col("before.previous_price")).cast("decimal(11,2)")
    return found.select("order_id", "product_name", "order_date", "price", "before.previous_order_id", "before.previous_price", change.alias("price_change"))
