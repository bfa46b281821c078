"""Removal of customers whom the warehouse may no longer keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.rules import as_date
from ordermart.operators import retention
from ordermart.sources.tables import MONTHLY_TABLES, Warehouse


def remove_customers(wh: Warehouse, name: str, gone: DataFrame, run: str) -> None:
    """Remove the customers' rows from a table; of a monthly one, only months that have such rows are written."""
    if name not in MONTHLY_TABLES:
        # the rows that stay are written beside the table first, as it can't be read while it is replaced
        kept = f"kept_{name}_{run}"
        if not wh.has(kept):
            wh.overwrite(kept, retention.without_customers(wh.read(name), gone))
        wh.overwrite(name, wh.read(kept))
        return
    rows = wh.read(name)
    theirs = rows.withColumn("customer", retention.customer()).join(gone, "customer", "left_semi")
    months = [row["month"] for row in theirs.select(F.trunc("order_date", "month").alias("month")).distinct().collect()]
    if months:
        wh.replace_months(name, retention.without_customers(wh.read(name, months=months), gone), months)


def expire_inactive_customers(spark: SparkSession, source_dir: str, cutoff="2024-01-01", warehouse=None) -> DataFrame:
    """Remove customers last active before `cutoff` from raw, clean and mart orders; returns them.

    The dictionaries stay as they are.  Who goes is written down first, so a call after a stop removes the
    same customers from the tables that still have them, and returns the same.
    """
    wh = Warehouse.resolve(spark, source_dir, warehouse, "expire_inactive_customers")
    run = wh.open_run("expire", str(cutoff))
    plan = f"expired_{run}"
    if not wh.has(plan):
        found = retention.inactive_customers({name: wh.read(name) for name in retention.ACTIVITY}, as_date(cutoff))
        wh.overwrite(plan, found)
    gone = wh.read(plan)
    for name in retention.ACTIVITY:
        remove_customers(wh, name, gone, run)
    wh.close_run(run)
    return gone
