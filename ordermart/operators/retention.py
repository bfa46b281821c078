"""Customers who have long been inactive, over all tables that name them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.rules import strip_space
from ordermart.functions.time import utc_date

# The day on which a row of each table shows its customer active, and the name of its row count.
ACTIVITY = {
    "raw_orders": (lambda: utc_date(F.col("loaded_at")), "raw_rows"),
    "order_history": (lambda: F.col("order_date"), "clean_rows"),
    "mart_orders": (lambda: F.col("order_date"), "mart_rows"),
}


def customer() -> Column:
    """The customer of a row: its id whatever its case and outer white space; NULL if it has none."""
    return F.nullif(F.lower(strip_space(F.col("customer_id"))), F.lit(""))


def inactive_customers(tables: dict[str, DataFrame], cutoff: dt.date) -> DataFrame:
    """Customers last active before `cutoff`, with that day and their rows in each table.

    Customers without any date are not among them.
    """
    counts = []
    for name, (day, _) in ACTIVITY.items():
        rows = tables[name].select(customer().alias("customer"), day().alias("day")).where("customer IS NOT NULL")
        counts.append(rows.groupBy("customer").agg(F.max("day").alias("day"), F.count("*").alias("n")).withColumn("name", F.lit(name)))
    per_table = [F.sum(F.when(F.col("name") == name, F.col("n")).otherwise(0)).alias(count) for name, (_, count) in ACTIVITY.items()]
    found = reduce(DataFrame.unionByName, counts).groupBy("customer").agg(F.max("day").alias("last_activity"), *per_table)
    return found.where(F.col("last_activity") < F.lit(cutoff))


def without_customers(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """`rows` without those of the customers in `gone`; rows without a customer stay."""
    keyed = rows.withColumn("_customer", customer())
    return keyed.join(gone.select(F.col("customer").alias("_customer")), "_customer", "left_anti").select(*rows.columns)
