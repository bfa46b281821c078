"""Monthly summaries of the mart that can be merged: its customers and prices in sketches of fixed size.

A theta sketch holds a month's distinct customers so that months can be united and periods intersected;
a KLL sketch holds its prices so that any period's quantiles can be read.  Both stay a few
kilobytes long however many rows a month has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.rules import not_blank

# 2^14 customers are counted exactly, more within about 1 %.
CUSTOMER_SKETCH_BITS = 14
# Ranks of prices err by well below 1 %.
PRICE_SKETCH_SIZE = 800

SCHEMA = T.StructType().add("order_month", "date").add("version", "long").add("customers", "binary").add("prices", "binary")


def monthly_summaries(mart: DataFrame) -> DataFrame:
    """`customers` and `prices` of each `order_month`; NULL prices where there are none."""
    customer = F.when(not_blank(F.col("customer_id")), F.col("customer_id"))
    return mart.where("order_date IS NOT NULL").groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.theta_sketch_agg(customer, CUSTOMER_SKETCH_BITS).alias("customers"),
        F.when(F.count("price") > 0, F.kll_sketch_agg_double(F.col("price").cast("double"), PRICE_SKETCH_SIZE)).alias("prices"),
    )


def period_figures(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Customers, returning customers and price quantiles of periods, given by their first and last month.

    Returning customers also have rows in the same number of months just before.  Periods without rows are
    left out.
    """
    rows = []
    for first, last in periods:
        months = (last.year - first.year) * 12 + last.month - first.month + 1
        rows += [(first, last, own, months) for own in (True, False)]
    wanted = summaries.sparkSession.createDataFrame(rows, "first date, last date, own boolean, months int")
    shift = F.when(F.col("own"), 0).otherwise(-F.col("months"))
    month = F.explode(F.sequence(F.add_months("first", shift), F.add_months("last", shift), F.expr("interval 1 month"))).alias("order_month")
    dated = F.broadcast(wanted.select("first", "last", "own", month))
    own = lambda c: F.when(F.col("own"), F.col(c))
    merged = summaries.join(dated, "order_month").groupBy("first", "last").agg(
        F.theta_union_agg(own("customers"), CUSTOMER_SKETCH_BITS).alias("customers"),
        F.theta_union_agg(F.when(~F.col("own"), F.col("customers")), CUSTOMER_SKETCH_BITS).alias("earlier"),
        F.kll_merge_agg_double(own("prices"), PRICE_SKETCH_SIZE).alias("prices"),
        F.count_if("own").alias("months"),
        F.count(own("prices")).alias("priced"),
    ).where("months > 0")
    quantile = lambda q: F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(q)))
    return merged.select(
        F.col("first").alias("period_start"),
        F.last_day("last").alias("period_end"),
        F.theta_sketch_estimate("customers").cast("double").alias("est_customers"),
        F.theta_sketch_estimate(F.theta_intersection("customers", "earlier")).cast("double").alias("est_returning"),
        quantile(0.5).alias("p50_price"),
        quantile(0.9).alias("p90_price"),
    )
