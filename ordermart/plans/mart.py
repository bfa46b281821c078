"""Mart jobs: star lookup, period loads, repairs and the mart view."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators import mart, quality, summaries
from ordermart.operators.keys import ensure_checkpoint_dir
from ordermart.sources.tables import MONTH, Warehouse, parse_month, read_source, source_below, source_path, written_months


def period_mart_rows(wh: Warehouse, start, end) -> DataFrame:
    """Clean rows dated in the period with their dictionary ids (repeats kept)."""
    clean = quality.in_period(wh.read("order_history"), start, end)
    return mart.attach_ids(clean, wh.read("known_members"))


def append_period(wh: Warehouse, start, end) -> tuple[DataFrame, int]:
    """Append a period's clean rows to the mart; existing mart rows stay as they are."""
    rows = period_mart_rows(wh, start, end)
    return rows, wh.append("mart_orders", rows)


def attach_dimension_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean row with its five dictionary ids, without writing."""
    return mart.attach_ids(read_source(spark, source_dir, "order_history"), read_source(spark, source_dir, "known_members"))


def load_mart(spark: SparkSession, source_dir: str, start_date="2023-01-01", end_date="2024-12-31", warehouse=None) -> DataFrame:
    """Append a period to the mart; returns exactly the appended rows."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "load_mart")
    rows, _ = append_period(wh, start_date, end_date)
    return rows


def load_mart_replace_range(
    spark: SparkSession, source_dir: str, start_date="2024-06-01", end_date="2024-06-30", warehouse=None
) -> DataFrame:
    """Replace a period of the mart with the period's clean rows; returns the whole mart."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "load_mart_replace_range")
    wh.replace_date_range("mart_orders", period_mart_rows(wh, start_date, end_date), start_date, end_date)
    return wh.read("mart_orders")


def register_mart_view(wh: Warehouse, view_name: str = "v_order_mart") -> DataFrame:
    """Register `view_name` over the fifteen columns of the warehouse's mart, unfiltered.

    The view is defined by SQL text, so every read lists the mart's files afresh and sees its
    current contents.  Months that the warehouse has not written come from the mart below it.
    """
    cols = ", ".join(f"CAST(m.{f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.MART_ORDERS.fields)
    path = wh.path("mart_orders") if wh.has("mart_orders") else source_path(wh.spark, wh.source_dir, "mart_orders")
    selects, upper = [], ""
    while path:
        below = source_below(wh.spark, path)
        months = written_months(wh.spark, path) if below else []
        if months or not below:
            selects.append(f"SELECT {cols} FROM parquet.`{path}` AS m{upper}")
        if months:
            upper += f" LEFT ANTI JOIN (SELECT DISTINCT {MONTH} AS d FROM parquet.`{path}`) AS u{len(selects)} ON u{len(selects)}.d <=> trunc(m.order_date, 'MM')"
        path = below and source_path(wh.spark, below, "mart_orders")
    wh.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view_name}` AS {' UNION ALL '.join(selects)}")
    return wh.spark.table(f"`{view_name}`")


def mart_view(spark: SparkSession, source_dir: str, view_name: str = "v_order_mart", warehouse: str | None = None) -> DataFrame:
    """Register and return the mart view over the warehouse's mart, or that of `source_dir`."""
    return register_mart_view(Warehouse(spark, warehouse or source_dir, source_dir), view_name)


def mart_fill_missing_ids(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Fill NULL ids that now resolve, in the months that have any; returns the whole mart."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "mart_fill_missing_ids")
    missing = reduce(or_, [F.col(c).isNull() for c in schemas.ID_COLUMNS])
    months = _months_of(wh.read("mart_orders").where(missing))
    if months:
        wh.write_months("mart_orders", mart.fill_missing_ids(wh.read("mart_orders", months=months), wh.read("known_members")))
    return wh.read("mart_orders")


def _months_of(rows: DataFrame) -> list:
    """First days of the months that `rows` has, None for no date: one row for each month."""
    return [r["month"] for r in rows.select(F.trunc("order_date", "month").alias("month")).distinct().collect()]


def repair_mart_duplicates(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Collapse exact duplicate mart rows, in the months that have any; returns the whole mart."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "repair_mart_duplicates")
    repeated = wh.read("mart_orders").groupBy(*schemas.MART_COLUMNS).agg(F.count("*").alias("n")).where("n > 1")
    months = _months_of(repeated)
    if months:
        wh.write_months("mart_orders", mart.distinct_rows(wh.read("mart_orders", months=months)))
    return wh.read("mart_orders")


def check_mart_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart ids that point to no member of their dictionary."""
    return mart.orphan_ids(read_source(spark, source_dir, "mart_orders"), read_source(spark, source_dir, "known_members"))


QUARTERS = [(f"{year}-{first:02d}", f"{year}-{first + 2:02d}") for year in (2023, 2024) for first in (1, 4, 7, 10)]


def renew_summaries(wh: Warehouse) -> list | None:
    """Renew the monthly summaries of months loaded since theirs were made; returns these months, None for all.

    Summaries carry the time at which their month, or the source that still has it, was last written.
    """
    versions, source = wh.month_versions("mart_orders")
    known = {}
    if wh.has("month_summaries"):
        known = {r["order_month"]: r["version"] for r in wh.read("month_summaries", summaries.SCHEMA).select("order_month", "version").collect()}
    renewed = [month for month, version in versions.items() if month is not None and known.get(month) != version]
    if not known or any(version != source for month, version in known.items() if month not in versions):
        renewed = None
    if renewed == []:
        return renewed
    written = wh.spark.createDataFrame([*versions.items()], "order_month date, written long")
    found = summaries.monthly_summaries(wh.read("mart_orders", months=renewed)).join(F.broadcast(written), "order_month", "left")
    found = found.withColumn("version", F.coalesce("written", F.lit(source))).select(*summaries.SCHEMA.fieldNames())
    if renewed is not None:
        old = wh.read("month_summaries", summaries.SCHEMA)
        found = old.where(~F.col("order_month").isin(renewed)).union(found)
    ensure_checkpoint_dir(wh.spark)
    wh.overwrite("month_summaries", found.checkpoint().coalesce(1))  # one small row for each month
    return renewed


def mart_period_figures(spark: SparkSession, source_dir: str, periods=QUARTERS, warehouse=None) -> DataFrame:
    """Customers, returning customers and price quantiles of periods of whole months, from monthly summaries.

    `periods` holds first and last months, such as ("2024-01", "2024-03").  Only the summaries of months
    loaded since the last call are made from the mart.
    """
    wh = Warehouse.resolve(spark, source_dir, warehouse, "mart_period_figures")
    renew_summaries(wh)
    return summaries.period_figures(wh.read("month_summaries", summaries.SCHEMA), [(parse_month(a), parse_month(b)) for a, b in periods])
