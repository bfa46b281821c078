"""Staging and cleaning jobs: raw batch -> staged raw table -> clean order table."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas
from ordermart.operators import cleanse, reports, sequence
from ordermart.sources.tables import Warehouse, month_end, month_starts, parse_month, read_source

log = logging.getLogger(__name__)

DEFAULT_START = "2022-01-01"
DEFAULT_END = "2025-01-31"


def over_long(limit: int = schemas.RAW_TEXT_LIMIT):
    """True when any business text value is longer than `limit` characters."""
    cond = F.lit(False)
    for c in schemas.RAW_TEXT_COLUMNS:
        cond = cond | F.coalesce(F.length(c) > limit, F.lit(False))
    return cond


def stage_batch(batch: DataFrame, wh: Warehouse) -> int:
    """Replace the staged raw table with `batch`; rows with an over-long value are quarantined.

    Values are kept exactly as read.  Returns the number of staged rows.  Over-long rows are
    counted while the staged table is written, so the batch is read a second time only when
    there is something to quarantine.
    """
    flagged = batch.select(*schemas.RAW_ORDERS.fieldNames()).withColumn("_long", over_long())
    long_rows = Observation(f"long_rows_{uuid.uuid4().hex[:6]}")
    kept = flagged.observe(long_rows, F.count_if(F.col("_long")).alias("n")).where(~F.col("_long")).drop("_long")
    rows = wh.overwrite("raw_orders", kept)
    if long_rows.get["n"]:
        wh.overwrite("raw_orders_quarantine", flagged.where("_long").drop("_long"))
    else:
        wh.overwrite("raw_orders_quarantine", wh.spark.createDataFrame([], kept.schema))
    return rows


def stage_raw_orders(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Stage the raw batch of `source_dir`; returns the staged table."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "stage_raw_orders")
    batch = read_source(spark, source_dir, "raw_orders")
    rows = stage_batch(batch, wh)
    log.info("staged %d raw rows", rows)
    return wh.read("raw_orders")


def valid_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row passing the period loader's rules, typed; no dedupe, no period."""
    return cleanse.valid_orders(read_source(spark, source_dir, "raw_orders"))


def raw_order_rejects(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Quarantine rejected raw rows with the first rule they break; returns (ingest_seq, reason)."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "raw_order_rejects")
    rejects = cleanse.rejected_orders(read_source(spark, source_dir, "raw_orders"))
    wh.overwrite("raw_orders_rejects", rejects)
    return wh.read("raw_orders_rejects", None).select("ingest_seq", "reason")


def load_clean_full(wh: Warehouse) -> int:
    """Rebuild the clean table from all staged rows (first non-NULL-valid row per order id)."""
    return wh.overwrite("order_history", cleanse.clean_full_rows(wh.read("raw_orders")))


def clean_orders_full(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    wh = Warehouse.resolve(spark, source_dir, warehouse, "clean_orders_full")
    load_clean_full(wh)
    return wh.read("order_history")


def load_clean_period(wh: Warehouse, start, end) -> int:
    """Replace one inclusive period of the clean table from the staged rows; returns new rows."""
    new = cleanse.clean_period_rows(wh.read("raw_orders"), start, end)
    return wh.replace_date_range("order_history", new, start, end)


def clean_orders_period(
    spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END, warehouse=None
) -> DataFrame:
    """Replace a period of the clean table; returns the clean table afterwards."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "clean_orders_period")
    load_clean_period(wh, start_date, end_date)
    return wh.read("order_history")


def clean_period_row_count(
    spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END, warehouse=None
) -> DataFrame:
    """Run a period load and report the rows it wrote, counted during the write."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "clean_period_row_count")
    rows = load_clean_period(wh, start_date, end_date)
    return spark.createDataFrame([(rows,)], "rows_written bigint")


# ------------------------------------------------------------------ resumable monthly reloads


def _finished_months(wh: Warehouse, job: str) -> set[dt.date]:
    name = f"_progress_{job}"
    if not wh.has(name):
        return set()
    return {r["month"] for r in wh.read(name, None).select("month").collect()}


def _record_month(wh: Warehouse, job: str, month: dt.date) -> None:
    row = wh.spark.createDataFrame([(month, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], "month date, finished_at timestamp_ntz")
    wh.append_rows(f"_progress_{job}", row)


def stage_month_rows(wh: Warehouse, months: list[dt.date], job: str) -> str:
    """Write the new clean rows of every month in one pass over the raw table.

    Rows are deduplicated per (month, order id), partitioned by month and kept until the job
    ends, so each month step reads one small partition instead of scanning the raw table.
    The staging table is written once per job; a resumed job reuses it.
    """
    name = f"_stage_{job}"
    if not wh.has(name):
        first, last = min(months), month_end(max(months))
        valid = cleanse.valid_orders(cleanse.in_period(wh.read("raw_orders"), first, last))
        monthly = valid.withColumn("_month", F.trunc("order_date", "month")).where(F.col("_month").isin(months))
        new = monthly.withColumn("_key", F.struct("_month", "order_id"))
        firsts = cleanse.keep_first(new, "_key").drop("_key")
        wh.write_partitioned(name, firsts, "_month")
    return name


def reload_months(
    wh: Warehouse, months: list[dt.date], job: str, on_month_done: Callable[[dt.date], None] | None = None
) -> list[dt.date]:
    """Replace each month of the clean table in ascending order, recording finished months.

    A month already recorded as finished is skipped, so a rerun after a stop resumes at the
    first unfinished month.  Replacing a whole month does not depend on the month's earlier
    contents, so a month interrupted mid-write is simply redone.  Returns the months done now.
    """
    done = _finished_months(wh, job)
    todo = [m for m in sorted(months) if m not in done]
    if not todo:
        return []
    staged = stage_month_rows(wh, sorted(months), job)
    schema = T.StructType(schemas.CLEAN_ORDERS.fields + [T.StructField("_month", T.DateType(), True)])
    ran = []
    for m in todo:
        new = wh.spark.read.schema(schema).parquet(wh.path(staged)).where(F.col("_month") == F.lit(m)).drop("_month")
        wh.replace_date_range("order_history", new, m, month_end(m), laid_out=True)
        _record_month(wh, job, m)
        ran.append(m)
        if on_month_done is not None:
            on_month_done(m)
    return ran


def backfill_clean_orders_monthly(
    spark: SparkSession, source_dir: str, first_month="2023-01", last_month="2024-12", warehouse=None, on_month_done=None
) -> DataFrame:
    """Rebuild the clean table month by month over a span (resumable); returns the final table."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "backfill_clean_orders_monthly")
    first, last = parse_month(first_month), parse_month(last_month)
    run = wh.open_run("backfill", first, last)
    reload_months(wh, month_starts(first, month_end(last)), run, on_month_done)
    wh.close_run(run)
    return wh.read("order_history")


def stale_months(raw: DataFrame, last_load_ts) -> list[dt.date]:
    """Order months holding valid rows staged after `last_load_ts` (one row per month)."""
    stale = reports.periods_to_reload(raw, reports.as_of(last_load_ts)).select("period_start").collect()
    return sorted(r["period_start"] for r in stale)


def reload_stale_periods(
    spark: SparkSession, source_dir: str, last_load_ts="2024-07-01 00:00:00", warehouse=None, on_month_done=None
) -> DataFrame:
    """Reload every month that received valid rows after the last load (resumable)."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "reload_stale_periods")
    run = wh.open_run("reload_stale", str(last_load_ts))
    plan_name = f"_plan_{run}"
    if wh.has(plan_name):
        months = [r["month"] for r in wh.read(plan_name, None).collect()]
    else:
        months = stale_months(wh.read("raw_orders"), last_load_ts)
        spark.createDataFrame([(m,) for m in months], "month date").write.mode("overwrite").parquet(wh.path(plan_name))
    reload_months(wh, months, run, on_month_done)
    wh.close_run(run)
    return wh.read("order_history")


def recover_typo_orders(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Write the orders that cleaning loses to typing errors alone to `recovered_orders`; returns them."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "recover_typo_orders")
    found = cleanse.recovered_orders(wh.read("raw_orders"))
    wh.overwrite("recovered_orders", found.select("order_id", "ingest_seq", *schemas.CLEAN_COLUMNS[1:]))
    return wh.read("recovered_orders")


def restore_overwritten_orders(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Give orders that arrived under another order's number their own number back; returns them.

    Writes them to `restored_orders` and rebuilds the clean table with their own numbers, so that cleaning
    no longer loses them as repeats.  The raw rows stay as they are.
    """
    wh = Warehouse.resolve(spark, source_dir, warehouse, "restore_overwritten_orders")
    raw = wh.read("raw_orders")
    wh.overwrite("restored_orders", sequence.restored_orders(raw))
    restored = wh.read("restored_orders")
    wh.overwrite("order_history", sequence.clean_rows_with(raw, restored))
    return restored


def order_version_history(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Write every version of every valid order to `order_versions`; returns them."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "order_version_history")
    wh.overwrite("order_versions", cleanse.order_versions(wh.read("raw_orders")))
    return wh.read("order_versions")


def clean_orders_strict(
    spark: SparkSession, source_dir: str, first_month="2023-01", last_month="2024-12", warehouse=None
) -> DataFrame:
    """Reload the clean table by month, leaving months with a value that cannot be converted as they are.

    Returns a row for each month: whether it was loaded, its selected and unconvertible rows, and its
    clean rows afterwards.  An offending row of each failed month is logged.
    """
    wh = Warehouse.resolve(spark, source_dir, warehouse, "clean_orders_strict")
    first, end = parse_month(first_month), month_end(parse_month(last_month))
    months = month_starts(first, end)
    bad = F.when(~F.col("convertible"), F.struct("ingest_seq", "order_id", "quantity", "price"))
    counts = cleanse.strictly_selected(wh.read("raw_orders"), first, end).groupBy("order_month").agg(
        F.count("*").alias("selected"), F.count(bad).alias("unconvertible"), F.min(bad).alias("example")
    )
    found = {r["order_month"]: r for r in counts.collect()}  # one row for each month
    failed = {m for m, r in found.items() if r["unconvertible"]}
    for m in sorted(failed):
        log.warning("month %s not loaded: cannot convert %s", m, found[m]["example"].asDict())
    run = wh.open_run("strict", first, end)
    reload_months(wh, [m for m in months if m not in failed], run)
    wh.close_run(run)
    outcome = [
        (m, "failed" if m in failed else "loaded", found[m]["selected"] if m in found else 0, found[m]["unconvertible"] if m in found else 0)
        for m in months
    ]
    report = spark.createDataFrame(outcome, "order_month date, outcome string, selected_rows bigint, unconvertible_rows bigint")
    after = wh.read("order_history", months=months).groupBy(F.trunc("order_date", "month").alias("order_month")).agg(F.count("*").alias("clean_rows"))
    return report.join(after, "order_month", "left").fillna(0, ["clean_rows"])
