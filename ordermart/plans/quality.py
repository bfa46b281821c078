"""Quality-check jobs over the mart and reports over the check log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators import quality
from ordermart.operators.dimensions import log_key_report
from ordermart.plans.dictionaries import guard_keys
from ordermart.sources.tables import Warehouse, month_end, month_starts, parse_month, read_source

DEFAULT_START = "2023-01-01"
DEFAULT_END = "2024-12-31"
DEFAULT_RUN_TS = "2025-02-01 00:00:00"


def _run_ts(value) -> dt.datetime:
    if value is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(value))


def _single(spark: SparkSession, source_dir: str, check_key: str, start_date, end_date) -> DataFrame:
    """One-row result of one check over the mart of `source_dir`."""
    rows = read_source(spark, source_dir, "mart_orders")
    return quality.single_check(rows, quality.CHECKS_BY_KEY[check_key], start_date, end_date)


def dq_uniqueness(spark, source_dir, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Order ids carried by more than one mart row in the period (NULL ids are one id)."""
    return _single(spark, source_dir, "duplicate_keys", start_date, end_date)


def dq_completeness(spark, source_dir, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Mart rows in the period missing the order id or the total."""
    return _single(spark, source_dir, "incomplete", start_date, end_date)


def dq_validity(spark, source_dir, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Mart rows in the period whose non-NULL status is not an accepted one."""
    return _single(spark, source_dir, "invalid_status", start_date, end_date)


def dq_accuracy(spark, source_dir, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Mart rows in the period whose total is not exactly price × quantity."""
    return _single(spark, source_dir, "inaccurate", start_date, end_date)


def dq_consistency(spark, source_dir, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Cancelled mart orders in the period with a non-zero total."""
    return _single(spark, source_dir, "cancelled_nonzero", start_date, end_date)


def run_suite(wh: Warehouse, start, end, run_ts=DEFAULT_RUN_TS, table_name=schemas.DEFAULT_VIEW_NAME, rows: DataFrame | None = None) -> DataFrame:
    """Run the five checks on the warehouse mart for a period and append them to the log."""
    rows = wh.read("mart_orders") if rows is None else rows
    results = quality.run_checks(rows, start, end)
    log = wh.read("dq_log")
    logged = quality.log_rows(wh.spark, results, quality.next_check_id(log), table_name, _run_ts(run_ts))
    guard_keys(log_key_report(log.unionByName(logged)))
    wh.append("dq_log", logged)
    return logged


def dq_run_suite(
    spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
    run_ts=DEFAULT_RUN_TS, table_name=schemas.DEFAULT_VIEW_NAME, warehouse=None,
) -> DataFrame:
    """Run the suite for a period; returns the five appended log rows."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "dq_run_suite")
    return run_suite(wh, start_date, end_date, run_ts, table_name)


def current_month(today) -> tuple[dt.date, dt.date]:
    """First and last day of the month containing `today`."""
    m = parse_month(today)
    return m, month_end(m)


def dq_current_month(
    spark: SparkSession, source_dir: str, today="2024-06-15", run_ts=DEFAULT_RUN_TS,
    table_name=schemas.DEFAULT_VIEW_NAME, warehouse=None,
) -> DataFrame:
    """Run the suite for the calendar month of `today`."""
    start, end = current_month(dt.date.fromisoformat(str(today)) if not isinstance(today, dt.date) else today)
    wh = Warehouse.resolve(spark, source_dir, warehouse, "dq_current_month")
    return run_suite(wh, start, end, run_ts, table_name)


BACKFILL_SCHEMA = "period_start date, check_id int, check_type string, status string, error_message string, execution_date timestamp_ntz"


def monthly_results(rows: DataFrame, months: list[dt.date]) -> dict[dt.date, list[dict]]:
    """Check results of every month, answered by one grouped job over all the months."""
    if not months:
        return {}
    span = quality.in_period(rows, months[0], month_end(months[-1])).withColumn("order_month", F.trunc("order_date", "month"))
    span = span.where(F.col("order_month").isin(months))
    errors: dict[str, str] = {}
    runnable = []
    for c in quality.CHECKS:
        try:
            span.select(*c.needs, *([c.flag()] if c.flag else [])).schema
            runnable.append(c)
        except PySparkException as exc:
            errors[c.key] = quality._error_text(exc)
    counts: dict[tuple[dt.date, str], int] = {}

    def collect(checks):
        for r in quality.violation_counts(span, checks, by=["order_month"]).collect():
            for c in checks:
                counts[(r["order_month"], c.key)] = int(r[c.key])

    if runnable:
        try:
            collect(runnable)
        except Exception:
            for c in runnable:
                try:
                    collect([c])
                except Exception as exc:
                    errors[c.key] = quality._error_text(exc)
    return {
        m: [quality.outcome(c, counts.get((m, c.key), 0), errors.get(c.key)) for c in quality.CHECKS]
        for m in months
    }


def backfill_quality(
    wh: Warehouse, months: list[dt.date], table_name: str, run_ts=None,
    on_month_done: Callable[[dt.date], None] | None = None,
) -> DataFrame:
    """Log the suite for every month in order, resumable; returns all months' result rows.

    Each month's rows are recorded in the job's progress table before they are appended to the
    log; on a restart, recorded rows missing from the log are appended first, so every month is
    logged exactly once and check ids stay gapless in month order.
    """
    spark = wh.spark
    run = wh.open_run("dq_backfill", sorted(months), table_name, str(run_ts))
    progress = f"_progress_{run}"
    done = wh.read(progress, None) if wh.has(progress) else spark.createDataFrame([], BACKFILL_SCHEMA)
    log = wh.read("dq_log")
    missing = done.join(log.select("check_id"), "check_id", "left_anti")
    if missing.take(1):
        wh.append("dq_log", missing.select(F.col("check_id"), "check_type", F.lit(table_name).alias("table_name"), "execution_date", "status", "error_message"))
        log = wh.read("dq_log")
    finished = {r["period_start"] for r in done.select("period_start").distinct().collect()}
    todo = [m for m in sorted(months) if m not in finished]
    results = monthly_results(wh.read("mart_orders"), todo)
    next_id = quality.next_check_id(log)
    for m in todo:
        ts = _run_ts(run_ts)
        batch = [
            (m, next_id + i, r["check_type"], r["status"], r["error_message"], ts) for i, r in enumerate(results[m])
        ]
        next_id += len(batch)
        rows = spark.createDataFrame(batch, BACKFILL_SCHEMA)
        wh.append_rows(progress, rows)
        wh.append("dq_log", rows.select("check_id", "check_type", F.lit(table_name).alias("table_name"), "execution_date", "status", "error_message"))
        if on_month_done is not None:
            on_month_done(m)
    wh.close_run(run)
    if not months:
        return spark.createDataFrame([], BACKFILL_SCHEMA).select("period_start", "check_id", "check_type", "status", "error_message", "execution_date")
    return wh.read(progress, None).where(F.col("period_start").isin(sorted(months))).select(
        "period_start", "check_id", "check_type", "status", "error_message", "execution_date"
    )


def dq_backfill_monthly(
    spark: SparkSession, source_dir: str, first_month="2023-01", last_month="2024-12",
    table_name=schemas.DEFAULT_VIEW_NAME, run_ts=None, warehouse=None, on_month_done=None,
) -> DataFrame:
    """Run and log the suite once per month over a span (resumable)."""
    wh = Warehouse.resolve(spark, source_dir, warehouse, "dq_backfill_monthly")
    months = month_starts(parse_month(first_month), month_end(parse_month(last_month)))
    return backfill_quality(wh, months, table_name, run_ts, on_month_done)


def dq_invalid_status_breakdown(spark: SparkSession, source_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Validity violations of a period broken down by stored status value."""
    return quality.invalid_status_breakdown(read_source(spark, source_dir, "mart_orders"), start_date, end_date)


def dq_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest logged result of each check for each checked table."""
    return quality.latest_status(read_source(spark, source_dir, "dq_log"))


def dq_failure_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check outcomes per month of execution and check type."""
    return quality.failure_rate_by_month(read_source(spark, source_dir, "dq_log"))


def dq_check_trend_by_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of failed checks per checked table and month, with the change from the month before."""
    return quality.trend_by_table(read_source(spark, source_dir, "dq_log"))
