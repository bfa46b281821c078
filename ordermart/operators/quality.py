"""Data-quality checks over the mart and the check log.

Each check counts violations among mart rows dated in an inclusive period (NULL dates never
count).  0 violations is ``passed`` with no message, anything else ``failed`` with a message
``Обнаружено <n> <what>``; a check that cannot run is logged as ``error``.

All checks of a run are answered by one job: rows are grouped by ``order_id`` (partial
aggregation first, so a hot id collapses map-side) while the four row checks are summed in the
same aggregate, then one global aggregate adds the groups up.  Extra grouping columns (such as
the order month) give every month's checks in the same single pass.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.functions.rules import as_date


def _incomplete() -> Column:
    return F.col("order_id").isNull() | F.col("total_amount").isNull()


def _invalid_status() -> Column:
    return F.col("status").isNotNull() & ~F.col("status").isin(*schemas.ACCEPTED_STATUSES)


def _inaccurate() -> Column:
    both = F.col("total_amount").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
    return both & (F.col("total_amount") != F.col("price") * F.col("quantity"))


def _cancelled_nonzero() -> Column:
    return (
        (F.col("status") == F.lit(schemas.CANCELLED_STATUS))
        & F.col("total_amount").isNotNull()
        & (F.col("total_amount") != F.lit(0))
    )


@dataclasses.dataclass(frozen=True)
class Check:
    key: str
    check_type: str
    noun: str
    flag: Callable[[], Column] | None  # per-row violation; None for the key-uniqueness check
    needs: tuple[str, ...]


# The five checks in the order they run and are logged, with their log labels.
CHECKS = [
    Check("duplicate_keys", "уникальность", "дубликатов order_id", None, ("order_id",)),
    Check("incomplete", "полнота", "записей с пропущенными критическими полями", _incomplete, ("order_id", "total_amount")),
    Check("invalid_status", "валидность", "недопустимых статусов", _invalid_status, ("status",)),
    Check("inaccurate", "правильность", "несоответствий total_amount = price * quantity", _inaccurate, ("total_amount", "price", "quantity")),
    Check("cancelled_nonzero", "непротиворечивость", "отмененных заказов с ненулевой суммой", _cancelled_nonzero, ("status", "total_amount")),
]
CHECKS_BY_KEY = {c.key: c for c in CHECKS}
ERROR_PREFIX = "Ошибка выполнения: "


def in_period(rows: DataFrame, start, end) -> DataFrame:
    """Rows whose order_date lies in the inclusive period."""
    return rows.where(F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def violation_counts(rows: DataFrame, checks: list[Check] = CHECKS, by: list[str] = ()) -> DataFrame:
    """One row per `by` group with a bigint violation count per check (column = check key)."""
    by = list(by)
    row_checks = [c for c in checks if c.flag is not None]
    if any(c.flag is None for c in checks):
        per_key = rows.groupBy(*by, "order_id").agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(c.flag()).alias(c.key) for c in row_checks]
        )
        aggs = [F.count_if(F.col("_rows") > 1).alias("duplicate_keys")] + [
            F.coalesce(F.sum(c.key), F.lit(0)).alias(c.key) for c in row_checks
        ] + [F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_count")]
        out = per_key.groupBy(*by).agg(*aggs)
    else:
        out = rows.groupBy(*by).agg(*[F.count_if(c.flag()).alias(c.key) for c in row_checks], F.count(F.lit(1)).alias("rows_count"))
    return out.select(*by, "rows_count", *[F.col(c.key).cast("long") for c in checks])


def outcome(check: Check, n: int | None, error: str | None = None) -> dict:
    """Status and message of one check result."""
    if error is not None:
        return {"check_type": check.check_type, "violations": None, "status": "error", "error_message": ERROR_PREFIX + error}
    if n == 0:
        return {"check_type": check.check_type, "violations": 0, "status": "passed", "error_message": None}
    return {"check_type": check.check_type, "violations": n, "status": "failed", "error_message": f"Обнаружено {n} {check.noun}"}


def outcome_columns(n: Column, check: Check) -> list[Column]:
    """(status, error_message) of a check as columns over a violation count."""
    return [
        F.when(n == 0, F.lit("passed")).otherwise(F.lit("failed")).alias("status"),
        F.when(n == 0, F.lit(None).cast("string")).otherwise(F.format_string(f"Обнаружено %d {check.noun}", n)).alias("error_message"),
    ]


def single_check(rows: DataFrame, check: Check, start, end) -> DataFrame:
    """One-row report (check_type, violations, status, error_message) of one check."""
    counts = violation_counts(in_period(rows, start, end), [check])
    n = F.col(check.key)
    return counts.select(F.lit(check.check_type).alias("check_type"), n.alias("violations"), *outcome_columns(n, check))


def _error_text(exc: BaseException) -> str:
    return str(exc).strip() or type(exc).__name__


def run_checks(rows: DataFrame, start, end, checks: list[Check] = CHECKS) -> list[dict]:
    """Results of every check in order; a check that cannot run becomes an ``error`` result.

    Checks are first resolved one by one against the rows' schema, so a missing column marks
    only the checks that need it.  The rest run together in one job; if that job fails they
    are retried one at a time, each failure isolated to its own check.
    """
    period = in_period(rows, start, end)
    errors: dict[str, str] = {}
    runnable = []
    for c in checks:
        try:
            period.select(*c.needs, *([c.flag()] if c.flag else [])).schema
            runnable.append(c)
        except PySparkException as exc:
            errors[c.key] = _error_text(exc)
    counts: dict[str, int] = {}
    if runnable:
        try:
            row = violation_counts(period, runnable).first()
            counts = {c.key: int(row[c.key]) for c in runnable}
        except Exception:  # a runtime failure: isolate it by running checks singly
            for c in runnable:
                try:
                    counts[c.key] = int(violation_counts(period, [c]).first()[c.key])
                except Exception as exc:
                    errors[c.key] = _error_text(exc)
    return [outcome(c, counts.get(c.key), errors.get(c.key)) for c in checks]


def log_rows(spark: SparkSession, results: list[dict], first_id: int, table_name: str, run_ts: dt.datetime) -> DataFrame:
    """Check-log rows for `results`, numbered from `first_id`."""
    rows = [
        (first_id + i, r["check_type"], table_name, run_ts, r["status"], r["error_message"])
        for i, r in enumerate(results)
    ]
    return spark.createDataFrame(rows, schemas.DQ_LOG)


def next_check_id(log: DataFrame) -> int:
    """One more than the largest logged check_id (1 for an empty log)."""
    top = log.agg(F.max("check_id")).first()[0]
    return int(top or 0) + 1


def invalid_status_breakdown(rows: DataFrame, start, end) -> DataFrame:
    """(status, row_count) of each status the validity check rejects."""
    return (
        in_period(rows, start, end)
        .where(_invalid_status())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def latest_status(log: DataFrame) -> DataFrame:
    """Latest result per (table_name, check_type), ties by highest check_id, plus failed runs.

    One aggregate: ``max_by`` over a (execution_date, check_id) ordering key picks the latest
    row without a sort of the whole log.
    """
    key = F.struct("execution_date", "check_id")
    latest = F.max_by(F.struct("check_id", "execution_date", "status", "error_message"), key)
    return (
        log.groupBy("table_name", "check_type")
        .agg(latest.alias("l"), F.count_if(F.col("status").isin("failed", "error")).alias("failed_runs"))
        .select(
            "table_name", "check_type", "l.check_id", "l.execution_date", "l.status", "l.error_message",
            F.col("failed_runs").cast("long"),
        )
    )


def failure_rate_by_month(log: DataFrame) -> DataFrame:
    """Outcomes per (month of execution, check_type) with the failed-or-error share."""
    g = log.groupBy(F.trunc(F.col("execution_date").cast("date"), "month").alias("run_month"), "check_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "passed").alias("passed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "error").alias("errors"),
    )
    return g.select(
        "run_month", "check_type",
        F.col("runs").cast("long"), F.col("passed").cast("long"), F.col("failed").cast("long"), F.col("errors").cast("long"),
        ((F.col("failed") + F.col("errors")) / F.col("runs")).cast("double").alias("fail_share"),
    )


def trend_by_table(log: DataFrame) -> DataFrame:
    """Per checked table and month of execution: the failed-or-error share and its change.

    The log is first reduced to one row per (table, month), so the month-over-month window
    runs over a table's months, never over its log rows.  ``prev_fail_share`` is the share of
    the table's previous logged month (NULL for its first); ``fail_share_change`` is the
    difference.  A NULL table name is its own group.
    """
    g = log.groupBy("table_name", F.trunc(F.col("execution_date").cast("date"), "month").alias("run_month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status").isin("failed", "error")).alias("failed_or_error"),
    )
    share = (F.col("failed_or_error") / F.col("runs")).cast("double")
    prev = F.lag("fail_share").over(Window.partitionBy("table_name").orderBy("run_month"))
    return (
        g.select("table_name", "run_month", F.col("runs").cast("long"), F.col("failed_or_error").cast("long"), share.alias("fail_share"))
        .withColumn("prev_fail_share", prev)
        .withColumn("fail_share_change", F.col("fail_share") - F.col("prev_fail_share"))
    )
