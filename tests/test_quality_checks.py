"""Quality checks on hand-made mart rows (values made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from ordermart import schemas
from ordermart.operators import quality

D = dt.date


def mart_row(order_id, day, quantity, price, total, status):
    return (order_id, "c", day, "Книги", "том", quantity, None if price is None else Decimal(price),
            None if total is None else Decimal(total), status, "Москва", 1, 1, 1, 1, 1)


ROWS = [
    mart_row(1, D(2024, 3, 1), 2, "10.00", "20.00", "new"),
    mart_row(1, D(2024, 3, 2), 2, "10.00", "20.00", "shipped"),
    mart_row(1, D(2024, 3, 3), 2, "10.00", "20.00", "processed"),
    mart_row(None, D(2024, 3, 4), 1, "5.00", "5.00", "new"),
    mart_row(None, D(2024, 3, 5), 1, "5.00", "5.00", None),
    mart_row(2, D(2024, 3, 6), 1, "5.00", None, "отменен"),
    mart_row(3, D(2024, 3, 7), 3, "5.00", "14.00", "завершен"),
    mart_row(4, D(2024, 3, 31), 1, "5.00", "5.00", "отменен"),
    mart_row(5, D(2024, 3, 8), 1, "5.00", "5.00", "cancelled"),
    mart_row(4, D(2024, 4, 1), 1, "5.00", "9.00", "unknown"),
    mart_row(6, None, 1, "5.00", "9.00", "unknown"),
]


@pytest.fixture(scope="module")
def mart(spark):
    return spark.createDataFrame(ROWS, schemas.MART_ORDERS)


def test_march_all_fail_with_exact_counts(mart):
    res = quality.run_checks(mart, "2024-03-01", "2024-03-31")
    assert [(r["check_type"], r["violations"], r["status"]) for r in res] == [
        ("уникальность", 2, "failed"),
        ("полнота", 3, "failed"),
        ("валидность", 1, "failed"),
        ("правильность", 1, "failed"),
        ("непротиворечивость", 1, "failed"),
    ]
    assert res[0]["error_message"] == "Обнаружено 2 дубликатов order_id"
    assert res[3]["error_message"] == "Обнаружено 1 несоответствий total_amount = price * quantity"


def test_empty_month_passes(mart):
    res = quality.run_checks(mart, "2024-05-01", "2024-05-31")
    assert all(r["status"] == "passed" and r["error_message"] is None for r in res)


def test_missing_column_isolated_as_error(mart):
    res = quality.run_checks(mart.drop("price"), "2024-03-01", "2024-03-31")
    assert [r["status"] for r in res] == ["failed", "failed", "failed", "error", "failed"]
    assert res[3]["error_message"].startswith("Ошибка выполнения: ")
    assert [r["violations"] for r in res] == [2, 3, 1, None, 1]


def test_single_check_report_matches_suite(mart):
    for c in quality.CHECKS:
        row = quality.single_check(mart, c, "2024-03-01", "2024-03-31").first()
        assert row["check_type"] == c.check_type and row["status"] == "failed"


def test_monthly_grouping_equals_per_month_runs(mart):
    from pyspark.sql import functions as F

    rows = mart.where(F.col("order_date").isNotNull()).withColumn("m", F.trunc("order_date", "month"))
    by_month = {r["m"]: r for r in quality.violation_counts(rows, by=["m"]).collect()}
    april = quality.run_checks(mart, "2024-04-01", "2024-04-30")
    assert [by_month[D(2024, 4, 1)][c.key] for c in quality.CHECKS] == [r["violations"] for r in april]


def test_invalid_status_breakdown_sums_to_validity(mart):
    rows = quality.invalid_status_breakdown(mart, "2024-03-01", "2024-04-30").collect()
    assert {(r["status"], r["row_count"]) for r in rows} == {("завершен", 1), ("unknown", 1)}
