"""Reruns, stable ids, emptied ranges, appends and resumable month-by-month jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import LOADED_AT, clean_row, raw_frame, raw_row, write_source
from ordermart import schemas
from ordermart.plans import cleaning, mart, quality
from ordermart.sources.tables import Warehouse

D = dt.date


def rows_of(df, cols=schemas.CLEAN_COLUMNS):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture
def source(spark, folder):
    raw = raw_frame(
        spark,
        [
            raw_row(1),
            raw_row(2, order_date="2024-03-20"),
            raw_row(3, order_date="2024-04-02"),
            raw_row(12, order_date="2025-01-01"),
            raw_row(13, order_id="ORD000012"),
            raw_row(14, order_date="2024-05-05", loaded_at=dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)),
        ],
    )
    history = spark.createDataFrame(
        [
            clean_row(100, D(2024, 3, 1)),
            clean_row(101, D(2024, 3, 25)),
            clean_row(102, None),
            clean_row(103, D(2023, 7, 1)),
            clean_row(103, D(2023, 7, 1)),
        ],
        schemas.CLEAN_ORDERS,
    )
    return write_source(spark, f"{folder}/src", raw_orders=raw, order_history=history)


def test_period_reload_twice_changes_nothing(spark, source, folder):
    wh = Warehouse(spark, f"{folder}/wh", source)
    cleaning.load_clean_period(wh, "2024-03-01", "2024-03-31")
    first = rows_of(wh.read("order_history"))
    cleaning.load_clean_period(wh, "2024-03-01", "2024-03-31")
    assert rows_of(wh.read("order_history")) == first


def test_mid_month_range_keeps_other_days_and_null_dates(spark, source, folder):
    wh = Warehouse(spark, f"{folder}/wh", source)
    cleaning.load_clean_period(wh, "2024-03-10", "2024-03-31")
    ids = sorted((r["order_id"], r["order_date"]) for r in wh.read("order_history").collect())
    assert (100, D(2024, 3, 1)) in ids and (102, None) in ids and (103, D(2023, 7, 1)) in ids
    assert (101, D(2024, 3, 25)) not in ids
    assert (1, D(2024, 3, 15)) in ids and (2, D(2024, 3, 20)) in ids
    # the same again on an existing warehouse table (partition rewrite path)
    cleaning.load_clean_period(wh, "2024-03-10", "2024-03-31")
    assert sorted((r["order_id"], r["order_date"]) for r in wh.read("order_history").collect()) == ids


def test_period_without_valid_rows_becomes_empty(spark, source, folder):
    wh = Warehouse(spark, f"{folder}/wh", source)
    cleaning.load_clean_period(wh, "2024-03-01", "2024-03-31")
    assert cleaning.load_clean_period(wh, "2023-07-01", "2023-07-31") == 0
    assert wh.read("order_history").where(F.col("order_date") == D(2023, 7, 1)).count() == 0
    assert wh.read("order_history").where(F.col("order_id") == 102).count() == 1


def test_reversed_range_changes_nothing(spark, source, folder):
    wh = Warehouse(spark, f"{folder}/wh", source)
    before = rows_of(wh.read("order_history"))
    assert cleaning.load_clean_period(wh, "2024-12-31", "2024-01-01") == 0
    assert rows_of(wh.read("order_history")) == before


def test_two_periods_store_an_order_twice(spark, source, folder):
    wh = Warehouse(spark, f"{folder}/wh", source)
    cleaning.load_clean_period(wh, "2024-01-01", "2024-12-31")
    cleaning.load_clean_period(wh, "2025-01-01", "2025-12-31")
    assert wh.read("order_history").where(F.col("order_id") == 12).count() == 2


def test_row_count_is_counted_while_writing(spark, source, folder):
    wh = Warehouse(spark, f"{folder}/wh", source)
    assert cleaning.load_clean_period(wh, "2024-01-01", "2024-12-31") == 5


class Stop(Exception):
    pass


def test_monthly_backfill_resumes_after_a_stop(spark, source, folder):
    straight = Warehouse(spark, f"{folder}/a", source)
    cleaning.reload_months(straight, [D(2024, m, 1) for m in (3, 4, 5)], "t")
    stopped = Warehouse(spark, f"{folder}/b", source)

    def stop_after_april(m):
        if m == D(2024, 4, 1):
            raise Stop()

    with pytest.raises(Stop):
        cleaning.reload_months(stopped, [D(2024, m, 1) for m in (3, 4, 5)], "t", stop_after_april)
    ran = cleaning.reload_months(Warehouse(spark, f"{folder}/b", source), [D(2024, m, 1) for m in (3, 4, 5)], "t")
    assert ran == [D(2024, 5, 1)]
    assert rows_of(Warehouse(spark, f"{folder}/b", source).read("order_history")) == rows_of(straight.read("order_history"))


def test_quality_backfill_resumes_without_gaps(spark, source, folder):
    wh = Warehouse(spark, f"{folder}/wh", source)
    mart.append_period(wh, "2024-01-01", "2024-12-31")
    months = [D(2024, m, 1) for m in (3, 4, 5)]

    def stop(m):
        if m == D(2024, 3, 1):
            raise Stop()

    with pytest.raises(Stop):
        quality.backfill_quality(wh, months, "t", "2025-02-01 00:00:00", stop)
    out = quality.backfill_quality(Warehouse(spark, f"{folder}/wh", source), months, "t", "2025-02-01 00:00:00")
    ids = sorted(r["check_id"] for r in out.collect())
    assert ids == list(range(1, 16))
    assert sorted(r["check_id"] for r in wh.read("dq_log").collect()) == ids


def test_stale_months_follow_late_arrivals(spark, source):
    from ordermart.sources.tables import read_source

    months = cleaning.stale_months(read_source(spark, source, "raw_orders"), "2024-07-01 00:00:00")
    assert months == [D(2024, 5, 1)]
    assert LOADED_AT < dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def test_staging_quarantines_over_long_rows_and_restages_cleanly(spark, folder):
    wh = Warehouse(spark, f"{folder}/wh", f"{folder}/none")
    batch = raw_frame(spark, [raw_row(1), raw_row(2, product_name="ж" * 101), raw_row(3)])
    assert cleaning.stage_batch(batch, wh) == 2
    assert sorted(r["ingest_seq"] for r in wh.read("raw_orders").collect()) == [1, 3]
    assert [r["ingest_seq"] for r in wh.read("raw_orders_quarantine").collect()] == [2]
    assert cleaning.stage_batch(raw_frame(spark, [raw_row(4)]), wh) == 1
    assert [r["ingest_seq"] for r in wh.read("raw_orders").collect()] == [4]
    assert wh.read("raw_orders_quarantine").count() == 0
