"""Tables of several files, writes that were stopped, and runs with other parameters."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ordermart.operators.dimensions import dictionary_violations
from ordermart.plans import cleaning, mart, quality
from ordermart.sources.tables import Warehouse, read_source, written_months
from ordermart.streaming import jobs


@pytest.fixture
def source(data_root):
    return f"{data_root}/sf0.001"


def ids(df):
    return sorted(row.order_id for row in df.select("order_id").collect())


def split_copy(spark, source, folder):
    """The source's tables, each as a folder of three files."""
    for name in ("raw_orders", "order_history", "mart_orders", "known_members", "dq_log"):
        read_source(spark, source, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_tables_of_several_files(spark, source, folder):
    several = split_copy(spark, source, folder)
    for job in (jobs.stream_stage_raw_orders, jobs.stream_clean_orders, jobs.stream_dq_counts):
        expected = job(spark, source)
        assert expected.count() == job(spark, several).count() > 0


def test_a_first_write_that_was_stopped_does_not_count(spark, source, folder):
    whole = cleaning.clean_orders_period(spark, source, "2024-01-01", "2024-01-31", warehouse=f"{folder}/whole")
    os.makedirs(f"{folder}/stopped/order_history/_temporary/0")
    again = cleaning.clean_orders_period(spark, source, "2024-01-01", "2024-01-31", warehouse=f"{folder}/stopped")
    assert ids(whole) == ids(again) != []


def test_missing_raw_orders_is_an_error(spark, folder):
    with pytest.raises(Exception, match="raw_orders"):
        cleaning.clean_orders_full(spark, f"{folder}/nowhere", warehouse=f"{folder}/new")


def test_a_second_span_is_a_run_of_its_own(spark, source, folder):
    cleaning.backfill_clean_orders_monthly(spark, source, "2023-01", "2023-02", warehouse=f"{folder}/one")
    both = cleaning.backfill_clean_orders_monthly(spark, source, "2023-03", "2023-04", warehouse=f"{folder}/one")
    alone = cleaning.backfill_clean_orders_monthly(spark, source, "2023-03", "2023-04", warehouse=f"{folder}/two")
    spring = F.col("order_date").between("2023-03-01", "2023-04-30")
    assert ids(both.where(spring)) == ids(alone.where(spring)) != []


def test_another_table_name_is_logged_anew(spark, source, folder):
    for name in ("first", "second"):
        quality.dq_backfill_monthly(spark, source, "2024-01", "2024-01", table_name=name, warehouse=f"{folder}/w")
    logged = spark.read.parquet(f"{folder}/w/dq_log").where(F.col("table_name").isin("first", "second"))
    assert {(row.table_name, row["count"]) for row in logged.groupBy("table_name").count().collect()} == {("first", 5), ("second", 5)}


def test_the_view_and_checks_read_a_loaded_mart(spark, source, folder):
    mart.load_mart(spark, source, "2024-01-01", "2024-12-31", warehouse=folder).count()
    loaded = mart.mart_view(spark, source, "loaded", warehouse=folder).count()
    assert loaded == read_source(spark, folder, "mart_orders").count() > read_source(spark, source, "mart_orders").count()
    assert quality.dq_uniqueness(spark, folder).count() == quality.dq_uniqueness(spark, source).count()


def test_a_row_with_a_null_counts_towards_repeated_ids(spark):
    members = spark.createDataFrame([("region", 1, "a"), ("region", 1, None)], "dim string, id int, name string")
    assert {(row.rule, row.value, row.row_count) for row in dictionary_violations(members).collect()} == {("null", "name", 1), ("id", "1", 2)}


def test_loading_a_month_writes_only_that_month(spark, source, folder):
    before = read_source(spark, source, "mart_orders")
    new = mart.load_mart(spark, source, "2024-03-01", "2024-03-31", warehouse=folder)
    assert written_months(spark, f"{folder}/mart_orders") == [dt.date(2024, 3, 1)]
    after = read_source(spark, folder, "mart_orders")
    assert after.exceptAll(before.unionByName(new)).count() == before.unionByName(new).exceptAll(after).count() == 0
    mart.load_mart(spark, source, "2024-03-01", "2024-04-30", warehouse=folder)
    april = before.where("order_date BETWEEN '2024-04-01' AND '2024-04-30'").count()
    again = read_source(spark, folder, "mart_orders")
    clean = read_source(spark, source, "order_history").where("order_date BETWEEN '2024-04-01' AND '2024-04-30'").count()
    assert again.where("order_date BETWEEN '2024-04-01' AND '2024-04-30'").count() == april + clean


def test_the_view_follows_later_loads(spark, source, folder):
    mart.load_mart(spark, source, "2024-03-01", "2024-03-31", warehouse=folder)
    view = "followed"
    mart.mart_view(spark, source, view, warehouse=folder)
    mart.load_mart(spark, source, "2024-05-01", "2024-05-31", warehouse=folder)
    assert spark.table(view).exceptAll(read_source(spark, folder, "mart_orders")).count() == 0
    assert spark.table(view).count() == read_source(spark, folder, "mart_orders").count()


def test_streams_and_other_warehouses_read_all_months_of_a_layer(spark, source, folder):
    mart.load_mart(spark, source, "2024-03-01", "2024-03-31", warehouse=f"{folder}/one")
    rows = read_source(spark, f"{folder}/one", "mart_orders").where("order_date IS NOT NULL").count()
    assert jobs.stream_dq_counts(spark, f"{folder}/one").agg(F.sum("rows_count")).first()[0] == rows
    mart.load_mart_replace_range(spark, f"{folder}/one", "2024-05-01", "2024-05-31", warehouse=f"{folder}/two")
    spring = "order_date BETWEEN '2024-03-01' AND '2024-03-31'"
    assert read_source(spark, f"{folder}/two", "mart_orders").where(spring).count() == read_source(spark, f"{folder}/one", "mart_orders").where(spring).count()


def test_months_left_by_a_stopped_full_write_do_not_count(spark, source, folder):
    left = read_source(spark, source, "mart_orders").limit(1)
    left.write.parquet(f"{folder}/mart_orders/order_month=2024-01-01")
    before = read_source(spark, source, "mart_orders").where("order_date < '2024-02-01'").count()
    mart.load_mart(spark, source, "2024-03-01", "2024-03-31", warehouse=folder)
    assert read_source(spark, folder, "mart_orders").where("order_date < '2024-02-01'").count() == before


def test_repairs_rewrite_only_months_with_repeats(spark, source, folder):
    wh = Warehouse(spark, folder, source)
    repaired = mart.repair_mart_duplicates(spark, source, warehouse=wh)
    assert repaired.count() == repaired.distinct().count() == read_source(spark, source, "mart_orders").distinct().count()
    months = len(written_months(spark, wh.path("mart_orders")))
    assert 0 < months
    mart.repair_mart_duplicates(spark, source, warehouse=wh)
    assert len(written_months(spark, wh.path("mart_orders"))) == months
