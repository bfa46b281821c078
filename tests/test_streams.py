"""Streams split into several micro-batches and restarted give the batch results."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import clean_row, raw_frame, raw_row, write_source
from ordermart import schemas
from ordermart.operators import cleanse
from ordermart.plans import mart
from ordermart.sources.tables import Warehouse
from ordermart.streaming import jobs


def _drop(spark, folder, name, rows):
    raw_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/in/{name}")


def _run(spark, folder, wh_name="wh"):
    return jobs.StreamRun(Warehouse(spark, f"{folder}/{wh_name}", f"{folder}/none"), f"{folder}/in/*", None, 1)


def test_clean_stream_lower_seq_arriving_later_wins(spark, folder):
    _drop(spark, folder, "a", [raw_row(5, order_id="ORD000001", price="5.00"), raw_row(6, price="-1")])
    run = _run(spark, folder)
    first = {r["order_id"]: r["price"] for r in jobs.stream_clean_orders(spark, None, stream_input=run).collect()}
    assert str(first[1]) == "5.00" and 6 not in first
    _drop(spark, folder, "b", [raw_row(2, order_id="ORD000001", price="7.00"), raw_row(9, order_id="ORD000001", price="9.00")])
    after = {r["order_id"]: r["price"] for r in jobs.stream_clean_orders(spark, None, stream_input=_run(spark, folder)).collect()}
    assert str(after[1]) == "7.00"
    rejects = spark.read.parquet(run.sink("stream_rejects")).select("ingest_seq", "reason").collect()
    assert [(r["ingest_seq"], r["reason"]) for r in rejects] == [(6, "bad_price")]


def test_stream_equals_batch_over_many_files(spark, folder, data_root):
    raw = spark.read.schema(schemas.RAW_ORDERS).parquet(f"{data_root}/sf0.001/raw_orders.parquet")
    raw.repartition(5).write.parquet(f"{folder}/in/all")
    run = jobs.StreamRun(Warehouse(spark, f"{folder}/wh", f"{folder}/none"), f"{folder}/in/*", None, 2)
    got = sorted(tuple(r) for r in jobs.stream_clean_orders(spark, None, stream_input=run).collect())
    want = sorted(tuple(r) for r in cleanse.keep_first(cleanse.valid_orders(raw)).select(*schemas.CLEAN_COLUMNS).collect())
    assert got == want
    counts = jobs.stream_daily_valid_counts(spark, None, stream_input=run)
    assert counts.agg(F.sum("valid_rows")).first()[0] == cleanse.valid_orders(raw).count()


def test_stage_stream_is_exactly_once_across_restarts(spark, folder):
    _drop(spark, folder, "a", [raw_row(1), raw_row(2, product_name="ж" * 101)])
    jobs.stream_stage_raw_orders(spark, None, stream_input=_run(spark, folder))
    _drop(spark, folder, "b", [raw_row(3)])
    staged = jobs.stream_stage_raw_orders(spark, None, stream_input=_run(spark, folder))
    assert sorted(r["ingest_seq"] for r in staged.collect()) == [1, 3]
    again = jobs.stream_stage_raw_orders(spark, None, stream_input=_run(spark, folder))
    assert again.count() == 2
    quarantine = spark.read.parquet(_run(spark, folder).sink("raw_orders_stream_quarantine"))
    assert [r["ingest_seq"] for r in quarantine.collect()] == [2]


def test_route_late_orders(spark, folder):
    late_arrival = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    _drop(spark, folder, "a", [raw_row(1, loaded_at=late_arrival), raw_row(2, order_date="2024-05-20", loaded_at=late_arrival)])
    out = {r["ingest_seq"]: (r["lag_days_seen"], r["late"]) for r in jobs.stream_route_late_orders(spark, None, stream_input=_run(spark, folder)).collect()}
    assert out == {1: (78, True), 2: (12, False)}


def test_dictionary_stream_numbers_by_first_appearance(spark, folder):
    members = spark.createDataFrame([("product_name", 4, "том")], schemas.DICTIONARY)
    src = f"{folder}/src"
    members.write.parquet(f"{src}/known_members.parquet")
    _drop(spark, folder, "a", [raw_row(3, product_name="яблоко"), raw_row(1, product_name="арбуз"), raw_row(2)])
    run = jobs.StreamRun(Warehouse(spark, f"{folder}/wh", src), f"{folder}/in/*", None, 1)
    names = {r["name"]: r["id"] for r in jobs.stream_dictionary_members(spark, None, stream_input=run).where("dim = 'product_name'").collect()}
    assert names == {"том": 4, "арбуз": 5, "яблоко": 6}


def test_watermarked_dedupe_drops_close_repeats(spark, folder):
    t0 = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)
    rows = [raw_row(1, loaded_at=t0), raw_row(2, order_id="ORD000001", loaded_at=t0 + dt.timedelta(hours=1)), raw_row(3, loaded_at=t0)]
    _drop(spark, folder, "a", rows)
    out = jobs.stream_dedupe_watermarked(spark, None, stream_input=_run(spark, folder)).collect()
    assert sorted(r["order_id"] for r in out) == [1, 3]


def test_late_first_copies_and_distant_repeats_stay(spark, folder):
    t0 = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)
    hours = lambda n: t0 + dt.timedelta(hours=n)
    _drop(spark, folder, "a", [raw_row(1, loaded_at=hours(100)), raw_row(2, order_id="ORD000001", loaded_at=hours(200))])
    run = _run(spark, folder)
    jobs.stream_dedupe_watermarked(spark, None, stream_input=run)
    late = [
        raw_row(3, loaded_at=t0),
        raw_row(4, order_id="ORD000001", loaded_at=hours(190)),
        raw_row(5, order_id="ORD000001", loaded_at=hours(210)),
        raw_row(6, order_id="ORD000001", loaded_at=hours(300)),
    ]
    _drop(spark, folder, "b", late)
    out = jobs.stream_dedupe_watermarked(spark, None, stream_input=run).collect()
    assert sorted(r["ingest_seq"] for r in out) == [1, 2, 3, 6]


def test_streamed_mart_is_the_clean_stream_with_ids(spark, folder, data_root):
    source = f"{data_root}/sf0.001"
    clean = jobs.stream_clean_orders(spark, source)
    whole = jobs.stream_refresh_mart(spark, source)
    assert whole.select(*schemas.CLEAN_COLUMNS).exceptAll(clean).count() == 0 and whole.count() == clean.count() > 0
    members = jobs.stream_dictionary_members(spark, source)
    names = {(r["dim"], r["name"]): r["id"] for r in members.collect()}
    for row in whole.collect():
        assert all(row[id_col] == names[dim, str(row[column])] for dim, column, id_col in schemas.DIMENSIONS)


def test_streamed_mart_takes_an_earlier_row_that_arrives_later(spark, folder):
    _drop(spark, folder, "a", [raw_row(5, order_id="ORD000001", price="5.00"), raw_row(6, price="-1")])
    jobs.stream_refresh_mart(spark, None, stream_input=_run(spark, folder))
    _drop(spark, folder, "b", [raw_row(2, order_id="ORD000001", price="7.00", product_name="лампа")])
    rows = jobs.stream_refresh_mart(spark, None, stream_input=_run(spark, folder)).collect()
    assert [(r["order_id"], str(r["price"]), r["product_name_id"]) for r in rows] == [(1, "7.00", 2)]


def test_streamed_orders_stand_in_the_mart_once(spark, folder, monkeypatch):
    day = lambda month: dt.date(2024, month, 15)
    old = [(*clean_row(1, day(3), price="5.00"), 1, 1, 1, 1, 1), (*clean_row(8, day(5)), 1, 1, 1, 1, 1)]
    source = write_source(spark, f"{folder}/src", mart_orders=spark.createDataFrame(old, schemas.MART_ORDERS))
    run = jobs.StreamRun(Warehouse(spark, f"{folder}/wh", source), f"{folder}/in/*", None, 1)
    shown = lambda: sorted((r["order_id"], r["order_date"].month, str(r["price"])) for r in mart.mart_view(spark, source, warehouse=f"{folder}/wh").collect())
    _drop(spark, folder, "a", [raw_row(5, order_id="ORD000001", price="5.00"), raw_row(6, order_date="2024-04-15")])
    jobs.stream_refresh_mart(spark, None, stream_input=run)
    first = [(1, 3, "5.00"), (1, 3, "5.00"), (6, 4, "10.50"), (8, 5, "10.50")]
    assert shown() == first
    jobs.stream_refresh_mart(spark, None, stream_input=run)
    assert shown() == first

    # stopped after the months were replaced, before that was noted
    replace = Warehouse.replace_months

    def stop(*args):
        replace(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(Warehouse, "replace_months", stop)
    _drop(spark, folder, "b", [raw_row(2, order_id="ORD000001", price="7.00"), raw_row(3, order_id="ORD000006", order_date="2024-06-15")])
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.stream_refresh_mart(spark, None, stream_input=run)
    monkeypatch.setattr(Warehouse, "replace_months", replace)
    _drop(spark, folder, "c", [raw_row(7)])
    jobs.stream_refresh_mart(spark, None, stream_input=run)
    assert shown() == [(1, 3, "5.00"), (1, 3, "7.00"), (6, 6, "10.50"), (7, 3, "10.50"), (8, 5, "10.50")]


def test_sessions_do_not_depend_on_files_or_restarts(spark, folder):
    rng = random.Random(4)
    t0, clock, rows = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc), 0.0, []
    for i in range(240):
        clock += rng.choice([0.1, 0.2, 1.5, 9])
        back = rng.choice([0, 0, 0, 3, 20, 30])  # hours; more than 24 behind is late
        rows.append(raw_row(i, customer_id=rng.choice(["a", "a", "b", " ", None]), loaded_at=t0 + dt.timedelta(hours=clock - back)))
    _drop(spark, folder, "whole/a", rows)
    whole = jobs.stream_customer_sessions(spark, None, stream_input=jobs.StreamRun(Warehouse(spark, f"{folder}/once"), f"{folder}/in/whole/*", None))
    run = jobs.StreamRun(Warehouse(spark, f"{folder}/parts"), f"{folder}/in/parts/*", None, 1)
    for k in range(0, 240, 60):
        _drop(spark, folder, f"parts/{k}", rows[k : k + 60])
        parts = jobs.stream_customer_sessions(spark, None, stream_input=run)
    latest, late, times = None, 0, {}
    for row in rows:
        if latest and latest - row[1] > dt.timedelta(days=1):
            late += 1
        elif row[3] in ("a", "b"):
            times.setdefault(row[3], []).append(row[1])
        latest = max(latest or row[1], row[1])
    expected = []
    for customer, own in times.items():
        for time in sorted(own):
            if not expected or expected[-1][0] != customer or time - expected[-1][2] > dt.timedelta(hours=1):
                expected.append([customer, time, time, 0])
            expected[-1][2:] = [time, expected[-1][3] + 1]
    naive = lambda time: time.replace(tzinfo=None) if time.tzinfo else time
    expected = sorted((customer, naive(a), naive(b), n) for customer, a, b, n in expected)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts.collect())) == expected
    assert late and spark.read.parquet(run.sink("session_late_rows")).count() == late
    assert not spark.read.parquet(run.sink("sessions_closed")).isEmpty()
