"""Jobs that win rows back, keep versions, stop on bad values and merge spellings, on made-up rows."""

import datetime as dt

import pytest

from helpers import clean_row, raw_frame, raw_row, write_source
from ordermart import schemas
from ordermart.operators import cleanse, dimensions
from ordermart.plans import cleaning
from ordermart.sources.tables import Warehouse


def test_typing_errors_are_mended(spark):
    raw = raw_frame(spark, [
        raw_row(1, order_id=" ORD000001\n", quantity="\t2.0 "),
        raw_row(2, product_category="Книгии"),
        raw_row(3, product_category=" Кнги"),
        raw_row(4, product_category="Кнг"),
        raw_row(5, product_category="книгa"),
        raw_row(6, order_id="ORD000007", price=" 10.50"),
        raw_row(7),
        raw_row(8, order_id="ORD000002", product_category="Книгу"),
        raw_row(9, quantity=None),
    ])
    got = {r["order_id"]: (r["ingest_seq"], r["product_category"]) for r in cleanse.recovered_orders(raw).collect()}
    assert got == {1: (1, "Книги"), 2: (2, "Книги"), 3: (3, "Книги")}


def test_returning_content_is_a_new_version(spark):
    times = [dt.datetime(2024, 4, day, tzinfo=dt.timezone.utc) for day in range(1, 6)]
    regions = ["Москва", "Москва", "Тверь", "Москва", "Москва"]
    rows = [raw_row(i, order_id="ORD000001", region=region, loaded_at=times[i]) for i, region in enumerate(regions)]
    found = cleanse.order_versions(raw_frame(spark, rows)).orderBy("version_no").collect()
    assert [(r["version_no"], r["region"], r["sends"]) for r in found] == [(1, "Москва", 2), (2, "Тверь", 1), (3, "Москва", 2)]
    assert [r["valid_to"] for r in found] == [found[1]["valid_from"], found[2]["valid_from"], None]


@pytest.mark.parametrize("bad", [{"order_id": "ORDx"}, {"quantity": "99999999999"}, {"price": "999999999.00"}, {"price": "99999999.00"}])
def test_a_value_that_cannot_be_converted_stops_its_month(spark, folder, bad):
    old = spark.createDataFrame([clean_row(90, dt.date(2024, 3, 1)), clean_row(91, dt.date(2024, 4, 1))], schemas.CLEAN_ORDERS)
    raw = raw_frame(spark, [
        raw_row(1),
        raw_row(2, **bad),
        raw_row(3, order_date="2024-04-02"),
        raw_row(4, order_date="2024-04-31", order_id="ORDx"),
        raw_row(5, order_date="2024-04-03", order_id="ORDx", status=" "),
        raw_row(6, order_date="2024-04-04", quantity="0"),
    ])
    source = write_source(spark, folder, raw_orders=raw, order_history=old)
    found = cleaning.clean_orders_strict(spark, source, "2024-03", "2024-05", warehouse=f"{folder}/wh").orderBy("order_month").collect()
    assert [tuple(r)[1:] for r in found] == [("failed", 2, 1, 1), ("loaded", 1, 0, 1), ("loaded", 0, 0, 0)]
    kept = Warehouse(spark, f"{folder}/wh", source).read("order_history").select("order_id").collect()
    assert sorted(r[0] for r in kept) == [3, 90]


def test_each_broken_bridge_and_log_key_is_counted(spark):
    members = spark.createDataFrame([("product_name", 1, "a"), ("product_category", 1, "b")], schemas.DICTIONARY)
    bridge = spark.createDataFrame([(1, 1, 1), (1, 1, 1), (None, 2, None), (3, None, 1)], "id int, product_name_id int, product_category_id int")
    found = {(r["rule"], r["column_name"]): r["bad_rows"] for r in dimensions.bridge_key_report(bridge, members).collect()}
    assert found == {
        ("not_null", "id"): 1, ("unique", "id"): 2, ("unique", "product_name_id, product_category_id"): 2,
        ("not_null", "product_name_id"): 1, ("foreign_key", "product_name_id"): 1,
        ("not_null", "product_category_id"): 1, ("foreign_key", "product_category_id"): 0,
    }
    log = spark.createDataFrame([(1,), (1,), (None,)], "check_id int")
    assert [(r["checked_rows"], r["bad_rows"]) for r in dimensions.log_key_report(log).orderBy("rule").collect()] == [(3, 1), (3, 2)]
