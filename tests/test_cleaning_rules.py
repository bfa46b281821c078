"""Cleaning rules on one hand-made row per rule (each row changes one field of a base row)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import plan_text, raw_frame, raw_row
from ordermart.operators import cleanse

# seq: (change, period-load outcome, full-rebuild outcome, total if kept, reject reason)
CASES = {
    1: ({}, "keep", "keep", "21.00", None),
    2: ({"order_id": "ORD000001", "price": "5"}, "dup", "dup", None, None),
    3: ({"customer_id": None}, "drop", "drop", None, "missing"),
    4: ({"order_id": "ORD000003"}, "keep", "keep", "21.00", None),
    5: ({"customer_id": "  "}, "drop", "keep", "21.00", "missing"),
    6: ({"customer_id": "\t"}, "keep", "keep", "21.00", None),
    7: ({"order_date": "2023-13-01"}, "drop", "drop", None, "bad_date"),
    8: ({"order_date": "не дата"}, "drop", "drop", None, "bad_date"),
    9: ({"order_date": "2019-12-31"}, "drop", "drop", None, "bad_date"),
    10: ({"order_date": "2024-02-30"}, "drop", "drop", None, "bad_date"),
    11: ({"order_date": "2024-12-31"}, "keep", "keep", "21.00", None),
    12: ({"order_date": "2025-01-01"}, "out", "keep", "21.00", None),
    13: ({"order_id": "ORD000012"}, "keep", "dup", "21.00", None),
    14: ({"quantity": "-1.0"}, "drop", "drop", None, "bad_quantity"),
    15: ({"quantity": "2.5"}, "drop", "drop", None, "bad_quantity"),
    16: ({"quantity": "3."}, "keep", "keep", "31.50", None),
    17: ({"quantity": "0"}, "drop", "drop", None, "bad_quantity"),
    18: ({"quantity": "1.0000000000000000001"}, "drop", "drop", None, "bad_quantity"),
    19: ({"price": "10."}, "drop", "drop", None, "bad_price"),
    20: ({"price": "0.004"}, "keep", "keep", "0.00", None),
    21: ({"price": "1.005"}, "keep", "keep", "2.02", None),
    22: ({"price": "1.0049999999999999999"}, "keep", "keep", "2.00", None),
    23: ({"price": "99999999.99"}, "drop", "drop", None, "overflow"),
    24: ({"price": "10\n"}, "drop", "drop", None, "bad_price"),
    25: ({"product_category": "Книгиа"}, "drop", "drop", None, "bad_category"),
    26: ({"status": "отменен_error"}, "keep", "keep", "21.00", None),
    27: ({"product_name": "я" * 60}, "keep", "keep", "21.00", None),
    28: ({"order_id": "ORDabc"}, "drop", "drop", None, "bad_order_id"),
    29: ({"order_id": "XYZ000001"}, "dup", "dup", None, None),
    30: ({"region": None}, "drop", "drop", None, "missing"),
    31: ({"total_amount": None}, "keep", "keep", "21.00", None),
    32: ({"quantity": "99999999999"}, "drop", "drop", None, "bad_quantity"),
    33: ({"order_date": "2024-03-15\n"}, "drop", "drop", None, "bad_date"),
}


@pytest.fixture(scope="module")
def raw(spark):
    return raw_frame(spark, [raw_row(seq, **dict(change)) for seq, (change, *_rest) in CASES.items()])


def _kept(df):
    return {r["ingest_seq"]: r for r in df.collect()}


def test_reject_reasons(raw):
    got = {r["ingest_seq"]: r["reason"] for r in cleanse.rejected_orders(raw).collect()}
    want = {seq: c[4] for seq, c in CASES.items() if c[4] is not None}
    assert got == want


def test_rejects_and_valid_rows_partition_the_input(raw):
    valid = {r["ingest_seq"] for r in cleanse.valid_orders(raw).collect()}
    rejected = {r["ingest_seq"] for r in cleanse.rejected_orders(raw).collect()}
    assert not valid & rejected and valid | rejected == set(CASES)


def test_period_load(raw):
    rows = cleanse.clean_period_rows(raw, "2024-01-01", "2024-12-31").collect()
    by_total = {(r["order_id"], str(r["total_amount"])) for r in rows}
    expected = {
        (int(CASES[s][0].get("order_id", f"ORD{s:06d}")[3:]), CASES[s][3]) for s, c in CASES.items() if c[1] == "keep"
    }
    assert by_total == expected
    assert len(rows) == len(expected)


def test_full_rebuild_lets_blanks_through(raw):
    rows = cleanse.clean_full_rows(raw).collect()
    got = {(r["order_id"], str(r["total_amount"])) for r in rows}
    expected = {
        (int(CASES[s][0].get("order_id", f"ORD{s:06d}")[3:]), CASES[s][3]) for s, c in CASES.items() if c[2] == "keep"
    }
    assert got == expected


def test_typed_values(raw):
    rows = {r["order_id"]: r for r in cleanse.clean_period_rows(raw, "2024-01-01", "2024-12-31").collect()}
    assert rows[1]["price"] == Decimal("10.50") and rows[1]["quantity"] == 2
    assert rows[1]["total_amount"] == Decimal("21.00")
    assert rows[27]["product_name"] == "я" * 50
    assert rows[6]["customer_id"] == "\t"
    assert rows[26]["status"] == "отменен_error"


def test_first_valid_row_wins_even_when_a_later_one_differs(spark):
    raw = raw_frame(spark, [raw_row(5, order_id="ORD000009", price="-1"), raw_row(7, order_id="ORD000009", price="3.00"), raw_row(9, price="4.00")])
    rows = cleanse.clean_period_rows(raw, "2024-01-01", "2024-12-31").collect()
    assert [(r["order_id"], r["price"]) for r in rows] == [(9, Decimal("3.00"))]


def test_period_bound_reaches_the_parquet_scan(spark, folder):
    raw = raw_frame(spark, [raw_row(1)])
    raw.write.parquet(f"{folder}/raw")
    plan = plan_text(cleanse.clean_period_rows(spark.read.parquet(f"{folder}/raw"), "2024-01-01", "2024-12-31"))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(order_date,2024-01-01)" in plan


def test_no_python_udf_in_cleaning(raw):
    plan = plan_text(cleanse.clean_period_rows(raw, "2024-01-01", "2024-12-31"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_cut_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([("ё" * 60,)], "s string")
    from ordermart.functions.rules import cut

    assert df.select(F.length(cut(F.col("s")))).first()[0] == 50
