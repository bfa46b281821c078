"""Defect injection and synthetic batches: seeded, partition-independent, at the coded rates."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators import cleanse, scoring
from ordermart.sources import generate
from ordermart.sources.tables import read_source

from helpers import BASE_RAW, clean_row


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return read_source(spark, f"{data_root}/sf0.01", "order_history")


def within(hits: int, n: int, p: float) -> bool:
    return abs(hits / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_inject_defects_rates(clean):
    clean = clean.where(~F.col("status").endswith("_error"))
    out = generate.inject_defects(clean, seed=5).cache()
    n = out.count()
    assert n == clean.count()
    assert sorted(r[0] for r in out.select("ingest_seq").collect()) == list(range(n))
    assert within(out.where(F.col("customer_id").isNull()).count(), n, 0.10)
    assert within(out.where(F.col("order_date").isin("2023-13-01", "не дата") | F.col("order_date").isNull()).count(), n, 0.10)
    allowed_in = clean.where(F.col("product_category").isin(*schemas.ALLOWED_CATEGORIES)).count()
    assert allowed_in == n
    assert within(out.where(~F.col("product_category").isin(*schemas.ALLOWED_CATEGORIES)).count(), n, 0.02)
    assert within(out.where(F.col("product_name").isNull()).count(), n, 0.02)
    assert within(out.where(F.col("quantity").isNull() | (F.col("quantity") == "-1")).count(), n, 0.02)
    assert within(out.where(F.col("price").isNull() | (F.col("price") == "-100.0")).count(), n, 0.02)
    assert within(out.where(F.col("status").endswith("_error")).count(), n, 0.02)
    assert within(out.where(F.col("region").isNull()).count(), n, 0.20)


def test_inject_defects_ignores_partitioning(clean):
    a = generate.inject_defects(clean, seed=9).collect()
    b = generate.inject_defects(clean.repartition(5), seed=9).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_generated_batch_survives_cleaning_at_the_expected_rate(spark):
    raw = generate.generate_orders(spark, 20_000, seed=1).withColumn("loaded_at", F.current_timestamp())
    valid = cleanse.valid_orders(raw).count()
    assert within(valid, 20_000, 0.9 * 0.9 * 0.98 ** 4 * 0.8)


def test_cleaning_is_scored_by_what_becomes_of_known_orders(spark):
    # made-up orders, damaged by hand
    damages = [
        {},
        {"order_id": "ORD000000"},
        {"order_id": "ORD000099"},
        {"status": "завершен_error"},
        {"region": None},
        {"total_amount": "-5.00", "quantity": "-1"},
        {"total_amount": "7.00"},
        {"price": "-100.0", "status": "завершен_error"},
    ]
    text = {**BASE_RAW, "quantity": "2", "total_amount": "21.00"}
    rows = [(i, *{"order_id": f"ORD{i:06d}", **text, **change}.values(), clean_row(i, dt.date(2024, 3, 15))) for i, change in enumerate(damages)]
    columns = ", ".join(f"{c} string" for c in ["order_id", *BASE_RAW])
    original = spark.createDataFrame([], schemas.CLEAN_ORDERS).schema.simpleString()
    found = scoring.cleaning_scores(spark.createDataFrame(rows, f"ingest_seq long, {columns}, original {original}")).collect()
    expected = {
        "order_id": (2, 0, 1, 0, 1),
        "quantity": (1, 1, 0, 0, 0),
        "price": (1, 1, 0, 0, 0),
        "total_amount": (2, 1, 0, 1, 0),
        "status": (2, 1, 0, 0, 1),
        "region": (1, 1, 0, 0, 0),
        "none": (1, 0, 0, 1, 0),
    }
    assert {row[0]: tuple(row)[1:] for row in found} == {c: expected.get(c, (0,) * 5) for c in [*schemas.RAW_TEXT_COLUMNS, "none"]}


def test_damage_to_required_columns_is_always_rejected(spark, clean):
    scores = {row["damaged_column"]: row for row in scoring.cleaning_scores(generate.damaged_copy(clean)).collect()}
    for column in ("customer_id", "order_date", "product_name", "quantity", "price", "region"):
        assert scores[column]["row_count"] == scores[column]["rejected"] > 0
    assert scores["none"]["kept_right"] > 0
