"""Estimates stay within their stated error of the exact answers on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from ordermart.functions.time import month_start
from ordermart.operators import cleanse, sketches
from ordermart.sources.tables import read_source


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_source(spark, f"{data_root}/sf0.01", "raw_orders")


@pytest.fixture(scope="module")
def valid(raw):
    return cleanse.valid_orders(raw).cache()


def test_distinct_customers_within_five_percent(raw, valid):
    exact = {r[0]: r[1] for r in valid.groupBy(month_start(F.col("order_date"))).agg(F.count_distinct("customer_id")).collect()}
    est = {r["order_month"]: r["est_customers"] for r in sketches.distinct_customers_by_month(raw).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_distinct_order_ids_within_two_percent(raw, valid):
    row = sketches.distinct_order_ids(raw).first()
    exact = valid.select("order_id").distinct().count()
    assert abs(row["est_orders"] - exact) <= 0.02 * exact and row["valid_rows"] == valid.count()


def test_price_quantiles_rank_error(raw, valid):
    est = {r["product_category"]: r for r in sketches.price_quantiles_by_category(raw).collect()}
    for cat, row in est.items():
        prices = sorted(float(r[0]) for r in valid.where(F.col("product_category") == cat).select("price").collect())
        n = len(prices)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert v in prices
            share = sum(p <= v for p in prices) / n
            assert q - 0.01 <= share <= q + 0.01 + 1 / n


def test_top_names_threshold(raw, valid):
    share = 0.005
    n = valid.count()
    exact = {r[0]: r[1] for r in valid.groupBy("product_name").count().collect()}
    got = {r["product_name"]: r["est_rows"] for r in sketches.top_product_names(raw, share).collect()}
    assert {k for k, c in exact.items() if c >= share * n} <= set(got)
    assert all(exact[k] >= 0.8 * share * n and abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in got)


def test_sampled_shares_within_bounds(raw):
    out = sketches.sampled_reason_shares(raw, 0.2, 11).collect()
    exact = {r[0]: r[1] for r in cleanse.parsed_raw(raw).groupBy(F.coalesce("reason", F.lit("valid"))).count().collect()}
    total = sum(exact.values())
    m = out[0]["sampled_rows"]
    assert 0 < m < total and abs(sum(r["est_share"] for r in out) - 1) < 1e-9
    for r in out:
        p = exact.get(r["reason"], 0) / total
        assert abs(r["est_share"] - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1 / m


def test_same_seed_same_sample_on_any_partitioning(raw):
    a = sketches.sampled_reason_shares(raw, 0.1, 3).collect()
    b = sketches.sampled_reason_shares(raw.repartition(7), 0.1, 3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
