"""Jobs that look for patterns in orders and mart, against plain versions of what they compute."""

import collections
import datetime as dt
import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from helpers import clean_row, exchanged_rows, raw_frame, raw_row, write_source
from ordermart import schemas
from ordermart.operators import breaks, dependencies, prices, spelling
from ordermart.plans import mart, reports, retention
from ordermart.sources.tables import Warehouse, read_source


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_misspellings_equal_those_of_all_pairs(spark, max_edits):
    rng = random.Random(max_edits)  # made-up names of few letters, so that many are near
    counts = {}
    for _ in range(150):
        name = "".join(rng.choice("абвé") for _ in range(rng.randrange(1, 9)))
        counts[name] = rng.choice([1, 2, 3, 10, 40])
    orders = spark.createDataFrame([(name, n) for name, n in counts.items()], "product_name string, n int")
    orders = orders.select("product_name", F.lit(None).cast("string").alias("region"), F.lit(" ").alias("status"), F.explode(F.sequence(F.lit(1), "n")))
    expected = set()
    for name, n in counts.items():
        near = [(edits(name, other), -m, other) for other, m in counts.items() if other != name and m >= 10 * n]
        near = [pair for pair in near if pair[0] <= max_edits]
        if near:
            distance, m, other = min(near)
            expected.add(("product_name", name, n, other, -m, distance))
    assert {tuple(row) for row in spelling.misspelt(orders, max_edits, 10).collect()} == expected


def test_case_space_and_form_are_no_misspelling(spark, folder):
    names = ["йогурт"] * 50 + [" ЙОГУРТ\n"] * 5 + ["йогурт"] * 5 + ["йогурд"]
    source = write_source(spark, folder, raw_orders=raw_frame(spark, [raw_row(i, product_name=name) for i, name in enumerate(names)]))
    found = [tuple(row) for row in reports.find_misspelt_members(spark, source).collect()]
    assert found == [("product_name", "йогурд", 1, "йогурт", 60, 1)]


def test_slices_of_few_rows_count_at_any_size(spark, folder):
    rows = [raw_row(i, region=None if i % 3 == 0 else "Тверь", price="-1" if i % 6 == 0 else "1.0", order_id=f"{'XYZ' if i % 2 else 'ORD'}{i}") for i in range(12)]
    source = write_source(spark, folder, raw_orders=raw_frame(spark, rows))
    found = {row["fixed_columns"]: (row["region"], row["id_prefix"], row["row_count"], row["rejected"], row["coarser_share"]) for row in reports.find_defect_slices(spark, source, min_rows=4).collect()}
    assert found == {"region": (None, None, 4, 4, 4 / 12)}


def test_price_changes_cross_partition_borders(spark):
    """One product with most orders, laid out over many partitions, loses no link between them."""
    day = dt.date(2024, 1, 1)
    rows = [clean_row(i, day + dt.timedelta(i % 50), price=f"{i % 7 + 1}.25", name="том" if i % 5 else f"n{i % 3}") for i in range(900)]
    orders = spark.createDataFrame(rows, schemas.CLEAN_ORDERS)
    before, expected = {}, {}
    for row in sorted(rows, key=lambda row: (row[4], row[2], row[0])):
        last = before.get(row[4])
        expected[row[0]] = (None, None, None) if last is None else (last[0], last[6], row[6] - last[6])
        before[row[4]] = row
    found = {row["order_id"]: (row["previous_order_id"], row["previous_price"], row["price_change"]) for row in prices.price_changes(orders).collect()}
    assert found == expected


def mart_frame(spark, rows):
    return spark.createDataFrame([(*row, *ids) for row, ids in rows], schemas.MART_ORDERS)


def test_period_figures_keep_their_bounds(spark, data_root, folder):
    source = f"{data_root}/sf0.01"
    rows = read_source(spark, source, "mart_orders").where("order_date IS NOT NULL").select("customer_id", "order_date", "price").collect()
    found = mart.mart_period_figures(spark, source, warehouse=f"{folder}/wh").collect()
    assert len(found) == 8
    for row in found:
        start = row["period_start"]
        before = dt.date(start.year - (start.month == 1), start.month - 3 if start.month > 3 else 10, 1)
        own = [r for r in rows if start <= r["order_date"] <= row["period_end"]]
        customers = {r["customer_id"] for r in own if (r["customer_id"] or "").strip(" ")}
        earlier = {r["customer_id"] for r in rows if before <= r["order_date"] < start and (r["customer_id"] or "").strip(" ")}
        assert abs(row["est_customers"] - len(customers)) <= 0.05 * len(customers)
        assert abs(row["est_returning"] - len(customers & earlier)) <= 0.05 * len(customers | earlier)
        given = [float(r["price"]) for r in own if r["price"] is not None]
        for value, q in ((row["p50_price"], 0.5), (row["p90_price"], 0.9)):
            assert value in given
            assert sum(p < value for p in given) <= (q + 0.02) * len(given) and sum(p <= value for p in given) >= (q - 0.02) * len(given)


def test_only_reloaded_months_renew_their_summary(spark, folder):
    ids = (1, 1, 1, 1, 1)
    rows = [(clean_row(month, dt.date(2024, month, 3), customer=f"c{month % 2}"), ids) for month in (1, 2, 3, 4)]
    wh = Warehouse(spark, f"{folder}/wh", write_source(spark, folder, mart_orders=mart_frame(spark, rows)))
    assert mart.renew_summaries(wh) is None and mart.renew_summaries(wh) == []
    wh.replace_date_range("mart_orders", mart_frame(spark, [(clean_row(9, dt.date(2024, 2, 3), customer="new", price="7.00"), ids)]), "2024-02-01", "2024-02-29")
    wh.replace_date_range("mart_orders", mart_frame(spark, []), "2024-04-01", "2024-04-30")
    assert sorted(mart.renew_summaries(wh)) == [dt.date(2024, 2, 1), dt.date(2024, 4, 1)]
    periods = [("2024-02", "2024-02"), ("2024-03", "2024-04"), ("2024-04", "2024-04")]
    found = {row["period_start"].month: tuple(row)[2:] for row in mart.mart_period_figures(spark, folder, periods, warehouse=wh).collect()}
    assert found == {2: (1.0, 0.0, 7.0, 7.0), 3: (1.0, 1.0, 10.5, 10.5)}


def test_a_shift_splits_a_series_and_nothing_else_does(spark):
    ids = (1, 1, 1, 1, 1)
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(i)
    # ten days with three orders each, a gap of five days, ten days with nine; a tenth of the totals is wrong at first, then a third
    rows = [(clean_row(k, day(i), status="new", total="1.00" if k % 3 == 0 and i > 9 else None), ids) for i in [*range(10), *range(15, 25)] for k in range(3 if i < 10 else 9)]
    found = collections.defaultdict(list)
    for row in breaks.daily_breaks(mart_frame(spark, rows)).collect():
        found[row["metric"]].append((row["first_day"], row["last_day"], row["days"], row["mean_value"]))
    assert sorted(found["rows"]) == [(day(0), day(9), 10, 3.0), (day(10), day(14), 5, 0.0), (day(15), day(24), 10, 9.0)]
    assert sorted(found["правильность"]) == [(day(0), day(9), 10, 0.0), (day(15), day(24), 10, 1 / 3)]
    assert found["полнота"] == found["валидность"] == found["непротиворечивость"] == [(day(0), day(24), 20, 0.0)]
    assert breaks.daily_breaks(mart_frame(spark, [])).isEmpty()


def test_breaks_equal_those_of_the_plain_rule():
    rng = random.Random(3)
    values = [rng.gauss(3 if 40 < i < 90 else 0, 1) for i in range(150)]

    def split(start, end):
        own = values[start:end]
        mean = sum(own) / len(own)
        spread = (sum((x - mean) ** 2 for x in own) / len(own)) ** 0.5
        far = [abs(sum(own[:k]) - k * mean) for k in range(1, len(own) + 1)]
        if max(far) > 1.63 * spread * len(own) ** 0.5:
            at = far.index(max(far)) + 1
            return split(start, start + at) + split(start + at, end)
        return [(start, end)]

    assert len(split(0, 150)) > 1 and breaks.stretches([Fraction(x) for x in values], Fraction("1.63")) == split(0, 150)


def test_dependencies_equal_those_counted_for_all_columns(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        a, b = rng.randrange(6), rng.choice([None, 1, 2, 3])
        rows.append((a, b, f"{a % 3}" if i % 50 else "odd", a * 4 + (b or 0) if i % 25 else 99, i // 2, None))
    names = ["a", "b", "c", "d", "key", "none"]
    expected, alone = {}, set()
    for size in (1, 2):
        for by in itertools.combinations(range(6), size):
            for of in set(range(6)) - set(by):
                groups = collections.defaultdict(collections.Counter)
                for row in rows:
                    groups[tuple(row[i] for i in by)][row[of]] += 1
                broken = sum(sum(group.values()) - max(group.values()) for group in groups.values())
                if broken <= 20 and not any((i, of) in alone for i in by):
                    expected[", ".join(names[i] for i in by), names[of]] = (len(groups), broken)
                    alone |= {(*by, of)}
    table = spark.createDataFrame(rows, "a int, b int, c string, d int, key long, none string")
    found = {(row["determinant"], row["dependent"]): (row["group_count"], row["exceptions"]) for row in dependencies.near_dependencies(table).collect()}
    assert found == expected and ("a, b", "d") in found and ("a", "c") in found


@pytest.mark.parametrize("frequent", [1, 5, 40])
def test_dependencies_do_not_depend_on_which_values_are_frequent(spark, monkeypatch, frequent):
    rng = random.Random(frequent)
    rows = [(None if i % 3 else i, rng.randrange(4), rng.choice([None, 7, i]), i // 2, rng.randrange(30)) for i in range(600)]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, e int").repartition(3)
    expected = sorted(map(tuple, dependencies.near_dependencies(table, 0.5).collect()))
    monkeypatch.setattr(dependencies, "FREQUENT", frequent)
    monkeypatch.setattr(dependencies, "TASK_ROWS", 100)
    assert len(expected) > 10 and sorted(map(tuple, dependencies.near_dependencies(table, 0.5).collect())) == expected


def test_dependencies_send_a_row_once_for_each_column(folder):
    job = """
from ordermart.operators.dependencies import near_dependencies
table = spark.range(3000).selectExpr("id AS a", "id + 1 AS b", "id + 2 AS c", "id + 3 AS d", "id + 4 AS e", "id + 5 AS f")
assert near_dependencies(table).count() == 30
"""
    assert exchanged_rows(folder, job) < 7 * 3000


def test_inactive_customers_leave_every_table(spark, folder):
    old, new = dt.date(2023, 3, 1), dt.date(2024, 3, 1)
    at = lambda day: dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)
    ids = (1, 1, 1, 1, 1)
    raw = [raw_row(i, customer_id=c, loaded_at=at(day)) for i, (c, day) in enumerate([("Gone ", old), ("gone", old), ("stays", old), (None, old), ("\t", old), ("late", new)])]
    clean = [clean_row(1, old, customer="GONE"), clean_row(2, new, customer="stays"), clean_row(3, None, customer="undated"), clean_row(4, old, customer="  ")]
    mart_rows = [(clean_row(1, dt.date(2023, 5, 1), customer="gone"), ids), (clean_row(1, None, customer="gone"), ids), (clean_row(2, new, customer="stays"), ids)]
    source = write_source(spark, folder, raw_orders=raw_frame(spark, raw), order_history=spark.createDataFrame(clean, schemas.CLEAN_ORDERS), mart_orders=mart_frame(spark, mart_rows))
    found = retention.expire_inactive_customers(spark, source, warehouse=f"{folder}/wh")
    assert [tuple(row) for row in found.collect()] == [("gone", dt.date(2023, 5, 1), 2, 1, 2)]
    wh = Warehouse(spark, f"{folder}/wh", source)
    customers = lambda name: sorted(str(row["customer_id"]) for row in wh.read(name).collect())
    left = {"raw_orders": ["\t", "None", "late", "stays"], "order_history": ["  ", "stays", "undated"], "mart_orders": ["stays"]}
    assert {name: customers(name) for name in left} == left
    assert retention.expire_inactive_customers(spark, source, warehouse=f"{folder}/wh").isEmpty()
    assert {name: customers(name) for name in left} == left
