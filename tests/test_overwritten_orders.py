"""Own numbers of overwritten orders, against the rule applied row by row to small batches made up for the test."""

import random

import pytest

from helpers import raw_frame, raw_row, write_source
from ordermart.operators import sequence
from ordermart.plans import cleaning


def plain_restored(rows: list[tuple[int, int | None]]) -> dict[int, int]:
    """Own number by `ingest_seq`, from (ingest_seq, number) of all rows; NULL numbers take no part."""
    numbers = [(seq, n) for seq, n in rows if n is not None]
    values = [n for _, n in numbers]
    up = [1] * len(values)
    down = [1] * len(values)
    for i in range(len(values)):
        up[i] = 1 + max((up[j] for j in range(i) if values[j] < values[i]), default=0)
    for i in reversed(range(len(values))):
        down[i] = 1 + max((down[j] for j in range(i + 1, len(values)) if values[j] > values[i]), default=0)
    longest = max(up, default=0)
    chosen = [i for i in range(len(values)) if up[i] + down[i] - 1 == longest]
    certain = {numbers[i] for i in chosen if sum(up[j] == up[i] for j in chosen) == 1}
    used, found = set(values), {}
    for before, row, after in zip(rows, rows[1:], rows[2:]):
        if before in certain and after in certain and row not in certain and row[1] is not None:
            free = [n for n in range(before[1] + 1, after[1]) if n not in used]
            if len(free) == 1:
                found[row[0]] = free[0]
    return found


def mixed_up(kind: str, n: int = 600) -> list[int | None]:
    rng = random.Random(kind)
    numbers: list[int | None] = list(range(100, 100 + n))
    if kind == "few":
        for i in rng.sample(range(1, n), n // 30):
            numbers[i] = numbers[rng.randrange(i)]
    elif kind == "many":
        for i in rng.sample(range(n), n // 3):
            numbers[i] = rng.choice([100 + rng.randrange(n), 100 + i + rng.randrange(-3, 4), None])
    elif kind == "one number":
        for i in rng.sample(range(n), n // 3):
            numbers[i] = 250
    elif kind == "early and large":
        numbers[3] = numbers[n // 2] = 10**15
        numbers[n // 4 : n // 4 + 9] = reversed(numbers[n // 4 : n // 4 + 9])
    elif kind == "no order":
        rng.shuffle(numbers)
    elif kind == "gaps":
        numbers = sorted(rng.sample(range(2 * n), n))
        for i in rng.sample(range(n), n // 10):
            numbers[i] = rng.choice(numbers)
    return numbers


@pytest.mark.parametrize("kind", ["few", "many", "one number", "early and large", "no order", "gaps"])
def test_own_numbers_equal_those_of_the_plain_rule(spark, monkeypatch, kind):
    monkeypatch.setattr(sequence, "BORDER_ROWS", 15)
    numbers = mixed_up(kind)
    # each row has a customer of its own, so none is a copy of an earlier one
    rows = [raw_row(i, order_id=None if n is None else f"ORD{n:06d}", customer_id=f"c{i}") for i, n in enumerate(numbers)]
    found = {row["ingest_seq"]: row["order_id"] for row in sequence.overwritten_numbers(raw_frame(spark, rows)).collect()}
    expected = plain_restored(list(enumerate(numbers)))
    assert found == expected and (kind != "few" or len(found) > 10)


def test_restored_orders_are_no_longer_lost(spark, folder):
    raw = raw_frame(spark, [
        *[raw_row(i) for i in range(1, 9)],
        raw_row(9, order_id="ORD000002", region="Тверь"),
        raw_row(10),
        raw_row(11, order_id="ORD000010"),  # sent again
        raw_row(12),
        raw_row(13, order_id="ORD000004", price="-1"),  # has a free number, but is no valid order
        *[raw_row(i) for i in range(14, 18)],
    ])
    source = write_source(spark, folder, raw_orders=raw)
    found = cleaning.restore_overwritten_orders(spark, source, warehouse=f"{folder}/wh").collect()
    assert [(r["ingest_seq"], r["order_id"], r["stated_order_id"], r["region"]) for r in found] == [(9, 9, 2, "Тверь")]
    clean = {r["order_id"]: r["region"] for r in cleaning.Warehouse(spark, f"{folder}/wh", source).read("order_history").collect()}
    assert sorted(clean) == [*range(1, 11), 12, 14, 15, 16, 17] and clean[9] == "Тверь" and clean[2] == "Москва"


def test_a_batch_without_numbers_restores_nothing(spark):
    assert sequence.overwritten_numbers(raw_frame(spark, [])).isEmpty()
    assert sequence.overwritten_numbers(raw_frame(spark, [raw_row(1, order_id=None), raw_row(2, order_id="x")])).isEmpty()
