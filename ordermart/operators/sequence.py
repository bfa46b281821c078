"""Order numbers that were overwritten with another order's, found by their place in the sequence.

Numbers rise with arrival.  A row is in place if every longest rising selection of rows contains it.  The
selection is found over ordered partitions, without gathering the rows anywhere:

1. Rows are laid out by arrival.  Neighbouring partitions agree on the number at their border, and each
   finds a longest rising run of its own numbers between its borders.  Together these runs are a *chain*,
   which rises over the whole table but need not be the longest.
2. Every other row spans a stretch of the chain: from the place that its arrival gives it to the one that
   its number does.  To take part in a longest selection it needs at least as many rows with other
   numbers beside it as its selection leaves out of the chain.  Counting numbers by blocks of the
   chain, at every scale, shows where there are so many; elsewhere the chain is right as it is.
3. What is left are short stretches of the chain with the few rows that compete for them.  Stretches that
   touch are solved together, each on its own and exactly.  Only a table whose rows are in no order at all
   over long stretches makes long ones.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas
from ordermart.functions import rules
from ordermart.operators.cleanse import keep_first, valid_orders
from ordermart.operators.keys import ensure_checkpoint_dir, number_rows

# Rows at each end of a partition whose middle number tells where its border lies.
BORDER_ROWS = 501


def first_sends(raw: DataFrame) -> DataFrame:
    """`ingest_seq` and `number` of every raw row that has a number and repeats no earlier row's ten values."""
    content = F.unhex(F.sha2(F.to_json(F.struct(*schemas.RAW_TEXT_COLUMNS)), 256))
    numbered = raw.select("ingest_seq", rules.parse_order_id(F.col("order_id")).alias("number"), content.alias("content"))
    sends = numbered.where("number IS NOT NULL").groupBy("content").agg(F.min(F.struct("ingest_seq", "number")).alias("first"))
    return sends.select("first.ingest_seq", "first.number")


def heights(numbers: list[int]) -> list[int]:
    """For each number the length of the longest strictly rising selection that ends with it."""
    tails: list[int] = []
    found = []
    for x in numbers:
        at = bisect_left(tails, x)
        tails[at : at + 1] = [x]
        found.append(at + 1)
    return found


def rising(numbers: np.ndarray) -> np.ndarray:
    """Whether each number belongs to one longest strictly rising selection."""
    height = heights(numbers.tolist())
    chosen = np.zeros(numbers.size, bool)
    wanted, below = max(height, default=0), None
    for at in range(numbers.size - 1, -1, -1):
        if height[at] == wanted and (below is None or numbers[at] < below):
            chosen[at], below, wanted = True, numbers[at], wanted - 1
    return chosen


def always_chosen(numbers: list[int]) -> list[bool]:
    """Whether each number belongs to every longest strictly rising selection."""
    up = heights(numbers)
    down = heights([-x for x in reversed(numbers)])[::-1]
    longest = max(up, default=0)
    on_one = [a + b - 1 == longest for a, b in zip(up, down)]
    rivals = np.bincount([a for a, on in zip(up, on_one) if on], minlength=longest + 1)
    return [on and rivals[a] == 1 for a, on in zip(up, on_one)]


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """A partition's rows as arrays, one for each column; NULLs become the smallest long."""
    filled = [batch for batch in batches if batch.num_rows]
    if not filled:
        return []
    return [column.fill_null(-(1 << 63)).to_numpy() for column in pa.Table.from_batches(filled).columns]


def chained(rows: DataFrame) -> DataFrame:
    """Every row with its place `at` in the order of arrival and its place on the chain.

    `rows` has `ingest_seq` and `number`, NULL for rows that take no part.  `chain` counts the chain's
    rows up to this one, and `linked` says whether it is on the chain.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    laid = rows.repartitionByRange("ingest_seq").sortWithinPartitions("ingest_seq").checkpoint().withColumn("part", F.spark_partition_id().cast("long"))
    none = -(1 << 63)

    def middles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if columns := _columns(batches):
            _, numbers, part = columns
            numbers = numbers[numbers != none]
            ends = [int(np.sort(end)[end.size // 2]) if end.size else None for end in (numbers[:BORDER_ROWS], numbers[-BORDER_ROWS:])]
            yield pa.RecordBatch.from_pylist([{"part": int(part[0]), "first": ends[0], "last": ends[1]}], schema=pa.schema([("part", pa.int64()), ("first", pa.int64()), ("last", pa.int64())]))

    # one row for each partition; a partition's numbers end between its last and the next one's first
    ends = sorted(row for row in laid.mapInArrow(middles, "part long, first long, last long").collect() if row["last"] is not None)
    upper, lower, before = {}, {}, none
    for this, after in zip(ends, [*ends[1:], None]):
        lower[this["part"]] = before
        before = (1 << 63) - 1 if after is None else max(before, (this["last"] + after["first"]) // 2)
        upper[this["part"]] = before

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if columns := _columns(batches):
            arrivals, numbers, parts = columns
            part, linked = int(parts[0]), np.zeros(numbers.size, bool)
            if part in upper:
                own = np.flatnonzero((numbers > lower[part]) & (numbers <= upper[part]) & (numbers != none))
                linked[own] = rising(numbers[own])
            arrays = [parts, np.arange(numbers.size), arrivals, pa.array(numbers, mask=numbers == none), np.cumsum(linked), linked]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["part", "at", "ingest_seq", "number", "chain", "linked"])

    found = laid.mapInArrow(link, "part long, at long, ingest_seq long, number long, chain long, linked boolean").checkpoint()
    sizes = found.groupBy("part").agg(F.count("*").alias("rows"), F.max("chain").alias("links"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each partition
    starts = sizes.select("part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in ("rows", "links")])
    placed = found.join(F.broadcast(starts), "part")
    return placed.select((F.col("at") + F.col("before_rows")).alias("at"), "ingest_seq", "number", (F.col("chain") + F.col("before_links")).alias("chain"), "linked")


def number_line(rows: DataFrame) -> DataFrame:
    """Each distinct `number` with what lies below it.

    `below` counts the chain's numbers under it and `upto` those up to and including it; `unused` is the
    count of unused numbers under it, less a constant; `next` is the next number in use.
    """
    numbers = rows.where("number IS NOT NULL").groupBy("number").agg(F.max(F.when(F.col("linked"), F.col("chain"))).alias("link"))
    laid = numbers.repartitionByRange("number").sortWithinPartitions("number").checkpoint().withColumn("part", F.spark_partition_id().cast("long"))
    sizes = laid.groupBy("part").agg(F.count("*").alias("n"), F.max("link").alias("top"), F.min("number").alias("first"))
    by_part = Window.orderBy("part")  # over one row for each partition
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    borders = sizes.select("part", *[F.coalesce(c, F.lit(0)).alias(name) for name, c in (("ranked", F.sum("n").over(earlier)), ("linked", F.max("top").over(earlier)))], F.lead("first").over(by_part).alias("following"))
    own = Window.partitionBy("part").orderBy("number")
    line = laid.join(F.broadcast(borders), "part")
    return line.select(
        "number",
        F.coalesce(F.max("link").over(own), "linked").alias("upto"),
        (F.coalesce(F.max("link").over(own), "linked") - F.col("link").isNotNull().cast("int")).alias("below"),
        (F.col("number") - F.col("ranked") - F.row_number().over(own)).alias("unused"),
        F.coalesce(F.lead("number").over(own), "following").alias("next"),
    )


def crowded(spans: DataFrame) -> DataFrame:
    """The blocks of the chain, as `scale` and `block`, around which there are as many other numbers as a block is long.

    Blocks of a scale are 2^scale long.  A stretch between 2^scale and twice that lies within two blocks on
    either side of any of its places.
    """
    scales = F.explode(F.sequence(F.lit(1), F.lit(max(1, spans.count().bit_length())))).alias("scale")
    places = spans.groupBy("number").agg(F.min("below").alias("below")).select("below", scales)
    counts = places.groupBy("scale", F.expr("shiftright(below, scale)").alias("block")).agg(F.count("*").alias("n"))
    around = counts.select("scale", F.explode(F.sequence(F.col("block") - 2, F.col("block") + 2)).alias("block"), "n")
    return around.groupBy("scale", "block").agg(F.sum("n").alias("n")).where("n >= shiftleft(1L, scale)").select("scale", "block").checkpoint()


def disputed(rows: DataFrame) -> DataFrame:
    """Rows that compete for a stretch of the chain, those on it included: `at`, `number` and the stretch's `island`."""
    columns = ["at", "number", F.least("chain", "place").alias("first"), F.greatest("chain", "place").alias("last"), "below"]
    place = F.when(F.col("chain") > F.col("below"), F.col("below")).otherwise(F.col("upto"))
    spans = rows.where("NOT linked").withColumn("place", place).select(*columns).checkpoint()
    dense = crowded(spans)
    top = dense.agg(F.max("scale")).first()[0] or 0
    length = F.col("last") - F.col("first")
    alive = spans.where(length <= 1)
    if top:
        long = spans.where(length > 1).select("*", F.explode(F.sequence(F.lit(1), F.lit(top))).alias("scale"))
        long = long.where("last - first < shiftleft(2L, scale)").withColumn("block", F.expr("shiftright(below, scale)"))
        alive = alive.union(long.join(dense, ["scale", "block"], "left_semi").select(*spans.columns).distinct())
    covered = number_rows(alive.select(F.explode(F.sequence("first", "last")).alias("gap")).distinct(), ["gap"], "rank")
    covered = covered.select("gap", (F.col("gap") - F.col("rank")).alias("island")).checkpoint()
    # a chain row lies within an island if the gaps on both its sides do
    inner = covered.join(covered.select((F.col("gap") + 1).alias("gap")), "gap", "left_semi")
    others = alive.join(covered, F.col("first") == F.col("gap")).select("at", "number", "island")
    return others.union(rows.where("linked").join(inner, F.col("chain") == F.col("gap")).select("at", "number", "island")).checkpoint()


@F.pandas_udf(T.ArrayType(T.LongType()))
def _certain(members: pd.Series) -> pd.Series:
    """Places of the rows, given in order of arrival, that every longest rising selection contains."""
    return members.map(lambda rows: [row["at"] for row, kept in zip(rows, always_chosen([row["number"] for row in rows])) if kept])


def in_place(rows: DataFrame) -> DataFrame:
    """The places `at` of the rows that every longest rising selection contains, from `chained` rows with their `number_line`."""
    fought = disputed(rows)
    members = F.array_sort(F.collect_list(F.struct("at", "number"))).alias("members")
    settled = fought.groupBy("island").agg(members).select(F.explode(_certain("members")).alias("at"))
    return rows.where("linked").select("at").join(fought.select("at"), "at", "left_anti").union(settled)


def overwritten_numbers(raw: DataFrame) -> DataFrame:
    """`ingest_seq`, `stated_order_id` and `order_id` of the rows whose own number can be told for certain.

    Such a row is not in place, the rows just before and after it are, and exactly one number between
    theirs is on no row.  Rows without a number, and rows sent again, are never given one.
    """
    seen = raw.select("ingest_seq", F.lit(None).cast("long").alias("number"))
    every = seen.unionByName(first_sends(raw)).groupBy("ingest_seq").agg(F.max("number").alias("number"))
    placed = chained(every)
    numbers = number_line(placed).checkpoint()
    rows = placed.join(numbers.drop("next"), "number").checkpoint()
    certain = rows.join(in_place(rows), "at", "left_semi").select("at", "number", "unused")
    side = lambda name, step: certain.select((F.col("at") + step).alias("at"), F.col("unused").alias(f"unused_{name}"))
    others = rows.join(certain.select("at"), "at", "left_anti").select("at", "ingest_seq", F.col("number").alias("stated_order_id"))
    alone = others.join(side("before", 1), "at").join(side("after", -1), "at").where("unused_after - unused_before = 1")
    free = numbers.where("next = number + 2").select(F.col("unused").alias("unused_before"), (F.col("number") + 1).alias("order_id"))
    return alone.join(free, "unused_before").select("ingest_seq", "stated_order_id", "order_id")


def restored_orders(raw: DataFrame) -> DataFrame:
    """Valid orders that arrived under another order's number, typed, with the number that is their own."""
    typed = valid_orders(raw).drop("order_id")
    return overwritten_numbers(raw).join(typed, "ingest_seq").select("ingest_seq", "order_id", "stated_order_id", *schemas.CLEAN_COLUMNS[1:])


def clean_rows_with(raw: DataFrame, restored: DataFrame) -> DataFrame:
    """Clean rows of a full rebuild in which restored orders have their own numbers."""
    own = restored.select("ingest_seq", F.col("order_id").alias("own_id"))
    rows = valid_orders(raw, blank_is_missing=False).join(own, "ingest_seq", "left")
    return keep_first(rows.withColumn("order_id", F.coalesce("own_id", "order_id")).drop("own_id"))
