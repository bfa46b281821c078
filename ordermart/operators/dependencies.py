"""Which columns of a table nearly determine another.

A rule "A determines C" has as many exceptions as rows must go so that each value of A has one of C.  All rules
of one or two columns are counted exactly, in one exchange: a row is sent once for each of its rare values, to
the task that has all rows with that value, and not once for each rule.  There every group of a determinant with
the value is whole, and only its sums go on.  Determinants made of frequent values have few groups.  They are
counted in parts, by the tasks that have all rows with a value of C, or where the rows stand if that value is
frequent too.  So no task gets all rows of a frequent value, such as a NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A value is frequent if more than one row in so many has it.  Which values count as frequent never changes a result.
FREQUENT = 256
# Values that the search for frequent ones keeps count of, for each column.
TRACKED = 4096
# Rows that a task holds at a time.
TASK_ROWS = 500_000

# Sums of whole groups have no `first`, `second` and `value`.  `rest` are a group's rows with other values.
COUNTS = "first_place int, second_place int, of_place int, first long, second long, value long, n long, rest long, groups long"


def frequent_values(values: DataFrame, rows: int) -> list[list[int]]:
    """The frequent values of each column, found in one pass."""
    tops = values.agg(*[F.expr(f"approx_top_k({c}, {FREQUENT}, {TRACKED})").alias(c) for c in values.columns]).first()
    return [[top["item"] for top in found or [] if top["count"] * FREQUENT > rows] for found in tops]


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in sorted `keys`."""
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))


def _commonest(groups: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each pair of a group and a code: both and its rows; and where each group's pairs start."""
    width = int(codes.max()) + 1
    keys = np.sort(groups * width + codes)
    starts = _runs(keys)
    pairs = keys[starts]
    return pairs // width, pairs % width, np.diff(starts, append=len(keys)), _runs(pairs // width)


def _count_rules(at: int, values: list[np.ndarray], frequent: list[np.ndarray]) -> Iterator[tuple]:
    """Counts of the rules that rows sent for their value in column `at` answer; -1: rows where they stand."""
    coded = [np.unique(column, return_inverse=True) for column in values]
    size = len(values[0])
    for a, b in combinations_with_replacement(range(len(values)), 2):
        whole = at in (a, b)
        # of two rare values, the first one's task counts the pair
        others = [a] if whole and at == b != a else [] if whole else [a, b]
        rows = np.flatnonzero(np.logical_and.reduce([frequent[c] for c in others])) if others else np.arange(size)
        if not len(rows):
            continue
        groups, sizes = np.unique(coded[a][1][rows] * len(coded[b][0]) + coded[b][1][rows], return_inverse=True, return_counts=True)[1:]
        if whole:
            repeated = sizes[groups] > 1  # a group of one row has no exception
            rows, groups = rows[repeated], groups[repeated]
        for of in range(len(values)) if at < 0 or whole else [at]:
            if of in (a, b):
                continue
            if whole:
                exceptions = 0
                if len(rows):
                    _, _, n, starts = _commonest(groups, coded[of][1][rows])
                    exceptions = len(rows) - int(np.maximum.reduceat(n, starts).sum())
                yield a, b, of, None, None, None, 0, exceptions, len(sizes)
                continue
            own = frequent[of][rows] if at < 0 else slice(None)
            if not len(groups[own]):
                continue
            group, code, n, starts = _commonest(groups[own], coded[of][1][rows[own]])
            rest = np.zeros_like(n)
            if at >= 0:  # the commonest value stands for its group here
                total = np.add.reduceat(n, starts)
                order = np.lexsort((-n, group))[starts]
                group, code, n = group[order], code[order], n[order]
                rest = total - n
            one = np.zeros(len(sizes), dtype=np.int64)
            one[groups] = rows  # any row of each group has its values
            first, second = values[a][one[group]], values[b][one[group]]
            for row in zip(first.tolist(), second.tolist(), coded[of][0][code].tolist(), n.tolist(), rest.tolist()):
                yield a, b, of, *row, 0


def _counter(frequent: list[list[int]]):
    """A function that counts all rules over the batches of one task."""

    def counted(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        places, *columns = [column.to_numpy() for column in table.columns]
        for at in np.unique(places).tolist():
            values = [column[places == at] for column in columns]
            known = [np.isin(column, np.array(own, dtype=np.int64)) for column, own in zip(values, frequent)]
            found = list(_count_rules(at, values, known))
            if found:
                names = [field.split()[0] for field in COUNTS.split(", ")]
                types = [pa.int32()] * 3 + [pa.int64()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            rows += batch.num_rows
            # rows counted where they stand may be counted in parts
            if rows >= TASK_ROWS and batch.column(0)[0].as_py() < 0:
                yield from counted(held)
                held, rows = [], 0
        if rows:
            yield from counted(held)

    return count


def rule_counts(values: DataFrame, rows: int) -> DataFrame:
    """Groups and exceptions of every rule: columns `first_place` and `second_place` (equal if it is one) determine `of_place`."""
    frequent = frequent_values(values, rows)
    columns = values.columns
    rare = F.array_compact(F.array(*[F.when(~F.col(c).isin(own), F.lit(i)) for i, (c, own) in enumerate(zip(columns, frequent))]))
    tasks = rows * len(columns) // TASK_ROWS + 1
    sent = values.select(F.explode(rare).alias("at"), "*").repartition(tasks, "at", F.get(F.array(*columns), "at"))
    standing = values.select(F.lit(-1).alias("at"), "*")
    counts = sent.unionByName(standing).mapInArrow(_counter(frequent), COUNTS)
    rule = ["first_place", "second_place", "of_place"]
    pairs = counts.groupBy(*rule, "first", "second", "value").agg(*[F.sum(c).alias(c) for c in ("n", "rest", "groups")])
    own = F.when(F.col("first").isNull(), F.sum("groups")).otherwise(1).alias("groups")
    groups = pairs.groupBy(*rule, "first", "second").agg(own, (F.sum("n") + F.sum("rest") - F.max("n")).alias("exceptions"))
    return groups.groupBy(*rule).agg(F.sum("groups").alias("groups"), F.sum("exceptions").alias("exceptions"))


def near_dependencies(table: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Rules of one or two columns with exceptions in at most `max_share` of all rows.

    Repeated rows count, and NULL is a value like any other.  A pair is left out if one of its columns alone
    already determines the other column.
    """
    # whole values as 64-bit hashes, so that all columns are of one type
    hashed = [F.when(F.col(c).isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(c)).alias(f"v{i}") for i, c in enumerate(table.columns)]
    values = table.select(*hashed)
    rows = values.count()
    allowed = int(Fraction(str(max_share)) * rows)
    counts = rule_counts(values, rows).where(F.col("exceptions") <= allowed).collect() if rows else []  # one row for each rule
    alone = {(r["first_place"], r["of_place"]) for r in counts if r["first_place"] == r["second_place"]}
    name = table.columns.__getitem__
    found = []
    for a, b, of, groups, exceptions in counts:
        if a == b or not {(a, of), (b, of)} & alone:
            found.append((", ".join(map(name, sorted({a, b}))), name(of), groups, exceptions))
    return table.sparkSession.createDataFrame(found, "determinant string, dependent string, group_count bigint, exceptions bigint")
