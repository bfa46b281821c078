"""Which rows differ between two copies of a monthly table, reading only the branches that do.

Both copies are summed up as a tree: months, and within them buckets of order ids.  A bucket's sum is the
count of its rows and the sums of two hashes of them, which don't depend on how rows are stored, and tell
repeated rows apart.  Only months with a bucket that differs are read row by row, and in them only the rows
of those buckets are compared.  Rows are compared where they can also be written from: equal rows meet, and a task
has few months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 256


def _branches(rows: DataFrame) -> DataFrame:
    """`rows` with their `month` and `bucket`; -1 for rows without an order id."""
    bucket = F.coalesce(F.pmod("order_id", F.lit(BUCKETS)), F.lit(-1)).cast("int")
    return rows.withColumns({"month": F.trunc("order_date", "month"), "bucket": bucket})


def sums(rows: DataFrame) -> DataFrame:
    """For each month and bucket the count of its rows and two sums of their hashes."""
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])  # hashes skip NULLs
    hashes = [F.sum(F.xxhash64(F.lit(seed), missing, *rows.columns).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return _branches(rows).groupBy("month", "bucket").agg(F.count("*").alias("n"), *hashes)


def differing_branches(one: DataFrame, other: DataFrame) -> list[tuple[dt.date | None, int]]:
    """Month (None for rows without a date) and bucket of each branch whose sums differ."""
    both = sums(one).unionByName(sums(other))
    same = (F.count("*") == 2) & (F.count_distinct("n", "sum1", "sum2") == 1)
    found = both.groupBy("month", "bucket").agg(same.alias("same")).where("NOT same")
    return [(row["month"], row["bucket"]) for row in found.collect()]  # at most `BUCKETS` + 1 for each month


def _summed(rows: DataFrame, number: str) -> DataFrame:
    """Each distinct row with the sum of its `number`, laid out by month so that it can be written without an exchange."""
    columns = [c for c in rows.columns if c != number]
    marked = rows.withColumns({"month": F.trunc("order_date", "month"), "mark": F.xxhash64(*columns)})
    grouped = marked.repartitionByRange("month", "mark").groupBy("month", "mark", *columns)
    return grouped.agg(F.sum(number).alias(number)).select(*columns, number)


def _repeated(rows: DataFrame, number: str) -> DataFrame:
    """Every row as often as its `number` says."""
    columns = [c for c in rows.columns if c != number]
    return rows.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), number))).select(*columns)


def changes(source: DataFrame, copy: DataFrame, branches: list[tuple[dt.date | None, int]]) -> DataFrame:
    """Distinct rows of these branches that occur more often on one side, with `row_change`, source less copy."""
    wanted = source.sparkSession.createDataFrame(branches, "month date, bucket int")
    sides = [_branches(rows).withColumn("row_change", F.lit(side)) for rows, side in ((source, 1), (copy, -1))]
    rows = sides[0].unionByName(sides[1]).alias("r")
    known = F.broadcast(wanted.alias("w"))
    rows = rows.join(known, F.col("r.month").eqNullSafe(F.col("w.month")) & (F.col("r.bucket") == F.col("w.bucket")), "left_semi")
    return _summed(rows.select(*source.columns, "row_change"), "row_change").where("row_change != 0")


def changed(copy: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of `copy` with the changes applied, laid out by month if `found` is; added rows are not moved again."""
    counted = copy.withColumn("row_change", F.lit(1).cast("long")).unionByName(found.where("row_change < 0"))
    left = _summed(counted, "row_change").where("row_change > 0")
    return _repeated(left, "row_change").unionByName(_repeated(found.where("row_change > 0"), "row_change"))
