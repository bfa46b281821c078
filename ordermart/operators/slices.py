"""Slices of the staged rows that cleaning rejects unusually often.

A slice fixes some columns to a value each and takes all rows that have them.  Slices are found level by
level, from one fixed column to all: none has more rows than those with one column less, so only
combinations whose coarser slices are all large are counted.  Rows are first summed by their values in all
columns; from there on only these sums are combined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.time import month_start, utc_date
from ordermart.operators.cleanse import parsed_raw
from ordermart.operators.keys import ensure_checkpoint_dir

COLUMNS = ["arrival_month", "region", "product_category", "id_prefix"]
_BITS = {name: 1 << i for i, name in enumerate(COLUMNS)}


def _slice(fixed, values: str = ""):
    """The slice that fixes the columns whose bits `fixed` has, as a struct to group and join by."""
    value = lambda name: F.when(fixed.bitwiseAND(F.lit(_BITS[name])) != 0, F.col(values + name)).alias(name)
    return F.struct(fixed.alias("fixed"), *[value(name) for name in COLUMNS])


def large_slices(raw: DataFrame, min_rows: int) -> DataFrame:
    """Every `slice` with at least `min_rows` rows, their `row_count` and how many are `rejected`; and that of all rows."""
    ensure_checkpoint_dir(raw.sparkSession)
    values = [month_start(utc_date(F.col("loaded_at"))), F.col("region"), F.col("product_category"), F.substring("order_id", 1, 3)]
    sums = [F.sum("row_count").alias("row_count"), F.sum("rejected").alias("rejected")]
    rows = parsed_raw(raw).select(*[value.alias(name) for name, value in zip(COLUMNS, values)], F.col("reason").isNotNull().alias("bad"))
    cells = rows.groupBy(*COLUMNS).agg(F.count("*").alias("row_count"), F.count_if("bad").alias("rejected"))
    cells = cells.withColumn("fixed", F.lit(0)).checkpoint()
    found = [cells.groupBy(_slice(F.col("fixed")).alias("slice")).agg(*sums)]
    for level in range(1, len(COLUMNS) + 1):
        bit = F.explode(F.array(*map(F.lit, _BITS.values()))).alias("bit")
        finer = cells.select("*", bit).where(F.col("fixed").bitwiseAND(F.col("bit")) == 0)
        finer = finer.withColumn("fixed", F.col("fixed").bitwiseOR(F.col("bit"))).groupBy(*cells.columns).agg(F.count("*").alias("coarser"))
        finer = finer.where(F.col("coarser") == level).drop("coarser").withColumn("slice", _slice(F.col("fixed")))
        large = finer.groupBy("slice").agg(*sums).where(F.col("row_count") >= min_rows).checkpoint()
        cells = finer.join(large.select("slice"), "slice", "left_semi").drop("slice").checkpoint()
        found.append(large)
    return reduce(DataFrame.unionByName, found)


def defect_slices(raw: DataFrame, min_rows: int = 100) -> DataFrame:
    """Large slices with a greater share of rejected rows than every slice that fixes one column less."""
    found = large_slices(raw, min_rows).withColumn("reject_share", F.col("rejected") / F.col("row_count"))
    fixed = F.col("slice.fixed")
    freed = F.explode(F.array(*map(F.lit, _BITS.values()))).alias("freed")
    finer = found.select("*", freed).where(fixed.bitwiseAND(F.col("freed")) != 0)
    finer = finer.withColumn("coarser", _slice(fixed.bitwiseXOR(F.col("freed")), "slice."))
    coarser = found.select(F.col("slice").alias("coarser"), F.col("reject_share").alias("coarser_share"))
    compared = finer.join(coarser, "coarser").groupBy("slice", "row_count", "rejected", "reject_share").agg(F.max("coarser_share").alias("coarser_share"))
    names = F.concat_ws(", ", *[F.when(fixed.bitwiseAND(F.lit(bit)) != 0, F.lit(name)) for name, bit in _BITS.items()])
    worse = compared.where("reject_share > coarser_share")
    return worse.select(names.alias("fixed_columns"), *[f"slice.{name}" for name in COLUMNS], "row_count", "rejected", "reject_share", "coarser_share")
