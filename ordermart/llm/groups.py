"""Joins of rows with facts about their groups, when a few groups hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """`rows` with the columns of their group; `groups` has a row for each group and its number of rows, `n`.

    Groups with more rows than an even share of the shuffle's partitions are fewer than these partitions,
    so they are broadcast and their rows stay where they are; the others are joined by a shuffle.  Both
    inputs are read more than once.  Keys must not be NULL.
    """
    share = (groups.agg(F.sum("n")).first()[0] or 0) / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = F.broadcast(groups.where(F.col("n") > share))
    rest = rows.join(large.select(*keys), keys, "left_anti").join(groups.where(F.col("n") <= share), keys)
    return rows.join(large, keys).unionByName(rest)
