"""Dictionaries (id, name) of the five categorical order attributes and the name-category bridge.

Members are insert-only: a build adds values it has not seen and never renumbers.  New
members of a dictionary are numbered after its largest id, without gaps, in ascending
code-point order of the name (quantities in numeric order), so a build is repeatable.

All five dictionaries are gathered in one scan of the clean table: each row is exploded into
its five (dim, value) pairs, which are then deduplicated with a partial (map-side) aggregate.
"""

from __future__ import annotations

import unicodedata
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.rules import not_blank, strip_space
from ordermart.operators.keys import number_rows, number_within

TEXT_DIMS = ["product_category", "status", "region", "product_name"]
# Largest category dictionary (rows) broadcast into the bridge build.
BROADCAST_MAX_CATEGORIES = 1_000_000
ALL_DIMS = TEXT_DIMS + ["quantity"]


def member_values(clean: DataFrame, dims: list[str] = ALL_DIMS) -> DataFrame:
    """(dim, name) of every clean row and dictionary: one row per row and dim, blanks removed.

    Text values must be non-NULL and not blank; quantities must be non-NULL and are written
    as decimal text (``7``).  Values compare exactly.
    """
    pairs = []
    for dim in dims:
        value = F.col(dim).cast("string") if dim == "quantity" else F.col(dim)
        keep = value.isNotNull() if dim == "quantity" else not_blank(value)
        pairs.append(F.when(keep, F.struct(F.lit(dim).alias("dim"), value.alias("name"))))
    exploded = clean.select(F.explode(F.array(*pairs)).alias("p"))
    return exploded.where(F.col("p").isNotNull()).select("p.dim", "p.name")


def candidate_counts(clean: DataFrame, members: DataFrame, dims: list[str] = ALL_DIMS) -> DataFrame:
    """Values absent from the dictionaries, with how many clean rows carry each."""
    counts = member_values(clean, dims).groupBy("dim", "name").agg(F.count(F.lit(1)).alias("row_count"))
    known = members.where(F.col("dim").isin(dims)).select("dim", "name")
    return counts.join(known, ["dim", "name"], "left_anti")


def _sort_key(dim_col: str = "dim", name_col: str = "name"):
    """Numeric order for quantities, code-point order for text."""
    return F.when(F.col(dim_col) == "quantity", F.col(name_col).try_cast("long"))


def extend_dictionaries(clean: DataFrame, members: DataFrame, dims: list[str] = ALL_DIMS) -> DataFrame:
    """New members (dim, id, name) for values of the clean table not yet in `members`."""
    new = member_values(clean, dims).distinct().join(
        members.where(F.col("dim").isin(dims)).select("dim", "name"), ["dim", "name"], "left_anti"
    )
    numbered = number_within(new, "dim", [_sort_key(), F.col("name")], "rank")
    top = members.groupBy("dim").agg(F.max("id").alias("top"))
    return (
        numbered.join(F.broadcast(top), "dim", "left")
        .select("dim", (F.coalesce("top", F.lit(0)) + F.col("rank")).cast("int").alias("id"), "name")
    )


def dictionaries_after(clean: DataFrame, members: DataFrame, dims: list[str] = ALL_DIMS) -> DataFrame:
    """Every existing member unchanged plus the new members."""
    return members.select("dim", "id", "name").unionByName(extend_dictionaries(clean, members, dims))


def name_category_pairs(clean: DataFrame) -> DataFrame:
    """Distinct non-blank (product_name, product_category) pairs of the clean table."""
    return (
        clean.where(not_blank(F.col("product_name")) & not_blank(F.col("product_category")))
        .select("product_name", "product_category")
        .distinct()
    )


def lookup(members: DataFrame, dim: str, key: str, id_col: str) -> DataFrame:
    """(key, id_col) for one dictionary; a name listed twice resolves to its smallest id."""
    return (
        members.where(F.col("dim") == dim)
        .groupBy(F.col("name").alias(key))
        .agg(F.min("id").cast("int").alias(id_col))
    )


def bridge_rows(clean: DataFrame, members: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New bridge rows (id, product_name_id, product_category_id) for unseen pairs.

    `members` must already hold every name and category of the clean table.  Ids continue
    after the existing bridge's largest id in (name, category) code-point order.
    """
    pairs = name_category_pairs(clean)
    names = lookup(members, "product_name", "product_name", "product_name_id")
    cats = lookup(members, "product_category", "product_category", "product_category_id")
    # few categories carry many pairs each: ship the counted category lookup to every task
    if cats.count() <= BROADCAST_MAX_CATEGORIES:
        cats = F.broadcast(cats)
    linked = pairs.join(names, "product_name").join(cats, "product_category")
    top = 0
    if existing is not None:
        linked = linked.join(
            existing.select("product_name_id", "product_category_id"),
            ["product_name_id", "product_category_id"],
            "left_anti",
        )
        top = existing.agg(F.max("id")).first()[0] or 0
    numbered = number_rows(linked, ["product_name", "product_category"], "rank")
    return numbered.select(
        (F.lit(top) + F.col("rank")).cast("int").alias("id"),
        F.col("product_name_id").cast("int"),
        F.col("product_category_id").cast("int"),
    )


def dictionary_violations(members: DataFrame) -> DataFrame:
    """Rows breaking the dictionary keys: NULL columns, or an id or a name repeated in a dim.

    Output (dim, rule, value, row_count): ``null`` rows name their first NULL column;
    ``id`` and ``name`` rows give the repeated value and how many rows share it.
    """
    first_null = (
        F.when(F.col("dim").isNull(), F.lit("dim"))
        .when(F.col("id").isNull(), F.lit("id"))
        .when(F.col("name").isNull(), F.lit("name"))
    )
    nulls = members.where(first_null.isNotNull()).select(
        "dim", F.lit("null").alias("rule"), first_null.alias("value"), F.lit(1).cast("long").alias("row_count")
    )
    in_dim = members.where(F.col("dim").isNotNull())
    ids = (
        in_dim.where(F.col("id").isNotNull()).groupBy("dim", "id").agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
        .select("dim", F.lit("id").alias("rule"), F.col("id").cast("string").alias("value"), "row_count")
    )
    names = (
        in_dim.where(F.col("name").isNotNull()).groupBy("dim", "name").agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
        .select("dim", F.lit("name").alias("rule"), F.col("name").alias("value"), "row_count")
    )
    return nulls.unionByName(ids).unionByName(names)


def split_columns(clean: DataFrame, columns: list[str]) -> DataFrame:
    """A new dictionary (dim, id, name) for each column: its non-blank values in code-point order."""
    values = member_values(clean, columns).distinct()
    return number_within(values, "dim", ["name"], "id").select("dim", F.col("id").cast("int"), "name")


@F.pandas_udf(T.StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name.lower()), na_action="ignore")


def folded(c: Column) -> Column:
    """The text in lower case and composed Unicode form, without white space at its ends."""
    return _folded(strip_space(c))


def spelling_groups(members: DataFrame) -> DataFrame:
    """Text members (dim, id, name) with the member that all spellings of their name share.

    Spellings differ in case, white space at the ends or Unicode form; `kept_id` and `kept_name` are
    those of the lowest id.
    """
    texts = members.where(F.col("dim").isin(TEXT_DIMS)).select("dim", "id", "name").distinct().withColumn("folded", folded(F.col("name")))
    kept = texts.groupBy("dim", "folded").agg(F.min(F.struct("id", "name")).alias("kept"))
    return texts.join(kept, ["dim", "folded"]).select("dim", "id", "name", F.col("kept.id").alias("kept_id"), F.col("kept.name").alias("kept_name"))


def _by_value(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows for each value, so that a value which many rows hold is one row from here on."""
    return rows.groupBy(*columns).agg(F.count("*").alias("n"))


def _rule_row(table: str, rule: str, columns: list[str], counted: DataFrame, bad: Column) -> DataFrame:
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("long")
    sums = counted.agg(total(F.col("n")).alias("checked_rows"), total(F.when(bad, F.col("n"))).alias("bad_rows"))
    return sums.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(", ".join(columns)).alias("column_name"), "checked_rows", "bad_rows"
    )


def _not_null(table: str, rows: DataFrame, column: str) -> DataFrame:
    return _rule_row(table, "not_null", [column], _by_value(rows, column), F.col(column).isNull())


def _unique(table: str, rows: DataFrame, *columns: str) -> DataFrame:
    given = reduce(and_, [F.col(c).isNotNull() for c in columns])
    return _rule_row(table, "unique", list(columns), _by_value(rows, *columns), given & (F.col("n") > 1))


def bridge_key_report(bridge: DataFrame, members: DataFrame) -> DataFrame:
    """How many bridge rows break each key: (table_name, rule, column_name, checked_rows, bad_rows)."""
    ids = {"product_name_id": "product_name", "product_category_id": "product_category"}
    rules = [_not_null("bridge", bridge, "id"), _unique("bridge", bridge, "id"), _unique("bridge", bridge, *ids)]
    for column, dim in ids.items():
        known = members.where(F.col("dim") == dim).select(F.col("id").alias(column), F.lit(True).alias("known")).distinct()
        unknown = F.col(column).isNotNull() & F.col("known").isNull()
        rules.append(_not_null("bridge", bridge, column))
        rules.append(_rule_row("bridge", "foreign_key", [column], _by_value(bridge, column).join(known, column, "left"), unknown))
    return reduce(DataFrame.unionByName, rules)


def log_key_report(log: DataFrame) -> DataFrame:
    """How many rows of the check log break its key, in the columns of `bridge_key_report`."""
    return _not_null("dq_log", log, "check_id").unionByName(_unique("dq_log", log, "check_id"))
