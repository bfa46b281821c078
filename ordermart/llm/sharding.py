"""Shards whose files can be skipped by several columns at once.

Each chosen column is cut into ranges that hold about as many rows, the ranges' numbers are a point
on a grid, and rows are ordered by that point's place on a Hilbert curve.  Neighbours on the curve
are neighbours in every column, so a run of it spans few values of each: the minima and maxima in
Parquet footers then rule out most shards for a filter on any of the columns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.keys import number_rows

GRID_BITS = 5


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each point (rows) with coordinates (columns) below 2 ** bits."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        side, low = 1 << level, (1 << level) - 1
        for axis in range(n):
            upper = (x[axis] & side) > 0
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            index = index << 1 | (x[axis] >> level & 1)
    return index


def ordered_number(rows: DataFrame, name: str) -> Column:
    """A column as a number in the same order: of a text, the 7 bytes after what all values share."""
    if not isinstance(rows.schema[name].dataType, T.StringType):
        return F.col(name).cast("double")
    low, high = rows.agg(F.min(name), F.max(name)).first()
    low, high = (low or "").encode(), (high or "").encode()
    shared = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    after = F.substring(F.col(name).cast("binary"), shared + 1, 7)
    return F.conv(F.rpad(F.hex(after), 14, "0"), 16, 10).cast("double")


def grid_place(rows: DataFrame, name: str, bits: int) -> Column:
    """In which of 2 ** bits ranges of about as many rows a value lies; NULL is in the first."""
    value = ordered_number(rows, name)
    steps = [i / 2**bits for i in range(1, 2**bits)]
    cuts = rows.agg(F.percentile_approx(value, steps, 10_000)).first()[0] or []
    return sum((F.coalesce(value > cut, F.lit(False)).cast("int") for cut in sorted(set(cuts))), F.lit(0))


def shard_documents(docs: DataFrame, shards: int = 16, by: tuple[str, ...] = ("source", "lang", "size")) -> DataFrame:
    """The shard of each document and its place there.

    Reads `doc_id`, `text` and the columns in `by`, where `size` is the text's UTF-8 bytes plus 1;
    returns `doc_id`, `size`, `text_crc32`, `shard` and `slot`, with one row for each row of `docs`.
    The curve is cut into `shards` runs whose rows differ by one at most.  NULLs in `by` count as
    lowest values; a NULL text is empty.  Rows at one point of the grid follow each other by checksum, so that copies lie
    together, and then by id.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    own = [F.col(name) for name in by if name != "size"]
    rows = docs.select("doc_id", *own, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    places = [grid_place(rows, name, GRID_BITS) for name in by]

    @F.pandas_udf("long")
    def curve(points: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(points.to_numpy(), GRID_BITS))

    placed = rows.withColumn("curve", curve(F.struct(*[place.alias(f"p{i}") for i, place in enumerate(places)])))
    placed = placed.select("doc_id", "size", "text_crc32", "curve")
    order = ["curve", "text_crc32", "doc_id"]
    numbered = number_rows(placed, order, "no")
    total = numbered.count()
    shard = F.floor((F.col("no") - 1) * shards / F.lit(max(total, 1)))
    first = F.ceil(F.col("shard") * total / F.lit(shards))
    return numbered.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("no") - 1 - first).cast("long")).drop("no", "curve")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen shards of all documents, ordered by source, language and size together."""
    found = shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
