"""Exact search for the vectors with the highest inner products, over a bit-sliced index.

The index holds blocks of vectors.  In a block every component is an attribute, quantised to `SLICES`
bits, and every bit of an attribute is a slice: a bitmap with one bit for each vector.  A query weighs
the attributes by its own components.  Its scores are added up for all vectors of a block at once, with
AND, OR and XOR on whole slices, and come out as slices too.  Read from the most significant one
downward they show the k-th highest score.  Vectors whose quantised score lies so close below it that
the bits left out could lift them over it are the boundary: their products are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.vectors import integer_vectors, matrix
from ordermart.operators.keys import ensure_checkpoint_dir

SLICES = 6
# Vectors of a block, and queries that meet it together.
BLOCK = 16384
PACK = 4096


def sliced(values: np.ndarray) -> tuple[np.ndarray, int]:
    """The slices of a block's attributes (attribute, bit, word), and how many lower bits they leave out."""
    above = values - values.min(0, initial=np.iinfo(np.int64).max)
    dropped = max(0, int(above.max(initial=0)).bit_length() - SLICES)
    bits = (above >> dropped).T[:, None, :] >> np.arange(SLICES)[:, None] & 1
    padded = np.zeros((*bits.shape[:2], -(-len(values) // 64) * 64), np.uint8)
    padded[:, :, : len(values)] = bits
    return np.packbits(padded, axis=2, bitorder="little").view(np.uint64), dropped


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Slices, lowest first, of the sum of |weight| * attribute, with attributes of negative weight complemented.

    `slices` holds the attributes' slices and then their complements.  Full adders turn three slices of
    one significance into one and a carry, many triples at a time.
    """
    size, kind = np.abs(weights), (weights < 0).astype(np.int64)
    picked: list[list[np.ndarray]] = [[] for _ in range(int(size.max(initial=0)).bit_length() + SLICES - 1)]
    for bit in range(len(picked) - SLICES + 1):
        chosen = np.flatnonzero(size >> bit & 1)
        for place in range(SLICES):
            picked[bit + place].append((kind[chosen] * len(weights) + chosen) * SLICES + place)
    total, carried = [], []
    while len(total) < len(picked) or carried:
        rows = [slices[np.concatenate(picked[len(total)])]] if len(total) < len(picked) else []
        rows, carried = np.concatenate(rows + carried), []
        while len(rows) > 2:
            third = len(rows) // 3
            one, two, three = rows[:third], rows[third : 2 * third], rows[2 * third : 3 * third]
            odd = one ^ two
            carried.append(one & two | odd & three)
            rows = np.concatenate([odd ^ three, rows[3 * third :]])
        if len(rows) == 2:
            carried.append(rows[:1] & rows[1:])
            rows = rows[:1] ^ rows[1:]
        total.append(rows[0] if len(rows) else np.zeros(slices.shape[1], np.uint64))
    return total


def kth_highest(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th highest value of `total` among the vectors of the bitmap `rows`; 0 if they are fewer."""
    value = 0
    for place in reversed(range(len(total))):
        high = rows & total[place]
        n = int(np.bitwise_count(high).sum())
        if n >= k:
            rows, value = high, value | 1 << place
        else:
            rows, k = rows & ~total[place], k - n
    return value


def at_least(total: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """Bitmap of the vectors of `rows` for which `total` is `value` or more."""
    above = np.zeros_like(rows)
    for place in reversed(range(len(total))):
        if value >> place & 1:
            rows = rows & total[place]
        else:
            above |= rows & total[place]
            rows = rows & ~total[place]
    return above | rows


def search_block(ids: np.ndarray, values: np.ndarray, names: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, the ids and the products of its `k` best vectors of the block, in order."""
    slices, dropped = sliced(values)
    slices = slices.reshape(-1, slices.shape[2])
    slices = np.concatenate([slices, ~slices])
    every = np.packbits(np.arange(slices.shape[1] * 64) < len(values), bitorder="little").view(np.uint64)
    for number, (name, weights) in enumerate(zip(names.tolist(), queries)):
        rows = every
        for own in np.flatnonzero(ids == name).tolist():
            rows = rows.copy()
            rows[own // 64] &= ~np.uint64(1 << own % 64)
        total = weighted_sum(slices, weights)
        hidden = int(np.abs(weights).sum()) * ((1 << dropped) - 1) >> dropped  # the most that the dropped bits can add
        near = at_least(total, rows, max(0, kth_highest(total, rows, k) - hidden))
        near = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
        products = values[near] @ weights
        best = np.lexsort((ids[near], -products))[:k]
        yield number, ids[near[best]], products[best]


def packed(rows: DataFrame, name: str, size: int, least: int = 1) -> tuple[DataFrame, int]:
    """`rows` of vectors in packs of about `size`, one row each, numbered from 0 in column `name`; and the highest count of packs."""
    packs = max(least, -(-rows.count() // size))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if filled:
            table = pa.Table.from_batches(filled)
            values = matrix(table.column("vector").combine_chunks())
            columns = [[TaskContext.get().partitionId()], [table.column("vec_id").to_numpy().tobytes()], [values.astype(np.int32).tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.binary(), pa.binary()])], [name, f"{name}_ids", f"{name}_values"])

    return rows.select("vec_id", "vector").repartition(packs).mapInArrow(pack, f"{name} int, {name}_ids binary, {name}_values binary").checkpoint(), packs


def top_products(rows: DataFrame, chosen: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The `k` vectors with the highest inner products with each vector that `chosen` selects.

    Reads `vec_id` and `embedding`; components become floor(scale * x).  Returns `query_id`, `rank` from
    1, `vec_id` and `score`; of equal scores the smaller id comes first.  A query gets fewer rows if there
    are fewer vectors.  Vectors with the query's own id don't count.  Missing components count as 0.  Rows
    that `integer_vectors` leaves out are neither found nor asked for.  Rows that repeat an id are all
    found; as queries, the best of their vectors count together.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    vectors = integer_vectors(rows, scale)
    blocks, n_blocks = packed(vectors, "block", BLOCK)
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    packs, n_packs = packed(vectors.where(chosen), "pack", PACK, -(-2 * tasks // n_blocks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                ids, names = read("block_ids", np.int64), read("pack_ids", np.int64)
                values = [read("block_values", np.int32).reshape(ids.size, -1), read("pack_values", np.int32).reshape(names.size, -1)]
                width = max(v.shape[1] for v in values)
                block, queries = (np.pad(v.astype(np.int64), [(0, 0), (0, width - v.shape[1])]) for v in values)
                found = [(np.full(near.size, names[number]), near, scores) for number, near, scores in search_block(ids, block, names, queries, k)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = packs.withColumn("block", every(n_blocks)).join(blocks.withColumn("pack", every(n_packs)), ["pack", "block"])
    found = met.drop("pack", "block").mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector among all others."""
    return top_products(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
