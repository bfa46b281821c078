"""Short codes for vectors: product quantisation with bounds that spare most distances.

Vectors are cut into equal parts, and every part position learns a codebook.  A part's code is its nearest
entry's number.  In each round entries move to the mean of their parts, and few parts change sides.

So each part keeps, from round to round, its `b` closest entries in order, an upper bound of the distance
to the first, a lower bound for each of the others and one outer bound for all entries not listed.  After
a move the bounds give way by as much as the entries moved.  Where a lower bound still lies above the upper
one, no entry from there on can be nearer, and only those listed before it are measured; where none does,
all are.  Distances are whole numbers, so ties and near ties are decided exactly.  `b` shrinks to the
longest list that the last round needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart.llm.groups import join_groups
from ordermart.llm.vectors import integer_vectors, matrix
from ordermart.operators.keys import ensure_checkpoint_dir

# Bounds are stored in 32 bits, rounded outwards by this share.
ROUNDING = 1e-6


@dataclass
class Bounds:
    """What the parts at one position know of the codebook: a row for each part.

    `near` lists the closest entries, the assigned one first; `upper` bounds the distance to it.  `lower`
    bounds the distances to all entries from each later place of the list on; its last column is the
    outer bound.
    """

    near: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


def squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances; the last axis of both holds components."""
    return np.square(parts - entries).sum(-1)


def unbounded(n: int, b: int) -> Bounds:
    """Bounds that know nothing, so that every entry is measured."""
    return Bounds(np.tile(np.arange(b), (n, 1)), np.full(n, np.inf), np.zeros((n, b)))


def loosened(bounds: Bounds, moved: np.ndarray) -> Bounds:
    """The bounds after each entry moved by `moved`."""
    lower = bounds.lower.copy()
    lower[:, :-1] -= moved[bounds.near[:, 1:]]
    lower[:, -1] -= moved.max()
    lower = np.minimum.accumulate(lower[:, ::-1], 1)[:, ::-1]
    return Bounds(bounds.near, bounds.upper + moved[bounds.near[:, 0]], lower)


def tightened(parts: np.ndarray, book: np.ndarray, bounds: Bounds) -> int:
    """Put every part's nearest entry first in `bounds`, in place; returns the longest list that was needed."""
    b = bounds.near.shape[1]
    safe = bounds.lower > bounds.upper[:, None]
    needed = np.where(safe.any(1), safe.argmax(1) + 1, b + 1)
    for length in range(2, b + 1):
        rows = np.flatnonzero(needed == length)
        if rows.size:
            near = np.sort(bounds.near[rows, :length], 1)
            found = squares(parts[rows, None], book[near])
            order = np.argsort(found, 1, kind="stable")  # of equal distances the lower number comes first
            found = np.sqrt(np.take_along_axis(found, order, 1))
            bounds.near[rows, :length] = np.take_along_axis(near, order, 1)
            bounds.upper[rows] = found[:, 0] * (1 + ROUNDING)
            after = bounds.lower[rows, length - 1]
            bounds.lower[rows, : length - 1] = np.minimum(found[:, 1:] * (1 - ROUNDING), after[:, None])
    rows = np.flatnonzero(needed > b)
    if rows.size:
        found = np.stack([squares(parts[rows], entry) for entry in book], 1)
        order = np.argsort(found, 1, kind="stable")
        found = np.sqrt(np.take_along_axis(found, order, 1))
        bounds.near[rows] = order[:, :b]
        bounds.upper[rows] = found[:, 0] * (1 + ROUNDING)
        bounds.lower[rows] = np.pad(found, [(0, 0), (0, 1)], constant_values=np.inf)[:, 1 : b + 1] * (1 - ROUNDING)
    return int(needed[needed <= b].max(initial=1))


def assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray | None, b: int) -> DataFrame:
    """One round: the vectors of `state` with new bounds, from lists of `b` entries, and the sums of their parts.

    `moved` says how far the entries went since the bounds in `state` were made; without it there are none.
    Each task adds a row with `totals` and NULL otherwise: for each position and entry the sums of its parts'
    components and their count, and at the end the longest list needed.
    """
    positions, size, width = books.shape
    schema = T.StructType([state.schema[name] for name in ("vec_id", "label", "vector")])
    schema = schema.add("near", T.ArrayType(T.ShortType())).add("limits", T.ArrayType(T.FloatType())).add("totals", T.ArrayType(T.LongType()))
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, longest = np.zeros((positions, size, width + 1), np.int64), 1
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            parts = matrix(batch.column("vector"), positions * width).reshape(n, positions, width)
            near, limits = np.empty((n, positions, b), np.int16), np.empty((n, positions, b + 1), np.float32)
            if moved is not None:
                # in a list cut short, the bound of its first lost entry is that of all entries not listed
                old_near = np.asarray(batch.column("near").flatten()).reshape(n, positions, -1)[:, :, :b].astype(np.int64)
                old_limits = np.asarray(batch.column("limits").flatten()).reshape(n, positions, -1)[:, :, : b + 1].astype(np.float64)
            for at, book in enumerate(books):
                bounds = unbounded(n, b)
                if moved is not None:
                    bounds = loosened(Bounds(old_near[:, at], old_limits[:, at, 0], old_limits[:, at, 1:]), moved[at])
                longest = max(longest, tightened(parts[:, at], book, bounds))
                near[:, at], limits[:, at, 0] = bounds.near, bounds.upper * (1 + ROUNDING)
                limits[:, at, 1:] = np.maximum(bounds.lower * (1 - ROUNDING), 0)
                order = np.argsort(near[:, at, 0], kind="stable")
                entries, firsts = np.unique(near[order, at, 0], return_index=True)
                totals[at, entries, :width] += np.add.reduceat(parts[order, at], firsts)
                totals[at, entries, width] += np.diff(np.append(firsts, n))
            columns = [batch.column(name) for name in ("vec_id", "label", "vector")]
            columns += [pa.array(list(rows.reshape(n, -1)), kinds.field(name).type) for name, rows in (("near", near), ("limits", limits))]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(n, kinds.field("totals").type)], schema=kinds)
        summed = pa.array([[*totals.ravel().tolist(), longest]], kinds.field("totals").type)
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, kinds.field(name).type) for name in kinds.names[:-1]), summed], schema=kinds)

    return state.mapInArrow(run, schema)


def moved_books(state: DataFrame, books: np.ndarray) -> tuple[np.ndarray, int]:
    """Each entry at the mean of its parts, rounded down, and the longest list that a task needed."""
    positions, size, width = books.shape
    sums = state.where("totals IS NOT NULL").select(F.posexplode("totals").alias("at", "value")).groupBy("at")
    sums = dict(sums.agg(F.struct(F.sum(F.col("value").cast("decimal(20,0)")), F.max("value"))).collect())  # a row for each component
    longest = sums.pop(positions * size * (width + 1))[1]
    totals = np.array([int(sums[at][0]) for at in range(len(sums))], object).reshape(positions, size, width + 1)
    used = totals[:, :, width] > 0
    books = books.copy()
    books[used] = (totals[used][:, :width] // totals[used][:, width:]).astype(np.int64)
    return books, longest


def written_codes(state: DataFrame, books: np.ndarray) -> DataFrame:
    """`vec_id`, `label`, `code` and `error` of every vector."""
    positions, _, width = books.shape
    schema = T.StructType([state.schema["vec_id"], state.schema["label"]]).add("code", "string").add("error", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = matrix(batch.column("vector"), positions * width).reshape(-1, positions, width)
            codes = np.asarray(batch.column("near").flatten()).reshape(len(parts), positions, -1)[:, :, 0]
            errors = squares(parts, books[np.arange(positions), codes]).sum(1)
            texts = ["".join(f"{entry:02x}" for entry in code) for code in codes.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(texts), pa.array(errors)], schema.names)

    return state.mapInArrow(run, schema)


def compressed(rows: DataFrame, positions: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Codes of vectors by codebooks of `size` entries (at most 256) for each of `positions` equal parts.

    Reads `vec_id`, `embedding` and `label`; components become floor(scale * x).  Codebooks start as the
    parts of the vectors with the smallest ids and take `rounds` rounds.  Returns `vec_id`, `code`, `error`
    (the squared distance to the coded vector), `label_error` (its sum over the vector's label, NULL being
    one) and `codebooks_sha256`, with one row for each vector, repeated ones included.

    Rows that `integer_vectors` leaves out have no code, nor have vectors of another length than the first
    one that can be cut into equal parts.  With fewer vectors than entries, codebooks are smaller.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    cut = F.size("vector")
    vectors = integer_vectors(rows, scale, "label").where((cut > 0) & (cut % positions == 0))
    first = vectors.orderBy("vec_id", "vector").select("vector").first()
    if first is None:
        return vectors.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string"))])
    length = len(first["vector"])
    state = vectors.where(cut == length)
    start = state.orderBy("vec_id", "vector").limit(size).select("vector").collect()
    books = np.array([row["vector"] for row in start], np.int64)
    books = np.ascontiguousarray(books.reshape(len(books), positions, -1).swapaxes(0, 1))
    moved, b, least = None, max(1, min(len(start), size // 4)), max(1, min(len(start), size // 8))
    for number in range(rounds + 1):
        state = assigned(state, books, moved, b).checkpoint()
        if number < rounds:
            new, longest = moved_books(state, books)
            b = b if moved is None else max(least, min(b, longest))
            moved, books = np.sqrt(squares(new, books)) * (1 + ROUNDING), new
        state = state.where("totals IS NULL").drop("totals")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    keyed = written_codes(state, books).withColumn("group", F.coalesce(F.to_json(F.struct("label")), F.lit(""))).checkpoint()
    sums = keyed.groupBy("group").agg(F.count("*").alias("n"), F.sum("error").alias("label_error"))
    return join_groups(keyed, sums, ["group"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-digit codes of all vectors, their errors and the codebooks' checksum."""
    return compressed(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
