"""Near-duplicate documents by SimHash, found with tables of distances to pivots.

A document's fingerprint has a bit set where more than half of its word shingles' hashes have it.
Documents link when their fingerprints differ in at most `max_bits` bits, and a chain of links is
one group.

Equal fingerprints are one node from the start, so a group of exact copies costs one row.  For the
rest, every fingerprint is written under each choice of 8 - max_bits of its 8 bytes: two that differ
in `max_bits` bits agree in one of them at least, and no more than 256 ** max_bits fingerprints can.
Among those, the distances to a fixed set of pivot fingerprints are computed once for each.  By the
triangle inequality, a pair whose distances to any pivot differ by more than `max_bits` cannot link.
Sorted by the first pivot, most pairs are never looked at; the others are discarded by their largest
difference; the survivors are verified bit by bit.  Each set of fingerprints returns links to one
member of each group found in it, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.links import components
from ordermart.operators.keys import ensure_checkpoint_dir

BYTES = 8
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, np.uint64)
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-shingle].tolist()] if len(words) > shingle else [0]
    stops = (ends[shingle - 1 :] - 1).tolist() if len(words) > shingle else [len(line)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _CHUNK):
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[i : i + _CHUNK], stops[i : i + _CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """`doc_id` and the fingerprint of `text` as a long with the same bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_buffer().to_pybytes(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "bits"])

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def linked(keys: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of equal key: each to one member of its group."""
    table = np.bitwise_count(bits[:, None] ^ PIVOTS[None, :]).astype(np.int16)
    order = np.lexsort((table[:, 0], keys))
    keys, bits, table = keys[order], bits[order], table[order]
    root = np.arange(bits.size)
    left, step = np.arange(bits.size), 1
    while (left := left[left + step < bits.size]).size:
        right = left + step
        reach = (keys[left] == keys[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[reach], right[reach]
        near = np.abs(table[left] - table[right]).max(1, initial=0) <= max_bits
        near[near] = np.bitwise_count(bits[left[near]] ^ bits[right[near]]) <= max_bits
        for a, b in zip(root[left[near]].tolist(), root[right[near]].tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            root = root[root]
        step += 1
    member = np.flatnonzero(root != np.arange(bits.size))
    return bits[member], bits[root[member]]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links `a`, `b` that join all distinct fingerprints within `max_bits` bits of each other."""
    masks = [sum(255 << (8 * byte) for byte in kept) for kept in combinations(range(BYTES), BYTES - max_bits)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keyed = prints.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(mask)) for mask in masks])).alias("choice", "kept"))
    schema = "a long, b long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([batch.column(name).to_numpy().astype(np.int64) for name in ("choice", "kept", "bits")])
            rows = rows if rest is None else np.concatenate([rest, rows], 1)
            new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
            cut = new[-1] if new.size else 0  # the last key may go on in the next batch
            yield links(rows[:, :cut])
            rest = rows[:, cut:]
        if rest is not None:
            yield links(rest)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        new = (rows[:2, 1:] != rows[:2, :-1]).any(0)
        keys = np.concatenate([np.zeros(min(rows.shape[1], 1), np.int64), np.cumsum(new)])
        shared = np.bincount(keys, minlength=1)[keys] > 1
        a, b = linked(keys[shared], rows[2][shared].astype(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return keyed.repartition("choice", "kept").sortWithinPartitions("choice", "kept").mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The near-duplicate group of each document.

    Reads `doc_id` and `text`; returns `doc_id`, `bits` (the fingerprint) and `component_id`, the
    smallest id in the document's group, with one row for each row of `docs`.  Texts shorter than a
    shingle are one shingle; NULL texts and texts without words have fingerprint 0 and link like any
    other.  An id of NULL is never the smallest, unless the group has no other.  Repeated rows are
    members of one group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs, shingle).checkpoint()
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = components(near_links(nodes.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    rooted = nodes.join(roots, "bits", "left").select("bits", "least", F.coalesce("root", "bits").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """`docs` without near duplicates: of each group, the document with the smallest id stays.

    Of rows that share that id, all stay; a document without an id stays only if its whole group
    has none.
    """
    found = near_duplicates(docs)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept id")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("kept id")), "left_semi")
