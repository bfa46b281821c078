"""Removal of passages that the corpus has already shown, word for word.

A window is `size` consecutive words of one document.  A word goes when any window over it
repeats a window that starts earlier: in a document with a smaller id, or further up in the same
one.  Three passes over the texts do this without shuffling a row for each window:

1. Each batch of texts counts its windows in a count-min sketch.  The sketches are merged into
   one, which can only overestimate a window's count.
2. Windows whose estimate is two or more, and no others, are grouped exactly by a 96-bit hash.
   Each part of a batch sends one claim for a window, its first, so a window that a third of all
   documents share is a few rows and not a hot key.
3. The later copies meet their documents, whose remaining words are put together again.

A window that repeats is always estimated at two or more, so none is lost.  The sketch grows with
the corpus up to `max_cells`; beyond that more unique windows are grouped needlessly, and the
result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import U64, find_words, hash_windows, hash_words, slices, text_buffer

SEEDS = (0x243F6A8885A308D3, 0x13198A2E03707344)
SHARD_CELLS = 1 << 20
SLICE_BYTES = 4 << 20
# Rows without an id come after all others.
NO_ID = (1 << 63) - 1
CLAIM = np.dtype([("low", "<u8"), ("high", "<u4"), ("doc", "<i8"), ("text", "<u4"), ("start", "<u4")])
LATER = np.dtype([("doc", "<i8"), ("text", "<u4"), ("start", "<u4")])


def pack(rows: np.ndarray, dtype: np.dtype) -> bytes:
    """The columns of `dtype`, one after another, so that the shuffle's compression finds runs."""
    return b"".join(rows[name].tobytes() for name in dtype.names)


def unpack(blocks: list[bytes], dtype: np.dtype) -> np.ndarray:
    parts = []
    for block in blocks:
        rows = np.empty(len(block) // dtype.itemsize, dtype)
        at = 0
        for name in dtype.names:
            rows[name] = np.frombuffer(block, dtype[name], rows.size, at)
            at += rows.size * dtype[name].itemsize
        parts.append(rows)
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def windows(part: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Both hashes of each window in a batch, its document's row and its first word there."""
    data, offsets = text_buffer(part.column("text"))
    starts, ends, first = find_words(data, offsets)
    words = hash_words(data, starts, ends)
    counts = np.maximum(np.diff(first) - size + 1, 0)
    rows = np.repeat(np.arange(counts.size), counts)
    start = np.arange(rows.size) - np.repeat(np.cumsum(counts) - counts, counts)
    at = first[rows] + start
    return *(hash_windows(words, size, seed)[at] for seed in SEEDS), rows, start


def encode_cells(cells: np.ndarray) -> bytes:
    """Sorted cell numbers as gaps of one byte each; 255 stands for a gap that goes on."""
    gaps = np.diff(cells, prepend=0)
    long = gaps // 255
    out = np.full(int(long.sum()) + gaps.size, 255, np.uint8)
    out[np.cumsum(long + 1) - 1] = gaps % 255
    return out.tobytes()


def decode_cells(block: bytes) -> np.ndarray:
    gaps = np.frombuffer(block, np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps < 255]


def repeated_cells(docs: DataFrame, size: int, bits: int) -> dict[int, bytes]:
    """The merged sketch: for each shard of its two rows, which cells count two or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[(hashes >> U64(64 - bits)).astype(np.uint32) for hashes in windows(part, size)[:2]] for part in slices(batch, "text", SLICE_BYTES)]
            for row in range(2):
                cells = np.sort(np.concatenate([np.empty(0, np.uint32), *(hashes.pop(0) for hashes in found)])).astype(np.int64)
                third = np.zeros(cells.size, bool)
                third[2:] = cells[2:] == cells[:-2]
                cells = cells[~third]
                edges = np.searchsorted(cells, np.arange(0, (1 << bits) + 1, min(SHARD_CELLS, 1 << bits)))
                full = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full * 2 + row, pa.int32()), pa.array([encode_cells(cells[edges[i] : edges[i + 1]] - i * SHARD_CELLS) for i in full], pa.binary())],
                    ["shard", "cells"],
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, counts = None, np.zeros(0, np.uint8)

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], ["shard", "cells"])

        for batch in batches:
            for key, cells in zip(batch.column("shard").to_pylist(), batch.column("cells")):
                if key != shard:
                    if shard is not None:
                        yield done()
                    shard, counts = key, np.zeros(SHARD_CELLS, np.uint8)
                more = np.bincount(decode_cells(cells.as_buffer()), minlength=SHARD_CELLS)
                counts = np.minimum(counts + more, 2).astype(np.uint8)
        if shard is not None:
            yield done()

    schema = "shard int, cells binary"
    merged = docs.select("text").mapInArrow(count, schema).repartition("shard").sortWithinPartitions("shard").mapInArrow(merge, schema)
    return {row.shard: bytes(row.cells) for row in merged.collect()}


def sketch_bits(spark: SparkSession, sketch: dict[int, bytes], bits: int):
    """The sketch as one bit array for each row, sent to every executor: 2 ** bits / 4 bytes."""
    each = min(SHARD_CELLS, 1 << bits) // 8
    rows = np.zeros((2, max(1, (1 << bits) // 8)), np.uint8)
    for shard, cells in sketch.items():
        at = shard // 2 * each
        rows[shard % 2, at : at + each] = np.frombuffer(cells, np.uint8)[:each]
    return spark.sparkContext.broadcast(rows)


def later_copies(docs: DataFrame, size: int, bits: int, sketch, buckets: int, parts: int) -> DataFrame:
    """Windows that repeat an earlier one, packed by the part of the corpus their document is in."""

    def estimated(hashes: np.ndarray, row: int) -> np.ndarray:
        cells = hashes >> U64(64 - bits)
        return (sketch.value[row][cells >> U64(3)] >> (U64(7) - (cells & U64(7))).astype(np.uint8)) & 1 > 0

    def claim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                low, high, rows, start = windows(part, size)
                kept = np.flatnonzero(estimated(low, 0) & estimated(high, 1))
                found = np.empty(kept.size, CLAIM)
                found["low"], found["high"], found["start"] = low[kept], high[kept] & U64(0xFFFFFFFF), start[kept]
                found["doc"] = part.column("key").to_numpy(zero_copy_only=False)[rows[kept]]
                found["text"] = part.column("crc").to_numpy(zero_copy_only=False)[rows[kept]]
                found = found[in_order(found)]
                first = is_first(found)
                later, found = found[~first], found[first]
                bucket = (found["low"] % U64(buckets)).astype(np.int64)
                order = np.lexsort((found["start"], found["doc"], bucket))
                found, edges = found[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
                spread = np.linspace(0, later.size, buckets + 1).astype(int)
                full = [i for i in range(buckets) if edges[i] < edges[i + 1] or spread[i] < spread[i + 1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(full, pa.int32()),
                        pa.array([pack(found[edges[i] : edges[i + 1]], CLAIM) for i in full], pa.binary()),
                        pa.array([pack(later[spread[i] : spread[i + 1]], LATER) for i in full], pa.binary()),
                    ],
                    ["bucket", "claims", "later"],
                )

    def decide(table: pa.Table) -> pa.Table:
        found = unpack([x.as_buffer() for x in table.column("claims")], CLAIM)
        found = found[in_order(found)]
        later = [pack(found[~is_first(found)], LATER), *(x.as_buffer() for x in table.column("later"))]
        later = unpack(later, LATER)
        part = later["doc"] % parts
        order = np.lexsort((later["start"], later["doc"], part))
        later = later[order]
        ids, edges = np.unique(part[order], return_index=True)
        packed = [pack(later[a:b], LATER) for a, b in zip(edges, [*edges[1:], later.size])]
        return pa.table({"part": pa.array(ids, pa.int64()), "later": pa.array(packed, pa.binary())})

    claims = docs.select("key", "crc", "text").mapInArrow(claim, "bucket int, claims binary, later binary")
    return claims.groupBy("bucket").applyInArrow(decide, "part long, later binary")


def in_order(found: np.ndarray) -> np.ndarray:
    """Equal windows together, the earliest first."""
    return np.lexsort((found["start"], found["text"], found["doc"], found["high"], found["low"]))


def is_first(found: np.ndarray) -> np.ndarray:
    """Of sorted claims, those that no equal window precedes; one place listed twice is one window."""
    first = np.ones(found.size, bool)
    if found.size:
        new = np.ones(found.size, bool)
        new[1:] = (found["low"][1:] != found["low"][:-1]) | (found["high"][1:] != found["high"][:-1])
        head = np.maximum.accumulate(np.where(new, np.arange(found.size), 0))
        first = np.all([found[name] == found[name][head] for name in LATER.names], axis=0)
    return first


def remove_repeated_passages(docs: DataFrame, size: int = 20, max_cells: int = 1 << 28) -> DataFrame:
    """Each document without the passages that stand earlier in the corpus.

    Reads `doc_id` (an integer) and `text`; returns `doc_id`, `n_words`, `n_removed` and `text`, the
    remaining words joined by one space, with one row for each row of `docs`.  A NULL text has no
    words and gives an empty one.  Rows without an id come after all others and in the order of
    their texts' checksums, as do different texts of one id; a row repeated exactly is the same
    document and gets the same result.  At most `max_cells` / 4 bytes are sent to each executor.
    """
    spark = docs.sparkSession
    docs = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    ).withColumn("crc", F.crc32(F.col("text").cast("binary")))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = int(np.clip((total // 3).bit_length(), 10, max_cells.bit_length() - 1))
    buckets = max(2 * shuffled, total >> 24)
    parts = max(2 * shuffled, total >> 23) | 1
    sketch = sketch_bits(spark, repeated_cells(docs, size, bits), bits)
    later = later_copies(docs, size, bits, sketch, buckets, parts)

    def rebuild(_: tuple, texts: pa.Table, copies: pa.Table) -> pa.Table:
        later = unpack([x.as_buffer() for x in copies.column("later")], LATER)
        later = later[np.lexsort((later["start"], later["text"], later["doc"]))]
        changes = (later["doc"][1:] != later["doc"][:-1]) | (later["text"][1:] != later["text"][:-1])
        new = np.flatnonzero(np.concatenate([np.ones(min(later.size, 1), bool), changes]))
        spans = {(later["doc"][a], later["text"][a]): later["start"][a:b] for a, b in zip(new, [*new[1:], later.size])}
        n_words, n_removed, kept = [], [], []
        for key, crc, text in zip(texts.column("key").to_pylist(), texts.column("crc").to_pylist(), texts.column("text")):
            words = text.as_buffer().to_pybytes().split()
            n_words.append(len(words))
            starts = spans.get((key, crc))
            if starts is not None:
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + size, -1)
                words = list(compress(words, np.cumsum(cover[:-1]) == 0))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.table({"doc_id": texts.column("doc_id"), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})

    by_part = docs.withColumn("part", F.pmod("key", F.lit(parts))).groupBy("part")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string"
    return by_part.cogroup(later.groupBy("part")).applyInArrow(rebuild, schema)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document, how many stand in earlier passages, and a checksum of the rest."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
