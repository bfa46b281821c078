"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to two bytes.  A byte costs the bits of its
probability in the longest context seen in training; a byte new to that context costs an escape
and is then looked up in the next shorter one, without the bytes that the longer one would have had.
A text's language is the one whose tree gives it the shortest code.  The statistics are counted over
all training documents and then frozen, so the costs of all contexts become one table, and scoring
reads it once for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.text import slices, text_buffer

SLICE_BYTES = 2 << 20
UNKNOWN = "und"


def contexts(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte the two before it, as one number, the byte itself, and the texts' offsets."""
    data, offsets = text_buffer(part.column("text"))
    before = np.zeros((2, data.size), np.int32)
    for back in (1, 2):
        before[back - 1, back:] = data[:-back]
        for at in range(back):  # a text starts after zeros
            starts = offsets[:-1] + at
            before[back - 1, starts[starts < offsets[1:]]] = 0
    return before[1] << 8 | before[0], data, offsets


def count_contexts(docs: DataFrame) -> DataFrame:
    """How often each language has each byte after each two bytes: `lang`, `gram`, `n`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 * SLICE_BYTES):
                before, data, offsets = contexts(part)
                grams = before << 8 | data
                langs = part.column("lang").to_numpy(zero_copy_only=False)
                sizes = np.diff(offsets)
                for lang in set(langs):
                    found, n = np.unique(grams[np.repeat(langs == lang, sizes)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * n.size, pa.string()), pa.array(found, pa.int32()), pa.array(n, pa.int64())], ["lang", "gram", "n"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def with_escapes(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after each context (rows) of `counts`, where new bytes escape to `shorter`."""
    seen = counts > 0
    total, kinds = counts.sum(1, keepdims=True), seen.sum(1, keepdims=True)
    rest = np.where(seen, 0, shorter).sum(1, keepdims=True)
    escape = np.where(rest > 0, kinds / np.maximum(total + kinds, 1), 0)
    own = counts / np.maximum(total, 1) * (1 - escape)
    return np.where(total > 0, np.where(seen, own, escape * shorter / np.where(rest > 0, rest, 1)), shorter)


def cost_table(count: int, lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each byte costs after each context, for each of `count` languages.

    The first array has the table's row for two bytes of context: one of their own if any language
    has seen them, else that of the last byte.
    """
    known = np.unique(gram >> 8)
    row = np.arange(1 << 16) & 255
    row[known] = 256 + np.arange(known.size)
    bits = np.empty((count, 256 + known.size, 256), np.float32)
    for i in range(count):
        mine, times = gram[lang == i], n[lang == i]
        long = np.zeros((known.size, 256))
        np.add.at(long, (row[mine >> 8] - 256, mine & 255), times)
        short = np.zeros((256, 256))
        np.add.at(short, (mine >> 8 & 255, mine & 255), times)
        none = with_escapes(short.sum(0, keepdims=True), np.full((1, 256), 1 / 256))
        one = with_escapes(short, np.repeat(none, 256, 0))
        bits[i] = -np.log2(np.concatenate([one, with_escapes(long, one[known & 255])]))
    return row, bits


def code_lengths(part: pa.RecordBatch, row: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Bits for each text (columns) in each language (rows)."""
    before, data, offsets = contexts(part)
    at = row[before] * 256 + data
    out = np.zeros((len(bits), offsets.size - 1))
    full = np.flatnonzero(np.diff(offsets))
    if full.size:
        for i, table in enumerate(bits):
            out[i, full] = np.add.reduceat(table.ravel()[at], offsets[full], dtype=np.float64)
    return out


def train(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages by name and their costs from all rows with a `lang` and a `text`; at most 2 ** 24 counts for each language."""
    counts = count_contexts(docs.where("lang IS NOT NULL AND text IS NOT NULL")).toArrow()
    langs, index = np.unique(counts.column("lang").to_numpy().astype(str), return_inverse=True)
    return langs.tolist(), *cost_table(langs.size, index, counts.column("gram").to_numpy(), counts.column("n").to_numpy())


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """The language of each text.

    Reads `doc_id` and `text`; returns `doc_id`, `lang_pred` and `score`, the predicted language's
    share of the probability that all languages give the text, with one row for each row of `docs`.
    A text that is NULL or has no letter is `und` with score 0, as is every text if `model` has no
    language.  Of equal costs the first language by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, row, bits = shared.value
        names = np.array([*langs, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                best, score = np.full(part.num_rows, len(langs)), np.zeros(part.num_rows)
                letters = part.column("letters").to_numpy(zero_copy_only=False)
                if langs and letters.any():
                    lengths = code_lengths(part, row, bits)
                    best = np.where(letters, lengths.argmin(0), best)
                    score = np.where(letters, 1 / np.exp2(np.maximum(lengths.min(0) - lengths, -1000)).sum(0), 0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("letters", F.col("text").rlike(r"\p{L}"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = identify(docs, train(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def documents_in_a_language(docs: DataFrame) -> DataFrame:
    """`docs` without those in no language; their labels train the model.

    If there are no labels to learn from, every text with a letter stays.
    """
    model = train(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model).where(F.col("lang_pred") != UNKNOWN).select(F.col("doc_id").alias("read id"))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("read id")), "left_semi")
