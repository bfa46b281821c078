"""Packing of tokenized documents into as few fixed-length sequences as possible.

Only documents longer than a sequence are cut.  Their full pieces fill sequences alone; everything
else is packed by a grouping genetic algorithm, which treats whole sequences as genes: a child takes
well-filled sequences from one parent, drops the other parent's sequences that hold any of the same
pieces, and puts the displaced pieces where they fit best.

Pieces are dealt into blocks of bounded size, so work grows with the corpus and no task holds more
than one block.  Each block evolves on several islands, one group of rows each; between epochs the
best packing of every island migrates to the next, and at the end the best island's packing stands.
Blocks cost at most one underfilled sequence each.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.operators.keys import ensure_checkpoint_dir

BLOCK = 8192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 10
POPULATION = 4
# Words whose ids a Python worker remembers.
REMEMBERED = 900_000
PUNCTUATION = string.punctuation.encode()
_PIECE = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of texts without white space.

    A word's closing punctuation is looked up apart from the rest, and what is left of most words is
    small Latin letters alone: these go straight to the tokenizer's model, whose other steps would
    leave them as they are.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        # The model's alphabet: printable bytes stand for themselves, others for characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [byte for byte in range(256) if byte not in shown]
        self.alphabet = {byte: 256 + i for i, byte in enumerate(hidden)}

    def __missing__(self, word: bytes) -> bytes:
        lower = word.lower()
        core = lower.rstrip(PUNCTUATION)
        letters = core.decode()
        if b"<|" in word or not letters.lower()[-1:].isalpha():
            found = self.ids(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        elif lower != word or core != lower:
            found = self[core] + (self[lower[len(core) :]] if core != lower else b"")
        elif letters.isalpha() and letters.islower() and max(letters) < "\u0180":
            found = self.ids([token.id for token in self.model.tokenize(word.decode("latin-1").translate(self.alphabet))])
        else:
            found = self.ids(self.tokenizer.encode(letters, add_special_tokens=False).ids)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found

    @staticmethod
    def ids(found: list[int]) -> bytes:
        return array("I", found).tobytes()


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, length: int, end_id: int) -> DataFrame:
    """Each document's ids and `end_id`, cut every `length` ids, with a checksum of each piece.

    The tokenizer must lower the case, drop white space and part letters from punctuation: then the
    ids of a text are those of its words, and each worker asks for a word only once.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(Tokenizer.from_str(shared.value))
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                tokens = b"".join(map(ids.__getitem__, text.as_buffer().to_pybytes().split())) + end
                for start in range(0, len(tokens), 4 * length):
                    piece = tokens[start : start + 4 * length]
                    rows.append(row)
                    found.append((start // (4 * length), start // 4, len(piece) // 4, zlib.crc32(piece)))
            number, start, size, crc = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(number.astype(np.int32)), pa.array(start), pa.array(size), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.mapInArrow(run, _PIECE.format(id=docs.schema["doc_id"].dataType.simpleString()))


def best_fit(sizes: list[int], items: list[int], free: dict[int, int], length: int, bins: np.ndarray) -> None:
    """Puts each item where the least room is left over, or in a new sequence; changes `bins`.

    `free` has the room left in each open sequence.
    """
    room = sorted((left, name) for name, left in free.items() if left)
    new = int(bins.max(initial=-1)) + 1
    for item in items:
        at = bisect_left(room, (sizes[item], -1))
        if at < len(room):
            left, name = room.pop(at)
        else:
            left, name, new = length, new, new + 1
        bins[item] = name
        if left > sizes[item]:
            insort(room, (left - sizes[item], name))


def child(sizes: np.ndarray, first: np.ndarray, second: np.ndarray, length: int, rng: np.random.Generator) -> np.ndarray:
    """`first` with about half of the well-filled sequences of `second`, the displaced items refitted."""
    fill = np.bincount(second, sizes)
    good = (fill >= np.quantile(fill, 0.5)) & (rng.random(fill.size) < 0.5)
    taken = good[second]
    broken = np.zeros(first.max() + 1, bool)
    broken[first[taken]] = True
    # A few of the emptiest sequences are opened as well, so that room can come together.
    loose = np.bincount(first, sizes)
    broken |= (loose < length) & (rng.random(broken.size) < 0.2)
    displaced = broken[first] & ~taken
    bins = np.where(displaced, -1, np.where(taken, second + first.max() + 1, first))
    names, bins_of = np.unique(bins[~displaced], return_inverse=True)
    bins[~displaced] = bins_of
    room = length - np.bincount(bins_of, sizes[~displaced], names.size).astype(int)
    items = np.flatnonzero(displaced)
    items = items[np.argsort(-sizes[items], kind="stable")]
    best_fit(sizes.tolist(), items.tolist(), dict(enumerate(room.tolist())), length, bins)
    return bins


def evolve(sizes: np.ndarray, packings: list[np.ndarray], length: int, rng: np.random.Generator) -> np.ndarray:
    """The best packing after some generations, starting from `packings` and new ones."""

    def cost(bins: np.ndarray) -> tuple[int, float]:
        fill = np.bincount(np.unique(bins, return_inverse=True)[1], sizes) / length
        return fill.size, -float((fill**2).sum())  # of as few sequences, those with the emptiest ones

    least = -(-int(sizes.sum()) // length)
    while len(packings) < POPULATION:
        noise = rng.random(sizes.size) * (length // 16 if packings else 0)
        bins = np.full(sizes.size, -1)
        best_fit(sizes.tolist(), np.argsort(-(sizes + noise), kind="stable").tolist(), {}, length, bins)
        packings = [*packings, bins]
    ranked = sorted(((cost(bins), i, bins) for i, bins in enumerate(packings)), key=lambda x: x[:2])
    for step in range(GENERATIONS):
        if ranked[0][0][0] <= least:
            break
        a, b = rng.choice(len(ranked), 2, replace=False)
        made = child(sizes, ranked[min(a, b)][2], ranked[max(a, b)][2], length, rng)
        ranked = sorted([*ranked, (cost(made), POPULATION + step, made)], key=lambda x: x[:2])[:POPULATION]
    return ranked[0][2]


def pack_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """`sequence_id` for each piece (`place`, `length`) shorter than a sequence."""
    count = pieces.count()
    blocks = max(1, -(-count // BLOCK))
    island = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
    state = pieces.select("place", "length", F.pmod(F.xxhash64("place"), F.lit(blocks)).alias("block"), island.alias("island"), F.lit(-1).alias("bin"), F.lit(-1).alias("origin"))

    def epoch(number: int):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["origin", "place"], kind="stable")
            block, island = int(rows["block"].iloc[0]), int(rows["island"].iloc[0])
            packings = [one["bin"].to_numpy(np.int64) for origin, one in rows.groupby("origin") if origin >= 0]
            items = rows[rows["origin"] == rows["origin"].iloc[0]]
            best = evolve(items["length"].to_numpy(np.int64), packings, length, np.random.default_rng([number, block, island]))
            stays = items.assign(bin=best, origin=island)
            return pd.concat([stays, stays.assign(island=(island + 1) % ISLANDS)]) if number + 1 < EPOCHS else stays

        return run

    schema = "place long, length long, block long, island int, bin long, origin int"
    for number in range(EPOCHS):
        state = state.groupBy("block", "island").applyInPandas(epoch(number), schema)
    state = state.checkpoint()
    used = state.groupBy("block", "island").agg(F.count_distinct("bin").alias("used"))
    best = used.groupBy("block").agg(F.min(F.struct("used", "island")).alias("best")).select("block", F.col("best.island").alias("island"))
    packed = state.join(best, ["block", "island"])
    return packed.select("place", F.min("place").over(Window.partitionBy("block", "bin")).alias("sequence_id"))


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each piece of each document stands in the packed sequences.

    Reads `doc_id` and `text`; returns `doc_id`, `piece`, `start` (its document's ids before it),
    `length`, `ids_crc32`, `sequence_id` and `offset`.  Every row of `docs` has at least one piece:
    a NULL or empty text is the end token alone.  Rows that repeat an id are packed like any others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = tokenized_pieces(docs, tokenizer_file, length, end_id).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    packed = pack_pieces(pieces.where(F.col("length") < length).select("place", "length"), length)
    placed = pieces.join(packed, "place", "left").withColumn("sequence_id", F.coalesce("sequence_id", "place"))
    before = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("place")) - F.col("length")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", before.alias("offset"))


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_file or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
