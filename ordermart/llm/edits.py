"""Document fingerprints that stay close under edits.

A walk reads a text from its start.  At every step it writes down the character under it and then,
as a random bit for this step and character says, moves on or stays.  All texts share these bits, so
after an insertion or a deletion two walks soon fall into step again, and texts a few edits apart
give walks that differ in few places: edit distance becomes Hamming distance.

A fingerprint samples `BITS` places of the walk and keeps one bit of each character there.  A place
is the same for texts of nearly the same length: each sample has a fixed, ever sparser list of places
and takes the last one within the walk.  Fingerprints that agree in one of several samples of their
bits are candidates, and those that agree in enough of all bits are near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.links import components
from ordermart.llm.text import slices, text_buffer
from ordermart.operators.keys import ensure_checkpoint_dir

BITS = 256
# Of pairs that differ in 25 bits, 24 bands of 18 bits find 98 %.
BANDS = 24
BAND_BITS = 18
# Up to so many fingerprints that share a band are compared by their first 64 bits before the rest is fetched.
COMPARED = 8192
SLICE_BYTES = 16 << 20
PIECE_BYTES = 1 << 20
# Characters fall into 63 classes; class 63 ends a text, and no walk moves on from it.
END = 63
WALK_BYTES = 1 << 25
_SEED = 1729


def sample_places(longest: int) -> np.ndarray:
    """For each sample (rows) its places in ascending order, the first always 0.

    They are the moments when a random order of all places shows a new minimum, so the last one
    below any length is uniform within it, and rarely another for a slightly different length.
    """
    rng = np.random.default_rng(_SEED)
    places = [np.zeros(BITS, np.int64)]
    while places[-1].min() <= longest:
        places.append(np.minimum((places[-1] + 1) / (1 - rng.random(BITS)), 1 << 60).astype(np.int64))
    return np.stack(places, 1)


def walk_prints(classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`BITS` bits for each text; `classes` has an `END` after every text.  A walk has 2 * length + 1 steps."""
    order = np.argsort(-lengths, kind="stable")
    steps = 2 * lengths + 1
    longest = int(steps.max(initial=1))
    rng = np.random.default_rng(_SEED + 1)
    halves = rng.integers(0, 1 << 64, BITS, np.uint64)
    moves = rng.integers(0, 1 << END, longest, np.uint64)
    places = sample_places(longest)
    bits = np.zeros((lengths.size, BITS), np.uint8)
    at = 0
    while at < order.size:
        longest = int(steps[order[at]])
        group = order[at : at + max(1, WALK_BYTES // longest)]
        group = group[steps[group] * 2 > longest]
        at += group.size
        walk = np.full((longest, group.size), END, np.uint8)
        here = starts[group]
        active = np.searchsorted(-steps[group], -np.arange(longest), "left")
        for step, n in enumerate(active.tolist()):
            seen = classes[here[:n]]
            walk[step, :n] = seen
            here[:n] += (moves[step] >> seen & 1).astype(np.int64)
        for sample in range(BITS):
            place = places[sample][np.searchsorted(places[sample], steps[group]) - 1]
            bits[group, sample] = halves[sample] >> walk[place, np.arange(group.size)] & 1
    return bits


def character_classes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all characters, with an `END` after every text, and each text's number of characters."""
    data, offsets = text_buffer(column)
    firsts = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[offsets]  # characters before each text
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    lengths = np.diff(firsts)
    classes = np.full(points.size + lengths.size, END, np.uint8)
    classes[np.arange(points.size) + np.repeat(np.arange(lengths.size), lengths)] = points * np.uint32(0x9E3779B1) % 63
    return classes, lengths


def prints(column: pa.Array) -> np.ndarray:
    """Fingerprints of a column of texts, each as `BITS` / 64 longs."""
    # characters are classed in small pieces, as that takes many times the memory of the classes
    pieces = [character_classes(piece.column(0)) for piece in slices(pa.record_batch([column], ["text"]), "text", PIECE_BYTES)]
    classes, lengths = (np.concatenate(arrays) for arrays in zip(*pieces))
    starts = np.cumsum(lengths + 1) - lengths - 1
    return np.packbits(walk_prints(classes, starts, lengths), axis=1).view(np.int64)


def edit_fingerprints(frame: DataFrame, columns: list[str]) -> DataFrame:
    """`frame` with each of the text columns replaced by its fingerprint, an array of longs.

    A NULL text has the fingerprint of an empty one.  Equal texts have equal fingerprints.
    """
    others = [field for field in frame.schema if field.name not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, columns[0], SLICE_BYTES):
                found = [prints(part.column(name)) for name in columns]
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), BITS // 64).cast(pa.list_(pa.int64())) for rows in found]
                yield pa.RecordBatch.from_arrays([*(part.column(field.name) for field in others), *lists], [*(field.name for field in others), *columns])

    schema = [f"`{field.name}` {field.dataType.simpleString()}" for field in others] + [f"`{name}` array<bigint>" for name in columns]
    return frame.select(*[F.col(f"`{field.name}`") for field in others], *columns).mapInArrow(run, ", ".join(schema))


def likeness(one: Column, other: Column) -> Column:
    """1 for equal fingerprints, about 0 for those of unrelated texts."""
    differing = F.aggregate(F.zip_with(one, other, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    return F.greatest(F.lit(0.0), 1 - differing * 2 / F.lit(float(BITS)))


def whole_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The columns of rows sorted by their first, `band`, as rows of arrays that hold all rows of each of their bands."""
    rest = None
    for batch in batches:
        rows = np.stack([column.to_numpy() for column in batch.columns])
        rows = rows if rest is None else np.concatenate([rest, rows], 1)
        new = np.flatnonzero(np.diff(rows[0])) + 1
        cut = new[-1] if new.size else 0  # the last band may go on in the next batch
        yield rows[:, :cut]
        rest = rows[:, cut:]
    if rest is not None:
        yield rest


def may_be_near(bands: np.ndarray, parts: np.ndarray, most: int) -> np.ndarray:
    """Whether another row of the same band differs in at most `most` of these 64 bits, or there are too many to compare."""
    sizes = np.unique(bands, return_inverse=True, return_counts=True)
    found = sizes[2][sizes[1]] > COMPARED
    left, step = np.flatnonzero(~found), 1
    while (left := left[left + step < bands.size]).size:
        left = left[bands[left] == bands[left + step]]
        near = left[np.bitwise_count(parts[left] ^ parts[left + step]) <= most]
        found[near] = found[near + step] = True
        step += 1
    return found


def star_links(bits: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links from the first fingerprint (row) of each group to its others: all that a chain of near ones reaches."""
    links, left = [], np.arange(len(bits))
    while left.size:
        head, left = int(left[0]), left[1:]
        reached = [head]
        while reached and left.size:
            near = np.bitwise_count(bits[left] ^ bits[reached.pop()]).sum(1) <= most
            new = left[near].tolist()
            links += [(head, other) for other in new]
            reached += new
            left = left[~near]
    return links


def near_groups(found: DataFrame, least: float = 0.8) -> DataFrame:
    """Groups of documents whose fingerprints are at least `least` alike.

    Reads `doc_id` and `fingerprint`; returns `found` with `near_id`, the smallest id of the group, and
    one row for each of its rows.  A group without any id has none.  Fingerprints are compared where they share a sample of bits, a
    band.  Bands travel with 64 bits of the fingerprint; the whole follows only where those leave a
    near one possible.  In each band a group gives links to its first member and not all its pairs.
    """
    ensure_checkpoint_dir(found.sparkSession)
    nodes = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    chosen = np.random.default_rng(_SEED + 2).permuted(np.tile(np.arange(BITS), (BANDS, 1)), axis=1)[:, :BAND_BITS].tolist()
    most = int((1 - least) * BITS / 2)
    # of bits that differ a quarter falls into the first 64, and more than this in less than one pair of a million
    share = most / 4
    most_of_part = int(share + 5 * share**0.5)

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("fingerprint").flatten()).reshape(-1, BITS // 64)
            bits = np.unpackbits(rows.view(np.uint8), axis=1).astype(np.int64)
            for number, picked in enumerate(chosen):
                bands = bits[:, picked] @ (1 << np.arange(BAND_BITS)) + (number << BAND_BITS)
                yield pa.RecordBatch.from_arrays([pa.array(bands), batch.column("node"), pa.array(rows[:, 0])], ["band", "node", "part"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bands, names, parts in whole_bands(batches):
            kept = may_be_near(bands, parts.view(np.uint64), most_of_part)
            yield pa.RecordBatch.from_arrays([pa.array(bands[kept]), pa.array(names[kept])], ["band", "node"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bands, names, *parts in whole_bands(batches):
            bits = np.stack(parts, 1).view(np.uint64)
            edges = np.flatnonzero(np.diff(bands)) + 1
            links = [(a + one, a + other) for a, b in zip([0, *edges.tolist()], [*edges.tolist(), bands.size]) for one, other in star_links(bits[a:b], most)]
            one, other = names[np.array(links, np.int64).reshape(-1, 2)].T
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], ["a", "b"])

    keyed = nodes.select("node", "fingerprint").mapInArrow(band, "band long, node long, part long")
    meeting = keyed.repartition("band").sortWithinPartitions("band").mapInArrow(candidates, "band long, node long")
    whole = nodes.select("node", *[F.col("fingerprint")[i].alias(f"part{i}") for i in range(BITS // 64)])
    compared = meeting.join(whole, "node").select("band", "node", *whole.columns[1:])
    links = compared.repartition("band").sortWithinPartitions("band", "node").mapInArrow(run, "a long, b long")
    rooted = nodes.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("near_id")), "root").select("fingerprint", "near_id")
    return found.join(named, "fingerprint")
