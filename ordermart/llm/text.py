"""Words of an Arrow text column as numpy arrays.

A word is a run of bytes other than space and the controls 9 to 13.  A whole batch of texts is
one byte buffer, so words are found and hashed for all its documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

U64 = np.uint64
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Keeps the first n bytes of a little-endian 8-byte lane.
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], U64)
# Words above this many bytes are hashed one by one.
_LONG_WORD = 512


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the len + 1 offsets between them; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, name: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about `limit` bytes of text each; a longer text is a part alone."""
    _, offsets = text_buffer(batch.column(name))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each text the index of its first word (len + 1)."""
    inside = ~_IS_SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < data.size)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; words of up to 8 bytes and equal length never share one."""
    lengths = ends - starts
    hashes = _mix(lengths.astype(U64) + U64(0x9E3779B97F4A7C15))
    lanes = np.ndarray(data.size + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    left = np.flatnonzero(lengths <= _LONG_WORD)
    at, more = starts[left], lengths[left]
    while left.size:
        hashes[left] = _mix(hashes[left] ^ (lanes[at] & _FIRST_BYTES[np.minimum(more, 8)]))
        going = more > 8
        left, at, more = left[going], at[going] + 8, more[going] - 8
    for i in np.flatnonzero(lengths > _LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return hashes


def hash_windows(words: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` consecutive word hashes (len - size + 1)."""
    if words.size < size:
        return np.zeros(0, U64)
    result, done, power, width = None, 0, words ^ U64(seed), 1
    while True:
        if size & width:
            if result is None:
                result = power
            else:
                n = min(result.size, power.size - done)
                result = _mix(result[:n] * U64(0xA0761D6478BD642F) + power[done : done + n])
            done += width
        width *= 2
        if width > size:
            return result[: words.size - size + 1]
        half = width // 2
        power = _mix(power[: max(0, power.size - half)] * U64(0xE7037ED1A0B428DB) + power[half:])
