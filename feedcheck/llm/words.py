"""Words of texts as NumPy arrays: positions and 64-bit hashes, without a Python object per word.

A word is a longest run of characters other than space and the control characters 9 to 13, or other than the bytes a
caller names (see `SIGNS`). All functions work on the UTF-8 bytes of an Arrow string array, so a slice of texts costs a few array passes whatever its word count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20  # text handled at once in a task; a longer single text is handled alone

BLOCK = 1 << 18  # bytes or words hashed at once

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
SIGNS = np.zeros(256, bool)  # ASCII characters that are neither letters nor digits
SIGNS[:128] = [not chr(x).isalnum() for x in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 6364136223846793005
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    data: np.ndarray  # bytes of all texts, one after the other
    texts: np.ndarray  # where each text starts in data, and the end of the last
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and their offsets; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    found = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return found, at - at[0]


def bound_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Let Spark hand texts to Python by at most that many rows at once: the default of 10,000 long ones fills memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about `size` bytes at most, or one row."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def find_words(texts: pa.Array, cuts: Callable[[np.ndarray], np.ndarray] | None = None, gap: np.ndarray = _GAP) -> Words:
    """The words of each text; `gap` marks the bytes between words. `cuts` may name further borders: it gets all bytes and returns one flag more."""
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gap[data]
    edge = np.zeros(len(data) + 1, bool) if cuts is None else cuts(data)
    edge[at] = True  # a text's border also ends a word
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return Words(data, at, starts, ends, np.searchsorted(starts, at))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 2 * BLOCK), _BASE if kind == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of values times rising powers: a difference of two sums is a polynomial hash of what lies between."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=out[1:])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash per word (of its letters A-Z in lower case, if `lower`), the same in every task."""
    values, out, i = _VALUES[_LOWER] if lower else _VALUES, np.empty(len(words.starts), np.uint64), 0
    while i < len(out):  # in blocks of text, or one longer word
        j = max(i + 1, int(np.searchsorted(words.ends, words.starts[i] + BLOCK, "right")))
        begin, starts = words.starts[i], words.starts[i:j] - words.starts[i]
        sums = _sums(values[words.data[begin : words.ends[j - 1]]])
        out[i:j] = (sums[words.ends[i:j] - begin] - sums[starts]) * _power("down", len(sums))[starts]
        i = j
    return mix(out)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` neighbouring values; entry i covers values i to i + length - 1."""
    out = np.empty(max(0, len(hashes) - length + 1), np.uint64)
    for i in range(0, len(out), BLOCK):
        sums, n = _sums(hashes[i : i + BLOCK + length - 1]), min(BLOCK, len(out) - i)
        out[i : i + n] = (sums[length : length + n] - sums[:n]) * _power("down", n)
    return mix(out)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def runs_in_texts(first: np.ndarray, length: int) -> np.ndarray:
    """First words of all runs of `length` words that lie in one text, given each text's first word."""
    return spans_to_index(first[:-1], np.maximum(first[1:] - length + 1, first[:-1]))


def spans_to_index(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after the other."""
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
