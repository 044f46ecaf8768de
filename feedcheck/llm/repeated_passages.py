"""Removing passages that occur more than once, counted exactly by super-k-mer partitioning.

Every run of `window` words has a minimiser: its smallest hash of a few neighbouring words. Neighbouring windows mostly
share it, so they travel together, as one string, to the bucket that the minimiser names. Equal windows meet in one
bucket, where sorting counts them. A string that a batch of texts holds many times travels once with all its places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from feedcheck.llm.words import find_words, hash_runs, hash_words, runs_in_texts, slices, smallest, spans_to_index

SEED_WORDS = 4  # neighbouring words hashed for the minimiser
BATCH_BYTES = 8 << 20


def _row_keys() -> tuple[F.Column, F.Column]:
    """Two hashes that name a document row; exact copies of a row share them, and lose the same words."""
    return F.xxhash64("doc_id", "text").alias("row_key"), F.hash("text", "doc_id").alias("row_check")


def _packed(window: int, buckets: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            words = find_words(batch.column("text"))
            runs = runs_in_texts(words.first, window)
            if not len(runs):
                continue
            seed = smallest(hash_runs(hash_words(words), SEED_WORDS), window - SEED_WORDS + 1)[runs]
            new = np.ones(len(runs), bool)  # a string ends where the minimiser or the text changes
            new[1:] = (seed[1:] != seed[:-1]) | (np.diff(runs) != 1)
            begin = np.flatnonzero(new)
            first, last = runs[begin], runs[np.append(begin[1:], len(runs)) - 1] + window
            lengths = words.ends - words.starts + 1  # all words, each with one space behind
            at = np.concatenate([[0], np.cumsum(lengths)])
            spaced = (b" ".join(words.data[a:b].tobytes().split()) for a, b in zip(words.texts[:-1], words.texts[1:]))
            clean = b" ".join(filter(None, spaced))
            text = np.searchsorted(words.first, first, "right") - 1
            places: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
            rows = zip((seed[begin] % np.uint64(buckets)).tolist(), at[first].tolist(), (at[last] - 1).tolist())
            for i, (bucket, a, b) in enumerate(rows):
                places[bucket][clean[a:b]].append(i)
            key, check, start = batch.column("row_key").to_numpy()[text], batch.column("row_check").to_numpy()[text], first - words.first[text]
            for bucket, strings in places.items():
                joined, index = b"\n".join(strings), np.fromiter((i for x in strings.values() for i in x), np.int64)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([bucket], pa.int32()), "size": [len(joined)], "strings": [pa.compress(joined, "zstd", asbytes=True)],
                    "times": pa.array([list(map(len, strings.values()))], pa.list_(pa.int32())), "row_key": pa.array([key[index]], pa.list_(pa.int64())),
                    "row_check": pa.array([check[index]], pa.list_(pa.int32())), "start": pa.array([start[index]], pa.list_(pa.int32())),
                })

    return pack


def _counted(window: int):
    def count(bucket: pa.Table) -> pa.Table:
        strings = [x for size, data in zip(bucket["size"].to_pylist(), bucket["strings"]) for x in pa.decompress(data.as_buffer(), size, "zstd", asbytes=True).split(b"\n")]
        flat = lambda name: bucket[name].combine_chunks().flatten().to_numpy()
        times = flat("times")
        words = find_words(pa.array(strings, pa.binary()).cast(pa.large_binary()).view(pa.large_string()))
        runs = runs_in_texts(words.first, window)
        owner = np.searchsorted(words.first, runs, "right") - 1
        _, run = np.unique(hash_runs(hash_words(words), window)[runs], return_inverse=True)
        twice = np.bincount(run, times[owner])[run] > 1
        runs, owner = runs[twice], owner[twice]
        new = np.ones(len(runs), bool)
        new[1:] = (np.diff(runs) != 1) | (owner[1:] != owner[:-1])
        begin = np.flatnonzero(new)
        first, last, owner = runs[begin], runs[np.append(begin[1:], len(runs)) - 1] + window if len(runs) else runs, owner[begin]
        ends = np.cumsum(times)
        place = spans_to_index((ends - times)[owner], ends[owner])  # every occurrence of the string
        each = np.repeat(np.arange(len(owner)), times[owner])
        start = flat("start")[place] + (first - words.first[owner])[each]
        return pa.table({"row_key": flat("row_key")[place], "row_check": flat("row_check")[place], "start": start.astype(np.int32), "end": (start + (last - first)[each]).astype(np.int32)})

    return count


def remove_repeats(documents: DataFrame, window: int = 35, buckets: int | None = None) -> DataFrame:
    """All columns of `documents` plus n_words, n_removed and kept_text.

    A word goes if it lies in `window` consecutive words that also start anywhere else in the corpus, the same text
    included. All copies go, judged on the input. `kept_text` leaves out removed words with the white space behind
    them and is unchanged otherwise; a null text stays null and has no words. Existing columns of those names are
    replaced. `buckets` defaults to four for each shuffle partition, so that one fits in a task's memory.
    """
    if window <= SEED_WORDS:
        raise ValueError(f"a window needs more than {SEED_WORDS} words")
    documents = documents.drop("n_words", "n_removed", "kept_text", "row_key", "row_check", "ranges")
    buckets = buckets or 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = documents.select("text", *_row_keys()).mapInArrow(_packed(window, buckets), "bucket int, size long, strings binary, times array<int>, row_key array<long>, row_check array<int>, start array<int>")
    repeats = packed.groupBy("bucket").applyInArrow(_counted(window), "row_key long, row_check int, start int, end int")
    ranges = repeats.groupBy("row_key", "row_check").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    kept = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return documents.select("*", *_row_keys()).join(ranges, ["row_key", "row_check"], "left").drop("row_key", "row_check").mapInArrow(_cut, kept)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts, ranges = batch.column("text"), batch.column("ranges")
        words = find_words(texts)
        counts = ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        first, span = np.repeat(words.first[:-1], counts), ranges.flatten()
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, first + span.field("start").to_numpy(), 1)
        np.add.at(change, first + span.field("end").to_numpy(), -1)
        gone = np.cumsum(change[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(gone)])
        following = np.append(words.starts[1:], len(words.data))  # the next word's start, or the text's end
        following[words.first[1:][np.diff(words.first) > 0] - 1] = words.texts[1:][np.diff(words.first) > 0]
        keep = np.ones(len(words.data), bool)
        keep[spans_to_index(words.starts[gone], following[gone])] = False
        offsets = np.concatenate([[0], np.cumsum(keep)])[words.texts].astype(np.int32)
        kept = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(words.data[keep]))
        if texts.null_count:
            kept = pa.array([None if t is None else k for t, k in zip(texts.to_pylist(), kept.to_pylist())], pa.string())
        removed = total[words.first[1:]] - total[words.first[:-1]]
        names = [n for n in batch.schema.names if n != "ranges"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(np.diff(words.first)), pa.array(removed), kept], [*names, "n_words", "n_removed", "kept_text"])
