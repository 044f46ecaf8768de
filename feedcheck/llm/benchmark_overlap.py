"""Finding benchmark passages in training documents by winnowing.

Of every run of ten words, both sides keep the smallest hash of its six five-word n-grams: the run's fingerprint.
Neighbouring runs mostly share one. Equal runs have equal fingerprints, so every shared span of ten words or more is
found. Fingerprints that meet are extended to the whole runs around them, which must be equal as well. An item of
fewer words is one run, which is its own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from feedcheck.llm.key_filter import hash_bits, may_match
from feedcheck.llm.words import SIGNS, find_words, hash_runs, hash_words, runs_in_texts, slices, smallest

RUN, GRAM = 10, 5
_RUN = "length int, fingerprint long, run long"


def _fingerprints(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of all runs of `length` words inside one text."""
    starts, runs = runs_in_texts(first, length), hash_runs(hashes, length)
    kept = smallest(hash_runs(hashes, GRAM), length - GRAM + 1) if length == RUN and len(runs) else runs
    return starts, kept[starts].view(np.int64), runs[starts].view(np.int64)


def _item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), gap=SIGNS)
        hashes, counts = hash_words(words, lower=True), np.diff(words.first)
        for length in np.unique(np.minimum(counts, RUN)).tolist():
            if length:
                starts, kept, run = _fingerprints(hashes, words.first, length)
                item = np.searchsorted(words.first, starts, "right") - 1
                own = np.minimum(counts[item], RUN) == length
                yield pa.RecordBatch.from_pydict({"item_id": batch.column("item_id").take(pa.array(item[own])), "length": np.full(own.sum(), length, np.int32), "fingerprint": kept[own], "run": run[own]})


def find_benchmark_words(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_words, n_hit, item_ids.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII; letters A-Z count as lower case. A
    word is hit if it lies in ten consecutive words that also stand in an item of `benchmark` (item_id, text), or in all
    words of a shorter item. `item_ids` holds the ids of all items with such a run, sorted as strings. Null or empty
    texts have no words and match nothing; an item without an id counts for n_hit only. Repeated rows are judged alike.
    """
    spark, item_type = documents.sparkSession, benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", "text").mapInArrow(_item_runs, f"item_id {item_type}, {_RUN}").distinct().checkpoint()
    lengths = sorted(row[0] for row in items.select("length").distinct().collect())  # 1 to 10 at most
    bits = spark.sparkContext.broadcast(hash_bits(items, "fingerprint"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, found = find_words(batch.column("text"), gap=SIGNS), []
            hashes = hash_words(words, lower=True)
            for length in lengths:
                starts, kept, run = _fingerprints(hashes, words.first, length)
                at = np.flatnonzero(may_match(bits.value, kept))
                found.append((starts[at], np.full(len(at), length), kept[at], run[at]))
            start, length, kept, run = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
            order = np.argsort(start, kind="stable")
            start, borders = start[order], np.searchsorted(start[order], words.first).astype(np.int32)
            text = np.repeat(np.arange(batch.num_rows), np.diff(borders))
            runs = pa.StructArray.from_arrays([(start - words.first[text]).astype(np.int32), length[order].astype(np.int32), kept[order], run[order]], ["start", "length", "fingerprint", "run"])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": np.diff(words.first), "runs": pa.ListArray.from_arrays(borders, runs)})

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    scanned = documents.select("doc_id", "text").mapInArrow(candidates, f"doc_id {doc_type}, n_words long, runs array<struct<start: int, length: int, fingerprint: long, run: long>>")
    scanned = scanned.withColumn("row", F.monotonically_increasing_id()).checkpoint()  # holds no texts
    hits = scanned.select("row", F.inline("runs")).join(items, ["length", "fingerprint", "run"])
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("row", "start", "length").distinct().withColumn("covered", F.coalesce(F.max(F.col("start") + F.col("length")).over(before), F.lit(0)))
    new = F.greatest(F.lit(0), F.col("start") + F.col("length") - F.greatest("start", "covered"))
    hit_words = spans.groupBy("row").agg(F.sum(new).alias("n_hit"))
    ids = hits.where("item_id is not null").groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    found = scanned.select("row", "doc_id", "n_words").join(hit_words, "row", "left").join(ids, "row", "left")
    return found.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
