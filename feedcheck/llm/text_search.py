"""Ranked text search: the highest-scoring documents for every query text, exactly, with most posting blocks skipped.

Documents are dealt over shards. In a shard every query term has its posting list. A list that some query needs is
clustered by document similarity into blocks, and each block keeps the largest weight of every term among its
documents. A query's score against that summary is an upper bound for the whole block, which is skipped only if the
bound lies below the query's k-th best score so far. A query first searches the shard it falls into; the k-th best
score found there goes along to all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from feedcheck.llm.key_filter import hash_bits, may_match
from feedcheck.llm.words import SIGNS, find_words, hash_words, slices
from feedcheck.sources import storage

SHARD_DOCUMENTS = 16_384
LEAST_SHARDS = 16  # also a small table is searched in parallel
BLOCK_QUERIES = 1_024
BLOCK_DOCUMENTS = 32  # aimed at per posting block
CELLS = 1 << 23  # documents times terms held at once in a task


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of its occurrences for every distinct term of each text, and all terms of each text."""
    words = find_words(texts, gap=SIGNS)
    counts = np.diff(words.first)
    hashes, text = hash_words(words, lower=True).view(np.int64), np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.flatnonzero(np.append(True, (np.diff(hashes) != 0) | (np.diff(text) != 0))[: len(hashes)])
    return text[new], hashes[new], np.diff(np.append(new, len(hashes))), counts


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        text, term, times, _ = _term_counts(batch.column("text"))
        yield pa.RecordBatch.from_pydict({"query_id": batch.column("query_id").take(pa.array(text)), "query_key": batch.column("query_key").take(pa.array(text)), "term": term, "times": times})


Best = tuple[np.ndarray, np.ndarray]  # ids and scores, highest first


class Shard:
    """Weights of the query terms in some documents, rarest term first, and the posting blocks made from them."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        self.blocks: dict[int, tuple[list[np.ndarray], np.ndarray]] = {}

    def posting_blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The term's documents in blocks of similar ones, and each block's largest weights from this term on."""
        if term not in self.blocks:
            rows = np.flatnonzero(self.weights[:, term])
            own = self.weights[rows, term:]
            pivots = own[:: BLOCK_DOCUMENTS] / np.linalg.norm(own[:: BLOCK_DOCUMENTS], axis=1)[:, None]
            nearest = (own @ pivots.T).argmax(1)
            order = np.argsort(nearest, kind="stable")
            borders = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            self.blocks[term] = np.split(rows[order], borders[1:]), np.maximum.reduceat(own[order], borders).astype(float)
        return self.blocks[term]

    def search(self, terms: np.ndarray, factors: np.ndarray, ids: np.ndarray, k: int, floor: int, best: Best) -> Best:
        """The k best of `best` and of these documents with a score of `floor` or more.

        `terms` are one query's in ascending order. A document is found in the list of its rarest query term, so later
        lists need only count the terms from theirs on: lists of frequent terms are mostly skipped as a whole.
        """
        highest = self.weights[:, terms].max(0).astype(float) * factors
        left = np.cumsum(highest[::-1])[::-1]  # no document without the earlier terms scores higher
        seen = np.zeros(len(ids), bool)
        for i in np.flatnonzero(highest):
            if left[i] * (1 + 1e-9) < floor:
                break
            blocks, summaries = self.posting_blocks(int(terms[i]))
            bounds = summaries[:, terms[i:] - terms[i]] @ factors[i:].astype(float) * (1 + 1e-9)
            rows = np.concatenate([blocks[b] for b in np.flatnonzero(bounds >= floor)] or [np.zeros(0, np.int64)])
            rows = rows[~seen[rows]]
            seen[rows] = True
            scores = self.weights[rows][:, terms].astype(np.int64) @ factors
            good = scores >= floor
            found, score = np.append(best[0], ids[rows[good]]), np.append(best[1], scores[good])
            order = np.lexsort((found, -score))[:k]
            best = found[order], score[order]
            if len(order) == k:
                floor = max(floor, int(best[1][-1]))
        return best


def top_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's k documents with the highest scores above 0: query_id, rank from 1, doc_id, score.

    `documents` has doc_id and text, `queries` query_id and text. Terms are runs of ASCII letters, digits and all
    characters beyond ASCII; letters A-Z count as lower case. With N documents that have terms, L terms in all, n terms
    in a document and df documents with a term, a term that occurs tf times adds w * (10^9 tf div (1000 tf + 12 m)) for
    each occurrence in the query, where w = floor(1000 ln((2N + 2) / (2 df + 1))) and m = 75 + 25 n N div L. Equal
    scores go to the smaller doc_id. Null or empty texts are neither found nor find anything; repeated document rows are
    ranked each, equal query rows once. Ids are long.
    """
    spark = documents.sparkSession
    asked = queries.select("query_id", "text", F.xxhash64("text").alias("query_key")).dropna().distinct().mapInArrow(_terms, "query_id long, query_key long, term long, times long").checkpoint()
    bits = spark.sparkContext.broadcast(hash_bits(asked, "term"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, term, times, counts = _term_counts(batch.column("text"))
            kept = may_match(bits.value, term)
            borders = np.searchsorted(text[kept], np.arange(len(counts) + 1)).astype(np.int32)
            lists = {name: pa.ListArray.from_arrays(borders, pa.array(x[kept])) for name, x in (("terms", term), ("times", times.astype(np.int32)))}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n": counts} | lists)

    folder = storage.new_run_dir(spark, "text_search")
    documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<long>, times array<int>").where("n > 0").write.parquet(folder)
    counted = spark.read.schema("doc_id long, n long, terms array<long>, times array<int>").parquet(folder)
    total, length = (x or 0 for x in counted.agg(F.count("*"), F.sum("n")).first())
    frequency = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(total) + 2) / (2 * F.col("df") + 1)))
    factors = asked.join(frequency, "term").withColumn("factor", F.col("times") * weight)
    vectors = factors.groupBy("query_id", "query_key").agg(F.array_sort(F.collect_list(F.struct("df", "term", "factor"))).alias("vector")).checkpoint()

    shards, blocks = max(LEAST_SHARDS, math.ceil(total / SHARD_DOCUMENTS)), math.ceil(max(1, vectors.count()) / BLOCK_QUERIES)
    vectors = vectors.withColumn("block", F.pmod(F.hash("query_key"), F.lit(blocks))).withColumn("home", F.pmod(F.hash("query_id", "query_key"), F.lit(shards)))
    held = counted.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(shards)))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and wanted.num_rows:
            flat = wanted["vector"].combine_chunks().flatten()
            order = np.unique(np.stack([flat.field("df").to_numpy(), flat.field("term").to_numpy()]), axis=1)[1]  # rarest first
            by_hash = np.argsort(order)
            place = lambda x: by_hash[np.minimum(np.searchsorted(order, x, sorter=by_hash), len(order) - 1)]
            borders = np.cumsum([0, *wanted["vector"].combine_chunks().value_lengths().to_pylist()])
            term, factor, floors = place(flat.field("term").to_numpy()), flat.field("factor").to_numpy(), wanted["floor"].to_pylist()
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * wanted.num_rows
            size = max(1, CELLS // len(order))
            for part in (rows.slice(start, size) for start in range(0, rows.num_rows, size)):
                counts = part["terms"].combine_chunks().value_lengths().to_numpy()
                terms, times = (part[x].combine_chunks().flatten().to_numpy().astype(np.int64) for x in ("terms", "times"))
                ids, m = part["doc_id"].to_numpy(), 75 + 25 * part["n"].to_numpy() * total // length
                at, row = place(terms), np.repeat(np.arange(len(ids)), counts)
                known = order[at] == terms
                weights = np.zeros((len(ids), len(order)), np.float32)  # whole numbers up to 10^6: exact
                weights[row[known], at[known]] = (10**9 * times // (1000 * times + 12 * m[row]))[known]
                shard = Shard(weights)
                for q in range(wanted.num_rows):
                    own = slice(borders[q], borders[q + 1])
                    best[q] = shard.search(term[own], factor[own], ids, k, floors[q], best[q])
                    if len(best[q][0]) == k:
                        floors[q] = max(floors[q], int(best[q][1][-1]))
            out = [(q, *x) for q, x in enumerate(best) if len(x[0])]
        which = np.repeat([q for q, *_ in out], [len(x[1]) for x in out]).astype(np.int64)
        names = {name: wanted[name].take(pa.array(which)) for name in ("query_id", "query_key")}
        joined = [np.concatenate([np.zeros(0, np.int64), *(x[i] for x in out)]) for i in (1, 2)]
        return pa.table(names | {"doc_id": joined[0], "score": joined[1]})

    def searched(wanted: DataFrame) -> DataFrame:
        spread = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return spread.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block")).applyInArrow(search, "query_id long, query_key long, doc_id long, score long")

    first = searched(vectors.select("*", F.col("home").alias("shard"), F.lit(1).cast("long").alias("floor"))).checkpoint()
    known = first.groupBy("query_id", "query_key").agg(F.min("score").alias("found"), F.count("*").alias("n"))
    others = vectors.join(known, ["query_id", "query_key"], "left").withColumn("floor", F.when(F.col("n") >= k, F.col("found")).otherwise(F.lit(1)).cast("long"))
    others = others.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "doc_id")
    ranked = first.unionByName(searched(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "doc_id", "score")

