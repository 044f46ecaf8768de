"""Exact search for the largest inner products, by branch and bound in ball trees.

Candidates are dealt over shards; each shard builds a ball tree. A query first searches the shard it falls into; the
k-th best score found there goes along to all other shards, which skip every ball whose upper bound lies below it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

SHARD_ROWS = 16_384
LEAST_SHARDS = 16  # also a small table is searched in parallel
BLOCK_QUERIES = 8_192
LEAF_ROWS = 128


def finite_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and holds only finite numbers."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & usable)


class BallTree:
    """Nodes in breadth-first arrays: centre, radius, children or the rows of a leaf."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        self.vectors, self.rows, self.children, centres, radii = vectors, [np.arange(len(vectors))], [], [], []
        at = 0
        while at < len(self.rows):
            rows = self.rows[at]
            own = vectors[rows].astype(float)
            centre = own.mean(0)
            away = np.sqrt(((own - centre) ** 2).sum(1))
            centres.append(centre)
            radii.append(away.max())
            if len(rows) > leaf_rows and away.max() > 0:
                first = own[away.argmax()]  # split along the line between two rows far apart
                along = own @ (own[((own - first) ** 2).sum(1).argmax()] - first)
                order = np.argsort(along, kind="stable")
                self.children.append((len(self.rows), len(self.rows) + 1))
                self.rows += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
            else:
                self.children.append(None)
            at += 1
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of each query's k best, ties to smaller ids, among those with a score of `floor` or more."""
        norms = np.sqrt((queries.astype(float) ** 2).sum(1))
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        floor = floor.copy()

        def bounds(who: np.ndarray, node: int) -> np.ndarray:
            x = queries[who] @ self.centres[node] + norms[who] * self.radii[node]
            return x + 1e-6 * (np.abs(x) + 1)

        waiting = [(np.inf, 0, np.arange(len(queries)))]
        while waiting:
            _, node, who = waiting.pop()
            who = who[bounds(who, node) >= floor[who]]
            if not len(who):
                continue
            if self.children[node]:
                both = [(bounds(who, child), child) for child in self.children[node]]
                nearer = both[0][0] >= both[1][0]  # each query goes to the child with the higher bound first
                for mask, order in ((nearer, (1, 0)), (~nearer, (0, 1))):
                    waiting += [(0, both[i][1], who[mask]) for i in order if mask.any()]
                continue
            rows = self.rows[node]
            scores = queries[who] @ self.vectors[rows].T
            for i, own in zip(who.tolist(), scores):
                good = np.flatnonzero((own >= floor[i]) & (ids[rows] != query_ids[i]))
                if not len(good):
                    continue
                at, score = np.concatenate([best[i][0], rows[good]]), np.concatenate([best[i][1], own[good].astype(np.int64)])
                order = np.lexsort((ids[at], -score))[:k]
                best[i] = at[order], score[order]
                if len(order) == k:
                    floor[i] = max(floor[i], score[order[-1]])
        return best


def _home(shards: int) -> F.Column:
    """A vector's shard, from its content alone: the table is read twice and may be split differently each time."""
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int")


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's k candidates with the largest inner product: query_id, rank from 1, vec_id, score.

    Both inputs have vec_id and vector (array<bigint>); rows with null in either take no part. Ties go to the smaller
    vec_id. A candidate with the query's own vec_id counts as the query itself and is left out; equal query rows give
    one result. Vectors of different lengths are never compared. Sums must stay below 2 ** 53.
    """
    candidates, queries = (x.select("vec_id", "vector", F.size("vector").alias("width")).dropna() for x in (candidates, queries))
    shards = max(LEAST_SHARDS, math.ceil(candidates.count() / SHARD_ROWS))
    blocks = math.ceil(max(1, queries.count()) / BLOCK_QUERIES)
    held = candidates.withColumn("shard", _home(shards))
    asked = queries.distinct().select("*", F.xxhash64("vector").alias("query_key"), _home(shards).alias("home"))
    asked = asked.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks)))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if rows.num_rows and wanted.num_rows:
            width = rows["width"][0].as_py()
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width).astype(float)
            tree, ids, query_ids = BallTree(matrix(rows)), rows["vec_id"].to_numpy(), wanted["vec_id"].to_numpy()
            found = tree.search(matrix(wanted), query_ids, ids, k, wanted["floor"].to_numpy().astype(float))
            counts = [len(x) for x, _ in found]
            if sum(counts):
                at, score = (np.concatenate(x) for x in zip(*found))
                out = [np.repeat(query_ids, counts), np.repeat(wanted["query_key"].to_numpy(), counts), ids[at], score]
        return pa.table(dict(zip(("query_id", "query_key", "vec_id", "score"), (pa.array(x, pa.int64()) for x in out))))

    def searched(wanted: DataFrame) -> DataFrame:
        spread = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        wanted = wanted.toDF(*wanted.columns)  # columns of its own, as both sides may stem from one table
        keys = ("shard", "block", "width")
        return spread.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(search, "query_id long, query_key long, vec_id long, score long")

    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    lowest = -(1 << 62)
    first = searched(asked.select("*", F.col("home").alias("shard"), F.lit(lowest).alias("floor"))).checkpoint()
    known = first.groupBy(F.col("query_id").alias("vec_id"), "query_key").agg(F.min("score").alias("floor"), F.count("*").alias("n"))
    others = asked.join(known, ["vec_id", "query_key"], "left").withColumn("floor", F.when(F.col("n") >= k, F.col("floor")).otherwise(lowest))
    others = others.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
    ranked = first.unionByName(searched(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
