"""Near-duplicate vectors through an inverted multi-index.

Unit vectors are cut in two halves with a codebook each; a pair of codewords is a cell of the product grid. From each
vector, cells are visited in the order of their distance until the cells seen hold a partner with the target
probability. Every pair met there is verified by its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedcheck.llm.vector_search import finite_vectors
from feedcheck.operators.graph import connected_components

SAMPLE_ROWS = 20_000  # vectors that codebooks and radius are fitted on, chosen by hash
CELL_ROWS = 256  # aimed-at vectors per cell
BLOCK_ROWS = 2_048  # vectors compared at once; larger cells are split


class MultiIndex(NamedTuple):
    books: tuple[np.ndarray, np.ndarray]
    radius: float  # cells up to this squared distance are visited

    def distances(self, halves: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """Squared distance from each half to the region of each codeword: 0 for the one it lies in."""
        out = []
        for x, book in zip(halves, self.books):
            d = (x**2).sum(1)[:, None] + (book**2).sum(1) - 2 * x @ book.T
            home = d.argmin(1)
            apart = np.sqrt(np.maximum((book**2).sum(1)[home][:, None] + (book**2).sum(1) - 2 * book[home] @ book.T, 1e-12))
            gap = np.maximum(d - d[np.arange(len(x)), home][:, None], 0) / (2 * apart)
            gap[np.arange(len(x)), home] = 0
            out.append(gap**2)
        return out

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Home cell of each vector, and all cells to visit, nearest first."""
        left, right = self.distances(_halves(vectors))
        width, home, visited = len(self.books[1]), left.argmin(1) * len(self.books[1]) + right.argmin(1), []
        order = np.argsort(left, 1), np.argsort(right, 1)
        for i in range(len(vectors)):  # walk the grid of sorted distances: each row ends where the radius does
            rows, columns = order[0][i], order[1][i]
            near, far = left[i][rows], right[i][columns]
            ends = np.searchsorted(far, self.radius - near[near <= self.radius], "right")
            a, b = np.repeat(np.arange(len(ends)), ends), np.concatenate([np.arange(e) for e in ends] or [np.zeros(0, int)])
            visited.append((rows[a] * width + columns[b])[np.argsort(near[a] + far[b], kind="stable")])
        return home, visited


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit = vectors / np.sqrt((vectors**2).sum(1))[:, None]
    return unit[:, : unit.shape[1] // 2], unit[:, unit.shape[1] // 2 :]


def fit_index(sample: np.ndarray, rows: int, cosine: float, recall: float) -> MultiIndex:
    """Codebooks by k-means; the radius that finds partners at just that cosine, in random directions, with `recall`."""
    rng = np.random.default_rng(5)
    k = max(1, min(len(sample), math.ceil(math.sqrt(rows / CELL_ROWS))))
    books = []
    for half in _halves(sample):
        book = half[rng.choice(len(half), k, replace=False)]
        for _ in range(10):
            near = ((book**2).sum(1) - 2 * half @ book.T).argmin(1)
            sums, n = np.zeros_like(book), np.bincount(near, minlength=k)[:, None]
            np.add.at(sums, near, half)
            book = np.where(n > 0, sums / np.maximum(n, 1), book)
        books.append(book)
    index = MultiIndex((books[0], books[1]), 0.0)
    unit = np.concatenate(_halves(sample), 1)
    other = rng.normal(size=unit.shape)
    other -= (other * unit).sum(1)[:, None] * unit
    other = cosine * unit + math.sqrt(1 - cosine**2) * other / np.maximum(np.sqrt((other**2).sum(1)), 1e-12)[:, None]
    left, right = index.distances(_halves(unit))
    there = [d.argmin(1) for d in index.distances(_halves(other))]
    needed = left[np.arange(len(unit)), there[0]] + right[np.arange(len(unit)), there[1]]
    return index._replace(radius=float(np.quantile(needed, recall)) + 1e-12)


def _joined(linked: np.ndarray, ids: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column reaches through links: a star in place of all pairs."""
    rows, columns, none = ids[0].copy(), ids[1].copy(), np.iinfo(np.int64).max
    while True:
        new = np.minimum(rows, np.where(linked, columns, none).min(1, initial=none))
        other = np.minimum(columns, np.where(linked, new[:, None], none).min(0, initial=none))
        if (new == rows).all() and (other == columns).all():
            return rows, columns
        rows, columns = new, other


def link_vectors(rows: DataFrame, cosine: float = 0.98, recall: float = 0.999) -> DataFrame:
    """Near-duplicates among (vec_id, label, embedding) rows: vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and not null and their cosine reaches `cosine`. `n_links` counts the
    other rows linked directly, `component_id` is the smallest vec_id reachable, `kept` marks the row with that id.
    Null, zero or non-finite vectors link with nothing, nor do vectors of different lengths; each input row gives one
    row. Equal vectors are indexed once.
    """
    rows = rows.select("vec_id", "label", "embedding")
    usable = finite_vectors(rows.dropna(), "embedding").where(F.exists("embedding", lambda x: x != 0))
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    widths = [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]
    if len(widths) > 1:  # an index for each length
        width = F.coalesce(F.size("embedding"), F.lit(0))
        apart = [width == w for w in widths] + [~width.isin(widths)]
        return reduce(DataFrame.unionByName, [link_vectors(rows.where(x), cosine, recall) for x in apart])
    total = classes.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.orderBy(F.xxhash64("first", "label"), "first").limit(SAMPLE_ROWS).select("embedding").toArrow()
    matrix = lambda column: column.combine_chunks().flatten().to_numpy().reshape(-1, widths[0]).astype(float)
    index = fit_index(matrix(sample["embedding"]), total, cosine, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BLOCK_ROWS) for i in range(0, batch.num_rows, BLOCK_ROWS)):
                home, visited = index.cells(matrix(pa.chunked_array([part.column("embedding")])))
                later = [[int(h), *map(int, v[v > h])] for h, v in zip(home, visited)]  # a pair of cells is met from one side
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(later, pa.list_(pa.int32()))], [*part.schema.names, "cells"])

    placed = classes.mapInArrow(place, "label int, embedding array<float>, first long, copies long, cells array<int>".replace("label int", f"label {dict(rows.dtypes)['label']}").replace("array<float>", dict(rows.dtypes)["embedding"]))
    placed = placed.select("*", F.col("cells")[0].alias("home")).checkpoint()
    sizes = placed.groupBy("label", F.col("home").alias("cell")).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    held = placed.select("label", "embedding", "first", "copies", F.col("home").alias("cell")).join(sizes, ["label", "cell"])
    held = held.withColumn("part", F.pmod(F.hash("first"), "parts")).drop("parts")
    asking = placed.select("label", "embedding", "first", "copies", "home", F.explode("cells").alias("cell")).join(sizes, ["label", "cell"])
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def compare(here: pa.Table, there: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if here.num_rows and there.num_rows:
            x, ids, copies = matrix(here["embedding"]), here["first"].to_numpy(), here["copies"].to_numpy()
            length, found = np.sqrt((x**2).sum(1)), []
            for i in range(0, there.num_rows, BLOCK_ROWS):
                part = there.slice(i, BLOCK_ROWS)
                y, other = matrix(part["embedding"]), part["first"].to_numpy()
                linked = (x @ y.T) / (length[:, None] * np.sqrt((y**2).sum(1))) >= cosine
                linked &= ids[:, None] != other
                inside = (part["home"].to_numpy() == part["cell"].to_numpy())[None, :]  # both sides see these pairs
                reach = _joined(linked, (ids, other))
                found += [(ids, reach[0], (linked & ~inside) @ part["copies"].to_numpy()), (other, reach[1], copies @ linked)]
            out = [np.concatenate(a) for a in zip(*found)]
            some = (out[0] != out[1]) | (out[2] > 0)
            out = [a[some].astype(np.int64) for a in out]
        return pa.table(dict(zip(("first", "reached", "links"), map(pa.array, out))))

    keys = ("label", "cell", "part")
    met = held.groupBy(*keys).cogroup(asking.toDF(*asking.columns).groupBy(*keys)).applyInArrow(compare, "first long, reached long, links long").checkpoint()
    links = met.groupBy("first").agg(F.sum("links").alias("links"))
    groups = connected_components(met.select(F.col("first").alias("src"), F.col("reached").alias("dst")).distinct())
    classes = classes.join(links, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
    classes = classes.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("group"))
    joined = rows.join(classes, ["label", "embedding"], "left")
    found = joined.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
