"""Pairs of Kneser-Ney letter models, compared by length-normalised log-likelihood.

Two classes of texts (marked 1, ordinary 0) each get a variable-order Markov model over the letters of their words.
The two highest orders are counted per class; everything below is one shared backoff, so a sequence that neither
class has shown often is scored nearly alike by both. Spark counts the sequences; only the table of distinct
sequences reaches the driver, so fit on a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedcheck.llm.words import find_words, hash_words, slices, spans_to_index

DISCOUNT = 0.75


def folding(groups: Iterable[str], fold_case: bool) -> tuple[np.ndarray, int]:
    """Each string of `groups` becomes one symbol, all other bytes one more; 0 marks borders. Table and size."""
    table, symbol = np.zeros(256, np.int64), 0
    for symbol, group in enumerate(groups, 1):
        for x in group + group.upper() * fold_case:
            table[ord(x)] = symbol
    table[table == 0] = symbol + 1
    return table, symbol + 2


LETTERS = "abcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"


class Spelling(NamedTuple):
    """How letters are read: the folding table, its size, and the number of letters in a sequence."""

    fold: np.ndarray
    size: int
    order: int


def _sequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, how: Spelling) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all sequences of `order` symbols in each span and its borders; where each span's keys start."""
    lengths, pad = ends - starts, how.order - 1
    begin = np.concatenate([[0], np.cumsum(lengths + pad + 1)])
    symbols = np.zeros(int(begin[-1]), np.int64)
    symbols[spans_to_index(begin[:-1] + pad, begin[:-1] + pad + lengths)] = how.fold[data[spans_to_index(starts, ends)]]
    keys = np.zeros(max(0, len(symbols) - pad), np.int64)
    for k in range(how.order):
        keys = keys * how.size + symbols[k : k + len(keys)]
    return keys[spans_to_index(begin[:-1], begin[1:] - pad)], np.concatenate([[0], np.cumsum(lengths + 1)])


def _distinct_words(texts: pa.Array):
    words = find_words(texts)
    _, at, word = np.unique(hash_words(words), return_index=True, return_inverse=True)
    return words, at, word


def count_sequences(labelled: DataFrame, how: Spelling) -> pa.Table:
    """Occurrences per letter sequence in texts of class 0 and 1, from the columns text and label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, at, word = _distinct_words(batch.column("text"))
            keys, begin = _sequences(words.data, words.starts[at], words.ends[at], how)
            label = np.repeat(batch.column("label").to_numpy(zero_copy_only=False), np.diff(words.first))
            found, sequence = np.unique(keys, return_inverse=True)
            n = [np.bincount(sequence, np.repeat(np.bincount(word[label == y], minlength=len(at)), np.diff(begin)), len(found)) for y in (0, 1)]
            yield pa.RecordBatch.from_pydict({"key": found, "ordinary": n[0].astype(np.int64), "marked": n[1].astype(np.int64)})

    rows = labelled.select("text", F.col("label").cast("long")).mapInArrow(count, "key long, ordinary long, marked long")
    return rows.groupBy("key").agg(F.sum("ordinary").alias("ordinary"), F.sum("marked").alias("marked")).orderBy("key").toArrow()


class _Lookup(NamedTuple):
    """Values by sorted keys, and the one of all other keys."""

    keys: np.ndarray
    values: np.ndarray
    other: float

    def find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full((len(keys), self.values.shape[1]), self.other)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys)[:, None], self.values[at], self.other)


def _discounted(key: np.ndarray, counts: np.ndarray, size: int):
    """Distinct keys, their discounted probability, the distinct contexts and the mass each leaves to the backoff, each key's context."""
    found, at = np.unique(key, return_inverse=True)
    n = np.bincount(at, counts)
    context, of = np.unique(found // size, return_inverse=True)
    total, kept = np.bincount(of, n), np.maximum(n - DISCOUNT, 0)
    spare = 1 - np.bincount(of, kept) / np.maximum(total, 1)
    return found, kept / np.maximum(total[of], 1), context, np.where(total > 0, spare, 1), of


class LetterModels:
    """Log-odds of class 1 against class 0 for whole texts."""

    def __init__(self, counts: pa.Table, how: Spelling) -> None:
        self.how = how
        key, by_class = counts["key"].to_numpy(), [counts[c].to_numpy().astype(float) for c in ("ordinary", "marked")]
        size, order = how.size, how.order
        shared = np.full(1, 1 / size)  # P(last symbol) for each distinct sequence of k symbols, k rising
        below = np.zeros(1, np.int64)
        for k in range(1, order - 1):
            longer = np.unique(key % size ** (k + 1))  # a sequence counts once for each different symbol before it
            found, kept, _, spare, of = _discounted(longer % size**k, np.ones(len(longer)), size)
            shared = kept + spare[of] * (shared[np.searchsorted(below, found % size ** (k - 1))] if k > 1 else 1 / size)
            below = found
        self.shared = _Lookup(below, shared[:, None], 1 / size**2)
        self.levels = []
        for k in (order - 1, order):
            found, kept, context, spare = zip(*(_discounted(key % size**k, counted, size)[:4] for counted in by_class))
            self.levels.append((k, _Lookup(found[0], np.stack(kept, 1), 0), _Lookup(context[0], np.stack(spare, 1), 1)))

    def log_odds(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Sum over each span's letters of log P(letter, class 1) - log P(letter, class 0)."""
        size, order = self.how.size, self.how.order
        keys, begin = _sequences(data, starts, ends, self.how)
        if not len(keys):
            return np.zeros(0)
        found, at = np.unique(keys, return_inverse=True)
        p = self.shared.find(found % size ** (order - 2))
        for k, kept, spare in self.levels:  # one column for each class
            p = kept.find(found % size**k) + spare.find(found // size % size ** (k - 1)) * p
        odds = np.log(np.maximum(p, 1e-12))
        return np.add.reduceat((odds[:, 1] - odds[:, 0])[at], begin[:-1])

    def text_odds(self, texts: pa.Array, prior: float = 0.0, per_letter: bool = False, floor: float = -np.inf) -> np.ndarray:
        """Log-odds of each text, divided by its words (or letters) plus `prior`; 0 without words.

        No word counts for less than `floor`, so that a few known ordinary words can't outweigh all others.
        """
        words, at, word = _distinct_words(texts)
        odds = np.concatenate([[0], np.cumsum(np.maximum(self.log_odds(words.data, words.starts[at], words.ends[at]), floor)[word])])
        sizes = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)]) if per_letter else np.arange(len(odds))
        total, length = (x[words.first[1:]] - x[words.first[:-1]] for x in (odds, sizes))
        return total / np.maximum(length + prior, 1)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of P(y = 1 | x) with both classes weighted alike, by Newton steps; (1, 0) if one is missing."""
    if len(set(y.tolist())) < 2:
        return 1.0, 0.0
    centre, scale = x.mean(), x.std() or 1.0
    rows, w = np.stack([(x - centre) / scale, np.ones(len(x))], 1), np.zeros(2)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve(rows.T @ (rows * (weight * p * (1 - p))[:, None]) + ridge * np.eye(2), rows.T @ (weight * (y - p)) - ridge * w)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0] / scale), float(w[1] - w[0] * centre / scale)
