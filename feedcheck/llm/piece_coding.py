"""Encoding texts into the n most probable sequences of vocabulary pieces, and decoding them.

A text's pieces form a lattice. A forward Viterbi pass gives the best score up to every position; searching backwards
with these scores as exact heuristics (A*) yields complete segmentations in the order of their score. No piece spans the
end of a word, so words are solved once each and the best combinations of them are the best ones of the text.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from sentencepiece import SentencePieceProcessor

from feedcheck.llm.words import Words, hash_words, slices, spans_to_index, text_bytes

SPACE = "▁"  # how the vocabulary writes a space
CACHED_WORDS = 300_000
LONG_WORD = 100  # letters; words up to this length are solved side by side, longer ones letter by letter


def spaced_words(texts: pa.Array) -> Words:
    """Words with the spaces before them; every text that isn't empty gets one more space in front."""
    data, at = text_bytes(texts)
    some = np.diff(at) > 0
    data, at = np.insert(data, at[:-1][some], 0x20), at + np.concatenate([[0], np.cumsum(some)])
    opens = data == 0x20
    opens[1:] &= data[:-1] != 0x20
    opens[at[:-1][some]] = True
    starts = np.flatnonzero(opens)
    return Words(data, at, starts, np.append(starts, len(data))[1:], np.searchsorted(starts, at))


def _utf8_size(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)


class PieceModel:
    """Pieces with log-probabilities; those of a merge-based vocabulary, which only has ranks, follow Zipf's law."""

    def __init__(self, model: bytes) -> None:
        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        usable = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        scores = {i: sp.get_score(i) for i in usable}
        if all(x == int(x) for x in scores.values()):
            scores = {i: -math.log(2 - x) - 2 for i, x in scores.items()}
        self.pieces = {sp.id_to_piece(i).replace(SPACE, " "): (scores[i], i) for i in usable}
        if any(" " in piece.lstrip(" ") for piece in self.pieces):
            raise ValueError("a piece spans several words")
        self.longest, self.lowest = max(map(len, self.pieces)), min(scores.values())
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        heads = sorted({piece[:k] for piece in self.pieces for k in range(1, len(piece) + 1)})  # nodes of a prefix tree
        number = {"": 0, **{head: i for i, head in enumerate(heads, 1)}}
        steps = np.array([number[head[:-1]] << 21 | ord(head[-1]) for head in heads])
        order = np.argsort(steps)
        self.steps, self.nodes = steps[order], order + 1
        found = [self.pieces.get(head, (-math.inf, 0)) for head in ["", *heads]]
        self.node_score, self.node_piece = np.array([x[0] for x in found]), np.array([x[1] for x in found])
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.ways: dict[tuple[int, int], list] = {}
        self.pool, self.start, self.length, self.score, self.gap = (np.zeros(0, t) for t in (np.int32, np.int64, np.int64, float, float))

    def _edges(self, word: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        for start in range(max(0, end - self.longest), end):
            if found := self.pieces.get(word[start:end]):
                yield start, found[0], (found[1],)
        if word[end - 1] not in self.pieces:  # spelled in bytes, less probable than any piece
            data = word[end - 1].encode()
            yield end - 1, (self.lowest - 1) * len(data), tuple(int(self.bytes[b]) for b in data)

    def _forward(self, word: str) -> tuple[list[float], float, tuple[int, ...]]:
        """Best score up to each position, the second-best score of the whole word, and the best ids."""
        best, second, back = [0.0], [-math.inf], [(0, ())]
        for end in range(1, len(word) + 1):
            one = two = -math.inf
            way = (0, ())
            for start, score, ids in self._edges(word, end):
                x = best[start] + score
                if x > one:
                    one, two, way = x, max(one, second[start] + score), (start, ids)
                else:
                    two = max(two, x)
                two = max(two, second[start] + score)
            best.append(one), second.append(two), back.append(way)
        ids, end = [], len(word)
        while end:
            end, part = back[end]
            ids.append(part)
        return best, second[-1], tuple(i for part in reversed(ids) for i in part)

    def segmentations(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The n best segmentations of one word with their scores, best first."""
        forward, out, order = self._forward(word)[0], [], itertools.count()
        waiting = [(-forward[-1], next(order), len(word), 0.0, None)]  # the last: ids from here on, and the next such pair
        while waiting and len(out) < n:
            _, _, end, done, way = heapq.heappop(waiting)
            if not end:
                ids = []
                while way:
                    ids += way[0]
                    way = way[1]
                out.append((done, tuple(ids)))
                continue
            for start, score, part in self._edges(word, end):
                heapq.heappush(waiting, (-(forward[start] + score + done), next(order), start, done + score, (part, way)))
        return out

    def _lattice(self, letters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, score and id of every piece found in the letters, longer ones first; ~letter for one in bytes."""
        at, node, found, length = np.arange(len(letters)), np.zeros(len(letters), np.int64), [], 0
        while len(at):
            step = node << 21 | letters[at + length]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            node = np.where(self.steps[place] == step, self.nodes[place], 0)
            score, length = self.node_score[node], length + 1
            whole = score > -math.inf
            if length == 1:
                spelled = at[~whole]
                found.append((spelled, np.ones_like(spelled), (self.lowest - 1) * _utf8_size(letters[spelled]), ~letters[spelled]))
            found.append((at[whole], np.full(int(whole.sum()), length), score[whole], self.node_piece[node[whole]]))
            more = (node > 0) & (left[at] > length)
            at, node = at[more], node[more]
        return tuple(np.concatenate(x) for x in zip(*found[::-1]))

    def best_of(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """The forward pass over many words at once: all best ids, their number, the score and its lead for each word."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        owner, first = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes) - sizes
        place = np.arange(len(letters)) - first[owner]
        start, length, score, piece = self._lattice(letters, sizes[owner] - place)
        source, end = start + owner[start], place[start] + length  # a word of n letters has n + 1 positions
        order = np.lexsort((source + length, end))
        source, target, score, piece, end = source[order], (source + length)[order], score[order], piece[order], end[order]
        heads = first + np.arange(len(words))
        best, second, back = np.full(len(letters) + len(words), -np.inf), np.full(len(letters) + len(words), -np.inf), np.zeros(len(letters) + len(words), np.int64)
        best[heads] = 0
        cuts = np.flatnonzero(np.diff(end)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(end)]):  # all pieces that end at the same letter of their words
            x, other, to = best[source[a:b]] + score[a:b], second[source[a:b]] + score[a:b], target[a:b]
            new = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
            top = np.maximum.reduceat(x, new)
            won = np.flatnonzero(x == np.repeat(top, np.diff(np.append(new, b - a))))
            won = won[np.append(True, to[won[1:]] != to[won[:-1]])]
            x[won] = -np.inf
            best[to[new]], back[to[new]] = top, a + won
            second[to[new]] = np.maximum(np.maximum.reduceat(x, new), np.maximum.reduceat(other, new))
        ends = heads + sizes
        node, word, parts = ends, np.arange(len(words)), []
        while len(node):
            parts.append((word, piece[back[node]]))
            node = source[back[node]]
            more = node > heads[word]
            node, word = node[more], word[more]
        word, ids = (np.concatenate(x) for x in zip(*parts[::-1]))
        order = np.argsort(word, kind="stable")
        spelled = ids[order][ids[order] < 0]
        repeats = np.where(ids[order] < 0, _utf8_size(~ids[order]), 1)
        ids, word = np.repeat(ids[order], repeats), np.repeat(word[order], repeats)
        ids[ids < 0] = self.bytes[np.frombuffer("".join(map(chr, (~spelled).tolist())).encode(), np.uint8)]
        return ids, np.bincount(word, minlength=len(words)), best[ends], best[ends] - second[ends]

    def _add(self, keys: list[int], words: list[str]) -> None:
        long = [i for i, word in enumerate(words) if len(word) > LONG_WORD]
        short = [i for i, word in enumerate(words) if len(word) <= LONG_WORD]
        found = [self.best_of([words[i] for i in short])] if short else []
        for i in long:
            best, second, ids = self._forward(words[i])
            found.append((np.array(ids), [len(ids)], [best[-1]], [best[-1] - second]))
        ids, length, score, gap = (np.concatenate(x) for x in zip(*found))
        self.known.update(zip((keys[i] for i in short + long), range(len(self.start), len(self.start) + len(keys))))
        self.start = np.concatenate([self.start, len(self.pool) + np.cumsum(length) - length])
        self.pool, self.length = np.concatenate([self.pool, ids.astype(np.int32)]), np.concatenate([self.length, length])
        self.score, self.gap = np.concatenate([self.score, score]), np.concatenate([self.gap, gap])

    def _others(self, row: int, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """What up to n - 1 other segmentations of a known word lose against the best, and their ids."""
        if (row, n) not in self.ways:
            best = tuple(self.pool[self.start[row] : self.start[row] + self.length[row]].tolist())
            ways = [(max(0.0, float(self.score[row]) - s), way) for s, way in self.segmentations(word, n) if way != best]
            self.ways[row, n] = ways[: n - 1]
        return self.ways[row, n]

    def encode(self, texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, list[float], list[list]]:
        """All texts' best ids in a row and where each text's begin; per text the score and up to n - 1 others.

        Each of the others is a score and its changes to the best: start, number of ids replaced, new ids.
        """
        if len(self.known) > CACHED_WORDS:
            self._clear()
        words = spaced_words(texts)
        hashes, at, word = np.unique(hash_words(words), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        spelling = lambda i: words.data[words.starts[i] : words.ends[i]].tobytes().decode()
        if new := [i for i, key in enumerate(keys) if key not in self.known]:
            self._add([keys[i] for i in new], [spelling(i) for i in at[new].tolist()])
        rows = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[word]
        length, scores, others = self.length[rows], [], []
        ids, before = self.pool[spans_to_index(self.start[rows], self.start[rows] + length)], np.concatenate([[0], np.cumsum(length)])
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            score, gaps, choice = float(self.score[rows[a:b]].sum()), self.gap[rows[a:b]], [(0.0, ())]
            for place in np.argsort(gaps, kind="stable")[: n - 1].tolist():
                if gaps[place] == math.inf:
                    break
                more = [(loss + lost, (*changes, (place, way))) for loss, changes in choice for lost, way in self._others(int(rows[a + place]), spelling(a + place), n)]
                choice = sorted(choice + more)[:n]
            scores.append(score)
            others.append([(score - loss, [(int(before[a + p] - before[a]), int(length[a + p]), list(way)) for p, way in sorted(changes)]) for loss, changes in choice if changes])
        return ids, before[words.first], scores, others


_CHANGE = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType()), T.StructField("ids", T.ArrayType(T.IntegerType()))])
_OTHER = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("changes", T.ArrayType(_CHANGE))])
_ARROW_OTHER = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def _model_bytes(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, model_file: str, n: int = 3) -> DataFrame:
    """All columns of `documents` plus piece_ids, piece_score and others: the n best segmentations of `text`.

    Each of the `others` lists what differs from the best: the ids that replace `length` ids at `start`. A null or
    empty text has no ids. Existing columns of those names are replaced.
    """
    shared, kept = _model_bytes(documents.sparkSession, model_file), documents.drop("piece_ids", "piece_score", "others")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(shared.value)
        for batch in slices(batches, "text"):
            ids, begin, scores, others = model.encode(batch.column("text"), n)
            pieces = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(ids, pa.int32()))
            others = pa.array([[{"score": s, "changes": [{"start": a, "length": b, "ids": c} for a, b, c in changes]} for s, changes in x] for x in others], _ARROW_OTHER)
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces, pa.array(scores, pa.float64()), others], [*batch.schema.names, "piece_ids", "piece_score", "others"])

    new = [T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("piece_score", T.DoubleType()), T.StructField("others", T.ArrayType(_OTHER))]
    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, *new]))


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """All columns of `encoded` plus decoded: the text of piece_ids (null for null). An existing one is replaced."""
    shared, kept = _model_bytes(encoded.sparkSession, model_file), encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = SentencePieceProcessor(model_proto=shared.value)
        parts = [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(map(sp.id_to_piece, range(sp.get_piece_size())))]
        pool, size = np.frombuffer(b"".join(parts), np.uint8), np.array(list(map(len, parts)))
        start = np.cumsum(size) - size
        for batch in batches:
            column = batch.column("piece_ids")
            ids, at, texts = column.flatten().to_numpy(zero_copy_only=False), 0, []
            for n in pc.list_value_length(column).to_pylist():
                own, at = ids[at : at + (n or 0)], at + (n or 0)
                texts.append(None if n is None else pool[spans_to_index(start[own], start[own] + size[own])][1:].tobytes().decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))
