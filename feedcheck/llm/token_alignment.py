"""Which tokens of two tokenizers cover the same text, and how often each pair of tokens does so in the whole corpus.

Both tokenizers must give back the text they read: a byte-level one (A) and a piece model (B) that puts a space in front.
Bytes at which tokens of both end cut a text into groups. Any byte range of a text gives a fragment: an open prefix up
to the first common end, closed groups, and an open suffix. Fragments that follow each other join into one, in whatever
order the joins are made, so a very long text is dealt over tasks as byte ranges and put together as a tree.

Shorter texts are cut where both tokenizers start anew, at single spaces between words; equal words are aligned once.
"""

from __future__ import annotations

import hashlib
import os
import pickle
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from feedcheck.llm.words import Words, hash_words, slices, spans_to_index, text_bytes
from feedcheck.sources import storage

RANGE_BYTES = 1 << 16  # of a long text in one task
BATCH_BYTES = 4 << 20
FRAGMENTS_AT_ONCE = 16
CACHED_WORDS = 200_000
WORDS_AT_ONCE = 10_000

_SOLID = np.zeros(256, bool)  # first bytes of characters that are surely no white space
_SOLID[[x for x in range(0x21, 0x100) if x not in (0x7F, 0xC2, 0xE1, 0xE2, 0xE3)]] = True


def fresh_starts(data: np.ndarray) -> np.ndarray:
    """Where both tokenizers start anew whatever stands before: at a space after none and before a solid character."""
    return np.flatnonzero((data[1:-1] == 0x20) & (data[:-2] != 0x20) & _SOLID[data[2:]]) + 1


@lru_cache(1)
def load_aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """One for all tasks of a Python process, as is the cache of its words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task keeps to its own core
    return Aligner(byte_tokenizer, piece_model)


@lru_cache(1)
def load_words(byte_tokenizer: str, piece_model: bytes) -> _WordCache:
    return _WordCache(load_aligner(byte_tokenizer, piece_model))


class Fragment(NamedTuple):
    """What is known of a byte range. Without a common end in it all tokens are in the head, and `closed` is false."""

    n_a: int
    n_b: int
    closed: bool
    head_a: np.ndarray
    head_b: np.ndarray
    tail_a: np.ndarray
    tail_b: np.ndarray
    groups: bytes  # of tokens between head and tail
    links: Counter[int]  # how often tokens of each pair, taken as one number, overlap there


NONE = np.zeros(0, np.int64), np.zeros(0, np.int64)
START = Fragment(0, 0, True, *NONE, *NONE, b"", Counter())  # before the first byte


RESULT = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _joined(table: pa.BinaryArray, rows: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The table's entries one behind the other, and where each ends."""
    taken = table.take(pa.array(rows))
    ends = np.frombuffer(taken.buffers()[1], np.int32)[: len(rows) + 1]
    return taken.buffers()[2].to_pybytes()[: ends[-1]], ends[1:]


def _distinct(*sorted_values: np.ndarray) -> np.ndarray:
    values = np.sort(np.concatenate(sorted_values), kind="stable")
    return values[np.diff(values, prepend=-1) != 0]


class Resolved(NamedTuple):
    """Links and groups in the order of the text. A group's text ends with `;`."""

    links: np.ndarray  # a pair of tokens as one number
    link_ends: np.ndarray  # last shared byte, counted from 1
    group_ends: np.ndarray
    groups: bytes
    text_ends: np.ndarray  # where each group's text ends in `groups`


class Aligner:
    def __init__(self, byte_tokenizer: str, piece_model: bytes) -> None:
        self.a, self.b = Tokenizer.from_str(byte_tokenizer), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        plain = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or 174 <= x]  # these bytes stand for themselves
        byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
        vocabulary = {i: bytes(map(byte.__getitem__, t)) for t, i in self.a.get_vocab(with_added_tokens=False).items() if set(t) <= set(byte)}
        self.width = self.b.get_piece_size()
        pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(self.b.id_to_piece, range(self.width)))]
        self.bytes_a, self.bytes_b = pa.array([vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)], pa.binary()), pa.array(pieces, pa.binary())
        self.sizes_a, self.sizes_b = (pc.binary_length(x).to_numpy().astype(np.int64) for x in (self.bytes_a, self.bytes_b))
        self.decimals = pa.array([f"{i}{sign}".encode() for i in range(max(len(self.bytes_a), self.width)) for sign in ",|;"], pa.binary())

    def encode(self, texts: Sequence[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], np.ndarray]:
        """For A and B the ids of all texts and their number in each, and whether both give a text back; else it has no ids.

        The texts start with a space.
        """
        found, given = [[x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)], self.b.encode([t[1:] for t in texts], num_threads=1)], [t.encode() for t in texts]
        whole, joined = np.ones(len(texts), bool), b"".join(given)
        sizes, out = np.fromiter(map(len, given), np.int64, len(given)), []
        for of, size, ids in zip((self.bytes_a, self.bytes_b), (self.sizes_a, self.sizes_b), found):
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int64, int(counts.sum()))
            own = np.bincount(np.repeat(np.arange(len(ids)), counts), size[flat], len(ids)).astype(np.int64)
            data = _joined(of, flat)[0]
            if (own != sizes).any() or data != joined:
                ends = np.cumsum(own)
                whole &= [data[end - n : end] == text for end, n, text in zip(ends.tolist(), own.tolist(), given)]
            out.append((flat, counts))
        return *((flat[np.repeat(whole, counts)], counts * whole) for flat, counts in out), whole

    def encode_one(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        (a, _), (b, _), whole = self.encode([text])
        return (a, b) if whole[0] else None

    def resolve(self, a: np.ndarray, b: np.ndarray) -> Resolved:
        """Groups and links of tokens that start and end at the same bytes."""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends, common = _distinct(ends_a, ends_b), np.intersect1d(ends_a, ends_b, assume_unique=True)
        links = a[np.searchsorted(ends_a, ends)] * self.width + b[np.searchsorted(ends_b, ends)]  # tokens part at ends only
        side = np.concatenate([2 * np.searchsorted(common, ends_a), 2 * np.searchsorted(common, ends_b) + 1])  # even: A's
        order = np.argsort(side, kind="stable")
        side = side[order]
        last = np.diff(side, append=-1) != 0
        text, text_ends = _joined(self.decimals, np.concatenate([a, b])[order] * 3 + last * (1 + side % 2))
        return Resolved(links, ends, common, text, text_ends[last & (side % 2 == 1)])


    def fragment(self, a: np.ndarray, b: np.ndarray, skip: int, take: int) -> Fragment:
        """Tokens that end behind byte `skip`, up to byte `take`, as a fragment."""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        common = np.intersect1d(ends_a, ends_b)
        common = common[(common > skip) & (common <= take)]

        def between(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
            return tuple(ids[np.searchsorted(ends, low, "right") : np.searchsorted(ends, high, "right")] for ids, ends in ((a, ends_a), (b, ends_b)))

        own = between(skip, take)
        counts = len(own[0]), len(own[1])
        if not len(common):
            return Fragment(*counts, False, *own, *NONE, b"", Counter())
        closed = self.resolve(*between(common[0], common[-1]))
        return Fragment(*counts, True, *between(skip, common[0]), *between(common[-1], take), closed.groups, Counter(closed.links.tolist()))

    def join(self, x: Fragment, y: Fragment) -> Fragment:
        """The fragment of two neighbouring byte ranges."""
        counts = {"n_a": x.n_a + y.n_a, "n_b": x.n_b + y.n_b}
        both = lambda left, right: tuple(map(np.concatenate, zip(left, right)))
        head, open_ = both(x[3:5], y[3:5]), both(x[5:7], y[3:5])
        if not x.closed:
            return y._replace(head_a=head[0], head_b=head[1], **counts)
        if not y.closed:
            return x._replace(tail_a=open_[0], tail_b=open_[1], **counts)
        closed = self.resolve(*open_)
        return Fragment(*counts.values(), True, *x[3:5], *y[5:7], x.groups + closed.groups + y.groups, x.links + Counter(closed.links.tolist()) + y.links)


def byte_ranges(text: str, size: int) -> list[tuple[str, int, int]]:
    """Ranges of about `size` bytes of the text with a space in front, each as a text around it and its bytes in that.

    The text around a range starts and ends where the tokenizers start anew, so the tokens in the range are those of
    the whole text. A border that has no such place within `size` bytes is left out.
    """
    joined = np.frombuffer(b" " + text.encode(), np.uint8)
    fresh = np.concatenate([[0], fresh_starts(joined), [len(joined)]])
    borders = np.arange(size, len(joined), size)
    low, high = fresh[np.searchsorted(fresh, borders, "right") - 1], fresh[np.searchsorted(fresh, borders)]
    near = high - low <= size
    starts, ends = np.append(0, borders[near]), np.append(borders[near], len(joined))
    around = zip(np.append(0, low[near]).tolist(), np.append(high[near], len(joined)).tolist(), starts.tolist(), ends.tolist())
    return [(joined[a:b].tobytes().decode(), start - a, end - a) for a, b, start, end in around]


class _WordCache:
    """Alignments of words, each with the white space before it."""

    def __init__(self, aligner: Aligner) -> None:
        self.aligner = aligner
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.groups: list[bytes] = []
        self.counts = np.zeros((0, 5), np.int64)  # tokens of A and B, groups, links, and whether both give the text back
        self.links = np.zeros(0, np.int64)

    def rows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Entries of the distinct words, and for every word which of these it is."""
        if len(self.known) > CACHED_WORDS:
            self.clear()
        hashes, at, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        data = words.data.tobytes()
        for i in range(0, len(new), WORDS_AT_ONCE):
            own = at[new[i : i + WORDS_AT_ONCE]]
            (a, counts_a), (b, counts_b), whole = self.aligner.encode([data[x:y].decode() for x, y in zip(words.starts[own].tolist(), words.ends[own].tolist())])
            found, ends = self.aligner.resolve(a, b), np.cumsum((words.ends - words.starts)[own] * whole)
            links, groups = (np.searchsorted(x, ends, "right") for x in (found.link_ends, found.group_ends))
            text = np.concatenate([[0], found.text_ends])[np.append(0, groups)].tolist()
            self.groups += [found.groups[x : y - 1] for x, y in zip(text, text[1:])]
            self.counts = np.concatenate([self.counts, np.stack([counts_a, counts_b, np.diff(groups, prepend=0), np.diff(links, prepend=0), whole], 1)])
            self.links = np.concatenate([self.links, found.links])
        self.known.update(zip((keys[i] for i in new), range(len(self.known), len(self.groups))))
        return np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys)), which


#: Aligned documents that share a task: their figures, how often each pair of ids is linked in them, and `Units`, packed.
_ALIGNED = "documents array<struct<doc_id: {}, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>, pairs array<long>, times array<long>, units binary"


class Units(NamedTuple):
    """Links of words, or of a long text as a whole, and which of these units make up each document."""

    links: np.ndarray  # places in `pairs`, unit by unit
    weights: np.ndarray  # how many links each of them stands for
    sizes: np.ndarray  # links of each unit
    uses: np.ndarray  # units, document by document
    lengths: np.ndarray  # units of each document


def _aligned_row(documents: pa.StructArray, pairs: np.ndarray, weights: np.ndarray, sizes: np.ndarray, uses: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    distinct, links = np.unique(pairs, return_inverse=True)
    times = np.bincount(links, weights * np.repeat(np.bincount(uses, minlength=len(sizes)), sizes), len(distinct)).astype(np.int64)
    units = zstandard.compress(pickle.dumps(Units(links.astype(np.int32), weights, sizes, uses.astype(np.int32), lengths)))
    whole = {name: pa.ListArray.from_arrays([0, len(x)], x) for name, x in (("documents", documents), ("pairs", pa.array(distinct)), ("times", pa.array(times)))}
    return pa.RecordBatch.from_pydict(whole | {"units": pa.array([units], pa.binary())})


def _figures(doc_ids: pa.Array, numbers: np.ndarray, digests: list[str]) -> pa.StructArray:
    return pa.StructArray.from_arrays([doc_ids, *map(pa.array, numbers), pa.array(digests, pa.string())], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])


def align_tokens(documents: DataFrame, byte_tokenizer_file: str, piece_model_file: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A and B read the text with a space in front. `n_links` counts the pairs of an A and a B token that share a byte,
    `count_sum` adds up how often each link's pair of ids is linked in all documents, and `n_best` counts the links whose
    pair is the most frequent one of its B id (ties included). `groups_sha256` digests the groups as `a1,a2|b1;a3|b2`.
    A text that is null or empty, or that a tokenizer doesn't give back, has no tokens: zeros, and '' for the digest.
    Repeated rows count each. Texts of more than `range_bytes` are dealt over tasks as ranges of that size.
    """
    spark, doc_type = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    with open(byte_tokenizer_file, encoding="utf-8") as a, open(piece_model_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    documents = documents.select("doc_id", "text")
    long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))

    def align_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = load_words(*files.value)
        for batch in slices(batches, "text", BATCH_BYTES):
            texts = pc.fill_null(batch.column("text"), "")
            data, at = text_bytes(pc.binary_join_element_wise(" ", texts, ""))
            starts = _distinct(at[:-1], fresh_starts(data))
            first = np.searchsorted(starts, at)
            rows, which = cache.rows(Words(data, at, starts, np.append(starts[1:], len(data)), first))
            owner, counts = np.repeat(np.arange(len(texts)), np.diff(first)), cache.counts[rows]
            usable = (np.bincount(owner, counts[which, 4] == 0, len(texts)) == 0) & (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0)
            numbers = [np.bincount(owner, counts[which, i], len(texts)).astype(np.int64) * usable for i in range(4)]
            entries, digests = rows[which].tolist(), []
            for start, end, whole in zip(first[:-1].tolist(), first[1:].tolist(), usable.tolist()):
                digests.append(hashlib.sha256(b";".join([cache.groups[i] for i in entries[start:end]])).hexdigest() if whole else "")
            ends = np.cumsum(cache.counts[:, 3])[rows]
            pairs = cache.links[spans_to_index(ends - counts[:, 3], ends)]
            yield _aligned_row(_figures(batch.column("doc_id"), numbers, digests), pairs, np.ones(len(pairs), np.int64), counts[:, 3], which[usable[owner]], np.diff(first) * usable)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [(i, part, *x) for i, text in enumerate(batch.column("text").to_pylist()) for part, x in enumerate(byte_ranges(text, range_bytes))]
            row, part, text, skip, take = map(list, zip(*found))
            yield pa.RecordBatch.from_pydict({name: batch.column(name).take(pa.array(row)) for name in ("document", "doc_id")} | {"part": part, "text": text, "skip": skip, "take": take})

    def align_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(*files.value)
        for batch in slices(batches, "text"):
            text, skip, take = (batch.column(name).to_pylist() for name in ("text", "skip", "take"))
            encoded = map(aligner.encode_one, text)
            found = [ids and aligner.fragment(*ids, *borders) for ids, *borders in zip(encoded, skip, take)]
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in ("document", "doc_id", "part")} | {"fragment": pa.array(map(pickle.dumps, found), pa.binary())})

    def joined(rows: pa.Table) -> Fragment | None:
        found = list(map(pickle.loads, rows.sort_by("part")["fragment"].to_pylist()))
        return reduce(load_aligner(*files.value).join, found) if all(found) else None

    def join(rows: pa.Table) -> pa.Table:
        part = min(rows["part"].to_pylist()) // FRAGMENTS_AT_ONCE
        return pa.table({"document": rows["document"][:1], "doc_id": rows["doc_id"][:1], "part": [part], "fragment": pa.array([pickle.dumps(joined(rows))], pa.binary())})

    def close(rows: pa.Table) -> pa.Table:
        text = joined(rows)
        whole = load_aligner(*files.value).join(START, text) if text else START
        numbers = np.array([[whole.n_a], [whole.n_b], [whole.groups.count(b";")], [whole.links.total()]])
        figures = _figures(rows["doc_id"][:1].combine_chunks(), numbers, [hashlib.sha256(whole.groups[:-1]).hexdigest() if text else ""])
        pairs, times = (np.fromiter(x, np.int64) for x in (whole.links.keys(), whole.links.values()))
        return pa.Table.from_batches([_aligned_row(figures, pairs, times, np.array([len(pairs)]), np.array([0]), np.array([1]))])

    aligned_type, fragment_type = _ALIGNED.format(doc_type), f"document long, doc_id {doc_type}, part long, fragment binary"
    ranges = documents.where(long).withColumn("document", F.monotonically_increasing_id()).mapInArrow(cut, f"document long, doc_id {doc_type}, part long, text string, skip long, take long")
    fragments = ranges.repartition("document", "part").mapInArrow(align_ranges, fragment_type)
    parts = (documents.agg(F.max(F.octet_length("text"))).first()[0] or 0) // range_bytes + 1
    while parts > FRAGMENTS_AT_ONCE:
        fragments = fragments.groupBy("document", F.floor(F.col("part") / FRAGMENTS_AT_ONCE)).applyInArrow(join, fragment_type)
        parts = -(-parts // FRAGMENTS_AT_ONCE)
    folder = storage.new_run_dir(spark, "token_alignment")
    short = documents.where(~long).mapInArrow(align_words, aligned_type)
    short.unionByName(fragments.groupBy("document").applyInArrow(close, aligned_type)).withColumn("slice", F.monotonically_increasing_id()).write.parquet(folder)
    aligned = spark.read.parquet(folder)

    counts = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % load_aligner(*files.value).width))  # no more rows than A has ids
    asked = aligned.select("slice", F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(counts.withColumn("is_best", F.col("count") == highest), "pair").select("slice", "place", "count", "is_best")
    answers = answers.toDF(*answers.columns)  # columns of its own, as both sides stem from one table

    def add_up(own: pa.Table, answers: pa.Table) -> pa.Table:
        units, figures, answers = pickle.loads(zstandard.decompress(own["units"][0].as_py())), own["documents"].combine_chunks().flatten(), answers.sort_by("place")
        unit, document = np.repeat(np.arange(len(units.sizes)), units.sizes), np.repeat(np.arange(len(figures)), units.lengths)
        columns = dict(zip((field.name for field in figures.type), figures.flatten()))
        for name, value in (("n_best", answers["is_best"].cast(pa.int64())), ("count_sum", answers["count"])):
            of_unit, total = np.zeros(len(units.sizes), np.int64), np.zeros(len(figures), np.int64)
            np.add.at(of_unit, unit, value.to_numpy()[units.links] * units.weights)  # in whole numbers: floats could lose digits
            np.add.at(total, document, of_unit[units.uses])
            columns[name] = pa.array(total)
        return pa.table({name: columns[name] for name in RESULT})

    result = ", ".join(f"{name} {doc_type if name == 'doc_id' else 'string' if name == 'groups_sha256' else 'long'}" for name in RESULT)
    return aligned.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(add_up, result)
