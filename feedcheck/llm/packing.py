"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two that add up to n (and as many of the
longest as it takes). Each piece is a sequence of its own: none crosses a document border and none needs padding.
Sequences of one length form a bucket, from which batches of equal shape can be drawn.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from feedcheck.llm.words import find_words, hash_words, slices, spans_to_index

_PLAIN, _LETTER = np.zeros(256, bool), np.zeros(256, bool)  # printable ASCII without apostrophe; its letters
_PLAIN[[x for x in range(0x21, 0x7F) if x != 0x27]] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True
CACHED_WORDS = 300_000


def _cuts(data: np.ndarray) -> np.ndarray:
    """Borders inside words at which the tokenizer splits as well: around digits, and between letters and signs."""
    digit = (data >= 48) & (data <= 57)
    cut = np.zeros(len(data) + 1, bool)
    if len(data):
        cut[1:-1] = _PLAIN[data[:-1]] & _PLAIN[data[1:]] & ((_LETTER[data[:-1]] != _LETTER[data[1:]]) | digit[:-1] | digit[1:])
    return cut


class _CachedTokenizer:
    """Token ids of texts, looked up word by word; only new words reach the tokenizer.

    For tokenizers that drop white space, ignore case and split letters from digits and signs. Texts that hold a
    special token's string are encoded whole.
    """

    def __init__(self, file_text: str, end_id: int) -> None:
        self.tokenizer, self.end_id = Tokenizer.from_str(file_text), end_id
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.known, self.pool, self.start, self.length = {}, np.array([self.end_id], np.int32), np.zeros(1, np.int64), np.ones(1, np.int64)

    def _add(self, keys: list[int], texts: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.known.update(zip(keys, range(len(self.start), len(self.start) + len(keys))))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.start = np.concatenate([self.start, len(self.pool) + np.cumsum(lengths) - lengths])
        self.length = np.concatenate([self.length, lengths])
        self.pool = np.concatenate([self.pool, np.fromiter((i for x in found for i in x), np.int32, int(lengths.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with its end id behind, and where each text's ids start."""
        if len(self.known) > CACHED_WORDS:
            self._clear()
        words = find_words(texts, _cuts)
        hashes, at, word = np.unique(hash_words(words, lower=True), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            data, starts, ends = words.data.tobytes(), words.starts[at[new]].tolist(), words.ends[at[new]].tolist()
            self._add([keys[i] for i in new], [data[a:b].decode() for a, b in zip(starts, ends)])
        rows = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[word]
        rows = np.insert(rows, words.first[1:], 0)  # entry 0 is the end id
        ids, begin = self.pool[spans_to_index(self.start[rows], self.start[rows] + self.length[rows])], np.concatenate([[0], np.cumsum(self.length[rows])])
        begin = begin[words.first + np.arange(len(words.first))]
        marked = pc.fill_null(texts, "")
        whole = np.zeros(len(texts), bool)
        for special in self.special:
            whole |= pc.match_substring(marked, special).to_numpy(zero_copy_only=False)
        if whole.any():
            parts = [ids[a:b] for a, b in zip(begin[:-1], begin[1:])]
            for i in np.flatnonzero(whole).tolist():
                parts[i] = np.array([*self.tokenizer.encode(marked[i].as_py(), add_special_tokens=False).ids, self.end_id], np.int32)
            ids, begin = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        return ids, begin


@lru_cache(1)
def _load_tokenizer(file_text: str, end_id: int) -> _CachedTokenizer:
    """One for all tasks of a Python process: a new one for each task lets its memory grow."""
    return _CachedTokenizer(file_text, end_id)


def split_lengths(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and length of the pieces of each length: powers of two up to `longest`, longer ones first."""
    powers = 2 ** np.arange(longest.bit_length() - 1, -1, -1)
    counts = np.stack([lengths // longest, *((lengths // p) % 2 for p in powers[1:])], 1)
    owner, kind = (x.ravel() for x in np.indices(counts.shape))
    owner, size = np.repeat(owner, counts.ravel()), np.repeat(powers[kind], counts.ravel())
    before = np.cumsum(size) - size
    return owner, before - (np.cumsum(lengths) - lengths)[owner], size


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, longest: int = 2048) -> DataFrame:
    """Sequences of (doc_id, text) rows: doc_id, start, length, tokens, doc_tokens, bucket, sequence_id.

    `tokens` holds the ids as unsigned little-endian 32-bit numbers, `bucket` the length's power of two, `doc_tokens`
    the ids of the whole document with its end id. A null or empty text is one end id. Repeated rows are packed each
    on their own. Sequence ids are unique and rise with the bucket. `longest` is a power of two up to 32,768.
    """
    if longest & (longest - 1) or not 0 < longest <= 1 << 15:
        raise ValueError("longest must be a power of two up to 32768")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_text = file.read()
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_text)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task keeps to its own core
        tokenizer = _load_tokenizer(shared.value, end_id)
        for batch in slices(batches, "text"):
            ids, begin = tokenizer.encode(batch.column("text"))
            lengths = np.diff(begin)
            owner, start, length = split_lengths(lengths, longest)
            offsets = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
            tokens = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(owner)), "start": start, "length": length, "tokens": tokens, "doc_tokens": lengths[owner], "bucket": np.log2(length).astype(np.int32)})

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, start long, length long, tokens binary, doc_tokens long, bucket int"
    pieces = documents.select("doc_id", "text").mapInArrow(pack, schema)
    return pieces.withColumn("sequence_id", F.shiftleft(F.col("bucket").cast("long"), 59) + F.monotonically_increasing_id())
