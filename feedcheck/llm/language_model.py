"""Text probabilities from a hierarchical Pitman-Yor model trained on the corpus itself.

Each word is drawn in the restaurant of the word before it; all these restaurants share the unigram restaurant as
their parent. Gibbs sweeps reseat the customers of every dish given all other tables. A word's customers lie in one
bucket, while a restaurant's lie in many: between sweeps the buckets' customers and tables are summed per restaurant
in a Spark table and joined back, so nothing that grows with the vocabulary reaches the driver. Probabilities are
averages over the last sweeps.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedcheck.llm.words import find_words, hash_words, slices
from feedcheck.sources import storage

END, START = np.uint64(1), np.uint64(2)
BATCH_BYTES = 4 << 20
DISCOUNT, STRENGTH = 0.8, 20.0  # of the context restaurants
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 20.0
PREFIX = np.uint64(16)  # lowest bits of a previous word's hash that tokens leave out: the rest names it within a bucket
SWEEPS, BURN_IN = 4, 2
PART_SIZE = 1 << 20  # previous words of buckets, about, that one task sums


def _zip(x: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: the high bytes of small numbers then take next to no room."""
    return pa.compress(x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes(), "zstd", asbytes=True)


def _steps(x: np.ndarray) -> np.ndarray:
    return np.diff(x, prepend=x.dtype.type(0))


def _unzip(x: pa.Scalar, n: int, kind: type) -> np.ndarray:
    if not n:
        return np.zeros(0, kind)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(pa.decompress(x.as_buffer(), n * size, "zstd"), np.uint8).reshape(size, n).T).view(kind)[:, 0]


_PACKED = "bucket int, slice long, n_words int, n_tokens int, words binary, before binary, n_before int, pairs binary, places binary, doc_ids array<{}>, held_out array<boolean>, lengths array<int>"


def _by_word(batch: pa.RecordBatch, buckets: int) -> tuple[np.ndarray, ...]:
    """Tokens sorted by their hash, with the token before, text (the lowest bit marks training texts) and buckets' borders."""
    words, n = find_words(batch.column("text")), batch.num_rows
    lengths = np.diff(words.first) + 1
    tokens = np.insert(hash_words(words, lower=True), words.first[1:], END)
    before = np.concatenate([[START], tokens[:-1]])
    before[np.cumsum(lengths)[:-1]] = START
    held_out = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
    place = np.repeat(np.arange(n) * 2 + ~held_out, lengths)
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    bucket = (((tokens >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
    return tokens, before[order], place[order].astype(np.uint32), np.searchsorted(bucket, np.arange(buckets + 1)), held_out, lengths


def _pack(buckets: int):
    """All tokens with their texts, to score them: sorted by word and previous word, so that steps between them are small."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for at, batch in enumerate(slices(batches, "text", BATCH_BYTES)):
            tokens, context, place, border, held_out, lengths = _by_word(batch, buckets)
            home = at % buckets
            for b in range(buckets):
                own = slice(border[b], border[b + 1])
                if own.start == own.stop and b != home:
                    continue
                found, word = np.unique(tokens[own], return_inverse=True)
                previous, which = np.unique(context[own] >> PREFIX, return_inverse=True)
                pairs = word * len(previous) + which
                order = np.argsort(pairs, kind="stable")
                here = b == home  # one bucket also carries what describes the texts
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([b], pa.int32()), "slice": [part + at], "n_words": pa.array([len(found)], pa.int32()), "n_tokens": pa.array([own.stop - own.start], pa.int32()),
                    "words": [_zip(_steps(found))], "before": [_zip(_steps(previous))], "n_before": pa.array([len(previous)], pa.int32()),
                    "pairs": [_zip(_steps(pairs[order]))], "places": [_zip(place[own][order] >> 1)],
                    "doc_ids": pa.array([batch.column("doc_id").to_pylist() if here else None], pa.list_(batch.schema.field("doc_id").type)),
                    "held_out": pa.array([held_out.tolist() if here else None], pa.list_(pa.bool_())), "lengths": pa.array([lengths.tolist() if here else None], pa.list_(pa.int32())),
                })

    return pack


def _pack_dishes(buckets: int):
    """How often each word follows each other one in training texts; pairs of other texts count 0."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            tokens, context, place, border, *_ = _by_word(batch, buckets)
            for b in np.flatnonzero(np.diff(border)):
                own = slice(border[b], border[b + 1])
                words, word = np.unique(tokens[own], return_inverse=True)
                before, which = np.unique(context[own], return_inverse=True)
                keys, at = np.unique(word * len(before) + which, return_inverse=True)
                counts = np.bincount(at, place[own] & 1, len(keys)).astype(np.int64)
                yield from _Bucket(b, words, before, keys, counts, np.ones(len(keys), np.int64)).row().to_batches()

    return pack


#: A bucket's dishes: its known words and the words before them, sorted, and per pair of them customers and tables.
_DISHES = "bucket int, n_words int, n_before int, n_keys int, words binary, before binary, keys binary, counts binary, tables binary"
#: Sums over the pairs of each previous word. `part` is a range of its hash, so the parts of a bucket keep its order.
_SUMS = "bucket int, part int, n int, before binary, customers binary, tables binary"


def _tokens(rows: pa.Table, words: np.ndarray, before: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each row its tokens' places in `words` and in `before`, and the numbers of their texts."""
    for row in _rows(rows.to_batches()):
        n, n_before = row["n_tokens"].as_py(), row["n_before"].as_py()
        word = np.searchsorted(words, np.cumsum(_unzip(row["words"], row["n_words"].as_py(), np.uint64)))
        context = np.searchsorted(before, np.cumsum(_unzip(row["before"], n_before, np.uint64)) << PREFIX)
        pairs = np.cumsum(_unzip(row["pairs"], n, np.int64))
        yield word[pairs // max(1, n_before)], context[pairs % max(1, n_before)], _unzip(row["places"], n, np.uint32)


def _count(rows: pa.Table) -> pa.Table:
    """The dishes of one bucket, with one table for each, from those of all slices of texts."""
    parts = [_Bucket.read(row) for row in _rows(rows.to_batches())]
    words, before = (np.unique(np.concatenate([getattr(x, name) for x in parts])) for name in ("words", "before"))
    found = [np.searchsorted(words, x.words)[x.word] * len(before) + np.searchsorted(before, x.before)[x.context] for x in parts]
    keys, at = np.unique(np.concatenate(found), return_inverse=True)
    counts = np.bincount(at, np.concatenate([x.counts for x in parts]), len(keys)).astype(np.int64)
    keys, counts = keys[counts > 0], counts[counts > 0]
    return _Bucket(parts[0].bucket, words, before, keys, counts, np.ones(len(keys), np.int64)).row()


class _Bucket:
    """The dishes of one bucket and their tables."""

    def __init__(self, bucket: int, words: np.ndarray, before: np.ndarray, keys: np.ndarray, counts: np.ndarray, tables: np.ndarray) -> None:
        self.bucket, self.words, self.before, self.keys, self.counts, self.tables = bucket, words, before, keys, counts, tables
        self.word, self.context = keys // len(before), keys % len(before)
        self.total = np.bincount(self.word, counts, len(words))

    @classmethod
    def read(cls, row: dict[str, pa.Scalar]) -> _Bucket:
        words, before = (_unzip(row[k], row[f"n_{k}"].as_py(), np.uint64) for k in ("words", "before"))
        steps, counts, tables = (_unzip(row[k], row["n_keys"].as_py(), np.int64) for k in ("keys", "counts", "tables"))
        return cls(row["bucket"].as_py(), words, before, np.cumsum(steps), counts, tables)

    def row(self) -> pa.Table:
        arrays = {k: [_zip(getattr(self, k))] for k in ("words", "before", "keys", "counts", "tables")}
        arrays["keys"] = [_zip(_steps(self.keys))]
        sizes = {"bucket": self.bucket, "n_words": len(self.words), "n_before": len(self.before), "n_keys": len(self.keys)}
        return pa.table({k: pa.array([n], pa.int32()) for k, n in sizes.items()} | arrays)

    def root(self, everywhere: float) -> np.ndarray:
        """P(word) in the shared parent, whose customers are the tables of all restaurants."""
        return np.maximum(np.bincount(self.word, self.tables, len(self.words)) - ROOT_DISCOUNT, 0) / (ROOT_STRENGTH + everywhere)

    def reseat(self, restaurant: np.ndarray, everywhere: float, sweep: int) -> None:
        """Seat all customers anew, given the tables of each restaurant and of all together."""
        rng = np.random.default_rng((self.bucket, sweep))
        new = (STRENGTH + DISCOUNT * restaurant[self.context]) * self.root(everywhere)[self.word]
        tables, seated, open_ = np.ones(len(self.counts), np.int64), 1, np.flatnonzero(self.counts > 1)
        while len(open_):  # one customer at a time, later in groups that see the same tables
            group = np.minimum(max(1, seated // 16), self.counts[open_] - seated)
            t = tables[open_]
            tables[open_] += rng.binomial(group, new[open_] / (new[open_] + seated - DISCOUNT * t))
            seated += max(1, seated // 16)
            open_ = open_[self.counts[open_] > seated]
        self.tables = tables


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}


def _restaurants(dishes: DataFrame, parts: int) -> DataFrame:
    """Customers and tables of each restaurant over all buckets, for every bucket that its word precedes a word of."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in map(_Bucket.read, _rows(batches)):
            sums = [np.bincount(bucket.context, x, len(bucket.before)).astype(np.int64) for x in (bucket.counts, bucket.tables)]
            part = (((bucket.before >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
            border = np.searchsorted(part, np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(border)):
                own = slice(border[p], border[p + 1])
                numbers = {"bucket": bucket.bucket, "part": p, "n": own.stop - own.start}
                yield pa.RecordBatch.from_pydict({k: pa.array([x], pa.int32()) for k, x in numbers.items()} | {"before": [_zip(bucket.before[own])], "customers": [_zip(sums[0][own])], "tables": [_zip(sums[1][own])]})

    def add(rows: pa.Table) -> pa.Table:
        sizes = rows["n"].to_pylist()
        _, at = np.unique(np.concatenate([_unzip(x, n, np.uint64) for x, n in zip(rows["before"], sizes)]), return_inverse=True)
        for name in ("customers", "tables"):
            sums = np.bincount(at, np.concatenate([_unzip(x, n, np.int64) for x, n in zip(rows[name], sizes)])).astype(np.int64)[at]
            rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array([_zip(x) for x in np.split(sums, np.cumsum(sizes)[:-1])], pa.binary()))
        return rows.drop_columns(["before"])

    return dishes.mapInArrow(send, _SUMS).groupBy("part").applyInArrow(add, _SUMS.replace("before binary, ", ""))


def _received(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Customers and tables of a bucket's restaurants, in the order of its previous words; a bucket may have none."""
    rows = rows.sort_by("part")
    return tuple(np.concatenate([np.zeros(0, np.int64)] + [_unzip(x, n, np.int64) for x, n in zip(rows[name], rows["n"].to_pylist())]) for name in ("customers", "tables"))


def _drop_old_shuffles(spark: SparkSession) -> None:
    """Free the disk of shuffles whose results are stored: Spark does so once their objects are collected, by itself only rarely."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def score_texts(documents: DataFrame, held_out: str, buckets: int | None = None) -> DataFrame:
    """Log10 probabilities of all texts: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    `documents` has doc_id, text and the boolean column named by `held_out`; texts where it is true (null: false) are
    scored but not learned from. A text is its words, letters A-Z in lower case, and an end mark; a null text is only
    the end mark. `base_score` is the additive unigram model's, `score` this one's. Both treat all words that training
    texts lack as one. Each input row gives one row. `buckets` defaults to the number of shuffle partitions.
    """
    spark, kind = documents.sparkSession, dict(documents.dtypes)["doc_id"]
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = _PACKED.format(kind)
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    packed = texts.mapInArrow(_pack(buckets), schema)
    folder = storage.new_run_dir(spark, "text_probabilities")

    def stored(seated: DataFrame, number: int) -> DataFrame:
        """The state after some sweeps, from files; the one before goes."""
        seated.write.parquet(f"{folder}/{number}")
        if number:
            storage.delete_own(spark, f"{folder}/{number - 1}")
        return spark.read.schema(_DISHES).parquet(f"{folder}/{number}")

    dishes = stored(texts.mapInArrow(_pack_dishes(buckets), _DISHES).groupBy("bucket").applyInArrow(_count, _DISHES), 0)

    def totals() -> tuple[int, int, int, int]:
        """Customers, known words, tables and previous words of all buckets."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for x in map(_Bucket.read, _rows(batches)):
                yield pa.RecordBatch.from_pydict({"tokens": [int(x.counts.sum())], "words": [int((x.total > 0).sum())], "tables": [int(x.tables.sum())], "before": [len(x.before)]})

        sums = dishes.mapInArrow(add, "tokens long, words long, tables long, before long")
        return tuple(n or 0 for n in sums.agg(*(F.sum(name) for name in sums.columns)).first())

    def sweep(number: int, everywhere: int):
        def seat(own: pa.Table, sums: pa.Table) -> pa.Table:
            bucket = _Bucket.read(next(_rows(own.to_batches())))
            bucket.reseat(_received(sums)[1], everywhere, number)
            return bucket.row()

        return seat

    def attach(own: pa.Table, sums: pa.Table) -> pa.Table:
        for name, x in zip(("all_customers", "all_tables"), _received(sums)):
            own = own.append_column(name, [[_zip(x)]])
        return own

    fitted_type = _DISHES + ", everywhere long, all_customers binary, all_tables binary"
    tokens, known_words, everywhere, before = totals()
    parts = 1 + before // PART_SIZE
    for number in range(SWEEPS):
        dishes = stored(dishes.groupBy("bucket").cogroup(_restaurants(dishes, parts).groupBy("bucket")).applyInArrow(sweep(number, everywhere), _DISHES), number + 1)
        everywhere = totals()[2]
        _drop_old_shuffles(spark)
        if number >= BURN_IN:  # dishes with their restaurants and the number of all tables
            own = dishes.withColumn("everywhere", F.lit(everywhere).cast("long")).groupBy("bucket")
            seated = own.cogroup(_restaurants(dishes, parts).groupBy("bucket")).applyInArrow(attach, fitted_type)
            if number > BURN_IN:  # sweeps only change tables: the first one stored holds the rest for all
                seated = seated.withColumns({k: F.lit(None).cast("binary") for k in ("words", "before", "keys", "counts", "all_customers")})
            seated.write.parquet(f"{folder}/fitted/sweep={number}")
            _drop_old_shuffles(spark)
    storage.delete_own(spark, f"{folder}/{SWEEPS}")
    fitted = spark.read.schema(fitted_type).parquet(f"{folder}/fitted/*")

    def weights(row: dict[str, pa.Scalar]) -> dict[str, np.ndarray]:
        """One seating of a bucket as P(new table) per restaurant, P(word) in the parent, and what each dish adds."""
        bucket, everywhere = _Bucket.read(row), row["everywhere"].as_py()
        customers, tables = (_unzip(row[k], len(bucket.before), np.int64) for k in ("all_customers", "all_tables"))
        unknown = (ROOT_STRENGTH + ROOT_DISCOUNT * known_words) / (ROOT_STRENGTH + everywhere)
        return {
            "backoff": (STRENGTH + DISCOUNT * tables) / (STRENGTH + customers),
            "root": np.where(bucket.total > 0, bucket.root(everywhere), unknown),
            "dish": (bucket.counts - DISCOUNT * bucket.tables) / (STRENGTH + customers[bucket.context]),
        }

    def score(rows: pa.Table, seated: pa.Table) -> pa.Table:
        states = list(_rows(seated.to_batches()))
        whole = next(x for x in states if x["words"].is_valid)
        bucket, parts = _Bucket.read(whole), [weights(whole | {k: x for k, x in state.items() if x.is_valid}) for state in states]
        out = {name: [] for name in ("texts", "known", "base", "score")}
        for word, context, place in _tokens(rows, bucket.words, bucket.before):
            p = sum(x["backoff"][context] * x["root"][word] for x in parts) / len(parts)
            if len(bucket.keys):
                key = word * len(bucket.before) + context
                at = np.minimum(np.searchsorted(bucket.keys, key), len(bucket.keys) - 1)
                p = p + np.where(bucket.keys[at] == key, sum(x["dish"][at] for x in parts) / len(parts), 0)
            base = np.log10((bucket.total[word] + 0.5) / (tokens + 0.5 * (known_words + 1)))
            text, of = np.unique(place, return_inverse=True)
            for name, x in zip(out, (text, *(np.bincount(of, x, len(text)) for x in (bucket.total[word] > 0, base, np.log10(p))))):
                out[name].append(x)
        kinds = {"texts": pa.int32(), "known": pa.int32(), "base": pa.float64(), "score": pa.float32()}
        sums = {name: pa.array([x.astype(kinds[name].to_pandas_dtype()) for x in out[name]], pa.list_(kinds[name])) for name in out}
        return pa.table({"slice": rows["slice"]} | sums | {name: rows[name] for name in ("doc_ids", "held_out", "lengths")})

    def gather(rows: pa.Table) -> pa.Table:
        home = rows.filter(rows["doc_ids"].is_valid())
        flat = lambda name: rows[name].combine_chunks().flatten().to_numpy()
        text, n = flat("texts"), len(home["doc_ids"][0])
        sums = [np.bincount(text, flat(name), n) for name in ("known", "base", "score")]
        return pa.table({"doc_id": home["doc_ids"].combine_chunks().flatten(), "held_out": home["held_out"].combine_chunks().flatten(), "n_tokens": home["lengths"].combine_chunks().flatten().cast(pa.int64()), "n_known": sums[0].astype(np.int64), "train_tokens": np.full(n, tokens), "base_score": sums[1], "score": sums[2]})

    scored = packed.groupBy("bucket").cogroup(fitted.groupBy("bucket")).applyInArrow(score, f"slice long, texts array<int>, known array<int>, base array<double>, score array<float>, doc_ids array<{kind}>, held_out array<boolean>, lengths array<int>")
    return scored.groupBy("slice").applyInArrow(gather, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
