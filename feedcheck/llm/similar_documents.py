"""Joining documents with similar word n-grams, verified exactly, through signature trees.

Two similar sets share an element among their first few in a common random order, so documents meet in the groups these
elements name. Frequent n-grams, such as those of licence texts, name groups only for documents that mostly consist of
them; all others meet by their remaining n-grams. In a group, a signature tree holds bitmaps and sizes: a leaf for each set, above it the union of its children's bitmaps and their size range. Pairs of nodes are descended
together as long as their largest possible overlap allows a link, and the remaining pairs are compared in full.
Documents already linked through others aren't compared again, so a group of copies costs little more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedcheck.llm.words import Words, find_words, hash_runs, hash_words, mix, slices
from feedcheck.operators.graph import connected_components

KEYS = 20  # first elements of either kind; a pair at a limit of 0.8 is missed with a chance of 0.2 ** 20 to 0.4 ** 20
MOSTLY = 0.5  # share of frequent n-grams from which they name groups as well
REACH = 3 * KEYS  # first elements among which a document's group names are chosen
FREQUENT = 256  # different documents with an n-gram among these elements that make it frequent, in a corpus of any size
PART_DOCUMENTS = 1_024  # larger groups are compared part by part
LARGE = 256  # documents from which a group is compared within others that hold the same documents
MOST_HOMES = 16  # groups that take in the documents of another one, at most
AT_ONCE = 64
BITS = 2_048
FILTER_BITS = 1 << 22
FANOUT = 8


def gram_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram, an empty one has none."""
    words: Words = find_words(texts)
    hashes, out = hash_words(words, lower=True), []
    runs = hash_runs(hashes, length)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        out.append(np.unique(runs[a : b - length + 1]) if b - a >= length else mix(hash_runs(hashes[a:b], b - a) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64))
    return out


class SignatureTree:
    """Bitmaps and sizes of sets, leaves first; each level above joins FANOUT neighbours."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        bits = np.zeros((len(sets), BITS), bool)
        for row, x in zip(bits, sets):
            row[(x >> np.uint64(20)).astype(np.int64) % BITS] = True
        size = np.array([len(x) for x in sets])
        self.levels = [(np.packbits(bits, 1).view(np.uint64), size, size, size - bits.sum(1))]
        while len(self.levels[-1][0]) > 1:
            bitmap, least, most, hidden = self.levels[-1]
            at = np.arange(0, len(bitmap), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bitmap, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at), np.maximum.reduceat(hidden, at)))

    def pairs(self, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of leaves i < j whose bitmaps and sizes allow that similarity."""
        a = b = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            bitmap, least, most, hidden = self.levels[depth]
            keep = []
            for i in range(0, len(a), 1 << 16):
                x, y = a[i : i + (1 << 16)], b[i : i + (1 << 16)]
                shared = np.bitwise_count(bitmap[x] & bitmap[y]).sum(1) + np.minimum(hidden[x], hidden[y])  # elements that share a bit are hidden
                overlap = np.minimum(shared, np.minimum(most[x], most[y]))
                keep.append(overlap * (1 + similarity) >= similarity * (least[x] + least[y]) - 1e-9)
            keep = np.concatenate(keep)
            a, b = a[keep], b[keep]
            if depth:
                below, step = len(self.levels[depth - 1][0]), np.arange(FANOUT)
                a, b = (x.ravel() for x in np.broadcast_arrays(a[:, None, None] * FANOUT + step[:, None], b[:, None, None] * FANOUT + step))
                inside = (a <= b) & (a < below) & (b < below)
                a, b = a[inside], b[inside]
        return a[a < b], b[a < b]


def link_sets(sets: list[np.ndarray], groups: np.ndarray, percent: int, sides: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sets through which groups were joined, and the joined group of pairs already in one group are skipped.

    With `sides`, only sets of different sides are compared.
    """
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][:1].tolist()))
    _, group = np.unique(groups, return_inverse=True)
    first, second = SignatureTree([sets[i] for i in order]).pairs(percent / 100)
    first, second = (np.array(order)[x] for x in (first, second))
    apart = group[first] != group[second]
    if sides is not None:
        apart &= sides[first] != sides[second]
    first, second, joined = first[apart], second[apart], set()
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    size, start, used = np.array(list(map(len, sets))), np.zeros(len(sets), np.int64), np.unique([first, second])
    start[used] = np.cumsum(size[used]) - size[used]
    different, grams = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True)  # n-grams as numbers from 0
    marked = np.zeros(len(different), bool)
    begin = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
    for a, b in zip(begin, [*begin[1:], len(first)]):
        i, others = first[a], second[a:b]
        own = grams[start[i] : start[i] + size[i]]
        marked[own] = True
        while len(others := others[group[others] != group[i]]):
            some, others = others[:AT_ONCE], others[AT_ONCE:]
            n = size[some]
            at = np.cumsum(n) - n
            both = np.add.reduceat(marked[grams[np.repeat(start[some] - at, n) + np.arange(n.sum())]], at, dtype=np.int64)
            for j in some[100 * both >= percent * (size[i] + n - both)].tolist():
                if group[i] != group[j]:
                    joined |= {int(i), j}
                    group[group == group[j]] = group[i]
        marked[own] = False
    ends = np.array(sorted(joined), np.int64)
    return ends, group[ends]


def _name_groups(nodes: DataFrame) -> DataFrame:
    """`nodes` with `keys`, the n-grams that name a set's groups, in place of `first`; frequent ones are counted over all sets."""
    counts = nodes.select(F.explode("first").alias("gram")).groupBy("gram").count().where(F.col("count") >= FREQUENT)
    frequent = nodes.sparkSession.sparkContext.broadcast(np.sort(counts.select("gram").toArrow()["gram"].to_numpy()))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequent.value
        for batch in batches:
            first, keys = batch.column("first"), []
            grams, ends = first.flatten().to_numpy(), np.cumsum(first.value_lengths().to_numpy())
            late = often[np.minimum(np.searchsorted(often, grams), len(often) - 1)] == grams if len(often) else np.zeros(len(grams), bool)
            for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
                x, common = grams[a:b], late[a:b]
                keys.append(np.concatenate([x[common][:KEYS] if common.sum() >= MOSTLY * len(x) else x[:0], x[~common][:KEYS]]))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("row"), pa.array(keys, pa.list_(pa.int64()))], ["node", "row", "keys"])

    kinds = dict(nodes.dtypes)
    return nodes.select("node", "row", "first").mapInArrow(choose, f"node long, row {kinds['row']}, keys array<long>")


def _merge_large_groups(members: DataFrame) -> DataFrame:
    """(key, node, group, row) rows in which any two nodes that shared a key still do, but mostly in one large group only.

    Near copies share most of their keys, so that each key names almost the same group. The largest group of a node is
    its home. The nodes of a large group go to the homes found in it instead, each to its own and to larger ones: of two
    nodes, the one with the smaller home joins the other there.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("a"), F.max("group").alias("b"))
    sizes = sizes.where((F.col("a") != F.col("b")) & (F.col("n") > LARGE)).select("key", F.struct("n", "key").alias("size")).checkpoint()
    if sizes.isEmpty():
        return members
    large = members.join(sizes, "key")
    large = large.join(large.groupBy("node").agg(F.max("size").alias("home")), "node").checkpoint()
    homes = large.groupBy("key").agg(F.collect_set("home").alias("homes"))
    homes = homes.select("key", F.when(F.size("homes") <= MOST_HOMES, F.col("homes")).alias("homes"))
    goes_to = F.when(F.col("homes").isNull(), F.array("key")).otherwise(F.filter("homes", lambda x: x >= F.col("home")).getField("key"))
    moved = large.join(homes, "key").select("node", "row", "group", F.explode(goes_to).alias("key")).dropDuplicates(["node", "key"])
    return members.join(sizes, "key", "left_anti").unionByName(moved)


def _needed(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts whose row may be in `rows`: a filter of fixed size that spares shuffling most others."""
    place = F.pmod(F.xxhash64("row"), F.lit(FILTER_BITS)).alias("place")
    bits = np.zeros(FILTER_BITS, bool)
    bits[rows.select(place).distinct().toArrow()["place"].to_numpy()] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(bits))

    @F.pandas_udf("boolean")
    def listed(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (7 - (at & 7))) & 1 == 1)

    return texts.where(listed(place))


def join_similar(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of similar documents: doc_id, n_shingles, component_id, row_key, group for each row of `documents`.

    Two documents link when 100 * intersection >= percent * union of their sets of `length`-word n-grams, letters A-Z
    taken in lower case. `component_id` is the smallest doc_id reachable over links. A text with fewer words is one
    n-gram; a null text or one without words links with nothing and is its own component. Equal sets are joined once.
    Where different texts share a doc_id, `row_key` (xxhash64 of the text) tells them apart; `group` names the component
    whatever the ids, and is null for texts without words.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("row_key"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = gram_sets(batch.column("text"), length)
            first = [x[:REACH].view(np.int64) for x in sets]
            node = mix(np.array([x.sum(dtype=np.uint64) + np.uint64(len(x)) for x in map(mix, sets)], np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"), "node": node, "n_shingles": np.array(list(map(len, sets)), np.int64), "first": pa.array(first, pa.list_(pa.int64()))})

    described = documents.mapInArrow(describe, f"doc_id {dict(documents.dtypes)['doc_id']}, row_key long, node long, n_shingles long, first array<long>").checkpoint()
    nodes = described.where("n_shingles > 0").groupBy("node").agg(F.min(F.struct("doc_id", "row_key")).alias("row"), F.first("first").alias("first")).checkpoint()
    nodes = _name_groups(nodes).withColumn("group", F.col("node")).checkpoint()
    links = None
    texts = documents.select(F.struct("doc_id", "row_key").alias("row"), "text")  # one text stands for all equal ones
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(rows: pa.Table) -> pa.Table:
        found, keys = [], rows.select(["key", "part", "other"]).to_pandas()
        for (_, one, other), index in keys.groupby(["key", "part", "other"]).indices.items():
            part = rows.take(pa.array(index))
            node, at = np.unique(part["node"].to_numpy(), return_index=True)
            if len(node) > 1:
                own = part.take(pa.array(at))
                ends, group = link_sets(gram_sets(own["text"], length), own["group"].to_numpy(), percent, own["side"].to_numpy() if one != other else None)
                _, first, of = np.unique(group, return_index=True, return_inverse=True)  # node is sorted: the first is the smallest
                found += zip(node[ends[first[of]]].tolist(), node[ends].tolist())
        src, dst = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"src": src, "dst": dst})

    def meet(members: DataFrame, crossing: bool) -> tuple[DataFrame, bool]:
        """Links within the groups of (key, node, group, row) rows; whether some group was compared in parts only.

        Similar documents share many keys, which name the same group again and again: one key of each group will do.
        """
        sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"), F.min("group").alias("a"), F.max("group").alias("b")).where("a <> b")
        sizes = sizes.groupBy("n", "who").agg(F.min("key").alias("key")).select("key", F.ceil(F.col("n") / PART_DOCUMENTS).cast("int").alias("parts")).checkpoint()
        split = not sizes.where("parts > 1").isEmpty()
        placed = members.join(sizes, "key").withColumn("part", F.pmod(F.hash("node", F.lit(7)), "parts")).withColumns({"other": F.col("part"), "side": F.col("part")})
        if crossing and split:  # every two parts of a group meet as well
            each = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
            placed = placed.withColumn("with", each).withColumn("other", F.greatest("part", "with")).withColumn("part", F.least("part", "with"))
        placed = placed.select("row", "key", "part", "other", "side", "node", "group").checkpoint()
        found = _needed(texts, placed).join(placed, texts["row"].eqNullSafe(placed["row"])).withColumn("bucket", F.pmod(F.hash("key", "part", "other"), F.lit(buckets)))
        found = found.select("bucket", "text", "key", "part", "other", "side", "node", "group").repartition(buckets, "bucket")  # little text can be much work
        return found.groupBy("bucket").applyInArrow(compare, "src long, dst long").checkpoint(), split

    def regroup(links: DataFrame) -> DataFrame:
        joined = connected_components(links).toDF("node", "joined")
        return nodes.drop("group").join(joined, "node", "left").withColumn("group", F.coalesce("joined", "node")).drop("joined").checkpoint()

    more = True
    while more:  # by the first element only: most links; of a group compared in parts, one document each goes on
        first = nodes.withColumn("key", F.col("keys")[0]).groupBy("key", "group").agg(F.min(F.struct("node", "row")).alias("x")).select("key", "group", "x.*")
        found, split = meet(first, crossing=False)
        links = found if links is None else links.unionByName(found)
        more = split and not found.isEmpty()
        nodes = regroup(links)
    every = nodes.select("node", "row", "group", F.explode("keys").alias("key"))
    nodes = regroup(links.unionByName(meet(_merge_large_groups(every), crossing=True)[0]))
    labelled = described.join(nodes.select("node", "group"), "node", "left")
    smallest = labelled.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row_key", "group")
