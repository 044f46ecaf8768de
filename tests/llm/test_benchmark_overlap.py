"""Benchmark passages in documents, against a plain search over small made-up rows."""

import hashlib
import random
import re

import pytest

from feedcheck.llm import benchmark_overlap, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def occurrences(text, items):
    """Hit words of a text and the items found in it."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item, n = words(item), min(10, len(words(item)))
        runs = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in runs:
                hit.update(range(i, i + n))
                found.add(item_id)
    return len(own), len(hit), sorted(str(x) for x in found if x is not None)


@pytest.fixture(scope="module")
def rows():
    """Made-up items and documents: whole, cut, overlapping and repeated passages, items of few words, odd texts."""
    rng = random.Random(11)
    new = lambda n: [rng.choice(["a", "of", "Größe", f"w{rng.randint(0, 60)}"]) for _ in range(n)]
    passages = [new(n) for n in (30, 40, 10, 9, 4, 1, 11)]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)] + [(7, " ".join(passages[0])), (10, ""), (11, None), (None, " ".join(passages[1])), (7, "!?")]
    texts = [" ".join(new(20) + p[a:b] + new(20)) for p in passages for a, b in ((0, 99), (3, 13), (3, 12))]
    texts += ["-".join(passages[0] + passages[1]).upper(), " ".join(passages[0][:15] * 3), "", None, "...", " ".join(new(3000)), texts[0]]
    return [(i // 2, t, "x") for i, t in enumerate(texts)], items


def test_hit_words_equal_a_plain_search(spark, rows):
    documents = spark.createDataFrame(rows[0], "doc_id long, text string, item_id string").repartition(5)
    benchmark = spark.createDataFrame(rows[1], "item_id long, text string")
    found = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in benchmark_overlap.find_benchmark_words(documents, benchmark).collect())
    assert found == sorted((i, *occurrences(t, rows[1])) for i, t, _ in rows[0])
    for no_documents, no_benchmark in ((documents.limit(0), benchmark), (documents, benchmark.limit(0))):
        assert all(r.n_hit == 0 and not r.item_ids for r in benchmark_overlap.find_benchmark_words(no_documents, no_benchmark).collect())


def test_job_reports_digests(spark, rows, out_dir):
    spark.createDataFrame(rows[0], "doc_id long, text string, lang string").write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame(rows[1], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    found = sorted(map(tuple, queries.contaminated_documents(spark, out_dir).collect()))
    want = [(i, *occurrences(t, rows[1])) for i, t, _ in rows[0]]
    assert found == sorted((i, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0) for i, n, hit, ids in want)
