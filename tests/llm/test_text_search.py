"""Ranked search against a plain computation over small made-up rows."""

import collections
import math
import random
import re

from feedcheck.llm import text_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(documents, query, k):
    counts = [(i, collections.Counter(terms(t))) for i, t in documents if terms(t)]
    n_all, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = collections.Counter(t for _, c in counts for t in c)
    scores = []
    for i, c in counts:
        m = 100 - 25 + 25 * sum(c.values()) * n_all // length
        score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(query) if t in c)
        scores.append((-score, i))
    return [(i, -s) for s, i in sorted(scores)[:k] if s < 0]


def test_scores_equal_a_plain_computation(spark, monkeypatch):
    rng = random.Random(6)
    word = lambda: rng.choice(["The", "an", "größer", "x1"]) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.7)) % 400}"
    documents = [(i, " ".join(word() for _ in range(rng.randint(1, 60)))) for i in range(1500)]
    documents += [(2000, None), (2001, ""), (2002, "?!"), (2003, documents[5][1]), (2004, documents[5][1].upper()), (2005, "the " * 5000 + "w7")]
    queries = [(i, " ".join(word() for _ in range(rng.randint(1, 25)))) for i in range(12)] + [(20, documents[5][1]), (21, "unheard-of"), (22, None), (23, ""), (20, documents[5][1]), (24, "w7 " * 9)]
    monkeypatch.setattr(text_search, "CELLS", 4_000)  # several parts in each shard
    frame = lambda rows, name: spark.createDataFrame([(i, t, 1) for i, t in rows], f"{name} long, text string, n int").repartition(3)
    for k in (3, 20):
        found = collections.defaultdict(list)
        for r in sorted(text_search.top_documents(frame(documents, "doc_id"), frame(queries, "query_id"), k).collect(), key=lambda r: (r.query_id, r["rank"])):
            found[r.query_id].append((r.doc_id, r.score))
        assert found == {i: ranked(documents, q, k) for i, q in queries if ranked(documents, q, k)}
    assert text_search.top_documents(frame(documents, "doc_id").limit(0), frame(queries, "query_id")).count() == 0
    assert text_search.top_documents(frame(documents, "doc_id"), frame(queries, "query_id").limit(0)).count() == 0
