import random

from feedcheck.llm import toxicity


def _rows(n, seed):
    """Made-up sentences; every fifth one carries invented insults with varying endings."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = [rng.choice(["river", "stone", "garden", "window", "bread", "letter", "cloud"]) + rng.choice(["", "s", "er"]) for _ in range(40)]
        if i % 5 == 0:
            for _ in range(6):
                words[rng.randrange(40)] = "zworgl" + rng.choice("abcdefgh") * 2
        rows.append((seed * 10_000 + i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = _rows(400, 1)
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    model = toxicity.fit(documents, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    new = _rows(100, 2)
    odd = [(-1, None, 0), (-2, "", 0), (None, "a", 0), (-3, " \t\n", 0)]
    scored = toxicity.score_documents(spark.createDataFrame([(i, t, 9.0) for i, t, _ in new + odd], "doc_id long, text string, toxicity double"), model).collect()
    by_id = {r.doc_id: r for r in scored}
    assert len(scored) == 104 and all(0 <= r.toxicity <= 1 for r in scored)
    assert sum(by_id[i].is_toxic == bool(y) for i, _, y in new) >= 97
    assert by_id[-1].toxicity == by_id[-2].toxicity == by_id[-3].toxicity and not by_id[-1].is_toxic


def test_without_labels_every_score_is_defined(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = toxicity.fit(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= toxicity.score_documents(documents, model).first().toxicity <= 1
    assert toxicity.score_documents(documents.limit(0), model).count() == 0
