"""Each operator against a plain computation over small made-up rows, odd ones included."""

import collections
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedcheck.llm import language_model, near_vectors, packing, piece_coding, repeated_passages, secret_scan, similar_documents, url_filter, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, repeated words, empty and null ones."""
    rng = random.Random(3)
    new = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 400)) for _ in range(n))
    base, passage = new(120), new(50)
    edited = base.split(" ")
    edited[60] = "other"
    out = [base, base, " ".join(edited), base.upper(), new(30) + "\n" + passage, passage + "  " + new(40) + "\t", "La la " * 60, "one two", "ONE two", "", None, " \n\t", "é ü" * 40, "a▁b  " + "long" * 60]
    return [*out, *(new(rng.randint(1, 90)) for _ in range(20))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(4)


def test_similar_documents(documents, texts):
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()} for w in map(words, texts)]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.permutations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group[i] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.join_similar(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_repeated_passages(documents, texts):
    split, seen = [WORD.findall(t or "") for t in texts], {}
    for i, w in enumerate(split):
        for j in range(len(w) - 34):
            seen.setdefault(tuple(w[j : j + 35]), []).append((i, j))
    gone = {(i, j + k) for places in seen.values() if len(places) > 1 for i, j in places for k in range(35)}
    for row in repeated_passages.remove_repeats(documents).collect():
        kept = [w for k, w in enumerate(split[row.doc_id]) if (row.doc_id, k) not in gone]
        assert WORD.findall(row.kept_text or "") == kept and row.n_removed == row.n_words - len(kept)
        assert row.n_removed or row.kept_text == texts[row.doc_id]
    assert repeated_passages.remove_repeats(documents.limit(0)).count() == 0


def test_language_model(spark, documents, texts):
    scored = language_model.score_texts(documents.selectExpr("*", "doc_id % 5 = 1 as held_out"), "held_out", buckets=3).collect()
    assert len(scored) == len(texts) and all(r.score < 0 and r.n_tokens == len(words(texts[r.doc_id])) + 1 for r in scored)
    learned = collections.Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in [*words(t), None])
    total, known = sum(learned.values()), len(learned)
    for r in scored:
        own = [*words(texts[r.doc_id]), None]  # and the end
        assert (r.n_known, r.train_tokens) == (sum(w in learned for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((learned[w] + 0.5) / (total + 0.5 * (known + 1))) for w in own))
    copy = next(r for r in scored if r.doc_id == 1)  # held out, but learned from its copies
    assert copy.held_out and copy.n_known == copy.n_tokens and copy.score > copy.base_score


def test_language_model_keeps_previous_words_apart(spark):
    pair = "concat('a', id % 2000, ' b', id % 2000, ' ')"
    texts = spark.range(2_050).selectExpr("id as doc_id", f"repeat({pair}, 50) as text", "id >= 2000 as held_out")
    held_out = language_model.score_texts(texts, "held_out", buckets=4).where("held_out").collect()
    assert len(held_out) == 50 and all(r.score / r.n_tokens > -0.5 for r in held_out)  # each word tells the next


def test_language_model_with_more_buckets_than_words(spark):
    texts = spark.createDataFrame([(i, "one two", i == 0) for i in range(9)], "doc_id long, text string, held_out boolean").repartition(9)
    for rows in (texts, texts.where("held_out")):
        assert all(r.n_tokens == 3 and -9 < r.score <= 0 for r in language_model.score_texts(rows, "held_out", buckets=20).collect())


def test_packing(documents, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, joined = packing.Tokenizer.from_file(file), {}
    rows = packing.pack_documents(documents, file, end_id=1, longest=64).collect()
    for r in sorted(rows, key=lambda r: r.start):
        assert r.length & (r.length - 1) == 0 and r.length <= 64 and len(joined.get(r.doc_id, b"")) == 4 * r.start
        joined[r.doc_id] = joined.get(r.doc_id, b"") + r.tokens
    for i, text in enumerate(texts):
        assert np.frombuffer(joined[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_piece_coding(documents, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for row in piece_coding.decode_texts(piece_coding.encode_texts(documents, file), file).collect():
        assert row.decoded == (texts[row.doc_id] or "")
        assert all(row.piece_score >= other.score for other in row.others)
    with open(file, "rb") as model:
        pieces = piece_coding.PieceModel(model.read())

    def every(word):
        return [(0.0, ())] if not word else [(a + s, b + i) for end in range(1, len(word) + 1) for start, s, i in pieces._edges(word[:end], end) if not start for a, b in every(word[end:])]

    for word in (" garden", " ☃a", "  to"):
        best = sorted((s for s, _ in every(word)), reverse=True)[:4]
        assert [s for s, _ in pieces.segmentations(word, 4)] == pytest.approx(best)
        assert [pieces.encode(piece_coding.pa.array([word[1:]]), 4)[2][0], *(s for s, _ in pieces.encode(piece_coding.pa.array([word[1:]]), 4)[3][0])] == pytest.approx(best)
    score, ids = pieces.segmentations(" " + "ab" * 20_000, 2)[0]
    assert score == pytest.approx(pieces._forward(" " + "ab" * 20_000)[0][-1]) and len(ids) > 9_000
    samples = [" garden", " ☃a▁b", "   ", " Überraschung,", " x" + "1a" * 30]
    ids, lengths, scores, gaps = pieces.best_of(samples)  # many words at once, as one by one
    for word, part, score, gap in zip(samples, np.split(ids, np.cumsum(lengths)), scores, gaps):
        best, second, own = pieces._forward(word)
        assert part.tolist() == list(own) and score == best[-1] and gap == best[-1] - second


def test_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in np.round(rng.normal(size=(300, 8)) * 9)]
    vectors[40:60] = [[3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, float(x % 3)] for x in range(20)]  # near copies and copies
    rows = [(i, 1, v) for i, v in enumerate(vectors)] + [(900, 1, None), (901, 1, [0.0] * 8), (902, None, vectors[40]), (903, 1, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    found = {r.vec_id: r for r in near_vectors.link_vectors(frame).collect()}
    assert len(found) == 304 and all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903))
    assert sum(found[i].n_links for i in range(300)) >= 0.9 * links.sum() and all(found[i].n_links <= links[i] for i in range(300))
    assert found[59].component_id == 40
    longer = spark.createDataFrame([(1000, 1, vectors[0] + [0.0]), (1001, 1, vectors[0] + [0.0])], frame.schema)
    mixed = {r.vec_id: tuple(r) for r in near_vectors.link_vectors(frame.unionByName(longer)).collect()}
    assert mixed == {i: tuple(r) for i, r in found.items()} | {1000: (1000, 1, 1000, True), 1001: (1001, 1, 1000, False)}
    whole = spark.createDataFrame([(i, [int(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    home = lambda parts: sorted(whole.repartition(parts).select("vec_id", vector_search._home(16)).collect())
    assert home(1) == home(7)  # whatever the table's splits
    best = vector_search.top_inner_products(whole, whole.where("vec_id % 50 = 0"), 7).collect()
    for i in range(0, 300, 50):
        scores = sorted((-int(np.dot(vectors[i], v)), j) for j, v in enumerate(vectors) if j != i)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(best, key=lambda r: r["rank"]) if r.query_id == i] == scores


def test_secrets(spark):
    rng = random.Random(5)  # made-up credentials
    key = lambda n: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))
    names = [f"{a}_{b}_{c}" for a in ("order", "customer", "payment") for b in ("history", "address", "summary") for c in ("table", "column", "overview", "identifier")]
    rows = [(i, f"{rng.choice(names)} token={key(30)} {rng.choice(names)}") for i in range(800)]
    odd = [*((2000 + i, f"see {key(40)} now") for i in range(40)), (1001, None), (1002, "customer_history_overview"), (1003, "token=abc secret: 'abcdefg' " + "0f" * 12)]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string")
    model = secret_scan.fit(secret_scan.labelled_samples(spark.createDataFrame(rows, frame.schema)))
    found = {r.doc_id: r for r in secret_scan.find_secrets(frame, model).withColumn("clean", secret_scan.redact(secret_scan.F.col("text"), secret_scan.F.col("secrets"))).collect()}
    assert sum(found[2000 + i].clean == "see [secret] now" for i in range(40)) >= 32
    assert found[1001].clean is None and not found[1002].secrets
    assert [s.kind for s in found[1003].secrets] == ["assign", "hex"]


def test_secrets_of_every_alphabet(spark):
    rng = random.Random(8)  # made-up credentials
    known = [(i, "x" * 12 + f" {rng.getrandbits(160):040x} order_history_overview customer_address_table") for i in range(200)]
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    kinds = {"upper hex": digits + "ABCDEF", "base32": upper + "234567", "base62": upper + lower + digits, "base64": upper + lower + digits + "+/", "base64url": upper + lower + digits + "-_"}
    keys = [(k, "".join(rng.choices(kinds[k], k=40))) for k in kinds for _ in range(200)] + [("prefix", "ghp_" + "".join(rng.choices(kinds["base62"], k=36))) for _ in range(200)]
    names = ["customer_address_table_identifier", "InternationalAirportOverview", "docs/getting-started/installation-guide", "-" * 40, "Geschwindigkeitsbegrenzung"]
    frame = spark.createDataFrame([*(("name", x) for x in names), *keys], "doc_id string, text string")
    model = secret_scan.fit(secret_scan.labelled_samples(spark.createDataFrame(known, "doc_id long, text string")))
    found = collections.Counter(r.doc_id for r in secret_scan.find_secrets(frame, model).collect() if [s.kind for s in r.secrets] == ["random"])
    assert all(found[k] >= 190 for k in [*kinds, "prefix"]) and not found["name"], found


def test_secrets_without_known_ones(spark):
    rng = random.Random(9)  # made-up credentials
    rows = [(i, "see " + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40)) + " or customer_address_table") for i in range(20)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for learned in (frame, frame.where("doc_id = 0"), frame.limit(0)):
        found = secret_scan.find_secrets(frame, secret_scan.fit(secret_scan.labelled_samples(learned))).collect()
        assert sum([(s.kind, s.start, s.end) for s in r.secrets] == [("random", 4, 44)] for r in found) >= 18


def test_secret_samples_come_from_all_documents(spark):
    text = F.when(F.col("id") % 3_000 == 0, F.concat(F.lit("token="), F.sha1(F.col("id").cast("string")))).otherwise(F.concat(F.lit("ordinary_name_"), "id"))  # made-up credentials
    documents = spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    count = dict(secret_scan.labelled_samples(documents, 1_000).groupBy("label").count().collect())
    assert count[1] == 20 and 800 < count[0] < 1_200


def test_urls(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "bad.org", "/x/")]
    urls = ["http://A.Bad.org/x/1", "https://bad.org/y?q", "http://notbad.org/x/", "ftp://org", None, "no scheme", "http://e.com/p#f"]
    rows = url_filter.apply_rules(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string"), rules)
    found = [(r.host, r.path, r.rule) for r in sorted(url_filter.judge_urls(rows, url_filter.fit(rows)).collect())]
    assert found == [("a.bad.org", "/x/1", "bad.org/x/"), ("bad.org", "/y", "org/"), ("notbad.org", "/x/", "org/"), ("org", "", None), ("", "", None), ("", "", None), ("e.com", "/p", None)]


def test_ngrams_of_many_documents_name_no_groups_for_others(spark):
    """Counted over every document: the last one decides."""
    for n in (similar_documents.FREQUENT - 1, similar_documents.FREQUENT):
        nodes = spark.createDataFrame([(i, (i, i), [7, 1_000 + 2 * i, 1_001 + 2 * i]) for i in range(n)], "node long, row struct<doc_id:long,row_key:long>, first array<long>")
        keys = [r.keys for r in similar_documents._name_groups(nodes).collect()]
        assert len(keys) == n and all((7 in k) == (n < similar_documents.FREQUENT) and len(k) >= 2 for k in keys)


def test_nodes_that_share_many_keys_meet_in_few_groups(spark):
    """Each node lacks one of twelve keys, so that every key names almost the same large group."""
    keys = {i: {k for k in range(12) if k != i % 12} for i in range(similar_documents.LARGE + 100)}
    rows = [(k, i, i, (i, i)) for i, own in keys.items() for k in own] + [(50, 1, 1, (1, 1)), (50, 900, 900, (900, 900))]
    members = spark.createDataFrame(rows, "key long, node long, group long, row struct<doc_id:long,row_key:long>")
    left = [(r.key, r.node) for r in similar_documents._merge_large_groups(members).collect()]
    met = {i: {k for k, node in left if node == i} for i in [*keys, 900]}
    assert len(left) <= 3 * len(keys) and all(met[i] & met[j] for i in keys for j in keys) and met[1] & met[900]


def test_sets_of_one_side_are_not_compared():
    a, b = np.arange(100, dtype=np.uint64), np.arange(200, 300, dtype=np.uint64)
    sets, groups = [a, a[:90], a[:85], b, b[:90]], np.arange(5)
    ends, group = similar_documents.link_sets(sets, groups, 80)
    assert ends.tolist() == [0, 1, 2, 3, 4] and len(set(group[:3])) == len(set(group[3:])) == 1 and group[0] != group[3]
    assert similar_documents.link_sets(sets, groups, 80, np.array([0, 0, 1, 1, 1]))[0].tolist() == [0, 1, 2]
