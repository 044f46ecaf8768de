"""Aligned tokens against a plain computation with both tokenizers, and joined fragments in any order."""

import hashlib
import os
import random
from collections import Counter
from functools import reduce
from itertools import accumulate

import pytest

from feedcheck.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def aligner():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        return token_alignment.Aligner(a.read(), b.read())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with runs of white space, signs, several scripts, special strings, and none at all."""
    rng = random.Random(2)
    parts = ["garden", "Überraschung,", " ", "\n", "\t", " ", "x=1.5", "日本語、", "東京 ", "　", "don't", "<|endoftext|>", "<s>", "1234567", " ", "é", "🙂🙂", "\x00", "--", "  ", "a"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    return [*texts, "", None, " ", "   ", "a▁b and", "word " * 300, " lead", "ab" * 900, "\n x", "one two", "one two", "é" * 700 + " end"]


def plain(aligner, texts):
    """Figures of all texts from the tokens of each as a whole."""
    out, pairs = [], Counter()
    for text in texts:
        ids = text and aligner.encode_one(" " + text)
        if not ids:
            out.append(None)
            continue
        ends = [list(accumulate(sizes[own].tolist())) for sizes, own in zip((aligner.sizes_a, aligner.sizes_b), ids)]
        ids = [x.tolist() for x in ids]
        starts = [[0, *x[:-1]] for x in ends]
        links = [(a, b) for i, a in enumerate(ids[0]) for j, b in enumerate(ids[1]) if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
        borders = [0, *sorted(set(ends[0]) & set(ends[1]))]
        inside = lambda k, low, high: ",".join(str(x) for x, end in zip(ids[k], ends[k]) if low < end <= high)
        groups = [f"{inside(0, *x)}|{inside(1, *x)}" for x in zip(borders, borders[1:])]
        pairs.update(links)
        out.append((len(ids[0]), len(ids[1]), groups, links))
    best = {}
    for (_, b), n in pairs.items():
        best[b] = max(best.get(b, 0), n)
    return [(0,) * 6 + ("",) if x is None else (x[0], x[1], len(x[2]), len(x[3]), sum(pairs[p] == best[p[1]] for p in x[3]), sum(pairs[p] for p in x[3]), hashlib.sha256(";".join(x[2]).encode()).hexdigest()) for x in out]


@pytest.mark.parametrize("range_bytes", [1 << 16, 40])
def test_figures_equal_a_plain_computation(spark, aligner, texts, range_bytes):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, document string").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(documents, *FILES, range_bytes).collect()}
    assert found == dict(enumerate(plain(aligner, texts)))
    assert token_alignment.align_tokens(documents.limit(0), *FILES).count() == 0


def test_fragments_join_in_any_order(aligner, texts):
    rng = random.Random(4)
    for text in filter(None, texts):
        whole = aligner.encode_one(" " + text)
        if whole:
            parts = [aligner.fragment(*aligner.encode_one(x), *borders) for x, *borders in token_alignment.byte_ranges(text, 9)]
            want = aligner.join(token_alignment.START, reduce(aligner.join, parts))
            once = aligner.resolve(*whole)
            assert (want.groups, want.links) == (once.groups, Counter(once.links.tolist()))
            while len(parts) > 1:
                i = rng.randrange(len(parts) - 1)
                parts[i : i + 2] = [aligner.join(*parts[i : i + 2])]
            joined = aligner.join(token_alignment.START, parts[0])
            assert (joined.groups, joined.links, joined.n_a, joined.n_b) == (want.groups, want.links, len(whole[0]), len(whole[1]))
