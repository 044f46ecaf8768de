"""Letter models against probabilities computed one by one."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedcheck.llm.letter_models import DISCOUNT, LETTERS, LetterModels, Spelling, folding

HOW = Spelling(*folding(LETTERS, fold_case=True), order=4)


def model(keys, ordinary, marked):
    return LetterModels(pa.table({"key": keys, "ordinary": ordinary, "marked": marked}), HOW)


def slow_odds(counts, text):
    """`counts`: occurrences per class of each sequence of four symbols."""
    symbols = [0, 0, 0, *(LETTERS.index(c) + 1 for c in text), 0]

    def smoothed(seen, sequence, backoff):
        own = [n for other, n in seen.items() if other[:-1] == sequence[:-1]]
        if not sum(own):
            return backoff
        kept = [max(n - DISCOUNT, 0) for n in own]
        return max(seen[sequence] - DISCOUNT, 0) / sum(own) + (1 - sum(kept) / sum(own)) * backoff

    out = 0
    for i in range(3, len(symbols)):
        last, p = tuple(symbols[i - 3:i + 1]), []
        after = [Counter(x[1:] for x in {y[-k - 1:] for y in counts[0]}) for k in (1, 2)]
        shared = smoothed(after[1], last[-2:], smoothed(after[0], last[-1:], 1 / HOW.size)) if last[-2:] in after[1] else 1 / HOW.size**2
        for seen in counts:
            shorter = Counter()
            for x, n in seen.items():
                shorter[x[1:]] += n
            p.append(smoothed(seen, last, smoothed(shorter, last[1:], shared)))
        out += np.log(p[1]) - np.log(p[0])
    return out


def test_odds_equal_those_computed_one_by_one():
    counts = [Counter(), Counter()]
    for y, words in enumerate((["hello", "help", "held", "shell"], ["yell", "hell", "hello", "jelly"])):
        for word in words:
            symbols = [0, 0, 0, *(LETTERS.index(c) + 1 for c in word), 0]
            counts[y].update(tuple(symbols[i:i + 4]) for i in range(len(symbols) - 3))
    for seen in counts:
        seen.update(dict.fromkeys(counts[0] | counts[1], 0))
    number = {x: sum(s * HOW.size ** (3 - i) for i, s in enumerate(x)) for x in counts[0]}
    keys = sorted(number, key=number.get)
    letters = model([number[x] for x in keys], *([seen[x] for x in keys] for seen in counts))
    for text in ("hello", "jelly", "shelf", "zebra", "h"):
        assert letters.text_odds(pa.array([text]))[0] == pytest.approx(slow_odds(counts, text))


def test_no_sequence_is_lost_among_a_million():
    keys = np.unique(np.random.default_rng(1).integers(0, HOW.size**4 // HOW.size, 700_000)) * HOW.size + 1
    marked = np.arange(len(keys)) % 2 * 5
    table = model(keys, 5 - marked, marked).levels[1][1]
    assert (table.find(keys).argmax(1) == marked // 5).all() and not table.find(keys + 1).any()


def test_models_without_samples_are_neutral():
    assert model(*(pa.array([], pa.int64()) for _ in range(3))).text_odds(pa.array(["any text", "", None])).tolist() == [0, 0, 0]
