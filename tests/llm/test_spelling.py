"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pricelens.llm import spelling


def one_change(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(words, min_length, min_count, ratio=2):
    n = {w: c for w, c in Counter(words).items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_change(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


@pytest.mark.parametrize(("min_length", "min_count"), [(5, 3), (1, 1)])
def test_variants_match_all_pairs(spark, min_length, min_count):
    rng = random.Random(7)
    base = ["".join(rng.choice("aabeinrstéÿ") for _ in range(rng.randrange(1, 11))) for _ in range(60)]
    texts = []
    for i in range(900):
        word = list(base[min(rng.randrange(60), rng.randrange(60))])
        for _ in range(rng.choice((0, 0, 0, 1, 1, 2))):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choice(("", "a", "é", "st"))
        texts.append((i, rng.choice((" ", "-", "1")).join(["".join(word).upper() if i % 9 == 0 else "".join(word), base[i % 7]])))
    texts += [(None, "NULL ids count too"), (5, None), (6, ""), (7, "ÉÈ × école ÉCOLE aaaaaaaa aaaaaaa aaaaaaa aaaaaa"), texts[0]]
    texts.append((8, "letters " * 16 + "leters " * 8 + "leterz " * 3))  # a chain of forms
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = spelling.variants(spelling.words_of(docs), min_length, min_count).collect()
    expected = plain_variants(words, min_length, min_count)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert ("leterz", 3, 1, "leters", 8, "letters") in expected


def test_no_words(spark):
    none = spark.createDataFrame([(1, None), (2, "123")], "doc_id long, text string")
    assert spelling.variants(spelling.words_of(none)).count() == 0
