"""Spelling variants against a comparison of all words, on words made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pitwall.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def counts() -> Counter:
    """Few syllables, so that grams repeat within and between words; every kind of edit; very long words."""
    rng = random.Random(2)
    words = {"".join(rng.choice(["an", "na", "tion", "é", "ß", "ers"]) for _ in range(rng.randint(2, 8))) for _ in range(150)}
    words |= {"abcdefg" * 900, "x" * 7, "x" * 8}
    for w in list(words):
        at = rng.randrange(len(w) + 1)
        words |= {w[:at] + w[at + 1:], w[:at] + rng.choice("anü") + w[at:], w[:at] + "q" + w[at + 1:]}
    return Counter({w: rng.choice([1, 2, 3, 30, 40, 500]) for w in sorted(words)})


def test_variants_match_a_comparison_of_all_words(spark, counts):
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in known if one_edit_apart(w, v)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        if best and known[best] >= 10 * known[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    rows = [(w, i) for w, n in counts.items() for i in range(n)] + [(None, 0)] * 3
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
           for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int").repartition(4)).collect()}
    assert got == {w: (form.get(w), root(w), known[w], len(near[w]), known.get(form.get(w))) for w in known}
    assert any(form.get(form.get(w)) for w in known), "no chain of forms was tested"


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Señor-GARANTÍA garantÍa x1234567 abcdefg", "w"), (2, None, "w"), (3, "", "w"), (4, "ab " * 500_000 + "Zwölfter", "w")],
                                 "doc_id long, text string, word string")
    assert sorted(map(tuple, spelling.text_words(docs).collect())) == [(1, "abcdefg"), (1, "garantÍa"), (1, "garantÍa"), (4, "zwölfter")]
    assert spelling.spelling_variants(spelling.text_words(docs.where("doc_id = 2"))).count() == 0


def test_one_edit_always_leaves_a_key_shared():
    """Every pair of words one edit apart has a key in common, whatever grams are common."""
    rng = random.Random(4)
    for _ in range(4000):
        a = "".join(rng.choice("ab") for _ in range(rng.randint(7, 16)))
        at = rng.randrange(len(a))
        b = rng.choice([a[:at] + a[at + 1:], a[:at] + rng.choice("abc") + a[at:], a[:at] + "c" + a[at + 1:]])
        if min(len(a), len(b)) < 7:
            continue
        pool = {w[i:i + n] for w in (a, b) for n in range(2, 7) for i in range(len(w) - n + 1)}
        common = {g: rng.randint(1, 5) for g in pool if rng.random() < 0.6}
        m = min(len(a), len(b))
        assert set(spelling.index_keys(a, m, common)) & set(spelling.index_keys(b, m, common)), (a, b)
