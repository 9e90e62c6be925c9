"""Spelling variants against a comparison of all pairs. All words are made up."""

import random

import pytest

from kpiloom.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=10):
    out = {}
    for w, n in counts.items():
        others = [v for v in counts if near(v, w)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        out[w] = (best if best and counts[best] >= ratio * n else None, n, len(others))
    def root(w):
        return root(out[w][0]) if out[w][0] else w
    return {w: (f, root(w), n, k, counts.get(f)) for w, (f, n, k) in out.items()}


def changed(rng, word):
    i, kind, letter = rng.randrange(len(word)), rng.randrange(3), rng.choice("abé")
    return word[:i] + (letter if kind else "") + word[i + (kind < 2) :]


def made_up_counts(seed, n):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(7, 12))) for _ in range(n)]
    for _ in range(2 * n):
        words.append(changed(rng, rng.choice(words)))
    words += ["a" * k for k in range(7, 15)] + ["a" * 300, "a" * 301, "b" + "a" * 299]
    return {w: rng.choice([2, 3, 20, 30, 300, 5000]) for w in words if len(w) >= 7}


def result(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


@pytest.mark.parametrize("block", [spelling.GROUP_BLOCK, 5])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "GROUP_BLOCK", block)
    monkeypatch.setattr(spelling, "INDEX", 50)
    counts = made_up_counts(5, 150)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    found = spelling.variants(spark, words)
    assert found.count() == len(counts)
    assert result(found) == expected(counts)


def test_words_of_texts(spark):
    texts = [None, "", " \n", "short", "Example EXAMPLE example", "exbmple, exbmple-", "Élevage élevage élevage2élevage", "example " * 20, "x" * 20_000 + " " + "x" * 20_000]
    docs = spark.createDataFrame([(1, t, "clash") for t in texts], "doc_id long, text string, word string")
    assert result(spelling.spelling_variants(spark, docs)) == {
        "example": (None, "example", 23, 1, None), "exbmple": ("example", "example", 2, 1, 23),
        "élevage": (None, "élevage", 3, 0, None), "x" * 20_000: (None, "x" * 20_000, 2, 0, None)}
    assert spelling.spelling_variants(spark, docs.limit(0)).collect() == []
