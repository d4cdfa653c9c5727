"""Spelling variants against every word held against every other."""

from __future__ import annotations

import random

import numpy as np
from leakwise.llm.spelling import count_words, letter_matrix, near_pairs, one_edit_apart, spelling_variants

RESULT = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict) -> set:
    """(word, form, root, n, n_near, form_n) by comparing all words."""
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def random_words(n: int) -> dict:
    rng = random.Random(6)
    letters = "aabcdeé÷"
    words = {"".join(rng.choice(letters) for _ in range(rng.choice([5, 5, 5, 6, 7, 12]))) for _ in range(n)}
    return {w: rng.choice([3, 3, 4, 7, 20, 90, 1000]) for w in words} | {"a" * 3000: 9, "a" * 3001: 3, "a" * 2999: 40}


def test_variants_equal_brute_force(spark):
    counts = random_words(2500)
    words = spark.createDataFrame([*((w, n, "clash") for w, n in counts.items()), (None, 5, "")], "word string, n bigint, near string")
    for options in ({}, {"sample_words": 300, "cell_words": 40}):
        got = spelling_variants(words, **options)
        assert got.columns == RESULT
        assert {tuple(r) for r in got.collect()} == plain_variants(counts)
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = [None, "", "Hello hello,HELLO; ÉCOLE école", "École x abcde1abcde abcd", "z" * 100_000 + " abcde"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r["word"]: r["n"] for r in count_words(docs, least_count=1).collect()}
    assert got == {"hello": 3, "École": 2, "école": 1, "abcde": 3, "z" * 100_000: 1}
    assert {r["word"] for r in count_words(docs).collect()} == {"hello", "abcde"}


def test_letters_are_compared_in_order():
    a = letter_matrix(["abcd", "abcd", "aabb"])
    assert one_edit_apart(a, letter_matrix(["abcx", "abdc", "aabb"])).tolist() == [True, False, False]
    assert one_edit_apart(a, letter_matrix(["abd", "bad", "abb"])).tolist() == [True, False, True]
    assert all(np.array_equal(x, []) for x in near_pairs([], ["a"]))
