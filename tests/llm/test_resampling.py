"""Resampling towards a target against a plain version that sorts everything."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from leakwise.llm import queries
from leakwise.llm.resampling import kth_largest, resample, weighted_median
from tables import data_folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_resample(docs, target):
    """Every document's (id, features, weight, score, rank), all in memory."""
    words = [WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})) for _, t in docs]
    aims = [WORD.findall((t or "").lower()) for t in target]
    bucket = lambda w: crc32(w.encode()) % 10000
    s, t = (Counter(bucket(w) for x in lists for w in x) for lists in (words, aims))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000))))
    rows = []
    for (doc_id, _), own in zip(docs, words):
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(w)) for w in own)
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) // 10], 1):
        row[4] = rank
    return {tuple(r) for r in rows}


def test_documents_equal_a_plain_version(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = [f"w{i}é" for i in range(200)] + ["Éa", "X-y", "A1"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 19, 20, 21, 60]))) for _ in range(400)]
    docs = list(enumerate([*texts, None, "", "  ", "word " * 50_000]))
    target = [" ".join(rng.choices(vocabulary[:30], k=15)) for _ in range(20)] + [None]
    folder = data_folder(
        spark, tmp_path, documents=([(i, t, 1, 1) for i, t in docs], "doc_id bigint, text string, score int, rank int"),
        benchmark=([(str(i), t) for i, t in enumerate(target)], "item_id string, text string"),
    )
    got = queries.resampled_documents(spark, folder).select("doc_id", "n_features", "weight", "score", "rank")
    assert {tuple(r) for r in got.collect()} == plain_resample(docs, target)


def test_ties_repeats_and_empty_tables(spark):
    text, schema = "a b " * 10, "doc_id bigint, text string"
    docs = spark.createDataFrame([(7, text)] * 25 + [(None, text)] * 5 + [(8, None)], schema)
    found = resample(docs, docs.limit(0)).collect()
    assert len(found) == 31 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert resample(docs.limit(0), docs).count() == 0
    pairs = resample(docs, docs, longest_run=2, percent=100).filter("doc_id = 7").first()
    assert pairs["n_features"] == 39 and pairs["rank"]


def test_kth_largest_equals_sorting(spark):
    rng = random.Random(3)
    values = [rng.choice([5, 5, rng.randint(-50, 50), rng.randint(-(2**62), 2**62)]) for _ in range(500)]
    table = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(7).cache()
    for k in (1, 2, 77, 250, 499, 500):
        assert kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]
    assert weighted_median([(1, 5), (9, 4), (2, 1)]) == 1
