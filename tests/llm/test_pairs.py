"""Duplicate search: documents by shingles and vectors by cosine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from leakwise.llm.components import connected_components
from leakwise.llm.embedding_dedup import near_vectors
from leakwise.llm.near_dedup import exact_shingles, near_duplicates
from leakwise.llm.setsketch import may_reach, sketch
from leakwise.llm.wordhash import shingle_set, word_hashes
from leakwise.llm.worktables import WorkTables

DOCS = "doc_id bigint, text string, component_id string"


def closed(n: int, linked) -> list[int]:
    """Smallest member of each item's component, by brute force."""
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_word_hashes_split_like_plain_text():
    texts = [None, b"", b" A b\na\t", "é É".encode(), b"x" * 3000]
    hashes = list(word_hashes(pa.array(texts, pa.binary())))
    assert [len(h) for h in hashes] == [0, 0, 3, 2, 1]
    assert hashes[2][0] == hashes[2][2] != hashes[2][1]
    assert len(shingle_set(hashes[2], 2)) == 2 and len(shingle_set(hashes[2][:1], 2)) == 1


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2**63, 1500).astype(np.uint64)
    a, b, far = sketch(x[:1000], 192), sketch(x[50:1050], 192), sketch(x[500:], 192)
    assert (np.maximum(a, far) == sketch(x, 192)).all()
    size = np.array([1000.0])
    assert may_reach(a[None], b[None], size, size, 0.8).all()
    assert not may_reach(a[None], far[None], size, size, 0.8).any()
    assert not may_reach(a[None], a[None], size, size * 0.7, 0.8).any()


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(10, 30)]
    edges = spark.createDataFrame(path + [(1, x) for x in range(40, 60)] + [(7, 7)], "a bigint, b bigint")
    found = dict(connected_components(WorkTables(spark, "test"), edges, "graph").collect())
    assert found == {**{i: 10 for i in range(10, 31)}, **{i: 1 for i in [1, *range(40, 60)]}}


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for base in range(12):
        words = [f"w{base}x{i}" for i in range(60)]
        for _ in range(6):
            copy = list(words)
            for at in rng.integers(0, 60, rng.integers(0, 7)):
                copy[at] = f"v{rng.integers(1000)}"
            rows.append(" ".join(copy))
    rows += [rows[0], rows[0].upper(), "one", "one", "two", "", "  ", None]
    sets = [exact_shingles((t or "").encode(), 2) for t in rows]
    want = closed(len(rows), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)], DOCS)
    got = {r["doc_id"]: r for r in near_duplicates(df, shingle_words=2).collect()}
    assert [got[i]["component_id"] for i in range(len(rows))] == want
    assert [got[i]["n_shingles"] for i in range(len(rows))] == [len(s) for s in sets]
    assert sum(r["chosen"] for r in got.values()) == len(set(want))


def test_near_duplicates_without_rows_or_ids(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = spark.createDataFrame([(None, "a b c", ""), (4, "a b c", ""), (4, "a b c", "")], DOCS)
    assert {r["component_id"] for r in near_duplicates(rows).collect()} == {4}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((40, 16))
    x = np.repeat(centres, 8, axis=0) + 0.2 * rng.standard_normal((320, 16))
    vectors = [[float(v) for v in row] for row in x.astype(np.float32)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, [float("nan")] + [1.0] * 15, None, [], [1.0, None], [1.0]]
    usable = [v for v in vectors[:322]]
    unit = np.array(usable) / np.linalg.norm(usable, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")
    got = {r["vec_id"]: r for r in near_vectors(df, miss=1e-5).collect()}
    assert [got[i]["n_links"] for i in range(len(vectors))] == [int(r.sum()) - 1 for r in near] + [0] * 6
    want = closed(322, lambda i, j: near[i, j]) + list(range(322, 328))
    assert [got[i]["component_id"] for i in range(len(vectors))] == want
    assert near_vectors(df.limit(0)).count() == 0
