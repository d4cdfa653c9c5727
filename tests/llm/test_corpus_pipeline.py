"""All stages of the corpus pipeline on small tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest
from leakwise.llm.queries import rated_documents
from tables import data_folder

CLASHES = ["n_shingles", "_copies", "text_hash", "_found", "Shard", "slot", "row", "copies", "own", "contamination", "text_key"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder with documents and one without, both with clashing columns."""
    good = [f"the river runs past house {i} and the people of street {i * 7} walk along it each day" for i in range(60)]
    bad = [f"zzz zzz {i} qqq qqq zzz" for i in range(40)]
    passage = "a question that only the test of reading has asked about seven blue whales"
    texts = good + bad + [good[0], f"{good[1]} {passage}", None, ""]
    rows = [(i, t, "ab"[i % 2], "en", *[f"{c}{i}" for c in CLASHES]) for i, t in enumerate(texts)]
    schema = "doc_id bigint, text string, source string, lang string, " + ", ".join(f"`{c}` string" for c in CLASHES)
    others = {
        "labels": ([(i, int(i < 60)) for i in range(100)], "doc_id bigint, quality int"),
        "benchmark": ([("q1", passage)], "item_id string, text string"),
    }
    full = data_folder(spark, tmp_path_factory.mktemp("full"), documents=(rows, schema), **others)
    return full, data_folder(spark, tmp_path_factory.mktemp("empty"), documents=([], schema), **others)


def test_pipeline_returns_texts_by_shard(spark, folders):
    got = corpus_pipeline.run(spark, folders[0])
    rows = got.collect()
    ids = {r["doc_id"] for r in rows}
    # No bad, repeated or contaminated text; the source of even ids weighs most and is taken whole.
    assert set(range(0, 60, 2)) < ids < set(range(60))
    assert all(r["text"].startswith("the river") and r["text_hash"] == f"text_hash{r['doc_id']}" for r in rows)
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)


def test_empty_documents_give_an_empty_corpus(spark, folders):
    assert corpus_pipeline.run(spark, folders[1]).count() == 0
    assert rated_documents(spark, folders[1]).count() == 0
