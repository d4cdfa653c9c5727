"""Mixing, sharding and page archives."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from collections import Counter, defaultdict

from corpus_pipeline import keep_one_of_near_duplicates
from leakwise.llm import warc
from leakwise.llm.mixing import mix_sources, source_targets
from leakwise.llm.sharding import cut_links, shard_documents
from leakwise.llm.worktables import WorkTables


def test_targets_refill_until_none_is_above_its_cap(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 890, 1.0), ("d", 0, 5.0)], "source string, source_size bigint, weight double")
    got = {r["source"]: r["target"] for r in source_targets(sources).collect()}
    assert got == {"a": 30.0, "b": 300.0, "c": 670.0, "d": 0.0}


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), ["a", "b", None][min(2, i % 7)], "clash") for i in range(900)]
    rows += [(0, None, "a", ""), (0, None, "a", ""), (901, "", "z", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
    got = mix_sources(docs).collect()
    taken, target = Counter(), {}
    for r in got:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert len(got) == len(rows)
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_groups_together(spark):
    texts = [f"text {i}" for i in range(300)] + ["same"] * 90 + [f"pair {i // 2}" for i in range(60)] + [None, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = shard_documents(docs, shards=8).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        shards[texts[r["doc_id"]]].add(r["shard"])
    assert len(got) == len(texts)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # 90 equal texts exceed a shard of 57 rows, so they need two.
    assert len(shards["same"]) == 2
    assert sum(len(s) > 1 for t, s in shards.items() if t and t.startswith("pair")) == 0
    assert shard_documents(docs.limit(0)).count() == 0


def test_repeats_leave_rows_without_words_alone(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (2, None), (2, None), (None, ""), (None, ""), (3, "...")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = Counter((r["doc_id"], r["text"]) for r in keep_one_of_near_duplicates(spark, docs, "").collect())
    assert got == {(1, text): 1, (2, None): 2, (None, ""): 2, (3, "..."): 1}


def test_archives_round_trip_in_index_order(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(3, "http://b.example/x y", long), (9, "http://a.example/", long), (5, None, long), (1, "http://a.example/", "short"),
             (2, "http://a.example/", "short"), (4, "http://c.a.example/\n", None), (None, "x", "odd")]  # invented pages
    day = dt.datetime(2024, 5, 1)
    df = spark.createDataFrame([(*p, day) for p in pages], "page_id bigint, url string, html string, captured_at timestamp")
    work = WorkTables(spark, "test-warc")
    warc.write_archives(df, f"{work.root}/files", work=work)
    index = warc.capture_index(spark, f"{work.root}/files", work).collect()
    got = {r["page_id"]: r for r in index}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert got[page]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert got[page]["payload_bytes"] == len(payload)
        assert (got[page]["record_type"], got[page]["refers_to"]) == (("revisit", 9) if page in (3, 5) else ("response", None))
    keys = [(r["url_key"], r["captured_at"], r["page_id"] or 0) for r in index]
    assert keys == sorted(keys)


def test_pages_of_any_size_are_read_back_from_short_files(spark):
    sizes = [0, 1, 8192, 8193, 131_072, 200_000, 3_000_000, 5_000_000] + [40_000] * 300
    pages = [(i, f"http://x.example/{i}", f"{i:09d}" + "é" * (n // 2)) for i, n in enumerate(sizes)]
    df = spark.createDataFrame([(*p, None) for p in pages], "page_id bigint, url string, html string, captured_at timestamp")
    work = WorkTables(spark, "test-warc")
    warc.write_archives(df.coalesce(1), f"{work.root}/files", work=work)
    index = {r["page_id"]: r for r in warc.capture_index(spark, f"{work.root}/files", work).collect()}
    assert {i: index[i]["payload_digest"] for i in index} == {i: hashlib.sha1(h.encode()).hexdigest() for i, _, h in pages}
    payloads = Counter()
    for r in index.values():
        payloads[r["file"]] += r["payload_bytes"]
    assert max(payloads.values()) <= 1 << 25 and len(payloads) < 10
    warc.write_archives(df.limit(0), f"{work.root}/none", work=WorkTables(spark, "test-warc"))
    assert warc.capture_index(spark, f"{work.root}/none").isEmpty()


def test_loser_tree_merges_any_number_of_runs():
    for runs in ([], [[]], [[3, 5]], [[1, 4], [2], []], [[i, i + 9] for i in range(7)]):
        assert list(warc.LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_given_links_keep_communities_together(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, f"text {i}" if i % 50 else None) for i in range(800)], "doc_id bigint, text string")
    # 20 communities of 40 documents; one document in ten also has a link elsewhere.
    pairs = [(i, i // 40 * 40 + rng.randrange(40)) for i in range(800) for _ in range(6)]
    pairs += [(i, rng.randrange(800)) for i in range(0, 800, 10)] + [(1, 9999), (None, 2), (3, None)]
    links = spark.createDataFrame(pairs, "a bigint, b bigint")
    found = {}
    for name, given in (("alone", None), ("linked", links)):
        placed = shard_documents(docs, links=given, shards=4)
        sizes = Counter(r["shard"] for r in placed.collect())
        assert sorted(sizes.values()) == [200] * 4
        found[name] = cut_links(placed, links).first()
    assert found["linked"]["links"] == found["alone"]["links"] == len(pairs) - 3
    assert found["linked"]["cut"] < found["alone"]["cut"] / 2
    assert shard_documents(docs, links=links.limit(0), shards=4).count() == 800


def test_shards_depend_on_documents_not_on_files(spark):
    docs = spark.createDataFrame([(i, f"text {i // 3}") for i in range(200)], "doc_id bigint, text string")
    runs = [{r["doc_id"]: (r["shard"], r["slot"]) for r in shard_documents(d).collect()} for d in (docs, docs.repartition(5, "text"))]
    assert runs[0] == runs[1]
