"""Benchmark decontamination: which documents repeat passages of test items.

Every run of thirteen consecutive words of an item is a window (a shorter
item is one window).  A window occurs in a document only if all its word
pairs do, so its rarest pair is a sufficient prefix: documents are searched
for those pairs alone, and each find is confirmed word by word at the one
place where the window would have to lie.  Rarity is counted over the whole
corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.llm.worktables import WorkTables

WINDOW_WORDS = 13
#: Words of benchmark text whose index is held by every task at once; a
#: larger benchmark is searched block by block.
BLOCK_WORDS = 200_000

#: Letters, digits and everything outside ASCII make words; A-Z are lowered.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for null."""
    return text.translate(_WORD_BYTES).split() if text else []


def _pairs(words: list[bytes]) -> list:
    """The search tokens of a word list: its word pairs, or its one word."""
    return list(zip(words, words[1:])) if len(words) > 1 else [(w,) for w in words]


def item_windows(items: list[tuple[str, bytes]], size: int) -> dict[tuple, set[str]]:
    """Each distinct window of the items with the ids of the items it is in."""
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        words = words_of(text)
        if not words:
            continue
        for i in range(max(1, len(words) - size + 1)):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    return windows


def build_index(windows: dict[tuple, set[str]], frequency: dict) -> dict:
    """Rarest pair of each window -> [(offset of the pair, window, items)]."""
    index: dict = {}
    for window, items in windows.items():
        pairs = _pairs(list(window))
        at = min(range(len(pairs)), key=lambda i: (frequency.get(pairs[i], 0), i))
        index.setdefault(pairs[at], []).append((at, list(window), sorted(items)))
    return index


def find_windows(words: list[bytes], index: dict, short: bool) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges of the document covered by windows, and the items found.

    ``short`` tells that some item is a single word, which has no pair.
    """
    spans, items, n = [], set(), len(words)
    at = [i for i, pair in enumerate(zip(words, words[1:])) if pair in index]
    found = [(i, index[words[i], words[i + 1]]) for i in at]
    if short:
        found += [(i, index[(w,)]) for i, w in enumerate(words) if (w,) in index]
    for i, entries in found:
        for offset, window, ids in entries:
            start, end = i - offset, i - offset + len(window)
            if start >= 0 and end <= n and words[start:end] == window:
                spans.append((start, end))
                items.update(ids)
    return spans, items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint ascending ranges that cover the same words."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _pair_frequency(docs: DataFrame, text: str, pairs: set) -> Counter:
    """How often each benchmark pair occurs in the corpus.

    The result has at most one entry for each pair of a benchmark block.
    """
    spark = docs.sparkSession
    order = sorted(pairs)
    wanted = spark.sparkContext.broadcast({p: i for i, p in enumerate(order)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, seen = wanted.value, Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                words = words_of(value)
                seen.update([ids[p] for p in zip(words, words[1:]) if p in ids])
        yield pa.RecordBatch.from_pydict(
            {"pair": pa.array(seen.keys(), pa.int64()), "n": pa.array(seen.values(), pa.int64())}
        )

    counted = (
        docs.select(F.col(text).cast("binary"))
        .mapInArrow(count, "pair bigint, n bigint")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
    )
    return Counter({order[r["pair"]]: r["n"] for r in counted.toLocalIterator()})


_FOUND = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]
)
_FOUND_SQL = "struct<n_words:bigint,n_hit:bigint,spans:array<int>,items:array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
    result: str = "contamination",
) -> DataFrame:
    """Add to each document a struct of what it shares with the benchmark.

    The struct ``result`` (it replaces a column of that name) holds
    ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``spans`` (their disjoint ranges as start, end, start, end, ...) and
    ``items`` (distinct ids as strings, sorted).  Rows and other columns
    stay as they are.  A null or wordless text has no words and no hits, a
    wordless item no window; items repeated under one id count once, a null
    id counts as the empty string.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
        F.coalesce(F.col(item_text), F.lit("")).cast("binary").alias("body"),
    )
    # Words are parted by at least one byte, so half the bytes bound them.
    total = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(1, -(-total // (2 * block_words)))
    work = WorkTables(spark, "decontamination") if blocks > 1 else None
    out = docs.withColumn(result, F.lit(None).cast(_FOUND_SQL))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block).collect()
        windows = item_windows([(r["item"], bytes(r["body"])) for r in rows], window)
        frequency = _pair_frequency(docs, text, {p for w in windows if len(w) > 1 for p in _pairs(list(w))})
        index = spark.sparkContext.broadcast(build_index(windows, frequency))
        match = F.arrow_udf(_matcher(index, any(len(w) == 1 for w in windows)), _FOUND_SQL)
        out = out.withColumn(result, match(F.col(text).cast("binary"), F.col(result)))
        if block < blocks - 1:
            out = work.write(out, f"block{block}")
    return out


def _matcher(index, short: bool):
    """Arrow function that adds one block's finds to those made before."""

    def match(texts: pa.Array, before: pa.Array) -> pa.Array:
        table, rows = index.value, []
        for value, old in zip(texts.to_pylist(), before.to_pylist()):
            words = words_of(value)
            spans, items = find_windows(words, table, short)
            if old:
                spans += list(zip(old["spans"][::2], old["spans"][1::2]))
                items.update(old["items"])
            spans = merge_spans(spans)
            rows.append(
                {
                    "n_words": len(words),
                    "n_hit": sum(end - start for start, end in spans),
                    "spans": [x for span in spans for x in span],
                    "items": sorted(items),
                }
            )
        return pa.array(rows, _FOUND)

    return match


def is_contaminated(found: str = "contamination"):
    """At least a twentieth of the document's words are benchmark passages."""
    hit, words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (hit > 0) & (20 * hit >= words)
