"""Choosing the documents that look most like a target text collection.

Words, and runs of words up to a given length, are hashed into buckets.  A
bucket's gain tells how much commoner it is in the target than in the corpus;
a document's weight adds up the gains of its features.  Seeded Gumbel noise on
top turns taking the highest scores into sampling by weight without
replacement.

The score of the last document taken is found without sorting the corpus.
Every task reports the median of the scores that it still has in question.
The median of those medians, each counting as often as its task has scores, has
at least a quarter of them on either side, so each pass over the scores rules
out that share for certain, until one score is left.  Only the documents taken
are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwise.functions.stats import global_row_number
from leakwise.llm.decontamination import words_of
from leakwise.llm.worktables import WorkTables

BUCKETS = 10_000
SCALE = 1000
_HASHES = 2**32
_LEAST, _MOST = -(2**63), 2**63 - 1


def feature_buckets(words: list[bytes], longest_run: int, buckets: int) -> np.ndarray:
    """Bucket of every run of one to ``longest_run`` consecutive words."""
    runs = list(words)
    for n in range(2, longest_run + 1):
        runs += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def count_buckets(texts: DataFrame, text: str, longest_run: int, buckets: int) -> np.ndarray:
    """Features of all texts by bucket; the driver gets one row for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found = feature_buckets(words_of(value.as_py()), longest_run, buckets)
                seen += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(at), "n": pa.array(seen[at])})

    counted = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in the
    target, rounded down; every count is raised by one."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    odds = ((t + 1.0) * in_corpus / ((s + 1.0) * in_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(SCALE * math.log(x)) for x in odds], np.int64)


def gumbel_noise(seed: int, doc_id: int | None) -> int:
    """Noise of a document, from its id and the seed alone."""
    name = f"{seed}:{'' if doc_id is None else doc_id}".encode()
    draw = (int(hashlib.sha256(name).hexdigest()[:8], 16) + 0.5) / _HASHES
    return math.floor(-SCALE * math.log(-math.log(draw)))


def _scorer(gains: np.ndarray, longest_run: int, seed: int):
    def score(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for doc_id, value in zip(ids.to_pylist(), texts):
            words = words_of(value.as_py())
            found = feature_buckets(words, longest_run, len(gains))
            weight = int(gains[found].sum())
            rows.append((len(words), len(found), weight, weight + gumbel_noise(seed, doc_id)))
        columns = zip(*rows) if rows else [[]] * 4
        return pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in columns], ["n_words", "n_features", "weight", "score"]
        )

    return F.arrow_udf(score, "struct<n_words:bigint,n_features:bigint,weight:bigint,score:bigint>")


def _medians(column: str, pivot: int):
    """For each task, the number of values above, at and below the pivot, and
    the medians of those above and below."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate([np.empty(0, np.int64), *(b.column(0).to_numpy() for b in batches)])
        row = {"at": int((values == pivot).sum())}
        for side, part in (("above", values[values > pivot]), ("below", values[values < pivot])):
            middle = (len(part) - 1) // 2
            row[side] = len(part)
            row[f"{side}_median"] = int(np.partition(part, middle)[middle]) if len(part) else None
        yield pa.RecordBatch.from_pylist([row], _SURVEY)

    return survey


_SURVEY = pa.schema([(x, pa.int64()) for x in ("at", "above", "above_median", "below", "below_median")])
_SURVEY_SQL = ", ".join(f"{x} bigint" for x in _SURVEY.names)


def weighted_median(medians: list[tuple[int, int]]) -> int:
    """The value at which half the weight of (value, weight) is reached."""
    half, reached = sum(n for _, n in medians) / 2, 0
    for value, n in sorted(medians):
        reached += n
        if reached >= half:
            return value
    raise ValueError("there is no value")


def kth_largest(table: DataFrame, column: str, k: int) -> int:
    """The ``k``-th largest value (1: the largest) of a bigint column without
    nulls, repeats counted; the table must have ``k`` rows at least.

    ``table`` is read once for each pass and must not change in between.  The
    driver gets one row for each task.
    """
    low, high, pivot = _LEAST, _MOST, _MOST
    while True:
        left = table.select(column).filter(F.col(column).between(low, high))
        found = left.mapInArrow(_medians(column, pivot), _SURVEY_SQL).collect()
        above, at = sum(r["above"] for r in found), sum(r["at"] for r in found)
        if above < k <= above + at:
            return pivot
        side = "above" if k <= above else "below"
        if side == "above":
            low = pivot + 1
        else:
            high, k = pivot - 1, k - above - at
        pivot = weighted_median([(r[f"{side}_median"], r[side]) for r in found if r[side]])


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    longest_run: int = 1,
    buckets: int = BUCKETS,
    least_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` per cent of the documents towards the target's words.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which counts the drawn documents from the highest
    score and is null for the others.  Only documents of ``least_words`` words
    or more are drawn and count for the share, which is rounded down.  Equal
    scores go by the smaller id, null ids last, then by fewer features; rows that
    are equal in all of these take their ranks in any order.  A null or wordless text has no
    features and weight 0; an empty target makes rare words of the corpus gain.
    """
    gains = bucket_gains(
        count_buckets(docs, text, longest_run, buckets), count_buckets(target, target_text, longest_run, buckets)
    )
    work = WorkTables(docs.sparkSession, "resampling")
    scored = docs.select(
        F.col(doc_id).alias("doc_id"),
        _scorer(gains, longest_run, seed)(F.col(doc_id), F.col(text).cast("binary")).alias("s"),
    )
    scores = work.write(scored.select("doc_id", "s.*"), "scores")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scores.filter(long_enough).count() // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scores.select(*result, F.lit(None).cast("bigint").alias("rank"))
    in_reach = long_enough & (F.col("score") >= kth_largest(scores.filter(long_enough), "score", drawn))
    ranked = global_row_number(scores.filter(in_reach).select(*result), _order(), "rank")
    within = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.withColumn("rank", within).unionByName(
        scores.filter(~in_reach).select(*result, F.lit(None).cast("bigint").alias("rank"))
    )


def _order() -> list[Column]:
    return [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("n_features").asc()]
