"""Near-duplicate documents by SetSketch banding and exact confirmation.

Equal texts are first folded into one node.  Each node's shingle set gets a
sketch; nodes that agree in all registers of a band share a bucket.  Pairs
from a bucket are judged by the joint likelihood of their sketches, and those
that may be similar enough are confirmed on their full shingle sets.  Links
are then closed to connected components.

A bucket may hold a large part of the corpus, so its pairs are never listed
whole.  Members are compared with a pivot, then with other pivots, one for
each bucket, as far as they aren't in the pivot's component yet.  What still stands
apart from its bucket's largest component finds its remaining partners by its
rarest shingles, so no link between components is missed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakwise.llm.components import connected_components
from leakwise.llm.setsketch import may_reach, sketch
from leakwise.llm.wordhash import shingle_set, word_hashes
from leakwise.llm.worktables import WorkTables

SHINGLE_WORDS = 5
PERCENT = 80
#: 32 bands of 6 registers miss a pair of similarity 0.8 once in 17,000.
BANDS = 32
BAND_REGISTERS = 6
PIVOT_ROUNDS = 1
#: Up to so many 16-byte keys are sent to all tasks; more are joined by shuffle.
BROADCAST_KEYS = 2_000_000


def text_key(text: str = "text") -> Column:
    """A 128-bit key that equal texts share; null for a null text."""
    return F.unhex(F.md5(F.col(text).cast("binary")))


def keep_keys(df: DataFrame, keys: DataFrame, on: list[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``, which is broadcast if small."""
    return df.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, on, how)


def _sketcher(shingle_words: int, registers: int):
    def summarise(texts: pa.Array) -> pa.Array:
        sizes, sketches = [], []
        for words in word_hashes(texts):
            shingles = shingle_set(words, shingle_words)
            sizes.append(len(shingles))
            sketches.append(sketch(shingles, registers).tobytes() if len(shingles) else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())], ["n", "sketch"]
        )

    return F.arrow_udf(summarise, "struct<n:bigint,sketch:binary>")


def _estimator(percent: int, registers: int):
    def judge(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        table = [np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, registers) for x in (a, b)]
        found = [np.zeros(0, bool)]
        for i in range(0, len(a), 1000):
            part = slice(i, i + 1000)
            sizes = [np.asarray(x[part]).astype(float) for x in (size_a, size_b)]
            found.append(may_reach(table[0][part], table[1][part], *sizes, percent / 100))
        return pa.array(np.concatenate(found))

    return F.arrow_udf(judge, "boolean")


def exact_shingles(text: bytes, shingle_words: int) -> frozenset:
    """The full shingle set of a text, with the words themselves."""
    words = text.lower().split()
    size = min(shingle_words, len(words))
    return frozenset(zip(*(words[i:] for i in range(size)))) if size else frozenset()


def _confirmer(percent: int, shingle_words: int):
    def confirm(a: pa.Array, b: pa.Array) -> pa.Array:
        shingles = lru_cache(maxsize=32)(lambda text: exact_shingles(text, shingle_words))
        verdicts = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            one, two = shingles(x), shingles(y)
            both = len(one & two)
            verdicts.append(100 * both >= percent * (len(one) + len(two) - both))
        return pa.array(verdicts, pa.bool_())

    return F.arrow_udf(confirm, "boolean")


def near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    bands: int = BANDS,
    band_registers: int = BAND_REGISTERS,
) -> DataFrame:
    """Group documents whose shingle sets are ``percent`` per cent alike.

    Returns one row per input row: ``doc_id``, ``text_key``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``chosen`` (true
    for the rows of the one text that stands for the component).  A null or
    wordless text links with nothing, is its own component and is chosen.
    Null ids never name a component unless all its ids are null.
    """
    work = WorkTables(docs.sparkSession, "near-duplicates")
    registers = bands * band_registers
    summary = _sketcher(shingle_words, registers)(F.col(text).cast("binary"))
    features = work.write(
        docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"), summary.alias("s")).select(
            "doc_id", "text_key", F.col("s.n").alias("n_shingles"), "s.sketch"
        ),
        "features",
    )
    nodes = work.write(
        features.filter("n_shingles > 0")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.first(F.struct("n_shingles", "sketch")).alias("s"))
        .select("text_key", "first_id", "s.*", F.monotonically_increasing_id().alias("node")),
        "nodes",
    )
    shared = _shared_buckets(work, nodes, bands, band_registers)
    members = nodes.join(shared.select("node").distinct(), "node", "left_semi")
    texts = (
        keep_keys(
            docs.select(text_key(text).alias("text_key"), F.col(text).cast("binary").alias("body")),
            members.select("text_key"),
            ["text_key"],
        )
        .groupBy("text_key")
        .agg(F.first("body").alias("body"))
    )
    texts = work.write(members.join(texts, "text_key").select("node", "n_shingles", "sketch", "body"), "texts")

    compare = _Comparison(work, texts, _estimator(percent, registers), _confirmer(percent, shingle_words))
    central = F.floor(F.log2("crowd"))
    compare.link(_pivot_pairs(shared, F.struct(-F.col("crowd"), F.col("node"))))
    for step in range(PIVOT_ROUNDS):
        apart = _apart(work, shared, compare.labels, step)
        compare.link(_pivot_pairs(apart, F.struct(-central, F.xxhash64("node", "bucket"))))
    apart = _apart(work, shared, compare.labels, PIVOT_ROUNDS)
    if not apart.isEmpty():
        compare.link(_rare_pairs(work, texts, apart, shingle_words, percent))
    labels = compare.labels

    component = F.coalesce("component", "node")
    grouped = work.write(
        nodes.select("text_key", "first_id", "node").join(labels, "node", "left").withColumn("component", component),
        "grouped",
    )
    lead = F.min(F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "text_key"))
    leads = grouped.groupBy("component").agg(lead.alias("lead"))
    grouped = grouped.join(leads, "component").select(
        "text_key", F.col("lead.first_id").alias("component_id"), F.col("lead.text_key").alias("lead_key")
    )
    alone = F.col("n_shingles") == 0
    chosen = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("lead_key"))
    return (
        features.select("doc_id", "text_key", "n_shingles")
        .join(grouped, "text_key", "left")
        .select(
            "doc_id",
            "text_key",
            "n_shingles",
            F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
            (alone | chosen).alias("chosen"),
        )
    )


def _shared_buckets(work: WorkTables, nodes: DataFrame, bands: int, band_registers: int) -> DataFrame:
    """(bucket, node, crowd) for every bucket with more than one node.

    ``crowd`` adds up the sizes of a node's buckets.  In a group of near
    copies it is largest for the text from which the others differ least.
    """
    width = 2 * band_registers
    keys = [F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width)) for i in range(bands)]
    buckets = nodes.select("node", F.explode(F.array(*keys)).alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    shared = work.write(buckets.join(crowded, "bucket"), "buckets")
    return work.write(
        shared.drop("n").join(shared.groupBy("node").agg(F.sum("n").alias("crowd")), "node"), "crowds"
    )


def _pivot_pairs(members: DataFrame, order: Column) -> DataFrame:
    """Each bucket's members paired with its first by ``order``; those that
    carry a component only if it isn't the pivot's."""
    labelled = "component" in members.columns
    pivot = F.struct(order.alias("o"), F.col("node").alias("p"), *(["component"] if labelled else []))
    pivots = members.groupBy("bucket").agg(F.min(pivot).alias("pivot"))
    pairs = members.join(pivots, "bucket")
    if labelled:
        pairs = pairs.filter(F.col("component") != F.col("pivot.component"))
    return pairs.select("node", F.col("pivot.p").alias("other"))


def _apart(work: WorkTables, shared: DataFrame, labels: DataFrame, step: int) -> DataFrame:
    """Members, with their components, of buckets that hold several."""
    members = shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (
        members.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        .filter("low < high and n > 2")  # a bucket of two is settled by its first comparison
        .select("bucket")
    )
    return work.write(members.join(mixed, "bucket"), f"apart{step}")


def _rare_pairs(
    work: WorkTables, texts: DataFrame, members: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """All pairs that can still be similar between the members outside their
    bucket's largest component and the members of other components.

    With every set in order of rarity, two sets that share enough must meet
    among their first shingles; how far to look follows from both sizes.
    """

    def hashed(bodies: pa.Array) -> pa.Array:
        return pa.array([shingle_set(w, shingle_words).view(np.int64) for w in word_hashes(bodies)], pa.list_(pa.int64()))

    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"))
    outside = (
        members.join(largest, "bucket").filter("component <> top.component").select("node").distinct()
    )
    nodes = members.select("node", "component").distinct().join(outside.withColumn("outside", F.lit(True)), "node", "left")
    shingles = work.write(
        texts.select("node", "n_shingles", F.explode(F.arrow_udf(hashed, "array<bigint>")("body")).alias("shingle"))
        .join(nodes, "node"),
        "shingles",
    )
    frequency = shingles.groupBy("shingle").agg(F.count("*").alias("n"))
    # Alone a set must find its share of itself; that bounds what is kept.
    rarest_first = Window.partitionBy("node").orderBy("n", "shingle")
    heads = work.write(
        shingles.join(frequency, "shingle")
        .withColumn("left", F.col("n_shingles") - F.row_number().over(rarest_first) + 1)
        .filter(F.col("n") > 1)
        .filter(100 * F.col("left") >= percent * F.col("n_shingles"))
        .select("shingle", "node", "component", "n_shingles", "left", "outside"),
        "heads",
    )
    needed = percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    return (
        heads.filter("outside").alias("x")
        .join(
            heads.alias("y"),
            (F.col("x.shingle") == F.col("y.shingle"))
            & (F.col("x.component") != F.col("y.component"))
            & ((100 + percent) * F.least("x.left", "y.left") >= needed),
        )
        .select("x.node", F.col("y.node").alias("other"))
    )


class _Comparison:
    """Tests pairs of nodes once and keeps the components of their links."""

    def __init__(self, work: WorkTables, texts: DataFrame, estimate, confirm) -> None:
        self.work, self.texts = work, texts
        self.estimate, self.confirm = estimate, confirm
        self.tested: DataFrame | None = None
        self.links: DataFrame | None = None
        self.labels: DataFrame | None = None
        self.step = 0

    def link(self, pairs: DataFrame) -> None:
        """Test the new ones among ``pairs`` and update ``labels``, the
        (node, component) of all linked nodes."""
        self.step += 1
        pairs = (
            pairs.filter("node <> other")
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
            .distinct()
        )
        if self.tested is not None:
            pairs = pairs.join(self.tested, ["a", "b"], "left_anti")
        pairs = self.work.write(pairs, f"pairs{self.step}")
        if self.labels is not None and pairs.isEmpty():
            return
        self.tested = pairs if self.tested is None else self.tested.unionByName(pairs)
        sides = [
            self.texts.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
            for x in "ab"
        ]
        likely = self.work.write(
            pairs.join(sides[0], "a")
            .join(sides[1], "b")
            .filter(self.estimate("s_a", "s_b", "n_a", "n_b"))
            .select("a", "b"),
            f"likely{self.step}",
        )
        bodies = [self.texts.select(F.col("node").alias(x), F.col("body").alias(f"t_{x}")) for x in "ab"]
        links = self.work.write(
            likely.join(bodies[1], "b").join(bodies[0], "a").filter(self.confirm("t_a", "t_b")).select("a", "b"),
            f"links{self.step}",
        )
        self.links = links if self.links is None else self.links.unionByName(links)
        self.labels = connected_components(self.work, self.links, f"components{self.step}")
