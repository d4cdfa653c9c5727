"""Near-duplicate embeddings by random hyperplanes and exact cosines.

Each table hashes a vector to the signs of its products with random
hyperplanes.  Vectors with equal signs in some table are compared exactly, in
double precision.  A crowded bucket is split into blocks and compared block by
block, so its size never decides what fits into a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.llm.components import connected_components
from leakwise.llm.worktables import WorkTables

COSINE = 0.9
#: Chance that a pair exactly at the threshold shares no bucket.
MISS = 0.01
BLOCK_ROWS = 1024
#: Vectors expected by chance in a bucket; more vectors get more hyperplanes.
BUCKET_ROWS = 64
LEAST_BITS = 8


def table_shape(rows: int, cosine: float = COSINE, miss: float = MISS) -> tuple[int, int]:
    """Hyperplanes of each table, and tables, for so many vectors."""
    bits = max(LEAST_BITS, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return min(bits, 31), math.ceil(math.log(miss) / math.log(1 - together))


def _clean(vectors: pa.Array) -> pa.Array:
    """Each usable vector as the bytes of its doubles, else null."""
    out = []
    for v in vectors.to_pylist():
        body = None
        if v and None not in v:
            x = np.array(v, np.float64) + 0.0
            if np.isfinite(x).all() and x.any():
                body = x.tobytes()
        out.append(body)
    return pa.array(out, pa.binary())


def _hasher(bits: int, tables: int):
    def signs(vectors: pa.Array) -> pa.Array:
        rows = [np.frombuffer(v, np.float64) for v in vectors.to_pylist()]
        out: list = [None] * len(rows)
        for width in {len(r) for r in rows}:
            at = [i for i, r in enumerate(rows) if len(r) == width]
            planes = np.random.default_rng(width).standard_normal((width, tables * bits))
            above = (np.stack([rows[i] for i in at]) @ planes > 0).reshape(len(at), tables, bits)
            codes = (above << np.arange(bits)).sum(axis=2).astype(np.int32)
            for i, code in zip(at, codes):
                out[i] = code
        return pa.array(out, pa.list_(pa.int32()))

    return F.arrow_udf(signs, "array<int>")


def _comparer(cosine: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links inside one pair of blocks: for each vector that has any, the
        weight of the vectors linked first in this table, and the smallest
        vector that it reaches here."""
        vectors = np.stack([np.frombuffer(v, np.float64) for v in group["body"].to_pylist()])
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        node, weight = np.asarray(group["node"]), np.asarray(group["weight"])
        codes = np.array(group["codes"].to_pylist(), np.int32)
        block, table = np.asarray(group["block"]), group["table"][0].as_py()
        one, two = group["low"][0].as_py(), group["high"][0].as_py()
        a, b = np.flatnonzero(block == one), np.flatnonzero(block == two)
        i, j = np.nonzero(vectors[a] @ vectors[b].T >= cosine)
        i, j = a[i], b[j]
        if one == two:
            i, j = i[i < j], j[i < j]
        links = np.zeros(len(node), np.int64)
        for s in range(0, len(i), 100_000):
            p, q = i[s : s + 100_000], j[s : s + 100_000]
            new = ~(codes[p, :table] == codes[q, :table]).any(axis=1)
            np.add.at(links, p[new], weight[q[new]])
            np.add.at(links, q[new], weight[p[new]])
        root = node.copy()
        while True:
            least = root.copy()
            np.minimum.at(least, i, root[j])
            np.minimum.at(least, j, root[i])
            if (least == root).all():
                break
            root = least
        some = np.unique(np.concatenate([i, j]))
        return pa.table({"node": node[some], "links": links[some], "root": root[some]})

    return compare


def near_vectors(
    embeddings: DataFrame,
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    cosine: float = COSINE,
    miss: float = MISS,
) -> DataFrame:
    """Links between vectors with a cosine of at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly) and ``component_id`` (smallest id reachable over links).  No
    pair below the threshold is linked; one exactly at it is missed with
    probability ``miss``, closer ones far less often.  Vectors that are null,
    empty, zero or hold null or non-finite values link with nothing, nor do
    vectors of different lengths.  Equal rows are vectors of their own.
    """
    work = WorkTables(embeddings.sparkSession, "near-vectors")
    rows = work.write(
        embeddings.select(
            F.col(vec_id).alias("vec_id"), F.arrow_udf(_clean, "binary")(F.col(embedding)).alias("body")
        ).withColumn("vector_key", F.unhex(F.md5("body"))),
        "rows",
    )
    distinct = work.write(
        rows.filter("body is not null")
        .groupBy("vector_key")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight"), F.first("body").alias("body"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct",
    )
    bits, tables = table_shape(distinct.count(), cosine, miss)
    nodes = work.write(distinct.withColumn("codes", _hasher(bits, tables)("body")), "nodes")
    placed = nodes.select("node", F.octet_length("body").alias("width"), F.posexplode("codes").alias("table", "code"))
    bucket = ["width", "table", "code"]
    crowded = (
        placed.groupBy(*bucket)
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (
        placed.join(crowded, bucket)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .select("node", *bucket, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .join(nodes.select("node", "weight", "codes", "body"), "node")
    )
    found = work.write(
        blocks.groupBy(*bucket, "low", "high").applyInArrow(_comparer(cosine), "node bigint, links bigint, root bigint"),
        "links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = connected_components(work, found.select(F.col("node").alias("a"), F.col("root").alias("b")), "components")
    grouped = work.write(
        nodes.select("node", "vector_key", "first_id", "weight")
        .join(links, "node", "left")
        .join(labels, "node", "left")
        .withColumn("component", F.coalesce("component", "node")),
        "grouped",
    )
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = grouped.join(firsts, "component").select(
        "vector_key",
        "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
    )
    return (
        rows.select("vec_id", "vector_key")
        .join(grouped, "vector_key", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.when(F.col("vector_key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        )
    )
