"""Sharding by balanced label propagation.

Documents with equal texts are linked, and a table may link others.  Round by
round, linked documents move to the shard where most of their neighbours are,
as far as that shard has room or sends as many back; documents without links
fill what is left.  Shards differ by one document at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.functions.stats import global_row_number
from leakwise.llm.worktables import WorkTables

SHARDS = 16
#: Most rounds in which labels pass from neighbour to neighbour.
ROUNDS = 20
#: A key with more than this part of all rows is joined by broadcast.
FREQUENT_PART = 1000


def _per_shard(values: list[int], shard):
    """Look up a value by shard number."""
    return F.get(F.array(*[F.lit(v).cast("bigint") for v in values]), shard)


def shard_documents(
    docs: DataFrame,
    *,
    links: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    row: str | None = None,
    shards: int = SHARDS,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Assign every row to one of ``shards`` shards and a slot in it.

    ``links`` has pairs of ids as ``a`` and ``b``; those without a document,
    loops and null ids do no harm, repeated pairs weigh more.  ``row`` names a
    column that numbers the rows of ``docs``.

    Returns one row per input row: ``row``, ``doc_id``, ``size`` (UTF-8 bytes
    plus one), ``text_crc32`` (null for a null text), ``shard`` and ``slot``
    (0, 1, ... without gaps in each shard).  Row counts of shards differ by
    one at most.  Equal texts share a shard unless they outnumber the room
    there; then they fill as few shards as they can.  Without links, null
    texts are linked with nothing and repeated rows are documents of their
    own.  With links, null texts under one id count as equal, and of an id
    with several texts one text takes part in its links.
    """
    work = WorkTables(docs.sparkSession, "sharding")
    key = F.unhex(F.md5(F.col(text).cast("binary")))
    if links is not None:
        # Twice as long as the key of a text, so the two never meet.
        key = F.coalesce(key, F.md5(F.col(doc_id).cast("string").cast("binary")).cast("binary"))
    base = work.write(
        docs.select(
            (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
            F.col(doc_id).alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
            F.crc32(F.col(text).cast("binary")).alias("text_crc32"),
            key.alias("link"),
        ),
        "documents",
    )
    n = base.count()
    room = [n // shards + (s < n % shards) for s in range(shards)]
    filled = [0] * shards

    groups = base.filter("link is not null").groupBy("link").agg(F.count("*").alias("members"))
    if links is None:
        groups = groups.filter("members > 1").withColumn("home", F.lit(None).cast("int"))
    else:
        homes = _follow_neighbours(work, groups, _group_links(work, base, links), room, rounds)
        groups = groups.join(homes, "link", "left").filter("members > 1 or home is not null")
    groups = work.write(groups, "groups")
    first = F.pmod(F.xxhash64("doc_id", "link"), F.lit(shards)).cast("int")
    moving = work.write(base.join(groups, "link").withColumn("shard", F.coalesce("home", first)).drop("home"), "linked")
    settled = []
    while not moving.isEmpty():
        moving, placed = _propagate(work, moving, room, filled, shards, len(settled))
        settled.append(placed)

    # The free places of all shards in a row, one for each document left.
    free = [room[s] - filled[s] for s in range(shards)]
    starts = [sum(free[:s]) for s in range(shards)]
    single = global_row_number(
        base.join(groups, "link", "left_anti").select("doc_id", "size", "text_crc32", "row"),
        [F.xxhash64("doc_id", "text_crc32"), F.col("doc_id"), F.col("row")],
        "place",
    ).withColumn("place", F.col("place") - 1)
    shard = sum((F.col("place") >= start).cast("int") for start in starts[1:]) if shards > 1 else F.lit(0)
    # Shards without room begin where the next one begins: the last counts.
    single = single.withColumn("shard", shard)
    single = single.withColumn(
        "slot", F.col("place") - _per_shard(starts, F.col("shard")) + _per_shard(filled, F.col("shard"))
    )
    columns = ["row", "doc_id", "size", "text_crc32", "shard", "slot"]
    out = single.select(*columns)
    for placed in settled:
        out = out.unionByName(placed.select(*columns))
    return out


def _propagate(
    work: WorkTables, moving: DataFrame, room: list[int], filled: list[int], shards: int, step: int
) -> tuple[DataFrame, DataFrame]:
    """One round: every group votes for an open shard, and its members move
    there while the room lasts, the largest groups first.

    Returns the documents still to be placed and those placed now, and adds
    these to ``filled``.  Each round places everyone or fills a shard, so
    there are at most as many rounds as shards.
    """
    left = [room[s] - filled[s] for s in range(shards)]
    votes = moving.groupBy("link", "shard").agg(F.count("*").alias("n"))
    open_shards = [s for s in range(shards) if left[s] > 0]
    # A group whose shards are all full turns to an open one by its hash.
    spare = F.get(
        F.array(*[F.lit(s) for s in open_shards]),
        F.pmod(F.xxhash64("link"), F.lit(len(open_shards))).cast("int"),
    )
    is_open = _per_shard(left, F.col("shard")) > 0
    choice = F.when(is_open, F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard"))
    wanted = votes.groupBy("link").agg(F.max(choice).alias("best")).select(
        "link", F.coalesce(F.col("best.shard"), spare).alias("target")
    )
    ranked = work.write(
        global_row_number(
            moving.join(wanted, "link"),
            [F.col("target"), F.col("members").desc(), F.col("link"), F.col("doc_id"), F.col("row")],
            "place",
        ),
        f"ranked{step}",
    )
    firsts = {
        r["target"]: (r["first"], r["n"])
        for r in ranked.groupBy("target").agg(F.min("place").alias("first"), F.count("*").alias("n")).collect()
    }
    first = _per_shard([firsts.get(s, (0, 0))[0] for s in range(shards)], F.col("target"))
    ranked = ranked.withColumn("order", F.col("place") - first)
    fits = F.col("order") < _per_shard(left, F.col("target"))
    placed = ranked.filter(fits).select(
        "row",
        "doc_id",
        "size",
        "text_crc32",
        F.col("target").alias("shard"),
        (F.col("order") + _per_shard(list(filled), F.col("target"))).alias("slot"),
    )
    for s, (_, count) in firsts.items():
        filled[s] += min(count, left[s])
    return ranked.filter(~fits).drop("target", "place", "order"), placed


def _join_one(many: DataFrame, one: DataFrame, key: str) -> DataFrame:
    """Join rows with the one row of their key, however many share it.

    Fewer than ``FREQUENT_PART`` keys can hold more than that part of the
    rows, so their partners are sent to all tasks.
    """
    total = many.agg(F.count("*")).scalar()
    frequent = many.groupBy(key).agg(F.count("*").alias("n")).filter(F.col("n") * FREQUENT_PART > total).select(key)
    common = many.join(F.broadcast(one.join(F.broadcast(frequent), key)), key)
    return common.unionByName(many.join(F.broadcast(frequent), key, "left_anti").join(one, key))


def _group_links(work: WorkTables, base: DataFrame, links: DataFrame) -> DataFrame:
    """Links between groups of equal texts in both directions, as (link,
    other, weight)."""
    named = work.write(
        base.filter("doc_id is not null").groupBy("doc_id").agg(F.min("link").alias("group")), "named"
    )
    ends = links.select("a", "b").filter("a <> b")
    for end, group in (("a", "link"), ("b", "other")):
        ends = work.write(
            _join_one(ends, named.select(F.col("doc_id").alias(end), F.col("group").alias(group)), end), f"ends-{end}"
        )
    there = ends.filter("link <> other").select("link", "other")
    back = there.select(F.col("other").alias("link"), F.col("link").alias("other"))
    return work.write(
        there.unionByName(back).groupBy("link", "other").agg(F.count("*").alias("weight")), "group-links"
    )


def _follow_neighbours(
    work: WorkTables, groups: DataFrame, edges: DataFrame, room: list[int], rounds: int
) -> DataFrame:
    """Shard (``home``) of every group with links, after the propagation.

    In each round a hashed half of the groups may move, so that neighbours
    don't just change places.  A shard takes as many documents from another as
    it sends there, and more while it has room; if more want to come, a hash
    draws those that may.
    """
    shards = len(room)
    homes = work.write(
        groups.join(edges.select("link").distinct(), "link").withColumn(
            "home", F.pmod(F.xxhash64("link"), F.lit(shards)).cast("int")
        ),
        "homes0",
    )
    still = 0
    for step in range(1, rounds + 1):
        near = _join_one(edges, homes.select(F.col("link").alias("other"), F.col("home").alias("near")), "other")
        votes = near.groupBy("link", "near").agg(F.sum("weight").alias("n"))
        # At most one entry a shard.
        tally = votes.groupBy("link").agg(
            F.max(F.struct("n", F.xxhash64("link", "near", F.lit(step)).alias("tie"), "near")).alias("best"),
            F.map_from_entries(F.collect_list(F.struct("near", "n"))).alias("votes"),
        )
        gains = F.col("best.n") > F.coalesce(F.try_element_at("votes", F.col("home")), F.lit(0))
        turn = F.pmod(F.xxhash64("link", F.lit(step)), F.lit(2)) == 0
        wishes = work.write(
            homes.join(tally, "link").select(
                "link", "members", "home", F.when(gains & turn, F.col("best.near")).alias("target")
            ),
            f"wishes{step}",
        )
        flow = {(r["home"], r["target"]): r["n"] for r in wishes.groupBy("home", "target").agg(F.sum("members").alias("n")).collect()}
        chances = _chances(flow, room)
        still = 0 if any(chances) else still + 1
        if still == 2:
            break
        draw = F.pmod(F.xxhash64(F.lit(step), "link"), F.lit(1_000_000)) / 1_000_000
        chance = F.get(F.array(*[F.lit(c) for c in chances]), F.col("home") * shards + F.col("target"))
        following = wishes.select("link", "members", F.when(draw < chance, F.col("target")).otherwise(F.col("home")).alias("home"))
        homes = work.write(following, f"homes{step}")
        work.remove(f"homes{step - 1}", f"wishes{step}")
    return homes.select("link", "home")


def _chances(flow: dict[tuple[int, int | None], int], room: list[int]) -> list[float]:
    """Part of the wishes from each shard (major) to each other to grant.

    ``flow`` has the documents that want to go from one shard to another, or
    to stay (None).
    """
    shards = range(len(room))
    load = [sum(n for (home, _), n in flow.items() if home == s) for s in shards]
    coming = [sum(n for (_, target), n in flow.items() if target == s) for s in shards]
    chances = []
    for home in shards:
        for target in shards:
            n = flow.get((home, target), 0)
            free = max(0, room[target] - load[target]) * n / coming[target] if n else 0
            chances.append(min(1.0, (min(n, flow.get((target, home), 0)) + free) / n) if n else 0.0)
    return chances


def cut_links(placed: DataFrame, links: DataFrame) -> DataFrame:
    """One row: how many ``links`` have both documents in ``placed``, and how
    many of these are ``cut``, with no shard that holds both."""
    held = placed.filter("doc_id is not null").groupBy("doc_id").agg(F.collect_set("shard").alias("in"))
    ends = links.select("a", "b")
    for end in "ab":
        ends = _join_one(ends, held.select(F.col("doc_id").alias(end), F.col("in").alias(f"in_{end}")), end)
    return ends.agg(F.count("*").alias("links"), F.count_if(~F.arrays_overlap("in_a", "in_b")).alias("cut"))
