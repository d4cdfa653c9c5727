"""Corporate groups against a walk up the parents, one account at a time."""

from __future__ import annotations

import random

from leakwise.operators.groups import group_members, group_rollup

ACCOUNT = "account string, subsidiary_of string"
DEAL = "account string, is_open boolean, deal_stage string, close_value double"


def top_parent(name: str, parents: dict) -> str:
    walk = [name]
    while (above := parents[walk[-1]]) in parents and above != walk[-1]:
        if above in walk:
            return min(walk[walk.index(above):])
        walk.append(above)
    return walk[-1]


def test_members_equal_a_walk_up_the_parents(spark):
    draw = random.Random(4)
    parents = {f"a{i}": draw.choice([None, "nobody", *[f"a{draw.randrange(60)}" for _ in range(6)]]) for i in range(60)}
    # A chain longer than a power of two, and cycles of two, three and five accounts.
    parents |= {f"chain{i}": f"chain{i + 1}" for i in range(37)} | {"chain37": None}
    for size in (2, 3, 5):
        parents |= {f"ring{size}-{i}": f"ring{size}-{(i + 1) % size}" for i in range(size)}
    parents |= {"below": "ring3-2", "own": "own"}
    rows = list(parents.items())
    got = group_members(spark.createDataFrame([*rows, rows[0], (None, "a1")], ACCOUNT)).collect()
    assert sorted(map(tuple, got)) == sorted((name, top_parent(name, parents)) for name in parents)


def test_rollup_adds_the_deals_of_all_members(spark):
    accounts = spark.createDataFrame([("top", None), ("mid", "top"), ("low", "mid"), ("idle", None)], ACCOUNT)
    deals = [
        ("top", True, "Engaging", None),
        ("low", False, "Won", 5.0),
        ("low", False, "Won", None),
        ("mid", False, "Lost", 9.0),
        ("stranger", False, "Won", 7.0),
        (None, True, "Prospecting", None),
    ]
    got = {tuple(r) for r in group_rollup(accounts, spark.createDataFrame(deals, DEAL)).collect()}
    assert got == {("top", 3, 1, 2, 1, 5.0), ("idle", 1, 0, 0, 0, 0.0)}


def test_no_accounts_give_no_groups(spark):
    assert group_rollup(spark.createDataFrame([], ACCOUNT), spark.createDataFrame([], DEAL)).isEmpty()
