"""Joins of leads with names when a few names hold most of the leads."""

from __future__ import annotations

from collections import Counter

import pytest
from leakwise.operators.matching import count_names, join_names
from pyspark.sql.functions import spark_partition_id


@pytest.mark.parametrize("how", ["inner", "left"])
def test_frequent_names_keep_every_match(spark, how):
    names = ["hot"] * 3000 + [None] * 500 + [f"n{i}" for i in range(400)]
    leads = spark.createDataFrame(list(enumerate(names)), "lead_id int, L string")
    accounts = [("hot", "a"), ("hot", "b"), ("n1", "c"), ("n1", "d"), ("absent", "e")]
    got = join_names(leads, spark.createDataFrame(accounts, "L string, account string"), count_names(leads), how)
    expected = Counter()
    for lead, name in enumerate(names):
        found = [a for n, a in accounts if n == name] or ([None] if how == "left" else [])
        expected.update((lead, a) for a in found)
    assert Counter((r.lead_id, r.account) for r in got.collect()) == expected


def test_leads_of_one_name_are_spread_over_tasks(spark):
    """Without adaptive execution, so that only the slices can spread them."""
    leads = spark.range(20_000).selectExpr("id AS lead_id", "if(id % 3 = 0, NULL, 'hot') AS L")
    names = spark.createDataFrame([("hot", "a")], "L string, account string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_names(leads, names, count_names(leads), "left")
        sizes = [r["count"] for r in joined.groupBy(spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 20_000
    assert max(sizes) < 5_000
