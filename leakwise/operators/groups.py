"""Corporate groups: accounts under their ultimate parent, with their deals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.sources.tables import checkpoint_root


def group_members(accounts: DataFrame) -> DataFrame:
    """Every account with its ``group_account``, the topmost parent.

    ``subsidiary_of`` counts where it names another account exactly.  When
    the way up runs into a cycle, the group is named after the smallest
    account on it.

    Each round doubles the number of links a path covers, so chains of any
    length take a logarithmic number of joins.  ``least`` is the smallest
    account passed on the way, which names the cycles.
    """
    checkpoint_root(accounts.sparkSession)
    parents = accounts.filter("account IS NOT NULL").groupBy("account").agg(F.min("subsidiary_of").alias("parent"))
    known = parents.select(F.col("account").alias("parent"))
    paths = (
        parents.filter("parent <> account")
        .join(known, "parent", "left_semi")
        .select("account", F.col("parent").alias("reached"), F.col("account").alias("least"))
        .checkpoint()
    )
    links, covered, moving = paths.count(), 1, True
    while moving and covered < links:
        onward = paths.select(
            F.col("account").alias("reached"), F.col("reached").alias("further"), F.col("least").alias("least_onward")
        )
        step = paths.join(onward, "reached", "left").select(
            "account",
            F.coalesce("further", "reached").alias("reached"),
            F.least("least", "least_onward").alias("least"),
            F.coalesce(F.col("further") != F.col("reached"), F.lit(False)).alias("moved"),
        ).checkpoint()
        moving = not step.filter("moved").isEmpty()
        paths, covered = step.drop("moved"), 2 * covered
    # A path that ends at an account with a parent of its own ends on a cycle.
    cycles = paths.select(F.col("account").alias("reached"), F.col("least").alias("cycle"))
    groups = paths.join(cycles, "reached", "left").select("account", F.coalesce("cycle", "reached").alias("top"))
    return parents.join(groups, "account", "left").select(
        "account", F.coalesce("top", "account").alias("group_account")
    )


def group_rollup(accounts: DataFrame, enriched: DataFrame) -> DataFrame:
    """Accounts, open, won and lost deals and won value of each group.

    Deals are summed up per account before they meet the groups, so an
    account with very many deals costs one row.
    """
    won = F.col("deal_stage") == "Won"
    deals = enriched.groupBy("account").agg(
        F.count_if("is_open").alias("open_deals"),
        F.count_if(won).alias("won_deals"),
        F.count_if(F.col("deal_stage") == "Lost").alias("lost_deals"),
        F.sum(F.when(won, F.col("close_value"))).alias("won_value"),
    )
    totals = [
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["open_deals", "won_deals", "lost_deals", "won_value"]
    ]
    return (
        group_members(accounts)
        .join(deals, "account", "left")
        .groupBy("group_account")
        .agg(F.count("*").alias("member_accounts"), *totals)
    )
