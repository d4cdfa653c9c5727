"""Accounts that the CRM holds under several spellings, merged into companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.functions.text import norm_name

INHERITED = ["sector", "office_location", "employees", "revenue_musd", "subsidiary_of"]


def account_survivors(accounts: DataFrame, current: DataFrame) -> DataFrame:
    """Every account row with its ``company`` key, its number of ``deals`` in
    the ``current`` pipeline and its ``surviving_account``.

    Accounts whose normalised names are equal are one company, and the one
    with the most deals survives (then the smallest name).  An account whose
    normalised name is empty is a company of its own.
    """
    deals = current.filter("account is not null").groupBy("account").agg(F.count("*").alias("deals"))
    name = norm_name(F.col("account"))
    company = F.when(name != "", F.concat(F.lit("name "), name)).otherwise(F.concat(F.lit("account "), F.col("account")))
    keyed = (
        accounts.join(deals, "account", "left")
        .withColumn("company", F.coalesce(company, F.lit("")))
        .withColumn("deals", F.coalesce("deals", F.lit(0)).cast("bigint"))
    )
    first = F.min(F.struct(-F.col("deals"), F.col("account"))).alias("first")
    survivors = keyed.groupBy("company").agg(first).select("company", F.col("first.account").alias("surviving_account"))
    return keyed.join(survivors, "company")


def consolidated_accounts(survivors: DataFrame) -> DataFrame:
    """One row per company: its accounts, their deals and its attributes.

    An attribute that the surviving account lacks comes from the first other
    account that has it.  A parent is named by its own survivor, and dropped
    when it is the company itself.  Repeated rows of an account count as
    accounts, but their deals count once.
    """
    other = F.col("account") != F.col("surviving_account")
    inherited = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(other.alias("o"), F.col("account").alias("a"), F.col(c).alias("v"))))
        .getField("v")
        .alias(c)
        for c in INHERITED
    ]
    names = survivors.groupBy("company", "account").agg(F.max("deals").alias("deals"))
    deals = names.groupBy("company").agg(F.sum("deals").cast("bigint").alias("deals"))
    companies = survivors.groupBy("company", "surviving_account").agg(F.count("*").alias("merged_accounts"), *inherited)
    parents = (
        survivors.filter("account is not null")
        .groupBy(F.col("account").alias("subsidiary_of"))
        .agg(F.min("surviving_account").alias("parent"))
    )
    parent = F.coalesce("parent", "subsidiary_of")
    return (
        companies.join(deals, "company")
        .join(parents, "subsidiary_of", "left")
        .select(
            "surviving_account",
            "merged_accounts",
            "deals",
            *INHERITED[:-1],
            F.when(parent != F.col("surviving_account"), parent).alias("subsidiary_of"),
        )
    )


def under_surviving_names(current: DataFrame, survivors: DataFrame) -> DataFrame:
    """The current pipeline with each account replaced by its survivor."""
    names = survivors.filter("account is not null").select("account", "surviving_account").distinct()
    return (
        current.join(names, "account", "left")
        .withColumn("account", F.coalesce("surviving_account", "account"))
        .select(*current.columns)
    )
