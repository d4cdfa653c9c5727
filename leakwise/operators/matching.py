"""Entity resolution: attaching leads to CRM accounts by company name.

All matching runs on *distinct normalised names*, not on leads: the name
table is far smaller than the lead table, and the hot account (whose name
a tenth of all leads carry) collapses to a handful of rows before any
shuffle.  Results are joined back to the leads at the end, with the leads of
frequent names split into slices.

Fuzzy candidates need equal first characters and one name inside the other.
Instead of comparing every lead name with every account name, each name
emits its substrings that start with its own first character and whose
length occurs on the other side; an equi-join of those substrings with the
other side's full names finds exactly the containing pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakwise.functions.text import norm_name
from leakwise.operators.staging import one_per_key
from leakwise.sources.tables import checkpoint_root

EXACT = "exact_name_match"
LEAD_PREFIX = "lead_prefix_account_match"
ACCOUNT_PREFIX = "account_prefix_lead_match"
LEAD_CONTAINS = "lead_contains_account_match"
ACCOUNT_CONTAINS = "account_contains_lead_match"
UNMATCHED = "unmatched"

#: Match types with their confidence, strongest rule first.
MATCH_RULES = [
    (EXACT, 1.00),
    (LEAD_PREFIX, 0.92),
    (ACCOUNT_PREFIX, 0.90),
    (LEAD_CONTAINS, 0.82),
    (ACCOUNT_CONTAINS, 0.80),
]


#: Slices into which the leads of one name are split at most.
MOST_SLICES = 1000


def confidence_band(conf: Column) -> Column:
    """high at >= 0.95, medium at >= 0.85, otherwise low."""
    return (
        F.when(conf >= 0.95, "high").when(conf >= 0.85, "medium").otherwise("low")
    )


def lead_name_keys(leads: DataFrame) -> DataFrame:
    """Leads with their normalised company name ``L`` (null when empty)."""
    n = norm_name(F.col("company_name"))
    return leads.withColumn("L", F.when(n != "", n))


def count_names(keyed: DataFrame) -> DataFrame:
    """Each name ``L`` of the leads with its number of leads, the null name
    included.  Several steps read this table, which is far smaller than the
    leads, so it is materialised in the shared checkpoint folder."""
    checkpoint_root(keyed.sparkSession)
    return keyed.groupBy("L").agg(F.count("*").alias("n_leads")).checkpoint()


def join_names(keyed: DataFrame, names: DataFrame, counts: DataFrame, how: str = "inner") -> DataFrame:
    """Join leads with rows of ``names`` on ``L``, however many share a name.

    A name that more than a thousandth of the leads carry is cut into slices of
    at most a thousandth each.  Fewer than a thousand names can be that
    frequent, so their list is broadcast.  Leads without a name match nothing
    and are spread alike.
    """
    total = counts.agg(F.sum("n_leads")).scalar()
    slices = F.ceil(F.col("n_leads") * MOST_SLICES / total)
    frequent = F.broadcast(
        counts.filter(F.col("L").isNotNull() & (F.col("n_leads") * MOST_SLICES > total)).select(
            "L", slices.cast("int").alias("_slices")
        )
    )
    n_slices = F.when(F.col("L").isNull(), MOST_SLICES).otherwise(F.coalesce("_slices", F.lit(1)))
    leads = keyed.join(frequent, "L", "left").withColumn("_slice", F.pmod(F.hash("lead_id"), n_slices))
    copies = names.join(frequent, "L", "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    return leads.drop("_slices").join(copies.drop("_slices"), ["L", "_slice"], how).drop("_slice")


def account_names(accounts: DataFrame) -> DataFrame:
    """Distinct (account, normalised name ``A``) with a non-empty ``A``."""
    n = norm_name(F.col("account"))
    return (
        accounts.select("account", n.alias("A"))
        .filter(F.col("account").isNotNull() & (F.col("A") != ""))
        .distinct()
    )


def _shapes(names: DataFrame, col: str) -> DataFrame:
    """Distinct (first character, length) of a name column.

    Bounded by the alphabet times the longest name, whatever the data size,
    so it is safe to broadcast.
    """
    return (
        names.select(
            F.substring(F.col(col), 1, 1).alias("_fc"),
            F.length(F.col(col)).alias("_len"),
        )
        .distinct()
    )


def _anchored_substrings(names: DataFrame, col: str, other_shapes: DataFrame) -> DataFrame:
    """Substrings of ``col`` that start with its own first character and
    whose length is a length of an other-side name with that character."""
    positions = names.select(
        F.col(col).alias("_name"),
        F.explode(
            F.filter(
                F.sequence(F.lit(1), F.length(F.col(col))),
                lambda i: F.substr(F.col(col), i, F.lit(1))
                == F.substring(F.col(col), 1, 1),
            )
        ).alias("_pos"),
    ).withColumn("_fc", F.substring(F.col("_name"), 1, 1))
    cand = positions.join(
        F.broadcast(other_shapes),
        (positions["_fc"] == other_shapes["_fc"])
        & (positions["_pos"] + other_shapes["_len"] - 1 <= F.length(positions["_name"])),
    )
    return cand.select(
        F.col("_name"),
        F.substr(F.col("_name"), F.col("_pos"), F.col("_len")).alias("_sub"),
    )


def name_pairs(lead_names: DataFrame, acct_names: DataFrame) -> DataFrame:
    """All (L, A) with equal first characters where one contains the other.

    ``lead_names`` has a column ``L``, ``acct_names`` a column ``A``; both
    must be distinct and non-empty.  The result equals comparing every L with every
    A, without the quadratic pair count.
    """
    lnames = lead_names.select("L")
    anames = acct_names.select("A")
    # A inside L: substrings of L joined to whole account names.
    a_in_l = _anchored_substrings(lnames, "L", _shapes(anames, "A"))
    a_in_l = a_in_l.join(anames, a_in_l["_sub"] == anames["A"]).select(
        F.col("_name").alias("L"), F.col("A")
    )
    # L inside A: substrings of A joined to whole lead names.
    l_in_a = _anchored_substrings(anames, "A", _shapes(lnames, "L"))
    l_in_a = l_in_a.join(lnames, l_in_a["_sub"] == lnames["L"]).select(
        F.col("L"), F.col("_name").alias("A")
    )
    return a_in_l.unionByName(l_in_a).distinct()


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Type and confidence of each containing (L, A) pair; first rule wins."""
    L, A = F.col("L"), F.col("A")
    mtype = (
        F.when(L == A, EXACT)
        .when(L.startswith(A), LEAD_PREFIX)
        .when(A.startswith(L), ACCOUNT_PREFIX)
        .when(L.contains(A), LEAD_CONTAINS)
        .when(A.contains(L), ACCOUNT_CONTAINS)
    )
    conf = F.lit(None).cast("double")
    for name, value in reversed(MATCH_RULES):
        conf = F.when(mtype == name, F.lit(value)).otherwise(conf)
    return (
        pairs.withColumn("match_type", mtype)
        .withColumn("match_confidence", conf.cast("double"))
        .filter(F.col("match_type").isNotNull())
    )


def name_candidates(counts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Scored name-level candidates (L, account, A, type, confidence) for the
    lead names of ``counts``."""
    anames = account_names(accounts)
    lnames = counts.select("L").filter(F.col("L").isNotNull())
    scored = score_pairs(name_pairs(lnames, anames.select("A").distinct()))
    return scored.join(anames, "A").select(
        "L", "account", "A", "match_type", "match_confidence"
    )


def best_per_name(candidates: DataFrame) -> DataFrame:
    """One candidate per L: highest confidence, then longest A, then the
    smallest account by code point.

    A grouped minimum over an ordering struct combines map-side, so a name
    with very many candidates never gathers them in one task.
    """
    best = candidates.groupBy("L").agg(
        F.min(
            F.struct(
                (-F.col("match_confidence")).alias("nc"),
                (-F.length("A")).alias("nl"),
                F.col("account").alias("account"),
                F.col("match_type").alias("match_type"),
                F.col("match_confidence").alias("match_confidence"),
            )
        ).alias("b")
    )
    return best.select(
        "L",
        F.col("b.account").alias("account"),
        F.col("b.match_type").alias("match_type"),
        F.col("b.match_confidence").alias("match_confidence"),
    )


def exact_matches(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every (lead, account) with equal normalised names; an unmatched lead
    gives one row with a null account, type unmatched, confidence 0."""
    keyed = lead_name_keys(leads).select("lead_id", "L")
    anames = account_names(accounts).withColumnRenamed("A", "L")
    hits = join_names(keyed, anames, count_names(keyed), "left")
    return hits.select(
        "lead_id",
        F.col("account"),
        F.when(F.col("account").isNotNull(), EXACT).otherwise(UNMATCHED).alias("match_type"),
        F.when(F.col("account").isNotNull(), 1.0).otherwise(0.0).cast("double").alias("match_confidence"),
    )


def fuzzy_candidates(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every qualifying (lead, account) pair with its type and confidence."""
    keyed = lead_name_keys(leads).select("lead_id", "L")
    counts = count_names(keyed)
    return join_names(keyed, name_candidates(counts, accounts), counts).select(
        "lead_id", "account", "match_type", "match_confidence"
    )


def best_fuzzy(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """One best fuzzy candidate per lead that has any."""
    keyed = lead_name_keys(leads).select("lead_id", "L")
    counts = count_names(keyed)
    return join_names(keyed, best_per_name(name_candidates(counts, accounts)), counts).select(
        "lead_id", "account", "match_type", "match_confidence"
    )


def resolve_leads(leads: DataFrame, accounts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Resolve every lead to at most one account; ``keep`` names lead columns
    that the result has besides its own.

    Exact name equality wins (strategy deterministic, smallest account);
    otherwise the best fuzzy candidate (strategy fuzzy); otherwise
    unmatched.  Because an exact pair always ranks first among a name's
    candidates and all exact accounts share one name length, the best
    candidate per name already is the deterministic choice when one exists.
    sector and office_location come from the chosen account.
    """
    keyed = lead_name_keys(leads)
    counts = count_names(keyed)
    best = best_per_name(name_candidates(counts, accounts))
    acct_attrs = accounts.select(
        "account",
        F.lower(F.trim(F.col("sector"))).alias("sector"),
        F.col("office_location"),
    )
    best = best.join(one_per_key(acct_attrs, "account"), "account", "left")
    joined = join_names(keyed, best, counts, "left")
    matched = F.col("account").isNotNull()
    strategy = (
        F.when(~matched, UNMATCHED)
        .when(F.col("match_type") == EXACT, "deterministic")
        .otherwise("fuzzy")
    )
    conf = F.when(matched, F.col("match_confidence")).otherwise(F.lit(0.0))
    return joined.select(
        "lead_id",
        "company_name",
        "utm_source",
        "utm_campaign",
        "created_at",
        "account",
        "sector",
        "office_location",
        F.when(matched, F.col("match_type")).otherwise(UNMATCHED).alias("match_type"),
        strategy.alias("match_strategy"),
        conf.cast("double").alias("match_confidence"),
        confidence_band(conf).alias("match_confidence_band"),
        *keep,
    )


def unmatched(resolved: DataFrame) -> DataFrame:
    """Leads that neither exact nor fuzzy matching attaches to an account."""
    return resolved.filter(F.col("match_strategy") == UNMATCHED).select(
        "lead_id",
        "company_name",
        F.lit(None).cast("string").alias("account"),
        F.lit(UNMATCHED).alias("match_type"),
        F.lit(UNMATCHED).alias("match_strategy"),
        F.lit(0.0).alias("match_confidence"),
    )
