"""The purge queue: dormant users in no clan whom no guard column protects.

Guards are merged before the anti join: ``x NOT IN A AND x NOT IN B`` equals
``x NOT IN (A UNION ALL B)``, so all guard columns are stacked into one key
column, deduplicated with a partial aggregate (a user named in millions of
payment rows costs one row per partition), and joined once. The NULL test of
SQL ``NOT IN`` is a count over the same stacked column. Tiers
do not overlap, so one CASE cutoff replaces one pass per tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.operators.dormancy import (
    dormant_by_latest_logon,
    dormant_entities,
)
from lapse.operators.relational import not_in, stack_columns
from lapse.policy import TierPolicy


def guard_values(guards: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """All guard columns stacked as ``(guard, userid)`` rows, repeats kept."""
    return stack_columns(guards, label="guard", value="userid")


def protected_keys(guard_rows: DataFrame) -> DataFrame:
    """Distinct values across the guard columns; NULL appears once if present."""
    return guard_rows.select("userid").distinct()


def purge_candidates(users: DataFrame, logons: DataFrame, guard_rows: DataFrame,
                     policy: TierPolicy, as_of, dormancy: str = "any",
                     guard_summary: tuple[int, int] | None = None) -> DataFrame:
    """Queue of users to purge: userid, level, tier, cutoff.

    ``dormancy="any"`` follows the queue rule (some logon row is older than
    the cutoff); ``"latest"`` requires the latest logon to be older. A NULL in
    any guard column queues nobody; an empty guard protects nobody.
    ``guard_summary`` is ``(rows, NULL rows)`` of the stacked guard column
    when the caller knows it; otherwise it is counted.
    """
    if dormancy == "any":
        dormant = dormant_entities(users, logons, policy, as_of, clanless=True)
    elif dormancy == "latest":
        dormant = dormant_by_latest_logon(users, logons, policy, as_of, clanless=True) \
            .drop("last_logon")
    else:
        raise ValueError(f"unknown dormancy reading {dormancy!r}")
    return not_in(dormant, "userid", guard_rows, "userid", guard_summary)


def tier_counts(candidates: DataFrame, policy: TierPolicy) -> DataFrame:
    """Candidates and the sum of their ids per tier; every tier present."""
    spark = candidates.sparkSession
    tiers = spark.createDataFrame([(t.name, i) for i, t in enumerate(policy.tiers)],
                                  "tier string, tier_order int")
    counts = candidates.groupBy("tier").agg(F.count(F.lit(1)).alias("candidates"),
                                            F.sum("userid").alias("sum_userid"))
    return tiers.join(F.broadcast(counts), "tier", "left").select(
        "tier",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("sum_userid", F.lit(0)).cast("bigint").alias("sum_userid"),
    )
