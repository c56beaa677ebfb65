"""Dormancy: which users have been inactive longer than their tier allows.

Two readings exist for logon tables with several rows per user. The queue rule
calls a user dormant when *any* logon row is older than the cutoff; the
stricter reading looks at the *latest* logon only. Both reduce the logon rows
to one summary row per user first (a map-side partial aggregate, so a user with
many rows costs one row per partition in the shuffle), then join the users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.policy import TierPolicy


def logon_summary(logons: DataFrame, user: str = "userid", ts: str = "lastentertime") -> DataFrame:
    """One row per user id: oldest and latest non-NULL time, row counts."""
    return logons.groupBy(F.col(user).alias("userid")).agg(
        F.min(ts).alias("oldest_logon"),
        F.max(ts).alias("last_logon"),
        F.count(F.lit(1)).alias("logon_rows"),
        F.count_if(F.col(ts).isNull()).alias("null_time_rows"),
    )


def with_tier(users: DataFrame, policy: TierPolicy, as_of, level: str = "level") -> DataFrame:
    """Add ``tier`` (NULL outside every band) and ``cutoff`` columns."""
    return users.withColumn("tier", policy.tier_name(F.col(level))) \
        .withColumn("cutoff", policy.cutoff(F.col(level), as_of))


def tiered_users(users: DataFrame, policy: TierPolicy, as_of, clanless: bool = False,
                 key: str = "id", level: str = "level", clan: str = "clanid") -> DataFrame:
    """Users whose level falls in a tier: userid, level, tier, cutoff.

    The level range and the clan test are plain column predicates, so they
    reach the Parquet scan as pushed filters.
    """
    rows = users.where(policy.in_any_tier(F.col(level)))
    if clanless:
        rows = rows.where(F.col(clan).isNull())
    return with_tier(rows.select(F.col(key).alias("userid"), F.col(level).alias("level")),
                     policy, as_of, "level")


def oldest_logon_before(logons: DataFrame, policy: TierPolicy, as_of,
                        user: str = "userid", ts: str = "lastentertime") -> DataFrame:
    """Per user, the oldest logon among those older than the loosest cutoff.

    A time at or after the loosest cutoff can never make anyone dormant, so
    those rows are filtered at the scan before the aggregate.
    """
    old = logons.where(F.col(ts) < policy.loosest_cutoff(as_of))
    return old.groupBy(F.col(user).alias("userid")).agg(F.min(ts).alias("oldest_logon"))


def dormant_entities(users: DataFrame, logons: DataFrame, policy: TierPolicy, as_of,
                     clanless: bool = False) -> DataFrame:
    """Users with some logon row strictly before their cutoff: userid, level, tier, cutoff.

    NULL times never count; users without logon rows never qualify; a later
    logon row does not cancel an old one.
    """
    people = tiered_users(users, policy, as_of, clanless=clanless)
    oldest = oldest_logon_before(logons, policy, as_of)
    joined = people.join(oldest, "userid")
    return joined.where(F.col("oldest_logon") < F.col("cutoff")) \
        .select("userid", "level", "tier", "cutoff")


def dormant_by_latest_logon(users: DataFrame, logons: DataFrame, policy: TierPolicy, as_of,
                            clanless: bool = False) -> DataFrame:
    """Users whose latest non-NULL logon is strictly before their cutoff.

    Columns: userid, level, tier, cutoff, last_logon.
    """
    people = tiered_users(users, policy, as_of, clanless=clanless)
    latest = logons.groupBy(F.col("userid")).agg(F.max("lastentertime").alias("last_logon"))
    joined = people.join(latest, "userid")
    return joined.where(F.col("last_logon") < F.col("cutoff")) \
        .select("userid", "level", "tier", "cutoff", "last_logon")
