"""Dormancy reports of the game: tiers, logons and inactive users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.time import ts_lit
from lapse.operators.dormancy import (
    dormant_by_latest_logon as latest_dormant,
    dormant_entities as any_dormant,
    logon_summary,
    tiered_users,
)
from lapse.plans.common import AS_OF, Tables
from lapse.policy import GAME_TIERS

NO_TIER = "none"
QUANTILE_ACCURACY = 100_000

# --- the same results as SQL statements (DuckDB), checked by the tests -----------

TIER_CASE_SQL = """CASE WHEN level = 0 THEN 'week' WHEN level >= 1 AND level < 4 THEN 'month'
     WHEN level >= 4 AND level < 8 THEN 'half_year' ELSE 'none' END"""

CUTOFF_CASE_SQL = """CASE WHEN level = 0 THEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY
     WHEN level >= 1 AND level < 4 THEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 MONTH
     WHEN level >= 4 AND level < 8 THEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 6 MONTH END"""

USERS_BY_TIER_SQL = f"""
SELECT t.tier, CAST(count(u.id) AS BIGINT) AS users,
       CAST(count(u.id) FILTER (WHERE u.clanid IS NULL) AS BIGINT) AS clanless
FROM (VALUES ('week'), ('month'), ('half_year'), ('none')) t(tier)
LEFT JOIN (SELECT id, clanid, {TIER_CASE_SQL} AS tier FROM users) u ON u.tier = t.tier
GROUP BY t.tier
"""

DORMANT_ENTITIES_SQL = f"""
SELECT u.id AS userid, u.level, u.cutoff
FROM (SELECT id, level, {CUTOFF_CASE_SQL} AS cutoff FROM users) u
WHERE u.cutoff IS NOT NULL AND EXISTS (
  SELECT 1 FROM userlogons l WHERE l.userid = u.id AND l.lastentertime < u.cutoff)
"""

LATEST_LOGON_PER_USER_SQL = """
SELECT userid, max(lastentertime) AS last_logon, CAST(count(*) AS BIGINT) AS logon_rows
FROM userlogons GROUP BY userid
"""

DORMANT_BY_LATEST_LOGON_SQL = f"""
SELECT u.id AS userid, u.level, u.cutoff, l.last_logon
FROM (SELECT id, level, {CUTOFF_CASE_SQL} AS cutoff FROM users) u
JOIN (SELECT userid, max(lastentertime) AS last_logon FROM userlogons GROUP BY userid) l
  ON l.userid = u.id
WHERE l.last_logon < u.cutoff
"""

STALE_LOGON_FALSE_POSITIVES_SQL = f"""
SELECT u.id AS userid, u.level, u.cutoff, l.oldest_logon, l.last_logon
FROM (SELECT id, level, {CUTOFF_CASE_SQL} AS cutoff FROM users) u
JOIN (SELECT userid, min(lastentertime) AS oldest_logon, max(lastentertime) AS last_logon
      FROM userlogons GROUP BY userid) l ON l.userid = u.id
WHERE l.oldest_logon < u.cutoff AND l.last_logon >= u.cutoff
"""

LOGONS_WITH_LEVELS_SQL = """
SELECT l.userid, u.level, u.clanid, l.lastentertime
FROM userlogons l JOIN users u ON u.id = l.userid
"""

DORMANT_CLAN_MEMBERS_SQL = f"""
WITH dormant AS ({DORMANT_ENTITIES_SQL})
SELECT clanid, CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE id IN (SELECT userid FROM dormant)) AS BIGINT)
         AS dormant_members
FROM users WHERE clanid IS NOT NULL GROUP BY clanid
"""

USERS_WITHOUT_LOGONS_SQL = """
SELECT u.id, u.level, u.clanid, u.registered,
  CAST((SELECT count(*) FROM userlogons l WHERE l.userid = u.id AND l.lastentertime IS NULL)
       AS BIGINT) AS null_time_rows
FROM users u
WHERE NOT EXISTS (SELECT 1 FROM userlogons l
                  WHERE l.userid = u.id AND l.lastentertime IS NOT NULL)
"""


# --- queries ------------------------------------------------------------------


def users_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Users and clanless users per dormancy tier; all tiers and ``none`` present."""
    users = Tables(spark, root)["users"]
    tier = F.coalesce(GAME_TIERS.tier_name(F.col("level")), F.lit(NO_TIER))
    counts = users.groupBy(tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("clanid").isNull()).alias("clanless"))
    names = GAME_TIERS.names + [NO_TIER]
    dim = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "tier string, tier_order int")
    return dim.join(F.broadcast(counts), "tier", "left").select(
        "tier", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("users", "clanless")])


def dormant_entities(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Users with some logon row older than their tier's cutoff (clan and guards ignored)."""
    tables = Tables(spark, root)
    return any_dormant(tables["users"], tables["userlogons"], GAME_TIERS, as_of) \
        .select("userid", "level", "cutoff")


def latest_logon_per_user(spark: SparkSession, root: str) -> DataFrame:
    """One row per logon user id: latest non-NULL time and the number of rows."""
    summary = logon_summary(Tables(spark, root)["userlogons"])
    return summary.select("userid", "last_logon", "logon_rows")


def dormant_by_latest_logon(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Users whose latest logon is older than their tier's cutoff."""
    tables = Tables(spark, root)
    return latest_dormant(tables["users"], tables["userlogons"], GAME_TIERS, as_of) \
        .select("userid", "level", "cutoff", "last_logon")


def stale_logon_false_positives(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Users dormant by an old logon row although a later row is past the cutoff."""
    tables = Tables(spark, root)
    people = tiered_users(tables["users"], GAME_TIERS, as_of)
    span = tables["userlogons"].groupBy("userid").agg(
        F.min("lastentertime").alias("oldest_logon"), F.max("lastentertime").alias("last_logon"))
    return people.join(span, "userid").where(
        (F.col("oldest_logon") < F.col("cutoff")) & (F.col("last_logon") >= F.col("cutoff"))
    ).select("userid", "level", "cutoff", "oldest_logon", "last_logon")


def logons_with_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each logon row of an existing user with that user's level and clan."""
    tables = Tables(spark, root)
    users = tables["users"].select(F.col("id").alias("userid"), "level", "clanid")
    return tables["userlogons"].join(users, "userid") \
        .select("userid", "level", "clanid", "lastentertime")


def dormant_clan_members(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per clan: members, and members dormant by the tier rules (kept only by their clan)."""
    tables = Tables(spark, root)
    dormant = any_dormant(tables["users"], tables["userlogons"], GAME_TIERS, as_of) \
        .select(F.col("userid").alias("id"), F.lit(True).alias("dormant"))
    members = tables["users"].where(F.col("clanid").isNotNull()).select("id", "clanid")
    return members.join(dormant, "id", "left").groupBy("clanid").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("dormant")).alias("dormant_members"))


def users_without_logons(spark: SparkSession, root: str) -> DataFrame:
    """Users that can never be queued: no logon row with a recorded time."""
    tables = Tables(spark, root)
    summary = tables["userlogons"].groupBy(F.col("userid").alias("id")).agg(
        F.count("lastentertime").alias("timed_rows"),
        F.count_if(F.col("lastentertime").isNull()).alias("null_time_rows"))
    joined = tables["users"].join(summary, "id", "left")
    return joined.where(F.coalesce(F.col("timed_rows"), F.lit(0)) == 0).select(
        "id", "level", "clanid", "registered",
        F.coalesce("null_time_rows", F.lit(0)).cast("bigint").alias("null_time_rows"))


def approx_inactive_days_quantiles(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per tier: users with a logon time, and approximate median and 90th percentile idle days.

    ``percentile_approx`` keeps a bounded sketch per tier, so a tier holding
    most users never gathers its values in one task.
    """
    tables = Tables(spark, root)
    latest = tables["userlogons"].where(F.col("lastentertime").isNotNull()) \
        .groupBy("userid").agg(F.max("lastentertime").alias("last_logon"))
    users = tables["users"].select(
        F.col("id").alias("userid"),
        F.coalesce(GAME_TIERS.tier_name(F.col("level")), F.lit(NO_TIER)).alias("tier"))
    idle = F.timestamp_diff("MICROSECOND", F.col("last_logon"), ts_lit(as_of)) / F.lit(86_400e6)
    per_user = users.join(latest, "userid").select("tier", idle.alias("days_idle"))
    quantiles = F.percentile_approx("days_idle", [0.5, 0.9], QUANTILE_ACCURACY)
    return per_user.groupBy("tier").agg(F.count(F.lit(1)).alias("users"), quantiles.alias("q")) \
        .select("tier", "users", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))
