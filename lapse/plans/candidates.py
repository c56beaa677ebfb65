"""Purge queue reports of the game: who is queued, why, and what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.time import plus_seconds, ts_lit
from lapse.operators import candidates as ops
from lapse.operators.dormancy import dormant_entities, tiered_users
from lapse.operators.relational import keep_keys, not_in
from lapse.plans.common import (AS_OF, Tables, guard_frames, guard_rows, guard_summary,
                                sweep_drops_nulls)
from lapse.policy import GAME_GUARDS, GAME_TIERS
from lapse.session import cut_lineage
from lapse.sources.tables import EVENT_TIME

SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 20260701

# --- the same results as SQL statements (DuckDB), checked by the tests -----------

SWEPT_GUARD_TABLES_SQL = """
n24 AS (SELECT * FROM nonstop24payments WHERE userid IS NOT NULL),
psl AS (SELECT * FROM paymentsystemslog WHERE userid IN (SELECT id FROM users))"""

RAW_GUARD_TABLES_SQL = """
n24 AS (SELECT * FROM nonstop24payments),
psl AS (SELECT * FROM paymentsystemslog)"""

# Three tier inserts, each repeating every guard, as the queue rule is written.
PURGE_QUEUE_TEMPLATE_SQL = """
WITH {guard_tables},
logons AS (SELECT * FROM userlogons),
unguarded AS (
  SELECT id, level FROM users WHERE
    id NOT IN (SELECT sourceuserid FROM cashtransfer) AND
    id NOT IN (SELECT destuserid FROM cashtransfer) AND
    id NOT IN (SELECT userid FROM log_cash_gold) AND
    id NOT IN (SELECT userid FROM payments_app_store) AND
    id NOT IN (SELECT userid FROM n24) AND
    id NOT IN (SELECT userid FROM psl) AND
    clanid IS NULL)
SELECT id AS userid, 'week' AS tier FROM unguarded WHERE level = 0 AND id IN
  (SELECT userid FROM logons WHERE lastentertime < TIMESTAMP '{as_of}' - INTERVAL 7 DAY)
UNION ALL
SELECT id, 'month' FROM unguarded WHERE level > 0 AND level < 4 AND id IN
  (SELECT userid FROM logons WHERE lastentertime < TIMESTAMP '{as_of}' - INTERVAL 1 MONTH)
UNION ALL
SELECT id, 'half_year' FROM unguarded WHERE level >= 4 AND level < 8 AND id IN
  (SELECT userid FROM logons WHERE lastentertime < TIMESTAMP '{as_of}' - INTERVAL 6 MONTH)
"""

PURGE_QUEUE_SQL = PURGE_QUEUE_TEMPLATE_SQL.format(
    guard_tables=SWEPT_GUARD_TABLES_SQL, as_of="2026-07-01 00:00:00")

PURGE_CANDIDATES_SQL = f"SELECT userid FROM ({PURGE_QUEUE_SQL}) q"

PURGE_CANDIDATES_UNSWEPT_SQL = "SELECT userid FROM ({}) q".format(
    PURGE_QUEUE_TEMPLATE_SQL.format(guard_tables=RAW_GUARD_TABLES_SQL, as_of="2026-07-01 00:00:00"))

PURGE_CANDIDATES_BY_TIER_SQL = f"""
SELECT t.tier, CAST(count(q.userid) AS BIGINT) AS candidates,
       CAST(coalesce(sum(q.userid), 0) AS BIGINT) AS sum_userid
FROM (VALUES ('week'), ('month'), ('half_year')) t(tier)
LEFT JOIN ({PURGE_QUEUE_SQL}) q ON q.tier = t.tier
GROUP BY t.tier
"""

PURGE_CANDIDATES_BY_LATEST_LOGON_SQL = "SELECT userid FROM ({}) q".format(
    PURGE_QUEUE_TEMPLATE_SQL.format(guard_tables=SWEPT_GUARD_TABLES_SQL, as_of="2026-07-01 00:00:00")
    .replace("logons AS (SELECT * FROM userlogons)",
             "logons AS (SELECT userid, max(lastentertime) AS lastentertime "
             "FROM userlogons GROUP BY userid)"))

SWEPT_GUARD_VALUES_SQL = f"""
WITH {SWEPT_GUARD_TABLES_SQL},
guards AS (
  SELECT 'cashtransfer.sourceuserid' AS guard, sourceuserid AS userid FROM cashtransfer
  UNION ALL SELECT 'cashtransfer.destuserid', destuserid FROM cashtransfer
  UNION ALL SELECT 'log_cash_gold.userid', userid FROM log_cash_gold
  UNION ALL SELECT 'payments_app_store.userid', userid FROM payments_app_store
  UNION ALL SELECT 'nonstop24payments.userid', userid FROM n24
  UNION ALL SELECT 'paymentsystemslog.userid', userid FROM psl)
"""

DISTINCT_GUARD_KEYS_SQL = SWEPT_GUARD_VALUES_SQL + "SELECT DISTINCT userid FROM guards"

EXCLUDE_REFERENCED_SQL = f"""
WITH {SWEPT_GUARD_TABLES_SQL}
SELECT id AS userid FROM users WHERE
  id NOT IN (SELECT sourceuserid FROM cashtransfer) AND
  id NOT IN (SELECT destuserid FROM cashtransfer) AND
  id NOT IN (SELECT userid FROM log_cash_gold) AND
  id NOT IN (SELECT userid FROM payments_app_store) AND
  id NOT IN (SELECT userid FROM n24) AND
  id NOT IN (SELECT userid FROM psl)
"""

NOT_IN_PAYMENT_USERS_SQL = """
SELECT id AS userid FROM users WHERE id NOT IN (SELECT userid FROM nonstop24payments)
"""

NULL_GUARD_BLOCKERS_SQL = f"""
WITH {SWEPT_GUARD_TABLES_SQL},
raw AS (
  SELECT 'cashtransfer.sourceuserid' AS guard, count(*) - count(sourceuserid) AS n FROM cashtransfer
  UNION ALL SELECT 'cashtransfer.destuserid', count(*) - count(destuserid) FROM cashtransfer
  UNION ALL SELECT 'log_cash_gold.userid', count(*) - count(userid) FROM log_cash_gold
  UNION ALL SELECT 'payments_app_store.userid', count(*) - count(userid) FROM payments_app_store
  UNION ALL SELECT 'nonstop24payments.userid', count(*) - count(userid) FROM nonstop24payments
  UNION ALL SELECT 'paymentsystemslog.userid', count(*) - count(userid) FROM paymentsystemslog),
swept AS (
  SELECT 'cashtransfer.sourceuserid' AS guard, count(*) - count(sourceuserid) AS n FROM cashtransfer
  UNION ALL SELECT 'cashtransfer.destuserid', count(*) - count(destuserid) FROM cashtransfer
  UNION ALL SELECT 'log_cash_gold.userid', count(*) - count(userid) FROM log_cash_gold
  UNION ALL SELECT 'payments_app_store.userid', count(*) - count(userid) FROM payments_app_store
  UNION ALL SELECT 'nonstop24payments.userid', count(*) - count(userid) FROM n24
  UNION ALL SELECT 'paymentsystemslog.userid', count(*) - count(userid) FROM psl)
SELECT raw.guard, CAST(raw.n AS BIGINT) AS raw_nulls, CAST(swept.n AS BIGINT) AS swept_nulls,
       swept.n > 0 AS blocks
FROM raw JOIN swept USING (guard)
"""

DORMANT_CLANLESS_SQL = """
dormant AS (
  SELECT id AS userid FROM users u WHERE clanid IS NULL AND (
    (level = 0 AND id IN (SELECT userid FROM userlogons
       WHERE lastentertime < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY)) OR
    (level > 0 AND level < 4 AND id IN (SELECT userid FROM userlogons
       WHERE lastentertime < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 MONTH)) OR
    (level >= 4 AND level < 8 AND id IN (SELECT userid FROM userlogons
       WHERE lastentertime < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 6 MONTH))))"""

GUARD_HIT_COUNTS_SQL = SWEPT_GUARD_VALUES_SQL.rstrip() + f""",
{DORMANT_CLANLESS_SQL},
pairs AS (SELECT DISTINCT guard, userid FROM guards WHERE userid IS NOT NULL),
hits AS (SELECT p.guard, p.userid, count(*) OVER (PARTITION BY p.userid) AS n_guards
         FROM pairs p JOIN dormant d ON p.userid = d.userid)
SELECT g.guard,
  CAST((SELECT count(*) FROM guards x WHERE x.guard = g.guard AND x.userid IS NULL) AS BIGINT)
    AS null_values,
  CAST((SELECT count(*) FROM pairs x WHERE x.guard = g.guard) AS BIGINT) AS distinct_users,
  CAST((SELECT count(*) FROM hits x WHERE x.guard = g.guard) AS BIGINT) AS protected,
  CAST((SELECT count(*) FROM hits x WHERE x.guard = g.guard AND x.n_guards = 1) AS BIGINT)
    AS only_guard
FROM (VALUES ('cashtransfer.sourceuserid'), ('cashtransfer.destuserid'), ('log_cash_gold.userid'),
             ('payments_app_store.userid'), ('nonstop24payments.userid'),
             ('paymentsystemslog.userid')) g(guard)
"""

CANDIDATE_EXPLAIN_SQL = SWEPT_GUARD_VALUES_SQL.rstrip() + f""",
queue AS ({PURGE_QUEUE_SQL}),
tiered AS (
  SELECT id AS userid, level,
    CASE WHEN level = 0 THEN 'week' WHEN level BETWEEN 1 AND 3 THEN 'month'
         ELSE 'half_year' END AS tier,
    CASE WHEN level = 0 THEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 7 DAY
         WHEN level BETWEEN 1 AND 3 THEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 MONTH
         ELSE TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 6 MONTH END AS cutoff
  FROM users WHERE clanid IS NULL AND level >= 0 AND level < 8),
span AS (SELECT userid, min(lastentertime) AS oldest_logon, max(lastentertime) AS last_logon
         FROM userlogons WHERE lastentertime IS NOT NULL GROUP BY userid)
SELECT t.userid, t.level, t.tier, t.cutoff, s.oldest_logon, s.last_logon,
       s.oldest_logon < t.cutoff AS dormant,
       t.userid IN (SELECT userid FROM guards WHERE userid IS NOT NULL) AS guarded,
       t.userid IN (SELECT userid FROM queue) AS queued
FROM tiered t JOIN span s ON s.userid = t.userid
"""

UPCOMING_CANDIDATES_SQL = """
WITH later AS ({later}), now AS ({now})
SELECT u.id AS userid, u.level,
       (SELECT min(lastentertime) FROM userlogons l WHERE l.userid = u.id) AS oldest_logon
FROM users u
WHERE u.id IN (SELECT userid FROM later) AND u.id NOT IN (SELECT userid FROM now)
""".format(
    later=PURGE_QUEUE_TEMPLATE_SQL.format(guard_tables=SWEPT_GUARD_TABLES_SQL,
                                          as_of="2026-07-08 00:00:00"),
    now=PURGE_QUEUE_SQL)

CANDIDATE_HOLDINGS_SQL = f"""
WITH queue AS ({PURGE_QUEUE_SQL})
SELECT q.userid,
  (SELECT c.balance FROM usercash c WHERE c.userid = q.userid) AS balance,
  CAST((SELECT count(*) FROM inventory i WHERE i.userid = q.userid) AS BIGINT) AS items,
  CAST(coalesce((SELECT sum(price) FROM inventory i WHERE i.userid = q.userid), 0)
       AS DECIMAL(22,2)) AS items_value
FROM queue q
"""

QUEUE_RECHECK_SQL = """
WITH n24 AS (SELECT * FROM nonstop24payments WHERE userid IS NOT NULL
               AND (paid IS NULL OR paid <= TIMESTAMP '2026-06-20 00:00:00')),
psl AS (SELECT * FROM paymentsystemslog WHERE userid IN (SELECT id FROM users)
               AND (logged IS NULL OR logged <= TIMESTAMP '2026-06-20 00:00:00')),
ct AS (SELECT * FROM cashtransfer WHERE sent IS NULL OR sent <= TIMESTAMP '2026-06-20 00:00:00'),
gold AS (SELECT * FROM log_cash_gold WHERE logged IS NULL
               OR logged <= TIMESTAMP '2026-06-20 00:00:00'),
app AS (SELECT * FROM payments_app_store WHERE purchased IS NULL
               OR purchased <= TIMESTAMP '2026-06-20 00:00:00'),
logons AS (SELECT * FROM userlogons WHERE lastentertime IS NULL
               OR lastentertime <= TIMESTAMP '2026-06-20 00:00:00'),
unguarded AS (
  SELECT id, level FROM users WHERE
    id NOT IN (SELECT sourceuserid FROM ct) AND id NOT IN (SELECT destuserid FROM ct) AND
    id NOT IN (SELECT userid FROM gold) AND id NOT IN (SELECT userid FROM app) AND
    id NOT IN (SELECT userid FROM n24) AND id NOT IN (SELECT userid FROM psl) AND
    clanid IS NULL),
q AS (
  SELECT id AS userid FROM unguarded WHERE level = 0 AND id IN (SELECT userid FROM logons
    WHERE lastentertime < TIMESTAMP '2026-06-20 00:00:00' - INTERVAL 7 DAY)
  UNION ALL SELECT id FROM unguarded WHERE level > 0 AND level < 4 AND id IN (SELECT userid
    FROM logons WHERE lastentertime < TIMESTAMP '2026-06-20 00:00:00' - INTERVAL 1 MONTH)
  UNION ALL SELECT id FROM unguarded WHERE level >= 4 AND level < 8 AND id IN (SELECT userid
    FROM logons WHERE lastentertime < TIMESTAMP '2026-06-20 00:00:00' - INTERVAL 6 MONTH)),
flags AS (
  SELECT userid,
    userid IN (SELECT userid FROM userlogons
               WHERE lastentertime > TIMESTAMP '2026-06-20 00:00:00') AS logged_in_after,
    userid IN (
      SELECT sourceuserid FROM cashtransfer WHERE sent > TIMESTAMP '2026-06-20 00:00:00'
      UNION ALL SELECT destuserid FROM cashtransfer WHERE sent > TIMESTAMP '2026-06-20 00:00:00'
      UNION ALL SELECT userid FROM log_cash_gold WHERE logged > TIMESTAMP '2026-06-20 00:00:00'
      UNION ALL SELECT userid FROM payments_app_store
                WHERE purchased > TIMESTAMP '2026-06-20 00:00:00'
      UNION ALL SELECT userid FROM nonstop24payments WHERE paid > TIMESTAMP '2026-06-20 00:00:00'
      UNION ALL SELECT userid FROM paymentsystemslog
                WHERE logged > TIMESTAMP '2026-06-20 00:00:00') AS paid_after
  FROM q)
SELECT userid, coalesce(logged_in_after, false) AS logged_in_after,
       coalesce(paid_after, false) AS paid_after
FROM flags WHERE coalesce(logged_in_after, false) OR coalesce(paid_after, false)
"""


# --- queries ------------------------------------------------------------------


def candidate_queue(tables: Tables, as_of=AS_OF, dormancy: str = "any", swept: bool = True,
                    guards=GAME_GUARDS, policy=GAME_TIERS, logons: DataFrame | None = None,
                    visible_at=None) -> DataFrame:
    """The purge queue with each user's level, tier and cutoff."""
    rows = guard_rows(tables, guards, swept, visible_at)
    summary = guard_summary(tables, guards, swept, visible_at)
    return ops.purge_candidates(tables["users"],
                                tables["userlogons"] if logons is None else logons,
                                rows, policy, as_of, dormancy, summary)


def purge_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Users to purge: dormant by their level's tier, in no clan, never named by a guard."""
    return candidate_queue(Tables(spark, root)).select("userid")


def purge_candidates_by_latest_logon(spark: SparkSession, root: str) -> DataFrame:
    """The queue when dormancy is judged by each user's latest logon only."""
    return candidate_queue(Tables(spark, root), dormancy="latest").select("userid")


def purge_candidates_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Candidates and the sum of their ids per dormancy tier; every tier present."""
    return ops.tier_counts(candidate_queue(Tables(spark, root)), GAME_TIERS)


def purge_candidates_unswept(spark: SparkSession, root: str) -> DataFrame:
    """The queue over raw guard tables, as when the backup runs before the sweep."""
    return candidate_queue(Tables(spark, root), swept=False).select("userid")


def exclude_referenced(spark: SparkSession, root: str) -> DataFrame:
    """Users never named in any guard column (SQL NOT IN), whatever their activity."""
    tables = Tables(spark, root)
    users = tables["users"].select(F.col("id").alias("userid"))
    return not_in(users, "userid", guard_rows(tables), "userid", guard_summary(tables))


def distinct_guard_keys(spark: SparkSession, root: str) -> DataFrame:
    """The protected ids: distinct values across the swept guard columns, NULL once."""
    return ops.protected_keys(guard_rows(Tables(spark, root)))


def not_in_payment_users(spark: SparkSession, root: str) -> DataFrame:
    """Users absent from the raw cash-terminal payments, with SQL NOT IN semantics."""
    tables = Tables(spark, root)
    users = tables["users"].select(F.col("id").alias("userid"))
    return not_in(users, "userid", tables["nonstop24payments"], "userid")


def null_guard_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Per guard column, NULLs before and after the sweep; any swept NULL blocks the queue.

    The sweep's owner rules leave no NULL in a column, so the raw columns are
    counted once and serve for both.
    """
    raw = ops.guard_values(guard_frames(Tables(spark, root), swept=False)) \
        .groupBy("guard").agg(F.count_if(F.col("userid").isNull()).alias("raw_nulls"))
    guards = spark.createDataFrame([(g.name, sweep_drops_nulls(g)) for g in GAME_GUARDS],
                                   "guard string, cleaned boolean")
    raw_nulls = F.coalesce("raw_nulls", F.lit(0)).cast("bigint")
    out = guards.join(F.broadcast(raw), "guard", "left").select(
        "guard", raw_nulls.alias("raw_nulls"),
        F.when(F.col("cleaned"), F.lit(0).cast("bigint")).otherwise(raw_nulls).alias("swept_nulls"))
    return out.withColumn("blocks", F.col("swept_nulls") > 0)


def guard_hit_counts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per guard column: NULLs, distinct ids, dormant clanless users it protects, alone or not.

    One grouping counts each user's rows per guard; all four figures follow from it.
    """
    tables = Tables(spark, root)
    names = [g.name for g in GAME_GUARDS]
    per_user = guard_rows(tables).groupBy("userid").agg(
        *[F.count_if(F.col("guard") == name).alias(f"rows{i}") for i, name in enumerate(names)])
    dormant = dormant_entities(tables["users"], tables["userlogons"], GAME_TIERS, as_of,
                               clanless=True).select("userid", F.lit(True).alias("dormant"))
    known = F.col("userid").isNotNull()
    hits = [known & (F.col(f"rows{i}") > 0) for i in range(len(names))]
    guards = sum((hit.cast("int") for hit in hits[1:]), hits[0].cast("int"))
    protected = F.col("dormant").isNotNull()
    totals = per_user.join(dormant, "userid", "left").agg(*[
        F.struct(
            F.lit(name).alias("guard"),
            F.coalesce(F.sum(F.when(~known, F.col(f"rows{i}"))), F.lit(0)).alias("null_values"),
            F.count_if(hit).alias("distinct_users"),
            F.count_if(hit & protected).alias("protected"),
            F.count_if(hit & protected & (guards == 1)).alias("only_guard"),
        ).alias(f"guard{i}") for i, (name, hit) in enumerate(zip(names, hits))])
    return totals.select(F.inline(F.array(*totals.columns)))


def candidate_explain(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per clanless tiered user with a logon time: cutoff, logon span, and each queue test."""
    tables = Tables(spark, root)
    people = tiered_users(tables["users"], GAME_TIERS, as_of, clanless=True)
    span = tables["userlogons"].where(F.col("lastentertime").isNotNull()) \
        .groupBy("userid").agg(F.min("lastentertime").alias("oldest_logon"),
                               F.max("lastentertime").alias("last_logon"))
    rows = guard_rows(tables)
    protected = ops.protected_keys(rows).where(F.col("userid").isNotNull()) \
        .select(F.col("userid"), F.lit(True).alias("guarded"))
    _, nulls = guard_summary(tables)
    joined = people.join(span, "userid").join(protected, "userid", "left")
    dormant = F.col("oldest_logon") < F.col("cutoff")
    guarded = F.coalesce(F.col("guarded"), F.lit(False))
    return joined.select(
        "userid", "level", "tier", "cutoff", "oldest_logon", "last_logon",
        dormant.alias("dormant"), guarded.alias("guarded"),
        (dormant & ~guarded & F.lit(nulls == 0)).alias("queued"))


def upcoming_candidates(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Users who join the queue within ``days`` unless they log in or pay.

    Guards and clans do not depend on time, so the users queued at the later
    instant but not now are the unguarded clanless users whose oldest logon
    lies between the two cutoffs; one pass computes both.
    """
    tables = Tables(spark, root)
    later = plus_seconds(as_of, days * 86400)
    people = tiered_users(tables["users"], GAME_TIERS, as_of, clanless=True) \
        .withColumn("later_cutoff", GAME_TIERS.cutoff(F.col("level"), later))
    oldest = tables["userlogons"].groupBy("userid") \
        .agg(F.min("lastentertime").alias("oldest_logon"))
    entering = people.join(oldest, "userid").where(
        (F.col("oldest_logon") >= F.col("cutoff")) & (F.col("oldest_logon") < F.col("later_cutoff")))
    return not_in(entering, "userid", guard_rows(tables), "userid", guard_summary(tables)) \
        .select("userid", "level", "oldest_logon")


def candidate_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Per queued user: wallet balance, item count and exact item value."""
    tables = Tables(spark, root)
    queue = cut_lineage(candidate_queue(tables).select("userid"))
    queued = queue.count()
    items = keep_keys(tables["inventory"], "userid", queue, "userid", rows=queued) \
        .groupBy("userid").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("value"))
    cash = keep_keys(tables["usercash"], "userid", queue, "userid", rows=queued) \
        .select("userid", "balance")
    out = queue.join(cash, "userid", "left").join(items, "userid", "left")
    return out.select(
        "userid", "balance",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("value", F.lit(0)).cast("decimal(22,2)").alias("items_value"))


def sampled_candidate_audit(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """A Bernoulli sample of the queue (each user kept with ``fraction``) for manual review."""
    queue = candidate_queue(Tables(spark, root)).select("userid", "level")
    return queue.sample(withReplacement=False, fraction=fraction, seed=seed)


def queue_recheck(spark: SparkSession, root: str, built_at="2026-06-20 00:00:00") -> DataFrame:
    """Users of a queue built at ``built_at`` who logged in or paid after it was built."""
    tables = Tables(spark, root)
    cut = ts_lit(built_at)
    logons = tables["userlogons"]
    visible_logons = logons.where(F.col("lastentertime").isNull() | (F.col("lastentertime") <= cut))
    queue = candidate_queue(tables, as_of=built_at, logons=visible_logons,
                            visible_at=built_at).select("userid")
    logged = logons.where(F.col("lastentertime") > cut).select("userid").distinct() \
        .withColumn("logged_in_after", F.lit(True))
    later = []
    for guard in GAME_GUARDS:
        frame = tables[guard.table]
        later.append((guard.name, frame.where(F.col(EVENT_TIME[guard.table]) > cut), guard.column))
    paid = ops.guard_values(later).select("userid").where(F.col("userid").isNotNull()) \
        .distinct().withColumn("paid_after", F.lit(True))
    out = queue.join(logged, "userid", "left").join(paid, "userid", "left").select(
        "userid",
        F.coalesce("logged_in_after", F.lit(False)).alias("logged_in_after"),
        F.coalesce("paid_after", F.lit(False)).alias("paid_after"))
    return out.where(F.col("logged_in_after") | F.col("paid_after"))


def approx_distinct_guarded_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct non-NULL ids across the swept guard columns."""
    rows = guard_rows(Tables(spark, root))
    return rows.where(F.col("userid").isNotNull()) \
        .agg(F.approx_count_distinct("userid", rsd).cast("double").alias("guarded_users"))


PURGE_VALUE_BY_TIER_SQL = f"""
WITH queue AS ({PURGE_QUEUE_SQL}),
cash AS (SELECT q.tier, c.balance FROM queue q JOIN usercash c ON c.userid = q.userid),
items AS (SELECT q.tier, i.price FROM queue q JOIN inventory i ON i.userid = q.userid)
SELECT t.tier,
  CAST((SELECT count(*) FROM queue q WHERE q.tier = t.tier) AS BIGINT) AS candidates,
  CAST(coalesce((SELECT sum(balance) FROM cash c WHERE c.tier = t.tier), 0) AS DECIMAL(22,2))
    AS balance,
  CAST((SELECT count(*) FROM items i WHERE i.tier = t.tier) AS BIGINT) AS items,
  CAST(coalesce((SELECT sum(price) FROM items i WHERE i.tier = t.tier), 0) AS DECIMAL(22,2))
    AS items_value
FROM (VALUES ('week'), ('month'), ('half_year')) t(tier)
"""


def purge_value_by_tier(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per dormancy tier: candidates, their wallet total, item count and item value.

    The money a purge moves into the archive, for sizing a purge before it
    runs. Wallets and items are filtered to queued owners first (a broadcast
    semi join when the queue is small), then summed per owner and per tier.
    """
    tables = Tables(spark, root)
    queue = cut_lineage(candidate_queue(tables, as_of).select("userid", "tier"))
    queued = queue.count()
    cash = keep_keys(tables["usercash"], "userid", queue, "userid", rows=queued) \
        .groupBy("userid").agg(F.sum("balance").alias("balance"))
    items = keep_keys(tables["inventory"], "userid", queue, "userid", rows=queued) \
        .groupBy("userid").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("value"))
    per_user = queue.join(cash, "userid", "left").join(items, "userid", "left")
    per_tier = per_user.groupBy("tier").agg(
        F.count(F.lit(1)).alias("candidates"), F.sum("balance").alias("balance"),
        F.sum("items").alias("items"), F.sum("value").alias("items_value"))
    dim = spark.createDataFrame([(t, i) for i, t in enumerate(GAME_TIERS.names)],
                                "tier string, tier_order int")
    return dim.join(F.broadcast(per_tier), "tier", "left").select(
        "tier",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("balance", F.lit(0)).cast("decimal(22,2)").alias("balance"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("items_value", F.lit(0)).cast("decimal(22,2)").alias("items_value"))
