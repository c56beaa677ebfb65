"""The daily sweep of the game and its audit reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.time import minus_interval, ts_lit
from lapse.operators import sweep as ops
from lapse.plans.common import AS_OF, Tables
from lapse.policy import GAME_SWEEP
from lapse.session import work_dir
from lapse.sources.tables import table_path

# Owner columns audited for NULL and missing owners: (table, column).
OWNER_COLUMNS = (
    ("userlogons", "userid"),
    ("usercash", "userid"),
    ("inventory", "userid"),
    ("cashtransfer", "sourceuserid"),
    ("cashtransfer", "destuserid"),
    ("paymentsystemslog", "userid"),
    ("nonstop24payments", "userid"),
    ("log_cash_gold", "userid"),
    ("payments_app_store", "userid"),
    ("persists_auth_keys", "userid"),
    ("iptable", "userid"),
)

REPORT_SCHEMA = "rule int, table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"

# --- the same results as SQL statements (DuckDB), checked by the tests -----------

PURGE_NULL_KEYS_SQL = "SELECT * FROM nonstop24payments WHERE NOT (userid IS NULL)"

PURGE_ORPHANS_SQL = "SELECT * FROM paymentsystemslog WHERE userid IN (SELECT id FROM users)"""

PURGE_EXPIRED_SQL = """
SELECT * FROM persists_auth_keys
WHERE NOT coalesce(exparedate < TIMESTAMP '2026-07-01 00:00:00', false)
"""

PURGE_OLDER_THAN_SQL = """
SELECT * FROM iptable
WHERE NOT coalesce(add_date < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 2 DAY, false)
"""

SWEEP_QUARANTINE_SQL = """
SELECT 'nonstop24payments' AS table_name, 1 AS rule, id AS row_id, userid
FROM nonstop24payments WHERE userid IS NULL
UNION ALL SELECT 'paymentsystemslog', 2, id, userid FROM paymentsystemslog WHERE userid IS NULL
UNION ALL SELECT 'paymentsystemslog', 3, id, userid FROM paymentsystemslog
  WHERE userid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users WHERE users.id = paymentsystemslog.userid)
UNION ALL SELECT 'persists_auth_keys', 4, id, userid FROM persists_auth_keys
  WHERE exparedate < TIMESTAMP '2026-07-01 00:00:00'
UNION ALL SELECT 'iptable', 5, id, userid FROM iptable
  WHERE add_date < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 2 DAY
"""

DAILY_SWEEP_SQL = """
WITH removed AS (""" + SWEEP_QUARANTINE_SQL + """),
before AS (
  SELECT 1 AS rule, 'nonstop24payments' AS table_name, count(*) AS n FROM nonstop24payments
  UNION ALL SELECT 2, 'paymentsystemslog', count(*) FROM paymentsystemslog
  UNION ALL SELECT 3, 'paymentsystemslog', count(*) FROM paymentsystemslog WHERE userid IS NOT NULL
  UNION ALL SELECT 4, 'persists_auth_keys', count(*) FROM persists_auth_keys
  UNION ALL SELECT 5, 'iptable', count(*) FROM iptable)
SELECT b.rule, b.table_name, CAST(b.n AS BIGINT) AS rows_before,
  CAST((SELECT count(*) FROM removed r WHERE r.rule = b.rule) AS BIGINT) AS rows_removed,
  CAST(b.n - (SELECT count(*) FROM removed r WHERE r.rule = b.rule) AS BIGINT) AS rows_after
FROM before b
"""

AUTH_KEYS_EXPIRING_SOON_SQL = """
SELECT id, userid, exparedate FROM persists_auth_keys
WHERE exparedate >= TIMESTAMP '2026-07-01 00:00:00'
  AND exparedate < TIMESTAMP '2026-07-01 00:00:00' + INTERVAL 1 DAY
"""

ORPHANED_CHILD_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS owner_column, CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_owner,
  CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM users)) AS BIGINT)
    AS orphan_rows
FROM {t}""" for t, c in OWNER_COLUMNS)


# --- the daily job ------------------------------------------------------------


@dataclass
class SweepResult:
    """Where the swept tables (and, if kept, the removed rows) went; per-rule counts."""

    report: DataFrame
    paths: dict[str, str]
    removed_paths: dict[str, str]


def write_removed(tables: dict[str, DataFrame], rules, as_of, out_root: str) -> dict[str, str]:
    """Write every removed row, whole and tagged with its rule, one folder per table.

    Kept apart from the swept tables, these rows can be audited or put back.
    """
    current = dict(tables)
    splits = ops.orphan_splits(rules, tables)
    removed: dict[str, DataFrame] = {}
    for rule in rules:
        kept, gone = ops.rule_split(rule, current[rule.table], tables, as_of, splits.get(rule.number))
        current[rule.table] = kept
        gone = gone.withColumn("rule", F.lit(rule.number))
        removed[rule.table] = gone if rule.table not in removed else \
            removed[rule.table].unionByName(gone)
    paths = {}
    for name, frame in removed.items():
        paths[name] = table_path(f"{out_root}/removed", name)
        frame.write.mode("errorifexists").parquet(paths[name])
    return paths


def run_daily_sweep(spark: SparkSession, tables: dict[str, DataFrame], out_root: str,
                    rules=GAME_SWEEP, as_of=AS_OF, keep_removed: bool = False) -> SweepResult:
    """Apply the ordered rules at one ``as_of`` and write each swept table once.

    Each table is written to ``<out_root>/<table>.parquet``, a new folder
    (never over its input); with ``keep_removed`` the removed rows go to
    ``<out_root>/removed/<table>.parquet``. The rows each rule sees are counted first (count
    jobs read no columns of a plain scan, and only the filtered columns of a
    partly swept table); the rows left after a table's last rule are those in
    its written files. Tables without a rule are not rewritten.
    """
    splits = ops.orphan_splits(rules, tables)
    current = {r.table: tables[r.table] for r in rules}
    seen = []
    for rule in rules:
        seen.append(current[rule.table].count())
        current[rule.table], _ = ops.rule_split(rule, current[rule.table], tables, as_of,
                                                splits.get(rule.number))
    paths, left = {}, {}
    for name, frame in current.items():
        paths[name] = table_path(out_root, name)
        frame.write.mode("errorifexists").parquet(paths[name])
        left[name] = spark.read.schema(frame.schema).parquet(paths[name]).count()
    rows = []
    for i, rule in enumerate(rules):
        later = [j for j in range(i + 1, len(rules)) if rules[j].table == rule.table]
        after = seen[later[0]] if later else left[rule.table]
        rows.append((rule.number, rule.table, seen[i], seen[i] - after, after))
    removed_paths = write_removed(tables, rules, as_of, out_root) if keep_removed else {}
    return SweepResult(spark.createDataFrame(rows, REPORT_SCHEMA), paths, removed_paths)


def daily_sweep(spark: SparkSession, root: str, as_of=AS_OF, out_root: str | None = None) -> DataFrame:
    """The daily job: five ordered rules on four tables; one row of counts per rule."""
    tables = Tables(spark, root)
    needed = {r.table for r in GAME_SWEEP} | {r.parent for r in GAME_SWEEP if r.parent}
    out_root = out_root or work_dir(spark, "daily-sweep")
    return run_daily_sweep(spark, tables.many(*sorted(needed)), out_root, GAME_SWEEP, as_of).report


# --- single rules and audits --------------------------------------------------


def purge_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cash-terminal payments that have an owner."""
    return ops.purge_null_keys(Tables(spark, root)["nonstop24payments"], "userid")


def purge_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Payment-gateway log rows whose owner is a current user."""
    tables = Tables(spark, root)
    owned = ops.purge_null_keys(tables["paymentsystemslog"], "userid")
    return ops.purge_orphans(owned, tables["users"], "userid", "id")


def purge_expired(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Remembered-login keys that have not expired (NULL expiry never expires)."""
    return ops.purge_expired(Tables(spark, root)["persists_auth_keys"], "exparedate", as_of)


def purge_older_than(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Login address records of the last two days (NULL and future dates kept)."""
    rule = next(r for r in GAME_SWEEP if r.table == "iptable")
    return ops.purge_older_than(Tables(spark, root)["iptable"], "add_date", as_of, rule.age)


def sweep_quarantine(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Every row the daily sweep removes, with the first rule that removes it."""
    tables = Tables(spark, root)
    needed = {r.table for r in GAME_SWEEP} | {r.parent for r in GAME_SWEEP if r.parent}
    return ops.sweep_removals(tables.many(*sorted(needed)), GAME_SWEEP, as_of)


def auth_keys_expiring_soon(spark: SparkSession, root: str, as_of=AS_OF, days: int = 1) -> DataFrame:
    """Keys valid at ``as_of`` that expire within ``days``."""
    keys = Tables(spark, root)["persists_auth_keys"]
    start = ts_lit(as_of)
    end = minus_interval(start, days=-days)
    return keys.where((F.col("exparedate") >= start) & (F.col("exparedate") < end)) \
        .select("id", "userid", "exparedate")


def orphaned_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per owner column: rows, rows without owner, rows whose owner is not a user.

    Rows are first counted per distinct owner (a partial aggregate, so a hot
    owner is one row per partition); only those counts meet the users table.
    """
    tables = Tables(spark, root)
    parts = [tables[t].select(F.lit(t).alias("table_name"), F.lit(c).alias("owner_column"),
                              F.col(c).alias("owner")) for t, c in OWNER_COLUMNS]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    per_owner = stacked.groupBy("table_name", "owner_column", "owner") \
        .agg(F.count(F.lit(1)).alias("n"))
    known = tables["users"].select(F.col("id").alias("owner"), F.lit(True).alias("known"))
    joined = per_owner.join(known, "owner", "left")
    counts = joined.groupBy("table_name", "owner_column").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("owner").isNull(), F.col("n")).otherwise(0)).alias("null_owner"),
        F.sum(F.when(F.col("owner").isNotNull() & F.col("known").isNull(), F.col("n"))
              .otherwise(0)).alias("orphan_rows"))
    columns = spark.createDataFrame(list(OWNER_COLUMNS), "table_name string, owner_column string")
    return columns.join(F.broadcast(counts), ["table_name", "owner_column"], "left").select(
        "table_name", "owner_column",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("total_rows", "null_owner", "orphan_rows")])


SWEEP_RESTORE_SQL = """
SELECT t.table_name, CAST(t.n AS BIGINT) AS rows_before,
  CAST((SELECT count(*) FROM (""" + SWEEP_QUARANTINE_SQL + """) r WHERE r.table_name = t.table_name)
       AS BIGINT) AS rows_removed,
  CAST(t.n AS BIGINT) AS rows_restored, true AS restored_equals_input
FROM (SELECT 'nonstop24payments' AS table_name, count(*) AS n FROM nonstop24payments
      UNION ALL SELECT 'paymentsystemslog', count(*) FROM paymentsystemslog
      UNION ALL SELECT 'persists_auth_keys', count(*) FROM persists_auth_keys
      UNION ALL SELECT 'iptable', count(*) FROM iptable) t
"""


def sweep_restore(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Sweep keeping the removed rows, then put them back and compare with the input.

    Per swept table: rows before, rows removed, rows after restoring, and
    whether the restored table equals the input as a multiset (checked with
    ``exceptAll`` both ways), proving the sweep loses nothing it cannot undo.
    """
    tables = Tables(spark, root)
    needed = {r.table for r in GAME_SWEEP} | {r.parent for r in GAME_SWEEP if r.parent}
    frames = tables.many(*sorted(needed))
    result = run_daily_sweep(spark, frames, work_dir(spark, "sweep-restore"), GAME_SWEEP, as_of,
                             keep_removed=True)
    parts = []
    for name in dict.fromkeys(r.table for r in GAME_SWEEP):
        original = frames[name]
        swept = spark.read.schema(original.schema).parquet(result.paths[name])
        removed = spark.read.parquet(result.removed_paths[name]).drop("rule")
        restored = swept.unionByName(removed)
        same = original.exceptAll(restored).isEmpty() and restored.exceptAll(original).isEmpty()
        counts = restored.agg(F.count(F.lit(1)).alias("rows_restored"))
        parts.append(counts.select(
            F.lit(name).alias("table_name"),
            F.lit(original.count()).cast("bigint").alias("rows_before"),
            F.lit(removed.count()).cast("bigint").alias("rows_removed"),
            F.col("rows_restored").cast("bigint"),
            F.lit(same).alias("restored_equals_input")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
