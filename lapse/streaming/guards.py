"""The protected id set, maintained from streams of payment, gold and transfer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lapse.operators.relational import checked_broadcast
from lapse.policy import GAME_GUARDS, GAME_SWEEP
from lapse.sources.state import MERGE_EVERY, StateStore, Transaction
from lapse.sources.tables import read_table
from lapse.streaming.source import SOURCE, StreamPaths, run_batches, stream_paths, table_stream

KEY_SCHEMA = StructType([StructField("userid", LongType(), True)])

STREAM_GUARD_KEYS_SQL = """
WITH n24 AS (SELECT * FROM nonstop24payments WHERE userid IS NOT NULL),
psl AS (SELECT * FROM paymentsystemslog WHERE userid IS NOT NULL
        AND userid IN (SELECT id FROM users))
SELECT DISTINCT userid FROM (
  SELECT sourceuserid AS userid FROM cashtransfer
  UNION ALL SELECT destuserid FROM cashtransfer
  UNION ALL SELECT userid FROM log_cash_gold
  UNION ALL SELECT userid FROM payments_app_store
  UNION ALL SELECT userid FROM n24
  UNION ALL SELECT userid FROM psl)
"""


def guard_value_stream(spark: SparkSession, root: str, guards=GAME_GUARDS,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The guard columns of all guard tables as one stream of ``(guard, userid)``, with their sources."""
    streams: dict[str, DataFrame] = {}
    parts = []
    for guard in guards:
        if guard.table not in streams:
            streams[guard.table] = table_stream(spark, root, guard.table, max_files_per_trigger)
        frame = streams[guard.table].select(F.lit(guard.name).alias("guard"),
                                            F.col(guard.column).alias("userid"), *SOURCE)
        parts.append(frame)
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked


def new_guard_keys(batch: DataFrame, users: DataFrame, stored: DataFrame, orphan_guards: list[str],
                   null_stored: bool) -> DataFrame:
    """The distinct ids of a micro-batch that the stored set does not hold yet.

    Orphan-ruled guards keep only owners found in ``users``; the lookup uses
    the batch's distinct owners, broadcast when few, so ``users`` is filtered
    where it lies. Known ids are found the same way against the stored set.
    NULL is added once, the first time a kept value is NULL.
    """
    ruled = batch.where(F.col("guard").isin(orphan_guards))
    owners = ruled.select("userid").where(F.col("userid").isNotNull()).distinct()
    owners, _ = checked_broadcast(owners)
    known = users.select(F.col("id").alias("userid")).join(owners, "userid", "left_semi")
    kept = batch.where(~F.col("guard").isin(orphan_guards)).select("userid") \
        .unionByName(ruled.join(known, "userid", "left_semi").select("userid"))
    keys = kept.where(F.col("userid").isNotNull()).distinct()
    keys, small = checked_broadcast(keys)
    present = stored.where(F.col("userid").isNotNull()).join(keys, "userid", "left_semi")
    new = keys.join(F.broadcast(present) if small else present, "userid", "left_anti")
    if not null_stored and kept.where(F.col("userid").isNull()).limit(1).count() > 0:
        new = new.unionByName(batch.sparkSession.createDataFrame([(None,)], KEY_SCHEMA))
    return new


def stored_keys(store: StateStore) -> DataFrame:
    """The stored set; no id is in it twice."""
    return store.read("keys", store.spark.createDataFrame([], KEY_SCHEMA))


def guards_ruled(kind: str, guards=GAME_GUARDS, sweep=GAME_SWEEP) -> list[str]:
    """The guard columns that the daily sweep has a rule of this kind for."""
    return [g.name for g in guards if any(r.kind == kind and (r.table, r.column) == (g.table, g.column) for r in sweep)]


def add_guard_keys(users: DataFrame, merge_every: int = MERGE_EVERY):
    """Adds the new ids of a micro-batch, as the sweep's owner rules leave them, to the table ``keys``."""
    def change(tx: Transaction, batch: DataFrame) -> dict:
        null_stored = tx.store.note("guard_keys").get("null_stored", False)
        batch = batch.where(F.col("userid").isNotNull() | ~F.col("guard").isin(guards_ruled("null_owner")))
        new = new_guard_keys(batch, users, stored_keys(tx.store), guards_ruled("orphan"), null_stored)
        tx.add_batch("keys", new, merge_every)
        return {"null_stored": null_stored or not tx.read("keys").where(F.col("userid").isNull()).isEmpty()}

    return change


def run_guard_keys(spark: SparkSession, root: str, paths: StreamPaths,
                   users: DataFrame | None = None,
                   max_files_per_trigger: int | None = None,
                   merge_every: int = MERGE_EVERY) -> StateStore:
    users = users if users is not None else read_table(spark, root, "users")
    stream = guard_value_stream(spark, root, max_files_per_trigger=max_files_per_trigger)
    return run_batches(stream, paths, "guard_keys", add_guard_keys(users, merge_every))


def stream_guard_keys(spark: SparkSession, root: str) -> DataFrame:
    """The protected ids kept by a stream over the five guard tables."""
    paths = stream_paths(spark, "stream-guard-keys")
    return stored_keys(run_guard_keys(spark, root, paths))
