"""Continuous sweep rules: address retention, key expiry and log quarantine.

The retention rules are the batch operators of ``lapse.operators.sweep``
applied to each micro-batch; none needs state, so late rows are judged like any
other. The payment log is screened against the users table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lapse.operators.relational import checked_broadcast
from lapse.operators.sweep import expired_rows, purge_older_than
from lapse.plans.common import AS_OF
from lapse.policy import GAME_SWEEP
from lapse.sources.state import StateStore, Transaction
from lapse.sources.tables import GAME_SCHEMAS, read_table
from lapse.streaming.source import StreamPaths, run_batches, stream_paths, table_stream

QUARANTINE_SCHEMA = "id bigint, userid bigint, reason string"

# --- the same results as SQL statements (DuckDB), checked by the tests -----------

STREAM_IPTABLE_RETENTION_SQL = """
SELECT * FROM iptable
WHERE NOT coalesce(add_date < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 2 DAY, false)
"""

STREAM_AUTH_KEY_EXPIRY_SQL = """
SELECT id, userid, exparedate FROM persists_auth_keys
WHERE exparedate < TIMESTAMP '2026-07-01 00:00:00'
"""

STREAM_PAYMENT_LOG_QUARANTINE_SQL = """
SELECT id, userid, 'null_owner' AS reason FROM paymentsystemslog WHERE userid IS NULL
UNION ALL
SELECT id, userid, 'orphan' FROM paymentsystemslog
WHERE userid IS NOT NULL AND userid NOT IN (SELECT id FROM users)
"""


def iptable_retention(rows: DataFrame, as_of=AS_OF) -> DataFrame:
    """Address rows inside the retention window; older rows dropped as they arrive."""
    rule = next(r for r in GAME_SWEEP if r.table == "iptable")
    return purge_older_than(rows, rule.column, as_of, rule.age)


def expired_auth_keys(rows: DataFrame, as_of=AS_OF) -> DataFrame:
    """Keys whose expiry is before ``as_of``: the ones to delete."""
    return expired_rows(rows, "exparedate", as_of).select("id", "userid", "exparedate")


def payment_log_screen(batch: DataFrame, users: DataFrame) -> DataFrame:
    """Tag each log row ``passed``, ``null_owner`` or ``orphan`` against the users table.

    Only the batch's distinct owners are looked up: counted, broadcast when
    few, and used to filter a scan of ``users.id`` where it lies, so neither
    the users table nor the wide log rows are shuffled for the check. Where
    the owners are too many to broadcast, the log rows are shuffled by owner;
    rows without one take no part in the join, however many they are.
    """
    owners = batch.select("userid").where(F.col("userid").isNotNull()).distinct()
    owners, small = checked_broadcast(owners)
    known = users.select(F.col("id").alias("userid")).join(owners, "userid", "left_semi") \
        .distinct().withColumn("_known", F.lit(True))
    known = F.broadcast(known) if small else known
    owned = batch.where(F.col("userid").isNotNull()).join(known, "userid", "left") \
        .select(*batch.columns, F.when(F.col("_known"), "passed").otherwise("orphan").alias("verdict"))
    return owned.unionByName(batch.where(F.col("userid").isNull())
                             .withColumn("verdict", F.lit("null_owner")))


def screen_batch(users: DataFrame):
    """Adds the rows of a micro-batch to the tables ``passed`` and ``quarantined``, together."""
    def change(tx: Transaction, batch: DataFrame) -> None:
        tagged = payment_log_screen(batch, users)
        passed = F.col("verdict") == "passed"
        tx.add_batch("quarantined", tagged.where(~passed))
        tx.add_batch("passed", tagged.where(passed))

    return change


def run_iptable_retention(spark: SparkSession, root: str, paths: StreamPaths, as_of=AS_OF,
                          max_files_per_trigger: int | None = None) -> StateStore:
    """Keep the address rows inside the retention window in the table ``kept``."""
    stream = table_stream(spark, root, "iptable", max_files_per_trigger)
    return run_batches(stream, paths, "addresses",
                       lambda tx, batch: {"rows": tx.add_batch("kept", iptable_retention(batch, as_of))})


def run_auth_key_expiry(spark: SparkSession, root: str, paths: StreamPaths, as_of=AS_OF) -> StateStore:
    """Collect the expired keys, which are to be deleted, in the table ``expired``."""
    return run_batches(table_stream(spark, root, "persists_auth_keys"), paths, "keys",
                       lambda tx, batch: {"rows": tx.add_batch("expired", expired_auth_keys(batch, as_of))})


def run_payment_log_quarantine(spark: SparkSession, root: str, paths: StreamPaths,
                               users: DataFrame | None = None,
                               max_files_per_trigger: int | None = None) -> StateStore:
    """Screen the payment log stream; returns the store holding the screened rows."""
    stream = table_stream(spark, root, "paymentsystemslog", max_files_per_trigger)
    users = users if users is not None else read_table(spark, root, "users")
    return run_batches(stream, paths, "screen", screen_batch(users))


SCREENED_SCHEMA = StructType(GAME_SCHEMAS["paymentsystemslog"].fields
                             + [StructField("verdict", StringType(), True)])


def stream_iptable_retention(spark: SparkSession, root: str) -> DataFrame:
    """The address table kept to its two-day window by a stream; the kept rows."""
    return run_iptable_retention(spark, root, stream_paths(spark, "stream-iptable")) \
        .read("kept", spark.createDataFrame([], GAME_SCHEMAS["iptable"]))


def stream_auth_key_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Remembered-login keys emitted for deletion once expired."""
    return run_auth_key_expiry(spark, root, stream_paths(spark, "stream-auth-keys")) \
        .read("expired", spark.createDataFrame([], "id bigint, userid bigint, exparedate timestamp_ntz"))


def stream_payment_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Payment log rows diverted to quarantine as they stream in: id, userid, reason."""
    store = run_payment_log_quarantine(spark, root, stream_paths(spark, "stream-payment-quarantine"))
    return store.read("quarantined", spark.createDataFrame([], SCREENED_SCHEMA)) \
        .select("id", "userid", F.col("verdict").alias("reason"))
