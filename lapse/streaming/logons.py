"""One latest-logon row per user, upserted from a stream of logon records.

The stored table is a base version plus the deltas committed since. Each
micro-batch appends its per-user latest times as a delta (work proportional to
the batch, not to the table); every ``compact_every`` batches the base and
deltas are merged into a new base. Because "latest" is a maximum, reading base
and deltas together and keeping the greatest time per user gives the upserted
table whatever the arrival order, and replaying a delta changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from lapse.sources.state import MERGE_EVERY, StateStore, Transaction
from lapse.streaming.source import SOURCE, StreamPaths, run_batches, stream_paths, table_stream

LATEST_SCHEMA = StructType([StructField("userid", LongType(), True),
                            StructField("last_logon", TimestampNTZType(), True)])

STREAM_LATEST_LOGON_SQL = """
SELECT userid, max(lastentertime) AS last_logon FROM userlogons GROUP BY userid
"""


def latest_per_user(rows: DataFrame) -> DataFrame:
    """One row per user with the greatest non-NULL time (NULL if none)."""
    return rows.groupBy("userid").agg(F.max("last_logon").alias("last_logon"))


def latest_table(store: StateStore) -> DataFrame:
    """The upserted table: one row per user from the base and the changes since."""
    stored = store.table("latest")
    if stored is None:
        return store.spark.createDataFrame([], LATEST_SCHEMA)
    rows = store.read("latest")
    return rows if len(stored.folders) == 1 else latest_per_user(rows)


def upsert_latest(compact_every: int = MERGE_EVERY):
    """Stores the latest times of a micro-batch; every ``compact_every`` batches all are merged."""
    def change(tx: Transaction, batch: DataFrame) -> None:
        incoming = latest_per_user(batch.withColumnRenamed("lastentertime", "last_logon"))
        stored = tx.store.table("latest")
        if stored and len(stored.folders) >= compact_every:
            tx.write("latest", latest_per_user(tx.store.read("latest").unionByName(incoming)))
        else:
            tx.add("latest", incoming)

    return change


def run_latest_logon(spark: SparkSession, root: str, paths: StreamPaths,
                     max_files_per_trigger: int | None = None,
                     compact_every: int = MERGE_EVERY) -> StateStore:
    stream = table_stream(spark, root, "userlogons", max_files_per_trigger) \
        .select("userid", "lastentertime", *SOURCE)
    return run_batches(stream, paths, "upsert", upsert_latest(compact_every))


def stream_latest_logon(spark: SparkSession, root: str) -> DataFrame:
    """The stored latest-logon table after the stream has read every logon row."""
    paths = stream_paths(spark, "stream-latest-logon")
    return latest_table(run_latest_logon(spark, root, paths))
