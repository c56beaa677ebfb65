"""Session settings and the shared folder that jobs write their state into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job assumes: UTC wall clock for TIMESTAMP_NTZ arithmetic,
# adaptive execution for partition coalescing and skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "lapse",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    On a cluster, leave ``master`` unset and pass the cluster's shared
    checkpoint folder as ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without it
    gets a fresh private folder; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="lapse-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/lapse/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the checkpoint folder now and continue from the stored rows.

    A reliable checkpoint: the rows live in the shared folder, so a lost
    executor does not force the whole upstream plan to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(steps: list[Callable]) -> list:
    """The results of steps that run Spark jobs and do not wait for each other; small jobs then share the executors."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [result.result() for result in [pool.submit(step) for step in steps]]
