"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.session import work_dir

# A word: anything between ASCII white space. ``bytes.split()`` cuts at the same places.
WORD = r"[^\x20\x09-\x0D]+"

TEXT_BATCH_ROWS = 1000


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and go on from the written rows.

    Later steps read the rows again instead of computing them again, also after
    an executor is lost.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, row: str, label: str) -> DataFrame:
    """``df`` stored with a row number that tells even equal rows apart."""
    return stored(df.withColumn(row, F.monotonically_increasing_id()), label)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with this session's Arrow batches held to ``TEXT_BATCH_ROWS`` rows.

    Spark's default suits short rows. Texts can be long, and each running task
    holds a few batches both in the executor and in its Python worker.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= TEXT_BATCH_ROWS:
        conf.set(key, str(TEXT_BATCH_ROWS))
    return df


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` is called so."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
