"""Reading tables as streams, and storing what each micro-batch changes exactly once."""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.session import work_dir
from lapse.sources.paths import is_directory
from lapse.sources.state import StateStore, Transaction
from lapse.sources.tables import GAME_SCHEMAS, PARTLY_DECLARED, check_files, table_path

# Columns that tell which table and file a streamed row comes from.
SOURCE = ["source_table", "source_file"]


def with_source(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` read from files of the table ``name``, each with its source."""
    return rows.select("*", F.lit(name).alias(SOURCE[0]), F.col("_metadata.file_path").alias(SOURCE[1]))


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of its files, with the declared schema.

    A table stored as a folder streams the files that arrive in it; a table
    stored as a single file streams that file.
    """
    path = table_path(root, name)
    # Late files may be much older than the newest one seen; none is too old to be read.
    reader = spark.readStream.schema(GAME_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return with_source(reader.parquet(path), name)
    return with_source(reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path)), name)


@dataclass
class StreamPaths:
    """Where one streaming job keeps its output and its progress."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def table(self) -> str:
        return f"{self.root}/table"


def stream_paths(spark: SparkSession, label: str, root: str | None = None) -> StreamPaths:
    return StreamPaths(root or work_dir(spark, label))


def check_sources(batch: DataFrame) -> DataFrame:
    """``batch`` without its sources, after each of its files proved to have all declared columns.

    Spark reads a column that a file lacks as NULLs, and a NULL owner would protect nobody.
    """
    files = defaultdict(list)
    for table, file in batch.select(*SOURCE).distinct().collect():
        files[table].append(unquote(file))
    for table, names in files.items():
        check_files(batch.sparkSession, names, GAME_SCHEMAS[table], partly=table in PARTLY_DECLARED)
    return batch.drop(*SOURCE)


def apply_batch(store: StateStore, kind: str, change: Callable[[Transaction, DataFrame], dict | None],
                batch: DataFrame, batch_id: int) -> None:
    """Store what ``change`` makes of a micro-batch, once.

    The number of the last batch is kept with its changes, so a batch that is
    repeated after a failure changes nothing.
    """
    if store.note(kind).get("batch_id", -1) >= batch_id:
        return
    batch.persist()
    try:
        rows = check_sources(batch)
        tx = store.begin(kind, {"batch_id": batch_id})
        tx.commit(change(tx, rows))
    finally:
        batch.unpersist()


def run_batches(stream: DataFrame, paths: StreamPaths, kind: str,
                change: Callable[[Transaction, DataFrame], dict | None]) -> StateStore:
    """Process everything the source holds now, in as many micro-batches as its rate limits allow.

    Returns the store that holds the results. The next run resumes from the checkpoint.
    """
    store = StateStore(stream.sparkSession, paths.table)
    stream.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(store, kind, change, batch, batch_id)) \
        .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start().awaitTermination()
    return store
