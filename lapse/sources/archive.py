"""Archive collections: one append-only Parquet folder per archived table.

Documents are never updated: a document whose ``_id`` is already archived is
skipped, so the first archived copy wins and reruns insert nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapse.functions.documents import DOCUMENT_KEY, JSON_OPTIONS
from lapse.operators.relational import checked_broadcast, drop_keys, keep_keys
from lapse.session import cut_lineage
from lapse.sources.paths import path_exists


def _missing_path(error: AnalysisException) -> bool:
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass")
    return condition() == "PATH_NOT_FOUND"


def read_collection(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every document of a collection; a collection not yet written reads as empty.

    Only a missing path is treated as empty; any other read error propagates.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if _missing_path(error):
            return spark.createDataFrame([], schema)
        raise


def append_documents(docs: DataFrame, path: str) -> None:
    """Append documents to a collection; existing documents are untouched."""
    docs.write.mode("append").parquet(path)


def first_per_key(docs: DataFrame, key: str = DOCUMENT_KEY, order_by: list | None = None) -> DataFrame:
    """One document per key. With ``order_by`` the first in that order wins."""
    if order_by is None:
        return docs.dropDuplicates([key])
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return docs.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


@dataclass
class InsertCounts:
    extracted: int
    inserted: int

    @property
    def skipped(self) -> int:
        return self.extracted - self.inserted


def new_documents(docs: DataFrame, collection: DataFrame, order_by: list | None = None,
                  limit: int | None = None) -> tuple[DataFrame, int]:
    """The documents whose ``_id`` the collection lacks, one per ``_id``; and how many came in.

    Archived and repeated ids are found on the key columns alone. The new ids,
    broadcast when few, filter a scan of the collection's ids, so the growing
    archive is never shuffled. The wide documents are then filtered where they
    lie. Only those with a repeated ``_id``, usually none, are shuffled to
    choose one of each.
    """
    ids = cut_lineage(docs.groupBy(DOCUMENT_KEY).agg(F.count(F.lit(1)).alias("copies")))
    row = ids.agg(F.count(F.lit(1)).alias("ids"), F.count_if(F.col("copies") > 1).alias("repeated"),
                  F.coalesce(F.sum("copies"), F.lit(0)).alias("documents")).first()
    archived = keep_keys(collection.select(DOCUMENT_KEY), DOCUMENT_KEY, ids, DOCUMENT_KEY, limit,
                         rows=row["ids"]).distinct()
    archived, _ = checked_broadcast(archived, limit)
    new = docs.join(archived, DOCUMENT_KEY, "left_anti")
    if row["repeated"]:
        repeated = ids.where(F.col("copies") > 1)
        once = drop_keys(new, DOCUMENT_KEY, repeated, DOCUMENT_KEY, limit, rows=row["repeated"])
        often = keep_keys(new, DOCUMENT_KEY, repeated, DOCUMENT_KEY, limit, rows=row["repeated"])
        new = once.unionByName(first_per_key(often, DOCUMENT_KEY, order_by))
    return new, row["documents"]


def insert_new(docs: DataFrame, path: str, order_by: list | None = None, limit: int | None = None) -> InsertCounts:
    """Append the documents whose ``_id`` is not yet in the collection at ``path``.

    ``inserted`` is the growth of the collection, which the footers of its files tell.
    """
    collection = read_collection(docs.sparkSession, path, docs.schema)
    before = collection.count()
    new, extracted = new_documents(docs, collection, order_by, limit)
    append_documents(new, path)
    return InsertCounts(extracted, read_collection(docs.sparkSession, path, docs.schema).count() - before)


def export_json(docs: DataFrame, path: str) -> None:
    """Write documents as JSON lines: NULL fields kept, microsecond timestamps."""
    docs.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)
