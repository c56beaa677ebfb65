"""Extracting queued users' rows and checking that the archive covers them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.documents import DOCUMENT_KEY
from lapse.operators.relational import checked_broadcast, keep_keys
from lapse.policy import BackupSpec


def extract_related(table: DataFrame, owner: str, queue: DataFrame, queue_key: str = "userid",
                    limit: int | None = None, queued: int | None = None) -> DataFrame:
    """Rows of ``table`` whose ``owner`` is queued, all columns unchanged.

    The queue is counted first; a queue within ``limit`` ids is broadcast, so
    the table (wide rows, hot owners) is filtered where it lies and never
    shuffled. A larger queue is joined by shuffle, with adaptive execution
    splitting skewed owners.
    """
    return keep_keys(table, owner, queue, queue_key, limit, rows=queued)


def archive_coverage(tables: dict[str, DataFrame], specs, queue: DataFrame,
                     collections: dict[str, DataFrame], queue_key: str = "userid",
                     queued: int | None = None) -> DataFrame:
    """Per collection: keys a purge would remove (``expected``) and those not archived.

    A stale archived copy counts as present: coverage proves the key is there,
    not that the document is current. The expected keys are counted and, when
    few, broadcast to filter a scan of the collection's ids, so the archive,
    which only grows, is never shuffled.
    """
    parts = []
    for spec in specs:
        rows = extract_related(tables[spec.table], spec.owner, queue, queue_key, queued=queued)
        keys = rows.select(F.col(spec.key).alias(DOCUMENT_KEY)).distinct()
        lookup, small = checked_broadcast(keys)
        archived = collections[spec.table].select(DOCUMENT_KEY) \
            .join(lookup, DOCUMENT_KEY, "left_semi").distinct() \
            .select(DOCUMENT_KEY, F.lit(True).alias("_archived"))
        flagged = lookup.join(F.broadcast(archived) if small else archived, DOCUMENT_KEY, "left")
        parts.append(flagged.agg(
            F.count(F.lit(1)).alias("expected"),
            F.count_if(F.col("_archived").isNull()).alias("missing"),
        ).select(F.lit(spec.table).alias("collection"), "expected", "missing"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def unarchived_rows(rows: DataFrame, key: str, documents: DataFrame) -> DataFrame:
    """The keys of ``rows``, of which there must be few enough to broadcast, that have no document."""
    keys = rows.select(F.col(key).alias(DOCUMENT_KEY))
    archived = documents.select(DOCUMENT_KEY).join(F.broadcast(keys), DOCUMENT_KEY, "left_semi")
    return keys.join(F.broadcast(archived), DOCUMENT_KEY, "left_anti")


def coverage_gaps(coverage: DataFrame) -> dict[str, int]:
    """The collections with missing documents (one small row per collection)."""
    return {r["collection"]: r["missing"] for r in coverage.collect() if r["missing"]}


def backup_order(specs) -> list[BackupSpec]:
    """Collections are written in table name order."""
    return sorted(specs, key=lambda s: s.table)
