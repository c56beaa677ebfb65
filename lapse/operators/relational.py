"""Relational building blocks with the NULL semantics of SQL deletes.

* ``delete_where`` keeps rows whose predicate is FALSE or NULL, as ``DELETE``
  leaves them; ``removed_where`` returns the rows it deletes.
* ``not_in`` is SQL ``NOT IN``: one NULL on the right empties the result. It
  counts the right side's NULLs first, then plans an ordinary anti join
  (sort-merge at scale), never a broadcast null-aware join.
* ``keep_keys`` / ``drop_keys`` broadcast the key set only after counting it.
* ``first_n_keys`` takes the n smallest keys as whole key ranges, and sorts
  only the range in which the n-th key lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.session import cut_lineage

# Key sets up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_KEY_LIMIT = 2_000_000

# An ordered limit sends up to n rows per partition to one task; below this
# many rows in total that is cheaper than splitting the keys into ranges.
DIRECT_TOP_N_ROWS = 2_000_000

# Rows in one range of ``first_n_keys``, about: what one task may have to sort.
TOP_N_RANGE_ROWS = 1_000_000


def may_broadcast(rows: int, limit: int | None = None) -> bool:
    """Whether a key set of ``rows`` ids is small enough to broadcast."""
    return rows <= (BROADCAST_KEY_LIMIT if limit is None else limit)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """The rows a ``DELETE ... WHERE predicate`` keeps (FALSE or NULL)."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def removed_where(df: DataFrame, predicate: Column) -> DataFrame:
    """The rows a ``DELETE ... WHERE predicate`` removes (TRUE)."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def null_summary(values: DataFrame, column: str) -> tuple[int, int]:
    """``(rows, NULL rows)`` of one column: a column-pruned aggregate, one row to the driver."""
    row = values.agg(F.count(F.lit(1)).alias("n"),
                     (F.count(F.lit(1)) - F.count(F.col(column))).alias("nulls")).first()
    return int(row["n"]), int(row["nulls"])


def not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
           right_summary: tuple[int, int] | None = None) -> DataFrame:
    """Rows of ``left`` whose key is ``NOT IN`` the right column, SQL style.

    * right empty: every left row is kept, NULL keys included;
    * right holds a NULL: nothing is kept;
    * otherwise: left rows with a non-NULL key equal to no right value.

    The right column's size and NULL count are measured first (one small
    aggregate), so the plan is an ordinary anti join that Spark may run as a
    sort-merge join, never a broadcast null-aware join; a NULL on the right
    skips the join altogether. A caller that knows ``(rows, NULL rows)`` of the
    right column cheaper passes it as ``right_summary``.
    """
    values = right.select(F.col(right_key).alias("_nik"))
    rows, nulls = right_summary if right_summary is not None else null_summary(values, "_nik")
    if rows == 0:
        return left
    if nulls > 0:
        return left.limit(0)
    keys = values.distinct()
    kept = left.join(keys, left[left_key] == keys["_nik"], "left_anti")
    return kept.where(F.col(left_key).isNotNull())


def checked_broadcast(keys: DataFrame, limit: int | None = None) -> tuple[DataFrame, bool]:
    """Materialise a key set in the checkpoint folder and broadcast it if small.

    Returns the (possibly broadcast-hinted) frame and whether it was small.
    The checkpoint cuts the lineage, so the count and the later join read the
    same stored rows.
    """
    stored = cut_lineage(keys)
    small = may_broadcast(stored.count(), limit)
    return (F.broadcast(stored) if small else stored), small


def _sized(keys: DataFrame, rows: int | None, limit: int | None) -> DataFrame:
    """Broadcast a key set whose row count is known, or measure it first."""
    if rows is None:
        keys, _ = checked_broadcast(keys, limit)
        return keys
    return F.broadcast(keys) if may_broadcast(rows, limit) else keys


def keep_keys(df: DataFrame, column: str, keys: DataFrame, key: str,
              limit: int | None = None, rows: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``keys.key`` (a semi join).

    ``rows`` is the known size of ``keys`` (for a stored key set); without it
    the keys are checkpointed and counted before choosing the join.
    """
    right = _sized(keys.select(F.col(key).alias("_kk")), rows, limit)
    return df.join(right, df[column] == right["_kk"], "left_semi")


def drop_keys(df: DataFrame, column: str, keys: DataFrame, key: str,
              limit: int | None = None, rows: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not in ``keys.key``; NULLs match nothing."""
    right = _sized(keys.select(F.col(key).alias("_kk")), rows, limit)
    return df.join(right, df[column] == right["_kk"], "left_anti")


def mark_keys(df: DataFrame, column: str, keys: DataFrame, key: str, mark: str,
              limit: int | None = None, rows: int | None = None) -> DataFrame:
    """``df`` with a column ``mark``: whether ``column`` is in ``keys.key``, which holds no value twice.

    Who needs both the rows that match and the others moves ``df`` only once this way.
    """
    right = _sized(keys.select(F.col(key).alias("_kk"), F.lit(True).alias(mark)), rows, limit)
    return df.join(right, df[column] == right["_kk"], "left").drop("_kk").withColumn(mark, F.coalesce(mark, F.lit(False)))


def first_n_keys(df: DataFrame, key: str, n: int, total: int | None = None) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, NULL keys last (``ORDER BY k LIMIT n``).

    A plain ``orderBy().limit(n)`` sends up to ``n`` rows from every partition
    to one task; it is used only while that is little. Otherwise the rows are
    split into ranges of about ``TOP_N_RANGE_ROWS`` by key and counted per
    range. Whole ranges are taken from the smallest key on, and only the one in
    which the n-th row lies is sorted. Rows with equal keys may be split too,
    so a frequent key makes no range larger.
    """
    if n <= 0:
        return df.limit(0)
    if total is None:
        total = df.count()
    if n >= total:
        return df
    order = F.asc_nulls_last(key)
    if n * df.rdd.getNumPartitions() <= DIRECT_TOP_N_ROWS:
        return df.orderBy(order).limit(n)
    placed = df.withColumn("_place", F.monotonically_increasing_id())
    ranged = cut_lineage(placed.repartitionByRange(-(-total // TOP_N_RANGE_ROWS), order, F.col("_place"))
                         .withColumn("_range", F.spark_partition_id()))
    taken = 0
    for part, rows in sorted(map(tuple, ranged.groupBy("_range").count().collect())):
        if taken + rows >= n:
            break
        taken += rows
    whole = ranged.where(F.col("_range") < part)
    last = ranged.where(F.col("_range") == part).orderBy(order).limit(n - taken)
    return whole.unionByName(last).select(*df.columns)


def stack_columns(frames: list[tuple[str, DataFrame, str]], label: str = "guard",
                  value: str = "userid") -> DataFrame:
    """Stack one column of several frames into ``(label, value)`` rows (UNION ALL)."""
    parts = [df.select(F.lit(name).alias(label), F.col(column).cast("bigint").alias(value))
             for name, df, column in frames]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
