"""Purging queued users in paced batches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.time import seconds_until_midnight
from lapse.operators.relational import first_n_keys, may_broadcast
from lapse.policy import BATCH_SLACK, PURGE_PERIOD_SECONDS


def paced_batch_size(queued: int, seconds_left: float, period: int = PURGE_PERIOD_SECONDS,
                     slack: int = BATCH_SLACK) -> int:
    """``ceil(queued / (seconds_left / period)) + slack``, in double precision, in that order.

    With runs every ``period`` seconds, batches of this size empty the queue by
    the deadline; in the last period the size exceeds the queue.
    """
    rounds = float(seconds_left) / float(period)
    return int(math.ceil(float(queued) / rounds)) + slack


def paced_batch_size_column(queued: Column, seconds_left: Column, period: int = PURGE_PERIOD_SECONDS,
                            slack: int = BATCH_SLACK) -> Column:
    """The same rule as a Spark expression."""
    rounds = seconds_left.cast("double") / F.lit(float(period))
    return (F.ceil(queued.cast("double") / rounds) + F.lit(slack)).cast("bigint")


def batch_size_for(queued: int, now, period: int = PURGE_PERIOD_SECONDS,
                   slack: int = BATCH_SLACK) -> int:
    """The batch size for a run at ``now``, with the deadline the next midnight."""
    return paced_batch_size(queued, seconds_until_midnight(now), period, slack)


def next_batch(queue: DataFrame, n: int, queued: int | None = None,
               key: str = "userid") -> DataFrame:
    """The ``n`` smallest queued ids (all of them if fewer)."""
    return first_n_keys(queue, key, n, total=queued)


def without_keys(table: DataFrame, column: str, batch: DataFrame, batch_rows: int,
                 key: str = "userid", limit: int | None = None) -> DataFrame:
    """``table`` without rows whose ``column`` is in the batch; NULLs are kept.

    The batch's row count is known, so it is broadcast when within ``limit``
    and the table is filtered in place; a larger batch is joined by shuffle.
    """
    keys = batch.select(F.col(key).alias("_batch_key"))
    if may_broadcast(batch_rows, limit):
        keys = F.broadcast(keys)
    return table.join(keys, table[column] == keys["_batch_key"], "left_anti")


def queue_progress(queue: DataFrame) -> DataFrame:
    """One row: how many users remain queued and whether the queue is drained."""
    return queue.agg(F.count(F.lit(1)).alias("remaining")) \
        .select("remaining", (F.col("remaining") == 0).alias("drained"))
