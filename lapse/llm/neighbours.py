"""Rows in order, so that a task which reads one row after the other sees each row's successor."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_RANGE = 4000


def followed_ranges(df: DataFrame, id_column: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``df`` by descending id, in ranges that end with a copy of the first row of the next range.

    Adds ``copy``, true for such copies. The last range is followed by the first one. Ranges begin
    at ids that a hash picks, one in ``rows_per_range``; only these come to the driver. Rows
    without an id come last, and rows with the same id in a fixed order. Each row is shuffled once.
    """
    key = F.col(id_column).cast("long")
    picked = df.select(key.alias("id")).where((F.pmod(F.xxhash64("id"), F.lit(rows_per_range)) == 0) & F.col("id").isNotNull()).distinct()
    largest = df.agg(F.max(key)).first()[0]
    tops = np.array(sorted({r["id"] for r in picked.collect()} | {0 if largest is None else largest}), np.int64)

    @F.pandas_udf("long")
    def place(ids: pd.Series) -> pd.Series:
        """Twice the number of the range, counted from the largest ids, plus 1 for ids that begin it."""
        known = ids.fillna(tops[0]).astype(np.int64).to_numpy()
        at = np.searchsorted(tops, known)
        return pd.Series(2 * (len(tops) - 1 - at) + ((tops[at] == known) & ids.notna().to_numpy()))

    at = F.shiftright("place", 1)
    own = F.struct(at.alias("range"), F.lit(False).alias("copy"))
    before = F.struct(F.pmod(at - 1, F.lit(len(tops))).alias("range"), F.lit(True).alias("copy"))
    places = F.when(F.col("place") % 2 == 1, F.array(own, before)).otherwise(F.array(own))
    return df.withColumn("place", place(key)).select(*df.columns, F.inline(places)) \
        .repartition("range").sortWithinPartitions("range", "copy", F.desc(id_column), F.xxhash64(*df.columns)).drop("range")
