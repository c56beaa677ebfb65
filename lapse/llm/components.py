"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (two BIGINT columns ``a``, ``b``).

    ``root`` is the smallest node of the component. Each round points the larger
    neighbours of a node at its smallest one, then the smaller neighbours, until
    every component is a star around its root. Links never leave the executors;
    the driver sees one count and one checksum per round.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    mark = _mark(links)
    while mark[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")) \
            .select("l.a", "l.b").where("a <> b").distinct()
        links = stored(small, "links")
        last, mark = mark, _mark(links)
        if mark == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(links.select("b", "b").distinct())


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
