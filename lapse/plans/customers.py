"""Retention for any database whose rows belong to owners: archive and delete the dormant ones.

What belongs to whom is a policy (``CascadePolicy``), so nothing here knows a table by name
except the shop's preset. Archived rows are kept as they were, one by one, since not every
table has a key that tells its rows apart.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.time import minus_interval, ts_lit
from lapse.operators.relational import mark_keys
from lapse.policy import SHOP_CASCADE, CascadePolicy
from lapse.session import work_dir
from lapse.sources.state import StateStore
from lapse.sources.tables import table_path

SHOP_AS_OF = "2001-08-02 00:00:00"
SHOP_MONTHS = 6

CUSTOMER_RETENTION_SQL = """
WITH dormant AS (
  SELECT c_custkey, max(o_orderdate) AS last_order FROM customer JOIN orders ON o_custkey = c_custkey
  GROUP BY c_custkey HAVING max(o_orderdate) < TIMESTAMP '2001-08-02 00:00:00' - INTERVAL 6 MONTH)
SELECT c_custkey, last_order,
  (SELECT count(*) FROM orders WHERE o_custkey = c_custkey) AS orders,
  (SELECT count(*) FROM lineitem WHERE l_orderkey IN (SELECT o_orderkey FROM orders WHERE o_custkey = c_custkey)) AS line_items
FROM dormant
"""


def dormant_owners(entities: DataFrame, activity: DataFrame, policy: CascadePolicy, cutoff: Column) -> DataFrame:
    """``key, last``: entities whose latest activity is strictly before ``cutoff``; without any they stay."""
    latest = activity.groupBy(F.col(policy.links[0].owner).alias(policy.key)).agg(F.max(policy.ts).alias("last")) \
        .where(F.col("last") < cutoff)
    return latest.join(entities.select(policy.key), policy.key, "left_semi")


def retire(tables: Mapping[str, DataFrame], store: StateStore, policy: CascadePolicy, cutoff: Column) -> dict[str, DataFrame]:
    """Archive and delete dormant entities and all rows that belong to them, directly or through others.

    The store keeps each table without the deleted rows, and ``<table>_archive`` with all deleted ones,
    whole and as often as they occurred. All of it is committed together. Rows whose owner is NULL or
    unknown are kept. Returns the deleted rows of each table, and the dormant entities as ``retired``.
    """
    names = [policy.entity, *(link.table for link in policy.links)]
    current = {name: store.read(name) if store.has(name) else tables[name] for name in names}
    tx = store.begin("retire")
    rows = tx.write("retired", dormant_owners(current[policy.entity], current[policy.links[0].table], policy, cutoff))
    keys = {policy.entity: (tx.read("retired"), policy.key, rows)}
    owners = {policy.entity: (policy.key, policy.entity, policy.key), **{k.table: (k.owner, k.parent, k.parent_key) for k in policy.links}}
    deleted = {"retired": tx.read("retired")}
    for name in names:
        owner, parent, parent_key = owners[name]
        gone, key, count = keys[parent]
        if key != parent_key:
            gone = gone.select(parent_key).distinct()
        removed = tx.divide(f"{name}_deleted", name, mark_keys(current[name], owner, gone, parent_key, "_deleted", rows=count), "_deleted")
        deleted[name] = tx.read(f"{name}_deleted")
        tx.add_from(f"{name}_archive", f"{name}_deleted")
        if name != policy.entity:
            keys[name] = deleted[name], "", removed
    tx.forget("retired", *(f"{name}_deleted" for name in names))
    tx.commit({"retired": rows})
    return deleted


def customer_retention(spark: SparkSession, root: str, as_of=SHOP_AS_OF, months: int = SHOP_MONTHS) -> DataFrame:
    """A shop's dormant customers, archived and deleted with their orders and line items; one row for each."""
    tables = {name: spark.read.parquet(table_path(root, name)) for name in ("customer", "orders", "lineitem")}
    deleted = retire(tables, StateStore(spark, work_dir(spark, "customers")), SHOP_CASCADE,
                     minus_interval(ts_lit(as_of), months=months))
    items = deleted["lineitem"].groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count(F.lit(1)).alias("items"))
    orders = deleted["orders"].groupBy("o_custkey", "o_orderkey").agg(F.count(F.lit(1)).alias("orders")).join(items, "o_orderkey", "left") \
        .groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.sum("orders").alias("orders"), F.sum("items").alias("line_items"))
    return deleted["retired"].join(orders, "c_custkey").select(
        "c_custkey", F.col("last").cast("timestamp_ntz").alias("last_order"), "orders", F.coalesce("line_items", F.lit(0)).alias("line_items"))
