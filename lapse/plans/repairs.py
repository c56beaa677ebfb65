"""Repairing what earlier purges got wrong or left behind.

* players who were deleted although a payment, currency or transfer names them come back;
* wallets and items of players who no longer exist are archived, then deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.documents import documents_to_rows, rows_to_documents
from lapse.operators.relational import checked_broadcast, drop_keys, keep_keys
from lapse.operators.sweep import orphan_keys
from lapse.plans.common import Tables, guard_rows
from lapse.plans.jobs import USERS, prepared_site, remove_owners
from lapse.plans.retention import WEEK_GUARDS
from lapse.plans.site import Site, insert_documents, new_site
from lapse.policy import GAME_BACKUP
from lapse.session import cut_lineage

# --- the same results as SQL statements (DuckDB), checked by the tests -----------

RESTORE_PROTECTED_USERS_SQL = """
SELECT _id AS id, name, level, clanid, registered FROM archive_users
WHERE _id NOT IN (SELECT id FROM users) AND _id IN (
  SELECT sourceuserid FROM cashtransfer UNION ALL SELECT destuserid FROM cashtransfer
  UNION ALL SELECT userid FROM log_cash_gold UNION ALL SELECT userid FROM payments_app_store
  UNION ALL SELECT userid FROM nonstop24payments UNION ALL SELECT userid FROM paymentsystemslog
  UNION ALL SELECT userid FROM log_cash_artcrystals UNION ALL SELECT userid FROM easypaypayments
  UNION ALL SELECT userid FROM interkassapayments UNION ALL SELECT userid FROM osmppayments)
"""

CLEAR_PURGE_LEFTOVERS_SQL = """
WITH wallets AS (SELECT userid, balance FROM usercash WHERE userid NOT IN (SELECT id FROM users)),
items AS (SELECT userid, count(*) AS items, sum(price) AS items_value
          FROM inventory WHERE userid IS NOT NULL AND userid NOT IN (SELECT id FROM users) GROUP BY userid)
SELECT userid, userid IN (SELECT _id FROM archive_users) AS in_archive, balance,
       CAST(coalesce(items, 0) AS BIGINT) AS items, CAST(coalesce(items_value, 0) AS DECIMAL(22, 2)) AS items_value
FROM wallets FULL JOIN items USING (userid)
"""


def restore_protected(tables: Tables, site: Site, guards=WEEK_GUARDS) -> DataFrame:
    """Put archived players whom a guard column names back into ``users``; return their rows.

    Guards are read raw, since the sweep deletes the records of missing players. Restored players
    count as purged no longer, so later backups and purges see them again. Their documents stay.
    The stored ``users`` table gains the rows; where the site has none yet, all of ``users`` is stored.
    """
    store = site.store
    users = store.read("users", tables["users"])
    documents = site.collection(tables, "users", "id")
    archived, _ = checked_broadcast(documents.select(F.col("_id").alias("userid")).join(
        users.select(F.col("id").alias("userid")), "userid", "left_anti").distinct())
    named = guard_rows(tables, guards, swept=False).select("userid").join(archived, "userid", "left_semi").distinct()
    tx = store.begin("restore")
    count = tx.write("restored_ids", named)
    ids = tx.read("restored_ids")
    tx.write("restored_last", documents_to_rows(keep_keys(documents, "_id", ids, "userid", rows=count), tables["users"], "id"))
    restored = tx.read("restored_last")
    tx.use_folder("restored", tx.tables["restored_last"].folders[0], restored.schema)
    if not store.has("users"):
        tx.add_by_owner("users", users, USERS.owner, USERS.key)
    tx.add_by_owner("users", restored, USERS.owner, USERS.key)
    if store.has("purged"):
        tx.write("purged", drop_keys(store.read("purged"), "userid", ids, "userid", rows=count))
    tx.forget("restored_ids", "restored_last")
    tx.commit({"restored": count})
    return restored


def restore_protected_users(spark: SparkSession, root: str) -> DataFrame:
    """Players who were purged although a payment, currency or transfer record names them, as restored."""
    tables = Tables(spark, root)
    return restore_protected(tables, prepared_site(tables, "restore-protected"))


def clear_leftovers(tables: Tables, site: Site) -> DataFrame:
    """Archive, then delete, the wallets and items whose owner no longer exists; report them per owner.

    Rows without an owner are kept. Documents and deletions are committed together, so a run that
    stopped changes nothing, and a second run finds nothing.
    """
    store = site.store
    users = store.read("users", tables["users"])
    tx = store.begin("leftovers")
    found = {}
    for spec in GAME_BACKUP:
        if spec is not USERS:
            table = store.read(spec.table, tables[spec.table])
            owners = cut_lineage(orphan_keys(table, spec.owner, users, "id").withColumnRenamed("_owner", "userid"))
            count = owners.count()
            tx.write(f"{spec.table}_leftovers", keep_keys(table, spec.owner, owners, "userid", rows=count))
            found[spec.table] = tx.read(f"{spec.table}_leftovers")
            insert_documents(site, tx, spec.table, rows_to_documents(found[spec.table], spec.key))
            remove_owners(tx, spec.table, table, spec, owners, count)
    tx.commit()
    wallets = found["usercash"].groupBy("userid").agg(F.max("balance").alias("balance"))
    items = found["inventory"].groupBy("userid").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("items_value"))
    return wallets.join(items, "userid", "full")


def clear_purge_leftovers(spark: SparkSession, root: str) -> DataFrame:
    """What earlier purges left behind, per missing owner: archived, then deleted."""
    tables = Tables(spark, root)
    owners = clear_leftovers(tables, new_site(spark, "leftovers"))
    archive = tables["archive_users"].select(F.col("_id").alias("userid"), F.lit(True).alias("in_archive")).distinct()
    return owners.join(archive, "userid", "left").select(
        "userid", F.coalesce("in_archive", F.lit(False)).alias("in_archive"), "balance",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("items_value", F.lit(0)).cast("decimal(22,2)").alias("items_value"))
