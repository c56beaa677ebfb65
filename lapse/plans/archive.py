"""Archive reports of the game: extracts, documents, collections and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions import documents as docs
from lapse.operators.archive import archive_coverage as coverage, extract_related
from lapse.plans.candidates import PURGE_QUEUE_SQL, candidate_queue
from lapse.plans.common import AS_OF, Tables
from lapse.plans.jobs import prepared_site, run_backup
from lapse.plans.site import adopt_archive, insert_documents, new_site
from lapse.policy import GAME_BACKUP
from lapse.session import cut_lineage, work_dir
from lapse.sources.archive import append_documents, export_json, read_collection
from lapse.sources.tables import GAME_SCHEMAS, read_table, table_path

QUEUE_SQL = f"SELECT userid FROM ({PURGE_QUEUE_SQL}) q"

# --- the same results as SQL statements (DuckDB), checked by the tests -----------

TABLE_SCAN_SQL = "SELECT id, userid, item, price, acquired, attrs FROM inventory"

ARCHIVE_SCAN_SQL = "SELECT _id, name, level, clanid, registered FROM archive_users"

EXTRACT_RELATED_USERS_SQL = f"SELECT * FROM users WHERE id IN ({QUEUE_SQL})"

EXTRACT_RELATED_USERCASH_SQL = f"SELECT * FROM usercash WHERE userid IN ({QUEUE_SQL})"

EXTRACT_RELATED_INVENTORY_SQL = f"SELECT * FROM inventory WHERE userid IN ({QUEUE_SQL})"

DECIMALS_TO_DOUBLE_SQL = "SELECT userid, CAST(balance AS DOUBLE) AS balance, updated FROM usercash"

RENAME_KEY_SQL = "SELECT id AS _id, userid, item, price, acquired, attrs FROM inventory"

ROWS_TO_DOCUMENTS_SQL = f"""
SELECT id AS _id, userid, item, CAST(price AS DOUBLE) AS price, acquired, attrs
FROM inventory WHERE userid IN ({QUEUE_SQL})
"""

ARCHIVE_APPEND_SQL = f"""
SELECT userid AS _id, CAST(balance AS DOUBLE) AS balance, updated
FROM usercash WHERE userid IN ({QUEUE_SQL})
"""

ARCHIVE_INSERT_NEW_SQL = f"""
SELECT _id, name, level, clanid, registered FROM archive_users
UNION ALL
SELECT id, name, level, clanid, registered FROM users
WHERE id IN ({QUEUE_SQL}) AND id NOT IN (SELECT _id FROM archive_users)
"""

ARCHIVED_STILL_PRESENT_SQL = f"""
SELECT a._id,
  (a.name IS NOT DISTINCT FROM u.name AND a.level IS NOT DISTINCT FROM u.level AND
   a.clanid IS NOT DISTINCT FROM u.clanid AND a.registered IS NOT DISTINCT FROM u.registered)
    AS same_as_current,
  a._id IN ({QUEUE_SQL}) AS queued
FROM archive_users a JOIN users u ON u.id = a._id
"""

ARCHIVE_COVERAGE_SQL = f"""
WITH queue AS ({QUEUE_SQL})
SELECT 'users' AS collection, CAST(count(DISTINCT id) AS BIGINT) AS expected,
  CAST(count(DISTINCT id) FILTER (WHERE id NOT IN (SELECT _id FROM archive_users)) AS BIGINT)
    AS missing
FROM users WHERE id IN (SELECT userid FROM queue)
UNION ALL
SELECT 'usercash', count(DISTINCT userid), count(DISTINCT userid)
FROM usercash WHERE userid IN (SELECT userid FROM queue)
UNION ALL
SELECT 'inventory', count(DISTINCT id), count(DISTINCT id)
FROM inventory WHERE userid IN (SELECT userid FROM queue)
"""


# --- queries ------------------------------------------------------------------


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The largest table read whole with its declared schema, every file's footer checked."""
    return read_table(spark, root, "inventory")


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """The users collection read whole; a collection not yet written reads as empty."""
    return read_collection(spark, table_path(root, "archive_users"), GAME_SCHEMAS["archive_users"])


def _extract(spark: SparkSession, root: str, table: str, owner: str) -> DataFrame:
    tables = Tables(spark, root)
    queue = candidate_queue(tables).select("userid")
    return extract_related(tables[table], owner, queue)


def extract_related_users(spark: SparkSession, root: str) -> DataFrame:
    """The users rows of queued users, all columns unchanged."""
    return _extract(spark, root, "users", "id")


def extract_related_usercash(spark: SparkSession, root: str) -> DataFrame:
    """The wallet rows of queued users."""
    return _extract(spark, root, "usercash", "userid")


def extract_related_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The inventory rows of queued users, long attribute texts complete."""
    return _extract(spark, root, "inventory", "userid")


def decimals_to_double(spark: SparkSession, root: str) -> DataFrame:
    """The wallet table with money as the nearest double, as archive documents store it."""
    return docs.decimals_to_double(Tables(spark, root)["usercash"])


def rename_key(spark: SparkSession, root: str) -> DataFrame:
    """The inventory table with its key renamed to the document key ``_id``."""
    return docs.rename_key(Tables(spark, root)["inventory"], "id")


def rows_to_documents(spark: SparkSession, root: str) -> DataFrame:
    """Queued users' inventory rows as documents, driven by the table's schema."""
    return docs.rows_to_documents(_extract(spark, root, "inventory", "userid"), "id")


def archive_append(spark: SparkSession, root: str) -> DataFrame:
    """Queued users' wallet documents appended to a new collection and read back."""
    documents = docs.rows_to_documents(_extract(spark, root, "usercash", "userid"), "userid")
    path = f"{work_dir(spark, 'archive-append')}/usercash"
    append_documents(documents, path)
    return read_collection(spark, path, documents.schema)


def archive_insert_new(spark: SparkSession, root: str) -> DataFrame:
    """Queued users' documents inserted into the users archive where their _id is new."""
    tables = Tables(spark, root)
    site = new_site(spark, "archive-insert")
    adopt_archive(site, tables)
    queue = candidate_queue(tables).select("userid")
    documents = docs.rows_to_documents(extract_related(tables["users"], "id", queue), "id")
    tx = site.store.begin("insert")
    insert_documents(site, tx, "users", documents)
    tx.commit()
    return site.collection(tables, "users", "id")


def archived_still_present(spark: SparkSession, root: str) -> DataFrame:
    """Archived users still in users: is the archived copy current, are they queued again."""
    tables = Tables(spark, root)
    archive = tables["archive_users"]
    users = tables["users"]
    queued = candidate_queue(tables).select(F.col("userid").alias("_id"), F.lit(True).alias("q"))
    joined = archive.alias("a").join(users.alias("u"), F.col("a._id") == F.col("u.id"))
    same = F.lit(True)
    for column in ("name", "level", "clanid", "registered"):
        same = same & F.col(f"a.{column}").eqNullSafe(F.col(f"u.{column}"))
    pairs = joined.select(F.col("a._id").alias("_id"), same.alias("same_as_current"))
    return pairs.join(queued, "_id", "left").select(
        "_id", "same_as_current", F.coalesce("q", F.lit(False)).alias("queued"))


def archive_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Before a new backup: per collection, the keys a purge would remove and those missing."""
    tables = Tables(spark, root)
    queue = cut_lineage(candidate_queue(tables).select("userid"))
    empty_root = work_dir(spark, "empty-collections")
    collections = {"users": tables["archive_users"]}
    for spec in GAME_BACKUP:
        if spec.table != "users":
            schema = docs.rows_to_documents(tables[spec.table], spec.key).schema
            collections[spec.table] = read_collection(spark, f"{empty_root}/{spec.table}", schema)
    frames = {s.table: tables[s.table] for s in GAME_BACKUP}
    order = {"users": 0, "usercash": 1, "inventory": 2}
    specs = sorted(GAME_BACKUP, key=lambda s: order.get(s.table, 99))
    return coverage(frames, specs, queue, collections, queued=queue.count())


def export_archive_json(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The three collections after a backup, exported as JSON lines and read back."""
    tables = Tables(spark, root)
    site = prepared_site(tables, "export-json")
    run_backup(tables, site, as_of)
    out = work_dir(spark, "archive-json")
    parts = []
    for spec in GAME_BACKUP:
        path = f"{out}/{spec.table}"
        export_json(site.collection(tables, spec.table, spec.key), path)
        text = spark.read.text(path)
        parts.append(text.select(
            F.lit(spec.table).alias("collection"),
            F.get_json_object("value", "$._id").cast("bigint").alias("_id"),
            F.col("value").alias("doc")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


ARCHIVED_ACCOUNTS_SQL = f"""
WITH queue AS ({QUEUE_SQL}),
people AS (SELECT * FROM archive_users UNION ALL
           SELECT * FROM users WHERE id IN (SELECT userid FROM queue) AND id NOT IN (SELECT _id FROM archive_users)),
items AS (SELECT userid, list({{'_id': id, 'item': item, 'price': CAST(price AS DOUBLE), 'acquired': acquired, 'attrs': attrs}}
                              ORDER BY id) AS items
          FROM inventory WHERE userid IN (SELECT userid FROM queue) GROUP BY userid),
wallets AS (SELECT userid, CAST(balance AS DOUBLE) AS balance, updated FROM usercash WHERE userid IN (SELECT userid FROM queue))
SELECT p._id, p.name, p.level, p.clanid, p.registered, w.balance, w.updated, coalesce(i.items, []) AS items
FROM people p LEFT JOIN wallets w ON w.userid = p._id LEFT JOIN items i ON i.userid = p._id
"""


def accounts(users: DataFrame, wallets: DataFrame, items: DataFrame) -> DataFrame:
    """The documents of three collections put together: one account for each of ``users``.

    ``items`` lists the player's items by their ``_id``; it is empty if there are none. Items are
    grouped once and joined as one row for each player, so a player with very many items is no
    skewed join. Such a player's list must fit into one row.
    """
    fields = F.struct(*[c for c in items.columns if c != "userid"])
    owned = items.where(F.col("userid").isNotNull()).groupBy(F.col("userid").alias("_id")) \
        .agg(F.sort_array(F.collect_list(fields)).alias("items"))
    return users.join(wallets, "_id", "left").join(owned, "_id", "left") \
        .withColumn("items", F.coalesce("items", F.array().cast(owned.schema["items"].dataType)))


def archived_accounts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Every archived player with wallet and items, as a backup leaves the three collections."""
    tables = Tables(spark, root)
    site = prepared_site(tables, "accounts")
    run_backup(tables, site, as_of)
    documents = {s.table: site.collection(tables, s.table, s.key) for s in GAME_BACKUP}
    return accounts(documents["users"], documents["usercash"], documents["inventory"])
