"""Erasing players who ask for it: from the live tables, the purge queue and the archive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.operators.relational import drop_keys, keep_keys
from lapse.plans.jobs import current_tables, remove_owners
from lapse.plans.site import Site, collection_name
from lapse.policy import GAME_BACKUP

# Tables that lose an erased player's rows besides the archived ones, by owner column.
PERSONAL_TABLES = {"userlogons": "userid", "persists_auth_keys": "userid", "iptable": "userid"}


def erase_players(tables: Mapping[str, DataFrame], site: Site, requests: DataFrame) -> DataFrame:
    """Delete all rows and documents of the players in ``requests.userid``; report them per player.

    Returns ``userid, live_rows, documents, queued`` for each requested player: rows deleted from the
    tables, documents deleted from the collections, and whether the player was queued. Payment,
    currency and transfer records stay. Everything is committed together, so an erasure that stopped
    changes nothing until it runs again, and the same requests delete nothing twice. Erased players
    are left out of later backups, and without documents nobody can restore them. Files that the site
    only reads, such as an adopted archive, and replaced versions are the operator's to delete.
    """
    store = site.store
    tx = store.begin("erase")
    count = tx.write("erased", requests.select(F.col("userid").cast("long")).where("userid is not null").distinct())
    ids = tx.read("erased")
    parts = []

    def erased(rows: DataFrame, owner: str, kind: str) -> None:
        gone = keep_keys(rows, owner, ids, "userid", rows=count)
        parts.append(gone.groupBy(F.col(owner).alias("userid")).agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit(kind)))

    current = {**current_tables(tables, site), **{s.table: store.read(s.table) for s in GAME_BACKUP if store.has(s.table)}}
    for spec in GAME_BACKUP:
        erased(current[spec.table], spec.owner, "live")
        remove_owners(tx, spec.table, current[spec.table], spec, ids, count)
        documents, owner = site.collection(tables, spec.table, spec.key), "_id" if spec.key == spec.owner else spec.owner
        erased(documents, owner, "document")
        tx.write(collection_name(spec.table), drop_keys(documents, owner, ids, "userid", rows=count))
    for name, owner in PERSONAL_TABLES.items():
        rows = store.read(name) if store.has(name) else tables[name]
        erased(rows, owner, "live")
        tx.write(name, drop_keys(rows, owner, ids, "userid", rows=count))
    if store.has("queue"):
        erased(store.read("queue"), "userid", "queue")
        tx.write("queue", drop_keys(store.read("queue"), "userid", ids, "userid", rows=count))
    if store.has("restored"):
        tx.write("restored", drop_keys(store.read("restored"), "id", ids, "userid", rows=count))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rows"))), F.lit(0))

    tx.write("erasure_report", ids.join(found, "userid", "left").groupBy("userid").agg(
        total("live").alias("live_rows"), total("document").alias("documents"), (total("queue") > 0).alias("queued")))
    report = tx.read("erasure_report")
    tx.add("purged", ids)
    tx.forget("erased", "erasure_report")
    tx.commit({"players": count})
    return report
