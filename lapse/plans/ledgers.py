"""Folding the currency ledgers: old entries are archived and replaced by one opening balance per player.

Ledgers protect the players they name from purging, so their rows may not simply go. An
opening balance keeps the total and goes on protecting its player.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.time import minus_interval, ts_lit
from lapse.operators.relational import delete_where, removed_where
from lapse.plans.common import AS_OF, Tables
from lapse.plans.site import LEDGERS, Site, new_site, openings_name

FOLD_MONTHS = 6

FOLD_CURRENCY_LEDGERS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{ledger}' AS ledger, userid, count(*) FILTER (WHERE old) AS folded_rows,
       CAST(coalesce(sum(delta) FILTER (WHERE old), 0) AS DECIMAL(38, 0)) AS opening, count(*) FILTER (WHERE NOT old) AS kept_rows
FROM (SELECT *, coalesce(logged < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 6 MONTH, false) AS old FROM {ledger})
GROUP BY userid HAVING count(*) FILTER (WHERE old) > 0""" for ledger in LEDGERS)


def opening_balances(entries: DataFrame, amount: str) -> DataFrame:
    """``userid, rows, opening``: the exact total of each player's entries; those without a player form one group."""
    return entries.groupBy("userid").agg(F.count(F.lit(1)).alias("rows"),
                                         F.coalesce(F.sum(F.col(amount).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("opening"))


def fold_ledgers(tables: Mapping[str, DataFrame], site: Site, cutoff: Column, ledgers=LEDGERS) -> DataFrame:
    """Archive all entries before ``cutoff`` and replace them by opening balances, in one change.

    The site keeps each ledger without its old entries, all entries ever folded as
    ``<ledger>_archive``, and one opening balance for each player, to which later runs add.
    Returns what this run folded: ``ledger, userid, folded_rows, opening, kept_rows``.
    """
    store = site.store
    tx = store.begin("fold")
    found = []
    for ledger in ledgers:
        entries = store.read(ledger) if store.has(ledger) else tables[ledger]
        old = F.col("logged") < cutoff
        tx.write(f"{ledger}_folded", removed_where(entries, old))
        folded = tx.read(f"{ledger}_folded")
        tx.use_folder(f"{ledger}_archive", tx.tables[f"{ledger}_folded"].folders[0], entries.schema)
        new = opening_balances(folded, "delta")
        name = openings_name(ledger)
        balances = new.select("userid", "opening")
        if store.has(name):
            balances = opening_balances(balances.unionByName(store.read(name)), "opening").select("userid", "opening")
        tx.write(name, balances)
        tx.write(ledger, delete_where(entries, old))
        kept = tx.read(ledger).groupBy(F.col("userid").alias("owner")).agg(F.count(F.lit(1)).alias("kept_rows"))
        found.append(new.join(kept, new["userid"].eqNullSafe(kept["owner"]), "left").select(
            F.lit(ledger).alias("ledger"), "userid", F.col("rows").alias("folded_rows"), "opening",
            F.coalesce("kept_rows", F.lit(0)).alias("kept_rows")))
        tx.forget(f"{ledger}_folded")
    tx.commit()
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def fold_currency_ledgers(spark: SparkSession, root: str, as_of=AS_OF, months: int = FOLD_MONTHS) -> DataFrame:
    """Both currency ledgers without entries older than ``months``; what was folded per ledger and player."""
    return fold_ledgers(Tables(spark, root), new_site(spark, "ledgers"), minus_interval(ts_lit(as_of), months=months))
