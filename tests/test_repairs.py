"""Restored players, leftovers of purges, accounts, and another database's retention."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lapse.functions.time import ts_lit
from lapse.plans import archive, customers, jobs, ledgers, repairs, retention
from lapse.plans.common import Tables
from lapse.plans.site import new_site
from lapse.policy import GAME_BACKUP, SHOP_CASCADE, CascadePolicy, OwnerLink
from lapse.sources.state import StateStore, Transaction
from lapse.sources.tables import GAME_SCHEMAS
from tests.conftest import sf
from tests.duckdb_check import assert_same, duck
from tests.test_edge_cases import AS_OF
from tests.test_jobs import tables

CASES = {
    "restore_protected_users": (repairs.restore_protected_users, repairs.RESTORE_PROTECTED_USERS_SQL),
    "clear_purge_leftovers": (repairs.clear_purge_leftovers, repairs.CLEAR_PURGE_LEFTOVERS_SQL),
    "archived_accounts": (archive.archived_accounts, archive.ARCHIVED_ACCOUNTS_SQL),
    "fold_currency_ledgers": (ledgers.fold_currency_ledgers, ledgers.FOLD_CURRENCY_LEDGERS_SQL),
    "customer_retention": (customers.customer_retention, customers.CUSTOMER_RETENTION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, name):
    query, sql = CASES[name]
    assert query(spark, sf("0.01")).count() > 0
    assert_same(query(spark, sf("0.01")), duck(sf("0.01")), sql)


def test_restored_users_are_back_in_later_backups(spark, tables):
    site = new_site(spark, "test-restore")
    jobs.run_backup(tables, site, AS_OF)
    jobs.run_purge(tables, site, AS_OF, n=3)
    legacy = {g.table: spark.createDataFrame([], GAME_SCHEMAS[g.table]) for g in retention.WEEK_GUARDS if g.table not in tables}
    legacy["osmppayments"] = spark.createDataFrame([(1, 3, None, None, None), (2, None, None, None, None)], GAME_SCHEMAS["osmppayments"])
    named = {**tables, **legacy}
    assert [r["id"] for r in repairs.restore_protected(named, site).collect()] == [3]
    assert repairs.restore_protected(named, site).count() == 0
    gone = dict(named, users=named["users"].where("id <> 3"))
    for source in (named, gone):
        current = [r["id"] for r in jobs.current_tables(source, site)["users"].collect()]
        assert current.count(3) == 1 and not {1, 5} & set(current)
    queued = {r.collection: r.extracted for r in jobs.run_backup(gone, site, AS_OF)}["users"]
    assert queued == 3


def test_leftovers_are_archived_and_found_once(spark):
    tables = Tables(spark, sf("0.001"))
    site = new_site(spark, "test-leftovers")
    assert repairs.clear_leftovers(tables, site).count() > 0
    for spec in GAME_BACKUP[:2]:
        kept, gone = site.store.read(spec.table), site.store.read(f"{spec.table}_leftovers")
        assert kept.unionByName(gone).exceptAll(tables[spec.table]).isEmpty()
        assert kept.count() + gone.count() == tables[spec.table].count()
        assert site.collection(tables, spec.table, spec.key).count() == gone.count() > 0
    assert repairs.clear_leftovers(tables, site).count() == 0


def test_account_of_a_player_with_very_many_items(spark):
    users = spark.createDataFrame([(1, "a"), (2, "b")], "_id long, name string")
    wallets = spark.createDataFrame([(1, 2.5)], "_id long, balance double")
    items = spark.range(300_000).select((F.lit(300_000) - F.col("id")).alias("_id"), F.lit(1).cast("long").alias("userid"), F.lit("sword").alias("item"))
    found = {r["_id"]: r for r in archive.accounts(users, wallets, items).selectExpr(
        "_id", "balance", "size(items) n", "get(items, 0)._id first", "get(items, 299999)._id last").where("n > 0 or balance is null").collect()}
    assert tuple(found[1])[1:] == (2.5, 300_000, 1, 300_000) and found[2]["n"] == 0


def test_dormant_owners_go_with_all_they_own(spark, scratch, monkeypatch):
    tables = {
        "customer": spark.createDataFrame([(1,), (2,), (3,), (4,)], "c_custkey long"),
        "orders": spark.createDataFrame([(10, 1, "2001-01-01"), (11, 1, None), (12, 2, "2001-02-02"), (13, 3, None), (14, None, "1999-01-01"),
                                         (15, 9, "1999-01-01")], "o_orderkey long, o_custkey long, day string")
        .select("o_orderkey", "o_custkey", F.to_timestamp_ntz("day").alias("o_orderdate")),
        "lineitem": spark.createDataFrame([(10, "a"), (10, "a"), (11, "b"), (12, "c"), (None, "d"), (99, "e")], "l_orderkey long, item string"),
    }
    store, written, write = StateStore(spark, scratch), [], Transaction._write
    monkeypatch.setattr(Transaction, "_write", lambda tx, name, *args: written.append(name) or write(tx, name, *args))
    deleted = customers.retire(tables, store, SHOP_CASCADE, ts_lit("2001-02-02"))
    assert written == ["retired", *tables], "each table should be moved and written once"
    assert [r["c_custkey"] for r in deleted["retired"].collect()] == [1]
    for name, table in tables.items():
        both = store.read(name).unionByName(store.read(f"{name}_archive"))
        assert both.exceptAll(table).isEmpty() and both.count() == table.count()
    assert sorted(r["item"] for r in store.read("lineitem_archive").collect()) == ["a", "a", "b"]
    again = customers.retire(tables, StateStore(spark, scratch), SHOP_CASCADE, ts_lit("2001-02-02"))
    assert all(rows.isEmpty() for rows in again.values())
    with pytest.raises(ValueError):
        CascadePolicy("customer", "c_custkey", "o_orderdate", (OwnerLink("lineitem", "l_orderkey", "orders", "o_orderkey"),))


def test_folded_ledgers_keep_totals_and_go_on_protecting(spark, tables):
    entries = [(1, 3, 10, "", datetime(2000, 1, 1)), (2, 3, -4, "", datetime(2000, 6, 1)), (3, 3, 1, "", None),
               (4, 5, None, "", datetime(2000, 1, 1)), (5, 7, 2**62, "", datetime(2000, 1, 1)), (6, 7, 2**62, "", datetime(2000, 1, 1))]
    gold = spark.createDataFrame(entries, GAME_SCHEMAS["log_cash_gold"])
    site = new_site(spark, "test-ledgers")
    named = dict(tables, log_cash_gold=gold)
    for cutoff, expected in (("2000-03-01", {3: (1, 10, 2), 5: (1, 0, 0), 7: (2, 2**63, 0)}), ("2000-09-01", {3: (1, -4, 1)}), ("2000-09-01", {})):
        found = ledgers.fold_ledgers(named, site, ts_lit(cutoff), ["log_cash_gold"]).collect()
        assert {r["userid"]: (r["folded_rows"], int(r["opening"]), r["kept_rows"]) for r in found} == expected
    balances = {r["userid"]: int(r["opening"]) for r in site.store.read("log_cash_gold_openings").collect()}
    assert balances == {3: 6, 5: 0, 7: 2**63} and site.store.count("log_cash_gold_archive") == 5
    jobs.run_backup(dict(named, log_cash_gold=site.store.read("log_cash_gold")), site, AS_OF)
    assert sorted(r["userid"] for r in site.store.read("queue").collect()) == [1, 11]
