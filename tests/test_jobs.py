"""Backup and purge jobs on a small hand-made database."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from lapse.plans import jobs
from lapse.plans.site import Site, new_site
from lapse.policy import GAME_BACKUP
from lapse.sources import state
from lapse.sources.state import Transaction
from lapse.sources.tables import GAME_SCHEMAS
from tests.test_edge_cases import AS_OF, LOGONS, USERS


@pytest.fixture
def tables(spark):
    """The edge-case users with wallets, items and an empty archive."""
    def frame(name, rows):
        return spark.createDataFrame(rows, GAME_SCHEMAS[name])

    users = frame("users", [(i, f" name{i} ", lvl, clan, datetime(2019, 1, 1))
                            for i, lvl, clan in USERS])
    logons = frame("userlogons", [(u, t, "client") for u, t in LOGONS])
    cash = frame("usercash", [(i, Decimal("10.50"), None) for i, _, _ in USERS])
    items = frame("inventory", [(100 + i, i, "blade", Decimal("1.25"), None, None)
                                for i, _, _ in USERS] + [(500, None, "orphan", None, None, None)])
    transfers = frame("cashtransfer", [(1, 12, 13, Decimal("5.00"), None)])
    empty = {name: frame(name, []) for name in
             ("log_cash_gold", "payments_app_store", "nonstop24payments", "paymentsystemslog",
              "archive_users")}
    return {"users": users, "userlogons": logons, "usercash": cash, "inventory": items,
            "cashtransfer": transfers, **empty}


def test_backup_then_paced_batches(spark, tables):
    site = new_site(spark, "test-jobs")
    rows = {r.collection: r for r in jobs.run_backup(tables, site, AS_OF)}
    assert rows["users"].extracted == rows["users"].inserted == 5
    assert rows["inventory"].inserted == 5 and rows["usercash"].inserted == 5
    assert sorted(r["userid"] for r in site.store.read("queue").collect()) == [1, 3, 5, 7, 11]
    batches, remaining = [], []
    for k in range(3):
        result = jobs.run_purge(tables, site, AS_OF + timedelta(minutes=5 * k), n=2)
        batches.append(sorted(r["userid"] for r in site.store.read("batch").collect()))
        remaining.append(result.remaining)
    assert batches == [[1, 3], [5, 7], [11]]
    assert remaining == [3, 1, 0]
    left = sorted(r["id"] for r in site.store.read("users").collect())
    assert left == [i for i, _, _ in USERS if i not in (1, 3, 5, 7, 11)]
    assert sorted(r["userid"] for r in site.store.read("usercash").collect()) == left
    items = {r["userid"] for r in site.store.read("inventory").collect()}
    assert items == {None, *left}
    again = jobs.run_backup(tables, site, AS_OF)
    assert all(r.inserted == 0 for r in again if r.collection != "users")


def test_purge_refused_without_complete_archive(spark, tables):
    site = new_site(spark, "test-jobs-gap")
    jobs.run_backup(tables, site, AS_OF)
    extra = spark.createDataFrame([(999, 1, "late", None, None, None)], GAME_SCHEMAS["inventory"])
    grown = dict(tables, inventory=tables["inventory"].unionByName(extra))
    with pytest.raises(jobs.ArchiveIncomplete):
        jobs.run_purge(grown, site, AS_OF, n=2)
    with pytest.raises(jobs.ArchiveIncomplete):
        jobs.run_purge(tables, new_site(spark, "test-no-backup"), AS_OF, n=2)


def test_stopped_purge_is_redone_once(spark, tables):
    site = new_site(spark, "test-jobs-resume")
    jobs.run_backup(tables, site, AS_OF)
    stopped = jobs.run_purge(tables, site, AS_OF, n=2, commit=False)
    assert not stopped.committed
    assert site.store.read("queue").count() == 5
    result = jobs.run_purge(tables, site, AS_OF, n=2)
    assert result.resumed and result.purged == 2 and result.remaining == 3
    assert sorted(r["userid"] for r in site.store.read("queue").collect()) == [5, 7, 11]


class Stopped(Exception):
    """Raised by the test in place of a crash."""


@pytest.mark.parametrize("step", range(6))
def test_purge_stopped_anywhere_deletes_one_batch(spark, tables, monkeypatch, step):
    site = new_site(spark, "test-stops")
    jobs.run_backup(tables, site, AS_OF)
    calls = []

    def stopping(method):
        def run(*args, **kwargs):
            out = method(*args, **kwargs)
            calls.append(method.__name__)
            if len(calls) == step + 1:
                raise Stopped
            return out
        return run

    with monkeypatch.context() as patched:
        for name in ("write", "add_by_owner", "commit"):
            patched.setattr(Transaction, name, stopping(getattr(Transaction, name)))
        try:
            jobs.run_purge(tables, site, AS_OF, n=2)
        except Stopped:
            pass
    assert calls == ["write", *["add_by_owner"] * 3, "write", "commit"][: step + 1]
    for _ in range(2):
        again = jobs.run_purge(tables, Site(spark, site.root), AS_OF, n=2)
        assert (again.queued, again.purged, again.remaining) == (5, 2, 3)
    reopened = Site(spark, site.root)
    assert sorted(r["userid"] for r in reopened.store.read("queue").collect()) == [5, 7, 11]
    assert jobs.run_purge(tables, reopened, AS_OF + timedelta(minutes=5), n=2).first_userid == 5


def test_second_day_skips_purged_users_and_keeps_new_ones(spark, tables):
    site = new_site(spark, "test-days")
    everyone = {i for i, _, _ in USERS}
    jobs.run_backup(tables, site, AS_OF)
    jobs.run_purge(tables, site, AS_OF, n=2)
    new = spark.createDataFrame([(900, "new", 1, None, AS_OF)], GAME_SCHEMAS["users"])
    for day, gone in ((1, {1, 3, 5, 7}), (2, {1, 3, 5, 7, 11})):
        now = AS_OF + timedelta(days=day)
        second = dict(tables, users=tables["users"].unionByName(new))
        queued = {r.collection: r for r in jobs.run_backup(second, site, AS_OF)}["users"].extracted
        assert queued == 5 - 2 * day
        assert jobs.run_purge(second, site, now, n=2).purged == min(2, queued)
        kept = sorted(r["id"] for r in site.store.read("users").collect())
        assert kept == sorted(everyone - gone | {900})
        assert sorted(r["id"] for r in jobs.current_tables(second, site)["users"].collect()) == kept


def test_stopped_drain_goes_on_after_its_last_run(spark, tables, monkeypatch):
    monkeypatch.setattr(jobs, "batch_size_for", lambda queued, now: 2)
    site, other = new_site(spark, "test-drain"), new_site(spark, "test-drain-whole")
    for each in (site, other):
        jobs.run_backup(tables, each, AS_OF)
    jobs.run_purge(tables, site, AS_OF)
    resumed = jobs.drain_queue(tables, Site(spark, site.root), AS_OF)
    assert resumed == jobs.drain_queue(tables, other, AS_OF)
    assert [r[4] for r in resumed] == [2, 2, 1]


def test_uncommitted_queue_leaves_previous_one(spark, tables):
    site = new_site(spark, "test-stage")
    jobs.store_queue(site, tables["users"].selectExpr("id AS userid").where("id < 3"), AS_OF)
    tx = site.store.begin("queue")
    tx.write("queue", tables["users"].selectExpr("id AS userid"))
    assert sorted(r["userid"] for r in site.store.read("queue").collect()) == [1, 2]


def test_empty_queue_backup_succeeds(spark, tables):
    site = new_site(spark, "test-empty")
    early = datetime(2000, 1, 1)
    rows = jobs.run_backup(tables, site, early)
    assert [(r.extracted, r.inserted) for r in rows] == [(0, 0)] * 3
    result = jobs.run_purge(tables, site, early)
    assert (result.purged, result.remaining, result.batch_size) == (0, 0, 50)


def test_command_line_jobs(spark, scratch):
    from lapse.cli import main
    from tests.conftest import sf

    tables = sf("0.001")
    swept = main(["daily", "--tables", tables, "--out", f"{scratch}/swept", "--keep-removed",
                  "--as-of", str(AS_OF)], spark)
    assert [r["rule"] for r in swept] == [1, 2, 3, 4, 5]
    site = f"{scratch}/site"
    backup = main(["backup", "--tables", tables, "--site", site, "--adopt-archive", "--as-of", str(AS_OF)], spark)
    assert {r.collection for r in backup} == {"users", "usercash", "inventory"}
    first = main(["dbclean", "--tables", tables, "--site", site, "--now", "2026-07-01 12:00:00"],
                 spark)[0]
    assert first.queued == backup[-1].extracted and first.purged == min(first.batch_size,
                                                                          first.queued)


def test_command_line_spares_users_named_in_legacy_tables(spark, tables, scratch):
    from lapse.cli import main

    def backup():
        main(["backup", "--tables", f"{scratch}/db", "--site", f"{scratch}/site", "--as-of", str(AS_OF)], spark)
        return sorted(r["userid"] for r in Site(spark, f"{scratch}/site").store.read("queue").collect())

    def store(name, rows):
        rows.write.parquet(f"{scratch}/db/{name}.parquet")

    for name, rows in tables.items():
        store(name, rows)
    assert backup() == [1, 3, 5, 7, 11]
    store("osmppayments", spark.createDataFrame([(1, 3, None, None, None)], GAME_SCHEMAS["osmppayments"]))
    store("payments_odkl", spark.createDataFrame([("a", 7), ("b", 8)], "order string, userid bigint").repartition(2))
    assert backup() == [1, 5, 11]


def test_backup_fails_when_a_used_guard_table_is_gone(spark, tables, scratch):
    from lapse.plans.common import Tables
    from lapse.plans.site import site_guards
    from lapse.policy import GAME_GUARDS, LEGACY_GUARDS

    site = new_site(spark, "test-guards")
    named = dict(tables, easypaypayments=spark.createDataFrame([(1, 3, None, None, None)],
                                                               GAME_SCHEMAS["easypaypayments"]))
    used = GAME_GUARDS + tuple(g for g in LEGACY_GUARDS if g.table == "easypaypayments")
    jobs.run_backup(named, site, AS_OF, guards=used)
    later = site_guards(Tables(spark, scratch), Site(spark, site.root))
    assert later == used
    with pytest.raises(KeyError):
        jobs.run_backup(tables, site, AS_OF, guards=later)


def test_later_purges_rewrite_only_touched_ranges(spark, monkeypatch):
    from lapse.plans.common import Tables
    from tests.conftest import sf

    monkeypatch.setattr(state, "RANGE_IDS", 1000)
    tables = Tables(spark, sf("0.01"))
    site = jobs.prepared_site(tables, "test-ranges")
    jobs.run_backup(tables, site)
    jobs.run_purge(tables, site, "2026-07-01 12:00:00", n=40)
    before = {s.table: site.store.table(s.table).folders for s in GAME_BACKUP}
    assert all(len(folders) > 2 for folders in before.values())
    second = jobs.run_purge(tables, site, "2026-07-01 12:05:00", n=40)
    for table, folders in before.items():
        after = site.store.table(table).folders
        assert 0 < len(set(after) - set(folders)) < len(folders) - 1
    assert second.purged == 40
    remaining = {r["id"] for r in site.store.read("users").collect()}
    batches = {r["userid"] for r in site.store.read("batch").collect()}
    assert remaining.isdisjoint(batches)
    assert len(remaining) == tables["users"].count() - 80
    queue = {r["userid"] for r in site.store.read("queue").collect()}
    assert queue.isdisjoint(batches) and second.remaining == len(queue)


def test_drain_checks_the_archive_whole_once_and_writes_small_parts(spark, monkeypatch):
    from lapse.plans.common import Tables
    from tests.conftest import sf

    whole, batches = [], []
    check_archive, check_batch = jobs.check_archive, jobs.check_batch
    monkeypatch.setattr(jobs, "check_archive", lambda *args: whole.append(args) or check_archive(*args))
    monkeypatch.setattr(jobs, "check_batch", lambda *args: batches.append(args) or check_batch(*args))
    tables = Tables(spark, sf("0.01"))
    site = jobs.prepared_site(tables, "test-small-parts")
    jobs.run_backup(tables, site)
    for k in range(3):
        before = {s.table: set(site.store.table(s.table).folders) for s in GAME_BACKUP if site.store.has(s.table)}
        result = jobs.run_purge(tables, site, AS_OF + timedelta(minutes=5 * k))
        assert result.purged == len({r[0] for r in site.store.read("batch").collect()}) > 0
        for table, folders in before.items():
            assert len(folders - set(site.store.table(table).folders)) < len(folders)
    assert (len(whole), len(batches)) == (1, 2 * len(GAME_BACKUP))
    for s in GAME_BACKUP:
        assert site.store.count(s.table) == site.store.read(s.table).count()


def test_later_purge_refused_when_documents_are_gone(spark, tables):
    site = new_site(spark, "test-gone")
    jobs.run_backup(tables, site, AS_OF)
    jobs.run_purge(tables, site, AS_OF, n=2)
    grown = dict(tables, inventory=tables["inventory"].unionByName(
        spark.createDataFrame([(999, 11, "late", None, None, None)], GAME_SCHEMAS["inventory"])))
    with pytest.raises(jobs.ArchiveIncomplete):
        jobs.run_purge(grown, site, AS_OF + timedelta(minutes=5), n=2)
    batch = tables["users"].selectExpr("id AS userid").where("id = 12")
    with pytest.raises(jobs.ArchiveIncomplete):
        jobs.check_batch(tables, site, jobs.USERS, batch, 1, 12, 12)
    assert sorted(r["userid"] for r in site.store.read("queue").collect()) == [5, 7, 11]
