"""A week of retention runs against a database that deletes in place, also after stops."""

from __future__ import annotations

from datetime import datetime, timedelta

import duckdb
import pytest

from lapse.cli import main
from lapse.plans import retention
from lapse.plans.common import Tables
from lapse.plans.jobs import prepared_site
from lapse.plans.site import Site
from lapse.sources import state
from lapse.sources.paths import folder_names
from lapse.sources.state import Transaction
from lapse.sources.tables import ARRIVAL_TIME
from tests.conftest import sf

AS_OF = datetime(2026, 7, 1)


def expected_week(folder: str) -> list[tuple]:
    """The same week in DuckDB: rows are inserted as they arrive, and deleted for good."""
    live = duckdb.connect()
    names = sorted({*ARRIVAL_TIME, "usercash", "inventory", "persists_auth_keys", "archive_users"})
    for name in names:
        path = f"{folder}/{name}.parquet"
        live.execute(f"CREATE TABLE {name} AS SELECT * FROM '{path}' WHERE {name not in ARRIVAL_TIME}")
    live.execute("CREATE TABLE documents (collection VARCHAR, id BIGINT); INSERT INTO documents SELECT 'users', _id FROM archive_users")
    week, after = [], None
    for day in range(6, -1, -1):
        as_of = AS_OF - timedelta(days=day)
        for name in set(names) & set(ARRIVAL_TIME):
            time = ARRIVAL_TIME[name]
            new = f"{time} <= TIMESTAMP '{as_of}' AND {time} > TIMESTAMP '{after}'" if after else f"{time} IS NULL OR {time} <= TIMESTAMP '{as_of}'"
            live.execute(f"INSERT INTO {name} SELECT * FROM '{folder}/{name}.parquet' WHERE {new}")
        after = as_of
        swept = sum(live.execute(sql.format(as_of=as_of)).fetchone()[0] for sql in retention.SWEEP_SQL)
        live.execute("CREATE OR REPLACE TABLE queue AS " + retention.QUEUED_SQL.format(as_of=as_of))
        queued = live.execute("SELECT count(*) FROM queue").fetchone()[0]
        documents = sum(live.execute(
            f"INSERT INTO documents SELECT '{name}', {key} FROM {name} WHERE {owner} IN (SELECT id FROM queue) "
            f"AND {key} NOT IN (SELECT id FROM documents WHERE collection = '{name}')").fetchone()[0]
            for name, key, owner in (("users", "id", "id"), ("usercash", "userid", "userid"), ("inventory", "id", "userid")))
        deleted = [live.execute(f"DELETE FROM {name} WHERE {owner} IN (SELECT id FROM queue)").fetchone()[0]
                   for name, owner in (("usercash", "userid"), ("inventory", "userid"), ("users", "id"))]
        left = live.execute("SELECT count(*) FROM users").fetchone()[0]
        week.append((as_of, swept, queued, documents, *deleted[:2], left))
    return week


class Stopped(Exception):
    """Raised by the test in place of a crash."""


def test_week_matches_a_database_that_deletes_in_place(spark):
    assert [tuple(r) for r in retention.retention_week(spark, sf("0.01")).collect()] == expected_week(sf("0.01"))


def test_second_run_goes_on_after_stops_and_leaves_other_partitions(spark, monkeypatch):
    monkeypatch.setattr(state, "RANGE_IDS", 20)
    tables = Tables(spark, sf("0.001"))
    runs = [AS_OF - timedelta(days=20), AS_OF]
    site, whole = prepared_site(tables, "test-cycle"), prepared_site(tables, "test-cycle-whole")
    retention.run_retention(tables, site, runs[0])
    first = set(site.store.table("inventory").folders)
    commit, stops = Transaction.commit, ["queued", "users left"]

    def stopping(tx, note, *args):
        if stops and stops[0] in note["counts"]:
            stops.pop(0)
            raise Stopped
        commit(tx, note, *args)

    with monkeypatch.context() as patched:
        patched.setattr(Transaction, "commit", stopping)
        for _ in range(2):
            with pytest.raises(Stopped):
                retention.run_retention(tables, Site(spark, site.root), runs[1])
        counts = retention.run_retention(tables, Site(spark, site.root), runs[1])
    for run in runs:
        expected = retention.run_retention(tables, whole, run)
    assert counts == expected and counts["queued"] and counts["inventory deleted"]
    assert retention.run_retention(tables, Site(spark, site.root), runs[1]) == counts
    assert first & set(Site(spark, site.root).store.table("inventory").folders)
    with pytest.raises(ValueError, match="later run"):
        retention.run_retention(tables, whole, runs[0])
    whole.store.clear_unused()
    for name in ("users", "inventory", "queue"):
        used = {folder.split(f"/{name}/")[1].split("/")[0] for folder in whole.store.table(name).folders}
        assert set(folder_names(spark, f"{whole.store.root}/{name}")) == used


def test_cycle_runs_from_the_command_line(spark, scratch):
    arguments = ["cycle", "--tables", sf("0.001"), "--site", f"{scratch}/site", "--adopt-archive", "--as-of", str(AS_OF)]
    first, again = main(arguments, spark), main(arguments, spark)
    assert first == again and first[0]["queued"] and first[0]["users archived"]
    assert Site(spark, f"{scratch}/site").store.count("users") == first[0]["users left"]
