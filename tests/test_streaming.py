"""Streams resume after a stop without losing or repeating rows.

Each test runs a stream to the end of its input, adds files to the source as
new arrivals, and runs it again from the same checkpoint.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lapse.operators.sweep import purge_older_than
from lapse.policy import GAME_GUARDS
from lapse.sources.paths import folder_names
from lapse.sources.state import StateStore
from lapse.sources.tables import GAME_SCHEMAS
from lapse.streaming.guards import run_guard_keys, stored_keys
from lapse.streaming.logons import latest_table, run_latest_logon
from lapse.streaming.retention import run_auth_key_expiry, run_iptable_retention, run_payment_log_quarantine, screen_batch
from lapse.streaming.source import StreamPaths, apply_batch, with_source

AS_OF = datetime(2026, 7, 1)


def address_rows(start, count):
    rows = []
    for i in range(start, start + count):
        when = None if i % 11 == 0 else AS_OF - timedelta(hours=7 * i)
        rows.append((i, i % 5, f"10.0.0.{i % 250}", when))
    return rows


def test_iptable_stream_restarts_exactly_once(spark, scratch):
    source = f"{scratch}/db/iptable.parquet"
    first = spark.createDataFrame(address_rows(0, 60), GAME_SCHEMAS["iptable"])
    first.repartition(3).write.parquet(source)
    paths = StreamPaths(f"{scratch}/stream")
    store = run_iptable_retention(spark, f"{scratch}/db", paths, AS_OF, max_files_per_trigger=1)
    kept_first = purge_older_than(first, "add_date", AS_OF, timedelta(days=2)).count()
    assert store.count("kept") == kept_first
    late = spark.createDataFrame(address_rows(60, 30), GAME_SCHEMAS["iptable"])
    late.repartition(2).write.mode("append").parquet(source)
    run_iptable_retention(spark, f"{scratch}/db", paths, AS_OF, max_files_per_trigger=1)
    store = run_iptable_retention(spark, f"{scratch}/db", paths, AS_OF)
    got = sorted(r["id"] for r in store.read("kept").collect())
    everything = spark.read.schema(GAME_SCHEMAS["iptable"]).parquet(source)
    expected = sorted(r["id"] for r in purge_older_than(everything, "add_date", AS_OF,
                                                         timedelta(days=2)).collect())
    assert kept_first < len(expected)
    assert got == expected


def test_latest_logon_upsert_restarts(spark, scratch):
    source = f"{scratch}/db/userlogons.parquet"
    rows = [(u, AS_OF - timedelta(days=(u * 7 + k) % 40) if (u + k) % 9 else None, "c")
            for u in range(30) for k in range(4)]
    frame = spark.createDataFrame(rows, GAME_SCHEMAS["userlogons"])
    frame.limit(50).repartition(2).write.parquet(source)
    paths = StreamPaths(f"{scratch}/stream")
    run_latest_logon(spark, f"{scratch}/db", paths, max_files_per_trigger=1, compact_every=3)
    spark.createDataFrame(rows[50:], GAME_SCHEMAS["userlogons"]).repartition(3).write \
        .mode("append").parquet(source)
    store = run_latest_logon(spark, f"{scratch}/db", paths, max_files_per_trigger=1,
                             compact_every=3)
    assert 1 < len(store.table("latest").folders) <= 3 < store.version
    got = {r["userid"]: r["last_logon"] for r in latest_table(store).collect()}
    stored = spark.read.parquet(source).collect()
    expected = {}
    for row in stored:
        u, t = row["userid"], row["lastentertime"]
        expected.setdefault(u, None)
        if t is not None and (expected[u] is None or t > expected[u]):
            expected[u] = t
    assert got == expected
    assert len(stored) == len(rows) or set(expected) <= {r[0] for r in rows}


def test_payment_log_quarantine_restarts(spark, scratch):
    users = spark.createDataFrame([(i, f"user{i}", 1, None, None) for i in range(20)],
                                  GAME_SCHEMAS["users"])
    rows = []
    for i in range(90):
        owner = None if i % 13 == 0 else (10_000 + i if i % 7 == 0 else i % 20)
        rows.append((i, owner, "card", None, None, "payload"))
    source = f"{scratch}/db/paymentsystemslog.parquet"
    schema = GAME_SCHEMAS["paymentsystemslog"]
    spark.createDataFrame(rows[:40], schema).repartition(2).write.parquet(source)
    paths = StreamPaths(f"{scratch}/stream")
    run_payment_log_quarantine(spark, f"{scratch}/db", paths, users, max_files_per_trigger=1)
    spark.createDataFrame(rows[40:], schema).repartition(2).write.mode("append").parquet(source)
    store = run_payment_log_quarantine(spark, f"{scratch}/db", paths, users, max_files_per_trigger=1)
    screened = store.read("quarantined").collect() + store.read("passed").collect()
    assert sorted(r["id"] for r in screened) == list(range(90))
    expected = {i: ("null_owner" if o is None else "orphan" if o >= 20 else "passed")
                for i, o, *_ in rows}
    assert {r["id"]: r["verdict"] for r in screened} == expected
    version = store.version
    replay = with_source(spark.read.schema(schema).parquet(source), "paymentsystemslog")
    apply_batch(store, "screen", screen_batch(users), replay, 0)
    assert store.version == version


def test_guard_key_set_restarts(spark, scratch):
    users = spark.createDataFrame([(i, f"user{i}", 1, None, None) for i in range(30)],
                                  GAME_SCHEMAS["users"])
    db = f"{scratch}/db"

    def store(name, rows, mode="errorifexists"):
        spark.createDataFrame(rows, GAME_SCHEMAS[name]).repartition(2).write.mode(mode) \
            .parquet(f"{db}/{name}.parquet")

    store("cashtransfer", [(i, i % 7, 20 + i % 3, None, None) for i in range(12)])
    store("log_cash_gold", [(i, 3 + i % 4, 1, "gold", None) for i in range(8)])
    store("payments_app_store", [(i, 9, "gem", None, None, None) for i in range(4)])
    store("nonstop24payments", [(i, None if i % 2 else 11, None, None, "t") for i in range(6)])
    store("paymentsystemslog", [(i, 5000 + i if i % 3 == 0 else 12 + i, "card", None, None, "")
                                for i in range(9)])
    paths = StreamPaths(f"{scratch}/stream")
    first = run_guard_keys(spark, db, paths, users, max_files_per_trigger=1, merge_every=3)
    assert None not in [r["userid"] for r in stored_keys(first).collect()]
    store("cashtransfer", [(100, 2, None, None, None), (101, 25, 26, None, None)], "append")
    store("paymentsystemslog", [(100, 7000, "card", None, None, ""), (101, 27, "card", None, None, "")],
          "append")
    result = run_guard_keys(spark, db, paths, users, max_files_per_trigger=1, merge_every=3)
    got = [r["userid"] for r in stored_keys(result).collect()]
    expected = ({i % 7 for i in range(12)} | {20 + i % 3 for i in range(12)}
                | {3 + i % 4 for i in range(8)} | {9, 11} | {12 + i for i in range(9) if i % 3}
                | {2, 25, 26, 27})
    assert len(got) == len(set(got))
    assert sorted(v for v in got if v is not None) == sorted(expected)
    assert got.count(None) == 1


@pytest.mark.parametrize("table, missing, run", [
    ("iptable", "add_date", run_iptable_retention), ("persists_auth_keys", "exparedate", run_auth_key_expiry),
    ("userlogons", "lastentertime", run_latest_logon), ("paymentsystemslog", "userid", run_payment_log_quarantine),
    ("nonstop24payments", "userid", run_guard_keys)])
def test_a_file_that_lacks_a_column_stops_the_stream(spark, scratch, table, missing, run):
    for name in {g.table for g in GAME_GUARDS} | {"users", table}:
        spark.createDataFrame([], GAME_SCHEMAS[name]).write.parquet(f"{scratch}/db/{name}.parquet")
    spark.range(3).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in GAME_SCHEMAS[table] if f.name != missing]) \
        .write.mode("append").parquet(f"{scratch}/db/{table}.parquet")
    with pytest.raises(StreamingQueryException, match="differ from declared"):
        run(spark, f"{scratch}/db", StreamPaths(f"{scratch}/stream"))


def test_many_small_changes_leave_few_folders(spark, scratch):
    store = StateStore(spark, scratch)
    for i in range(30):
        tx = store.begin("numbers")
        tx.add_batch("numbers", spark.range(i, i + 1), every=3)
        tx.commit()
        assert store.count("numbers") == i + 1
    assert len(store.table("numbers").folders) == 2
    kept = len(folder_names(spark, f"{scratch}/numbers"))
    store.clear_unused()
    assert len(folder_names(spark, f"{scratch}/numbers")) == 2 < kept
    assert sorted(r[0] for r in StateStore(spark, scratch).read("numbers").collect()) == list(range(30))
