"""Hand-made tables for the retention rules' edge cases."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapse.functions.documents import decimals_to_double, rename_key, rows_to_documents
from lapse.operators import candidates as cand
from lapse.operators import relational
from lapse.operators.purge import paced_batch_size
from lapse.operators.relational import delete_where, first_n_keys, not_in
from lapse.operators.sweep import purge_expired, purge_older_than, purge_orphans
from lapse.policy import GAME_TIERS, Tier, TierPolicy
from lapse.sources.archive import insert_new, read_collection

AS_OF = datetime(2024, 3, 31, 12, 0, 0)
OLD = datetime(2020, 1, 1)

USERS = [  # id, level, clanid
    (1, 0, None), (2, 0, None), (3, 1, None), (4, 3, None), (5, 4, None), (6, 4, None),
    (7, 7, None), (8, 8, None), (9, 0, 5), (10, 0, None), (11, 0, None), (12, 0, None),
    (13, 0, None), (14, None, None), (15, -1, None), (16, 0, None),
]
LOGONS = [
    (1, datetime(2024, 3, 24, 11, 59, 59)), (2, datetime(2024, 3, 24, 12, 0, 0)),
    (3, datetime(2024, 2, 29, 11, 59, 59)), (4, datetime(2024, 3, 1)),
    (5, datetime(2023, 9, 30, 11, 59, 59)), (6, datetime(2024, 1, 1)),
    (7, OLD), (8, OLD), (9, OLD),
    (11, OLD), (11, datetime(2020, 6, 1)), (11, datetime(2024, 3, 31)),
    (12, OLD), (13, OLD), (14, OLD), (15, OLD), (16, None),
]


@pytest.fixture
def people(spark):
    users = spark.createDataFrame(USERS, "id bigint, level int, clanid int")
    logons = spark.createDataFrame(LOGONS, "userid bigint, lastentertime timestamp_ntz")
    return users, logons


def guard_rows(spark, source=(12,), dest=(13,), extra=()):
    src = spark.createDataFrame([(v,) for v in source], "sourceuserid bigint")
    dst = spark.createDataFrame([(v,) for v in dest], "destuserid bigint")
    other = spark.createDataFrame([(v,) for v in extra], "userid bigint")
    return cand.guard_values([("cashtransfer.sourceuserid", src, "sourceuserid"),
                              ("cashtransfer.destuserid", dst, "destuserid"),
                              ("log_cash_gold.userid", other, "userid")])


def ids(df, column="userid"):
    """Sorted values, NULL last."""
    return sorted((r[0] for r in df.select(column).collect()), key=lambda v: (v is None, v))


def test_queue_edge_cases(spark, people):
    users, logons = people
    queue = cand.purge_candidates(users, logons, guard_rows(spark), GAME_TIERS, AS_OF)
    assert ids(queue) == [1, 3, 5, 7, 11]


def test_one_null_guard_empties_the_queue(spark, people):
    users, logons = people
    rows = guard_rows(spark, extra=(None,))
    assert ids(cand.purge_candidates(users, logons, rows, GAME_TIERS, AS_OF)) == []


def test_latest_logon_reading_drops_stale_rows(spark, people):
    users, logons = people
    queue = cand.purge_candidates(users, logons, guard_rows(spark), GAME_TIERS, AS_OF,
                                  dormancy="latest")
    assert ids(queue) == [1, 3, 5, 7]


def test_not_in_null_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")

    def right(values):
        return spark.createDataFrame([(v,) for v in values], "k bigint")

    assert ids(not_in(left, "k", right([1]), "k"), "k") == [2]
    assert ids(not_in(left, "k", right([1, None]), "k"), "k") == []
    assert ids(not_in(left, "k", right([]), "k"), "k") == [1, 2, None]


def test_delete_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    assert ids(delete_where(df, F.col("v") > 2), "v") == [1, None]


@pytest.mark.parametrize("queued,seconds,expected", [
    (0, 86400, 50), (288, 86400, 51), (289, 86400, 52), (100000, 86400, 398),
    (1000, 300, 1050), (1000, 60, 5050), (21, 420, 66)])
def test_paced_batch_size(queued, seconds, expected):
    assert paced_batch_size(queued, seconds) == expected


def test_orphans_and_expiry(spark, people):
    users, _ = people
    log = spark.createDataFrame([(1, 8), (2, None), (3, 999)], "id bigint, userid bigint")
    assert ids(purge_orphans(log, users, "userid", "id"), "id") == [1]
    empty_users = spark.createDataFrame([], "id bigint")
    assert ids(purge_orphans(log, empty_users, "userid", "id"), "id") == []
    keys = spark.createDataFrame(
        [(1, AS_OF - timedelta(seconds=1)), (2, AS_OF), (3, None)], "id bigint, exparedate timestamp_ntz")
    assert ids(purge_expired(keys, "exparedate", AS_OF), "id") == [2, 3]
    addresses = spark.createDataFrame(
        [(1, datetime(2024, 3, 29, 11, 59, 59)), (2, datetime(2024, 3, 29, 12, 0, 0)), (3, None),
         (4, datetime(2024, 4, 2))], "id bigint, add_date timestamp_ntz")
    kept = purge_older_than(addresses, "add_date", AS_OF, timedelta(days=2))
    assert ids(kept, "id") == [2, 3, 4]


def test_decimals_to_double(spark):
    df = spark.createDataFrame(
        [(1, Decimal("0.10")), (2, Decimal("9007199254740993")), (3, None)], "id bigint, v decimal(20,2)")
    out = {r["id"]: r["v"] for r in decimals_to_double(df).collect()}
    assert out == {1: 0.1, 2: 9007199254740992.0, 3: None}
    assert dict(decimals_to_double(df).dtypes)["v"] == "double"


def test_rename_key_requires_the_column(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, name string")
    assert rename_key(df, "id").columns == ["_id", "name"]
    with pytest.raises(KeyError):
        rename_key(df, "userid")


def test_documents_keep_nulls_and_columns(spark):
    df = spark.createDataFrame([(1, None, Decimal("1.50"))], "id bigint, item string, price decimal(12,2)")
    docs = rows_to_documents(df, "id")
    assert docs.columns == ["_id", "item", "price"]
    assert docs.collect()[0].asDict() == {"_id": 1, "item": None, "price": 1.5}


def test_insert_new_first_write_wins(spark, scratch):
    path = f"{scratch}/users"
    schema = "_id bigint, name string"
    spark.createDataFrame([(1, "old")], schema).write.parquet(path)
    incoming = spark.createDataFrame([(1, "new"), (2, "b"), (2, "a")], schema)
    counts = insert_new(incoming, path, order_by=[F.col("name")])
    assert (counts.extracted, counts.inserted) == (3, 1)
    stored = sorted(tuple(r) for r in read_collection(spark, path, incoming.schema).collect())
    assert stored == [(1, "old"), (2, "a")]
    again = insert_new(incoming, path, order_by=[F.col("name")])
    assert again.inserted == 0
    assert sorted(tuple(r) for r in read_collection(spark, path, incoming.schema).collect()) == stored


def test_missing_collection_reads_empty(spark, scratch):
    schema = spark.createDataFrame([], "_id bigint, name string").schema
    assert read_collection(spark, f"{scratch}/nothing", schema).count() == 0


def test_overlapping_tiers_are_rejected():
    with pytest.raises(ValueError):
        TierPolicy((Tier("a", 0, 4, days=1), Tier("b", 3, 8, days=2)))


def test_first_n_keys_matches_sorting(spark, monkeypatch):
    import random

    rng = random.Random(7)
    values = rng.sample(range(1, 10**9), 5000)
    df = spark.createDataFrame([(v,) for v in values], "userid bigint").repartition(7)
    for direct_limit in (relational.DIRECT_TOP_N_ROWS, 0):
        monkeypatch.setattr(relational, "DIRECT_TOP_N_ROWS", direct_limit)
        monkeypatch.setattr(relational, "TOP_N_RANGE_ROWS", 700)
        for n in (1, 37, 999, 4999, 5000, 7000):
            got = ids(first_n_keys(df, "userid", n))
            assert got == sorted(values)[:n]


def test_tier_counts_list_every_tier(spark):
    queue = spark.createDataFrame([(5, "week")], "userid bigint, tier string")
    rows = {r["tier"]: (r["candidates"], r["sum_userid"])
            for r in cand.tier_counts(queue, GAME_TIERS).collect()}
    assert rows == {"week": (1, 5), "month": (0, 0), "half_year": (0, 0)}


def test_json_document_keeps_nulls_and_microseconds(spark):
    import json

    from lapse.functions.documents import json_document

    df = spark.createDataFrame(
        [(1, None, datetime(2026, 3, 7, 15, 44, 18, 987310), "Пётр ★ ")],
        "_id bigint, price double, acquired timestamp_ntz, name string")
    doc = json.loads(df.select(json_document(df).alias("doc")).collect()[0]["doc"])
    assert doc == {"_id": 1, "price": None, "acquired": "2026-03-07T15:44:18.987310",
                   "name": "Пётр ★ "}


def test_schema_mismatch_fails_the_read(spark, scratch):
    from lapse.sources.tables import SchemaMismatch, read_table

    spark.createDataFrame([(1, "x")], "id bigint, userid string").write.parquet(
        f"{scratch}/inventory.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "inventory")


def test_one_file_without_a_column_fails_the_read(spark, scratch):
    from lapse.plans.common import Tables
    from lapse.sources.tables import GAME_SCHEMAS, SchemaMismatch, read_table

    path = f"{scratch}/users.parquet"
    users = spark.createDataFrame([(i, "n", 1, 5, None) for i in range(8)], GAME_SCHEMAS["users"])
    users.repartition(3).write.parquet(path)
    assert read_table(spark, scratch, "users").count() == 8
    users.drop("clanid").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        Tables(spark, scratch)["users"]


def test_unreadable_collection_fails(spark, scratch):
    import os

    from lapse.sources.archive import read_collection

    folder = f"{scratch}/broken"
    os.makedirs(folder)
    with open(f"{folder}/part-0.parquet", "w") as handle:
        handle.write("made up for the test: not a parquet file")
    schema = spark.createDataFrame([], "_id bigint, name string").schema
    with pytest.raises(Exception):
        read_collection(spark, folder, schema).collect()
