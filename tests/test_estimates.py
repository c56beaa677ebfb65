"""Queries whose answers are estimates, samples or text: checked against exact values."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest

from lapse.plans import archive, candidates, dormancy
from tests.conftest import sf
from tests.duckdb_check import duck

NEAREST_RANK_SQL = """
WITH latest AS (
  SELECT userid, max(lastentertime) AS last_logon FROM userlogons
  WHERE lastentertime IS NOT NULL GROUP BY userid),
idle AS (
  SELECT CASE WHEN u.level = 0 THEN 'week' WHEN u.level >= 1 AND u.level < 4 THEN 'month'
              WHEN u.level >= 4 AND u.level < 8 THEN 'half_year' ELSE 'none' END AS tier,
         epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(l.last_logon) AS micros
  FROM users u JOIN latest l ON l.userid = u.id)
SELECT tier, count(*) AS users, list(micros / 86400e6 ORDER BY micros) AS days FROM idle GROUP BY tier
"""


def nearest_rank(values, q):
    return values[max(0, math.ceil(q * len(values)) - 1)]


@pytest.fixture(scope="module")
def con():
    return duck(sf("0.01"))


def test_idle_day_quantiles_within_five_percent(spark, con):
    exact = {tier: (n, days) for tier, n, days in con.execute(NEAREST_RANK_SQL).fetchall()}
    got = {r["tier"]: r for r in dormancy.approx_inactive_days_quantiles(spark, sf("0.01")).collect()}
    assert set(got) == set(exact)
    for tier, (n, days) in exact.items():
        assert got[tier]["users"] == n
        for q, column in ((0.5, "p50_days"), (0.9, "p90_days")):
            want = nearest_rank(days, q)
            assert abs(got[tier][column] - want) <= 0.05 * abs(want), (tier, q)


def test_guarded_user_estimate_within_five_percent(spark, con):
    exact = con.execute(
        f"SELECT count(*) FROM ({candidates.DISTINCT_GUARD_KEYS_SQL}) WHERE userid IS NOT NULL"
    ).fetchall()[0][0]
    estimate = candidates.approx_distinct_guarded_users(spark, sf("0.01")).collect()[0][0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_sample_is_a_bernoulli_subset_of_the_queue(spark, con):
    queue = {r[0] for r in con.execute(candidates.PURGE_CANDIDATES_SQL).fetchall()}
    rows = candidates.sampled_candidate_audit(spark, sf("0.01")).collect()
    ids = [r["userid"] for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) <= queue
    n = len(queue)
    assert abs(len(ids) - 0.05 * n) <= 3 * math.sqrt(0.0475 * n)
    levels = dict(con.execute("SELECT id, level FROM users").fetchall())
    assert all(levels[r["userid"]] == r["level"] for r in rows)


def test_archive_json_round_trip(spark, con):
    rows = archive.export_archive_json(spark, sf("0.01")).collect()
    by_collection = {}
    for row in rows:
        doc = json.loads(row["doc"])
        assert doc["_id"] == row["_id"]
        by_collection.setdefault(row["collection"], []).append(doc)
    users = {d["_id"]: d for d in by_collection["users"]}
    assert set(next(iter(users.values()))) == {"_id", "name", "level", "clanid", "registered"}
    source = {r[0]: r for r in con.execute(
        "SELECT id, name, level, clanid, registered FROM users").fetchall()}
    for _id, doc in users.items():
        if _id in source and doc["name"] == source[_id][1]:
            registered = source[_id][4]
            if registered is not None:
                assert datetime.fromisoformat(doc["registered"]) == registered
                assert len(doc["registered"].split(".")[-1]) == 6
    cash = {r[0]: r[1] for r in con.execute("SELECT userid, balance FROM usercash").fetchall()}
    for doc in by_collection["usercash"]:
        assert set(doc) == {"_id", "balance", "updated"}
        want = cash[doc["_id"]]
        assert doc["balance"] == (None if want is None else float(want))
    items = by_collection["inventory"]
    assert all(set(d) == {"_id", "userid", "item", "price", "acquired", "attrs"} for d in items)
    assert len({d["_id"] for d in items}) == len(items)
