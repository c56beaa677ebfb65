"""The queue rule on generated tables, against a plain-Python version of it."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lapse.operators import candidates as cand
from lapse.operators.relational import not_in
from lapse.policy import GAME_TIERS

AS_OF = datetime(2024, 3, 31, 12, 0, 0)
CUTOFFS = {"week": AS_OF - timedelta(days=7), "month": datetime(2024, 2, 29, 12, 0, 0),
           "half_year": datetime(2023, 9, 30, 12, 0, 0)}
# Logon times around every cutoff, exactly on it and a microsecond either side.
TIMES = [None, AS_OF] + [c + timedelta(microseconds=d) for c in CUTOFFS.values() for d in (-1, 0, 1)]


def tier_of(level):
    if level is None:
        return None
    if level == 0:
        return "week"
    if 1 <= level < 4:
        return "month"
    if 4 <= level < 8:
        return "half_year"
    return None


def brute_force(users, logons, guards):
    values = [v for column in guards for v in column]
    if any(v is None for v in values):
        return set()
    protected = set(values)
    queue = set()
    for uid, level, clan in users:
        tier = tier_of(level)
        if clan is not None or tier is None or uid in protected:
            continue
        if any(u == uid and t is not None and t < CUTOFFS[tier] for u, t in logons):
            queue.add(uid)
    return queue


ids = st.integers(min_value=1, max_value=25)
user_rows = st.lists(st.tuples(st.sampled_from([None, -1, 0, 1, 3, 4, 7, 8]),
                               st.sampled_from([None, None, 5])), min_size=1, max_size=20)
logon_rows = st.lists(st.tuples(ids, st.sampled_from(TIMES)), max_size=40)
guard_column = st.lists(ids, max_size=6)
rare_null = st.lists(st.one_of(ids, ids, ids, ids, ids, ids, ids, ids, ids, st.none()), max_size=4)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(user_rows, logon_rows, guard_column, guard_column, rare_null)
def test_queue_matches_brute_force(spark, levels, logons, source, dest, other):
    users = [(i + 1, level, clan) for i, (level, clan) in enumerate(levels)]
    users_df = spark.createDataFrame(users, "id bigint, level int, clanid int")
    logons_df = spark.createDataFrame(logons, "userid bigint, lastentertime timestamp_ntz")
    frames = [(name, spark.createDataFrame([(v,) for v in values], "userid bigint"), "userid")
              for name, values in (("a", source), ("b", dest), ("c", other))]
    queue = cand.purge_candidates(users_df, logons_df, cand.guard_values(frames), GAME_TIERS, AS_OF)
    got = [r["userid"] for r in queue.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(users, logons, [source, dest, other])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(ids, st.none()), max_size=8), st.lists(st.one_of(ids, st.none()), max_size=6))
def test_not_in_matches_sql_semantics(spark, left, right):
    left_df = spark.createDataFrame([(v,) for v in left], "k bigint")
    right_df = spark.createDataFrame([(v,) for v in right], "k bigint")
    got = sorted((r[0] for r in not_in(left_df, "k", right_df, "k").collect()),
                 key=lambda v: (v is None, v))
    if not right:
        want = list(left)
    elif any(v is None for v in right):
        want = []
    else:
        want = [v for v in left if v is not None and v not in set(right)]
    assert got == sorted(want, key=lambda v: (v is None, v))
