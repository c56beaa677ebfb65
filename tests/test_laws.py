"""Laws between queries: subsets, partitions and idempotent reruns, on sf0.01."""

from __future__ import annotations

from datetime import datetime

import pytest

from lapse.operators import sweep as sweep_ops
from lapse.plans import candidates, dormancy, jobs, sweep
from lapse.plans.common import Tables
from lapse.policy import GAME_SWEEP
from tests.conftest import sf


def keys(df, column="userid"):
    return {r[0] for r in df.select(column).collect()}


@pytest.fixture(scope="module")
def root():
    return sf("0.01")


def test_queue_subset_laws(spark, root):
    queue = keys(candidates.purge_candidates(spark, root))
    assert queue, "the queue should not be empty at this scale"
    strict = keys(candidates.purge_candidates_by_latest_logon(spark, root))
    assert strict <= queue
    stale = keys(dormancy.stale_logon_false_positives(spark, root))
    assert queue - strict <= stale
    assert queue <= keys(candidates.exclude_referenced(spark, root))
    assert keys(dormancy.dormant_by_latest_logon(spark, root)) <= \
        keys(dormancy.dormant_entities(spark, root))
    explained = candidates.candidate_explain(spark, root)
    assert keys(explained.where("queued")) == queue
    assert keys(candidates.upcoming_candidates(spark, root)).isdisjoint(queue)


def test_sweep_partitions_and_is_idempotent(spark, root):
    tables = Tables(spark, root)
    needed = {r.table for r in GAME_SWEEP} | {"users"}
    raw = tables.many(*sorted(needed))
    as_of = datetime(2026, 7, 1)
    swept = sweep_ops.daily_sweep(raw, GAME_SWEEP, as_of)
    removed = sweep_ops.sweep_removals(raw, GAME_SWEEP, as_of)
    for table in {r.table for r in GAME_SWEEP}:
        kept_ids = keys(swept[table], "id")
        gone = keys(removed.where(f"table_name = '{table}'"), "row_id")
        assert kept_ids.isdisjoint(gone)
        assert kept_ids | gone == keys(raw[table], "id")
    again = sweep_ops.daily_sweep(swept, GAME_SWEEP, as_of)
    for table in {r.table for r in GAME_SWEEP}:
        assert again[table].count() == swept[table].count()
    report = {r["rule"]: r for r in sweep.daily_sweep(spark, root).collect()}
    assert report[3]["rows_before"] == report[2]["rows_after"]
    assert all(r["rows_after"] == r["rows_before"] - r["rows_removed"] for r in report.values())
    per_rule = {r["rule"]: r["count"] for r in removed.groupBy("rule").count().collect()}
    assert all(per_rule.get(n, 0) == report[n]["rows_removed"] for n in report)


def test_drain_batches_ascend_and_cover_the_queue(spark, root):
    runs = jobs.drain_purge_queue(spark, root).orderBy("run").collect()
    queue = sorted(keys(candidates.purge_candidates(spark, root)))
    assert sum(r["purged"] for r in runs) == len(queue)
    assert runs[-1]["remaining"] == 0
    assert runs[-1]["run_at"] < datetime(2026, 7, 2)
    for earlier, later in zip(runs, runs[1:]):
        assert earlier["last_userid"] < later["first_userid"]
        assert later["queued_before"] == earlier["remaining"]
    assert runs[0]["first_userid"] == queue[0] and runs[-1]["last_userid"] == queue[-1]


def test_second_backup_inserts_nothing(spark, root):
    tables = Tables(spark, root)
    site = jobs.prepared_site(tables, "test-backup-twice")
    first = {r.collection: r for r in jobs.run_backup(tables, site)}
    second = {r.collection: r for r in jobs.run_backup(tables, site)}
    assert all(second[c].inserted == 0 for c in second)
    assert all(second[c].extracted == first[c].extracted for c in second)
    for spec_table, key in (("users", "id"), ("usercash", "userid"), ("inventory", "id")):
        docs = site.collection(tables, spec_table, key)
        assert docs.count() == docs.select("_id").distinct().count()
