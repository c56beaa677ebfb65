"""The jobs give the same results when no key set is small enough to broadcast."""

from __future__ import annotations

import pytest

from lapse.operators import relational
from tests.conftest import sf
from tests.duckdb_check import assert_same, duck
from tests.test_sql_results import CASES


@pytest.mark.parametrize("name", [
    "archive_coverage", "archive_insert_new", "backup_rerun", "backup_run", "candidate_holdings",
    "daily_sweep", "dbclean_run", "extract_related_inventory", "purge_batch", "purge_dependents",
    "purge_orphans", "restore_purged_dependents", "restore_purged_users", "stream_guard_keys",
    "stream_payment_log_quarantine", "sweep_quarantine"])
def test_results_without_broadcasts(spark, monkeypatch, name):
    for limit in ("BROADCAST_KEY_LIMIT", "DIRECT_TOP_N_ROWS"):
        monkeypatch.setattr(relational, limit, 0)
    query, sql = CASES[name]
    assert_same(query(spark, sf("0.001")), duck(sf("0.001")), sql)
