"""Every query runs on a database whose tables are all empty."""

from __future__ import annotations

import pytest

from lapse.sources.tables import GAME_SCHEMAS
from tests.duckdb_check import assert_same, duck
from tests.test_sql_results import CASES


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-db"))
    for name, schema in GAME_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", ["purge_candidates", "guard_hit_counts", "daily_sweep",
                                  "backup_run", "dbclean_run", "drain_purge_queue",
                                  "users_by_tier", "orphaned_child_rows", "null_guard_blockers",
                                  "stream_guard_keys", "stream_latest_logon"])
def test_empty_database(spark, empty_root, name):
    query, sql = CASES[name]
    assert_same(query(spark, empty_root), duck(empty_root), sql)
