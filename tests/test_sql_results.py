"""Every query with an SQL statement of its result matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from lapse.plans import archive, candidates, dormancy, jobs, sweep
from lapse.streaming import guards, logons, retention
from tests.conftest import sf
from tests.duckdb_check import assert_same, duck

# (query function, the SQL statement of its result)
CASES = {
    "table_scan": (archive.table_scan, archive.TABLE_SCAN_SQL),
    "archive_scan": (archive.archive_scan, archive.ARCHIVE_SCAN_SQL),
    "archive_append": (archive.archive_append, archive.ARCHIVE_APPEND_SQL),
    "queue_stage_append": (jobs.queue_stage_append, jobs.QUEUE_STAGE_APPEND_SQL),
    "stage_replace": (jobs.stage_replace, jobs.STAGE_REPLACE_SQL),
    "decimals_to_double": (archive.decimals_to_double, archive.DECIMALS_TO_DOUBLE_SQL),
    "rename_key": (archive.rename_key, archive.RENAME_KEY_SQL),
    "rows_to_documents": (archive.rows_to_documents, archive.ROWS_TO_DOCUMENTS_SQL),
    "purge_null_keys": (sweep.purge_null_keys, sweep.PURGE_NULL_KEYS_SQL),
    "purge_orphans": (sweep.purge_orphans, sweep.PURGE_ORPHANS_SQL),
    "purge_expired": (sweep.purge_expired, sweep.PURGE_EXPIRED_SQL),
    "purge_older_than": (sweep.purge_older_than, sweep.PURGE_OLDER_THAN_SQL),
    "daily_sweep": (sweep.daily_sweep, sweep.DAILY_SWEEP_SQL),
    "sweep_quarantine": (sweep.sweep_quarantine, sweep.SWEEP_QUARANTINE_SQL),
    "auth_keys_expiring_soon": (sweep.auth_keys_expiring_soon, sweep.AUTH_KEYS_EXPIRING_SOON_SQL),
    "orphaned_child_rows": (sweep.orphaned_child_rows, sweep.ORPHANED_CHILD_ROWS_SQL),
    "sweep_restore": (sweep.sweep_restore, sweep.SWEEP_RESTORE_SQL),
    "users_by_tier": (dormancy.users_by_tier, dormancy.USERS_BY_TIER_SQL),
    "dormant_entities": (dormancy.dormant_entities, dormancy.DORMANT_ENTITIES_SQL),
    "latest_logon_per_user": (dormancy.latest_logon_per_user, dormancy.LATEST_LOGON_PER_USER_SQL),
    "dormant_by_latest_logon": (dormancy.dormant_by_latest_logon,
                                dormancy.DORMANT_BY_LATEST_LOGON_SQL),
    "stale_logon_false_positives": (dormancy.stale_logon_false_positives,
                                    dormancy.STALE_LOGON_FALSE_POSITIVES_SQL),
    "logons_with_levels": (dormancy.logons_with_levels, dormancy.LOGONS_WITH_LEVELS_SQL),
    "dormant_clan_members": (dormancy.dormant_clan_members, dormancy.DORMANT_CLAN_MEMBERS_SQL),
    "users_without_logons": (dormancy.users_without_logons, dormancy.USERS_WITHOUT_LOGONS_SQL),
    "purge_candidates": (candidates.purge_candidates, candidates.PURGE_CANDIDATES_SQL),
    "purge_candidates_by_latest_logon": (candidates.purge_candidates_by_latest_logon,
                                         candidates.PURGE_CANDIDATES_BY_LATEST_LOGON_SQL),
    "purge_candidates_by_tier": (candidates.purge_candidates_by_tier,
                                 candidates.PURGE_CANDIDATES_BY_TIER_SQL),
    "purge_candidates_unswept": (candidates.purge_candidates_unswept,
                                 candidates.PURGE_CANDIDATES_UNSWEPT_SQL),
    "exclude_referenced": (candidates.exclude_referenced, candidates.EXCLUDE_REFERENCED_SQL),
    "distinct_guard_keys": (candidates.distinct_guard_keys, candidates.DISTINCT_GUARD_KEYS_SQL),
    "not_in_payment_users": (candidates.not_in_payment_users, candidates.NOT_IN_PAYMENT_USERS_SQL),
    "null_guard_blockers": (candidates.null_guard_blockers, candidates.NULL_GUARD_BLOCKERS_SQL),
    "guard_hit_counts": (candidates.guard_hit_counts, candidates.GUARD_HIT_COUNTS_SQL),
    "candidate_explain": (candidates.candidate_explain, candidates.CANDIDATE_EXPLAIN_SQL),
    "upcoming_candidates": (candidates.upcoming_candidates, candidates.UPCOMING_CANDIDATES_SQL),
    "candidate_holdings": (candidates.candidate_holdings, candidates.CANDIDATE_HOLDINGS_SQL),
    "queue_recheck": (candidates.queue_recheck, candidates.QUEUE_RECHECK_SQL),
    "extract_related_users": (archive.extract_related_users, archive.EXTRACT_RELATED_USERS_SQL),
    "extract_related_usercash": (archive.extract_related_usercash,
                                 archive.EXTRACT_RELATED_USERCASH_SQL),
    "extract_related_inventory": (archive.extract_related_inventory,
                                  archive.EXTRACT_RELATED_INVENTORY_SQL),
    "archive_insert_new": (archive.archive_insert_new, archive.ARCHIVE_INSERT_NEW_SQL),
    "archived_still_present": (archive.archived_still_present, archive.ARCHIVED_STILL_PRESENT_SQL),
    "archive_coverage": (archive.archive_coverage, archive.ARCHIVE_COVERAGE_SQL),
    "backup_run": (jobs.backup_run, jobs.BACKUP_RUN_SQL),
    "backup_rerun": (jobs.backup_rerun, jobs.BACKUP_RERUN_SQL),
    "paced_batch_size": (jobs.paced_batch_size, jobs.PACED_BATCH_SIZE_SQL),
    "purge_batch": (jobs.purge_batch, jobs.PURGE_BATCH_SQL),
    "purge_dependents": (jobs.purge_dependents, jobs.PURGE_DEPENDENTS_SQL),
    "purge_progress": (jobs.purge_progress, jobs.PURGE_PROGRESS_SQL),
    "dbclean_run": (jobs.dbclean_run, jobs.DBCLEAN_RUN_SQL),
    "dbclean_resume_after_stop": (jobs.dbclean_resume_after_stop,
                                  jobs.DBCLEAN_RESUME_AFTER_STOP_SQL),
    "drain_purge_queue": (jobs.drain_purge_queue, jobs.DRAIN_PURGE_QUEUE_SQL),
    "restore_purged_users": (jobs.restore_purged_users, jobs.RESTORE_PURGED_USERS_SQL),
    "restore_purged_dependents": (jobs.restore_purged_dependents,
                                  jobs.RESTORE_PURGED_DEPENDENTS_SQL),
    "purge_value_by_tier": (candidates.purge_value_by_tier, candidates.PURGE_VALUE_BY_TIER_SQL),
    "stream_iptable_retention": (retention.stream_iptable_retention,
                                 retention.STREAM_IPTABLE_RETENTION_SQL),
    "stream_auth_key_expiry": (retention.stream_auth_key_expiry,
                               retention.STREAM_AUTH_KEY_EXPIRY_SQL),
    "stream_payment_log_quarantine": (retention.stream_payment_log_quarantine,
                                      retention.STREAM_PAYMENT_LOG_QUARANTINE_SQL),
    "stream_latest_logon": (logons.stream_latest_logon, logons.STREAM_LATEST_LOGON_SQL),
    "stream_guard_keys": (guards.stream_guard_keys, guards.STREAM_GUARD_KEYS_SQL),
}


@pytest.fixture(scope="module")
def con():
    return duck(sf("0.01"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, con, name):
    query, sql = CASES[name]
    assert_same(query(spark, sf("0.01")), con, sql)


@pytest.mark.parametrize("name", ["purge_candidates", "purge_candidates_by_tier",
                                  "daily_sweep", "purge_candidates_unswept", "null_guard_blockers",
                                  "users_without_logons", "orphaned_child_rows"])
def test_odd_tables(spark, name):
    """The small tables with NULLs, repeated rows and repeated keys."""
    import os

    from tests.conftest import data_dir

    odd = os.path.join(data_dir(), "..", "odd") if not os.path.isdir(
        os.path.join(data_dir(), "odd")) else os.path.join(data_dir(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    query, sql = CASES[name]
    assert_same(query(spark, odd), duck(odd), sql)
