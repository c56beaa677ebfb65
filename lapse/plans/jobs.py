"""The backup and purge jobs of the game, and the queue staging they rely on.

* backup: rebuild and store the purge queue, then archive the queued users'
  ``inventory``, ``usercash`` and ``users`` rows as documents, inserting only
  new ones, and record the backup once all collections are written;
* dbclean: after a complete backup, delete one paced batch of queued users
  from ``users`` and from the queue, and their wallets and items with them, all
  changes committed together;
* drain: run dbclean every five minutes from midnight until the queue is empty.
"""

from __future__ import annotations

from collections import ChainMap
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.documents import documents_to_rows, rows_to_documents
from lapse.functions.time import as_datetime, plus_seconds, seconds_until_midnight
from lapse.operators.archive import archive_coverage, backup_order, coverage_gaps, extract_related, unarchived_rows
from lapse.operators.relational import drop_keys, keep_keys, may_broadcast
from lapse.operators.purge import (
    batch_size_for,
    next_batch,
    paced_batch_size as paced_size,
    paced_batch_size_column,
    queue_progress,
    without_keys,
)
from lapse.plans.candidates import (
    PURGE_QUEUE_SQL,
    PURGE_QUEUE_TEMPLATE_SQL,
    SWEPT_GUARD_TABLES_SQL,
    candidate_queue,
)
from lapse.plans.common import AS_OF, Tables
from lapse.plans.site import Site, adopt_archive, insert_documents, new_site, with_openings
from lapse.policy import BackupSpec, GAME_BACKUP, GAME_GUARDS, GAME_TIERS, PURGE_PERIOD_SECONDS
from lapse.session import cut_lineage, side_by_side
from lapse.sources.state import Transaction, split_ids

PURGE_RUN_AT = "2026-07-01 12:00:00"
PURGE_BATCH_ROWS = 1000
PURGES_PER_RANGE = 3
USERS = next(spec for spec in GAME_BACKUP if spec.table == "users")

BACKUP_SCHEMA = "collection string, extracted bigint, inserted bigint, skipped bigint"
PURGE_SCHEMA = "queued bigint, batch_size bigint, purged bigint, remaining bigint, drained boolean"
DRAIN_SCHEMA = ("run int, run_at timestamp_ntz, queued_before bigint, batch_size bigint, "
                "purged bigint, first_userid bigint, last_userid bigint, remaining bigint")


class ArchiveIncomplete(RuntimeError):
    """Queued users' rows lack archive documents; nothing may be purged."""


# --- the same results as SQL statements (DuckDB), checked by the tests -----------

QUEUE_SQL = f"SELECT userid FROM ({PURGE_QUEUE_SQL}) q"

BACKUP_RUN_SQL = f"""
WITH queue AS ({QUEUE_SQL})
SELECT 'inventory' AS collection, CAST(count(*) AS BIGINT) AS extracted,
       CAST(count(*) AS BIGINT) AS inserted, CAST(0 AS BIGINT) AS skipped
FROM inventory WHERE userid IN (SELECT userid FROM queue)
UNION ALL
SELECT 'usercash', count(*), count(*), 0 FROM usercash WHERE userid IN (SELECT userid FROM queue)
UNION ALL
SELECT 'users', count(*), count(*) FILTER (WHERE id NOT IN (SELECT _id FROM archive_users)),
       count(*) FILTER (WHERE id IN (SELECT _id FROM archive_users))
FROM users WHERE id IN (SELECT userid FROM queue)
"""

BACKUP_RERUN_SQL = f"""
WITH queue AS ({QUEUE_SQL}),
new_users AS (SELECT id FROM users WHERE id IN (SELECT userid FROM queue)
              AND id NOT IN (SELECT _id FROM archive_users))
SELECT 'inventory' AS collection, CAST(count(*) AS BIGINT) AS documents,
       CAST(0 AS BIGINT) AS inserted_by_rerun
FROM inventory WHERE userid IN (SELECT userid FROM queue)
UNION ALL
SELECT 'usercash', count(*), count(*) FROM usercash WHERE userid IN (SELECT userid FROM queue)
UNION ALL
SELECT 'users', (SELECT count(*) FROM archive_users) + (SELECT count(*) FROM new_users),
       (SELECT count(*) FROM new_users)
"""

PACED_BATCH_SIZE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS queued, CAST(43200 AS BIGINT) AS seconds_left,
       CAST(ceil(count(*) / (43200 / 300.0)) AS BIGINT) + 50 AS batch_size
FROM ({QUEUE_SQL}) q
"""

DBCLEAN_RUN_SQL = f"""
WITH queue AS ({QUEUE_SQL}),
sized AS (SELECT count(*) AS queued,
                 CAST(ceil(count(*) / (43200 / 300.0)) AS BIGINT) + 50 AS batch_size FROM queue),
ranked AS (SELECT userid, row_number() OVER (ORDER BY userid) AS rn FROM queue),
batch AS (SELECT userid FROM ranked WHERE rn <= (SELECT batch_size FROM sized))
SELECT CAST(queued AS BIGINT) AS queued, CAST(batch_size AS BIGINT) AS batch_size,
  CAST((SELECT count(*) FROM users WHERE id IN (SELECT userid FROM batch)) AS BIGINT) AS purged,
  CAST(queued - (SELECT count(*) FROM batch) AS BIGINT) AS remaining,
  queued - (SELECT count(*) FROM batch) = 0 AS drained
FROM sized
"""

DBCLEAN_RESUME_AFTER_STOP_SQL = DBCLEAN_RUN_SQL

PURGE_BATCH_SQL = f"SELECT userid FROM ({QUEUE_SQL}) q ORDER BY userid LIMIT 1000"

PURGE_DEPENDENTS_SQL = f"""
WITH batch AS ({PURGE_BATCH_SQL})
SELECT 'usercash' AS table_name,
  CAST(count(*) FILTER (WHERE userid IN (SELECT userid FROM batch)) AS BIGINT) AS rows_removed,
  CAST(count(*) FILTER (WHERE userid IS NULL OR userid NOT IN (SELECT userid FROM batch))
       AS BIGINT) AS rows_kept
FROM usercash
UNION ALL
SELECT 'inventory',
  count(*) FILTER (WHERE userid IN (SELECT userid FROM batch)),
  count(*) FILTER (WHERE userid IS NULL OR userid NOT IN (SELECT userid FROM batch))
FROM inventory
"""

PURGE_PROGRESS_SQL = f"""
SELECT CAST(count(*) - least(count(*), 1000) AS BIGINT) AS remaining,
       count(*) - least(count(*), 1000) = 0 AS drained
FROM ({QUEUE_SQL}) q
"""

QUEUE_STAGE_APPEND_SQL = f"SELECT userid, tier FROM ({PURGE_QUEUE_SQL}) q"

STAGE_REPLACE_SQL = "SELECT userid FROM ({}) q".format(PURGE_QUEUE_TEMPLATE_SQL.format(
    guard_tables=SWEPT_GUARD_TABLES_SQL, as_of="2026-07-08 00:00:00"))

DRAIN_PURGE_QUEUE_SQL = f"""
WITH RECURSIVE ranked AS (
  SELECT userid, row_number() OVER (ORDER BY userid) AS rn FROM ({QUEUE_SQL}) q),
total AS (SELECT count(*) AS n FROM ranked),
runs(run, queued_before, batch_size, purged, done_before) AS (
  SELECT 0, n, CAST(ceil(n / (86400 / 300.0)) AS BIGINT) + 50,
         least(n, CAST(ceil(n / (86400 / 300.0)) AS BIGINT) + 50), 0
  FROM total WHERE n > 0
  UNION ALL
  SELECT run + 1, queued_before - purged,
         CAST(ceil((queued_before - purged) / ((86400 - 300 * (run + 1)) / 300.0)) AS BIGINT) + 50,
         least(queued_before - purged,
               CAST(ceil((queued_before - purged) / ((86400 - 300 * (run + 1)) / 300.0))
                    AS BIGINT) + 50),
         done_before + purged
  FROM runs WHERE queued_before - purged > 0)
SELECT CAST(run AS INTEGER) AS run,
       TIMESTAMP '2026-07-01 00:00:00' + to_seconds(300 * run) AS run_at,
       CAST(queued_before AS BIGINT) AS queued_before, CAST(batch_size AS BIGINT) AS batch_size,
       CAST(purged AS BIGINT) AS purged,
       (SELECT userid FROM ranked WHERE rn = done_before + 1) AS first_userid,
       (SELECT userid FROM ranked WHERE rn = done_before + purged) AS last_userid,
       CAST(queued_before - purged AS BIGINT) AS remaining
FROM runs
"""


# --- queue staging ------------------------------------------------------------


def store_queue(site: Site, queue: DataFrame, as_of, guards=GAME_GUARDS) -> None:
    """Replace the stored queue: the new one becomes visible only when complete.

    The tables kept by earlier purges are forgotten with the old queue, so that
    the next purge starts from the current rows (``current_tables``). The names
    of all ``guards`` that the site's queues were ever built with are kept.
    """
    names = {g.name for g in guards} | set(site.store.note("queue").get("guards", []))
    tx = site.store.begin("queue", {"as_of": str(as_of), "guards": sorted(names)})
    queued = tx.write("queue", queue.select("userid"))
    tx.forget(*[spec.table for spec in GAME_BACKUP])
    tx.commit({"ranges": queue_ranges(tx.read("queue"), queued)}, clear=["backup", "purge"])


def queue_ranges(queue: DataFrame, queued: int) -> list[int] | None:
    """Ranges of owner ids to partition the purged tables by, each for a few purges of a day that empties the queue.

    So each purge writes a range or two again, which is about the same share of the tables at every size.
    """
    if not queued:
        return None
    purges = -(-queued // paced_size(queued, 86400))
    return split_ids(*queue.agg(F.min("userid"), F.max("userid")).first(), -(-purges // PURGES_PER_RANGE))


def current_tables(tables: Tables, site: Site, specs=GAME_BACKUP) -> dict[str, DataFrame]:
    """The tables of ``specs`` as they are now, without rows of users that this site has purged.

    Users that were restored from the archive count as rows of ``users``, also if it lacks them.
    """
    store = site.store
    current = {s.table: tables[s.table] for s in specs}
    if store.has("restored") and "users" in current:
        restored, rows = store.read("restored"), store.count("restored")
        present = keep_keys(tables["users"].select("id"), "id", restored, "id", rows=rows)
        current["users"] = tables["users"].unionByName(drop_keys(restored, "id", present, "id", rows=rows).dropDuplicates(["id"]))
    if store.has("purged"):
        purged, rows = store.read("purged"), store.count("purged")
        current = {s.table: drop_keys(current[s.table], s.owner, purged, "userid", rows=rows) for s in specs}
    return current


def merge_purged(site: Site) -> None:
    """Keep the ids of all purged batches in one folder instead of one for each batch."""
    purged = site.store.table("purged")
    if purged and len(purged.folders) > 1:
        tx = site.store.begin("purged")
        tx.write("purged", site.store.read("purged"))
        tx.commit()


def queue_stage_append(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Store the queue as one appended result per tier into an emptied queue; read it back."""
    tables = Tables(spark, root)
    site = new_site(spark, "queue-stage")
    queue = cut_lineage(candidate_queue(tables, as_of).select("userid", "tier"))
    tx = site.store.begin("queue", {"as_of": str(as_of)})
    tx.forget("queue")
    for tier in GAME_TIERS.names:
        tx.add("queue", queue.where(F.col("tier") == tier))
    tx.commit()
    return site.store.read("queue")


def stage_replace(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored queue three times; each rebuild replaces the last completely."""
    tables = Tables(spark, root)
    site = new_site(spark, "queue-replace")
    for as_of in (AS_OF, AS_OF, plus_seconds(AS_OF, 7 * 86400)):
        store_queue(site, candidate_queue(tables, as_of), as_of)
    return site.store.read("queue")


def paced_batch_size(spark: SparkSession, root: str, as_of=AS_OF, now=PURGE_RUN_AT) -> DataFrame:
    """The size of the next purge batch so that five-minute runs end by midnight."""
    queue = candidate_queue(Tables(spark, root), as_of)
    left = seconds_until_midnight(now)
    return queue.agg(F.count(F.lit(1)).alias("queued")).select(
        "queued", F.lit(int(left)).cast("bigint").alias("seconds_left"),
        paced_batch_size_column(F.col("queued"), F.lit(left)).alias("batch_size"))


# --- backup -------------------------------------------------------------------


@dataclass
class BackupRow:
    collection: str
    extracted: int
    inserted: int
    skipped: int


def run_backup(tables: Tables, site: Site, as_of=AS_OF, specs=GAME_BACKUP,
               only: set[str] | None = None, guards=GAME_GUARDS) -> list[BackupRow]:
    """Rebuild and store the queue, then archive each collection by insert-if-new.

    Collections are written in table name order. The backup is recorded as
    complete only after every collection is written; a stopped run is simply
    run again, since inserting only new ids never duplicates a document. Users
    purged earlier are neither queued nor archived again, and nobody named in a
    column of ``guards`` is queued.
    """
    merge_purged(site)
    tables = ChainMap(current_tables(tables, site, [USERS]), with_openings(tables, site), tables)
    store_queue(site, candidate_queue(tables, as_of, guards=guards), as_of, guards)
    queue = site.store.read("queue")
    queued = site.store.count("queue")
    rows = []
    for spec in backup_order(specs):
        if only is not None and spec.table not in only:
            continue
        extract = extract_related(tables[spec.table], spec.owner, queue, queued=queued)
        tx = site.store.begin("documents")
        counts = insert_documents(site, tx, spec.table, rows_to_documents(extract, spec.key))
        tx.commit()
        rows.append(BackupRow(spec.table, counts.extracted, counts.inserted, counts.skipped))
    if only is None or {s.table for s in specs} <= set(only):
        tx = site.store.begin("backup", {"as_of": str(as_of)})
        tx.commit({"queued": queued, "collections": [r.__dict__ for r in rows]})
    return rows


def _backup_frame(spark: SparkSession, rows: list[BackupRow]) -> DataFrame:
    return spark.createDataFrame([(r.collection, r.extracted, r.inserted, r.skipped) for r in rows],
                                 BACKUP_SCHEMA)


def prepared_site(tables: Tables, label: str) -> Site:
    """A new site whose users collection starts as the existing archive."""
    site = new_site(tables.spark, label)
    adopt_archive(site, tables)
    return site


def backup_run(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The backup job; one row of counts per collection."""
    tables = Tables(spark, root)
    site = prepared_site(tables, "backup")
    return _backup_frame(spark, run_backup(tables, site, as_of))


def backup_rerun(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """A backup stopped after its first collection, then rerun in full.

    One row per collection: documents afterwards and how many the rerun added.
    """
    tables = Tables(spark, root)
    site = prepared_site(tables, "backup-rerun")
    first = backup_order(GAME_BACKUP)[0].table
    run_backup(tables, site, as_of, only={first})
    rerun = run_backup(tables, site, as_of)
    counts = []
    for row in rerun:
        spec = next(s for s in GAME_BACKUP if s.table == row.collection)
        documents = site.collection(tables, spec.table, spec.key).count()
        counts.append((row.collection, documents, row.inserted))
    return spark.createDataFrame(counts, "collection string, documents bigint, inserted_by_rerun bigint")


# --- purge --------------------------------------------------------------------


@dataclass
class PurgeResult:
    queued: int
    batch_size: int
    purged: int
    remaining: int
    first_userid: int | None
    last_userid: int | None
    committed: bool
    resumed: list
    removed: dict[str, int] = field(default_factory=dict)

    @property
    def drained(self) -> bool:
        return self.remaining == 0


def check_archive(tables: Tables, site: Site, users: DataFrame, queue: DataFrame, queued: int,
                  specs=GAME_BACKUP) -> None:
    """Refuse to purge while any queued user's row lacks an archive document."""
    frames = {s.table: tables[s.table] for s in specs}
    frames["users"] = users
    collections = {s.table: site.collection(tables, s.table, s.key) for s in specs}
    gaps = coverage_gaps(archive_coverage(frames, specs, queue, collections, queued=queued))
    if gaps:
        raise ArchiveIncomplete(f"documents missing per collection: {gaps}")


def check_batch(tables: Tables, site: Site, spec: BackupSpec, batch: DataFrame, rows: int, first: int, last: int) -> None:
    """Refuse to purge while a row of the batch's users, whose ids run from ``first`` to ``last``, lacks an archive document."""
    part, size = site.store.read_between(spec.table, first, last)
    if not may_broadcast(size):
        return check_archive(ChainMap({spec.table: part}, tables), site, part, batch, rows, [spec])
    missing = unarchived_rows(keep_keys(part, spec.owner, batch, "userid", rows=rows), spec.key, site.collection(tables, spec.table, spec.key)).count()
    if missing:
        raise ArchiveIncomplete(f"documents missing per collection: {{'{spec.table}': {missing}}}")


def remove_owners(tx: Transaction, table: str, frame: DataFrame | None, spec: BackupSpec, batch: DataFrame, rows: int,
                  between: tuple[int, int] | None = None) -> int:
    """Store ``table`` without the rows of the batch's users; return how many were deleted.

    ``frame`` holds its rows if it is not stored yet. Then all of them are written, by ranges
    of owner ids. Otherwise only the ranges in which the batch's users lie are written again.
    ``between`` tells the smallest and the largest id of a batch that leaves out few ids in between.
    An empty batch writes nothing.
    """
    if not rows:
        return 0
    if table in tx.tables:
        folders = tx.tables[table].between(*between) if between else tx.folders_of(table, batch, "userid")
        return tx.rewrite(table, spec.owner, folders, lambda part: without_keys(part, spec.owner, batch, rows))
    return frame.count() - tx.add_by_owner(table, without_keys(frame, spec.owner, batch, rows), spec.owner, spec.key,
                                           tx.store.note("queue").get("ranges"))


def recorded_purge(site: Site, now) -> PurgeResult | None:
    """What a purge at ``now`` did to the current queue, if it was committed."""
    result = site.store.note("purge").get("runs", {}).get(str(as_datetime(now)))
    return PurgeResult(**result) if result else None


def run_purge(tables: Tables, site: Site, now, n: int | None = None, require_archive: bool = True,
              commit: bool = True, specs=GAME_BACKUP) -> PurgeResult:
    """Delete one batch of queued users from the tables of ``specs`` and the queue, together.

    The batch is the ``n`` smallest queued ids, or the paced size for a run at
    ``now`` when ``n`` is None. Outputs go to new folders and become visible
    in one commit, so a run stopped at any point leaves the last committed
    tables and queue in place; running again with the same ``now`` redoes the
    same batch. Once it is committed, running again with the same ``now``
    deletes nothing and returns the same result. ``commit=False`` stops just
    before the commit.

    Nothing is deleted unless the rows of all queued users are archived. If nothing
    has changed since the last purge found that, only the batch's rows are checked again.
    """
    done = recorded_purge(site, now)
    if done is not None:
        return done
    store = site.store
    resumed = store.unfinished()
    if require_archive and not store.note("backup"):
        raise ArchiveIncomplete("no complete backup recorded")
    queue, queued = store.read("queue"), store.count("queue")
    stored = all(store.has(s.table) for s in specs)
    frames = {} if stored else {**current_tables(tables, site, specs), **{s.table: store.read(s.table) for s in specs if store.has(s.table)}}
    live = [tables[s.table] for s in specs]
    covered = stored and site.is_covered(live)
    if require_archive and not covered:
        check_archive(tables, site, store.read("users", frames.get("users")), queue, queued, specs)
    size = n if n is not None else batch_size_for(queued, now)
    tx = store.begin("purge", {"now": str(as_datetime(now))}, record_intent=True)
    rows = tx.write("batch", next_batch(queue, size, queued), min(size, queued))
    batch = tx.read("batch")
    first, last = batch.agg(F.min("userid"), F.max("userid")).first()

    steps = [partial(remove_owners, tx, s.table, frames.get(s.table), s, batch, rows, (first, last)) for s in specs]
    steps.append(lambda: tx.write("queue", without_keys(queue, "userid", batch, rows)) if rows else queued)
    if require_archive and covered and rows:
        steps += [partial(check_batch, tables, site, s, batch, rows, first, last) for s in specs]
    results = side_by_side(steps) if stored else [step() for step in steps]
    removed, remaining = {s.table: count for s, count in zip(specs, results)}, results[len(specs)]
    tx.use_folder("purged", tx.tables["batch"].folders[0], batch.schema, rows)
    result = PurgeResult(queued, size, removed["users"], remaining, first, last, commit, resumed, removed)
    if commit:
        tx.commit({"runs": {**store.note("purge").get("runs", {}), str(as_datetime(now)): asdict(result)}})
        if require_archive:
            site.set_covered(live)
    return result


def _purge_frame(spark: SparkSession, result: PurgeResult) -> DataFrame:
    return spark.createDataFrame([(result.queued, result.batch_size, result.purged,
                                   result.remaining, result.drained)], PURGE_SCHEMA)


def dbclean_run(spark: SparkSession, root: str, as_of=AS_OF, now=PURGE_RUN_AT) -> DataFrame:
    """Backup at ``as_of``, then one paced purge run at ``now``."""
    tables = Tables(spark, root)
    site = prepared_site(tables, "dbclean")
    run_backup(tables, site, as_of)
    return _purge_frame(spark, run_purge(tables, site, now))


def dbclean_resume_after_stop(spark: SparkSession, root: str, as_of=AS_OF,
                              now=PURGE_RUN_AT) -> DataFrame:
    """A purge run stopped after writing but before committing, then run again.

    The rerun finds the unfinished run, ignores its uncommitted folders and
    redoes the same batch, so the net effect is that of one run.
    """
    tables = Tables(spark, root)
    site = prepared_site(tables, "dbclean-resume")
    run_backup(tables, site, as_of)
    run_purge(tables, site, now, commit=False)
    return _purge_frame(spark, run_purge(tables, site, now))


def drain_queue(tables: Tables, site: Site, start, period: int = PURGE_PERIOD_SECONDS) -> list[tuple]:
    """Purge every ``period`` seconds from ``start`` until the stored queue is empty.

    A drain that was stopped goes on after its last committed run when it is
    called again with the same ``start``, and returns the rows of all runs.
    """
    runs: list[tuple] = []
    while True:
        now = plus_seconds(start, period * len(runs))
        if recorded_purge(site, now) is None and not site.store.count("queue"):
            return runs
        result = run_purge(tables, site, now)
        runs.append((len(runs), as_datetime(now), result.queued, result.batch_size, result.purged,
                     result.first_userid, result.last_userid, result.remaining))


def drain_purge_queue(spark: SparkSession, root: str, as_of=AS_OF,
                      period: int = PURGE_PERIOD_SECONDS) -> DataFrame:
    """Purge runs every ``period`` seconds from ``as_of`` until the queue is empty."""
    tables = Tables(spark, root)
    site = prepared_site(tables, "drain")
    run_backup(tables, site, as_of)
    return spark.createDataFrame(drain_queue(tables, site, as_of, period), DRAIN_SCHEMA)


def purged_site(tables: Tables, label: str, as_of, n: int, specs) -> tuple[Site, PurgeResult]:
    """A new site whose queue is stored and purged once, without a backup."""
    site = new_site(tables.spark, label)
    store_queue(site, candidate_queue(tables, as_of), as_of)
    return site, run_purge(tables, site, as_of, n=n, require_archive=False, specs=specs)


def purge_batch(spark: SparkSession, root: str, as_of=AS_OF, n: int = PURGE_BATCH_ROWS) -> DataFrame:
    """Store the queue, then remove its ``n`` smallest ids from users and the queue."""
    site, _ = purged_site(Tables(spark, root), "purge-batch", as_of, n, [USERS])
    return site.store.read("batch")


def purge_dependents(spark: SparkSession, root: str, as_of=AS_OF, n: int = PURGE_BATCH_ROWS) -> DataFrame:
    """Purge one batch with its wallets and items: rows removed and kept of each child table."""
    tables = Tables(spark, root)
    site, result = purged_site(tables, "purge-dependents", as_of, n, GAME_BACKUP)
    counts = [(s.table, result.removed[s.table],
               site.store.count(s.table) if site.store.has(s.table) else tables[s.table].count())
              for s in GAME_BACKUP if s is not USERS]
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_kept bigint")


def purge_progress(spark: SparkSession, root: str, as_of=AS_OF, n: int = PURGE_BATCH_ROWS) -> DataFrame:
    """After a purge batch: users left in the queue and whether it is drained."""
    site, _ = purged_site(Tables(spark, root), "purge-progress", as_of, n, [USERS])
    return queue_progress(site.store.read("queue"))


RESTORE_PURGED_USERS_SQL = f"""
WITH batch AS ({PURGE_BATCH_SQL})
SELECT a._id AS id, a.name, a.level, a.clanid, a.registered
FROM archive_users a WHERE a._id IN (SELECT userid FROM batch)
UNION ALL
SELECT u.id, u.name, u.level, u.clanid, u.registered
FROM users u WHERE u.id IN (SELECT userid FROM batch)
  AND u.id NOT IN (SELECT _id FROM archive_users)
"""


def restore_users(site: Site, tables: Tables, purged: DataFrame, purged_rows: int) -> DataFrame:
    """The users rows of ``purged`` ids rebuilt from the users collection.

    Each restored row is the archived copy (the first one written), with
    ``_id`` renamed back to ``id`` and the users table's column order.
    """
    documents = site.collection(tables, "users", "id")
    restored = keep_keys(documents, "_id", purged, "userid", rows=purged_rows).withColumnRenamed("_id", "id")
    return restored.select(*[c for c in tables["users"].columns])


def restore_purged_users(spark: SparkSession, root: str, as_of=AS_OF,
                         n: int = PURGE_BATCH_ROWS) -> DataFrame:
    """Undo a purge from the archive: back up, purge one batch, rebuild its users rows.

    Shows that the archive alone suffices to restore what a purge removed.
    """
    tables = Tables(spark, root)
    site = prepared_site(tables, "restore")
    run_backup(tables, site, as_of)
    result = run_purge(tables, site, as_of, n=n)
    return restore_users(site, tables, site.store.read("batch"), min(n, result.queued))


RESTORE_PURGED_DEPENDENTS_SQL = f"""
WITH batch AS ({PURGE_BATCH_SQL})
SELECT 'usercash' AS table_name,
  CAST((SELECT count(*) FROM usercash WHERE userid IN (SELECT userid FROM batch)) AS BIGINT)
    AS rows_restored,
  true AS restored_equals_removed
UNION ALL
SELECT 'inventory',
  CAST((SELECT count(*) FROM inventory WHERE userid IN (SELECT userid FROM batch)) AS BIGINT),
  true
"""


def restore_purged_dependents(spark: SparkSession, root: str, as_of=AS_OF,
                              n: int = PURGE_BATCH_ROWS) -> DataFrame:
    """Undo a purge of wallets and items from the archive, and check the result.

    Backs up, purges one batch with its wallets and items, then rebuilds those
    rows from the usercash and inventory collections. Per table: rows restored,
    and whether the purge left none of them and they equal the removed rows
    exactly (``exceptAll`` both ways, money compared as decimals).
    """
    tables = Tables(spark, root)
    site = prepared_site(tables, "restore-dependents")
    run_backup(tables, site, as_of)
    result = run_purge(tables, site, as_of, n=n)
    batch = site.store.read("batch")
    counts = []
    for spec in GAME_BACKUP:
        if spec is USERS:
            continue
        table = tables[spec.table]
        documents = site.collection(tables, spec.table, spec.key)
        before, after, restored = (
            keep_keys(rows, spec.owner, batch, "userid", rows=min(n, result.queued))
            for rows in (table, site.store.read(spec.table, table),
                         documents_to_rows(documents, table, spec.key)))
        same = after.isEmpty() and before.exceptAll(restored).isEmpty() \
            and restored.exceptAll(before).isEmpty()
        counts.append((spec.table, restored.count(), same))
    return spark.createDataFrame(
        counts, "table_name string, rows_restored bigint, restored_equals_removed boolean")
