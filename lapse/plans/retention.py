"""The whole retention cycle, one run a day over tables that the site keeps itself.

Each run starts from the tables that the last one stored and takes in the rows that
arrived since. It sweeps, rebuilds the purge queue, archives the queued users, and deletes
them with their wallets and items. The steps are committed one by one with what they
counted, so a run that stopped goes on after its last finished step.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.documents import rows_to_documents
from lapse.functions.time import as_datetime, ts_lit
from lapse.operators.archive import backup_order, extract_related
from lapse.operators.sweep import daily_sweep
from lapse.plans.candidates import candidate_queue
from lapse.plans.common import AS_OF, Tables
from lapse.plans.jobs import check_archive, prepared_site, remove_owners
from lapse.plans.site import Site, insert_documents, with_openings
from lapse.policy import GAME_BACKUP, GAME_GUARDS, GAME_SWEEP, LEGACY_GUARDS
from lapse.sources.state import Transaction
from lapse.sources.tables import ARRIVAL_TIME

WEEK_SCHEMA = ("as_of timestamp_ntz, swept bigint, queued bigint, documents bigint, wallets_deleted bigint, "
               "items_deleted bigint, users_left bigint")
# The legacy guard tables that the game's database still holds.
WEEK_GUARDS = GAME_GUARDS + tuple(g for g in LEGACY_GUARDS if g.table in ARRIVAL_TIME)


# --- the rules of one run as SQL on a database that deletes in place, used by the tests ---

QUEUED_SQL = """
SELECT id FROM users WHERE clanid IS NULL AND (
    (level = 0 AND id IN (SELECT userid FROM userlogons WHERE lastentertime < TIMESTAMP '{as_of}' - INTERVAL 7 DAY)) OR
    (level > 0 AND level < 4 AND id IN (SELECT userid FROM userlogons WHERE lastentertime < TIMESTAMP '{as_of}' - INTERVAL 1 MONTH)) OR
    (level >= 4 AND level < 8 AND id IN (SELECT userid FROM userlogons WHERE lastentertime < TIMESTAMP '{as_of}' - INTERVAL 6 MONTH)))
  AND id NOT IN (SELECT sourceuserid FROM cashtransfer) AND id NOT IN (SELECT destuserid FROM cashtransfer)
  AND id NOT IN (SELECT userid FROM log_cash_gold) AND id NOT IN (SELECT userid FROM payments_app_store)
  AND id NOT IN (SELECT userid FROM nonstop24payments) AND id NOT IN (SELECT userid FROM paymentsystemslog)
  AND id NOT IN (SELECT userid FROM log_cash_artcrystals) AND id NOT IN (SELECT userid FROM easypaypayments)
  AND id NOT IN (SELECT userid FROM interkassapayments) AND id NOT IN (SELECT userid FROM osmppayments)
"""
SWEEP_SQL = (
    "DELETE FROM nonstop24payments WHERE userid IS NULL",
    "DELETE FROM paymentsystemslog WHERE userid IS NULL",
    "DELETE FROM paymentsystemslog WHERE userid NOT IN (SELECT id FROM users)",
    "DELETE FROM persists_auth_keys WHERE exparedate < TIMESTAMP '{as_of}'",
    "DELETE FROM iptable WHERE add_date < TIMESTAMP '{as_of}' - INTERVAL 2 DAY",
)


def arrived(tables: Tables, name: str, until, after=None) -> DataFrame:
    """The rows of a table that arrived up to ``until``, and after ``after`` if it is given.

    Rows without an arrival time were there from the start.
    """
    if name not in ARRIVAL_TIME:
        return tables[name] if after is None else tables[name].limit(0)
    time = F.col(ARRIVAL_TIME[name])
    if after is None:
        return tables[name].where(time.isNull() | (time <= ts_lit(until)))
    return tables[name].where((time > ts_lit(after)) & (time <= ts_lit(until)))


def run_retention(tables: Tables, site: Site, as_of=None, guards=WEEK_GUARDS, sweep=GAME_SWEEP,
                  specs=GAME_BACKUP) -> dict[str, int]:
    """One run of the cycle at ``as_of``, by default the current UTC time; returns what its steps counted.

    The site keeps the swept and the purged tables. Of these, ``tables`` only provides the rows that
    arrived since the last run. A run that stopped goes on when it is called again, also by a later
    run, which brings it to its end first. A run that has ended only returns its counts again.
    """
    as_of = as_datetime(as_of or datetime.now(timezone.utc).replace(tzinfo=None))
    store = site.store
    last = store.note("retention")
    if last and str(as_of) < last["as_of"]:
        raise ValueError(f"there was a later run already, at {last['as_of']}")
    resumed = last.get("as_of") == str(as_of)
    if last and not resumed and not last["done"]:
        run_retention(tables, site, last["as_of"], guards, sweep, specs)
    after = last.get("after") if resumed else last.get("as_of")
    counts: dict[str, int] = dict(last["counts"]) if resumed else {}

    def step(name: str, change: Callable[[Transaction], dict[str, int]], done: bool = False) -> None:
        if name in counts:
            return
        tx = store.begin("retention")
        counts.update({name: 0, **change(tx)})
        tx.commit({"as_of": str(as_of), "after": after, "counts": counts, "done": done})

    owned, swept = {s.table: s for s in specs}, {r.table for r in sweep}
    new = {name: arrived(tables, name, as_of, after) for name in {*owned, *swept}}

    def arrive(tx: Transaction) -> dict[str, int]:
        for name, spec in owned.items():
            tx.add_by_owner(name, new[name], spec.owner, spec.key)
        return {}

    def sweep_tables(tx: Transaction) -> dict[str, int]:
        frames = {name: store.read(name).unionByName(new[name]) if store.has(name) else new[name] for name in swept}
        before = sum(frame.count() for frame in frames.values())
        parents = {r.parent: store.read(r.parent) for r in sweep if r.parent}
        kept = daily_sweep({**frames, **parents}, sweep, as_of)
        return {"swept": before - sum(tx.write(name, kept[name]) for name in sorted(swept))}

    def queue_users(tx: Transaction) -> dict[str, int]:
        current = {name: store.read(name) for name in {*owned, *swept}}
        logs = {name: arrived(tables, name, as_of) for name in {"userlogons", *(g.table for g in guards)} - set(current)}
        logs.update(with_openings(logs, site))
        return {"queued": tx.write("queue", candidate_queue({**logs, **current}, as_of, guards=guards, swept=False).select("userid"))}

    step("arrive", arrive)
    step("sweep", sweep_tables)
    step("queue", queue_users)
    queue, queued = store.read("queue"), counts["queued"]
    current = ChainMap({name: store.read(name) for name in owned}, tables)
    for spec in backup_order(specs):
        def archive(tx: Transaction, spec=spec) -> dict[str, int]:
            rows = extract_related(current[spec.table], spec.owner, queue, queued=queued)
            return {f"{spec.table} archived": insert_documents(site, tx, spec.table, rows_to_documents(rows, spec.key)).inserted}

        step(f"archive {spec.table}", archive)

    def purge(tx: Transaction) -> dict[str, int]:
        check_archive(current, site, current["users"], queue, queued, specs)
        deleted = {f"{name} deleted": remove_owners(tx, name, current[name], spec, queue, queued) for name, spec in owned.items()}
        tx.write("queue", queue.limit(0))
        return {**deleted, "users left": tx.count("users")}

    step("purge", purge, done=True)
    return counts


def retention_week(spark: SparkSession, root: str, as_of=AS_OF, days: int = 7) -> DataFrame:
    """The cycle on each of the last ``days`` days up to ``as_of``, every run going on where the last one ended.

    After each run, the table versions and queues that it replaced are deleted.
    """
    tables = Tables(spark, root)
    site = prepared_site(tables, "retention-week")
    rows = []
    for day in range(days - 1, -1, -1):
        now = as_datetime(as_of) - timedelta(days=day)
        counts = run_retention(tables, site, now)
        site.store.clear_unused()
        rows.append((now, counts["swept"], counts["queued"], sum(counts[f"{s.table} archived"] for s in GAME_BACKUP),
                     counts["usercash deleted"], counts["inventory deleted"], counts["users left"]))
    return spark.createDataFrame(rows, WEEK_SCHEMA)
