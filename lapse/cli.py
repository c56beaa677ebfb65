"""Run the retention jobs from the command line (for cron or spark-submit).

    python -m lapse.cli daily   --tables ROOT --out FOLDER [--as-of T] [--keep-removed]
    python -m lapse.cli backup  --tables ROOT --site FOLDER [--as-of T] [--adopt-archive]
    python -m lapse.cli dbclean --tables ROOT --site FOLDER [--now T] [--batch N]
    python -m lapse.cli publish --tables ROOT --site FOLDER [--now T]
    python -m lapse.cli cycle   --tables ROOT --site FOLDER [--as-of T] [--adopt-archive]

``daily`` writes the swept tables to a new folder. ``backup`` rebuilds the
queue and archives it into the site's collections; every guard table that the
database holds protects its users, legacy ones too. ``dbclean`` purges one
paced batch, refusing while any queued row lacks a document. ``publish``, run
every hour, makes a users table readable that has everyone who registered since
the backup and nobody who was purged. ``cycle`` sweeps, backs up and purges at
once over tables that the site keeps itself. Each prints its report. Scheduling
(daily runs, purges every five minutes) is the caller's.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from lapse.plans.common import Tables
from lapse.plans.jobs import run_backup, run_purge
from lapse.plans.live import publish_users
from lapse.plans.retention import run_retention
from lapse.plans.site import Site, adopt_archive, collection_name, site_guards
from lapse.plans.sweep import run_daily_sweep
from lapse.policy import GAME_SWEEP
from lapse.session import build_session


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="lapse", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    daily = jobs.add_parser("daily", help="sweep ownerless, orphaned and expired rows")
    daily.add_argument("--out", required=True, help="new folder for the swept tables")
    daily.add_argument("--keep-removed", action="store_true",
                       help="also write the removed rows, tagged with their rule")
    backup = jobs.add_parser("backup", help="rebuild the purge queue and archive it")
    backup.add_argument("--site", required=True, help="folder of the state and collections")
    backup.add_argument("--adopt-archive", action="store_true",
                        help="start the users collection from the archive_users table")
    dbclean = jobs.add_parser("dbclean", help="purge one paced batch of queued users")
    dbclean.add_argument("--site", required=True)
    dbclean.add_argument("--now", default=None, help="run time in UTC (default: now)")
    dbclean.add_argument("--batch", type=int, default=None, help="fixed batch size")
    publish = jobs.add_parser("publish", help="publish the users table as it stands now")
    publish.add_argument("--site", required=True)
    publish.add_argument("--now", default=None, help="publish who registered before this time in UTC (default: now)")
    cycle = jobs.add_parser("cycle", help="sweep, back up and purge the site's own tables and what arrived since")
    cycle.add_argument("--site", required=True)
    cycle.add_argument("--adopt-archive", action="store_true",
                       help="start the users collection from the archive_users table")
    for sub in (daily, backup, dbclean, publish, cycle):
        sub.add_argument("--tables", required=True, help="folder with one <table>.parquet each")
        sub.add_argument("--as-of", default=None, help="the instant the rules use, in UTC (default: now)")
    return parser.parse_args(argv)


def main(argv=None, spark=None) -> list:
    args = parse_args(argv)
    spark = spark or build_session(app_name=f"lapse-{args.job}")
    tables = Tables(spark, args.tables)
    current = datetime.now(timezone.utc).replace(tzinfo=None)
    as_of = datetime.fromisoformat(args.as_of) if args.as_of else current
    if args.job == "daily":
        needed = sorted({r.table for r in GAME_SWEEP} | {r.parent for r in GAME_SWEEP if r.parent})
        rows = run_daily_sweep(spark, tables.many(*needed), args.out, GAME_SWEEP, as_of,
                               keep_removed=args.keep_removed).report.collect()
    elif args.job in ("backup", "cycle"):
        site = Site(spark, args.site)
        if args.adopt_archive and not site.store.has(collection_name("users")):
            adopt_archive(site, tables)
        guards = site_guards(tables, site)
        rows = run_backup(tables, site, as_of, guards=guards) if args.job == "backup" else \
            [run_retention(tables, site, as_of, guards)]
    else:
        now = datetime.fromisoformat(args.now) if args.now else current
        site = Site(spark, args.site)
        rows = [publish_users(tables, site, now) if args.job == "publish" else run_purge(tables, site, now, n=args.batch)]
    for row in rows:
        print(row)
    return rows


if __name__ == "__main__":
    main()
