"""lapse: data retention for large player databases, as Spark DataFrame jobs.

The package sweeps ownerless, orphaned and expired rows, finds dormant accounts
by tiered inactivity rules while protecting any account with payment or transfer
history, archives those accounts as documents without creating duplicates, and
purges them in batches paced to a deadline once the archive is complete.

Layout:

* ``lapse.sources``   table schemas and readers, archive collections, committed state
* ``lapse.functions`` column-level helpers (time cutoffs, document conversion)
* ``lapse.operators`` DataFrame -> DataFrame retention operators
* ``lapse.plans``     the game preset's jobs and reports, each a function of
                      ``(spark, root)`` over a folder of tables
* ``lapse.streaming`` Structured Streaming versions of the sweep and key sets
"""

from lapse.policy import (
    BackupSpec,
    DEFAULT_AS_OF,
    GAME_BACKUP,
    GAME_GUARDS,
    GAME_SWEEP,
    GAME_TIERS,
    GuardColumn,
    SweepRule,
    Tier,
    TierPolicy,
)

__all__ = [
    "BackupSpec",
    "DEFAULT_AS_OF",
    "GAME_BACKUP",
    "GAME_GUARDS",
    "GAME_SWEEP",
    "GAME_TIERS",
    "GuardColumn",
    "SweepRule",
    "Tier",
    "TierPolicy",
]
