"""Retention policies: tiers, guards, sweep rules and backup specs.

The game preset reproduces the retention rules of the player database: three
dormancy tiers by account level, six guard columns whose values protect a user
from purging, five ordered sweep rules and three archived tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapse.functions.time import minus_interval, ts_lit

# The instant the jobs use when the caller does not give one.
DEFAULT_AS_OF = datetime(2026, 7, 1)


@dataclass(frozen=True)
class Tier:
    """Levels ``min_level <= level < max_level`` turn dormant after an age.

    The age is ``months`` calendar months plus ``days`` days. Calendar months
    keep the time of day and clamp at month end.
    """

    name: str
    min_level: int
    max_level: int
    months: int = 0
    days: int = 0

    def __post_init__(self) -> None:
        if self.min_level >= self.max_level:
            raise ValueError(f"tier {self.name}: empty level band")
        if self.months < 0 or self.days < 0 or (self.months == 0 and self.days == 0):
            raise ValueError(f"tier {self.name}: the age must be positive")

    def contains(self, level: Column) -> Column:
        return (level >= F.lit(self.min_level)) & (level < F.lit(self.max_level))


@dataclass(frozen=True)
class TierPolicy:
    """Non-overlapping level bands, each with its own inactivity age."""

    tiers: tuple[Tier, ...]

    def __post_init__(self) -> None:
        names = [t.name for t in self.tiers]
        if len(set(names)) != len(names):
            raise ValueError("tier names must be unique")
        bands = sorted((t.min_level, t.max_level, t.name) for t in self.tiers)
        for (lo1, hi1, n1), (lo2, _, n2) in zip(bands, bands[1:]):
            if lo2 < hi1:
                raise ValueError(f"tiers {n1} and {n2} overlap")

    @property
    def names(self) -> list[str]:
        return [t.name for t in self.tiers]

    def in_any_tier(self, level: Column) -> Column:
        """A range test Catalyst can push to the scan, plus the exact band test."""
        lo = min(t.min_level for t in self.tiers)
        hi = max(t.max_level for t in self.tiers)
        exact = F.lit(False)
        for t in self.tiers:
            exact = exact | t.contains(level)
        return (level >= F.lit(lo)) & (level < F.lit(hi)) & exact

    def tier_name(self, level: Column) -> Column:
        """The tier's name, NULL for levels in no tier (negative, NULL, too high)."""
        expr = None
        for t in self.tiers:
            expr = (F.when(t.contains(level), F.lit(t.name)) if expr is None
                    else expr.when(t.contains(level), F.lit(t.name)))
        return expr

    def cutoff(self, level: Column, as_of) -> Column:
        """``as_of`` minus the tier's age; NULL for levels in no tier."""
        expr = None
        for t in self.tiers:
            value = minus_interval(ts_lit(as_of), months=t.months, days=t.days)
            expr = (F.when(t.contains(level), value) if expr is None
                    else expr.when(t.contains(level), value))
        return expr

    def loosest_cutoff(self, as_of) -> Column:
        """The latest cutoff of all tiers: no time at or after it is ever dormant."""
        return F.greatest(*[minus_interval(ts_lit(as_of), months=t.months, days=t.days)
                            for t in self.tiers]) if len(self.tiers) > 1 else \
            minus_interval(ts_lit(as_of), months=self.tiers[0].months, days=self.tiers[0].days)


# Dormancy tiers of the game: level 0 after a week, levels 1-3 after a month,
# levels 4-7 after six months; other levels are never dormant.
GAME_TIERS = TierPolicy((
    Tier("week", 0, 1, days=7),
    Tier("month", 1, 4, months=1),
    Tier("half_year", 4, 8, months=6),
))


@dataclass(frozen=True)
class GuardColumn:
    """A column whose values protect the users they name from purging.

    ``swept`` marks guard tables that the daily sweep cleans of NULL or
    orphaned owners before the queue is built.
    """

    table: str
    column: str
    swept: bool = False

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


# The guard columns of the game's tables: transfers on both sides, the premium
# currency ledger and the three payment tables.
GAME_GUARDS = (
    GuardColumn("cashtransfer", "sourceuserid"),
    GuardColumn("cashtransfer", "destuserid"),
    GuardColumn("log_cash_gold", "userid"),
    GuardColumn("payments_app_store", "userid"),
    GuardColumn("nonstop24payments", "userid", swept=True),
    GuardColumn("paymentsystemslog", "userid", swept=True),
)

# Ledgers and payment tables that only some databases of the game hold. Where
# they exist they protect users like GAME_GUARDS (``plans.site.site_guards``); a
# listed table that is missing is an error, never an empty guard.
LEGACY_GUARDS = (
    GuardColumn("log_cash_artcrystals", "userid"),
    GuardColumn("easypaypayments", "userid"),
    GuardColumn("interkassapayments", "userid"),
    GuardColumn("osmppayments", "userid"),
    GuardColumn("payments_myworld", "userid"),
    GuardColumn("payments_odkl", "userid"),
    GuardColumn("payments_play_market", "userid"),
)


@dataclass(frozen=True)
class SweepRule:
    """One ordered delete rule of the daily sweep.

    kinds: ``null_owner`` drops rows whose ``column`` is NULL; ``orphan`` drops
    rows whose ``column`` equals no ``parent.parent_key``; ``expired`` drops
    rows whose ``column`` is before ``as_of``; ``older_than`` drops rows whose
    ``column`` is before ``as_of - age``. NULL times are never dropped.
    """

    number: int
    table: str
    kind: str
    column: str
    parent: str | None = None
    parent_key: str | None = None
    age: timedelta = field(default=timedelta(0))

    def __post_init__(self) -> None:
        if self.kind not in ("null_owner", "orphan", "expired", "older_than"):
            raise ValueError(f"unknown sweep rule kind {self.kind}")
        if self.kind == "orphan" and not (self.parent and self.parent_key):
            raise ValueError("an orphan rule needs a parent table and key")


# The game's daily sweep, in the order it runs.
GAME_SWEEP = (
    SweepRule(1, "nonstop24payments", "null_owner", "userid"),
    SweepRule(2, "paymentsystemslog", "null_owner", "userid"),
    SweepRule(3, "paymentsystemslog", "orphan", "userid", parent="users", parent_key="id"),
    SweepRule(4, "persists_auth_keys", "expired", "exparedate"),
    SweepRule(5, "iptable", "older_than", "add_date", age=timedelta(days=2)),
)


@dataclass(frozen=True)
class BackupSpec:
    """A table archived before a purge: its document key and its owner column."""

    table: str
    key: str
    owner: str


# The archived tables, written in name order.
GAME_BACKUP = (
    BackupSpec("inventory", "id", "userid"),
    BackupSpec("usercash", "userid", "userid"),
    BackupSpec("users", "id", "id"),
)

@dataclass(frozen=True)
class OwnerLink:
    """Rows of ``table`` belong to the row of ``parent`` whose ``parent_key`` equals their ``owner``."""

    table: str
    owner: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class CascadePolicy:
    """Which entities go when they have been inactive, and which tables' rows go with them.

    ``entity`` and ``key`` name the entities; their activity is the time ``ts`` of the rows that the
    first of ``links`` gives them. ``links`` lead from owners to owned rows, owners first.
    """

    entity: str
    key: str
    ts: str
    links: tuple[OwnerLink, ...]

    def __post_init__(self) -> None:
        known = {self.entity}
        for link in self.links:
            if link.parent not in known:
                raise ValueError(f"{link.table} belongs to {link.parent}, which no earlier link reaches")
            known.add(link.table)
        if not self.links or self.links[0].parent != self.entity:
            raise ValueError("the first link must lead to the rows that show activity")


# A shop's customers with their orders and the orders' line items.
SHOP_CASCADE = CascadePolicy("customer", "c_custkey", "o_orderdate", (
    OwnerLink("orders", "o_custkey", "customer", "c_custkey"),
    OwnerLink("lineitem", "l_orderkey", "orders", "o_orderkey"),
))

# Purge pacing: one batch every five minutes, plus a fixed slack per batch.
PURGE_PERIOD_SECONDS = 300
BATCH_SLACK = 50
