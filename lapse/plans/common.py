"""Loading the game tables and preparing the guard columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators.candidates import guard_values
from lapse.operators.sweep import purge_null_keys
from lapse.functions.time import ts_lit
from lapse.policy import DEFAULT_AS_OF, GAME_GUARDS, GAME_SWEEP
from lapse.sources.tables import EVENT_TIME, read_table

AS_OF = DEFAULT_AS_OF


class Tables:
    """Lazily read, schema-checked tables of one folder; each read at most once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def many(self, *names: str) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def swept_owner_keys(log: DataFrame, owner: str, rules, tables: "Tables") -> DataFrame:
    """An owner column as the daily sweep's owner rules leave it, as distinct values.

    NULL-owner rules drop NULLs; orphan rules keep owners that name a parent
    row. Only the key column matters to a guard, so it is deduplicated (a
    map-side partial aggregate) before the join with the parent, and the log's
    wide rows never move.
    """
    keys = log.select(F.col(owner).alias("userid"))
    for rule in rules:
        if rule.kind == "null_owner":
            keys = purge_null_keys(keys, "userid")
        elif rule.kind == "orphan":
            parents = tables[rule.parent].select(F.col(rule.parent_key).alias("userid"))
            keys = keys.where(F.col("userid").isNotNull()).distinct() \
                .join(parents, "userid", "left_semi")
    return keys


def guard_frames(tables: Tables, guards=GAME_GUARDS, swept: bool = True,
                 visible_at=None, sweep=GAME_SWEEP) -> list[tuple[str, DataFrame, str]]:
    """``(name, frame, column)`` for each guard column.

    With ``swept``, each guard column is read as the daily sweep's owner rules
    leave it. With ``visible_at``, only log rows whose own time is at most that
    instant (or NULL) are used.
    """
    out = []
    for guard in guards:
        frame = tables[guard.table]
        if visible_at is not None and guard.table in EVENT_TIME:
            t = F.col(EVENT_TIME[guard.table])
            frame = frame.where(t.isNull() | (t <= ts_lit(visible_at)))
        rules = [r for r in sweep if r.table == guard.table and r.column == guard.column
                 and r.kind in ("null_owner", "orphan")]
        if swept and rules:
            out.append((guard.name, swept_owner_keys(frame, guard.column, rules, tables), "userid"))
        else:
            out.append((guard.name, frame, guard.column))
    return out


def sweep_drops_nulls(guard, sweep=GAME_SWEEP) -> bool:
    """Whether the daily sweep leaves no NULL in a guard column (both owner rules drop them)."""
    return any(r.table == guard.table and r.column == guard.column
               and r.kind in ("null_owner", "orphan") for r in sweep)


def guard_rows(tables: Tables, guards=GAME_GUARDS, swept: bool = True,
               visible_at=None) -> DataFrame:
    """All guard columns stacked as ``(guard, userid)``."""
    return guard_values(guard_frames(tables, guards, swept, visible_at))


def guard_summary(tables: Tables, guards=GAME_GUARDS, swept: bool = True, visible_at=None,
                  sweep=GAME_SWEEP) -> tuple[int, int]:
    """``(rows, NULL rows)`` of the stacked guard column, for SQL ``NOT IN``.

    Both owner rules of the sweep drop NULL owners, so a swept column holds
    none; the others' NULLs are counted on the raw columns in one pass of
    plain scans. The row count only tells whether the stacked column is
    empty, which matters to NULL left keys alone; users' ids are never NULL,
    so an upper bound (the raw row count) serves.
    """
    parts = []
    for guard in guards:
        frame = tables[guard.table]
        if visible_at is not None and guard.table in EVENT_TIME:
            t = F.col(EVENT_TIME[guard.table])
            frame = frame.where(t.isNull() | (t <= ts_lit(visible_at)))
        value = F.col(guard.column)
        if swept and sweep_drops_nulls(guard, sweep):
            value = F.coalesce(value, F.lit(0).cast("bigint"))
        parts.append(frame.select(value.alias("userid")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    row = stacked.agg(F.count(F.lit(1)).alias("n"),
                      (F.count(F.lit(1)) - F.count("userid")).alias("nulls")).first()
    return int(row["n"]), int(row["nulls"])
