"""The daily sweep: ownerless, orphaned and expired rows.

Each rule returns the surviving rows; ``*_removed`` twins return the rows it
deletes, so kept and removed rows always partition the input.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.time import minus_interval, ts_lit
from lapse.operators.relational import (
    checked_broadcast,
    delete_where,
    removed_where,
)
from lapse.policy import SweepRule


def purge_null_keys(df: DataFrame, owner: str) -> DataFrame:
    """Keep rows that have an owner."""
    return df.where(F.col(owner).isNotNull())


def null_key_rows(df: DataFrame, owner: str) -> DataFrame:
    return df.where(F.col(owner).isNull())


def orphan_keys(child: DataFrame, owner: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL owner values of ``child`` that name no ``parent`` row.

    Deduplicating first (with a map-side partial aggregate) means a hot owner
    costs one row per partition, and the wide child rows never move.
    """
    owners = (child.select(F.col(owner).alias("_owner"))
              .where(F.col("_owner").isNotNull()).distinct())
    parents = parent.select(F.col(parent_key).alias("_owner"))
    return owners.join(parents, "_owner", "left_anti")


@dataclass
class OrphanSplit:
    """Which owners are orphans, and how to apply that to the child rows."""

    orphans: DataFrame
    small: bool
    parent_keys: DataFrame

    def kept(self, child: DataFrame, owner: str) -> DataFrame:
        with_owner = child.where(F.col(owner).isNotNull())
        if self.small:
            return with_owner.join(self.orphans, with_owner[owner] == self.orphans["_owner"],
                                   "left_anti")
        return with_owner.join(self.parent_keys, with_owner[owner] == self.parent_keys["_pk"],
                               "left_semi")

    def removed(self, child: DataFrame, owner: str) -> DataFrame:
        if self.small:
            return child.join(self.orphans, child[owner] == self.orphans["_owner"], "left_semi") \
                .unionByName(child.where(F.col(owner).isNull()))
        return child.join(self.parent_keys, child[owner] == self.parent_keys["_pk"], "left_anti")


def split_orphans(child: DataFrame, owner: str, parent: DataFrame, parent_key: str,
                  limit: int | None = None) -> OrphanSplit:
    """Compute the orphan owners once; broadcast them if their count allows.

    With few orphans the child table is filtered by a broadcast anti join and
    is never shuffled; otherwise it is semi-joined with the parent keys by
    shuffle, and adaptive execution splits skewed owners.
    """
    orphans, small = checked_broadcast(orphan_keys(child, owner, parent, parent_key), limit)
    parent_keys = parent.select(F.col(parent_key).alias("_pk"))
    return OrphanSplit(orphans, small, parent_keys)


def purge_orphans(child: DataFrame, parent: DataFrame, owner: str, parent_key: str,
                  limit: int | None = None) -> DataFrame:
    """Keep rows whose owner equals some parent key; NULL owners are dropped.

    Repeated parent keys do not repeat rows; an empty parent drops every row.
    """
    return split_orphans(child, owner, parent, parent_key, limit).kept(child, owner)


def purge_expired(df: DataFrame, ts: str, as_of) -> DataFrame:
    """Drop rows whose own expiry is strictly before ``as_of``; NULL never expires."""
    return delete_where(df, F.col(ts) < ts_lit(as_of))


def expired_rows(df: DataFrame, ts: str, as_of) -> DataFrame:
    return removed_where(df, F.col(ts) < ts_lit(as_of))


def age_cutoff(as_of, age: timedelta):
    return minus_interval(ts_lit(as_of), days=age.days, seconds=age.seconds)


def purge_older_than(df: DataFrame, ts: str, as_of, age: timedelta) -> DataFrame:
    """Drop rows strictly older than ``as_of - age``; NULL and future times stay."""
    return delete_where(df, F.col(ts) < age_cutoff(as_of, age))


def older_rows(df: DataFrame, ts: str, as_of, age: timedelta) -> DataFrame:
    return removed_where(df, F.col(ts) < age_cutoff(as_of, age))


def rule_split(rule: SweepRule, df: DataFrame, tables: dict[str, DataFrame], as_of,
               orphan_split: OrphanSplit | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply one sweep rule to ``df``: return (kept, removed)."""
    if rule.kind == "null_owner":
        return purge_null_keys(df, rule.column), null_key_rows(df, rule.column)
    if rule.kind == "orphan":
        split = orphan_split or split_orphans(df, rule.column, tables[rule.parent], rule.parent_key)
        return split.kept(df, rule.column), split.removed(df, rule.column)
    if rule.kind == "expired":
        return purge_expired(df, rule.column, as_of), expired_rows(df, rule.column, as_of)
    return (purge_older_than(df, rule.column, as_of, rule.age),
            older_rows(df, rule.column, as_of, rule.age))


def orphan_splits(rules, tables: dict[str, DataFrame]) -> dict[int, OrphanSplit]:
    """Precompute the orphan owners of every orphan rule from the raw tables.

    Earlier rules only drop rows, and orphan owners are taken among non-NULL
    owners, so computing them on the raw table gives the same set.
    """
    return {r.number: split_orphans(tables[r.table], r.column, tables[r.parent], r.parent_key)
            for r in rules if r.kind == "orphan"}


def daily_sweep(tables: dict[str, DataFrame], rules, as_of) -> dict[str, DataFrame]:
    """Apply the ordered rules; later rules see earlier results.

    Returns every input table, swept where a rule names it and untouched
    otherwise. The frames are lazy: one plan per table, written once.
    """
    out = dict(tables)
    splits = orphan_splits(rules, tables)
    for rule in rules:
        out[rule.table], _ = rule_split(rule, out[rule.table], tables, as_of,
                                        splits.get(rule.number))
    return out


def sweep_removals(tables: dict[str, DataFrame], rules, as_of, row_id: str = "id") -> DataFrame:
    """Every row the sweep removes, tagged with the first rule that removes it.

    Columns: table_name, rule, row_id, userid (the row's owner, if it has one).
    """
    current = dict(tables)
    splits = orphan_splits(rules, tables)
    parts = []
    for rule in rules:
        kept, removed = rule_split(rule, current[rule.table], tables, as_of, splits.get(rule.number))
        current[rule.table] = kept
        owner = F.col("userid") if "userid" in removed.columns else F.lit(None).cast("bigint")
        parts.append(removed.select(F.lit(rule.table).alias("table_name"),
                                    F.lit(rule.number).alias("rule"),
                                    F.col(row_id).alias("row_id"),
                                    owner.alias("userid")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
