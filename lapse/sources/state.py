"""Stored tables that change together or not at all.

A job writes new folders, then publishes one small record that names every folder each
table consists of. Readers open the newest record and nothing else, so a job that stops
midway leaves the tables as they were, and several tables change at once. Tables that are
purged by owner are partitioned by ranges of owner ids, so a purge writes only the
partitions in which it deletes, and new rows only add folders. A record also holds how many
rows each table has, so that nobody has to count them again.

Nothing is ever written over: data that a plan may still be reading stays in place until
``clear_unused``. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapse.sources.paths import delete_folder, folder_names, full_path, read_small_file, write_small_file

# A table that grows by a folder for each change is merged into one folder after this many.
MERGE_EVERY = 16

# The partition column of tables stored by owner, and how many owner ids share a partition.
OWNER_RANGE = "owner_range"
RANGE_IDS = 1_000_000

RECORD = re.compile(r"^v(\d+)-[0-9a-f]+\.json$")


def split_ids(first: int, last: int, parts: int) -> list[int]:
    """Ranges that split the ids from ``first`` to ``last`` into about ``parts``; the outermost also take what lies beyond."""
    return [first, last, (last - first) // parts + 1]


def owner_range(owner: str, ranges: list[int] | None = None) -> Column:
    """The number of the partition for an owner id; NULL for rows without an owner.

    ``ranges`` come from ``split_ids``; without them, ``RANGE_IDS`` ids share a partition.
    """
    if ranges is None:
        return F.expr(f"`{owner}` div {RANGE_IDS}")
    first, last, width = ranges
    return F.expr(f"CASE WHEN `{owner}` IS NOT NULL THEN (greatest(least(`{owner}`, {last}), {first}) - {first}) div {width} END")


def range_number(owner: int, ranges: list[int] | None = None) -> int:
    """The number that ``owner_range`` gives to one owner id."""
    if ranges is None:
        return abs(owner) // RANGE_IDS * (1 if owner >= 0 else -1)
    first, last, width = ranges
    return (max(min(owner, last), first) - first) // width


def _version(name: str) -> int:
    match = RECORD.match(name)
    return int(match.group(1)) if match else 0


@dataclass
class StoredTable:
    """The folders that a table consists of, its columns, its number of rows if known, and its ranges of owners."""

    folders: list[str]
    schema: dict
    additions: int = 0
    rows: int | None = None
    ranges: list[int] | None = None

    def in_ranges(self, ranges: Iterable[int]) -> list[str]:
        """The folders of these partitions."""
        ends = tuple(f"/{OWNER_RANGE}={r}" for r in ranges)
        return [folder for folder in self.folders if folder.endswith(ends)]

    def between(self, first: int, last: int) -> list[str]:
        """The folders of the partitions in which the owners from ``first`` to ``last`` lie."""
        low, high = (range_number(owner, self.ranges) for owner in (first, last))
        numbers = ((folder, folder.rpartition(f"/{OWNER_RANGE}=")[2]) for folder in self.folders)
        return [folder for folder, number in numbers if re.fullmatch(r"-?\d+", number) and low <= int(number) <= high]

    def unpartitioned(self) -> list[str]:
        """The folders that may hold rows of any owner."""
        return [folder for folder in self.folders if f"/{OWNER_RANGE}=" not in folder]

    def changed(self, gone: Iterable[str], new: list[str], rows: int | None) -> "StoredTable":
        """This table with ``new`` folders in place of those ``gone``, and ``rows`` more rows."""
        gone = set(gone)
        total = None if self.rows is None or rows is None else self.rows + rows
        return replace(self, folders=[f for f in self.folders if f not in gone] + new, rows=total)


class StateStore:
    """Stored tables under one root folder, and what the jobs noted with their last changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._state: tuple[int, dict[str, StoredTable], dict[str, dict]] | None = None
        # Folders written through this object, by the version folder they lie in.
        self._made: dict[str, set[str]] = defaultdict(set)

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    @property
    def intents_path(self) -> str:
        return f"{self.root}/_intents"

    @property
    def state(self) -> tuple[int, dict[str, StoredTable], dict[str, dict]]:
        """``(version, tables, notes)`` as the newest record has them; it is read once."""
        if self._state is None:
            newest = max((n for n in folder_names(self.spark, self.commits_path) if _version(n)), default=None)
            if newest is None:
                self._state = 0, {}, {}
            else:
                record = json.loads(read_small_file(self.spark, f"{self.commits_path}/{newest}"))
                self._state = _version(newest), {t: StoredTable(**s) for t, s in record["tables"].items()}, record["notes"]
        return self._state

    @property
    def version(self) -> int:
        return self.state[0]

    def note(self, kind: str) -> dict:
        """What the last change of this kind noted; empty if there was none."""
        return self.state[2].get(kind, {})

    def table(self, name: str) -> StoredTable | None:
        return self.state[1].get(name)

    def has(self, name: str) -> bool:
        return name in self.state[1]

    def read(self, name: str, default: DataFrame | None = None) -> DataFrame:
        """All rows of a stored table; ``default`` if it isn't stored."""
        stored = self.table(name)
        if stored is None:
            if default is None:
                raise KeyError(f"{name} is not stored in {self.root}")
            return default
        return self.read_folders(stored.folders, stored.schema)

    def read_folders(self, folders: list[str], schema: dict) -> DataFrame:
        columns = StructType.fromJson(schema)
        if not folders:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(*folders)

    def rows(self, folders: list[str], schema: dict) -> int:
        """The number of rows in the written files, which their footers tell."""
        return self.read_folders(folders, schema).count() if folders else 0

    def count(self, name: str) -> int:
        """The number of rows of a stored table."""
        return self.rows_of(self.state[1][name])

    def rows_of(self, stored: StoredTable) -> int:
        return self.rows(stored.folders, stored.schema) if stored.rows is None else stored.rows

    def read_between(self, name: str, first: int, last: int) -> tuple[DataFrame, int]:
        """All rows of the owners from ``first`` to ``last``, with others of their partitions; and how many rows these are."""
        stored = self.state[1][name]
        part = self.read_folders(stored.between(first, last) + stored.unpartitioned(), stored.schema)
        return part, part.count()

    def unfinished(self) -> list[dict]:
        """Runs that announced a change after the last one and stopped before making it."""
        return [json.loads(read_small_file(self.spark, f"{self.intents_path}/{name}"))
                for name in folder_names(self.spark, self.intents_path) if _version(name) > self.version]

    def begin(self, kind: str, note: dict | None = None, record_intent: bool = False) -> "Transaction":
        """Start a change of the stored tables.

        ``record_intent`` leaves a trace before anything is written, so that a
        later run can tell that this one stopped before its end. The change
        starts from the newest record, whichever process wrote it.
        """
        self._state = None
        tx = Transaction(self, self.version + 1, uuid.uuid4().hex[:12], kind, dict(note or {}), dict(self.state[1]))
        if record_intent:
            write_small_file(self.spark, self.intents_path, tx.record_name,
                             json.dumps({"kind": kind, "note": tx.note}, default=str))
        return tx

    def clear_unused(self) -> None:
        """Delete the folders that this object wrote and no table consists of any more.

        Call it when no DataFrame read from an earlier version is in use. Folders
        that other processes left are not touched.
        """
        used = {folder for table in self.state[1].values() for folder in table.folders}
        for version, folders in list(self._made.items()):
            unused = folders - used
            if unused == folders:
                delete_folder(self.spark, version)
                del self._made[version]
            else:
                for folder in unused:
                    delete_folder(self.spark, folder)
                self._made[version] = folders & used


@dataclass
class Transaction:
    """One change of stored tables; nothing of it shows before ``commit``."""

    store: StateStore
    version: int
    attempt: str
    kind: str
    note: dict
    tables: dict[str, StoredTable] = field(default_factory=dict)

    @property
    def record_name(self) -> str:
        return f"v{self.version:08d}-{self.attempt}.json"

    def _write(self, table: str, df: DataFrame, partition_by: str | None = None) -> list[str]:
        """Write ``df`` to a folder of its own; return the folders that hold its rows."""
        path = full_path(self.store.spark, f"{self.store.root}/{table}/v{self.version:08d}-{self.attempt}-{uuid.uuid4().hex[:4]}")
        self.store._made[path].add(path)
        writer = df.write.mode("errorifexists")
        if partition_by is None:
            writer.parquet(path)
            return [path]
        writer.partitionBy(partition_by).parquet(path)
        parts = [f"{path}/{name}" for name in folder_names(self.store.spark, path) if name.startswith(f"{partition_by}=")]
        if parts:
            self.store._made[path] = set(parts)
        return parts

    def _add(self, table: str, folders: list[str], schema: StructType, rows: int | None, ranges: list[int] | None = None) -> None:
        stored = self.tables.get(table, StoredTable([], {}, rows=0, ranges=ranges))
        self.tables[table] = replace(stored.changed((), folders, rows), schema=schema.jsonValue(), additions=0)

    def write(self, table: str, df: DataFrame, rows: int | None = None) -> int:
        """Replace ``table`` by ``df``; return the number of rows written, which is counted unless it is given."""
        self.forget(table)
        return self.add(table, df, rows)

    def add(self, table: str, df: DataFrame, rows: int | None = None) -> int:
        """Add the rows of ``df`` to ``table``, which may not exist yet; return how many."""
        folders = self._write(table, df)
        if rows is None:
            rows = self.store.rows(folders, df.schema.jsonValue())
        self._add(table, folders, df.schema, rows)
        return rows

    def divide(self, yes: str, no: str, df: DataFrame, mark: str) -> int:
        """Write ``df`` once, in place of two tables: ``yes`` gets the rows whose ``mark`` is true, ``no`` the others.

        Returns the number of rows of ``yes``.
        """
        folders, schema = self._write(no, df, mark), df.drop(mark).schema
        for table, value in ((yes, "true"), (no, "false")):
            part = [folder for folder in folders if folder.endswith(f"/{mark}={value}")]
            self.forget(table)
            self._add(table, part, schema, self.store.rows(part, schema.jsonValue()))
        return self.tables[yes].rows

    def add_from(self, table: str, other: str) -> None:
        """Let ``table`` also hold the rows that ``other`` has now; nothing is copied."""
        stored = self.tables[other]
        self._add(table, stored.folders, StructType.fromJson(stored.schema), stored.rows)

    def add_batch(self, table: str, df: DataFrame, every: int = MERGE_EVERY) -> int:
        """Add the rows of one of very many small changes; return how many rows were written.

        Every ``every``-th addition also takes in the folders of those before it, every
        ``every``-squared-th those merged ones, and so on. So a row is written a few times
        at most, and few folders are left however many changes there were.
        """
        stored = self.tables.get(table, StoredTable([], df.schema.jsonValue()))
        nth, merged = stored.additions + 1, 0
        while nth % every ** (merged + 1) == 0:
            merged += 1
        kept = len(stored.folders) - merged * (every - 1)
        if merged:
            df = self.store.read_folders(stored.folders[kept:], stored.schema).unionByName(df)
        folders = self._write(table, df)
        self.tables[table] = StoredTable(stored.folders[:kept] + folders, stored.schema, nth)
        return self.store.rows(folders, stored.schema)

    def add_by_owner(self, table: str, df: DataFrame, owner: str, order: str, ranges: list[int] | None = None) -> int:
        """Add rows to a table that is partitioned by ranges of ``owner``; return how many.

        ``order`` is a column that tells the rows of one owner apart, so that an
        owner with very many rows is written by several tasks. A new table is
        partitioned by ``ranges``, as ``owner_range`` has them.
        """
        if table in self.tables:
            ranges = self.tables[table].ranges
        ranged = df.withColumn(OWNER_RANGE, owner_range(owner, ranges)).repartitionByRange(OWNER_RANGE, owner, order)
        folders = self._write(table, ranged, OWNER_RANGE)
        rows = self.store.rows(folders, df.schema.jsonValue())
        self._add(table, folders, df.schema, rows, ranges)
        return rows

    def folders_of(self, table: str, owners: DataFrame, key: str) -> list[str]:
        """The folders of the partitions in which these owners lie."""
        stored = self.tables[table]
        return stored.in_ranges(r[0] for r in owners.select(owner_range(key, stored.ranges)).distinct().collect())

    def rewrite(self, table: str, owner: str, folders: list[str], change: Callable[[DataFrame], DataFrame]) -> int:
        """Replace the rows of some partitions, given by their folders, by ``change(rows)``, which deletes some; return how many.

        All other partitions stay where they are, and so do unpartitioned rows of which none is deleted.
        """
        stored, deleted = self.tables[table], 0
        for old, partition_by in ((folders, OWNER_RANGE), (stored.unpartitioned(), None)):
            before = self.store.rows(old, stored.schema)
            if not before:
                continue
            left = change(self.store.read_folders(old, stored.schema))
            if partition_by is None and left.count() == before:
                continue
            if partition_by:
                left = left.withColumn(OWNER_RANGE, owner_range(owner, stored.ranges))
            new = self._write(table, left, partition_by)
            gone = before - self.store.rows(new, stored.schema)
            self.tables[table] = self.tables[table].changed(old, new, -gone)
            deleted += gone
        return deleted

    def use_folder(self, table: str, folder: str, schema: StructType, rows: int | None = None) -> None:
        """Let ``table`` also hold the rows of an existing folder or file, which stays where it is."""
        self._add(table, [full_path(self.store.spark, folder)], schema, rows)

    def keep_as(self, name: str, table: str) -> None:
        """Store ``table``, as this change leaves it, as ``name`` too, which later changes of ``table`` leave alone.

        Both consist of the same folders, so nothing is copied.
        """
        self.tables[name] = self.tables[table]

    def forget(self, *tables: str) -> None:
        """From this change on, these tables are not stored."""
        for table in tables:
            self.tables.pop(table, None)

    def read(self, table: str) -> DataFrame:
        """A table as this change leaves it."""
        return self.store.read_folders(self.tables[table].folders, self.tables[table].schema)

    def count(self, table: str) -> int:
        """The number of rows of a table as this change leaves it."""
        return self.store.rows_of(self.tables[table])

    def commit(self, note: dict | None = None, clear: Iterable[str] = ()) -> None:
        """Make the whole change visible at once. Notes of the kinds in ``clear`` are forgotten."""
        notes = {kind: old for kind, old in self.store.state[2].items() if kind not in set(clear)}
        notes[self.kind] = {**self.note, **(note or {})}
        record = json.dumps({"tables": {t: asdict(s) for t, s in sorted(self.tables.items())}, "notes": notes}, default=str)
        write_small_file(self.store.spark, self.store.commits_path, self.record_name, record)
        self.store._state = self.version, dict(self.tables), json.loads(record)["notes"]
