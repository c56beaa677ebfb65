"""Where a retention deployment keeps its state and its archive."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lapse.functions.documents import rows_to_documents
from lapse.plans.common import Tables
from lapse.policy import GAME_GUARDS, LEGACY_GUARDS, GuardColumn
from lapse.session import work_dir
from lapse.sources.archive import InsertCounts, new_documents
from lapse.sources.paths import path_exists
from lapse.sources.state import StateStore, Transaction
from lapse.sources.tables import table_path


# Ledgers whose old entries may be folded into opening balances.
LEDGERS = ("log_cash_gold", "log_cash_artcrystals")


@dataclass
class Site:
    """The stored tables, purge queue and archive collections of one deployment."""

    spark: SparkSession
    root: str
    store: StateStore = field(init=False)
    # The version up to which all queued users' rows were archived, and the live tables that this was checked for.
    _covered: tuple[int, list[DataFrame]] = field(init=False, default=(-1, []))

    def __post_init__(self) -> None:
        self.store = StateStore(self.spark, f"{self.root}/state")

    def set_covered(self, live: list[DataFrame]) -> None:
        """Note that all queued users' rows, also those in the ``live`` tables, are archived."""
        self._covered = self.store.version, live

    def stay_covered(self, version: int) -> None:
        """Note that what was stored after ``version`` left no queued user's row without a document."""
        if self._covered[0] == version:
            self._covered = self.store.version, self._covered[1]

    def is_covered(self, live: list[DataFrame]) -> bool:
        """Whether nothing was stored since ``set_covered``, and the live tables are the same."""
        version, checked = self._covered
        return version == self.store.version and len(live) == len(checked) and all(a is b for a, b in zip(live, checked))

    def collection(self, tables: Mapping[str, DataFrame], table: str, key: str) -> DataFrame:
        """All documents of the collection that ``table`` is archived to; none before the first backup."""
        if self.store.has(collection_name(table)):
            return self.store.read(collection_name(table))
        return self.spark.createDataFrame([], rows_to_documents(tables[table], key).schema)


def collection_name(table: str) -> str:
    return f"{table}_documents"


def insert_documents(site: Site, tx: Transaction, table: str, documents: DataFrame) -> InsertCounts:
    """Add the documents whose ``_id`` the collection of ``table`` lacks, as part of ``tx``."""
    name = collection_name(table)
    collection = tx.read(name) if name in tx.tables else site.spark.createDataFrame([], documents.schema)
    new, extracted = new_documents(documents, collection)
    return InsertCounts(extracted, tx.add(name, new))


def openings_name(ledger: str) -> str:
    return f"{ledger}_openings"


def with_openings(tables: Mapping[str, DataFrame], site: Site) -> dict[str, DataFrame]:
    """The ledgers that this site has folded, each opening balance a row that names its player."""
    return {ledger: tables[ledger].unionByName(site.store.read(openings_name(ledger)).select("userid"), allowMissingColumns=True)
            for ledger in LEDGERS if site.store.has(openings_name(ledger))}


def new_site(spark: SparkSession, label: str, root: str | None = None) -> Site:
    """A site in a new folder (by default under the session's checkpoint root)."""
    return Site(spark, root or work_dir(spark, label))


def site_guards(tables: Tables, site: Site) -> tuple[GuardColumn, ...]:
    """All guard columns that protect the users of this site.

    A legacy table counts when the database holds it, or when an earlier queue
    of the site was built with it. If such a table is missing later, reading it
    fails, instead of leaving its users without protection.
    """
    used = site.store.note("queue").get("guards", [])
    return GAME_GUARDS + tuple(
        guard for guard in LEGACY_GUARDS
        if guard.name in used or path_exists(tables.spark, table_path(tables.root, guard.table)))


def adopt_archive(site: Site, tables: Tables, table: str = "users",
                  source: str = "archive_users") -> None:
    """Start ``table``'s collection from an existing archive, which is read where it lies.

    The archive's files are checked once, and must stay in place from then on.
    """
    documents = tables[source]
    tx = site.store.begin("adopt")
    tx.use_folder(collection_name(table), table_path(tables.root, source), documents.schema)
    tx.commit()
