"""Declared schemas of the player database and a schema-checked reader.

Every job starts by reading its tables with these schemas, so a file written
with other types fails the read instead of silently yielding NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT, INT, STRING = LongType(), IntegerType(), StringType()
TIMESTAMP, MONEY = TimestampNTZType(), DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Declared schemas of the tables of the player database.
GAME_SCHEMAS: dict[str, StructType] = {
    "users": _schema(("id", BIGINT), ("name", STRING), ("level", INT), ("clanid", INT),
                     ("registered", TIMESTAMP)),
    "userlogons": _schema(("userid", BIGINT), ("lastentertime", TIMESTAMP), ("client", STRING)),
    "usercash": _schema(("userid", BIGINT), ("balance", MONEY), ("updated", TIMESTAMP)),
    "inventory": _schema(("id", BIGINT), ("userid", BIGINT), ("item", STRING), ("price", MONEY),
                         ("acquired", TIMESTAMP), ("attrs", STRING)),
    "cashtransfer": _schema(("id", BIGINT), ("sourceuserid", BIGINT), ("destuserid", BIGINT),
                            ("amount", MONEY), ("sent", TIMESTAMP)),
    "paymentsystemslog": _schema(("id", BIGINT), ("userid", BIGINT), ("system", STRING),
                                 ("amount", MONEY), ("logged", TIMESTAMP), ("payload", STRING)),
    "nonstop24payments": _schema(("id", BIGINT), ("userid", BIGINT), ("amount", MONEY),
                                 ("paid", TIMESTAMP), ("terminal", STRING)),
    "log_cash_gold": _schema(("id", BIGINT), ("userid", BIGINT), ("delta", BIGINT),
                             ("reason", STRING), ("logged", TIMESTAMP)),
    "payments_app_store": _schema(("id", BIGINT), ("userid", BIGINT), ("product", STRING),
                                  ("amount", MONEY), ("purchased", TIMESTAMP), ("receipt", STRING)),
    "persists_auth_keys": _schema(("id", BIGINT), ("userid", BIGINT), ("authkey", STRING),
                                  ("exparedate", TIMESTAMP)),
    "iptable": _schema(("id", BIGINT), ("userid", BIGINT), ("ip", STRING), ("add_date", TIMESTAMP)),
    "archive_users": _schema(("_id", BIGINT), ("name", STRING), ("level", INT), ("clanid", INT),
                             ("registered", TIMESTAMP)),
    "log_cash_artcrystals": _schema(("id", BIGINT), ("userid", BIGINT), ("delta", BIGINT),
                                    ("reason", STRING), ("logged", TIMESTAMP)),
    **{gateway: _schema(("id", BIGINT), ("userid", BIGINT), ("amount", MONEY), ("paid", TIMESTAMP),
                        ("ref", STRING))
       for gateway in ("easypaypayments", "interkassapayments", "osmppayments")},
    "payments_myworld": _schema(("userid", BIGINT)),
    "payments_odkl": _schema(("userid", BIGINT)),
    "payments_play_market": _schema(("userid", BIGINT)),
}

# Tables of which only the declared columns are known and read; their files may hold others.
PARTLY_DECLARED = {"payments_myworld", "payments_odkl", "payments_play_market"}

# The time column of each log table, used when a job needs "rows visible at t".
EVENT_TIME = {
    "userlogons": "lastentertime",
    "cashtransfer": "sent",
    "paymentsystemslog": "logged",
    "nonstop24payments": "paid",
    "log_cash_gold": "logged",
    "payments_app_store": "purchased",
    "log_cash_artcrystals": "logged",
    "easypaypayments": "paid",
    "interkassapayments": "paid",
    "osmppayments": "paid",
}

# When a row came into the database, for tables whose new rows are taken in run by run.
ARRIVAL_TIME = {**EVENT_TIME, "users": "registered", "iptable": "add_date"}


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    """Tables are stored one per ``<root>/<name>.parquet`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _declared_part(found: StructType, declared: StructType) -> StructType:
    """The declared columns that ``found`` has, in declared order."""
    return StructType([found[name] for name in declared.names if name in found.names])


def check_schema(found: StructType, declared: StructType, what: str, partly: bool = False) -> None:
    if partly:
        found = _declared_part(found, declared)
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: stored columns {_shape(found)} differ from declared {_shape(declared)}")


def _matches(file: str, declared: StructType, partly: bool) -> bool:
    """Whether a file's own footer has the declared columns; False also when it can't be told."""
    try:
        store, path = pa.fs.FileSystem.from_uri(file)
        with store.open_input_file(path) as source:
            found = from_arrow_schema(pa.parquet.read_schema(source), prefer_timestamp_ntz=True)
    except (OSError, ValueError, TypeError, NotImplementedError):
        return False
    if partly:
        found = _declared_part(found, declared)
    return _shape(found) == _shape(declared)


def check_files(spark: SparkSession, files: list[str], declared: StructType,
                partly: bool = False) -> None:
    """Fail unless each file by itself has the declared columns and types.

    A column that only some files lack would read as NULLs. Tasks read the
    footers and return the files that seem to differ; Spark's own reader then
    decides on those. It also checks the files of a store that only it can open.
    With ``partly``, files may have other columns besides.
    """
    if len(files) > 1:
        def differing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = [f for f in batch.column(0).to_pylist() if not _matches(f, declared, partly)]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["file"])

        tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
        listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks)
        files = [row["file"] for row in listed.mapInArrow(differing, "file string").collect()]
    for file in files:
        check_schema(spark.read.parquet(file).schema, declared, file, partly)


# Files whose schema this process has already checked, per Spark application.
_VERIFIED: set[tuple[str, str]] = set()


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read one table with its declared schema, which every one of its files must have.

    A file checked once is not checked again by the same application.
    """
    declared = schema or GAME_SCHEMAS[name]
    path = table_path(root, name)
    table = spark.read.schema(declared).parquet(path)
    application = spark.sparkContext.applicationId
    unseen = [f for f in table.inputFiles() if (application, f) not in _VERIFIED]
    check_files(spark, unseen, declared, partly=schema is None and name in PARTLY_DECLARED)
    _VERIFIED.update((application, f) for f in unseen)
    return table


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel range scans.

    The reads split ``partition_column`` (an integer key) into equal ranges,
    so each executor pulls one slice instead of one connection pulling all.
    """
    return spark.read.jdbc(
        url=url,
        table=table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
