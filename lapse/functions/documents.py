"""Turning table rows into archive documents.

A document is a row with the table's key renamed ``_id``; money columns become
the nearest double, as document stores keep numbers; NULL fields stay present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DOCUMENT_KEY = "_id"

# JSON export options: keep NULL fields and the microseconds of timestamps.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def decimals_to_double(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast every top-level decimal column (or the named ones) to double.

    The cast gives the double nearest to the decimal value; precision beyond
    about 15 significant digits is lost, as in the archive documents.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, DecimalType)]
    if columns is not None:
        names = [c for c in names if c in set(columns)]
    if not names:
        return df
    return df.select(*[
        F.col(f"`{f.name}`").cast("double").alias(f.name) if f.name in names
        else F.col(f"`{f.name}`") for f in df.schema.fields
    ])


def rename_key(df: DataFrame, key: str, to: str = DOCUMENT_KEY) -> DataFrame:
    """Rename ``key`` to ``to`` in place; a missing key column is an error."""
    if key not in df.columns:
        raise KeyError(f"key column {key!r} not in {df.columns}")
    if key != to and to in df.columns:
        raise KeyError(f"{to!r} is already a column of {df.columns}")
    return df.select(*[F.col(f"`{c}`").alias(to) if c == key else F.col(f"`{c}`")
                       for c in df.columns])


def rows_to_documents(df: DataFrame, key: str, money_as_double: bool = True) -> DataFrame:
    """Every column of the table, key renamed ``_id``, decimals as double."""
    docs = rename_key(df, key)
    return decimals_to_double(docs) if money_as_double else docs


def documents_to_rows(documents: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Archive documents back in the table's shape: ``_id`` renamed, money cast back.

    Money was stored as the nearest double; casting back to the table's
    decimal type recovers the exact value for amounts below about 10^13.
    """
    rows = documents.withColumnRenamed(DOCUMENT_KEY, key)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields])


def json_document(df: DataFrame) -> Column:
    """The whole row as JSON text, NULL fields kept, microsecond timestamps."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_OPTIONS)
