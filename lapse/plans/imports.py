"""Taking over an archive that earlier backups left in a document store, from its JSON export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from lapse.functions.documents import JSON_OPTIONS
from lapse.plans.site import Site, insert_documents

# How the store writes a time: an object with this one field.
DATE = "$date"


def parse_documents(lines: DataFrame, schema: StructType) -> DataFrame:
    """``value, document`` for each line; the document is NULL unless the line is one complete JSON object.

    Put into brackets, a line that is cut off or holds something else besides is no list of one object.
    """
    date = StructType([StructField(DATE, StringType())])
    stored = StructType([StructField(f.name, date if isinstance(f.dataType, TimestampNTZType) else f.dataType) for f in schema])
    found = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), f"array<{stored.simpleString().replace(DATE, f'`{DATE}`')}>", JSON_OPTIONS)

    def field(document: Column, f: StructField) -> Column:
        value = document[f.name]
        return F.to_timestamp_ntz(F.rtrim(value[DATE], F.lit("Z"))) if isinstance(f.dataType, TimestampNTZType) else value

    one = F.col("found")[0]
    whole = F.coalesce((F.size("found") == 1) & F.get(F.col("found"), F.lit(0))["_id"].isNotNull(), F.lit(False))
    return lines.select("value", found.alias("found")).select(
        "value", F.when(whole, F.struct(*[field(one, f).alias(f.name) for f in schema])).alias("document"))


def import_documents(site: Site, table: str, lines: DataFrame, schema: StructType) -> tuple[int, int]:
    """Add the documents in ``lines`` to the collection of ``table``; return how many lines were new and rejected.

    Documents whose ``_id`` is archived already are skipped. Rejected lines go unchanged to the stored
    table ``rejected_lines``, once each. Both happen in one change, and importing again adds nothing.
    """
    parsed = parse_documents(lines, schema)
    tx = site.store.begin("import")
    inserted = insert_documents(site, tx, table, parsed.where("document is not null").select("document.*")).inserted
    rejected = parsed.where("document is null").select(F.lit(table).alias("collection"), "value").distinct()
    if "rejected_lines" in tx.tables:
        rejected = rejected.join(tx.read("rejected_lines"), ["collection", "value"], "left_anti")
    count = tx.add("rejected_lines", rejected)
    tx.commit({"inserted": inserted, "rejected": count})
    return inserted, count
