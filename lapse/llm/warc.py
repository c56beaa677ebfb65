"""WARC archives: writing pages with revisit records, and reading them back in splits.

The reader works on any part of a file at a time. It cuts the file at every
``WARC/1.1`` line, also at those inside payloads. Each cut is a candidate record
that names the offset where the next one must begin. Only candidates on the
chain from the start of the file are records. Candidates whose successor is simply
the next one form runs; runs are linked to each other by pointer jumping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lapse.llm.tables import stored
from lapse.operators.relational import checked_broadcast

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
# Shorter payloads are written whole even if they repeat.
REVISIT_BYTES = 100
# More revisits than this are joined by a shuffle.
BROADCAST_REVISITS = 500_000


def write_warc(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
               payload_column: str = "html") -> None:
    """Write one record for each row to new archive files in ``path``.

    Of rows with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    smallest id is a response, and the others are revisits that refer to it and
    leave the payload out. A NULL payload is empty. Payloads are not shuffled
    unless there are too many revisits to broadcast their ids.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("key"),
                        F.col(url_column).alias("url"), payload.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    digests = stored(rows.where(F.octet_length("payload") >= REVISIT_BYTES).select("key", "digest"),
                     "payload-digests")
    firsts = digests.groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies")) \
        .where("copies > 1 and first is not null").select("digest", "first")
    revisits, _ = checked_broadcast(digests.join(firsts, "digest").where("key <> first").select(
        F.col("key").alias("again"), F.unhex("digest").alias("same"),
        F.col("first").cast("string").alias("first")).distinct(), BROADCAST_REVISITS)
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                     F.octet_length("payload").cast("string"), F.lit(BREAK))
    repeated = F.col("first").isNotNull()
    block = F.concat(block, F.when(repeated, "").otherwise(F.col("payload").cast("string")))
    head = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(repeated, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce("id", F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), _plain_url(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">")),
        F.when(repeated, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    rows.join(revisits, (rows["key"] == revisits["again"]) & (F.unhex(rows["digest"]) == revisits["same"]), "left").withColumn("block", block) \
        .select(F.concat(F.lit(MAGIC), head, F.lit(BREAK), F.col("block")).alias("value")) \
        .write.option("lineSep", BREAK).text(path)


def _plain_url(url: Column) -> Column:
    """A URL with everything but printable ASCII percent-encoded, so that it stays on its header line."""
    printable = r"^[\x21-\x7E]*\z"
    encoded = F.transform(F.regexp_extract_all(url, F.lit("(?s)."), F.lit(0)), lambda c: F.when(c.rlike(printable), c)
                          .otherwise(F.regexp_replace(F.url_encode(c), r"\+", "%20")))
    return F.when(url.rlike(printable), url).otherwise(F.array_join(encoded, ""))


def _header(head: Column, name: str) -> Column:
    """A header's value, NULL if it is missing. Only a carriage return and line feed end a line."""
    value = F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r]*)", 1)
    return F.when(value != "", value)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """``file, block, nth, value``: what stands between two magic lines, in file order."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"), "value")


def _placed(chunks: DataFrame) -> DataFrame:
    """Adds the offset of each chunk's magic line, from the lengths of those before it."""
    before = Window.partitionBy("file").orderBy("block", "nth")
    end = F.sum(F.col("size") + len(MAGIC)).over(before.rowsBetween(Window.unboundedPreceding, 0))
    return chunks.withColumn("offset", end - F.col("size") - 2 * len(MAGIC)).where("offset >= 0")


def _record(value: Column) -> Column:
    """What a record says, from its text after the magic line."""
    head, http = F.substring_index(value, BREAK, 1), F.substring_index(value, BREAK, 2)
    length = _header(head, "Content-Length").try_cast("long")
    body = F.octet_length(http) + len(BREAK)
    payload = F.substring(value.cast("binary"), (body + 1).cast("int"),
                          (F.octet_length(head) + len(BREAK) + length - body).cast("int"))
    http = F.substring_index(http, BREAK, -1)
    return F.struct(
        F.regexp_extract(_header(head, "WARC-Record-ID"), "<urn:page:(.*)>", 1).alias("id"),
        _header(head, "WARC-Target-URI").alias("url"), _header(head, "WARC-Type").alias("type"),
        F.regexp_extract(_header(head, "WARC-Refers-To"), "<urn:page:(.*)>", 1).alias("refers_to"),
        F.regexp_replace(_header(head, "WARC-Payload-Digest"), "^sha256:", "").alias("stated_digest"),
        _header(http, "Content-Length").try_cast("long").alias("stated_bytes"),
        F.octet_length(payload).cast("long").alias("bytes"), F.sha2(payload, 256).alias("digest"))


def _reachable(records: DataFrame) -> DataFrame:
    """The candidates ``file, offset, next`` on the chain from the start of each file."""
    order = Window.partitionBy("file").orderBy("offset")
    runs = records.withColumn("breaks", (F.coalesce(F.lag("next").over(order), F.lit(-1)) != F.col("offset")).cast("int")) \
        .withColumn("run", F.sum("breaks").over(order))
    if runs.where("run > 1").isEmpty():
        return records.where("next is not null")
    runs = stored(runs.drop("breaks"), "record-runs")
    ends = runs.groupBy("file", "run").agg(F.max_by("next", "offset").alias("next"))
    entries = runs.select("file", F.col("offset").alias("next"), F.col("run").alias("to"))
    jumps = stored(ends.join(entries, ["file", "next"]).select("file", "run", "to", F.col("next").alias("entry")), "jumps")
    reached = runs.where("offset = 0").select("file", "run", F.col("offset").alias("entry"))
    count = 0
    while True:
        onward = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = stored(reached.union(onward).distinct(), "reached")
        last, count = count, reached.count()
        if count == last:
            break
        further = jumps.select("file", F.col("to").alias("run"), F.col("to").alias("via"), F.col("run").alias("from"))
        jumps = stored(further.join(jumps, ["file", "run"]).select("file", F.col("from").alias("run"), "to", "entry"), "jumps")
    return runs.join(reached, ["file", "run"]).where("offset >= entry and next is not null").drop("run", "entry")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``id, url, type, refers_to, payload_bytes, payload_digest`` of each record in the archives.

    Size and digest are those of the payload as read; for a revisit, which has
    none, those that its headers state for the full payload.
    """
    value = F.col("value")
    size = F.octet_length("value").cast("long")
    chunks = _chunks(spark, path).select("file", "block", "nth", size.alias("size"), _record(value).alias("record"), (
        F.octet_length(F.substring_index(value, BREAK, 1)) + len(BREAK)
        + _header(F.substring_index(value, BREAK, 1), "Content-Length").try_cast("long") + len(BREAK)).alias("length"))
    candidates = stored(_placed(chunks).withColumn("next", F.col("offset") + len(MAGIC) + F.col("length")), "candidates")
    found = _reachable(candidates)
    whole = found.where("length = size").select("record")
    spread = found.where("length > size").select("file", "offset", "next")
    if not spread.isEmpty():
        whole = whole.union(_spread_records(spark, path, candidates, spread))
    r = F.col("record")
    revisit = r["type"] == "revisit"
    return whole.select(
        r["id"].alias("id"), r["url"].alias("url"), r["type"].alias("type"),
        F.when(revisit, r["refers_to"]).alias("refers_to"),
        F.when(revisit, r["stated_bytes"]).otherwise(r["bytes"]).alias("payload_bytes"),
        F.when(revisit, r["stated_digest"]).otherwise(r["digest"]).alias("payload_digest"))


def _spread_records(spark: SparkSession, path: str, candidates: DataFrame, spread: DataFrame) -> DataFrame:
    """Records whose payload holds magic lines, put together from their chunks."""
    order = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    heads = spread.select("file", "offset", F.struct("offset", "next").alias("head"))
    owned = candidates.select("file", "offset").join(heads, ["file", "offset"], "left") \
        .withColumn("owner", F.last("head", ignorenulls=True).over(order)) \
        .where("offset < owner.next").select("file", "offset", F.col("owner.offset").alias("owner"))
    chunks = _chunks(spark, path).withColumn("size", F.octet_length("value").cast("long"))
    chunks = _placed(chunks.join(spread.select("file").distinct(), "file", "left_semi"))
    parts = F.array_sort(F.collect_list(F.struct("offset", "value")))
    return chunks.join(owned, ["file", "offset"]).groupBy("file", "owner").agg(parts.alias("parts")) \
        .select(F.array_join(F.col("parts.value"), MAGIC).alias("value")).select(_record(F.col("value")).alias("record"))
