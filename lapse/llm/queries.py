"""Each operator applied to its whole table in a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm import exact_dedup, mixing, near_vectors, packing, quality, simhash, toxicity, url_filter, warc
from lapse.llm.tables import read_corpus, stored
from lapse.session import work_dir

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MIX_REPEATS = 2
SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4
SEQUENCE_TOKENS = 2048
VECTOR_COSINE = 0.98
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def source_weight(place: int) -> float:
    """The weight of the source at this place in code-point order."""
    return SOURCE_WEIGHTS[place % len(SOURCE_WEIGHTS)]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that holds one and a half times the corpus."""
    mixed = mixing.mix_sources(read_corpus(spark, folder, "documents"), source_weight, MIX_VOLUME,
                               MIX_REPEATS, keep=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target",
                        mixing.taken_words(F.col("size"), F.col("copies"), F.col("cuts")).alias("taken"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and read every record back."""
    path = work_dir(spark, "warc")
    warc.write_warc(read_corpus(spark, folder, "pages"), path)
    return warc.read_warc(spark, path).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"), "url")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which one of its exact copies stays."""
    return exact_dedup.duplicate_report(read_corpus(spark, folder, "documents"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document's labels are kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """The classifier fitted on four fifths of the labels."""
    labels = read_corpus(spark, folder, "labels")
    return toxicity.fit_toxicity(docs, labels.where(~_held_out(5, 0)))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, folder))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the component it belongs to."""
    found = simhash.near_duplicates(read_corpus(spark, folder, "documents"), SHINGLE_WORDS, SIMHASH_DISTANCE)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, from a model fitted on three quarters of the labels."""
    stats = stored(quality.document_statistics(read_corpus(spark, folder, "documents")), "statistics")
    model = quality.fit_quality(stats, read_corpus(spark, folder, "labels").where(~_held_out(4, 2)))
    return quality.score_quality(stats, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    docs = read_corpus(spark, folder, "documents")
    pieces = packing.token_pieces(docs, packing.default_tokenizer(), SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS, docs.count())


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    model = url_filter.train_url_classifier(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(read_corpus(spark, folder, "pages"), URL_RULES, model)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding, how many of its label are near-duplicates, and which one stays."""
    found = near_vectors.near_vectors(read_corpus(spark, folder, "embeddings"), VECTOR_COSINE)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
