"""From raw documents to training sequences, one stage after the other.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is stored
as Parquet and read again as the next stage's documents. All but the last return
the columns of the documents table. Every stage takes an empty table and gives one;
a NULL text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm import exact_dedup, mixing, packing, simhash, toxicity
from lapse.llm.queries import (MIX_REPEATS, MIX_VOLUME, SEQUENCE_TOKENS, SHINGLE_WORDS, SIMHASH_DISTANCE,
                               source_weight, toxicity_model)
from lapse.llm.tables import free_name, read_corpus, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject. Empty texts are kept."""
    score = free_name(docs, "toxicity")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, folder), score)
    return scored.where(F.col(score) < 0.5).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text: that with the largest id. Of all empty texts, one stays."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, SIMHASH_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents and passages that the mix takes, repeated ones as often as taken.

    Documents without words have nothing to give and drop out.
    """
    mixed = mixing.mixed_texts(mixing.mix_sources(docs, source_weight, MIX_VOLUME, MIX_REPEATS))
    if "n_chars" in mixed.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: token ids, and the documents they come from. Every text ends with an end mark."""
    pieces = packing.token_pieces(docs, packing.default_tokenizer(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS, docs.count())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
