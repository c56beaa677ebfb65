"""The corpus pipeline from documents to training sequences, on a small table with odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_handle_odd_rows(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    odd = spark.createDataFrame([(10**6 + i, text, None, None, None) for i, text in enumerate([None, "", " \n", "word " * 30_000, "Word " * 30_000])],
                                docs.schema)
    docs.union(odd).union(docs.limit(3)).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    rows, ids = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, scratch)
        rows.write.parquet(f"{scratch}/{name}")
        rows = spark.read.parquet(f"{scratch}/{name}")
        assert rows.columns == docs.columns
        ids.append({r["doc_id"] for r in rows.select("doc_id").distinct().collect()})
        assert stage(spark, rows.limit(0), scratch).count() == 0
    toxic = {r["doc_id"] for r in labels.where("toxic = 1").collect()}
    clean = {r["doc_id"] for r in labels.where("toxic = 0").join(docs, "doc_id").collect()}
    assert len(toxic & ids[0]) <= 0.1 * len(toxic) and len(clean - ids[0]) <= 0.05 * len(clean)
    assert ids[3] <= ids[2] <= ids[1] < ids[0]
    assert len({10**6, 10**6 + 1} & ids[1]) <= 1 and len({10**6 + 3, 10**6 + 4} & ids[1]) <= 1
    packed = corpus_pipeline.STAGES[-1][1](spark, rows, scratch).groupBy("sequence_id").agg(F.sum("length").alias("length"))
    assert packed.agg(F.max("length")).first()[0] <= 2048
