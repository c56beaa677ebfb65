"""Classifiers and fingerprints: held-out accuracy and agreement with exact similarities."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapse.llm import quality, toxicity
from lapse.llm.fingerprints import fingerprint, fingerprint_texts, likeness
from lapse.llm.queries import document_quality, toxic_documents
from lapse.llm.url_filter import judge_urls, labelled_urls, train_url_classifier


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("query, label", [(toxic_documents, "toxic"), (document_quality, "quality")])
def test_held_out_labels_are_predicted(spark, folder, query, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = query(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert len(rows) > 300
    assert np.mean([r["predicted"] == r[label] for r in rows]) > 0.98


def test_toxicity_scores_do_not_depend_on_the_batch():
    # Made-up insults; a very long text crosses the steps in which bytes are read.
    texts = ["you blockhead blockhead", "fine words here", "", "abc", "fine words " * 400_000 + "blockhead " * 90_000] * 3
    model = toxicity.fit([(b"you are a blockhead", 1), (b"blockhead indeed", 1), (b"you are kind", 0), (b"kind indeed", 0)])
    array = pa.array([t.encode() for t in texts], pa.large_binary())
    together, alone = model.score(array), [model.score(array.slice(i, 1))[0] for i in range(len(texts))]
    assert together == pytest.approx(alone)
    assert together[0] > 0.5 > together[1] and together[4] > together[1]
    assert model.score(array.slice(0, 0)).tolist() == []


def test_classifiers_without_labels_reject_nothing_and_promise_nothing(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, None, "x"), (None, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(None, 1, 1), (9, None, None)], "doc_id long, toxic int, quality int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scored) == 3 and all(r["score"] < 0.5 for r in scored)
    stats = quality.document_statistics(docs)
    assert [r["score"] for r in quality.score_quality(stats, quality.fit_quality(stats, labels)).collect()] == [0, 0, 0]
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit([])).count() == 0


def test_isotonic_fit_is_the_nearest_non_decreasing_one():
    fitted = quality.isotonic(np.array([1.0, 0.0, 2.0, 5.0, 3.0, 3.0]), np.array([1.0, 1.0, 1.0, 1.0, 1.0, 2.0]))
    assert fitted.tolist() == pytest.approx([0.5, 0.5, 2.0, 3.5, 3.5, 3.5])


def test_fingerprints_estimate_weighted_jaccard(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(400)]
    pairs = []
    for share in (0.0, 0.2, 0.5, 0.8, 1.0) * 12:
        a = list(rng.choice(words, 300))
        b = a[: int(300 * share)] + list(rng.choice(words, 300 - int(300 * share)))
        pairs.append((" ".join(a), " ".join(b)))
    df = fingerprint(spark.createDataFrame(pairs, "a string, b string").withColumn("n", F.monotonically_increasing_id()),
                     {"a": "fa", "b": "fb"})
    got = [r["s"] for r in df.orderBy("n").select(likeness(F.col("fa"), F.col("fb")).alias("s")).collect()]
    exact = []
    for a, b in pairs:
        x, y = Counter(a.split()), Counter(b.split())
        exact.append(sum((x & y).values()) / sum((x | y).values()))
    assert np.abs(np.array(got) - exact).max() < 0.3
    assert abs(np.mean(got) - np.mean(exact)) < 0.02


def test_equal_texts_have_equal_fingerprints_wherever_they_stand():
    texts = [b"", b"one", b"two words", b"a " * 50_000 + b" ".join(b"%d" % i for i in range(120_000)), b"\xc3\xa9 x"]
    together = fingerprint_texts(texts + texts)
    assert together[:5] == together[5:] == [fingerprint_texts([t])[0] for t in texts]
    assert len(set(together)) == 5 and fingerprint_texts([]) == []


def test_urls_follow_the_longest_rule_and_then_the_model(spark):
    # Made-up URLs and rules.
    rules = (("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow"))
    urls = {"http://A.Example.NET/en/1": "allow", "https://example.net/de/?q=/en/": "block", "http://badexample.net": "allow",
            "http://casino.org/fr/x": "allow", "http://casino.org/en/x": "block", "http://garden.org/en#net/": "allow",
            None: "allow", "no scheme.net/": "allow", "": "allow"}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge_urls(pages, rules, train_url_classifier(labelled_urls(spark))).orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == list(urls.values())
    assert (got[0]["host"], got[0]["path"], got[0]["rule"]) == ("a.example.net", "/en/1", "example.net/en/")
    assert [(r["host"], r["path"]) for r in got[6:]] == [("", "")] * 3


def test_unwanted_hosts_are_told_by_words_the_examples_do_not_hold_as_hosts(spark, folder):
    examples = labelled_urls(spark)
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    judged = judge_urls(pages, (), train_url_classifier(examples)).withColumn("name", F.regexp_extract("host", r"([^.]+)\.example\.", 1))
    known = {r["url"].split("://")[1].split("/")[0].removesuffix(".example").split(".")[-1] for r in examples.where("label = 1").collect()}
    names = judged.groupBy("name").agg(F.min("verdict"), F.max("verdict")).collect()
    unwanted = {r["name"] for r in names if "-" in r["name"]}
    assert unwanted and not unwanted & known
    assert all(set(r[1:]) == ({"block"} if r["name"] in unwanted else {"allow"}) for r in names)
