"""Plan shapes that matter at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from lapse.plans import archive, candidates, dormancy, sweep
from lapse.sources.archive import new_documents
from tests.conftest import sf


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_flagship_has_one_anti_join_and_pushed_filters(spark):
    text = plan_text(candidates.purge_candidates(spark, sf("0.01")))
    assert text.count("Join type: LeftAnti") == 1
    assert "Subquery" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "IsNull(clanid)" in text


@pytest.mark.parametrize("query", [candidates.purge_candidates, candidates.candidate_explain,
                                   dormancy.dormant_entities, sweep.sweep_quarantine,
                                   archive.extract_related_inventory, sweep.orphaned_child_rows])
def test_no_python_in_plans(spark, query):
    text = plan_text(query(spark, sf("0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_not_in_does_not_broadcast_the_key_set(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(candidates.exclude_referenced(spark, sf("0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastNestedLoopJoin" not in text
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text


def test_projection_reaches_the_scan(spark):
    text = plan_text(dormancy.users_by_tier(spark, sf("0.01")))
    assert "ReadSchema: struct<level:int,clanid:int>" in text


def test_archiving_moves_no_whole_documents(spark):
    documents = archive.rows_to_documents(spark, sf("0.01"))
    new, extracted = new_documents(documents, documents.limit(0))
    text = plan_text(new)
    assert extracted > 0 and "attrs" in text
    assert "hashpartitioning" not in text and "Sort" not in text
