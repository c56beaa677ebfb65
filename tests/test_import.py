"""Documents from JSON lines: whole objects only, and each once."""

from __future__ import annotations

from datetime import datetime

from lapse.plans.imports import import_documents
from lapse.plans.site import new_site
from lapse.sources.tables import GAME_SCHEMAS


def test_only_whole_objects_are_imported_and_only_once(spark):
    # Made-up lines, some of them damaged.
    good = ['{"_id":1,"name":" é\\n\\u2028}{ ","level":null,"clanid":3,"registered":{"$date":"2026-01-31T08:15:00.123Z"}}', ' {"_id":2} ']
    bad = ['{"_id":3,"name":"x"', '{"_id":4}{"_id":5}', '{"_id":6},{"_id":7}', '{"_id":8} x', "[]", "9", "", '{"_id":"ten"}', '{"name":"no id"}', "null"]
    site = new_site(spark, "test-import")
    lines = spark.createDataFrame([(line,) for line in good + bad], "value string").repartition(3)
    assert import_documents(site, "users", lines, GAME_SCHEMAS["archive_users"]) == (2, len(bad))
    assert import_documents(site, "users", lines, GAME_SCHEMAS["archive_users"]) == (0, 0)
    rows = sorted(tuple(r) for r in site.store.read("users_documents").collect())
    assert rows == [(1, " é\n }{ ", None, 3, datetime(2026, 1, 31, 8, 15, 0, 123000)), (2, None, None, None, None)]
    assert sorted(r["value"] for r in site.store.read("rejected_lines").collect()) == sorted(bad)
