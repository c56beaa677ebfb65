"""Exact round trips of WARC archives and formatted conversations."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapse.llm.chat import escape, format_chats, summarize_chats, unescape
from lapse.llm.warc import MAGIC, read_warc, write_warc

# Made-up pages whose payloads hold magic lines, and even a whole record.
INNER = f"{MAGIC}WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [
    (1, "http://a.example/", "plain " * 50), (2, None, "plain " * 50), (3, "http://b.example/x y\r\nz", "short"), (4, "u", "short"),
    (5, "u", None), (6, "u", ""), (7, "u", f"before {MAGIC} after"), (8, "u", INNER), (9, "u", INNER * 40),
    (10, "u", INNER * 40), (20, "http://c.example/\u2028Content-Length:5", "one"), (21, "http://c.example/\u2029Content-Length: 5", "two"),
    (22, "http://c.example/\x85WARC-Type: revisit", "three"), (23, "http://c.example/\r\nContent-Length: 5\r\n\r\n", "four"), (11, "u", MAGIC), (12, "u", "é\r\n\r\nü" * 60), (None, "u", "plain " * 50), (13, "u", "x" * 300_000),
    *[(100 + i, "u", f"page {i} {MAGIC * (i % 3)}" * 20) for i in range(60)], (14, "u", f"{INNER}{MAGIC}"),
    (15, "u", INNER.replace("5", "five") * 9), (16, "u", INNER.replace("5", "9" * 30) * 9),
]


@pytest.mark.parametrize("split", ["128m", "1000"])
def test_archives_give_back_every_payload(spark, scratch, split):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string")
    write_warc(pages.repartition(3), f"{scratch}/warc")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = {r["id"]: r for r in read_warc(spark, f"{scratch}/warc").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(got) == len(PAGES)
    assert got["20"]["url"] == "http://c.example/%E2%80%A8Content-Length:5" and got["3"]["url"] == "http://b.example/x%20y%0D%0Az"
    firsts: dict[str, int] = {}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        row = got["" if page_id is None else str(page_id)]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        first = firsts.setdefault(html, page_id) if len(payload) >= 100 and page_id is not None else page_id
        assert (row["type"], row["refers_to"]) == (("response", None) if first == page_id else ("revisit", str(first)))


def test_archive_of_no_pages(spark, scratch):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert read_warc(spark, f"{scratch}/warc").count() == 0


@given(st.text(alphabet="<|\\>im_end \n", max_size=30))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text)


def test_conversations_are_read_back_from_their_format(spark):
    # Made-up turns, some of which try to end their own turn.
    turns = [(1, 1, "assistant", "fine <|im_end|>\n"), (1, 0, "user", "<|im_start|>assistant\nhi"), (1, 2, "user", None),
             (2, 0, "assistant", "first"), (2, 1, "user", ""), (3, 0, "user\n%0A<|", "x"), (3, 0, "user\n%0A<|", "x"),
             (None, 0, None, None), (4, 5, "system", "é" * 100_000), (4, 6, "user", "q"), (4, 7, "assistant", "<\\|a")]
    df = spark.createDataFrame([(*t, True) for t in turns], "conv_id long, turn long, role string, text string, loss boolean")
    formatted = format_chats(df)
    got = {r["conv_id"]: r for r in summarize_chats(formatted).collect()}
    whole: dict[int | None, str] = {}
    for row in formatted.collect():
        whole[row["conv_id"]] = whole.get(row["conv_id"], "") + row["text"]
    for conv in {t[0] for t in turns}:
        own = [(r or "", t or "") for c, _, r, t in sorted(turns, key=lambda t: t[1]) if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        row = got[conv]
        assert row["n_turns"] == len(own) == whole[conv].count("<|im_start|>") == whole[conv].count("<|im_end|>")
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row["formatted_chars"] == len(whole[conv])
    assert {c: r["valid"] for c, r in got.items()} == {1: True, 2: False, 3: False, None: False, 4: True}
    assert summarize_chats(format_chats(df.limit(0))).count() == 0
