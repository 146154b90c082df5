"""Web archives: exact round trips, revisits, and one global order of all captures."""

import base64
import datetime as dt
import gzip
import hashlib
import io
import random

import pytest

from shipwx.llm import web_archives

#: Pages made up for the test: id, URL, HTML, time.
T0 = dt.datetime(2024, 5, 1)
PAGES = [
    (1, "http://www.a.example.com/x?q=1", "<p>one</p>", T0), (2, "https://a.example.com/x?q=1", "<p>two</p>\r\n\r\n", T0 - dt.timedelta(1)),
    (3, None, None, None), (4, "", "", T0), (5, "http://b.example:80/ü\r\nWARC-Type: x", "<p>one</p>", T0), (6, "http://[bad", "é日😀", T0),
    (7, "http://a.example.com", "long " * 700_000, T0), (None, "http://c.example/", "<p>one</p>", T0), (8, "http://c.example/", "own", T0), (8, "http://c.example/", "own", T0),
]


def expected(pages, least_bytes):
    first = {}
    for page_id, _, html, _ in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    for page_id, _, html, _ in pages:
        payload = (html or "").encode()
        whole = len(payload) < least_bytes or first.get(html or "") in (None, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, "response" if whole else "revisit", None if whole else first[html or ""]


@pytest.mark.parametrize("least_bytes", [0, 5, 11])
def test_archives_read_back_what_was_written(spark, least_bytes):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, captured_at timestamp_ntz, payload string")
    history = web_archives.archive_pages(pages.repartition(3), least_bytes).collect()
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in history]
    assert sorted(got, key=str) == sorted(expected(PAGES, least_bytes), key=str)
    times = {r["page_id"]: r["captured_at"] for r in history}
    assert times[2] == T0 - dt.timedelta(1) and times[3] == dt.datetime(1970, 1, 1)
    for r in history:
        if r["record_type"] == "response":
            with open(r["archive"].removeprefix("file:"), "rb") as f:
                f.seek(r["offset"])
                payload = gzip.decompress(f.read(r["length"])).split(b"\r\n\r\n", 2)[2].removesuffix(b"\r\n\r\n")
            assert len(payload) == r["payload_bytes"]
    empty = web_archives.archive_pages(pages.drop("captured_at").limit(0))
    assert empty.count() == 0


def test_runs_merge_into_one_order(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "BLOCK", 7)
    rnd = random.Random(3)
    # One URL has a third of all captures.
    rows = [(i, f"http://{'hot' if i % 3 else rnd.randint(0, 99)}.example/", str(i), T0 + dt.timedelta(hours=rnd.randint(0, 50))) for i in range(900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at timestamp_ntz").repartition(5)
    history = sorted(web_archives.archive_pages(pages).collect(), key=lambda r: (r["shard"], r["place"]))
    keys = [(r["url_key"], r["captured_at"], r["page_id"]) for r in history]
    assert keys == sorted((web_archives.url_key(u), t, i) for i, u, _, t in rows)
    sizes = [sum(r["shard"] == s for r in history) for s in {r["shard"] for r in history}]
    assert len(sizes) > 1 and max(sizes) < 450


def test_loser_tree_merges_any_number_of_sources():
    rnd = random.Random(4)
    for n in range(9):
        sources = [sorted((str(rnd.randint(0, 9)), T0, rnd.randint(0, 9)) for _ in range(rnd.randint(0, 12))) for _ in range(n)]
        assert list(web_archives.LoserTree(map(iter, sources))) == sorted(x for s in sources for x in s)


def test_broken_archives_are_noticed():
    whole = web_archives.record(1, "http://a.example/", T0, b"text", None, False)
    assert len(web_archives.index_entries(io.BytesIO(whole * 3), "a")) == 3
    with pytest.raises(ValueError):
        web_archives.index_entries(io.BytesIO(whole + whole[:-20]), "a")


def test_subdomains_sort_with_their_site():
    assert web_archives.url_key("https://user@WWW.News.Example.org:8080/A?b=c#d") == "org,example,news:8080)/A?b=c"
    assert web_archives.url_key("no url") == "no url"
