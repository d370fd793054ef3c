"""Archives: an exact round trip of every record, and the choice of revisits."""

import hashlib
import random

from eventfeed.llm.warc import open_archive, read_archives, read_records, write_archives


def made_up_pages():
    """Random pages with copies, odd addresses and odd payloads (made up for the test)."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=5)) for _ in range(80)]
    payloads = [None, b"", b"short", b"short", bytes(range(256)) * 500, b"WARC/1.1\r\n\r\n" * 20]
    payloads += [f"<html><p>{' '.join(rng.choices(words, k=rng.randint(10, 80)))}</p></html>".encode() for _ in range(120)]
    payloads += payloads[4:40] * 2
    rng.shuffle(payloads)
    urls = [None, "", "http://a.example/ü b\r\nX: 1", "https://b.example/?q=%20#x"]
    return [(i - 3, urls[i % 4], p) for i, p in enumerate(payloads)]


def test_round_trip(spark, scratch):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary").repartition(3)
    archives = write_archives(pages, f"{scratch}/archives", samples=60)
    first = {}
    for page_id, _, payload in sorted(rows, key=lambda r: r[0]):
        first.setdefault(payload or b"", page_id)
    want = {}
    for page_id, _, payload in rows:
        payload = payload or b""
        source = first[payload] if len(payload) >= 100 and first[payload] != page_id else None
        want[page_id] = ("response" if source is None else "revisit", len(payload), hashlib.sha256(payload).hexdigest(), source)
    assert {r[0]: tuple(r[1:]) for r in read_archives(archives).collect()} == want
    stored = [block.partition(b"\r\n\r\n")[2] for a in archives.collect()
              for fields, block in read_records(open_archive(a.path)) if fields[b"warc-type"] == b"response"]
    assert sorted(stored) == sorted((p or b"") for i, _, p in rows if want[i][0] == "response")


def test_few_pages_and_none(spark, scratch):
    pages = spark.createDataFrame([(1, "u", b"x" * 200), (1, "u", b"x" * 200)], "page_id long, url string, payload binary")
    found = read_archives(write_archives(pages, f"{scratch}/few")).collect()
    assert [(r.page_id, r.record_type) for r in found] == [(1, "response")] * 2
    assert read_archives(write_archives(pages.limit(0), f"{scratch}/none")).count() == 0
