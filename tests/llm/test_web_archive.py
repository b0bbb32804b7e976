"""Web archives: records come back as written, and their index is in order."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

from ferryline.llm.web_archive import archive_pages, merge_runs, records, write_archives


def made_up_pages() -> list[tuple]:
    draw = random.Random(1)
    bodies = ["", "a", "b\r\n", "\r\n", "\r\n\r\n", "\r\r\n\r\n\n", "é\r\n\r", "x\r\n\r\nWARC/1.1\r\n\r\n\r\n"]
    pages = [(i, f"http://A{i % 3}.Example.org/p{i % 5}#f", draw.choice(bodies)) for i in range(120)]
    return [*pages, pages[0], (200, None, None), (7, "no scheme", "é"), (None, "https://x.org", "b\r\n"), (201, "http://long.org/", "<p>" * 200_000)]


def test_round_trip(spark):
    rows = made_up_pages()
    original: dict = {}
    for page, _, html in rows:
        if page is not None:
            original[html or ""] = min(original.get(html or "", page), page)
    expected = []
    for page, _, html in rows:
        data, first = (html or "").encode(), original[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page, len(data), digest, *(("response", None) if page == first else ("revisit", first))))
    index = archive_pages(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index), key=str) == sorted(expected, key=str)
    order = [(r.url_key, r.captured_at) for r in index]
    assert order == sorted(order)
    assert order[-1][0].startswith("org,x)")


def test_small_payloads_are_all_responses(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    assert {r.page_id: r.refers_to for r in archive_pages(pages, least_bytes=3).collect()} == {1: None, 2: None, 3: None, 4: 3}
    assert archive_pages(pages.limit(0)).count() == 0


def test_files_are_plain_warc(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "http://x.org/a", "<p>é</p>")], "page_id long, url string, html string"), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.gz")
    (record,) = records([gzip.decompress(file.read_bytes())])
    assert record[0]["WARC-Target-URI"] == "http://x.org/a" and record[1].endswith("<p>é</p>".encode())


def test_merge_runs():
    draw = random.Random(3)
    for k in range(9):
        runs = [sorted(draw.choices(range(30), k=draw.randint(0, 9))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_large_ids_and_many_blank_lines(spark):
    rows = [(2**62, "http://a.org", "\r\n\r\n" * 100_000), (2**62 + 1, "http://a.org", "x"), (-5, "http://a.org", "y")]
    found = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.payload_bytes) for r in found} == {(2**62, 400_000), (2**62 + 1, 1), (-5, 1)}
    assert all(len(r.captured_at) == 20 for r in found)
