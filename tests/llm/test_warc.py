import hashlib
import os
from collections import Counter

from quire.llm import warc

SCHEMA = "page_id long, url string, html string, payload string"


def test_pages_come_back_from_archives(table, spark, tmp_path):
    body = "<p>é</p>" * 300
    # A page that holds the signs by which records are found.
    odd = "WARC/1.1\r\n\r\n\x1f\x8b\x08" * 200
    rows = [(1, "http://a", body, "x"), (2, None, body, "x"), (-3, "u\nv", body, "x"), (4, "", "short", "x"), (5, "", "short", "x"),
            (6, "", None, "x"), (7, "", "", "x"), (8, "", odd, "x"), (None, "", body, "x"), (4, "", "short", "x")]
    rows += [(100 + i, f"http://{i}", os.urandom(2000).hex(), "x") for i in range(40)]
    files = warc.write_archives(table(rows, SCHEMA), str(tmp_path / "a"))
    pages = lambda split: Counter(tuple(r) for r in warc.read_archives(spark, files, split).select(
        warc.page_of("record_id").alias("id"), "record_type", warc.page_of("refers_to").alias("to"), "payload_bytes", "payload_digest").collect())
    expected = Counter()
    for i, _, html, _ in rows:
        data = (html or "").encode()
        copy = html == body and i not in (2, None)
        expected[i, "revisit" if copy else "response", 2 if copy else None, len(data), hashlib.sha1(data).hexdigest()] += 1
    assert pages(1 << 20) == expected
    assert pages(700) == expected  # ranges that begin and end inside records


def test_no_pages(table, spark, tmp_path):
    files = warc.write_archives(table([], SCHEMA), str(tmp_path / "none"))
    assert warc.read_archives(spark, files).collect() == []
