"""Archives and URL rules on pages made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st

from recflow.llm.packages import read_directory, read_member
from recflow.llm.urls import Rule, Trie, judge_urls
from recflow.llm.warc import archive_round_trip

PAGES = "page_id long, url string, html string"


def test_archives_give_back_every_page(spark):
    rows = [(4, "http://a.b/é\r\nX: y", "<p>é</p>\r\n\r\nWARC/1.1"), (2, None, "same"), (1, "http://c", "same"), (3, "http://d", None),
            (6, "http://d", ""), (7, "x", "long " * 50_000), (None, "http://e", "same")]
    got = {(r.page_id, r.url): r for r in archive_round_trip(spark, spark.createDataFrame(rows, PAGES), with_payload=True).collect()}
    assert len(got) == len(rows) and (4, "http://a.b/é%0D%0AX:%20y") in got
    for page_id, first in ((2, 1), (None, 1), (6, 3), (1, None), (3, None), (7, None), (4, None)):
        found = next(r for (i, _), r in got.items() if i == page_id)
        payload = next(h or "" for i, _, h in rows if i == page_id).encode()
        assert (found.refers_to, found.record_type) == (first, "revisit" if first else "response")
        assert found.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found.payload_bytes == len(payload) and found.payload == (None if first else payload)


def test_small_payloads_and_no_pages(spark):
    rows = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], PAGES)
    got = {r.page_id: r.refers_to for r in archive_round_trip(spark, rows, revisit_from=3).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3}
    assert archive_round_trip(spark, rows.limit(0)).count() == 0


def test_zip64_directories_and_comments(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)   # small packages then need ZIP64 records
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        for k in range(4):
            package.writestr(f"é/{k}", f"text {k} " * 20, zipfile.ZIP_DEFLATED if k == 3 else zipfile.ZIP_STORED)
        package.comment = b"a comment with PK\x05\x06 in it"
    assert b"PK\x06\x07" in data.getvalue()

    class File(io.BytesIO):
        size = lambda self: len(self.getvalue())
        read_at = lambda self, n, at: self.getvalue()[at:at + n]

    file = File(data.getvalue())
    assert {m.name: read_member(file, m) for m in read_directory(file)} == {f"é/{k}": f"text {k} ".encode() * 20 for k in range(4)}


LABELS, PATHS = st.lists(st.sampled_from(["a", "b", "com"]), min_size=1, max_size=3), st.text("xy/", max_size=5).map(lambda p: "/" + p)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(LABELS, PATHS), max_size=8), LABELS, PATHS)
def test_trie_finds_the_longest_rule(rules, host, path):
    rules = [Rule("block" if len(p) % 2 else "allow", ".".join(h), p) for h, p in rules]
    host = ".".join(host)
    fitting = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    want = max(fitting, key=lambda r: (r.host.count("."), len(r.path)), default=None)
    assert Trie(rules).match(host, path) == want


def test_odd_urls(spark):
    urls = ["https://A.Net/x?y", "http://net", None, "", "net/", "x://y.net/://b.org/", "http://example.org/fr/#x", "http://é.org/FR/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(rows, [Rule("block", "net"), Rule("allow", "org", "/fr/")]).collect()}
    assert got == {0: ("a.net", "/x", "net/", "block"), 1: ("net", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("y.net", "/://b.org/", "net/", "block"),
                   6: ("example.org", "/fr/", "org/fr/", "allow"), 7: ("é.org", "/FR/", None, "allow")}
