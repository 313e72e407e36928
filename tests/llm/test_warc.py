"""Archives written and read back in small ranges. All pages are made up."""

import gzip
import random
from base64 import b32encode
from hashlib import sha1

import pytest

from quayside.llm.warc import MAGIC, read_archive, write_archive

SCHEMA = "page_id bigint, url string, html string, digest string"


@pytest.mark.parametrize("split_bytes", [100, 5000, 1 << 25])
def test_round_trip(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    texts = ["", None, "same", "same", "same", "é\r\n\r\nWARC/1.1\r\n", "x" * 400000]
    texts += ["".join(chr(rng.randrange(0x20, 0x2FF)) for _ in range(rng.randrange(3000))) for _ in range(60)]
    pages = [(i, f"http://a.example/{i}\n ü", t, "x") for i, t in enumerate(texts)] + [(None, None, "same", None), (4, None, "same", "x")]
    write_archive(spark.createDataFrame(pages, SCHEMA).repartition(3), str(tmp_path / "out"), least_bytes=1)
    got = sorted(((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload))
                  for r in read_archive(spark, str(tmp_path / "out"), split_bytes).collect()), key=repr)
    expected = []
    for page_id, _, html, _ in pages:
        data = (html or "").encode()
        revisit = html == "same" and page_id in (2, 3)
        expected.append((f"urn:page:{'' if page_id is None else page_id}", "revisit" if revisit else "response",
                         "urn:page:4" if revisit else None, len(data), b32encode(sha1(data).digest()).decode(), None if revisit else data))
    assert got == sorted(expected, key=repr)


def test_false_starts_and_damage_are_passed_over(spark, tmp_path):
    write_archive(spark.createDataFrame([(1, None, "a", ""), (2, None, "b", "")], SCHEMA).coalesce(1), str(tmp_path / "out"))
    whole = next((tmp_path / "out").glob("part-*")).read_bytes()
    assert gzip.decompress(whole).count(b"WARC/1.1") == 2
    (tmp_path / "other").mkdir()
    junk = MAGIC + b"no member" + gzip.compress(b"other content")
    (tmp_path / "other" / "x.warc.gz").write_bytes(junk + whole[:150] + junk + whole + whole[:40])
    got = read_archive(spark, str(tmp_path / "other"), 64).collect()
    assert sorted(bytes(r.payload) for r in got) == [b"a", b"b"]


def test_records_without_http(spark, tmp_path):
    def member(kind, block, *fields, length=None):
        head = [b"WARC/1.0", b"WARC-Type: " + kind, b"WARC-Record-ID: <urn:x:" + kind + b">", *fields, b"Content-Length: %d" % len(block)]
        return gzip.compress(b"\r\n".join(head[:-1] if length == 0 else head) + b"\r\n\r\n" + block + b"\r\n\r\n")

    (tmp_path / "mixed").mkdir()
    (tmp_path / "mixed" / "x.warc.gz").write_bytes(
        member(b"warcinfo", b"software: made up\r\n", b"Content-Type: application/warc-fields")
        + member(b"conversion", b"one\r\n\r\ntwo", b"Content-Type: text/plain", b"WARC-Target-URI: http://a.example/\xff")
        + member(b"metadata", b"no length", length=0)
        + member(b"request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", b"Content-Type: application/http; msgtype=request"))
    got = {r.record_type: bytes(r.payload) for r in read_archive(spark, str(tmp_path / "mixed"), 100).collect()}
    assert got == {"warcinfo": b"software: made up\r\n", "conversion": b"one\r\n\r\ntwo", "request": b""}


def test_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "out"))
    assert read_archive(spark, str(tmp_path / "out")).count() == 0
