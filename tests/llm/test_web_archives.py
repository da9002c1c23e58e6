import gzip

import pytest
from pyspark.sql import functions as F

from riverbed.llm import web_archives

# Archives made up for these tests.
V1_FIELDS = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n\n"
V1 = b"filedesc://old.arc 0.0.0.0 19961104142103 text/plain %d\n" % len(V1_FIELDS) + V1_FIELDS + b"\n"
V2_FIELDS = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
V2 = b"filedesc://new.arc 0.0.0.0 20010101000000 text/plain %d\n" % len(V2_FIELDS) + V2_FIELDS + b"\n"


def capture(header: bytes, content: bytes) -> bytes:
    return header + b" %d\n" % len(content) + content + b"\n"


def http(payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + payload


@pytest.fixture
def folder(tmp_path):
    old = [V1, capture(b"http://a.example/with space 10.0.0.1 19961104142103 text/html", http(b"same")),
           capture(b"dns:a.example 0.0.0.0 1996 text/dns", b"a.example. 10.0.0.1"),
           capture(b"http://a.example/raw 10.0.0.1 199611 text/html", b"no header\r\n\r\n\xff\x00")]
    new = [V2, capture(b"http://b.example/ 10.0.0.2 20010101000001 text/html 200 - - 0 new.arc", http(b"same")),
           b"a line that is no header\n", capture(b"http://b.example/2 10.0.0.2 20010101000002 text/html 200 - - 9 new.arc", http(b""))]
    # One archive as a single compressed stream, the other with a stream for each record.
    (tmp_path / "old.arc.gz").write_bytes(gzip.compress(b"".join(old)))
    (tmp_path / "new.arc.gz").write_bytes(b"".join(map(gzip.compress, new)))
    return tmp_path


def test_reads_both_versions(spark, folder):
    got = {r["uri"]: r for r in web_archives.read_arc(spark, f"{folder}/*.arc.gz").collect()}
    assert got["http://a.example/with space"]["date"] == "1996-11-04T14:21:03Z"
    assert (got["http://b.example/"]["ip"], got["http://b.example/"]["content"]) == ("10.0.0.2", http(b"same"))
    assert (got["dns:a.example"]["record_type"], got["dns:a.example"]["date"], got["dns:a.example"]["ip"]) == ("resource", "1996-01-01T00:00:00Z", None)
    assert got["http://a.example/raw"]["content"] == b"no header\r\n\r\n\xff\x00"
    assert got["new.arc.gz"]["content"] == b"a line that is no header"
    assert sorted(r["record_type"] for r in got.values()) == ["metadata", "resource", "resource", "response", "response", "response", "warcinfo", "warcinfo"]


def test_converts_and_reads_back(spark, folder):
    web_archives.convert_archives(spark, f"{folder}/*.arc.gz", f"{folder}/warc")
    before = {r["record_id"]: r for r in web_archives.read_arc(spark, f"{folder}/*.arc.gz").collect()}
    after = {r["record_id"]: r for r in web_archives.read_warc(spark, f"{folder}/warc").collect()}
    assert before.keys() == after.keys()
    revisit = [r for r in after.values() if r["record_type"] == "revisit"]
    assert [(r["uri"], after[r["refers_to"]]["uri"]) for r in revisit] == [("http://b.example/", "http://a.example/with space")]
    for key, row in after.items():
        same = ("uri", "date", "ip", "payload_digest", "head")
        assert [row[c] for c in same if c != "uri" or row["record_type"] != "warcinfo"] == [
            before[key][c] for c in same if c != "uri" or row["record_type"] != "warcinfo"]
        assert row["content"] == (http(b"") if row in revisit else before[key]["content"])


def test_small_payloads_are_stored_again(spark, folder):
    captures = web_archives.read_arc(spark, f"{folder}/*.arc.gz", contents=False)
    assert web_archives.revisits(captures, F.col("date"), min_bytes=5).isEmpty()
    assert web_archives.revisits(captures, F.col("date"), min_bytes=4).count() == 1


def test_odd_archives(spark, tmp_path):
    (tmp_path / "empty.arc.gz").write_bytes(gzip.compress(b""))
    assert web_archives.read_arc(spark, f"{tmp_path}/empty.arc.gz").isEmpty()
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(b"no archive"))
    with pytest.raises(Exception, match="a WARC record must begin"):
        web_archives.read_warc(spark, f"{tmp_path}/bad.warc.gz").collect()


def test_large_records_come_in_parts():
    parts = [b"ab\ncd", b"", b"e" * 10, b"\n\nlast"]
    stream = web_archives.ByteStream(iter(parts))
    assert [stream.line(), stream.take(7), stream.line(), stream.header(), stream.header()] == [b"ab", b"cdeeeee", b"eeeee", b"last", None]
