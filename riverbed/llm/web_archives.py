"""Conversion of legacy ARC web archives to WARC.

An ARC archive begins with a record that names its version and the fields of the header
line before every capture; the last field is the length of what follows. Each capture
becomes a WARC record with an identifier, a timestamp, a type and a digest made from it.
Captures whose payload was archived before become revisit records without the payload.

Archives are read as compressed text split at empty lines, so a task holds one record at a
time and archives may have any size.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.storage import join_groups, stored
from riverbed.workspace import fresh_dir

#: Ends the header and the content of a WARC record, and the header of an HTTP response.
GAP = b"\r\n\r\n"
FIELDS = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Content that one Arrow batch carries.
BATCH_BYTES = 4 << 20

RECORD = {"record_id": "string", "record_type": "string", "uri": "string", "date": "string", "ip": "string",
          "content_type": "string", "refers_to": "string", "payload_digest": "string", "payload_bytes": "long",
          "head": "string"}


class Record(NamedTuple):
    """``head`` is the HTTP header of the content; what follows is the payload."""

    record_id: str
    record_type: str
    uri: str
    date: str
    ip: str | None
    content_type: str
    refers_to: str | None
    payload_digest: str
    payload_bytes: int
    head: str | None
    content: bytes


class ByteStream:
    """The bytes of an archive, which come in parts."""

    def __init__(self, parts: Iterator[bytes]):
        self.parts, self.held = parts, b""

    def more(self) -> bool:
        part = next(self.parts, None)
        self.held += part or b""
        return part is not None

    def take(self, size: int) -> bytes:
        parts, have = [self.held], len(self.held)
        while have < size and (part := next(self.parts, None)) is not None:
            parts.append(part)
            have += len(part)
        whole = b"".join(parts)
        self.held = whole[size:]
        return whole[:size]

    def line(self) -> bytes | None:
        """The next line without its end; None after the last."""
        while b"\n" not in self.held:
            if not self.more():
                line, self.held = self.held, b""
                return line or None
        line, self.held = self.held.split(b"\n", 1)
        return line.rstrip(b"\r")

    def header(self) -> bytes | None:
        """The next line that isn't empty."""
        while (line := self.line()) is not None:
            if line:
                return line
        return None


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_parts(content: bytes) -> tuple[str | None, bytes]:
    """HTTP header and payload; content of another kind is all payload."""
    if not content.startswith(b"HTTP/"):
        return None, content
    head, _, payload = content.partition(GAP)
    return head.decode("latin-1"), payload


def warc_date(stamp: str, otherwise: str) -> str:
    """``YYYYMMDDhhmmss`` as a WARC date; a shorter stamp means the first moment it covers."""
    if not (stamp.isdigit() and 4 <= len(stamp) <= 14):
        return otherwise
    s = stamp + "00000101000000"[len(stamp):]
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:14]}Z"


def arc_records(archive: str, stream: ByteStream) -> Iterator[Record]:
    """The captures of one ARC archive, the description of the archive included.

    A header line that doesn't fit the archive's version ends up, with all lines up to the
    next that does, in a record of type ``metadata``, so that no byte is lost.
    """
    fields, began, lost, number = FIELDS, "1996-01-01T00:00:00Z", [], 0

    def record(kind: str, uri: str, date: str, ip: str | None, content_type: str, content: bytes) -> Record:
        nonlocal number
        number += 1
        head, payload = http_parts(content) if kind == "response" else (None, content)
        return Record(f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}", kind, uri, date, ip,
                      content_type, None, digest(payload), len(payload), head, content)

    while (line := stream.header()) is not None:
        values = dict(zip(fields, line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)))
        described = line.startswith(b"filedesc:")
        if described:
            values = dict(zip(FIELDS, line.decode("utf-8", "replace").rsplit(" ", len(FIELDS) - 1)))
        size = values.get("Archive-length", "")
        if not size.isdigit():
            lost.append(line)
            continue
        if lost:
            yield record("metadata", archive, began, None, "application/octet-stream", b"\n".join(lost))
            lost = []
        content = stream.take(int(size))
        if described:
            began = warc_date(values["Archive-date"], began)
            named = content.decode("utf-8", "replace").split("\n")
            fields = named[1].split() if len(named) > 1 and "Archive-length" in named[1] else FIELDS
            yield record("warcinfo", values["URL"], began, None, "text/plain", content)
            continue
        is_http = content.startswith(b"HTTP/")
        ip = values["IP-address"]
        yield record("response" if is_http else "resource", values["URL"], warc_date(values["Archive-date"], began),
                     None if ip in ("", "0.0.0.0") else ip,
                     "application/http; msgtype=response" if is_http else values["Content-type"], content)
    if lost:
        yield record("metadata", archive, began, None, "application/octet-stream", b"\n".join(lost))


def warc_records(archive: str, stream: ByteStream) -> Iterator[Record]:
    """The records of one WARC archive. Digests and sizes are those of the content found, but for revisits."""
    while (line := stream.header()) is not None:
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{archive}: a WARC record must begin where another ends, not with {line[:60]!r}")
        fields = {}
        while line := stream.line():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        content, kind = stream.take(int(fields["content-length"])), fields["warc-type"]
        is_http = fields.get("content-type", "").startswith("application/http")
        head, payload = http_parts(content) if is_http else (None, content)
        own = kind != "revisit"
        yield Record(fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri", ""), fields["warc-date"],
                     fields.get("warc-ip-address"), fields.get("content-type", ""),
                     fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                     digest(payload) if own else fields["warc-payload-digest"].partition(":")[2],
                     len(payload) if own else None, head, content)


def parser(read, contents: bool):
    """Rows of ``RECORD`` from the text rows of archives, with the ``content`` if asked for."""
    names = [*RECORD, "content"][:len(RECORD) + contents]
    kinds = [pa.int64() if RECORD.get(n) == "long" else pa.binary() if n == "content" else pa.string() for n in names]

    def rows(records: list[Record]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(values), kind) for values, kind in zip(zip(*records), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows of an archive come one after the other; the next archive's first row ends it.
        parts = (tuple(x.as_py() for x in row) for b in batches for row in zip(*b.columns))
        ahead = next(parts, None)

        def own(archive: str) -> Iterator[bytes]:
            nonlocal ahead
            while ahead is not None and ahead[0] == archive:
                if ahead[1]:
                    raise ValueError(f"{archive}: archives must be compressed with gzip, as others are read in pieces")
                part, ahead = ahead[2] + GAP, next(parts, None)
                yield part

        held, size = [], 0
        while ahead is not None:
            archive = ahead[0]
            for record in read(archive.rsplit("/", 1)[-1], ByteStream(own(archive))):
                held.append(record)
                size += len(record.content)
                if size > BATCH_BYTES:
                    yield rows(held)
                    held, size = [], 0
        if held:
            yield rows(held)

    return run


def read_archives(spark: SparkSession, path: str, read, contents: bool) -> DataFrame:
    text = spark.read.option("lineSep", GAP.decode()).text(path)
    parts = text.select(F.col("_metadata.file_path").alias("archive"), F.col("_metadata.file_block_start").alias("begins"),
                        F.col("value").cast("binary").alias("value"))
    columns = RECORD | ({"content": "binary"} if contents else {})
    return parts.mapInArrow(parser(read, contents), ", ".join(" ".join(c) for c in columns.items()))


def read_arc(spark: SparkSession, path: str, contents: bool = True) -> DataFrame:
    """Captures of the gzip-compressed ARC archives in ``path``, as WARC records will have them.

    Columns are those of ``RECORD`` and, if asked for, ``content``: HTTP header and payload.
    """
    return read_archives(spark, path, arc_records, contents)


def read_warc(spark: SparkSession, path: str, contents: bool = True) -> DataFrame:
    """Records of the gzip-compressed WARC archives in ``path``, in the columns of ``read_arc``.

    A revisit has the digest of its payload, but neither its bytes nor their number:
    ``refers_to`` names the record that has them.
    """
    return read_archives(spark, path, warc_records, contents)


def write_warc(records: DataFrame, path: str) -> None:
    """Write rows as ``read_arc`` gives them to gzip-compressed WARC archives in ``path``."""
    revisit = F.col("record_type") == "revisit"
    # The payload of a revisit is left out; the empty line after its HTTP header stays.
    content = F.when(revisit, F.concat(F.encode(F.coalesce("head", F.lit("")), "ISO-8859-1"), F.lit(GAP))).otherwise(F.col("content"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), field("WARC-Date", F.col("date")),
        F.when(F.col("record_type") != "warcinfo", field("WARC-Target-URI", F.col("uri"))),
        F.when(F.col("record_type") == "warcinfo", field("WARC-Filename", F.col("uri"))),
        field("WARC-IP-Address", F.col("ip")), F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        field("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), field("Content-Type", F.col("content_type")),
        field("Content-Length", F.octet_length("content").cast("string")), F.lit("\r\n"))
    # Text rows end with the two empty lines that close a record.
    (records.withColumn("content", content).select(F.concat(F.encode(header, "UTF-8"), "content").cast("string").alias("value"))
     .write.option("lineSep", GAP.decode()).option("zlib.compress.level", "BEST_SPEED").text(path, compression="gzip"))


def revisits(captures: DataFrame, order: Column, min_bytes: int = 0) -> DataFrame:
    """``record_id, refers_to`` for every response whose payload another response had first.

    ``order`` says which of several captures is the first; ties go to the smaller record_id.
    Payloads under ``min_bytes`` are always archived again.
    """
    captures = stored(captures.where("record_type = 'response'").where(F.col("payload_bytes") >= min_bytes)
                      .select("record_id", "payload_digest", "payload_bytes", order.alias("at")), "captures")
    groups = (captures.groupBy("payload_digest", "payload_bytes").agg(
        F.min_by("record_id", F.struct("at", "record_id")).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1").drop("payload_bytes"))
    return (join_groups(captures, groups, "payload_digest", "copies").where("record_id != original")
            .select("record_id", F.col("original").alias("refers_to")))


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, min_bytes: int = 0) -> None:
    """Convert the ARC archives in ``arc_path`` to WARC archives in the new folder ``warc_path``.

    Every capture gives one record: HTTP captures a ``response``, or a ``revisit`` if their
    payload was archived before; others a ``resource``; an archive's description a
    ``warcinfo``. ``order`` sorts captures by the columns of ``read_arc``; by default by
    date. An empty folder or archive gives no records, and repeated archives revisits.
    """
    again = stored(revisits(read_arc(spark, arc_path, contents=False), F.col("date") if order is None else order, min_bytes), "revisits")
    records = read_arc(spark, arc_path).drop("refers_to").join(again, "record_id", "left")
    write_warc(records.withColumn("record_type", F.when(F.col("refers_to").isNotNull(), "revisit").otherwise(F.col("record_type"))), warc_path)


def archived_pages(spark: SparkSession, arc_path: str, page: Column, warc_path: str | None = None) -> DataFrame:
    """Convert archives and report, from the WARC archives read back, how each page was stored.

    ``page`` identifies a page by the columns of ``read_warc``; the smallest of equal pages
    is the response. Returns ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``, where ``refers_to`` is the page that a revisit repeats.
    """
    warc_path = warc_path or fresh_dir(spark, "warc")
    convert_archives(spark, arc_path, warc_path, order=page)
    records = stored(read_warc(spark, warc_path, contents=False).where("record_type IN ('response', 'revisit')")
                     .select("record_id", page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"), "records")
    copies = records.where("refers_to IS NOT NULL").groupBy("refers_to").agg(F.count("*").alias("copies"))
    originals = records.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"), F.col("payload_bytes").alias("first_bytes"))
    found = join_groups(records, originals.join(copies, "refers_to"), "refers_to", "copies", "left")
    return found.select("page_id", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "payload_digest",
                        "record_type", F.col("first_page").alias("refers_to"))
