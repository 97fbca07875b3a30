"""Legacy web archives (ARC) to WARC, and reading WARC files.

An ARC file begins with a version block whose last line names the fields of all
header lines; every record is a header line, the declared number of bytes and a
line break. Conversion gives each record an identifier, an ISO date, a type and
a payload digest. Of records with equal payloads one keeps its payload, the
others become revisits that refer to it.

Files are written by Spark's text writer: a row is a record, and its line break
the last byte of the record's end. Each file must be less than 2 GB.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.storage import written

CRLF = b"\r\n"
ARC_SCHEMA = "record_id string, url string, ip string, date string, content_type string, http string, payload binary, payload_bytes long, payload_digest string"
REJECT_SCHEMA = "file string, offset long, n_bytes long"
WARC_SCHEMA = "record_id string, record_type string, refers_to string, url string, date string, http string, payload_bytes long, payload_digest string"
FIELDS = {1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
          2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"]}
_URL, _DATE, _LENGTH = re.compile(r"[a-zA-Z][\w+.-]*:"), re.compile(r"(?:19|20)[0-9]{6,12}"), re.compile(r"[0-9]{1,10}")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _stream(content: memoryview | bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if bytes(content[:2]) == b"\x1f\x8b" else raw


def _header(line: bytes, fields: list[str]) -> dict[str, str] | None:
    """The fields of a header line, by the given names or else those of a version."""
    for names in [FIELDS[1]] if line.startswith(b"filedesc:") else [fields, *FIELDS.values()]:
        # a URL may hold spaces, the other fields do not
        values = line.rstrip(CRLF).decode("utf-8", "replace").rsplit(" ", len(names) - 1)
        header = dict(zip(names, values, strict=False))
        if len(values) == len(names) and _LENGTH.fullmatch(values[-1]) and _URL.match(values[0]) and _DATE.fullmatch(header.get("Archive-date", "19700101")):
            return header | {"Archive-length": values[-1]}
    return None


def _record(name: str, at: int, header: dict[str, str], body: bytes) -> dict:
    http, end, payload = body.partition(CRLF * 2) if body.startswith(b"HTTP/") else (b"", b"", body)
    date = header.get("Archive-date", "").ljust(14, "0")
    return {
        "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}", "url": header["URL"], "ip": header.get("IP-address"),
        "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z", "content_type": header.get("Content-type"),
        "http": http.decode("latin-1"), "payload": payload, "payload_bytes": len(payload), "payload_digest": digest(payload),
    }


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, of version 1 or 2, plain or compressed.

    The version block names the fields; a file without one is read as version 1.
    Where a header line or a declared length is wrong, reading goes on at the
    next header line. What is skipped comes as a reject of `file`, `offset` and
    `n_bytes`, counted in the uncompressed file.
    """
    stream, fields, at, lost = _stream(content), FIELDS[1], 0, None
    held = None  # the last record, until what follows it confirms its length
    while True:
        start = stream.tell()
        line = stream.readline()
        at += 1
        if line and not line.strip():
            if held:
                held["closed"] = True
            continue
        header = _header(line, fields)
        if held:
            if line and not header and not (held["closed"] and not any(_header(x, fields) for x in held["body"].split(b"\n"))):
                lost = held["start"]
                stream.seek(held["behind"])
                held = None
                continue
            if not held["header"]["URL"].startswith("filedesc:"):
                yield _record(name, held["at"], held["header"], held["body"])
            held = None
        behind = stream.tell()
        body = stream.read(int(header["Archive-length"])) if header else b""
        if header and len(body) < int(header["Archive-length"]):
            stream.seek(behind)
            header = None
        if line and not header:
            lost = start if lost is None else lost
            continue
        if lost is not None:
            yield {"file": name, "offset": lost, "n_bytes": start - lost}
            lost = None
        if not line:
            return
        held = {"start": start, "behind": behind, "at": at, "header": header, "body": body, "closed": False}
        if header["URL"].startswith("filedesc:"):
            lines = body.decode("utf-8", "replace").splitlines()
            version = int(lines[0].split()[0]) if lines and _LENGTH.fullmatch(lines[0].split(" ")[0]) else 1
            fields = lines[1].split() if len(lines) > 1 and lines[1].startswith("URL ") else FIELDS.get(version, FIELDS[1])


def _batches(records: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for record in records:
        held.append(record)
        size += 500 + len(record.get("payload") or b"")
        if size > 4 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _parsed(files: DataFrame, schema: str, rejects: bool) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                every = parse_arc(path.as_py(), content.as_buffer())
                yield from _batches((x for x in every if ("offset" in x) == rejects), _arrow(schema))

    return files.select("path", "content").mapInArrow(parse, schema)


def arc_records(files: DataFrame) -> DataFrame:
    """The records of ARC files, given as rows of Spark's `binaryFile` source."""
    return _parsed(files, ARC_SCHEMA, rejects=False)


def arc_rejects(files: DataFrame) -> DataFrame:
    """The stretches of ARC files that hold no readable record."""
    return _parsed(files, REJECT_SCHEMA, rejects=True)


def warc_record(row: dict) -> bytes:
    """One WARC record without its last byte, a line break."""
    http = row["http"].encode("latin-1")
    revisit = row["refers_to"] is not None
    block = (http + CRLF * 2 if http else b"") + (b"" if revisit else row["payload"])
    fields = {
        "WARC-Type": "revisit" if revisit else "response" if http else "resource", "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"], "WARC-IP-Address": row["ip"], "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "X-Payload-Length": row["payload_bytes"], "Content-Type": "application/http; msgtype=response" if http else row["content_type"], "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.0\r\n" + head.encode() + CRLF + block + CRLF + b"\r"


def convert(files: DataFrame, folder: str, rank: Column | None = None) -> DataFrame:
    """Write the records of ARC files as compressed WARC files into a new folder.

    Of records with equal payloads that with the highest `rank` (a number from
    the columns of `arc_records`; by default the date) keeps it. Ties go to the
    highest identifier. Empty payloads count as equal. Returns the stretches
    that could not be read, as `arc_rejects` does.
    """
    records = arc_records(files)
    order = F.struct((F.col("date") if rank is None else rank).alias("rank"), "record_id")
    keys = written(records.select("record_id", "payload_digest", order.alias("order")), "payload-digests")
    kept = keys.groupBy("payload_digest").agg(F.max("order").alias("kept"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(kept.select("payload_digest", F.col("kept.record_id").alias("refers_to")), "payload_digest").where("record_id != refers_to").select("record_id", "refers_to")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([warc_record(row) for row in batch.to_pylist()], pa.binary())], ["record"])

    built = records.join(revisits, "record_id", "left").mapInArrow(build, "record binary")
    built.select(F.col("record").cast("string")).write.option("compression", "gzip").text(folder)
    return arc_rejects(files)


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, by their declared lengths."""
    stream = _stream(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head.get("content-length", 0)))
        http, _, payload = block.partition(CRLF * 2) if block.startswith(b"HTTP/") else (b"", b"", block)
        revisit = head.get("warc-type") == "revisit"
        yield {
            "record_id": head.get("warc-record-id", "").strip("<>"), "record_type": head.get("warc-type"), "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "url": head.get("warc-target-uri"), "date": head.get("warc-date"), "http": http.decode("latin-1"),
            "payload_bytes": int(head.get("x-payload-length", 0)) if revisit else len(payload),
            "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload),
        }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder of WARC files, with digests taken from the payloads."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield from _batches(parse_warc(content.as_buffer()), _arrow(WARC_SCHEMA))

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, WARC_SCHEMA)
