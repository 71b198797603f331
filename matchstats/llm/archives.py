"""Converting legacy ARC web archives into WARC.

An ARC file starts with a version block that names the fields of its header lines; each
record is such a line, a body of the declared length and a line end. The WARC records get
what ARC lacks: record ids, ISO timestamps, types and digests. A capture whose payload was
captured before becomes a revisit record that points to the first one.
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
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchstats.llm.shared import Workspace

#: The fields of ARC header lines by version, for files whose version block lacks the line that names them.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
#: HTTP header that carries a capture's own number, where the crawler wrote one.
CAPTURE_HEADER = "X-Capture-Number"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20

ARC_RECORD = (
    "archive string, offset long, url string, ip string, captured string, content_type string, kind string, "
    "capture long, http_header binary, payload binary, payload_bytes long, payload_digest string"
)
WARC_RECORD = (
    "record_id string, record_type string, url string, captured string, capture long, refers_to_capture long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def open_archive(content: bytes) -> io.BufferedReader:
    """An archive's bytes, unpacked as they are read if they are gzipped."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    return io.BufferedReader(stream, 1 << 16)


def next_line(stream: io.BufferedReader) -> bytes:
    """The next line that is not blank; empty at the end."""
    line = stream.readline()
    while line in (b"\n", b"\r\n"):
        line = stream.readline()
    return line


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with the blank line after it, and the payload; no header where the body has none."""
    end = re.search(rb"\r?\n\r?\n", body) if body.startswith(b"HTTP/") else None
    return (body[: end.end()], body[end.end() :]) if end else (b"", body)


def header_value(header: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", header)
    return found[1].decode("utf-8", "replace").strip() if found else None


def iso_time(arc_date: str) -> str:
    """An ARC date of up to 14 digits as an ISO time; missing parts are the earliest possible."""
    digits = (re.sub(r"\D", "", arc_date) + "00010101000000"[min(len(arc_date), 14) :])[:14]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file. A body cut short by the end of the file is kept as far as it goes."""
    stream, offset, fields = open_archive(content), 0, ARC_FIELDS["1"].split()
    while line := next_line(stream):
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        if len(values) < len(fields) or not values[-1].isdigit():
            continue
        record = dict(zip(fields, values))
        body = stream.read(int(record["Archive-length"]))
        kind = "response"
        if record["URL"].startswith("filedesc://"):
            kind = "warcinfo"
            version, _, names = body.decode("utf-8", "replace").partition("\n")
            fields = (names.split("\n")[0].strip() or ARC_FIELDS.get(version[:1], ARC_FIELDS["1"])).split()
        header, payload = split_http(body)
        if kind == "response" and not header:
            kind = "resource"
        number = header_value(header, CAPTURE_HEADER)
        yield {
            "archive": name,
            "offset": offset,
            "url": record["URL"],
            "ip": record["IP-address"],
            "captured": iso_time(record["Archive-date"]),
            "content_type": record["Content-type"],
            "kind": kind,
            "capture": int(number) if number and re.fullmatch(r"-?\d+", number) else None,
            "http_header": header,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload),
        }
        offset += 1


def parse_warc(name: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file, its warcinfo records left out."""
    stream = open_archive(content)
    while next_line(stream):
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        header, payload = split_http(stream.read(int(fields["content-length"])))
        if fields["warc-type"] == "warcinfo":
            continue
        number = lambda key: int(fields[key]) if key in fields else None
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "captured": fields["warc-date"],
            "capture": number("capture-number"),
            "refers_to_capture": number("refers-to-capture-number"),
            "payload_bytes": number("payload-length"),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
            "payload": payload,
        }


def warc_record(row: dict) -> bytes:
    """One WARC record without the two line ends that close it."""
    revisit = row["refers_to"] is not None
    identity = lambda archive, offset: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}').urn}>"
    block = row["http_header"] + (b"" if revisit else row["payload"])
    fields = {
        "WARC-Type": "revisit" if revisit else row["kind"],
        "WARC-Record-ID": identity(row["archive"], row["offset"]),
        "WARC-Date": row["captured"],
        "WARC-Target-URI": None if row["kind"] == "warcinfo" else row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Capture-Number": row["capture"],
        "Payload-Length": row["payload_bytes"],
        "Content-Type": "application/http;msgtype=response" if row["http_header"] else row["content_type"],
        "Content-Length": len(block),
    }
    if revisit:
        first = row["refers_to"]
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": identity(first["archive"], first["offset"]),
            "Refers-To-Capture-Number": first["capture"],
        }
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block


def read_archives(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    """Parse every file of a folder. A file is read whole, packed as it is, and unpacked record by record."""

    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for row in parse(name, content.as_py()):
                    rows.append(row)
                    size += len(row["payload"])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)


def find_revisits(records: DataFrame, work: Workspace) -> DataFrame:
    """For each capture whose payload an earlier one has: its place, and the first capture as ``refers_to``.

    Captures are in order of their capture number, then time and place. Two payloads are
    equal if their digests and lengths are.
    """
    captures = records.where("kind != 'warcinfo'").select(
        "payload_digest", "payload_bytes", F.struct("capture", "captured", "archive", "offset").alias("at")
    )
    captures = work.save(captures, "captures")
    first = captures.groupBy("payload_digest", "payload_bytes").agg(F.min("at").alias("refers_to"), F.count("*").alias("n"))
    first = work.save(first.where("n > 1").drop("n"), "first-captures")
    revisits = captures.join(first, ["payload_digest", "payload_bytes"]).where("at != refers_to")
    return work.save(revisits.select("at.archive", "at.offset", "refers_to"), "revisits")


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Write the records of a folder of ARC files as gzipped WARC files to a new folder.

    Empty bodies are payloads like any other. Record ids follow from a record's place, so
    a task that runs twice writes the same records.
    """
    records = read_archives(spark, arc_path, parse_arc, ARC_RECORD)
    revisits = find_revisits(records, Workspace(spark))

    def write(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(warc_record, batch.to_pylist()), pa.binary())], names=["value"])

    rendered = records.join(revisits, ["archive", "offset"], "left").mapInArrow(write, "value binary")
    # Two line ends close a WARC record, so the text writer can put them between records.
    lines = rendered.select(F.col("value").cast("string"))
    lines.write.options(lineSep="\r\n\r\n", compression="gzip", **{"zlib.compress.level": "BEST_SPEED"}).text(warc_path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of WARC files: ids, types, digests, and the payloads that they hold."""
    return read_archives(spark, path, parse_warc, WARC_RECORD)
