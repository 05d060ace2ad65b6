"""Web pages in WARC archives packaged as ZIP files, read in place.

A package holds two members, both stored without ZIP compression: ``archive/data.warc.gz``,
in which every record is a gzip member of its own, and ``indexes/index.jsonl`` with the place and
length of each record. A reader finds both through the ZIP directory at the file's end and
then reads only the bytes it wants; nothing is extracted.
"""

from __future__ import annotations

import base64
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import create, new_file, new_folder, open_for_ranges, stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
DATE = "1980-01-01T00:00:00Z"  # the pages carry no time of capture
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RANGE_BYTES = 8 << 20
READ = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


class Member(NamedTuple):
    name: str
    method: int
    size: int
    header: int


def _wide(extra: bytes, fields: list[int]) -> list[int]:
    """Replace fields that are all ones by the values of the ZIP64 extra field, in order."""
    while len(extra) >= 4:
        kind, length = struct.unpack_from("<HH", extra)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
            return [next(values) if x == 0xFFFFFFFF else x for x in fields]
        extra = extra[4 + length :]
    return fields


def zip_members(source) -> dict[str, Member]:
    """Members of a ZIP or ZIP64 file, from its central directory alone."""
    size = source.size()
    tail_at = max(0, size - 65_557)
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory: not a ZIP file, or an incomplete one")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (wide_at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, at = struct.unpack_from("<QQQ", source.read_at(56, wide_at), 32)
    data, members, k = source.read_at(length, at), {}, 0
    for _ in range(count):
        method, packed, full, name, extra, comment = struct.unpack_from("<10xH8xIIHHH", data, k)
        (header,) = struct.unpack_from("<I", data, k + 42)
        fields = data[k + 46 + name : k + 46 + name + extra]
        full, packed, header = _wide(fields, [full, packed, header])
        label = data[k + 46 : k + 46 + name].decode()
        members[label] = Member(label, method, packed, header)
        k += 46 + name + extra + comment
    return members


def stored_at(source, member: Member) -> int:
    """Offset of a stored member's first byte."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed, so it has no ranges to read")
    name, extra = struct.unpack("<HH", source.read_at(4, member.header + 26))
    return member.header + 30 + name + extra


def _record(page: dict) -> bytes:
    html = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    uri = lambda x: f"<urn:page:{'' if x is None else x}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block = http if revisit else http + html
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": uri(page["page_id"]),
        "WARC-Date": DATE,
        "WARC-Target-URI": None if page["url"] is None else " ".join(page["url"].split()),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "WARC-Refers-To": uri(page["refers_to"]) if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of one WARC record, with the HTTP header's length field and the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda x: int(x.strip("<>").rpartition(":")[2]) if x and x.strip("<>").rpartition(":")[2] else None
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": number(fields.get("WARC-Refers-To")),
        "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write a WARC record per row of ``page_id``, ``url`` and ``html``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    ``page_id`` is stored in full and the others refer to it; smaller payloads are all
    stored. A null ``html`` is an empty payload. A page with a null id is stored in full. Rows
    that repeat an id keep a record each. Returns a row per package: ``path`` and ``records``.
    """
    folder = new_folder(pages.sparkSession, "archives")
    html = F.coalesce("html", F.lit(""))
    listed = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    listed = stored(listed, "payloads")
    latest = listed.where(f"payload_bytes >= {least_bytes} and page_id is not null").groupBy("digest").agg(F.max("page_id").alias("latest"), F.min("page_id").alias("earliest"))
    latest = stored(latest.where("earliest < latest").drop("earliest"), "repeated-payloads")
    revisits = listed.join(latest, "digest").where("page_id < latest").select(F.col("page_id").alias("revisit_id"), F.col("latest").alias("refers_to"), F.col("digest").alias("revisit_digest")).distinct()
    revisits = stored(revisits, "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, index, at = None, [], 0
        for batch in batches:
            for page in batch.to_pylist():
                page["payload_digest"] = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
                if package is None:
                    path = new_file(folder, "pages", ".zip")
                    sink = create(path)
                    package = zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED)
                    member = package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True)
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                data = packer.compress(_record(page)) + packer.flush()
                member.write(data)
                index.append({"page_id": page["page_id"], "offset": at, "length": len(data)})
                at += len(data)
        if package:
            member.close()
            package.writestr(zipfile.ZipInfo(INDEX), "".join(json.dumps(x) + "\n" for x in index))
            package.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]})

    rows = pages.select("page_id", "url", "html", F.sha1(html).alias("payload_digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    # Sorting both sides holds for any number of revisits, so the plan is the same at every size.
    rows = rows.join(revisits.hint("merge"), (rows["page_id"] == revisits["revisit_id"]) & (rows["payload_digest"] == revisits["revisit_digest"]), "left")
    rows = rows.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html"))).drop("revisit_id", "revisit_digest")
    return stored(rows.mapInArrow(write, "path string, records long"), "packages")


def read_archives(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of ZIP packages named in ``path``.

    First every package's directory and index are read, then its records in ranges of about
    ``range_bytes``, which tasks share evenly whatever the sizes of the packages.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_for_ranges(path) as source:
                    members = zip_members(source)
                    base = stored_at(source, members[RECORDS])
                    lines = source.read_at(members[INDEX].size, stored_at(source, members[INDEX])).splitlines()
                spans: list[list[int]] = []
                for entry in map(json.loads, lines):
                    if not spans or sum(spans[-1]) - spans[-1][0] >= range_bytes:
                        spans.append([base + entry["offset"]])
                    spans[-1].append(entry["length"])
                yield pa.RecordBatch.from_pydict({"path": [path] * len(spans), "start": [s[0] for s in spans], "lengths": pa.array([s[1:] for s in spans], pa.list_(pa.int64()))})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in batch.to_pylist():
                with open_for_ranges(span["path"]) as source:
                    data = source.read_at(sum(span["lengths"]), span["start"])
                rows, at = [], 0
                for length in span["lengths"]:
                    rows.append(parse_record(zlib.decompress(data[at : at + length], 31)))
                    at += length
                yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    each = packages.select("path").repartition(max(1, packages.count()))
    spans = stored(each.mapInArrow(plan, "path string, start long, lengths array<long>"), "ranges")
    return spans.repartition(max(1, spans.count())).mapInArrow(read, READ)


SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64())]
    + [("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)
