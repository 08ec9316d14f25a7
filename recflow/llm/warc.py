"""Web archives (WARC) in ZIP packages: written by tasks, read back by byte ranges.

A package holds ``archive/data.warc.gz``, where each record is compressed by
itself, and ``indexes/index.cdxj`` with the range of each record.  Both are
stored, not compressed again, so a record can be read where it lies.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.llm.packages import STORED, data_start, open_file, read_directory, read_member
from recflow.session import new_work_dir
from recflow.sources.staging import materialize

PACKAGE_BYTES = 1 << 30     # a task begins another package beyond this size
RANGE_BYTES = 8 << 20       # neighbouring records are read together up to this size
ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_TYPES = {"page_id": pa.int64(), "record_type": pa.string(), "url": pa.string(), "refers_to": pa.int64(),
                "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
RECORDS = ("page_id long, record_type string, url string, refers_to long, "
           "payload_digest string, payload_bytes long, payload binary")
RANGE_SCHEMA = pa.schema({"package": pa.string(), "start": pa.int64(), "sizes": pa.list_(pa.int64())})


def write_packages(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write a WARC record per row of ``page_id, url, html``; returns ``package, records``.

    Of records with equal payloads of ``revisit_from`` bytes or more, that with
    the smallest ``page_id`` is a response and the others are revisits of it.
    A null html is an empty payload.  Repeated rows of that smallest id are responses too.  A page without id becomes a revisit if
    its payload has a response with an id, and a response if not.

    Each attempt of a task writes packages under new names, and only those of
    successful attempts are in the result, which is a written table.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    firsts = materialize(
        pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
        .groupBy("digest", "size").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .filter((F.col("copies") > 1) & (F.col("size") >= revisit_from)).select("digest", "first_id"), "payloads")
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("first_id")), None).otherwise(F.col("first_id"))
    records = rows.join(firsts, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None
        for batch in batches:
            for page_id, url, payload, first in zip(*(column.to_pylist() for column in batch.columns)):
                package = package or Package(folder)
                package.add(page_id, url, payload, first, date)
                if package.size > PACKAGE_BYTES:
                    yield package.close()
                    package = None
        if package:
            yield package.close()

    return materialize(records.mapInArrow(write, "package string, records long"), "packages")


class Package:
    """A package that one task writes from front to end."""

    def __init__(self, folder: str):
        filesystem, path = FileSystem.from_uri(folder)
        filesystem.create_dir(path, recursive=True)
        name = f"{uuid4().hex}.zip"
        self.location, self.size, self.index = f"{folder}/{name}", 0, []
        self.stream = filesystem.open_output_stream(f"{path}/{name}")
        self.package = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.archive = self.package.open("archive/data.warc.gz", "w", force_zip64=True)

    def add(self, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> None:
        record = gzip.compress(warc_record(page_id, url, payload, refers_to, date), 6, mtime=0)
        self.archive.write(record)
        place = {"url": url, "filename": "data.warc.gz", "offset": str(self.size), "length": str(len(record))}
        self.index.append(f"{sort_key(url)} {re.sub('[^0-9]', '', date)} {json.dumps(place)}")
        self.size += len(record)

    def close(self) -> pa.RecordBatch:
        self.archive.close()
        self.package.writestr("indexes/index.cdxj", "\n".join(sorted(self.index)) + "\n")
        self.package.close()
        self.stream.close()
        return pa.RecordBatch.from_pydict({"package": [self.location], "records": [len(self.index)]})


def sort_key(url: str | None) -> str:
    """The host's labels from the last to the first, then the path, without white space: ``org,example)/a``."""
    host, slash, path = re.sub(r"\s", "", url or "").split("://", 1)[-1].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record of an HTTP response; a revisit keeps only the headers of its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:  # a line break would end the header
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_record(record: bytes) -> tuple:
    """The values of :data:`RECORDS`; fails if a payload doesn't match its size or digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    http, _, payload = rest[:int(headers["content-length"])].partition(b"\r\n\r\n")
    size, digest = int(_headers(http)["content-length"]), headers["warc-payload-digest"].removeprefix("sha1:")
    revisit = headers["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {headers['warc-record-id']}: its payload doesn't match its digest")
    page_id, refers_to = (_page(headers.get(name)) for name in ("warc-record-id", "warc-refers-to"))
    return (page_id, headers["warc-type"], headers.get("warc-target-uri"), refers_to, digest, size,
            None if revisit else payload)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in block.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, value in pairs}


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(ID)
    return int(number) if number else None


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records (:data:`RECORDS`) of the packages named in column ``package``.

    The first step reads each package's directory and index and returns the
    byte ranges of its records.  The ranges are then dealt out, so that many
    tasks share a large package.  Revisits have no payload of their own, but
    the size and digest of the payload they stand for.
    """
    width = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package, start, sizes in zip(*(column.to_pylist() for column in batch.columns)):
                with open_file(package) as file:
                    data, at, found = file.read_at(sum(sizes), start), 0, []
                for size in sizes:
                    values = parse_record(zlib.decompress(data[at:at + size], zlib.MAX_WBITS | 16))
                    found.append(values if with_payload else (*values[:-1], None))
                    at += size
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*found), RECORD_TYPES.values())],
                                                 list(RECORD_TYPES))

    ranges = packages.select("package").repartition(width, "package") \
        .mapInArrow(locate_records, "package string, start long, sizes array<long>")
    return ranges.repartition(width).mapInArrow(read, RECORDS)


def locate_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of neighbouring records, from the index of each package."""
    for batch in batches:
        for location in batch.column("package").to_pylist():
            with open_file(location) as file:
                members = {m.name: m for m in read_directory(file)}
                lines = [line for name, m in members.items() if name.startswith("indexes/") and ".cdx" in name
                         for line in _index_text(file, m).splitlines() if "{" in line]
                places = [json.loads(line[line.index("{"):]) for line in lines]
                starts = {}
                for name in {place["filename"] for place in places}:
                    member = members[f"archive/{name}"]
                    if member.method != STORED:
                        raise ValueError(f"{location}: {member.name} is compressed, so its records have no ranges")
                    starts[name] = data_start(file, member)
            spans = sorted((starts[p["filename"]] + int(p["offset"]), int(p["length"])) for p in places)
            found = [{"package": location, "start": start, "sizes": sizes} for start, sizes in _joined(spans)]
            yield pa.RecordBatch.from_pylist(found, RANGE_SCHEMA)


def _index_text(file, member) -> str:
    data = read_member(file, member)
    return (gzip.decompress(data) if member.name.endswith(".gz") else data).decode()


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, list[int]]]:
    """Neighbouring records as one range: its start and the sizes of the records."""
    ranges: list[tuple[int, list[int]]] = []
    end = total = 0
    for start, size in spans:
        if not ranges or start != end or total + size > RANGE_BYTES:
            ranges.append((start, []))
            total = 0
        ranges[-1][1].append(size)
        end, total = start + size, total + size
    return ranges


def archive_round_trip(spark: SparkSession, pages: DataFrame, revisit_from: int = 0,
                       with_payload: bool = False) -> DataFrame:
    """Archive the pages in a new folder of the shared work folder and read all records back."""
    folder = new_work_dir(spark, "web_archive")
    return read_packages(write_packages(pages, folder, revisit_from), with_payload)
