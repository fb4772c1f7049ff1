"""Web pages in WARC archives, found again through a two-level capture index.

Pages are written in the order of their keys: the URL with its host reversed, then the page
id.  Each task writes three files: an archive of gzip members, one per record; a capture
index, the sorted keys with the place of their records, in compressed blocks; and a sparse
directory, the first key and the place of each block.  To find a page, binary-search the
first keys of the files, then those of the blocks, read that block alone, and then only the
bytes of the record.

Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the largest id is
written whole.  The others are revisits that refer to it.  Null pages have an empty payload,
null URLs an empty key.  Repeated rows are written each.  An empty table gives an empty
result.  Columns besides id, URL and page are not stored.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import tables
from sensorflow.session import scratch_path

REVISIT_BYTES = 1000
KEYS_PER_BLOCK = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER = {"level": 3, "wbits": 31}


class Place(NamedTuple):
    """Where a record lies: its key, page id, and the bytes of its gzip member."""
    key: str
    page_id: int
    offset: int
    size: int


def url_key(url: Column) -> Column:
    """The URL as a sorting key: ``com,example,www)/path?query``, without scheme and fragment.

    Line feeds are written as %0A, since the index has a line for each key.
    """
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.replace(key, F.lit("\n"), F.lit("%0A"))


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the server's header lines but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode("ascii") + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(body)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode("ascii") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC header, the HTTP header and the payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode("ascii").split("\r\n")[1:])
    head, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in head.decode("ascii").split("\r\n")[1:]), payload


def write_archive(folder: str, rows: Iterator[tuple], date: str) -> tuple[str, str, int] | None:
    """Write (key, page_id, url, payload, refers_to) rows, sorted by key and id, with their index.

    Returns the path of the files without their endings, and the first key and id.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{path}/{uuid.uuid4().hex}"
    first, block, directory, at = None, [], [], 0

    def close_block(index) -> None:
        packed = zlib.compress("\n".join("\t".join(map(str, place[1:])) + "\t" + place.key for place in block).encode())
        start = directory[-1][2] + directory[-1][3] if directory else 0
        directory.append((block[0].key, block[0].page_id, start, len(packed)))
        index.write(packed)
        block.clear()

    with store.open_output_stream(f"{name}.warc.gz", compression=None) as archive, \
            store.open_output_stream(f"{name}.cdx") as index:
        for key, page_id, url, payload, refers_to in rows:
            member = zlib.compress(record(page_id, url, payload, refers_to, date), **MEMBER)
            archive.write(member)
            first = first or (key, page_id)
            block.append(Place(key, page_id, at, len(member)))
            at += len(member)
            if len(block) == KEYS_PER_BLOCK:
                close_block(index)
        if block:
            close_block(index)
    if first is None:
        return None
    with store.open_output_stream(f"{name}.dir") as out:
        for key, page_id, start, size in directory:
            encoded = key.encode()
            out.write(struct.pack("<IqQI", len(encoded), page_id, start, size) + encoded)
    return f"{folder}/{name.rpartition('/')[2]}", *first


class Archive:
    """A written archive with its index."""

    def __init__(self, location: str):
        store, path = fs.FileSystem.from_uri(location)
        self.records, self.index = (store.open_input_file(f"{path}.{end}") for end in ("warc.gz", "cdx"))
        with store.open_input_file(f"{path}.dir") as file:
            data = file.read()
        self.firsts, self.blocks, at = [], [], 0
        while at < len(data):
            length, page_id, start, size = struct.unpack_from("<IqQI", data, at)
            at += struct.calcsize("<IqQI") + length
            self.firsts.append((data[at - length:at].decode(), page_id))
            self.blocks.append((start, size))
        self.open_block, self.places = None, []

    def block(self, number: int) -> list[Place]:
        """The places in one block of the index; the last one read is kept."""
        if number != self.open_block:
            start, size = self.blocks[number]
            lines = (line.split("\t", 3) for line in zlib.decompress(self.index.read_at(size, start)).decode().split("\n"))
            self.places = [Place(key, int(page), int(offset), int(length)) for page, offset, length, key in lines]
            self.open_block = number
        return self.places

    def find(self, key: str, page_id: int) -> Iterator[Place]:
        """The records of a page: one, or one for each repeated row."""
        wanted = (key, page_id)
        number = max(0, bisect_right(self.firsts, wanted) - 1)
        while number and self.firsts[number] == wanted:
            number -= 1  # repeated rows may begin in the block before
        for number in range(number, len(self.blocks)):
            places = self.block(number)
            at = bisect_right(places, (*wanted, -1))
            while at < len(places) and places[at][:2] == wanted:
                yield places[at]
                at += 1
            if at < len(places):
                return

    def read(self, place: Place) -> bytes:
        """One record, by a read of its bytes alone."""
        return zlib.decompress(self.records.read_at(place.size, place.offset), MEMBER["wbits"])


def write(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write pages (page_id, url, html) below ``folder``; return the list of archives."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select(url_key(F.col("url")).alias("key"), F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("page_id"),
                         "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    originals = tables.stored(
        keyed.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"),
        "repeated-payloads")
    refers = F.when(F.col("original") != F.col("page_id"), F.col("original"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns))
        if archive := write_archive(folder, rows, date):
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in archive], names=["path", "first_key", "first_id"])

    placed = keyed.join(originals, "digest", "left").select("key", "page_id", "url", "payload", refers.alias("refers_to"))
    return tables.stored(placed.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(
        run, "path string, first_key string, first_id long"), "archives")


def look_up(wanted: DataFrame, archives: DataFrame) -> DataFrame:
    """Fetch the record of every wanted (key, page_id) through the index and describe it."""
    listed = sorted((row.first_key, row.first_id, row.path) for row in archives.collect())
    firsts, paths = [x[:2] for x in listed], [x[2] for x in listed]

    @F.arrow_udf("int")
    def archive_of(keys: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array([max(0, bisect_right(firsts, (key, page)) - 1)
                         for key, page in zip(keys.to_pylist(), ids.to_pylist())], pa.int32())

    def describe(data: bytes) -> tuple:
        warc, http, payload = parse_record(data)
        kind, refers = warc["WARC-Type"], warc.get("WARC-Refers-To")
        digest = hashlib.sha1(payload).hexdigest() if kind == "response" else \
            base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        return (_page(warc["WARC-Record-ID"]), int(http["Content-Length"]) if refers else len(payload), digest, kind,
                refers and _page(refers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, archive = None, None
        for batch in batches:
            rows = []
            for one, group in groupby(zip(*(column.to_pylist() for column in batch.columns)), key=lambda row: row[2]):
                if one != number:
                    number, archive = one, Archive(paths[one])
                rows += [describe(archive.read(place)) for key, page_id, _ in group for place in archive.find(key, page_id)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                                 names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    asked = wanted.select("key", "page_id").distinct().withColumn("archive", archive_of("key", "page_id"))
    # a number given is kept, so that the few keys are not merged into one task that reads all archives
    return asked.repartition(max(1, len(paths)), "archive").sortWithinPartitions("archive", "key", "page_id").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _page(record_id: str) -> int:
    return int(record_id.strip("<>").rpartition(":")[2])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives, then fetch each by its key and describe its record."""
    pages = tables.read(spark, folder, "pages")
    archives = write(pages, scratch_path(spark, "web-archives"))
    return look_up(pages.select(url_key(F.col("url")).alias("key"),
                                F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("page_id")), archives)
