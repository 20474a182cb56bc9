"""WARC archives of web pages with a two-level capture index.

``write_archives`` stores one gzip member per record, so a record can be read
alone.  ``build_index`` sorts the captures by reversed-host URL key into
compressed blocks; each index file ends with a sparse directory of its blocks.
``locate`` finds captures by binary search, first among the index files, then
in a file's directory, then in one block.  ``read_records`` reads just the
bytes of the records that were found.

Archives go to a folder that all executors share.  Its path means what it means
to Spark: without a scheme it lies in the default file system, and ``s3a`` works
as well as ``file``, ``hdfs`` and ``gs``.  Every attempt of
a task writes files of its own and only those of finished tasks are listed, so
lost executors leave no broken or repeated records behind.
"""

import base64
import bisect
import gzip
import hashlib
import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taste_engine.llm import urls
from taste_engine.sources import tables

BLOCK_CAPTURES = 3000
# Sorts captures without a page_id before all others.
NO_ID = -(2**63)

_LOCATION = "file string, offset long, length long"
_CAPTURE = f"url_key string, page_id long, {_LOCATION}"
# Bytes at the end of an index file that give the length of its directory.
_FOOTER = 8


@dataclass(frozen=True)
class Index:
    """Files of a capture index in key order: (first key, first page_id, path)."""

    files: tuple


def full_uri(spark: SparkSession, folder: str) -> str:
    """The folder's URI with its scheme, as Spark resolves it."""
    system, path = tables.hadoop_path(spark, folder)
    return system.makeQualified(path).toUri().toString()


def arrow_uri(uri: str) -> str:
    """The same place by the name that Arrow knows it by: it has one scheme for S3, Spark has three."""
    return re.sub("^s3[an]:", "s3:", uri)


def _file_system(uri: str):
    return fs.FileSystem.from_uri(arrow_uri(uri))


def _tasks(spark: SparkSession) -> int:
    """Tasks for rows that are few bytes each but much work; a stated number keeps Spark from merging them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _open(uri: str):
    system, path = _file_system(uri)
    return system.open_input_file(path)


def _create(folder: str, suffix: str):
    """A new file in ``folder``: its URI and an open stream."""
    uri = posixpath.join(folder, f"{uuid.uuid4().hex}{suffix}")
    system, path = _file_system(uri)
    system.create_dir(posixpath.dirname(path), recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def _record(row: dict, captured_at: str) -> bytes:
    payload = row["html"] or b""
    revisit = row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["payload_bytes"]
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{row['page_id']}>",
        f"WARC-Date: {captured_at}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row["url"]:
        head.append("WARC-Target-URI: " + row["url"].replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head.append(f"WARC-Refers-To: <urn:page:{row['refers_to']}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    text = "\r\n".join(head).encode("utf-8")
    return gzip.compress(text + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse_record(data: bytes) -> tuple[dict, bytes, bytes]:
    """Split one compressed record into its WARC headers, HTTP head and payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, http, payload


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and list the captures.

    The payload is the html in UTF-8, empty for null.  Of equal payloads of at
    least ``min_revisit_bytes`` bytes, the one with the largest page_id is
    stored as a response and the others as revisits that name it; rows that
    repeat this largest page_id are responses too.  Shorter payloads are all
    responses.  Returns url_key, page_id, file, offset and length, stored so
    that reading them again doesn't write archives again.  Other columns are
    ignored; an empty table gives no captures.
    """
    spark = pages.sparkSession
    folder = full_uri(spark, folder)
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    wide = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("payload_bytes"))
    originals = (
        wide.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "refers_to")
    )
    # Stored, so that the join below starts from a plain scan and Spark can split a payload shared by many pages.
    originals = tables.write_table(originals, tables.new_location(spark, "warc", "originals"))
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("refers_to")), F.col("refers_to"))
    records = wide.join(originals, "digest", "left").select(
        urls.sort_key(F.col("url")).alias("url_key"), "page_id", "url", "digest", "payload_bytes",
        refers_to.alias("refers_to"), F.when(refers_to.isNull(), F.col("html")).alias("html"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = out = None
        at = 0
        for batch in batches:
            keys, ids, offsets, lengths = [], [], [], []
            if out is None:
                uri, out = _create(folder, ".warc.gz")
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    record = _record(row, captured_at)
                    out.write(record)
                    keys.append(row["url_key"])
                    ids.append(row["page_id"])
                    offsets.append(at)
                    lengths.append(len(record))
                    at += len(record)
            yield pa.RecordBatch.from_pydict(
                {
                    "url_key": pa.array(keys, pa.string()),
                    "page_id": pa.array(ids, pa.int64()),
                    "file": pa.array([uri] * len(keys), pa.string()),
                    "offset": pa.array(offsets, pa.int64()),
                    "length": pa.array(lengths, pa.int64()),
                }
            )
        if out is not None:
            out.close()

    return tables.write_table(records.mapInArrow(write, _CAPTURE), tables.new_location(spark, "warc", "captures"))


def build_index(captures: DataFrame, folder: str, block_captures: int = BLOCK_CAPTURES) -> Index:
    """Sort captures by URL key into index files of compressed blocks, each file with its block directory.

    The driver keeps one entry for each file, and there are at most as many
    files as shuffle partitions.
    """
    folder = full_uri(captures.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = out = None
        at, block, directory = 0, [], []

        def flush():
            nonlocal at, block
            data = gzip.compress("\n".join(map(json.dumps, block)).encode("utf-8"), mtime=0)
            out.write(data)
            directory.append([block[0][0], block[0][1], at, len(data)])
            at += len(data)
            block = []

        for batch in batches:
            if out is None:
                uri, out = _create(folder, ".cdx.gz")
            for capture in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                block.append(capture)
                if len(block) == block_captures:
                    flush()
        if out is None:
            return
        if block:
            flush()
        data = gzip.compress(json.dumps(directory).encode("utf-8"), mtime=0)
        out.write(data + len(data).to_bytes(_FOOTER, "little"))
        out.close()
        yield pa.RecordBatch.from_pydict({"key": [directory[0][0]], "page_id": [directory[0][1]], "file": [uri]})

    ordered = (
        captures.select("url_key", F.coalesce("page_id", F.lit(NO_ID)).alias("page_id"), "file", "offset", "length")
        .repartitionByRange("url_key", "page_id")
        .sortWithinPartitions("url_key", "page_id")
    )
    files = ordered.mapInArrow(write, "key string, page_id long, file string").collect()
    return Index(tuple(sorted((f.key, f.page_id, f.file) for f in files)))


class _Reader:
    """Looks captures up in an index; keeps the directory and block that the last lookup used."""

    def __init__(self, index: Index):
        self.files = index.files
        self.firsts = [f[:2] for f in index.files]
        self.current = self.directory = self.handle = None
        self.block_at, self.block = None, []

    def _use_file(self, number: int) -> None:
        if self.current == number:
            return
        if self.handle:
            self.handle.close()
        self.current, self.handle, self.block_at = number, _open(self.files[number][2]), None
        size = self.handle.size()
        length = int.from_bytes(self.handle.read_at(_FOOTER, size - _FOOTER), "little")
        self.directory = json.loads(gzip.decompress(self.handle.read_at(length, size - _FOOTER - length)))

    def _use_block(self, number: int) -> None:
        at = (self.current, number)
        if self.block_at != at:
            _, _, offset, length = self.directory[number]
            lines = gzip.decompress(self.handle.read_at(length, offset)).decode("utf-8").split("\n")
            self.block_at, self.block = at, [json.loads(line) for line in lines]

    def find(self, key: str, page_id: int) -> Iterator[list]:
        """Every capture of this key and page_id; equal ones may run on into later blocks and files."""
        wanted = (key, page_id)
        first_file = max(0, bisect.bisect_left(self.firsts, wanted) - 1)
        for file_number in range(first_file, len(self.files)):
            if self.firsts[file_number] > wanted:
                return
            self._use_file(file_number)
            first = max(0, bisect.bisect_left(self.directory, wanted, key=lambda entry: (entry[0], entry[1])) - 1)
            for number in range(first, len(self.directory)):
                if (self.directory[number][0], self.directory[number][1]) > wanted:
                    return
                self._use_block(number)
                at = bisect.bisect_left(self.block, wanted, key=lambda capture: (capture[0], capture[1]))
                while at < len(self.block) and (self.block[at][0], self.block[at][1]) == wanted:
                    yield self.block[at]
                    at += 1


def locate(index: Index, wanted: DataFrame) -> DataFrame:
    """Find the captures of ``wanted`` (url, page_id) and return file, offset and length of each.

    Repeated wanted rows count once; rows that were never captured give
    nothing.  Wanted rows are sorted first, so neighbours share a block.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(index)
        for batch in batches:
            keys, ids = (column.to_pylist() for column in batch.columns)
            found = [capture[2:] for key, page_id in zip(keys, ids, strict=True) for capture in reader.find(key, page_id)]
            files, offsets, lengths = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_pydict(
                {"file": pa.array(files, pa.string()), "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64())}
            )

    keys = wanted.select(urls.sort_key(F.col("url")).alias("url_key"), F.coalesce("page_id", F.lit(NO_ID)).alias("page_id"))
    ordered = keys.distinct().repartitionByRange(_tasks(wanted.sparkSession), "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return ordered.mapInArrow(find, _LOCATION)


def read_records(locations: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records at ``locations`` (file, offset, length), each by one range read.

    Returns page_id, url, payload_bytes, payload_digest (bare base32 SHA-1),
    record_type, refers_to (page_id of the response that a revisit repeats)
    and payload (null for revisits, or always without ``with_payload``).  The
    digest of every response is computed from the bytes read and must equal
    the one in its header.
    """

    def page_number(urn: str | None) -> int | None:
        text = (urn or "<urn:page:None>")[len("<urn:page:") : -1]
        return None if text == "None" else int(text)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = handle = None
        schema = pa.schema(
            [
                ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
            ]
        )
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = []
                for place in batch.slice(start, 1000).to_pylist():
                    if place["file"] != current:
                        if handle:
                            handle.close()
                        current, handle = place["file"], _open(place["file"])
                    headers, http, payload = parse_record(handle.read_at(place["length"], place["offset"]))
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = headers["WARC-Type"] == "response"
                    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"record at {place['offset']} of {current} doesn't match its digest")
                    rows.append(
                        {
                            "page_id": page_number(headers["WARC-Record-ID"]),
                            "url": headers.get("WARC-Target-URI"),
                            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                            "payload_digest": digest,
                            "record_type": headers["WARC-Type"],
                            "refers_to": page_number(headers.get("WARC-Refers-To")),
                            "payload": payload if response and with_payload else None,
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    ordered = locations.repartitionByRange(_tasks(locations.sparkSession), "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(
        read,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
    )
