"""A Spark data source for WARC archives, and the writing of pages into them.

``spark.read.format("warc").load(folder)`` gives one row per record.  Files are
cut into partitions at record starts that the writer lists in a small index; in a
folder without one, each ``.warc`` or ``.warc.gz`` file is a partition.
Headers are parsed first; comparisons of ``record_type`` or ``target_uri`` with
constants are pushed down, and the payload of a record that they exclude is
skipped without being read.  The same holds for all payloads if the caller's
schema has no ``payload`` column.  Payload blocks are compressed one by one, so
skipping one is a seek.  The payload of an HTTP record is its decoded body, that of any
other record its block.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import Row, StructType

SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, payload_digest string, "
    "payload_bytes bigint, refers_to string, payload binary"
)
#: Record ids are URIs: this and the page's id.
PAGE_URI = "urn:page:"
#: A partition ends at the first record after so many bytes.
PARTITION_BYTES = 32 << 20

#: Column of each header; the block's own length is Content-Length.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
    "refers_to": "WARC-Refers-To",
}
#: Headers whose value is a URI in angle brackets.
_URIS = ("record_id", "refers_to")
_REVISIT = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: deflate\r\n\r\n"


@dataclass
class _Slice(InputPartition):
    path: str
    start: int
    end: int | None  # None: to the end of the file


@dataclass
class _Written(WriterCommitMessage):
    path: str
    cuts: list[int]


def _header(column: str, value: object) -> str:
    """A header on one line."""
    text = " ".join(str(value).split())
    return f"{HEADERS[column]}: <{text}>" if column in _URIS else f"{HEADERS[column]}: {text}"


def _headers(f: io.BufferedIOBase) -> dict[str, str]:
    """Headers up to the next blank line, by lower-case name."""
    found = {}
    for line in iter(f.readline, b""):
        if not line.strip():
            break
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found[name.strip().lower()] = value.strip()
    return found


def _payload(block: bytes, content_type: str) -> bytes:
    """The body of an HTTP message without its encoding, or the whole block of another record."""
    if not content_type.startswith("application/http"):
        return block
    message = io.BytesIO(block)
    message.readline()
    headers = _headers(message)
    body = message.read()
    if "chunked" in headers.get("transfer-encoding", "").lower():
        chunks, rest = [], io.BytesIO(body)
        while size := int(rest.readline().split(b";")[0].strip() or b"0", 16):
            chunks.append(rest.read(size))
            rest.readline()
        body = b"".join(chunks)
    encoding = headers.get("content-encoding", "").lower()
    if encoding in ("gzip", "x-gzip"):
        return gzip.decompress(body)
    return zlib.decompress(body) if encoding == "deflate" else body


class WarcDataSource(DataSource):
    """Option ``path``: a folder on storage that driver and executors share."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _Writer(self.options["path"], schema.names)


class _Writer(DataSourceWriter):
    """Every task attempt writes a file of its own; only files in the final index are ever read."""

    def __init__(self, path: str, names: list[str]):
        self.path, self.names = path, names
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, rows: Iterator[Row]) -> WriterCommitMessage:
        store, folder = pafs.FileSystem.from_uri(self.path)
        name = f"part-{uuid.uuid4().hex}.warc"
        cuts, at = [0], 0
        with store.open_output_stream(f"{folder}/{name}") as out:
            for row in rows:
                record = {"date": self.date} | {c: v for c, v in zip(self.names, row) if v is not None}
                payload = record.pop("payload", None)
                block = b"" if payload is None else _HTTP + zlib.compress(payload, 1)
                lines = [_header(c, record[c]) for c in HEADERS if c in record]
                lines += [_REVISIT] if record.get("record_type") == "revisit" else []
                lines += ["Content-Type: application/http; msgtype=response"]
                head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
                out.write(head + block + b"\r\n\r\n")
                at += len(head) + len(block) + 4
                if at - cuts[-1] >= PARTITION_BYTES:
                    cuts.append(at)
        return _Written(name, cuts if cuts[-1] == at else [*cuts, at])

    def commit(self, messages: Sequence[WriterCommitMessage | None]) -> None:
        store, folder = pafs.FileSystem.from_uri(self.path)
        index = [[m.path, m.cuts] for m in messages if m is not None]
        with store.open_output_stream(f"{folder}/index.json") as out:
            out.write(json.dumps(index).encode())


class _Reader(DataSourceReader):
    def __init__(self, path: str, names: list[str]):
        self.path, self.names = path, names
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is not None and f.attribute in (("record_type",), ("target_uri",)):
                column = f.attribute[0]
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        store, folder = pafs.FileSystem.from_uri(self.path)
        if store.get_file_info(f"{folder}/index.json").type == pafs.FileType.NotFound:
            files = [f.base_name for f in store.get_file_info(pafs.FileSelector(folder)) if f.base_name.endswith((".warc", ".warc.gz"))]
            return [_Slice(name, 0, None) for name in sorted(files)] or [_Slice("", 0, 0)]
        with store.open_input_stream(f"{folder}/index.json") as f:
            index = json.loads(f.read())
        return [_Slice(name, a, b) for name, cuts in index for a, b in zip(cuts, cuts[1:])] or [_Slice("", 0, 0)]

    def read(self, partition: _Slice) -> Iterator[tuple]:
        if partition.start == partition.end:
            return
        store, folder = pafs.FileSystem.from_uri(self.path)
        with io.BufferedReader(store.open_input_file(f"{folder}/{partition.path}"), 1 << 16) as raw:
            f = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            f.seek(partition.start)
            while partition.end is None or f.tell() < partition.end:
                headers = _headers(f)
                if not headers:  # the end of a file without an index
                    return
                record = {c: headers.get(header.lower()) for c, header in HEADERS.items()}
                size = int(headers["content-length"])
                if any(record[c] not in values for c, values in self.wanted.items()):
                    f.seek(size + 4, io.SEEK_CUR)
                    continue
                for c in _URIS:
                    record[c] = record[c] and record[c].strip("<>")
                record["payload"] = None
                if "payload" in self.names and size:
                    record["payload"] = _payload(f.read(size), headers.get("content-type", ""))
                    size = 0
                length = record["payload_bytes"]  # other writers leave it out
                record["payload_bytes"] = int(length) if length else record["payload"] and len(record["payload"])
                f.seek(size + 4, io.SEEK_CUR)
                yield tuple(record[c] for c in self.names)


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a binary column: 5 hexadecimal digits become 4 characters."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 15), 16, 32), 12, "0") for at in (1, 16)]
    groups.append(F.lpad(F.conv(F.substring(digits, 31, 10), 16, 32), 8, "0"))
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, smallest_revisit: int = 0) -> DataFrame:
    """Rows to archive: a ``response`` per distinct payload, and a ``revisit`` without payload for every other page.

    The page with the smallest ``page_id`` keeps the payload.  Payloads below
    ``smallest_revisit`` bytes are all kept.  A null ``html`` is an empty payload.
    Payloads count as equal if SHA-1, length and a second hash agree.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload")).select(
        "*",
        base32_sha1(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.xxhash64("payload").alias("second_hash"),
    )
    same = ["payload_digest", "payload_bytes", "second_hash"]
    first = rows.where(F.col("payload_bytes") >= smallest_revisit).groupBy(same).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Only pages that repeat another's payload are joined back, by id first, so that payloads of one content are not gathered.
    narrow = rows.select("page_id", *same).join(first.where("n > 1").drop("n"), same).where("page_id <> first")
    revisits = narrow.select("page_id", *same, F.col("first").alias("_first")).distinct()
    return (
        rows.join(revisits, ["page_id", *same], "left")
        .select(
            F.concat(F.lit(PAGE_URI), F.col("page_id").cast("string")).alias("record_id"),
            F.when(F.col("_first").isNull(), "response").otherwise("revisit").alias("record_type"),
            "target_uri",
            F.concat(F.lit("sha1:"), "payload_digest").alias("payload_digest"),
            "payload_bytes",
            F.concat(F.lit(PAGE_URI), F.col("_first").cast("string")).alias("refers_to"),
            F.when(F.col("_first").isNull(), F.col("payload")).alias("payload"),
        )
    )


def register(spark: SparkSession) -> None:
    """Makes the format known to this session, with filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, path: str, smallest_revisit: int = 0) -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) to archives in the new folder ``path`` and reads all records back.

    Repeated rows of one page each give a record; an empty table gives an empty archive.
    """
    spark = pages.sparkSession
    register(spark)
    folder = path if "://" in path or not path.startswith("file:") else "file://" + path.removeprefix("file:")
    folder = folder if ":" in folder else f"file://{folder}"
    store, plain = pafs.FileSystem.from_uri(folder)
    store.create_dir(plain, recursive=True)
    page_records(pages, smallest_revisit).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").load(folder)
