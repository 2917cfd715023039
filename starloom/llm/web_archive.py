"""WARC archives of web pages with a two-level index of captures, written and read by Spark tasks.

Archives are files of single gzip members, one for each record. A payload is stored once:
the page with the smallest id has it in a ``response`` record, the others point there with
``revisit`` records. The index lists captures by reversed-host URL key in compressed blocks
of ``BLOCK`` lines; a sparse directory, sorted too, holds each block's first and last key and
its place. A lookup filters the directory for the blocks that may hold its keys, finds the
keys in them by bisection, and then reads only the byte ranges of their records. Every read
goes that way; one of all captures has no bounds.

Tasks write under names of their own attempt, and only files of attempts that succeeded are
in the index, so that lost executors do no harm. NULL payloads are empty and NULL URLs have
an empty key. Of repeated rows one is the response. An empty table gives empty archives. A
payload is held in memory whole, one at a time, however long it is.
"""

from __future__ import annotations

import json
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from hashlib import sha1
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import read_table, stored, with_row_id
from starloom.session import new_work_dir

BLOCK = 1_000
DATE = "1970-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
PLACE = "file string, start long, size long"


@dataclass
class Archive:
    """Where the files are, and the directory: first_key, last_key, file, start, size of each index block."""

    root: str
    directory: DataFrame


def url_key(url: str | None) -> str:
    """http://www.example.org/a?b -> org,example,www)/a?b; what can't be parsed is its own key."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split("."))) + (f":{parts.port}" if parts.port else "")
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if host else url or ""


def digest_text(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def compress(data: bytes) -> bytes:
    """One gzip member."""
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page_id, url, payload: bytes | None, digest: str, size: int, refers_to) -> bytes:
    """A response with its payload, or a revisit (payload None) of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = [("WARC-Type", "revisit" if payload is None else "response"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", DATE)]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(c if c > "\x1f" else f"%{ord(c):02X}" for c in url)))
    if payload is None:
        fields += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", f"<urn:page:{'' if refers_to is None else refers_to}>")]
    body = http + (payload or b"")
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's fields, the length that its page's payload has, and the payload it holds itself."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b": ")[2]), payload


def number(uri: str | None) -> int | None:
    text = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text else None


class NewFile:
    """A file of this task's attempt under ``root``, opened at the first write."""

    def __init__(self, root: str, kind: str):
        self.files, path = fs.FileSystem.from_uri(root)
        self.name, self.at, self.out = f"{kind}-{TaskContext.get().taskAttemptId()}", 0, None
        self.path = f"{path}/{self.name}"

    def put(self, data: bytes) -> int:
        """Where the data begins."""
        if self.out is None:
            self.files.create_dir(self.path.rpartition("/")[0], recursive=True)
            self.out = self.files.open_output_stream(self.path)
        self.out.write(data)
        self.at += len(data)
        return self.at - len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


class Ranges:
    """Reads byte ranges of files under ``root``; the last file stays open."""

    def __init__(self, root: str):
        self.files, self.path = fs.FileSystem.from_uri(root)
        self.name, self.source = None, None

    def read(self, name: str, start: int, size: int) -> bytes:
        if name != self.name:
            self.name, self.source = name, self.files.open_input_file(f"{self.path}/{name}")
        return zlib.decompress(self.source.read_at(size, start), 31)


def write_archive(pages: DataFrame, least_bytes: int = 0) -> Archive:
    """Write ``pages`` (page_id, url, payload as binary). Payloads under ``least_bytes`` are never revisits."""
    root = new_work_dir(pages.sparkSession, "warc")
    pages = with_row_id(pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    first = F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "row_id")).alias("first")
    held = pages.join(pages.groupBy("digest").agg(first), "digest")
    own = (F.col("row_id") == F.col("first.row_id")) | (F.length("payload") < least_bytes)
    records = held.select("page_id", "url", "digest", F.length("payload").alias("size"), F.when(own, F.col("payload")).alias("payload"), F.col("first.page_id").alias("refers_to"))

    def write(batches):
        file = NewFile(root, "archive")
        for batch in batches:
            keys, starts, sizes = [], [], []
            for r in batch.to_pylist():
                data = compress(record(r["page_id"], r["url"], r["payload"], b32encode(r["digest"]).decode(), r["size"], r["refers_to"]))
                keys.append(url_key(r["url"]))
                starts.append(file.put(data))
                sizes.append(len(data))
            yield pa.record_batch([pa.array(keys, pa.string()), pa.array([file.name] * len(keys), pa.string()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())], names=["key", "file", "start", "size"])
        file.close()

    places = stored(records.mapInArrow(write, f"key string, {PLACE}"), "warc-places")

    def index(batches):
        file, held = NewFile(root, "index"), []

        def block():
            data = compress("\n".join(json.dumps(x) for x in held).encode())
            return pa.record_batch([[held[0][0]], [held[-1][0]], [file.name], [file.put(data)], [len(data)]], names=["first_key", "last_key", "file", "start", "size"])

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(line)
                if len(held) == BLOCK:
                    yield block()
                    held.clear()
        if held:
            yield block()
        file.close()

    ordered = places.repartitionByRange("key", "file", "start").sortWithinPartitions("key", "file", "start")
    return Archive(root, stored(ordered.mapInArrow(index, f"first_key string, last_key string, {PLACE}"), "warc-directory"))


def capture(fields: dict[str, str], size: int, payload: bytes) -> tuple:
    kind = fields["WARC-Type"]
    digest = digest_text(payload) if kind == "response" else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), len(payload) if kind == "response" else size, digest, kind, number(fields.get("WARC-Refers-To"))


def blocks_between(archive: Archive, first: str | None, last: str | None) -> DataFrame:
    """The directory's rows for the blocks that may hold keys from ``first`` to ``last``; None is no bound."""
    found = archive.directory
    if first is not None:
        found = found.where(F.col("last_key") >= first)
    return found if last is None else found.where(F.col("first_key") <= last)


def places_between(block: bytes, first: str | None, last: str | None) -> list[list]:
    """File, start and size of the records that a block lists under keys from ``first`` to ``last``, in file order."""
    lines = [json.loads(line) for line in block.decode().split("\n")]
    begin = 0 if first is None else bisect_left(lines, first, key=lambda line: line[0])
    end = len(lines) if last is None else bisect_right(lines, last, key=lambda line: line[0])
    return sorted(line[1:] for line in lines[begin:end])


def read_archive(archive: Archive, first: str | None = None, last: str | None = None, payloads: bool = False) -> DataFrame:
    """The captures with URL keys from ``first`` to ``last`` (None: no bound), read back from the archives.

    With ``payloads``, also the payload that each record holds itself; that of a revisit is empty.
    """
    root, columns = archive.root, f"{CAPTURE}, payload binary" if payloads else CAPTURE
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in columns.split(", ")]

    def read(batches):
        blocks, records = Ranges(root), Ranges(root)
        for batch in batches:
            for file, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                places = places_between(blocks.read(file, start, size), first, last)
                step = 1 if payloads else BLOCK
                for at in range(0, len(places), step):
                    parsed = (parse(records.read(*place)) for place in places[at : at + step])
                    rows = [(*capture(*p), p[2]) if payloads else capture(*p) for p in parsed]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    found = blocks_between(archive, first, last).select("file", "start", "size")
    return found.repartition(F.col("file"), F.col("start")).mapInArrow(read, columns)


def look_up(archive: Archive, url: str) -> DataFrame:
    """The captures of a URL, with payloads."""
    return read_archive(archive, url_key(url), url_key(url), payloads=True)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to archives and read back."""
    pages = read_table(spark, source_dir, "pages").select(F.col("page_id").cast("long").alias("page_id"), "url", F.encode("html", "UTF-8").alias("payload"))
    return read_archive(write_archive(pages)).drop("url")
