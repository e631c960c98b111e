"""Gzip archive files of a crawl: pages at known offsets, and an index of files that came without one.

An archive file is a sequence of gzip members with one WARC record each. A
member is read in pieces from where it starts, so that a page costs what its
own record holds, however large the file is. Files lie in storage, or as
``path, content`` rows of a table; readers work the same on both.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from typing import BinaryIO

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.sources.stories import full_uri

PIECE = 1 << 16
HEAD = 1 << 20  # longer record and HTTP heads are not read to their end
PAGES_AT_ONCE = 200

INDEX_SCHEMA = ("surt_url string, ts timestamp, original_url string, mime string, status int, digest string, length long, "
                "offset long, filename string")
INDEX_HEADER = " CDX N b a m s k r M S V g"


def read_member(stream: BinaryIO, offset: int) -> bytes | None:
    """The unpacked gzip member that starts at ``offset``; None if there is none or it is damaged or cut off."""
    stream.seek(offset)
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        piece = stream.read(PIECE)
        if not piece:
            return None
        try:
            parts.append(member.decompress(piece))
        except zlib.error:
            return None
    return b"".join(parts)


def members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Offset, packed size and first unpacked bytes of each gzip member, up to the first damaged or cut-off one."""
    offset, rest = 0, b""
    while True:
        member, size, head = zlib.decompressobj(31), 0, b""
        while not member.eof:
            piece = rest or stream.read(PIECE)
            if not piece:
                return
            try:
                unpacked = member.decompress(piece)
            except zlib.error:
                return
            rest = member.unused_data
            size += len(piece) - len(rest)
            if len(head) < HEAD:
                head += unpacked
        yield offset, size, head
        offset += size


def split_head(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, headers by lower-case name, and body of a WARC record or HTTP message."""
    head, _, body = message.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        headers.setdefault(name.strip().lower(), value.strip())
    return first, headers, body


def _joined_chunks(body: bytes) -> bytes:
    """Undoes chunked transfer; a broken chunk ends the body."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"\s*([0-9A-Fa-f]+)", body[at:end]) if end >= 0 else None
        if not size or not int(size[1], 16):
            return b"".join(parts)
        at = end + 2 + int(size[1], 16)
        parts.append(body[end + 2:at])
        at += 2


def _unpacked(body: bytes, encoding: str) -> bytes:
    """Undoes one content encoding; unknown ones stay, damaged bodies end where the damage begins."""
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return body
    bits = 31 if "gzip" in encoding else 15 if body[:1] and body[0] & 15 == 8 else -15
    stream, parts = zlib.decompressobj(bits), []
    try:
        for at in range(0, len(body), PIECE):
            parts.append(stream.decompress(body[at:at + PIECE]))
    except zlib.error:
        pass
    return b"".join(parts)


def page_text(record: bytes) -> str | None:
    """The HTTP body of a WARC record as text, encodings undone; None if the record is shorter than it says."""
    _, warc, message = split_head(record)
    size = warc.get("content-length", "")
    if size.isdecimal():
        if len(message) < int(size):
            return None
        message = message[:int(size)]
    _, http, body = split_head(message)
    if http.get("transfer-encoding", "").lower() == "chunked":
        body = _joined_chunks(body)
    for encoding in reversed(http.get("content-encoding", "").lower().split(",")):
        body = _unpacked(body, encoding.strip())
    charset = re.search(r"charset\s*=\s*[\"']?([^\s\"';]+)", http.get("content-type", ""), re.I)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, ValueError):
        return body.decode("utf-8", "replace")


def surt_key(url: str) -> str:
    """Canonical key of a URL: reversed host labels, path and sorted query, all in lower case.

    ``https://www.ex.com/p?b=1&a=2#t`` gives ``com,ex)/p?a=2&b=1``.
    """
    address = re.sub(r"^[a-z][a-z0-9+.-]*://", "", url.lower()).partition("#")[0]
    host, rest = re.match(r"(?s)([^/?]*)(.*)", address).groups()
    path, mark, query = rest.partition("?")
    labels = host.removeprefix("www.").split(".")[::-1]
    return ",".join(labels) + ")" + path + mark + "&".join(sorted(query.split("&")))


def index_rows(stream: BinaryIO, filename: str) -> Iterator[tuple]:
    """One row of ``INDEX_SCHEMA`` for each response record of an archive file; missing values are None."""
    for offset, length, head in members(stream):
        _, warc, message = split_head(head)
        if warc.get("warc-type", "").lower() != "response":
            continue
        first, http, _ = split_head(message)
        status = re.match(r"HTTP/\S+\s+([0-9]{1,9})\b", first)
        try:
            ts = datetime.fromisoformat(warc.get("warc-date", ""))
        except ValueError:
            ts = None
        url = warc.get("warc-target-uri", "").strip("<>") or None
        digest = warc.get("warc-payload-digest", "").removeprefix("sha1:") or None
        mime = http.get("content-type", "").partition(";")[0].strip().lower() or None
        yield url and surt_key(url), ts, url, mime, int(status[1]) if status else None, digest, length, offset, filename


def from_table(content: bytes, _: str) -> BinaryIO:
    return io.BytesIO(content)


def from_storage(content: None, uri: str) -> BinaryIO:
    storage, path = FileSystem.from_uri(uri)
    return storage.open_input_file(path)


def archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files of a folder in storage, by name, with the address that executors open: ``path, uri``."""
    base = full_uri(spark.range(0), folder).replace("s3a://", "s3://", 1).rstrip("/")
    names = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select(
        F.regexp_extract("path", "[^/]+$", 0).alias("path"))
    return names.select("path", F.concat(F.lit(base + "/"), "path").alias("uri"), F.lit(None).cast("binary").alias("content"))


def _with_source(files: DataFrame) -> tuple[DataFrame, Callable]:
    if "uri" in files.columns:
        return files.select("path", "uri", "content"), from_storage
    return files.select("path", F.lit("").alias("uri"), "content"), from_table


def index_archives(files: DataFrame) -> DataFrame:
    """The capture index of archive files: a row for every response record that can be read.

    ``files`` has ``path`` and ``content``, or comes from ``archive_paths``.
    Reading a file ends at its first damaged or cut-off member. Files are read
    where they lie, each by one task.
    """
    rows, opened = _with_source(files)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in INDEX_SCHEMA.split(",")]
        for batch in batches:
            for path, uri, content in batch[["path", "uri", "content"]].itertuples(index=False):
                found = pd.DataFrame(index_rows(opened(content, uri), path), columns=columns)
                found["ts"] = pd.to_datetime(found["ts"], utc=True)
                yield found.astype({"status": "Int32"})

    return rows.mapInPandas(run, INDEX_SCHEMA)


def attach_pages(captures: DataFrame, files: DataFrame) -> DataFrame:
    """Adds ``html`` to captures: the page at their ``(filename, offset)``, null if its record is missing or cut off.

    ``files`` is as in ``index_archives``. The captures of a file, no more than
    it has records, meet it in one row; files whose captures are few enough to
    be sent to them do not move.
    """
    rows, opened = _with_source(files)
    columns = captures.columns
    wanted = captures.groupBy(F.col("filename").alias("path")).agg(F.collect_list(F.struct(*columns)).alias("captures"))
    pages = "html string, capture " + wanted.schema["captures"].dataType.elementType.simpleString()

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, content, found in batch[["uri", "content", "captures"]].itertuples(index=False):
                stream = opened(content, uri)
                found = sorted(map(dict, found), key=lambda capture: capture["offset"])
                for at in range(0, len(found), PAGES_AT_ONCE):
                    part = found[at:at + PAGES_AT_ONCE]
                    records = [read_member(stream, capture["offset"]) for capture in part]
                    yield pd.DataFrame({"html": [r if r is None else page_text(r) for r in records], "capture": part})

    read = wanted.join(rows, "path").mapInPandas(run, pages).select("capture.*", "html")
    missing = captures.join(rows.select(F.col("path").alias("filename")), "filename", "left_anti")
    return read.unionByName(missing.select(*columns, F.lit(None).cast("string").alias("html")))


def index_lines(index: DataFrame) -> DataFrame:
    """Index rows as text lines of 11 fields, sorted by key and time, behind the header; ``-`` marks a missing value."""
    field = lambda c: F.coalesce(F.regexp_replace(F.col(c).cast("string"), r"\s", "%20"), F.lit("-"))
    line = F.concat_ws(" ", field("surt_url"), F.coalesce(F.date_format("ts", "yyyyMMddHHmmss"), F.lit("-")), field("original_url"),
                       field("mime"), field("status"), field("digest"), F.lit("-"), F.lit("-"), field("length"), field("offset"),
                       field("filename"))
    lines = index.select(F.lit(1).alias("part"), "surt_url", "ts", "filename", "offset", line.alias("value"))
    header = index.sparkSession.range(1).select(F.lit(0).alias("part"), F.lit(INDEX_HEADER).alias("value"))
    return lines.unionByName(header, allowMissingColumns=True).orderBy("part", "surt_url", "ts", "filename", "offset").select("value")
