"""Read web archives in the WARC format (ISO 28500) into a DataFrame of records."""

import gzip
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader, BytesIO
from typing import BinaryIO

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from farelex.llm.records import map_records

RECORD_SCHEMA = """archive string, record_id string, warc_type string, url string,
    fetched_at timestamp, profile string, refers_to string, payload_digest string,
    truncated string, status int, headers array<struct<name: string, value: string>>,
    payload binary, error string"""

# Maps output columns to the WARC header fields they are copied from.
_WARC_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "url": "warc-target-uri",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_GZIP_MAGIC = b"\x1f\x8b"
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,9}")
_SCHEME_AUTHORITY_PATTERN = re.compile(r"\A[^:/]+:(?://[^/]*)?")


def read_warc(
    spark: SparkSession, path: str, filesystem: FileSystem | None = None
) -> DataFrame:
    """Read the records of all archives under ``path``. See ``parse_archives`` for the output.

    Spark lists the files and distributes them across tasks. Files of any size are streamed a few
    records at a time if they are on a mounted directory or can be opened with ``filesystem``, an
    Arrow file system rooted at the bucket or host of ``path``. Otherwise each file is loaded in
    full by Spark's ``binaryFile`` reader, which has a 2 GB limit.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    paths = files.select("path")
    if filesystem is None and not paths.filter("path NOT LIKE 'file:%'").isEmpty():
        return parse_archives(files)
    fs = filesystem or LocalFileSystem()

    def parse(path_rows: Iterator[dict]) -> Iterator[dict]:
        for file in path_rows:
            fs_path = _SCHEME_AUTHORITY_PATTERN.sub("", file["path"])
            with fs.open_input_stream(fs_path, compression=None) as stream:
                yield from _read_archive(file["path"], stream)

    return map_records(paths, parse, RECORD_SCHEMA)


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped ``(path, content)`` archives into ``RECORD_SCHEMA`` records.

    An HTTP message is split into ``status``, ``headers`` and the raw ``payload``; any other block
    is stored entirely as payload. Corrupt data yields a row with an ``error``, and parsing resumes
    at the next record, if any. Null and empty archives yield no records, unparseable dates become
    null, and other columns are ignored.
    """

    def parse(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            yield from _read_archive(file["path"], BytesIO(file["content"] or b""))

    return map_records(archives.select("path", "content"), parse, RECORD_SCHEMA)


def _read_archive(path: str | None, raw_stream: BinaryIO) -> Iterator[dict]:
    stream = BufferedReader(raw_stream)
    is_gzipped = stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
    try:
        for record in _read_records(gzip.open(stream) if is_gzipped else stream):
            yield {"archive": path, **record}
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield {"archive": path, "error": "broken compression"}


def _read_records(stream: BinaryIO) -> Iterator[dict]:
    in_corrupt_region = False
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            record = _read_record(stream)
            in_corrupt_region = "error" in record
            yield record
        elif line.strip() and not in_corrupt_region:
            in_corrupt_region = True
            yield {"error": "bytes outside any record"}


def _read_record(stream: BinaryIO) -> dict:
    fields = {name.lower(): value for name, value in _read_headers(stream)}
    record = {column: fields.get(name) for column, name in _WARC_HEADER_FIELDS.items()}
    record["fetched_at"] = _parse_timestamp(fields.get("warc-date", ""))
    if not _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", "")):
        return record | {"error": "no valid length"}
    length = int(fields["content-length"])
    block = stream.read(length)
    if len(block) < length:
        record["error"] = "cut short"
    if not (status_match := _STATUS_LINE_PATTERN.match(block)):
        return record | {"payload": block}
    message = BytesIO(block)
    message.readline()
    headers = _read_headers(message)
    return record | {
        "status": int(status_match[1]),
        "headers": headers,
        "payload": message.read(),
    }


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read header fields up to the next empty line, unfolding indented continuation lines."""
    headers = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and headers:
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip()}"))
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def _parse_timestamp(value: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
