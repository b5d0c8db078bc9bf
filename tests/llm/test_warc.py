"""Tests for WARC parsing and revisit resolution. All records, including corrupt ones, are synthetic."""

import gzip
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import col

from farelex.llm import revisits, warc
from tests.llm import corpus

START = datetime(2024, 1, 1, tzinfo=UTC)
NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
ETAG_HEADERS = [("ETag", '"1"')]


def build_warc_record(name, block, warc_type="response", day=1, length=None):
    header = (
        f"WARC/1.1\r\nwarc-type: {warc_type}\r\nWARC-Record-ID: {name}\r\n"
        f"WARC-Date: 2024-01-{day:02}T00:00:00Z\r\nWARC-Target-URI: http://a.test/\r\n"
        f"Content-Length: {len(block) if length is None else length}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def response(name, url, second, headers=ETAG_HEADERS, **more):
    fetched_at = None if second is None else START + timedelta(seconds=second)
    fields = {
        "record_id": name,
        "url": url,
        "fetched_at": fetched_at,
        "headers": headers,
    }
    return {
        "warc_type": "response",
        "status": 200,
        "payload": name.encode(),
        **fields,
        **more,
    }


def revisit(name, url, second, headers=ETAG_HEADERS, **more):
    fields = {
        "warc_type": "revisit",
        "profile": NOT_MODIFIED_PROFILE,
        "status": 304,
        "payload": b"",
    }
    return response(name, url, second, headers, **fields | more)


def collect_resolved_revisits(spark, records, **options):
    df = corpus.add_conflicting_columns(
        spark.createDataFrame(records, warc.RECORD_SCHEMA), "resolution"
    )
    return revisits.resolve_revisits(df, **options).collect()


def test_reads_archives_and_resolves_revisits_across_files(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 50_000
    response_record = build_warc_record(
        "full", b'HTTP/1.1 200 OK\r\nETag: "1"\r\nX-Long: a\r\n  b\r\n\r\n' + body
    )
    revisit_record = build_warc_record(
        "again", b'HTTP/1.1 304 Not Modified\r\netag: "1"\r\n\r\n', "revisit", day=2
    )
    info_record = build_warc_record("info", b"software: none", "warcinfo", day=99)
    (tmp_path / "later").mkdir()
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(info_record) + gzip.compress(response_record)
    )
    (tmp_path / "later" / "b.warc").write_bytes(revisit_record)
    records = revisits.resolve_revisits(warc.read_warc(spark, str(tmp_path)))
    rows_by_id = {row.record_id: row for row in records.collect()}
    assert (rows_by_id["info"].payload, rows_by_id["info"].fetched_at) == (
        b"software: none",
        None,
    )
    assert rows_by_id["full"].payload == rows_by_id["again"].payload == body
    assert rows_by_id["again"].headers == [("X-Long", "a b"), ("etag", '"1"')]
    assert rows_by_id["again"].original_fetched_at.astimezone(UTC) == START


@pytest.mark.parametrize(
    "filesystem", [None, SubTreeFileSystem("/", LocalFileSystem())]
)
def test_streams_files_exceeding_binary_file_max_length(
    spark, setting, tmp_path, filesystem
):
    records = [
        build_warc_record(str(n), b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * n)
        for n in range(300)
    ]
    compressed = b"".join(map(gzip.compress, records))
    contents = {
        "a b%20#.warc": b"".join(records),
        "c.warc.gz": compressed,
        "cut.gz": compressed[:-40],
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = warc.parse_archives(
        spark.read.format("binaryFile").load(str(tmp_path))
    ).collect()
    setting("spark.sql.sources.binaryFile.maxLength", "1000")
    streamed = warc.read_warc(spark, str(tmp_path), filesystem).collect()
    assert Counter(map(str, streamed)) == Counter(map(str, expected))
    assert Counter(row.error for row in streamed) == {
        None: 899,
        "broken compression": 1,
    }


def test_parser_reports_corruption_and_continues(spark):
    valid_record = build_warc_record("sound", b"text")
    contents = {
        "noise": b"noise\r\nmore\r\n" + valid_record,
        "length": build_warc_record("bad", b"text", length="many") + valid_record,
        "short": valid_record + build_warc_record("cut", b"text", length=500),
        "zip": gzip.compress(valid_record) + gzip.compress(valid_record)[:15],
        "empty": b"",
        None: None,
    }
    archives = spark.createDataFrame(
        list(contents.items()), "path string, content binary"
    )
    actual = (
        warc.parse_archives(archives).select("archive", "record_id", "error").collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        [
            *((name, "sound", None) for name in ("noise", "length", "short", "zip")),
            ("noise", None, "bytes outside any record"),
            ("length", "bad", "no valid length"),
            ("short", "cut", "cut short"),
            ("zip", None, "broken compression"),
        ]
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://me@A.Test.:80?b=2&&a=1#top": "http://a.test/?a=1&b=2",
        " <https://a.test:443/Path> ": "https://a.test/Path",
        "https://a.test:80/x?": "https://a.test:80/x",
        "a.test/x": None,
        None: None,
    }
    urls = spark.createDataFrame(zip(expected), "url string")
    assert (
        dict(urls.select("url", revisits.canonicalize_url(col("url"))).collect())
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_as_of_join_matches_brute_force_when_hot_url_spans_partitions(spark):
    rng, records = random.Random(0), []
    for index in range(1500):
        site = "hot" if index % 3 else f"{rng.choice('aiz')}{index % 40}"
        url = f"http://{site}.test/"
        make_record = (
            response if rng.random() < (0.004 if "hot" in url else 0.3) else revisit
        )
        records.append(make_record(f"{index:04}", url, rng.randrange(60)))
    actual = collect_resolved_revisits(spark, records)
    assert len(actual) == len(records)
    responses = [record for record in records if record["status"] == 200]
    for row in (row for row in actual if row.warc_type == "revisit"):
        earlier_responses = [
            (record["fetched_at"], record["record_id"])
            for record in responses
            if record["url"] == row.url
            and record["fetched_at"] < row.fetched_at.astimezone(UTC)
        ]
        original_id = max(earlier_responses, default=(None, None))[1]
        assert (row.original_record_id, row.payload) == (
            original_id,
            (original_id or "").encode(),
        )
        assert row.resolution == ("resolved" if original_id else "no_earlier_response")


def test_resolution_checks_validators_merges_headers_and_handles_edge_cases(spark):
    url = "http://a.test/"
    last_modified = [("Last-Modified", "Monday")]
    stored_headers = [
        *ETAG_HEADERS,
        *last_modified,
        ("Content-Length", "4"),
        ("Vary", "a"),
        ("VARY", "b"),
    ]
    revisit_headers = [
        ("etag", 'W/"1"'),
        ("Content-Length", "0"),
        ("Set-Cookie", "x"),
        ("vary", "c"),
    ]
    cases = {
        "resolved": [
            revisit("weak", "HTTP://A.test:80#x", 9, revisit_headers),
            *[revisit("by date", url, 9, last_modified)] * 2,
            revisit("by digest", url, 9, None, payload_digest="sha1:A", status=None),
        ],
        "validator_mismatch": [
            revisit("other tag", url, 9, [("ETag", '"0"'), *last_modified]),
            revisit("other date", url, 9, [("Last-Modified", "Friday")]),
            revisit("other digest", url, 9, payload_digest="sha1:B"),
            revisit("other record", url, 9, refers_to="older"),
        ],
        "no_validator": [revisit("bare", url, 9, [None, (None, None), ("ETag", "")])],
        "no_earlier_response": [
            revisit("simultaneous", url, 0),
            revisit("undated", url, None),
            revisit("nowhere", None, 9),
        ],
        None: [
            response("older", url, 0, [("ETag", '"0"')]),
            response("full", url, 1, stored_headers, payload_digest="sha1:A"),
            response("missing", url, 2, status=404),
            response("partial", url, 3, truncated="length"),
            response("placeless", None, 1),
            revisit(
                "same payload", url, 9, profile="identical-payload-digest", status=200
            ),
            {"record_id": None},
        ],
    }
    records = [record for group in cases.values() for record in group]
    actual = collect_resolved_revisits(spark, records)
    expected = [
        (record["record_id"], resolution)
        for resolution in cases
        for record in cases[resolution]
    ]
    assert Counter((row.record_id, row.resolution) for row in actual) == Counter(
        expected
    )
    assert corpus.are_conflicting_columns_preserved(actual)
    rows_by_id = {row.record_id: row for row in actual}
    assert rows_by_id["weak"].headers == [
        *last_modified,
        ("Content-Length", "4"),
        revisit_headers[0],
        revisit_headers[3],
    ]
    assert (rows_by_id["by digest"].status, rows_by_id["by digest"].headers) == (
        200,
        stored_headers,
    )
    assert (rows_by_id["other tag"].status, rows_by_id["other tag"].payload) == (
        304,
        b"",
    )
    actual = collect_resolved_revisits(spark, records, require_validator=False)
    lenient_payloads = {row.record_id: row.payload for row in actual}
    assert (lenient_payloads["bare"], lenient_payloads["other tag"]) == (b"full", b"")


def test_empty_input(spark):
    archives = spark.createDataFrame([], "path string, content binary")
    assert revisits.resolve_revisits(warc.parse_archives(archives)).collect() == []
