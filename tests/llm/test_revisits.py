"""Tests for WARC parsing and revisit resolution. All archive records are synthetic."""

import gzip
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from samplewatch.llm import warc
from samplewatch.llm.revisits import resolve_revisits
from samplewatch.llm.urls import canonical_url
from tests.llm.corpus import to_sorted_tuples, table, with_conflicting_columns

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(record_id, url, timestamp, status, *headers, payload=b"", fields=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
        if status
        else b""
    )
    date = (
        None
        if timestamp is None
        else f"{datetime.fromtimestamp(timestamp, UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    record_type = "revisit" if status in (304, None) else "response"
    warc_fields = {
        "Type": record_type,
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": date,
    }
    lines = [f"WARC-{field}: {value}" for field, value in warc_fields.items() if value]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, *fields, f"Content-Length: {len(block)}", "", ""]
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_warc_records(spark, records):
    return warc.parse_records(
        table(spark, [(raw_record,) for raw_record in records], "record binary")
    )


def test_canonical_urls(spark):
    cases = {
        " <HTTP://user:x@Example.COM.:80#top>": "http://example.com/",
        "https://example.com:0443/a/./b/../C/..?b=2&utm_source=x&a=9&&a=1": "https://example.com/a/?a=9&a=1&b=2",
        "https://example.com:80/../%7euser/%2f%zz%/.x?": "https://example.com:80/~user/%2F%zz%/.x",
        "http://[::1]:8080//a/": "http://[::1]:8080//a/",
        "/relative": None,
        "": None,
        None: None,
    }
    urls = table(spark, [(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_random_crawl_with_skewed_urls_matches_brute_force(spark, as_if_large):
    choice = random.Random(0).choice
    visits = [
        (
            f"r{n:03}",
            choice("aaaaabcdefg"),
            900 * choice(range(40)),
            choice([200, 304, 304, 404]),
            n % 2,
        )
        for n in range(400)
    ]
    expected = []
    for record_id, page, timestamp, _, version in (
        visit for visit in visits if visit[3] == 304
    ):
        prior_responses = [
            (ts, prior_id, v)
            for prior_id, p, ts, status, v in visits
            if (p, status) == (page, 200) and ts < timestamp
        ]
        _, response_id, stored_version = max(
            prior_responses, default=(None, None, None)
        )
        outcome = (
            "no_response"
            if not prior_responses
            else "resolved" if stored_version == version else "validator_mismatch"
        )
        expected.append(
            (
                record_id,
                response_id,
                outcome,
                response_id if outcome == "resolved" else None,
            )
        )
    records = [
        record(
            record_id,
            f"http://X.example/{page}#{record_id}",
            timestamp,
            status,
            f'ETag: "{version}"',
            payload=record_id.encode(),
        )
        for record_id, page, timestamp, status, version in visits
    ]
    result = resolve_revisits(parse_warc_records(spark, records)).withColumn(
        "payload", F.col("payload").cast("string")
    )
    assert to_sorted_tuples(
        result.select("record_id", "response_id", "outcome", "payload")
    ) == to_sorted_tuples(expected)


def test_validators_and_merged_headers(spark):
    url = "http://x.example/"
    digest = "WARC-Payload-Digest: sha1:AB"
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    stored_headers = [
        'ETag: "1"',
        last_modified,
        "Content-Length: 2",
        "Link: a",
        "LINK: b",
        "X-Hop: kept",
    ]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "link: c,\r\n\td",
        "Connection: close, X-Hop",
        "X-Hop: no",
        "Age: 3",
    ]
    records = [
        record(
            "full", url, 1, 200, *stored_headers, payload=b"\xff\x00", fields=[digest]
        ),
        record("cut", url, 2, 200, 'ETag: "2"', fields=["WARC-Truncated: length"]),
        record("by etag", url, 3, 304, *revisit_headers),
        record("by date", url, 3, 304, last_modified),
        record("by digest", url, 3, None, fields=[NOT_MODIFIED_HEADER, digest]),
        record("etag first", url, 3, 304, 'ETag: "2"', last_modified),
        record("bare", url, 3, 304),
        record(
            "other profile",
            url,
            3,
            None,
            fields=["WARC-Profile: x/identical-payload-digest"],
        ),
    ]
    rows_by_id = {
        row.record_id: row
        for row in resolve_revisits(parse_warc_records(spark, records)).collect()
    }
    assert {
        record_id: (row.validator, row.outcome, row.payload)
        for record_id, row in rows_by_id.items()
    } == {
        "by etag": ("etag", "resolved", b"\xff\x00"),
        "by date": ("last_modified", "resolved", b"\xff\x00"),
        "by digest": ("payload_digest", "resolved", b"\xff\x00"),
        "etag first": ("etag", "validator_mismatch", None),
        "bare": (None, "no_validator", None),
    }
    merged_headers = [
        last_modified,
        "Content-Length: 2",
        "X-Hop: kept",
        'etag: W/"1"',
        "link: c, d",
        "Age: 3",
    ]
    assert [
        list(map(": ".join, rows_by_id[record_id].headers))
        for record_id in ("by etag", "by digest")
    ] == [merged_headers, stored_headers]
    lenient_df = resolve_revisits(
        parse_warc_records(spark, records), accept_unvalidated=True
    )
    assert lenient_df.where("record_id = 'bare'").first().outcome == "resolved"


def test_edge_case_rows(spark):
    url = "http://x.example/"
    etag = 'ETag: "1"'
    large_payload = bytes(range(256)) * 20_000
    records = 2 * [
        record(None, url, 1, 200, etag, payload=large_payload),
        record("twice", url, 2, 304, etag),
    ]
    records += [
        record("empty", f"{url}e", 1, 200, etag),
        record(None, f"{url}e", 2, 304, etag),
        None,
        b"",
        b"\xff junk",
    ]
    records += [
        record("no url", None, 2, 304, etag),
        record("no time", url, None, 304, etag),
    ]
    records += [record("tie", url, 1, 304, etag)]
    result = resolve_revisits(
        with_conflicting_columns(parse_warc_records(spark, records))
    )
    assert to_sorted_tuples(
        result.select("record_id", "outcome", F.length("payload"))
    ) == to_sorted_tuples(
        [
            ("no url", "no_url_or_time", None),
            ("no time", "no_url_or_time", None),
            ("tie", "no_response", None),
        ]
        + [(None, "resolved", 0), *2 * [("twice", "resolved", len(large_payload))]]
    )


def test_empty_input(spark):
    assert not resolve_revisits(parse_warc_records(spark, [])).collect()


def test_reads_plain_and_gzipped_archives_and_reports_truncated_file(spark, tmp_path):
    payloads = {
        "a": record("inner", "http://x.example/", 1, 200),
        "b": b"\r\n\r\n\xff",
        "c": b"",
    }
    records = [
        record(record_id, "http://x.example/é", 1, 200, payload=payload)
        for record_id, payload in payloads.items()
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(records))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = warc.read_records(spark, str(tmp_path)).collect()
    assert sorted((row.record_id, bytes(row.payload)) for row in rows) == sorted(
        2 * list(payloads.items())
    )

    (tmp_path / "cut.warc").write_bytes(records[0][:-20])
    with pytest.raises(PythonException, match="cut.warc isn't a whole web archive"):
        warc.read_records(spark, str(tmp_path)).collect()
