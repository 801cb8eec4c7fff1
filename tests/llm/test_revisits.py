"""Test WARC revisit resolution on a synthetic crawl, using explicit cases and a brute-force search."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tarnhouse.llm.revisits import canonical_url, parse_records, resolve_revisits
from tests.llm.corpora import add_conflicting_columns
from tests.support import to_multiset, create_df

RECORDS_SCHEMA = """
    record_id string, warc_type string, profile string, target_uri string, warc_date timestamp,
    http_status int, http_headers array<struct<name: string, value: string>>, payload binary"""
PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def moment(seconds):
    return None if seconds is None else EPOCH + timedelta(seconds=seconds)


def make_response(record_id, url, seconds, headers=(), payload=b"body", status=200):
    return (record_id, "response", None, url, moment(seconds), status, headers, payload)


def make_revisit(record_id, url, seconds, headers=(), profile=PROFILE):
    return (record_id, "revisit", profile, url, moment(seconds), 304, headers, None)


def run_resolve_revisits(spark, records):
    return resolve_revisits(
        add_conflicting_columns(create_df(spark, RECORDS_SCHEMA, records))
    )


def test_resolves_to_latest_prior_200_response_with_skewed_urls(spark, as_if_large):
    rng = random.Random(6)
    urls = ["http://hot/", "http://hot/", "http://a/", "http://b/", None]
    timestamps = [
        None,
        *(d * 86_400 + s for d in (-1, 0, 1, 40) for s in (0, 0.25, 0.5, 1, 86_399)),
    ]
    responses = [
        (f"r{n}", rng.choice(urls), rng.choice(timestamps), rng.choice([200, 200, 404]))
        for n in range(50)
    ]
    revisits = [(f"v{n}", rng.choice(urls), rng.choice(timestamps)) for n in range(150)]
    revisits += [("crowd", "http://hot/", 86_401)] * 40
    expected = []
    for record_id, url, revisit_ts in revisits:
        ok_responses = [
            (t, r)
            for r, u, t, status in responses
            if (u, status) == (url, 200) and t is not None
        ]
        if None in (url, revisit_ts):
            expected.append((record_id, "incomplete", None, None))
        elif prior_responses := [(t, r) for t, r in ok_responses if t < revisit_ts]:
            expected.append(
                (
                    record_id,
                    "resolved",
                    max(prior_responses)[1],
                    max(prior_responses)[1],
                )
            )
        else:
            expected.append((record_id, "no_earlier_response", None, None))
    records = [
        make_response(r, u, t, None, r.encode(), status)
        for r, u, t, status in responses * 2
    ]
    resolved_df = run_resolve_revisits(
        spark, records + [make_revisit(*row) for row in revisits]
    )
    actual_df = resolved_df.selectExpr(
        "record_id", "resolution", "response_id", "string(payload)"
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_checks_cache_validators_and_merges_only_allowed_headers(spark):
    etag = ("ETag", '"1"')
    weak_etag = ("etag", 'W/"1"')
    last_modified = ("Last-Modified", "Monday")
    cases = {
        "same": ([etag], [etag], "resolved"),
        "weak confirms strong": ([etag], [weak_etag], "resolved"),
        "strong needs strong": ([weak_etag], [etag], "validator_mismatch"),
        "tag before date": (
            [etag, last_modified],
            [("ETag", '"2"'), last_modified],
            "validator_mismatch",
        ),
        "date": ([etag, last_modified], [last_modified], "resolved"),
        "other date": (
            [last_modified],
            [("Last-Modified", "Friday")],
            "validator_mismatch",
        ),
        "one-sided": ([etag], [None, (None, "x")], "no_common_validator"),
    }
    stored_headers = [
        ("Content-Length", "9"),
        ("Vary", "a"),
        ("Vary", "b"),
        ("Hop", "old"),
        ("Via", "s"),
    ]
    updated_headers = [
        ("content-length", "0"),
        ("VARY", "c"),
        ("Connection", "close, Hop"),
        ("Hop", "new"),
    ]
    large_payload = bytes(range(256)) * 8_000
    records = [
        make_response(
            None, "https://www.Site.org:443?b=1&a=2", 1, stored_headers, large_payload
        )
    ]
    records += [
        make_revisit(
            "merge",
            "http://site.org/?a=2&utm_id=x&b=1#top",
            2,
            updated_headers,
            profile=None,
        )
    ]
    records += [
        make_revisit(
            "other kind", "http://site.org/", 2, profile="identical-payload-digest"
        )
    ]
    for n, (name, (response_headers, revisit_headers, _)) in enumerate(cases.items()):
        url = f"http://{n}/"
        records += [
            make_response("r", url, 1, response_headers, None),
            make_revisit(name, url, 2, revisit_headers),
        ]

    rows_by_id = {
        row.record_id: row for row in run_resolve_revisits(spark, records).collect()
    }
    merged = rows_by_id.pop("merge")
    assert merged.http_headers == [
        stored_headers[0],
        *stored_headers[3:],
        ("VARY", "c"),
    ]
    assert merged.payload == large_payload
    assert {
        name: (row.resolution, row.payload) for name, row in rows_by_id.items()
    } == {
        name: (resolution, b"" if resolution == "resolved" else None)
        for name, (*_, resolution) in cases.items()
    }


def test_canonical_urls(spark):
    expected = {
        "HTTPS://user@WWW.Example.org.:443/A/b?z=1&&fbclid=9&a#x": "example.org/A/b?a&z=1",
        " http://example.org:8080?utm_medium=a ": "example.org:8080/",
        "dns:example.org": None,
        None: None,
    }
    urls_df = create_df(spark, "url string", [(url,) for url in expected])
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == expected
    )


def test_parses_raw_records_and_preserves_payload_bytes(spark):
    body = b"\xff\x00\r\n\r\nbinary\r\n\r\n"
    http_block = (
        b'HTTP/1.1 200 OK\r\nETag:  "1"\r\nLink: <a:b>;\r\n\trel=c\r\n\r\n' + body
    )
    warc_header = (
        "WARC/1.0\r\nwarc-type: Response\r\nWARC-Record-ID: <urn:1>\r\n"
        "WARC-Target-URI: <http://é/>\r\n"
        f"WARC-Date: 1970-01-01T00:00:01.5Z\r\nContent-Length: {len(http_block)}\r\n\r\n"
    )
    record = warc_header.encode() + http_block + b"\r\n\r\n"
    # The second record is intentionally malformed.
    raw_df = create_df(spark, "record binary", [(record,), (b"\xfe",), (None,)])
    parsed = (
        parse_records(raw_df)
        .withColumn("warc_date", F.unix_millis("warc_date"))
        .collect()
    )
    headers = [("ETag", '"1"'), ("Link", "<a:b>; rel=c")]
    assert parsed[0] == (
        "urn:1",
        "response",
        None,
        "http://é/",
        1_500,
        200,
        headers,
        body,
    )
    assert parsed[1:] == [(None,) * 8] * 2


def test_empty_table(spark):
    assert run_resolve_revisits(spark, []).isEmpty()
