"""Tests for WARC revisit resolution. All crawl records are synthetic."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql.functions import col

from tarn.llm.revisits import resolve_revisits, with_payloads
from tarn.llm.urls import canonicalize_url
from tests.llm.corpus import table
from tests.support import NO_COALESCE_OR_BROADCAST_CONF, assert_same_rows, settings

SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp, profile string, truncated string, "
    "http_head string, payload binary"
)
PROFILES = "http://netpreserve.org/warc/1.1/revisit/"
MONDAY = "Last-Modified: Mon, 01 Feb 2021 00:00:00 GMT"
TUESDAY = "Last-Modified: Tue, 02 Feb 2021 00:00:00 GMT"


def at(hour):
    return (
        None
        if hour is None
        else datetime(2021, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hour)
    )


def response(name, url, hour, *fields, status=200, truncated=None):
    http_head = "\r\n".join([f"HTTP/1.1 {status} Some: reason", *fields])
    return (
        name,
        "response",
        url,
        at(hour),
        None,
        truncated,
        http_head,
        f"body of {name}".encode(),
    )


def revisit(name, url, hour, *fields, profile=PROFILES + "server-not-modified"):
    return (
        name,
        "revisit",
        url,
        at(hour),
        profile,
        None,
        "\r\n".join(["HTTP/1.1 304", *fields, "", ""]),
        None,
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://user:pw@WWW.Site.Example.:80?b=2&utm_source=x&&a=1#top": "site.example/?a=1&b=2",
        "<https://site.example:443/Path/>": "site.example/Path/",
        "https://site.example:80/a?gclid=1": "site.example:80/a",
        "http://[::1]:8080/x": "[::1]:8080/x",
        "http://site.example/%7eann/%41%2fb%c3%a9?%62=%3d&a=50%zz%": "site.example/~ann/A%2Fb%C3%A9?a=50%zz%&b=%3D",
        "http://site.example/../a/./b/%2E%2e/..c//d/..": "site.example/a/..c//",
        "http://site.example/%2541/.?next=/a/../b": "site.example/%2541/?next=/a/../b",
        "/no/host": None,
        "": None,
        None: None,
    }
    urls_df = table(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == cases


def test_candidate_selection_validator_matching_and_edge_case_rows(spark):
    etag = 'ETag: "1"'
    responses = [
        response("old", "a.example", 0, 'ETag: "0"'),
        response("tie 1", "a.example", 1, 'ETag: "other"'),
        *[response("tie 2", "https://www.a.example/", 1, etag, MONDAY)] * 2,
        response("failed", "a.example", 2, etag, status=503),
        response("cut", "a.example", 3, etag, truncated="length"),
        response(None, "a.example", 4, etag),
        response("undated", "a.example", None, etag),
        response("nowhere", None, 0, etag),
        response("same instant", "a.example", 5, etag),
        response("weak", "b.example", 0, 'ETag: W/"1"'),
    ]
    cases = [
        (
            revisit("same tag", "A.example#x", 5, 'etag:"1" ', TUESDAY),
            "resolved",
            "tie 2",
        ),
        (
            revisit("weak tag", "a.example", 5, 'ETag: W/"1"', profile=None),
            "resolved",
            "tie 2",
        ),
        *[(revisit(None, "a.example", 5, MONDAY), "resolved", "tie 2")] * 2,
        (
            revisit("older tag", "a.example", 5, 'ETag: "0"', MONDAY),
            "validator_mismatch",
            "tie 2",
        ),
        (revisit("other date", "a.example", 5, TUESDAY), "validator_mismatch", "tie 2"),
        (revisit("strong tag", "b.example", 5, etag), "validator_mismatch", "weak"),
        (
            revisit("bare", "b.example", 5, "ETag:", MONDAY),
            "no_common_validator",
            "weak",
        ),
        (revisit("too early", "a.example", 0, etag), "no_earlier_response", None),
        (revisit("no date", "a.example", None, etag), "no_earlier_response", None),
        (revisit("no url", None, 5, etag), "no_earlier_response", None),
    ]
    ignored_rows = [
        revisit(
            "digest",
            "a.example",
            5,
            etag,
            profile=PROFILES + "identical-payload-digest",
        ),
        (None,) * 8,
    ]
    rows = responses + [row for row, *_ in cases] + ignored_rows
    records_df = table(
        spark, [(*row, "mine", 1) for row in rows], f"{SCHEMA}, url string, latest int"
    )

    result_df = with_payloads(resolve_revisits(records_df), records_df).select(
        "record_id", "outcome", "response_id", "payload"
    )
    payload_by_outcome = {"resolved": b"body of tie 2"}
    assert_same_rows(
        result_df,
        [
            (row[0], outcome, response_id, payload_by_outcome.get(outcome))
            for row, outcome, response_id in cases
        ],
    )


def test_only_permitted_headers_are_updated(spark):
    long_header = "X-Long: " + "x" * 300_000
    stored_headers = [
        MONDAY,
        "Content-Length: 9",
        "Content-Type: text/html",
        "Link: a",
        "link: b",
        "X-Hop: old",
        long_header,
    ]
    revisit_headers = [
        MONDAY,
        "content-length: 0",
        "LINK: c,\r\n\td",
        "Link: e",
        "Connection: close, X-Hop",
        "X-Hop: new",
    ]
    revisit_headers += ["Proxy-Authenticate: Basic", "Content-Encoding: gzip"]
    rows = [
        response("r", "a.example", 0, *stored_headers),
        revisit("v", "a.example", 1, *revisit_headers),
    ]
    merged_headers = [
        f"{name}: {value}"
        for name, value in resolve_revisits(table(spark, rows, SCHEMA)).first().headers
    ]
    assert merged_headers == [
        *stored_headers[1:3],
        *stored_headers[5:],
        MONDAY,
        "LINK: c, d",
        "Link: e",
    ]


def test_skewed_url_split_across_tasks_matches_brute_force(spark):
    rng = random.Random(0)
    responses = []
    revisits = []
    for n in range(900):
        url = "hot.example" if n % 3 else f"site{rng.randrange(20)}.example"
        make_record, target_rows = (
            (response, responses)
            if rng.random() < (0.005 if n % 3 else 0.3)
            else (revisit, revisits)
        )
        target_rows.append(make_record(f"id{n}", url, rng.randrange(100), MONDAY))
    expected = []
    for record_id, _, url, warc_date, *_ in revisits:
        earlier_responses = [
            (row[3], row[0], row[7])
            for row in responses
            if row[2] == url and row[3] < warc_date
        ]
        expected.append((record_id, *max(earlier_responses, default=(None,) * 3)[1:]))

    records_df = table(spark, responses + revisits, SCHEMA)
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        result_df = with_payloads(
            resolve_revisits(records_df), records_df, revisits_per_copy=10
        )
        assert_same_rows(
            result_df.select("record_id", "response_id", "payload"), expected
        )


def test_empty_input_returns_no_rows(spark):
    records_df = table(spark, [], SCHEMA)
    assert with_payloads(resolve_revisits(records_df), records_df).collect() == []
