"""Tests for JSON category files. The files built here are synthetic, and some are deliberately corrupted."""

import json
import re

from tarn.plans.files import category_file_report
from tarn.sources.dataset import CATEGORIES, DELIVERIES
from tarn.videos.category_files import compare_with_lookup
from tarn.videos.columns import standard_categories
from tests.datasets import make_dataframe, timestamp_at_hour, read_rows
from tests.support import assert_same_rows


def test_category_report_matches_sequential_reference(spark, sample_dir):
    lookup = {
        row["category_id"]: row["category_name"]
        for row in read_rows(CATEGORIES, sample_dir)
    }
    first_seen, expected = {}, {}
    for row in sorted(
        read_rows(DELIVERIES, sample_dir),
        key=lambda row: (row["arrived_at"], row["file_id"]),
    ):
        if row["folder"] == "youtube" and re.fullmatch(
            r"[A-Z]{2}_category_id\.json", row["file_name"]
        ):
            arrived_at = row["arrived_at"].replace(tzinfo=None)
            for entry in reversed(json.loads(row["file_bytes"])["categories"]):
                key = (row["file_name"][:2], int(entry["id"]))
                name = entry["title"]
                status = {None: "lacks", name: "agrees"}.get(
                    lookup.get(key[1]), "differs"
                )
                expected[key] = (
                    *key,
                    name,
                    first_seen.setdefault(key, arrived_at),
                    arrived_at,
                    status,
                    None,
                )
    assert expected
    assert_same_rows(category_file_report(spark, sample_dir), expected.values())


def test_handles_both_schemas_renamed_categories_and_malformed_files(spark):
    contents = [
        (
            "US",
            b'{"categories": [{"id": "10", "title": "Music"}, {"id": 17, "title": "Sports"}]}',
        ),
        (
            "US",
            b'\xef\xbb\xbf{"categories": [{"id": "10", "title": "Songs"}, {"id": "10", "title": "Repeat"}]}',
        ),
        ("US", b'{"categories": [{"id": "17", "title": "Cut off"}], "more": '),
        ("US", b'{"categories": [{"id": "17", "title": "Caf\xe9"}]}'),
        ("US", b'{"categories": [{"id": "17"}, {"id": "x", "title": "No id"}, null]}'),
        ("US", b""),
        (
            "DE",
            b'{"kind": "list",\n"items": [{"id": "99", "snippet": {"title": "Chess", "assignable": true}}]}',
        ),
        ("old_DE", b'{"categories": [{"id": "99", "title": "Stray file"}]}'),
    ]
    rows = [
        dict(
            file_id=-n,
            arrived_at=timestamp_at_hour(n),
            folder="youtube",
            file_name=f"{prefix}_category_id.json",
            file_bytes=content,
        )
        for n, (prefix, content) in enumerate(contents)
    ]
    report_df = compare_with_lookup(
        make_dataframe(spark, DELIVERIES, rows), standard_categories(spark)
    )
    arrival_times = [
        timestamp_at_hour(n).replace(tzinfo=None) for n in range(len(rows))
    ]
    assert_same_rows(
        report_df,
        [
            ("US", 10, "Songs", arrival_times[0], arrival_times[1], "differs", None),
            ("US", 17, "Sports", arrival_times[0], arrival_times[0], "agrees", None),
            ("DE", 99, "Chess", arrival_times[6], arrival_times[6], "lacks", None),
            *(
                ("US", None, None, arrival_times[n], arrival_times[n], "unreadable", -n)
                for n in (2, 3, 5)
            ),
        ],
    )
