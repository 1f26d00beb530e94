"""Tests for the URL filter. All URLs and filter list entries are synthetic."""

import random
import re
from datetime import datetime, timedelta

from pyspark.sql.functions import lit

from spokeslice.llm.url_filter import ACTIONS, validity_intervals, with_url_verdicts
from tests.llm.support import CLASHING_NAMES, with_clashing_columns
from tests.support import assert_rows, final_plan, make_df

ENTRY_SCHEMA = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz, category string"
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def hour(offset: float) -> datetime:
    return datetime(2024, 3, 25) + timedelta(hours=offset)


def test_entry_is_valid_until_expired_or_superseded(spark):
    entries = [
        *[("a.example", "block", hour(1), None, "spam")] * 2,
        ("HTTP://A.example/", " Allow", hour(5), hour(500), None),
        ("a.example", "remove", hour(100), None, None),
        *[("a.example", action, hour(200), hour(201), action) for action in ACTIONS],
        ("a.example", "block", hour(300), None, "again"),
        # Invalid entries that never take effect.
        *[
            ("a.example", "typo", hour(2), None, None),
            ("a.example", None, hour(2), None, None),
        ],
        *[
            ("a.example", "block", None, None, None),
            (None, "block", hour(2), None, None),
        ],
        *[
            ("/path", "block", hour(2), None, None),
            ("b.example", "block", hour(2), hour(2), None),
        ],
    ]
    expected = [
        (1, hour(5), "block", "spam"),
        (5, hour(100), "allow", None),
        (200, hour(201), "block", "block"),
    ]
    expected += [(300, None, "block", "again")]
    intervals_df = validity_intervals(make_df(spark, ENTRY_SCHEMA, entries)).drop(
        "depth"
    )
    assert_rows(
        intervals_df, [("a.example", hour(start), *rest) for start, *rest in expected]
    )


def test_verdicts_match_point_in_time_reference_implementation(spark):
    rng = random.Random(1)
    hosts = ["example", "a.example", "x.a.example", "xa.example", "y.x.a.example"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = [
        (
            rng.choice(hosts[:4]) + rng.choice(paths),
            rng.choice(ACTIONS),
            hour(start),
            expiry,
            f"c{start}",
        )
        for start in rng.sample(range(0, 1200, 6), 120)
        for expiry in [rng.choice([None, hour(start + 6), hour(start + 96)])]
    ]
    captures = [
        (
            rng.choice(hosts),
            rng.choice([*paths, "/p/q/r"]),
            hour(rng.randrange(-48, 1400, 6)),
        )
        for _ in range(1500)
    ]

    def compute_expected_row(host: str, path: str, fetched_at: datetime) -> tuple:
        latest = {
            entry[0]: entry
            for entry in sorted(entries, key=lambda entry: entry[2])
            if entry[2] <= fetched_at
        }
        candidates = [((0, 0), "unlisted", None, None, None)]
        for pattern, action, start, expiry, category in latest.values():
            domain, path_prefix = re.fullmatch("([^/]*)(.*)", pattern).groups()
            is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{path_prefix}/"
            )
            if (
                is_match
                and action != "remove"
                and fetched_at < (expiry or datetime.max)
            ):
                candidates.append(
                    (
                        (len(domain), len(path_prefix)),
                        f"{action}ed",
                        pattern,
                        category,
                        start,
                    )
                )
        return f"https://{host}{path}", fetched_at, *max(candidates)[1:]

    expected = [compute_expected_row(*capture) for capture in captures]
    result_df = with_url_verdicts(
        make_df(spark, CAPTURE_SCHEMA, [row[:2] for row in expected]),
        make_df(spark, ENTRY_SCHEMA, entries),
    )
    assert {row[2] for row in expected} == {"blocked", "allowed", "unlisted"}
    assert_rows(result_df, expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", final_plan(result_df)
    )


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    patterns = ["bad.example", "ok.example/a b+c", "192.0.2.1", "2.2", "[2001:db8::1]"]
    entries_df = with_clashing_columns(
        make_df(
            spark,
            ENTRY_SCHEMA,
            [(pattern, "block", hour(0), None, None) for pattern in patterns],
        )
    )
    urls_by_verdict = {
        "blocked": [
            *[
                " HTTPS://user:word@WWW.Bad.Example.:8080?x=1 ",
                "bad.example",
                "bad.example",
                "//bad.example#top",
            ],
            *[
                "http://ok.example//./a%20b+c/d",
                "http://bad.example/100%",
                "ok.example/../x/%2e./a b+c",
            ],
            *["http://192.0.2.1/", "ftp://[2001:DB8::1]:21/"],
            f"http://{'sub.' * 20_000}bad.example{'/deep' * 20_000}",
        ],
        "unlisted": [
            "http://bad.example@ok.example/",
            "http://ok.example/?next=//bad.example",
            "http://192.0.2.2/",
        ],
        "invalid": [None, "", "http://", "http:///path", "not an address", "/relative"],
    }
    expected = [
        (url, hour(0), verdict)
        for verdict, urls in urls_by_verdict.items()
        for url in urls
    ]
    expected += [
        ("bad.example", None, "undated"),
        ("bad.example", hour(-1e-9), "unlisted"),
    ]
    captures_df = with_clashing_columns(
        make_df(spark, CAPTURE_SCHEMA, [row[:2] for row in expected])
    )
    result_df = with_url_verdicts(captures_df.withColumn("verdict", lit(0)), entries_df)
    assert result_df.columns == [
        "url",
        "fetched_at",
        *CLASHING_NAMES,
        "verdict",
        "pattern",
        "category",
        "valid_from",
    ]
    assert_rows(result_df.select("url", "fetched_at", "verdict"), expected)


def test_handles_empty_entries_and_empty_captures(spark):
    captures_df = make_df(spark, CAPTURE_SCHEMA, [("a.example", hour(0))])
    entries_df = make_df(spark, ENTRY_SCHEMA, [])
    assert_rows(
        with_url_verdicts(captures_df, entries_df).select("verdict"), [("unlisted",)]
    )
    assert with_url_verdicts(make_df(spark, CAPTURE_SCHEMA, []), entries_df).isEmpty()
