"""Tests for URL filtering. All URLs and filter lists are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tallyhouse.llm.url_filter import (
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import table, with_clashing_columns

CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"
ENTRY_SCHEMA = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
ACTIONS = ["remove", "allow", "block"]


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(offset)


def find_matching_entry(
    host: str, path: str, fetched_at: datetime, entries: list[tuple]
) -> tuple:
    """Replay entries up to ``fetched_at`` and return ``(pattern, is_allowed)`` for the most specific match."""
    sorted_entries = sorted(
        entries,
        key=lambda entry: (entry[2], ACTIONS.index(entry[1]), entry[3] or datetime.max),
    )
    latest_by_pattern = {
        pattern: (action, expires_at)
        for pattern, action, effective_at, expires_at in sorted_entries
        if effective_at <= fetched_at
    }
    matches = []
    for pattern, (action, expires_at) in latest_by_pattern.items():
        domain, slash, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        )
        if (
            is_match
            and action != "remove"
            and fetched_at < (expires_at or datetime.max)
        ):
            matches.append((len(domain), len(prefix), pattern, action != "block"))
    return max(matches, default=(None, True))[-2:]


def test_filter_results_match_point_in_time_replay(spark, as_on_a_cluster):
    rng = random.Random(1)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    patterns = [host + path for host in hosts[:3] for path in paths]
    entries = [
        (
            rng.choice(patterns),
            rng.choice(ACTIONS),
            day(start),
            rng.choice([None, day(start + 9)]),
        )
        for start in rng.choices(range(0, 120, 3), k=90)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), day(rng.randrange(-5, 200)))
        for _ in range(800)
    ]
    rows = [
        (n, f"https://{host}{path}?x=/p", fetched_at)
        for n, (host, path, fetched_at) in enumerate(captures)
    ]
    actual = evaluate_captures(
        table(spark, rows, CAPTURE_SCHEMA),
        table(spark, entries, ENTRY_SCHEMA),
        period_days=7,
    )
    expected = [
        (n, *find_matching_entry(*capture, entries))
        for n, capture in enumerate(captures)
    ]
    assert sorted(collect_sorted_rows(actual, "page_id", "pattern", "kept")) == expected


def test_builds_disjoint_validity_intervals(spark):
    entries = [
        ("HTTP://A.test/", "block", day(0), day(50)),
        ("a.test", "remove", day(10), None),
        ("a.test", "allow", day(20), None),
        *[("a.test", "block", day(20), day(25))] * 2,
        ("a.test", "allow", day(30), None),
        ("b.test", None, day(0), None),
        ("b.test", "block", None, None),
        (None, "block", day(0), None),
    ]
    assert collect_sorted_rows(
        build_validity_intervals(table(spark, entries, ENTRY_SCHEMA))
    ) == [
        ("a.test", "allow", day(30), None),
        ("a.test", "block", day(0), day(10)),
        ("a.test", "block", day(20), day(25)),
    ]


def test_handles_edge_case_captures(spark):
    blocked = [
        "a.test",
        " HTTP://me@WWW.A.Test.:80/x#y",
        "//a.test?q",
        "http://a.test" + "/x" * 50_000,
    ]
    allowed = [
        None,
        "",
        "://",
        "http://a.test@b.test/",
        "http://b.test/a.test",
        "http://a.test.b.test",
    ]
    rows = [
        *((n, url, day(1)) for n, url in enumerate(blocked + allowed)),
        *[(None, "a.test", None)] * 2,
    ]
    captures = table(spark, rows, CAPTURE_SCHEMA).selectExpr(
        "*", "1 AS pattern", "2 AS period", "3 AS kept"
    )
    actual = evaluate_captures(
        captures, table(spark, [("a.test", "block", day(0), None)], ENTRY_SCHEMA)
    )
    assert collect_sorted_rows(actual, "page_id", "kept") == [
        *((n, n >= len(blocked)) for n in range(10)),
        (None, True),
    ]


def test_urls_are_normalized_before_matching(spark):
    blocked = [
        "%61.test/%62ets",
        "a.test/x/../bets/1",
        "a.test/./bets",
        "a.test/../../bets/100%",
        "a.test/%C3%A9/a+b",
    ]
    blocked += [
        "http:\\\\a.test\\bets",
        "a.test/x/%2e%2E/bets",
        "a.test" + "/x" * 50_000 + "/.." * 50_000 + "/bets",
    ]
    allowed = [
        "a.test/bets/../news",
        "a.test/bets%",
        "a.test/é/a%20b",
        "http://b.test\\@a.test/bets",
        "a.test/%ff%zz",
    ]
    entries = [
        (pattern, "block", day(0), None)
        for pattern in ("a.test/old/../bets", "a.test/é/a%2Bb")
    ]
    captures = table(
        spark,
        [(n, url, day(1)) for n, url in enumerate(blocked + allowed)],
        CAPTURE_SCHEMA,
    )
    actual = sorted(
        collect_sorted_rows(
            evaluate_captures(captures, table(spark, entries, ENTRY_SCHEMA)),
            "page_id",
            "kept",
        )
    )
    assert [is_allowed for _, is_allowed in actual] == [False] * len(blocked) + [
        True
    ] * len(allowed)


def test_drop_preserves_columns_and_duplicate_rows(spark, as_on_a_cluster):
    allowed = [
        (1, "a.test", day(-1)),
        *[(None, "b.test", day(1))] * 2,
        (None, None, None),
    ]
    blocked = [(1, "a.test", day(1)), *[(None, "a.test", day(1))] * 2]
    captures, expected = (
        with_clashing_columns(table(spark, rows, CAPTURE_SCHEMA))
        for rows in (allowed + blocked, allowed)
    )
    actual = drop_blocked(
        captures, table(spark, [("a.test", "block", day(0), None)], ENTRY_SCHEMA)
    )
    assert (actual.columns, collect_sorted_rows(actual)) == (
        expected.columns,
        collect_sorted_rows(expected),
    )


def test_handles_empty_captures_or_entries(spark):
    empty_entries = table(spark, [], ENTRY_SCHEMA)
    assert (
        evaluate_captures(
            table(spark, [(1, "a.test", day(0))], CAPTURE_SCHEMA), empty_entries
        )
        .first()
        .kept
    )
    assert evaluate_captures(table(spark, [], CAPTURE_SCHEMA), empty_entries).isEmpty()
