"""Tests for point-in-time URL filtering, checked against a per-capture replay of the lists. All hosts are synthetic."""

import random
from collections import namedtuple

from tests.builders import at, make_df
from tests.compare import assert_same_rows, collect_rows
from timebraid.llm import filter_captures, validity_intervals

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"
ACTIONS = ["remove", "allow", "block"]

Entry = namedtuple("Entry", "list_name host path start strength end")


def run_url_filter(spark, captures: list[tuple], entries: list[tuple]):
    return filter_captures(
        make_df(spark, captures, CAPTURES_SCHEMA),
        validity_intervals(make_df(spark, entries, ENTRIES_SCHEMA)),
    )


def test_entry_is_valid_until_expired_or_superseded(spark):
    entries = [
        ("a", "HTTP://Bad.test./x/", "block", at(0), at(5)),
        ("a", "bad.test/x", "allow", at(10), None),
        ("a", "bad.test/x", "block", at(10), at(99)),
        ("a", "bad.test/x", "remove", at(20), None),
        (None, "bad.test/x", "allow", at(15), None),
        ("a", "never.test", "block", at(9), at(9)),
        ("a", None, "block", at(0), None),
        ("a", "bad.test/x", None, at(1), None),
        ("a", "bad.test/x", "block", None, None),
    ]
    expected = [
        ("a", "block", at(0), at(5)),
        ("a", "block", at(10), at(20)),
        ("", "allow", at(15), None),
    ]
    assert_same_rows(
        validity_intervals(make_df(spark, entries * 2, ENTRIES_SCHEMA)).drop(
            "host", "path"
        ),
        expected,
    )


def test_hosts_and_paths_match_whole_segments_and_intervals_are_end_exclusive(spark):
    entries = [
        ("a", "bad.test", "block", at(10), at(20)),
        ("b", "bad.test/ok", "allow", at(0), None),
    ]
    blocked = [
        ("https://user@WWW.Bad.test.:8080/okay?q=/ok", at(10)),
        ("bad.test", at(19.999999)),
    ] * 2
    allowed = [
        ("bad.test", at(9.999999)),
        ("bad.test", at(20)),
        ("bad.test", None),
        ("//bad.test/ok/x#y", at(15)),
    ]
    allowed += [
        (url, at(15))
        for url in (
            "notbad.test",
            "bad.test.example",
            "x.test/bad.test",
            "",
            None,
            "a." * 9_999,
        )
    ]
    result_df = run_url_filter(spark, blocked + allowed, entries).select(
        "url", "fetched_at", "kept"
    )
    assert_same_rows(
        result_df, [(*capture, capture in allowed) for capture in blocked + allowed]
    )


def test_skewed_host_with_long_history_matches_reference(spark):
    choice = random.Random(4).choice
    hosts = ["hot.test"] * 4 + ["a.hot.test", "b.a.hot.test", "cold.test"]
    paths = ["", "", "/p", "/p/q"]
    entries = [
        Entry(
            choice("xy"),
            choice(hosts),
            choice(paths),
            start,
            choice(range(3)),
            start + choice(range(60)),
        )
        for start in (choice(range(500)) for _ in range(150))
    ]
    captures = [
        (choice(hosts), f"{choice(paths)}/{i}", choice(range(560))) for i in range(900)
    ]

    def find_expected_match(host: str, path: str, time: int) -> tuple:
        latest_entries = {
            entry[:3]: entry for entry in sorted(entries) if entry.start <= time
        }
        active_matches = [
            (
                len(entry.host),
                len(entry.path),
                ACTIONS[entry.strength],
                entry.list_name,
                entry.host + entry.path,
            )
            for entry in latest_entries.values()
            if f".{host}".endswith(f".{entry.host}")
            and path.startswith(f"{entry.path}/")
            if entry.strength and time < entry.end
        ]
        return max(active_matches)[2:] if active_matches else (None, None, None)

    result_df = run_url_filter(
        spark,
        [(f"http://{host}{path}", at(time)) for host, path, time in captures],
        [
            (name, host + path, ACTIONS[action], at(start), at(end))
            for name, host, path, start, action, end in entries
        ],
    )
    expected = [
        (f"http://{host}{path}", *find_expected_match(host, path, time))
        for host, path, time in captures
    ]
    assert_same_rows(
        result_df.select("url", "action", "list_name", "pattern"), expected
    )


def test_empty_lists_keep_all_captures_and_empty_input_returns_no_rows(spark):
    assert collect_rows(
        run_url_filter(spark, [("a.test", at(0))], []).select("action", "kept")
    ) == [(None, True)]
    assert (
        collect_rows(run_url_filter(spark, [], [("a", "a.test", "block", at(0), None)]))
        == []
    )
