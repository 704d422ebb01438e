"""Test the temporal URL list join against a replay of each list's changes up to each fetch time."""

from collections import Counter
from random import Random

import pytest

from reelrank.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from tests.llm.support import assert_passed_through, with_clashing_columns
from tests.support import collect_multiset, table, collect_tuples

CHANGES_SCHEMA = "list_name STRING, pattern STRING, action STRING, effective_ts BIGINT"
CAPTURES_SCHEMA = "url STRING, fetched_ts BIGINT"


def replay_changes(
    changes: list[tuple], host: str, path: list[str], fetched_ts: int
) -> tuple:
    state = {}
    for list_name, pattern, action, effective_ts in sorted(
        changes, key=lambda c: (c[3], ACTIONS.index(c[2]))
    ):
        if effective_ts <= fetched_ts:
            state[list_name, pattern] = action
    matching_rules = []
    for (list_name, pattern), action in state.items():
        domain, *segments = pattern.split("/")
        is_match = (
            f".{host}".endswith(f".{domain}") and path[: len(segments)] == segments
        )
        if is_match and action != "remove":
            matching_rules.append(
                (domain.count("."), len(segments), action, list_name, pattern)
            )
    *_, action, _, pattern = max(matching_rules, default=[None] * 3)
    return action == "block", pattern


@pytest.mark.parametrize("slice_changes", [1000, 2])
def test_block_decisions_match_changelog_replay(spark, no_broadcast, slice_changes):
    rng = Random(0)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "aa.test", "b.test"]
    patterns = ["a.test", "www.a.test", "a.test/x", "a.test/x/y", "b.test/y"]
    timestamps = [*range(0, 30), *range(200, 260, 3), 900]
    changes = [
        tuple(map(rng.choice, ("pq", patterns, ACTIONS, timestamps)))
        for _ in range(150)
    ]
    fetches = [
        (
            rng.choice(hosts),
            rng.choices(["x", "y", "xy"], k=rng.randrange(4)),
            ts + offset,
        )
        for ts in timestamps * 4
        for offset in (-1, 0, 1)
    ]
    captures = [
        (f"https://{host}/{'/'.join(path)}?q=/x", ts) for host, path, ts in fetches
    ]
    result = apply_url_lists(
        table(spark, CAPTURES_SCHEMA, captures),
        table(spark, CHANGES_SCHEMA, changes),
        slice_changes,
    )
    assert collect_multiset(
        result, "url", "fetched_ts", "blocked", "pattern"
    ) == Counter(
        (*capture, *replay_changes(changes, *fetch))
        for capture, fetch in zip(captures, fetches)
    )


def test_changes_become_half_open_intervals(spark):
    history = [
        ("block", 10),
        ("remove", 20),
        ("remove", 30),
        ("allow", 30),
        ("block", 40),
    ]
    changes = table(
        spark,
        CHANGES_SCHEMA,
        [("spam", "HTTP://A.test/", *change) for change in history],
    )
    assert sorted(
        collect_tuples(build_validity_intervals(changes)), key=lambda row: row[3]
    ) == [
        ("a.test", "spam", "block", 10, 20),
        ("a.test", "spam", "allow", 30, 40),
        ("a.test", "spam", "block", 40, None),
    ]


def test_handles_edge_cases_and_column_name_collisions(spark):
    invalid_changes = [
        ("x", None, "block", 0),
        ("x", "b.test", None, 0),
        ("x", "b.test", "block", None),
    ]
    changes = table(
        spark, CHANGES_SCHEMA, [*invalid_changes, *[(None, "a.test", "block", 0)] * 2]
    )
    blocked = [("HTTP://me@WWW.A.test.:8080/#x", 5), ("a.test", 5), ("a.test", 5)]
    blocked += [("http://" + "deep." * 5000 + "a.test" + "/x" * 5000, 5)]
    allowed = [
        (None, 5),
        ("", 5),
        ("a.test", None),
        ("http://b.test/a.test", 5),
        ("://", 5),
    ]
    allowed += [("http://a.test@b.test/", 5)]
    captures = with_clashing_columns(table(spark, CAPTURES_SCHEMA, blocked + allowed))

    result = apply_url_lists(captures, changes).cache()
    assert collect_multiset(result.filter("blocked"), "url", "fetched_ts") == Counter(
        blocked
    )
    assert collect_multiset(
        result.filter("NOT blocked"), "url", "fetched_ts"
    ) == Counter(allowed)
    assert_passed_through(result, "pattern")
    assert collect_multiset(apply_url_lists(captures, changes.limit(0)), "blocked") == {
        (False,): 10
    }
    assert apply_url_lists(captures.limit(0), changes).collect() == []
