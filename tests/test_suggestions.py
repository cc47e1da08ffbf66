"""Tests for handle suggestions, checked against a brute-force comparison of all requested and known handles."""

import time
from collections import Counter
from random import Random

from pickwise.operators.suggestions import suggest_handles
from pickwise.plans import history
from tests.support.builders import make_df
from tests.support.compare import rows, run_sql, stated

OWNERS_SCHEMA = "handle string, player_id string"


def edit_distance(source, target):
    source, target = ("".join(text.lower().split()) for text in (source, target))
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (source_char != target_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_suggestions(requested_handles, owners):
    request_counts = Counter(
        handle for handle in requested_handles if handle is not None
    )
    for handle in sorted(request_counts.keys() - owners.keys()):
        distance, _, best_match = min(
            (edit_distance(handle, candidate), -request_counts[candidate], candidate)
            for candidate in owners
        )
        yield handle, request_counts[handle], *(
            (best_match, owners[best_match], distance) if distance <= 1 else (None,) * 3
        )


def collect_suggestions(spark, requested_handles, owners):
    requests_df = make_df(
        spark, "handle string", [(handle,) for handle in requested_handles]
    )
    return rows(
        suggest_handles(
            requests_df, make_df(spark, OWNERS_SCHEMA, list(owners.items()))
        )
    )


def test_case_insensitive_match_outranks_popular_handle_one_edit_away(spark):
    owners = {"Ana#EU": "ana", "Ada#EU": "ada"}
    requested_handles = [
        "Ada#EU",
        " ana #eu",
        "Aa#EU",
        "Aa#EU",
        "AnaEU",
        "Nobody#EU",
        "",
        None,
    ]
    assert collect_suggestions(spark, requested_handles, owners) == [
        ("", 1, None, None, None),
        (" ana #eu", 1, "Ana#EU", "ana", 0),
        ("Aa#EU", 2, "Ada#EU", "ada", 1),
        ("AnaEU", 1, "Ana#EU", "ana", 1),
        ("Nobody#EU", 1, None, None, None),
    ]


def test_long_handle_is_compared_without_truncation_in_linear_time(spark):
    long_name = "".join(Random(0).choices("abcé", k=100_000))
    one_edit_handle, two_edit_handle = (
        f"{long_name[:70_000]}{long_name[70_001:]}#EU",
        f"{long_name}#XY",
    )
    start_time = time.monotonic()
    suggestions = collect_suggestions(
        spark, [one_edit_handle, two_edit_handle], {f"{long_name}#EU": "ana"}
    )
    assert time.monotonic() - start_time < 60
    assert sorted(suggestions) == sorted(
        [
            (one_edit_handle, 1, f"{long_name}#EU", "ana", 1),
            (two_edit_handle, 1, None, None, None),
        ]
    )


def test_suggestions_match_brute_force_on_random_similar_handles(spark):
    rng = Random(0)
    handles = ["".join(rng.choices("abB#é🦊 ", k=rng.randrange(9))) for _ in range(900)]
    owners = {handle: f"p{i}" for i, handle in enumerate(handles[:200])}
    assert collect_suggestions(spark, handles[100:], owners) == list(
        brute_force_suggestions(handles[100:], owners)
    )


def test_suggestions_match_brute_force_on_season_dataset(spark, season):
    requested_handles = run_sql(
        "SELECT DISTINCT request_id, handle FROM lookups", season
    )["handle"].to_pylist()
    owners = dict(stated("resolve_accounts", season).to_numpy())
    assert rows(history.suggest_handles(spark, season)) == list(
        brute_force_suggestions(requested_handles, owners)
    )
