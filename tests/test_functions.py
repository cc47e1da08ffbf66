"""Edge case tests for column expressions."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pickwise.functions import labels, numbers, text, times
from tests.support.builders import make_df

NAN = float("nan")


@pytest.fixture(scope="module")
def apply(spark):
    def apply_to_values(func, data_type: str, values: list) -> list:
        input_rows = [
            value if isinstance(value, tuple) else (value,) for value in values
        ]
        column_names = [f"value_{index}" for index in range(len(input_rows[0]))]
        df = make_df(
            spark, ", ".join(f"{name} {data_type}" for name in column_names), input_rows
        )
        return [row[0] for row in df.select(func(*map(col, column_names))).collect()]

    return apply_to_values


@pytest.mark.parametrize("digits", [1, 2, 3, 4])
def test_round_exact_matches_python_on_ratios_and_midpoints(apply, digits):
    values = [
        numerator / denominator
        for numerator in range(-20, 200)
        for denominator in range(1, 51)
    ]
    values += [(2 * step + 1) / (2 * 10**digits) for step in range(2_000)]
    rounded = apply(lambda value: numbers.round_exact(value, digits), "double", values)
    assert rounded == [round(value, digits) for value in values]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e9, 1e9), min_size=1, max_size=200), st.integers(0, 4))
def test_round_exact_matches_python_on_arbitrary_doubles(apply, values, digits):
    rounded = apply(lambda value: numbers.round_exact(value, digits), "double", values)
    assert rounded == [round(value, digits) for value in values]


def test_kda_treats_zero_deaths_as_one_and_does_not_overflow(apply):
    max_int = 2**31 - 1
    stats = [(15, 8, 14), (4, 0, 3), (4, -1, 3), (1, None, 1), (max_int, 1, max_int)]
    assert apply(numbers.kda, "int", stats) == [3.625, 7, 7, None, 2 * max_int]


def test_wilson_bound_increases_with_trials_and_is_zero_without_wins(apply):
    small_sample_bound, large_sample_bound, no_wins_bound = apply(
        numbers.wilson_lower_bound, "double", [(0.5, 100), (0.5, 1e4), (0, 101)]
    )
    assert small_sample_bound == pytest.approx(0.40383, abs=1e-5)
    assert small_sample_bound < large_sample_bound < 0.5
    assert no_wins_bound == 0


def test_name_key_strips_nonzero_digits_by_default(apply):
    names = ["R2-D2 v10", "Éa'b", None]
    assert apply(text.name_key, "string", names) == ["rdv0", "ab", None]
    assert apply(lambda name: text.name_key(name, True), "string", names) == [
        "r2d2v10",
        "ab",
        None,
    ]


def test_parse_handle_requires_exactly_one_hash_sign(apply):
    handles = ["a#b", " a #", "#", "a", "a#b#c", "a＃b", "", None]
    assert (
        apply(text.parse_handle, "string", handles)
        == [("a", "b"), (" a ", ""), ("", "")] + [None] * 5
    )


def test_patch_is_major_and_minor_version(apply):
    versions = ["15.10.675.2", "15.1", "15", "v15.1", None]
    assert apply(text.patch_of, "string", versions) == [
        "15.10",
        "15.1",
        None,
        None,
        None,
    ]


def test_split_tags_trims_unicode_whitespace_and_keeps_duplicates(apply):
    tags = [" a, b ,,a", "\u00a0x y\n,\t", "", None]
    assert apply(text.split_tags, "string", tags) == [["a", "b", "a"], ["x y"], [], []]


def test_join_labels_treats_null_as_empty_string(apply):
    joined = apply(
        lambda roles: text.join_labels(roles, ", "),
        "array<string>",
        [["TOP", None], [None], []],
    )
    assert joined == ["TOP, ", "", ""]


def test_level_and_percent_treat_null_and_nan_as_missing(apply):
    values = [-1, 3.99, 4, 7, 12, NAN, None]
    assert apply(labels.level, "double", values) == [
        "low",
        "low",
        "medium",
        "high",
        "high",
        None,
        None,
    ]
    assert apply(labels.percent, "double", values) == pytest.approx(
        [0, 39.9, 40, 70, 100, 0, 0]
    )
    assert apply(lambda value: labels.percent(value, scale=0), "double", [5]) == [0]


def test_argmax_label_returns_first_label_on_tie(apply):
    def get_dominant_stat(*values):
        return labels.argmax_label(dict(zip(["attack", "defense", "magic"], values)))

    stats = [(5, 5, 5), (1, 3, 3), (NAN, 2, 3), (None, NAN, None)]
    assert apply(get_dominant_stat, "double", stats) == [
        "attack",
        "defense",
        "magic",
        None,
    ]


def test_epoch_conversions_use_utc_during_session_time_zone_dst_gap(apply):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    assert apply(times.from_epoch_millis, "bigint", [1_741_487_400_000, 2**62]) == [
        dst_gap_timestamp,
        None,
    ]
    assert apply(times.epoch_micros, "timestamp_ntz", [dst_gap_timestamp]) == [
        1_741_487_400_000_000
    ]


def test_weeks_start_on_monday(apply):
    timestamps = [
        datetime(1970, 1, 4, 23, 59),
        datetime(1970, 1, 5),
        datetime(1970, 1, 12),
    ]
    assert apply(
        lambda _: times.week_number("value_0"), "timestamp_ntz", timestamps
    ) == [-1, 0, 1]
