"""Boundary-condition tests for trend and history audit operators."""

import math

import pytest

from samplewatch.operators import history_audits, trends
from samplewatch.schema import DATE, SITE_NAME
from tests.builders import (
    day,
    to_poll_timestamp,
    collect_sorted_rows,
    sample,
    make_samples_df,
)


def series(spark, values_by_day):
    """Build a single site's time series from a mapping of day offset to concentration."""
    return make_samples_df(
        spark, [sample(offset, float(value)) for offset, value in values_by_day.items()]
    )


def test_rolling_window_uses_calendar_days_and_excludes_invalid_values(spark):
    averages_df = trends.rolling_average(
        series(spark, {0: 6, 5: -1, 6: math.inf, 27: 0, 28: 2})
    )
    expected = [(day(0), 1, 6), (day(27), 2, 3), (day(28), 2, 1)]
    assert (
        collect_sorted_rows(averages_df, DATE, "window_samples", "rolling_mean")
        == expected
    )


def test_only_short_gaps_are_interpolated(spark):
    daily_df = trends.interpolate_daily(
        series(spark, {0: 0, 1: -1, 3: 6, 7: 9}), max_gap_days=3
    )
    assert collect_sorted_rows(daily_df, "day", "value", "observed") == [
        (day(0), 0, True),
        (day(1), 2, False),
        (day(2), 4, False),
        (day(3), 6, True),
        (day(7), 9, True),
    ]


def test_surge_must_exceed_threshold_and_new_detection_must_follow_only_zeros(spark):
    values = [9, 0, 0, 0, 5, 7, 5, 20, 29]
    alerts_df = trends.detect_surges(series(spark, dict(enumerate(values))), lookback=3)
    assert collect_sorted_rows(alerts_df, DATE, "baseline", "alert") == [
        (day(4), 0, "new_detection"),
        (day(8), 7, "surge"),
    ]


def test_weekly_doubling_has_growth_factor_of_two(spark):
    growth_df = trends.growth_rate(series(spark, {0: 999, 1: 1, 15: 4, 29: 16, 42: 0}))
    assert collect_sorted_rows(growth_df, "samples", "weekly_factor") == [
        (3, pytest.approx(2))
    ]


def test_percentile_counts_only_values_strictly_below_latest(spark):
    levels_df = trends.percentile_level(
        series(spark, dict(enumerate([1, 5, 5, 9, 5]))), min_samples=5
    )
    assert collect_sorted_rows(levels_df, "percentile") == [(25,)]


def test_county_index_is_independent_of_site_units(spark):
    values_by_site = {"small unit": (1e6, 2e6, 8e6), "large unit": (1.0, 2.0, 4.0)}
    rows = [
        sample(7 * week, value, site)
        for site, values in values_by_site.items()
        for week, value in enumerate(values)
    ]
    index_df = trends.county_weekly_index(
        make_samples_df(spark, [*rows, sample(0, 0.0, "never detects")])
    )
    assert collect_sorted_rows(index_df, "week", "series", "level_index") == [
        (day(0), 2, 0.5),
        (day(7), 2, 1),
        (day(14), 2, 3),
    ]


def test_site_is_inactive_after_more_than_three_weeks_despite_future_dated_sample(
    spark,
):
    rows = [
        sample(last_day - days_back, 1.0, site)
        for site, last_day in (("quiet", 78), ("just in time", 79))
        for days_back in range(3)
    ]
    rows.append(sample(900, 1.0, "quiet", poll=to_poll_timestamp(day(100))))
    assert collect_sorted_rows(
        history_audits.find_inactive_sites(make_samples_df(spark, rows)),
        SITE_NAME,
        "silent_days",
    ) == [("quiet", 22)]


def test_late_sample_detection_compares_only_against_earlier_polls(spark):
    rows = [
        sample(sample_day, 1.0, poll=to_poll_timestamp(day(poll_day)))
        for sample_day, poll_day in ((1, 10), (9, 10), (4, 20), (15, 20))
    ]
    late_df = history_audits.find_late_samples(make_samples_df(spark, rows))
    assert collect_sorted_rows(late_df, DATE, "newest_known_date", "days_behind") == [
        (day(4), day(9), 5)
    ]
