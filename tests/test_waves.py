import math
import random

import pytest

from samplewatch.operators import waves
from tests.builders import day, make_df, collect_sorted_rows


def leads(spark, series_by_county):
    rows = [
        (county, "RSV", day(7 * week), level)
        for county, series in series_by_county.items()
        for week, level in series.items()
    ]
    index_df = make_df(
        spark,
        rows,
        "county string, pcr_pathogen_target string, week date, level_index double",
    )
    return {
        county: metrics
        for county, _, *metrics in collect_sorted_rows(
            waves.compute_wave_leads(index_df)
        )
    }


def test_county_with_earlier_wave_has_positive_lead(spark):
    rng = random.Random(1)
    wave = [rng.uniform(0, 9) for _ in range(40)]
    shifts = {"A": 0, "B": 0, "C": 0, "early": 3, "late": -2}
    series_by_county = {
        county: {week: wave[week + lead] for week in range(40) if 0 <= week + lead < 40}
        for county, lead in shifts.items()
    }
    expected = {
        county: [lead, 40 - abs(lead), pytest.approx(1)]
        for county, lead in shifts.items()
    }
    assert leads(spark, series_by_county) == expected


def test_ties_resolve_to_smallest_absolute_lead_and_flat_or_short_series_are_excluded(
    spark,
):
    alternating_series = {week: 1.0 + week % 2 for week in range(40)}
    series_by_county = {
        **dict.fromkeys("ABC", alternating_series),
        "offbeat": {week: 3 - level for week, level in alternating_series.items()},
        "flat": {
            week: math.nextafter(1.5, level)
            for week, level in alternating_series.items()
        },
        "short": {week: alternating_series[week] for week in range(25)},
    }
    assert {
        county: lead for county, (lead, *_) in leads(spark, series_by_county).items()
    } == dict(A=0, B=0, C=0, offbeat=-1)
