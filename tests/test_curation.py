import math

import pytest

from samplewatch.jobs.curation import CuratedHistory
from samplewatch.operators import cleaning
from samplewatch.operators.constraints import ConstraintViolation
from samplewatch.schema import COUNTY, CURATED_SAMPLES, DATE, SITE_NAME, VALUE
from tests.builders import (
    day,
    make_df,
    to_poll_timestamp,
    collect_sorted_rows,
    sample,
    make_samples_df,
)

LATE_POLL_TIMESTAMP = to_poll_timestamp(day(50))


def test_curation_steps_are_applied_in_sequence(spark, tmp_path, monkeypatch):
    samples = [
        # These sites share a third reading only after the county name is normalized.
        *(sample(day_offset, 10.0 + day_offset, "Alpha") for day_offset in range(3)),
        *(
            sample(day_offset, 10.0 + day_offset, "Omega", county)
            for day_offset, county in enumerate(("King", "King", " KING"))
        ),
        # Deduplication keeps the earliest poll and breaks ties by the lowest value.
        sample(3, 1.0, "Alpha", poll=LATE_POLL_TIMESTAMP),
        sample(3, 9.0, "Omega"),
        sample(4, 7.0, "Alpha"),
        sample(4, 0.0, "Omega"),
        # Two shared readings are too few to link sites, even if one appears under two spellings.
        sample(0, 10.0, "Beta"),
        sample(1, 11.0, "Beta"),
        sample(1, 11.0, "beta"),
        sample(5, -1.0, " "),
        sample(60, math.inf, poll=LATE_POLL_TIMESTAMP),
    ]
    curated = CuratedHistory(spark, str(tmp_path))
    curated.publish(make_samples_df(spark, samples))
    expected = [
        ("Alpha", "King", day(0), 10.0, 2),
        ("Alpha", "King", day(1), 11.0, 2),
        ("Alpha", "King", day(2), 12.0, 2),
        ("Alpha", "King", day(3), 9.0, 2),
        ("Alpha", "King", day(4), 0.0, 2),
        ("Beta", "King", day(0), 10.0, 1),
        ("Beta", "King", day(1), 11.0, 2),
    ]
    assert (
        collect_sorted_rows(
            curated.samples(), SITE_NAME, COUNTY, DATE, VALUE, "source_rows"
        )
        == expected
    )
    assert collect_sorted_rows(curated.set_aside(), VALUE, "problems") == [
        (-1.0, ["negative", "empty_name"]),
        (math.inf, ["infinite", "future_date"]),
    ]

    # A version that loses samples is rejected, and readers still see the previous version.
    monkeypatch.setattr(
        cleaning, "clean", lambda _: make_df(spark, [], CURATED_SAMPLES)
    )
    with pytest.raises(ConstraintViolation):
        curated.publish(make_samples_df(spark, samples))
    assert curated.samples().count() == len(expected)
