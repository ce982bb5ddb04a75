"""Revision tracking for one key that is published, reformatted, revised, rejected once, republished and withdrawn."""

import pytest

from samplewatch.operators import revisions
from samplewatch.schema import POLL, VALUE
from tests.builders import (
    fields,
    collect_sorted_rows,
    sample,
    make_samples_df,
    make_snapshots_df,
)


@pytest.fixture
def records(spark):
    values_by_poll = {
        1: ["5", "6"],
        2: ["NaN", "5.0"],
        3: ["7"],
        4: ["ND"],
        5: ["7"],
        6: ["NaN"],
    }
    return make_snapshots_df(
        spark,
        {
            poll: [fields(0, value) for value in values]
            for poll, values in values_by_poll.items()
        },
    )


@pytest.fixture
def stored(spark):
    return make_samples_df(spark, [sample(0, 5.0)])


def test_snapshot_diff_detects_revisions_removals_and_additions(records):
    assert collect_sorted_rows(
        revisions.diff_snapshots(records), POLL, "change", "old_value", "new_value"
    ) == [
        (3, "revised", 5, 7),
        (4, "removed", 7, None),
        (5, "added", None, 7),
        (6, "removed", 7, None),
    ]


def test_versions_track_validity_intervals(records):
    versions = collect_sorted_rows(
        revisions.versions(records), "version", VALUE, "valid_from", "valid_to"
    )
    assert versions == [(1, 5, 1, 3), (2, 7, 3, 4), (3, 7, 5, 6)]


def test_finds_ignored_revisions(records, stored):
    assert collect_sorted_rows(
        revisions.find_ignored_revisions(records, stored),
        "published_poll",
        "difference",
    ) == [(5, 2)]


def test_finds_withdrawn_samples(records, stored):
    withdrawn_df = revisions.find_withdrawn_samples(records, stored)
    assert collect_sorted_rows(
        withdrawn_df, "first_poll", "last_poll", "snapshots", "in_history"
    ) == [(1, 5, 4, True)]


def test_finds_repaired_rejects(records):
    repaired_df = revisions.find_repaired_rejects(records)
    assert collect_sorted_rows(
        repaired_df, "first_rejected_poll", "repaired_poll", "repaired_value"
    ) == [(4, 5, 7)]
