"""Streaming tests that restart the query after new input arrives, so each run relies only on persisted state."""

import math
import os

import pytest

from samplewatch.schema import REASON, VALUE
from samplewatch.sources.batches import StagedBatch
from samplewatch.streaming import ingest, latest_change, monitors
from tests.builders import (
    day,
    fields,
    collect_sorted_rows,
    sample,
    make_samples_df,
    make_snapshots_df,
)


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends to the landing directory and streams all its files, one per micro-batch."""

    def append_and_read_stream(df):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        return (
            spark.readStream.schema(df.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / "landing"))
        )

    return append_and_read_stream


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that runs a job with a failure injected at its first table commit."""

    def fail_commit(_):
        raise SimulatedFailure

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(StagedBatch, "commit", fail_commit)
            job(*args)

    return run


def test_ingest_deduplicates_records_and_quarantines_nan(
    spark, history, deliver, folder
):
    first_snapshot_df = make_snapshots_df(
        spark, {1: [fields(0, "nan"), fields(0, "1"), fields(0, "2"), fields(1, "ND")]}
    )
    ingest.load_records(history, deliver(first_snapshot_df), folder)
    second_snapshot_df = make_snapshots_df(spark, {2: [fields(0, "3"), fields(1, "4")]})
    deliver(second_snapshot_df)
    ingest.load_records(history, deliver(second_snapshot_df), folder)
    assert collect_sorted_rows(history.samples(), VALUE) == [(1.0,), (4.0,)]
    assert collect_sorted_rows(history.rejects(), VALUE, REASON) == [
        ("ND", "bad_concentration"),
        ("nan", "not_a_number"),
    ]


def test_revision_alerts_are_deduplicated_across_numeric_formats(
    spark, deliver, folder
):
    stored_df = make_samples_df(spark, [sample(0, 1.0)])
    for values in (["1.0", "-0", "2", "NaN"], ["0", "2e0", "3", "1"]):
        records_df = make_snapshots_df(
            spark, {1: [*(fields(0, value) for value in values), fields(1, "9")]}
        )
        alerts_df = monitors.detect_revisions(deliver(records_df), stored_df, folder)
    assert collect_sorted_rows(alerts_df, "published_value", "stored_value") == [
        (0.0, 1.0),
        (2.0, 1.0),
        (3.0, 1.0),
    ]


def test_late_samples_update_weekly_aggregates_after_failed_commit(
    spark, deliver, folder, stop_before_commit
):
    monitors.weekly_levels(
        deliver(make_samples_df(spark, [sample(0, 6.0), sample(7000, 1.0)])), folder
    )
    stop_before_commit(
        monitors.weekly_levels,
        deliver(make_samples_df(spark, [sample(1, 0.0)])),
        folder,
    )
    weekly_df = monitors.weekly_levels(
        deliver(make_samples_df(spark, [sample(6, 3.0), sample(5, math.inf)])), folder
    )
    assert collect_sorted_rows(
        weekly_df, "week", "samples", "detections", "mean_value", "max_value"
    ) == [
        (day(0), 3, 2, 3.0, 6.0),
        (day(7000), 1, 1, 1.0, 1.0),
    ]


def test_late_sample_merges_two_sampling_sessions(spark, deliver, folder):
    def ingest_and_collect_sessions(*day_offsets):
        sessions_df = monitors.sampling_spells(
            deliver(
                make_samples_df(spark, [sample(offset, 1.0) for offset in day_offsets])
            ),
            folder,
        )
        return collect_sorted_rows(sessions_df, "first_date", "last_date", "samples")

    assert ingest_and_collect_sessions(0, 21, 43, 64) == [
        (day(0), day(21), 2),
        (day(43), day(64), 2),
    ]
    assert ingest_and_collect_sessions(22) == [(day(0), day(64), 5)]


def test_late_sample_replaces_previous_sample_in_report(spark, deliver, folder):
    def ingest_and_collect_report(*rows):
        report_df = latest_change.latest_change(
            deliver(make_samples_df(spark, rows)), folder
        )
        return collect_sorted_rows(
            report_df,
            "samples",
            "latest_value",
            "latest_date",
            "difference",
            "previous_date",
        )

    assert ingest_and_collect_report(sample(9, 10.0, site="\uff21")) == [
        (1, 10.0, day(9), None, None)
    ]
    late_samples = sample(1, 1.0), sample(5, 4.0), sample(2, 2.0)
    assert ingest_and_collect_report(*late_samples) == [(4, 10.0, day(9), 6.0, day(5))]
    assert ingest_and_collect_report(sample(9, 3.0, site="\U0001f600")) == [
        (5, 10.0, day(9), 7.0, day(9))
    ]
