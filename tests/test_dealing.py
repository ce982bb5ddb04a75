"""Tests that operations on sample keys use bounded partition sizes and shuffle the records only once."""

import pytest
from pyspark.sql import functions as F

from samplewatch.jobs import ingest, retraction
from samplewatch.operators import dealing, decode, load, revisions
from samplewatch.operators.sketches import KeyScreen, filter_by_keys
from samplewatch.plans.catalog import all_queries
from samplewatch.schema import KEY, POLL, VALUE
from samplewatch.sources.scratch import materialize
from samplewatch.streaming import monitors
from tests.builders import (
    fields,
    collect_sorted_rows,
    sample,
    make_samples_df,
    make_snapshots_df,
)
from tests.test_physical_plans import get_operator_names


@pytest.fixture
def dealt(monkeypatch):
    """Capture the row counts passed to `dealing.task_count`."""
    row_counts, task_count = [], dealing.task_count
    monkeypatch.setattr(
        dealing,
        "task_count",
        lambda count, cores: row_counts.append(count) or task_count(count, cores),
    )
    return row_counts


@pytest.fixture
def steps_after_decoding(capsys):
    """Return a function that lists a plan's shuffle and aggregate operators after the decode step."""

    def get_steps(df):
        df.explain("formatted")
        operators = get_operator_names(capsys.readouterr().out)
        return [
            name
            for name in operators[operators.index("Generate") :]
            if name == "Exchange" or "Aggregate" in name
        ]

    return get_steps


@pytest.mark.parametrize("count", [0, 1, 10**5, 10**7, 10**9, 10**11])
def test_rows_per_task_are_bounded(count):
    assert count / dealing.task_count(count, cores=12) <= dealing.MOST_ROWS


def test_new_samples_are_aggregated_only_after_repartitioning_by_row_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(dealing, "USUAL_ROWS", 10)
    snapshots = {
        poll: [fields(0, str(poll), site=str(site)) for site in range(50)]
        for poll in (1, 2)
    }
    samples_df = decode.valid(
        decode.decode_snapshots(make_snapshots_df(spark, snapshots))
    )
    stored_df = make_samples_df(
        spark, [sample(0, 9.0, site=str(site)) for site in range(30, 60)]
    )
    new_df = load.new_samples(samples_df, stored_df, [[1, 2], [0, 0], [0, 99]])
    new_df.explain("formatted")
    operators = get_operator_names(capsys.readouterr().out)
    assert "Exchange" not in operators[operators.index("HashAggregate") :]
    assert new_df.rdd.getNumPartitions() == 13
    assert collect_sorted_rows(new_df, POLL, VALUE) == [(1, 1.0)] * 30


def test_key_filter_prunes_before_shuffle_and_stays_exact_when_saturated(
    spark, monkeypatch, as_if_large
):
    samples_df = make_samples_df(
        spark, [sample(day_offset, float(day_offset)) for day_offset in range(1000)] * 2
    )
    keys_df = materialize(samples_df.where(F.col(VALUE) < 100).select(*KEY).distinct())
    expected = sorted([(float(day_offset),) for day_offset in range(100)] * 2)
    assert 200 <= KeyScreen.narrow(samples_df, keys_df).count() < 220
    assert collect_sorted_rows(filter_by_keys(samples_df, keys_df), VALUE) == expected
    monkeypatch.setattr(KeyScreen, "MAX_BROADCAST_WORDS", 1)
    assert collect_sorted_rows(filter_by_keys(samples_df, keys_df), VALUE) == expected


def test_retraction_aggregates_only_affected_keys(spark, history, monkeypatch, dealt):
    records_df = make_snapshots_df(
        spark,
        {1: [fields(0, "1")], 2: [fields(day_offset, "2") for day_offset in range(50)]},
    )
    ingest.load_snapshots(history, records_df)
    input_counts = []
    first_arrivals = load.first_arrivals
    monkeypatch.setattr(
        load,
        "first_arrivals",
        lambda df: input_counts.append(df.count()) or first_arrivals(df),
    )
    dealt.clear()
    retraction.retract_snapshot(history, records_df, 1)
    assert input_counts == [1] and set(dealt) == {1}
    assert collect_sorted_rows(
        retraction.retraction_outcomes(history), "retracted_value", VALUE
    ) == [(1.0, 2.0)]


def test_upsert_partitions_are_sized_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(dealing, "USUAL_ROWS", 10)
    incoming_df, stored_df = (
        make_samples_df(spark, [sample(0, value, str(site)) for site in range(55)])
        for value in (2.0, 1.0)
    )
    upserts_df = revisions.compute_upserts(
        incoming_df, stored_df.withColumn("revisions", F.lit(0).cast("long"))
    )
    assert upserts_df.rdd.getNumPartitions() == 11
    assert collect_sorted_rows(upserts_df, VALUE, "revisions") == [(2.0, 1)] * 55


@pytest.mark.parametrize(
    "name",
    [
        "approx_stored_key_screen",
        "first_wins_dedup",
        "withdrawn_samples",
        "ignored_revisions",
        "insert_if_absent",
    ],
)
def test_records_are_shuffled_before_aggregation(
    spark, awkward_dir, steps_after_decoding, name
):
    # The insert preview also shuffles the stored keys, and sorts because these record IDs span too wide a range to pack.
    preview_steps = ["Exchange", "Exchange", "SortAggregate"]
    expected = (
        preview_steps if name == "insert_if_absent" else ["Exchange", "HashAggregate"]
    )
    assert (
        steps_after_decoding(all_queries()[name](spark, awkward_dir))[: len(expected)]
        == expected
    )


def test_alert_partitions_are_sized_by_new_record_count(spark, tmp_path, dealt):
    records_df = make_snapshots_df(spark, {poll: [fields(0, "2")] for poll in range(7)})
    records_df.write.parquet(str(tmp_path / "landing"))
    stream_df = spark.readStream.schema(records_df.schema).parquet(
        str(tmp_path / "landing")
    )
    alerts_df = monitors.detect_revisions(
        stream_df, make_samples_df(spark, [sample(0, 1.0)]), str(tmp_path / "stream")
    )
    assert dealt == [7]
    assert collect_sorted_rows(alerts_df, "published_value", "stored_value") == [
        (2.0, 1.0)
    ]


def test_versions_shuffles_records_once(spark, steps_after_decoding):
    versions_df = revisions.versions(
        make_snapshots_df(spark, {1: [fields(0, "1")], 2: [fields(0, "2")]})
    )
    assert steps_after_decoding(versions_df) == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
    ]
    assert collect_sorted_rows(versions_df, "version", "valid_from", "valid_to") == [
        (1, 1, 2),
        (2, 2, None),
    ]
