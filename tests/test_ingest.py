import math
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from samplewatch.jobs import ingest
from samplewatch.operators import decode
from samplewatch.operators.constraints import ConstraintViolation
from samplewatch.schema import BROKEN_RECORD, LOAD, POLL, REASON, RECORD_ID, VALUE
from samplewatch.sources import tables
from samplewatch.sources.history import History
from samplewatch.sources.scratch import create_scratch_folder
from tests import golden
from tests.builders import (
    make_downloads_df,
    fields,
    collect_sorted_rows,
    sample,
    make_samples_df,
    make_snapshots_df,
)
from tests.row_by_row import InMemoryLoader

OUTCOME_COLUMNS = ("status", "rejected", "total", "inserted", "skipped", "rolled_back")


def collect_load_outcomes(history):
    return [
        row[3:]
        for row in collect_sorted_rows(
            history.loads(), "batch_id", *LOAD, *OUTCOME_COLUMNS
        )
    ]


def test_load_counters_for_new_and_duplicate_snapshots(spark, history):
    bodies = [
        golden.FIRST_SNAPSHOT,
        golden.SECOND_SNAPSHOT,
        golden.SECOND_SNAPSHOT,
        golden.FIRST_SNAPSHOT,
    ]
    ingest.load_downloads(history, make_downloads_df(spark, bodies))
    assert collect_load_outcomes(history) == [
        ("loaded", 4, 10, 9, 1, 0),
        ("loaded", 0, 4, 3, 1, 0),
        ("loaded", 0, 4, 0, 4, 0),
        ("loaded", 4, 10, 0, 10, 0),
    ]
    assert collect_sorted_rows(
        history.rejects().where(f"{POLL} = 0"), RECORD_ID, REASON, BROKEN_RECORD
    ) == [
        (11, "bad_concentration", None),
        (12, "bad_date", None),
        (13, "wrong_field_count", golden.FIRST_SNAPSHOT.splitlines()[13]),
        (14, "wrong_field_count", golden.FIRST_SNAPSHOT.splitlines()[14]),
    ]


def test_nan_fails_load_only_for_new_keys(spark, history, caplog):
    snapshots = {
        1: [fields(0, "ND"), fields(0, "1"), fields(0, "NaN")],
        2: [fields(0, "NaN"), fields(1, "2")],
        3: [fields(2, "3"), fields(3, "NaN"), fields(3, "4")],
        4: [fields(2, "5"), fields(1, "6")],
    }
    ingest.load_snapshots(history, make_snapshots_df(spark, snapshots))
    assert [outcome[0] for outcome in collect_load_outcomes(history)] == [
        "loaded",
        "loaded",
        "failed",
        "loaded",
    ]
    assert collect_sorted_rows(history.samples(), VALUE, POLL) == [
        (1.0, 1),
        (2.0, 2),
        (5.0, 4),
    ]
    assert "ended as 'failed'" in caplog.text


@pytest.mark.parametrize("first_value, status", [("NaN", "failed"), ("1", "loaded")])
def test_failure_cascades_to_dependent_loads(spark, history, first_value, status):
    snapshots = {
        n: [fields(n, "NaN" if n else first_value), fields(n + 1, "1")]
        for n in range(7)
    }
    ingest.load_snapshots(history, make_snapshots_df(spark, snapshots))
    assert [outcome[0] for outcome in collect_load_outcomes(history)] == [status] * 7


RECORD_STRATEGY = st.builds(
    fields, st.integers(0, 7), st.sampled_from(["1", "2", "3", "inf", "NaN", "ND"])
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(RECORD_STRATEGY, min_size=2, max_size=5), min_size=10, max_size=14
    ),
    st.integers(1, 5),
)
def test_batch_load_matches_reference_loader(spark, snapshots, first_batch_size):
    history = History.open(spark, create_scratch_folder(spark, "history"))
    for batch in (snapshots[:first_batch_size], snapshots):
        ingest.load_snapshots(
            history, make_snapshots_df(spark, dict(enumerate(batch))).repartition(3)
        )
    loader = InMemoryLoader()
    assert collect_load_outcomes(history) == [
        loader.load(poll, records) for poll, records in enumerate(snapshots)
    ]
    assert collect_sorted_rows(history.samples()) == loader.samples()


def test_loading_malformed_downloads_matches_reference_loader(
    spark, awkward_dir, tmp_path, as_if_large
):
    history = History.open(spark, str(tmp_path), base=tables.samples_path(awkward_dir))
    downloads_df = tables.downloads(spark, awkward_dir)
    loader = InMemoryLoader(collect_sorted_rows(history.samples()))
    ingest.load_downloads(history, downloads_df)
    expected = [
        loader.load_csv(poll, body)
        for poll, _, body in collect_sorted_rows(
            downloads_df, POLL, "download_id", "body"
        )
    ]
    assert {outcome[0] for outcome in expected} == {
        "loaded",
        "failed",
        "no_body",
        "bad_header",
    }
    assert collect_load_outcomes(history) == expected
    assert collect_sorted_rows(history.samples()) == loader.samples()


def test_load_is_atomic_and_idempotent(spark, history):
    records_df = make_snapshots_df(spark, {1: [fields(0, "1"), fields(1, "ND")]})
    assert ingest.stage_loads(history, decode.decode_snapshots(records_df))
    assert (
        history.samples().count(),
        history.loads().count(),
        history.rejects().count(),
    ) == (0, 0, 0)
    for _ in range(2):
        ingest.load_snapshots(History.open(spark, history.path), records_df)
        assert (
            history.samples().count(),
            history.loads().count(),
            history.rejects().count(),
        ) == (1, 1, 1)
        assert history.version() == 1


def test_task_retries_do_not_affect_samples_or_counters(spark, history, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (tmp_path / f"died-{task_context.partitionId()}").touch()
            raise OSError("This failure is made up for the test.")

    snapshots = {
        poll: [fields(day_offset, str(poll)) for day_offset in range(10 * poll)]
        for poll in (1, 2, 3)
    }
    snapshots[2] += [fields(50, "NaN"), fields(51, "ND")]
    records_df = make_snapshots_df(spark, snapshots).repartition(3)
    ingest.load_snapshots(
        history, records_df.mapInArrow(fail_first_attempt, records_df.schema)
    )
    assert len(list(tmp_path.glob("died-*"))) == 3
    loader = InMemoryLoader()
    assert collect_load_outcomes(history) == [
        loader.load(poll, snapshot) for poll, snapshot in snapshots.items()
    ]
    assert collect_sorted_rows(history.samples()) == loader.samples()


def test_replay_retries_failed_load_without_duplicating_rejects(spark, history):
    records_df = make_snapshots_df(
        spark,
        {1: [fields(0, "NaN"), fields(1, "1"), fields(2, "ND")], 2: [fields(0, "2")]},
    )
    ingest.load_snapshots(history, records_df)
    ingest.load_snapshots(history, records_df, again=True)
    assert [outcome[0] for outcome in collect_load_outcomes(history)] == [
        "failed",
        "loaded",
        "loaded",
        "loaded",
    ]
    assert collect_sorted_rows(history.samples(), VALUE, POLL) == [(1.0, 1), (2.0, 2)]
    assert history.rejects().count() == 1


@pytest.mark.parametrize("date", ["0001-01-01", "1582-10-10"])
def test_deduplicates_keys_with_pre_gregorian_dates(spark, history, date):
    for poll in (1, 2):
        ingest.load_snapshots(
            history, make_snapshots_df(spark, {poll: [(date, *fields(0, "1")[1:])]})
        )
    assert collect_sorted_rows(history.samples(), POLL) == [(1,)]


def test_append_skips_existing_keys(spark, history):
    ingest.append_samples(history, make_samples_df(spark, [sample(0, 1.0)]))
    ingest.append_samples(
        history, make_samples_df(spark, [sample(0, 2.0), sample(1, 3.0)])
    )
    assert collect_sorted_rows(history.appended(), VALUE, "batch_id") == [
        (1.0, 1),
        (3.0, 2),
    ]


@pytest.mark.parametrize(
    "offender",
    [sample(1, None), sample(1, math.nan), sample(0, 2.0), sample(1, 1.0, site=None)],
)
def test_append_writes_nothing_on_constraint_violation(spark, history, offender):
    with pytest.raises(ConstraintViolation):
        ingest.append_samples(
            history, make_samples_df(spark, [sample(0, 1.0), offender])
        )
    assert history.samples().isEmpty()


def test_quarantine_is_idempotent_per_snapshot(spark, tmp_path):
    snapshots = {1: [fields(0, "ND"), fields(0, "ND"), fields(0, "1")]}
    ingest.quarantine(make_snapshots_df(spark, snapshots), str(tmp_path))
    quarantine_df = ingest.quarantine(
        make_snapshots_df(spark, {**snapshots, 2: [fields(0, None)]}), str(tmp_path)
    )
    assert collect_sorted_rows(quarantine_df, POLL, VALUE) == [
        (1, "ND"),
        (1, "ND"),
        (2, None),
    ]


def test_job_count_does_not_grow_with_cascading_failures(spark):
    def count_jobs(num_loads):
        history = History.open(spark, create_scratch_folder(spark, "history"))
        spark.sparkContext.setJobGroup(history.path, "")
        snapshots = {
            n: [fields(n, "NaN"), fields(n + 1, "1")] for n in range(num_loads)
        }
        ingest.load_snapshots(history, make_snapshots_df(spark, snapshots))
        assert [outcome[0] for outcome in collect_load_outcomes(history)] == [
            "failed"
        ] * num_loads
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(history.path))

    assert count_jobs(30) <= count_jobs(2) + 3


def test_outlier_date_reads_only_its_own_month_partition(spark, history):
    ingest.append_samples(
        history,
        make_samples_df(
            spark, [sample(day_offset, 1.0) for day_offset in (0, 40, 400)]
        ),
    )
    # Corrupt the middle month's partition so that the load fails unless it is pruned.
    assert [
        file.write_text("corrupt")
        for file in Path(history.path).glob("*/*/month=2023-02-01/*.parquet")
    ]
    records = [fields(0, "2"), fields(40, "ND"), fields(400, "NaN"), fields(401, "3")]
    ingest.load_snapshots(history, make_snapshots_df(spark, {1: records}))
    assert collect_load_outcomes(history) == [("loaded", 1, 3, 1, 2, 0)]
