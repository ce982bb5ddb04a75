from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from samplewatch import schema
from samplewatch.jobs import ingest, upkeep
from samplewatch.operators import constraints
from samplewatch.operators.report import build_watchlist_report
from samplewatch.plans import history as history_queries
from samplewatch.plans import history_sql, loading
from samplewatch.schema import POLL, VALUE
from samplewatch.sources import scratch
from samplewatch.sources.history import History
from tests.builders import (
    day,
    fields,
    collect_sorted_rows,
    sample,
    make_samples_df,
    make_snapshots_df,
)
from tests.compare import assert_matches_sql


def append(history, *rows):
    ingest.append_samples(history, make_samples_df(history.spark, rows))


def test_history_starts_empty_and_retains_rows_when_reopened(spark, history):
    assert history.samples().schema == schema.SAMPLES and history.samples().isEmpty()
    append(history, sample(0, 1.0))
    assert collect_sorted_rows(History.open(spark, history.path).samples()) == [
        sample(0, 1.0)
    ]


def test_history_persists_base_path_without_modifying_base_table(spark, tmp_path):
    base_path = tmp_path / "base"
    history_path = str(tmp_path / "history")
    make_samples_df(spark, [sample(0, 1.0)]).write.parquet(str(base_path))
    original_contents = {file: file.read_bytes() for file in base_path.iterdir()}
    append(
        History.open(spark, history_path, str(base_path)),
        sample(0, 9.0),
        sample(1, 2.0),
    )
    assert collect_sorted_rows(History.open(spark, history_path).samples(), VALUE) == [
        (1.0,),
        (2.0,),
    ]
    assert {
        file: file.read_bytes() for file in base_path.iterdir()
    } == original_contents
    with pytest.raises(ValueError):
        History.open(spark, history_path, str(tmp_path / "other"))
    with pytest.raises(FileNotFoundError):
        History.open(spark, str(tmp_path / "new"), str(tmp_path / "other"))


def test_concurrent_write_conflict_rejects_second_commit(spark, history):
    stale_batch = history.stage()
    ingest.stage_samples(stale_batch, make_samples_df(spark, [sample(0, 1.0)]))
    append(history, sample(0, 2.0))
    with pytest.raises(FileExistsError):
        stale_batch.commit()
    assert collect_sorted_rows(history.samples(), VALUE) == [(2.0,)]


def test_compaction_preserves_rows_and_is_visible_only_after_commit(history):
    rows = [sample(0, 1.0), sample(1, 2.0), sample(40, 3.0), sample(41, 4.0)]
    append(history, rows[0], rows[2])
    append(history, rows[1])
    batch = upkeep.stage_compaction(history)
    assert not any("compacted" in file for file in history.samples().inputFiles())
    batch.commit()
    assert all("compacted" in file for file in history.samples().inputFiles())
    assert collect_sorted_rows(upkeep.manifest(history), "samples", "files") == [
        (1, 1),
        (2, 1),
    ]

    append(history, sample(1, 9.0), rows[3])
    assert collect_sorted_rows(history.samples()) == rows
    assert (
        collect_sorted_rows(
            history.samples(
                days=[(day(offset) - date(1970, 1, 1)).days for offset in (1, 40)]
            )
        )
        == rows[1:3]
    )
    assert collect_sorted_rows(history.samples(version=1)) == [rows[0], rows[2]]


def test_mismatched_copy_fails_verification(spark):
    original_df = make_samples_df(spark, [sample(0, 1.0), sample(1, 2.0)])
    constraints.enforce_same_rows(original_df, original_df.repartition(2))
    for mismatched_rows in ([sample(0, 1.0)], [sample(0, 2.0), sample(1, 1.0)]):
        with pytest.raises(constraints.ConstraintViolation):
            constraints.enforce_same_rows(
                original_df, make_samples_df(spark, mismatched_rows)
            )


def test_appends_and_compaction_keep_all_stored_samples(spark, awkward_dir):
    appended_df = history_queries.batch_append(spark, awkward_dir)
    assert appended_df.select("batch_id").distinct().count() == history_queries.APPENDS
    assert_matches_sql(
        appended_df.drop("batch_id"), history_sql.HISTORY_SCAN, awkward_dir
    )
    manifest_df = history_queries.compact_history(spark, awkward_dir)
    assert_matches_sql(
        manifest_df.where("files = 1").drop("files"),
        history_sql.MONTHLY_CONTENTS,
        awkward_dir,
    )


def test_latest_two_refreshes_incrementally_and_matches_full_history_report(
    spark, history, tmp_path
):
    table = upkeep.latest_two_table(spark, str(tmp_path / "latest"))
    for rows in ([sample(0, 1.0), sample(9, 2.0)], [sample(5, 3.0)]):
        append(history, *rows)
        upkeep.refresh_latest_two(table, history)
    upkeep.refresh_latest_two(table, history)
    assert collect_sorted_rows(table.read(), "row_num", VALUE) == [(1, 2.0), (2, 3.0)]
    assert collect_sorted_rows(
        upkeep.merge_latest_two(table.read(), history.appended())
    ) == collect_sorted_rows(table.read())
    assert collect_sorted_rows(
        build_watchlist_report(table.read())
    ) == collect_sorted_rows(build_watchlist_report(history.samples()))


def test_corrections_are_idempotent_across_restarts(spark, tmp_path):
    stored_df = make_samples_df(
        spark, [sample(0, 1.0, poll=50), sample(1, 5.0, poll=50)]
    )
    snapshots = {
        1: [fields(0, "2"), fields(1, "5")],
        2: [fields(0, "1"), fields(2, "7")],
        3: [fields(0, "1.0")],
    }
    for latest_poll in (1, 3, 3):
        table = upkeep.corrected_table(spark, str(tmp_path), stored_df)
        available_snapshots = {
            poll: records for poll, records in snapshots.items() if poll <= latest_poll
        }
        upkeep.apply_corrections(table, make_snapshots_df(spark, available_snapshots))
    assert collect_sorted_rows(table.read(), VALUE, POLL, "revisions") == [
        (1.0, 2, 2),
        (5.0, 50, 0),
        (7.0, 2, 0),
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.create_scratch_folder(cluster_session, "table")


def test_out_of_order_snapshots_produce_same_corrections(spark, tmp_path):
    stored_df = make_samples_df(
        spark, [sample(0, 1.0, poll=50), sample(1, 5.0, poll=50)]
    )
    snapshots = {
        1: [fields(0, "2"), fields(3, "8")],
        2: [fields(0, "1"), fields(1, "6")],
        3: [fields(0, "1.0")],
    }
    for poll in (3, 1, 2, 1):
        table = upkeep.corrected_table(spark, str(tmp_path), stored_df)
        upkeep.apply_corrections(
            table, make_snapshots_df(spark, {poll: snapshots[poll]})
        )
    assert collect_sorted_rows(table.read(), VALUE, POLL, "revisions") == [
        (1.0, 2, 2),
        (6.0, 2, 1),
        (8.0, 1, 0),
    ]


def test_recovery_scenario_interrupts_a_load_with_staged_rows(spark, tmp_path):
    snapshots = {
        1: [fields(0, "1")],
        2: [fields(1, "2")],
        3: [fields(1, "2")],
        4: [fields(2, "3"), fields(3, "NaN")],
    }
    make_snapshots_df(spark, snapshots).write.parquet(
        str(tmp_path / "feed_records.parquet")
    )
    make_samples_df(spark, []).write.parquet(
        str(tmp_path / "wastewater_samples.parquet")
    )
    inserted_df = loading.resume_stopped_ingest(spark, str(tmp_path))
    uncommitted_df = spark.read.parquet(
        inserted_df.inputFiles()[0].partition("batch_id=")[0]
        + "_staging/*/part=samples/*"
    )
    assert (
        collect_sorted_rows(inserted_df, POLL),
        collect_sorted_rows(uncommitted_df, POLL),
    ) == ([(1,), (2,)], [(2,)])


def test_reading_a_table_does_not_modify_session_config(spark, data_dir):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    history_queries.key_lookup(new_session, data_dir)
    assert new_session.conf.getAll == original_conf


def test_merge_latest_two_preserves_negative_zero_on_replay(spark):
    samples_df = make_samples_df(spark, [sample(0, 1.0), sample(1, -0.0)])
    merged_df = upkeep.merge_latest_two(samples_df, samples_df)
    assert [
        (row_num, str(value))
        for row_num, value in collect_sorted_rows(merged_df, "row_num", VALUE)
    ] == [(1, "-0.0"), (2, "1.0")]
