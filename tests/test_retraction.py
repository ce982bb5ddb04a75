import shutil

import pytest

from samplewatch.jobs import ingest, retraction, upkeep
from samplewatch.schema import DATE, POLL, VALUE
from samplewatch.sources.batches import StagedBatch
from samplewatch.sources.history import History
from tests.builders import day, fields, collect_sorted_rows, make_snapshots_df

SNAPSHOTS = {
    1: [fields(0, "1")],
    # The load to retract: its values are in the wrong unit.
    2: [fields(0, "1000"), fields(1, "2000"), fields(2, "3000"), fields(3, "4000")],
    # This load fails, so it is not used to backfill retracted keys.
    3: [fields(1, "7"), fields(3, "7"), fields(9, "NaN")],
    4: [fields(1, "NaN"), fields(1, "bad"), fields(1, "2"), fields(1, "8")],
    5: [fields(1, "9"), fields(2, "3")],
}
EXPECTED_AFTER_LOAD = [
    (day(0), 1.0, 1),
    (day(1), 2000.0, 2),
    (day(2), 3000.0, 2),
    (day(3), 4000.0, 2),
]
EXPECTED_AFTER_RETRACTION = [(day(0), 1.0, 1), (day(1), 2.0, 4), (day(2), 3.0, 5)]


@pytest.fixture(scope="module")
def records(spark):
    return make_snapshots_df(spark, SNAPSHOTS)


@pytest.fixture(scope="module")
def loaded_folder(spark, records, tmp_path_factory):
    folder = tmp_path_factory.mktemp("loaded")
    ingest.load_snapshots(History.open(spark, str(folder)), records)
    return folder


@pytest.fixture
def history(spark, loaded_folder, tmp_path):
    return History(spark, str(shutil.copytree(loaded_folder, tmp_path / "history")))


def stored(history, version=None):
    return collect_sorted_rows(history.samples(version), DATE, VALUE, POLL)


def test_retraction_backfills_keys_idempotently_and_survives_replay(history, records):
    load_log = collect_sorted_rows(history.loads())
    retraction.retract_snapshot(history, records, 2)
    assert (
        stored(history),
        stored(history, version=1),
        collect_sorted_rows(history.loads()),
    ) == (EXPECTED_AFTER_RETRACTION, EXPECTED_AFTER_LOAD, load_log)
    assert collect_sorted_rows(
        retraction.retraction_outcomes(history), "retracted_value", VALUE
    ) == [(2000, 2), (3000, 3), (4000, None)]

    retraction.retract_snapshot(history, records, 2)
    assert history.version() == 2
    ingest.load_snapshots(history, records, again=True)
    assert stored(history) == EXPECTED_AFTER_RETRACTION
    assert collect_sorted_rows(
        ingest.log_with_sizes(history), "batch_id", "history_rows"
    )[-1] == (3, len(EXPECTED_AFTER_RETRACTION))


def test_retracts_compacted_load_and_its_backfill(history, records):
    upkeep.compact(history)
    retraction.retract_snapshot(history, records, 2)
    assert stored(history) == EXPECTED_AFTER_RETRACTION
    retraction.retract_snapshot(history, records, 4)
    upkeep.compact(history)
    assert stored(history) == [(day(0), 1.0, 1), (day(1), 9.0, 5), (day(2), 3.0, 5)]


def test_uncommitted_retraction_leaves_history_unchanged(history, records, monkeypatch):
    def fail_commit(_):
        raise InterruptedError

    monkeypatch.setattr(StagedBatch, "commit", fail_commit)
    with pytest.raises(InterruptedError):
        retraction.retract_snapshot(history, records, 2)
    assert (stored(history), history.retractions()) == (EXPECTED_AFTER_LOAD, [])


def test_retracting_unknown_load_raises(history, records):
    with pytest.raises(ValueError, match="0 such loads"):
        retraction.retract_snapshot(history, records, 99)
