"""Tests that loads and history comparisons do not shuffle, sort or write more data than necessary."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from samplewatch.jobs import ingest, upkeep
from samplewatch.operators import constraints, dealing, load, revisions
from samplewatch.operators.sketches import KeyScreen, prefilter_by_keys
from samplewatch.plans.catalog import all_queries
from samplewatch.schema import BATCH_ID, KEY, SAMPLE_COLUMNS, SITE_NAME, VALUE
from samplewatch.session import temporary_defaults
from samplewatch.streaming.runs import consume_from_inbox
from tests.builders import (
    fields,
    collect_sorted_rows,
    sample,
    make_samples_df,
    make_snapshots_df,
)

# A day with many samples, and a snapshot with only two late-arriving samples for it: one existing and one new.
EXISTING_SAMPLES = [sample(0, 1.0, site=str(site)) for site in range(500)]
LATE_RECORDS = [fields(0, "2", site="7"), fields(0, "3", site="late")]


@pytest.fixture
def stored_keys(monkeypatch):
    """Record the number of history keys shuffled by each loader run."""
    counts = []
    original_new_samples = load.new_samples

    def spy_new_samples(samples, existing_df, *args):
        counts.append(existing_df.count())
        return original_new_samples(samples, existing_df, *args)

    monkeypatch.setattr(load, "new_samples", spy_new_samples)
    return counts


def test_late_samples_do_not_shuffle_entire_day_on_load_or_replay(
    spark, history, stored_keys
):
    ingest.append_samples(history, make_samples_df(spark, EXISTING_SAMPLES))
    for is_replay in (False, True):
        ingest.load_snapshots(
            history, make_snapshots_df(spark, {1: LATE_RECORDS}), is_replay
        )
    assert stored_keys == [1, 2]
    assert collect_sorted_rows(history.loads(), BATCH_ID, "inserted", "skipped") == [
        (2, 1, 1),
        (3, 0, 2),
    ]
    assert collect_sorted_rows(history.appended(after=1), SITE_NAME, VALUE) == [
        ("late", 3.0)
    ]


@pytest.mark.parametrize("words", [1, KeyScreen.MAX_BROADCAST_WORDS])
def test_prefilter_keeps_all_matching_rows_on_sparse_and_dense_days(
    spark, monkeypatch, words
):
    monkeypatch.setattr(KeyScreen, "MAX_BROADCAST_WORDS", words)
    shared_samples = [
        sample(day_offset, 5.0 + day_offset, site="shared") for day_offset in (0, 1)
    ]
    filtered_df = prefilter_by_keys(
        make_samples_df(spark, EXISTING_SAMPLES + shared_samples * 2),
        make_samples_df(spark, shared_samples * 3),
    )
    assert collect_sorted_rows(filtered_df.where(f"{SITE_NAME} = 'shared'"), VALUE) == [
        (5.0,),
        (5.0,),
        (6.0,),
        (6.0,),
    ]


def test_load_reads_decoded_records_in_bounded_splits(spark, history, monkeypatch):
    max_partition_sizes = []
    original_settle = load.settle

    def spy_settle(samples, *args):
        max_partition_sizes.append(
            samples.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_settle(samples, *args)

    monkeypatch.setattr(load, "settle", spy_settle)
    monkeypatch.setitem(
        dealing.BOUNDED_SPLITS, "spark.sql.files.maxPartitionBytes", "2k"
    )
    monkeypatch.setitem(dealing.BOUNDED_SPLITS, "parquet.block.row.count.limit", "100")
    records = make_snapshots_df(
        spark, {1: [fields(0, str(site / 7), site=str(site)) for site in range(1000)]}
    )
    ingest.load_snapshots(history, records.coalesce(1))
    assert max_partition_sizes[0] <= 200
    assert history.samples().count() == 1000
    assert not any(spark.conf.get(name, None) for name in dealing.BOUNDED_SPLITS)


def test_latest_two_table_is_built_and_merged_from_bounded_splits(
    spark, history, tmp_path, monkeypatch
):
    max_partition_sizes = []
    original_latest_k = upkeep.latest_k

    def spy_latest_k(samples, k):
        max_partition_sizes.append(
            samples.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_latest_k(samples, k)

    monkeypatch.setattr(upkeep, "latest_k", spy_latest_k)
    monkeypatch.setitem(
        dealing.BOUNDED_SPLITS, "spark.sql.files.maxPartitionBytes", "1k"
    )
    table = upkeep.latest_two_table(spark, str(tmp_path / "latest"))
    for day_offset in (0, 1):
        samples = make_samples_df(
            spark,
            [
                sample(day_offset, day_offset + site / 4, site=str(site))
                for site in range(1000)
            ],
        )
        batch = history.stage()
        with temporary_defaults(spark, {"parquet.block.row.count.limit": "100"}):
            ingest.stage_samples(batch, samples.coalesce(1))
        batch.commit()
        upkeep.refresh_latest_two(table, history)
        assert collect_sorted_rows(table.read(), "row_num", SITE_NAME, VALUE) == [
            (1, "0", day_offset),
            (2, "1", day_offset + 0.25),
        ]
    assert max(max_partition_sizes) <= 200
    assert not any(spark.conf.get(name, None) for name in dealing.BOUNDED_SPLITS)


def test_scratch_records_use_zstd_and_history_uses_snappy(spark, history, monkeypatch):
    def get_codecs(df):
        footers = (pq.read_metadata(path) for path in df.inputFiles())
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    scratch_codecs, original_settle = [], load.settle
    monkeypatch.setattr(
        load,
        "settle",
        lambda samples, *args: scratch_codecs.append(get_codecs(samples))
        or original_settle(samples, *args),
    )
    ingest.load_snapshots(history, make_snapshots_df(spark, {1: LATE_RECORDS}))
    assert scratch_codecs == [{"ZSTD"}]
    assert get_codecs(history.samples()) == {"SNAPPY"}


def test_constraints_are_enforced_without_shuffling_value_columns(spark, monkeypatch):
    shuffled_columns = []
    original_deal = constraints.deal
    monkeypatch.setattr(
        constraints,
        "deal",
        lambda df, count: shuffled_columns.extend(df.columns)
        or original_deal(df, count),
    )
    samples = make_samples_df(
        spark,
        [sample(0, None), sample(1, float("nan")), sample(2, 1.0), sample(2, 2.0)],
    )
    with pytest.raises(
        constraints.ConstraintViolation,
        match="1 keys have a null, 1 have NaN and 1 are repeated",
    ):
        constraints.enforce_constraints(samples)
    assert set(shuffled_columns) & set(SAMPLE_COLUMNS) == set(KEY)


def test_task_starts_writing_to_inbox_before_reading_all_rows(spark, tmp_path):
    def emit_output_file_counts(batches):
        for batch in batches:
            file_count = len(list(tmp_path.glob("stream/table/*/*.parquet")))
            # Padding fills the output buffers, so backpressure keeps this UDF from running far ahead of the writer.
            yield pa.record_batch(
                {
                    "begun": [file_count] * len(batch),
                    "padding": ["x" * 500] * len(batch),
                }
            )

    spark.range(150_000, numPartitions=1).write.parquet(str(tmp_path / "landing"))
    stream = spark.readStream.schema("id long").parquet(str(tmp_path / "landing"))
    instrumented_stream = stream.mapInArrow(
        emit_output_file_counts, "begun long, padding string"
    )
    inbox, _ = consume_from_inbox(instrumented_stream, str(tmp_path / "stream"), None)
    assert tuple(inbox.agg(F.count("*"), F.max("begun")).first()) == (150_000, 1)


def count_input_rows(df):
    return sum(pq.read_metadata(path).num_rows for path in df.inputFiles())


def test_find_withdrawn_samples_prefilters_history_for_sparse_day(spark):
    records = make_snapshots_df(
        spark, {1: [*LATE_RECORDS, fields(0, "4", site=None)], 2: [fields(9, "1")]}
    )
    withdrawn = revisions.find_withdrawn_samples(
        records, make_samples_df(spark, [*EXISTING_SAMPLES, sample(0, 1.0, site="")])
    )
    assert count_input_rows(withdrawn) == 2
    assert collect_sorted_rows(withdrawn, SITE_NAME, "in_history") == [
        ("", True),
        ("7", True),
        ("late", False),
    ]


def test_find_ignored_revisions_prefilters_history_for_sparse_day(spark):
    ignored = revisions.find_ignored_revisions(
        make_snapshots_df(spark, {1: LATE_RECORDS}),
        make_samples_df(spark, EXISTING_SAMPLES),
    )
    assert count_input_rows(ignored) == 1
    assert collect_sorted_rows(
        ignored, SITE_NAME, "stored_value", "published_value"
    ) == [("7", 1.0, 2.0)]


@pytest.fixture
def late_dir(spark, tmp_path):
    make_samples_df(spark, EXISTING_SAMPLES).write.parquet(
        str(tmp_path / "wastewater_samples.parquet")
    )
    make_snapshots_df(spark, {1: LATE_RECORDS}).write.parquet(
        str(tmp_path / "feed_records.parquet")
    )
    return str(tmp_path)


def test_prefiltered_load_counts_existing_key_as_skipped(spark, late_dir, stored_keys):
    stats = all_queries()["ingest_stats"](spark, late_dir)
    assert stored_keys == [1]
    assert collect_sorted_rows(
        stats, "total", "inserted", "skipped", "history_rows"
    ) == [(2, 1, 1, 501)]


def test_refresh_latest_two_uses_full_history_after_prefiltered_load(
    spark, late_dir, stored_keys
):
    latest = all_queries()["refresh_latest_two"](spark, late_dir)
    assert stored_keys == [1]
    assert collect_sorted_rows(latest, "row_num", SITE_NAME) == [(1, "0"), (2, "1")]


def test_ingest_snapshot_prefilters_history_and_inserts_late_sample(
    spark, late_dir, stored_keys
):
    inserted = all_queries()["ingest_snapshot"](spark, late_dir)
    assert stored_keys == [1]
    assert collect_sorted_rows(inserted, SITE_NAME, VALUE) == [("late", 3.0)]
