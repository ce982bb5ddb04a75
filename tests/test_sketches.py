import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from samplewatch.operators.sketches import PERCENTILES, KeyScreen
from samplewatch.plans import estimates
from samplewatch.plans.shared_sql import IS_MEASURED, KEY, MONTH, VALID_FEED
from samplewatch.schema import DATE, SITE_NAME, SITE_SERIES, VALUE
from tests.builders import day, collect_sorted_rows
from tests.compare import run_sql


def collect_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT pcr_pathogen_target, {MONTH}, list({VALUE}) FROM wastewater_samples WHERE {IS_MEASURED} GROUP BY ALL"
    values_by_group = {
        (pathogen, month): sorted(values)
        for pathogen, month, values in collect_sql_rows(sql, data_dir)
    }
    actual = collect_sorted_rows(
        estimates.approx_concentration_quantiles(spark, data_dir)
    )
    assert [row[:3] for row in actual] == sorted(
        (*group, len(values)) for group, values in values_by_group.items()
    )
    for pathogen, month, count, *quantiles in actual:
        values = values_by_group[pathogen, month]
        for percentile, quantile in zip(PERCENTILES, quantiles):
            ranks = range(
                bisect.bisect_left(values, quantile) + 1,
                bisect.bisect_right(values, quantile) + 1,
            )
            assert (
                min(abs(rank - count * percentile / 100) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_distinct_key_estimates_are_within_tolerance(spark, data_dir, awkward_dir):
    for input_dir in (data_dir, awkward_dir):
        keys_by_poll, seen_keys = defaultdict(list), set()
        for poll, *key in collect_sql_rows(
            f"SELECT poll_timestamp, {KEY} FROM {VALID_FEED}", input_dir
        ):
            keys_by_poll[poll].append(tuple(key))
        actual = collect_sorted_rows(estimates.approx_distinct_keys(spark, input_dir))
        polls = collect_sql_rows(
            "SELECT DISTINCT poll_timestamp FROM feed_records ORDER BY ALL", input_dir
        )
        assert [row[:1] for row in actual] == polls
        for poll, valid_records, snapshot_estimate, cumulative_estimate in actual:
            seen_keys.update(keys_by_poll[poll])
            assert valid_records == len(keys_by_poll[poll])
            assert (
                abs(snapshot_estimate - len(set(keys_by_poll[poll])))
                <= 0.03 * snapshot_estimate
            )
            assert (
                abs(cumulative_estimate - len(seen_keys)) <= 0.03 * cumulative_estimate
            )


def test_key_screen_has_no_false_negatives(spark, data_dir):
    stored_keys = set(
        collect_sql_rows(f"SELECT {KEY} FROM wastewater_samples", data_dir)
    )
    actual = collect_sorted_rows(estimates.approx_stored_key_screen(spark, data_dir))
    assert [row[:5] for row in actual] == sorted(
        collect_sql_rows(f"SELECT DISTINCT {KEY} FROM {VALID_FEED}", data_dir)
    )
    assert {row[5] for row in actual if row[:5] in stored_keys} == {True}
    new_key_flags = [row[5] for row in actual if row[:5] not in stored_keys]
    assert sum(new_key_flags) <= 0.02 * len(new_key_flags)


def test_full_key_screen_is_compact_with_low_false_positive_rate(spark, tmp_path):
    num_keys = 400_000
    key_columns = dict.fromkeys(SITE_SERIES, F.lit("")) | {
        DATE: F.lit(day(0)),
        SITE_NAME: F.col("id").cast("string"),
    }
    keys_df = spark.range(2 * num_keys).withColumns(key_columns)
    KeyScreen.build(keys_df.where(F.col("id") < num_keys), str(tmp_path / "screen"))

    probed_df = KeyScreen(spark, str(tmp_path / "screen")).probe(keys_df)
    positive_counts = dict(
        collect_sorted_rows(
            probed_df.groupBy(F.col("id") < num_keys).agg(F.count_if("maybe_stored"))
        )
    )
    assert (
        positive_counts[True] == num_keys and positive_counts[False] < 0.01 * num_keys
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "screen").iterdir())
        < 4 * num_keys
    )
