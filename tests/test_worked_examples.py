"""Tests for audits and reports on small datasets with hand-calculated expected results."""

import datetime
import math

import pytest

from samplewatch import schema
from samplewatch.models import seasonal
from samplewatch.operators import (
    constraints,
    decode,
    extracts,
    feed_audits,
    history_audits,
    report,
    trends,
    watchlist,
)
from samplewatch.plans import reports
from samplewatch.schema import DATE, PATHOGEN, SITE_NAME, VALUE
from tests.builders import (
    HEADER,
    UPDATE_TIMESTAMP,
    day,
    fields,
    make_df,
    to_poll_timestamp,
    collect_sorted_rows,
    sample,
    make_samples_df,
    make_snapshots_df,
)

JANUARY = datetime.date(2023, 1, 1)
FEBRUARY = datetime.date(2023, 2, 1)


@pytest.fixture
def watchlists(spark):
    rows = [
        (2, ["Pierce", "King"], ["RSV"], None, None),
        (1, ["King", "King", None], ["RSV"], None, None),
    ]
    return make_df(spark, rows, schema.WATCHLISTS)


def test_constraint_audit(spark):
    records = [
        fields(0, "1"),
        fields(0, "NaN"),
        fields(1, "ND"),
        ("30 Feb", *fields(0, "1")[1:-1], ""),
    ]
    decoded_df = decode.decode(make_snapshots_df(spark, {5: records}))
    assert collect_sorted_rows(
        constraints.audit_constraints(
            decoded_df, make_samples_df(spark, [sample(1, 9.0)])
        )
    ) == [(5, 4, 1, 2, 1, 1, 1)]


def test_lookups_match_exact_keys_and_deduplicate_retries(spark):
    key = sample(3, 0.0)[:5]
    requests = [
        (1, *key),
        (1, *key),
        (2, day(3), "alpha", *key[2:]),
        (3, None, *key[1:]),
        (4, *key),
    ]
    result_df = extracts.lookup_samples(
        make_df(spark, requests, schema.LOOKUPS),
        make_samples_df(spark, [sample(3, 7.0)]),
    )
    expected = [(1, True, 7), (2, False, None), (3, False, None), (4, True, 7)]
    assert collect_sorted_rows(result_df, "lookup_id", "found", VALUE) == expected


def test_coverage_and_subscribed_samples(spark, watchlists):
    rows = [
        sample(0, 1.0),
        sample(1, 1.0),
        sample(2, 1.0, "Beta"),
        sample(5, 1.0, county="king"),
    ]
    samples_df = make_samples_df(spark, rows)
    assert (
        collect_sorted_rows(watchlist.filter_subscribed_samples(samples_df, watchlists))
        == rows[:3]
    )
    assert collect_sorted_rows(watchlist.compute_coverage(samples_df, watchlists)) == [
        ("King", "RSV", 2, 3, 2, day(2), "ok"),
        ("Pierce", "RSV", 1, 0, 0, None, "no_data"),
        ("king", "RSV", 0, 1, 1, day(5), "unwatched"),
    ]


def test_reports_are_sorted_by_subscriber_then_watchlist_position(
    spark, watchlists, tmp_path
):
    watchlists.coalesce(1).write.parquet(str(tmp_path / "watchlists.parquet"))
    make_samples_df(spark, [sample(0, 1.0)]).write.parquet(
        str(tmp_path / "wastewater_samples.parquet")
    )
    actual = [
        (row.watchlist_id, row.county)
        for row in reports.report_order(spark, str(tmp_path)).collect()
    ]
    assert actual == [(1, "King"), (1, "King"), (1, None), (2, "Pierce"), (2, "King")]


def test_download_audit(spark):
    size = len(HEADER)
    rows = [
        (4, "a", 1, None, size, HEADER),
        (3, "a", 2, None, 9, None),
        (2, "a", 3, None, None, HEADER),
    ]
    rows += [(1, "a", 4, None, size, "County,é"), (5, "b", 9, None, size, HEADER)]
    assert collect_sorted_rows(
        feed_audits.audit_downloads(make_df(spark, rows, schema.DOWNLOADS))
    ) == [
        (1, 9, True, 6, True, False),
        (2, size, None, 0, False, True),
        (3, None, None, None, None, None),
        (4, size, False, 0, None, None),
        (5, size, False, 0, None, None),
    ]


def test_update_time_audit(spark):
    updated_at = int(UPDATE_TIMESTAMP.timestamp())
    mismatched_record = (*fields(2, "1")[:-1], "2024-09-11 08:00:00.0")
    matching_records = [fields(0, "1"), fields(1, "1")]
    snapshots = {
        updated_at + 60: [*matching_records, mismatched_record],
        updated_at + 90: matching_records[:1],
        updated_at + 99: [fields(0, "ND")],
    }
    assert collect_sorted_rows(
        feed_audits.audit_update_times(make_snapshots_df(spark, snapshots))
    ) == [
        (updated_at + 60, 3, 2, UPDATE_TIMESTAMP, 1, 60, False),
        (updated_at + 90, 1, 1, UPDATE_TIMESTAMP, 0, 90, True),
        (updated_at + 99, 0, 0, None, 0, None, False),
    ]


def test_publisher_scorecard(spark):
    load_log = [
        (1, 0, "a", "loaded", 1, 5, 4, 1, 0, 0),
        (2, 0, "a", "failed", 1, 1, 0, 0, 1, 0),
    ]
    load_log += [(3, 0, "b", "no_body", 0, 0, 0, 0, 0, 0)]
    scorecard_df = feed_audits.publisher_scorecard(
        make_df(spark, load_log, schema.LOAD_LOG)
    )
    assert collect_sorted_rows(scorecard_df) == [
        ("a", 2, 1, 0, 4, 0.25, 2, 1),
        ("b", 1, 0, 1, 0, None, 3, None),
    ]


def test_comparability(spark):
    rows = [sample(1, 5.0, county=county) for county in "abcd"]
    rows += [
        sample(1, 9.0, "Beta", "b"),
        sample(0, 1.0, county="c", gene="S"),
        sample(0, 1.0, county="d"),
    ]
    assert collect_sorted_rows(
        report.assess_comparability(make_samples_df(spark, rows)).drop(
            PATHOGEN, "latest_date"
        )
    ) == [
        ("a", 1, 5, 5, "single"),
        ("b", 2, 5, 9, "other_site"),
        ("c", 1, 5, 5, "other_gene"),
        ("d", 1, 5, 5, "like_for_like"),
    ]


def test_reporting_delays(spark):
    rows = [
        sample(offset, 1.0, poll=to_poll_timestamp(day(10)))
        for offset in (*range(10), 11)
    ]
    assert collect_sorted_rows(
        history_audits.compute_reporting_delays(make_samples_df(spark, rows))
    ) == [("King", JANUARY, 10, 5, 9, 10)]


def test_name_variants(spark):
    rows = [
        sample(offset, 1.0, site)
        for offset, site in enumerate(["alpha", "alpha", " ALPHA", "É", "é"])
    ]
    variants_df = history_audits.find_name_variants(make_samples_df(spark, rows))
    assert collect_sorted_rows(variants_df) == [
        (SITE_NAME, " ALPHA", 1, "alpha"),
        (SITE_NAME, "alpha", 2, "alpha"),
    ]


def test_implausible_samples(spark):
    rows = [
        sample(0, 0.0),
        sample(1, -math.inf),
        sample(2, -1.0, " "),
        sample(3, 1.0, poll=to_poll_timestamp(day(2))),
    ]
    problems = collect_sorted_rows(
        history_audits.implausible_samples(make_samples_df(spark, rows)),
        DATE,
        "problem",
    )
    assert problems == [
        (day(1), "infinite"),
        (day(2), "empty_name"),
        (day(2), "negative"),
        (day(3), "future_date"),
    ]


def test_gene_agreement(spark):
    rows = [
        sample(offset, factor * 2.0**offset, gene=gene)
        for offset in range(5)
        for gene, factor in (("N", 1), ("S", 3))
    ]
    rows += [sample(offset, float(offset), gene="E") for offset in range(5)]
    agreement_df = history_audits.compute_gene_agreement(make_samples_df(spark, rows))
    assert (
        collect_sorted_rows(agreement_df)[0][3:]
        == ("N", "S", 5, pytest.approx(3), pytest.approx(1))
        and agreement_df.count() == 1
    )


def test_top_risers(spark):
    values_by_site = {
        "doubled": (10, 20),
        "tripled": (1, 3),
        "fell": (5, 4),
        "from nothing": (0, 9),
    }
    rows = [
        sample(offset, float(value), site)
        for site, values in values_by_site.items()
        for offset, value in enumerate(values)
    ]
    risers_df = trends.top_risers(make_samples_df(spark, rows))
    assert collect_sorted_rows(risers_df, "position", SITE_NAME) == [
        (1, "tripled"),
        (2, "doubled"),
    ]


def test_pivot_by_pathogen(spark):
    rows = [
        sample(0, 2.0),
        sample(0, 4.0, gene="S"),
        sample(0, 0.0, pathogen="FLUAV"),
        sample(1, 1.0, pathogen="mpox"),
    ]
    assert collect_sorted_rows(
        trends.pivot_by_pathogen(make_samples_df(spark, rows))
    ) == [(day(0), "Alpha", "King", 0, None, 3, None)]


def test_detection_rollup(spark):
    rows = [
        sample(0, 1.0),
        sample(1, 0.0),
        sample(2, -1.0),
        sample(30, 1.0),
        sample(0, 1.0, county="Clark"),
    ]
    assert collect_sorted_rows(
        trends.detection_rollup(make_samples_df(spark, rows)).drop(PATHOGEN)
    ) == [
        ("all", None, None, 4, 3, 2, 0.75),
        ("county", "Clark", None, 1, 1, 1, 1),
        ("county", "King", None, 3, 2, 1, 2 / 3),
        ("county_month", "Clark", JANUARY, 1, 1, 1, 1),
        ("county_month", "King", JANUARY, 2, 1, 1, 0.5),
        ("county_month", "King", FEBRUARY, 1, 1, 1, 1),
        ("month", None, JANUARY, 3, 2, 2, 2 / 3),
        ("month", None, FEBRUARY, 1, 1, 1, 1),
    ]


def test_season_peaks(spark):
    rows = [
        sample(offset, float(value))
        for offset, value in {0: 4, 1: 5, 2: 10, 3: 10, 4: 1, 5: 6, 180: 99}.items()
    ]
    peaks_df = trends.season_peaks(make_samples_df(spark, rows))
    assert [row[4:] for row in collect_sorted_rows(peaks_df)] == [
        (2022, 6, 10, day(2), day(1), day(5))
    ]


def test_seasonal_baseline_fits_noise_free_sinusoid(spark):
    def compute_seasonal_value(offset):
        return 10 ** (3 + math.sin(2 * math.pi * offset / 365.25))

    rows = [
        *(
            sample(offset, compute_seasonal_value(offset))
            for offset in range(0, 360, 12)
        ),
        sample(400, 5 * compute_seasonal_value(400)),
    ]
    baseline_df = seasonal.fit_seasonal_baseline(make_samples_df(spark, rows))
    [actual] = collect_sorted_rows(
        baseline_df, "training_samples", "expected_value", "excess_ratio"
    )
    assert actual == pytest.approx((30, compute_seasonal_value(400), 5))
