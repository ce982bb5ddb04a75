"""Tests that each catalog query matches its reference SQL, where one is defined."""

import importlib

import pytest

from samplewatch.plans.catalog import all_queries
from tests.compare import assert_matches_sql

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), SQL[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "poll_and_notify",
        "ingest_stats",
        "latest_change_report",
        "subscriber_digests",
        "renamed_site_groups",
    ],
)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "county_wave_leads",
        "county_weekly_index",
        "curated_history",
        "download_audit",
        "key_lookup",
        "report_as_of_polls",
        "retract_load",
        "series_filter",
        "site_calibration",
        "snapshot_changes",
        "subscriber_digests",
        "watched_series_ranked",
    ],
)
def test_matches_sql_with_hot_keys_split(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), SQL[name], awkward_dir)
