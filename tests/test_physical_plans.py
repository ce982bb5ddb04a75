"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from samplewatch.plans.catalog import all_queries


@pytest.fixture
def plan_of(spark, data_dir, capsys, as_if_large):
    def explain(name):
        all_queries()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan):
    """Return the operator names in a formatted plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_report_prunes_scan_and_applies_group_limit_before_shuffle(plan_of):
    plan = plan_of("latest_change_report")
    assert re.search(r"PushedFilters: .*In\(county, .*In\(pcr_pathogen_target, ", plan)
    assert "date_updated" not in plan and "poll_timestamp" not in plan
    assert get_operator_names(plan).index("WindowGroupLimit") < get_operator_names(
        plan
    ).index("Exchange")


@pytest.mark.parametrize(
    "name, shuffles",
    {
        "csv_scan": 0,
        "decode_records": 0,
        "normalize_sample": 0,
        "implausible_samples": 0,
        "watchlist_cross": 0,
        "latest_change_report": 1,
        "digest_lines": 1,
        "first_wins_dedup": 1,
        "daily_interpolation": 1,
        "season_peaks": 1,
        "surge_alerts": 1,
        "insert_if_absent": 2,
    }.items(),
)
def test_core_queries_run_in_jvm_with_expected_shuffle_count(plan_of, name, shuffles):
    operators = get_operator_names(plan_of(name))
    assert operators.count("Exchange") == shuffles
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", operator)
    ]


def test_validity_filter_parses_each_field_once(plan_of):
    assert plan_of("decode_records").count("RLIKE") == 3


def test_recency_filter_is_pushed_down_to_scan(spark, data_dir):
    recent_df = all_queries()["recently_polled_samples"](spark, data_dir)
    scan = recent_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert re.search(
        r"poll_timestamp#\d+L >= scalar-subquery", scan.dataFilters().toString()
    )
