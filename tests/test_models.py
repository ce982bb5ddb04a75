import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from samplewatch.functions.times import utc_date
from samplewatch.models import (
    calibration,
    clusters,
    faults,
    forecast,
    neighbours,
    nowcast,
)
from samplewatch.operators.extracts import as_of_date
from samplewatch.plans import estimates
from samplewatch.plans.estimates_sql import YEARLY_PROFILES
from samplewatch.plans.shared_sql import (
    AS_OF_DATE,
    IS_DETECTED,
    IS_MEASURED,
    SITE_SERIES,
)
from samplewatch.schema import DATE, KEY, POLL, SERIES, SITE_NAME, VALUE
from samplewatch.sources import tables
from tests.builders import day, make_df, collect_sorted_rows, sample, make_samples_df
from tests.compare import assert_matches_sql, run_sql

ITEMS_SCHEMA = "name int, vector array<double>"
BY_DATE_WINDOW = f"WINDOW by_date AS (PARTITION BY {SITE_SERIES} ORDER BY {DATE})"


@pytest.fixture(scope="module")
def profiles(data_dir):
    rows = run_sql(YEARLY_PROFILES, data_dir).to_pylist()
    return {tuple(row.values())[:3]: np.array(row["vector"]) for row in rows}


def brute_force_neighbours(vectors, k):
    return [
        (name, rank, neighbour, pytest.approx(distance, abs=1e-9))
        for name, vector in sorted(vectors.items())
        for rank, (distance, neighbour) in enumerate(
            sorted(
                (math.dist(vector, other), neighbour)
                for neighbour, other in vectors.items()
                if neighbour != name
            )[:k],
            1,
        )
    ]


def test_similar_site_curves_match_brute_force_knn(spark, data_dir, profiles):
    actual = [
        (row[:3], row[3], row[4:7], row[7])
        for row in collect_sorted_rows(estimates.similar_site_curves(spark, data_dir))
    ]
    assert actual == brute_force_neighbours(profiles, 5)


def test_knn_across_many_cells_with_duplicates_and_outliers(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VISITORS_AT_ONCE", 8)
    rng = random.Random(9)
    vectors = {
        name: [rng.gauss(0, stddev) for stddev in (3, 1, 0.1)] for name in range(400)
    }
    vectors |= dict.fromkeys(range(400, 600), vectors[0]) | {600: [1e6, 0.0, 0.0]}
    result_df = neighbours.nearest_neighbours(
        make_df(spark, vectors.items(), ITEMS_SCHEMA), k=3, axes=3, cell_size=12
    )
    assert collect_sorted_rows(result_df) == brute_force_neighbours(vectors, 3)


def test_approximate_knn_has_high_recall(spark, data_root):
    vectors = np.array(
        run_sql(YEARLY_PROFILES, f"{data_root}/sf0.1")["vector"].to_pylist()
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    fifth_nearest = np.sort(distances)[:, 5]
    items_df = make_df(spark, enumerate(vectors.tolist()), ITEMS_SCHEMA)
    rows = collect_sorted_rows(
        neighbours.nearest_neighbours(
            items_df, k=5, axes=12, recall=estimates.PEER_RECALL, cell_size=100
        )
    )
    assert len(rows) == 5 * len(vectors)
    assert [row[3] for row in rows] == pytest.approx(
        [distances[name, neighbour] for name, _, neighbour, _ in rows]
    )
    assert (
        np.mean(
            [distance <= fifth_nearest[name] + 1e-9 for name, _, _, distance in rows]
        )
        > 0.97
    )


def test_knn_returns_all_other_items_when_k_exceeds_item_count(spark):
    vectors = {1: [0.0], 2: [0.0], 3: [2.0]}
    result_df = neighbours.nearest_neighbours(
        make_df(spark, vectors.items(), ITEMS_SCHEMA), k=5, axes=1
    )
    assert collect_sorted_rows(result_df) == brute_force_neighbours(vectors, 5)


def test_clustering_converges_with_low_within_cluster_variance(
    spark, data_dir, profiles
):
    rows = collect_sorted_rows(estimates.cluster_site_curves(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(profiles)
    vectors = np.array([profiles[row[:3]] for row in rows])
    labels = np.array([row[3] for row in rows])
    assert set(labels) == set(range(5))
    distances = np.linalg.norm(
        vectors[:, None] - [vectors[labels == n].mean(axis=0) for n in range(5)], axis=2
    )
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row[4] for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances**2).sum() <= 0.5 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


def test_one_cluster_per_distinct_vector_when_fewer_than_k(spark):
    items_df = make_df(
        spark, [(name, [float(min(name, 2))]) for name in range(300)], ITEMS_SCHEMA
    )
    rows = collect_sorted_rows(
        clusters.cluster(items_df, k=5, axes=1), "cluster", "distance"
    )
    assert len(rows) == 300 and set(rows) == {(0, 0.0), (1, 0.0), (2, 0.0)}


def test_forecast_beats_naive_baseline_without_target_leakage(spark, data_dir):
    result_df = estimates.forecast_next_sample(spark, data_dir)
    holdout_sql = f"""
        SELECT {DATE}, {SITE_SERIES}, log10({VALUE}) AS actual_log, lag(actual_log) OVER by_date AS naive_log
        FROM wastewater_samples WHERE {IS_DETECTED} AND {DATE} <= {AS_OF_DATE} {BY_DATE_WINDOW}
        QUALIFY row_number() OVER by_date >= 9 AND lead({DATE}) OVER by_date IS NULL"""
    assert_matches_sql(result_df.drop("predicted_log"), holdout_sql, data_dir)
    actual, naive, predicted = np.array(
        collect_sorted_rows(result_df, "actual_log", "naive_log", "predicted_log")
    ).T
    assert np.abs(predicted - actual).mean() < 0.95 * np.abs(naive - actual).mean()

    masked_df = (
        tables.samples(spark, data_dir)
        .join(result_df, list(KEY), "left")
        .withColumn(VALUE, F.when(F.isnull("actual_log"), F.col(VALUE)).otherwise(0.5))
        .select(*KEY, VALUE, POLL)
    )
    assert collect_sorted_rows(
        forecast.forecast_latest(masked_df), *KEY, "predicted_log"
    ) == collect_sorted_rows(result_df, *KEY, "predicted_log")


def test_detection_model_beats_naive_baseline_without_target_leakage(spark, data_dir):
    result_df = estimates.predict_detection(spark, data_dir)
    holdout_sql = f"""
        SELECT {DATE}, {SITE_SERIES}, {VALUE} > 0 AS detected, lag(detected) OVER by_date AS previously_detected
        FROM wastewater_samples WHERE {IS_MEASURED} AND {DATE} <= {AS_OF_DATE} {BY_DATE_WINDOW}
        QUALIFY row_number() OVER by_date > 3 AND {DATE} > {AS_OF_DATE} - 84"""
    assert_matches_sql(result_df.drop("probability"), holdout_sql, data_dir)
    actual, naive, probability = np.array(
        collect_sorted_rows(result_df, "detected", "previously_detected", "probability")
    ).T
    assert ((probability >= 0) & (probability <= 1)).all()
    assert ((probability - actual) ** 2).mean() <= 0.75 * ((naive - actual) ** 2).mean()

    cutoff_date = result_df.agg(F.date_add(F.min(DATE), 42)).first()[0]
    masked_value = F.when(F.col(DATE) < cutoff_date, F.col(VALUE)).otherwise(
        F.least(F.col(VALUE), F.col(VALUE) * 0)
    )
    masked_result_df = forecast.predict_detection(
        tables.samples(spark, data_dir).withColumn(VALUE, masked_value)
    )
    predictions = [
        collect_sorted_rows(df.where(F.col(DATE) <= cutoff_date), *KEY, "probability")
        for df in (result_df, masked_result_df)
    ]
    assert predictions[0] == predictions[1]


def test_forecast_falls_back_to_recent_level_without_training_data(spark):
    samples_df = make_samples_df(
        spark, [sample(day_offset, 100.0) for day_offset in range(9)]
    )
    assert collect_sorted_rows(
        forecast.forecast_latest(samples_df), "predicted_log"
    ) == [(pytest.approx(2.0),)]
    assert all(
        0.5 <= probability <= 1
        for (probability,) in collect_sorted_rows(
            forecast.predict_detection(samples_df), "probability"
        )
    )


def test_calibration_recovers_site_factors_across_different_sampling_periods(spark):
    trend = [10 ** math.sin(week / 3) for week in range(30)]
    rows = [sample(7 * week, trend[week], "early") for week in range(24)]
    rows += [sample(7 * week, 1000 * trend[week], "late") for week in range(6, 30)]
    rows += [
        sample(day_offset, value, "alone", county="Clark")
        for day_offset, value in enumerate((2.0, 8.0))
    ]
    factors = dict(
        collect_sorted_rows(
            calibration.fit_site_factors(make_samples_df(spark, rows)),
            SITE_NAME,
            "site_factor",
        )
    )
    assert factors["late"] / factors["early"] == pytest.approx(1000, rel=1e-3)
    assert factors["alone"] == pytest.approx(4)


def test_distinguishes_faults_from_outbreaks(spark):
    rng = random.Random(12)
    factors = {
        ("a", 10): 1000,
        ("b", 20): 40,
        ("c", 5): 0.001,
        ("c", 8): -1,
        ("a", 39): 1000,
    }
    factors |= {(site, 30): 40 for site in "abcde"} | {
        ("d", week): 40 for week in range(14, 19)
    }
    rows = [
        sample(
            7 * week,
            5000 * rng.lognormvariate(0, 0.3) * factors.get((site, week), 1),
            site,
        )
        for site in "abcde"
        for week in range(40)
    ]
    rows.append(sample(0, 5.0, "only sample"))
    scores = collect_sorted_rows(
        faults.score_faults(make_samples_df(spark, rows)),
        SITE_NAME,
        DATE,
        "verdict",
        "fault_score",
    )
    assert len(scores) == len(rows) and all(0 <= row[3] <= 1 for row in scores)
    assert [row[:3] for row in scores if row[2] != "plausible"] == [
        ("a", day(70), "unit_error"),
        ("a", day(273), "unit_error"),
        ("b", day(140), "lab_error"),
        ("c", day(35), "unit_error"),
        ("c", day(56), "impossible"),
        ("only sample", day(0), "unjudged"),
    ]


def test_detects_injected_unit_errors_in_sample_tables(spark, data_dir):
    is_injected = (F.pmod(F.xxhash64(*KEY), F.lit(200)) == 0) & (F.col(VALUE) > 0)
    samples_df = tables.samples(spark, data_dir).withColumn(
        VALUE, F.col(VALUE) * F.when(is_injected, 1000).otherwise(1)
    )
    flagged_rate = F.avg((F.col("fault_score") >= 0.5).cast("double"))
    rates = dict(
        collect_sorted_rows(
            faults.score_faults(samples_df).groupBy(is_injected).agg(flagged_rate)
        )
    )
    assert rates[True] > 0.95 and rates[False] < 0.01


def test_nowcast_backtest_is_calibrated_and_beats_published_level(spark, data_root):
    samples_df = tables.samples(spark, f"{data_root}/sf0.1")
    backtest_df = samples_df.where(
        utc_date(F.col(POLL)) <= F.date_sub(as_of_date(samples_df), 90)
    )
    cutoff_date = backtest_df.agg(utc_date(F.max(POLL))).first()[0]
    ground_truth_sql = f"""
        SELECT {", ".join(SERIES)}, geomean(multiple) AS truth FROM (
            SELECT {SITE_SERIES},
                   greatest(arg_max({VALUE}, {DATE}) / median({VALUE}) FILTER ({VALUE} > 0), 0.05) AS multiple
            FROM wastewater_samples WHERE {IS_MEASURED} AND {DATE} <= DATE '{cutoff_date}'
            GROUP BY ALL HAVING max({DATE}) > DATE '{cutoff_date}' - 42)
        GROUP BY ALL"""
    ground_truth = spark.createDataFrame(
        run_sql(ground_truth_sql, f"{data_root}/sf0.1")
    )
    comparison_df = nowcast.county_nowcast(backtest_df).join(ground_truth, list(SERIES))

    ground_truth, published, level, low, high = np.log10(
        collect_sorted_rows(
            comparison_df,
            "truth",
            "published_level",
            "level",
            "level_low",
            "level_high",
        )
    ).T
    assert len(ground_truth) > 500 and (low < level).all() and (level < high).all()
    assert 0.8 <= ((low <= ground_truth) & (ground_truth <= high)).mean() <= 0.97
    assert ((level - ground_truth) ** 2).mean() < (
        (published - ground_truth) ** 2
    ).mean()


def test_nowcast_does_not_clip_large_outbreaks(spark):
    samples_df = make_samples_df(
        spark, [*(sample(7 * week, 2.0) for week in range(10)), sample(70, 20_000.0)]
    )
    assert collect_sorted_rows(
        nowcast.county_nowcast(samples_df), "published_level", "level"
    ) == [pytest.approx((10_000, 10_000))]


def test_models_fit_small_training_sets(spark):
    rising_df = make_samples_df(
        spark, [sample(day_offset, 10 ** (day_offset / 10)) for day_offset in range(40)]
    )
    [(naive, predicted)] = collect_sorted_rows(
        forecast.forecast_latest(rising_df), "naive_log", "predicted_log"
    )
    assert naive < predicted < 3.95
    alternating_df = make_samples_df(
        spark, [sample(7 * week, float(week % 2)) for week in range(50)]
    )
    predictions = collect_sorted_rows(
        forecast.predict_detection(alternating_df), "detected", "probability"
    )
    assert predictions and all(
        abs(detected - probability) < 0.3 for detected, probability in predictions
    )
