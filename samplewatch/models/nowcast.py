"""Nowcast each county's current level, correcting for reporting delay.

A county's *level* is the geometric mean, over its active site series, of the latest collected sample
divided by the series' median detection. Published data lags behind collection. For past dates, the
history records both what had been published and what had actually been collected, so backtesting on
those dates gives the correction and the width of the prediction interval.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.functions.numbers import clamp
from samplewatch.functions.times import utc_date
from samplewatch.operators.extracts import (
    as_of_date,
    filter_valid_measurements,
    filter_as_of_date,
)
from samplewatch.operators.skew import join_lookup
from samplewatch.schema import DATE, PATHOGEN, POLL, SERIES, SITE_SERIES, VALUE
from samplewatch.sources.scratch import materialize

# A site series is active if its latest published sample is less than this many days old.
ACTIVE_DAYS = 42
# Backtest dates, in days before the as-of date. Most samples this old have already been published.
BACKTEST_DAYS_AGO = (21, 28, 35, 42, 49, 56)
# Floor for zero and near-zero samples, as a fraction of the series' median detection.
MIN_LEVEL_RATIO = 0.05
# Log10 differences are clamped to this magnitude in the fit. The levels themselves aren't capped.
MAX_LOG_CHANGE = 3.0
# Shrink each pathogen's correction towards zero and its variance towards PRIOR_VARIANCE,
# with a prior weight of PRIOR_SAMPLE_SIZE backtest observations.
PRIOR_SAMPLE_SIZE = 20
PRIOR_VARIANCE = 0.1


def county_nowcast(samples: DataFrame, confidence: float = 0.9) -> DataFrame:
    """Return the published level, nowcast and prediction interval for each series with an active site."""
    site_states = materialize(_build_site_states(samples))
    published_log = F.col("known")
    actual_log = F.col("truth")
    estimate = (
        published_log
        + F.col("drift")
        + F.col("reversion") * _clamped_log_change("recent")
    )
    counties = materialize(
        join_lookup(
            site_states,
            materialize(_fit_corrections(site_states)),
            [PATHOGEN, "age_weeks"],
            "left",
        )
        .fillna(
            {
                "drift": 0.0,
                "reversion": 0.0,
                "expected_pending": 0.0,
                "variance": PRIOR_VARIANCE,
            }
        )
        .groupBy(*SERIES, "days_ago", "day")
        .agg(
            F.count("*").alias("active_series"),
            F.sum("expected_pending").alias("expected_unpublished"),
            F.avg(published_log).alias("known"),
            F.avg(actual_log).alias("truth"),
            F.avg(estimate).alias("estimate"),
            (F.sqrt(F.sum("variance")) / F.count("*")).alias("error"),
        )
    )

    # Site errors are correlated within a county, so calibrate the interval width (in standard errors) on the backtests.
    scaled_residual = F.abs(actual_log - F.col("estimate")) / F.col("error")
    backtest_term = F.count("*") * F.coalesce(
        F.percentile_approx(scaled_residual, confidence), F.lit(0.0)
    )
    prior_term = PRIOR_SAMPLE_SIZE * NormalDist().inv_cdf((1 + confidence) / 2)
    critical_value = (
        counties.where(F.col("days_ago") > 0)
        .agg((backtest_term + prior_term) / (F.count("*") + PRIOR_SAMPLE_SIZE))
        .scalar()
    )
    return counties.where(F.col("days_ago") == 0).select(
        *SERIES,
        F.col("day").alias("as_of_date"),
        "active_series",
        "expected_unpublished",
        _from_log10(published_log).alias("published_level"),
        _from_log10(F.col("estimate")).alias("level"),
        _from_log10(F.col("estimate") - critical_value * F.col("error")).alias(
            "level_low"
        ),
        _from_log10(F.col("estimate") + critical_value * F.col("error")).alias(
            "level_high"
        ),
    )


def _build_site_states(samples: DataFrame) -> DataFrame:
    """Snapshot each active site series' published and collected samples on the as-of date and each backtest date."""
    value, snapshot_date = F.col(VALUE), F.col("day")
    median_detection = F.percentile(F.when(value > 0, value), 0.5).over(
        Window.partitionBy(*SITE_SERIES)
    )
    log_ratio = F.greatest(
        F.log10(value) - F.log10("typical"), F.log10(F.lit(MIN_LEVEL_RATIO))
    )
    is_published = utc_date(F.col(POLL)) <= snapshot_date
    published_sample_date = F.when(is_published, F.col(DATE))
    return (
        filter_valid_measurements(filter_as_of_date(samples))
        .withColumn("typical", median_detection)
        .withColumns({"log": log_ratio, "day": as_of_date(samples)})
        .withColumn("days_ago", F.explode(F.lit([0, *BACKTEST_DAYS_AGO])))
        .withColumn("day", F.date_sub(snapshot_date, F.col("days_ago")))
        .where(F.datediff(snapshot_date, DATE).between(0, ACTIVE_DAYS - 1))
        .groupBy(*SITE_SERIES, "days_ago", "day")
        .agg(
            F.max_by("log", published_sample_date).alias("known"),
            F.avg(F.when(is_published, F.col("log"))).alias("recent"),
            F.floor(F.datediff(snapshot_date, F.max(published_sample_date)) / 7).alias(
                "age_weeks"
            ),
            F.max_by("log", DATE).alias("truth"),
            F.count_if(~is_published).alias("pending"),
        )
        .where(F.isnotnull("known"))
    )


def _fit_corrections(site_states: DataFrame) -> DataFrame:
    """Fit drift and mean reversion per pathogen and age of the latest published sample.

    Regresses the unpublished change on the gap between the recent mean and the latest published value.
    """
    change = _clamped_log_change("truth")
    mean_gap = _clamped_log_change("recent")
    num_obs = F.count("*")
    reversion = (
        num_obs
        * F.covar_pop(change, mean_gap)
        / (num_obs * F.var_pop(mean_gap) + PRIOR_SAMPLE_SIZE * PRIOR_VARIANCE)
    )
    residual_variance = (
        F.var_pop(change)
        - 2 * reversion * F.covar_pop(change, mean_gap)
        + reversion * reversion * F.var_pop(mean_gap)
    )
    return (
        site_states.where(F.col("days_ago") > 0)
        .groupBy(PATHOGEN, "age_weeks")
        .agg(
            reversion.alias("reversion"),
            (
                (F.sum(change) - reversion * F.sum(mean_gap))
                / (num_obs + PRIOR_SAMPLE_SIZE)
            ).alias("drift"),
            (
                (num_obs * residual_variance + PRIOR_SAMPLE_SIZE * PRIOR_VARIANCE)
                / (num_obs + PRIOR_SAMPLE_SIZE)
            ).alias("variance"),
            F.avg("pending").alias("expected_pending"),
        )
    )


def _clamped_log_change(column_name: str) -> Column:
    return clamp(F.col(column_name) - F.col("known"), -MAX_LOG_CHANGE, MAX_LOG_CHANGE)


def _from_log10(log_value: Column) -> Column:
    return F.pow(10.0, log_value)
