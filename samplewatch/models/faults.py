"""Distinguish laboratory and unit errors from real outbreaks.

An outbreak persists over time and appears at other sites in the county. An error is a single sample that
is an outlier relative to those before and after it, with no similar deviation at neighbouring sites.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.functions.numbers import clamp, is_measured, sorted_median
from samplewatch.functions.times import week_start
from samplewatch.operators.extracts import filter_valid_measurements
from samplewatch.operators.skew import join_lookup
from samplewatch.operators.trends import by_date
from samplewatch.schema import DATE, KEY, SERIES, SITE_NAME, SITE_SERIES, VALUE
from samplewatch.sources.scratch import materialize

# All magnitudes are in log10 units. A valid sample deviates from its series by about TYPICAL_NOISE.
# Each series' noise estimate is shrunk towards this prior with a weight of NOISE_PRIOR_SAMPLES samples.
TYPICAL_NOISE = 0.25
NOISE_PRIOR_SAMPLES = 8
MIN_NOISE = 0.15
# Prior: one sample in 200 is faulty, with an error uniformly distributed within +/- FAULT_RANGE.
FAULT_PRIOR = 0.005
FAULT_RANGE = 4.0
# A unit error scales the value by a power of 1000.
UNIT_ERROR_LOG_SHIFT = 3.0
# Noise in valid samples follows Student's t with these degrees of freedom, to allow for heavy tails.
NOISE_DEGREES_OF_FREEDOM = 8
_MAD_TO_STDDEV = 1.4826


def score_faults(samples: DataFrame) -> DataFrame:
    """Return each sample with a ``fault_score`` from 0 to 1, the supporting metrics and a ``verdict``.

    ``deviation`` is the sample's deviation from its series and ``peer_deviation`` is the mean deviation at
    the county's other sites in the same week, both in log10 units. The score is the posterior probability
    that the deviation not explained by peers is due to a fault rather than the series' usual noise.
    """
    deviation = F.col("deviation")
    peer_deviation = F.coalesce("peer_deviation", F.lit(0.0))
    explained = F.when(
        deviation * peer_deviation > 0, F.least(F.abs(deviation), F.abs(peer_deviation))
    ).otherwise(0.0)
    residual = F.abs(deviation) - explained
    noise = F.col("noise")

    valid_density = (
        (1 - FAULT_PRIOR)
        * _student_t_pdf(residual / noise, NOISE_DEGREES_OF_FREEDOM)
        / noise
    )
    fault_density = FAULT_PRIOR / (2 * FAULT_RANGE)

    unit_shifts = F.round(deviation / UNIT_ERROR_LOG_SHIFT)
    is_unit_error = (
        (unit_shifts != 0)
        & (F.abs(deviation - UNIT_ERROR_LOG_SHIFT * unit_shifts) < 3 * noise)
        & (F.col(VALUE) > 0)
    )
    verdict = (
        F.when(deviation.isNull(), "unjudged")
        .when(F.col("fault_score") < 0.5, "plausible")
        .when(is_unit_error, "unit_error")
        .otherwise("lab_error")
    )
    scored_samples = (
        _with_peer_deviation(_with_deviation(filter_valid_measurements(samples)))
        .withColumn(
            "fault_score",
            F.coalesce(
                fault_density / (fault_density + valid_density), F.lit(FAULT_PRIOR)
            ),
        )
        .select(
            *KEY,
            VALUE,
            "deviation",
            "peer_deviation",
            "peer_samples",
            "fault_score",
            verdict.alias("verdict"),
        )
    )
    invalid_samples = samples.where(~is_measured(F.col(VALUE))).select(
        *KEY,
        VALUE,
        F.lit(1.0).alias("fault_score"),
        F.lit("impossible").alias("verdict"),
    )
    return scored_samples.unionByName(invalid_samples, allowMissingColumns=True)


def _student_t_pdf(x: Column, dof: int) -> Column:
    normalizer = (
        math.gamma((dof + 1) / 2) / math.gamma(dof / 2) / math.sqrt(dof * math.pi)
    )
    return normalizer * F.pow(1 + x * x / dof, -(dof + 1) / 2)


def _with_deviation(samples: DataFrame) -> DataFrame:
    """Add each sample's ``deviation`` from a centred five-sample rolling median, and its series' ``noise``.

    The window includes the sample itself, so monotonic trends and lasting level shifts produce no
    deviation. Zeros are imputed with the 10th percentile of the series' log10 detections.
    """
    value = F.col(VALUE)
    series_window = Window.partitionBy(*SITE_SERIES)
    imputed_log = F.coalesce(
        F.percentile(F.log10(value), 0.1).over(series_window), F.lit(0.0)
    )
    abs_diff = F.when(
        (value > 0) & (F.lag(value).over(by_date()) > 0),
        F.abs(F.col("log") - F.lag("log").over(by_date())),
    )
    series_noise = (
        F.coalesce(F.percentile("step", 0.5).over(series_window), F.lit(0.0))
        * _MAD_TO_STDDEV
        / math.sqrt(2)
    )
    num_diffs = F.count("step").over(series_window)
    noise = (series_noise * num_diffs + TYPICAL_NOISE * NOISE_PRIOR_SAMPLES) / (
        num_diffs + NOISE_PRIOR_SAMPLES
    )
    return (
        samples.withColumn("log", F.coalesce(F.log10(value), imputed_log))
        .withColumns(
            {
                "around": F.sort_array(
                    F.collect_list("log").over(by_date().rowsBetween(-2, 2))
                ),
                "step": abs_diff,
            }
        )
        .select(
            *KEY,
            VALUE,
            F.when(
                F.size("around") >= 3, F.col("log") - sorted_median(F.col("around"))
            ).alias("deviation"),
            F.greatest(noise, F.lit(MIN_NOISE)).alias("noise"),
        )
    )


def _with_peer_deviation(samples: DataFrame) -> DataFrame:
    """Add the mean deviation at other sites by subtracting each site's contribution from the county's weekly totals."""
    county_week_key = [*SERIES, "week"]
    clamped = clamp(F.col("deviation"), -FAULT_RANGE, FAULT_RANGE)
    samples = materialize(samples.withColumn("week", week_start(DATE)))
    totals = samples.groupBy(*county_week_key).agg(
        F.sum(clamped).alias("total"), F.count(clamped).alias("count")
    )
    site_window = Window.partitionBy(*county_week_key, SITE_NAME)
    peer_total = F.col("total") - F.coalesce(
        F.sum(clamped).over(site_window), F.lit(0.0)
    )
    peer_count = F.col("count") - F.count(clamped).over(site_window)
    return join_lookup(samples, materialize(totals), county_week_key).withColumns(
        {
            "peer_samples": peer_count,
            "peer_deviation": F.try_divide(peer_total, peer_count),
        }
    )
