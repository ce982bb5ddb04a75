"""Estimate per-site calibration factors, controlling for each county's weekly trend."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplewatch.functions.times import week_start
from samplewatch.operators import skew
from samplewatch.operators.extracts import detected
from samplewatch.schema import DATE, SERIES, SITE_SERIES, VALUE
from samplewatch.sources.scratch import materialize


def fit_site_factors(samples: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit log10(concentration) = site effect + week effect for each series by alternating least squares.

    Dividing by ``site_factor`` makes the sites of a county comparable, even if they sampled at
    different times. A series that fits in one task runs all iterations there after a single shuffle.
    Larger series stay distributed and take one pass per iteration.
    """
    log_samples = detected(samples).select(
        *SITE_SERIES, week_start(DATE).alias("week"), F.log10(VALUE).alias("log")
    )
    small_series, large_series = skew.split_by_group_size(log_samples, SERIES)
    parallelism = samples.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(math.ceil(samples.count() / skew.ROWS_PER_TASK), 4 * parallelism)
    effects = _fit_within_tasks(small_series, num_iterations, num_buckets)
    if large_series is not None:
        effects = effects.unionByName(_fit_across_tasks(large_series, num_iterations))
    return effects.select(
        *SITE_SERIES, "samples", F.pow(10.0, "effect").alias("site_factor")
    )


def _fit_within_tasks(
    log_samples: DataFrame, num_iterations: int, num_buckets: int
) -> DataFrame:
    """Fit site effects per hash bucket. Series share no site or week effects, so one fit covers the whole bucket."""

    def fit_bucket(table: pa.Table) -> pa.Table:
        log_values = table["log"].to_numpy()
        site_ids = _factorize_groups(table, SITE_SERIES)
        week_ids = _factorize_groups(table, (*SERIES, "week"))
        site_counts = np.bincount(site_ids)
        week_counts = np.bincount(week_ids)
        week_effect = np.zeros(len(week_counts))
        for _ in range(num_iterations):
            site_effect = (
                np.bincount(site_ids, log_values - week_effect[week_ids]) / site_counts
            )
            week_effect = (
                np.bincount(week_ids, log_values - site_effect[site_ids]) / week_counts
            )
        site_keys = table.select(SITE_SERIES).take(
            np.unique(site_ids, return_index=True)[1]
        )
        return site_keys.append_column("samples", [site_counts]).append_column(
            "effect", [site_effect]
        )

    output_schema = ", ".join(
        (*(f"{name} string" for name in SITE_SERIES), "samples long", "effect double")
    )
    bucketed = log_samples.withColumn(
        "bucket", F.pmod(F.xxhash64(*SERIES), F.lit(num_buckets))
    )
    return bucketed.groupBy("bucket").applyInArrow(fit_bucket, output_schema)


def _factorize_groups(table: pa.Table, key_columns: Sequence[str]) -> np.ndarray:
    """Return a dense, zero-based group ID for each row, grouping by ``key_columns``."""
    group_ids = np.zeros(len(table), dtype=np.int64)
    for name in key_columns:
        codes = table[name].combine_chunks().dictionary_encode().indices.to_numpy()
        group_ids = np.unique(group_ids * len(table) + codes, return_inverse=True)[1]
    return group_ids


def _fit_across_tasks(log_samples: DataFrame, num_iterations: int) -> DataFrame:
    """Fit site effects for series that are too large for one task.

    Uses one row per site series and one map of week effects per series, so only weekly sums are shuffled.
    """
    sites = materialize(
        log_samples.groupBy(*SITE_SERIES).agg(
            F.collect_list(F.struct("week", "log")).alias("logs")
        )
    )

    def add_residual(acc: Column, sample: Column) -> Column:
        return (
            acc
            + sample.log
            - F.coalesce(F.try_element_at("week_effects", sample.week), F.lit(0.0))
        )

    site_effect = (
        F.aggregate("logs", F.lit(0.0), add_residual) / F.size("logs")
    ).alias("effect")
    fitted = sites.withColumn("week_effects", F.lit(None).cast("map<date, double>"))
    for _ in range(num_iterations - 1):
        week_effects = (
            fitted.select(*SERIES, "logs", site_effect)
            .select(*SERIES, "effect", F.inline("logs"))
            .groupBy(*SERIES, "week")
            .agg(F.avg(F.col("log") - F.col("effect")).alias("effect"))
            .groupBy(*SERIES)
            .agg(
                F.map_from_entries(F.collect_list(F.struct("week", "effect"))).alias(
                    "week_effects"
                )
            )
        )
        fitted = skew.join_lookup(sites, materialize(week_effects), SERIES)
    return fitted.select(
        *SITE_SERIES, F.size("logs").cast("long").alias("samples"), site_effect
    )
