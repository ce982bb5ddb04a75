"""Concentration levels and trends over time.

Concentrations aren't comparable across sites, so metrics are computed per site series. Each site
series has at most one sample per day, which keeps window partitions small regardless of the size of
the history. Computations across a county's sites are pre-aggregated or ranked in blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from samplewatch.functions.evaluation import pushdown_barrier
from samplewatch.functions.numbers import is_detected, sorted_median
from samplewatch.functions.times import month_of, season_of, week_start
from samplewatch.operators.extracts import (
    detected,
    filter_valid_measurements,
    filter_as_of_date,
)
from samplewatch.operators.ranking import exact_median, pair_with_previous
from samplewatch.operators.watchlist import Watchlist
from samplewatch.schema import (
    COUNTY,
    DATE,
    GENE,
    KEY,
    PATHOGEN,
    SERIES,
    SITE,
    SITE_NAME,
    SITE_SERIES,
    VALUE,
)
from samplewatch.sources.scratch import materialize


def by_date() -> WindowSpec:
    """Return a window partitioned by site series and ordered by date. Range frames are measured in days."""
    return Window.partitionBy(*SITE_SERIES).orderBy(F.unix_date(DATE))


def rolling_average(samples: DataFrame, days: int = 28) -> DataFrame:
    """Compute each site series' rolling mean over the ``days`` calendar days ending on each sample's date."""
    trailing_window = by_date().rangeBetween(1 - days, 0)
    return filter_valid_measurements(samples).select(
        *KEY,
        VALUE,
        F.count("*").over(trailing_window).alias("window_samples"),
        F.avg(VALUE).over(trailing_window).alias("rolling_mean"),
    )


def percentile_level(samples: DataFrame, min_samples: int = 10) -> DataFrame:
    """For each site series, compute the percentage of earlier samples that are below the latest value."""
    latest_value = F.max_by(VALUE, DATE).over(Window.partitionBy(*SITE_SERIES))
    return (
        filter_valid_measurements(filter_as_of_date(samples))
        .withColumn("latest", latest_value)
        .groupBy(*SITE_SERIES)
        .agg(
            F.count("*").alias("samples"),
            F.max(DATE).alias("latest_date"),
            F.max("latest").alias("latest_value"),
            F.count_if(F.col(VALUE) < F.col("latest")).alias("below"),
        )
        .where(F.col("samples") >= min_samples)
        .withColumn(
            "percentile", F.try_divide(100 * F.col("below"), F.col("samples") - 1)
        )
        .drop("below")
    )


def county_weekly_index(samples: DataFrame) -> DataFrame:
    """Compute the weekly median across a county's site series, each normalized by its median positive value."""
    value = F.col(VALUE)
    baseline = F.percentile(F.when(value > 0, value), 0.5).over(
        Window.partitionBy(*SITE_SERIES)
    )
    levels = materialize(
        filter_valid_measurements(samples)
        .withColumn("baseline", baseline)
        .where(F.isnotnull("baseline"))
        .groupBy(*SITE_SERIES, week_start(DATE).alias("week"))
        .agg((F.avg(value) / F.max("baseline")).alias("level"))
    )
    medians = exact_median(levels, (*SERIES, "week"), "level")
    return medians.withColumnsRenamed({"group_size": "series", "median": "level_index"})


def growth_rate(samples: DataFrame, days: int = 42, min_samples: int = 3) -> DataFrame:
    """Estimate each site series' weekly growth factor from a log-linear fit over the last ``days`` days."""
    slope = F.regr_slope(F.log(VALUE), F.unix_date(DATE))
    return (
        detected(filter_as_of_date(samples, days))
        .groupBy(*SITE_SERIES)
        .agg(F.count("*").alias("samples"), F.exp(7 * slope).alias("weekly_factor"))
        .where(F.col("samples") >= min_samples)
    )


def top_risers(samples: DataFrame, top_n: int = 10, days: int = 42) -> DataFrame:
    """Return the ``top_n`` increasing site series per pathogen, ranked by the ratio of latest to previous value."""
    latest = F.col("latest")
    previous = F.col("previous")
    rank_window = Window.partitionBy(PATHOGEN).orderBy(
        F.desc("ratio"), COUNTY, SITE_NAME, GENE
    )
    increases = (
        pair_with_previous(filter_as_of_date(samples, days), SITE_SERIES)
        .where(is_detected(latest[VALUE]) & is_detected(previous[VALUE]))
        .withColumn("ratio", F.try_divide(latest[VALUE], previous[VALUE]))
        .where(F.col("ratio") > 1)
    )
    return increases.select(
        PATHOGEN,
        F.row_number().over(rank_window).alias("position"),
        *SITE,
        GENE,
        latest[DATE].alias("latest_date"),
        latest[VALUE].alias("latest_value"),
        previous[VALUE].alias("previous_value"),
        "ratio",
    ).where(F.col("position") <= top_n)


def detect_surges(
    samples: DataFrame, factor: float = 4, lookback: int = 5
) -> DataFrame:
    """Return samples above ``factor`` times the median of the previous ``lookback``, or positive after all zeros."""
    value, baseline = F.col(VALUE), F.col("baseline")
    lag_cols = {
        f"lag_{offset}": F.lag(value, offset).over(by_date())
        for offset in range(1, lookback + 1)
    }
    median = sorted_median(F.sort_array(F.array(*lag_cols)))
    is_surge = (baseline > 0) & (value > factor * baseline)
    alert = F.when(is_surge, "surge").when(
        F.array_max(F.array(*lag_cols)) == 0, "new_detection"
    )
    return (
        filter_valid_measurements(samples)
        .withColumns(lag_cols)
        # Both alert types imply this condition, so filtering first avoids the array sort for most samples.
        .where(
            F.isnotnull(f"lag_{lookback}")
            & (value > factor * F.array_min(F.array(*lag_cols)))
        )
        .select("*", pushdown_barrier(median.alias("baseline")))
        .select(*KEY, VALUE, "baseline", alert.alias("alert"))
        .where(F.isnotnull("alert"))
    )


def detection_rollup(samples: DataFrame) -> DataFrame:
    """Compute each pathogen's detection rate by county and month, by county, by month, and overall."""
    site_months = (
        filter_valid_measurements(samples)
        .groupBy(PATHOGEN, *SITE, month_of(DATE).alias("month"))
        .agg(
            F.count("*").alias("samples"),
            F.count_if(F.col(VALUE) > 0).alias("detections"),
        )
    )
    grouping_sets = [
        (PATHOGEN, COUNTY, "month"),
        (PATHOGEN, COUNTY),
        (PATHOGEN, "month"),
        (PATHOGEN,),
    ]
    level = F.get(
        F.lit(["county_month", "county", "month", "all"]), F.grouping_id().cast("int")
    )
    return (
        site_months.withColumn("site", F.struct(*SITE))
        .groupingSets(grouping_sets, PATHOGEN, COUNTY, "month")
        .agg(
            level.alias("level"),
            F.sum("samples").alias("samples"),
            F.sum("detections").alias("detections"),
            F.count_distinct("site").alias("sites"),
        )
        .select("level", PATHOGEN, COUNTY, "month", "samples", "detections", "sites")
        .withColumn("detection_rate", F.col("detections") / F.col("samples"))
    )


def interpolate_daily(samples: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Resample each site series to daily rows, linearly interpolating gaps of up to ``max_gap_days``."""
    value = F.col(VALUE)
    gap = F.col("gap")
    step = F.col("step")
    lead_cols = {
        "gap": F.datediff(F.lead(DATE).over(by_date()), DATE),
        "next_value": F.lead(value).over(by_date()),
    }
    interpolated = value + (F.col("next_value") - value) * (step / gap)
    return (
        filter_valid_measurements(samples)
        .withColumns(lead_cols)
        .withColumn(
            "step",
            F.explode(
                F.sequence(F.lit(0), F.when(gap <= max_gap_days, gap - 1).otherwise(0))
            ),
        )
        .select(
            *SITE_SERIES,
            F.date_add(DATE, step).alias("day"),
            F.when(step == 0, value).otherwise(interpolated).alias("value"),
            (step == 0).alias("observed"),
        )
    )


def season_peaks(samples: DataFrame, min_samples: int = 5) -> DataFrame:
    """Find each site series' peak per season, with the first and last dates at or above half the peak."""
    value, peak = F.col(VALUE), F.col("peak")
    elevated_date = F.when(value >= peak / 2, F.col(DATE))
    return (
        detected(samples)
        .withColumn("season", season_of(DATE))
        .withColumn(
            "peak", F.max(value).over(Window.partitionBy(*SITE_SERIES, "season"))
        )
        .groupBy(*SITE_SERIES, "season")
        .agg(
            F.count("*").alias("samples"),
            F.max(value).alias("peak_value"),
            F.min(F.when(value == peak, F.col(DATE))).alias("peak_date"),
            F.min(elevated_date).alias("onset_date"),
            F.max(elevated_date).alias("end_date"),
        )
        .where(F.col("samples") >= min_samples)
    )


def pivot_by_pathogen(
    samples: DataFrame, pathogens: Sequence[str] = Watchlist.pathogens
) -> DataFrame:
    """Pivot to one row per site and date, with a column for each pathogen's mean across gene targets."""
    means = (
        F.avg(F.when(F.col(PATHOGEN) == pathogen, F.col(VALUE))).alias(
            pathogen.lower().replace("-", "_")
        )
        for pathogen in pathogens
    )
    return (
        filter_valid_measurements(samples)
        .where(F.col(PATHOGEN).isin(*pathogens))
        .groupBy(DATE, *SITE)
        .agg(*means)
    )
