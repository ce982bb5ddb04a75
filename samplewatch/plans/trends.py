"""Queries for concentration levels, trends and alerts."""

from pyspark.sql import DataFrame, SparkSession

from samplewatch.operators import trends, waves
from samplewatch.sources import tables


def top_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten site series per pathogen whose latest sample had the largest relative increase."""
    return trends.top_risers(tables.samples(spark, data_dir))


def pathogen_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four watched pathogens into columns, with one row per site and sampling date."""
    return trends.pivot_by_pathogen(tables.samples(spark, data_dir))


def rolling_site_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample with the trailing four-week mean for its site and gene."""
    return trends.rolling_average(tables.samples(spark, data_dir))


def site_percentile_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's latest value as a percentile of its own history, making sites comparable."""
    return trends.percentile_level(tables.samples(spark, data_dir))


def county_weekly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly index per county and pathogen, normalizing each site by its baseline."""
    return trends.county_weekly_index(tables.samples(spark, data_dir))


def recent_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly growth factor of each site series over the last six weeks."""
    return trends.growth_rate(tables.samples(spark, data_dir))


def surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples that far exceed their site's recent baseline or end a run of non-detections."""
    return trends.detect_surges(tables.samples(spark, data_dir))


def detection_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pathogen's detection rate by county and month, with subtotals."""
    return trends.detection_rollup(tables.samples(spark, data_dir))


def daily_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each site series to daily frequency to align sites that sample on different days."""
    return trends.interpolate_daily(tables.samples(spark, data_dir))


def season_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wave's onset, peak and end dates by site series and respiratory season."""
    return trends.season_peaks(tables.samples(spark, data_dir))


def county_wave_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each county's lead over the overall trend, in weeks, to identify early-warning counties."""
    return waves.compute_wave_leads(
        trends.county_weekly_index(tables.samples(spark, data_dir))
    )
