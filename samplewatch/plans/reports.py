"""Plans for reporting the latest concentrations and their changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplewatch.functions.numbers import difference
from samplewatch.operators import ranking, report, trends, watchlist
from samplewatch.operators.watchlist import Watchlist
from samplewatch.schema import DATE, GENE, KEY, SERIES, SITE_NAME, SITE_SERIES, VALUE
from samplewatch.sources import tables


def latest_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest concentration and its change for each county and pathogen in the default watchlist."""
    return report.build_watchlist_report(tables.samples(spark, data_dir))


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest concentration and its change for every stored county and pathogen."""
    return report.latest_change(tables.samples(spark, data_dir))


def site_latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest concentration per site and gene target, and its change within that site series."""
    return report.latest_change(tables.samples(spark, data_dir), SITE_SERIES)


def report_comparability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag county-level changes that compare different sites or gene targets, and measure tie-break sensitivity."""
    return report.assess_comparability(tables.samples(spark, data_dir))


def report_as_of_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report for each county and pathogen as of every load that added samples to that series."""
    return report.latest_change_as_of(tables.samples(spark, data_dir))


def subscriber_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest-change report for each subscriber's counties and pathogens."""
    return report.build_subscriber_reports(
        tables.samples(spark, data_dir), tables.watchlists(spark, data_dir)
    )


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the subscriber reports by watchlist ID, then by position in the watchlist."""
    return subscriber_reports(spark, data_dir).orderBy("watchlist_id", "ordinal")


def watchlist_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each watchlist into county/pathogen pairs, with each pair's position in the report."""
    return watchlist.subscribed_pairs(tables.watchlists(spark, data_dir))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify watched series with no data and stored series with no subscribers."""
    return watchlist.compute_coverage(
        tables.samples(spark, data_dir), tables.watchlists(spark, data_dir)
    )


def series_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored samples to series with at least one subscriber."""
    return watchlist.filter_subscribed_samples(
        tables.samples(spark, data_dir), tables.watchlists(spark, data_dir)
    )


def watched_series_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all samples matching the default watchlist, newest first, and include each sample's change."""
    return ranking.rank_by_recency(
        tables.samples(spark, data_dir).where(Watchlist().matches())
    )


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored samples within each county and pathogen, newest first."""
    return ranking.rank_by_recency(tables.samples(spark, data_dir)).select(
        *KEY, "row_num"
    )


def latest_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two latest samples for each county and pathogen."""
    return ranking.latest_k(tables.samples(spark, data_dir), 2)


def pair_with_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous samples of each series in one row, with their sites and gene targets."""
    suffixes = {DATE: "date", SITE_NAME: "site", GENE: "gene", VALUE: "value"}
    pair_cols = (
        F.col(prefix)[field].alias(f"{prefix}_{suffixes[field]}")
        for prefix in ("latest", "previous")
        for field in suffixes
    )
    return ranking.pair_with_previous(tables.samples(spark, data_dir)).select(
        *SERIES, *pair_cols
    )


def value_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored sample's change from the previous sample for the same site and gene target."""
    change = difference(F.col(VALUE), F.lag(VALUE).over(trends.by_date()))
    return tables.samples(spark, data_dir).select(
        *KEY, VALUE, change.alias("difference")
    )
