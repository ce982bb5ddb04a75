"""Plans for model fitting and approximate aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplewatch.models import (
    calibration,
    clusters,
    faults,
    forecast,
    neighbours,
    nowcast,
    seasonal,
)
from samplewatch.operators import decode, sketches
from samplewatch.operators.dealing import deal
from samplewatch.schema import COUNTY, GENE, KEY, SITE_NAME
from samplewatch.sources import tables
from samplewatch.sources.scratch import create_scratch_folder

PEERS = 5
# Target recall of the nearest-neighbour search, which is tuned on a sample of the profiles being searched.
PEER_RECALL = 0.99
CLUSTERS = 5


def site_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration factor for each site series so that sites within a county are comparable."""
    return calibration.fit_site_factors(tables.samples(spark, data_dir))


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's latest value with its seasonal baseline for that date."""
    return seasonal.fit_seasonal_baseline(tables.samples(spark, data_dir))


def similar_site_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's five nearest neighbours by yearly profile, for use as peers or as proxies in an outage."""
    profiles_df = seasonal.build_yearly_profiles(tables.samples(spark, data_dir))
    peer_aliases = {
        SITE_NAME: "peer_site_name",
        COUNTY: "peer_county",
        GENE: "peer_gene_target",
    }
    return neighbours.nearest_neighbours(
        profiles_df, PEERS, seasonal.MONTHS, PEER_RECALL
    ).select(
        "name.*",
        "position",
        *(F.col("peer")[field].alias(alias) for field, alias in peer_aliases.items()),
        "distance",
    )


def cluster_site_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into five clusters with similar yearly profiles."""
    profiles_df = seasonal.build_yearly_profiles(tables.samples(spark, data_dir))
    return clusters.cluster(profiles_df, CLUSTERS, seasonal.MONTHS).select(
        "name.*", "cluster", "distance"
    )


def forecast_next_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest sample of each site series and return it with the actual and previous values."""
    return forecast.forecast_latest(tables.samples(spark, data_dir))


def predict_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted detection probability and actual outcome for each sample in the last twelve weeks."""
    return forecast.predict_detection(tables.samples(spark, data_dir))


def measurement_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each sample is to be a laboratory or unit error rather than a real change."""
    return faults.score_faults(tables.samples(spark, data_dir))


def nowcast_county_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the level per county and pathogen with a 90% interval, accounting for unpublished samples."""
    return nowcast.county_nowcast(tables.samples(spark, data_dir))


def approx_concentration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly concentration quantiles per pathogen, which can reveal a change of units."""
    return sketches.concentration_quantiles(tables.samples(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sample keys per snapshot and cumulatively across the feed."""
    return sketches.estimate_distinct_keys(
        decode.decode(tables.feed_records(spark, data_dir))
    )


def approx_stored_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feed key may already be stored, using an approximate membership filter of the history."""
    key_filter = sketches.KeyScreen.build(
        tables.samples(spark, data_dir),
        f"{create_scratch_folder(spark, 'screen')}/words",
    )
    records_df = tables.feed_records(spark, data_dir)
    return key_filter.probe(
        deal(
            decode.valid(decode.decode(records_df)).select(*KEY), records_df.count()
        ).distinct()
    )
