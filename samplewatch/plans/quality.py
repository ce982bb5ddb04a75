"""Plans for auditing the data quality of stored samples and publishing a cleaned copy."""

from pyspark.sql import DataFrame, SparkSession

from samplewatch.jobs.curation import CuratedHistory
from samplewatch.operators import history_audits, renames
from samplewatch.sources import tables
from samplewatch.sources.scratch import create_scratch_folder


def late_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples that arrived after a newer sample for the same site and gene target was stored."""
    return history_audits.find_late_samples(tables.samples(spark, data_dir))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay in days from sample collection to ingestion, by county and month."""
    return history_audits.compute_reporting_delays(tables.samples(spark, data_dir))


def silent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactive sites, whose latest value is stale after more than three weeks without a sample."""
    return history_audits.find_inactive_sites(tables.samples(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ only in case or padding, which can split a series or fail to match a watchlist."""
    return history_audits.find_name_variants(tables.samples(spark, data_dir))


def implausible_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples that decoded successfully but have an infinite or negative value, future date or empty name."""
    return history_audits.implausible_samples(tables.samples(spark, data_dir))


def gene_target_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between gene targets per site and pathogen to detect biased or failing assays."""
    return history_audits.compute_gene_agreement(tables.samples(spark, data_dir))


def renamed_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the names that refer to the same renamed site, based on matching samples."""
    return renames.renamed_site_groups(tables.samples(spark, data_dir))


def curated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a copy for analysts: normalize names, exclude implausible samples, merge renamed sites, deduplicate."""
    curated = CuratedHistory(spark, create_scratch_folder(spark, "curated"))
    curated.publish(tables.samples(spark, data_dir))
    return curated.samples()
