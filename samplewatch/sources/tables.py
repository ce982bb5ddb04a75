"""Readers for the five input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from samplewatch import schema


def read_parquet(
    spark: SparkSession, table_schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet with an explicit schema. With no paths, return a DataFrame the planner knows is empty."""
    reader = spark.read.schema(table_schema)
    return (
        reader.options(**options).parquet(*paths)
        if paths
        else reader.parquet().limit(0)
    )


def samples_path(data_dir: str) -> str:
    return f"{data_dir}/wastewater_samples.parquet"


def downloads_path(data_dir: str) -> str:
    return f"{data_dir}/csv_downloads.parquet"


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing samples: one row per key, with no nulls or NaNs."""
    return read_parquet(spark, schema.SAMPLES, samples_path(data_dir))


def downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV files downloaded from regional publishers, one file per row."""
    return read_parquet(spark, schema.DOWNLOADS, downloads_path(data_dir))


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main publisher's snapshots as records of raw string fields."""
    return read_parquet(spark, schema.FEED_RECORDS, f"{data_dir}/feed_records.parquet")


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the counties and pathogens that each subscriber follows."""
    return read_parquet(spark, schema.WATCHLISTS, f"{data_dir}/watchlists.parquet")


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup requests for individual samples."""
    return read_parquet(spark, schema.LOOKUPS, f"{data_dir}/sample_lookups.parquet")
