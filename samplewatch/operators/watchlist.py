"""Watchlists that define which counties and pathogens are reported, and in what order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samplewatch.operators.skew import join_lookup
from samplewatch.schema import COUNTY, DATE, PATHOGEN, SERIES, SITE_NAME
from samplewatch.sources.scratch import materialize


@dataclass(frozen=True)
class Watchlist:
    """The counties and pathogens to include in a report, in display order."""

    # Defaults for the standard report.
    counties: tuple[str, ...] = ("Pierce", "King")
    pathogens: tuple[str, ...] = ("FLUAV", "FLUBV", "RSV", "sars-cov-2")

    def matches(self) -> Column:
        """Return a predicate for watched samples that can be pushed down to the Parquet scan."""
        return F.col(COUNTY).isin(*self.counties) & F.col(PATHOGEN).isin(
            *self.pathogens
        )

    def pairs(self, spark: SparkSession) -> DataFrame:
        """Return one row per watched county-pathogen pair, with its ``ordinal`` in the report."""
        return self.pairs_for(spark.range(1, numPartitions=1).drop("id"))

    def pairs_for(self, df: DataFrame) -> DataFrame:
        """Expand each row of ``df`` into one row per watched county-pathogen pair."""
        array_cols = {
            "counties": _string_array(self.counties),
            "pathogens": _string_array(self.pathogens),
        }
        return expand_pairs(df.withColumns(array_cols))


def expand_pairs(watchlists: DataFrame) -> DataFrame:
    """Explode ``counties`` and ``pathogens`` into one row per pair, numbered by county and then pathogen."""
    passthrough_cols = [
        name for name in watchlists.columns if name not in ("counties", "pathogens")
    ]
    ordinal = F.col("county_no") * F.col("width") + F.col("pathogen_no")
    return (
        watchlists.withColumn("width", F.size("pathogens"))
        .select("*", F.posexplode("counties").alias("county_no", COUNTY))
        .select("*", F.posexplode("pathogens").alias("pathogen_no", PATHOGEN))
        .select(*passthrough_cols, ordinal.alias("ordinal"), *SERIES)
    )


def subscribed_pairs(watchlists: DataFrame) -> DataFrame:
    """Return the county-pathogen pairs of every watchlist. Null and duplicate entries keep their positions."""
    return expand_pairs(watchlists.select("watchlist_id", "counties", "pathogens"))


def watchers(watchlists: DataFrame) -> DataFrame:
    """Count the watchlists that include each series, ignoring null and duplicate entries."""
    array_cols = (
        F.array_distinct(F.array_compact(name)).alias(name)
        for name in ("counties", "pathogens")
    )
    return (
        expand_pairs(watchlists.select(*array_cols))
        .groupBy(*SERIES)
        .agg(F.count("*").alias("watchers"))
    )


def filter_subscribed_samples(samples: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return the samples whose series is on at least one watchlist."""
    subscribed_series = materialize(watchers(watchlists).select(*SERIES))
    return join_lookup(samples, subscribed_series, SERIES, "left_semi").select(
        *samples.columns
    )


def compute_coverage(samples: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compare watchlists with stored samples, returning one row per series that appears in either."""
    sample_stats = samples.groupBy(*SERIES).agg(
        F.count("*").alias("samples"),
        F.count_distinct(SITE_NAME).alias("sites"),
        F.max(DATE).alias("latest_date"),
    )
    status = (
        F.when(F.col("samples") == 0, "no_data")
        .when(F.col("watchers") == 0, "unwatched")
        .otherwise("ok")
    )
    return (
        watchers(watchlists)
        .join(sample_stats, list(SERIES), "full")
        .fillna(0, ["watchers", "samples", "sites"])
        .withColumn("status", status)
    )


def _string_array(values: tuple[str, ...]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")
