"""Data quality audits for the sample history: timeliness, name consistency and plausibility."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.functions.numbers import is_finite
from samplewatch.functions.times import month_of, utc_date
from samplewatch.operators.extracts import as_of_date, detected, filter_as_of_date
from samplewatch.schema import (
    COUNTY,
    DATE,
    GENE,
    KEY,
    PATHOGEN,
    POLL,
    SITE,
    SITE_SERIES,
    VALUE,
)
from samplewatch.sources.scratch import materialize


def find_late_samples(samples: DataFrame) -> DataFrame:
    """Find late-arriving samples: those stored after a newer sample in the same site series."""
    earlier_polls = (
        Window.partitionBy(*SITE_SERIES)
        .orderBy(POLL)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        samples.where(_delay_days() >= 0)
        .select(*KEY, POLL, F.max(DATE).over(earlier_polls).alias("newest_known_date"))
        .withColumn("days_behind", F.datediff("newest_known_date", DATE))
        .where(F.col("days_behind") > 0)
    )


def compute_reporting_delays(samples: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum delay in days from collection to storage.

    Delays are whole days, so each county and month reduces to a small histogram before the shuffle.
    """
    histogram = (
        samples.select(
            COUNTY, month_of(DATE).alias("month"), _delay_days().alias("days")
        )
        .where(F.col("days") >= 0)
        .groupBy(COUNTY, "month", "days")
        .count()
    )
    window = Window.partitionBy(COUNTY, "month")
    counts = {
        "so_far": F.sum("count").over(window.orderBy("days")),
        "samples": F.sum("count").over(window),
    }

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("so_far") >= percent * F.col("samples"), F.col("days"))
        )

    return (
        histogram.withColumns(counts)
        .groupBy(COUNTY, "month", "samples")
        .agg(
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def find_inactive_sites(
    samples: DataFrame, inactive_days: int = 21, min_sampling_days: int = 3
) -> DataFrame:
    """Find sites with at least ``min_sampling_days`` but no samples within ``inactive_days`` of the as-of date."""
    return (
        filter_as_of_date(samples)
        .groupBy(*SITE)
        .agg(
            F.count_distinct(DATE).alias("sampling_days"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
        )
        .withColumn("silent_days", F.datediff(as_of_date(samples), "last_date"))
        .where(
            (F.col("sampling_days") >= min_sampling_days)
            & (F.col("silent_days") > inactive_days)
        )
    )


def find_name_variants(samples: DataFrame) -> DataFrame:
    """Find names that differ only in ASCII case or padding, and map each to its most common spelling."""
    normalized = F.translate(
        F.trim("spelling"), string.ascii_uppercase, string.ascii_lowercase
    )
    spellings = materialize(
        samples.groupBy(*SITE_SERIES)
        .count()
        .unpivot("count", list(SITE_SERIES), "field", "spelling")
        .groupBy("field", "spelling")
        .agg(F.sum("count").alias("samples"))
        .withColumn("folded", normalized)
    )
    mode = F.min_by("spelling", F.struct(-F.col("samples"), "spelling"))
    groups = spellings.groupBy("field", "folded").agg(
        mode.alias("usual_spelling"), F.count("*").alias("spellings")
    )
    variants = spellings.join(groups.where(F.col("spellings") > 1), ["field", "folded"])
    return variants.select("field", "spelling", "samples", "usual_spelling")


def implausible_samples(samples: DataFrame) -> DataFrame:
    """Return one row per stored sample and failed plausibility check."""
    return samples.where(is_implausible()).select(
        *KEY, F.explode(problems()).alias("problem"), VALUE
    )


def is_implausible() -> Column:
    """Return a predicate for stored samples that fail any plausibility check."""
    return F.greatest(*_plausibility_checks().values())


def problems() -> Column:
    """Return an array column naming the plausibility checks that a stored sample fails."""
    return F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in _plausibility_checks().items()
            )
        )
    )


def compute_gene_agreement(samples: DataFrame, min_dates: int = 5) -> DataFrame:
    """Compare each pair of gene targets measured for the same site and pathogen on the same dates.

    ``ratio`` is the geometric mean of the second gene's concentration divided by the first's, and
    ``correlation`` is computed on log concentrations. Genes with fewer than ``min_dates`` detections
    are filtered out before the self-join, so rare misspellings of a gene can't cause join fan-out.
    """
    assay_cols = [*SITE, PATHOGEN]
    eligible = (
        detected(samples)
        .select(
            *KEY,
            VALUE,
            F.count("*").over(Window.partitionBy(*SITE_SERIES)).alias("dates"),
        )
        .where(F.col("dates") >= min_dates)
    )
    left, right = (
        eligible.select(
            *assay_cols,
            DATE,
            F.col(GENE).alias(f"gene_{side}"),
            F.log(VALUE).alias(side),
        )
        for side in "ab"
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    return (
        left.join(right, [*assay_cols, DATE])
        .where(F.col("gene_a") < F.col("gene_b"))
        .groupBy(*assay_cols, "gene_a", "gene_b")
        .agg(
            F.count("*").alias("dates"),
            F.exp(F.avg(F.col("b") - F.col("a"))).alias("ratio"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .where(F.col("dates") >= min_dates)
    )


def _plausibility_checks() -> dict[str, Column]:
    value = F.col(VALUE)
    return {
        "infinite": ~is_finite(value),
        "negative": is_finite(value) & (value < 0),
        "future_date": _delay_days() < 0,
        "empty_name": F.greatest(*(F.trim(name) == "" for name in SITE_SERIES)),
    }


def _delay_days() -> Column:
    """Return the number of days from a sample's collection to the poll that stored it."""
    return F.datediff(utc_date(F.col(POLL)), DATE)
