"""Fix the data quality issues found by the history audits: spelling variants, implausible samples and renamed sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplewatch.operators import history_audits, renames
from samplewatch.operators.skew import broadcast_if_small, join_lookup
from samplewatch.schema import KEY, POLL, SITE, SITE_NAME, SITE_SERIES, VALUE
from samplewatch.sources.scratch import materialize


def clean(samples: DataFrame) -> DataFrame:
    """Return one row per plausible sample, using canonical spellings and each site's first name.

    Rows are deduplicated by key, keeping the earliest poll and breaking ties by lowest concentration.
    ``source_rows`` counts the merged rows. Implausible samples count towards choosing the canonical
    spellings, but are not used to detect renamed sites.
    """
    valid_samples = _apply_name_mapping(
        samples.where(~history_audits.is_implausible()), _build_name_mapping(samples)
    )
    # Deduplicate first, so a reading stored under two spellings counts only once when matching sites.
    readings = materialize(
        valid_samples.groupBy(*KEY, F.col(VALUE).alias("reading"))
        .agg(
            F.min_by(VALUE, POLL).alias(VALUE),
            F.min(POLL).alias(POLL),
            F.count("*").alias("source_rows"),
        )
        .drop("reading")
    )
    site_groups = materialize(
        renames.renamed_site_groups(readings).select(*SITE, "group_name")
    )
    return (
        join_lookup(readings, site_groups, SITE, "left")
        .withColumn(SITE_NAME, F.coalesce("group_name", SITE_NAME))
        .groupBy(*KEY)
        .agg(
            F.min(F.struct(POLL, VALUE)).alias("winner"),
            F.sum("source_rows").alias("source_rows"),
        )
        .select(*KEY, f"winner.{VALUE}", f"winner.{POLL}", "source_rows")
    )


def set_aside(samples: DataFrame) -> DataFrame:
    """Return the samples rejected by ``clean``, with their original values and all their ``problems``."""
    return samples.where(history_audits.is_implausible()).withColumn(
        "problems", history_audits.problems()
    )


def _build_name_mapping(samples: DataFrame) -> DataFrame:
    """Map each site series with a spelling variant to a ``usual`` struct of its four canonical names.

    Samples can be heavily skewed by county or pathogen, so names are joined to the distinct series instead.
    """
    variants = materialize(
        history_audits.find_name_variants(samples).where(
            F.col("spelling") != F.col("usual_spelling")
        )
    )
    series = materialize(samples.select(*SITE_SERIES).distinct())
    for name in SITE_SERIES:
        spellings = variants.where(F.col("field") == name).select(
            "spelling", "usual_spelling"
        )
        series = join_lookup(
            series, spellings.toDF(name, f"usual_{name}"), [name], "left"
        )
    canonical = F.struct(
        *(F.coalesce(f"usual_{name}", name).alias(name) for name in SITE_SERIES)
    )
    return materialize(
        series.where(canonical != F.struct(*SITE_SERIES)).select(
            *SITE_SERIES, canonical.alias("usual")
        )
    )


def _apply_name_mapping(samples: DataFrame, name_mapping: DataFrame) -> DataFrame:
    canonical_names = {
        name: F.coalesce(F.col("usual")[name], name) for name in SITE_SERIES
    }
    return (
        samples.join(broadcast_if_small(name_mapping), list(SITE_SERIES), "left")
        .withColumns(canonical_names)
        .drop("usual")
    )
