"""Data quality constraints for the history table: no nulls, no NaN and unique keys. Parquet enforces none of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplewatch.operators.dealing import deal
from samplewatch.schema import DATE, KEY, POLL, SAMPLE_COLUMNS, UPDATED, VALUE


class ConstraintViolation(ValueError):
    """Raised when rows about to be committed violate a table constraint."""


def enforce_constraints(samples: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if ``samples`` contains nulls, NaN values or duplicate keys."""
    has_null = F.greatest(*map(F.isnull, SAMPLE_COLUMNS))
    row_flags = samples.select(
        *KEY, has_null.alias("has_null"), F.isnan(VALUE).alias("is_nan")
    )
    key_flags = (
        deal(row_flags, samples.count())
        .groupBy(*KEY)
        .agg(
            F.bool_or("has_null").alias("null"),
            F.bool_or("is_nan").alias("nan"),
            (F.count("*") > 1).alias("repeated"),
        )
    )
    counts = key_flags.agg(
        *(F.count_if(flag).alias(flag) for flag in ("null", "nan", "repeated"))
    ).first()
    if any(counts):
        raise ConstraintViolation(
            f"{counts.null} keys have a null, {counts.nan} have NaN and {counts.repeated} are repeated."
        )


def enforce_same_rows(source: DataFrame, target: DataFrame) -> None:
    """Raise ``ConstraintViolation`` unless both tables contain the same samples, ignoring row order.

    Compares row counts and sums of 64-bit row hashes to avoid shuffling the rows.
    """
    checksum = (F.count("*"), F.sum(F.xxhash64(*SAMPLE_COLUMNS).cast("decimal(38, 0)")))
    expected = source.agg(*checksum).first()
    actual = target.agg(*checksum).first()
    if expected != actual:
        raise ConstraintViolation(
            f"The copy has {actual[0]} rows for {expected[0]}, or its values differ."
        )


def audit_constraints(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the records, missing values, duplicate keys and already stored keys in each snapshot."""
    row_counts = {
        "records": F.count("*"),
        "null_dates": F.count_if(F.isnull(DATE)),
        "null_concentrations": F.count_if(F.isnull(VALUE) | F.isnan(VALUE)),
        "null_update_times": F.count_if(F.isnull(UPDATED)),
    }
    key_counts = decoded.groupBy(POLL, *KEY).agg(
        *(count.alias(name) for name, count in row_counts.items())
    )
    return (
        key_counts.join(
            stored.select(*KEY, F.lit(True).alias("is_stored")), list(KEY), "left"
        )
        .groupBy(POLL)
        .agg(
            *(F.sum(name).alias(name) for name in row_counts),
            F.count_if(F.isnotnull(DATE) & (F.col("records") > 1)).alias(
                "repeated_keys"
            ),
            F.count("is_stored").alias("stored_keys"),
        )
    )
