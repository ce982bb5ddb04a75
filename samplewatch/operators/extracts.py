"""Filter the sample history by key, recency or measurement validity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplewatch.functions.numbers import is_detected, is_measured
from samplewatch.functions.parsing import parse_date
from samplewatch.functions.times import (
    SECONDS_PER_DAY,
    add_days,
    day_range_filter,
    collect_epoch_days,
    utc_date,
)
from samplewatch.operators.skew import broadcast_if_small, join_lookup
from samplewatch.schema import DATE, KEY, OFFSET, POLL, UPDATED, VALUE
from samplewatch.sources.scratch import (
    materialize,
    materialize_with_metrics,
    compute_metrics,
)

RECENT_DAYS = 14


def lookup_samples(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Look up the stored sample, if any, for each request's key. Retried requests are deduplicated.

    The history is joined to the distinct keys only. A small key set is broadcast to avoid shuffling the history.
    """
    keys, metrics = materialize_with_metrics(
        requests.select(*KEY).distinct(), days=collect_epoch_days(DATE)
    )
    candidates = samples.where(day_range_filter(F.col(DATE), metrics["days"]))
    matched = materialize(
        candidates.join(broadcast_if_small(keys), list(KEY), "left_semi")
    )
    results = join_lookup(requests.distinct(), matched, KEY, "left")
    return results.select(
        "lookup_id", F.isnotnull(POLL).alias("found"), VALUE, UPDATED, OFFSET, POLL
    )


def filter_to_record_dates(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter stored samples to dates that could match raw feed records. The filter is pushed down to Parquet."""
    days = compute_metrics(
        records.select(DATE).distinct(),
        days=collect_epoch_days(parse_date(F.col(DATE))),
    )["days"]
    return stored.where(day_range_filter(F.col(DATE), days))


def is_recently_polled(samples: DataFrame, days: int = RECENT_DAYS) -> Column:
    """Return a predicate for samples stored within ``days`` of the latest poll. Supports Parquet pushdown."""
    return F.col(POLL) >= samples.agg(F.max(POLL) - days * SECONDS_PER_DAY).scalar()


def is_recently_updated(samples: DataFrame, days: int = RECENT_DAYS) -> Column:
    """Return a predicate for samples published within ``days`` of the latest update. Supports Parquet pushdown."""
    return F.col(UPDATED) >= samples.agg(add_days(F.max(UPDATED), -days)).scalar()


def as_of_date(samples: DataFrame) -> Column:
    """Return the history's as-of date: the UTC date of its latest poll."""
    return samples.agg(utc_date(F.max(POLL))).scalar()


def filter_as_of_date(
    samples: DataFrame, lookback_days: int | None = None
) -> DataFrame:
    """Return samples dated on or before the as-of date, optionally limited to the last ``lookback_days``."""
    as_of = as_of_date(samples)
    filtered = samples.where(F.col(DATE) <= as_of)
    return (
        filtered
        if lookback_days is None
        else filtered.where(F.col(DATE) > F.date_sub(as_of, lookback_days))
    )


def filter_valid_measurements(samples: DataFrame) -> DataFrame:
    """Return samples with a finite, non-negative concentration."""
    return samples.where(is_measured(F.col(VALUE)))


def detected(samples: DataFrame) -> DataFrame:
    """Return samples with a finite, positive concentration."""
    return samples.where(is_detected(F.col(VALUE)))
