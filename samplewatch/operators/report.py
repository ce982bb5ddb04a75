"""Compute the latest value of each series and its change from the previous sample."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from samplewatch.functions.numbers import difference
from samplewatch.operators.ranking import pair_with_previous
from samplewatch.operators.skew import join_lookup, split_by_group_size
from samplewatch.operators.watchlist import Watchlist, subscribed_pairs
from samplewatch.schema import DATE, GENE, POLL, SERIES, SITE_NAME, VALUE
from samplewatch.sources.scratch import materialize

REPORT_VALUES = ("latest_value", "latest_date", "difference", "previous_date")

# Series with very many polls are partitioned into periods of 2**16 seconds (about 18 hours).
PERIOD_BITS = 16


def select_report_values(paired: DataFrame) -> DataFrame:
    """Replace the ``latest`` and ``previous`` structs with the four ``REPORT_VALUES`` columns."""
    latest = F.col("latest")
    previous = F.col("previous")
    values = (
        latest[VALUE],
        latest[DATE],
        difference(latest[VALUE], previous[VALUE]),
        previous[DATE],
    )
    return paired.withColumns(dict(zip(REPORT_VALUES, values))).drop(
        "latest", "previous"
    )


def latest_change(samples: DataFrame, series_cols: Sequence[str] = SERIES) -> DataFrame:
    """Return the report values for every series that has samples.

    "Previous" is the second most recent sample. In a county-level series it can come from another
    site on the same day; pass ``SITE_SERIES`` for a like-for-like comparison.
    """
    return select_report_values(pair_with_previous(samples, series_cols))


def build_watchlist_report(
    samples: DataFrame, watchlist: Watchlist = Watchlist()
) -> DataFrame:
    """Return one row per watched county and pathogen (``no_data`` if it has no samples), numbered by ``ordinal``."""
    # The broadcast has at most one row per watched pair, regardless of the size of the history.
    changes = F.broadcast(latest_change(samples.where(watchlist.matches())))
    return (
        watchlist.pairs(samples.sparkSession)
        .join(changes, list(SERIES), "left")
        .select(*_report_columns())
    )


def build_subscriber_reports(samples: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Build every subscriber's report. Each series is computed once and shared across subscribers."""
    pairs = subscribed_pairs(watchlists)
    reports = join_lookup(pairs, materialize(latest_change(samples)), SERIES, "left")
    return reports.select("watchlist_id", *_report_columns())


def assess_comparability(samples: DataFrame) -> DataFrame:
    """Classify the comparison behind each series' change and report the value range on its latest date."""
    daily_stats = samples.groupBy(*SERIES, DATE).agg(
        F.count("*").alias("tied_samples"),
        F.min(VALUE).alias("lowest_value"),
        F.max(VALUE).alias("highest_value"),
    )
    day_struct = F.struct(
        F.col(DATE).alias("latest_date"),
        "tied_samples",
        "lowest_value",
        "highest_value",
    )
    latest_day = daily_stats.groupBy(*SERIES).agg(F.max(day_struct).alias("day"))

    latest = F.col("latest")
    previous = F.col("previous")
    comparison = (
        F.when(previous.isNull(), "single")
        .when(latest[SITE_NAME] != previous[SITE_NAME], "other_site")
        .when(latest[GENE] != previous[GENE], "other_gene")
        .otherwise("like_for_like")
    )
    paired = pair_with_previous(samples).join(latest_day, list(SERIES))
    return paired.select(*SERIES, "day.*", comparison.alias("comparison"))


def latest_change_as_of(
    samples: DataFrame, as_of_times: DataFrame | None = None
) -> DataFrame:
    """Return each series' point-in-time report values after every poll that added samples to it.

    ``as_of_times`` optionally requests extra rows by series and poll time. ``known_samples`` is the
    cumulative number of samples stored at that time.
    """
    poll_key = [*SERIES, POLL]
    increments = samples.select(*poll_key, F.lit(1).alias("known_samples"))
    if as_of_times is not None:
        increments = increments.unionByName(
            as_of_times.select(*poll_key, F.lit(0).alias("known_samples"))
        )
    counts = increments.groupBy(*poll_key).agg(
        F.sum("known_samples").alias("known_samples")
    )
    small, large = split_by_group_size(
        materialize(
            counts.join(pair_with_previous(samples, poll_key), poll_key, "left")
        ),
        SERIES,
    )

    states = _accumulate(small, Window.partitionBy(*SERIES).orderBy(POLL))
    return select_report_values(
        states if large is None else states.unionByName(_accumulate_by_period(large))
    )


def _report_columns() -> list[Column | str]:
    status = F.when(F.isnull("latest_date"), "no_data").otherwise("ok")
    return ["ordinal", *SERIES, status.alias("status"), *REPORT_VALUES]


def _accumulate(partial_aggs: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert each row's sample count and two latest samples into running aggregates over ``window``.

    The running ``previous`` is the most recent sample that has been superseded by another.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    superseded = _older_sample(F.col("latest"), F.col("leader"))
    return (
        partial_aggs.withColumn("leader", F.min("latest").over(preceding_window))
        .withColumns(
            {
                "known_samples": F.sum("known_samples").over(running_window),
                "latest": F.least("latest", "leader"),
                "previous": F.min(F.least("previous", superseded)).over(running_window),
            }
        )
        .drop("leader")
    )


def _accumulate_by_period(polls: DataFrame) -> DataFrame:
    """Run ``_accumulate`` in two stages for series with too many polls for one task.

    Running aggregates are computed within each period, then merged with those of all earlier periods.
    """
    period_window = Window.partitionBy(*SERIES, "period").orderBy(POLL)
    running = _accumulate(
        polls.withColumn("period", F.shiftright(POLL, PERIOD_BITS)), period_window
    )
    running = materialize(
        running.withColumn("is_last", F.isnull(F.lead(POLL).over(period_window)))
    )

    series_window = Window.partitionBy(*SERIES).orderBy("period")
    lagged_state = F.lag(F.struct("known_samples", "latest", "previous")).over(
        series_window
    )
    prior_states = _accumulate(running.where("is_last"), series_window).select(
        *SERIES, "period", lagged_state.alias("old")
    )

    latest, prior = F.col("latest"), F.col("old")
    return running.join(prior_states, [*SERIES, "period"]).select(
        *SERIES,
        POLL,
        (F.col("known_samples") + F.coalesce(prior.known_samples, F.lit(0))).alias(
            "known_samples"
        ),
        F.least(latest, prior.latest).alias("latest"),
        F.least("previous", prior.previous, _older_sample(latest, prior.latest)).alias(
            "previous"
        ),
    )


def _older_sample(left: Column, right: Column) -> Column:
    """Return the older of two samples, or null if either is null."""
    return F.when(left.isNotNull() & right.isNotNull(), F.greatest(left, right))
