"""Track changes to the published samples between consecutive snapshots.

A *listing* is the first valid, non-NaN record for a key in a snapshot. Each key therefore has at
most one listing per snapshot, which bounds the size of every window partition in this module.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.operators import decode
from samplewatch.operators.dealing import deal
from samplewatch.operators.extracts import filter_to_record_dates
from samplewatch.operators.load import deduplicate_per_load
from samplewatch.operators.sketches import prefilter_by_keys
from samplewatch.operators.skew import join_lookup
from samplewatch.schema import DATE, KEY, POLL, REASON, RECORD_ID, SAMPLE_COLUMNS, VALUE
from samplewatch.sources.scratch import materialize


def listings(records: DataFrame) -> DataFrame:
    """Return each snapshot's listings as samples. Grouping the result by key needs no extra shuffle."""
    valid_samples = decode.valid(decode.decode(records)).where(~F.isnan(VALUE))
    return deduplicate_per_load(deal(valid_samples, records.count())).select(
        *SAMPLE_COLUMNS
    )


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Return the keys added, removed or revised in each snapshot relative to the previous one."""
    value = F.col(VALUE)
    old_value = F.col("old_value")
    upsert_event = F.when(
        F.isnotnull("previous_poll") & ~value.eqNullSafe(old_value),
        _change_struct(
            F.col(POLL),
            F.when(old_value.isNull(), "added").otherwise("revised"),
            old_value,
            value,
        ),
    )
    delete_event = F.when(
        F.isnotnull("next_poll") & F.isnull("new_value"),
        _change_struct(
            F.col("next_poll"), F.lit("removed"), value, F.lit(None).cast("double")
        ),
    )
    events = _with_adjacent_polls(records).select(
        *KEY, F.inline(F.array(upsert_event, delete_event))
    )
    return events.where(F.isnotnull("change")).select(
        POLL, *KEY, "change", "old_value", "new_value"
    )


def versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per key and run of consecutive snapshots with the same value."""
    key_window = Window.partitionBy(*KEY).orderBy(POLL)
    is_run_start, is_run_end = (
        ~F.col(VALUE).eqNullSafe(F.col(name)) for name in ("old_value", "new_value")
    )
    # Only each run's first and last rows are kept, so a run ends in either the current row or the next.
    valid_to = F.when(is_run_end, F.col("next_poll")).otherwise(
        F.lead("next_poll").over(key_window)
    )
    return (
        _with_adjacent_polls(records)
        .where(is_run_start | is_run_end)
        .withColumn("valid_to", valid_to)
        .where(is_run_start)
        .select(
            *KEY,
            F.row_number().over(key_window).alias("version"),
            VALUE,
            F.col(POLL).alias("valid_from"),
            "valid_to"
        )
    )


def find_ignored_revisions(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored samples whose concentration differs from their latest listing."""
    published = (
        listings(records)
        .groupBy(*KEY)
        .agg(
            F.max_by(VALUE, POLL).alias("published_value"),
            F.max(POLL).alias("published_poll"),
        )
    )
    return (
        _prefilter_stored(
            records, stored.select(*KEY, F.col(VALUE).alias("stored_value"))
        )
        .join(published, list(KEY))
        .where(F.col("published_value") != F.col("stored_value"))
        .withColumn("difference", F.col("published_value") - F.col("stored_value"))
    )


def find_withdrawn_samples(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return previously listed keys that are missing from the latest snapshot, flagging those in the history."""
    listing_stats = (
        listings(records)
        .groupBy(*KEY)
        .agg(
            F.min(POLL).alias("first_poll"),
            F.max(POLL).alias("last_poll"),
            F.count("*").alias("snapshots"),
            F.max_by(VALUE, POLL).alias("last_value"),
        )
    )
    return (
        listing_stats.where(F.col("last_poll") < records.agg(F.max(POLL)).scalar())
        .join(
            _prefilter_stored(records, stored.select(*KEY)).withColumn(
                "in_history", F.lit(True)
            ),
            list(KEY),
            "left",
        )
        .fillna(False, "in_history")
    )


def find_repaired_rejects(records: DataFrame) -> DataFrame:
    """For each key with a rejected record, find the first listing at or after its first rejection, if any."""
    is_rejected = F.isnotnull(REASON)
    is_listable = F.isnull(REASON) & ~F.isnan(VALUE)
    poll_stats = (
        decode.decode(records)
        .where(F.isnotnull(DATE))
        .groupBy(*KEY, POLL)
        .agg(
            F.count_if(is_rejected).alias("rejected"),
            F.min_by(VALUE, F.when(is_listable, F.col(RECORD_ID))).alias(
                "listed_value"
            ),
        )
    )
    first_rejected_poll = F.min(F.when(F.col("rejected") > 0, F.col(POLL))).over(
        Window.partitionBy(*KEY)
    )
    listed_at = F.when(F.isnotnull("listed_value"), F.col(POLL))
    return (
        poll_stats.withColumn("since", first_rejected_poll)
        .where(F.col(POLL) >= F.col("since"))
        .groupBy(*KEY)
        .agg(
            F.sum("rejected").alias("rejected_records"),
            F.min(POLL).alias("first_rejected_poll"),
            F.min(listed_at).alias("repaired_poll"),
            F.min_by("listed_value", listed_at).alias("repaired_value"),
        )
    )


def compute_upserts(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``current`` so that each key has the value of its latest listing.

    ``revisions`` continues from the existing row's count and increments on each value change.
    """
    incoming = incoming.withColumns(
        {"step": F.col(POLL), "revisions": F.lit(0).cast("long")}
    )
    # An existing row has a null step, so it sorts before all listings for its key.
    key_window = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("step"))
    revisions = (
        F.sum("revisions").over(key_window) + F.row_number().over(key_window) - 1
    )
    combined = incoming.unionByName(current, allowMissingColumns=True)
    return (
        deal(combined, combined.count())
        .withColumn("is_repeat", F.col(VALUE).eqNullSafe(F.lag(VALUE).over(key_window)))
        .where(~F.col("is_repeat"))
        .withColumns(
            {"revisions": revisions, "next_step": F.lead("step").over(key_window)}
        )
        .where(F.isnotnull("step") & F.isnull("next_step"))
        .select(*current.columns)
    )


def _prefilter_stored(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Prefilter stored rows to those whose key may be in the feed, and hint a sort-merge join."""
    # Without the hint, Spark might broadcast these rows based on their compressed size.
    return prefilter_by_keys(
        filter_to_record_dates(records, stored), decode.keys(records)
    ).hint("merge")


def _with_adjacent_polls(records: DataFrame) -> DataFrame:
    """Return each listing with the previous and next poll times and its key's value in those polls."""
    # This unpartitioned window has only one row per snapshot.
    poll_window = Window.orderBy(POLL)
    adjacent_polls = materialize(
        records.select(POLL)
        .distinct()
        .withColumns(
            {
                "previous_poll": F.lag(POLL).over(poll_window),
                "next_poll": F.lead(POLL).over(poll_window),
            }
        )
    )
    key_window = Window.partitionBy(*KEY).orderBy(POLL)
    adjacent_values = {
        "old_value": F.when(
            F.lag(POLL).over(key_window) == F.col("previous_poll"),
            F.lag(VALUE).over(key_window),
        ),
        "new_value": F.when(
            F.lead(POLL).over(key_window) == F.col("next_poll"),
            F.lead(VALUE).over(key_window),
        ),
    }
    return join_lookup(
        listings(records).select(*KEY, POLL, VALUE), adjacent_polls, [POLL]
    ).withColumns(adjacent_values)


def _change_struct(
    poll: Column, change_type: Column, old: Column, new: Column
) -> Column:
    return F.struct(
        poll.alias(POLL),
        change_type.alias("change"),
        old.alias("old_value"),
        new.alias("new_value"),
    )
