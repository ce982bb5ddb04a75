"""Data quality audits for publisher feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.operators import decode
from samplewatch.operators.load import FAILED
from samplewatch.operators.ranking import add_row_numbers
from samplewatch.schema import HEADERS, POLL, UPDATED
from samplewatch.sources.csv_text import BAD_HEADER, NO_BODY, parse_header
from samplewatch.sources.scratch import materialize


def audit_update_times(records: DataFrame) -> DataFrame:
    """Report each snapshot's most common update time, how many records differ from it, and whether it is stale.

    A snapshot is stale if an earlier snapshot already had the same or a later update time.
    """
    update_counts = (
        decode.decode(records)
        .groupBy(POLL, F.when(decode.is_valid(), F.col(UPDATED)).alias("instant"))
        .agg(F.count_if(decode.is_valid()).alias("records"))
    )
    snapshots = update_counts.groupBy(POLL).agg(
        F.sum("records").alias("valid_records"),
        F.count("instant").alias("update_times"),
        F.max(F.struct("records", "instant")).alias("usual"),
    )
    mode = F.col("usual")
    # An unpartitioned window is safe here because there is only one row per snapshot.
    older_snapshots = Window.orderBy(POLL).rowsBetween(Window.unboundedPreceding, -1)
    return snapshots.select(
        POLL,
        "valid_records",
        "update_times",
        mode.instant.alias("usual_update"),
        (F.col("valid_records") - mode.records).alias("stray_records"),
        (F.col(POLL) - F.unix_seconds(mode.instant)).alias("age_seconds"),
        F.coalesce(
            F.max(mode.instant).over(older_snapshots) >= mode.instant, F.lit(False)
        ).alias("stale"),
    )


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Flag downloads that are truncated, are missing columns, or have a changed header or an unchanged body.

    Headers and bodies are compared with the source's previous file by SHA-256 to avoid shuffling the bodies.
    """
    body, header = F.col("body"), F.col("header")
    required_headers = F.lit(list(HEADERS.values()))
    file_metadata = materialize(
        downloads.where(body.isNotNull())
        .withColumn("header", parse_header(body))
        .select(
            "download_id",
            "source_url",
            F.octet_length(body).cast("long").alias("body_bytes"),
            (F.octet_length(body) < F.col("content_length")).alias("truncated"),
            F.size(F.array_except(required_headers, header)).alias("missing_columns"),
            # Bitwise NOT reverses the sort order, so the next row is the previous download.
            F.bitwise_not(POLL).alias("poll_inverted"),
            F.bitwise_not("download_id").alias("id_inverted"),
            F.sha2(F.to_json(header), 256).alias("header_hash"),
            F.sha2(body, 256).alias("body_hash"),
        )
    )
    audited = add_row_numbers(
        file_metadata,
        ["source_url"],
        ("poll_inverted", "id_inverted", "header_hash", "body_hash"),
    ).select(
        "download_id",
        "body_bytes",
        "truncated",
        "missing_columns",
        (F.col("header_hash") != F.col("next.header_hash")).alias("header_changed"),
        (F.col("body_hash") == F.col("next.body_hash")).alias("unchanged"),
    )
    return audited.unionByName(
        downloads.where(body.isNull()).select("download_id"), allowMissingColumns=True
    )


def publisher_scorecard(load_log: DataFrame) -> DataFrame:
    """Aggregate the load log by publisher: load outcomes, reject rate, and latest poll and insert times."""
    status = F.col("status")
    return load_log.groupBy("source_url").agg(
        F.count("*").alias("downloads"),
        F.count_if(status == FAILED).alias("failed"),
        F.count_if(status.isin(NO_BODY, BAD_HEADER)).alias("unreadable"),
        F.sum("inserted").alias("inserted"),
        F.try_divide(F.sum("rejected"), F.sum("rejected") + F.sum("total")).alias(
            "rejected_share"
        ),
        F.max(POLL).alias("last_poll"),
        F.max(F.when(F.col("inserted") > 0, F.col(POLL))).alias("last_insert_poll"),
    )
