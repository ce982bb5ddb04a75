"""Resolve a web archive's not-modified revisit records to their original content.

When a server answers a crawler with "304 Not Modified", the archive stores a record without a payload.
Its content comes from the latest prior full response for the same canonical URL, provided that their
validators match. That response's headers are updated following the cache rules in RFC 9111, section 3.2.

The as-of join uses only timestamps and keys, and only referenced payloads are fetched.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.llm.columns import content_digest, bind_once
from samplewatch.llm.urls import canonical_url
from samplewatch.llm.warc import HEADERS_SCHEMA, header
from samplewatch.operators.skew import broadcast_if_small, join_lookup
from samplewatch.sources.scratch import materialize, temporary_tables

RESOLVED = "resolved"
VALIDATOR_MISMATCH = "validator_mismatch"
NO_VALIDATOR = "no_validator"
NO_RESPONSE = "no_response"
NO_URL_OR_TIME = "no_url_or_time"

# Headers that a revisit must not overwrite: those that describe the stored payload, and hop-by-hop headers.
PROTECTED_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# Partition each URL's history by hour, so that no task has to sort every capture of a heavily crawled URL.
_PERIOD_SECONDS = 3600


def resolve_revisits(records: DataFrame, accept_unvalidated: bool = False) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``warc.parse_records``.

    A not-modified revisit has the server-not-modified profile or status 304. A full response has status
    200 and a complete payload. The response must be strictly earlier than the revisit, and timestamp ties
    go to the greatest record id. If the validators don't match, there is no fallback to an older response.

    The result has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``, the matched
    ``response_id`` and ``response_captured_at``, the ``validator`` compared and the ``outcome``. Resolved rows
    also have the merged ``headers`` and the ``payload``. The validator is the first of ``etag`` (weak comparison),
    ``last_modified`` and ``payload_digest`` present in both records. If they have none in common, the revisit
    is resolved only when ``accept_unvalidated`` is set.

    Duplicate revisits each produce a row, while duplicate responses are deduplicated. Ids may be null.
    A revisit without a usable URL or timestamp gets the ``NO_URL_OR_TIME`` outcome. Other columns are ignored.
    """
    is_revisit = (F.col("warc_type") == "revisit") & F.col("profile").endswith(
        "/server-not-modified"
    )
    is_revisit |= F.col("warc_type").isin("response", "revisit") & (
        F.col("status") == 304
    )
    is_full_response = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & F.isnotnull("payload")
    )
    is_full_response &= ~F.coalesce("is_partial", F.lit(False))
    capture_cols = ("record_id", "captured_at", "headers", "payload_digest")
    record_digest = content_digest(
        F.concat_ws("\n", F.xxhash64(*capture_cols, "payload"), "record_id", "url")
    )
    response_key = F.when(is_full_response, record_digest).alias("response_key")

    with temporary_tables(records.sparkSession) as materialize_result:
        revisit = F.when(is_revisit, F.struct("url", *capture_cols)).alias("revisit")
        join_keys = (canonical_url(F.col("url")).alias("canonical_url"), "captured_at")
        index = materialize(
            records.where(is_revisit | is_full_response).select(
                *join_keys, "record_id", response_key, revisit
            )
        )
        revisits = index.where(F.isnotnull("revisit")).select(
            "canonical_url", "captured_at", "revisit"
        )
        prior_responses = materialize(_match_prior_responses(index))
        matched = materialize_result(
            join_lookup(
                revisits, prior_responses, ["canonical_url", "captured_at"], "left"
            )
        )
        referenced_keys = materialize_result(matched.select("response_key").distinct())

    response = F.struct(*capture_cols, "payload").alias("response")
    responses = records.where(is_full_response).select(
        record_digest.alias("response_key"), response
    )
    referenced_responses = responses.join(
        broadcast_if_small(referenced_keys), "response_key", "left_semi"
    )
    referenced_responses = referenced_responses.dropDuplicates(["response_key"])
    has_response = F.isnotnull("response_key")
    pairs = join_lookup(
        matched.where(has_response), referenced_responses, ["response_key"]
    )
    return _judge(
        pairs.unionByName(matched.where(~has_response), allowMissingColumns=True),
        accept_unvalidated,
    )


def merge_headers(stored: Column, incoming: Column) -> Column:
    """Append the unprotected ``incoming`` headers, replacing all ``stored`` headers with the same name."""
    stored, incoming = (
        F.coalesce(headers, F.array().cast(HEADERS_SCHEMA))
        for headers in (stored, incoming)
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        return bind_once(
            names,
            lambda names: F.filter(
                headers, lambda x: ~F.array_contains(names, F.lower(x["name"]))
            ),
        )

    connection_values = F.filter(
        incoming, lambda x: F.lower(x["name"]) == "connection"
    )["value"]
    hop_by_hop = F.split(F.lower(F.array_join(connection_values, ",")), r"\s*,\s*")
    allowed_updates = drop_headers(
        incoming, F.concat(F.lit(list(PROTECTED_HEADERS)), hop_by_hop)
    )
    return bind_once(
        allowed_updates,
        lambda updates: F.concat(
            drop_headers(stored, F.transform(updates, lambda x: F.lower(x["name"]))),
            updates,
        ),
    )


def _match_prior_responses(index: DataFrame) -> DataFrame:
    """Return the latest prior ``response_key`` for each revisited URL and timestamp."""
    response = F.when(
        F.isnotnull("response_key"), F.struct("record_id", "response_key")
    )
    captures = materialize(
        index.dropna(subset=["canonical_url", "captured_at"])
        .groupBy("canonical_url", "captured_at")
        .agg(
            F.max(response)["response_key"].alias("own"),
            F.bool_or(F.isnull(response)).alias("is_revisited"),
        )
        .withColumn("period", F.floor(F.unix_seconds("captured_at") / _PERIOD_SECONDS))
    )

    def get_prior_key(order_col: str, *partition_cols: str) -> Column:
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last("own", ignorenulls=True).over(preceding_rows)

    latest_key = F.max_by(
        "own", F.when(F.isnotnull("own"), F.col("captured_at"))
    ).alias("own")
    periods = captures.groupBy("canonical_url", "period").agg(latest_key)
    forward_filled = periods.select(
        "canonical_url",
        "period",
        get_prior_key("period", "canonical_url").alias("carried"),
    )
    prior_key = F.coalesce(
        get_prior_key("captured_at", "canonical_url", "period"), "carried"
    )
    resolved = captures.join(forward_filled, ["canonical_url", "period"]).withColumn(
        "response_key", prior_key
    )
    return resolved.where("is_revisited").select(
        "canonical_url", "captured_at", "response_key"
    )


def _judge(pairs: DataFrame, accept_unvalidated: bool) -> DataFrame:
    def extract_validators(capture: Column) -> dict[str, Column]:
        return {
            "etag": F.regexp_replace(header(capture["headers"], "ETag"), "^W/", ""),
            "last_modified": header(capture["headers"], "Last-Modified"),
            "payload_digest": F.lower(capture["payload_digest"]),
        }

    revisit = F.col("revisit")
    response = F.col("response")
    response_validators = extract_validators(response)
    checks = (
        F.struct(
            F.lit(name).alias("validator"),
            (value == response_validators[name]).alias("agrees"),
        )
        for name, value in extract_validators(revisit).items()
    )
    first_check = F.get(
        F.filter(F.array(*checks), lambda check: F.isnotnull(check["agrees"])), 0
    )
    outcome = (
        F.when(F.isnull("canonical_url") | F.isnull("captured_at"), NO_URL_OR_TIME)
        .when(F.isnull(response), NO_RESPONSE)
        .when(F.isnull("check"), RESOLVED if accept_unvalidated else NO_VALIDATOR)
        .when(F.col("check.agrees"), RESOLVED)
        .otherwise(VALIDATOR_MISMATCH)
    )
    is_resolved = F.col("outcome") == RESOLVED
    return (
        pairs.withColumn("check", first_check)
        .withColumn("outcome", outcome)
        .select(
            "revisit.record_id",
            "revisit.url",
            "canonical_url",
            "captured_at",
            response["record_id"].alias("response_id"),
            response["captured_at"].alias("response_captured_at"),
            "check.validator",
            "outcome",
            F.when(
                is_resolved, merge_headers(response["headers"], revisit["headers"])
            ).alias("headers"),
            F.when(is_resolved, response["payload"]).alias("payload"),
        )
    )
