"""DuckDB SQL equivalents of the ``digests`` plans."""

from samplewatch.plans.shared_sql import (
    DIGEST_LINE,
    SAMPLE_COLUMNS,
    SERIES,
    SITE_SERIES,
    SUBSCRIBED_PAIRS,
    WATCHED_PAIRS,
    WITH_DOWNLOADS_LOADED,
    WITH_SNAPSHOTS_LOADED,
    latest_change_sql,
    report,
)

_HEADER = "'Latest respiratory illness wastewater data:'"
_LINES = f"string_agg(chr(10) || {DIGEST_LINE}, '' ORDER BY ordinal)"
_FORM_BODY = "'content=' || replace(replace(replace(url_encode(message), '%20', '+'), '%2A', '*'), '~', '%7E')"

POLL_AND_NOTIFY = f"""{WITH_DOWNLOADS_LOADED}
SELECT (SELECT max(poll_timestamp) FROM csv_downloads) AS run_id, (SELECT count(*) FROM added) AS inserted,
       (SELECT count(*) FROM history) AS history_rows, {_HEADER} || {_LINES} AS message, {_FORM_BODY} AS form_body
FROM {report(WATCHED_PAIRS, "history")}"""

DIGEST_REPORT = f"""
SELECT {_HEADER} || {_LINES} AS message, {_FORM_BODY} AS form_body FROM {report(WATCHED_PAIRS, "wastewater_samples")}"""

DIGEST_OUTBOX = f"""
SELECT (SELECT max(poll_timestamp) FROM wastewater_samples) AS run_id, 0::BIGINT AS inserted,
       (SELECT count(*) FROM wastewater_samples) AS history_rows, *
FROM ({DIGEST_REPORT})"""

DIGEST_PER_RUN = f"""{WITH_SNAPSHOTS_LOADED},
runs AS (SELECT DISTINCT poll_timestamp AS run_id FROM feed_records WHERE poll_timestamp NOT IN (FROM failed)),
watched AS (SELECT * FROM (SELECT run_id, unnest(range(8)) AS ordinal FROM runs) JOIN {WATCHED_PAIRS} USING (ordinal)),
known AS (
    SELECT run_id, {SAMPLE_COLUMNS} FROM watched JOIN wastewater_samples USING ({SERIES})
    UNION ALL
    SELECT run_id, {SAMPLE_COLUMNS} FROM watched JOIN added USING ({SERIES}) WHERE poll_timestamp <= run_id)
SELECT run_id, (SELECT count(*) FROM added WHERE poll_timestamp = run_id) AS inserted,
       message, {_FORM_BODY} AS form_body
FROM (SELECT run_id, {_HEADER} || {_LINES} AS message FROM {report("watched", "known", f"run_id, {SERIES}")}
      GROUP BY run_id)"""

SUBSCRIBER_DIGESTS = f"""
WITH bodies AS (
    SELECT watchlist_id, {_LINES} AS body FROM {report(SUBSCRIBED_PAIRS, "wastewater_samples")} GROUP BY watchlist_id)
SELECT watchlist_id, webhook_url, coalesce(greeting, {_HEADER}) || coalesce(body, '') AS message,
       {_FORM_BODY} AS form_body
FROM watchlists LEFT JOIN bodies USING (watchlist_id) WHERE webhook_url IS NOT NULL"""

DIGEST_LINES = (
    f"SELECT *, {DIGEST_LINE} AS line FROM {latest_change_sql('wastewater_samples')}"
)

DIGEST_CONCAT = f"""
SELECT county, {_HEADER} || {_LINES} AS message
FROM (SELECT *, pcr_pathogen_target AS ordinal FROM {latest_change_sql("wastewater_samples")}) GROUP BY county"""

FORMAT_LINE = f"SELECT {SITE_SERIES}, {DIGEST_LINE} AS line FROM {latest_change_sql('wastewater_samples', SITE_SERIES)}"

FALLBACK_LINE = f"""
SELECT watchlist_id, ordinal, status, {DIGEST_LINE} AS line FROM {report(SUBSCRIBED_PAIRS, "wastewater_samples")}"""
