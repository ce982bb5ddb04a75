"""DuckDB reference queries for ``revisions``."""

from samplewatch.plans.shared_sql import DECODED_FEED, KEY, LISTINGS, SAMPLE_COLUMNS
from samplewatch.schema import DATE, VALUE

_WITH_LISTINGS = f"""
WITH polls AS (
    SELECT poll_timestamp, row_number() OVER (ORDER BY poll_timestamp) AS turn
    FROM feed_records GROUP BY poll_timestamp),
listed AS (SELECT * FROM {LISTINGS} JOIN polls USING (poll_timestamp))"""

SNAPSHOT_CHANGES = f"""{_WITH_LISTINGS}
SELECT poll_timestamp, {KEY},
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'revised' END AS change,
       old_value, new_value
FROM (SELECT turn + 1 AS turn, {KEY}, {VALUE} AS old_value FROM listed)
FULL JOIN (SELECT turn, {KEY}, {VALUE} AS new_value FROM listed) USING (turn, {KEY})
JOIN polls USING (turn)
WHERE turn > 1 AND old_value IS DISTINCT FROM new_value"""

SAMPLE_VERSIONS = f"""{_WITH_LISTINGS},
runs AS (
    SELECT {KEY}, {VALUE}, min(poll_timestamp) AS valid_from, max(turn) + 1 AS turn
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY {KEY}, {VALUE} ORDER BY turn) AS run FROM listed)
    GROUP BY {KEY}, {VALUE}, run)
SELECT {KEY}, (row_number() OVER (PARTITION BY {KEY} ORDER BY valid_from))::INT AS version, {VALUE}, valid_from,
       poll_timestamp AS valid_to
FROM runs LEFT JOIN polls USING (turn)"""

IGNORED_REVISIONS = f"""
SELECT {KEY}, {VALUE} AS stored_value, published_value, published_poll, published_value - stored_value AS difference
FROM wastewater_samples
JOIN (SELECT {KEY}, arg_max({VALUE}, poll_timestamp) AS published_value, max(poll_timestamp) AS published_poll
      FROM {LISTINGS} GROUP BY ALL) USING ({KEY})
WHERE published_value <> stored_value"""

WITHDRAWN_SAMPLES = f"""
SELECT {KEY}, min(poll_timestamp) AS first_poll, max(poll_timestamp) AS last_poll, count(*) AS snapshots,
       arg_max({VALUE}, poll_timestamp) AS last_value, count(is_stored) > 0 AS in_history
FROM {LISTINGS} LEFT JOIN (SELECT {KEY}, true AS is_stored FROM wastewater_samples) USING ({KEY})
GROUP BY {KEY} HAVING last_poll < (SELECT max(poll_timestamp) FROM feed_records)"""

REPAIRED_REJECTS = f"""
WITH rejected AS (
    SELECT {KEY}, count(*) AS rejected_records, min(poll_timestamp) AS first_rejected_poll FROM {DECODED_FEED}
    WHERE reject_reason IS NOT NULL AND {DATE} IS NOT NULL GROUP BY ALL),
repairs AS (
    SELECT {KEY}, min(poll_timestamp) AS repaired_poll, arg_min({VALUE}, poll_timestamp) AS repaired_value
    FROM rejected JOIN {LISTINGS} USING ({KEY}) WHERE poll_timestamp >= first_rejected_poll GROUP BY ALL)
SELECT * FROM rejected LEFT JOIN repairs USING ({KEY})"""

UPSERT_REVISIONS = f"""{_WITH_LISTINGS},
writes AS (
    SELECT * FROM (SELECT *, 0 AS turn FROM wastewater_samples UNION ALL BY NAME FROM listed)
    QUALIFY {VALUE} IS DISTINCT FROM lag({VALUE}) OVER (PARTITION BY {KEY} ORDER BY turn))
SELECT {SAMPLE_COLUMNS}, count(*) OVER (PARTITION BY {KEY}) - 1 AS revisions FROM writes
QUALIFY turn = max(turn) OVER (PARTITION BY {KEY})"""
