"""DuckDB SQL equivalents of the ``loading`` plans."""

from samplewatch.plans.shared_sql import (
    CSV_FILES,
    KEY,
    LISTINGS,
    NUMBERED_DOWNLOADS,
    SAMPLE_COLUMNS,
    VALID_FEED,
    WITH_DOWNLOADS_LOADED,
    WITH_SNAPSHOTS_LOADED,
)
from samplewatch.schema import VALUE

# CTEs that add each load's outcome to a ``loads`` table, which must provide ``load_no`` and a ``records`` count.
_COUNTED_LOADS = f"""
new_keys AS (
    SELECT firsts.load_no, count(*) AS new_keys FROM firsts LEFT JOIN added USING ({KEY})
    WHERE added.load_no IS NULL OR added.load_no >= firsts.load_no GROUP BY ALL),
totals AS (SELECT load_no, count(*) AS valid_records FROM valid GROUP BY ALL),
counted AS (
    SELECT loads.*, if(failed.load_no IS NULL, 'loaded', 'failed') AS outcome,
           coalesce(valid_records, 0) AS total, records - total AS rejected, total - coalesce(new_keys, 0) AS skipped,
           if(outcome = 'loaded', total - skipped, 0) AS inserted, total - skipped - inserted AS rolled_back
    FROM loads LEFT JOIN totals USING (load_no) LEFT JOIN new_keys USING (load_no) LEFT JOIN failed USING (load_no))"""
_COUNTERS = "rejected, total, inserted, skipped, rolled_back, 0::BIGINT AS errors"

INGEST_SNAPSHOTS = f"{WITH_SNAPSHOTS_LOADED} SELECT * FROM history"

INGEST_STATS = f"""{WITH_SNAPSHOTS_LOADED},
loads AS (SELECT poll_timestamp AS load_no, count(*) AS records FROM feed_records GROUP BY ALL),
{_COUNTED_LOADS}
SELECT load_no AS poll_timestamp, outcome AS status, {_COUNTERS},
       ((SELECT count(*) FROM wastewater_samples) + sum(inserted) OVER (ORDER BY load_no))::BIGINT AS history_rows
FROM counted"""

INGEST_CSV_DOWNLOADS = f"{WITH_DOWNLOADS_LOADED} SELECT * FROM history"

DOWNLOAD_LOAD_STATS = f"""{WITH_DOWNLOADS_LOADED},
loads AS (
    SELECT load_no, download_id, source_url, poll_timestamp, if(usable, len(records) - 1, 0) AS records,
           CASE WHEN body IS NULL THEN 'no_body' WHEN NOT usable THEN 'bad_header' END AS fault
    FROM {CSV_FILES} JOIN {NUMBERED_DOWNLOADS} USING (download_id)),
{_COUNTED_LOADS}
SELECT download_id, source_url, poll_timestamp, coalesce(fault, outcome) AS status, {_COUNTERS} FROM counted"""

PUBLISHER_SCORECARD = f"""
SELECT source_url, count(*) AS downloads, count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status IN ('no_body', 'bad_header')) AS unreadable, sum(inserted)::BIGINT AS inserted,
       sum(rejected) / nullif(sum(rejected + total), 0) AS rejected_share, max(poll_timestamp) AS last_poll,
       max(poll_timestamp) FILTER (inserted > 0) AS last_insert_poll
FROM ({DOWNLOAD_LOAD_STATS}) GROUP BY source_url"""

# The next two queries shadow ``wastewater_samples`` to run the same load against a different initial history.
REBUILD_HISTORY = f"""
WITH nothing_stored AS (SELECT {SAMPLE_COLUMNS} FROM {VALID_FEED} WHERE false)
SELECT * FROM (WITH wastewater_samples AS (FROM nothing_stored) SELECT * FROM ({INGEST_SNAPSHOTS}))"""

REPLAY_SNAPSHOTS = f"""
WITH after_first_pass AS MATERIALIZED ({INGEST_SNAPSHOTS}),
first_pass AS (SELECT poll_timestamp, status AS first_status FROM ({INGEST_STATS})),
second_pass AS (WITH wastewater_samples AS (FROM after_first_pass) SELECT * FROM ({INGEST_STATS}))
SELECT poll_timestamp, first_status, status, total, inserted, skipped, history_rows
FROM first_pass JOIN second_pass USING (poll_timestamp)"""

RESUME_STOPPED_INGEST = f"{WITH_SNAPSHOTS_LOADED} SELECT {SAMPLE_COLUMNS} FROM added"

INGEST_SNAPSHOT = f"{RESUME_STOPPED_INGEST} WHERE poll_timestamp = (SELECT max(poll_timestamp) FROM feed_records)"

INSERT_IF_ABSENT = f"""
SELECT record_id, {SAMPLE_COLUMNS} FROM {VALID_FEED} ANTI JOIN wastewater_samples USING ({KEY})
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY poll_timestamp, record_id) = 1"""

RETRACT_LOAD = f"""{WITH_SNAPSHOTS_LOADED},
largest AS (SELECT load_no FROM added GROUP BY ALL ORDER BY count(*) DESC, load_no LIMIT 1),
removed AS (
    SELECT {KEY}, poll_timestamp AS retracted_poll, {VALUE} AS retracted_value
    FROM added WHERE load_no = (FROM largest)),
refills AS (
    SELECT * FROM {LISTINGS} WHERE poll_timestamp > (FROM largest) AND poll_timestamp NOT IN (FROM failed)
    QUALIFY poll_timestamp = min(poll_timestamp) OVER (PARTITION BY {KEY}))
SELECT * FROM removed LEFT JOIN refills USING ({KEY})"""
