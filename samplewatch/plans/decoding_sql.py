"""DuckDB SQL equivalents of the ``decoding`` plans."""

from samplewatch.plans.shared_sql import (
    CSV_FILES,
    CSV_RECORDS,
    DECODED_FEED,
    FIELDS,
    KEY,
    REQUIRED_HEADERS,
    SAMPLE_COLUMNS,
    VALID_FEED,
    decode_sql,
)
from samplewatch.schema import DATE, VALUE

CSV_SCAN = f"SELECT download_id, record_no, well_formed, {FIELDS} FROM {CSV_RECORDS}"

TYPED_DECODE = f"SELECT record_id, {SAMPLE_COLUMNS}, reject_reason FROM {DECODED_FEED}"

DECODE_RECORDS = f"SELECT record_id, {SAMPLE_COLUMNS} FROM {VALID_FEED}"

QUARANTINE_REJECTS = f"""
SELECT feed_records.*, reject_reason FROM feed_records JOIN {DECODED_FEED} USING (record_id)
WHERE reject_reason IS NOT NULL"""

DOWNLOAD_REJECTS = f"""
WITH records AS MATERIALIZED {CSV_RECORDS},
reasons AS (SELECT download_id, record_no, reject_reason AS reason FROM {decode_sql("records")})
SELECT poll_timestamp, download_id, record_no, {FIELDS}, if(well_formed, NULL, line) AS broken_record,
       if(well_formed, reason, 'wrong_field_count') AS reject_reason
FROM records JOIN reasons USING (download_id, record_no) WHERE reason IS NOT NULL"""

NORMALIZE_SAMPLE = f"""
SELECT download_id, record_no, {SAMPLE_COLUMNS} FROM {decode_sql(CSV_RECORDS)} WHERE reject_reason IS NULL"""

DROP_MALFORMED = f"""
SELECT download_id,
       count(*) FILTER (well_formed AND reject_reason IS NULL) AS kept,
       count(*) FILTER (NOT well_formed) AS wrong_field_count,
       count(*) FILTER (well_formed AND reject_reason = 'bad_date') AS bad_date,
       count(*) FILTER (reject_reason = 'bad_concentration') AS bad_concentration,
       count(*) FILTER (reject_reason = 'bad_update_time') AS bad_update_time,
       count(*) FILTER (reject_reason = 'skipped_local_time') AS skipped_local_time
FROM csv_downloads LEFT JOIN {decode_sql(CSV_RECORDS)} USING (download_id) GROUP BY download_id"""

PARSE_LOCAL_TIMESTAMP = f"""
SELECT record_id, strftime(wall_clock, '%Y-%m-%d %H:%M:%S.%f') AS local_time FROM {DECODED_FEED}"""

LOCALIZE_TIMESTAMP = (
    f"SELECT record_id, date_updated, clock_status AS status FROM {DECODED_FEED}"
)

FIXED_OFFSET = f"""
SELECT record_id, date_updated_offset_s, if(in_winter, '-08:00', '-07:00') AS utc_offset FROM {VALID_FEED}"""

POLL_STAMP = (
    "SELECT * REPLACE (max(poll_timestamp) OVER () AS poll_timestamp) FROM feed_records"
)

LOCALIZE_UPDATE_TIMES = f"""
SELECT update_text, count(*) AS records, clock_status AS status, date_updated, date_updated_offset_s
FROM {decode_sql("(SELECT *, coalesce(date_updated, '') AS update_text FROM feed_records)")} GROUP BY ALL"""

FIRST_WINS_DEDUP = f"""
SELECT poll_timestamp, {KEY}, min(record_id) AS record_id, arg_min({VALUE}, record_id) AS {VALUE},
       count(*) AS copies, count(DISTINCT {VALUE}) > 1 AS conflicting
FROM {VALID_FEED} GROUP BY poll_timestamp, {KEY}"""

CONSTRAINT_CHECK = f"""
SELECT poll_timestamp, count(*) AS records,
       count(*) FILTER ({DATE} IS NULL) AS null_dates,
       count(*) FILTER ({VALUE} IS NULL OR isnan({VALUE})) AS null_concentrations,
       count(*) FILTER (date_updated IS NULL) AS null_update_times,
       count(*) FILTER ({DATE} IS NOT NULL AND occurrence = 2) AS repeated_keys,
       count(*) FILTER (is_stored AND occurrence = 1) AS stored_keys
FROM (SELECT *, row_number() OVER (PARTITION BY poll_timestamp, {KEY}) AS occurrence FROM {DECODED_FEED})
LEFT JOIN (SELECT {KEY}, true AS is_stored FROM wastewater_samples) USING ({KEY})
GROUP BY poll_timestamp"""

SNAPSHOT_UPDATE_AUDIT = f"""
WITH instants AS (SELECT poll_timestamp, date_updated, count(*) AS records FROM {VALID_FEED} GROUP BY ALL),
snapshots AS (
    SELECT poll_timestamp, coalesce(sum(records), 0)::BIGINT AS valid_records, count(date_updated) AS update_times,
           first(date_updated ORDER BY records DESC, date_updated DESC) AS usual_update,
           valid_records - coalesce(max(records), 0) AS stray_records
    FROM (SELECT DISTINCT poll_timestamp FROM feed_records) LEFT JOIN instants USING (poll_timestamp)
    GROUP BY poll_timestamp)
SELECT *, poll_timestamp - floor(epoch(usual_update))::BIGINT AS age_seconds,
       EXISTS (FROM snapshots AS older
               WHERE older.poll_timestamp < this.poll_timestamp AND older.usual_update >= this.usual_update) AS stale
FROM snapshots AS this"""

DOWNLOAD_AUDIT = f"""
WITH fetched AS (
    SELECT download_id, strlen(body) AS body_bytes, body_bytes < content_length AS truncated,
           len([name FOR name IN {REQUIRED_HEADERS} IF NOT list_contains(header, name)])::INT AS missing_columns,
           header <> lag(header) OVER in_time AS header_changed, body = lag(body) OVER in_time AS unchanged
    FROM {CSV_FILES} WHERE body IS NOT NULL
    WINDOW in_time AS (PARTITION BY source_url ORDER BY poll_timestamp, download_id))
SELECT * FROM (SELECT download_id FROM csv_downloads) LEFT JOIN fetched USING (download_id)"""
