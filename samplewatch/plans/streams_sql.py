"""DuckDB reference queries for the final results of ``streams``."""

from samplewatch.plans.shared_sql import (
    DECODED_FEED,
    IS_MEASURED,
    KEY,
    DIGEST_LINE,
    LISTINGS,
    SERIES,
    SITE_SERIES,
    VALID_FEED,
    WATCHED_PAIRS,
    WEEK,
    WITH_DOWNLOADS_LOADED,
    latest_change_sql,
    report,
)
from samplewatch.schema import DATE, VALUE

STREAM_POLL_AND_NOTIFY = f"{WITH_DOWNLOADS_LOADED} SELECT *, {DIGEST_LINE} AS line FROM {report(WATCHED_PAIRS, 'history')}"

STREAM_INGEST = f"""
SELECT * FROM {LISTINGS} ANTI JOIN wastewater_samples USING ({KEY})
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY poll_timestamp) = 1"""

STREAM_LATEST_CHANGE = f"""
SELECT * FROM (SELECT {SERIES}, count(*) AS samples FROM wastewater_samples GROUP BY ALL)
JOIN {latest_change_sql("wastewater_samples")} USING ({SERIES})"""

STREAM_FEED_QUALITY = f"""
SELECT poll_timestamp, county, count(*) AS records, count(*) FILTER (reject_reason IS NULL) AS valid,
       count(*) FILTER (reject_reason = 'bad_date') AS bad_date,
       count(*) FILTER (reject_reason = 'bad_concentration') AS bad_concentration,
       count(*) FILTER (reject_reason = 'bad_update_time') AS bad_update_time,
       count(*) FILTER (reject_reason = 'skipped_local_time') AS skipped_local_time
FROM {DECODED_FEED} GROUP BY ALL"""

STREAM_REVISION_ALERTS = f"""
SELECT DISTINCT {KEY}, feed.{VALUE} AS published_value, wastewater_samples.{VALUE} AS stored_value
FROM {VALID_FEED} AS feed JOIN wastewater_samples USING ({KEY})
WHERE NOT isnan(published_value) AND published_value <> stored_value"""

STREAM_WEEKLY_LEVELS = f"""
SELECT {SITE_SERIES}, {WEEK} AS week, count(*) AS samples, count(*) FILTER ({VALUE} > 0) AS detections,
       avg({VALUE}) AS mean_value, max({VALUE}) AS max_value
FROM wastewater_samples WHERE {IS_MEASURED} GROUP BY ALL"""

STREAM_SAMPLING_SPELLS = f"""
WITH days AS (
    SELECT site_name, county, {DATE} AS day, count(*) AS samples,
           coalesce(day - lag(day) OVER (PARTITION BY site_name, county ORDER BY day) > 21, true) AS starts_spell
    FROM wastewater_samples GROUP BY site_name, county, day)
SELECT site_name, county, min(day) AS first_date, max(day) AS last_date, sum(samples)::BIGINT AS samples
FROM (SELECT *, count_if(starts_spell) OVER (PARTITION BY site_name, county ORDER BY day) AS spell FROM days)
GROUP BY site_name, county, spell"""
