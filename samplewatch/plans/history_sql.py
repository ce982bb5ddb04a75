"""DuckDB SQL equivalents of the ``history`` plans."""

from samplewatch.plans.shared_sql import (
    KEY,
    MONTH,
    SERIES,
    WITH_SNAPSHOTS_LOADED,
    rank_sql,
)
from samplewatch.schema import DATE, PUBLISHER_ZONE, VALUE

_RECENTLY_POLLED = "poll_timestamp >= (SELECT max(poll_timestamp) - 14 * 86400 FROM wastewater_samples)"
_RECENTLY_UPDATED = "date_updated >= (SELECT max(date_updated) - INTERVAL 336 HOUR FROM wastewater_samples)"

HISTORY_SCAN = "SELECT * FROM wastewater_samples"

KEY_LOOKUP = f"""
SELECT DISTINCT lookup_id, poll_timestamp IS NOT NULL AS found, {VALUE}, date_updated, date_updated_offset_s,
       poll_timestamp
FROM sample_lookups LEFT JOIN wastewater_samples USING ({KEY})"""

RECENTLY_POLLED_SAMPLES = f"SELECT * FROM wastewater_samples WHERE {_RECENTLY_POLLED}"

RECENTLY_UPDATED_SAMPLES = f"""
SELECT *, strftime(timezone('UTC', date_updated) + to_seconds(date_updated_offset_s), '%Y-%m-%d %H:%M:%S.%f')
          || if(date_updated_offset_s < 0, '-', '+')
          || printf('%02d:%02d', abs(date_updated_offset_s) // 3600, abs(date_updated_offset_s) // 60 % 60)
          AS updated_local
FROM wastewater_samples WHERE {_RECENTLY_UPDATED}"""

RECENT_SCAN = (
    f"SELECT * FROM wastewater_samples WHERE {_RECENTLY_POLLED} AND {_RECENTLY_UPDATED}"
)

REFRESH_LATEST_TWO = f"""{WITH_SNAPSHOTS_LOADED}
SELECT {SERIES}, row_num::INT AS row_num, {DATE}, site_name, pcr_gene_target, {VALUE}, poll_timestamp
FROM {rank_sql("history")} WHERE row_num <= 2"""

EXPORT_HISTORY_CSV = f"""
SELECT {KEY}, {VALUE}, strftime(timezone('{PUBLISHER_ZONE}', date_updated), '%Y-%m-%d %H:%M:%S.%f') AS update_text
FROM wastewater_samples"""

# Manifest of a compacted history, excluding the file count, which can't be derived in SQL.
MONTHLY_CONTENTS = f"""
SELECT {MONTH} AS month, count(*) AS samples, count(DISTINCT (site_name, county)) AS sites,
       min(poll_timestamp) AS first_poll, max(poll_timestamp) AS last_poll
FROM wastewater_samples GROUP BY ALL"""
