"""DuckDB reference queries for ``reports``."""

from samplewatch.plans.shared_sql import (
    KEY,
    RECENCY_ORDER,
    SAMPLE_COLUMNS,
    SERIES,
    SITE_SERIES,
    SUBSCRIBED_PAIRS,
    WATCHED_PAIRS,
    difference,
    latest_change_sql,
    rank_sql,
    report,
)
from samplewatch.schema import DATE, VALUE

_RANKED = rank_sql("wastewater_samples")

LATEST_CHANGE_REPORT = f"SELECT * FROM {report(WATCHED_PAIRS, 'wastewater_samples')}"

REPORT_COLUMNS = f"SELECT * FROM {latest_change_sql('wastewater_samples')}"

SITE_LATEST_CHANGE = (
    f"SELECT * FROM {latest_change_sql('wastewater_samples', SITE_SERIES)}"
)

PAIR_WITH_PREVIOUS = f"""
SELECT {SERIES},
       latest.{DATE} AS latest_date, latest.site_name AS latest_site,
       latest.pcr_gene_target AS latest_gene, latest.{VALUE} AS latest_value,
       previous.{DATE} AS previous_date, previous.site_name AS previous_site,
       previous.pcr_gene_target AS previous_gene, previous.{VALUE} AS previous_value
FROM (FROM {_RANKED} WHERE row_num = 1) AS latest
LEFT JOIN (FROM {_RANKED} WHERE row_num = 2) AS previous USING ({SERIES})"""

REPORT_COMPARABILITY = f"""
SELECT {SERIES}, latest_date, count(*) AS tied_samples, min({VALUE}) AS lowest_value, max({VALUE}) AS highest_value,
       CASE WHEN previous_date IS NULL THEN 'single' WHEN latest_site <> previous_site THEN 'other_site'
            WHEN latest_gene <> previous_gene THEN 'other_gene' ELSE 'like_for_like' END AS comparison
FROM ({PAIR_WITH_PREVIOUS}) JOIN wastewater_samples USING ({SERIES}) WHERE {DATE} = latest_date GROUP BY ALL"""

REPORT_AS_OF_POLLS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {SERIES} ORDER BY {RECENCY_ORDER}) AS row_num FROM wastewater_samples),
known AS (
    SELECT DISTINCT {SERIES}, poll_timestamp, count(*) OVER so_far AS known_samples,
           (min(row_num, 2) OVER so_far)[1] AS latest_num, (min(row_num, 2) OVER so_far)[2] AS previous_num
    FROM numbered WINDOW so_far AS (PARTITION BY {SERIES} ORDER BY poll_timestamp))
SELECT {SERIES}, known.poll_timestamp, known_samples, latest.{VALUE} AS latest_value, latest.{DATE} AS latest_date,
       {difference(f"latest.{VALUE}", f"previous.{VALUE}")} AS difference, previous.{DATE} AS previous_date
FROM known
JOIN (SELECT *, row_num AS latest_num FROM numbered) AS latest USING ({SERIES}, latest_num)
LEFT JOIN (SELECT *, row_num AS previous_num FROM numbered) AS previous USING ({SERIES}, previous_num)"""

SUBSCRIBER_REPORTS = f"SELECT * FROM {report(SUBSCRIBED_PAIRS, 'wastewater_samples')}"

REPORT_ORDER = f"{SUBSCRIBER_REPORTS} ORDER BY watchlist_id, ordinal"

WATCHLIST_CROSS = f"SELECT * FROM {SUBSCRIBED_PAIRS}"

WATCHLIST_COVERAGE = f"""
WITH watched AS (
    SELECT {SERIES}, count(DISTINCT watchlist_id) AS watchers FROM {SUBSCRIBED_PAIRS}
    WHERE county IS NOT NULL AND pcr_pathogen_target IS NOT NULL GROUP BY ALL),
kept AS (
    SELECT {SERIES}, count(*) AS samples, count(DISTINCT site_name) AS sites, max({DATE}) AS latest_date
    FROM wastewater_samples GROUP BY ALL)
SELECT {SERIES}, coalesce(watchers, 0) AS watchers, coalesce(samples, 0) AS samples, coalesce(sites, 0) AS sites,
       latest_date,
       CASE WHEN samples IS NULL THEN 'no_data' WHEN watchers IS NULL THEN 'unwatched' ELSE 'ok' END AS status
FROM watched FULL JOIN kept USING ({SERIES})"""

SERIES_FILTER = (
    f"SELECT * FROM wastewater_samples SEMI JOIN {SUBSCRIBED_PAIRS} USING ({SERIES})"
)

WATCHED_SERIES_RANKED = f"""
SELECT {KEY}, {VALUE}, row_num, difference, previous_date FROM {_RANKED} SEMI JOIN {WATCHED_PAIRS} USING ({SERIES})"""

RECENCY_RANK = f"SELECT {KEY}, row_num FROM {_RANKED}"

LATEST_K = f"SELECT {SAMPLE_COLUMNS}, row_num::INT AS row_num FROM {_RANKED} WHERE row_num <= 2"

VALUE_DIFFERENCE = f"SELECT {KEY}, {VALUE}, difference FROM {rank_sql('wastewater_samples', SITE_SERIES)}"
