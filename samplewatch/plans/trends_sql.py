"""DuckDB reference queries for ``trends``."""

from samplewatch.plans.shared_sql import (
    AS_OF_DATE,
    IS_DETECTED,
    IS_MEASURED,
    KEY,
    MONTH,
    SERIES,
    SITE_SERIES,
    WEEK,
)
from samplewatch.schema import DATE, VALUE

_MEASURED = f"(SELECT * FROM wastewater_samples WHERE {IS_MEASURED})"
_DETECTED = f"(SELECT * FROM wastewater_samples WHERE {IS_DETECTED})"
_BY_DATE = f"PARTITION BY {SITE_SERIES} ORDER BY {DATE}"

TOP_RISERS = f"""
WITH newest AS (
    SELECT {SITE_SERIES}, {DATE} AS latest_date, {VALUE} AS latest_value,
           lag({DATE}) OVER by_date AS previous_date, lag({VALUE}) OVER by_date AS previous_value
    FROM wastewater_samples WHERE {DATE} <= {AS_OF_DATE}
    WINDOW by_date AS ({_BY_DATE}) QUALIFY lead({DATE}) OVER by_date IS NULL),
rises AS (
    SELECT *, latest_value / previous_value AS ratio FROM newest
    WHERE previous_date > {AS_OF_DATE} - 42 AND isfinite(latest_value) AND previous_value > 0 AND ratio > 1)
SELECT pcr_pathogen_target, (row_number() OVER steepest_first)::INT AS position,
       site_name, county, pcr_gene_target, latest_date, latest_value, previous_value, ratio
FROM rises
WINDOW steepest_first AS (PARTITION BY pcr_pathogen_target ORDER BY ratio DESC, county, site_name, pcr_gene_target)
QUALIFY position <= 10"""

PATHOGEN_PANEL = f"""
SELECT {DATE}, site_name, county,
       avg({VALUE}) FILTER (pcr_pathogen_target = 'FLUAV') AS fluav,
       avg({VALUE}) FILTER (pcr_pathogen_target = 'FLUBV') AS flubv,
       avg({VALUE}) FILTER (pcr_pathogen_target = 'RSV') AS rsv,
       avg({VALUE}) FILTER (pcr_pathogen_target = 'sars-cov-2') AS sars_cov_2
FROM {_MEASURED} WHERE pcr_pathogen_target IN ('FLUAV', 'FLUBV', 'RSV', 'sars-cov-2') GROUP BY ALL"""

ROLLING_SITE_AVERAGE = f"""
SELECT {KEY}, {VALUE}, count(*) OVER four_weeks AS window_samples, avg({VALUE}) OVER four_weeks AS rolling_mean
FROM {_MEASURED} WINDOW four_weeks AS ({_BY_DATE} RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)"""

SITE_PERCENTILE_LEVEL = f"""
SELECT {SITE_SERIES}, len(amounts) AS samples, latest_date, amounts[1] AS latest_value,
       100 * len([amount FOR amount IN amounts IF amount < amounts[1]]) / (samples - 1) AS percentile
FROM (SELECT {SITE_SERIES}, max({DATE}) AS latest_date, list({VALUE} ORDER BY {DATE} DESC) AS amounts
      FROM {_MEASURED} WHERE {DATE} <= {AS_OF_DATE} GROUP BY ALL)
WHERE samples >= 10"""

COUNTY_WEEKLY_INDEX = f"""
WITH baselines AS (SELECT {SITE_SERIES}, median({VALUE}) AS baseline FROM {_DETECTED} GROUP BY ALL),
weeks AS (SELECT {SITE_SERIES}, {WEEK} AS week, avg({VALUE}) AS mean FROM {_MEASURED} GROUP BY ALL)
SELECT {SERIES}, week, count(*) AS series, median(mean / baseline) AS level_index
FROM weeks JOIN baselines USING ({SITE_SERIES}) GROUP BY ALL"""

RECENT_GROWTH_RATE = f"""
SELECT {SITE_SERIES}, count(*) AS samples, exp(7 * regr_slope(ln({VALUE}), {DATE} - DATE '1970-01-01')) AS weekly_factor
FROM {_DETECTED} WHERE {AS_OF_DATE} - {DATE} BETWEEN 0 AND 41 GROUP BY ALL HAVING samples >= 3"""

SURGE_ALERTS = f"""
SELECT {KEY}, {VALUE}, earlier[3] AS baseline,
       CASE WHEN baseline > 0 AND {VALUE} > 4 * baseline THEN 'surge'
            WHEN earlier[5] = 0 AND {VALUE} > 0 THEN 'new_detection' END AS alert
FROM (SELECT *, list_sort(list({VALUE}) OVER ({_BY_DATE} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS earlier
      FROM {_MEASURED})
WHERE len(earlier) = 5 AND alert IS NOT NULL"""

DETECTION_ROLLUP = f"""
SELECT ['county_month', 'county', 'month', 'all'][grouping(county, month) + 1] AS level,
       pcr_pathogen_target, county, month, count(*) AS samples, count(*) FILTER ({VALUE} > 0) AS detections,
       count(DISTINCT (site_name, county)) AS sites, detections / samples AS detection_rate
FROM (SELECT *, {MONTH} AS month FROM {_MEASURED}) GROUP BY pcr_pathogen_target, CUBE (county, month)"""

DAILY_INTERPOLATION = f"""
WITH spans AS (
    SELECT *, lead({DATE}) OVER by_date - {DATE} AS gap, lead({VALUE}) OVER by_date AS next_value
    FROM {_MEASURED} WINDOW by_date AS ({_BY_DATE}))
SELECT {SITE_SERIES}, {DATE} AS day, {VALUE} AS value, true AS observed FROM spans
UNION ALL
SELECT {SITE_SERIES}, {DATE} + step::INT, {VALUE} + (next_value - {VALUE}) * (step / gap), false
FROM (SELECT *, unnest(range(1, gap)) AS step FROM spans WHERE gap <= 14)"""

SEASON_PEAKS = f"""
WITH seasons AS (SELECT *, year({DATE} - INTERVAL 6 MONTH)::INT AS season FROM {_DETECTED}),
peaks AS (SELECT {SITE_SERIES}, season, count(*) AS samples, max({VALUE}) AS peak_value FROM seasons GROUP BY ALL)
SELECT {SITE_SERIES}, season, samples, peak_value, min({DATE}) FILTER ({VALUE} = peak_value) AS peak_date,
       min({DATE}) AS onset_date, max({DATE}) AS end_date
FROM peaks JOIN seasons USING ({SITE_SERIES}, season) WHERE samples >= 5 AND {VALUE} >= peak_value / 2 GROUP BY ALL"""

COUNTY_WAVE_LEADS = f"""
WITH levels AS MATERIALIZED ({COUNTY_WEEKLY_INDEX}),
course AS (SELECT pcr_pathogen_target, week, median(level_index) AS overall FROM levels GROUP BY ALL),
shifts AS (
    SELECT {SERIES}, ((course.week - levels.week) // 7)::INT AS lead_weeks, count(*) AS weeks,
           corr(ln(1 + level_index), ln(1 + overall)) AS correlation
    FROM levels JOIN course USING (pcr_pathogen_target) WHERE abs(course.week - levels.week) <= 56
    GROUP BY ALL HAVING weeks >= 26 AND min(level_index) < max(level_index) AND min(overall) < max(overall)),
best AS (SELECT * FROM shifts QUALIFY correlation >= max(correlation) OVER (PARTITION BY {SERIES}) - 1e-9)
SELECT * FROM best QUALIFY row_number() OVER (PARTITION BY {SERIES} ORDER BY abs(lead_weeks), lead_weeks) = 1"""
