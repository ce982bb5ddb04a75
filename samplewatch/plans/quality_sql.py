"""DuckDB SQL equivalents of the ``quality`` plans."""

import string

from samplewatch import schema
from samplewatch.plans.shared_sql import (
    AS_OF_DATE,
    IS_DETECTED,
    KEY,
    MONTH,
    POLL_DATE,
    SITE_SERIES,
)
from samplewatch.schema import DATE, VALUE

LATE_SAMPLES = f"""
WITH timely AS (SELECT * FROM wastewater_samples WHERE {DATE} <= {POLL_DATE})
SELECT this.{DATE}, {SITE_SERIES}, this.poll_timestamp, max(other.{DATE}) AS newest_known_date,
       (newest_known_date - this.{DATE})::INT AS days_behind
FROM timely AS this JOIN timely AS other USING ({SITE_SERIES})
WHERE other.poll_timestamp < this.poll_timestamp AND other.{DATE} > this.{DATE}
GROUP BY this.{DATE}, {SITE_SERIES}, this.poll_timestamp"""

REPORTING_DELAYS = f"""
SELECT county, month, len(delays) AS samples, delays[(samples + 1) // 2] AS median_days,
       delays[(9 * samples + 9) // 10] AS p90_days, delays[samples] AS max_days
FROM (SELECT county, {MONTH} AS month, list_sort(list(({POLL_DATE} - {DATE})::INT)) AS delays
      FROM wastewater_samples WHERE {DATE} <= {POLL_DATE} GROUP BY ALL)"""

SILENT_SITES = f"""
SELECT *, ({AS_OF_DATE} - last_date)::INT AS silent_days
FROM (SELECT site_name, county, count(DISTINCT {DATE}) AS sampling_days, min({DATE}) AS first_date,
             max({DATE}) AS last_date
      FROM wastewater_samples WHERE {DATE} <= {AS_OF_DATE} GROUP BY ALL)
WHERE sampling_days >= 3 AND last_date < {AS_OF_DATE} - 21"""

NAME_VARIANTS = f"""
WITH spellings AS (
    SELECT field, spelling, count(*) AS samples,
           translate(trim(spelling, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS folded
    FROM (UNPIVOT wastewater_samples ON {SITE_SERIES} INTO NAME field VALUE spelling) GROUP BY field, spelling)
SELECT field, spelling, samples,
       first_value(spelling) OVER (PARTITION BY field, folded ORDER BY samples DESC, spelling) AS usual_spelling
FROM spellings QUALIFY count(*) OVER (PARTITION BY field, folded) > 1"""

IMPLAUSIBLE_SAMPLES = f"""
SELECT * FROM (
    SELECT {KEY},
           unnest([CASE WHEN isinf({VALUE}) THEN 'infinite' WHEN {VALUE} < 0 THEN 'negative' END,
                   CASE WHEN {DATE} > {POLL_DATE} THEN 'future_date' END,
                   CASE WHEN list_contains([trim(name, ' ') FOR name IN [{SITE_SERIES}]], '') THEN 'empty_name' END
           ]) AS problem,
           {VALUE}
    FROM wastewater_samples)
WHERE problem IS NOT NULL"""

GENE_TARGET_AGREEMENT = f"""
WITH positive AS (SELECT *, {VALUE} AS amount FROM wastewater_samples WHERE {IS_DETECTED})
SELECT site_name, county, pcr_pathogen_target, a.pcr_gene_target AS gene_a, b.pcr_gene_target AS gene_b,
       count(*) AS dates, geomean(b.amount / a.amount) AS ratio,
       CASE WHEN count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1
            THEN corr(ln(a.amount), ln(b.amount)) END AS correlation
FROM positive AS a JOIN positive AS b USING ({DATE}, site_name, county, pcr_pathogen_target)
WHERE gene_a < gene_b GROUP BY ALL HAVING dates >= 5"""

RENAMED_SITE_GROUPS = f"""
WITH RECURSIVE
positive AS (SELECT * FROM wastewater_samples WHERE {IS_DETECTED}),
links AS (
    SELECT county, a.site_name, b.site_name AS other
    FROM positive AS a JOIN positive AS b USING (county, {DATE}, pcr_pathogen_target, pcr_gene_target, {VALUE})
    WHERE a.site_name <> b.site_name GROUP BY ALL HAVING count(*) >= 3),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.county, reach.site_name, links.other
    FROM reach JOIN links ON links.county = reach.county AND links.site_name = reach.other)
SELECT county, site_name, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL"""

_CANONICAL_NAMES = ", ".join(
    f"coalesce((SELECT usual_spelling FROM variants WHERE field = '{name}' AND spelling = {name}), {name}) AS {name}"
    for name in schema.SITE_SERIES
)

# Shadow ``wastewater_samples`` so that renamed sites are grouped after name normalization.
CURATED_HISTORY = f"""
WITH variants AS MATERIALIZED ({NAME_VARIANTS}),
respelled AS MATERIALIZED (
    SELECT * REPLACE ({_CANONICAL_NAMES})
    FROM (SELECT * FROM wastewater_samples ANTI JOIN ({IMPLAUSIBLE_SAMPLES}) USING ({KEY}))),
renamed AS (
    WITH wastewater_samples AS (SELECT DISTINCT {KEY}, {VALUE} FROM respelled) SELECT * FROM ({RENAMED_SITE_GROUPS}))
SELECT {KEY}, {VALUE}, poll_timestamp, count(*) OVER (PARTITION BY {KEY}) AS source_rows
FROM (SELECT respelled.* REPLACE (coalesce(group_name, site_name) AS site_name)
      FROM respelled LEFT JOIN renamed USING (county, site_name))
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY poll_timestamp, {VALUE}) = 1"""
