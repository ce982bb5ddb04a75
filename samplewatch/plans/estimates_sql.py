"""DuckDB SQL equivalents of the ``estimates`` plans that have exact results."""

from samplewatch.plans.shared_sql import (
    AS_OF_DATE,
    IS_DETECTED,
    SERIES,
    SITE_SERIES,
    WEEK,
)
from samplewatch.schema import DATE, VALUE

_SWEEPS = ",".join(
    f"""
sites_{n} AS MATERIALIZED (
    SELECT {SITE_SERIES}, count(*) AS samples, avg(y - b) AS a FROM logs JOIN weeks_{n - 1} USING ({SERIES}, week)
    GROUP BY ALL),
weeks_{n} AS (SELECT {SERIES}, week, avg(y - a) AS b FROM logs JOIN sites_{n} USING ({SITE_SERIES}) GROUP BY ALL)"""
    for n in range(1, 11)
)

SITE_CALIBRATION = f"""
WITH logs AS MATERIALIZED (
    SELECT {SITE_SERIES}, {WEEK} AS week, log10({VALUE}) AS y FROM wastewater_samples WHERE {IS_DETECTED}),
weeks_0 AS (SELECT DISTINCT {SERIES}, week, 0 AS b FROM logs),
{_SWEEPS}
SELECT {SITE_SERIES}, samples, pow(10, a) AS site_factor FROM sites_10"""

SEASONAL_BASELINE = f"""
WITH waves AS (
    SELECT *, log10({VALUE}) AS y, 2 * pi() * ({DATE} - DATE '1970-01-01') / 365.25 AS x,
           {DATE} = max({DATE}) OVER (PARTITION BY {SITE_SERIES}) AS is_latest
    FROM wastewater_samples WHERE {IS_DETECTED} AND {DATE} <= {AS_OF_DATE}),
fits AS (
    SELECT {SITE_SERIES}, count(*) AS training_samples,
           (regr_slope(y, sin(x)) - regr_slope(y, cos(x)) * regr_slope(cos(x), sin(x)))
               / (1 - regr_r2(sin(x), cos(x))) AS b,
           regr_slope(y, cos(x)) - b * regr_slope(sin(x), cos(x)) AS c,
           avg(y) - b * avg(sin(x)) - c * avg(cos(x)) AS a
    FROM waves WHERE NOT is_latest GROUP BY {SITE_SERIES}
    HAVING training_samples >= 20 AND count(DISTINCT month({DATE})) >= 8)
SELECT {SITE_SERIES}, training_samples, {DATE} AS latest_date, {VALUE} AS latest_value,
       pow(10, a + b * sin(x) + c * cos(x)) AS expected_value, latest_value / expected_value AS excess_ratio
FROM fits JOIN waves USING ({SITE_SERIES}) WHERE is_latest"""

# Yearly profiles used as input to nearest-neighbour search and clustering.
YEARLY_PROFILES = f"""
SELECT site_name, county, pcr_gene_target, [level - list_avg(levels) FOR level IN levels] AS vector
FROM (SELECT site_name, county, pcr_gene_target, list(level ORDER BY month) AS levels
      FROM (SELECT site_name, county, pcr_gene_target, month({DATE}) AS month, median(log10({VALUE})) AS level
            FROM wastewater_samples WHERE {IS_DETECTED} AND pcr_pathogen_target = 'sars-cov-2' GROUP BY ALL)
      GROUP BY ALL)
WHERE len(levels) = 12"""
