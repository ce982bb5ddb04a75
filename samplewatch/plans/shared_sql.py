"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL is written for clarity rather than scalability. The tests use it as the reference
implementation for the Spark queries.
"""

from samplewatch import schema
from samplewatch.schema import DATE, HEADERS, PUBLISHER_ZONE, VALUE

KEY = ", ".join(schema.KEY)
SERIES = ", ".join(schema.SERIES)
SITE_SERIES = ", ".join(schema.SITE_SERIES)
FIELDS = ", ".join(schema.FIELDS)
SAMPLE_COLUMNS = ", ".join(schema.SAMPLE_COLUMNS)
REPORT_VALUES = "latest_value, latest_date, difference, previous_date"

RECENCY_ORDER = f"{DATE} DESC, site_name, pcr_gene_target"
IS_MEASURED = f"isfinite({VALUE}) AND {VALUE} >= 0"
IS_DETECTED = f"isfinite({VALUE}) AND {VALUE} > 0"
POLL_DATE = "make_timestamp(poll_timestamp * 1000000)::DATE"
AS_OF_DATE = f"(SELECT max({POLL_DATE}) FROM wastewater_samples)"
WEEK = f"date_trunc('week', {DATE})::DATE"
MONTH = f"date_trunc('month', {DATE})::DATE"

WATCHED_PAIRS = """(
    SELECT ordinal::INT AS ordinal, ['Pierce', 'King'][ordinal // 4 + 1] AS county,
           ['FLUAV', 'FLUBV', 'RSV', 'sars-cov-2'][ordinal % 4 + 1] AS pcr_pathogen_target
    FROM range(8) AS pairs(ordinal))"""

SUBSCRIBED_PAIRS = """(
    SELECT watchlist_id, ordinal::INT AS ordinal, counties[ordinal // len(pathogens) + 1] AS county,
           pathogens[ordinal % len(pathogens) + 1] AS pcr_pathogen_target
    FROM (SELECT *, unnest(range(len(counties) * len(pathogens))) AS ordinal FROM watchlists))"""

_DATE = r"\d{4}-\d\d?-\d\d?"
_TIME = r"([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.\d{1,9}"


def difference(latest: str, previous: str) -> str:
    return f"nullif({latest} - {previous}, 'NaN'::DOUBLE)"


def decode_sql(records: str) -> str:
    """Build a subquery that casts the fields and adds ``wall_clock``, ``clock_status`` and ``reject_reason``."""
    coalesced_cols = ", ".join(
        f"coalesce({name}, '') AS {name}" for name in schema.SITE_SERIES
    )
    return rf"""(
    SELECT * REPLACE (CASE WHEN in_winter THEN winter WHEN in_summer THEN summer END AS date_updated),
           CASE WHEN in_winter THEN -28800 WHEN in_summer THEN -25200 END AS date_updated_offset_s,
           CASE WHEN wall_clock IS NULL THEN 'malformed' WHEN in_winter AND in_summer THEN 'repeated'
                WHEN in_winter OR in_summer THEN 'single' ELSE 'skipped' END AS clock_status,
           CASE WHEN {DATE} IS NULL THEN 'bad_date' WHEN {VALUE} IS NULL THEN 'bad_concentration'
                WHEN clock_status = 'malformed' THEN 'bad_update_time'
                WHEN clock_status = 'skipped' THEN 'skipped_local_time' END AS reject_reason
    FROM (
        SELECT * REPLACE (
                   CASE WHEN regexp_full_match({DATE}, '{_DATE}') AND {DATE} >= '0001'
                        THEN TRY_CAST({DATE} AS DATE) END AS {DATE},
                   CASE WHEN regexp_full_match({VALUE}, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)')
                        THEN TRY_CAST({VALUE} AS DOUBLE) END AS {VALUE},
                   {coalesced_cols}),
               CASE WHEN regexp_full_match(date_updated, '{_DATE} {_TIME}') AND date_updated >= '0001'
                    THEN TRY_CAST(date_updated AS TIMESTAMP) END AS wall_clock,
               timezone('UTC', wall_clock + INTERVAL 8 HOUR) AS winter,
               timezone('UTC', wall_clock + INTERVAL 7 HOUR) AS summer,
               timezone('{PUBLISHER_ZONE}', winter) = wall_clock AS in_winter,
               timezone('{PUBLISHER_ZONE}', summer) = wall_clock AS in_summer
        FROM {records}))"""


DECODED_FEED = decode_sql("feed_records")
VALID_FEED = f"(SELECT * FROM {DECODED_FEED} WHERE reject_reason IS NULL)"
LISTINGS = f"""(
    SELECT {SAMPLE_COLUMNS} FROM {VALID_FEED} WHERE NOT isnan({VALUE})
    QUALIFY row_number() OVER (PARTITION BY poll_timestamp, {KEY} ORDER BY record_id) = 1)"""

_CSV_FIELD = r"""(?:"(?:[^"]|"")*"?)?[^,\r\n]*"""
_CSV_RECORD = f"{_CSV_FIELD}(?:,{_CSV_FIELD})*"
_QUOTED_FIELD = r"""(?s)^"((?:[^"]|"")*)"?(.*)"""
REQUIRED_HEADERS = str(list(HEADERS.values()))

# Parse each download into records (lists of fields), then extract and validate its header.
CSV_FILES = f"""(
    SELECT *,
           [line FOR line IN regexp_extract_all(regexp_replace(body, '^' || chr(65279), ''), '{_CSV_RECORD}')
            IF line <> ''] AS lines,
           [[CASE WHEN cell LIKE '"%' THEN replace(regexp_extract(cell, '{_QUOTED_FIELD}', 1), '""', '"')
                                           || regexp_extract(cell, '{_QUOTED_FIELD}', 2) ELSE cell END
             FOR cell IN regexp_extract_all(',' || line, ',({_CSV_FIELD})', 1)]
            FOR line IN lines] AS records,
           coalesce(records[1], []) AS header,
           list_sort([name FOR name IN header IF name IN {REQUIRED_HEADERS}]) = list_sort({REQUIRED_HEADERS}) AS usable
    FROM csv_downloads)"""

_BOUND_FIELDS = ", ".join(
    f"CASE WHEN well_formed THEN cells[list_position(header, '{header}')] END AS {name}"
    for name, header in HEADERS.items()
)
CSV_RECORDS = f"""(
    SELECT download_id, poll_timestamp, record_no, len(cells) = len(header) AS well_formed, line, {_BOUND_FIELDS}
    FROM (SELECT download_id, poll_timestamp, header, unnest(lines) AS line, unnest(records) AS cells,
                 unnest(range(len(records))) AS record_no
          FROM {CSV_FILES} WHERE usable)
    WHERE record_no > 0)"""


def loaded(valid_records: str) -> str:
    """Build a WITH clause that applies loads sequentially. The records must have ``load_no`` and ``position``.

    ``firsts`` holds the first record per load for each key not in the initial table, ``failed`` the
    failed loads, ``added`` the inserted records and ``history`` the final table.
    """
    return f"""
WITH RECURSIVE
valid AS MATERIALIZED ({valid_records}),
firsts AS MATERIALIZED (
    SELECT * FROM valid ANTI JOIN wastewater_samples USING ({KEY})
    QUALIFY position = min(position) OVER (PARTITION BY load_no, {KEY})),
suspects AS MATERIALIZED (
    SELECT load_no, list(rescuers) AS rescuers, row_number() OVER (ORDER BY load_no) AS turn
    FROM (SELECT load_no, coalesce(list(load_no) FILTER (NOT isnan({VALUE})) OVER earlier, []) AS rescuers
          FROM firsts WINDOW earlier AS (PARTITION BY {KEY} ORDER BY load_no) QUALIFY isnan({VALUE}))
    GROUP BY load_no),
verdicts AS (
    SELECT 0::BIGINT AS turn, []::BIGINT[] AS failures
    UNION ALL
    SELECT suspects.turn,
           CASE WHEN list_bool_or([list_has_all(failures, loads) FOR loads IN rescuers])
                THEN list_append(failures, load_no) ELSE failures END
    FROM verdicts JOIN suspects ON suspects.turn = verdicts.turn + 1),
failed AS (SELECT DISTINCT unnest(failures) AS load_no FROM verdicts),
added AS MATERIALIZED (
    SELECT * FROM firsts ANTI JOIN failed USING (load_no)
    QUALIFY load_no = min(load_no) OVER (PARTITION BY {KEY})),
history AS (SELECT {SAMPLE_COLUMNS} FROM wastewater_samples UNION ALL SELECT {SAMPLE_COLUMNS} FROM added)"""


NUMBERED_DOWNLOADS = """(
    SELECT download_id, row_number() OVER (ORDER BY poll_timestamp, download_id) AS load_no FROM csv_downloads)"""
WITH_SNAPSHOTS_LOADED = loaded(
    f"SELECT *, poll_timestamp AS load_no, record_id AS position FROM {VALID_FEED}"
)
WITH_DOWNLOADS_LOADED = loaded(
    f"""SELECT *, record_no AS position FROM {decode_sql(CSV_RECORDS)} JOIN {NUMBERED_DOWNLOADS} USING (download_id)
    WHERE reject_reason IS NULL"""
)


def rank_sql(samples: str, series_cols: str = SERIES) -> str:
    """Build a subquery that adds each sample's recency rank within its series (``row_num``) and report columns."""
    return f"""(
    SELECT *, row_number() OVER newest_first AS row_num, {VALUE} AS latest_value, {DATE} AS latest_date,
           {difference(VALUE, f"lead({VALUE}) OVER newest_first")} AS difference,
           lead({DATE}) OVER newest_first AS previous_date
    FROM {samples} WINDOW newest_first AS (PARTITION BY {series_cols} ORDER BY {RECENCY_ORDER}))"""


def latest_change_sql(samples: str, series_cols: str = SERIES) -> str:
    return f"(SELECT {series_cols}, {REPORT_VALUES} FROM {rank_sql(samples, series_cols)} WHERE row_num = 1)"


def report(pairs: str, samples: str, series_cols: str = SERIES) -> str:
    return f"""(
    SELECT pairs.*, CASE WHEN latest_date IS NULL THEN 'no_data' ELSE 'ok' END AS status, {REPORT_VALUES}
    FROM {pairs} AS pairs LEFT JOIN {latest_change_sql(samples, series_cols)} USING ({series_cols}))"""


_DIGITS = r"regexp_replace(latest_value::VARCHAR, '^-|\.|e.*', '', 'g')"
_EXPONENT = "split_part(latest_value::VARCHAR, 'e', 2)::INT"
_SIGN = "if(latest_value < 0, '-', '')"
DIGEST_LINE = rf"""
    '**' || coalesce(county, '') || ' County - ' || coalesce(pcr_pathogen_target, '') || '**: ' || coalesce(
        CASE WHEN latest_value::VARCHAR LIKE '%e+%' THEN {_SIGN} || rpad({_DIGITS}, {_EXPONENT} + 1, '0')
             WHEN latest_value::VARCHAR LIKE '%e-%' THEN {_SIGN} || '0.' || repeat('0', -{_EXPONENT} - 1) || {_DIGITS}
             ELSE regexp_replace(latest_value::VARCHAR, '\.0$', '') END
        || ' (' || coalesce('Some(' || regexp_replace(difference::VARCHAR, 'e\+?(-?)0*', 'e\1') || ')', 'None')
        || ') on ' || latest_date,
        'No data available.')"""
