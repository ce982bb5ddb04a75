"""Generate small synthetic input tables that cover many edge cases."""

import csv
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from samplewatch import schema
from tests.builders import (
    make_arrow_table,
    make_csv_body,
    day,
    fields,
    to_poll_timestamp,
    sample,
)

# The last two sort one way by code point and the other way in UTF-16.
SITES = (
    "Alpha",
    "alpha ",
    "",
    " ",
    'Beta, "North"',
    "two\nlines",
    "bare\rreturn",
    "back\\",
    "\uff21",
    "\U0001f600",
)
COUNTIES = ("King", "Pierce", "king", "")
ASSAYS = (("sars-cov-2", "N1"), ("sars-cov-2", "N2"), ("RSV", "N"), ("FLUAV", ""))
EDGE_CASE_VALUES = (
    0.0,
    0.0,
    0.0,
    -1.0,
    math.inf,
    -math.inf,
    3e-7,
    2.5e17,
    2e23,
    1000.0,
    1000.0,
)

NUMBER_TEXTS = ("5", "5.", "+5.0e0", "7", ".5", "0", "-0", "inf", "-INFINITY", "1e-7")
BAD_NUMBER_TEXTS = (
    None,
    "",
    "5\n",
    " 5",
    "1d",
    "0x1p4",
    "1,000",
    "1_0",
    "\uff11",
    "1e",
    "ND",
)
UPDATE_TEXTS = (
    "2024-11-03 01:30:00.5",
    "2024-11-3 1:30:0.500000000",
    "2024-10-01 08:00:00.123456789",
)
BAD_UPDATE_TEXTS = (
    None,
    "2024-03-10 02:30:00.0",
    "2024-10-01 08:00:00",
    "2024-10-01 24:00:00.0",
)
BAD_DATE_TEXTS = (None, "2024-02-30", "2024", "09/17/2024", "2024-09-17 ")

LAST_DAY = 640


def write_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    samples = _generate_samples(rng)
    # Use a small key pool for the feeds so that duplicates, revisions and NaN values share keys.
    stored_keys = [row[:5] for row in rng.sample(samples, 10)]
    keys = stored_keys + [
        (day(LAST_DAY + rng.randrange(-9, 9)), *row[1:5])
        for row in rng.sample(samples, 30)
    ]
    tables = {
        "wastewater_samples": (samples, schema.SAMPLES),
        "feed_records": (_generate_feed_records(rng, keys), schema.FEED_RECORDS),
        "csv_downloads": (_generate_downloads(rng, keys), schema.DOWNLOADS),
        "watchlists": (_generate_watchlists(rng), schema.WATCHLISTS),
        "sample_lookups": (_generate_lookups(rng, keys), schema.LOOKUPS),
    }
    for name, (rows, table_schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(rows, table_schema), output_dir / f"{name}.parquet"
        )


def _generate_samples(rng: random.Random) -> list[tuple]:
    rows = []
    for site in SITES:
        for county in rng.sample(COUNTIES, 2):
            last_day = rng.choice((LAST_DAY, LAST_DAY, LAST_DAY, 300))
            intervals = [
                rng.choice((1, 3, 7, 7, 14, 15, 21, 22, 28))
                for _ in range(rng.choice((1, 6, 45)))
            ]
            for pathogen, gene in rng.sample(ASSAYS, 3):
                for day_offset in (
                    last_day - sum(intervals[:count]) for count in range(len(intervals))
                ):
                    typical_value = (
                        0.0
                        if pathogen == "FLUAV"
                        else round(rng.lognormvariate(8, 1), 2)
                    )
                    value = (
                        rng.choice(EDGE_CASE_VALUES)
                        if rng.random() < 0.25
                        else typical_value
                    )
                    poll = to_poll_timestamp(
                        day(min(LAST_DAY, day_offset + rng.choice((0, 2, 9, 40))))
                    )
                    rows.append(
                        sample(day_offset, value, site, county, pathogen, gene, poll)
                    )
    renamed_rows = [(row[0], "Renamed", *row[2:]) for row in rows if row[1] == "Alpha"]
    return [
        *rows,
        *renamed_rows,
        sample(7000, 9.0, poll=to_poll_timestamp(day(LAST_DAY))),
    ]


def _generate_fields(rng: random.Random, keys: list[tuple]) -> tuple:
    def choose_mostly_valid(valid_values: tuple, invalid_values: tuple) -> str | None:
        return rng.choice(invalid_values if rng.random() < 0.08 else valid_values)

    date, *names = rng.choice(keys)
    value_text = (
        rng.choice(("NaN", "-nan"))
        if rng.random() < 0.04
        else choose_mostly_valid(NUMBER_TEXTS, BAD_NUMBER_TEXTS)
    )
    return (
        choose_mostly_valid(
            (date.isoformat(), f"{date.year}-{date.month}-{date.day}"), BAD_DATE_TEXTS
        ),
        *(name or rng.choice((None, "")) for name in names),
        value_text,
        choose_mostly_valid(UPDATE_TEXTS, BAD_UPDATE_TEXTS),
    )


def _generate_feed_records(rng: random.Random, keys: list[tuple]) -> list[tuple]:
    """Generate feed snapshots, including some older than the latest stored poll and one with no valid records."""
    polls = [to_poll_timestamp(day(LAST_DAY + 7 * week)) for week in range(-2, 8)]
    records = [
        (poll, *_generate_fields(rng, keys)) for poll in polls for _ in range(30)
    ]
    records += [(polls[4] + 1, *[None] * 7), (polls[-1], *fields(LAST_DAY + 30, "3"))]
    return [
        (record_id, *record)
        for record_id, record in zip(
            rng.sample(range(-(2**61), 2**61), len(records)), records
        )
    ]


def _generate_downloads(rng: random.Random, keys: list[tuple]) -> list[tuple]:
    columns = [*schema.HEADERS.values(), "Note"]
    bodies = [
        None,
        "",
        "\ufeff",
        "\r\n\n",
        "<html>\n</html>",
        make_csv_body([]),
        make_csv_body([], [*columns, "County"]),
    ]
    for _ in range(30):
        column_order = rng.sample(range(len(columns)), len(columns))
        records = [
            [
                (*_generate_fields(rng, keys), 'a "note",\r\n')[index]
                for index in column_order
            ]
            for _ in range(8)
        ]
        records.insert(
            rng.randrange(8),
            rng.choice(([], ["short"], [*records[0], "long"], columns)),
        )
        quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        line_end = rng.choice(("\n", "\r\n", "\r"))
        body = make_csv_body(
            records,
            [columns[index] for index in column_order],
            quoting=quoting,
            lineterminator=line_end,
        )
        bodies += [
            rng.choice(("", "\ufeff", "\n")) + body[: rng.choice((None, -3, -40))]
        ] * rng.choice((1, 2))
    return [
        (
            download_id,
            f"https://lab.example/{len(body or '') % 3}",
            to_poll_timestamp(day(LAST_DAY + index // 3)),
            None,
            length,
            body,
        )
        for index, (download_id, body) in enumerate(
            zip(rng.sample(range(-50, 50), len(bodies)), bodies)
        )
        for length in [rng.choice((None, 0, 900, 5000))]
    ]


def _generate_watchlists(rng: random.Random) -> list[tuple]:
    def generate_entries(*choices: str | None) -> list[str | None] | None:
        return None if rng.random() < 0.1 else rng.choices(choices, k=rng.randrange(5))

    return [
        (
            watchlist_id,
            generate_entries(*COUNTIES, None, "Nowhere"),
            generate_entries("RSV", "sars-cov-2", "FLUAV", "rsv", None),
            rng.choice((None, None, "", "Grüße ~ 100% *\n\U0001f600")),
            rng.choice((None, "", "https://chat.example/hook")),
        )
        for watchlist_id in range(40)
    ]


def _generate_lookups(rng: random.Random, keys: list[tuple]) -> list[tuple]:
    requests = [
        (n, *(part if rng.random() < 0.95 else None for part in rng.choice(keys)))
        for n in range(60)
    ]
    return requests + requests[:5]
