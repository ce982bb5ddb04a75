"""Pure-Python, row-by-row reference implementation of the load rules, used to verify the Spark jobs."""

import csv
import datetime
import io
import math
import re
from zoneinfo import ZoneInfo

from samplewatch.schema import HEADERS, PUBLISHER_ZONE


def read_csv(body: str | None) -> list[tuple | None] | None:
    """Parse CSV text into seven-field tuples, with None for each record that has the wrong field count.

    Return None if the body is missing or the header is invalid.
    """
    reader = csv.reader(io.StringIO((body or "").removeprefix("\ufeff"), newline=""))
    header, *records = [row for row in reader if row] or [[]]
    if any(header.count(name) != 1 for name in HEADERS.values()):
        return None
    column_indices = [header.index(name) for name in HEADERS.values()]
    return [
        tuple(record[i] for i in column_indices) if len(record) == len(header) else None
        for record in records
    ]


def decode(record: tuple | None) -> tuple | None:
    """Return a record's key, concentration, UTC update timestamp and UTC offset, or None if it is invalid."""
    if record is None:
        return None
    date, *names, value, updated = (field or "" for field in record)
    date_match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", date, re.ASCII)
    timestamp_match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)\.(\d{1,9})", updated, re.ASCII
    )
    if not (date_match and timestamp_match and re.fullmatch(r"[-+.0-9a-zA-Z]+", value)):
        return None
    try:
        key = (datetime.date(*map(int, date_match.groups())), *names)
        naive_ts = datetime.datetime(
            *map(int, timestamp_match.groups()[:6]),
            int(timestamp_match[7].ljust(6, "0")[:6])
        )
        concentration = float(value)
    except ValueError:
        return None
    local_ts = naive_ts.replace(tzinfo=ZoneInfo(PUBLISHER_ZONE), fold=1)
    utc_ts = local_ts.astimezone(datetime.UTC)
    if utc_ts.astimezone(local_ts.tzinfo).replace(tzinfo=None) != naive_ts:
        return None
    return key, concentration, utc_ts, int(local_ts.utcoffset().total_seconds())


class InMemoryLoader:
    """Reference loader that stores the sample history in a dictionary."""

    def __init__(self, existing_rows: list[tuple] = ()):
        self._history = {row[:5]: row[5:] for row in existing_rows}

    def samples(self) -> list[tuple]:
        return sorted(key + values for key, values in self._history.items())

    def load(self, poll: int, records: list[tuple | None]) -> tuple:
        """Apply one load and return its status and rejected, total, inserted, skipped and rolled-back counts."""
        valid_records = list(filter(None, map(decode, records)))
        new_samples = {}
        for key, *values in valid_records:
            if key not in self._history:
                new_samples.setdefault(key, (*values, poll))
        rejected = len(records) - len(valid_records)
        skipped = len(valid_records) - len(new_samples)
        if any(math.isnan(values[0]) for values in new_samples.values()):
            return "failed", rejected, len(valid_records), 0, skipped, len(new_samples)
        self._history.update(new_samples)
        return "loaded", rejected, len(valid_records), len(new_samples), skipped, 0

    def load_csv(self, poll: int, body: str | None) -> tuple:
        records = read_csv(body)
        if records is None:
            return "no_body" if body is None else "bad_header", 0, 0, 0, 0, 0
        return self.load(poll, records)
