"""Column names, keys and table schemas shared by every job."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = "sample_collection_date"
SITE_NAME = "site_name"
COUNTY = "county"
PATHOGEN = "pcr_pathogen_target"
GENE = "pcr_gene_target"
VALUE = "normalized_pathogen_concentration"
UPDATED = "date_updated"
OFFSET = "date_updated_offset_s"
POLL = "poll_timestamp"
LOAD_ID = "load_id"
RECORD_ID = "record_id"
BATCH_ID = "batch_id"
REASON = "reject_reason"
# Raw text of a CSV record with the wrong number of fields; null otherwise.
BROKEN_RECORD = "broken_record"

# Site names are not unique across counties.
SITE = (SITE_NAME, COUNTY)
# The grain of the report. This key can be arbitrarily skewed.
SERIES = (COUNTY, PATHOGEN)
# One assay at one site. It has at most one stored sample per day, so the date range bounds its size.
SITE_SERIES = (SITE_NAME, COUNTY, PATHOGEN, GENE)
# Primary key of a sample.
KEY = (DATE, *SITE_SERIES)
# Identifies a load and defines the order in which loads are applied.
LOAD = (POLL, LOAD_ID)

# The publisher's CSV header name for each field, in the publisher's column order.
HEADERS = {
    DATE: "Sample Collection Date",
    SITE_NAME: "Site Name",
    COUNTY: "County",
    PATHOGEN: "PCR Pathogen Target",
    GENE: "PCR Gene Target",
    VALUE: "Normalized Pathogen Concentration (gene copies/person/day)",
    UPDATED: "Date/Time Updated",
}
FIELDS = tuple(HEADERS)
SAMPLE_COLUMNS = (*FIELDS, OFFSET, POLL)

# Time zone of the publisher's local timestamps.
PUBLISHER_ZONE = "America/Los_Angeles"


def struct_type(column_types: dict[str, DataType]) -> StructType:
    """Build a schema from column names and their types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_TEXT_FIELDS = dict.fromkeys(FIELDS, StringType())
_KEY_TYPES = {DATE: DateType(), **dict.fromkeys(SITE_SERIES, StringType())}
_LOAD_TYPES = dict.fromkeys(LOAD, LongType())
_SAMPLE_TYPES = {
    **_KEY_TYPES,
    VALUE: DoubleType(),
    UPDATED: TimestampType(),
    OFFSET: IntegerType(),
    POLL: LongType(),
}

SAMPLES = struct_type(_SAMPLE_TYPES)
CORRECTED_SAMPLES = struct_type({**_SAMPLE_TYPES, "revisions": LongType()})
CURATED_SAMPLES = struct_type(
    {**_KEY_TYPES, VALUE: DoubleType(), POLL: LongType(), "source_rows": LongType()}
)
QUARANTINED_SAMPLES = struct_type(
    {**_SAMPLE_TYPES, "problems": ArrayType(StringType())}
)
RANKED_SAMPLES = struct_type({**_SAMPLE_TYPES, "row_num": IntegerType()})
FEED_RECORDS = struct_type({RECORD_ID: LongType(), POLL: LongType(), **_TEXT_FIELDS})
LOOKUPS = struct_type({"lookup_id": LongType(), **_KEY_TYPES})
DOWNLOADS = struct_type(
    {
        "download_id": LongType(),
        "source_url": StringType(),
        POLL: LongType(),
        "content_type": StringType(),
        "content_length": LongType(),
        "body": StringType(),
    }
)
WATCHLISTS = struct_type(
    {
        "watchlist_id": LongType(),
        "counties": ArrayType(StringType()),
        "pathogens": ArrayType(StringType()),
        "greeting": StringType(),
        "webhook_url": StringType(),
    }
)

LOAD_COUNTERS = ("rejected", "total", "inserted", "skipped", "rolled_back", "errors")
LOAD_LOG = struct_type(
    {
        **_LOAD_TYPES,
        "source_url": StringType(),
        "status": StringType(),
        **dict.fromkeys(LOAD_COUNTERS, LongType()),
    }
)
REJECTS = struct_type(
    {
        **_LOAD_TYPES,
        RECORD_ID: LongType(),
        **_TEXT_FIELDS,
        BROKEN_RECORD: StringType(),
        REASON: StringType(),
    }
)
OUTBOX = struct_type(
    {
        "run_id": LongType(),
        "history_version": LongType(),
        "report_key": StringType(),
        "watchlist_id": LongType(),
        "webhook_url": StringType(),
        "inserted": LongType(),
        "history_rows": LongType(),
        "warnings": IntegerType(),
        "message": StringType(),
        "form_body": StringType(),
    }
)
