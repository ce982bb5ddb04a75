"""Compare a Spark result with DuckDB's."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "wastewater_samples",
    "feed_records",
    "csv_downloads",
    "watchlists",
    "sample_lookups",
)

# Sums, logarithms and fitted values are compared with a tolerance because floating-point rounding
# depends on evaluation order. All other columns must match exactly.
COMPUTED_COLUMNS = {
    "actual_log",
    "correlation",
    "excess_ratio",
    "expected_value",
    "fluav",
    "flubv",
    "level_index",
    "mean_value",
    "naive_log",
    "ratio",
    "rolling_mean",
    "rsv",
    "sars_cov_2",
    "site_factor",
    "weekly_factor",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = f"{data_dir}/{table}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that the Spark and DuckDB results have the same column names, types and rows, ignoring row order."""
    actual = _normalize_table(result_df.toArrow())
    expected = _normalize_table(run_sql(sql, data_dir))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    assert (
        expected.num_rows or may_be_empty
    ), "With no rows, the comparison shows nothing."
    for name in actual.column_names:
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            if actual_value != expected_value and not _are_close(
                name, actual_value, expected_value
            ):
                raise AssertionError(
                    f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
                )


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_columns = sorted(table.column_names, key=COMPUTED_COLUMNS.__contains__)
    return pa.table(columns, names=table.column_names).sort_by(
        [(name, "ascending") for name in sort_columns]
    )


def _are_close(column: str, actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return False
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or (
        column in COMPUTED_COLUMNS
        and math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    )
