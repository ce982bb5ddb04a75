"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = """
    row value key count spans blob document content group node size lot pattern verdict rejected salt key_hash
    signature host blocks classes first offset data hash findings kept fingerprint outcome a.b
""".split() + ["with space"]


def prose(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    duplicate_row = (7, prose(7, 120), "xx", "b", None)
    return [
        (1, None, "xx", "a", 0),
        (2, "", "xx", "a", 0),
        (3, " \t\n", None, None, 3),
        (4, prose(4, 200_000), "xx", "b", 5),
        (5, "Ünï \U0001f600 ÇODE\x00 İ\xa0x", "xx", None, 15),
        (None, prose(6, 90), "xx", "a", 1),
        duplicate_row,
        duplicate_row,
        (8, prose(8, 100), "xx", "a", 1),
        (8, prose(9, 100), None, "b", 1),
        (None, None, None, None, None),
    ]


def make_edge_case_texts() -> list[tuple]:
    """Return ``(doc_id, text)`` for each edge case row."""
    return [row[:2] for row in make_edge_case_rows()]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), schema
    ).cache()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    unhashable_column = F.create_map(F.lit(1), F.lit(2)).alias("map")
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        unhashable_column,
    )


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def read_input_rows(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> list[tuple]:
    return list(
        map(
            tuple,
            spark.read.parquet(f"{data_dir}/{table_name}.parquet")
            .select(*columns)
            .collect(),
        )
    )
