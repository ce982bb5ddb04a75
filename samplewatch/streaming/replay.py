"""Replay archived data as a stream by writing a table to a landing directory in batches."""

import uuid
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplewatch.schema import POLL
from samplewatch.sources import files

NUM_REPLAY_BATCHES = 2


def split_by_poll_time(
    df: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal-width poll time ranges, oldest first."""
    min_poll, max_poll = df.agg(F.min(POLL), F.max(POLL)).first()
    if min_poll is None:
        return [df]
    bounds = [
        min_poll + (max_poll + 1 - min_poll) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.where(F.col(POLL).between(start, end - 1)) for start, end in pairwise(bounds)
    ]


def replay_as_stream(df: DataFrame, landing_dir: str) -> Iterator[DataFrame]:
    """Write ``df`` as Parquet in batches, yielding a new stream over ``landing_dir`` after each one."""
    for batch_df in split_by_poll_time(df):
        batch_df.write.mode("append").parquet(landing_dir)
        yield df.sparkSession.readStream.schema(df.schema).parquet(landing_dir)


def land_downloads(downloads_df: DataFrame, landing_dir: str) -> None:
    """Write each download's body to its own file, byte for byte. Failed downloads are skipped.

    Spark's text writer would append a newline, altering a file truncated inside a quoted field.
    """
    files.make_folder(downloads_df.sparkSession, landing_dir)
    landing_uri = files.to_uri(downloads_df.sparkSession, landing_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, output_dir = fs.FileSystem.from_uri(landing_uri)
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                # Write to a hidden temp file, then rename it, so readers never see a partial file.
                temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as output:
                    output.write(body.as_buffer())
                filesystem.move(temp_path, f"{output_dir}/{name}")
            yield batch.select(["name"])

    files_df = downloads_df.where(F.isnotnull("body")).select(
        F.format_string("%d_%d.csv", POLL, "download_id").alias("name"), "body"
    )
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
