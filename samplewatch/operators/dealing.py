"""Repartition rows into partitions of bounded size before aggregation.

By default, Spark partially aggregates each input split before the shuffle and sizes tasks by compressed
bytes. A sample is about 20 times larger in memory than in Parquet, and a split has few duplicate keys,
so the partial aggregation's hash table grows until it spills while barely reducing the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from samplewatch.schema import SITE_SERIES

# Rows per partition: the minimum that justifies a task on an idle core, the target, and the maximum.
LEAST_ROWS = 20_000
USUAL_ROWS = 250_000
MOST_ROWS = 2_000_000
# Shuffle writes are unbuffered up to this many partitions, so prefer larger partitions to exceeding it.
UNBUFFERED_TASKS = 200
# Above that threshold a shuffle buffers its whole input split, as does any write partitioned by month. These settings
# keep a split of samples near ``MOST_ROWS``. Splits consist of whole row groups, so row group size is capped too.
BOUNDED_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "parquet.block.row.count.limit": str(MOST_ROWS // 4),
}


def deal(rows: DataFrame, count: int, by: Sequence[str] = SITE_SERIES) -> DataFrame:
    """Hash-partition ``rows``, sizing for about ``count`` rows. Equal counts give co-partitioned results.

    Aggregations and windows whose keys include ``by`` then need no further shuffle. Co-locating a site
    series also improves shuffle compression of its name columns. All duplicates of a key land in one
    partition, where they share a single aggregation entry.
    """
    return rows.repartition(
        task_count(count, rows.sparkSession.sparkContext.defaultParallelism), *by
    )


def task_count(count: int, cores: int) -> int:
    """Return the number of partitions to use for ``count`` rows."""
    target_partitions = min(math.ceil(count / USUAL_ROWS), UNBUFFERED_TASKS)
    return max(
        1,
        min(count // LEAST_ROWS, cores),
        target_partitions,
        math.ceil(count / MOST_ROWS),
    )
