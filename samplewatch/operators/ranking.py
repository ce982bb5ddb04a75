"""Rank rows within groups, including skewed groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.functions.numbers import difference, sorted_median
from samplewatch.operators.skew import split_by_group_size
from samplewatch.schema import DATE, GENE, KEY, SERIES, SITE_NAME, VALUE
from samplewatch.sources.scratch import materialize


def recency_order() -> list[Column]:
    """Return a newest-first sort order. Site and gene break ties, giving a total order within a series."""
    return [F.desc(DATE), F.asc(SITE_NAME), F.asc(GENE)]


def recency_struct() -> Column:
    """Pack a sample into a struct whose ascending sort order is newest first."""
    return F.struct((-F.unix_date(DATE)).alias("age"), SITE_NAME, GENE, DATE, VALUE)


def latest_k(samples: DataFrame, k: int, series: Sequence[str] = SERIES) -> DataFrame:
    """Return the latest ``k`` samples per series, numbered from 1 in ``row_num``.

    Spark also applies the row number filter within each input task, so at most ``k`` rows per
    series and task are shuffled.
    """
    recency_window = Window.partitionBy(*series).orderBy(*recency_order())
    return samples.withColumn("row_num", F.row_number().over(recency_window)).where(
        F.col("row_num") <= k
    )


def pair_with_previous(samples: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Return one row per series, with its ``latest`` sample and the ``previous`` one (or null) as structs."""
    recency_window = Window.partitionBy(*series).orderBy(*recency_order())
    sample = recency_struct()
    return (
        latest_k(samples, 2, series)
        .withColumn("previous", F.lead(sample).over(recency_window))
        .where(F.col("row_num") == 1)
        .select(*series, sample.alias("latest"), "previous")
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's ``row_num`` within its group, the ``group_size``, and the ``next`` row's sort key."""
    small_groups, large_groups = split_by_group_size(df, group_cols)
    group_window = Window.partitionBy(*group_cols)
    ranked = small_groups.select(
        "*",
        F.row_number()
        .over(group_window.orderBy(*order_cols))
        .cast("long")
        .alias("row_num"),
        F.count("*").over(group_window).alias("group_size"),
        F.lead(F.struct(*order_cols))
        .over(group_window.orderBy(*order_cols))
        .alias("next"),
    )
    return (
        ranked
        if large_groups is None
        else ranked.unionByName(
            _add_row_numbers_by_block(large_groups, group_cols, order_cols)
        )
    )


def rank_by_recency(samples: DataFrame) -> DataFrame:
    """Rank the samples in each series newest first, and add the difference from the next older sample."""
    with_age = samples.select(*KEY, VALUE, (-F.unix_date(DATE)).alias("age"))
    return add_row_numbers(with_age, SERIES, ("age", SITE_NAME, GENE, VALUE)).select(
        *KEY,
        VALUE,
        "row_num",
        difference(F.col(VALUE), F.col("next")[VALUE]).alias("difference"),
        F.date_from_unix_date(-F.col("next.age")).alias("previous_date"),
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``group_size`` and exact ``median`` of each group. Scans ``df`` more than once.

    Only groups that fit in one task are sorted in memory. For larger groups, a hash of all columns
    acts as a salt that spreads long runs of equal values across partitions.
    """
    small_groups, large_groups = split_by_group_size(df, group_cols)
    medians = (
        small_groups.repartition(*group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("group_size"),
            F.sort_array(F.collect_list(value_col)).alias("values"),
        )
        .select(
            *group_cols, "group_size", sorted_median(F.col("values")).alias("median")
        )
    )
    if large_groups is None:
        return medians
    salted = large_groups.select(
        *group_cols, value_col, F.xxhash64(*df.columns).alias("spread")
    )
    is_middle = F.abs(2 * F.col("row_num") - F.col("group_size") - 1) <= 1
    middle_rows = _add_row_numbers_by_block(
        salted, group_cols, (value_col, "spread")
    ).where(is_middle)
    return medians.unionByName(
        middle_rows.groupBy(*group_cols, "group_size").agg(
            F.avg(value_col).alias("median")
        )
    )


def _add_row_numbers_by_block(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Implement ``add_row_numbers`` for groups that are too large for a single-task window.

    Rows are range-partitioned into evenly sized blocks that are numbered independently. A summary per
    group and block supplies the row offset, group size and next block's first sort key. The blocks are
    materialized because range boundaries are sampled, and both consumers must see the same boundaries.
    """
    blocks = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "block", F.spark_partition_id()
        )
    )
    sort_key = F.struct(*order_cols)

    group_window = Window.partitionBy(*group_cols).orderBy("block")
    block_stats = (
        blocks.groupBy(*group_cols, "block")
        .agg(F.count("*").alias("rows"), F.min(sort_key).alias("head"))
        .select(
            *group_cols,
            "block",
            (F.sum("rows").over(group_window) - F.col("rows")).alias("rows_before"),
            F.sum("rows").over(Window.partitionBy(*group_cols)).alias("group_size"),
            F.lead("head").over(group_window).alias("next_head"),
        )
    )
    block_window = Window.partitionBy(*group_cols, "block").orderBy(*order_cols)
    return blocks.join(block_stats, [*group_cols, "block"]).select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(block_window)).alias("row_num"),
        "group_size",
        F.coalesce(F.lead(sort_key).over(block_window), F.col("next_head")).alias(
            "next"
        ),
    )
