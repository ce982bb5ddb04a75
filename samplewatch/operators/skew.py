"""Join and grouping helpers for skewed data, where one key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from samplewatch.session import shuffle_partitions
from samplewatch.sources.scratch import materialize_with_count, compute_metrics

# Keys with more rows than this are treated as hot and spread across multiple tasks.
ROWS_PER_TASK = 200_000
# Maximum number of hot keys (24 bytes each) to broadcast. Larger sets use a regular join.
BROADCAST_HOT_KEYS = 4_000_000
# Salts hash to arbitrary partitions, so several per task are needed to balance the load.
SALTS_PER_TASK = 4

# Fixed size of a field in a Spark row, excluding variable-length data.
_SLOT_BYTES = 8


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise, hot keys are salted across multiple tasks and their
    lookup rows are replicated for each salt. ``how`` must be inner, left, left_semi or left_anti.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)

    # Without the merge hints below, Spark might broadcast the lookup table based on its compressed size.
    num_tasks = F.least(
        F.ceil(F.col("count") / ROWS_PER_TASK),
        F.lit(shuffle_partitions(df.sparkSession)),
    )
    num_salts = (SALTS_PER_TASK * num_tasks).alias("salts")
    hot_keys, hot_key_count = materialize_with_count(
        _find_hot_keys(df, on).select("key_hash", num_salts)
    )
    if not hot_key_count:
        return df.join(lookup.hint("merge"), on, how)
    if hot_key_count <= BROADCAST_HOT_KEYS:
        hot_keys = F.broadcast(hot_keys)

    def with_salt_count(side: DataFrame) -> DataFrame:
        return (
            _with_key_hash(side, on)
            .join(hot_keys, "key_hash", "left")
            .fillna(1, "salts")
        )

    hashable_cols = (field.name for field in df.schema if _is_hashable(field.dataType))
    salted = with_salt_count(df).select(
        *df.columns, F.pmod(F.xxhash64(*hashable_cols), "salts").alias("salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns, all_salts.alias("salt")
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, "salt"], how).drop("salt")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Hint a broadcast or sort-merge join on a materialized table. Skips hot key detection, so assumes no skew."""
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup.hint("merge")


def split_by_group_size(
    df: DataFrame, group: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and larger groups (``None`` if there are none)."""
    hot_keys, hot_key_count = materialize_with_count(
        _find_hot_keys(df, group).select(F.col("key_hash").alias("group_hash"))
    )
    if not hot_key_count:
        return df, None
    hashed = df.withColumn("group_hash", F.xxhash64(*group))
    small, large = (
        join_lookup(hashed, hot_keys, ["group_hash"], how)
        for how in ("left_anti", "left_semi")
    )
    return small.drop("group_hash"), large.drop("group_hash")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's uncompressed size is within the session's broadcast threshold.

    Long repeated values compress very well, so the rows are measured even when the files are small.
    """
    threshold = max(table.sparkSession._jconf.autoBroadcastJoinThreshold(), 0)
    estimated_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if not 0 < estimated_bytes <= threshold:
        return estimated_bytes == 0
    return (
        compute_metrics(
            table, size=F.sum(_estimate_size_bytes(F.struct("*"), table.schema))
        )["size"]
        or 0
    ) <= threshold


def _find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the fixed-size hash and row count of each hot key. A collision only marks an extra key as hot."""
    return (
        _with_key_hash(df, key)
        .groupBy("key_hash")
        .count()
        .where(F.col("count") > ROWS_PER_TASK)
    )


def _with_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.withColumn("key_hash", F.xxhash64(*key))


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    payload_bytes = zero = F.lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            zero,
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType)
        )
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        payload_bytes = _estimate_size_bytes(
            F.map_entries(value), ArrayType(entry_type)
        )
    return _SLOT_BYTES + F.coalesce(payload_bytes, zero)


def _is_hashable(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_hashable(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_hashable(kind.elementType)
    return not isinstance(kind, MapType | VariantType)
