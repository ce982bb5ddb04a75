"""Approximate quantiles, distinct counts and key membership using small, mergeable sketches."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from samplewatch.functions.times import collect_epoch_days, month_of
from samplewatch.operators.dealing import deal
from samplewatch.operators.decode import is_valid
from samplewatch.operators.extracts import filter_valid_measurements
from samplewatch.operators.skew import fits_broadcast, join_lookup
from samplewatch.schema import DATE, KEY, PATHOGEN, POLL, VALUE, struct_type
from samplewatch.sources import files
from samplewatch.sources.scratch import materialize, compute_metrics
from samplewatch.sources.tables import read_parquet

PERCENTILES = (10, 50, 90, 99)
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
# HyperLogLog with 2**15 registers has a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15
# Apply the Bloom filter to dates whose ratio of stored rows to incoming keys exceeds this value.
PREFILTER_RATIO = 8


def concentration_quantiles(samples: DataFrame) -> DataFrame:
    """Estimate concentration percentiles per pathogen and month. Each estimate is a value observed in its group."""
    estimates = F.percentile_approx(
        VALUE, [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        filter_valid_measurements(samples)
        .groupBy(PATHOGEN, month_of(DATE).alias("month"))
        .agg(F.count("*").alias("samples"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{percent}": F.col("estimates")[index]
                for index, percent in enumerate(PERCENTILES)
            }
        )
        .drop("estimates")
    )


def estimate_distinct_keys(decoded: DataFrame) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct key counts with HyperLogLog."""
    sketch = F.hll_sketch_agg(
        F.when(is_valid(), F.xxhash64(*KEY)), DISTINCT_SKETCH_BITS
    )
    snapshots = decoded.groupBy(POLL).agg(
        F.count_if(is_valid()).alias("valid_records"), sketch.alias("sketch")
    )
    # The unpartitioned window has only one sketch per snapshot.
    return snapshots.select(
        POLL,
        "valid_records",
        F.hll_sketch_estimate("sketch").alias("approx_keys"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(Window.orderBy(POLL))
        ).alias("approx_keys_so_far"),
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the materialized ``keys``. The result is exact, and few unmatched rows are shuffled."""
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), list(KEY), "left_semi")
    return join_lookup(KeyScreen.narrow(df, keys), keys, KEY, "left_semi")


def prefilter_by_keys(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return a superset of the stored rows whose key is in ``incoming``, without a shuffle join.

    Otherwise, one late-arriving sample would pull every stored row for its date into a join. The Bloom
    filter covers only dates with few incoming keys, so it stays small regardless of the other dates.
    """
    weights = incoming.select(DATE, F.lit(PREFILTER_RATIO).alias("weight")).union(
        stored.select(DATE, F.lit(-1))
    )
    net_weights = weights.groupBy(DATE).agg(F.sum("weight").alias("balance"))
    sparse_days = compute_metrics(
        net_weights.where("balance < 0"), days=collect_epoch_days(DATE)
    )["days"]
    if not sparse_days:
        return stored
    # Use a SQL expression because ``isin`` would make several JVM calls per date.
    is_sparse_day = F.expr(
        f"unix_date({DATE}) IN ({', '.join(map(str, sorted(sparse_days)))})"
    )
    candidates = materialize(
        KeyScreen.narrow(
            stored.where(is_sparse_day), incoming.where(is_sparse_day).select(*KEY)
        )
    )
    return stored.where(~is_sparse_day).unionByName(candidates)


class KeyScreen:
    """A blocked Bloom filter of sample keys, stored as a table of 64-bit words.

    All bits for a key fall in one word, so the filter is built with one aggregation, probed with one
    join, and never has to fit on a single machine. It uses under four bytes per key and has a false
    positive rate of about 0.5%.
    """

    KEYS_PER_WORD = 4.25
    BITS_PER_KEY = 5
    MIN_WORDS = 2**14
    # Broadcast filters are capped at 16 MB. Beyond that, more keys raise the false positive rate.
    MAX_BROADCAST_WORDS = 2**20
    _SCHEMA = struct_type({"word": LongType(), "bits": LongType()})

    def __init__(self, spark: SparkSession, path: str):
        """Load the Bloom filter that ``build`` wrote to ``path``."""
        self._word_count = int(files.read_text(spark, f"{path}/_word_count"))
        self._words = read_parquet(spark, self._SCHEMA, path)

    @classmethod
    def build(cls, samples: DataFrame, path: str) -> "KeyScreen":
        """Build a Bloom filter from the keys in ``samples`` and write it to a new directory."""
        words, word_count = cls._summarise(samples)
        words.write.parquet(path)
        files.write_text(samples.sparkSession, f"{path}/_word_count", str(word_count))
        return cls(samples.sparkSession, path)

    def probe(self, keys: DataFrame) -> DataFrame:
        """Add a ``maybe_stored`` column. False means the key is definitely not in the filter."""
        joined = self._locate(keys, self._word_count).join(self._words, "word", "left")
        return joined.select(*keys.columns, self._all_set().alias("maybe_stored"))

    @classmethod
    def narrow(cls, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Return all rows that match ``keys``, plus some false positives, without shuffling ``df``."""
        words, word_count = cls._summarise(keys, cls.MAX_BROADCAST_WORDS)
        joined = cls._locate(df, word_count).join(F.broadcast(words), "word", "left")
        return joined.where(cls._all_set()).select(*df.columns)

    @classmethod
    def _summarise(
        cls, keys: DataFrame, max_words: float = math.inf
    ) -> tuple[DataFrame, int]:
        """Build the filter and return its nonzero words and total word count."""
        key_count = keys.count()
        word_count = min(
            max(cls.MIN_WORDS, math.ceil(key_count / cls.KEYS_PER_WORD)), max_words
        )
        hashed = deal(cls._locate(keys, word_count), key_count, by=["word"])
        return hashed.groupBy("word").agg(F.bit_or("mask").alias("bits")), word_count

    @staticmethod
    def _all_set() -> Column:
        return F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))

    @classmethod
    def _locate(cls, keys: DataFrame, word_count: int) -> DataFrame:
        """Add each key's ``word`` index and bit ``mask``. Each bit position comes from six bits of a second hash."""
        bits = (
            F.expr(f"shiftleft(1L, int(shiftright(mask, {6 * n}) & 63))")
            for n in range(cls.BITS_PER_KEY)
        )
        hashes = {
            "word": F.pmod(F.xxhash64(*KEY), F.lit(word_count)),
            "mask": F.xxhash64(F.lit("mask"), *KEY),
        }
        return keys.withColumns(hashes).withColumn(
            "mask", reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        )
