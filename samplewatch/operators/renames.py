"""Detect renamed sites by finding names that refer to the same site.

A renamed site is republished with its old samples, so its names share *readings*: the same county,
date, assay and concentration. A reading can also be shared by many sites, such as when a laboratory
reports its detection limit, so a plain self-join on readings would explode. High-frequency readings
are instead combined into itemsets (pairs, then triples) until few sites share each itemset.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplewatch.operators.components import connected_components
from samplewatch.operators.extracts import detected
from samplewatch.operators.skew import join_lookup
from samplewatch.schema import COUNTY, DATE, GENE, PATHOGEN, SITE_NAME, VALUE
from samplewatch.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Sites that share an itemset of readings are compared pairwise only if there are at most this many.
FEW_HOLDERS = 4

_READING = [COUNTY, DATE, PATHOGEN, GENE, VALUE]


def renamed_site_groups(samples: DataFrame, min_shared: int = 3) -> DataFrame:
    """Group site names into connected components, linking names that share at least ``min_shared`` readings.

    A cheap first pass finds nearly all groups. A second pass finds any remaining links between those
    groups, so the result is exact. Both are linear in the number of sites.
    """
    site_readings = _find_shared_readings(samples)
    groups = connected_components(_link_to_first_site(site_readings, min_shared))
    missing_links, link_count = materialize_with_count(
        reduce(DataFrame.union, _link_across_groups(site_readings, groups, min_shared))
    )
    if link_count:
        groups = connected_components(missing_links.union(groups))

    group_sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    return groups.join(group_sizes, "root").select(
        "node.*", F.col("root")[SITE_NAME].alias("group_name"), "group_size"
    )


def _find_shared_readings(samples: DataFrame) -> DataFrame:
    """Return one row per ``site`` and ``reading`` id, for readings shared by multiple sites."""
    detections = detected(samples).select(SITE_NAME, *_READING)
    shared = detections.groupBy(*_READING).count().where(F.col("count") > 1)
    reading_ids = materialize(
        shared.withColumn("reading", F.monotonically_increasing_id())
    )
    site = F.struct(COUNTY, SITE_NAME).alias("site")
    return materialize(
        join_lookup(detections, reading_ids, _READING).select(site, "reading")
    )


def _link_to_first_site(site_readings: DataFrame, min_shared: int) -> DataFrame:
    """Build links by comparing each site only with the first site that has the same reading."""
    return _build_links(_pair_with_first_site(site_readings, ["reading"]), min_shared)


def _link_across_groups(
    site_readings: DataFrame, groups: DataFrame, min_shared: int
) -> Iterator[DataFrame]:
    """Yield enough links to connect all matching sites that are still in different ``groups``.

    An itemset is keyed by its prefix (``stem``) and its largest ``reading`` id, and is pruned unless it spans
    multiple groups. If few sites share it, they are compared pairwise. A frequent itemset is extended with each
    later reading of its sites; once it has ``min_shared`` readings, all of its sites are linked to the first.
    """
    with_groups = site_readings.join(
        groups.withColumnRenamed("node", "site"), "site", "left"
    )
    itemsets = with_groups.select(
        "site",
        F.coalesce("root", "site").alias("group"),
        F.lit("").alias("stem"),
        "reading",
    )
    key = ["stem", "reading"]
    is_frequent = F.col("holders") > FEW_HOLDERS
    for _ in range(min_shared - 1):
        itemsets = materialize(itemsets)
        stats = itemsets.groupBy(*key).agg(
            F.count("*").alias("holders"),
            (F.min("group") < F.max("group")).alias("mixed"),
        )
        cross_group = join_lookup(itemsets, materialize(stats.where("mixed")), key)
        cross_group, metrics = materialize_with_metrics(
            cross_group, crowded=F.count_if(is_frequent)
        )
        yield _confirmed(
            _cross_group_site_pairs(cross_group.where(~is_frequent), key),
            site_readings,
            min_shared,
        )
        if not metrics["crowded"]:
            return
        frequent = cross_group.where(is_frequent)
        extensions = frequent.select("site", "stem", F.col("reading").alias("further"))
        extended = frequent.join(extensions, ["site", "stem"]).where(
            F.col("further") > F.col("reading")
        )
        itemsets = extended.select(
            "site",
            "group",
            F.concat_ws(" ", *key).alias("stem"),
            F.col("further").alias("reading"),
        )
    yield _pair_with_first_site(materialize(itemsets), key).where(
        F.col("a") != F.col("b")
    )


def _cross_group_site_pairs(itemsets: DataFrame, key: list[str]) -> DataFrame:
    left, right = (
        itemsets.select(
            *key, F.col("site").alias(side), F.col("group").alias(f"{side}_group")
        )
        for side in "ab"
    )
    return (
        left.join(right, key)
        .where(F.col("a_group") < F.col("b_group"))
        .select("a", "b")
        .distinct()
    )


def _confirmed(
    candidate_pairs: DataFrame, site_readings: DataFrame, min_shared: int
) -> DataFrame:
    readings_a, readings_b = (
        site_readings.select(F.col("site").alias(side), "reading") for side in "ab"
    )
    return _build_links(
        candidate_pairs.join(readings_a, "a").join(readings_b, ["b", "reading"]),
        min_shared,
    )


def _pair_with_first_site(df: DataFrame, key: list[str]) -> DataFrame:
    """Pair each row's site (``b``) with the first site in sort order that has the same key (``a``)."""
    first_sites = materialize(df.groupBy(*key).agg(F.min("site").alias("a")))
    return join_lookup(
        df.select(*key, F.col("site").alias("b")), first_sites, key
    ).select("a", "b")


def _build_links(shared_readings: DataFrame, min_shared: int) -> DataFrame:
    return (
        shared_readings.groupBy("a", "b")
        .count()
        .where(F.col("count") >= min_shared)
        .select("a", "b")
    )
