import math
import random
import statistics

from pyspark.sql import functions as F

from samplewatch.operators import ranking, report
from samplewatch.operators.watchlist import Watchlist
from samplewatch.schema import POLL
from tests.builders import day, make_df, collect_sorted_rows, sample, make_samples_df


def test_report_preserves_watchlist_order_and_breaks_ties_by_site_then_gene(spark):
    rows = [
        sample(5, 1.0, site="b"),
        sample(5, 2.0, site="B", gene="N2"),
        sample(5, 7.0, site="B", gene="N1"),
        sample(9, 4.0, county="king"),
        sample(1, math.inf, county="Clark"),
        sample(2, math.inf, county="Clark"),
        sample(3, 0.0, county="Yakima"),
    ]
    watchlist = Watchlist(("Yakima", "King", "Pierce", "Clark"), ("RSV",))
    assert collect_sorted_rows(
        report.build_watchlist_report(make_samples_df(spark, rows), watchlist)
    ) == [
        (0, "Yakima", "RSV", "ok", 0.0, day(3), None, None),
        (1, "King", "RSV", "ok", 7.0, day(5), 5.0, day(5)),
        (2, "Pierce", "RSV", "no_data", None, None, None, None),
        (3, "Clark", "RSV", "ok", math.inf, day(2), None, day(1)),
    ]


def test_add_row_numbers_splits_skewed_group_across_partitions(spark, as_if_large):
    skewed_df = spark.range(6000).select(
        F.when(F.col("id") < 5000, -1).otherwise(F.col("id") % 7).alias("group"), "id"
    )
    numbered_df = ranking.add_row_numbers(skewed_df, ["group"], ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    actual = collect_sorted_rows(
        numbered_df,
        "group",
        "id",
        "row_num",
        "group_size",
        F.col("next.id").alias("next"),
        "task",
    )

    groups = {-1: range(5000)} | {
        n: [i for i in range(5000, 6000) if i % 7 == n] for n in range(7)
    }
    assert [row[:5] for row in actual] == [
        (group, row_id, row_num, len(row_ids), next_id)
        for group, row_ids in groups.items()
        for row_num, (row_id, next_id) in enumerate(
            zip(row_ids, [*row_ids[1:], None]), 1
        )
    ]
    assert len({row[5] for row in actual if row[0] == -1}) > 2


def test_exact_median_with_many_duplicate_values(spark, as_if_large):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randrange(40)) for _ in range(size)]
        for size in (1, 2, 3, 4, 500, 2001)
    }
    rows = [
        (size, value, n)
        for size, values in groups.items()
        for n, value in enumerate(values)
    ]
    medians_df = ranking.exact_median(
        make_df(spark, rows, "group int, value double, id int"), ["group"], "value"
    )
    assert collect_sorted_rows(medians_df) == [
        (size, size, statistics.median(values)) for size, values in groups.items()
    ]


def test_as_of_reports_within_and_across_periods(spark, as_if_large):
    rng = random.Random(4)
    polls = [rng.randrange(6 << report.PERIOD_BITS) for _ in range(40)]
    rows = [
        sample(day_offset, rng.random(), poll=rng.choice(polls))
        for day_offset in range(90)
    ]
    expected = []
    for poll in sorted({row[-1] for row in rows}):
        latest, *older = sorted((row for row in rows if row[-1] <= poll), reverse=True)
        change = (latest[5] - older[0][5], older[0][0]) if older else (None, None)
        expected.append((poll, 1 + len(older), latest[5], latest[0], *change))
    as_of_df = report.latest_change_as_of(make_samples_df(spark, rows))
    assert (
        collect_sorted_rows(as_of_df, POLL, "known_samples", *report.REPORT_VALUES)
        == expected
    )
