"""Lead-lag analysis of each county's pathogen waves against the overall trend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.operators.ranking import exact_median
from samplewatch.operators.skew import join_lookup
from samplewatch.schema import PATHOGEN, SERIES
from samplewatch.sources.scratch import materialize

# Correlations within this tolerance of the maximum are treated as ties.
TIE_TOLERANCE = 1e-9
# Relative tolerance for equal levels: they are means and ratios, so rounding error varies with a site's unit.
ROUNDING_TOLERANCE = 1e-14


def compute_wave_leads(
    weekly_index: DataFrame, max_lead: int = 8, min_weeks: int = 26
) -> DataFrame:
    """Estimate by how many weeks each county leads a pathogen's overall trend (the median across counties).

    ``weekly_index`` is the output of ``trends.county_weekly_index``. ``lead_weeks`` is the shift that maximizes
    the correlation of log(1 + level), with ties broken by absolute and then signed shift, smallest first.
    A shift needs at least ``min_weeks`` pairs and variation on both sides. Series with no such shift are omitted.
    """
    levels = materialize(weekly_index.select(*SERIES, "week", "level_index"))
    lead = F.col("lead_weeks")
    correlation = F.col("correlation")
    # Shift the overall trend rather than the county rows, so joined pairs are aggregated locally before a shuffle.
    shifted_trend = materialize(
        exact_median(levels, (PATHOGEN, "week"), "level_index")
        .withColumn(
            "lead_weeks", F.explode(F.sequence(F.lit(-max_lead), F.lit(max_lead)))
        )
        .select(
            PATHOGEN,
            F.date_sub("week", 7 * lead).alias("week"),
            lead,
            F.log1p("median").alias("overall"),
        )
    )
    pearson = F.try_divide(
        F.covar_pop("own", "overall"), F.stddev_pop("own") * F.stddev_pop("overall")
    )
    cross_correlations = (
        join_lookup(
            levels.withColumn("own", F.log1p("level_index")),
            shifted_trend,
            [PATHOGEN, "week"],
        )
        .groupBy(*SERIES, lead)
        .agg(
            F.count("*").alias("weeks"),
            F.when(_has_variation("own") & _has_variation("overall"), pearson).alias(
                "correlation"
            ),
        )
        .where(
            (F.col("weeks") >= min_weeks)
            & correlation.isNotNull()
            & ~F.isnan(correlation)
        )
    )
    smallest_shift = F.min_by(
        F.struct(lead, "weeks", correlation), F.struct(F.abs(lead), lead)
    )
    return (
        cross_correlations.withColumn(
            "best", F.max(correlation).over(Window.partitionBy(*SERIES))
        )
        .where(correlation >= F.col("best") - TIE_TOLERANCE)
        .groupBy(*SERIES)
        .agg(smallest_shift.alias("shift"))
        .select(*SERIES, "shift.*")
    )


def _has_variation(level_col: str) -> Column:
    return F.max(level_col) - F.min(level_col) > ROUNDING_TOLERANCE * F.max(level_col)
