"""Model the annual seasonality of each site series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplewatch.functions.numbers import sorted_median
from samplewatch.functions.times import year_angle
from samplewatch.operators.extracts import detected, filter_as_of_date
from samplewatch.operators.trends import by_date
from samplewatch.schema import DATE, GENE, PATHOGEN, SITE, SITE_SERIES, VALUE

MONTHS = 12
PROFILE_PATHOGEN = "sars-cov-2"


def fit_seasonal_baseline(
    samples: DataFrame, min_samples: int = 20, min_months: int = 8
) -> DataFrame:
    """Compare each site series' latest detection with an annual sinusoid fitted to its earlier detections.

    The least-squares fit has two slopes, so it is solved in closed form from five covariances.
    """
    is_latest = F.col("is_latest")
    terms = {
        "sin": F.sin(year_angle(DATE)),
        "cos": F.cos(year_angle(DATE)),
        "log": F.log10(VALUE),
    }
    covariance_pairs = [
        ("sin", "sin"),
        ("cos", "cos"),
        ("sin", "cos"),
        ("sin", "log"),
        ("cos", "log"),
    ]
    month_bit = F.pow(2, F.month(DATE)).cast("int")
    moments = (
        detected(filter_as_of_date(samples))
        .withColumn("is_latest", F.isnull(F.lead(DATE).over(by_date())))
        .withColumns({name: F.when(~is_latest, term) for name, term in terms.items()})
        .groupBy(*SITE_SERIES)
        .agg(
            F.count("log").alias("training_samples"),
            F.bit_count(F.bit_or(F.when(~is_latest, month_bit))).alias("months"),
            F.max(DATE).alias("latest_date"),
            F.max_by(VALUE, DATE).alias("latest_value"),
            *(F.avg(name).alias(name) for name in terms),
            *(
                F.covar_pop(left, right).alias(f"{left}_{right}")
                for left, right in covariance_pairs
            ),
        )
        .where(
            (F.col("training_samples") >= min_samples) & (F.col("months") >= min_months)
        )
    )

    sin_sin, cos_cos, sin_cos, sin_log, cos_log = (
        F.col(f"{left}_{right}") for left, right in covariance_pairs
    )
    determinant = sin_sin * cos_cos - sin_cos * sin_cos
    sin_slope = F.try_divide(sin_log * cos_cos - cos_log * sin_cos, determinant)
    cos_slope = F.try_divide(cos_log * sin_sin - sin_log * sin_cos, determinant)
    angle = year_angle("latest_date")
    expected_log = (
        F.col("log")
        + sin_slope * (F.sin(angle) - F.col("sin"))
        + cos_slope * (F.cos(angle) - F.col("cos"))
    )
    return moments.select(
        *SITE_SERIES,
        "training_samples",
        "latest_date",
        "latest_value",
        F.pow(10.0, expected_log).alias("expected_value"),
    ).withColumn("excess_ratio", F.try_divide("latest_value", "expected_value"))


def build_yearly_profiles(
    samples: DataFrame, pathogen: str = PROFILE_PATHOGEN
) -> DataFrame:
    """Build a seasonal profile (``name``, ``vector``) for each site series with detections in all calendar months.

    The vector holds each month's median log10 concentration, centred on the mean of the twelve
    medians so that it doesn't depend on the site's unit of measure.
    """
    monthly_medians = (
        detected(samples)
        .where(F.col(PATHOGEN) == pathogen)
        .repartition(*SITE, GENE)
        .groupBy(*SITE, GENE, F.month(DATE).alias("month"))
        .agg(F.sort_array(F.collect_list(F.log10(VALUE))).alias("logs"))
        .withColumn("level", sorted_median(F.col("logs")))
    )
    levels = F.array(
        *(
            F.max(F.when(F.col("month") == month, F.col("level")))
            for month in range(1, MONTHS + 1)
        )
    )
    return (
        monthly_medians.groupBy(*SITE, GENE)
        .agg(F.count("*").alias("months"), levels.alias("levels"))
        .where(F.col("months") == MONTHS)
        .withColumn(
            "mean",
            F.aggregate("levels", F.lit(0.0), lambda acc, level: acc + level) / MONTHS,
        )
        .select(
            F.struct(*SITE, GENE).alias("name"),
            F.transform("levels", lambda level: level - F.col("mean")).alias("vector"),
        )
    )
