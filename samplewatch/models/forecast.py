"""Predict the concentration and detection probability of a site series' next sample.

Both models are linear in features that don't depend on a site's unit of measure, so training is pooled
across all sites. A sample's features use only earlier samples in its series. The same regularised model
is fitted even to very small training sets. With no training rows, predictions fall back to the series'
recent level.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplewatch.functions.numbers import clamp
from samplewatch.operators.extracts import (
    as_of_date,
    detected,
    filter_valid_measurements,
    filter_as_of_date,
)
from samplewatch.operators.skew import join_lookup
from samplewatch.operators.trends import by_date
from samplewatch.schema import DATE, KEY, PATHOGEN, VALUE
from samplewatch.sources.scratch import materialize, materialize_with_metrics

FORECAST_LAGS = 8
DETECTION_LAGS = 3
RECENT_RATE_SAMPLES = 8
# Log10 changes are clamped to this magnitude, because larger ones are mostly unit errors.
MAX_STEP = 0.75
# Prior weight, in rows, for shrinking coefficients towards zero. Smaller training sets are regularised more.
PRIOR_ROWS = 10
# Prior weight, in samples, for shrinking a seasonal mean towards its neutral value.
SEASON_PRIOR_SAMPLES = 20


def forecast_latest(samples: DataFrame) -> DataFrame:
    """Hold out the latest detection of each series with enough history and forecast its log10 concentration.

    The model is an autoregression on the change from the series' recent level (the median of its last
    three detections), with the pathogen's mean change at that time of year as a seasonal feature.
    """
    log_value = F.col("actual_log")
    level = F.col("level")
    lags = {
        f"lag_{lag}": F.lag(log_value, lag).over(by_date())
        for lag in range(1, FORECAST_LAGS + 1)
    }
    history_features = {
        **lags,
        "long_run": F.avg(log_value).over(
            by_date().rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    delta_features = {
        name: clamp(F.col(name) - level, -MAX_STEP, MAX_STEP)
        for name in history_features
    }
    dataset, metrics = materialize_with_metrics(
        detected(filter_as_of_date(samples))
        .select(*KEY, F.log10(VALUE).alias("actual_log"))
        .withColumns(
            {**history_features, "held_out": F.isnull(F.lead(DATE).over(by_date()))}
        )
        .where(F.isnotnull(f"lag_{FORECAST_LAGS}"))
        .withColumns(
            {
                "level": F.sort_array(F.array("lag_1", "lag_2", "lag_3"))[1],
                "naive_log": F.col("lag_1"),
            }
        )
        .withColumns(
            {**delta_features, "label": clamp(log_value - level, -MAX_STEP, MAX_STEP)}
        ),
        training=F.count_if(~F.col("held_out")),
    )
    dataset = _with_season(dataset, neutral=0.0)

    predicted_delta = F.lit(0.0)
    features = [*map(F.col, delta_features), F.col("season")]
    if metrics["training"]:
        regression = LinearRegression(
            solver="normal", regParam=PRIOR_ROWS / metrics["training"]
        )
        predicted_delta = _linear_score(
            regression.fit(_training_set(dataset, features, (-MAX_STEP, MAX_STEP))),
            features,
        )
    return dataset.where("held_out").select(
        *KEY,
        "actual_log",
        "naive_log",
        (level + predicted_delta).alias("predicted_log"),
    )


def predict_detection(samples: DataFrame, test_days: int = 84) -> DataFrame:
    """Hold out the last ``test_days`` days of samples and predict the probability that each is above zero.

    The model is a logistic regression on the series' recent detections, their magnitude relative to
    the series' historical mean, and the pathogen's seasonal detection rate.
    """
    label, log_value = F.col("label"), F.col("log")
    recent_window = by_date().rowsBetween(-RECENT_RATE_SAMPLES, -1)
    expanding_window = by_date().rowsBetween(Window.unboundedPreceding, -1)
    history_features = {
        "recent_rate": F.avg(label).over(recent_window),
        "long_run_rate": F.avg(label).over(expanding_window),
    }
    for lag in range(1, DETECTION_LAGS + 1):
        relative_log = F.lag(log_value, lag).over(by_date()) - F.avg(log_value).over(
            expanding_window
        )
        history_features[f"detected_{lag}"] = F.lag(label, lag).over(by_date())
        history_features[f"strength_{lag}"] = F.coalesce(
            clamp(relative_log, -2, 2), F.lit(0.0)
        )
    is_held_out = F.col("held_out")
    dataset, metrics = materialize_with_metrics(
        filter_valid_measurements(filter_as_of_date(samples))
        .select(
            *KEY,
            (F.col(VALUE) > 0).cast("double").alias("label"),
            F.log10(VALUE).alias("log"),
        )
        .withColumns(
            {
                **history_features,
                "held_out": F.col(DATE) > F.date_sub(as_of_date(samples), test_days),
            }
        )
        .where(F.isnotnull(f"detected_{DETECTION_LAGS}")),
        training=F.count_if(~is_held_out),
    )
    dataset = _with_season(dataset, neutral=0.5)

    probability = F.col("recent_rate")
    if metrics["training"]:
        features = [
            *map(F.col, history_features),
            F.log(F.col("season") / (1 - F.col("season"))),
        ]
        regression = LogisticRegression(
            regParam=PRIOR_ROWS / metrics["training"], tol=1e-4
        )
        model = regression.fit(_training_set(dataset, features, (0.0, 1.0)))
        probability = 1 / (1 + F.exp(-_linear_score(model, features)))
    return dataset.where(is_held_out).select(
        *KEY,
        (label == 1).alias("detected"),
        (F.col("detected_1") == 1).alias("previously_detected"),
        probability.alias("probability"),
    )


def _with_season(dataset: DataFrame, neutral: float) -> DataFrame:
    """Add ``season``: the mean training label per pathogen and fortnight of the year, shrunk towards ``neutral``."""
    dataset = dataset.withColumn(
        "fortnight", F.least(F.floor(F.dayofyear(DATE) / 14), F.lit(25))
    )
    smoothed_mean = (F.sum("label") + neutral * SEASON_PRIOR_SAMPLES) / (
        F.count("*") + SEASON_PRIOR_SAMPLES
    )
    seasonal_means = (
        dataset.where(~F.col("held_out"))
        .groupBy(PATHOGEN, "fortnight")
        .agg(F.round(smoothed_mean, 10).alias("season"))
    )
    return join_lookup(
        dataset, materialize(seasonal_means), [PATHOGEN, "fortnight"], "left"
    ).fillna(neutral, "season")


def _training_set(
    dataset: DataFrame, features: Sequence[Column], label_bounds: tuple[float, float]
) -> DataFrame:
    """Build the training set, adding a row of zero features for each label bound so the fit is always defined."""
    examples = dataset.where(~F.col("held_out")).select(
        "label", F.array(*features).alias("features")
    )
    pseudo_examples = dataset.sparkSession.range(1).select(
        F.explode(F.lit(list(label_bounds))), F.lit([0.0] * len(features))
    )
    return examples.union(pseudo_examples).withColumn(
        "features", array_to_vector("features")
    )


def _linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the model's linear predictor.

    Coefficients are rounded to six decimals to mask floating-point differences caused by task summation order.
    """
    terms = (
        round(float(weight), 6) * feature
        for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(round(model.intercept, 6)))
