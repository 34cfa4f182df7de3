"""Forecast annual work counts per unit and concept.

Most series are too short and sparse to fit individually, so one pooled linear regression is trained on
lag features for recent years and used to forecast one step ahead. A ridge penalty shrinks the model
towards the mean of the last two years, which keeps it stable with few or no training examples.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfolio.learning.evaluation import PREDICTIONS, report_scores
from gapfolio.operators.panel import CELL_KEYS, PAIR_KEYS, count_works
from gapfolio.operators.relational import zero_if_null
from gapfolio.settings import DEFAULTS, Settings
from gapfolio.sources import files
from gapfolio.sources.storage import materialize_with_metrics

TRAINING_YEARS = 3
# Each feature sums a series' works over an inclusive (min_lag, max_lag) range of years before the target.
LAGS = {
    "last_year": (1, 1),
    "year_before": (2, 2),
    "mid_term": (3, 4),
    "long_term": (5, 8),
}

_PRIOR = {
    "last_year": 0.5,
    "year_before": 0.5,
    "mid_term": 0.0,
    "long_term": 0.0,
    "constant": 0.0,
}
# The prior has the same weight as this many training examples with one work each.
_RIDGE_PENALTY = 30


def _works_between(min_lag: int, max_lag: int) -> Column:
    return zero_if_null(
        F.sum(
            F.when(
                (F.col("target") - F.col("period")).between(min_lag, max_lag),
                F.col("works"),
            )
        )
    )


def _moments(is_training: Column) -> list[Column]:
    """Build the sums of products for a least-squares fit. Decimal sums are exact, so task order has no effect."""
    terms = [F.col(name).cast("decimal(18)") for name in (*_PRIOR, "actual")]
    return [
        zero_if_null(F.sum(F.when(is_training, left * right)))
        for left in terms[:-1]
        for right in terms
    ]


def _fit(moments: list) -> Column:
    """Fit the ridge regression and return its prediction as a column expression over the lag features."""
    products = np.array(moments, float).reshape(len(_PRIOR), -1)
    penalty = _RIDGE_PENALTY * np.eye(len(_PRIOR))
    weights = np.linalg.solve(
        products[:, :-1] + penalty, products[:, -1] + penalty @ list(_PRIOR.values())
    )
    return sum(float(weight) * F.col(name) for name, weight in zip(_PRIOR, weights))


def forecast_output(
    facts: DataFrame, year: int, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast ``year`` from earlier years only, and return the forecast, actual and previous-year work counts.

    Reports the RMSE of the model and of a naive baseline that repeats the previous year.
    """
    is_training = F.col("target") < year
    series, moments = materialize_with_metrics(
        count_works(facts, CELL_KEYS, settings)
        .withColumn(
            "target",
            F.explode(
                F.sequence(F.lit(year - TRAINING_YEARS).cast("long"), F.lit(year))
            ),
        )
        .groupBy(*PAIR_KEYS, "target")
        .agg(
            F.min("period").alias("first_year"),
            _works_between(0, 0).alias("actual"),
            *[
                _works_between(*lag_range).alias(name)
                for name, lag_range in LAGS.items()
            ],
        )
        .filter(F.col("first_year") < F.col("target"))
        .withColumn("constant", F.lit(1)),
        *_moments(is_training),
    )
    predicted = series.filter(~is_training).select(
        *PAIR_KEYS,
        F.col("last_year").alias("works_previous"),
        F.col("actual").alias("works_actual"),
        F.greatest(_fit(moments), F.lit(0.0)).alias("works_forecast"),
    )
    forecasts = files.store(predicted, f"{output_dir}/{PREDICTIONS}")

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("works_actual"), 2)))

    scores = forecasts.agg(
        rmse("works_forecast").alias("rmse"),
        rmse("works_previous").alias("previous_year_rmse"),
    )
    report_scores(scores, output_dir)
    return forecasts
