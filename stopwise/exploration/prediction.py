"""Predict service outcomes from features that are known in advance.

Each outcome's probability is modelled additively: a ridge regression on calendar and history features, plus route and
driver effects. Route and driver cardinality grows with the data, so their effects are tables rather than coefficients.
Every component is shrunk toward zero and cannot increase the squared error on the training set.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from stopwise.exploration.frame import ID_COLUMNS, TARGET_COLUMNS
from stopwise.functions.aggregates import exact_sum
from stopwise.functions.expressions import flag, literal, named_columns
from stopwise.functions.times import SEASONS
from stopwise.models.history import HISTORY_FEATURES
from stopwise.operators.joins import skew_lookup_join, union_all
from stopwise.runtime.scratch import materialize
from stopwise.runtime.session import run_concurrently

# Shrinkage pseudo-counts: each coefficient and route or driver effect is fitted as if this many extra rows showed no effect.
COEFFICIENT_PRIOR_ROWS = 60
EFFECT_PRIOR_ROWS = {"route_id": 25, "driver_id": 25}

# Quantize predictors to a power-of-two step size so that their products sum exactly, regardless of task completion order.
STEPS_PER_UNIT = 128

_RATE_FEATURES = [name for name in HISTORY_FEATURES if name.startswith("perc_")]

# Rates are mostly near 0.8. Centre and scale them to roughly the spread of the binary flags, since all share one penalty.
PREDICTORS = (
    *(f"nvl(3 * ({rate} - 0.8), 0)" for rate in _RATE_FEATURES),
    *(flag(f"{rate} IS NULL") for rate in _RATE_FEATURES),
    "1 / (1 + num_past_services_driver)",
    *(flag(f"season_of_year = '{season}'") for season in SEASONS),
    *(flag(f"day_of_week = {day}") for day in range(1, 8)),
    *(flag(f"hour_of_day = {hour}") for hour in range(24)),
)


def predict_outcomes(
    past_df: DataFrame, future_df: DataFrame, now: datetime
) -> DataFrame:
    """Return the ``split``, ``label`` and positive-outcome ``probability`` for each target and service with a driver.

    Models are fitted on the ``train`` split only. The month before ``now`` is held out as ``test``, and upcoming
    services are assigned to ``future``. Past services with a null label are excluded.
    """
    split_sql = f"if(timestamp < {literal(now)} - INTERVAL 1 MONTH, 'train', 'test')"
    train_test_df = past_df.filter("driver_id IS NOT NULL").select(
        "*", *named_columns(split=split_sql)
    )
    services_df = union_all(
        [train_test_df, future_df.selectExpr("*", "'future' AS split")]
    )
    base_columns = (*ID_COLUMNS, *EFFECT_PRIOR_ROWS, "split")
    quantized_exprs = (
        f"rint({predictor} * {STEPS_PER_UNIT}) / {STEPS_PER_UNIT}"
        for predictor in PREDICTORS
    )
    predictors_sql = f"array({', '.join(quantized_exprs)})"
    features_df = materialize(
        services_df.select(
            *base_columns, *TARGET_COLUMNS, *named_columns(predictors=predictors_sql)
        ),
        "predictors",
    )

    train_df = features_df.filter("split = 'train'")
    formulas = run_concurrently(
        features_df.sparkSession,
        lambda target: _fit_regression(train_df, target),
        TARGET_COLUMNS,
    )
    stack_args = ", ".join(
        f"'{target}', {target}, {formula}"
        for target, formula in zip(TARGET_COLUMNS, formulas, strict=True)
    )
    estimates_df = features_df.selectExpr(
        *base_columns,
        f"stack({len(TARGET_COLUMNS)}, {stack_args}) AS (target, label, estimate)",
    )
    estimates_df = materialize(
        estimates_df.filter("label IS NOT NULL OR split = 'future'"), "estimates"
    )
    for entity_column, prior_rows in EFFECT_PRIOR_ROWS.items():
        estimates_df = _add_entity_effect(estimates_df, entity_column, prior_rows)
    return estimates_df.selectExpr(
        "target",
        *ID_COLUMNS,
        "split",
        "label",
        "least(greatest(estimate, 0), 1) AS probability",
    )


def evaluate_predictions(predictions_df: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of a training-mean baseline for each target and labelled split."""
    grouped = predictions_df.filter("label IS NOT NULL").groupBy("target", "split")
    mse_sql = "avg(pow(probability - label, 2))"
    metrics_df = grouped.agg(
        *named_columns(row_count="count(*)", good_share="avg(label)", error=mse_sql)
    )
    train_mean_sql = (
        "max(if(split = 'train', good_share, NULL)) OVER (PARTITION BY target)"
    )
    return metrics_df.select(
        "*",
        *named_columns(
            baseline_error=f"good_share * (1 - good_share) + pow(good_share - {train_mean_sql}, 2)"
        ),
    )


def _fit_regression(train_df: DataFrame, target: str) -> str:
    """Fit a ridge regression in one pass using the normal equations, and return it as SQL over ``predictors``."""
    labelled_df = train_df.filter(f"{target} IS NOT NULL")
    count, mean = labelled_df.selectExpr(
        "count(*)", f"nvl(avg({target}), 0.5D)"
    ).first()
    if not count or mean in (0, 1):
        return literal(mean)
    # Spark's regParam is relative to the mean loss and the label's standard deviation, so rescale the penalty.
    reg_param = COEFFICIENT_PRIOR_ROWS / count * (mean * (1 - mean)) ** 0.5
    ridge = LinearRegression(
        labelCol=target, solver="normal", standardization=False, regParam=reg_param
    )
    model = ridge.fit(
        labelled_df.select(target, array_to_vector("predictors").alias("features"))
    )
    terms = (
        f"predictors[{index}] * {literal(weight)}"
        for index, weight in enumerate(model.coefficients)
    )
    return " + ".join([*terms, literal(model.intercept)])


def _add_entity_effect(
    estimates_df: DataFrame, entity_column: str, prior_rows: int
) -> DataFrame:
    """Adjust the estimates by each route's or driver's mean training residual, shrunk toward zero."""
    effects_df = (
        estimates_df.filter("split = 'train'")
        .groupBy("target", entity_column)
        .agg(
            *named_columns(
                effect=f"double({exact_sum('label - estimate')}) / (count(*) + {prior_rows})"
            )
        )
    )
    joined_df = skew_lookup_join(
        estimates_df, effects_df, ["target", entity_column], "left"
    )
    return joined_df.selectExpr(
        "* EXCEPT (estimate, effect)", "estimate + nvl(effect, 0) AS estimate"
    )
