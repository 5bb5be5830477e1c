"""Summary of past, last month's and future services per country, as of a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.exploration.frame import CATEGORICAL_FEATURES, IS_COMPLETE, is_last_month
from stopwise.functions.expressions import literal, named_columns
from stopwise.models.graph import Models
from stopwise.operators.joins import union_all
from stopwise.runtime.session import create_small_dataframe
from stopwise.scoring.entities import SERVICES
from stopwise.scoring.linear import linear_scores


def country_overview(models: Models) -> DataFrame:
    """Return one summary row per configured country, with periods relative to ``models.parameters.now``.

    As in the exploratory analysis, last month's services include only those with no missing categorical features.
    """
    parameters = models.parameters
    columns = [
        "country_id",
        "timestamp",
        "perc_stop_on_time_driver",
        *CATEGORICAL_FEATURES,
    ]
    scores = linear_scores(
        models.service_features([*columns, *SERVICES.weights.features]),
        SERVICES.weights,
        columns,
    )
    past = scores.select(
        "country_id",
        "score_global",
        "perc_stop_on_time_driver",
        *named_columns(
            is_past="true",
            is_recent=f"{IS_COMPLETE} AND {is_last_month(parameters.now)}",
        ),
    )
    future = models.features_future_service.select(
        "country_id", "num_past_services_driver", *named_columns(is_past="false")
    )
    countries = create_small_dataframe(
        past.sparkSession, zip(parameters.countries), "country_id BIGINT"
    )
    return (
        union_all([past, future, countries])
        .groupBy(*named_columns(as_of=literal(parameters.now)), "country_id")
        .agg(
            *named_columns(
                past_rows="count_if(is_past)",
                last_month_rows="count_if(is_recent)",
                future_rows="count_if(NOT is_past)",
                mean_score="avg(score_global)",
                last_month_mean_score="avg(score_global) FILTER (WHERE is_recent)",
                past_driver_punctuality="avg(perc_stop_on_time_driver)",
                future_driver_experience="avg(num_past_services_driver)",
            )
        )
    )
