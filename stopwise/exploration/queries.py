"""Exploratory analysis queries on the export in ``folder``. Each computes only the service features it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopwise.exploration import prediction
from stopwise.exploration.frame import (
    FEATURE_TYPES,
    ID_COLUMNS,
    KEY_COLUMN,
    CATEGORICAL_AND_TARGET_COLUMNS,
    NUMERIC_FEATURES,
    TARGET_COLUMNS,
)
from stopwise.exploration.study import Z_SCORE_COLUMNS, Study
from stopwise.models.graph import FUTURE_FEATURE_COLUMNS, Models
from stopwise.operators import gower
from stopwise.operators.distributions import histogram
from stopwise.operators.encoding import with_one_hot
from stopwise.operators.neighbours import explode_neighbours
from stopwise.operators.prototypes import k_prototypes
from stopwise.parameters import DEFAULT_PARAMETERS as DEFAULTS
from stopwise.parameters import ModelParameters
from stopwise.plans import exploration_report
from stopwise.plans.model_build import model_table
from stopwise.runtime.scratch import materialize
from stopwise.scoring.entities import SERVICES
from stopwise.scoring.history import ScoreHistory
from stopwise.scoring.linear import linear_scores
from stopwise.sources.warehouse import Warehouse, open_tables


def exploration_frame(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Return the cleaned categorical, numeric and target columns of each service, ordered by timestamp."""
    return _build_study(spark, folder, parameters).frame.orderBy(
        "timestamp", KEY_COLUMN
    )


def category_shares(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Return the distribution of services by season, month, weekday, hour, driver, operator and route."""
    return _build_study(spark, folder, parameters).category_shares


def target_counts(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Count the good, bad and unknown outcomes for each of the four targets."""
    return _build_study(spark, folder, parameters).target_counts


def numeric_histograms(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Compute histograms and medians of driver app usage and experience."""
    return _build_study(spark, folder, parameters).numeric_histograms


def standardized_numerics(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Standardize the numeric features to mean 0 and standard deviation 1."""
    return _build_study(spark, folder, parameters).standardized.select(
        *ID_COLUMNS, *Z_SCORE_COLUMNS
    )


def one_hot_encoding(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """One-hot encode the categorical and target columns as sparse vectors, dropping each column's first level."""
    return with_one_hot(
        _build_study(spark, folder, parameters).frame, CATEGORICAL_AND_TARGET_COLUMNS
    ).select(*ID_COLUMNS, "vector_size", "positions")


def numeric_neighbours(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Find each service's 15 nearest neighbours by standardized numeric features."""
    return explode_neighbours(
        _build_study(spark, folder, parameters).numeric_neighbours(), KEY_COLUMN
    )


def dice_neighbours(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Find each service's 150 nearest neighbours by Dice distance over categories and outcomes."""
    return explode_neighbours(
        _build_study(spark, folder, parameters).categoric_neighbours(), KEY_COLUMN
    )


def linear_embeddings(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Compute 2D PCA embeddings of the numeric, categorical and combined service features."""
    return _build_study(spark, folder, parameters).linear_embeddings()


def neighbourhood_embeddings(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Compute separate embeddings of the numeric and categorical nearest-neighbour graphs."""
    return _build_study(spark, folder, parameters).neighbourhood_embeddings()


def intersection_union_embeddings(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Compute embeddings of the intersection and the union of the numeric and categorical neighbour graphs."""
    return _build_study(spark, folder, parameters).combined_embeddings()


def explore_services(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Store features and scores, run the full exploration, and return the services with coordinates and clusters."""
    warehouse = Warehouse.temporary(spark)
    feature_table = model_table(warehouse, SERVICES.model)
    feature_table.overwrite(_build_scoring_features(spark, folder, parameters))
    scores = linear_scores(feature_table.read(), SERVICES.weights, SERVICES.key)
    ScoreHistory(warehouse, SERVICES).record(scores, parameters.now)
    return exploration_report.explore_services(warehouse, parameters.now)


def neighbourhood_clusters(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Run density-based clustering on the embedding of the categorical neighbour graph."""
    return _build_study(spark, folder, parameters).neighbourhood_clusters()


def cluster_sizes(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Count the services and core points in each cluster."""
    return exploration_report.cluster_sizes(
        _build_study(spark, folder, parameters).clusters
    )


def outcome_map(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Count outcomes per grid cell of each linear embedding, so they can be plotted at any data volume."""
    study = _build_study(spark, folder, parameters)
    return study.outcome_map(study.linear_embeddings())


def feature_map(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Aggregate scores, categories and numeric features per grid cell of the service embedding."""
    features = materialize(
        _build_scoring_features(spark, folder, parameters), "features"
    )
    return Study(features, parameters.now).feature_map(
        linear_scores(features, SERVICES.weights, [KEY_COLUMN])
    )


def cluster_score_histograms(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Compute the histogram and median of the global score for each service cluster."""
    features = materialize(
        _build_scoring_features(spark, folder, parameters), "features"
    )
    scores = linear_scores(features, SERVICES.weights, [KEY_COLUMN])
    return histogram(
        Study(features, parameters.now).clusters.join(scores, KEY_COLUMN),
        "score_global",
        ["cluster"],
    )


def cluster_numeric_profiles(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Compute box plot statistics of the numeric features for each service cluster."""
    study = _build_study(spark, folder, parameters)
    return study.numeric_profiles(study.clusters)


def cluster_category_profiles(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Compute value counts of the low-cardinality columns for each service cluster."""
    study = _build_study(spark, folder, parameters)
    return study.category_profiles(study.clusters)


def gower_distance_histogram(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Compute the histogram of Gower distances between last month's services, as shares of all pairs."""
    return gower.distance_histogram(
        _build_study(spark, folder, parameters).last_month_points
    )


def gower_density_clusters(
    spark: SparkSession,
    folder: str,
    parameters: ModelParameters = DEFAULTS,
    max_distance: float = 0.25,
) -> DataFrame:
    """Cluster last month's services by single linkage, linking pairs within a Gower distance of ``max_distance``."""
    study = _build_study(spark, folder, parameters)
    return study.last_month.select(*ID_COLUMNS).join(
        gower.single_linkage_clusters(study.last_month_points, max_distance), KEY_COLUMN
    )


def kprototypes_clusters(
    spark: SparkSession,
    folder: str,
    parameters: ModelParameters = DEFAULTS,
    clusters: int = 5,
) -> DataFrame:
    """Cluster last month's services with k-prototypes on their mixed-type features."""
    return k_prototypes(
        _build_study(spark, folder, parameters).last_month,
        ID_COLUMNS,
        CATEGORICAL_AND_TARGET_COLUMNS,
        NUMERIC_FEATURES,
        clusters,
    )


def predict_service_outcomes(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Predict each good outcome's probability for past and future services, training on all but the last month."""
    models = Models(open_tables(spark, folder), parameters)
    past_features = models.service_features([*FUTURE_FEATURE_COLUMNS, *TARGET_COLUMNS])
    return prediction.predict_outcomes(
        past_features, models.features_future_service, parameters.now
    )


def prediction_errors(
    spark: SparkSession, folder: str, parameters: ModelParameters = DEFAULTS
) -> DataFrame:
    """Evaluate each outcome's predictions on the training and holdout sets against a mean baseline."""
    return prediction.evaluate_predictions(
        predict_service_outcomes(spark, folder, parameters)
    )


def _build_study(
    spark: SparkSession, folder: str, parameters: ModelParameters
) -> Study:
    return Study(
        Models(open_tables(spark, folder), parameters).service_features(FEATURE_TYPES),
        parameters.now,
    )


def _build_scoring_features(
    spark: SparkSession, folder: str, parameters: ModelParameters
) -> DataFrame:
    return Models(open_tables(spark, folder), parameters).service_features(
        [*FEATURE_TYPES, *SERVICES.weights.features]
    )
