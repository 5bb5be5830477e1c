"""Job that runs the exploratory analysis and writes the data for each chart in the service report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from stopwise.exploration.study import Study
from stopwise.functions.expressions import named_columns
from stopwise.operators.distributions import histogram
from stopwise.plans.model_build import model_table
from stopwise.runtime.session import run_concurrently
from stopwise.scoring.entities import SERVICES
from stopwise.scoring.history import ScoreHistory
from stopwise.sources.table import Table
from stopwise.sources.warehouse import Warehouse


def report_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table that stores the named report dataset."""
    return warehouse.table(f"exploration/{name}")


def explore_services(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Write the report tables from service features and their latest scores. Return the stored clustered services."""
    study = Study(model_table(warehouse, SERVICES.model).read(), now)
    scored = ScoreHistory(warehouse, SERVICES).attach_latest(
        study.clusters, SERVICES.key
    )
    report_table(warehouse, "points").overwrite(
        scored.select(*study.clusters.columns, "score_global")
    )
    points = report_table(warehouse, "points").read()
    # Count each score twice: in its own cluster, and under a null cluster for the overall histogram.
    exploded_scores = points.selectExpr(
        "explode(array(cluster, NULL)) AS cluster", "score_global"
    )
    score_histograms = histogram(exploded_scores, "score_global", ["cluster"])
    builders = {
        "category_shares": lambda: study.category_shares,
        "target_counts": lambda: study.target_counts,
        "numeric_histograms": lambda: study.numeric_histograms,
        "cluster_sizes": lambda: cluster_sizes(points),
        "score_histogram": lambda: score_histograms.filter("cluster IS NULL").drop(
            "cluster"
        ),
        "cluster_score_histograms": lambda: score_histograms.filter(
            "cluster IS NOT NULL"
        ),
    }
    list(
        run_concurrently(
            warehouse.spark,
            lambda name: report_table(warehouse, name).overwrite(builders[name]()),
            builders,
        )
    )
    return points


def cluster_sizes(points: DataFrame) -> DataFrame:
    """Count the points and core points in each cluster."""
    return points.groupBy("cluster").agg(
        *named_columns(row_count="count(*)", core_count="count_if(is_core)")
    )
