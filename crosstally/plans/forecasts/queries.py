"""Queries that train a model. Evaluation metrics, where available, are stored in ``quality`` next to ``predictions``."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosstally.layout import Layout
from crosstally.models.alias_matcher import predict_emails
from crosstally.models.expected_hours import estimate_hours, evaluate_estimates
from crosstally.models.mismatch_risk import predict_risk, evaluate_risk_predictions
from crosstally.models.profiles import cluster_profiles
from crosstally.operators.person_days import compare_person_days
from crosstally.plans.defaults import LAYOUT, TARGET_MONTH, resolve_output_folder
from crosstally.sinks.store import TableStore, replace
from crosstally.sources.tables import SourceTables

log = logging.getLogger(__name__)


def learn_alias_matcher(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Predict an email for each unmapped or held-out alias, using a model trained on mapped aliases and names."""
    predictions, metrics = predict_emails(*SourceTables(spark, data_dir, layout).inputs)
    return _persist_predictions(
        predictions,
        metrics,
        resolve_output_folder(spark, output, "learn_alias_matcher"),
    )


def predict_mismatch_risk(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
    month: date = TARGET_MONTH,
) -> DataFrame:
    """Predict each person's probability of a mismatch in ``month``, using a model trained on earlier months."""
    predictions = predict_risk(
        compare_person_days(*SourceTables(spark, data_dir, layout).inputs),
        month.replace(day=1),
    )
    return _persist_predictions(
        predictions,
        evaluate_risk_predictions(predictions),
        resolve_output_folder(spark, output, "predict_mismatch_risk"),
    )


def estimate_secondary_hours(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = LAYOUT,
    output: str | None = None,
    month: date = TARGET_MONTH,
) -> DataFrame:
    """Estimate a month's secondary hours from its primary hours, for accruals."""
    estimates = estimate_hours(
        compare_person_days(*SourceTables(spark, data_dir, layout).inputs),
        month.replace(day=1),
    )
    return _persist_predictions(
        estimates,
        evaluate_estimates(estimates),
        resolve_output_folder(spark, output, "estimate_secondary_hours"),
    )


def cluster_discrepancy_profiles(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT, clusters: int = 5
) -> DataFrame:
    """Cluster people by their discrepancy patterns, so that one fix can be applied per cluster."""
    return cluster_profiles(
        compare_person_days(*SourceTables(spark, data_dir, layout).inputs), clusters
    )


def _persist_predictions(
    predictions: DataFrame, metrics: DataFrame, folder: str
) -> DataFrame:
    store = TableStore(predictions.sparkSession, folder)
    store.commit(predictions=replace(predictions), quality=replace(metrics))
    log.info(
        "Quality of the model in %s: %s", folder, store.read("quality").first().asDict()
    )
    return store.read("predictions")
