"""Queries that evaluate earlier releases on their holdout scores and tune their thresholds."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.blending import all_blends
from stayscope.functions.cleaning import fill_missing_category
from stayscope.functions.decisions import is_probability
from stayscope.functions.expressions import with_columns
from stayscope.functions.metrics import RATES
from stayscope.jobs.evaluation import store_policy_decisions, store_threshold_table
from stayscope.operators import evaluation, thresholds
from stayscope.operators.joins import detect_hot_keys, salted_join
from stayscope.schema import MODEL_SCORES
from stayscope.session import new_workspace
from stayscope.sources.tables import read_table

_RELEASE_KEYS = ("model_version",)
_MODEL_KEYS = ("model_version", "model")


def _read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.unpivot_model_scores(
        _read_holdout(spark, data_dir), MODEL_SCORES, _RELEASE_KEYS
    )


def _read_paired_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_holdout(spark, data_dir).filter(
        f"actual_churn IN (0, 1) AND {is_probability('p_tree', 'p_net')}"
    )


def _sweep_holdout_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.sweep_thresholds(_read_model_scores(spark, data_dir), _MODEL_KEYS)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts, accuracy, precision, recall and F1 at the default threshold."""
    return evaluation.compute_confusion_metrics(
        _read_model_scores(spark, data_dir), _MODEL_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return evaluation.compute_exact_auc(
        _read_model_scores(spark, data_dir), _MODEL_KEYS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC to within 0.005. This is cheap enough for frequent monitoring."""
    return evaluation.compute_approximate_auc(
        _read_model_scores(spark, data_dir), _MODEL_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves, with one point per distinct score."""
    return evaluation.compute_curve_points(
        _read_model_scores(spark, data_dir), _MODEL_KEYS
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean binary log-loss."""
    return evaluation.compute_mean_log_loss(
        _read_model_scores(spark, data_dir), _MODEL_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each model's metrics at the 17 thresholds from 0.10 to 0.90."""
    return store_threshold_table(_read_holdout(spark, data_dir), new_workspace(spark))


def threshold_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best-F1, balanced and business thresholds."""
    return thresholds.select_policy_thresholds(
        _sweep_holdout_thresholds(spark, data_dir), _MODEL_KEYS
    )


def threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's metrics at its business threshold with the 0.5 baseline."""
    return thresholds.compute_business_impact(
        _sweep_holdout_thresholds(spark, data_dir), _MODEL_KEYS
    )


def cost_optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's lowest-cost threshold when a false negative costs 2, 5 or 10 times a false positive."""
    return thresholds.find_cost_optimal_thresholds(
        _sweep_holdout_thresholds(spark, data_dir), _MODEL_KEYS
    )


def policy_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the network's decisions for each holdout customer under all four threshold policies."""
    return store_policy_decisions(_read_holdout(spark, data_dir), new_workspace(spark))


def ensemble_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-F1 threshold for each release and blend rule."""
    return thresholds.search_blends(_read_paired_scores(spark, data_dir), _RELEASE_KEYS)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models and all five blends on the same customers for each release."""
    scores = evaluation.unpivot_model_scores(
        _read_paired_scores(spark, data_dir), MODEL_SCORES | all_blends(), _RELEASE_KEYS
    )
    return evaluation.compute_metrics(scores, _MODEL_KEYS).selectExpr(
        *_MODEL_KEYS, "churners + stayers AS row_count", *RATES, "auc"
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each release's two models disagree and which is correct, to show what blending can add."""
    return evaluation.compute_model_disagreement(
        _read_paired_scores(spark, data_dir), _RELEASE_KEYS
    )


def metrics_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall by contract type, to show where it underperforms."""
    holdout = _read_holdout(spark, data_dir)
    contracts = read_table(spark, data_dir, "subscribers").select(
        "customer_id", "contract"
    )
    joined = salted_join(
        holdout, contracts, "customer_id", detect_hot_keys(holdout, "customer_id")
    )
    scores = evaluation.unpivot_model_scores(
        with_columns(joined, {"contract": fill_missing_category("contract")}),
        MODEL_SCORES,
        [*_RELEASE_KEYS, "contract"],
    )
    return evaluation.compute_confusion_metrics(
        scores, [*_MODEL_KEYS, "contract"]
    ).drop("accuracy")
