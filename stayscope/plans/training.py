"""Queries that train models on the extract and analyse logged training runs."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.jobs import experiments, training
from stayscope.jobs.preparation import (
    PreparedSplits,
    encode_labelled,
    prepare_training_data,
)
from stayscope.models.boosted import fit_boosted
from stayscope.models.forest import rank_by_forest
from stayscope.operators.training_runs import (
    compute_overfit_gaps,
    find_early_stopping_points,
)
from stayscope.session import new_workspace
from stayscope.sources.tables import read_table, table_path


def prepared_sets(spark: SparkSession, data_dir: str) -> str:
    """Write the preprocessed data splits to a new workspace and return its path."""
    splits_path = new_workspace(spark)
    prepare_training_data(spark, table_path(data_dir, "subscribers"), splits_path)
    return splits_path


def train_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the tree model, returning each labelled customer's score and split."""
    reports = training.train_boosted(
        spark, prepared_sets(spark, data_dir), new_workspace(spark)
    )
    return reports["scores"].drop("threshold")


def boosted_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and log loss for each split across boosting iterations until training stops."""
    splits = PreparedSplits.load(spark, prepared_sets(spark, data_dir))
    return fit_boosted(splits.train, splits.validation).learning_curve(splits.rows)


def boosted_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 36 features by importance in the trained tree model."""
    splits = PreparedSplits.load(spark, prepared_sets(spark, data_dir))
    return training.tree_importance(spark, fit_boosted(splits.train, splits.validation))


def train_network_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the neural network, returning all scores and the business threshold."""
    return training.train_network(
        spark, prepared_sets(spark, data_dir), new_workspace(spark)
    )["scores"]


def network_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neural network's per-epoch metrics and the selected epoch."""
    reports = training.train_network(
        spark, prepared_sets(spark, data_dir), new_workspace(spark), evaluate=False
    )
    return reports["history"]


def network_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features with the largest first-layer weights in the saved neural network."""
    reports = training.train_network(
        spark, prepared_sets(spark, data_dir), new_workspace(spark), evaluate=False
    )
    return reports["importance"]


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on the same split and evaluate them on the same test set."""
    return training.train_and_compare(
        spark, table_path(data_dir, "subscribers"), new_workspace(spark)
    )


def cross_validate_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled customer's out-of-fold tree score from five-fold cross-validation."""
    return experiments.cross_validate(
        spark, prepared_sets(spark, data_dir), new_workspace(spark)
    )


def tune_boosted_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two tree depths and two learning rates on the validation set and save the best model."""
    return experiments.tune_boosted(
        spark, prepared_sets(spark, data_dir), new_workspace(spark)
    )


def train_simplified_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled customer with tree models trained on ten features and on all 36."""
    return experiments.train_simplified(
        spark, prepared_sets(spark, data_dir), new_workspace(spark)
    )


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 36 features by importance in class-balanced and unweighted random forests and select 15."""
    return rank_by_forest(encode_labelled(read_table(spark, data_dir, "subscribers")))


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between training and held-out AUC at each logged run's best iteration."""
    return compute_overfit_gaps(read_table(spark, data_dir, "training_log"))


def early_stopping_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each logged run's early stopping point and the best iteration to restore."""
    return find_early_stopping_points(read_table(spark, data_dir, "training_log"))
