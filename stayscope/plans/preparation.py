"""Queries for each preprocessing step, from the raw extract to model input."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.expressions import aggregate
from stayscope.jobs import preparation
from stayscope.jobs.scoring import SPOT_CHECK_SIZE, preprocess_customers
from stayscope.models.peers import PeerMeans
from stayscope.models.scaler import Scaler, scaling_report
from stayscope.models.vocabulary import Vocabulary
from stayscope.operators.cleaning import (
    clean,
    fill_with_medians,
    labelled,
    with_row_features,
)
from stayscope.operators.sampling import (
    balanced_weight_expr,
    positive_class_weight_expr,
    count_classes,
    sample_rows,
)
from stayscope.schema import FEATURE_NAMES, MODEL_CATEGORIES, SCALED_FEATURES
from stayscope.session import new_workspace
from stayscope.sources.tables import read_table, table_path


def _read_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def _fit_category_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.fit(clean(_read_subscribers(spark, data_dir)), MODEL_CATEGORIES)


def _fit_and_save_state(spark: SparkSession, data_dir: str) -> str:
    state_path = new_workspace(spark)
    preparation.fit_preprocessor(_read_subscribers(spark, data_dir), state_path)
    return state_path


def clean_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse total charges, fill missing values with zero and encode the label as 0/1."""
    return preparation.clean_extract(
        _read_subscribers(spark, data_dir), new_workspace(spark)
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the numeric columns with the exact median instead of zero."""
    return fill_with_medians(_read_subscribers(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the ordinal encoding of the 16 categorical features."""
    return preparation.fit_vocabulary(
        _read_subscribers(spark, data_dir), new_workspace(spark)
    )


def encode_new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode request categories with the vocabulary fitted on subscribers, mapping unseen values to 0."""
    encoded_df = _fit_category_vocabulary(spark, data_dir).encode(
        clean(_read_requests(spark, data_dir)), "unseen_values"
    )
    return encoded_df.select(
        "request_id", "customer_id", *MODEL_CATEGORIES, "unseen_values"
    ).distinct()


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary request categories with request count, customer count and first-seen time."""
    unseen_df = _fit_category_vocabulary(spark, data_dir).unseen_values(
        clean(_read_requests(spark, data_dir)),
        ["request_id", "customer_id", "requested_at"],
    )
    return aggregate(
        unseen_df,
        ["column_name", "category"],
        {
            "requests": "count(DISTINCT request_id)",
            "customers": "count(DISTINCT customer_id)",
            "first_seen": "min(requested_at)",
        },
    )


def encode_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 36 numeric features and the label to CSV and read them back."""
    return preparation.export_encoded_table(
        _read_subscribers(spark, data_dir), new_workspace(spark)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a stratified 64/16/20 train/validation/test split and return each labelled customer's assignment."""
    splits_df = preparation.split_extract(
        _read_subscribers(spark, data_dir), new_workspace(spark)
    )
    return splits_df.selectExpr("customer_id", "churn AS actual_churn", "data_split")


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, class balance and overlap of the three saved splits."""
    return preparation.audit_splits(
        preparation.split_extract(
            _read_subscribers(spark, data_dir), new_workspace(spark)
        )
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled customer's sample weight for the tree model and for class-balanced training."""
    labelled_df = labelled(_read_subscribers(spark, data_dir))
    class_counts = count_classes(labelled_df)
    return labelled_df.selectExpr(
        "customer_id",
        "churn AS actual_churn",
        f"{positive_class_weight_expr(class_counts)} AS tree_weight",
        f"{balanced_weight_expr(class_counts)} AS balanced_weight",
    )


def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten subscribers."""
    return sample_rows(_read_subscribers(spark, data_dir), SPOT_CHECK_SIZE)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each subscriber's 11 numeric features to z-scores."""
    return preparation.standardise(
        _read_subscribers(spark, data_dir), new_workspace(spark)
    )


def scaling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scaled feature distributions between training data and requests to detect drift."""
    training_df = with_row_features(_read_subscribers(spark, data_dir))
    peer_means = PeerMeans.fit(training_df)
    training_df = peer_means.transform(training_df).selectExpr(
        "'training' AS dataset", *SCALED_FEATURES
    )
    requests_df = peer_means.transform(
        with_row_features(_read_requests(spark, data_dir))
    ).selectExpr("request_id", *SCALED_FEATURES)
    combined_df = training_df.unionByName(
        requests_df.distinct().selectExpr("'new' AS dataset", *SCALED_FEATURES)
    )
    return scaling_report(
        Scaler.fit(training_df, SCALED_FEATURES).transform(combined_df),
        SCALED_FEATURES,
        "dataset",
    )


def fit_preprocessing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted upper quartile, bundle means and scaler statistics after a save/load round trip."""
    preprocessor = preparation.load_preprocessor(
        spark, _fit_and_save_state(spark, data_dir)
    )
    return preprocessor.statistics().filter("statistic != 'overall_mean'")


def preprocess_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform requests into model input using only the saved preprocessing state."""
    return preprocess_customers(
        _read_requests(spark, data_dir),
        _fit_and_save_state(spark, data_dir),
        new_workspace(spark),
    )


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the encoded and scaled training and test splits."""
    splits = preparation.prepare_training_data(
        spark, table_path(data_dir, "subscribers"), new_workspace(spark)
    )
    return splits.stored.selectExpr(
        "customer_id", "data_split", *FEATURE_NAMES, "churn"
    )
