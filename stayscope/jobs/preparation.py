"""Jobs that turn the raw extract into features, training sets and preprocessing state."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.cleaning import parse_training_label
from stayscope.functions.expressions import aggregate, with_columns
from stayscope.functions.features import ENGINEERED_FEATURES
from stayscope.models.peers import PeerMeans, PeerStatistics
from stayscope.models.preprocessing import Encoder, Preprocessor
from stayscope.models.scaler import Scaler, scaling_report
from stayscope.models.vocabulary import VOCABULARY_SCHEMA, Vocabulary
from stayscope.operators.cleaning import (
    clean,
    find_bad_values,
    labelled,
    get_unlabelled_rows,
    with_row_features,
)
from stayscope.operators.ordering import over
from stayscope.operators.sampling import SEED, stratified_split_expr
from stayscope.schema import (
    ENCODED_TABLE,
    SCALED_FEATURES,
    SUBSCRIBERS,
    TEXT_FEATURES,
    Schema,
)
from stayscope.session import materialize, new_workspace, run_concurrently
from stayscope.sources.files import FILE_STATES, list_data_files, exists
from stayscope.sources.outputs import (
    get_latest_version,
    new_version,
    publish,
    read_parquet_table,
    write_table,
)
from stayscope.sources.tables import (
    conform_to_schema,
    read_csv,
    read_extract,
    create_small_dataframe,
    write_csv,
)

PREPARED_SPLITS_SCHEMA: Schema = {
    **ENCODED_TABLE,
    **dict.fromkeys(SCALED_FEATURES, "double"),
    "is_validation": "boolean",
    "data_split": "string",
}


def _conform_extract(subscribers: DataFrame) -> DataFrame:
    return conform_to_schema(subscribers, SUBSCRIBERS, "the labelled extract")


def validate_extract(subscribers: DataFrame, output: str) -> DataFrame:
    """Publish ``findings``, a report of all missing and out-of-domain values."""
    return publish(
        {"findings": find_bad_values(_conform_extract(subscribers))}, output
    )["findings"]


def clean_extract(subscribers: DataFrame, output: str) -> DataFrame:
    """Return the cleaned extract with a 0/1 label, and publish the ``unlabelled`` rows as a report."""
    subscribers = _conform_extract(subscribers)
    publish(
        {"unlabelled": get_unlabelled_rows(subscribers.select("customer_id", "churn"))},
        output,
    )
    return with_columns(clean(subscribers), {"churn": parse_training_label("churn")})


def build_feature_table(subscribers: DataFrame, output: str) -> DataFrame:
    """Publish ``features``: all 27 engineered features, without encoding or scaling."""
    row_features_df = with_row_features(_conform_extract(subscribers))
    features_df = (
        PeerStatistics.fit(row_features_df)
        .transform(row_features_df)
        .select("customer_id", *ENGINEERED_FEATURES)
    )
    return publish({"features": features_df}, output)["features"]


def fit_vocabulary(subscribers: DataFrame, output: str) -> DataFrame:
    """Publish ``vocabulary``, which maps each categorical value to its code. Frequencies are stored but not returned."""
    vocabulary = Vocabulary.fit(
        with_row_features(_conform_extract(subscribers)), TEXT_FEATURES
    )
    return publish({"vocabulary": vocabulary.table}, output)["vocabulary"].drop(
        "frequency"
    )


def load_vocabulary(
    spark: SparkSession, location: str, columns: Sequence[str] = TEXT_FEATURES
) -> Vocabulary:
    """Load the latest vocabulary at ``location``, whether published alone, with a preprocessor or with a model."""
    version_dir = get_latest_version(spark, location, "vocabulary")
    return Vocabulary(
        read_parquet_table(spark, f"{version_dir}/vocabulary", VOCABULARY_SCHEMA),
        tuple(columns),
    )


def standardise(subscribers: DataFrame, output: str) -> DataFrame:
    """Return the numeric features as z-scores over all rows, and publish the fitted ``scaler``."""
    row_features_df = with_row_features(_conform_extract(subscribers))
    unscaled_df = (
        PeerMeans.fit(row_features_df)
        .transform(row_features_df)
        .select("customer_id", *SCALED_FEATURES)
    )
    scaler = Scaler.fit(unscaled_df, SCALED_FEATURES)
    stats = [
        (name, scaler.means[name], scaler.deviations[name]) for name in SCALED_FEATURES
    ]
    stats_df = create_small_dataframe(
        subscribers.sparkSession,
        stats,
        {"feature": "string", "mean": "double", "std": "double"},
    )
    publish({"scaler": stats_df}, output)
    return scaler.transform(unscaled_df)


def fit_preprocessor(subscribers: DataFrame, output: str) -> None:
    """Fit the preprocessor on all rows and publish its full state."""
    preprocessor = Preprocessor.fit(_conform_extract(subscribers))
    with new_version(subscribers.sparkSession, output) as version_dir:
        preprocessor.save(version_dir)


def load_preprocessor(spark: SparkSession, location: str) -> Preprocessor:
    """Load the latest preprocessor published by :func:`fit_preprocessor` or :func:`prepare_training_data`."""
    return Preprocessor.load(
        spark, get_latest_version(spark, location, "preprocessing state")
    )


def encode_labelled(
    subscribers: DataFrame, encoder: Encoder | None = None
) -> DataFrame:
    """Encode the labelled rows as the 36 numeric features, with the label as the last column.

    If no encoder is given, one is fitted on all rows, including unlabelled ones.
    """
    subscribers = _conform_extract(subscribers)
    return (
        (encoder or Encoder.fit(subscribers))
        .transform(labelled(subscribers))
        .selectExpr(*ENCODED_TABLE)
    )


def export_encoded_table(subscribers: DataFrame, output: str) -> DataFrame:
    """Publish ``encoded`` as CSV and unlabelled rows as ``quarantine``, then read back and return the CSV."""
    spark = subscribers.sparkSession
    subscribers = _conform_extract(subscribers)
    with new_version(spark, output) as version_dir:
        run_concurrently(
            spark,
            lambda: write_csv(encode_labelled(subscribers), f"{version_dir}/encoded"),
            lambda: write_table(
                get_unlabelled_rows(subscribers), f"{version_dir}/quarantine"
            ),
        )
    return read_csv(spark, f"{version_dir}/encoded", ENCODED_TABLE).fillna(
        "", ["customer_id"]
    )


def split_extract(subscribers: DataFrame, output: str, seed: int = SEED) -> DataFrame:
    """Publish the labelled rows as ``sets``, partitioned into train, validation and test splits."""
    labelled_df = labelled(_conform_extract(subscribers))
    with new_version(subscribers.sparkSession, output) as version_dir:
        splits_df = with_columns(
            labelled_df, {"data_split": stratified_split_expr(labelled_df, seed=seed)}
        )
        return write_table(splits_df, f"{version_dir}/sets", ["data_split"])


def audit_splits(sets: DataFrame) -> DataFrame:
    """Report the size, class balance and customer overlap of stored splits. ``leaked`` is 0 for disjoint splits."""
    split_label_pairs = [
        (split, label) for split in ("train", "validation", "test") for label in (0, 1)
    ]
    membership_structs = ", ".join(
        f"""struct('{split}' AS data_split, {label} AS actual_churn,
            count_if(data_split = '{split}' AND churn = {label}) AS row_count,
            count_if(data_split != '{split}') > 0 AS elsewhere)"""
        for split, label in split_label_pairs
    )
    customers_df = aggregate(
        sets, ["customer_id"], {"memberships": f"array({membership_structs})"}
    )
    return aggregate(
        customers_df.selectExpr("inline(memberships)").filter("row_count > 0"),
        ["data_split", "actual_churn"],
        {
            "row_count": "sum(row_count)",
            "customers": "count(*)",
            "leaked": "count_if(elsewhere)",
        },
    ).selectExpr(
        "data_split",
        "actual_churn",
        "row_count",
        "customers",
        f"row_count / sum(row_count) {over(['data_split'])} AS class_share",
        "leaked",
    )


@dataclass(frozen=True)
class PreparedSplits:
    """The stored output of :func:`prepare_training_data`, used as input for training."""

    folder: str
    stored: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load the latest complete version at ``location``."""
        version_dir = get_latest_version(spark, location, "training sets")
        return cls(
            version_dir,
            read_parquet_table(spark, f"{version_dir}/sets", PREPARED_SPLITS_SCHEMA),
        )

    def made_from(self, extract: str) -> bool:
        """Return whether the extract's file metadata matches the source manifest of these splits."""
        spark = self.stored.sparkSession
        manifest_path = f"{self.folder}/source"
        return exists(spark, manifest_path) and sorted(
            read_parquet_table(spark, manifest_path).collect()
        ) == list_data_files(spark, extract)

    def preprocessor(self) -> Preprocessor:
        """Load the preprocessor that produced these splits."""
        return Preprocessor.load(self.stored.sparkSession, self.folder)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the validation subset of the training set as a separate split."""
        split_expr = "IF(is_validation, 'validation', data_split)"
        return with_columns(
            self.stored, {"data_split": split_expr, "actual_churn": "churn"}
        )

    @property
    def train(self) -> DataFrame:
        """The training rows, excluding the validation subset."""
        return self.stored.filter("data_split = 'train' AND NOT is_validation")

    @property
    def validation(self) -> DataFrame:
        """The validation rows, used for early stopping and threshold selection."""
        return self.stored.filter("data_split = 'train' AND is_validation")


def prepare_training_data(
    spark: SparkSession, extract: str, output: str, seed: int = SEED
) -> PreparedSplits:
    """Build the datasets and preprocessing state for training and scoring from the raw extract.

    Publishes the following as a single version:

    - ``sets``: encoded and scaled rows, partitioned into train and test. A fifth of the training
      set is flagged ``is_validation`` so that all models use the same split.
    - ``statistics`` and ``vocabulary``: the preprocessing state. The scaler is fitted without test rows.
    - ``encoded``: the unscaled table as CSV.
    - ``quarantine``: the rows without a valid label.
    - ``scaling``: mean, standard deviation and range of the scaled features in each split.
    - ``source``: a manifest of the extract's files, with their sizes and timestamps.
    """
    manifest_df = create_small_dataframe(
        spark, list_data_files(spark, extract), FILE_STATES
    )
    subscribers = _conform_extract(read_extract(spark, extract))
    labels_df = labelled(subscribers.select("customer_id", "churn"))
    encoder, split_expr = run_concurrently(
        spark,
        lambda: Encoder.fit(subscribers),
        lambda: stratified_split_expr(materialize(labels_df), seed=seed),
    )
    # Materialize to parse and encode only once; the scaler, splits and CSV all read this table.
    encoded_df = write_table(
        encode_labelled(subscribers, encoder), new_workspace(spark)
    )
    splits_df = with_columns(
        encoded_df.selectExpr("*", f"{split_expr} AS data_split"),
        {
            "is_validation": "data_split = 'validation'",
            "data_split": "IF(data_split = 'test', 'test', 'train')",
        },
    )

    def scale_and_write_splits(version_dir: str) -> None:
        scaler = Scaler.fit(splits_df.filter("data_split = 'train'"), SCALED_FEATURES)
        Preprocessor(encoder, scaler).save(version_dir)
        scaled_df = write_table(
            scaler.transform(splits_df), f"{version_dir}/sets", ["data_split"]
        )
        write_table(
            scaling_report(scaled_df, SCALED_FEATURES, "data_split"),
            f"{version_dir}/scaling",
        )

    with new_version(spark, output) as version_dir:
        run_concurrently(
            spark,
            lambda: scale_and_write_splits(version_dir),
            lambda: write_csv(encoded_df, f"{version_dir}/encoded"),
            lambda: write_table(
                get_unlabelled_rows(subscribers), f"{version_dir}/quarantine"
            ),
            lambda: write_table(manifest_df, f"{version_dir}/source"),
        )
    return PreparedSplits.load(spark, output)
