"""Prepare feature DataFrames for MLlib and extract predicted probabilities."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.errors import TrainingDataError
from stayscope.models.saved_trees import SavedTrees
from stayscope.models.tree_scoring import tree_probability
from stayscope.operators.sampling import count_classes
from stayscope.session import materialize

_MIN_ROWS_PER_TASK = 8_000
_MAX_ROWS_PER_TASK = 2_000_000
_MIN_ROWS_TO_PACK = 100_000
# With fewer trees, the overhead of loading their nodes and sending rows to Python outweighs the gain.
_MIN_TREES_TO_BATCH = 64


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the dense vector column ``features``. Encoded categories are treated as numeric, not categorical."""
    values = F.expr(f"array({', '.join(f'double({name})' for name in feature_cols)})")
    return df.withColumn("features", array_to_vector(values))


def with_probability(model: Transformer, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted churn probability and drop the classifier's other output columns."""
    scored = model.transform(df)
    model_cols = set(scored.columns) - set(df.columns)
    return scored.withColumn(output_col, vector_to_array("probability")[1]).drop(
        *model_cols
    )


def predict(
    model: Transformer, df: DataFrame, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the predicted churn probability to preprocessed rows."""
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    match stages:
        case [GBTClassificationModel() as gbt] if (
            gbt.getNumTrees >= _MIN_TREES_TO_BATCH
        ):
            return df.withColumn(
                output_col,
                tree_probability(SavedTrees.save(df.sparkSession, gbt), feature_cols),
            )
    return with_probability(
        model, with_feature_vector(df, feature_cols), output_col
    ).drop("features")


def require_both_classes(df: DataFrame, dataset_name: str) -> Mapping[int, int]:
    """Return the class counts, raising ``TrainingDataError`` if either class is missing."""
    counts = count_classes(df)
    missing_classes = [
        name
        for label, name in enumerate(("stayers", "churners"))
        if label not in counts
    ]
    if missing_classes:
        raise TrainingDataError(
            f"the {dataset_name} set has no {' and no '.join(missing_classes)}"
        )
    return counts


def task_count(num_rows: int, row_cost: int = 1) -> int:
    """Return the number of training tasks. ``row_cost`` is the work per row, relative to a single tree.

    The count affects the fitted model, so it does not depend on cluster size. To limit scheduling overhead,
    it grows with the square root of the total work until tasks reach their maximum row count.
    """
    return max(
        math.ceil(math.sqrt(num_rows * row_cost / _MIN_ROWS_PER_TASK)),
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
        1,
    )


def should_pack(num_rows: int) -> bool:
    """Return whether to train on packed blocks. On smaller inputs, scheduling overhead dominates the runtime."""
    return num_rows >= _MIN_ROWS_TO_PACK


def repartition_deterministically(
    df: DataFrame, num_partitions: int, key_cols: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Hash-partition and sort by ``key_cols`` to get a balanced, deterministic layout.

    Estimators sample by position, so a fixed layout makes a seed reproduce the same model regardless of
    input file layout, cluster configuration or executor loss.
    """
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def materialize_training_rows(
    df: DataFrame, num_partitions: int, key_cols: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Apply :func:`repartition_deterministically` and materialize the result for MLlib's repeated passes."""
    return materialize(repartition_deterministically(df, num_partitions, key_cols))
