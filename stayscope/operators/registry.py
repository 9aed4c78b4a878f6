"""Queries on the model registry, a table that gets one entry each time a model is saved."""

from pyspark.sql import DataFrame, Row

from stayscope.errors import MissingArtifactError
from stayscope.functions.decisions import is_probability
from stayscope.functions.expressions import aggregate, text
from stayscope.schema import MODEL_SCORES


def get_latest_models(registry: DataFrame) -> DataFrame:
    """Return each model's latest complete entry, so the path and threshold come from the same record."""
    entry_columns = [name for name in registry.columns if name != "model_name"]
    is_complete = f"model_path != '' AND {is_probability('threshold')}"
    latest_expr = f"max_by(struct({', '.join(entry_columns)}), IF({is_complete}, struct(model_version, entry_id), NULL))"
    return aggregate(registry, ["model_name"], {"entry": latest_expr}).selectExpr(
        "model_name", "entry IS NOT NULL AS available", "entry.*"
    )


def require_model(registry: DataFrame, name: str) -> Row:
    """Return a model's latest complete entry, or raise ``MissingArtifactError`` if it has none."""
    entry = (
        get_latest_models(registry.filter(f"model_name = {text(name)}"))
        .filter("available")
        .first()
    )
    if entry is None:
        raise MissingArtifactError(
            f"no completely saved version of model {name!r}; train it first"
        )
    return entry


def get_release_thresholds(registry: DataFrame) -> DataFrame:
    """Return each model's latest valid threshold per version, as ``tree_threshold`` and ``net_threshold``."""
    return aggregate(
        registry.filter(is_probability("threshold")),
        ["model_version"],
        {
            f"{model}_threshold": f"max_by(threshold, IF(model_name = {text(model)}, entry_id, NULL))"
            for model in MODEL_SCORES
        },
    )
