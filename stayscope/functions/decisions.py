"""SQL expressions that derive predictions and risk levels from churn probabilities, and evaluate the predictions."""

from stayscope.functions.expressions import double

DEFAULT_THRESHOLD = 0.55
RISK_BAND_WIDTH = 0.2

Threshold = float | str
"""A fixed threshold, or the name of a column of per-row thresholds."""


def _threshold_expr(threshold: Threshold) -> str:
    if isinstance(threshold, str):
        return threshold
    if not 0 <= threshold <= 1:
        raise ValueError(
            f"a decision threshold must lie between 0 and 1, not {threshold}"
        )
    return double(threshold)


def is_probability(*scores: str) -> str:
    """Check whether every score is in [0, 1]. Never true for null or NaN."""
    return (
        "(" + " AND ".join(f"{score} >= 0 AND {score} <= 1" for score in scores) + ")"
    )


def is_flagged(probability: str, threshold: Threshold = DEFAULT_THRESHOLD) -> str:
    """Check whether the customer is predicted to churn, i.e. the probability is strictly above the threshold."""
    return f"({probability} > {_threshold_expr(threshold)})"


def risk_level(probability: str, threshold: Threshold = DEFAULT_THRESHOLD) -> str:
    """Assign one of four risk bands around the threshold, or null if the probability is null.

    A probability equal to the threshold is High Risk although it is not flagged.
    """
    cutoff = _threshold_expr(threshold)
    band_width = double(RISK_BAND_WIDTH)
    return f"""CASE
        WHEN {probability} >= {cutoff} + {band_width} THEN 'Very High Risk'
        WHEN {probability} >= {cutoff} THEN 'High Risk'
        WHEN {probability} >= {cutoff} - {band_width} THEN 'Medium Risk'
        WHEN {probability} IS NOT NULL THEN 'Low Risk' END"""


def decision_columns(
    probability: str, threshold: Threshold = DEFAULT_THRESHOLD
) -> dict[str, str]:
    """Build expressions for the prediction, its confidence (distance from the threshold) and the risk level."""
    return {
        "predicted_churn": f"int({is_flagged(probability, threshold)})",
        "confidence": f"abs({probability} - {_threshold_expr(threshold)})",
        "risk_level": risk_level(probability, threshold),
    }


def verdict_columns(
    predicted: str = "predicted_churn", actual: str = "actual_churn"
) -> dict[str, str]:
    """Build expressions for whether a 0/1 prediction is correct and for its confusion matrix cell (or Unknown)."""
    return {
        "correct_prediction": f"coalesce({predicted} = {actual}, false)",
        "prediction_status": f"""CASE
            WHEN {predicted} = {actual} THEN IF({predicted} = 1, 'TP', 'TN')
            WHEN {predicted} != {actual} THEN IF({predicted} = 1, 'FP', 'FN')
            ELSE 'Unknown' END""",
    }
