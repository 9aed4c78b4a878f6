"""Classification metrics: aggregates over scored rows, and rates derived from confusion matrix counts."""

from stayscope.functions.cleaning import safe_divide
from stayscope.functions.expressions import double

PROBABILITY_CLIP = 1e-7

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
CLASS_COUNTS = {
    "churners": "count_if(actual_churn = 1)",
    "stayers": "count_if(actual_churn = 0)",
}

# Compute F1 directly from the counts so that rounding error does not break ties between thresholds.
RATES = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
}


def confusion_counts(prediction: str, label: str = "actual_churn") -> dict[str, str]:
    """Build aggregates for the four confusion matrix counts from a boolean prediction, ignoring unlabelled rows."""
    return {
        "tp": f"count_if({prediction} AND {label} = 1)",
        "fp": f"count_if({prediction} AND {label} = 0)",
        "fn": f"count_if(NOT {prediction} AND {label} = 1)",
        "tn": f"count_if(NOT {prediction} AND {label} = 0)",
    }


def row_log_loss(probability: str, label: str = "actual_churn") -> str:
    """Compute the per-row log loss, clipping the probability so the loss stays finite at exactly 0 and 1."""
    clipped = f"least(greatest({probability}, {double(PROBABILITY_CLIP)}), {double(1 - PROBABILITY_CLIP)})"
    return f"-ln(IF({label} = 1, {clipped}, 1 - {clipped}))"
