"""Schemas of the input tables and the model's feature table.

A schema is an ordered mapping from column name to Spark SQL type.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

ATTRIBUTES: Schema = {
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    **dict.fromkeys(ADD_ONS, "string"),
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "string",
}
NUMERIC_COLUMNS = ("senior_citizen", "tenure", "monthly_charges", "total_charges")
CATEGORICAL_COLUMNS = tuple(name for name in ATTRIBUTES if name not in NUMERIC_COLUMNS)

# The values expected from the billing system in each categorical column.
DOMAINS = {
    "gender": ("Female", "Male"),
    "partner": ("Yes", "No"),
    "dependents": ("Yes", "No"),
    "phone_service": ("Yes", "No"),
    "multiple_lines": ("Yes", "No", "No phone service"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    **dict.fromkeys(ADD_ONS, ("Yes", "No", "No internet service")),
    "contract": ("Month-to-month", "One year", "Two year"),
    "paperless_billing": ("Yes", "No"),
    "payment_method": (
        "Electronic check",
        "Mailed check",
        "Bank transfer (automatic)",
        "Credit card (automatic)",
    ),
    "churn": ("Yes", "No"),
}

CUSTOMERS: Schema = {"customer_id": "string", **ATTRIBUTES}
SUBSCRIBERS: Schema = {**CUSTOMERS, "churn": "string"}
SCORE_REQUESTS: Schema = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "received_at": "timestamp",
    **CUSTOMERS,
}
UPLOAD_LINES: Schema = {
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
}
HOLDOUT_SCORES: Schema = {
    "eval_id": "bigint",
    "model_version": "string",
    "customer_id": "string",
    "actual_churn": "int",
    "p_tree": "double",
    "p_net": "double",
}
LIVE_SCORES: Schema = {
    "score_id": "bigint",
    "customer_id": "string",
    "model_version": "string",
    "scored_at": "timestamp",
    "logged_at": "timestamp",
    "p_tree": "double",
    "p_net": "double",
}
CHURN_OUTCOMES: Schema = {
    "outcome_id": "bigint",
    "customer_id": "string",
    "churn": "string",
    "observed_at": "timestamp",
    "reported_at": "timestamp",
}
TRAINING_LOG: Schema = {
    "run_id": "bigint",
    "model_name": "string",
    "iteration": "int",
    "data_split": "string",
    "auc": "double",
    "log_loss": "double",
}
MODEL_REGISTRY: Schema = {
    "entry_id": "bigint",
    "model_name": "string",
    "model_version": "string",
    "threshold": "double",
    "model_path": "string",
}

TABLES: Mapping[str, Schema] = {
    "subscribers": SUBSCRIBERS,
    "score_requests": SCORE_REQUESTS,
    "upload_lines": UPLOAD_LINES,
    "holdout_scores": HOLDOUT_SCORES,
    "live_scores": LIVE_SCORES,
    "churn_outcomes": CHURN_OUTCOMES,
    "training_log": TRAINING_LOG,
    "model_registry": MODEL_REGISTRY,
}

# The score column of each model, in the logs and in the output of the scoring jobs.
MODEL_SCORES = {"tree": "p_tree", "net": "p_net"}

# The 36 model features in vector order, with their types after encoding and before scaling.
MODEL_FEATURES: Schema = {
    **{name: "int" for name in ATTRIBUTES if name != "paperless_billing"},
    "monthly_charges": "double",
    "total_charges": "double",
    "num_premium_services": "int",
    "auto_payment": "int",
    "paperless_auto": "int",
    "service_bundle": "int",
    "spend_to_tenure_ratio": "double",
    "value_retention_score": "double",
    "senior_with_dependents": "int",
    "partner_no_dependents": "int",
    "high_value_new": "int",
    "contract_ending_risk": "int",
    "spend_vs_peer": "double",
    "price_per_service": "double",
    "service_utilization_rate": "double",
    "risk_factor_count": "int",
    "tenure_spend_interaction": "double",
    "contract_risk_score": "int",
    "spend_increase_recently": "int",
    "customer_segment": "int",
}
FEATURE_NAMES = tuple(MODEL_FEATURES)
MODEL_CATEGORIES = tuple(name for name in CATEGORICAL_COLUMNS if name in MODEL_FEATURES)
TEXT_FEATURES = (*MODEL_CATEGORIES, "service_bundle", "customer_segment")

# The features that are standardised; category codes and flags are left unscaled.
SCALED_FEATURES = (
    "tenure",
    "monthly_charges",
    "total_charges",
    "spend_to_tenure_ratio",
    "value_retention_score",
    "spend_vs_peer",
    "price_per_service",
    "service_utilization_rate",
    "num_premium_services",
    "risk_factor_count",
    "tenure_spend_interaction",
)

ENCODED_TABLE: Schema = {"customer_id": "string", **MODEL_FEATURES, "churn": "int"}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
