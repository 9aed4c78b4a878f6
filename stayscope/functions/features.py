"""Definitions of the engineered features that depend only on a single customer row.

The expressions expect cleaned attributes: numbers are finite and categories are never null.
"""

from stayscope.functions.cleaning import finite_or_zero
from stayscope.schema import ADD_ONS

# Bundle name by internet service and phone service.
SERVICE_BUNDLES = {
    ("No", "No"): "Basic",
    ("No", "Yes"): "PhoneOnly",
    ("DSL", "No"): "DSLOnly",
    ("DSL", "Yes"): "DSLBundle",
    ("Fiber optic", "No"): "FiberOnly",
    ("Fiber optic", "Yes"): "FiberBundle",
}
UNKNOWN_BUNDLE = "Unknown"

# One bucket per year of tenure; the last is open-ended.
TENURE_GROUPS = ("New", "Growing", "Established", "Mature", "Loyal", "Veteran")

# Length of each contract type in months.
CONTRACT_MONTHS = {"Month-to-month": 1, "One year": 12, "Two year": 24}

_MONTH_TO_MONTH = "contract = 'Month-to-month'"
_PAPERLESS = "paperless_billing = 'Yes'"


def _count_true(*conditions: str) -> str:
    return " + ".join(f"int({condition})" for condition in conditions)


def _per_unit(amount: str, units: str) -> str:
    """Divide ``amount`` by ``units``, treating zero units as one."""
    return f"{amount} / IF({units} = 0, 1, {units})"


def _case_when(cases: dict[str, str], otherwise: str = "NULL") -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in cases.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


# Features that other features are built from.
BASE_FEATURES = {
    "num_premium_services": _count_true(*(f"{add_on} = 'Yes'" for add_on in ADD_ONS)),
    "auto_payment": "int(contains(payment_method, 'automatic'))",
}

VALUE_FEATURES = {
    "avg_monthly_spend": _per_unit("total_charges", "tenure"),
    "customer_value_score": finite_or_zero("monthly_charges * tenure"),
    "spend_to_tenure_ratio": _per_unit("monthly_charges", "tenure"),
    "value_retention_score": finite_or_zero(
        "try_divide(total_charges, monthly_charges + 1)"
    ),
    "tenure_spend_interaction": finite_or_zero("tenure * monthly_charges / 100"),
}

SERVICE_FEATURES = {
    "has_fiber_optic": "int(internet_service = 'Fiber optic')",
    "has_dsl": "int(internet_service = 'DSL')",
    "service_bundle": _case_when(
        {
            f"internet_service = '{internet}' AND phone_service = '{phone}'": f"'{bundle}'"
            for (internet, phone), bundle in SERVICE_BUNDLES.items()
        },
        otherwise=f"'{UNKNOWN_BUNDLE}'",
    ),
    "price_per_service": _per_unit("monthly_charges", "num_premium_services"),
    "service_utilization_rate": f"num_premium_services / {len(ADD_ONS)}",
}

CONTRACT_FEATURES = {
    "contract_month": _case_when(
        {
            f"contract = '{contract}'": str(months)
            for contract, months in CONTRACT_MONTHS.items()
        }
    ),
    "paperless_auto": f"int({_PAPERLESS} AND auto_payment = 1)",
    "contract_ending_risk": f"int({_MONTH_TO_MONTH} OR pmod(tenure, 12) = 11)",
}

LIFE_STAGE_FEATURES = {
    "tenure_group": _case_when(
        {
            f"tenure > {12 * year}": f"'{group}'"
            for year, group in reversed(list(enumerate(TENURE_GROUPS)))
        }
    ),
    "is_new_customer": "int(tenure <= 12)",
    "is_at_risk_period": "int(tenure > 12 AND tenure <= 24)",
    "senior_with_dependents": "int(senior_citizen = 1 AND dependents = 'Yes')",
    "partner_no_dependents": "int(partner = 'Yes' AND dependents = 'No')",
}

RISK_FEATURES = {
    "risk_factor_count": _count_true(
        _PAPERLESS,
        _MONTH_TO_MONTH,
        "payment_method = 'Electronic check'",
        "tenure < 12",
        "num_premium_services = 0",
    ),
    "contract_risk_score": f"2 * int({_MONTH_TO_MONTH}) + int({_PAPERLESS})",
    # With zero tenure the historical average is unbounded, so only a negative total (a credit) counts as an increase.
    "spend_increase_recently": (
        "int(coalesce(monthly_charges > try_divide(total_charges, tenure), total_charges < 0))"
    ),
    "customer_segment": _case_when(
        {
            "tenure < 12 AND monthly_charges > 70": "'HighRiskNew'",
            "tenure > 24 AND num_premium_services < 2": "'LowEngagementLoyal'",
            f"{_MONTH_TO_MONTH} AND senior_citizen = 1": "'SeniorFlexible'",
        },
        otherwise="'Standard'",
    ),
}

# All 27 engineered features in feature table column order, including the three peer features.
ENGINEERED_FEATURES = (
    "avg_monthly_spend",
    "customer_value_score",
    "num_premium_services",
    "has_fiber_optic",
    "has_dsl",
    "contract_month",
    "auto_payment",
    "paperless_auto",
    "tenure_group",
    "is_new_customer",
    "is_at_risk_period",
    "service_bundle",
    "spend_to_tenure_ratio",
    "value_retention_score",
    "senior_with_dependents",
    "partner_no_dependents",
    "high_value_new",
    "contract_ending_risk",
    "spend_vs_peer",
    "tenure_vs_peer",
    "price_per_service",
    "service_utilization_rate",
    "risk_factor_count",
    "tenure_spend_interaction",
    "contract_risk_score",
    "spend_increase_recently",
    "customer_segment",
)
