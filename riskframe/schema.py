"""Schemas and column groups for the lender's tables."""

from collections.abc import Mapping

ATTRIBUTES = {
    "code_gender": "string",
    "flag_own_car": "string",
    "flag_own_realty": "string",
    "cnt_children": "int",
    "amt_income_total": "double",
    "name_income_type": "string",
    "name_education_type": "string",
    "name_family_status": "string",
    "name_housing_type": "string",
    "days_birth": "int",
    "days_employed": "int",
    "flag_mobil": "int",
    "flag_work_phone": "int",
    "flag_phone": "int",
    "flag_email": "int",
    "occupation_type": "string",
    "cnt_fam_members": "double",
}
TEXT_ATTRIBUTES = tuple(name for name, dtype in ATTRIBUTES.items() if dtype == "string")
NUMERIC_ATTRIBUTES = tuple(
    name for name, dtype in ATTRIBUTES.items() if dtype != "string"
)

# Text attributes with a fixed set of categories. Occupation is free text and may take new values.
CATEGORICALS = tuple(name for name in TEXT_ATTRIBUTES if name != "occupation_type")

# Models use age and experience level instead of the raw day counts, and ignore two phone flags.
_NON_FEATURE_ATTRIBUTES = ("days_birth", "days_employed", "flag_mobil", "flag_phone")
FEATURES = (
    *(name for name in ATTRIBUTES if name not in _NON_FEATURE_ATTRIBUTES),
    "age",
    "experience_level",
)

# A risk level's index is both its class code and the index of its probability column.
RISK_LEVEL_NAMES = ("High Risk", "Medium Risk", "No Risk")
PROBABILITY_COLUMNS = ("p_high", "p_medium", "p_none")

APPLICATION_SCHEMA = {"id": "bigint", **ATTRIBUTES}
HISTORY_SCHEMA = {"id": "bigint", "months_balance": "int", "status": "string"}
FILE_LINE_SCHEMA = {"file_id": "bigint", "line_no": "bigint", "raw_line": "string"}

TABLE_SCHEMAS = {
    "applications": {"row_id": "bigint", **APPLICATION_SCHEMA},
    "credit_history": HISTORY_SCHEMA,
    "application_lines": FILE_LINE_SCHEMA,
    "history_lines": FILE_LINE_SCHEMA,
    "history_updates": {
        "update_id": "bigint",
        **HISTORY_SCHEMA,
        "reported_at": "timestamp",
    },
    "scoring_requests": {
        "request_id": "bigint",
        "submitted_at": "timestamp",
        **APPLICATION_SCHEMA,
    },
    "training_samples": {
        "sample_id": "bigint",
        **dict.fromkeys(FEATURES, "int"),
        "risk_level": "string",
    },
    "prediction_log": {
        "case_id": "bigint",
        "model_name": "string",
        "fold_no": "int",
        "true_class": "int",
        "predicted_class": "int",
        "p0": "double",
        "p1": "double",
        "p2": "double",
        "logged_at": "timestamp",
    },
    "weight_schemes": {"scheme_name": "string", "status": "string", "weight": "double"},
    "saved_codes": {
        "feature": "string",
        "code": "bigint",
        "text_value": "string",
        "number_value": "double",
    },
    "saved_nodes": {
        "tree_no": "bigint",
        "node_no": "bigint",
        "target": "string",
        "feature": "string",
        "threshold": "double",
        "left_no": "bigint",
        "right_no": "bigint",
        "weights": "array<double>",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
