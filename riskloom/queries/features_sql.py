"""DuckDB SQL equivalents of the ``features`` queries that need no matrix decomposition."""

from riskloom.plans.bureau import BUREAU_FEATURES
from riskloom.plans.feature_tables import STANDARD_APPLICATION_FEATURES
from riskloom.queries.bureau_sql import BUREAU_FEATURES_SQL
from riskloom.queries.common_sql import (
    impute_columns_sql,
    format_list,
    numeric_feature_names,
    union_all,
    without_nan,
)
from riskloom.queries.histories_sql import (
    PREVIOUS_LOAN_AGGREGATES,
    PREVIOUS_LOAN_FEATURES_SQL,
)

_NUMERIC_COLUMNS = numeric_feature_names("application_train")
_SHARED_FEATURES = set(STANDARD_APPLICATION_FEATURES) & set(PREVIOUS_LOAN_AGGREGATES)

# Maps each final feature name to its qualified source column.
FINAL_FEATURES = {
    **{
        f"{name}_x" if name in _SHARED_FEATURES else name: f"own.{name}"
        for name in STANDARD_APPLICATION_FEATURES
    },
    **{name: f"outside.{name}" for name in BUREAU_FEATURES},
    **{
        f"{name}_y" if name in _SHARED_FEATURES else name: f"earlier.{name}"
        for name in PREVIOUS_LOAN_AGGREGATES
    },
}

_APPLICATIONS = union_all(f"""WITH raw AS {without_nan(f"application_{split}")}
    SELECT '{split}' AS split, sk_id_curr, {label} AS target,
        {impute_columns_sql(dict.fromkeys(STANDARD_APPLICATION_FEATURES, "mean"), "raw")}
    FROM raw""" for split, label in (("train", "target"), ("test", "NULL")))


def _feature_tables_sql(join_type: str, gap: str) -> str:
    features = ", ".join(
        f"coalesce({source}, {gap}) AS {name}"
        for name, source in FINAL_FEATURES.items()
    )
    return f"""
    SELECT split, sk_id_curr, target, {features}
    FROM ({_APPLICATIONS}) AS own
    {join_type} JOIN ({BUREAU_FEATURES_SQL}) AS outside USING (sk_id_curr)
    {join_type} JOIN ({PREVIOUS_LOAN_FEATURES_SQL}) AS earlier USING (sk_id_curr)"""


FINAL_FEATURE_TABLES_SQL = _feature_tables_sql("LEFT", gap="0")

COMPLETE_FEATURE_TABLES_SQL = _feature_tables_sql("INNER", gap="NULL")

ASSEMBLE_FEATURE_MATRIX_SQL = union_all(
    f"""SELECT sk_id_curr, target, {index} AS feature_index, '{name}' AS feature, coalesce({name}, 0)::DOUBLE AS value
    FROM {without_nan("application_train")}"""
    for index, name in enumerate(_NUMERIC_COLUMNS)
)

_STANDARDIZE_TEMPLATE = """({0} - (SELECT avg({0}) FROM train))
    / (SELECT if(min({0}) = max({0}), 1, stddev_pop({0})) FROM train) AS {0}"""

STANDARDIZE_APPLICATIONS_SQL = union_all(
    f"""WITH train AS {without_nan("application_train")}
    SELECT '{split}' AS split, sk_id_curr, {format_list(_STANDARDIZE_TEMPLATE, _NUMERIC_COLUMNS)} FROM {without_nan(f"application_{split}")}"""
    for split in ("train", "test")
)
