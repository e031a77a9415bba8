"""DuckDB reference SQL for the ``cleaning`` queries."""

from riskloom.queries.common_sql import (
    impute_columns_sql,
    is_feature,
    is_sparse_sql,
    numeric_feature_names,
    statistic_sql,
    string_column_names,
    union_all,
    without_nan,
)
from riskloom.queries.histories_sql import (
    HISTORY_FEATURES,
    RAW_LOANS_WITH_HISTORY,
    impute_by_name_sql,
)
from riskloom.sources.schemas import HISTORY_TABLES, RAW_SCHEMAS


def _impute_table_sql(
    table: str, key_col: str, strategies: dict[str, str], fitted_on: str | None = None
) -> str:
    fit_source_sql = without_nan(fitted_on or table)
    return f"WITH fitted AS {fit_source_sql} SELECT {key_col}, {impute_columns_sql(strategies, 'fitted')} FROM {without_nan(table)}"


def _drop_sparse_summary_sql(table: str) -> str:
    columns = RAW_SCHEMAS[table]
    drop_flags = ", ".join(
        f"{is_feature(name)} AND {is_sparse_sql(name)} AS drops_{name}"
        for name in columns
    )
    complete_row_predicate = " AND ".join(
        f"({name} NOTNULL OR (SELECT drops_{name} FROM flags))" for name in columns
    )
    return f"""
    WITH raw AS {without_nan(table)}, flags AS (SELECT count(*) AS n_rows, {drop_flags} FROM raw)
    SELECT '{table}' AS table_name, n_rows,
        concat_ws(',', {", ".join(f"if(drops_{name}, NULL, '{name}')" for name in columns)}) AS kept_columns,
        concat_ws(',', {", ".join(f"if(drops_{name}, '{name}', NULL)" for name in columns)}) AS dropped_columns,
        (SELECT count(*) FROM raw WHERE {complete_row_predicate}) AS complete_rows
    FROM flags"""


def _column_cleaning_report_sql(table: str, column: str, strategy: str) -> str:
    is_numeric = column in numeric_feature_names(table)
    is_string = column in string_column_names(table)
    return f"""
    WITH raw AS {without_nan(table)},
    profile AS (
        SELECT count(*) AS n_rows, count(*) - count({column}) AS missing_before, NOT {is_sparse_sql(column)} AS kept,
            sum({column if is_numeric else "NULL"}::DOUBLE) AS sum_before
        FROM raw),
    fills AS (
        SELECT *, if(kept, {statistic_sql(strategy, column, "raw") if is_numeric else "NULL"}, NULL)::DOUBLE AS fill_number,
            if(kept, {statistic_sql("mode", column, "raw") if is_string else "NULL"}, NULL)::VARCHAR AS fill_text
        FROM profile)
    SELECT '{table}' AS table_name, '{column}' AS column_name, * EXCLUDE (sum_before),
        if(kept, 0, NULL)::BIGINT AS missing_after, sum_before + missing_before * fill_number AS sum_after
    FROM fills"""


PROJECT_COLUMNS_SQL = f"""
SELECT sk_id_prev, sk_id_curr, amt_annuity, amt_application, amt_credit, amt_goods_price, days_decision
FROM {without_nan("previous_application")}
"""

DROP_SPARSE_COLUMNS_SQL = union_all(map(_drop_sparse_summary_sql, RAW_SCHEMAS))

_NUMBERS = numeric_feature_names("application_train")
_TEXTS = string_column_names("application_train")

IMPUTE_MEAN_APPLICATIONS_SQL = _impute_table_sql(
    "application_train", "sk_id_curr", dict.fromkeys(_NUMBERS, "mean")
)

IMPUTE_MODE_APPLICATIONS_SQL = _impute_table_sql(
    "application_train", "sk_id_curr", dict.fromkeys(_TEXTS, "mode")
)

IMPUTE_MEDIAN_INSTALLMENTS_SQL = _impute_table_sql(
    "installments_payments",
    "sk_id_prev",
    dict.fromkeys(numeric_feature_names("installments_payments"), "median"),
)

IMPUTE_COLUMN_EXTREMES_SQL = _impute_table_sql(
    "bureau",
    "sk_id_bureau",
    dict.fromkeys(["amt_credit_max_overdue", "days_credit_enddate"], "max")
    | dict.fromkeys(["days_enddate_fact", "amt_credit_sum"], "min"),
)

FIT_AND_APPLY_IMPUTER_SQL = _impute_table_sql(
    "application_test",
    "sk_id_curr",
    dict.fromkeys(_NUMBERS, "median") | dict.fromkeys(_TEXTS, "mode"),
    fitted_on="application_train",
)

_LOAN_TERM_COLUMNS = [
    "amt_annuity",
    "amt_application",
    "amt_credit",
    "amt_goods_price",
    "days_decision",
    "cnt_payment",
]

IMPUTE_BY_NAME_RULES_SQL = f"""
WITH loans AS MATERIALIZED ({RAW_LOANS_WITH_HISTORY})
SELECT sk_id_prev, sk_id_curr, {impute_by_name_sql([*_LOAN_TERM_COLUMNS, *HISTORY_FEATURES], "loans")} FROM loans
"""

EXPLORE_AND_CLEAN_APPLICATIONS_SQL = f"""
SELECT column_name, n_rows, missing_before AS n_missing, missing_before / nullif(n_rows, 0) AS missing_ratio,
    NOT kept AS dropped, fill_number, fill_text, missing_after
FROM ({union_all(_column_cleaning_report_sql("application_train", name, "mean") for name in RAW_SCHEMAS["application_train"])})
"""

CLEAN_LOAN_HISTORIES_SQL = union_all(
    _column_cleaning_report_sql(table, name, "median")
    for table in HISTORY_TABLES
    for name in filter(is_feature, RAW_SCHEMAS[table])
)
