"""DuckDB SQL equivalents of the ``histories`` queries."""

from collections.abc import Iterable

from riskloom.queries.common_sql import (
    impute_columns_sql,
    format_list,
    numeric_feature_names,
    statistic_sql,
    string_column_names,
    union_all,
    without_nan,
)

_MONTH_FEATURES = ["months_balance_min", "months_balance_max", "months_balance_mean"]
_DAYS_PAST_DUE_FEATURES = [
    "sk_dpd_mean",
    "sk_dpd_max",
    "sk_dpd_def_mean",
    "sk_dpd_def_max",
]
_SHARED_FEATURES = [*_MONTH_FEATURES, *_DAYS_PAST_DUE_FEATURES]
_TERM_FEATURES = [
    *("cnt_instalment_mean", "cnt_instalment_median", "cnt_instalment_max"),
    *(
        "cnt_instalment_future_mean",
        "cnt_instalment_future_median",
        "cnt_instalment_future_min",
    ),
]
_CARD_AMOUNT_FEATURES = [
    "amt_balance_mean",
    "amt_balance_max",
    "amt_credit_limit_actual_mean",
    "amt_credit_limit_actual_max",
]
_POS_CASH_FEATURES = [*_MONTH_FEATURES, *_TERM_FEATURES, *_DAYS_PAST_DUE_FEATURES]
_CREDIT_CARD_FEATURES = [
    *_MONTH_FEATURES,
    *_CARD_AMOUNT_FEATURES,
    *_DAYS_PAST_DUE_FEATURES,
]
_PAYMENT_FEATURES = [
    *("num_instalment_version_nunique", "num_instalment_number_max"),
    *("days_instalment_mean", "days_instalment_min", "days_instalment_max"),
    *("days_entry_payment_mean", "days_entry_payment_min", "days_entry_payment_max"),
    *(
        "amt_instalment_sum",
        "amt_instalment_mean",
        "amt_payment_sum",
        "amt_payment_mean",
    ),
]

# Maps each joined feature name to its qualified column in the source rollup.
_JOINED_COLUMNS = {
    **{
        f"{name}_x" if name in _SHARED_FEATURES else name: f"pos.{name}"
        for name in _POS_CASH_FEATURES
    },
    **{
        f"{name}_y" if name in _SHARED_FEATURES else name: f"cards.{name}"
        for name in _CREDIT_CARD_FEATURES
    },
    **{name: f"payments.{name}" for name in _PAYMENT_FEATURES},
}
HISTORY_FEATURES = [
    name for name in _JOINED_COLUMNS if name not in _CARD_AMOUNT_FEATURES
]

_APPLICATION_FEATURES = {
    **dict.fromkeys(["days_decision", "hour_appr_process_start"], "min"),
    **dict.fromkeys(
        ["amt_annuity", "amt_credit", "amt_application", "amt_goods_price"], "mean"
    ),
    "sellerplace_area": "median",
    "cnt_payment": "mean",
}
_WEEKDAYS = [
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
    "SUNDAY",
]
_COUNTED_CATEGORIES = [
    *(("weekday_appr_process_start", day) for day in _WEEKDAYS),
    *(("name_client_type", client_type) for client_type in ("Repeater", "Refreshed")),
]


def _feature_aggregate_sql(feature: str) -> str:
    column, _, agg = feature.rpartition("_")
    overrides = {
        "nunique": f"count(DISTINCT {column})",
        "sum": f"coalesce(sum({column}), 0)",
    }
    return overrides.get(agg, f"{agg}({column}::DOUBLE)")


def _rollup_sql(features: Iterable[str], table: str) -> str:
    select_list = ", ".join(
        f"{_feature_aggregate_sql(name)} AS {name}" for name in features
    )
    return f"SELECT sk_id_prev, {select_list} FROM {table} WHERE sk_id_prev NOTNULL GROUP BY sk_id_prev"


def _join_histories_sql(
    applications: str, pos_cash: str, card_balances: str, payments: str
) -> str:
    return f"""
    SELECT applications.*, {", ".join(f"{source} AS {name}" for name, source in _JOINED_COLUMNS.items())}
    FROM {applications} AS applications
    LEFT JOIN ({_rollup_sql(_POS_CASH_FEATURES, pos_cash)}) AS pos USING (sk_id_prev)
    LEFT JOIN ({_rollup_sql(_CREDIT_CARD_FEATURES, card_balances)}) AS cards USING (sk_id_prev)
    LEFT JOIN ({_rollup_sql(_PAYMENT_FEATURES, payments)}) AS payments USING (sk_id_prev)"""


def impute_by_name_sql(columns: Iterable[str], table: str) -> str:
    """Build a select list that imputes nulls, choosing each column's strategy from its name."""

    def fill_value_sql(name: str) -> str:
        if "amt_" in name or name.endswith("_nunique"):
            return "0"
        if "_mean" in name or "_median" in name or "days_" in name:
            return statistic_sql("median", name, table)
        return next(
            (
                statistic_sql(agg, name, table)
                for agg in ("max", "min")
                if f"_{agg}" in name
            ),
            "NULL",
        )

    return ", ".join(
        f"coalesce({name}, {fill_value_sql(name)}) AS {name}" for name in columns
    )


def _impute_median_sql(table: str) -> str:
    strategies = dict.fromkeys(numeric_feature_names(table), "median") | dict.fromkeys(
        string_column_names(table), "mode"
    )
    return f"(WITH raw AS {without_nan(table)} SELECT COLUMNS('^sk_id_'), {impute_columns_sql(strategies, 'raw')} FROM raw)"


_TABLES = (
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)
RAW_LOANS_WITH_HISTORY = _join_histories_sql(*map(without_nan, _TABLES))

POS_CASH_ROLLUP_SQL = _rollup_sql(_POS_CASH_FEATURES, without_nan("pos_cash_balance"))
CREDIT_CARD_ROLLUP_SQL = _rollup_sql(
    _CREDIT_CARD_FEATURES, without_nan("credit_card_balance")
)
INSTALLMENTS_ROLLUP_SQL = _rollup_sql(
    _PAYMENT_FEATURES, without_nan("installments_payments")
)

ROLLUP_AVAILABLE_COLUMNS_SQL = union_all(
    f"""SELECT '{spec}' AS spec, sk_id_prev, '{name}' AS feature, {_feature_aggregate_sql(name)} AS value
    FROM {without_nan("credit_card_balance")} GROUP BY sk_id_prev"""
    for spec, features in (
        ("pos_cash", _SHARED_FEATURES),
        ("credit_card", _CREDIT_CARD_FEATURES),
    )
    for name in features
)

LOAN_HISTORY_JOIN_SQL = f"SELECT sk_id_prev, sk_id_curr, {format_list('{0}', _JOINED_COLUMNS)} FROM ({RAW_LOANS_WITH_HISTORY})"

PAYMENTS_OF_TEST_CLIENTS_SQL = f"""
SELECT * FROM {without_nan("installments_payments")}
WHERE sk_id_prev IN (SELECT sk_id_prev FROM previous_application JOIN application_test USING (sk_id_curr))
"""

PREVIOUS_LOAN_AGGREGATES = {
    **{name: f"{agg}({name})" for name, agg in _APPLICATION_FEATURES.items()},
    **{
        f"{name}_{value.lower()}": f"count(*) FILTER ({name} = '{value}')"
        for name, value in _COUNTED_CATEGORIES
    },
    **{
        name: f"{_JOINED_COLUMNS[name].rpartition('_')[2]}({name})"
        for name in HISTORY_FEATURES
    },
    "num_instalment_version_nunique": "sum(num_instalment_version_nunique)::BIGINT",
}

PREVIOUS_LOAN_FEATURES_SQL = f"""
WITH loans AS MATERIALIZED ({_join_histories_sql(*map(_impute_median_sql, _TABLES))})
SELECT sk_id_curr, {", ".join(f"{aggregate} AS {name}" for name, aggregate in PREVIOUS_LOAN_AGGREGATES.items())}
FROM (
    SELECT sk_id_curr, weekday_appr_process_start, name_client_type,
        {impute_by_name_sql([*_APPLICATION_FEATURES, *HISTORY_FEATURES], "loans")}
    FROM loans)
GROUP BY sk_id_curr
"""
