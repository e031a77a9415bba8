"""DuckDB reference SQL for the ``bureau`` queries."""

from riskloom.queries.common_sql import (
    impute_columns_sql,
    format_list,
    union_all,
    without_nan,
)

_LOAN_TERM_COLUMNS = [
    "days_credit",
    "days_credit_enddate",
    "days_credit_update",
    "amt_credit_sum",
    "amt_credit_sum_debt",
]
_RAW_LOANS = without_nan("bureau")
_IMPUTED_TERMS = impute_columns_sql(dict.fromkeys(_LOAN_TERM_COLUMNS, "mean"), "raw")
_IMPUTED_LOANS = f"(WITH raw AS {_RAW_LOANS} SELECT sk_id_bureau, sk_id_curr, {_IMPUTED_TERMS} FROM raw)"


def loan_delays_sql(
    balance_table: str = "bureau_balance", divisor: str = "count(*)"
) -> str:
    """Build a query for the row count and delay features of each loan with balance records."""
    return f"""
    SELECT sk_id_bureau, count(*) AS n_rows, max(score) AS max_delay, avg(score) AS avg_delay,
        count(*) FILTER (score > 0) / nullif({divisor}, 0) AS unpaid_ratio
    FROM (SELECT *, coalesce(list_position(['1', '2', '3', '4', '5'], status), 0)::BIGINT AS score FROM {balance_table})
    GROUP BY sk_id_bureau"""


def _join_delays_sql(loans_sql: str, divisor: str = "count(*)") -> str:
    feature_exprs = format_list(
        "coalesce({0}, 0) AS {0}",
        [*_LOAN_TERM_COLUMNS, "max_delay", "avg_delay", "unpaid_ratio"],
    )
    return f"""
    SELECT sk_id_bureau, sk_id_curr, {feature_exprs}
    FROM {loans_sql} LEFT JOIN ({loan_delays_sql(divisor=divisor)}) USING (sk_id_bureau)"""


def _client_rollup_sql(loans_sql: str) -> str:
    return f"""
    SELECT sk_id_curr, max(max_delay) AS max_delay, avg(avg_delay) AS avg_delay, avg(unpaid_ratio) AS unpaid_ratio,
        min(days_credit)::DOUBLE AS days_credit, max(days_credit_enddate) AS days_credit_enddate,
        max(days_credit_update)::DOUBLE AS days_credit_update, sum(amt_credit_sum) AS amt_credit_sum,
        sum(amt_credit_sum_debt) AS amt_credit_sum_debt
    FROM ({loans_sql}) GROUP BY sk_id_curr"""


LOAN_DELINQUENCY_SQL = f"SELECT * EXCLUDE (n_rows) FROM ({loan_delays_sql()})"

LOAN_UNPAID_MONTHS_SQL = """
SELECT sk_id_bureau, count(months_balance) AS total_months,
    count(*) FILTER (status IN ('1', '2', '3', '4', '5')) AS unpaid_months,
    unpaid_months / nullif(total_months, 0) AS unpaid_ratio
FROM bureau_balance GROUP BY sk_id_bureau
"""

BUREAU_LOANS_WITH_DELAYS_SQL = _join_delays_sql(_RAW_LOANS)

CLIENT_BUREAU_ROLLUP_SQL = _client_rollup_sql(BUREAU_LOANS_WITH_DELAYS_SQL)

BUREAU_FEATURES_SQL = _client_rollup_sql(_join_delays_sql(_IMPUTED_LOANS))

BUREAU_FEATURES_LABELLED_SQL = f"""
SELECT * FROM ({_client_rollup_sql(_join_delays_sql(_IMPUTED_LOANS, divisor="count(months_balance)"))})
SEMI JOIN application_train USING (sk_id_curr)
"""

LABEL_BUREAU_LOANS_SQL = f"""
SELECT sk_id_bureau, sk_id_curr, target, credit_type, days_credit, amt_credit_sum, amt_credit_sum_debt
FROM {_RAW_LOANS} JOIN application_train USING (sk_id_curr)
"""

APPLICATIONS_WITH_BUREAU_SQL = union_all(
    f"""SELECT '{split}' AS split, sk_id_curr, {label} AS target, amt_income_total, amt_credit, ext_score_2,
        features.* EXCLUDE (sk_id_curr)
    FROM {without_nan(f"application_{split}")} JOIN ({BUREAU_FEATURES_SQL}) AS features USING (sk_id_curr)"""
    for split, label in (("train", "target"), ("test", "NULL"))
)

DEFAULT_RATE_BY_DELINQUENCY_SQL = f"""
WITH clients AS (
    SELECT target,
        CASE WHEN count(bureau.sk_id_bureau) = 0 THEN 'no_loans' WHEN count(max_delay) = 0 THEN 'no_reports'
            ELSE 'delay_' || max(max_delay) END AS segment
    FROM application_train LEFT JOIN bureau USING (sk_id_curr) LEFT JOIN ({loan_delays_sql()}) USING (sk_id_bureau)
    GROUP BY sk_id_curr, target)
SELECT segment, count(*) AS n_clients, sum(target)::BIGINT AS n_defaults, avg(target) AS default_rate,
    count(*) / (SELECT count(*) FROM application_train) AS client_share
FROM clients GROUP BY segment
"""

CLIENT_DEBT_RUNNING_TOTAL_SQL = f"""
SELECT *, row_number() OVER by_debt AS debt_rank, (sum(debt_cents) OVER by_debt)::BIGINT AS running_cents
FROM (
    SELECT sk_id_curr, sum(round(coalesce(amt_credit_sum_debt, 0) * 100)::BIGINT)::BIGINT AS debt_cents
    FROM {_RAW_LOANS} GROUP BY sk_id_curr)
WINDOW by_debt AS (ORDER BY debt_cents DESC, sk_id_curr)
"""
