"""DuckDB SQL equivalents of the ``streams`` queries after all input has been processed."""

from riskloom.queries.bureau_sql import loan_delays_sql
from riskloom.queries.csv_exchange_sql import ACCEPTED_APPLICATIONS_SQL


def client_delays_sql(balance_table: str = "bureau_balance") -> str:
    """Build a query for each bureau client's loan count, monthly report count and delinquency features."""
    return f"""
    SELECT sk_id_curr, count(*) AS n_loans, coalesce(sum(n_rows), 0)::BIGINT AS n_reports,
        coalesce(max(max_delay), 0) AS max_delay, avg(coalesce(avg_delay, 0)) AS avg_delay,
        avg(coalesce(unpaid_ratio, 0)) AS unpaid_ratio
    FROM bureau LEFT JOIN ({loan_delays_sql(balance_table)}) USING (sk_id_bureau) GROUP BY sk_id_curr"""


LATEST_APPLICATIONS_SQL = f"""
SELECT * EXCLUDE (line_id), line_id, count(*) OVER (PARTITION BY sk_id_curr) AS n_versions
FROM ({ACCEPTED_APPLICATIONS_SQL}) QUALIFY line_id = max(line_id) OVER (PARTITION BY sk_id_curr)
"""

LOAN_DELAYS_SQL = loan_delays_sql()

CLIENT_DELAYS_SQL = client_delays_sql()
