"""DuckDB SQL equivalents of the ``profiling`` queries."""

from riskloom.queries.common_sql import (
    is_feature,
    string_column_names,
    union_all,
    without_nan,
)
from riskloom.sources.schemas import RAW_SCHEMAS

_COLUMN_PROFILES = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {index} AS column_index, '{dtype}' AS data_type,
        count(*) AS n_rows, count({name}) AS n_present, {is_feature(name)} AS is_feature
    FROM {without_nan(table)}"""
    for table, schema in RAW_SCHEMAS.items()
    for index, (name, dtype) in enumerate(schema.items())
)


def _unpivot_strings_sql(*tables: str) -> str:
    return union_all(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS value FROM {table} WHERE {name} NOTNULL"
        for table in tables
        for name in string_column_names(table)
    )


SCHEMA_SUMMARY_SQL = f"SELECT * EXCLUDE (is_feature) FROM ({_COLUMN_PROFILES})"

MISSING_VALUE_REPORT_SQL = f"""
SELECT table_name, column_name, n_rows - n_present AS n_missing, (n_rows - n_present) / n_rows AS missing_ratio,
    row_number() OVER (PARTITION BY table_name ORDER BY n_present, column_name)::INT AS missing_rank
FROM ({_COLUMN_PROFILES}) WHERE n_present < n_rows
"""

MISSING_CELL_TOTALS_SQL = f"""
SELECT table_name, sum(n_rows)::BIGINT AS n_cells, sum(n_rows - n_present)::BIGINT AS missing_cells,
    sum(if(is_feature AND 10 * n_present >= 7 * n_rows, n_rows - n_present, 0))::BIGINT AS cells_to_fill
FROM ({_COLUMN_PROFILES}) GROUP BY table_name
"""

TARGET_DISTRIBUTION_SQL = """
SELECT target, count(*) AS n_rows, count(*) / (SELECT count(*) FROM application_train) AS share,
    row_number() OVER (ORDER BY count(*) DESC, target)::INT AS value_rank
FROM application_train GROUP BY target
"""

CATEGORY_DISTRIBUTIONS_SQL = f"""
SELECT table_name, column_name, value, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value) AS value_rank
FROM ({_unpivot_strings_sql("application_train", "previous_application", "bureau_balance")})
GROUP BY table_name, column_name, value
"""

CATEGORY_CARDINALITY_SQL = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(DISTINCT {name}) AS n_levels,
        if(n_levels <= 15, 'one_hot', 'label') AS encoding
    FROM {table}"""
    for table in RAW_SCHEMAS
    for name in string_column_names(table)
)

PREVIEW_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY sk_id_bureau, months_balance NULLS LAST, status NULLS LAST) - 1)::INT
    AS row_index, *
FROM bureau_balance QUALIFY row_index < 5
"""

TRAIN_TEST_LEVEL_AUDIT_SQL = f"""
WITH counts AS (
    SELECT column_name, value, count(*) FILTER (table_name = 'application_train') AS n_train,
        count(*) FILTER (table_name = 'application_test') AS n_test
    FROM ({_unpivot_strings_sql("application_train", "application_test")}) GROUP BY column_name, value)
SELECT *, CASE WHEN n_train > 0 AND n_test > 0 THEN 'both' WHEN n_train > 0 THEN 'train_only' ELSE 'test_only' END
        AS presence,
    n_train > 0 AND rank() OVER (PARTITION BY column_name, n_train > 0 ORDER BY value) = 1 AS first_in_train,
    n_test > 0 AND rank() OVER (PARTITION BY column_name, n_test > 0 ORDER BY value) = 1 AS first_in_test
FROM counts
"""
