"""DuckDB reference SQL for the ``encoding`` queries."""

from riskloom.queries.common_sql import (
    is_sparse_sql,
    numeric_feature_names,
    statistic_sql,
    string_column_names,
    union_all,
    without_nan,
)


def _packed_indicators_sql(
    table: str, key_exprs: str, vocabulary_table: str, skipped: int
) -> str:
    string_cols = string_column_names(vocabulary_table)
    vocabulary_queries = {
        name: f"(SELECT coalesce(list_sort(list_distinct(list({name})))[{skipped + 1}:], []) FROM {vocabulary_table})"
        for name in string_cols
    }
    bit_exprs = (
        f"array_to_string([if(level = {name}, '1', '0') FOR level IN levels_{name}], '')"
        for name in string_cols
    )
    active_exprs = (
        f"if(list_contains(levels_{name}, {name}), '{name}_' || {name}, NULL)"
        for name in string_cols
    )
    return f"""
    SELECT {key_exprs}, concat({", ".join(bit_exprs)}) AS bits, concat_ws('|', {", ".join(active_exprs)}) AS active
    FROM (SELECT *, {", ".join(f"{vocabulary_queries[name]} AS levels_{name}" for name in string_cols)} FROM {table})"""


def _encoded_columns_sql(table: str) -> str:
    """Build a query for the name, sort key and sum of each column after drop-first one-hot encoding."""
    numeric_queries = (
        f"""SELECT '{name}' AS column_name, [0, {index}] AS place, coalesce(sum({name}::DOUBLE), 0) AS total
        FROM {without_nan(table)}"""
        for index, name in enumerate(numeric_feature_names(table))
    )
    indicator_queries = (
        f"""SELECT '{name}_' || {name}, [1, {index}], count(*)
        FROM {table} WHERE {name} > (SELECT min({name}) FROM {table}) GROUP BY {name}"""
        for index, name in enumerate(string_column_names(table))
    )
    return union_all([*numeric_queries, *indicator_queries])


ONE_HOT_PREVIOUS_APPLICATIONS_SQL = _packed_indicators_sql(
    "previous_application", "sk_id_prev", "previous_application", skipped=0
)

ONE_HOT_APPLICATIONS_SQL = union_all(
    _packed_indicators_sql(
        f"application_{split}",
        f"'{split}' AS split, sk_id_curr",
        "application_train",
        skipped=1,
    )
    for split in ("train", "test")
)

ALIGN_TEST_TO_TRAIN_SQL = f"""
WITH train AS ({_encoded_columns_sql("application_train")}), test AS ({_encoded_columns_sql("application_test")})
SELECT column_name, if(test.total ISNULL, 'added', 'kept') AS action,
    (row_number() OVER (ORDER BY train.place, column_name) - 1)::INT AS column_index,
    coalesce(test.total, 0) AS test_sum
FROM train LEFT JOIN test USING (column_name)
UNION ALL
SELECT column_name, 'dropped', NULL, NULL FROM test ANTI JOIN train USING (column_name)
"""

LABEL_ENCODE_LENDERS_SQL = """
SELECT sk_id_bureau, lender_code,
    if(lender_code ISNULL, NULL, dense_rank() OVER (ORDER BY lender_code NULLS LAST) - 1) AS code
FROM bureau
"""

ENCODE_BY_CARDINALITY_SQL = union_all(
    f"""WITH coded AS (
        SELECT *, dense_rank() OVER (ORDER BY level) - 1 AS code
        FROM (SELECT sk_id_bureau, coalesce({name}, {statistic_sql("mode", name, "bureau")}) AS level FROM bureau))
    SELECT sk_id_bureau, '{name}' AS column_name, if(max(code) OVER () < 15, '{name}_' || level, '{name}') AS feature,
        if(max(code) OVER () < 15, 1, code) AS value
    FROM coded WHERE (SELECT NOT {is_sparse_sql(name)} FROM bureau)"""
    for name in string_column_names("bureau")
)
