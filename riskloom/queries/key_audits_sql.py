"""DuckDB SQL equivalents of the ``key_audits`` queries."""

from riskloom.queries.common_sql import union_all
from riskloom.sources.schemas import FOREIGN_KEYS

_RELATION_CTES = {
    child: f"""WITH child AS (SELECT {key} AS id FROM {child}),
        parent AS ({union_all(f"SELECT {key} AS id FROM {parent}" for parent in parents)})"""
    for child, (key, parents) in FOREIGN_KEYS.items()
}

ORPHAN_KEYS_SQL = union_all(
    f"""{ctes}
    SELECT '{child}' AS child_table, id AS key_value, count(*) AS n_rows
    FROM child ANTI JOIN parent USING (id) WHERE id NOTNULL GROUP BY id"""
    for child, ctes in _RELATION_CTES.items()
)

RELATION_KEY_COVERAGE_SQL = union_all(
    f"""{ctes}
    SELECT '{child}' AS child_table,
        (SELECT count(DISTINCT id) FROM child SEMI JOIN parent USING (id)) AS common_keys,
        (SELECT count(DISTINCT id) FROM parent ANTI JOIN child USING (id)) AS parent_only_keys,
        (SELECT count(DISTINCT id) FROM child ANTI JOIN parent USING (id)) AS child_only_keys,
        (SELECT count(id) FROM child SEMI JOIN parent USING (id)) AS matched_rows,
        (SELECT count(id) FROM child ANTI JOIN parent USING (id)) AS orphan_rows,
        (SELECT count(*) FROM child WHERE id ISNULL) AS null_key_rows"""
    for child, ctes in _RELATION_CTES.items()
)

FEATURE_KEY_AUDIT_SQL = union_all(
    f"""SELECT '{side}' AS side, count(*) AS n_ids, least(count(*), 10)::INT AS n_examples,
        coalesce(array_to_string(list(sk_id_curr ORDER BY sk_id_curr)[1:10], ','), '') AS examples
    FROM (SELECT sk_id_curr FROM {left_table} EXCEPT SELECT sk_id_curr FROM {right_table})"""
    for side, left_table, right_table in (
        ("features_only", "previous_application", "application_train"),
        ("train_only", "application_train", "previous_application"),
    )
)

CLIENTS_WITHOUT_HISTORY_SQL = union_all(
    f"""SELECT '{source}' AS source, sk_id_curr
    FROM (SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test)
    ANTI JOIN {source} USING (sk_id_curr)"""
    for source in ("bureau", "previous_application")
)

CLIENTS_IN_ALL_SOURCES_SQL = union_all(
    f"""SELECT '{split}' AS split, sk_id_curr FROM application_{split}
    WHERE sk_id_curr IN (SELECT sk_id_curr FROM bureau INTERSECT SELECT sk_id_curr FROM previous_application)"""
    for split in ("train", "test")
)
