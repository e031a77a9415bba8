"""DuckDB SQL equivalents of the ``selection`` queries that don't depend on a random forest."""

from riskloom.queries.common_sql import numeric_feature_names, union_all, without_nan

_CORRELATIONS = union_all(
    f"""SELECT '{name}' AS feature, if(isfinite(corr({name}, target)), abs(corr({name}, target)), 0) AS strength
    FROM {without_nan("application_train")}"""
    for name in numeric_feature_names("application_train")
)

FEATURE_SELECTION_RULES_SQL = f"""
WITH shares AS (
    SELECT feature, coalesce(strength / nullif(sum(strength) OVER (), 0), 0) AS importance FROM ({_CORRELATIONS})),
ranked AS (
    SELECT *, (row_number() OVER best_first)::INT AS feature_rank,
        sum(importance) OVER best_first AS cumulative_importance
    FROM shares WINDOW best_first AS (ORDER BY importance DESC, feature))
SELECT *, cumulative_importance <= 0.8 AS by_cumulative, feature_rank <= 6 AS by_top,
    importance > 0.005 AS by_threshold
FROM ranked
"""
