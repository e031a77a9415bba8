"""DuckDB SQL equivalents of the ``models`` queries that don't depend on a fitted model."""

from riskloom.queries.common_sql import union_all, without_nan

# Compute AUC with the rank-sum (Mann-Whitney U) formula; tied scores get their mean rank.
ROC_AUC_OF_SCORES_SQL = union_all(
    f"""SELECT '{score_name}' AS score_name, '{segment}' AS segment,
        count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
        (sum(mean_rank * target) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT target,
            rank() OVER (ORDER BY {score_name} DESC) + (count(*) OVER (PARTITION BY {score_name}) - 1) / 2 AS mean_rank
        FROM {without_nan("application_train")}
        WHERE {score_name} NOTNULL AND '{segment}' IN ('all', name_contract_type))"""
    for score_name in ("ext_score_1", "ext_score_2", "ext_score_3")
    for segment in ("all", "Cash", "Revolving")
)
