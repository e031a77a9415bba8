"""DuckDB SQL equivalents of the ``sampling`` queries that don't depend on random sampling."""

BALANCED_CLASS_WEIGHTS_SQL = """
SELECT sk_id_curr, target,
    count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight
FROM application_train
"""
