"""Helpers for building the DuckDB reference SQL used in tests.

The generated SELECT statements and expressions expect views with the same names as the raw tables.
"""

from collections.abc import Iterable, Mapping

from riskloom.sources.schemas import ID_PREFIX, LABEL_COL, RAW_SCHEMAS


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def format_list(template: str, names: Iterable[str]) -> str:
    """Substitute each name for ``{0}`` in the template and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def is_feature(column: str) -> bool:
    return not column.startswith(ID_PREFIX) and column != LABEL_COL


def numeric_feature_names(table: str) -> list[str]:
    """Return the numeric column names of a raw table, excluding IDs and the label."""
    return [
        name
        for name, dtype in RAW_SCHEMAS[table].items()
        if dtype != "string" and is_feature(name)
    ]


def string_column_names(table: str) -> list[str]:
    return [name for name, dtype in RAW_SCHEMAS[table].items() if dtype == "string"]


def without_nan(table: str) -> str:
    """Build a subquery that replaces NaN with null in a raw table."""
    column_exprs = (
        f"if(isnan({name}), NULL, {name}) AS {name}" if dtype == "double" else name
        for name, dtype in RAW_SCHEMAS[table].items()
    )
    return f"(SELECT {', '.join(column_exprs)} FROM {table})"


def statistic_sql(statistic: str, column: str, relation: str) -> str:
    """Build a scalar subquery for the mean, median, minimum, maximum or mode of a column."""
    if statistic == "mode":
        return f"(SELECT {column} FROM {relation} WHERE {column} NOTNULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    return f"(SELECT {statistic}({column}::DOUBLE) FROM {relation})"


def impute_columns_sql(strategies: Mapping[str, str], fitted_on: str) -> str:
    """Build a select list that imputes each column with its statistic computed over ``fitted_on``."""
    return ", ".join(
        f"coalesce({name}, {statistic_sql(strategy, name, fitted_on)}) AS {name}"
        for name, strategy in strategies.items()
    )


def is_sparse_sql(column: str) -> str:
    """Build an aggregate expression that is true if more than 30% of a column's values are null."""
    return f"(10 * (count(*) - count({column})) > 3 * count(*))"
