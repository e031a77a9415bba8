"""SQL fragments for expressions applied to every column of a wide table.

A ``selectExpr`` with a hundred fragments is planned in milliseconds, whereas the same projection built from
``Column`` objects takes thousands of calls into the JVM.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Scalar = bool | int | float | str | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal. Strings are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, int):
        return str(value)
    return f"double('{float(value)!r}')"


def array_of(elements: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(elements)})"


def nan_to_null_exprs(df: DataFrame) -> dict[str, str]:
    """Map each column name to a SQL expression that selects it with NaN replaced by null."""
    return {
        name: (
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("float", "double")
            else quoted(name)
        )
        for name, dtype in df.dtypes
    }


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` generator that emits one row per mapping of output column name to SQL expression."""
    structs = (
        "struct("
        + ", ".join(f"{expr} AS {quoted(name)}" for name, expr in row.items())
        + ")"
        for row in rows
    )
    return f"inline({array_of(structs)})"
