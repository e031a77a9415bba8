"""Strict CSV parsing for string columns.

Spark's ``from_csv`` repairs invalid quoting and accepts numbers such as ``1d`` or ``Infinity``, so it cannot
distinguish valid lines from malformed ones. These expressions can, and still run inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens produced by spreadsheets and pandas.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"[^"]*+(?:""[^"]*+)*+\z'
_NUMBER_PATTERNS = {
    "bigint": r"\A *+[+-]?[0-9]++ *+\z",
    "double": r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), fields
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line's last field has an unclosed quote, meaning the record continues on the next line."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_missing_token(text: Column) -> Column:
    """Check whether a field's text represents a missing value."""
    return text.isin(*MISSING_TOKENS)


def parse_field(text: Column, dtype: str) -> Column:
    """Parse a field as ``bigint``, ``double`` or ``string``. Return null if it is missing or invalid for the type."""
    if dtype == "string":
        return F.when(~is_missing_token(text), text)
    if dtype not in _NUMBER_PATTERNS:
        raise ValueError(f"CSV fields are bigint, double or string, not {dtype}")
    number = text.try_cast(dtype)
    is_valid = text.rlike(_NUMBER_PATTERNS[dtype])
    if dtype == "double":
        is_valid &= F.abs(number) < float("inf")
    return F.when(is_valid, number)


def infer_field_type(text: Column) -> Column:
    """Infer the narrowest type that can represent a field. Missing values are inferred as ``double``.

    The three type names sort from narrowest to widest, so the ``max`` over a column gives the column's type.
    """
    return (
        F.when(parse_field(text, "bigint").isNotNull(), "bigint")
        .when(
            text.isNull()
            | is_missing_token(text)
            | parse_field(text, "double").isNotNull(),
            "double",
        )
        .otherwise("string")
    )
