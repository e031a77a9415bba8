"""DuckDB reference SQL for the ``csv_exchange`` queries."""

from riskloom.functions.csv_text import MISSING_TOKENS
from riskloom.queries.common_sql import format_list, string_column_names, without_nan
from riskloom.sources.schemas import APPLICANT_FIELDS, RAW_SCHEMAS

_MISSING_TOKENS_SQL = f"""({format_list("'{0}'", MISSING_TOKENS)})"""
_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|),'

# Split each line into an array of unquoted fields, or null if the quoting is malformed.
_PARSED_LINES = f"""(
    SELECT *, if(regexp_full_match(raw_line || ',', '(?:{_FIELD_PATTERN})+'), [
        if(starts_with(field, '"'), replace(field[2:-3], '""', '"'), field[:-2])
        FOR field IN regexp_extract_all(raw_line || ',', '{_FIELD_PATTERN}')], NULL) AS fields
    FROM application_lines)"""


def parse_field_sql(field_expr: str, dtype: str) -> str:
    """Build an expression that parses a field as ``dtype``, returning null if it is missing or invalid."""
    if dtype == "string":
        return f"if({field_expr} IN {_MISSING_TOKENS_SQL}, NULL, {field_expr})"
    pattern = {
        "bigint": "[0-9]+",
        "double": r"([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    }[dtype]
    cast_expr = f"try_cast(trim({field_expr}) AS {dtype})"
    return f"if(regexp_full_match({field_expr}, ' *[+-]?{pattern} *') AND isfinite({cast_expr}), {cast_expr}, NULL)"


_RAW_FIELDS = {
    name: f"fields[{position}]"
    for position, name in enumerate(APPLICANT_FIELDS, start=1)
}
_PARSED_FIELDS = {
    name: parse_field_sql(_RAW_FIELDS[name], dtype)
    for name, dtype in APPLICANT_FIELDS.items()
}
_HAS_INVALID_FIELD = " OR ".join(
    f"({_RAW_FIELDS[name]} NOT IN {_MISSING_TOKENS_SQL} AND {value} ISNULL)"
    for name, value in _PARSED_FIELDS.items()
)
_CLASSIFIED_LINES = f"""(
    SELECT line_id, file_name, {", ".join(f"{value} AS {name}" for name, value in _PARSED_FIELDS.items())},
        CASE WHEN line_no = 1 OR raw_line = '' THEN 'skipped' WHEN len(fields) IS DISTINCT FROM 9 THEN 'bad_shape'
            WHEN fields[1] IN {_MISSING_TOKENS_SQL} THEN 'missing_id' WHEN {_HAS_INVALID_FIELD} THEN 'bad_number'
            ELSE 'accepted' END AS outcome
    FROM {_PARSED_LINES})"""
_OUTCOMES = ("skipped", "bad_shape", "missing_id", "bad_number", "accepted")

ACCEPTED_APPLICATIONS_SQL = f"SELECT * EXCLUDE (file_name, outcome) FROM {_CLASSIFIED_LINES} WHERE outcome = 'accepted'"

CSV_VALIDATION_REPORT_SQL = f"""
SELECT file_name, count(*) AS n_lines, {format_list("count(*) FILTER (outcome = '{0}') AS n_{0}", _OUTCOMES)},
    n_accepted - count(DISTINCT sk_id_curr) FILTER (outcome = 'accepted') AS n_repeated_ids
FROM {_CLASSIFIED_LINES} GROUP BY file_name
"""

READ_CSV_COLUMNS_SQL = f"""
SELECT line_id, sk_id_curr, ext_score_2 FROM {_CLASSIFIED_LINES} WHERE outcome NOT IN ('skipped', 'bad_shape')
"""

INFER_CSV_SCHEMA_SQL = f"""
WITH cells AS (
    SELECT line_id, file_name, line_no, len(fields) AS width, unnest(fields) AS text,
        (generate_subscripts(fields, 1) - 1)::INT AS column_index
    FROM {_PARSED_LINES} WHERE raw_line <> ''),
header AS (
    SELECT * FROM cells
    WHERE line_id IN (SELECT min(line_id) FROM application_lines WHERE line_no = 1 GROUP BY file_name))
SELECT file_name, column_index, header.text AS column_name,
    CASE WHEN count(body.text) > 0 AND count({parse_field_sql("body.text", "bigint")}) = count(body.text) THEN 'bigint'
        WHEN count({parse_field_sql("body.text", "double")}) = count({parse_field_sql("body.text", "string")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(body.text) AS n_records, count(*) FILTER (body.text IN {_MISSING_TOKENS_SQL}) AS n_missing
FROM header LEFT JOIN (SELECT * FROM cells WHERE line_no <> 1) AS body USING (file_name, width, column_index)
GROUP BY file_name, column_index, header.text
"""

EXPORTED_BUREAU_SQL = f"""
SELECT * REPLACE ({", ".join(f"{parse_field_sql(name, 'string')} AS {name}" for name in string_column_names("bureau"))})
FROM {without_nan("bureau")}
"""

INDEXED_PAYMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY {format_list("{0} NULLS LAST", RAW_SCHEMAS["installments_payments"])}) - 1
    AS row_index, *
FROM {without_nan("installments_payments")}
"""
