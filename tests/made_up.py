"""Synthetic raw tables with intentional data quality issues for testing. No value describes a real person."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import APPLICANT_FIELDS, HISTORY_TABLES, RAW_SCHEMAS

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_EDGE_CASE_STRINGS = [
    "a",
    "A",
    "a ",
    "",
    "NA",
    "b.c",
    "d`e",
    'f "g", h',
    "i\\",
    "j\nk",
    "é",
    "é",
    "～",
    "😀",
    "${x}",
    "'",
]
_CATEGORY_LEVELS = {
    "status": ["0", "0", "1", "2", "3", "4", "5", "C", "X", "c", " 1", "2.0", "6", ""],
    "name_contract_type": ["Cash", "Revolving", "cash", "all"],
    "weekday_appr_process_start": ["MONDAY", "TUESDAY", "FRIDAY", "SUNDAY", "monday"],
    "name_client_type": ["Repeater", "New", "repeater"],
    "name_contract_status": ["Active", "active", "Done, at last", " "],
    "lender_code": [f"L{number}" for number in range(40)] + _EDGE_CASE_STRINGS,
    "credit_type": _EDGE_CASE_STRINGS[:15],
    "lender_group": _EDGE_CASE_STRINGS,
    "organization_type": _EDGE_CASE_STRINGS,
}
# Fraction of missing values per column; unlisted columns default to 5%.
_NULL_RATES = {
    **dict.fromkeys(
        [
            "own_car_age",
            "name_housing_type",
            "days_enddate_fact",
            "amt_late_fee",
            "name_companion",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "ext_score_1",
            "amt_credit_sum_debt",
            "cnt_instalment_future",
            "amt_drawings_atm",
            "remark",
        ],
        0.6,
    ),
}

HEADER = ",".join(APPLICANT_FIELDS)
# Raw CSV lines paired with their expected parse outcomes.
LINES = [
    ("1,Cash,0,100.5,200,Clinic,,-9000,0.5", "accepted"),
    ("1,Cash,0,100.5,200,Clinic,,-9000,0.5", "accepted"),
    ('"1","NA","","1e3"," -2.5E-1 ","Shop, ""small""","a\\",+7,.5', "accepted"),
    (' 2 , Cash ,1,5.,NULL,5" disk,#N/A N/A,-9223372036854775808,', "accepted"),
    ('3,Cash,0,1,1,x,"' + 'long, ""quoted"" ' * 3000 + '",1,1', "accepted"),
    ("", "skipped"),
    (" ", "bad_shape"),
    ("4,Cash,0", "bad_shape"),
    ("4,Cash,0,1,1,x,,1,1,", "bad_shape"),
    ('4,Cash,0,1,1,"open,,1,1', "bad_shape"),
    ('4,Cash,0,1,1,"a"b,,1,1', "bad_shape"),
    ('4,Cash,0,1,1,x,,1,"1""', "bad_shape"),
    (",Cash,two,1,1,x,,1,1", "missing_id"),
    ('"null",Cash,0,1,1,x,,1,1', "missing_id"),
    ("x5,Cash,0,1,1,x,,1,1", "bad_number"),
    ("1,Cash,2.0,1,1,x,,1,1", "bad_number"),
    ("5,Cash, ,1,1,x,,1,1", "bad_number"),
    ("5,Cash,٣,1,1,x,,1,1", "bad_number"),
    ('5,Cash,0,"37,750.00",1,x,,1,1', "bad_number"),
    ("5,Cash,0,1e999,1,x,,1,1", "bad_number"),
    ("5,Cash,0,Infinity,1,x,,1,1", "bad_number"),
    ("5,Cash,0,1,1,x,,9223372036854775808,1", "bad_number"),
    ("5,Cash,0,1,1,x,,1,1d", "bad_number"),
    ("5,Cash,0,1,1,x,,1, NA", "bad_number"),
    (HEADER, "bad_number"),
]


def _generate_column(
    rng: np.random.Generator, name: str, dtype: str, size: int
) -> pa.Array:
    if dtype == "string":
        levels = _CATEGORY_LEVELS.get(name) or [
            _EDGE_CASE_STRINGS[index]
            for index in rng.choice(len(_EDGE_CASE_STRINGS), 3, replace=False)
        ]
        values = [levels[index] for index in rng.integers(len(levels), size=size)]
    elif dtype == "bigint":
        values = (
            np.ones(size, dtype=int)
            if name == "flag_mobile"
            else rng.integers(-40, 9, size)
        )
    else:
        values = rng.normal(300, 500, size).round(2)
    null_mask = rng.random(size) < _NULL_RATES.get(name, 0.05)
    if dtype == "double":
        values = np.where(null_mask, np.nan, values)
        null_mask &= rng.random(size) < 0.5
    return pa.array(values, _ARROW_TYPES[dtype], mask=null_mask)


def _generate_table(rng: np.random.Generator, name: str, **overrides) -> pa.Table:
    size = len(next(iter(overrides.values())))
    return pa.table(
        {
            column: (
                pa.array(overrides[column], _ARROW_TYPES[dtype])
                if column in overrides
                else _generate_column(rng, column, dtype, size)
            )
            for column, dtype in RAW_SCHEMAS[name].items()
        }
    )


def _generate_foreign_keys(
    rng: np.random.Generator, parent_keys: np.ndarray, size: int
) -> np.ndarray:
    """Generate skewed foreign keys: about a third reference one parent and about 3% are orphaned."""
    keys = np.where(
        rng.random(size) < 1 / 3, parent_keys[0], rng.choice(parent_keys, size)
    )
    return np.where(rng.random(size) < 0.03, -keys, keys)


def _add_duplicate_rows(table: pa.Table) -> pa.Table:
    return pa.concat_tables([table, table.slice(0, len(table) // 10)])


def _generate_csv_lines() -> pa.Table:
    files = {
        "a.csv": [(1, HEADER), *enumerate((line for line, _ in LINES), start=2)],
        "A.csv": [
            (1, '"x,y",,z'),
            (1, "resent"),
            (2, "1,2,3"),
            (3, "4,,x"),
            (4, "1,2"),
        ],
        "no_header.csv": [(2, "6,Cash,0,1,1,x,,1,1")],
        "only_header.csv": [(1, HEADER)],
        "broken_header.csv": [(1, '"a,b'), (2, "1,2")],
        "empty_header.csv": [(1, ""), (2, "1")],
    }
    rows = [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in lines
    ]
    file_names, line_numbers, lines = zip(*rows)
    return pa.table(
        {
            "line_id": range(len(rows)),
            "file_name": file_names,
            "line_no": line_numbers,
            "raw_line": lines,
        }
    )


def _generate_embeddings(rng: np.random.Generator) -> pa.Table:
    valid_vectors = (rng.normal(0.5, 1, (90, 64)) * np.linspace(3, 1, 64)).tolist()
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([1.0] * 63 + [last] for last in (None, np.nan, -np.inf)),
    ]
    vectors = [*valid_vectors, valid_vectors[0], *invalid_vectors]
    return pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )


def generate_edge_case_tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(7)
    client_ids, bureau_ids, previous_ids = (
        2**60 + np.arange(size) for size in (260, 500, 450)
    )
    ext_scores = rng.random(201)
    target = 1 * (ext_scores < rng.random(201) / 2)
    train = _generate_table(
        rng,
        "application_train",
        sk_id_curr=client_ids[:201],
        ext_score_2=ext_scores,
        target=target,
    )
    tables = {
        "application_train": train,
        "application_test": _generate_table(
            rng, "application_test", sk_id_curr=client_ids[200:]
        ),
        "bureau": _generate_table(
            rng,
            "bureau",
            sk_id_bureau=bureau_ids,
            sk_id_curr=_generate_foreign_keys(rng, client_ids, len(bureau_ids)),
        ),
        "bureau_balance": _add_duplicate_rows(
            _generate_table(
                rng,
                "bureau_balance",
                sk_id_bureau=_generate_foreign_keys(rng, bureau_ids, 900),
            )
        ),
        "previous_application": _generate_table(
            rng,
            "previous_application",
            sk_id_prev=previous_ids,
            sk_id_curr=_generate_foreign_keys(rng, client_ids, len(previous_ids)),
        ),
        "application_lines": _generate_csv_lines(),
        "embeddings": _generate_embeddings(rng),
    }
    for name in HISTORY_TABLES:
        null_keys = [None] * 20 if name == "installments_payments" else []
        keys = [*null_keys, *_generate_foreign_keys(rng, previous_ids, 900).tolist()]
        tables[name] = _add_duplicate_rows(_generate_table(rng, name, sk_id_prev=keys))
    return tables


def write_tables(
    tables: dict[str, pa.Table], output_dir: Path, num_files: int = 3
) -> str:
    """Write each table as a directory of Parquet part files."""
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(num_files):
            rows = table.take(np.arange(part, len(table), num_files))
            pq.write_table(
                rows, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)
