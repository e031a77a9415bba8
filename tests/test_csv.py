import csv
import io
import json
import math
import random

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.functions.csv_text import MISSING_TOKENS, split_fields, unquote
from riskloom.operators.columns import feature_columns
from riskloom.operators.encode import one_hot
from riskloom.plans.histories import clean_histories
from riskloom.plans.intake import classify_applicant_lines, ingest_applications
from riskloom.sources import csv_files
from riskloom.sources.tables import LoanHistories, read_table
from tests.made_up import LINES
from tests.support import rows


def generate_edge_case_strings(count, alphabet):
    """Generate short random strings from ``alphabet`` to exercise CSV special characters."""
    rng = random.Random(5)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(count)]


@pytest.fixture
def csv_file(tmp_path):
    def write(content):
        (tmp_path / "input.csv").write_bytes(content.encode())
        return str(tmp_path / "input.csv")

    return write


def test_special_characters_round_trip(table, tmp_path):
    texts = generate_edge_case_strings(
        3000,
        [
            '"',
            ",",
            "\n",
            "\r",
            "\\",
            " ",
            "\t",
            "#",
            "'",
            "\0",
            "\ufeff",
            "a",
            "é",
            "😀",
        ],
    )
    df = table(
        "first string, id int, last string",
        *((text, index, text) for index, text in enumerate(texts)),
    )
    assert rows(csv_files.write_csv(df, str(tmp_path / "out"))) == rows(df)


def test_numbers_round_trip_without_precision_loss(table, tmp_path):
    numbers = [
        (2**63 - 1, 5e-324),
        (-(2**63), 0.1 + 0.2),
        (0, 1.7976931348623157e308),
        (None, None),
    ]
    reloaded = csv_files.write_csv(
        table("n bigint, x double", *numbers, (1, math.nan)), str(tmp_path / "numbers")
    )
    assert rows(reloaded) == rows(table("n bigint, x double", *numbers, (1, None)))


def test_missing_tokens_are_null_in_read_csv_but_preserved_by_write_csv(
    spark, table, tmp_path
):
    tokens = table("t string", *MISSING_TOKENS, None, " NA", " ")
    csv_files.write_csv(tokens, str(tmp_path))
    assert (
        rows(csv_files.read_csv(spark, str(tmp_path), multiline=True))
        == [(" ",), (" NA",)] + [(None,)] * 20
    )
    two_column_df = tokens.withColumn("n", F.lit(1))
    assert rows(csv_files.write_csv(two_column_df, str(tmp_path))) == rows(
        two_column_df
    )


def test_cleaning_does_not_convert_missing_tokens_to_null(table, tmp_path):
    balances = table(
        "sk_id_prev bigint, status string", (1, "NA"), (1, "NA"), (1, ""), (2, None)
    )
    cleaned = clean_histories(
        LoanHistories(balances, balances, balances), str(tmp_path)
    )
    assert rows(cleaned.tables.pos_cash_balance) == [
        (1, ""),
        (1, "NA"),
        (1, "NA"),
        (2, "NA"),
    ]
    assert (
        rows(cleaned.report.select("missing_before", "missing_after")) == [(1, 0)] * 3
    )


def test_output_without_embedded_newlines_is_splittable(table, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    texts = generate_edge_case_strings(
        3000, ['"', ",", "\\", " ", "\t", "#", "'", "\0", "a", "é", "😀"]
    )
    df = table(
        "first string, id int, last string",
        *((text, index, text) for index, text in enumerate(texts)),
    )
    reloaded = csv_files.write_csv(df.coalesce(1), str(tmp_path))
    assert rows(reloaded) == rows(df) and reloaded.rdd.getNumPartitions() > 4
    bom_df = table("first string, id int", ("\ufeffa", 1))
    assert rows(csv_files.write_csv(bom_df, str(tmp_path))) == rows(bom_df)


def test_case_sensitive_feature_names_round_trip(spark, table, tmp_path):
    csv_files.write_csv(one_hot(table("kind string", "Paid", "paid")), str(tmp_path))
    assert json.loads((tmp_path / csv_files.FEATURE_NAMES_FILE).read_text()) == {
        "kind_paid#2": "kind_paid"
    }
    assert list(feature_columns(csv_files.read_csv(spark, str(tmp_path)))) == [
        "kind_Paid",
        "kind_paid",
    ]


def test_nullable_ids_with_known_type_keep_precision(spark, csv_file):
    path = csv_file(f"id,x\n{2**53},1\n{2**53 + 1},2\n,3\n")
    known_types = {"id": "bigint"}
    assert rows(csv_files.read_csv(spark, path, known=known_types)) == [
        (2**53, 1),
        (2**53 + 1, 2),
        (None, 3),
    ]
    assert rows(csv_files.read_columns(spark, path, ["id"], known=known_types)) == [
        (2**53,),
        (2**53 + 1,),
        (None,),
    ]


def test_output_is_readable_by_pandas(table, tmp_path):
    df = table('id int, `a,"b"` string', (1, ' say "hi", \\ \nbye '), (2, None))
    csv_files.write_csv(df, str(tmp_path))
    pdf = pd.concat(map(pd.read_csv, sorted(tmp_path.glob("*.csv"))))
    assert list(pdf) == df.columns
    assert pdf.iloc[0, 1] == ' say "hi", \\ \nbye ' and pd.isna(pdf.iloc[1, 1])


def test_write_overwrites_existing_output(spark, table, tmp_path):
    csv_files.write_csv(spark.range(100).repartition(9), str(tmp_path))
    reloaded = csv_files.write_predictions(
        table("id int, probability double, x int", (7, 0.5, 0)), str(tmp_path), "id"
    )
    assert [row.asDict() for row in reloaded.collect()] == [{"id": 7, "target": 0.5}]


def test_types_are_inferred_from_all_values(spark, csv_file):
    path = csv_file(
        'whole,gap,real,text,void\r\n1,1,1,1,\r\n2,NA,2.5,"x,""y""",n/a\r\n'
    )
    inferred = csv_files.read_csv(spark, path)
    assert [dtype for _, dtype in inferred.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    assert rows(inferred) == [(1, 1.0, 1.0, "1", None), (2, None, 2.5, 'x,"y"', None)]


def test_explicit_schema_preserves_numeric_strings_and_accepts_integral_decimals(
    spark, csv_file
):
    df = csv_files.read_csv(
        spark, csv_file("status,n\n01,2.0\n"), {"status": "string", "n": "bigint"}
    )
    assert rows(df) == [("01", 2)]


def test_unselected_columns_are_not_cast(spark, csv_file):
    assert rows(
        csv_files.read_columns(spark, csv_file("a,b,c\n1,two,0.5\n"), ["c", "a"])
    ) == [(0.5, 1)]


@pytest.mark.parametrize(
    ("dtype", "value"),
    [
        ("bigint", "two"),
        ("bigint", "2.5"),
        *(("double", text) for text in ("1d", "2f", "0x1p3", "Infinity", "1e999")),
    ],
)
def test_invalid_number_raises_instead_of_being_coerced(spark, csv_file, dtype, value):
    with pytest.raises(
        PySparkException, match=f"Column n holds a value that is no {dtype}: {value}"
    ):
        csv_files.read_csv(spark, csv_file(f"n\n{value}\n"), {"n": dtype}).collect()


def test_header_schema_mismatch_raises(spark, csv_file):
    with pytest.raises(Exception, match="header"):
        csv_files.read_csv(
            spark, csv_file("b,a\n1,2\n"), {"a": "bigint", "b": "bigint"}
        ).collect()


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_parses_python_csv_writer_output(table, quoting):
    texts = generate_edge_case_strings(900, ['"', ",", "\\", " ", "", "a", "😀"])
    records = [texts[start : start + 3] for start in range(0, len(texts), 3)]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = table("line string", *buffer.getvalue().splitlines())
    assert [
        row[0]
        for row in lines.select(
            F.transform(split_fields(F.col("line")), unquote)
        ).collect()
    ] == records


@pytest.fixture
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, "application_lines").where(
        "file_name = 'a.csv'"
    )


def test_lines_are_classified_by_first_validation_error(lines):
    outcomes = dict(
        classify_applicant_lines(lines).select("line_no", "outcome").collect()
    )
    assert outcomes == dict(
        enumerate(["skipped", *(outcome for _, outcome in LINES)], start=1)
    )


def test_ingestion_stores_typed_records_and_quarantined_lines(spark, lines, tmp_path):
    accepted = rows(ingest_applications(lines, str(tmp_path)))
    assert len(accepted) == 5
    assert accepted[2][1:] == (
        1,
        None,
        None,
        1000.0,
        -0.25,
        'Shop, "small"',
        "a\\",
        7,
        0.5,
    )
    assert accepted[3][1:] == (
        2,
        " Cash ",
        1,
        5.0,
        None,
        '5" disk',
        None,
        -(2**63),
        None,
    )
    assert accepted[4][7] == 'long, "quoted" ' * 3000
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "file_name", "line_no", "raw_line", "reason"
    )
    assert rows(quarantine) == [
        ("a.csv", line_no, line, outcome)
        for line_no, (line, outcome) in enumerate(LINES, start=2)
        if outcome not in ("accepted", "skipped")
    ]
