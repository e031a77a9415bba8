"""Check query results against expected values computed independently of the SQL, by hand or with pandas."""

import pandas as pd
import pytest

from riskloom.plans.bureau import default_rate_by_delinquency
from riskloom.plans.histories import HISTORY_SPECS
from riskloom.plans.previous import APPLICATION_ROLLUP
from riskloom.queries import cleaning, csv_exchange, histories, profiling
from tests.support import read_csv_folder, rows


def impute_missing_values(df: pd.DataFrame) -> pd.DataFrame:
    numeric_df = df.select_dtypes("number").drop(
        columns=["sk_id_prev", "sk_id_curr"], errors="ignore"
    )
    return df.fillna(
        {
            **numeric_df.median(),
            **{name: df[name].mode()[0] for name in df.select_dtypes(object)},
        }
    )


def test_previous_loan_features_match_pandas(spark, sample_dir):
    loans = impute_missing_values(
        pd.read_parquet(f"{sample_dir}/previous_application.parquet")
    )
    expected = loans.groupby("sk_id_curr").agg(APPLICATION_ROLLUP)
    for name in ("weekday_appr_process_start", "name_client_type"):
        expected = expected.join(
            pd.crosstab(loans.sk_id_curr, loans[name].str.lower()).add_prefix(
                f"{name}_"
            )
        )
    for (name, spec), suffix in zip(HISTORY_SPECS.items(), ("_x", "_y", "")):
        history = pd.read_parquet(f"{sample_dir}/{name}.parquet")
        loan_ids = pd.read_parquet(
            f"{sample_dir}/{name}.parquet", dtype_backend="numpy_nullable"
        ).sk_id_prev
        per_loan = (
            impute_missing_values(history)
            .groupby(loan_ids)
            .agg({column: list(spec[column]) for column in spec})
        )
        for (column, statistic), values in (
            per_loan.reindex(loans.sk_id_prev).set_index(loans.sk_id_curr).items()
        ):
            fill_with_median = statistic in ("mean", "median") or column.startswith(
                "days_"
            )
            fill_with_zero = statistic == "nunique" or column.startswith("amt_")
            imputed = values.fillna(
                0
                if fill_with_zero
                else values.agg("median" if fill_with_median else statistic)
            )
            feature = f"{column}_{statistic}" + suffix * column.startswith(
                ("months_", "sk_dpd")
            )
            expected[feature] = imputed.groupby("sk_id_curr").agg(
                statistic.replace("nunique", "sum")
            )
    actual = (
        histories.previous_loan_features(spark, sample_dir)
        .toPandas()
        .set_index("sk_id_curr")
        .sort_index()
    )
    assert actual.shape[1] == 49
    pd.testing.assert_frame_equal(
        actual, expected[list(actual)], check_dtype=False, rtol=1e-9
    )


def test_cleaned_card_balances_match_pandas(spark, sample_dir, tmp_path):
    report = cleaning.clean_loan_histories(spark, sample_dir, str(tmp_path)).toPandas()
    cards = pd.read_parquet(f"{sample_dir}/credit_card_balance.parquet")
    dfs = read_csv_folder(
        tmp_path / "cleaned_credit_card_balance"
    ), impute_missing_values(cards.drop(columns="amt_drawings_atm"))
    actual, expected = (df.sort_values(list(df), ignore_index=True) for df in dfs)
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)
    card_report = report[report.table_name == "credit_card_balance"].set_index(
        "column_name"
    )
    assert (
        card_report.missing_before.to_dict()
        == cards.drop(columns="sk_id_prev").isna().sum().to_dict()
    )
    assert card_report.fill_number["amt_balance"] == cards.amt_balance.median()
    assert card_report.sum_after["amt_balance"] == pytest.approx(
        expected.amt_balance.sum()
    )


def test_default_rates_by_worst_delinquency(table):
    train = table(
        "sk_id_curr bigint, target bigint", (1, 1), (2, 0), (3, 0), (4, 1), (5, 0)
    )
    bureau = table(
        "sk_id_bureau bigint, sk_id_curr bigint",
        (10, 1),
        (11, 1),
        (20, 2),
        (30, 3),
        (40, 4),
        (90, 9),
    )
    statuses = (10, 0, "1"), (11, 0, "3"), (20, 0, "3"), (30, 0, "X"), (90, 0, "5")
    bureau_balance = table(
        "sk_id_bureau bigint, months_balance bigint, status string", *statuses
    )
    assert rows(default_rate_by_delinquency(train, bureau, bureau_balance)) == [
        ("delay_0", 1, 0, 0.0, 0.2),
        ("delay_3", 2, 1, 0.5, 0.4),
        ("no_loans", 1, 0, 0.0, 0.2),
        ("no_reports", 1, 1, 1.0, 0.2),
    ]


def test_level_audit_flags_train_only_and_test_only_levels(spark, table, tmp_path):
    table("kind string", "b", "b", "c", None).write.parquet(
        f"{tmp_path}/application_train.parquet"
    )
    table("kind string", "B", "b").write.parquet(f"{tmp_path}/application_test.parquet")
    assert rows(profiling.train_test_level_audit(spark, str(tmp_path))) == [
        ("kind", "B", 0, 1, "test_only", False, True),
        ("kind", "b", 2, 1, "both", True, False),
        ("kind", "c", 1, 0, "train_only", False, False),
    ]


@pytest.fixture
def incoming(table, tmp_path):
    """Return a helper that stores synthetic CSV lines, some deliberately malformed, as one incoming file."""

    def write_lines(*lines: str) -> str:
        line_records = (
            (line_no, "a.csv", line_no, line)
            for line_no, line in enumerate(lines, start=1)
        )
        lines_df = table(
            "line_id bigint, file_name string, line_no bigint, raw_line string",
            *line_records,
        )
        lines_df.write.parquet(f"{tmp_path}/application_lines.parquet")
        return str(tmp_path)

    return write_lines


def test_infers_csv_column_types(spark, incoming):
    data_dir = incoming(
        'id,"a,b",amount,note', "1,2,1e3,7", "2,NA,5,seven", "3,short", ""
    )
    assert rows(csv_exchange.infer_csv_schema(spark, data_dir).drop("file_name")) == [
        (0, "id", "bigint", 2, 0),
        (1, "a,b", "double", 2, 1),
        (2, "amount", "double", 2, 0),
        (3, "note", "string", 2, 0),
    ]


def test_csv_validation_report_counts(spark, incoming):
    invalid_lines = [
        "3,,",
        '3,"open',
        "3,,,,,,,,,",
        "NA,,,,,,,,",
        "4,,two,,,,,,",
        "4,,,1d,,,,,",
    ]
    data_dir = incoming("header", "", *["1,,,,,,,,"] * 3, "2,,,,,,,,", *invalid_lines)
    assert rows(csv_exchange.csv_validation_report(spark, data_dir)) == [
        ("a.csv", 12, 2, 3, 1, 2, 4, 2)
    ]
