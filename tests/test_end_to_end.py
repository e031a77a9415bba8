import pandas as pd
import pytest

from riskloom import cli
from riskloom.plans.feature_tables import validate_feature_tables
from riskloom.queries.bureau_sql import BUREAU_FEATURES_SQL
from riskloom.queries.histories_sql import PREVIOUS_LOAN_FEATURES_SQL
from riskloom.sources.schemas import RAW_SCHEMAS
from riskloom.sources.tables import TrainTest
from tests.support import (
    validate_and_index_scores,
    rank_correlation,
    read_csv_folder,
    run_sql,
)

MODELS = [
    "boosted_trees",
    "logistic_baseline",
    "logistic_pca",
    "logistic_svd",
    "random_forest",
]


@pytest.fixture
def export(sample_dir, tmp_path):
    """Export the sample tables to CSV via pandas, with upper-case headers and optional per-table transforms."""

    def write(**transforms):
        (tmp_path / "raw").mkdir()
        for name in RAW_SCHEMAS:
            pdf = transforms.get(name, lambda pdf: pdf)(
                pd.read_parquet(f"{sample_dir}/{name}.parquet")
            )
            if pdf is not None:
                pdf.rename(columns=str.upper).to_csv(
                    tmp_path / "raw" / f"{name.title()}.csv", index=False
                )
        return str(tmp_path / "raw")

    return write


def test_predict_command_writes_predictions_for_all_models(
    spark, sample_dir, export, tmp_path
):
    output_dir = tmp_path / "output"
    (output_dir / "predictions" / "random_forest").mkdir(parents=True)
    (output_dir / "predictions" / "random_forest" / "earlier.csv").write_text(
        "sk_id_curr,target\n1,0.5\n"
    )
    cli.main(
        [
            "predict",
            export(),
            str(output_dir),
            "--ranking-trees=10",
            "--forest-trees=30",
            "--boosted-trees=10",
        ]
    )

    external_scores = (
        pd.read_parquet(f"{sample_dir}/application_test.parquet")
        .set_index("sk_id_curr")
        .ext_score_2
    )
    assert (
        sorted(path.name for path in (output_dir / "predictions").iterdir()) == MODELS
    )
    for model in MODELS:
        scores = validate_and_index_scores(
            read_csv_folder(output_dir / "predictions" / model)
        )
        assert list(scores.index) == sorted(external_scores.index)
        assert rank_correlation(scores, external_scores) < -0.15

    sql_by_stage = {
        "bureau_features": BUREAU_FEATURES_SQL,
        "previous_loan_features": PREVIOUS_LOAN_FEATURES_SQL,
    }
    for stage, sql in sql_by_stage.items():
        pdfs = read_csv_folder(output_dir / stage), run_sql(sql, sample_dir).to_pandas()
        pd.testing.assert_frame_equal(
            *(pdf.set_index("sk_id_curr").sort_index() for pdf in pdfs), rtol=1e-9
        )
    train, test = (
        read_csv_folder(output_dir / f"final_{split}") for split in ("train", "test")
    )
    assert list(train.drop(columns="target")) == list(test) and len(train) == 1600
    assert train.notna().all(axis=None) and test.notna().all(axis=None)


@pytest.mark.parametrize(
    ("edits", "message"),
    [
        ({"bureau_balance": lambda pdf: None}, "has no bureau_balance.csv"),
        (
            {"bureau": lambda pdf: pdf.drop(columns="days_credit")},
            "Bureau.csv has no column days_credit",
        ),
        (
            {"application_test": lambda pdf: pdf.drop(columns="amt_credit")},
            "Test.csv has no column amt_credit",
        ),
    ],
)
def test_missing_input_fails_before_writing_output(
    spark, export, tmp_path, capsys, edits, message
):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["predict", export(**edits), str(tmp_path / "output")])
    assert message in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def test_validation_rejects_mismatched_features_and_missing_values(table):
    train = table("sk_id_curr int, target int, a double", (1, 0, 1.0))
    with pytest.raises(ValueError, match="differ in their features: a, b"):
        validate_feature_tables(
            TrainTest(train, table("sk_id_curr int, b double", (2, 1.0)))
        )
    with pytest.raises(ValueError, match="Gaps are left in test.a"):
        validate_feature_tables(
            TrainTest(train, table("sk_id_curr int, a double", (2, None)))
        )
