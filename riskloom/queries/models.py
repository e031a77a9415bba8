"""Training, scoring and evaluation queries for credit default models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.ml import evaluate
from riskloom.operators.columns import numeric_columns, unpivot_columns
from riskloom.operators.joins import attach_label
from riskloom.plans import client_model, scoring
from riskloom.plans.feature_tables import (
    prepare_feature_sources,
    build_feature_table,
    final_feature_tables,
    separate_splits,
)
from riskloom.queries.common import resolve_output_folder
from riskloom.runtime.local import create_local_dataframe
from riskloom.runtime.scratch import materialize
from riskloom.sources.schemas import CLIENT_ID_COL, LABEL_COL, get_id_columns
from riskloom.sources.tables import TrainTest, read_raw_tables, read_table, read_tables

RATINGS = ("ext_score_1", "ext_score_2", "ext_score_3")
CONTRACT_TYPES = ("Cash", "Revolving")


def _build_final_tables(spark: SparkSession, sf_dir: str) -> TrainTest:
    return final_feature_tables(read_raw_tables(spark, sf_dir))


def score_logistic_variants(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each test client's default probability with logistic regression on scaled, PCA and SVD features."""
    return scoring.score_logistic(
        _build_final_tables(spark, sf_dir), resolve_output_folder(spark, output_dir)
    )


def score_random_forest(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each test client's default probability with a class-balanced random forest of 200 trees."""
    return scoring.score_forest(
        _build_final_tables(spark, sf_dir), resolve_output_folder(spark, output_dir)
    )


def score_boosted_trees(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each test client's default probability with 500 boosted trees."""
    return scoring.score_boosted_trees(
        _build_final_tables(spark, sf_dir), resolve_output_folder(spark, output_dir)
    )


def score_neural_network(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each test client's default probability with a feed-forward neural network."""
    return scoring.score_mlp(
        _build_final_tables(spark, sf_dir), resolve_output_folder(spark, output_dir)
    )


def score_new_clients(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model with its feature pipeline, then score the test clients using only the saved artifact."""
    folder = resolve_output_folder(spark, output_dir)
    model_path = f"{folder}/client_model.json"
    client_model.fit_client_model(
        read_tables(spark, sf_dir, client_model.TRAINING_TABLES)
    ).save(spark, model_path)
    scoring_tables = read_tables(spark, sf_dir, client_model.SCORING_TABLES)
    return client_model.score_new_clients(
        scoring_tables, model_path, f"{folder}/predictions/new_clients"
    )


def cross_validated_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each training client's out-of-fold default probability and the five-fold cross-validation AUC."""
    return scoring.cross_validate(_build_final_tables(spark, sf_dir).train)


def network_training_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the neural network's training loss for each of its 20 epochs."""
    _, losses = scoring.fit_network(_build_final_tables(spark, sf_dir).train)
    return losses


def logistic_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the coefficients of a logistic scorecard fitted on the dense numeric application features."""
    return scoring.fit_application_scorecard(
        read_table(spark, sf_dir, "application_train")
    ).terms(spark)


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the training and holdout AUC of the five classifiers."""
    return scoring.compare_classifiers(_build_final_tables(spark, sf_dir).train)


def boosting_auc_by_round(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the boosted model's training and holdout AUC after every 50 trees, to show where overfitting starts."""
    return scoring.boosting_curve(_build_final_tables(spark, sf_dir).train)


def history_feature_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare logistic regression holdout AUC on application features alone and with either or both loan histories."""
    sources = prepare_feature_sources(read_raw_tables(spark, sf_dir))
    application_cols, bureau_cols, previous_cols = sources.features_by_source()
    feature_sets = {
        "application": application_cols,
        "with_bureau": application_cols + bureau_cols,
        "with_previous": application_cols + previous_cols,
        "all": application_cols + bureau_cols + previous_cols,
    }
    return scoring.compare_feature_sets(
        materialize(separate_splits(build_feature_table(*sources)).train), feature_sets
    )


def roc_auc_of_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact AUC of each external credit score (lower is riskier), overall and by contract type."""
    contract_type = F.col("name_contract_type")
    segments = F.array_compact(
        F.array(
            F.lit("all"), F.when(contract_type.isin(*CONTRACT_TYPES), contract_type)
        )
    )
    train = read_table(spark, sf_dir, "application_train").withColumn(
        "segment", F.explode(segments)
    )
    risk_scores = unpivot_columns(
        train, RATINGS, "double", keep=["segment", LABEL_COL]
    ).selectExpr("column_name AS score_name", "segment", LABEL_COL, "-value AS risk")
    group_cols = ["score_name", "segment"]
    expected_groups = [
        (score_name, segment)
        for score_name in RATINGS
        for segment in ("all", *CONTRACT_TYPES)
    ]
    return (
        create_local_dataframe(
            spark, expected_groups, "score_name string, segment string"
        )
        .join(
            evaluate.roc_auc(risk_scores, LABEL_COL, "risk", group_cols),
            group_cols,
            "left",
        )
        .fillna(0, ["n_positive", "n_negative"])
    )


def approx_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate AUC of each numeric bureau feature as a univariate predictor of default."""
    bureau, train = read_tables(spark, sf_dir, ["bureau", "application_train"]).values()
    features = numeric_columns(bureau, exclude=get_id_columns(bureau))
    labelled = materialize(
        attach_label(bureau, train, CLIENT_ID_COL, LABEL_COL).select(
            LABEL_COL, *features
        )
    )
    return evaluate.approx_roc_auc(labelled, LABEL_COL, features)
