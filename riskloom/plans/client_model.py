"""A credit default model that is fitted once with its feature pipeline and then scores new clients independently."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.evaluate import predict_probability
from riskloom.ml.logistic import LogisticModel, fit_baseline
from riskloom.ml.scaling import Scaler
from riskloom.operators.columns import keep_columns
from riskloom.operators.impute import Imputer, fit_fills
from riskloom.operators.joins import filter_by_keys
from riskloom.plans.bureau import LOAN_ROLLUP, client_bureau_rollup
from riskloom.plans.feature_tables import (
    STANDARD_APPLICATION_FEATURES,
    feature_names,
    build_feature_table,
)
from riskloom.plans.previous import (
    apply_previous_loan_features,
    fit_previous_loan_features,
)
from riskloom.runtime.concurrency import run_concurrently, map_concurrently
from riskloom.runtime.filesystem import exists, read_text, write_text
from riskloom.runtime.scratch import materialize
from riskloom.sources.csv_files import write_predictions
from riskloom.sources.schemas import (
    CLIENT_ID_COL,
    HISTORY_TABLES,
    LABEL_COL,
    LOAN_TABLES,
    FOREIGN_KEYS,
)
from riskloom.sources.tables import LoanHistories

TRAINING_TABLES = ("application_train", *FOREIGN_KEYS)
SCORING_TABLES = ("application_test", *FOREIGN_KEYS)


@dataclass(frozen=True)
class ClientModel:
    """Fitted imputers for each input table and the joined loans, plus the scaler and logistic regression model."""

    fills: Mapping[str, Imputer]
    scaler: Scaler
    model: LogisticModel

    def score(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Predict the default ``probability`` of each client in ``application_test``, independently of other clients."""
        previous_features = apply_previous_loan_features(
            *_get_previous_loan_tables(tables), self.fills
        )
        features = _build_features(
            tables["application_test"],
            [CLIENT_ID_COL],
            tables,
            self.fills,
            previous_features,
        )
        return predict_probability(
            PipelineModel([self.scaler, self.model]), features, CLIENT_ID_COL
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all fitted parameters to a single JSON file, overwriting any existing model."""
        write_text(spark, path, json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClientModel":
        """Load a saved model."""
        if not exists(spark, path):
            raise FileNotFoundError(f"There is no model at {path}")
        params = json.loads(read_text(spark, path))
        imputers = {name: Imputer(**values) for name, values in params["fills"].items()}
        return cls(
            imputers, Scaler(**params["scaler"]), LogisticModel(**params["model"])
        )


def fit_client_model(tables: Mapping[str, DataFrame]) -> ClientModel:
    """Fit the model on the ``TRAINING_TABLES``.

    Imputers also cover columns with no missing training values, since those may be missing at scoring time.
    """
    train = tables["application_train"]
    application_imputer, bureau_imputer, (previous_features, imputers) = (
        run_concurrently(
            train.sparkSession,
            lambda: fit_fills(
                train, dict.fromkeys(STANDARD_APPLICATION_FEATURES, "mean")
            ),
            lambda: fit_fills(tables["bureau"], dict.fromkeys(LOAN_ROLLUP, "mean")),
            lambda: fit_previous_loan_features(*_get_previous_loan_tables(tables)),
        )
    )
    imputers |= {"applications": application_imputer, "bureau": bureau_imputer}
    features = materialize(
        _build_features(
            train, [CLIENT_ID_COL, LABEL_COL], tables, imputers, previous_features
        )
    )
    return ClientModel(
        imputers, *fit_baseline(features, feature_names(features), LABEL_COL).stages
    )


def score_new_clients(
    tables: Mapping[str, DataFrame], model_path: str, output_path: str
) -> DataFrame:
    """Score the clients in the ``SCORING_TABLES`` with a saved model; write the predictions as CSV and return them.

    The loan and history tables may contain other clients' rows, which are filtered out before aggregation.
    """
    model = ClientModel.load(tables["application_test"].sparkSession, model_path)
    return write_predictions(
        model.score(_filter_to_applicants(tables)), output_path, CLIENT_ID_COL
    )


def _filter_to_applicants(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    applicants = tables["application_test"]

    def filter_loans(name: str) -> DataFrame:
        return materialize(filter_by_keys(tables[name], applicants, CLIENT_ID_COL))

    filtered_tables = {
        "application_test": applicants,
        **map_concurrently(applicants.sparkSession, filter_loans, LOAN_TABLES),
    }
    for name in FOREIGN_KEYS.keys() - filtered_tables.keys():
        join_key, (parent_table,) = FOREIGN_KEYS[name]
        filtered_tables[name] = filter_by_keys(
            tables[name], filtered_tables[parent_table], join_key
        )
    return filtered_tables


def _get_previous_loan_tables(
    tables: Mapping[str, DataFrame],
) -> tuple[DataFrame, LoanHistories]:
    return tables["previous_application"], LoanHistories(
        *(tables[name] for name in HISTORY_TABLES)
    )


def _build_features(
    applications: DataFrame,
    passthrough_cols: list[str],
    tables: Mapping[str, DataFrame],
    imputers: Mapping[str, Imputer],
    previous_features: DataFrame,
) -> DataFrame:
    application_features = keep_columns(
        imputers["applications"].transform(applications),
        passthrough_cols,
        list(imputers["applications"].fills),
    )
    bureau_features = client_bureau_rollup(
        imputers["bureau"].transform(tables["bureau"]), tables["bureau_balance"]
    )
    return build_feature_table(application_features, bureau_features, previous_features)
