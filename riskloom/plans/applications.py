"""Application features: cleaning, encoding, and selection by random forest feature importance."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from riskloom.ml.selection import (
    FULL_RANKING,
    REPORTED_FEATURES,
    RankingSettings,
    feature_list,
    select_cumulative,
    select_top,
)
from riskloom.operators.clean import drop_sparse_columns
from riskloom.operators.columns import (
    keep_columns,
    nan_to_null,
    numeric_columns,
    split_features_label,
    text_columns,
)
from riskloom.operators.encode import (
    MAX_INDICATORS,
    OneHotEncoder,
    fit_one_hot,
    fit_vocabulary,
)
from riskloom.operators.impute import (
    Imputer,
    fill_constant,
    fit_fills,
    fit_imputer,
    impute_mean,
)
from riskloom.runtime.concurrency import run_concurrently
from riskloom.sources.csv_files import write_csv
from riskloom.sources.schemas import CLIENT_ID_COL, LABEL_COL
from riskloom.sources.tables import TrainTest

FillSource = Literal["own", "train"]


class SelectedApplications(NamedTuple):
    """Train and test tables with the same selected features, plus importances if the selection was learned."""

    train: DataFrame
    test: DataFrame
    importances: DataFrame | None


def _fit_preprocessors(
    train: DataFrame, max_indicators: int
) -> tuple[Imputer, OneHotEncoder]:
    """Fit a mean/mode imputer and a one-hot encoder, computing the category counts once for both."""
    mean_imputer, vocabulary = run_concurrently(
        train.sparkSession,
        lambda: fit_fills(
            train,
            dict.fromkeys(
                numeric_columns(train, exclude=[CLIENT_ID_COL, LABEL_COL]), "mean"
            ),
        ),
        lambda: fit_vocabulary(
            train,
            text_columns(train, exclude=[CLIENT_ID_COL, LABEL_COL]),
            max_indicators,
        ),
    )
    return Imputer(
        {**mean_imputer.fills, **vocabulary.modes()}, mean_imputer.fractional
    ), vocabulary.encoder(drop_first=True)


def encode_training_applications(
    train: DataFrame, max_indicators: int = MAX_INDICATORS
) -> DataFrame:
    """Drop sparse columns, impute with mean/mode, and one-hot encode string columns, dropping the first category."""
    train = drop_sparse_columns(train, keep=[CLIENT_ID_COL, LABEL_COL])
    imputer, encoder = _fit_preprocessors(train, max_indicators)
    return encoder.transform(imputer.transform(train))


def encode_applications(
    train: DataFrame,
    test: DataFrame,
    test_stats: FillSource = "own",
    keep: Sequence[str] = (),
    max_indicators: int = MAX_INDICATORS,
) -> TrainTest:
    """Clean and encode train and test using the training columns and vocabulary.

    Columns in ``keep`` are retained even if sparse. ``test_stats`` selects whether the test table is imputed from
    its ``own`` statistics or those of ``train``. The latter makes a client's features independent of the other
    clients in the scoring batch.
    """
    train = drop_sparse_columns(train, keep=[CLIENT_ID_COL, LABEL_COL, *keep])
    test = keep_columns(test, [name for name in train.columns if name != LABEL_COL])
    (imputer, encoder), test_imputer = run_concurrently(
        train.sparkSession,
        lambda: _fit_preprocessors(train, max_indicators),
        lambda: (
            fit_imputer(test, "mean", exclude=[CLIENT_ID_COL])
            if test_stats == "own"
            else None
        ),
    )
    train, test = imputer.transform(train), (test_imputer or imputer).transform(test)
    return TrainTest(encoder.transform(train), encoder.transform(test))


def application_importances(
    encoded_train: DataFrame, ranking: RankingSettings = FULL_RANKING
) -> DataFrame:
    """Compute random forest feature importances for all columns except the client ID and label."""
    train_df, features = split_features_label(encoded_train, [CLIENT_ID_COL], LABEL_COL)
    return ranking.importances(train_df, features, LABEL_COL, CLIENT_ID_COL)


def _select_features(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    importances: DataFrame | None = None,
) -> SelectedApplications:
    return SelectedApplications(
        keep_columns(train, [CLIENT_ID_COL, LABEL_COL], features),
        keep_columns(test, [CLIENT_ID_COL], features),
        importances,
    )


def _source_columns(train: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the raw columns that the given features may be derived from."""
    categorical_cols = [
        name
        for name in text_columns(train)
        if any(f.startswith(f"{name}_") for f in features)
    ]
    return [
        name for name in train.columns if name in features or name in categorical_cols
    ]


def application_features(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str] | None = None,
    test_stats: FillSource = "own",
    ranking: RankingSettings = FULL_RANKING,
) -> SelectedApplications:
    """Clean and encode train and test, then select the top features within 80% cumulative importance.

    If ``features`` is provided, it overrides the learned selection and those features are retained even if sparse.
    """
    if features is not None:
        source_cols = _source_columns(train, features)
        train = keep_columns(train, [CLIENT_ID_COL, LABEL_COL], source_cols)
        return _select_features(
            *encode_applications(
                train, test, test_stats, source_cols, ranking.max_indicators
            ),
            features,
        )
    train, test = encode_applications(
        train, test, test_stats, max_indicators=ranking.max_indicators
    )
    importances = application_importances(train, ranking)
    return _select_features(
        train, test, feature_list(select_cumulative(importances)), importances
    )


def application_features_unimputed(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str] | None = None,
    ranking: RankingSettings = FULL_RANKING,
) -> SelectedApplications:
    """Like ``application_features``, but preserve sparse columns and nulls for models that handle missing values.

    Mean imputation is applied only for feature ranking, because the random forest requires complete vectors.
    """
    numeric_cols = numeric_columns(train, exclude=[CLIENT_ID_COL, LABEL_COL])
    encoder = fit_one_hot(train, drop_first=True, max_indicators=ranking.max_indicators)
    train = encoder.transform(nan_to_null(train))
    test = encoder.transform(nan_to_null(test))
    if features is not None:
        return _select_features(train, test, features)
    importances = application_importances(
        fill_constant(impute_mean(train, numeric_cols), 0, numeric_cols), ranking
    )
    return _select_features(
        train, test, feature_list(select_cumulative(importances)), importances
    )


def write_applications(selected: SelectedApplications, output_dir: str) -> TrainTest:
    """Write train, test and the top 20 feature importances (if any) as CSV, and return the persisted tables."""
    write_tasks = [
        lambda: write_csv(selected.train, f"{output_dir}/selected_train"),
        lambda: write_csv(selected.test, f"{output_dir}/selected_test"),
    ]
    if selected.importances is not None:
        report = select_top(selected.importances, REPORTED_FEATURES)
        write_tasks.append(
            lambda: write_csv(report, f"{output_dir}/application_top_features")
        )
    train, test, *_ = run_concurrently(selected.train.sparkSession, *write_tasks)
    return TrainTest(train, test)
