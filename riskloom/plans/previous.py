"""Previous applications to this lender: feature ranking and aggregation to one row per client."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.ml.selection import (
    FULL_RANKING,
    RankingSettings,
    feature_list,
    select_above,
)
from riskloom.operators.aggregate import aggregate_columns, spec_features
from riskloom.operators.clean import fit_cleaner
from riskloom.operators.columns import keep_columns, split_features_label
from riskloom.operators.encode import MAX_INDICATORS, OneHotEncoder, one_hot
from riskloom.operators.impute import (
    FillRule,
    Imputer,
    fit_imputer,
    fit_rules,
    impute_by_rules,
)
from riskloom.operators.joins import attach_label
from riskloom.operators.sample import stratified_sample
from riskloom.plans.histories import HISTORY_SPECS, join_loan_histories
from riskloom.runtime.concurrency import map_concurrently
from riskloom.runtime.scratch import materialize
from riskloom.sources.schemas import CLIENT_ID_COL, LABEL_COL, PREVIOUS_LOAN_ID_COL
from riskloom.sources.tables import LoanHistories

# Imputation rules for loans without history. The first rule whose substring appears in the feature name applies.
FILL_RULES = (
    FillRule("amt_", 0),
    FillRule("_mean", "median"),
    FillRule("_median", "median"),
    FillRule("days_", "median"),
    FillRule("_max", "max"),
    FillRule("_min", "min"),
    FillRule("num_instalment_version_nunique", 0),
)

# Client-level aggregation for each application column.
APPLICATION_ROLLUP = {
    "days_decision": "min",
    "hour_appr_process_start": "min",
    "amt_annuity": "mean",
    "amt_credit": "mean",
    "amt_application": "mean",
    "amt_goods_price": "mean",
    "sellerplace_area": "median",
    "cnt_payment": "mean",
}
# Categories for which applications are counted per client.
COUNTED_CATEGORIES = {
    "weekday_appr_process_start": (
        "MONDAY",
        "TUESDAY",
        "WEDNESDAY",
        "THURSDAY",
        "FRIDAY",
        "SATURDAY",
        "SUNDAY",
    ),
    "name_client_type": ("Repeater", "Refreshed"),
}

_IDS = (PREVIOUS_LOAN_ID_COL, CLIENT_ID_COL)
# These columns are used for loan-level features but excluded from client-level features.
_CARD_AMOUNTS = ("amt_balance", "amt_credit_limit_actual")

# The columns of each raw table that the client features are built from.
FEATURE_SOURCE_COLUMNS = {
    "previous_application": (*_IDS, *APPLICATION_ROLLUP, *COUNTED_CATEGORIES),
    **{
        table: (
            PREVIOUS_LOAN_ID_COL,
            *(name for name in spec if name not in _CARD_AMOUNTS),
        )
        for table, spec in HISTORY_SPECS.items()
    },
}

# History features reuse their loan-level aggregation at the client level, except distinct counts, which are summed.
_HISTORY_ROLLUP = {
    name + suffix: "sum" if statistic == "nunique" else statistic
    for spec in HISTORY_SPECS.values()
    for name, (_, statistic) in spec_features(spec).items()
    for suffix in ("", "_x", "_y")
}


def encode_previous_applications(
    previous: DataFrame, max_indicators: int = MAX_INDICATORS
) -> DataFrame:
    """Drop sparse columns, impute with median/mode, and one-hot encode string columns, keeping all categories."""
    return one_hot(
        fit_cleaner(previous, "median", exclude=_IDS).transform(previous),
        max_indicators=max_indicators,
    )


def previous_importances(
    encoded: DataFrame, labels: DataFrame, ranking: RankingSettings = FULL_RANKING
) -> DataFrame:
    """Compute random forest feature importances on a 20% stratified sample of the labelled applications."""
    labelled = materialize(attach_label(encoded, labels, CLIENT_ID_COL, LABEL_COL))
    train_df, features = split_features_label(
        stratified_sample(labelled, PREVIOUS_LOAN_ID_COL, LABEL_COL), _IDS, LABEL_COL
    )
    return ranking.importances(train_df, features, LABEL_COL, PREVIOUS_LOAN_ID_COL)


def previous_application_features(
    previous: DataFrame,
    labels: DataFrame,
    features: Sequence[str] | None = None,
    ranking: RankingSettings = FULL_RANKING,
) -> DataFrame:
    """Encode previous applications and select ``features``, defaulting to those with an importance above 0.005."""
    encoded = encode_previous_applications(previous, ranking.max_indicators)
    if features is None:
        features = feature_list(
            select_above(previous_importances(encoded, labels, ranking))
        )
    return keep_columns(encoded, _IDS, features)


def _join_history_features(previous: DataFrame, histories: LoanHistories) -> DataFrame:
    credit_card_balance = histories.credit_card_balance.drop(*_CARD_AMOUNTS)
    return join_loan_histories(
        previous, histories._replace(credit_card_balance=credit_card_balance)
    )


def build_imputed_loans(previous: DataFrame, histories: LoanHistories) -> DataFrame:
    """Join history features, except card amounts, to each previous application and impute using ``FILL_RULES``.

    The imputation statistics take several passes, so the join is materialized to read the histories only once.
    """
    return impute_by_rules(
        materialize(_join_history_features(previous, histories)),
        FILL_RULES,
        exclude=_IDS,
    )


def client_previous_rollup(loans: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_imputed_loans`` into 49 features per client, weighting all loans equally."""
    encoded = OneHotEncoder(COUNTED_CATEGORIES).transform(loans)
    category_aggs = {
        name: "sum" for name in encoded.columns if name not in loans.columns
    }
    history_aggs = {
        name: _HISTORY_ROLLUP[name] for name in loans.columns if name in _HISTORY_ROLLUP
    }
    client_features = aggregate_columns(
        encoded, CLIENT_ID_COL, APPLICATION_ROLLUP | category_aggs | history_aggs
    )
    return client_features.toDF(*map(str.lower, client_features.columns))


def _select_source_columns(
    previous: DataFrame, histories: LoanHistories
) -> dict[str, DataFrame]:
    tables = {"previous_application": previous, **histories._asdict()}
    return {
        name: keep_columns(table, FEATURE_SOURCE_COLUMNS[name])
        for name, table in tables.items()
    }


def _fit_source_imputers(
    sources: Mapping[str, DataFrame], table_names: Collection[str], reusable: bool
) -> dict[str, Imputer]:
    spark = sources["previous_application"].sparkSession
    return map_concurrently(
        spark,
        lambda name: fit_imputer(sources[name], "median", _IDS, reusable),
        table_names,
    )


def _impute_sources(
    sources: Mapping[str, DataFrame], imputers: Mapping[str, Imputer]
) -> tuple[DataFrame, LoanHistories]:
    previous, *histories = (
        imputers[name].transform(df) if name in imputers else df
        for name, df in sources.items()
    )
    return previous, LoanHistories(*histories)


def previous_loan_features(
    previous: DataFrame, histories: LoanHistories, histories_imputed: bool = False
) -> DataFrame:
    """Build the 49 previous-loan features for each client in ``previous`` from the raw tables.

    Missing input values are first imputed with the column's median or mode. Set ``histories_imputed`` to skip that
    step for histories that ``clean_histories`` has already imputed.
    """
    sources = _select_source_columns(previous, histories)
    imputers = _fit_source_imputers(
        sources,
        ["previous_application"] if histories_imputed else sources,
        reusable=False,
    )
    return client_previous_rollup(
        build_imputed_loans(*_impute_sources(sources, imputers))
    )


def fit_previous_loan_features(
    previous: DataFrame, histories: LoanHistories
) -> tuple[DataFrame, dict[str, Imputer]]:
    """Return ``previous_loan_features`` and imputers for all feature columns of each input and the joined ``loans``."""
    sources = _select_source_columns(previous, histories)
    imputers = _fit_source_imputers(sources, sources, reusable=True)
    loans = materialize(_join_history_features(*_impute_sources(sources, imputers)))
    imputers["loans"] = fit_rules(loans, FILL_RULES, exclude=_IDS)
    return client_previous_rollup(imputers["loans"].transform(loans)), imputers


def apply_previous_loan_features(
    previous: DataFrame, histories: LoanHistories, imputers: Mapping[str, Imputer]
) -> DataFrame:
    """Build the previous-loan features using the imputers from ``fit_previous_loan_features``, without refitting."""
    loans = _join_history_features(
        *_impute_sources(_select_source_columns(previous, histories), imputers)
    )
    return client_previous_rollup(materialize(imputers["loans"].transform(loans)))
