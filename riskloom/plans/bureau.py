"""Credit bureau features: aggregate monthly reports per external loan, then loans per client.

Each level is aggregated before it is joined, so the monthly rows are never shuffled and both join sides have
one row per loan. Client means are unweighted: each loan counts once, regardless of its number of monthly reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scalars import map_values, ratio, to_cents
from riskloom.ml.selection import (
    FULL_RANKING,
    RankingSettings,
    feature_list,
    select_top,
)
from riskloom.operators.aggregate import (
    aggregate_columns,
    aggregate_named,
    group_count_if,
    group_share,
)
from riskloom.operators.clean import fit_cleaner
from riskloom.operators.columns import (
    as_double,
    keep_columns,
    nan_to_null,
    split_features_label,
)
from riskloom.operators.encode import encode_by_cardinality
from riskloom.operators.impute import impute_mean
from riskloom.operators.joins import (
    attach_label,
    join_and_fill_features,
    filter_by_keys,
    left_join,
)
from riskloom.operators.ordering import running_total
from riskloom.operators.sample import holdout_split
from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.scratch import materialize
from riskloom.sources.csv_files import write_csv
from riskloom.sources.schemas import BUREAU_LOAN_ID_COL, CLIENT_ID_COL, LABEL_COL

# Delay score by monthly status: C is closed, 0 is current, 1 to 5 are increasingly overdue. Other codes score 0.
STATUS_SCORES = {"C": 0, "0": 0, "1": 1, "2": 2, "3": 3, "4": 4, "5": 5}

# Client-level aggregation for each loan feature.
DELAY_ROLLUP = {"max_delay": "max", "avg_delay": "mean", "unpaid_ratio": "mean"}
LOAN_ROLLUP = {
    "days_credit": "min",
    "days_credit_enddate": "max",
    "days_credit_update": "max",
    "amt_credit_sum": "sum",
    "amt_credit_sum_debt": "sum",
}
BUREAU_FEATURES = (*DELAY_ROLLUP, *LOAN_ROLLUP)

_IDS = (BUREAU_LOAN_ID_COL, CLIENT_ID_COL)


def delay_score_column() -> Column:
    """Map a report's ``status`` to its delay score."""
    return map_values(F.col("status").cast("string"), STATUS_SCORES).cast("bigint")


def delay_totals(reports: DataFrame) -> DataFrame:
    """Compute the per-loan aggregates used to derive delay features. Supports batch and streaming input."""
    return (
        reports.withColumn("score", delay_score_column())
        .groupBy(BUREAU_LOAN_ID_COL)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("months_balance").alias("dated_rows"),
            F.count_if(F.col("score") > 0).alias("late_rows"),
            F.sum("score").alias("total_delay"),
            F.max("score").alias("max_delay"),
        )
    )


def delay_feature_columns(unpaid_denominator_col: str = "n_rows") -> list[Column]:
    """Return expressions for ``max_delay``, ``avg_delay`` and ``unpaid_ratio`` over the output of ``delay_totals``."""
    return [
        F.col("max_delay"),
        ratio("total_delay", "n_rows").alias("avg_delay"),
        ratio("late_rows", unpaid_denominator_col).alias("unpaid_ratio"),
    ]


def loan_delinquency(
    bureau_balance: DataFrame, per_dated_month: bool = False
) -> DataFrame:
    """Compute each loan's maximum delay, mean delay and ratio of late reports.

    The ratio's denominator counts all reports, or only those with a non-null month if ``per_dated_month`` is set.
    """
    features = delay_feature_columns("dated_rows" if per_dated_month else "n_rows")
    return delay_totals(bureau_balance).select(BUREAU_LOAN_ID_COL, *features)


def loan_unpaid_months(bureau_balance: DataFrame) -> DataFrame:
    """Count dated and late reports per loan and compute the unpaid ratio, which is null if no report is dated."""
    counts = group_count_if(
        bureau_balance, BUREAU_LOAN_ID_COL, "months_balance", delay_score_column() > 0
    )
    month_counts = counts.toDF(BUREAU_LOAN_ID_COL, "total_months", "unpaid_months")
    return month_counts.withColumn(
        "unpaid_ratio", ratio("unpaid_months", "total_months")
    )


def loans_with_delays(bureau: DataFrame, delays: DataFrame) -> DataFrame:
    """Join delay features to each loan's day and amount columns.

    Missing values are filled with 0, so a loan without reports is treated as never late.
    """
    return join_and_fill_features(
        keep_columns(bureau, _IDS, list(LOAN_ROLLUP)),
        [delays],
        BUREAU_LOAN_ID_COL,
        exclude=[CLIENT_ID_COL],
    )


def _aggregate_by_client(loans: DataFrame) -> DataFrame:
    return aggregate_columns(
        as_double(loans, LOAN_ROLLUP), CLIENT_ID_COL, DELAY_ROLLUP | LOAN_ROLLUP
    )


def client_bureau_rollup(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Compute the eight bureau features per client, treating missing loan values as 0."""
    return _aggregate_by_client(
        loans_with_delays(bureau, loan_delinquency(bureau_balance))
    )


def bureau_features(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Compute the eight bureau features per client, imputing missing loan values with the mean over all loans."""
    return client_bureau_rollup(impute_mean(bureau, list(LOAN_ROLLUP)), bureau_balance)


def labelled_loan_features(bureau: DataFrame, labels: DataFrame) -> DataFrame:
    """Clean and encode all loans, filter to labelled clients, and materialize the result."""
    cleaned = fit_cleaner(bureau, "mean", exclude=_IDS).transform(bureau)
    return materialize(
        attach_label(encode_by_cardinality(cleaned), labels, CLIENT_ID_COL, LABEL_COL)
    )


def loan_importances(
    labelled_loans: DataFrame, ranking: RankingSettings = FULL_RANKING
) -> DataFrame:
    """Compute the importance of each feature from ``labelled_loan_features`` for predicting client default."""
    train_df, features = split_features_label(labelled_loans, _IDS, LABEL_COL)
    return ranking.importances(train_df, features, LABEL_COL, BUREAU_LOAN_ID_COL)


def write_bureau_features(
    bureau: DataFrame,
    bureau_balance: DataFrame,
    labels: DataFrame,
    output_dir: str,
    ranking: RankingSettings = FULL_RANKING,
) -> DataFrame:
    """Write every client's bureau features as CSV and return them.

    The six most important loan features are also written for analysis; they don't affect the result.
    """

    def write_top_features() -> None:
        importances = loan_importances(labelled_loan_features(bureau, labels), ranking)
        write_csv(select_top(importances), f"{output_dir}/bureau_top_features")

    def write_client_features() -> DataFrame:
        return write_csv(
            bureau_features(bureau, bureau_balance), f"{output_dir}/bureau_features"
        )

    client_features, _ = run_concurrently(
        bureau.sparkSession, write_client_features, write_top_features
    )
    return client_features


def bureau_features_labelled(
    bureau: DataFrame,
    bureau_balance: DataFrame,
    labels: DataFrame,
    output_dir: str,
    ranking: RankingSettings = FULL_RANKING,
) -> DataFrame:
    """Write and return bureau features for labelled clients, using dated reports as the unpaid ratio's denominator.

    Two loan-level tables are also written for analysis: loans with the top six features (ranked on a
    random 80% split), and loans with their delay features.
    """

    def write_top_features() -> None:
        loans = labelled_loan_features(bureau, labels)
        train_df, _ = holdout_split(loans, BUREAU_LOAN_ID_COL)
        top_features = feature_list(select_top(loan_importances(train_df, ranking)))
        write_csv(
            keep_columns(loans, _IDS, top_features),
            f"{output_dir}/labelled_loans_top_features",
        )

    def write_client_features() -> DataFrame:
        imputed_loans = impute_mean(bureau, list(LOAN_ROLLUP))
        labelled_loans = filter_by_keys(
            imputed_loans, labels.dropna(subset=[LABEL_COL]), CLIENT_ID_COL
        )
        loans = loans_with_delays(
            labelled_loans, loan_delinquency(bureau_balance, per_dated_month=True)
        )
        persisted_loans = write_csv(loans, f"{output_dir}/labelled_loans_with_delays")
        return write_csv(
            _aggregate_by_client(persisted_loans),
            f"{output_dir}/labelled_bureau_features",
        )

    client_features, _ = run_concurrently(
        bureau.sparkSession, write_client_features, write_top_features
    )
    return client_features


def default_rate_by_delinquency(
    train: DataFrame, bureau: DataFrame, bureau_balance: DataFrame
) -> DataFrame:
    """Compute client counts and default rates by ``segment``: ``no_loans``, ``no_reports``, or maximum delay."""
    loans = left_join(
        bureau.select(*_IDS), loan_delinquency(bureau_balance), BUREAU_LOAN_ID_COL
    )
    client_delays = aggregate_named(
        loans,
        CLIENT_ID_COL,
        n_loans=(BUREAU_LOAN_ID_COL, "count"),
        max_delay=("max_delay", "max"),
    )
    segment = (
        F.when(F.col("n_loans").isNull(), "no_loans")
        .when(F.col("max_delay").isNull(), "no_reports")
        .otherwise(F.concat(F.lit("delay_"), "max_delay"))
    )
    clients = left_join(
        train.select(CLIENT_ID_COL, LABEL_COL), client_delays, CLIENT_ID_COL
    ).withColumn("segment", segment)
    segment_stats = group_share(clients, "segment", F.col(LABEL_COL) == 1)
    default_rates = segment_stats.toDF(
        "segment", "n_clients", "n_defaults", "default_rate"
    )
    # The unpartitioned window is safe because there are at most eight segments.
    return default_rates.selectExpr(
        "*", "n_clients / sum(n_clients) OVER () AS client_share"
    )


def debt_concentration(bureau: DataFrame) -> DataFrame:
    """Rank clients by external debt in descending order, with a running total in cents."""
    loans = nan_to_null(bureau).select(
        CLIENT_ID_COL, to_cents(F.col("amt_credit_sum_debt")).alias("debt_cents")
    )
    client_debt = aggregate_columns(loans, CLIENT_ID_COL, {"debt_cents": "sum"})
    return running_total(
        client_debt,
        "debt_cents",
        [F.desc("debt_cents"), CLIENT_ID_COL],
        "running_cents",
        rank="debt_rank",
    )
