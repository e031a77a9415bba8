"""Model input tables: one row per client with application, bureau and previous-loan features."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.columns import drop_columns, union_tables
from riskloom.operators.joins import join_and_fill_features, inner_join
from riskloom.operators.profile import null_counts
from riskloom.plans.applications import application_features
from riskloom.plans.bureau import bureau_features
from riskloom.plans.previous import previous_loan_features
from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.scratch import materialize
from riskloom.sources.csv_files import write_csv
from riskloom.sources.schemas import CLIENT_ID_COL, LABEL_COL
from riskloom.sources.tables import RawTables, TrainTest

SPLIT = "split"

# Default application features when selection is skipped: the numeric columns that are neither sparse nor constant.
STANDARD_APPLICATION_FEATURES = (
    "cnt_children",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "days_birth",
    "days_employed",
    "cnt_fam_members",
    "cnt_enquiries",
    "ext_score_2",
    "ext_score_3",
)


def stack_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union train and test with a leading ``split`` column; test rows have a null label."""
    return union_tables({"train": train, "test": test}, SPLIT)


def separate_splits(df: DataFrame) -> TrainTest:
    """Split the output of ``stack_splits`` back into train and test."""
    train, test = (
        df.filter(F.col(SPLIT) == split_name) for split_name in TrainTest._fields
    )
    return TrainTest(
        drop_columns(train, [SPLIT]), drop_columns(test, [SPLIT, LABEL_COL])
    )


def feature_names(table: DataFrame) -> list[str]:
    """Return all column names except the split, client ID and label."""
    return [
        name for name in table.columns if name not in (SPLIT, CLIENT_ID_COL, LABEL_COL)
    ]


def build_feature_table(
    applications: DataFrame, bureau: DataFrame, previous: DataFrame
) -> DataFrame:
    """Left join bureau and previous-loan features to each application, filling missing feature values with 0.

    Names shared by an application feature and a previous-loan feature are suffixed with ``_x`` and ``_y``.
    """
    return join_and_fill_features(
        applications, [bureau, previous], CLIENT_ID_COL, exclude=[LABEL_COL]
    )


def build_complete_feature_table(
    applications: DataFrame, bureau: DataFrame, previous: DataFrame
) -> DataFrame:
    """Like ``build_feature_table``, but only for clients with both bureau and previous loans; nulls are not filled."""
    return inner_join(
        inner_join(applications, bureau, CLIENT_ID_COL), previous, CLIENT_ID_COL
    )


class FeatureSources(NamedTuple):
    """The three inputs to a feature table. ``applications`` contains both splits, so each join runs only once."""

    applications: DataFrame
    bureau: DataFrame
    previous: DataFrame

    def features_by_source(self) -> tuple[list[str], list[str], list[str]]:
        """Return the application, bureau and previous-loan feature names as they appear in the joined table."""
        names = feature_names(build_feature_table(*self))
        bureau_start = len(feature_names(self.applications))
        previous_start = bureau_start + len(feature_names(self.bureau))
        return (
            names[:bureau_start],
            names[bureau_start:previous_start],
            names[previous_start:],
        )


def prepare_feature_sources(
    raw: RawTables, features: Sequence[str] = STANDARD_APPLICATION_FEATURES
) -> FeatureSources:
    """Prepare the given application features, the 8 bureau features and the 49 previous-loan features."""
    selected, bureau, previous = run_concurrently(
        raw.bureau.sparkSession,
        lambda: application_features(*raw.applications, features),
        lambda: bureau_features(raw.bureau, raw.bureau_balance),
        lambda: previous_loan_features(raw.previous_application, raw.histories),
    )
    return FeatureSources(stack_splits(selected.train, selected.test), bureau, previous)


def final_feature_tables(
    raw: RawTables, features: Sequence[str] = STANDARD_APPLICATION_FEATURES
) -> TrainTest:
    """Build and materialize the final train and test tables, with 68 features by default."""
    return separate_splits(
        materialize(build_feature_table(*prepare_feature_sources(raw, features)))
    )


def validate_feature_tables(tables: TrainTest) -> None:
    """Raise a ``ValueError`` unless both tables have the same features and no missing values."""
    train_features, test_features = map(feature_names, tables)
    if train_features != test_features:
        mismatched_features = sorted(set(train_features) ^ set(test_features))
        raise ValueError(
            f"Train and test differ in their features: {', '.join(mismatched_features) or 'only by order'}"
        )
    missing_counts = (
        stack_splits(*map(null_counts, tables)).filter("n_missing > 0").collect()
    )
    if missing_counts:
        raise ValueError(
            "Gaps are left in "
            + ", ".join(f"{row[SPLIT]}.{row.column_name}" for row in missing_counts)
        )


def write_feature_tables(tables: TrainTest, output_dir: str) -> TrainTest:
    """Write train and test as CSV and return the persisted tables."""
    persisted_tables = run_concurrently(
        tables.train.sparkSession,
        lambda: write_csv(tables.train, f"{output_dir}/final_train"),
        lambda: write_csv(tables.test, f"{output_dir}/final_test"),
    )
    return TrainTest(*persisted_tables)
