"""Categorical encoding queries. Encoded schemas depend on the data, so results use a packed or long format."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import array_of, inline_rows, literal, quoted
from riskloom.operators.clean import fit_cleaner
from riskloom.operators.columns import (
    align_schema,
    drop_columns,
    feature_columns,
    select_by_type,
)
from riskloom.operators.encode import (
    MAX_INDICATORS,
    OneHotEncoder,
    fit_by_cardinality,
    fit_one_hot,
    label_encode,
    one_hot_drop_first,
)
from riskloom.operators.profile import describe_columns
from riskloom.plans.feature_tables import SPLIT, stack_splits
from riskloom.runtime.local import create_local_dataframe
from riskloom.sources.schemas import (
    BUREAU_LOAN_ID_COL,
    CLIENT_ID_COL,
    LABEL_COL,
    PREVIOUS_LOAN_ID_COL,
)
from riskloom.sources.tables import read_applications, read_table


def _with_active_positions(
    encoded_df: DataFrame, groups: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Add a ``places`` array with the 1-based position of each group's active indicator, or 0 if none is set."""
    bits_expr = array_of(array_of(map(quoted, group.values())) for group in groups)
    positions_expr = f"transform(CAST({bits_expr} AS array<array<int>>), bits -> int(array_position(bits, 1)))"
    return encoded_df.selectExpr("*", f"{positions_expr} AS places")


def _active_indicator_expr(index: int, group: Mapping[str, str]) -> str:
    return f"string(get({array_of(map(literal, group))}, places[{index}] - 1))"


def _encode_and_pack(
    encoder: OneHotEncoder, df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """One-hot encode ``df``, packing indicator values into ``bits`` and active indicator names into ``active``."""
    encoded_df = encoder.transform(df)
    groups = encoder.indicator_columns(encoded_df).values()
    bits_expr = array_of(
        f"rpad(lpad('1', places[{index}], '0'), {len(group)}, '0')"
        for index, group in enumerate(groups)
    )
    names_expr = array_of(
        _active_indicator_expr(index, group) for index, group in enumerate(groups)
    )
    return _with_active_positions(encoded_df, groups).selectExpr(
        *key_cols,
        f"array_join({bits_expr}, '') AS bits",
        f"array_join({names_expr}, '|') AS active",
    )


def one_hot_previous_applications(
    spark: SparkSession, sf_dir: str, max_indicators: int = MAX_INDICATORS
) -> DataFrame:
    """One-hot encode every string column of previous applications, with one indicator per category."""
    previous_df = read_table(spark, sf_dir, "previous_application")
    return _encode_and_pack(
        fit_one_hot(previous_df, max_indicators=max_indicators),
        previous_df,
        [PREVIOUS_LOAN_ID_COL],
    )


def one_hot_applications(
    spark: SparkSession, sf_dir: str, max_indicators: int = MAX_INDICATORS
) -> DataFrame:
    """One-hot encode both application splits with the training vocabulary, dropping each column's first category."""
    train_df, test_df = read_applications(spark, sf_dir)
    encoder = fit_one_hot(train_df, drop_first=True, max_indicators=max_indicators)
    return _encode_and_pack(
        encoder, stack_splits(train_df, test_df), [SPLIT, CLIENT_ID_COL]
    )


def align_test_to_train(
    spark: SparkSession, sf_dir: str, max_indicators: int = MAX_INDICATORS
) -> DataFrame:
    """Encode each split separately, align test to the training schema, and report kept, added and dropped columns."""
    train_df, test_df = (
        one_hot_drop_first(
            drop_columns(df, [CLIENT_ID_COL, LABEL_COL], strict=False),
            max_indicators=max_indicators,
        )
        for df in read_applications(spark, sf_dir)
    )
    aligned_df = align_schema(test_df, like=train_df)
    test_features = feature_columns(test_df)
    aligned_features = feature_columns(aligned_df)
    feature_by_column = {column: name for name, column in aligned_features.items()}
    positions = {column: index for index, column in enumerate(feature_by_column)}
    report_df = describe_columns(
        aligned_df,
        aligned_df.columns,
        lambda column, value: {
            "column_name": literal(feature_by_column[column]),
            "action": (
                "'kept'" if feature_by_column[column] in test_features else "'added'"
            ),
            "column_index": literal(positions[column]),
            "test_sum": f"coalesce(sum(double({value})), 0)",
        },
    )
    dropped_column_rows = [
        (name, "dropped") for name in test_features if name not in aligned_features
    ]
    return report_df.unionByName(
        create_local_dataframe(
            spark, dropped_column_rows, "column_name string, action string"
        ),
        allowMissingColumns=True,
    )


def label_encode_lenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode each bureau loan's lender, assigning consecutive codes in sorted order."""
    loans_df = read_table(spark, sf_dir, "bureau").select(
        BUREAU_LOAN_ID_COL, "lender_code", F.col("lender_code").alias("code")
    )
    return label_encode(loans_df, "code")


def encode_by_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute and encode bureau string columns, returning the active indicator or label code per loan and column."""
    string_df = select_by_type(
        read_table(spark, sf_dir, "bureau"), "text", [BUREAU_LOAN_ID_COL]
    )
    imputed_df = fit_cleaner(string_df, "mean", exclude=[BUREAU_LOAN_ID_COL]).transform(
        string_df
    )
    encoder = fit_by_cardinality(imputed_df)
    encoded_df = encoder.transform(imputed_df)
    groups = encoder.one_hot.indicator_columns(encoded_df)
    exprs_by_column = {
        source_col: (_active_indicator_expr(index, group), "1L")
        for index, (source_col, group) in enumerate(groups.items())
    }
    exprs_by_column |= {
        source_col: (literal(source_col), quoted(source_col))
        for source_col in encoder.label.codes
    }
    if not exprs_by_column:
        return create_local_dataframe(
            spark,
            [],
            f"{BUREAU_LOAN_ID_COL} bigint, column_name string, feature string, value bigint",
        )
    row_exprs = (
        {"column_name": literal(source_col), "feature": feature, "value": value}
        for source_col, (feature, value) in exprs_by_column.items()
    )
    return _with_active_positions(encoded_df, groups.values()).selectExpr(
        BUREAU_LOAN_ID_COL, inline_rows(row_exprs)
    )
