"""Queries for final feature tables, vector assembly, scaling and dimensionality reduction."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.ml.decomposition import (
    PCA_VARIANCE,
    Projection,
    principal_components,
    truncated_svd,
)
from riskloom.ml.scaling import Scaler, fit_scaler
from riskloom.ml.vectors import FEATURES, assemble_features, feature_array
from riskloom.operators.columns import (
    keep_columns,
    numeric_columns,
    select_by_type,
    split_features_label,
)
from riskloom.operators.impute import fill_constant
from riskloom.plans import feature_tables as plan
from riskloom.plans.feature_tables import SPLIT, feature_names, stack_splits
from riskloom.queries.common import resolve_output_folder
from riskloom.runtime.local import create_local_dataframe
from riskloom.runtime.scratch import materialize
from riskloom.sources.schemas import CLIENT_ID_COL, LABEL_COL
from riskloom.sources.tables import read_applications, read_raw_tables, read_table

EMBEDDING_DIM = 64


def final_feature_tables(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return 68 features per applicant: 11 application, 8 bureau and 49 previous-loan features."""
    tables = plan.final_feature_tables(read_raw_tables(spark, sf_dir))
    return stack_splits(
        *plan.write_feature_tables(tables, resolve_output_folder(spark, output_dir))
    )


def complete_feature_tables(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return final features for applicants with both bureau and previous loans, avoiding zero-filling."""
    sources = plan.prepare_feature_sources(read_raw_tables(spark, sf_dir))
    tables = plan.separate_splits(
        materialize(plan.build_complete_feature_table(*sources))
    )
    return stack_splits(
        *plan.write_feature_tables(tables, resolve_output_folder(spark, output_dir))
    )


def assemble_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble each training client's zero-imputed numeric features into a vector, returned in long format."""
    numeric_df = select_by_type(
        read_table(spark, sf_dir, "application_train"), "numeric"
    )
    train_df, feature_cols = split_features_label(
        numeric_df, [CLIENT_ID_COL], LABEL_COL
    )
    assembled_df = assemble_features(
        fill_constant(train_df, 0, feature_cols), feature_cols
    )
    exploded_df = assembled_df.select(
        CLIENT_ID_COL,
        LABEL_COL,
        F.posexplode(vector_to_array(FEATURES)).alias("feature_index", "value"),
    )
    feature_name = F.get(F.lit(feature_cols), "feature_index").alias("feature")
    return exploded_df.select(
        CLIENT_ID_COL, LABEL_COL, "feature_index", feature_name, "value"
    )


def standardize_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the numeric features of both application splits with the training mean and standard deviation."""
    train_df, test_df = read_applications(spark, sf_dir)
    feature_cols = numeric_columns(train_df, exclude=[CLIENT_ID_COL, LABEL_COL])
    return fit_scaler(train_df, feature_cols).transform(
        keep_columns(
            stack_splits(train_df, test_df), [SPLIT, CLIENT_ID_COL], feature_cols
        )
    )


def _fit_scaler_and_pca(train_df: DataFrame) -> tuple[Scaler, Projection]:
    feature_cols = feature_names(train_df)
    scaler = fit_scaler(train_df, feature_cols)
    return scaler, principal_components(
        scaler.transform(train_df), feature_array(feature_cols), len(feature_cols)
    )


def _explode_components(
    df: DataFrame, key_cols: list[str], coordinates: Column
) -> DataFrame:
    exploded_df = df.select(
        *key_cols, F.posexplode(coordinates).alias("position", "value")
    )
    return exploded_df.select(
        *key_cols, (F.col("position") + 1).alias("component"), "value"
    )


def pca_explained_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return PCA explained variance ratios for the final features, flagging the components needed to reach 95%."""
    _, components = _fit_scaler_and_pca(
        plan.final_feature_tables(read_raw_tables(spark, sf_dir)).train
    )
    component_numbers = np.arange(1, components.size + 1)
    ratios = components.variance_ratios
    rows = zip(
        component_numbers,
        ratios,
        np.cumsum(ratios),
        component_numbers <= components.covering(PCA_VARIANCE).size,
    )
    return create_local_dataframe(
        spark,
        rows,
        "component int, variance_ratio double, cumulative_ratio double, kept boolean",
    )


def pca_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each applicant's features onto the principal components that explain 95% of the training variance."""
    tables = plan.final_feature_tables(read_raw_tables(spark, sf_dir))
    scaler, components = _fit_scaler_and_pca(tables.train)
    coordinates = components.covering(PCA_VARIANCE).apply(
        feature_array(feature_names(tables.train))
    )
    return _explode_components(
        scaler.transform(stack_splits(*tables)), [SPLIT, CLIENT_ID_COL], coordinates
    )


def svd_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each embedding with exactly 64 finite values onto the top 50 singular vectors."""
    valid_df = read_table(spark, sf_dir, "embeddings").filter(
        f"size(embedding) = {EMBEDDING_DIM} AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    embedding = F.col("embedding")
    return _explode_components(
        valid_df,
        ["vec_id"],
        truncated_svd(valid_df, embedding, EMBEDDING_DIM).apply(embedding),
    )
