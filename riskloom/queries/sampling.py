"""Stratified sampling, holdout splits and class weights for labelled data."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.joins import attach_label
from riskloom.operators.sample import (
    with_balanced_weights,
    mark_holdout,
    mark_stratified_sample,
)
from riskloom.runtime.scratch import materialize
from riskloom.sources.schemas import CLIENT_ID_COL, LABEL_COL, PREVIOUS_LOAN_ID_COL
from riskloom.sources.tables import read_table, read_tables


def stratified_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all labelled previous applications, flagging an exact, deterministic 20% sample stratified by label."""
    previous, train = read_tables(
        spark, sf_dir, ["previous_application", "application_train"]
    ).values()
    labelled = materialize(
        attach_label(previous, train, CLIENT_ID_COL, LABEL_COL).select(
            PREVIOUS_LOAN_ID_COL, LABEL_COL
        )
    )
    return mark_stratified_sample(labelled, PREVIOUS_LOAN_ID_COL, LABEL_COL)


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign labelled clients to a deterministic 80/20 train/holdout split."""
    return mark_holdout(
        read_table(spark, sf_dir, "application_train").select(CLIENT_ID_COL, LABEL_COL),
        CLIENT_ID_COL,
    )


def balanced_class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight each labelled client so that both classes have the same total weight."""
    return with_balanced_weights(
        read_table(spark, sf_dir, "application_train").select(CLIENT_ID_COL, LABEL_COL),
        LABEL_COL,
    )
