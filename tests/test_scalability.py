"""Check that query plans are structured to scale on a large cluster, regardless of test data size."""

import re
import uuid

import pytest

from riskloom.operators.encode import label_encode
from riskloom.operators.impute import fit_imputer
from riskloom.operators.joins import attach_label, filter_by_keys
from riskloom.operators.order_statistics import exact_medians
from riskloom.queries import (
    bureau,
    csv_exchange,
    histories,
    key_audits,
    models,
    profiling,
)


def get_executed_plan(df) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


@pytest.mark.parametrize(
    "query",
    [
        bureau.applications_with_bureau,
        bureau.client_debt_running_total,
        csv_exchange.infer_csv_schema,
        histories.loan_history_join,
        key_audits.feature_key_audit,
        models.roc_auc_of_scores,
        profiling.category_distributions,
    ],
    ids=lambda query: query.__name__,
)
def test_relational_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, like_a_cluster, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(query(spark, sample_dir))
    )


def test_bureau_rollup_prunes_columns_and_aggregates_before_shuffle(
    spark, sample_dir, like_a_cluster, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(bureau.client_bureau_rollup(spark, sample_dir))
    assert (
        "ReadSchema: struct<sk_id_bureau:bigint,status:string>" in plan
        and "remark" not in plan
    )
    assert plan.count("Exchange hashpartitioning") == 3
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_", plan))
        == 2
    )


def test_preview_avoids_global_sort(spark, sample_dir):
    plan = get_executed_plan(profiling.preview_rows(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [csv_exchange.csv_validation_report, csv_exchange.read_csv_columns]
)
def test_each_csv_line_is_parsed_once(spark, sample_dir, query):
    assert get_executed_plan(query(spark, sample_dir)).count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "join",
    [
        lambda loans_df, clients_df: attach_label(
            loans_df, clients_df, "client", "label"
        ),
        lambda loans_df, clients_df: filter_by_keys(loans_df, clients_df, "client"),
        lambda loans_df, _: label_encode(loans_df, "client"),
    ],
    ids=["attach_label", "filter_by_keys", "label_encode"],
)
def test_hot_key_triggers_skew_join_optimization(
    spark, like_a_cluster, configure, join
):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    loans_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS loan", "if(id % 3 = 0, 0, id) AS client"
    )
    clients_df = spark.range(90_000).selectExpr("id AS client", "id % 2 AS label")
    assert "skew=true" in get_executed_plan(join(loans_df, clients_df))


def test_imputer_job_count_is_independent_of_column_count(spark):
    def count_fit_jobs(cols_per_type):
        numeric_exprs = (
            f"id % {index + 2} AS n{index}" for index in range(cols_per_type)
        )
        string_exprs = (
            f"string(id % {index + 2}) AS t{index}" for index in range(cols_per_type)
        )
        return count_spark_jobs(
            spark,
            lambda: fit_imputer(
                spark.range(500).selectExpr(*numeric_exprs, *string_exprs)
            ),
        )

    assert 0 < count_fit_jobs(2) == count_fit_jobs(60)


def test_non_reusable_imputer_skips_median_refinement_for_complete_columns(spark):
    amounts_df = spark.range(9000).selectExpr(
        "sqrt(id) AS complete", "nullif(id % 4, 0) AS gappy"
    )
    single_pass_jobs = count_spark_jobs(
        spark, lambda: exact_medians(amounts_df, ["gappy"])
    )
    assert (
        count_spark_jobs(spark, lambda: fit_imputer(amounts_df, reusable=False))
        == single_pass_jobs
    )
    assert count_spark_jobs(spark, lambda: fit_imputer(amounts_df)) > single_pass_jobs
    assert fit_imputer(amounts_df, reusable=False).fills == {
        "complete": None,
        "gappy": 2,
    }
