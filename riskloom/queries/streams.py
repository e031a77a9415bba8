"""Queries that run the streaming jobs over all currently available input files.

Rerunning a query with the same ``output_dir`` resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.scoring import fit_application_scorecard
from riskloom.queries.common import resolve_output_folder
from riskloom.runtime.filesystem import list_names
from riskloom.sources.tables import read_table, get_table_path
from riskloom.streaming import jobs
from riskloom.streaming.io import read_stream


def _read_table_stream(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return read_stream(
        spark,
        get_table_path(sf_dir, table_name),
        read_table(spark, sf_dir, table_name).schema,
    )


def stream_ingest_applications(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each applicant's latest valid record and version count, quarantining invalid lines."""
    lines = _read_table_stream(spark, sf_dir, "application_lines")
    return jobs.start_application_intake(
        lines, resolve_output_folder(spark, output_dir)
    ).finish()


def stream_loan_delinquency(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each bureau loan's delinquency features from the monthly balance stream."""
    balances = _read_table_stream(spark, sf_dir, "bureau_balance")
    return jobs.start_loan_delinquency(
        balances, resolve_output_folder(spark, output_dir)
    ).finish()


def stream_installments_rollup(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each loan's 12 payment features from the payment stream."""
    payments = _read_table_stream(spark, sf_dir, "installments_payments")
    return jobs.start_installments_rollup(
        payments, resolve_output_folder(spark, output_dir)
    ).finish()


def stream_client_bureau_features(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update per-client delinquency features from the balance stream and the static bureau table."""
    balances = _read_table_stream(spark, sf_dir, "bureau_balance")
    bureau = read_table(spark, sf_dir, "bureau")
    return jobs.start_client_delays(
        balances, bureau, resolve_output_folder(spark, output_dir)
    ).finish()


def stream_score_applications(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each incoming test application's default probability with a saved scorecard.

    The scorecard is fitted before the stream first starts and is reused when the stream resumes.
    """
    folder = resolve_output_folder(spark, output_dir)
    scorecard_path = f"{folder}/scorecard"
    stream_folder = f"{folder}/scoring"
    if not list_names(spark, stream_folder):
        fit_application_scorecard(read_table(spark, sf_dir, "application_train")).save(
            spark, scorecard_path
        )
    applications = _read_table_stream(spark, sf_dir, "application_test")
    return jobs.start_scoring(applications, scorecard_path, stream_folder).finish()
