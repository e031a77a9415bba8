"""Results don't depend on the order of arrival, on batch boundaries, or on a crash and restart."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans.intake import classify_applicant_lines
from riskloom.queries import histories_sql, streams, streams_sql
from riskloom.sources import keyed_table
from riskloom.sources.csv_lines import get_quarantined_lines
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import read_table
from riskloom.streaming.aggregate import StreamingRollup
from riskloom.streaming.io import read_stream
from riskloom.streaming.jobs import start_loan_delinquency
from tests.support import (
    Crash,
    assert_same_rows,
    validate_and_index_scores,
    crash_before_marker,
    run_sql,
)

JOBS = {
    streams.stream_ingest_applications: (
        "application_lines",
        streams_sql.LATEST_APPLICATIONS_SQL,
    ),
    streams.stream_loan_delinquency: ("bureau_balance", streams_sql.LOAN_DELAYS_SQL),
    streams.stream_installments_rollup: (
        "installments_payments",
        histories_sql.INSTALLMENTS_ROLLUP_SQL,
    ),
    streams.stream_client_bureau_features: (
        "bureau_balance",
        streams_sql.CLIENT_DELAYS_SQL,
    ),
}


@pytest.fixture
def deliver(awkward_dir, tmp_path):
    """Copy one of a table's three files to an inbox that already has the static tables; return the inbox."""
    source = Path(awkward_dir)
    inbox = tmp_path / "inbox"
    for static in ("bureau", "application_train"):
        shutil.copytree(source / f"{static}.parquet", inbox / f"{static}.parquet")

    def copy(table: str, part: int) -> str:
        (inbox / f"{table}.parquet").mkdir(exist_ok=True)
        shutil.copy(
            source / f"{table}.parquet" / f"part-{part}.parquet",
            inbox / f"{table}.parquet",
        )
        return str(inbox)

    return copy


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_row_is_lost_or_recounted_after_crashes(
    spark, awkward_dir, deliver, tmp_path, monkeypatch, job
):
    (table, statement), output = JOBS[job], str(tmp_path / "output")
    job(spark, deliver(table, 2), output)

    inbox = deliver(table, 0)
    with crash_before_marker(keyed_table, "batch1"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        job(spark, inbox, output)

    def store_then_crash(*arguments, upsert=KeyedTable.upsert):
        upsert(*arguments)
        raise Crash

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr(KeyedTable, "upsert", store_then_crash)
        job(spark, inbox, output)

    assert_same_rows(
        job(spark, deliver(table, 1), output), run_sql(statement, awkward_dir)
    )
    if table == "application_lines":
        faulty = get_quarantined_lines(
            classify_applicant_lines(read_table(spark, awkward_dir, table))
        )
        assert_same_rows(
            spark.read.parquet(f"{output}/quarantine").drop("batch"), faulty
        )


def test_state_is_kept_off_the_heap(spark, awkward_dir, tmp_path):
    schema = read_table(spark, awkward_dir, "bureau_balance").schema
    job = start_loan_delinquency(
        read_stream(spark, f"{awkward_dir}/bureau_balance.parquet", schema),
        str(tmp_path),
    )
    job.finish()
    assert (
        "rocksdbPutCount" in job.queries[0].lastProgress.stateOperators[0].customMetrics
    )


def test_each_application_is_scored_once_however_it_arrives(
    spark, awkward_dir, deliver, tmp_path
):
    for part in (1, 0, 2):
        scores = streams.stream_score_applications(
            spark, deliver("application_test", part), str(tmp_path / "output")
        )
    at_once = validate_and_index_scores(
        streams.stream_score_applications(spark, awkward_dir)
    )
    assert validate_and_index_scores(scores).to_dict() == pytest.approx(
        at_once.to_dict(), abs=1e-6
    )


def test_a_median_is_refused_on_a_stream():
    with pytest.raises(ValueError, match="median"):
        StreamingRollup("loan", {"amount": ["mean", "median"]})
