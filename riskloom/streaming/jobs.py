"""Streaming jobs. Each stores its output and checkpoints under one ``folder`` and resumes from there on restart.

Reports and payments can arrive a year late and must still be counted, so there are no watermarks: state holds one
small row per loan. The recommended session settings keep state off-heap in RocksDB.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.ml.evaluate import predict_probability
from riskloom.ml.logistic import Scorecard
from riskloom.plans.bureau import delay_feature_columns, delay_totals
from riskloom.plans.delay_store import NUM_BUCKETS, DelayStore
from riskloom.plans.histories import INSTALLMENTS_SPEC
from riskloom.plans.intake import classify_applicant_lines
from riskloom.runtime.scratch import cached
from riskloom.sources.csv_lines import get_accepted_records, get_quarantined_lines
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import (
    APPLICANT_FIELDS,
    BUREAU_LOAN_ID_COL,
    CLIENT_ID_COL,
    LABEL_COL,
    PREVIOUS_LOAN_ID_COL,
)
from riskloom.streaming.aggregate import StreamingRollup
from riskloom.streaming.io import (
    AVAILABLE_NOW,
    Trigger,
    start_parquet_append,
    start_foreach_batch,
)


@dataclass(frozen=True)
class StreamingJob:
    """A handle to a job's running ``queries``. ``result()`` reads the output written so far."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. If one fails, the others are stopped."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in self.queries:
                query.stop()
        return self.result()


def _start_aggregate_upsert(
    aggregated_df: DataFrame, key: Sequence[str], folder: str, trigger: Trigger
) -> StreamingJob:
    """Store a streaming aggregate by upserting only the rows updated in each micro-batch."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/table", key, aggregated_df.schema
    )
    return StreamingJob(
        [
            start_foreach_batch(
                aggregated_df, table.upsert, f"{folder}/checkpoint", trigger
            )
        ],
        table.read,
    )


def start_loan_delinquency(
    reports: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingJob:
    """Incrementally update the report count and delinquency features of each bureau loan."""
    loan_features = delay_totals(reports).select(
        BUREAU_LOAN_ID_COL, "n_rows", *delay_feature_columns()
    )
    return _start_aggregate_upsert(loan_features, [BUREAU_LOAN_ID_COL], folder, trigger)


def start_installments_rollup(
    payments: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingJob:
    """Incrementally update the twelve payment features of each loan."""
    rollup = StreamingRollup(PREVIOUS_LOAN_ID_COL, INSTALLMENTS_SPEC)
    partials_job = _start_aggregate_upsert(
        rollup.partials(payments), rollup.partial_keys, folder, trigger
    )
    return StreamingJob(
        partials_job.queries, lambda: rollup.features(partials_job.result())
    )


def start_client_delays(
    reports: DataFrame,
    bureau: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    num_buckets: int = NUM_BUCKETS,
) -> StreamingJob:
    """Incrementally update the delinquency features of every client in ``bureau``, initialized to zero."""
    store = DelayStore(reports.sparkSession, folder, bureau, num_buckets)
    return StreamingJob(
        [start_foreach_batch(reports, store.apply, f"{folder}/checkpoint", trigger)],
        store.clients,
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return each applicant's latest record by ``line_id``, with ``n_versions`` summed over all their records."""
    record = F.struct(
        *(name for name in APPLICANT_FIELDS if name != CLIENT_ID_COL), "line_id"
    )
    latest_df = records.groupBy(CLIENT_ID_COL).agg(
        F.max_by(record, "line_id").alias("record"), F.sum("n_versions").alias("n")
    )
    return latest_df.select(CLIENT_ID_COL, "record.*", F.col("n").alias("n_versions"))


def start_application_intake(
    lines: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingJob:
    """Upsert each applicant's latest valid record and write invalid lines to ``<folder>/quarantine``, by ``batch``.

    Each line is parsed once. The query is stateless: the output table merges records across micro-batches.
    """

    def get_latest_applicants(classified_df: DataFrame) -> DataFrame:
        return _get_latest_records(
            get_accepted_records(classified_df).withColumn("n_versions", F.lit(1))
        )

    stream = classify_applicant_lines(lines)
    schema = get_latest_applicants(stream).schema
    table = KeyedTable(
        lines.sparkSession,
        f"{folder}/table",
        [CLIENT_ID_COL],
        schema,
        merge=_get_latest_records,
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> bool:
        with cached(batch_df) as classified_df:
            get_quarantined_lines(classified_df).write.mode("overwrite").parquet(
                f"{folder}/quarantine/batch={batch_name}"
            )
            return table.upsert(get_latest_applicants(classified_df), batch_name)

    return StreamingJob(
        [start_foreach_batch(stream, process_batch, f"{folder}/checkpoint", trigger)],
        table.read,
    )


def start_scoring(
    applications: DataFrame,
    scorecard_path: str,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingJob:
    """Score each incoming application exactly once with a saved scorecard, without state or Python UDFs."""
    spark = applications.sparkSession
    path = f"{folder}/predictions"
    scores = predict_probability(
        Scorecard.load(spark, scorecard_path), applications, CLIENT_ID_COL
    ).toDF(CLIENT_ID_COL, LABEL_COL)
    query = start_parquet_append(scores, path, f"{folder}/checkpoint", trigger)
    return StreamingJob([query], lambda: spark.read.schema(scores.schema).parquet(path))
