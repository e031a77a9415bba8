"""Ingestion of new applicant files."""

from pyspark.sql import DataFrame

from riskloom.runtime.concurrency import run_concurrently
from riskloom.runtime.scratch import cached
from riskloom.sources.csv_lines import (
    get_accepted_records,
    classify_lines,
    get_quarantined_lines,
)
from riskloom.sources.schemas import APPLICANT_FIELDS, CLIENT_ID_COL


def classify_applicant_lines(lines: DataFrame) -> DataFrame:
    """Validate each line against the nine-field applicant schema. Supports batch and streaming input."""
    return classify_lines(lines, APPLICANT_FIELDS, CLIENT_ID_COL)


def ingest_applications(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid records to ``<output_dir>/accepted`` and invalid lines to ``<output_dir>/quarantine``.

    Each line is parsed once. Returns the accepted records, read back from Parquet.
    """
    spark = lines.sparkSession
    with cached(classify_applicant_lines(lines)) as classified:
        accepted = get_accepted_records(classified)
        run_concurrently(
            spark,
            lambda: accepted.write.mode("overwrite").parquet(f"{output_dir}/accepted"),
            lambda: get_quarantined_lines(classified)
            .write.mode("overwrite")
            .parquet(f"{output_dir}/quarantine"),
        )
    return spark.read.schema(accepted.schema).parquet(f"{output_dir}/accepted")
