"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the corpus tables. All but
the last preserve the document columns. Every stage accepts an empty DataFrame, and extra columns are passed
through unchanged, regardless of their names.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.language import fit_language_model, identify_language
from riskloom.llm.minhash import drop_near_duplicates
from riskloom.llm.queries import packing_plan
from riskloom.llm.repeats import remove_repeated_substrings
from riskloom.llm.toxicity import score_toxicity
from riskloom.llm.toxicity_training import fit_toxicity_model
from riskloom.runtime.scratch import materialize_phase
from riskloom.sources.tables import read_table


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is ambiguous, or whose text is null or contains no letters.

    The language model is trained on documents with a ``lang`` label. A null ``lang`` does not exclude a document.
    """
    classified_df = identify_language(
        _select_text_with_row(docs), fit_language_model(docs)
    )
    return classified_df.filter("language.accepted").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Null and empty texts are kept."""
    scored_df = score_toxicity(
        _select_text_with_row(docs),
        fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
    )
    return scored_df.filter("NOT toxicity.toxic").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates or duplicate rows. Null and blank texts are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and recompute ``n_chars`` for the modified documents.

    A modified document is dropped if only whitespace remains. Null and empty texts are kept unchanged.
    """
    temp_col = "_" * max(map(len, docs.columns)) + "remainder"
    remainder = F.col(temp_col)
    is_modified = F.size(remainder.spans) > 0
    cleaned_df = remove_repeated_substrings(docs, output_col=temp_col).filter(
        ~is_modified | remainder.text.rlike(r"\S")
    )
    n_chars = F.when(is_modified, F.length(remainder.text)).otherwise(F.col("n_chars"))
    return cleaned_df.withColumns({"text": remainder.text, "n_chars": n_chars}).drop(
        temp_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a 2,048-token sequence. A null or empty text yields only the EOS token."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_clear_language),
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_phase(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _select_text_with_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so an operator's output cannot overwrite an input column."""
    return docs.select("text", F.struct("*").alias("document"))
