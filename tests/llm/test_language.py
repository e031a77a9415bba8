import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.llm.language import (
    EXCERPT_CHARS,
    LanguageModel,
    fit_language_model,
    identify_language,
)
from riskloom.llm.queries import language_predictions
from tests.llm.made_up import SYLLABLES, generate_text
from tests.support import rows

LABELLED_TEXT_SCHEMA = "lang string, text string"


@pytest.fixture
def training(table):
    examples = [
        (language, generate_text(100, seed, language))
        for language in SYLLABLES
        for seed in range(60)
    ]
    return table(
        LABELLED_TEXT_SCHEMA,
        *examples,
        ("north", None),
        (None, generate_text(50, 1)),
        ("digits", "12 34"),
    )


def choices(predictions_df) -> list[tuple]:
    return [
        row[1:]
        for row in rows(
            predictions_df.select("doc_id", "language.lang", "language.accepted")
        )
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_pdf = language_predictions(spark, sample_dir).toPandas()
    held_out_pdf = predictions_pdf.merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet")
    ).query("held_out")
    assert len(predictions_pdf) == 1000 and predictions_pdf.score.between(0, 1).all()
    assert (
        held_out_pdf.lang_pred == held_out_pdf.lang
    ).mean() > 0.985 and held_out_pdf.accepted.mean() > 0.98


def test_handles_edge_case_rows(training, documents):
    duplicate = (9, generate_text(20, 100, "east").upper())
    docs_df = documents(
        None,
        "",
        "12, 34 — 😀",
        "q",
        generate_text(150_000, 100, "south"),
        duplicate,
        duplicate,
    )
    predictions_df = identify_language(
        docs_df.withColumn("language", F.lit("old")), fit_language_model(training)
    )
    undetermined = [("und", False)] * 3
    assert choices(predictions_df) == [
        *undetermined,
        ("north", False),
        ("south", True),
        ("east", True),
        ("east", True),
    ]
    assert predictions_df.columns == ["doc_id", "text", "language"]


def test_rejects_even_mix_of_two_languages(training, documents):
    mixed = f"{generate_text(330, 101, 'south')[:1750]} {generate_text(330, 101, 'east')[:1950]}"
    predictions_df = identify_language(
        documents(mixed, mixed[:1500]), fit_language_model(training), min_margin=0.1
    )
    assert [accepted for _, accepted in choices(predictions_df)] == [False, True]


def test_model_is_bounded_in_size_and_independent_of_partitioning(training):
    model = fit_language_model(training, examples_per_language=3)
    assert list(model.dictionaries) == ["north", "east", "south"]
    assert all(
        len(content.decode()) <= 3 * (EXCERPT_CHARS + 2)
        for content in model.dictionaries.values()
    )
    assert model == fit_language_model(training.repartition(5), examples_per_language=3)
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_language_model(training, max_languages=2)


def test_handles_empty_and_single_language_models(table, documents):
    empty_model = fit_language_model(table(LABELLED_TEXT_SCHEMA))
    assert choices(identify_language(documents("text"), empty_model)) == [
        ("und", False)
    ]
    assert choices(
        identify_language(documents("text"), LanguageModel({"only": b"some text"}))
    ) == [("only", True)]
    assert identify_language(documents(), empty_model).count() == 0
