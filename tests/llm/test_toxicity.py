"""All insults and threats in these tests are synthetic."""

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm.queries import toxicity_scores
from riskloom.llm.toxicity import ClauseMatcher, ToxicityModel, score_toxicity
from riskloom.llm.toxicity_training import fit_toxicity_model
from tests.llm.made_up import generate_text, replace_random_words, words
from tests.support import rows


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("You are an idiot", [set()]),
        ("Idiots, all of you", [set()]),
        ("You total moron", [{"intensified"}]),
        ("A stupid mistake", [{"untargeted"}]),
        ("You aren’t a stupid idiot", [{"negated"}, {"negated"}]),
        ("No, you idiot", [set()]),
        ("That is not it. You idiot", [set()]),
        ("Someone called you a loser", [{"reported"}]),
        ('The word "loser" hurts', [{"reported", "untargeted"}]),
        ("I am going to hurt you", [{"threat"}]),
        ("I hope you die", [{"threat"}]),
        ("I will never hurt you", [{"threat", "negated"}]),
        ("You should kill the process", []),
        ("Die Katze, you see", []),
    ],
)
def test_matcher_weights_terms_by_clause_context(text, weights):
    clauses = ClauseMatcher(ToxicityModel()).matched_clauses(pa.array([text]))
    assert [
        weight_names for _, matches in clauses for _, weight_names in matches
    ] == weights


def test_default_model_handles_edge_case_rows(documents, table):
    model = fit_toxicity_model(
        documents(None, "text"),
        table("doc_id long, toxic int", (0, None), (1, 0), (5, 1)),
    )
    assert model == ToxicityModel()
    threat = (9, "I'll kill you")
    docs_df = documents(
        None,
        "",
        "You are not an idiot",
        generate_text(200_000, 1) + ". You idiot!",
        threat,
        threat,
    )
    scored_df = score_toxicity(docs_df.withColumn("toxicity", F.lit(0)), model).select(
        "doc_id", "toxicity.*"
    )
    actual = rows(scored_df)
    assert [row[2:] for row in actual] == [
        (False, 0),
        (False, 0),
        (False, 1),
        (True, 1),
        (True, 1),
        (True, 1),
    ]
    assert actual[0][1] == actual[1][1] == model.background < actual[2][1]
    assert score_toxicity(documents(), model).count() == 0


def test_learns_toxic_stem_without_overfitting_to_near_duplicates(documents, table):
    def generate_toxic_text(seed: int) -> str:
        return " ".join(
            [
                generate_text(80, seed),
                *(f"grok{suffix}" for suffix in words(3, seed, "east")),
            ]
        )

    original = f"{generate_toxic_text(1000)} harmless"
    texts = [
        *map(generate_toxic_text, range(30)),
        *(replace_random_words(original, 1, seed) for seed in range(100)),
    ]
    texts += [generate_text(80, seed) for seed in range(2000, 2200)]
    labels_df = table(
        "doc_id long, toxic int",
        *((doc_id, int(doc_id < 130)) for doc_id in range(len(texts))),
    )
    model = fit_toxicity_model(documents(*texts), labels_df)
    unseen_df = documents(
        f"{generate_text(80, 5000)} Grokking, groks",
        f"{generate_text(80, 5001)} harmless",
        generate_text(80, 1000),
    )
    assert rows(
        score_toxicity(unseen_df, model).select("doc_id", "toxicity.toxic")
    ) == [(0, True), (1, False), (2, False)]


def test_predicts_held_out_labels(spark, sample_dir):
    scores_pdf = toxicity_scores(spark, sample_dir).toPandas()
    assert len(scores_pdf) == 1000 and scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    held_out_pdf = scores_pdf.merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    ).query("held_out")
    positive_rate_by_label = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.02
