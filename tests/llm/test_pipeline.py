from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.runtime.scratch import materialize
from tests.llm.made_up import SYLLABLES, generate_text, replace_random_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_removes_only_expected_content(spark, table, tmp_path):
    clean_texts = [
        (generate_text(120, seed, language), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    passage = generate_text(80, 100)
    original = generate_text(300, 101)
    # The insult is synthetic test data.
    edge_cases = {
        100: None,
        101: "",
        102: "12 34 56",
        103: f"{generate_text(120, 102)}. You are a worthless idiot.",
        104: original,
        105: replace_random_words(original, 2, 1),
        106: f"{generate_text(120, 103)}1{passage}",
        107: f"{passage}2{generate_text(120, 104)}",
        108: passage,
        109: generate_text(30_000, 105),
    }
    input_rows = [
        (doc_id, text, language, "web", len(text))
        for doc_id, (text, language) in enumerate(clean_texts)
    ]
    input_rows += [
        (doc_id, text, None, None, None) for doc_id, text in edge_cases.items()
    ]
    table(LABEL_SCHEMA, (0, 1, 0), (103, None, 1), (1, 1, None)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    extra_columns = dict.fromkeys(
        ["language", "toxicity", "document", "deduplicated", "length"], F.lit("extra")
    )
    docs_df = table(DOCUMENT_SCHEMA, *input_rows, input_rows[0]).withColumns(
        extra_columns
    )

    remaining_ids = [row[0] for row in input_rows] + [0]
    input_dtypes = docs_df.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([100, 101, 102], [103], [0, 105], [108])
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)
            and docs_df.dtypes == input_dtypes
        )

    expected = {row[0]: row for row in input_rows if row[0] in remaining_ids}
    for doc_id in (106, 107):
        deduplicated_text = edge_cases[doc_id].replace(passage, "")
        expected[doc_id] = doc_id, deduplicated_text, None, None, len(deduplicated_text)
    assert {row.doc_id: tuple(row) for row in docs_df.collect()} == {
        doc_id: (*row, *["extra"] * len(extra_columns))
        for doc_id, row in expected.items()
    }
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(
            spark, docs_df, str(tmp_path)
        ).collect()
    } == set(remaining_ids)


def test_handles_empty_corpus(spark, table, tmp_path):
    table(DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.count() == 0
